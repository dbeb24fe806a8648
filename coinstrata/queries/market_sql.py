"""DuckDB reference SQL for the exact (non-approximate) market queries."""

from coinstrata.queries.shared_sql import (
    CLOSES_CTES,
    HISTORY_CTES,
    LEADERS_CTES,
    TICKS_CTES,
    TREND_AGGREGATES_SQL,
    percent_change,
    utc_date,
)

TOP_GAINERS_LOSERS = f"""
WITH {HISTORY_CTES},
changes AS (
    SELECT * EXCLUDE (avg_price_period)
    FROM (SELECT coin_id, symbol, {TREND_AGGREGATES_SQL} FROM coin_rows GROUP BY coin_id, symbol)
    WHERE price_change_pct IS NOT NULL
),
sides AS (
    SELECT 'gainer' AS side,
           row_number() OVER (ORDER BY price_change_pct DESC, coin_id, symbol NULLS FIRST)::INT AS rank, *
    FROM changes
    UNION ALL
    SELECT 'loser', row_number() OVER (ORDER BY price_change_pct, coin_id, symbol NULLS FIRST)::INT, *
    FROM changes
)
SELECT * FROM sides WHERE rank <= 10"""

DAILY_GAINERS_LOSERS = f"""
WITH {CLOSES_CTES},
changes AS (
    SELECT c.snapshot_date, c.coin_id, c.close_usd, {percent_change("c.close_usd", "p.close_usd")} AS change_pct
    FROM closes c JOIN closes p ON p.coin_id = c.coin_id AND p.snapshot_date = c.snapshot_date - 1
)
SELECT snapshot_date, if(change_pct > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY snapshot_date, side ORDER BY abs(change_pct) DESC, coin_id)::INT AS rank,
       coin_id, close_usd, change_pct
FROM changes WHERE change_pct <> 0 QUALIFY rank <= 10"""

DAILY_PRICE_MOVEMENT = f"""
WITH {CLOSES_CTES}
SELECT c.coin_id, c.snapshot_date, c.close_usd, p.snapshot_date AS previous_date, p.close_usd AS previous_close,
       {percent_change("c.close_usd", "p.close_usd")} AS change_pct,
       {percent_change("c.close_usd", "w.close_usd")} AS change_7d_pct,
       {percent_change("c.close_usd", "m.close_usd")} AS change_30d_pct
FROM closes c
ASOF LEFT JOIN closes p ON p.coin_id = c.coin_id AND p.snapshot_date < c.snapshot_date
LEFT JOIN closes w ON w.coin_id = c.coin_id AND w.snapshot_date = c.snapshot_date - 7
LEFT JOIN closes m ON m.coin_id = c.coin_id AND m.snapshot_date = c.snapshot_date - 30"""

VOLUME_STATS = f"""
WITH {HISTORY_CTES}
SELECT CASE WHEN coin_id IS NOT NULL THEN 'coin' WHEN snapshot_date IS NOT NULL THEN 'date'
            ELSE 'all' END AS stat_level,
       coin_id, snapshot_date, count(*) AS row_count, count(volume_24h) AS volume_count,
       sum(volume_24h) AS total_volume, avg(volume_24h) AS avg_volume, min(volume_24h) AS min_volume,
       max(volume_24h) AS max_volume, stddev_samp(volume_24h) AS stddev_volume
FROM daily GROUP BY GROUPING SETS ((coin_id), (snapshot_date), ())"""

MARKET_DAILY_OVERVIEW = f"""
WITH {LEADERS_CTES}
SELECT d.snapshot_date, count(*) AS coin_count,
       sum(d.market_cap_usd) FILTER (d.market_cap_usd > 0) AS total_market_cap,
       sum(d.volume_24h) FILTER (d.volume_24h > 0) AS total_volume,
       sum(l.market_cap_usd) FILTER (l.market_cap_usd > 0) / total_market_cap AS top10_share,
       count(*) FILTER (d.price_usd > p.price_usd) AS advancers,
       count(*) FILTER (d.price_usd > 0 AND d.price_usd < p.price_usd) AS decliners,
       count(*) FILTER (d.price_usd = p.price_usd) AS unchanged
FROM daily d
LEFT JOIN leaders l ON l.coin_id = d.coin_id AND l.report_date = d.snapshot_date
LEFT JOIN daily p ON p.coin_id = d.coin_id AND p.snapshot_date = d.snapshot_date - 1 AND p.price_usd > 0
GROUP BY d.snapshot_date"""

MARKET_RANK_CHANGES = f"""
WITH {LEADERS_CTES},
steps AS (
    SELECT report_date AS snapshot_date, lag(report_date) OVER (ORDER BY report_date) AS previous_date
    FROM (SELECT DISTINCT report_date FROM ranked) QUALIFY previous_date IS NOT NULL
),
later AS (SELECT snapshot_date, coin_id, rank FROM steps JOIN ranked ON report_date = snapshot_date),
earlier AS (
    SELECT snapshot_date, coin_id, rank AS previous_rank FROM steps JOIN ranked ON report_date = previous_date
)
SELECT *, CASE WHEN rank <= 100 AND previous_rank <= 100 THEN 'stayed'
               WHEN rank <= 100 THEN 'entered' ELSE 'left' END AS movement
FROM later FULL JOIN earlier USING (snapshot_date, coin_id)
WHERE rank <= 100 OR previous_rank <= 100"""

MARKET_INDEX = f"""
WITH {LEADERS_CTES},
steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM daily)
),
members AS (
    SELECT s.snapshot_date, p.market_cap_usd AS weight, ln(d.price_usd / p.price_usd) AS log_ratio
    FROM steps s
    JOIN ranked p ON p.report_date = s.previous_date
    JOIN daily d ON d.snapshot_date = s.snapshot_date AND d.coin_id = p.coin_id
    WHERE p.rank <= 100 AND p.market_cap_usd > 0 AND p.price_usd > 0 AND d.price_usd > 0
),
moves AS (
    SELECT snapshot_date, count(weight)::INT AS member_count,
           coalesce(exp(sum(weight * log_ratio) / sum(weight)), 1) AS growth
    FROM steps LEFT JOIN members USING (snapshot_date) GROUP BY snapshot_date
)
SELECT *, 100 * product(growth) OVER (ORDER BY snapshot_date) AS index_level FROM moves"""

LEADER_STREAKS = f"""
WITH {LEADERS_CTES},
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY report_date)
              - row_number() OVER (PARTITION BY coin_id ORDER BY report_date) AS streak
    FROM leaders
)
SELECT coin_id, min(report_date) AS first_date, max(report_date) AS last_date, count(*)::INT AS date_count,
       min(rank) AS best_rank, last_date = (SELECT max(report_date) FROM leaders) AS is_current
FROM numbered GROUP BY coin_id, streak"""

PERIOD_CANDLES = f"""
WITH {CLOSES_CTES}
SELECT coin_id, period_type, date_trunc(period_type, snapshot_date)::DATE AS period_start,
       first(price_usd ORDER BY snapshot_date) AS open_usd, max(price_usd) AS high_usd,
       min(price_usd) AS low_usd, last(price_usd ORDER BY snapshot_date) AS close_usd,
       count(*)::INT AS date_count, avg(volume_24h) AS avg_volume
FROM (SELECT *, unnest(['week', 'month']) AS period_type FROM closes) GROUP BY 1, 2, 3"""

ROLLING_PRICE_INDICATORS = f"""
WITH {CLOSES_CTES}
SELECT c.coin_id, c.snapshot_date, c.close_usd,
       avg(p.close_usd) FILTER (c.snapshot_date - p.snapshot_date < 7) AS avg_7d, avg(p.close_usd) AS avg_30d,
       count(log_return)::INT AS return_count, stddev_samp(log_return) AS volatility_30d
FROM closes c
JOIN closes p ON p.coin_id = c.coin_id AND c.snapshot_date - p.snapshot_date BETWEEN 0 AND 29
LEFT JOIN returns r ON r.coin_id = p.coin_id AND r.snapshot_date = p.snapshot_date
GROUP BY c.coin_id, c.snapshot_date, c.close_usd"""

SMOOTHED_PRICE_TREND = f"""
WITH {CLOSES_CTES},
so_far AS (SELECT *, list(close_usd) OVER (PARTITION BY coin_id ORDER BY snapshot_date) AS prices FROM closes)
SELECT coin_id, snapshot_date, close_usd,
       list_reduce(prices, lambda smooth, price: 2 / 13 * price + 11 / 13 * smooth) AS fast_price,
       list_reduce(prices, lambda smooth, price: 2 / 27 * price + 25 / 27 * smooth) AS slow_price
FROM so_far"""

COIN_MAX_DRAWDOWN = f"""
WITH {CLOSES_CTES},
falls AS (
    SELECT coin_id, snapshot_date, max(close_usd) OVER (PARTITION BY coin_id ORDER BY snapshot_date) AS peak,
           (peak - close_usd) / peak AS depth
    FROM closes
),
worst AS (SELECT DISTINCT ON (coin_id) * FROM falls ORDER BY coin_id, depth DESC, snapshot_date)
SELECT coin_id, depth AS max_drawdown,
       min(c.snapshot_date) FILTER (depth > 0 AND close_usd = peak) AS peak_date,
       min(w.snapshot_date) FILTER (depth > 0) AS trough_date,
       min(c.snapshot_date) FILTER (
           depth > 0 AND c.snapshot_date > w.snapshot_date AND close_usd >= peak) AS recovery_date
FROM worst w JOIN closes c USING (coin_id) GROUP BY coin_id, depth"""

TIME_WEIGHTED_PRICES = f"""
WITH {TICKS_CTES},
kept AS (
    SELECT coin_id, price_usd, epoch_us(quoted_at) AS micros, {utc_date("quoted_at")} AS tick_date
    FROM priced_ticks WHERE delay >= 0
    QUALIFY tick_id = max(tick_id) OVER (PARTITION BY coin_id, quoted_at)
),
held AS (
    SELECT *, coalesce(lead(micros) OVER (PARTITION BY coin_id, tick_date ORDER BY micros),
                       epoch_us(tick_date + 1)) - micros AS duration
    FROM kept
)
SELECT coin_id, tick_date, count(*) AS quote_count, sum(duration) / 1e6 AS covered_seconds,
       sum(price_usd * duration) / sum(duration) AS weighted_price, avg(price_usd) AS plain_price
FROM held GROUP BY coin_id, tick_date"""
