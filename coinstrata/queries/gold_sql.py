"""DuckDB reference SQL for the gold queries."""

from coinstrata.queries.shared_sql import (
    FINITE_METRICS_SQL,
    GOLD_CTES,
    HISTORY_CTES,
    HISTORY_ORDER,
    LEADERS_CTES,
    POLLS_CTES,
    REVISIONS_CTES,
    TREND_AGGREGATES_SQL,
    finite_or_null,
    round_half_up,
    utc_date,
)

SILVER_TO_GOLD = f"""
WITH {LEADERS_CTES},
run AS (SELECT max(snapshot_date) AS report_date FROM history),
published AS (
    SELECT 'market_leaders' AS table_name, * FROM leaders SEMI JOIN run USING (report_date)
    UNION ALL BY NAME
    SELECT 'liquidity_analysis' AS table_name, * FROM liquidity SEMI JOIN run USING (report_date)
    UNION ALL BY NAME
    SELECT 'coin_trends' AS table_name, (FROM run) AS report_date, coin_id, symbol, {TREND_AGGREGATES_SQL}
    FROM coin_rows GROUP BY coin_id, symbol
)
SELECT table_name, coin_id, symbol, report_date, price_usd, market_cap_usd, liquidity_ratio,
       initial_price, current_price, avg_price_period, price_change_pct
FROM published"""

GOLD_LEADERS_BACKFILL = f"WITH {LEADERS_CTES} SELECT * FROM leaders"

GOLD_LIQUIDITY_BACKFILL = f"WITH {LEADERS_CTES} SELECT * FROM liquidity"

GOLD_TRENDS_BACKFILL = f"WITH {GOLD_CTES} SELECT * FROM trends"

GOLD_SAME_DAY_RERUN = f"""
WITH {HISTORY_CTES},
seen AS (
    SELECT * FROM coin_rows
    QUALIFY snapshot_date = max(snapshot_date) OVER ()
         OR processed_at = min(processed_at) OVER (PARTITION BY snapshot_date)
),
snapshots AS (
    SELECT * FROM seen
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, snapshot_date ORDER BY processed_at DESC, source_file DESC, record_no DESC) = 1
)
SELECT snapshot_date AS report_date, coin_id, symbol, price_usd, market_cap_usd
FROM snapshots WHERE market_cap_usd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY market_cap_usd DESC, coin_id) <= 10"""

GOLD_TRENDS_INCREMENTAL = f"""
WITH {HISTORY_CTES},
trends AS (
    SELECT coin_id, symbol, count(price_usd) AS price_count, {TREND_AGGREGATES_SQL}
    FROM coin_rows GROUP BY coin_id, symbol
)
SELECT coin_id, symbol, (SELECT max(snapshot_date) FROM history) AS report_date,
       initial_price, current_price, avg_price_period, price_count, price_change_pct
FROM trends"""

GOLD_TRENDS_DAY_BY_DAY = f"""
WITH {HISTORY_CTES},
runs AS (SELECT DISTINCT snapshot_date AS report_date FROM history ORDER BY 1 DESC LIMIT 2)
SELECT report_date, coin_id, symbol, {TREND_AGGREGATES_SQL}
FROM runs JOIN coin_rows ON snapshot_date <= report_date
GROUP BY report_date, coin_id, symbol"""

GOLD_RESTATE_LEADERS = f"""
WITH {LEADERS_CTES}, {REVISIONS_CTES},
corrected AS (SELECT * REPLACE ({FINITE_METRICS_SQL}) FROM revised SEMI JOIN applied USING (snapshot_date)),
restated AS (
    SELECT snapshot_date AS report_date, coin_id, symbol, price_usd, market_cap_usd,
           row_number() OVER (PARTITION BY snapshot_date ORDER BY market_cap_usd DESC, coin_id)::INT AS rank
    FROM corrected WHERE market_cap_usd IS NOT NULL QUALIFY rank <= 10
)
SELECT r.*, l.rank AS previous_rank FROM restated r LEFT JOIN leaders l USING (report_date, coin_id)"""

GOLD_RESTATE_LIQUIDITY = f"""
WITH {LEADERS_CTES}, {REVISIONS_CTES},
corrected AS (SELECT * REPLACE ({FINITE_METRICS_SQL}) FROM revised SEMI JOIN applied USING (snapshot_date)),
restated AS (
    SELECT snapshot_date AS report_date, coin_id, symbol,
           {round_half_up("volume_24h / nullif(market_cap_usd, 0)", 4)} AS liquidity_ratio,
           row_number() OVER (
               PARTITION BY snapshot_date ORDER BY liquidity_ratio DESC NULLS LAST, coin_id)::INT AS rank
    FROM corrected QUALIFY rank <= 10
)
SELECT r.*, l.rank AS previous_rank FROM restated r LEFT JOIN liquidity l USING (report_date, coin_id)"""

GOLD_CATALOG_REPAIR = f"""
WITH {GOLD_CTES},
written AS (
    SELECT 'market_leaders' AS table_name, report_date FROM leaders
    UNION ALL SELECT 'liquidity_analysis', report_date FROM liquidity
    UNION ALL SELECT 'coin_trends', report_date FROM trends
)
SELECT w.table_name, w.report_date, count(*) AS row_count, count(c.table_name) = 0 AS was_added
FROM written w LEFT JOIN catalog_partitions c USING (table_name, report_date)
GROUP BY w.table_name, w.report_date"""

_DAILY_RUN = f"""{HISTORY_CTES}, {POLLS_CTES},
run AS (SELECT max(poll)::DATE AS run_date FROM polled),
landed AS (SELECT * FROM polled WHERE market_rank <= 100 AND poll::DATE = (FROM run)),
loaded AS (
    SELECT id AS coin_id, symbol, poll::DATE AS snapshot_date,
           {finite_or_null("current_price")} AS price_usd, {finite_or_null("market_cap")} AS market_cap_usd
    FROM landed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY poll DESC, market_rank DESC) = 1
),
silver AS (
    SELECT coin_id, symbol, price_usd, {HISTORY_ORDER} FROM coin_rows WHERE snapshot_date < (FROM run)
    UNION ALL BY NAME
    SELECT * FROM loaded
),
top AS (SELECT * FROM loaded WHERE market_cap_usd IS NOT NULL ORDER BY market_cap_usd DESC, coin_id LIMIT 10),
trends AS (SELECT coin_id, symbol, {TREND_AGGREGATES_SQL} FROM silver GROUP BY coin_id, symbol)"""

DAILY_RUN = f"""
WITH {_DAILY_RUN}
SELECT l.coin_id, snapshot_date AS report_date, l.symbol, price_usd, market_cap_usd,
       initial_price, price_change_pct
FROM top l JOIN trends t ON t.coin_id = l.coin_id AND t.symbol IS NOT DISTINCT FROM l.symbol"""

DAILY_RUN_REPORT = f"""
WITH {_DAILY_RUN},
counts AS (
    SELECT 1 AS stage_no, 'ingest' AS stage, count(*) AS row_count FROM landed
    UNION ALL SELECT 2, 'silver', count(*) FROM loaded
    UNION ALL SELECT 3, 'market_leaders', count(*) FROM top
    UNION ALL SELECT 4, 'liquidity_analysis', least(count(*), 10) FROM loaded
    UNION ALL SELECT 5, 'coin_trends', count(*) FROM trends
)
SELECT stage_no, stage, 'succeeded' AS status, row_count
FROM (FROM counts UNION ALL SELECT 6, 'catalog', count(*) FROM counts WHERE stage_no > 2 AND row_count > 0)"""

DAILY_RUN_RESTART = f"""
SELECT replace(stage, 'ingest', 'bronze') AS dataset,
       (SELECT max({utc_date("polled_at")}) FROM market_quotes) AS run_date, row_count
FROM ({DAILY_RUN_REPORT}) WHERE stage <> 'catalog'
"""
