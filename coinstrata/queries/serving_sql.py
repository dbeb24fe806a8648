"""DuckDB reference SQL for the serving queries."""

from coinstrata.queries.shared_sql import (
    GOLD_CTES,
    HISTORY_CTES,
    HISTORY_ORDER,
    LEADERS_CTES,
    TICKS_CTES,
    descending,
)

DASHBOARD_LEADERS_ALL_DATES = f"""
WITH {LEADERS_CTES}
SELECT row_number() OVER (ORDER BY market_cap_usd DESC, report_date DESC, coin_id)::INT AS rank,
       symbol, price_usd, market_cap_usd, report_date
FROM leaders ORDER BY 1 LIMIT 10"""

DASHBOARD_LEADERS_LATEST = f"""
WITH {LEADERS_CTES}
SELECT rank, coin_id, symbol, price_usd, market_cap_usd, report_date
FROM leaders QUALIFY report_date = max(report_date) OVER ()"""

DASHBOARD_LEADER_CARDS = f"""
SELECT rank - 1 AS card_no, upper(replace(symbol, 'ß', 'ss')) AS label,
       '$' || format('{{:,.2f}}', price_usd) AS price_text,
       'Cap: $' || format('{{:,}}', round_even(market_cap_usd, 0)::HUGEINT) AS cap_text
FROM ({DASHBOARD_LEADERS_ALL_DATES}) WHERE rank <= 5"""

DASHBOARD_TREND_SERIES = f"""
WITH {GOLD_CTES}
SELECT report_date, coin_id, symbol, current_price, price_change_pct FROM trends ORDER BY report_date"""

_PRICE_COLUMNS = ", ".join(
    f"max(current_price) FILTER (l.rank = {n}) AS price_{n}" for n in range(1, 6)
)

DASHBOARD_PRICE_MATRIX = f"""
WITH {GOLD_CTES}
SELECT t.report_date, {_PRICE_COLUMNS}
FROM trends t
LEFT JOIN (SELECT * FROM leaders WHERE report_date = (SELECT max(snapshot_date) FROM daily)) l
  ON l.coin_id = t.coin_id AND l.symbol IS NOT DISTINCT FROM t.symbol
GROUP BY t.report_date"""

DASHBOARD_LIQUIDITY_ROWS = f"""
WITH {LEADERS_CTES}
SELECT row_number() OVER (ORDER BY liquidity_ratio DESC NULLS LAST, report_date, coin_id)::INT AS row_no,
       symbol, liquidity_ratio, report_date
FROM liquidity"""

DASHBOARD_LIQUIDITY_BY_SYMBOL = f"""
WITH {LEADERS_CTES}
SELECT symbol, count(*) AS row_count, count(DISTINCT coin_id) AS coin_count,
       sum(liquidity_ratio) AS stacked_ratio,
       sum(liquidity_ratio) FILTER (report_date = (SELECT max(report_date) FROM liquidity)) AS latest_ratio
FROM liquidity GROUP BY symbol"""

LEADER_SCORECARD = f"""
WITH {GOLD_CTES}
SELECT l.report_date, l.coin_id, l.symbol, l.market_cap_usd, q.rank IS NOT NULL AS is_liquid, t.price_change_pct
FROM leaders l
LEFT JOIN liquidity q ON q.report_date = l.report_date AND q.coin_id = l.coin_id
JOIN trends t
  ON t.report_date = l.report_date AND t.coin_id = l.coin_id AND t.symbol IS NOT DISTINCT FROM l.symbol"""

LATEST_QUOTE_ALL_SOURCES = f"""
WITH {HISTORY_CTES}, {TICKS_CTES},
candidates AS (
    (SELECT DISTINCT ON (coin_id) coin_id, symbol, price_usd, processed_at AS quote_at, 'daily' AS origin
     FROM coin_rows WHERE price_usd > 0 ORDER BY coin_id, {descending(HISTORY_ORDER)})
    UNION ALL
    (SELECT DISTINCT ON (coin_id) coin_id, symbol, price_usd, quoted_at, 'live'
     FROM priced_ticks WHERE delay >= 0 ORDER BY coin_id, quoted_at DESC, tick_id DESC)
),
winners AS (SELECT DISTINCT ON (coin_id) * FROM candidates ORDER BY coin_id, quote_at DESC, origin DESC)
SELECT *, epoch_us(max(quote_at) OVER ()) - epoch_us(quote_at) < 86400000000 AS is_fresh FROM winners"""
