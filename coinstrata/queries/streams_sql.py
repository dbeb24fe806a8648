"""Batch DuckDB SQL queries that reproduce the final results of the streaming queries."""

from coinstrata.queries.shared_sql import (
    CLOSES_CTES,
    FINITE_METRICS_SQL,
    HISTORY_CTES,
    RAW_RECORDS_CTES,
    TICKS_CTES,
    percent_change,
    utc_date,
)

_FIRST_PRICE = "first(price_usd ORDER BY quoted_at, tick_id)"
_LAST_PRICE = "last(price_usd ORDER BY quoted_at, tick_id)"
_TICK_DATE = utc_date("quoted_at")


def _window_start_sql(moment: str, hours: int, periods_back: str = "0") -> str:
    return f"to_timestamp((epoch_us({moment}) // {hours * 3_600_000_000} - {periods_back}) * {hours * 3600})"


STREAM_BRONZE_TO_SILVER = f"""
WITH {RAW_RECORDS_CTES}
SELECT source_file, record_no, snapshot_date, coin_id, symbol, name, price_usd, market_cap_usd, volume_24h
FROM valid_records"""

STREAM_TICK_LANDING = f"""
WITH {TICKS_CTES}
SELECT tick_id, coin_id, symbol, {FINITE_METRICS_SQL}, quoted_at, {_TICK_DATE} AS tick_date FROM counted"""

STREAM_TICK_QUARANTINE = f"""
WITH {TICKS_CTES}
SELECT tick_id,
       CASE WHEN coin_id IS NULL THEN 'missing_coin'
            WHEN tick_id NOT IN (SELECT tick_id FROM priced_ticks) THEN 'bad_price'
            WHEN delay IS NULL THEN 'undated' WHEN delay < 0 THEN 'early' ELSE 'late' END AS reason,
       coin_id, price_usd, quoted_at, received_at
FROM distinct_ticks ANTI JOIN counted USING (tick_id)"""

STREAM_DAILY_UPSERT = f"""
WITH {HISTORY_CTES}, {TICKS_CTES},
versions AS (
    SELECT *, processed_at AS version_at, 'load' AS origin FROM stored_daily
    UNION ALL BY NAME
    SELECT *, quoted_at AS version_at, 'tick' AS origin, {_TICK_DATE} AS snapshot_date
    FROM priced_ticks WHERE delay >= 0
)
SELECT coin_id, snapshot_date, symbol, price_usd, market_cap_usd, volume_24h, version_at, origin
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY coin_id, snapshot_date ORDER BY version_at DESC, tick_id DESC NULLS LAST) = 1"""

STREAM_LATE_TICK_AUDIT = f"""
SELECT {_window_start_sql("received_at", 1)} AS hour_start, count(*) AS delivery_count,
       count(*) - count(DISTINCT tick_id) AS repeat_count,
       count(DISTINCT tick_id) FILTER (delay IS NULL) AS undated_count,
       count(DISTINCT tick_id) FILTER (delay < 0) AS early_count,
       count(DISTINCT tick_id) FILTER (delay BETWEEN 0 AND 3600) AS on_time_count,
       count(DISTINCT tick_id) FILTER (delay > 3600) AS late_count, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(quoted_at)) / 1e6 AS delay FROM price_ticks)
GROUP BY 1"""

STREAM_HOURLY_CANDLES = f"""
WITH {TICKS_CTES}
SELECT coin_id, {_window_start_sql("quoted_at", 1)} AS hour_start, {_FIRST_PRICE} AS open_usd,
       max(price_usd) AS high_usd, min(price_usd) AS low_usd, {_LAST_PRICE} AS close_usd, count(*) AS tick_count
FROM counted GROUP BY 1, 2"""

STREAM_SLIDING_PRICE_STATS = f"""
WITH {TICKS_CTES}
SELECT coin_id, {_window_start_sql("quoted_at", 6, "back")} AS window_start, count(*) AS tick_count,
       avg(price_usd) AS avg_price, min(price_usd) AS min_price, max(price_usd) AS max_price,
       avg(volume_24h / market_cap_usd) FILTER (market_cap_usd > 0 AND volume_24h >= 0) AS avg_liquidity_ratio
FROM (SELECT * REPLACE ({FINITE_METRICS_SQL}), unnest(range(4)) AS back FROM counted)
GROUP BY 1, 2"""

STREAM_FEED_SESSIONS = f"""
WITH {TICKS_CTES},
gaps AS (
    SELECT *, epoch_us(quoted_at) - lag(epoch_us(quoted_at)) OVER (
        PARTITION BY coin_id ORDER BY quoted_at, tick_id) AS gap
    FROM counted
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (
        PARTITION BY coin_id ORDER BY quoted_at, tick_id) AS session_no
    FROM gaps
)
SELECT coin_id, min(quoted_at) AS first_quoted_at, max(quoted_at) AS last_quoted_at, count(*) AS tick_count,
       {_FIRST_PRICE} AS first_price, {_LAST_PRICE} AS last_price
FROM numbered GROUP BY coin_id, session_no"""

STREAM_COIN_TRENDS = f"""
WITH {TICKS_CTES}
SELECT coin_id, symbol, {_FIRST_PRICE} AS initial_price, {_LAST_PRICE} AS current_price,
       avg(price_usd) AS avg_price_period, count(*) AS tick_count,
       {percent_change("current_price", "initial_price")} AS price_change_pct
FROM counted GROUP BY coin_id, symbol"""

STREAM_MARKET_LEADERS = f"""
WITH {TICKS_CTES},
standings AS (
    SELECT *, {_TICK_DATE} AS report_date FROM counted
    QUALIFY row_number() OVER (PARTITION BY coin_id, report_date ORDER BY quoted_at DESC, tick_id DESC) = 1
)
SELECT report_date,
       row_number() OVER (PARTITION BY report_date ORDER BY market_cap_usd DESC, coin_id)::INT AS rank,
       coin_id, symbol, price_usd, market_cap_usd
FROM standings WHERE isfinite(market_cap_usd) QUALIFY rank <= 10"""

STREAM_PRICE_ALERTS = f"""
WITH {CLOSES_CTES}, {TICKS_CTES},
moves AS (
    SELECT t.coin_id, alert_date,
           CASE WHEN t.price_usd / close_usd >= 1.1 THEN 'up'
                WHEN t.price_usd / close_usd <= 0.9 THEN 'down' END AS direction,
           tick_id, quoted_at, t.price_usd, close_usd AS base_price
    FROM (SELECT *, {_TICK_DATE} AS alert_date FROM counted) t
    ASOF JOIN closes c ON c.coin_id = t.coin_id AND c.snapshot_date < alert_date
)
SELECT * FROM moves WHERE direction IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY coin_id, alert_date, direction ORDER BY quoted_at, tick_id) = 1"""

STREAM_STALE_COINS = f"""
WITH {TICKS_CTES},
pauses AS (
    SELECT coin_id, quoted_at AS silent_from,
           lead(quoted_at) OVER (PARTITION BY coin_id ORDER BY quoted_at) AS resumed_at,
           max(quoted_at) OVER () AS now
    FROM (SELECT DISTINCT coin_id, quoted_at FROM counted)
)
SELECT coin_id, silent_from, resumed_at,
       (epoch_us(coalesce(resumed_at, now)) - epoch_us(silent_from)) / 3.6e9 AS silent_hours
FROM pauses WHERE silent_hours >= 24"""
