"""Shared DuckDB SQL fragments. Each extract table is exposed as a view with the same name."""

LOAD_ORDER = "processed_at, source_file, record_no"
HISTORY_ORDER = f"snapshot_date, {LOAD_ORDER}"


def descending(order: str) -> str:
    return ", ".join(f"{column} DESC" for column in order.split(", "))


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def round_half_up(value: str, digits: int) -> str:
    """Return SQL that rounds a double using its decimal representation, with ties rounded away from zero."""
    decimal_rounded = f"round(TRY_CAST(({value})::VARCHAR AS DECIMAL(38, 22)), {digits})::VARCHAR::DOUBLE"
    return f"CASE WHEN abs({value}) BETWEEN 1e-6 AND 1e15 THEN {decimal_rounded} ELSE round({value}, {digits}) END"


def percent_change(value: str, base: str) -> str:
    return round_half_up(f"({value} - {base}) / nullif({base}, 0) * 100", 2)


def path_date(path: str, pattern: str) -> str:
    date_expr = " || '-' || ".join(
        f"regexp_extract({path}, '{pattern}', {group})" for group in (1, 2, 3)
    )
    return f"TRY_CAST({date_expr} AS DATE)"


def _parse_metric_sql(field: str) -> str:
    number_pattern = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?|NaN|-?Infinity"
    field_expr = f"(record ->> '{field}')"
    return f"CASE WHEN regexp_full_match({field_expr}, '{number_pattern}') THEN TRY_CAST({field_expr} AS DOUBLE) END"


FINITE_METRICS_SQL = ", ".join(
    f"{finite_or_null(name)} AS {name}"
    for name in ("price_usd", "market_cap_usd", "volume_24h")
)

HISTORY_CTES = f"""
history AS (SELECT *, make_date(year, month, day) AS snapshot_date FROM silver_prices),
coin_rows AS (SELECT * REPLACE ({FINITE_METRICS_SQL}) FROM history WHERE coin_id IS NOT NULL),
stored_daily AS (
    SELECT * FROM history WHERE coin_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date ORDER BY {descending(LOAD_ORDER)}) = 1
),
daily AS (SELECT * REPLACE ({FINITE_METRICS_SQL}) FROM stored_daily)"""

CLOSES_CTES = f"""{HISTORY_CTES},
closes AS (SELECT *, price_usd AS close_usd FROM daily WHERE price_usd > 0),
returns AS (
    SELECT c.coin_id, c.snapshot_date, ln(c.close_usd / p.close_usd) AS log_return,
           greatest(-0.2, least(0.2, log_return)) AS clipped
    FROM closes c JOIN closes p ON p.coin_id = c.coin_id AND p.snapshot_date = c.snapshot_date - 1
)"""

LEADERS_CTES = f"""{HISTORY_CTES},
ranked AS (
    SELECT snapshot_date AS report_date, coin_id, symbol, price_usd, market_cap_usd,
           row_number() OVER (PARTITION BY snapshot_date ORDER BY market_cap_usd DESC, coin_id) AS rank
    FROM daily WHERE market_cap_usd IS NOT NULL
),
leaders AS (SELECT * REPLACE (rank::INT AS rank) FROM ranked WHERE rank <= 10),
ratios AS (
    SELECT snapshot_date AS report_date, coin_id, symbol,
           {round_half_up("volume_24h / nullif(market_cap_usd, 0)", 4)} AS liquidity_ratio
    FROM daily
),
liquidity AS (
    SELECT *, row_number() OVER (
        PARTITION BY report_date ORDER BY liquidity_ratio DESC NULLS LAST, coin_id)::INT AS rank
    FROM ratios QUALIFY rank <= 10
)"""

TREND_AGGREGATES_SQL = f"""
    first(price_usd ORDER BY {HISTORY_ORDER}) AS initial_price,
    last(price_usd ORDER BY {HISTORY_ORDER}) AS current_price,
    avg(price_usd) AS avg_price_period,
    {percent_change("current_price", "initial_price")} AS price_change_pct"""

GOLD_CTES = f"""{LEADERS_CTES},
trends AS (
    SELECT report_date, coin_id, symbol, {TREND_AGGREGATES_SQL}
    FROM (SELECT DISTINCT snapshot_date AS report_date FROM coin_rows)
    JOIN coin_rows ON snapshot_date <= report_date
    GROUP BY report_date, coin_id, symbol
)"""

POLLS_CTES = f"""
polled AS (
    SELECT *, date_trunc('second', make_timestamp(epoch_us(polled_at))) AS poll,
           row_number() OVER (
               PARTITION BY poll ORDER BY {finite_or_null("market_cap")} DESC NULLS LAST, quote_id) AS market_rank
    FROM market_quotes
)"""

_RAW_FILE_DATE = path_date("path", r"^raw/(\d{4})/(\d\d)/(\d\d)/[^/]*\.json$")

RAW_RECORDS_CTES = f"""
files AS (
    SELECT path, landed_at, {_RAW_FILE_DATE} AS snapshot_date,
           CASE WHEN json_valid(body) THEN body ELSE 'null' END::JSON AS document,
           json_type(document) = 'ARRAY'
               AND list_has_all(['OBJECT'], json_type(document, '$[*]')) AS is_readable,
           CASE WHEN is_readable THEN json_extract(document, '$[*]') END AS items
    FROM bronze_files
),
raw_records AS (
    SELECT path AS source_file, snapshot_date, unnest(items) AS record,
           generate_subscripts(items, 1)::INT AS record_no
    FROM files WHERE snapshot_date IS NOT NULL
),
records AS (
    SELECT *, record ->> 'id' AS coin_id, record ->> 'symbol' AS symbol, record ->> 'name' AS name,
           {_parse_metric_sql("current_price")} AS price_usd,
           {_parse_metric_sql("market_cap")} AS market_cap_usd,
           {_parse_metric_sql("total_volume")} AS volume_24h,
           CASE WHEN coin_id IS NULL THEN 'missing_id'
                WHEN (record ->> 'current_price') IS NOT NULL AND price_usd IS NULL THEN 'bad_price'
                WHEN (record ->> 'market_cap') IS NOT NULL AND market_cap_usd IS NULL THEN 'bad_market_cap'
                WHEN (record ->> 'total_volume') IS NOT NULL AND volume_24h IS NULL THEN 'bad_volume'
           END AS reason
    FROM raw_records
),
valid_records AS (SELECT * REPLACE ({FINITE_METRICS_SQL}) FROM records WHERE reason IS NULL)"""

REVISIONS_CTES = """
last_revisions AS (
    SELECT * FROM price_revisions WHERE coin_id IS NOT NULL AND snapshot_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, snapshot_date ORDER BY revised_at DESC, revision_id DESC) = 1
),
applied AS (
    SELECT coin_id, snapshot_date, r.symbol, r.name, r.price_usd, r.market_cap_usd, r.volume_24h,
           r.revised_at AS version_at, if(d.processed_at IS NULL, 'inserted', 'updated') AS outcome
    FROM last_revisions r LEFT JOIN stored_daily d USING (coin_id, snapshot_date)
    WHERE d.processed_at IS NULL OR r.revised_at >= d.processed_at
),
revised AS (
    SELECT * FROM applied
    UNION ALL
    SELECT coin_id, snapshot_date, symbol, name, price_usd, market_cap_usd, volume_24h, processed_at, 'kept'
    FROM stored_daily ANTI JOIN applied USING (coin_id, snapshot_date)
)"""

TICKS_CTES = """
distinct_ticks AS (SELECT DISTINCT *, epoch_us(received_at) - epoch_us(quoted_at) AS delay FROM price_ticks),
priced_ticks AS (
    SELECT * FROM distinct_ticks WHERE coin_id IS NOT NULL AND isfinite(price_usd) AND price_usd > 0
),
counted AS (SELECT * FROM priced_ticks WHERE delay BETWEEN 0 AND 3600000000)"""
