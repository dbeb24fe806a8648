"""Explicit schemas, used to avoid schema inference on read and silent schema drift when a feed changes.

Schemas of partitioned tables omit the date partition column, which the table adds.
"""

GOLD_TABLES = ("market_leaders", "liquidity_analysis", "coin_trends")
METRIC_COLUMNS = ("price_usd", "market_cap_usd", "volume_24h")
RECORD_COLUMNS = ("symbol", "name", *METRIC_COLUMNS)

_METRIC_FIELDS = "price_usd double, market_cap_usd double, volume_24h double"
_RECORD_FIELDS = f"coin_id string, symbol string, name string, {_METRIC_FIELDS}"

# Inputs
MARKET_QUOTES = (
    "quote_id bigint, polled_at timestamp, id string, symbol string, name string, "
    "current_price double, market_cap double, total_volume double, last_updated timestamp"
)
RAW_FILES = "path string, landed_at timestamp, body string"
SWEPT_FILES = "path string, size_bytes bigint"
PRICE_REVISIONS = (
    f"revision_id bigint, snapshot_date date, {_RECORD_FIELDS}, revised_at timestamp"
)
PRICE_TICKS = f"tick_id bigint, coin_id string, symbol string, {_METRIC_FIELDS}, quoted_at timestamp, received_at timestamp"
STORE_OBJECTS = (
    "object_key string, size_bytes bigint, modified_at timestamp, storage_class string"
)
CATALOG_PARTITIONS = "table_name string, report_date date, registered_at timestamp"

# Silver
PRICES = f"{_RECORD_FIELDS}, processed_at timestamp, source_file string, record_no int"
DAILY_LATEST = (
    f"{_RECORD_FIELDS}, processed_at timestamp, copies bigint, observations bigint"
)
_VERSION_FIELDS = f"{_RECORD_FIELDS}, version_at timestamp, origin string, source_file string, sequence_no bigint"
DAILY_PRICES = f"{_VERSION_FIELDS}, was_loaded boolean"
PRICE_VERSIONS = f"{_VERSION_FIELDS}, snapshot_date date"
LAST_VOLUMES = "coin_id string, volume_24h double, snapshot_date date, processed_at timestamp, source_file string, record_no int"
LAST_CLOSES = "coin_id string, snapshot_date date, close_usd double"
RECENT_SNAPSHOTS = f"coin_id string, snapshot_date date, {_METRIC_FIELDS}"

# Gold
MARKET_LEADERS = (
    "coin_id string, symbol string, price_usd double, market_cap_usd double"
)
LIQUIDITY_ANALYSIS = "coin_id string, symbol string, liquidity_ratio double"
COIN_TRENDS = (
    "coin_id string, symbol string, initial_price double, current_price double, "
    "avg_price_period double, price_change_pct double"
)
_ORDERED_PRICE_STRUCT = "struct<snapshot_date: date, processed_at: timestamp, source_file: string, record_no: int, price: double>"
TREND_SUMMARIES = (
    f"coin_id string, symbol string, first_quote {_ORDERED_PRICE_STRUCT}, last_quote {_ORDERED_PRICE_STRUCT}, "
    "price_sum double, price_count bigint, row_count bigint"
)

# Models
OUTLOOK = "coin_id string, close_usd double, predicted_return double, predicted_price double, up_probability double"
ANOMALY_MODEL = "move string, centre double, spread double"

# Quarantine and monitoring
REJECTED_RECORDS = (
    "path string, record_no int, reason string, coin_id string, content string"
)
REJECTED_REVISIONS = f"{PRICE_REVISIONS}, reason string"
REJECTED_TICKS = f"{PRICE_TICKS}, reason string"
QUALITY_METRICS = (
    "check_name string, failed_rows bigint, total_rows bigint, failed_share double"
)
GOLD_LINEAGE = (
    "table_name string, coin_id string, symbol string, source_file string, row_count bigint, is_latest boolean, "
    "file_status string"
)
COLUMN_STATS = (
    "column_name string, data_type string, row_count bigint, null_count bigint, nonfinite_count bigint, "
    "distinct_estimate bigint, min_value double, max_value double"
)
ANOMALY_SCORES = (
    "coin_id string, price_move double, cap_move double, volume_move double, supply_move double, "
    "anomaly_score double, main_cause string, is_anomaly boolean"
)

# Tables maintained by the tick streaming jobs
HOURLY_CANDLES = (
    "coin_id string, hour_start timestamp, open_usd double, high_usd double, low_usd double, "
    "close_usd double, tick_count bigint"
)
SLIDING_STATS = (
    "coin_id string, window_start timestamp, tick_count bigint, avg_price double, min_price double, "
    "max_price double, avg_liquidity_ratio double"
)
FEED_AUDIT = (
    "hour_start timestamp, delivery_count bigint, repeat_count bigint, undated_count bigint, "
    "early_count bigint, on_time_count bigint, late_count bigint, max_delay_seconds double"
)
FEED_BURSTS = (
    "coin_id string, slot_start timestamp, first_quoted_at timestamp, last_quoted_at timestamp, "
    "tick_count bigint, first_price double, last_price double"
)
FEED_SPANS = "coin_id string, first_quoted_at timestamp, last_quoted_at timestamp"
STANDINGS = f"{MARKET_LEADERS}, quoted_at timestamp, tick_id bigint"
LIVE_LEADERS = f"rank int, {MARKET_LEADERS}"
LIVE_TRENDS = (
    "coin_id string, symbol string, initial_price double, current_price double, "
    "avg_price_period double, tick_count bigint, price_change_pct double"
)
PRICE_ALERTS = (
    "coin_id string, direction string, tick_id bigint, quoted_at timestamp, price_usd double, "
    "base_price double"
)
