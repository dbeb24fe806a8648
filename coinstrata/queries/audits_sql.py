"""DuckDB reference SQL for the audit queries."""

from coinstrata.queries.shared_sql import (
    CLOSES_CTES,
    FINITE_METRICS_SQL,
    HISTORY_CTES,
    POLLS_CTES,
    RAW_RECORDS_CTES,
    REVISIONS_CTES,
    TICKS_CTES,
    TREND_AGGREGATES_SQL,
    path_date,
    utc_date,
)

_BRONZE_DATE = path_date("object_key", r"^raw/(\d{4})/(\d\d)/(\d\d)/")
_SILVER_DATE = path_date(
    "object_key", r"^silver/prices/year=(\d{4})/month=(\d\d)/day=(\d\d)/"
)
_GOLD_DATE = path_date("object_key", r"^gold/[^/]+/report_date=(\d{4})-(\d\d)-(\d\d)/")

LAYER_FILE_AUDIT = f"""
WITH classified AS (
    SELECT *,
           CASE WHEN starts_with(object_key, 'raw/') THEN 'bronze'
                WHEN starts_with(object_key, 'silver/prices/') THEN 'silver'
                WHEN regexp_matches(object_key, '^gold/(market_leaders|liquidity_analysis|coin_trends)/')
                    THEN split_part(object_key, '/', 2)
                ELSE 'other' END AS dataset,
           if(dataset = 'other', NULL, coalesce({_BRONZE_DATE}, {_SILVER_DATE}, {_GOLD_DATE})) AS partition_date
    FROM store_objects
)
SELECT dataset, partition_date, count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes,
       max(size_bytes) AS largest_bytes, count(*) FILTER (size_bytes = 0) AS empty_count,
       max(modified_at) AS last_modified_at
FROM classified GROUP BY ALL"""

CATALOG_PARTITION_DRIFT = f"""
WITH stored AS (
    SELECT split_part(object_key, '/', 2) AS table_name, {_GOLD_DATE} AS report_date, size_bytes
    FROM store_objects
    WHERE report_date IS NOT NULL AND ends_with(object_key, '.parquet') AND len(split(object_key, '/')) = 4
)
SELECT table_name, report_date,
       CASE WHEN count(c.table_name) = 0 THEN 'unregistered'
            WHEN count(size_bytes) = 0 THEN 'dangling' ELSE 'ok' END AS status,
       count(size_bytes) AS file_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       max(registered_at) AS registered_at
FROM stored FULL JOIN catalog_partitions c USING (table_name, report_date)
GROUP BY 1, 2"""

FILE_LOAD_LINEAGE = """
WITH traced AS (
    SELECT coalesce(object_key, source_file) AS path, max(size_bytes) AS size_bytes,
           count(source_file) AS row_count, count(DISTINCT processed_at) AS load_count,
           count(DISTINCT record_no) AS record_count, min(processed_at) AS first_loaded_at,
           count(coin_id) AS coin_rows
    FROM (SELECT * FROM store_objects WHERE starts_with(object_key, 'raw/') AND ends_with(object_key, '.json'))
    FULL JOIN silver_prices ON source_file = object_key
    GROUP BY 1
)
SELECT * EXCLUDE (coin_rows),
       CASE WHEN row_count = 0 THEN 'not_loaded' WHEN size_bytes IS NULL THEN 'source_missing'
            WHEN coin_rows = 0 THEN 'no_coins' WHEN load_count > 1 THEN 'loaded_repeatedly'
            ELSE 'loaded_once' END AS status
FROM traced"""

STORAGE_ARCHIVE_PLAN = r"""
SELECT object_key, replace(split_part(object_key, '/', 1), 'raw', 'bronze') AS layer, size_bytes,
       ((epoch_us(now) - epoch_us(modified_at)) // 86400000000)::INT AS age_days
FROM (SELECT *, max(modified_at) OVER () AS now FROM store_objects)
WHERE regexp_matches(object_key, '^(raw|silver|gold)/') AND regexp_matches(object_key, '\.(json|parquet)$')
  AND NOT regexp_matches(object_key, '/[_.]') AND age_days >= 30 AND storage_class IS DISTINCT FROM 'archive'"""

_TABLE_FILES = f"""
table_files AS (
    SELECT *, if(starts_with(object_key, 'silver/'), 'silver', split_part(object_key, '/', 2)) AS dataset,
           coalesce({_SILVER_DATE}, {_GOLD_DATE}) AS partition_date
    FROM store_objects
    WHERE ends_with(object_key, '.parquet') AND NOT regexp_matches(object_key, '/[_.]')
      AND partition_date IS NOT NULL AND dataset IN ('silver', 'market_leaders', 'liquidity_analysis', 'coin_trends')
)"""

STORAGE_COMPACTION_PLAN = f"""
WITH {_TABLE_FILES}
SELECT dataset, partition_date, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       greatest(ceil(total_bytes / 134217728), 1)::BIGINT AS target_file_count
FROM table_files GROUP BY 1, 2 HAVING file_count >= 2 * target_file_count"""

STORAGE_LEFTOVERS = """
WITH listed AS (
    SELECT *, max(modified_at) OVER () AS now,
           regexp_extract(object_key, '^(.*/)?_staging/[^/]+/rewrite-[^/]+/') AS stage
    FROM store_objects
)
SELECT object_key,
       CASE WHEN stage || '_READY' IN (SELECT object_key FROM listed WHERE stage != '')
                 AND stage || '_PUBLISHED' NOT IN (SELECT object_key FROM listed) THEN NULL
            WHEN stage != '' THEN 'dead_stage'
            WHEN len([folder FOR folder IN split(object_key, '/')[:-2]
                      IF folder = '_temporary' OR folder LIKE '.staging-%' OR folder LIKE '.spark-staging-%']) > 0
                THEN 'stopped_write'
            WHEN object_key LIKE '%.tmp' OR object_key LIKE '%.draft' THEN 'stopped_upload' END AS kind,
       size_bytes, ((epoch_us(now) - epoch_us(modified_at)) // 86400000000)::INT AS age_days
FROM listed
WHERE kind IS NOT NULL AND age_days >= 1"""

LAYER_STAGE_LAGS = f"""
WITH data_files AS (
    SELECT split_part(object_key, '/', 1) AS layer, split_part(object_key, '/', 2) AS table_name, modified_at,
           coalesce({_BRONZE_DATE}, {_SILVER_DATE}, {_GOLD_DATE}) AS snapshot_date
    FROM store_objects
    WHERE (object_key LIKE '%.json' OR object_key LIKE '%.parquet') AND NOT regexp_matches(object_key, '/[_.]')
      AND (layer != 'gold' OR table_name IN ('market_leaders', 'liquidity_analysis', 'coin_trends'))
)
SELECT snapshot_date, min(modified_at) FILTER (layer = 'raw') AS landed_at,
       min(modified_at) FILTER (layer = 'silver') AS loaded_at,
       if(count(DISTINCT table_name) FILTER (layer = 'gold') = 3, max(modified_at) FILTER (layer = 'gold'), NULL)
           AS published_at,
       (epoch_us(loaded_at) - epoch_us(landed_at)) / 6e7 AS minutes_to_load,
       (epoch_us(published_at) - epoch_us(loaded_at)) / 6e7 AS minutes_to_publish
FROM data_files WHERE snapshot_date IS NOT NULL GROUP BY snapshot_date"""

GOLD_REBUILD_PLAN = f"""
WITH {HISTORY_CTES}, {_TABLE_FILES},
loads AS (SELECT DISTINCT snapshot_date, processed_at FROM coin_rows),
due AS (
    SELECT DISTINCT unnest(['market_leaders', 'liquidity_analysis', 'coin_trends']) AS table_name,
           snapshot_date AS report_date
    FROM loads
)
SELECT table_name, report_date, max(processed_at) AS loaded_at, max(written_at) AS published_at,
       CASE WHEN published_at IS NULL THEN 'missing' WHEN published_at < loaded_at THEN 'stale' END AS reason
FROM due
JOIN loads ON snapshot_date = report_date OR (table_name = 'coin_trends' AND snapshot_date < report_date)
LEFT JOIN (SELECT dataset, partition_date, max(modified_at) AS written_at FROM table_files GROUP BY ALL)
  ON dataset = table_name AND partition_date = report_date
GROUP BY 1, 2 HAVING reason IS NOT NULL"""

LAYER_DAILY_COUNTS = f"""
WITH {HISTORY_CTES}, {RAW_RECORDS_CTES},
bronze AS (
    SELECT snapshot_date, count(*) AS file_count, count(*) FILTER (NOT is_readable) AS unreadable,
           sum(len(items))::BIGINT AS record_count
    FROM files GROUP BY ALL
),
silver AS (SELECT snapshot_date, count(*) AS row_count, count(DISTINCT coin_id) AS coins FROM history GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM (SELECT snapshot_date FROM bronze UNION SELECT snapshot_date FROM silver)
)
SELECT snapshot_date, coalesce(file_count, 0) AS bronze_file_count, coalesce(unreadable, 0) AS unreadable_files,
       coalesce(record_count, 0) AS bronze_records, coalesce(row_count, 0) AS silver_rows,
       coalesce(coins, 0) AS silver_coins,
       CASE WHEN silver_rows > 0 THEN 'loaded' WHEN bronze_records > 0 THEN 'waiting' ELSE 'empty' END AS status
FROM calendar LEFT JOIN bronze USING (snapshot_date) LEFT JOIN silver USING (snapshot_date)"""

LAYER_FRESHNESS = """
WITH times AS (
    SELECT 'market_quotes' AS table_name, polled_at AS updated_at FROM market_quotes
    UNION SELECT 'bronze_files', landed_at FROM bronze_files
    UNION SELECT 'silver_prices', processed_at FROM silver_prices
    UNION SELECT 'price_ticks', received_at FROM price_ticks
),
gaps AS (
    SELECT *, epoch_us(updated_at) AS micros, (max(micros) OVER () - micros) / 3.6e9 AS age,
           (micros - lag(micros) OVER (PARTITION BY table_name ORDER BY updated_at)) / 3.6e9 AS gap
    FROM times
)
SELECT table_name, max(updated_at) AS newest_at, min(age) AS age_hours, age_hours < 24 AS is_fresh,
       count(*) FILTER (gap >= 24) AS breach_count, max(gap) AS longest_gap_hours
FROM gaps GROUP BY table_name"""

POLL_QUALITY = f"""
WITH {POLLS_CTES},
aged AS (SELECT *, (epoch_us(polled_at) - epoch_us(last_updated)) / 3600000000 AS age_hours FROM polled)
SELECT timezone('UTC', poll) AS poll_at, count(*) AS quote_count, count(*) - count(id) AS missing_id_count,
       count(id) - count(DISTINCT id) AS repeated_id_count,
       count(*) - count(*) FILTER (isfinite(market_cap)) AS missing_cap_count,
       count(*) - count(last_updated) AS undated_count, count(*) FILTER (age_hours > 1) AS stale_count,
       max(age_hours) AS oldest_quote_hours
FROM aged GROUP BY poll"""

REVISION_OUTCOMES = f"""
WITH {HISTORY_CTES}, {REVISIONS_CTES}
SELECT {utc_date("r.revised_at")} AS revised_date,
       CASE WHEN r.coin_id IS NULL OR r.snapshot_date IS NULL THEN 'missing_key'
            WHEN l.revision_id IS NULL THEN 'superseded'
            ELSE coalesce(a.outcome, 'stale') END AS outcome,
       count(DISTINCT r.revision_id) AS revision_count, count(*) AS delivery_count
FROM price_revisions r
LEFT JOIN last_revisions l ON l.revision_id = r.revision_id
LEFT JOIN applied a ON a.coin_id = r.coin_id AND a.snapshot_date = r.snapshot_date
GROUP BY 1, 2"""

SILVER_QUALITY_METRICS = f"""
WITH {HISTORY_CTES},
checks AS (
    SELECT snapshot_date, count(*) AS total_rows,
           count(*) - count(coin_id) AS null_coin_id, count(*) - count(symbol) AS null_symbol,
           count(*) - count(price_usd) AS missing_price, count(*) - count(market_cap_usd) AS missing_market_cap,
           count(*) - count(volume_24h) AS missing_volume, count(*) FILTER (price_usd <= 0) AS nonpositive_price,
           count(*) FILTER (market_cap_usd <= 0) AS nonpositive_market_cap,
           count(*) FILTER (volume_24h < 0) AS negative_volume,
           count(coin_id) - count(DISTINCT coin_id) AS duplicate_coin
    FROM (SELECT * REPLACE ({FINITE_METRICS_SQL}) FROM history) GROUP BY snapshot_date
)
SELECT snapshot_date, check_name, failed_rows, total_rows, failed_rows / total_rows AS failed_share
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (snapshot_date, total_rows)) INTO NAME check_name VALUE failed_rows)"""

SILVER_QUALITY_ALERTS = f"""
SELECT snapshot_date, check_name, failed_rows, failed_share, median(failed_share) OVER earlier AS usual_share
FROM ({SILVER_QUALITY_METRICS})
WINDOW earlier AS (PARTITION BY check_name ORDER BY snapshot_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 3 AND failed_share > 2 * usual_share + greatest(0.01, 1 / sqrt(total_rows))"""

COIN_COVERAGE_GAPS = f"""
WITH {HISTORY_CTES},
attendance AS (
    SELECT c.coin_id, loaded.snapshot_date, d.coin_id IS NULL AS is_absent,
           count(d.coin_id) OVER (PARTITION BY c.coin_id ORDER BY loaded.snapshot_date) AS times_seen
    FROM (SELECT coin_id, min(snapshot_date) AS first_date FROM daily GROUP BY coin_id) c
    JOIN (SELECT DISTINCT snapshot_date FROM daily) loaded ON loaded.snapshot_date >= first_date
    LEFT JOIN daily d ON d.coin_id = c.coin_id AND d.snapshot_date = loaded.snapshot_date
)
SELECT coin_id, min(snapshot_date) AS gap_start, max(snapshot_date) AS gap_end, count(*)::INT AS missed_dates,
       gap_end = (SELECT max(snapshot_date) FROM daily) AS is_open
FROM attendance WHERE is_absent GROUP BY coin_id, times_seen"""

PRICE_SPIKE_CHECK = f"""
WITH {CLOSES_CTES}
SELECT c.coin_id, c.snapshot_date, c.close_usd, median(n.close_usd) AS local_median,
       count(*)::INT AS close_count, c.close_usd / local_median AS ratio
FROM closes c JOIN closes n ON n.coin_id = c.coin_id AND abs(n.snapshot_date - c.snapshot_date) <= 3
GROUP BY c.coin_id, c.snapshot_date, c.close_usd
HAVING close_count >= 3 AND (ratio > 5 OR ratio < 0.2)"""

SYMBOL_HISTORY = f"""
WITH {HISTORY_CTES},
marked AS (
    SELECT *, row_number() OVER w = 1 OR symbol IS DISTINCT FROM lag(symbol) OVER w
              OR name IS DISTINCT FROM lag(name) OVER w AS is_start
    FROM daily WINDOW w AS (PARTITION BY coin_id ORDER BY snapshot_date)
),
numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY coin_id ORDER BY snapshot_date)::INT AS version_no FROM marked
)
SELECT coin_id, version_no, symbol, name, min(snapshot_date) AS valid_from,
       lead(min(snapshot_date)) OVER (PARTITION BY coin_id ORDER BY version_no) AS valid_to,
       count(*)::INT AS dates_seen
FROM numbered GROUP BY coin_id, version_no, symbol, name"""

SYMBOL_FAMILIES = """
WITH RECURSIVE
uses AS (SELECT DISTINCT coin_id, symbol FROM silver_prices WHERE coin_id IS NOT NULL),
reach(coin_id, relative) AS (
    SELECT coin_id, coin_id FROM uses
    UNION
    SELECT reach.coin_id, b.coin_id FROM reach JOIN uses a ON a.coin_id = relative JOIN uses b USING (symbol)
),
members AS (SELECT coin_id, min(relative) AS family_id FROM reach GROUP BY coin_id),
sizes AS (
    SELECT family_id, count(DISTINCT coin_id) AS coin_count, count(DISTINCT symbol) AS symbol_count
    FROM members JOIN uses USING (coin_id) GROUP BY family_id
)
SELECT coin_id, family_id, coin_count, symbol_count FROM members JOIN sizes USING (family_id)"""

TRENDS_CLEANING_IMPACT = f"""
WITH {HISTORY_CTES},
variants AS (
    SELECT 'raw' AS variant, * FROM coin_rows
    UNION ALL SELECT 'daily', * FROM daily
    UNION ALL SELECT 'zero_filled', * REPLACE (coalesce(price_usd, 0) AS price_usd) FROM daily
)
SELECT variant, coin_id, symbol, count(*) AS row_count, {TREND_AGGREGATES_SQL}
FROM variants GROUP BY variant, coin_id, symbol"""

SNAPSHOT_TICK_RECONCILIATION = f"""
WITH {CLOSES_CTES}, {TICKS_CTES}
SELECT c.coin_id, snapshot_date, close_usd, tick_id, quoted_at, t.price_usd AS tick_price,
       close_usd / tick_price AS price_ratio
FROM closes c LEFT JOIN priced_ticks t
  ON t.coin_id = c.coin_id AND quoted_at <= processed_at
 AND epoch_us(quoted_at) >= epoch_us(processed_at) - 86400000000
QUALIFY row_number() OVER (PARTITION BY c.coin_id, snapshot_date ORDER BY quoted_at DESC, tick_id DESC) = 1"""
