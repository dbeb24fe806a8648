"""DuckDB SQL equivalents of the silver queries."""

from coinstrata.queries.shared_sql import (
    FINITE_METRICS_SQL,
    HISTORY_CTES,
    HISTORY_ORDER,
    RAW_RECORDS_CTES,
    REVISIONS_CTES,
)

_METRIC_COLUMNS_SQL = "price_usd, market_cap_usd, volume_24h"
_IS_LATEST_RECORD = """row_number() OVER (
    PARTITION BY coin_id, snapshot_date ORDER BY source_file DESC, record_no DESC) = 1"""

BRONZE_TO_SILVER_APPEND = f"""
WITH {RAW_RECORDS_CTES}
SELECT coin_id, symbol, name, {_METRIC_COLUMNS_SQL}, (SELECT max(landed_at) FROM files) AS processed_at,
       year(snapshot_date)::INT AS year, month(snapshot_date)::INT AS month, day(snapshot_date)::INT AS day,
       source_file, record_no
FROM records WHERE snapshot_date = (SELECT max(snapshot_date) FROM files)"""

BRONZE_TO_SILVER_CLEAN = f"""
WITH {RAW_RECORDS_CTES}, {HISTORY_CTES},
today AS (SELECT * FROM valid_records WHERE snapshot_date = (SELECT max(snapshot_date) FROM files)),
new_volumes AS (
    SELECT coin_id, last(volume_24h ORDER BY source_file, record_no) AS new_volume
    FROM today WHERE volume_24h IS NOT NULL GROUP BY coin_id
),
old_volumes AS (
    SELECT coin_id, last(volume_24h ORDER BY {HISTORY_ORDER}) AS old_volume
    FROM coin_rows WHERE volume_24h IS NOT NULL AND snapshot_date < (SELECT max(snapshot_date) FROM files)
    GROUP BY coin_id
)
SELECT coin_id, snapshot_date, symbol, name, coalesce(price_usd, 0) AS price_usd, market_cap_usd,
       coalesce(volume_24h, new_volume, old_volume) AS volume_24h, source_file
FROM today LEFT JOIN new_volumes USING (coin_id) LEFT JOIN old_volumes USING (coin_id)
QUALIFY {_IS_LATEST_RECORD}"""

SILVER_BACKFILL = f"""
WITH {RAW_RECORDS_CTES}, {HISTORY_CTES}
SELECT snapshot_date, coin_id, symbol, name, {_METRIC_COLUMNS_SQL}, source_file
FROM valid_records ANTI JOIN history USING (snapshot_date)
QUALIFY {_IS_LATEST_RECORD}"""

SILVER_LATE_FILE_MERGE = f"""
WITH {RAW_RECORDS_CTES}, {HISTORY_CTES},
rivals AS (
    SELECT snapshot_date, coin_id, symbol, {_METRIC_COLUMNS_SQL}, source_file, record_no, false AS is_new, processed_at
    FROM coin_rows SEMI JOIN files USING (snapshot_date)
    UNION ALL
    SELECT snapshot_date, coin_id, symbol, {FINITE_METRICS_SQL}, source_file, record_no, true, NULL
    FROM records SEMI JOIN history USING (snapshot_date) WHERE coin_id IS NOT NULL
)
SELECT snapshot_date, coin_id, symbol, {_METRIC_COLUMNS_SQL}, source_file,
       CASE WHEN NOT is_new THEN 'kept'
            WHEN min(is_new) OVER (PARTITION BY coin_id, snapshot_date) THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM rivals
QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date
    ORDER BY source_file DESC, record_no DESC, is_new DESC, processed_at DESC) = 1"""

SILVER_UPSERT_REVISIONS = f"WITH {HISTORY_CTES}, {REVISIONS_CTES} SELECT * FROM revised"

_IS_LATEST_VERSION = """row_number() OVER (PARTITION BY coin_id, snapshot_date
    ORDER BY version_at DESC, revision_id DESC NULLS LAST, source_file DESC, record_no DESC) = 1"""

_VERSIONS_CTES = f"""{HISTORY_CTES},
versions AS (
    SELECT * FROM (
        SELECT *, processed_at AS version_at, 'load' AS origin FROM history
        UNION ALL BY NAME
        SELECT *, revised_at AS version_at, 'revision' AS origin FROM price_revisions
    ) WHERE coin_id IS NOT NULL AND snapshot_date IS NOT NULL
),
earlier AS (
    SELECT * FROM versions
    WHERE epoch_us(version_at) <= (SELECT epoch_us(max(processed_at)) FROM history) - 14 * 86400000000
    QUALIFY {_IS_LATEST_VERSION}
)"""

SILVER_TIME_TRAVEL = f"""
WITH {_VERSIONS_CTES}
SELECT coin_id, snapshot_date, symbol, {_METRIC_COLUMNS_SQL}, version_at, origin FROM earlier"""

_CHANGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN o.{column} IS DISTINCT FROM n.{column} THEN '{column}' END"
    for column in ("symbol", "name", "price_usd", "market_cap_usd", "volume_24h")
)

SILVER_VERSION_DIFF = f"""
WITH {_VERSIONS_CTES}, newest AS (SELECT * FROM versions QUALIFY {_IS_LATEST_VERSION})
SELECT coin_id, snapshot_date, if(o.origin IS NULL, 'insert', 'update') AS change_type,
       CASE WHEN o.origin IS NOT NULL THEN concat_ws(',', {_CHANGED_COLUMNS_SQL}) END AS changed_columns,
       o.price_usd AS old_price_usd, n.price_usd AS new_price_usd, n.version_at AS changed_at
FROM newest n LEFT JOIN earlier o USING (coin_id, snapshot_date)
WHERE changed_columns IS DISTINCT FROM ''"""

SILVER_FILL_MISSING = f"""
WITH {HISTORY_CTES}
SELECT d.coin_id, d.snapshot_date, coalesce(d.price_usd, 0) AS price_usd, d.market_cap_usd, v.volume_24h,
       d.price_usd IS NULL AS price_filled, d.volume_24h IS NULL AND v.volume_24h IS NOT NULL AS volume_filled
FROM daily d ASOF LEFT JOIN (SELECT * FROM daily WHERE volume_24h IS NOT NULL) v
  ON v.coin_id = d.coin_id AND v.snapshot_date <= d.snapshot_date"""

SILVER_DEDUPE_BY_TIMESTAMP = f"""
WITH {HISTORY_CTES}
SELECT coin_id, processed_at, snapshot_date, symbol, {_METRIC_COLUMNS_SQL}, source_file,
       count(*) OVER (PARTITION BY coin_id, processed_at) AS copies
FROM history WHERE coin_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY coin_id, processed_at ORDER BY snapshot_date DESC, source_file DESC, record_no DESC) = 1"""

SILVER_DAILY_LATEST = f"""
WITH {HISTORY_CTES},
counts AS (
    SELECT coin_id, snapshot_date, count(*) AS copies, count(DISTINCT (source_file, record_no)) AS observations
    FROM history GROUP BY ALL
)
SELECT coin_id, snapshot_date, symbol, name, {_METRIC_COLUMNS_SQL}, processed_at, copies, observations
FROM stored_daily JOIN counts USING (coin_id, snapshot_date)"""
