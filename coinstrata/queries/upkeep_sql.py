"""DuckDB SQL equivalents of the ``upkeep`` queries."""

from coinstrata.queries.shared_sql import (
    HISTORY_CTES,
    HISTORY_ORDER,
    LEADERS_CTES,
    RAW_RECORDS_CTES,
    descending,
    finite_or_null,
)

LAKE_CATCH_UP = f"""
WITH {HISTORY_CTES}, {RAW_RECORDS_CTES},
versions AS (
    SELECT coin_id, snapshot_date, symbol, price_usd, market_cap_usd, processed_at AS version_at, 1 AS origin,
           source_file, record_no::BIGINT AS sequence_no
    FROM history
    UNION ALL
    SELECT coin_id, snapshot_date, symbol, price_usd, market_cap_usd, landed_at, 2, source_file, record_no
    FROM records JOIN bronze_files ON path = source_file
    UNION ALL
    SELECT coin_id, snapshot_date, symbol, price_usd, market_cap_usd, revised_at, 3, NULL, revision_id
    FROM price_revisions
),
winners AS (
    SELECT coin_id, snapshot_date, symbol, {finite_or_null("price_usd")} AS price, {finite_or_null("market_cap_usd")} AS cap
    FROM versions WHERE coin_id IS NOT NULL AND snapshot_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, snapshot_date ORDER BY {descending("version_at, origin, source_file, sequence_no")}) = 1
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY cap DESC NULLS LAST, coin_id) AS place FROM winners
)
SELECT report_date, coin_id, symbol, first(price ORDER BY snapshot_date) AS initial_price,
       last(price ORDER BY snapshot_date) AS current_price, avg(price) AS avg_price_period,
       (min(place) FILTER (snapshot_date = report_date AND cap IS NOT NULL AND place <= 10))::INT AS leader_rank
FROM (SELECT DISTINCT snapshot_date AS report_date FROM winners) JOIN placed ON snapshot_date <= report_date
GROUP BY report_date, coin_id, symbol"""

SILVER_SCHEMA_EVOLUTION = rf"""
WITH {HISTORY_CTES}, {RAW_RECORDS_CTES}
SELECT DISTINCT processed_at, source_file, record_no, snapshot_date, coin_id, price_usd FROM history
UNION ALL BY NAME
SELECT landed_at AS processed_at, source_file, record_no, snapshot_date, coin_id, price_usd,
       CASE WHEN regexp_full_match(
                record ->> 'circulating_supply', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?|NaN|-?Infinity')
            THEN TRY_CAST(record ->> 'circulating_supply' AS DOUBLE) END AS circulating_supply,
       CASE WHEN json_type(record, 'verified') = 'BOOLEAN' THEN (record ->> 'verified') = 'true' END AS verified,
       CASE WHEN regexp_full_match(upper(record ->> 'last_updated'), '[\d-]{{10}}T[\d:]{{8}}(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN TRY_CAST(upper(record ->> 'last_updated') AS TIMESTAMPTZ) END AS last_updated,
       CASE WHEN json_type(record, '$.platform.id') = 'VARCHAR' THEN record ->> '$.platform.id' END AS platform_id,
       CASE WHEN json_type(record, 'tags') = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(record, '$.tags[*]'))
            THEN coalesce(array_to_string(record ->> '$.tags[*]', ','), '') END AS tags
FROM records JOIN bronze_files ON path = source_file
WHERE source_file NOT IN (SELECT source_file FROM silver_prices)"""

GOLD_ROW_LINEAGE = f"""
WITH {LEADERS_CTES},
places AS (
    SELECT 'market_leaders' AS table_name, report_date AS snapshot_date, coin_id FROM leaders
    UNION ALL SELECT 'liquidity_analysis', report_date, coin_id FROM liquidity
),
origins AS (
    SELECT table_name, coin_id, symbol, source_file, true AS is_last
    FROM places JOIN daily USING (coin_id, snapshot_date) WHERE snapshot_date = (SELECT max(snapshot_date) FROM history)
    UNION ALL
    SELECT 'coin_trends', coin_id, symbol, source_file,
           row_number() OVER (PARTITION BY coin_id, symbol ORDER BY {descending(HISTORY_ORDER)}) = 1
    FROM coin_rows
)
SELECT table_name, (SELECT max(snapshot_date) FROM history) AS report_date, coin_id, symbol, source_file,
       count(*) AS row_count, bool_or(is_last) AS is_latest,
       CASE WHEN object_key IS NULL THEN 'missing' WHEN storage_class = 'archive' THEN 'archived' ELSE 'online' END
           AS file_status
FROM origins LEFT JOIN store_objects ON object_key = source_file
GROUP BY table_name, coin_id, symbol, source_file, file_status"""
