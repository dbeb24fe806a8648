"""DuckDB reference SQL for the bronze queries."""

from coinstrata.queries.shared_sql import POLLS_CTES, RAW_RECORDS_CTES

INGEST_TOP_COINS = f"""
WITH {POLLS_CTES}
SELECT strftime(poll, 'raw/%Y/%m/%d/top_100_crypto_%H%M%S.json') AS path, market_rank::INT AS record_no,
       id, symbol, name, current_price, market_cap, total_volume
FROM polled WHERE market_rank <= 100"""

INGEST_WHOLE_MARKET = f"""
WITH {POLLS_CTES}
SELECT strftime(poll, 'raw/%Y/%m/%d/top_100_crypto_%H%M%S')
           || if(market_rank > 100, printf('_%07d', (market_rank + 99) // 100), '') || '.json' AS path,
       ((market_rank - 1) % 100 + 1)::INT AS record_no, id, symbol, name, current_price, market_cap, total_volume
FROM polled"""

INGEST_ALL_PAGES = f"""
WITH {POLLS_CTES}
SELECT quote_id, polled_at, id, market_cap, market_rank,
       (market_rank + 99) // 100 AS page, (market_rank - 100 * (page - 1))::INT AS record_no
FROM polled"""

BRONZE_SCHEMA_DRIFT = f"""
WITH {RAW_RECORDS_CTES},
fields AS (SELECT snapshot_date, unnest(map_entries(record::MAP(VARCHAR, JSON))) AS field FROM raw_records),
seen AS (
    SELECT snapshot_date, field.key AS field_name, count(*) AS record_count,
           CASE WHEN json_type(field.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN json_type(field.value) = 'VARCHAR' THEN 'string'
                ELSE lower(coalesce(json_type(field.value), 'null')) END AS json_type
    FROM fields GROUP BY ALL
)
SELECT snapshot_date, field_name, json_type, record_count, record_count / total AS record_share,
       min(snapshot_date) OVER (PARTITION BY field_name, json_type) AS first_date,
       field_name IN ('id', 'symbol', 'name', 'current_price', 'market_cap', 'total_volume') AS is_declared
FROM seen JOIN (SELECT snapshot_date, count(*) AS total FROM raw_records GROUP BY ALL) USING (snapshot_date)"""

BRONZE_QUARANTINE = f"""
WITH {RAW_RECORDS_CTES},
verdicts AS (
    SELECT path, 0 AS record_no,
           CASE WHEN snapshot_date IS NULL THEN 'bad_path' WHEN NOT is_readable THEN 'unreadable'
                WHEN len(items) = 0 THEN 'empty' END AS reason,
           NULL::VARCHAR AS coin_id
    FROM files
    UNION ALL
    SELECT source_file, record_no, reason, coin_id FROM records
)
SELECT * FROM verdicts WHERE reason IS NOT NULL"""
