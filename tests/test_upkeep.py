"""Tests for lake catch-up, replication, schema evolution and column stats. Raw files are synthetic, some corrupt."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from coinstrata import Lake
from coinstrata.errors import SchemaError, VerificationError
from coinstrata.operators.records import AddedField
from coinstrata.plans import (
    catch_up,
    dashboard,
    gold,
    governance,
    maintenance,
    replication,
    silver,
)
from coinstrata.queries import upkeep
from coinstrata.queries.shared_sql import HISTORY_CTES, RAW_RECORDS_CTES
from coinstrata.sources import files
from coinstrata.sources.scratch import create_local_df
from tests.builders import (
    INFINITY,
    NAN,
    at,
    data_files,
    day,
    history,
    local_path,
    price,
    raw_files,
    raw_path,
    revision,
    revisions,
)
from tests.compare import assert_same_rows, to_sorted_rows, run_sql


def list_relative_data_files(lake: Lake) -> set[Path]:
    return {file.relative_to(local_path(lake.root)) for file in data_files(lake.root)}


def test_catch_up_and_gold_rerun_are_idempotent(spark, lake):
    lake.prices.append(
        history(spark, price("a", 1, 1.0), price("a", 1, 2.0), price("a", 2, 3.0))
    )
    record = {"id": "a", "symbol": "a", "current_price": "9", "market_cap": 5}
    pending_files_df = raw_files(spark, {raw_path(3): [record, {}], raw_path(4): "["})
    revisions_df = revisions(
        spark, revision("a", 2, 4.0, at(2)), revision(None, 2, 5.0, at(2))
    )
    assert catch_up.catch_up(lake, revisions_df, pending_files_df).published == [
        day(1),
        day(2),
        day(3),
    ]
    expected = [
        (day(n), "a", "a", 2.0, last, mean, 1)
        for n, last, mean in ((1, 2.0, 2.0), (2, 4.0, 3.0), (3, 9.0, 5.0))
    ]
    assert to_sorted_rows(dashboard.read_trends_with_ranks(lake.catalog)) == expected
    assert (
        lake.rejected_records.read().count(),
        lake.rejected_revisions.read().count(),
    ) == (2, 1)

    files_before = data_files(lake.root)
    catch_up.catch_up(lake, revisions_df, pending_files_df)
    assert data_files(lake.root) == files_before
    gold.publish_day(lake, day(3))
    assert to_sorted_rows(dashboard.read_trends_with_ranks(lake.catalog)) == expected

    report = catch_up.catch_up(
        lake, revisions(spark, revision("a", 2, 7.0, at(5))), pending_files_df
    )
    assert (report.merged, report.published) == ([day(2)], [day(2), day(3)])


def test_gold_reflects_silver_changes_after_catch_up(spark, lake):
    assert catch_up.catch_up(lake, revisions(spark)).merged == []
    lake.prices.append(
        history(
            spark,
            price("a", 1, 1.0),
            price("gone", 1),
            price("a", 2, 2.0),
            price("a", 3, 3.0),
        )
    )
    catch_up.catch_up(lake, revisions(spark, revision("a", 3, 9.0, at(4))))
    lake.prices.replace(history(spark, price("a", 1, 5.0)))
    lake.prices.append(
        history(spark, price("a", 2, 7.0), price("a", 4, 1.0), price("a", 4, 11.0))
    )
    expected = [(day(n), "a", "a", 5.0, 3.0 + 2 * n, 4.0 + n, 1) for n in (1, 2, 3, 4)]

    gold.backfill(lake)
    lake.catalog.repair()
    assert to_sorted_rows(dashboard.read_trends_with_ranks(lake.catalog)) == [
        *expected[:3],
        (day(4), "a", "a", 5.0, 11.0, 6.6, 1),
    ]
    catch_up.catch_up(lake, revisions(spark))
    assert to_sorted_rows(dashboard.read_trends_with_ranks(lake.catalog)) == expected


def test_replication_is_incremental_and_syncs_overwritten_partitions(
    spark, lake, tmp_path
):
    def replicate_and_count_copied() -> list[int]:
        return [
            transfer.files_copied
            for transfer in replication.replicate(lake, replica).values()
        ]

    replica = Lake(spark, str(tmp_path))
    lake.raw.write(
        raw_files(
            spark, {raw_path(1): [{"id": "a"}], raw_path(2): "", "raw/stray.json": "[]"}
        )
    )
    lake.prices.append(history(spark, price("a", 1), price("a", 2)))
    assert replicate_and_count_copied() == [2, 2] and list_relative_data_files(
        replica
    ) == list_relative_data_files(lake)

    lake.raw.write(raw_files(spark, {raw_path(1): [{"id": "b"}]}))
    lake.prices.replace(history(spark, price("b", 2)))
    source_files = data_files(lake.root)
    assert (
        replicate_and_count_copied() == [1, 1] and data_files(lake.root) == source_files
    )
    assert_same_rows(replica.prices.read(), lake.prices.read())
    assert to_sorted_rows(replica.raw.read_all().select("body")) == [
        ("",),
        ('[{"id": "b"}]',),
    ]
    report = replication.replicate(lake, replica)
    assert (
        report["bronze"] == replication.TransferStats(0, 0, 2, 13)
        and report["silver"].files_skipped == 2
    )


def test_copy_is_not_committed_when_verification_fails(tmp_path, monkeypatch):
    monkeypatch.setattr(
        files,
        "_chunks",
        lambda _, path: [b"garbled" if path.endswith(".draft") else b"sent"],
    )
    stores = files.FileStore(f"{tmp_path}/source"), files.FileStore(
        f"{tmp_path}/replica"
    )
    with pytest.raises(VerificationError):
        list(files._copy_files(*stores, [pa.record_batch({"path": ["a.json"]})]))
    assert not (tmp_path / "replica/a.json").exists()


def test_replicated_extract_matches_source_counts(spark, market):
    expected_sql = f"""
        WITH {HISTORY_CTES}, {RAW_RECORDS_CTES},
        items AS (
            SELECT 'bronze' AS layer, snapshot_date, landed_at AS added_at FROM files WHERE snapshot_date IS NOT NULL
            UNION ALL SELECT 'silver', snapshot_date, processed_at FROM history
        )
        SELECT layer, snapshot_date, count(*) AS item_count,
               count(*) FILTER (added_at >= (SELECT max(processed_at) FROM history)) AS added_count
        FROM items GROUP BY ALL"""
    assert_same_rows(
        upkeep.lake_replication(spark, market).drop("checksum"),
        run_sql(market, expected_sql),
    )


def test_added_fields_are_strictly_typed_and_preserved_by_later_jobs(spark, lake):
    valid = {
        "circulating_supply": "1e3",
        "verified": True,
        "last_updated": "2026-03-01T10:00:00+02:00",
    }
    valid |= {"id": "good", "platform": {"id": "chain"}, "tags": ["x", ""]}
    invalid = {
        "circulating_supply": "1d",
        "verified": "true",
        "last_updated": "2026-03-01",
        "Tags": ["x"],
    }
    invalid |= {"id": "bad", "platform": '{"id": "chain"}', "tags": ["x", 1]}
    lake.prices.append(history(spark, price("old", 1)))
    files_before = data_files(lake.root)
    pre_evolution_lake = Lake(spark, lake.root)
    lake.raw.write(
        raw_files(
            spark,
            {
                raw_path(1): [valid],
                raw_path(1, "090000"): [valid, invalid],
                raw_path(2): "<html>",
            },
        )
    )
    reports = [silver.append_with_fields(lake, upkeep.FURTHER_FIELDS) for _ in range(2)]
    assert [(report.rows_written, report.files_rejected) for report in reports] == [
        (2, 1),
        (0, 1),
    ]
    assert files_before < data_files(lake.root)

    def read_added_fields() -> list[tuple]:
        df = (
            lake.prices.read()
            .orderBy("coin_id")
            .select("coin_id", *(field.column for field in upkeep.FURTHER_FIELDS))
        )
        return [tuple(row.values()) for row in df.toArrow().to_pylist()]

    expected = [
        ("bad", *[None] * 5),
        ("good", 1000.0, True, at(1), "chain", ["x", ""]),
        ("old", *[None] * 5),
    ]
    maintenance.compact_prices(pre_evolution_lake)
    assert read_added_fields() == expected
    silver.load_day(pre_evolution_lake, day(1))
    assert read_added_fields() == expected[:2]
    assert gold.publish_day(lake, day(1), ["coin_trends"]) == {"coin_trends": 2}


@pytest.mark.parametrize(
    "field", [("verified", "string"), ("Price_USD", "double"), ("supply", "decimal")]
)
def test_schema_evolution_rejects_incompatible_fields(lake, field):
    lake.prices.widen(upkeep.FURTHER_FIELDS)
    with pytest.raises(SchemaError):
        lake.prices.widen(
            [AddedField("fine", "bigint", "fine"), AddedField(*field, field[0])]
        )
    assert lake.prices.added_fields() == list(upkeep.FURTHER_FIELDS)


def test_column_stats_are_overwritten_per_table(spark, lake):
    timestamp = datetime(1970, 1, 1, 0, 0, 1, 500_000, UTC)
    rows = [
        (NAN, "", timestamp),
        (-INFINITY, "é😀", None),
        (2.0, "É😀", None),
        (2.0, None, None),
        (None, "", None),
    ]
    input_df = create_local_df(
        spark, rows, "figure double, text string, moment timestamp"
    )
    governance.write_column_stats(lake, {"kept": input_df, "changed": input_df})
    governance.write_column_stats(
        lake, {"changed": create_local_df(spark, [], "day date")}
    )
    assert to_sorted_rows(
        spark.sql(f"SELECT * FROM {lake.catalog.database}.column_stats")
    ) == [
        ("day", "date", 0, 0, 0, 0, None, None, "changed"),
        ("figure", "double", 5, 1, 2, 1, 2.0, 2.0, "kept"),
        ("moment", "timestamp", 5, 4, 0, 1, 1.5, 1.5, "kept"),
        ("text", "string", 5, 1, 0, 3, 0.0, 2.0, "kept"),
    ]


def test_approx_distinct_counts_are_within_tolerance(spark, sample_market):
    stats = upkeep.catalog_column_stats(spark, sample_market).collect()
    assert len(stats) == 38
    for row in stats:
        predicate = (
            f"isfinite({row.column_name})" if row.data_type == "double" else "true"
        )
        exact_count_sql = f"SELECT count(DISTINCT {row.column_name}) FROM {row.table_name} WHERE {predicate}"
        assert row.distinct_estimate == pytest.approx(
            to_sorted_rows(run_sql(sample_market, exact_count_sql))[0][0],
            rel=0.05,
            abs=2,
        )
