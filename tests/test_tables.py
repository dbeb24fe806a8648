from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coinstrata.errors import LakeError, VerificationError
from coinstrata.sources import files
from coinstrata.sources.scratch import (
    materialize,
    materialized,
    scratch_root,
    create_local_df,
)
from coinstrata.sources.snapshots import SnapshotTable
from coinstrata.sources.tables import CalendarPartitionedTable, DatePartitionedTable
from tests.builders import configured, data_files, day, stopping_in_mid_rewrite
from tests.compare import to_sorted_rows


@pytest.fixture(params=[DatePartitionedTable, CalendarPartitionedTable])
def table(request, spark, tmp_path) -> DatePartitionedTable:
    table = request.param(spark, f"{tmp_path}/table", "value int", "row_date")
    table.append(values(spark, (1, 1), (2, 2)))
    return table


def values(spark, *rows: tuple[int, int]):
    return create_local_df(
        spark,
        [(value, day(day_number)) for value, day_number in rows],
        "value int, row_date date",
    )


def add_ten(rows):
    return rows.withColumn("value", F.col("value") + 10)


def test_unwritten_table_is_empty(spark, tmp_path):
    table = DatePartitionedTable(spark, f"{tmp_path}/table", "value int", "row_date")
    assert (table.dates(), table.read().columns, table.read().count()) == (
        [],
        ["value", "row_date"],
        0,
    )


def test_calendar_partition_directories_are_zero_padded(spark, tmp_path):
    CalendarPartitionedTable(
        spark, f"{tmp_path}/table", "value int", "row_date"
    ).append(values(spark, (1, 7)))
    assert (tmp_path / "table/year=2026/month=03/day=07").is_dir()


def test_replace_overwrites_only_affected_partitions(spark, table):
    unaffected_files = table.read_dates([day(1)]).inputFiles()
    assert table.replace(values(spark, (5, 2), (6, 3))) == 2
    assert to_sorted_rows(table.read()) == [(1, day(1)), (5, day(2)), (6, day(3))]
    assert table.read_dates([day(1)]).inputFiles() == unaffected_files


def test_replace_clears_specified_partitions_with_no_new_rows(spark, table):
    assert table.replace(values(spark), [day(2), day(3)]) == 0
    assert to_sorted_rows(table.read()) == [(1, day(1))]
    assert day(3) not in table.dates()


def test_append_new_skips_existing_keys(spark, table):
    df = values(spark, (2, 2), (3, 2))
    assert [table.append_new(df, ["value"], [day(2)]) for _ in range(2)] == [1, 0]


def test_rewrite_transforms_stored_rows_and_cleans_up_staging(table, tmp_path):
    table.rewrite([day(2)], add_ten)
    assert to_sorted_rows(table.read()) == [(1, day(1)), (12, day(2))]
    assert not data_files(f"{tmp_path}/_staging")


def test_rewrite_that_fails_verification_changes_nothing(table, tmp_path):
    def fail_verification(_staged_df):
        raise VerificationError("no")

    files_before = data_files(str(tmp_path))
    with pytest.raises(VerificationError):
        table.rewrite([day(2)], add_ten, fail_verification)
    table.recover()
    assert data_files(str(tmp_path)) == files_before


def test_interrupted_rewrite_reads_consistently_and_recovers_on_next_write(table):
    digests_before = table.digests()
    with stopping_in_mid_rewrite(table):
        table.rewrite([day(2)], add_ten)
    assert to_sorted_rows(table.read()) == [(1, day(1)), (12, day(2))]
    assert to_sorted_rows(table.read_dates([day(1)])) == [(1, day(1))]
    assert [table.digests()[day(n)] == digests_before[day(n)] for n in (1, 2)] == [
        True,
        False,
    ]

    table.rewrite([day(2)], add_ten)
    table.recover()
    assert to_sorted_rows(table.read()) == [(1, day(1)), (22, day(2))]


def test_snapshot_table_exposes_only_committed_versions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert (table.version(), table.read().count()) == (None, 0)
    table.publish(spark.range(3), version=7)
    with pytest.raises(Exception, match="disk full"):
        table.publish(
            spark.range(1).select(F.raise_error("disk full").cast("long").alias("id"))
        )
    assert (table.version(), table.read().count()) == (7, 3)


def test_snapshot_table_prunes_only_versions_written_by_same_instance(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").publish(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for _ in range(5):
        table.publish(table.read().union(spark.range(1)))
    assert table.read().count() == 6
    assert sorted(version_dir.name[:2] for version_dir in tmp_path.iterdir()) == [
        "v1",
        "v4",
        "v5",
        "v6",
    ]


def test_materialized_data_is_stored_in_shared_scratch_directory(spark):
    scratch_dir = Path(scratch_root(spark).path.removeprefix("file:"))
    with materialized(spark.range(1).coalesce(1), spark) as df:
        (temp_file,) = (Path(uri.removeprefix("file:")) for uri in df.inputFiles())
        assert temp_file.exists() and temp_file.is_relative_to(scratch_dir)
    assert not temp_file.exists()
    assert str(scratch_dir) in materialize(spark.range(1)).inputFiles()[0]


def test_scratch_root_requires_checkpoint_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _conf, _key, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        scratch_root(spark)


def test_partition_discovery_handles_paths_with_commas_and_spaces(spark, tmp_path):
    table = CalendarPartitionedTable(
        spark, f"{tmp_path}/prices, old", "value int", "row_date"
    )
    table.append(values(spark, (1, 1), (2, 2), (3, 4)))
    assert table.dates() == [day(1), day(2), day(4)]
    assert to_sorted_rows(table.read_between(day(2), None)) == [
        (2, day(2)),
        (3, day(4)),
    ]


def test_file_store_uses_session_s3_endpoint_and_credentials(spark, monkeypatch):
    # The endpoint and credentials are dummy values; no connection is made.
    s3_conf = {
        "fs.s3a.endpoint": "store.example:9000",
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.s3a.access.key": "general-key",
        "fs.s3a.bucket.coins.access.key": "bucket-key",
        "fs.s3a.secret.key": "made-up-secret",
    }
    with configured(spark, s3_conf):
        store = files.FileStore.of(spark, "s3a://coins/lake")
    monkeypatch.setattr(files, "S3FileSystem", dict)
    expected_options = {
        "endpoint_override": "store.example:9000",
        "scheme": "http",
        "access_key": "bucket-key",
    }
    assert store.open() == (
        expected_options | {"secret_key": "made-up-secret"},
        "coins/lake",
    )
    assert "secret" not in repr(store)
