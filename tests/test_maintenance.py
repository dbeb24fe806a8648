from pyspark.sql import functions as F

from coinstrata.operators import storage_audit
from coinstrata.plans import maintenance
from tests.builders import (
    at,
    data_files,
    day,
    history,
    local_path,
    price,
    stopping_in_mid_rewrite,
)


def get_abandoned_staging_folders(lake) -> set[str]:
    orphans_df = storage_audit.find_orphan_files(
        lake.list_objects(), min_age_days=0
    ).filter("kind = 'dead_stage'")
    return {row.object_key.split("/")[3] for row in orphans_df.collect()}


def test_staging_folder_is_orphaned_unless_pending_recovery(spark, lake):
    lake.prices.append(history(spark, price("a", 1)))
    with stopping_in_mid_rewrite(lake.prices):
        maintenance.compact_prices(lake)
    (staging_folder,) = local_path(lake.path("silver/_staging/prices")).iterdir()
    spark.range(1).write.parquet(str(staging_folder.with_name("rewrite-incomplete")))
    assert get_abandoned_staging_folders(lake) == {"rewrite-incomplete"}
    lake.prices.recover()
    assert get_abandoned_staging_folders(lake) == {
        "rewrite-incomplete",
        staging_folder.name,
    }


def test_compaction_plan_excludes_compacted_partitions(spark, lake):
    target_bytes = 100_000
    prices_df = spark.range(12_000, numPartitions=24).select(
        F.sha1(F.col("id").cast("string")).alias("coin_id"),
        F.lit(at(1)).alias("processed_at"),
    )
    prices_df.write.parquet(f"{lake.prices.path}/year=2026/month=03/day=01")
    lake.prices.append(history(spark, price("a", 2)))

    def get_planned_dates() -> list:
        return [
            row.partition_date
            for row in storage_audit.plan_compaction(
                lake.list_objects(), target_bytes
            ).collect()
        ]

    assert get_planned_dates() == [day(1)]
    assert maintenance.compact_prices(lake, target_file_bytes=target_bytes) == {
        day(1): 12_000,
        day(2): 1,
    }
    assert get_planned_dates() == []
    file_sizes = [
        file.stat().st_size
        for file in data_files(f"{lake.prices.path}/year=2026/month=03/day=01")
    ]
    assert len(file_sizes) > 1 and min(file_sizes) > 0.8 * target_bytes
