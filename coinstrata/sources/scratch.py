"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coinstrata.errors import LakeError
from coinstrata.sources.storage import Folder, ManagedFolder


def scratch_root(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise LakeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="coinstrata-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, f"{checkpoint_dir}/coinstrata")


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create an empty folder that is deleted on application exit."""
    folder = ManagedFolder(scratch_root(spark), label)
    folder.remove_at_exit()
    return folder


def _write_and_read(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The written table also provides size statistics for joins."""
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like ``materialize``, but read the result with the given session and delete it when the ``with`` block exits."""
    folder = ManagedFolder(scratch_root(spark), "rows")
    try:
        yield _write_and_read(rows, folder)
    finally:
        folder.remove()


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size and no Python worker is needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
