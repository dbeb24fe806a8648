"""SparkSession setup for the CLI. Library functions work with any session passed to them."""

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default timestamp encoding, this supports data skipping with min/max statistics.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the call site of every column expression takes longer than many small jobs take to run.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query has its own session, so isolation would make each one recompile the same code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Micro-batches from just a few streams produce more distinct plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# A high-volume feed keeps hours of tick IDs in state, which may not fit in the executor heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_local_conf(cores: int | str = "*") -> dict[str, str]:
    """Return the Spark configuration for local mode on a local filesystem."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        # Without Hadoop's native library, every checksum file and rename spawns a subprocess.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpointFileManagerClass": (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }


def build_session(
    app_name: str = "coinstrata", extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``extra_conf`` applied on top of ``DEFAULT_SPARK_CONF``.

    The master URL and credentials come from the launcher.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | (extra_conf or {}))
        .getOrCreate()
    )
