"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_SALT_BUCKETS = 1000


def salted_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform an inner join, salting hot keys to distribute them across shuffle partitions.

    A single-pass frequent-items sketch detects hot keys, returning at most as many as there are partitions.
    Only ``lookup`` rows with a hot key are replicated. Join keys must have the same types on both sides.
    """
    num_buckets = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALT_BUCKETS
    )
    key_hash = F.xxhash64(*keys)
    hot_hashes = (
        df.select(key_hash.alias("key")).freqItems(["key"], 1 / num_buckets).first()[0]
    )
    salt_count = F.when(key_hash.isin(hot_hashes), num_buckets).otherwise(1)
    salted_df = df.withColumn("salt", F.pmod(F.hash(*df.columns), salt_count))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, "salt"]).drop("salt")
