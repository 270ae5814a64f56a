"""Helpers for handling data skew and low parallelism."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_NUM_BUCKETS = 1024
# A bucket is hot if its row count exceeds the average by this fraction of a shuffle partition.
_SKEW_TOLERANCE = 0.5


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into non-skewed and skewed rows, in that order.

    A single scan of the key columns counts the rows in a fixed number of hash buckets. A hot key
    produces an oversized bucket, and every row in that bucket is treated as skewed.
    """
    bucket = pmod(xxhash64(*keys), lit(_NUM_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = sum(bucket_sizes.values()) * (
        1 / _NUM_BUCKETS + _SKEW_TOLERANCE / num_partitions
    )
    is_hot = bucket.isin(
        [index for index, size in bucket_sizes.items() if size > threshold]
    )
    return df.filter(~is_hot), df.filter(is_hot)


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if there are too few partitions to run costly work on every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )
