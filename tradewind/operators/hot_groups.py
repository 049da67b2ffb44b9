"""Skew handling: detect the few hot groups that are too large for one task and process them separately."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

# Session config key and default for the row count below which a group is never considered hot.
MIN_HOT_ROWS = "spark.tradewind.minHotRows"
_DEFAULT_MIN_HOT_ROWS = "50000"

_NUM_BUCKETS = 2**16

Transform = Callable[[DataFrame], DataFrame]


def get_min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS, _DEFAULT_MIN_HOT_ROWS))


def transform_skewed_groups(
    df: DataFrame, key: Sequence[str], ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply equivalent transforms to ordinary groups and hot groups, and union the results.

    ``ordinary`` receives rows already partitioned by key, so its aggregations and windows need no further
    shuffle. ``hot`` receives the remaining rows without repartitioning and must distribute them itself.
    Detecting hot groups costs one pass over the key columns, so ``df`` should come from a scan.
    """
    bucket = pmod(xxhash64(*key), _NUM_BUCKETS)
    hot_buckets = _find_hot_buckets(df, bucket)
    if not hot_buckets:
        return ordinary(df.repartition(*key))
    is_hot = bucket.isin(hot_buckets)
    return ordinary(df.filter(~is_hot).repartition(*key)).unionByName(
        hot(df.filter(is_hot))
    )


def _find_hot_buckets(df: DataFrame, bucket: Column) -> list[int]:
    """Return the buckets larger than both an average shuffle partition and the configured minimum.

    There are always fewer such buckets than shuffle partitions.
    """
    conf = df.sparkSession.conf
    avg_partition_rows = F.sum("count") / int(conf.get("spark.sql.shuffle.partitions"))
    threshold = greatest(avg_partition_rows, lit(get_min_hot_rows(df.sparkSession)))
    bucket_counts = df.groupBy(bucket.alias("bucket")).count()
    stats = bucket_counts.agg(
        collect_list(struct("bucket", "count")).alias("sizes"), threshold.alias("limit")
    )
    return stats.select(
        F.filter("sizes", lambda entry: entry["count"] > col("limit"))["bucket"]
    ).first()[0]
