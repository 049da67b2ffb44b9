"""Join helpers for data with skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

_KEY_HASH = "_key_hash"

# Session config key and default for the maximum number of narrow rows to broadcast.
MAX_BROADCAST_ROWS = "spark.tradewind.maxBroadcastRows"
_DEFAULT_MAX_BROADCAST_ROWS = "1000000"


def skew_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that lets adaptive query execution (AQE) split a hot key across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later step
    relies on the join's partitioning. Grouping by the same key, before or after the join, silently
    prevents it. Adding the key's hash to the join keys leaves the result unchanged but forces dedicated
    shuffles for the join. Spark still broadcasts a side that it measures to be small.
    """
    # Equal values of different types hash differently, so cast both sides to their common type first.
    common_schema = left.select(*join_keys).union(right.select(*join_keys)).schema
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in common_schema)
    )
    joined = left.withColumn(_KEY_HASH, key_hash).join(
        right.withColumn(_KEY_HASH, key_hash), [*join_keys, _KEY_HASH], how
    )
    return joined.drop(_KEY_HASH)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast row limit.

    Triggers a count. Expects a materialized DataFrame with a few fixed-width columns.
    """
    return df.count() <= int(
        df.sparkSession.conf.get(MAX_BROADCAST_ROWS, _DEFAULT_MAX_BROADCAST_ROWS)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` passes ``can_broadcast``. Otherwise joins with it shuffle as usual."""
    return broadcast(df) if can_broadcast(df) else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
