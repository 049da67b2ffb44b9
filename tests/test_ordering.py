"""Compare skew-aware operators against Spark's window functions, using a hot key that spans several partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    lag,
    lit,
    median,
    row_number,
    spark_partition_id,
    struct,
)

from tests.comparing import assert_same_rows, collect_sorted_rows
from tradewind.operators.dedup import first_per_key, last_per_key
from tradewind.operators.hot_groups import MIN_HOT_ROWS, transform_skewed_groups
from tradewind.operators.ordering import (
    exact_median,
    rank_top_n,
    with_previous,
    with_row_number,
    with_running_sum,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def ordered_window_spec():
    return Window.partitionBy("key").orderBy("position")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    keys = ["hot"] * 900 + [None] * 200 + [f"k{rng.randrange(150)}" for _ in range(500)]
    rng.shuffle(keys)
    data = [
        (key, position, rng.randrange(-5, 40), rng.choice([None, "a"]))
        for position, key in enumerate(keys)
    ]
    return spark.createDataFrame(
        data, "key string, position int, value int, note string"
    )


def test_running_sum(rows):
    actual_df = with_running_sum(rows, ["key"], ["position"], col("value"), "total")
    assert_same_rows(
        actual_df, rows.withColumn("total", F.sum("value").over(ordered_window_spec()))
    )


def test_with_previous_matches_lag_including_null_values(rows):
    actual_df = with_previous(rows, ["key"], ["position"], ["note"])
    expected_df = rows.withColumn(
        "previous", lag(struct("note")).over(ordered_window_spec())
    )
    assert (
        actual_df.orderBy("position").collect()
        == expected_df.orderBy("position").collect()
    )


def test_running_sum_deduplicates_rows(rows):
    actual_df = with_running_sum(
        rows.union(rows), ["key"], ["position"], col("value"), "total"
    )
    assert_same_rows(
        actual_df, rows.withColumn("total", F.sum("value").over(ordered_window_spec()))
    )


def test_only_groups_larger_than_average_partition_are_hot(rows, configure):
    def get_hot_keys():
        hot_df = transform_skewed_groups(
            rows, ["key"], ordinary=lambda df: df.limit(0), hot=lambda df: df
        )
        return collect_sorted_rows(hot_df.select("key").distinct())

    assert get_hot_keys() == [("hot",)]
    configure({"spark.sql.shuffle.partitions": "9"})
    assert get_hot_keys() == [(None,), ("hot",)]
    configure({MIN_HOT_ROWS: "900"})
    assert get_hot_keys() == []


def test_global_row_number(rows):
    order_by = [desc_nulls_last("key"), "position"]
    expected_df = rows.withColumn(
        "row_no", row_number().over(Window.orderBy(*order_by))
    )
    assert_same_rows(with_row_number(rows, order_by, "row_no"), expected_df)


def test_hot_key_is_split_across_partitions(rows):
    hot_df = with_running_sum(rows, ["key"], ["position"], lit(1), "row_no").filter(
        "key = 'hot' AND row_no > 0"
    )
    partition_sizes = [
        row["count"] for row in hot_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 2 and max(partition_sizes) < 0.6 * sum(
        partition_sizes
    )


def test_exact_median(rows):
    keyed_df = rows.dropna(subset="key")
    assert_same_rows(
        exact_median(keyed_df, ["key"], "value"),
        keyed_df.groupBy("key").agg(median("value")),
    )


def test_rank_top_n(rows):
    assert collect_sorted_rows(
        rank_top_n(rows.select("position"), [desc("position")], 2)
    ) == [(1, 1599), (2, 1598)]


def test_deduplication_keeps_one_intact_row_per_key(spark):
    data = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "undated"),
        (None, 1, "x"),
        (None, 2, "y"),
    ]
    versions_df = spark.createDataFrame(data, "key string, time int, note string")
    assert collect_sorted_rows(last_per_key(versions_df, ["key"], ["time"])) == [
        (None, 2, "y"),
        ("a", 2, None),
    ]
    assert collect_sorted_rows(first_per_key(versions_df, ["key"], ["time"])) == [
        (None, 1, "x"),
        ("a", None, "undated"),
    ]
