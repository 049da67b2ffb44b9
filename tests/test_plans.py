"""Tests for the physical plan properties that determine whether a job scales."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tradewind.jobs import JOBS
from tradewind.operators.joins import skew_join
from tradewind.session import materialize, scratch, get_shared_dir


@pytest.fixture
def plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        (
            "user_cancellation_rate",
            "event_id event_ts order_id user_id order_total status",
            "In(status",
        ),
        (
            "top_cancelled_products",
            "event_ts product_id quantity status",
            "IsNotNull(event_ts)",
        ),
        (
            "duplicate_alert_ids",
            "file_kind line_no line_text",
            "EqualTo(file_kind,fraud_alerts)",
        ),
        (
            "alerts_by_severity",
            "event_id event_ts payment_id order_id user_id amount status account_age_days",
            "GreaterThan(amount,200000.0)",
        ),
    ],
)
def test_single_scan_with_column_pruning_and_predicate_pushdown(
    spark, sample_dir, plan, name, columns, pushed
):
    plan_text = plan(JOBS[name](spark, sample_dir))
    ((filters, schema),) = re.findall(
        r"PushedFilters: (.*), ReadSchema: struct<(.*)>", plan_text
    )
    assert pushed in filters
    assert re.findall(r"(\w+):", schema) == columns.split()


def test_csv_line_is_parsed_once(spark, sample_dir, plan):
    assert (
        plan(JOBS["stg_analytics"](spark, sample_dir)).count("regexp_extract_all") == 1
    )


@pytest.mark.parametrize("name", ["window_last_alerts", "dashboard_leaders"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(JOBS[name](spark, sample_dir)))


def test_skew_join_splits_hot_key_when_joined_with_own_aggregate(
    spark, plan, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 200_000, 1, 8).withColumn(
        "key", when(col("id") % 10 > 0, -1).otherwise(col("id"))
    )
    max_ids_df = skewed_df.groupBy("key").agg(F.max("id").alias("last_id"))

    def get_executed_plan(joined_df):
        match_count_df = joined_df.agg(count_if(col("id") == col("last_id")))
        assert match_count_df.collect()[0][0] == 20_001
        return plan(match_count_df)

    assert "skew=true" not in get_executed_plan(skewed_df.join(max_ids_df, "key"))
    assert "skew=true" in get_executed_plan(skew_join(skewed_df, max_ids_df, ["key"]))


def test_skew_join_handles_mismatched_join_key_types(spark):
    bigint_df = spark.range(5)
    assert (
        skew_join(bigint_df.select(col("id").cast("int")), bigint_df, ["id"]).count()
        == 5
    )


def test_scratch_files_are_deleted_on_exit(spark):
    with scratch(spark) as materialize_temp:
        files = [
            Path(file.removeprefix("file://"))
            for file in materialize_temp(spark.range(3)).inputFiles()
        ]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))


def test_materialize_writes_to_shared_dir(spark):
    assert all(
        get_shared_dir(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_dir(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared/"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
