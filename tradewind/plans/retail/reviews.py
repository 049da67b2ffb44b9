"""SCD Type 2 history of reviews. A new version starts when a buyer changes the score or message."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from tradewind.default_dates import REVIEW_LOOKUP_TIME, REVIEW_SNAPSHOT_RUNS
from tradewind.functions.times import timestamp_literal, to_epoch_seconds
from tradewind.operators.history import write_scd2_snapshot
from tradewind.operators.ordering import with_previous
from tradewind.plans.retail.staging import Staging, get_latest_reviews
from tradewind.session import materialize
from tradewind.sinks.store import TableStore

REVIEW_HISTORY_TABLE = "snap_reviews"
TRACKED_COLUMNS = ("review_score", "review_comment_message")


def snapshot_reviews(
    store: TableStore,
    staging: Staging,
    run_time: datetime,
    checked: Sequence[str] = TRACKED_COLUMNS,
) -> None:
    """Write a snapshot of the reviews as of ``run_time`` to the history table."""
    reviews = get_latest_reviews(
        staging["reviews"].filter(col("loaded_at") <= timestamp_literal(run_time))
    )
    with store.transaction() as txn:
        write_scd2_snapshot(
            txn, REVIEW_HISTORY_TABLE, reviews, "review_id", checked, run_time
        )


def retail_review_snapshot(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run_times: Sequence[datetime] = REVIEW_SNAPSHOT_RUNS,
    checked: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Snapshot the reviews as of each run time, and return the history table."""
    store = TableStore(spark, home)
    for run_time in run_times:
        snapshot_reviews(store, Staging.over_inputs(spark, data_dir), run_time, checked)
    return store.read(REVIEW_HISTORY_TABLE)


def retail_review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every review version with its validity interval, as if a snapshot had been taken at every load."""
    versions = materialize(
        _read_review_versions(spark, data_dir).withColumn(
            "age", -to_epoch_seconds(col("loaded_at"))
        )
    )
    newest_first = with_previous(versions, ["review_id"], ["age"], ["loaded_at"])
    validity_columns = [
        col("loaded_at").alias("valid_from"),
        col("previous.loaded_at").alias("valid_to"),
    ]
    return newest_first.select("review_id", *TRACKED_COLUMNS, *validity_columns)


def retail_reviews_as_of(
    spark: SparkSession, data_dir: str, time: datetime = REVIEW_LOOKUP_TIME
) -> DataFrame:
    """Return each review's version as of ``time``, as if a snapshot had been taken at every load."""
    versions = _read_review_versions(spark, data_dir)
    is_loaded = col("loaded_at") <= timestamp_literal(time)
    reviews = versions.groupBy("review_id").agg(
        F.max(
            when(
                is_loaded,
                struct(col("loaded_at").alias("valid_from"), *TRACKED_COLUMNS),
            )
        ).alias("held"),
        F.min(when(~is_loaded, col("loaded_at"))).alias("valid_to"),
        count_if(is_loaded).alias("version_no"),
        count("*").alias("versions"),
    )
    return reviews.filter(col("version_no") > 0).select(
        "review_id",
        *(f"held.{name}" for name in (*TRACKED_COLUMNS, "valid_from")),
        "valid_to",
        "version_no",
        "versions",
    )


def _read_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows where a review is new or a tracked column has changed since its previous load."""
    reviews = Staging.over_inputs(spark, data_dir)["reviews"].select(
        "review_id", "loaded_at", *TRACKED_COLUMNS
    )
    reviews_with_previous = with_previous(
        reviews, ["review_id"], ["loaded_at"], TRACKED_COLUMNS
    )
    return reviews_with_previous.filter(
        ~col("previous").eqNullSafe(struct(*TRACKED_COLUMNS))
    ).drop("previous")
