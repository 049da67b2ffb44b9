"""Metrics updated after every micro-batch: live windows, active users and trending products.

The first two aggregate in Spark's state store. Their state grows with elapsed time rather than event
volume, so they use no watermark and never drop late data.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from tradewind.functions.amounts import sum_money
from tradewind.functions.text import fill_unknown
from tradewind.functions.times import REPORT_WINDOW, format_interval
from tradewind.operators.joins import skew_join, union_all
from tradewind.operators.merge import upsert_by_day
from tradewind.session import cached
from tradewind.sinks.store import Transaction, day_partition_value
from tradewind.streaming.job import StreamJob
from tradewind.streaming.runs import CATCH_UP_RUN_CONFIG, Run

LIVE_WINDOWS_TABLE = "live_windows"
_SKETCHES_TABLE = "user_sketches"
_PRODUCT_COUNTS_TABLE = "product_counts"

# A sketch has 2**14 registers, which gives a standard error below 1%.
_HLL_LG_CONFIG_K = 14


class LiveWindowJob(StreamJob):
    """Aggregates event counts and revenue per arrival-time window. The state is one small row per window."""

    output_mode = "update"

    def __init__(
        self,
        behavior: DataFrame,
        orders: DataFrame,
        payments: DataFrame,
        home: str | None = None,
        window: timedelta = REPORT_WINDOW,
    ):
        status, source = col("status"), col("source")
        events = union_all(
            [
                behavior.select("received_at", lit("behavior").alias("source")),
                orders.select(
                    "received_at", lit("order").alias("source"), "status", "order_total"
                ),
                payments.select(
                    "received_at", lit("payment").alias("source"), "status"
                ),
            ]
        )
        window_metrics = events.groupBy(
            F.window("received_at", format_interval(window)).alias("window_start")
        ).agg(
            *(
                count_if(source == name).alias(f"{name}_events")
                for name in ("behavior", "order", "payment")
            ),
            count_if((source == "order") & (status == "cancelled")).alias(
                "cancelled_orders"
            ),
            count_if((source == "payment") & (status == "failed")).alias(
                "failed_payments"
            ),
            sum_money("order_total").alias("total_revenue"),
        )
        super().__init__(
            window_metrics.withColumn("window_start", col("window_start.start")), home
        )
        self.window = window

    def fixed_settings(self) -> dict[str, object]:
        return {"window": self.window}

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        window_metrics = batch_df.repartition(day_partition_value("window_start"))
        upsert_by_day(
            txn,
            LIVE_WINDOWS_TABLE,
            window_metrics,
            ["window_start"],
            by_day="window_start",
        )

    def result(self) -> DataFrame:
        return self.store.read(LIVE_WINDOWS_TABLE)


class ActiveUsersJob(StreamJob):
    """Maintains one HyperLogLog sketch per day and country, and merges the sketches for coarser grains."""

    output_mode = "update"

    def __init__(self, behavior: DataFrame, home: str | None = None):
        # Hash the user ID first, because the sketch ignores empty strings.
        user_sketch = hll_sketch_agg(xxhash64("user_id"), _HLL_LG_CONFIG_K)
        grouped = behavior.groupBy(
            col("event_ts").cast("date").alias("day"),
            fill_unknown("country").alias("country"),
        )
        super().__init__(
            grouped.agg(count("*").alias("events"), user_sketch.alias("users")), home
        )

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        upsert_by_day(
            txn,
            _SKETCHES_TABLE,
            batch_df.repartition("day"),
            ["day", "country"],
            by_day="day",
        )

    def result(self) -> DataFrame:
        grain = lit(["day_country", "day", "country", "total"])[
            grouping_id().cast("int")
        ]
        grouped = self.store.read(_SKETCHES_TABLE).cube("day", "country")
        return grouped.agg(
            grain.alias("grain"),
            F.sum("events").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        ).select(
            "grain",
            coalesce(col("day").cast("string"), lit("all")).alias("period"),
            coalesce("country", lit("all")).alias("country"),
            "event_count",
            "approx_users",
        )


class TrendingProductsJob(StreamJob):
    """Uses approximate counts to find heavy hitters: products with at least ``share`` of a day's events.

    Each micro-batch prunes products whose fraction of the day's events in that batch is below ``error``, so it
    stores at most ``1 / error`` products per day. Across batches, the undercount is less than ``error``
    times the day's events, so lowering the threshold by the same amount guarantees no false negatives.
    """

    def __init__(
        self,
        behavior: DataFrame,
        home: str | None = None,
        share: float = 0.01,
        error: float = 0.001,
    ):
        product_events = behavior.filter(col("product_id").isNotNull())
        super().__init__(
            product_events.select(
                col("event_ts").cast("date").alias("event_day"), "product_id"
            ),
            home,
        )
        self.share = share
        self.error = error

    def fixed_settings(self) -> dict[str, object]:
        return {"error": self.error}

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        with cached(
            batch_df.groupBy("event_day", "product_id").agg(
                count("*").alias("approx_events")
            )
        ) as counts:
            daily_totals = counts.groupBy("event_day").agg(
                F.sum("approx_events").alias("day_events")
            )
            txn.append(
                _PRODUCT_COUNTS_TABLE,
                union_all(
                    [
                        _find_heavy_hitters(counts, daily_totals, self.error).drop(
                            "day_events"
                        ),
                        daily_totals,
                    ]
                ),
            )

    def result(self) -> DataFrame:
        partial_counts = self.store.read(_PRODUCT_COUNTS_TABLE)
        daily_totals = partial_counts.groupBy("event_day").agg(
            F.sum("day_events").alias("day_events")
        )
        counts = partial_counts.groupBy("event_day", "product_id").agg(
            F.sum("approx_events").alias("approx_events")
        )
        return _find_heavy_hitters(counts, daily_totals, self.share - self.error)


def live_window_view(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    window: timedelta = REPORT_WINDOW,
) -> DataFrame:
    """Maintain a table of metrics per arrival-time window for all three streams, updated while each window is open."""
    streams = (
        run.stream(spark, data_dir, table)
        for table in ("behavior_events", "order_events", "payment_events")
    )
    return run.result_of(LiveWindowJob(*streams, home, window))


def active_users_approx(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
) -> DataFrame:
    """Estimate distinct browsing users per day and country, per day, per country and overall."""
    return run.result_of(
        ActiveUsersJob(run.stream(spark, data_dir, "behavior_events"), home)
    )


def trending_products_approx(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    share: float = 0.01,
) -> DataFrame:
    """Find each day's most browsed products. Counts may be low by up to ``share / 10`` of the day's events."""
    return run.result_of(
        TrendingProductsJob(
            run.stream(spark, data_dir, "behavior_events"), home, share, share / 10
        )
    )


def _find_heavy_hitters(
    counts: DataFrame, daily_totals: DataFrame, share: float
) -> DataFrame:
    heavy_hitters = skew_join(counts, daily_totals, ["event_day"]).filter(
        col("approx_events") >= col("day_events") * share
    )
    return heavy_hitters.select(
        "event_day", "product_id", "day_events", "approx_events"
    )
