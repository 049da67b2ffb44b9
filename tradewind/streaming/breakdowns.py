"""Ranked counts from the decoded event streams, with one row per window, dimension and item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tradewind.functions.text import first_null_column
from tradewind.operators.ordering import with_running_sum
from tradewind.operators.tallies import rank_top_items, explode_facets
from tradewind.plans.shop.summaries import build_inventory_facets
from tradewind.plans.shop.window_reports import (
    BROWSING_DIMENSIONS,
    TOP_N_LIMITS,
    STOCK_FIELDS,
    stock_score,
)
from tradewind.streaming.runs import CATCH_UP_RUN_CONFIG, Run
from tradewind.streaming.windows import (
    EVENT_TIME_WINDOW_CONFIG,
    ValidatedWindowedJob,
    WindowConfig,
    flag_invalid_events,
)


class BrowsingBreakdown(ValidatedWindowedJob):
    def __init__(
        self,
        behavior: DataFrame,
        home: str | None = None,
        windowing: WindowConfig = EVENT_TIME_WINDOW_CONFIG,
    ):
        required_cols = BROWSING_DIMENSIONS.values()
        super().__init__(
            flag_invalid_events(
                behavior, first_null_column(required_cols), "event_ts", *required_cols
            ),
            home,
            windowing,
        )

    def partials(self, batch_df: DataFrame) -> DataFrame:
        return explode_facets(
            batch_df, "event_ts", self.windowing.window, BROWSING_DIMENSIONS
        )

    def report(self, partials_df: DataFrame) -> DataFrame:
        full_ranking_df = _rank_all(
            partials_df.filter(~col("dimension").isin(*TOP_N_LIMITS)), col("events")
        )
        ranked_df = rank_top_items(
            partials_df, col("events"), TOP_N_LIMITS
        ).unionByName(full_ranking_df)
        return ranked_df.select(
            "window_start",
            "dimension",
            "rank_no",
            "item",
            col("events").alias("event_count"),
        )


class OrderBreakdown(ValidatedWindowedJob):
    def __init__(
        self,
        orders: DataFrame,
        home: str | None = None,
        windowing: WindowConfig = EVENT_TIME_WINDOW_CONFIG,
    ):
        super().__init__(
            flag_invalid_events(
                orders, first_null_column(STOCK_FIELDS), "event_ts", *STOCK_FIELDS
            ),
            home,
            windowing,
        )

    def partials(self, batch_df: DataFrame) -> DataFrame:
        return build_inventory_facets(batch_df, self.windowing.window)

    def report(self, partials_df: DataFrame) -> DataFrame:
        return _rank_all(partials_df, stock_score()).withColumnRenamed(
            "events", "event_count"
        )


def window_behavior_breakdown(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    windowing: WindowConfig = EVENT_TIME_WINDOW_CONFIG,
) -> DataFrame:
    """Rank all actions and devices, and the top N products, categories and countries, per window."""
    return run.result_of(
        BrowsingBreakdown(
            run.stream(spark, data_dir, "behavior_events"), home, windowing
        )
    )


def window_order_breakdown(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    windowing: WindowConfig = EVENT_TIME_WINDOW_CONFIG,
) -> DataFrame:
    """Count order events and units by status, product, category and warehouse per window."""
    return run.result_of(
        OrderBreakdown(run.stream(spark, data_dir, "order_events"), home, windowing)
    )


def _rank_all(counts_df: DataFrame, score: Column) -> DataFrame:
    """Rank every item. A skewed window, such as a flash sale containing most items, is ranked in slices."""
    ranked_df = with_running_sum(
        counts_df,
        ["window_start", "dimension"],
        [score.desc(), "item"],
        lit(1),
        "rank_no",
    )
    return ranked_df.withColumn("rank_no", col("rank_no").cast("int"))
