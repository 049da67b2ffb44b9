"""Forecasting daily demand per category."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    dayofweek,
    explode,
    lit,
    median,
    sequence,
)

from tradewind.default_dates import FIRST_FORECAST_DAY
from tradewind.functions.amounts import zero_if_null
from tradewind.operators.dedup import deduplicate_events
from tradewind.session import materialize
from tradewind.sources.tables import read_table


def aggregate_daily_demand(events: DataFrame) -> DataFrame:
    """Return the ``units`` ordered per category and day."""
    placed = events.filter(
        (col("status") == "placed")
        & (col("quantity") > 0)
        & col("category").isNotNull()
    )
    deduplicated = deduplicate_events(
        placed, "category", col("event_ts").cast("date").alias("event_day"), "quantity"
    )
    return deduplicated.groupBy("category", "event_day").agg(
        F.sum("quantity").alias("units")
    )


def forecast_demand(history: DataFrame, first_day: date, days: int) -> DataFrame:
    """Forecast each category as its historical share of the shop's median total for that day of the week.

    Weekly sales affect all categories alike, so seasonality is estimated from the total, where it is
    least noisy. Taking the median across weeks keeps one-off events out of the forecast.
    """
    weekday = dayofweek("event_day").alias("weekday")
    daily_totals = history.groupBy("event_day").agg(F.sum("units").alias("units"))
    seasonality = daily_totals.groupBy(weekday).agg(
        median("units").alias("usual_total")
    )
    category_totals = history.groupBy("category").agg(F.sum("units").alias("units"))
    horizon = sequence(lit(first_day), lit(first_day + timedelta(days=days - 1)))
    grid = (
        category_totals.withColumn("event_day", explode(horizon))
        .select("*", weekday)
        .join(seasonality, "weekday", "left")
    )

    share = col("units") / daily_totals.agg(F.sum("units")).scalar()
    shop_total = coalesce("usual_total", daily_totals.agg(avg("units")).scalar())
    return grid.select(
        "category", "event_day", (share * shop_total).alias("forecast_units")
    )


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_FORECAST_DAY,
    days: int = 7,
) -> DataFrame:
    """Forecast each category's daily units from the history before ``first_day`` and join the actuals."""
    demand = materialize(
        aggregate_daily_demand(read_table(spark, data_dir, "order_events"))
    )
    forecast = forecast_demand(
        demand.filter(col("event_day") < first_day), first_day, days
    )
    with_actuals = forecast.join(demand, ["category", "event_day"], "left")
    return with_actuals.select(
        "category",
        "event_day",
        zero_if_null("units").alias("actual_units"),
        "forecast_units",
    )
