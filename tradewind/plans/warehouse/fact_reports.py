"""Analytical reports on the warehouse fact tables.

If ``home`` is set, a report reads the fact table stored there. Otherwise, it first builds and saves
that table from the exported files, as a full build would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.plans.fraud.alerts import count_by_severity, rank_users
from tradewind.plans.shop.leaders import (
    rank_by_cancellations,
    rank_by_fulfillment,
    rank_by_revenue,
)
from tradewind.plans.warehouse.facts import (
    ANALYTICS_FACT,
    FRAUD_FACT,
    INVENTORY_FACT,
    FactTable,
)
from tradewind.sinks.store import TableStore


def fact_revenue_by_product(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Rank products in the analytics fact by total revenue of the windows where they were the top product."""
    return rank_by_revenue(_read_fact(spark, data_dir, home, ANALYTICS_FACT))


def fact_fulfillment_by_warehouse(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Rank warehouses in the inventory fact by delivered-to-placed order ratio in windows where they ranked first."""
    return rank_by_fulfillment(_read_fact(spark, data_dir, home, INVENTORY_FACT))


def fact_top_cancelled_products(
    spark: SparkSession, data_dir: str, home: str | None = None, limit: int = 5
) -> DataFrame:
    """Return the top products in the inventory fact by cancellations in the windows where they ranked first."""
    return rank_by_cancellations(
        _read_fact(spark, data_dir, home, INVENTORY_FACT), limit
    )


def fact_alerts_by_severity(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Count alerts in the fraud fact by severity."""
    return count_by_severity(_read_fact(spark, data_dir, home, FRAUD_FACT))


def fact_top_fraud_users(
    spark: SparkSession, data_dir: str, home: str | None = None, limit: int = 5
) -> DataFrame:
    """Return the top users in the fraud fact by total alert amount."""
    return rank_users(_read_fact(spark, data_dir, home, FRAUD_FACT), limit)


def _read_fact(
    spark: SparkSession, data_dir: str, home: str | None, fact: FactTable
) -> DataFrame:
    store = TableStore(spark, home)
    return (
        store.read(fact.table)
        if home
        else store.save(fact.table, fact.from_exports(spark, data_dir))
    )
