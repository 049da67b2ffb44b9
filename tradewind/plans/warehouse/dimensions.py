"""Dimension layer: the users, products and warehouses referenced by the fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradewind.default_dates import USER_SNAPSHOT_RUNS
from tradewind.operators.history import has_snapshot_since, write_scd2_snapshot
from tradewind.plans.warehouse.facts import (
    ANALYTICS_FACT,
    FRAUD_FACT,
    INVENTORY_FACT,
    filter_landed_before,
)
from tradewind.plans.warehouse.raw import read_export
from tradewind.session import materialize
from tradewind.sinks.store import TableStore, Transaction

OWNER = "the event warehouse"
USER_HISTORY_TABLE = "snap_users"


def build_user_dimension(fraud: DataFrame) -> DataFrame:
    return fraud.filter(col("user_id").isNotNull()).select("user_id").distinct()


def build_product_dimension(analytics: DataFrame, inventory: DataFrame) -> DataFrame:
    product_cols = ["top_product", "top_category"]
    return (
        analytics.select(*product_cols)
        .unionByName(inventory.select(*product_cols))
        .distinct()
    )


def build_warehouse_dimension(inventory: DataFrame) -> DataFrame:
    return inventory.select("top_warehouse").distinct()


def snapshot_users(txn: Transaction, run_time: datetime) -> None:
    """Record when each user first appeared in an SCD2 snapshot. Only the ID is tracked, so versions never expire."""
    write_scd2_snapshot(
        txn, USER_HISTORY_TABLE, txn.read("dim_users"), "user_id", ["user_id"], run_time
    )


def dim_users(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Build and save the dimension of users with at least one fraud alert."""
    return TableStore(spark, home).save(
        "dim_users", build_user_dimension(FRAUD_FACT.from_exports(spark, data_dir))
    )


def dim_products(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Build and save the dimension of distinct top product and top category pairs from both summaries."""
    products = build_product_dimension(
        ANALYTICS_FACT.from_exports(spark, data_dir),
        INVENTORY_FACT.from_exports(spark, data_dir),
    )
    with TableStore(spark, home).transaction() as txn:
        txn.claim(OWNER)
        txn.overwrite("dim_products", products)
    return txn.read("dim_products")


def dim_warehouses(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Build and save the dimension of warehouses that ranked first in at least one window."""
    return TableStore(spark, home).save(
        "dim_warehouses",
        build_warehouse_dimension(INVENTORY_FACT.from_exports(spark, data_dir)),
    )


def dim_users_snapshot(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run_times: Sequence[datetime] = USER_SNAPSHOT_RUNS,
) -> DataFrame:
    """For each run time, rebuild the user dimension from the alerts landed before it and update the SCD2 history."""
    store = TableStore(spark, home)
    alerts = materialize(read_export(spark, data_dir, FRAUD_FACT.kind))
    for run_time in run_times:
        with store.transaction() as txn:
            if not has_snapshot_since(txn, USER_HISTORY_TABLE, run_time):
                txn.overwrite(
                    "dim_users",
                    build_user_dimension(
                        FRAUD_FACT.rows(filter_landed_before(alerts, run_time))
                    ),
                )
                snapshot_users(txn, run_time)
    return store.read(USER_HISTORY_TABLE)
