"""Build the event warehouse in dependency order and run its data quality tests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tradewind.functions.times import timestamp_literal
from tradewind.operators.expectations import (
    Expectation,
    profile_tables,
    repeated_values,
    run_expectations,
)
from tradewind.plans.warehouse.dimensions import (
    OWNER,
    build_product_dimension,
    snapshot_users,
    build_user_dimension,
    build_warehouse_dimension,
)
from tradewind.plans.warehouse.facts import FACTS, FRAUD_FACT, FactTable, LoadRun
from tradewind.plans.warehouse.raw import EXPORTS, read_export
from tradewind.plans.warehouse.staging import (
    define_staging_views,
    register_staging_views,
)
from tradewind.session import run_in_parallel
from tradewind.sinks.store import StoreSnapshot, TableStore, Transaction
from tradewind.sinks.upkeep import partition_recent_rows
from tradewind.sources.landed_files import is_from_exporter, read_new_files
from tradewind.sources.tables import read_table

TABLES = (
    *EXPORTS.raw_tables.values(),
    *(fact.table for fact in FACTS),
    "dim_users",
    "dim_products",
    "dim_warehouses",
)

EXPECTATIONS = (
    Expectation("fct_analytics", "event_time", "not_null"),
    Expectation("fct_inventory", "inventory_time", "not_null"),
    Expectation("fct_fraud", "alert_id", "not_null"),
    Expectation("fct_fraud", "user_id", "not_null"),
    Expectation("dim_users", "user_id", "not_null"),
    Expectation("dim_users", "user_id", "unique"),
    Expectation("dim_products", "top_product", "not_null"),
    Expectation("dim_warehouses", "top_warehouse", "not_null"),
)


def rebuild_dimensions(changes: Transaction) -> None:
    """Refresh the dimension tables from the fact tables.

    The summary facts grow with time rather than event volume, so they are always read in full.
    The fraud fact is fully scanned only if it was rewritten or ``dim_users`` is missing. Otherwise,
    new users from its updates are appended, and a user whose last alert was replaced is retained.
    """
    analytics, inventory, fraud = (changes.read(fact.table) for fact in FACTS)
    dimensions = {
        "dim_products": build_product_dimension(analytics, inventory),
        "dim_warehouses": build_warehouse_dimension(inventory),
    }
    if FRAUD_FACT.keyed.updates in changes and "dim_users" in changes:
        users = build_user_dimension(changes.read(FRAUD_FACT.keyed.updates))
        changes.append(
            "dim_users", users.join(changes.read("dim_users"), "user_id", "left_anti")
        )
    elif "dim_users" not in changes or changes.written.intersection(
        changes.folders(FRAUD_FACT.keyed.base)
    ):
        dimensions["dim_users"] = build_user_dimension(fraud)
    changes.overwrite_all(dimensions)


def rebuild_warehouse(store: TableStore, lines: DataFrame) -> StoreSnapshot:
    """Rebuild the raw, fact and dimension tables and commit them atomically."""
    with store.transaction() as txn:
        txn.claim(OWNER)
        EXPORTS.reload(txn, lines)
        define_staging_views(txn)
        run_in_parallel(store.spark, [partial(fact.rebuild, txn) for fact in FACTS])
        rebuild_dimensions(txn)
        txn.notes["run_no"] = 1
    register_staging_views(txn)
    return txn


def update_warehouse(
    store: TableStore,
    data_dir: str,
    lookback: timedelta | None = None,
    snapshot_time: datetime | None = None,
) -> StoreSnapshot:
    """Load new records, merge the facts, refresh the dimensions and optionally snapshot users in one transaction."""
    with store.transaction() as txn:
        txn.claim(OWNER)
        EXPORTS.load_new(txn, read_new_files(txn, data_dir, "csv_records"))
        define_staging_views(txn)
        run = LoadRun(txn.notes.get("run_no", 0) + 1)
        run_in_parallel(
            store.spark,
            [partial(_merge_fact, txn, fact, run, lookback) for fact in FACTS],
        )
        if txn.changed:
            rebuild_dimensions(txn)
            partition_recent_rows(txn)
            txn.notes["run_no"] = run.number
        if snapshot_time:
            snapshot_users(txn, snapshot_time)
    register_staging_views(txn)
    return txn


def _merge_fact(
    changes: Transaction, fact: FactTable, run: LoadRun, lookback: timedelta | None
) -> None:
    """Merge new records into a fact table, then apply corrections.

    Records from the built-in exporters at or before the high-water mark are treated as corrections
    and upserted regardless of age.
    """
    if high_water_mark := fact.merge(changes, run, lookback):
        is_correction = is_from_exporter() & (
            col("timestamp") <= timestamp_literal(high_water_mark)
        )
        fact.merge_loaded(
            changes,
            changes.read_added(fact.raw_table).filter(is_correction),
            run.number,
        )


def count_table_rows(tables: StoreSnapshot) -> DataFrame:
    return profile_tables(tables, TABLES).select("table_name", "row_count")


def warehouse_full_build(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Rebuild the event warehouse from all exported files and return row counts for its nine tables."""
    return count_table_rows(
        rebuild_warehouse(
            TableStore(spark, home), read_table(spark, data_dir, "csv_records")
        )
    )


def warehouse_update(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    lookback: timedelta | None = None,
    snapshot_time: datetime | None = None,
) -> DataFrame:
    """Update the event warehouse with files landed since the last run and return row counts per table."""
    return count_table_rows(
        update_warehouse(TableStore(spark, home), data_dir, lookback, snapshot_time)
    )


def warehouse_data_tests(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    expectations: Sequence[Expectation] = EXPECTATIONS,
    strict: bool = False,
) -> DataFrame:
    """Run data quality tests on the warehouse in ``home``, building it first if any table is missing.

    All tests run even if one fails. With ``strict``, failures then raise ``ValueError`` so that a
    scheduler can detect them.
    """
    store = TableStore(spark, home)
    if not set(TABLES) <= set(store.latest()):
        rebuild_warehouse(store, read_table(spark, data_dir, "csv_records"))
    report = run_expectations(store.latest(), expectations)
    if strict and (failed_tests := report.filter(col("status") != "pass").collect()):
        failed_names = sorted(
            f"{test.test_name} on {test.table_name}.{test.column_name}"
            for test in failed_tests
        )
        raise ValueError(f"data tests did not pass: {', '.join(failed_names)}")
    return report


def duplicate_alert_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate raw alert IDs with their first and last export timestamps."""
    time_range_aggs = [
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    ]
    return repeated_values(
        read_export(spark, data_dir, "fraud_alerts"), "alert_id", *time_range_aggs
    )
