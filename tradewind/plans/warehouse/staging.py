"""Staging layer: non-materialized views that map raw columns to their warehouse names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from tradewind.plans.warehouse.raw import EXPORTS, read_export
from tradewind.schemas import CSV_SCHEMAS
from tradewind.sinks.store import StoreSnapshot, Transaction
from tradewind.sources.csv_records import LINEAGE_COLUMNS

# Warehouse name of the timestamp column for each export kind.
TIME_COLUMNS = {
    "analytics_summary": "event_time",
    "inventory_summary": "inventory_time",
    "fraud_alerts": "alert_time",
}

_VIEWS = {
    "analytics_summary": "stg_analytics",
    "inventory_summary": "stg_inventory",
    "fraud_alerts": "stg_fraud",
}


def rename_raw_columns(raw_df: DataFrame, kind: str) -> DataFrame:
    return raw_df.selectExpr(*_select_expressions(kind), *LINEAGE_COLUMNS)


def drop_idle_windows(summaries: DataFrame) -> DataFrame:
    """Drop summary rows with no events. This filter is opt-in; the warehouse keeps these rows by default."""
    count_cols = [
        col(name)
        for name in ("behavior_events", "order_events")
        if name in summaries.columns
    ]
    return summaries.filter(greatest(lit(0), *count_cols) > 0)


def register_view(raw_df: DataFrame, kind: str) -> DataFrame:
    """Register an export kind's staging view as a temporary view in the current session."""
    view = raw_df.sparkSession.sql(
        _build_view_sql(kind), **{EXPORTS.raw_tables[kind]: raw_df}
    )
    view.createOrReplaceTempView(_VIEWS[kind])
    return view


def define_staging_views(txn: Transaction) -> None:
    """Save the view definitions with the raw tables so that later sessions can use them."""
    txn.views.update(
        {view_name: _build_view_sql(kind) for kind, view_name in _VIEWS.items()}
    )


def register_staging_views(snapshot: StoreSnapshot) -> None:
    for view_name in _VIEWS.values():
        snapshot.read(view_name).createOrReplaceTempView(view_name)


def stg_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the traffic and revenue summaries as the ``stg_analytics`` view."""
    return register_view(
        read_export(spark, data_dir, "analytics_summary"), "analytics_summary"
    )


def stg_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the inventory summaries as the ``stg_inventory`` view."""
    return register_view(
        read_export(spark, data_dir, "inventory_summary"), "inventory_summary"
    )


def stg_fraud_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``stg_fraud`` view, which contains the latest record for each alert."""
    return register_view(read_export(spark, data_dir, "fraud_alerts"), "fraud_alerts")


def _select_expressions(kind: str) -> list[str]:
    columns = [f"timestamp AS {TIME_COLUMNS[kind]}", *CSV_SCHEMAS[kind].names[1:]]
    return sorted(columns, key=lambda column: column != "alert_id")


def _build_view_sql(kind: str) -> str:
    """Build the SQL for a staging view. Alerts are exported repeatedly, so deduplicate to the latest per ID."""
    select_list = ", ".join(_select_expressions(kind))
    table_placeholder = f"{{{EXPORTS.raw_tables[kind]}}}"
    if kind != "fraud_alerts":
        return f"SELECT {select_list} FROM {table_placeholder}"
    latest_expr = f"max_by(struct({select_list}), struct(timestamp, record_id))"
    return f"SELECT latest.* FROM (SELECT {latest_expr} AS latest FROM {table_placeholder} GROUP BY alert_id)"
