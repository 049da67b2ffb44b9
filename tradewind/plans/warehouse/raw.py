"""Raw layer: all well-formed records from the summary and alert exports, including duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tradewind.functions.amounts import sum_or_zero
from tradewind.operators.joins import union_all
from tradewind.plans.loading import FileLoad
from tradewind.session import scratch
from tradewind.sinks.store import TableStore
from tradewind.sinks.upkeep import partition_recent_rows
from tradewind.sources.csv_records import FILE_KEY, parse_valid_records
from tradewind.sources.landed_files import ingest_new_lines
from tradewind.sources.tables import read_table

EXPORTS = FileLoad(
    raw_tables={
        "analytics_summary": "raw_analytics",
        "inventory_summary": "raw_inventory",
        "fraud_alerts": "raw_fraud",
    },
    ledger="export_files",
    quarantine="export_rejects",
)


def read_export(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read one export kind using its raw table schema. Return an empty DataFrame if the export is missing."""
    return parse_valid_records(
        read_table(spark, data_dir, "csv_records", missing_ok=True), kind
    )


def export_raw_load(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Load new export files into the three raw tables, quarantine malformed lines and return per-file statistics."""
    with TableStore(spark, home).transaction() as txn:
        EXPORTS.load_new(txn, read_table(spark, data_dir, "csv_records"))
    return EXPORTS.accounts(txn).select(
        *FILE_KEY,
        "loaded_rows",
        col("bad_records").alias("rejected_rows"),
        "first_bad_line",
        "min_time",
        "max_time",
    )


def growing_export_load(spark: SparkSession, landing_dir: str, home: str) -> DataFrame:
    """Load lines appended to the CSV exports under ``landing_dir`` into the raw tables exactly once.

    Returns each file's loaded and rejected row counts for this run, and its total stored row count.
    """
    store = TableStore(spark, home)
    with scratch(spark) as materialize_fn, store.transaction() as load_txn:
        EXPORTS.load_new(
            load_txn,
            ingest_new_lines(
                load_txn, landing_dir, list(EXPORTS.raw_tables), materialize_fn
            ),
        )
    with store.transaction() as partition_txn:
        partition_recent_rows(partition_txn)

    # The ledger is committed atomically with the raw tables, so use its row counts to avoid a full scan.
    stored_counts = partition_txn.read(EXPORTS.ledger).select(
        *FILE_KEY, col("loaded_rows").alias("stored_rows")
    )
    file_stats = union_all([stored_counts, load_txn.read_added(EXPORTS.ledger)])
    return file_stats.groupBy(*FILE_KEY).agg(
        sum_or_zero("loaded_rows").alias("loaded_rows"),
        sum_or_zero("bad_records").alias("rejected_rows"),
        F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"),
        sum_or_zero("stored_rows").alias("stored_rows"),
    )
