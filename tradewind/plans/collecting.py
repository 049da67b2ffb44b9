"""Ingest landed CSV files into the ``csv_records`` table, the source for dashboards and load jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, regexp_replace, substring_index, when

from tradewind.schemas import CSV_SCHEMAS
from tradewind.session import scratch
from tradewind.sinks.home import CYCLE_FILE_PATTERN, JobHome
from tradewind.sources.landed_files import is_from_exporter, ingest_new_lines
from tradewind.sources.tables import read_table, write_parquet

_LINES_TABLE = "csv_records"


def ingest_lines(job_home: JobHome, landing_dir: str) -> DataFrame:
    """Ingest new lines from ``landing_dir`` into the job home's ``csv_records``, making it usable as a data directory.

    When one of the library's exporters corrects a window, the new line replaces the earlier one.
    """
    spark = job_home.spark
    table_dir = f"{_LINES_TABLE}.parquet"
    job_home.folder(table_dir)
    with scratch(spark) as checkpoint, job_home.transaction() as txn:
        new_lines = ingest_new_lines(txn, landing_dir, list(CSV_SCHEMAS), checkpoint)
        if txn.changed:
            existing_lines = read_table(spark, job_home.home.path(), _LINES_TABLE)
            job_home.export_in_place(
                txn,
                table_dir,
                new_lines,
                write_parquet,
                existing_lines,
                _export_window_key(),
            )
    return read_table(spark, job_home.home.path(), _LINES_TABLE)


def _export_window_key() -> Column:
    """Build the upsert key: directory and timestamp for an exporter's summary lines.

    Other lines are keyed by ``record_id``, so they never replace another line.
    """
    is_summary = col("file_kind").isin("analytics_summary", "inventory_summary") & (
        col("line_no") > 1
    )
    window_key = array(
        regexp_replace("file_name", CYCLE_FILE_PATTERN, ""),
        substring_index("line_text", ",", 1),
    )
    return when(is_summary & is_from_exporter(), window_key).otherwise(
        array(col("record_id").cast("string"))
    )
