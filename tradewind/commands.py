"""Commands that operate on files and table stores instead of a directory of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tradewind.operators.expectations import Expectation, profile_tables
from tradewind.plans.catalog import register_warehouses
from tradewind.plans.collecting import ingest_lines
from tradewind.plans.retail.loads import EXTRACTS, load_extracts
from tradewind.plans.retail.reviews import snapshot_reviews
from tradewind.plans.retail.staging import Staging
from tradewind.plans.retail.star import (
    STAR_TABLE_BUILDERS,
    build_star_schema,
    load_category_dimension,
)
from tradewind.plans.warehouse.raw import growing_export_load
from tradewind.schemas import STRING, make_schema
from tradewind.sinks.envelopes import stream_keyed_messages, stream_unkeyed_messages
from tradewind.sinks.home import JobHome
from tradewind.sinks.store import TableStore
from tradewind.sinks.upkeep import partition_recent_rows, list_orphaned_folders
from tradewind.streaming.publishing import KafkaRelay
from tradewind.streaming.runs import CATCH_UP_RUN_CONFIG, Run


def collect_csv_lines(
    spark: SparkSession, landing_dir: str, data_dir: str
) -> DataFrame:
    """Append new lines from exported and uploaded CSV files in ``landing_dir`` to csv_records in ``data_dir``."""
    lines_df = ingest_lines(JobHome(spark, data_dir), landing_dir)
    return lines_df.groupBy("file_kind").agg(
        count_distinct("file_name").alias("files"), count("*").alias("lines")
    )


def retail_raw_load(
    spark: SparkSession,
    csv_dir: str,
    home: str,
    crlf: bool = False,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load the marketplace's seven CSV extracts into typed raw tables."""
    tables = load_extracts(
        TableStore(spark, home), csv_dir, "\r\n" if crlf else "\n", loaded_at
    )
    return profile_tables(tables, EXTRACTS.values())


def retail_category_load(spark: SparkSession, lookup_file: str, home: str) -> DataFrame:
    """Load the category lookup from a CSV file and publish it as the category dimension."""
    return load_category_dimension(TableStore(spark, home), lookup_file)


def retail_star_from_raw(
    spark: SparkSession, home: str, snapshot_time: datetime | None = None
) -> DataFrame:
    """Rebuild the marketplace star schema from the stored raw tables, optionally taking a review snapshot."""
    store = TableStore(spark, home)
    staging = Staging.over_raw_tables(store.latest())
    if snapshot_time:
        snapshot_reviews(store, staging, snapshot_time)
    return profile_tables(build_star_schema(store, staging), STAR_TABLE_BUILDERS)


def relay_to_kafka(
    spark: SparkSession,
    folder: str,
    topic: str,
    home: str,
    keyed: bool = False,
    run: Run = CATCH_UP_RUN_CONFIG,
) -> DataFrame:
    """Forward alerts (``keyed``) or dead letters (unkeyed) from a job's output directory to a Kafka topic."""
    if not run.kafka_servers:
        raise ValueError("the relay needs kafka_servers")
    messages = (
        stream_keyed_messages(spark, folder)
        if keyed
        else stream_unkeyed_messages(spark, folder)
    )
    return run.result_of(KafkaRelay(messages, run.kafka_servers, topic, home))


def failing_rows(
    spark: SparkSession, home: str, table: str, column: str, test: str = "not_null"
) -> DataFrame:
    """Run a data quality test on a stored table and return the failures."""
    return Expectation(table, column, test).failing_rows(
        TableStore(spark, home).latest()
    )


def sql(spark: SparkSession, home: str, query: str) -> DataFrame:
    """Run a Spark SQL query against a table store."""
    TableStore(spark, home).latest().register_views()
    return spark.sql(query)


def warehouse_sql(spark: SparkSession, location: str, query: str) -> DataFrame:
    """Run a Spark SQL query against the ``shop``, ``retail`` and ``retail_staging`` schemas at ``location``."""
    register_warehouses(spark, location)
    return spark.sql(query)


def compact(spark: SparkSession, home: str) -> DataFrame:
    """Compact a table store's appended rows into daily partitions and list the orphaned directories."""
    with TableStore(spark, home).transaction() as txn:
        partition_recent_rows(txn, min_appends=1)
    return spark.createDataFrame(
        [(path,) for path in list_orphaned_folders(txn)],
        make_schema(unused_folder=STRING),
    )


_COMMANDS = (
    collect_csv_lines,
    growing_export_load,
    retail_raw_load,
    retail_category_load,
    retail_star_from_raw,
    relay_to_kafka,
    failing_rows,
    sql,
    warehouse_sql,
    compact,
)

COMMANDS = {command.__name__: command for command in _COMMANDS}
