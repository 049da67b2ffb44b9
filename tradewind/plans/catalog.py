"""Publish both warehouses to one location, as separate schemas that any later session can register."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tradewind.operators.joins import union_all
from tradewind.plans.retail.loads import EXTRACTS, UPLOADS
from tradewind.plans.retail.staging import Staging, define_staging_views
from tradewind.plans.retail.star import STAR_TABLE_BUILDERS, write_star_tables
from tradewind.plans.warehouse.build import TABLES, rebuild_warehouse
from tradewind.session import run_in_parallel, new_work_dir
from tradewind.sinks.catalog import register_schema
from tradewind.sinks.store import TableStore
from tradewind.sources.tables import read_table

# Maps each warehouse's schema (also its subdirectory name) to the schema that holds its views.
VIEW_SCHEMAS = {"shop": "shop", "retail": "retail_staging"}


def register_warehouses(spark: SparkSession, location: str) -> None:
    """Register the warehouses at ``location`` as ``shop.*``, ``retail.*`` and ``retail_staging.*``."""
    for schema, view_schema in VIEW_SCHEMAS.items():
        register_schema(
            TableStore(spark, f"{location}/{schema}").latest(), schema, view_schema
        )


def warehouse_catalog(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the event warehouse and the marketplace star schema, then list their tables from a new session.

    Other jobs update them by using ``<location>/shop`` or ``<location>/retail`` as their job home.
    """
    location, csv_records = location or new_work_dir(spark, "warehouses"), read_table(
        spark, data_dir, "csv_records"
    )
    shop_store, retail_store = (
        TableStore(spark, f"{location}/{schema}") for schema in VIEW_SCHEMAS
    )
    run_in_parallel(
        spark,
        [
            partial(rebuild_warehouse, shop_store, csv_records),
            partial(_rebuild_marketplace, retail_store, data_dir),
        ],
    )

    new_session = spark.newSession()
    register_warehouses(new_session, location)
    tables_by_schema = {"shop": TABLES, "retail": STAR_TABLE_BUILDERS}
    return union_all(
        _describe(new_session, schema, table)
        for schema in tables_by_schema
        for table in tables_by_schema[schema]
    )


def _rebuild_marketplace(store: TableStore, data_dir: str) -> None:
    """Rebuild the marketplace warehouse, including raw tables so the staging views have no external dependencies."""
    spark = store.spark
    with store.transaction() as txn:
        txn.overwrite_all(
            {
                table: read_table(spark, data_dir, extract)
                for extract, table in EXTRACTS.items()
            }
        )
        UPLOADS.reload(txn, read_table(spark, data_dir, "csv_records"))
        define_staging_views(txn)
        write_star_tables(txn, Staging.over_raw_tables(txn))


def _describe(spark: SparkSession, schema: str, table: str) -> DataFrame:
    df = spark.table(f"{schema}.{table}")
    return df.agg(
        lit(schema).alias("schema_name"),
        lit(table).alias("table_name"),
        count("*").alias("row_count"),
        lit(", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)).alias(
            "column_list"
        ),
    )
