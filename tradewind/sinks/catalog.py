"""Register a store's tables and views as ``schema.name`` in the Spark catalog, without reading or copying data."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tradewind.session import new_work_dir
from tradewind.sinks.store import PARTITION_SCHEMA, StoreSnapshot


def register_schema(
    snapshot: StoreSnapshot, schema: str, view_schema: str | None = None
) -> None:
    """Register each table as an external Parquet table with its committed partitions, then create the views.

    Filtering on ``stored_day`` prunes partitions; recently appended rows are in the ``recent`` partition.
    The schema stays pinned to this snapshot until it is registered again.
    """
    spark = snapshot.spark
    view_schema = view_schema or schema
    for name in {schema, view_schema}:
        # Dropping a schema deletes its location, so keep that separate from the table data.
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_quote_sql_string(new_work_dir(spark, 'schema'))}"
        )
    for table in snapshot.contents:
        _register_table(snapshot, table, f"{schema}.{table}")
    for view, sql_template in snapshot.views.items():
        query = sql_template.format_map(
            {table: f"{schema}.{table}" for table in snapshot.contents}
        )
        spark.sql(f"CREATE OR REPLACE VIEW {view_schema}.{view} AS {query}")


def _register_table(snapshot: StoreSnapshot, table: str, name: str) -> None:
    spark = snapshot.spark
    columns_ddl = (
        StructType([*snapshot.schema(table), *PARTITION_SCHEMA]).toNullable().toDDL()
    )
    _drop_external_table(spark, name)
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet PARTITIONED BY ({', '.join(PARTITION_SCHEMA.names)})"
        f" LOCATION {_quote_sql_string(snapshot.root.path(table))}"
    )
    if partitions := [
        _partition_clause(folder, snapshot.root.path(folder))
        for folder in snapshot.folders(table)
    ]:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(partitions)}")


def _drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table, keeping its files. Raise for other table types, which the store does not own."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"the catalog already has another {name}")
        spark.sql(f"DROP TABLE {name}")


def _partition_clause(folder: str, path: str) -> str:
    partition_spec = (part.split("=") for part in folder.split("/")[1:])
    return f"PARTITION ({', '.join(f'{column} = {value!r}' for column, value in partition_spec)}) LOCATION {_quote_sql_string(path)}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
