"""Small lookup tables loaded from CSV files into a table store."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradewind.files import HadoopDirectory
from tradewind.schemas import STRING, make_schema
from tradewind.session import new_work_dir
from tradewind.sinks.store import TableStore
from tradewind.sources.csv_files import read_csv

COUNTRY_SCHEMA = make_schema(country_code=STRING, country_name=STRING)


def load_lookup(
    store: TableStore, table: str, path: str, schema: StructType
) -> DataFrame:
    """Overwrite a lookup table with the contents of a CSV file, which may start with a byte order mark."""
    return store.save(table, read_csv(store.spark, path, schema))


def stage_bundled_file(spark: SparkSession, name: str) -> str:
    """Copy a package resource to the shared work directory so that executors can read it."""
    staging_dir = HadoopDirectory(spark, new_work_dir(spark, "lookup"))
    staging_dir.publish_text(
        name, resources.files(__package__).joinpath(name).read_text(encoding="utf-8")
    )
    return staging_dir.path(name)
