"""The marketplace's raw layer: extracts of its own tables, and files that partners upload."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradewind.functions.times import timestamp_literal
from tradewind.operators.joins import skew_join
from tradewind.plans.loading import FileLoad
from tradewind.schemas import CSV_SCHEMAS, TABLE_SCHEMAS
from tradewind.sinks.store import StoreSnapshot, TableStore
from tradewind.sources.csv_files import read_csv
from tradewind.sources.csv_records import (
    FILE_KEY,
    validate_lines,
    is_malformed,
    select_typed_records,
)
from tradewind.sources.tables import read_table

# Maps each extract to its target raw table.
EXTRACTS = {
    "retail_customers": "raw_customers",
    "retail_orders": "raw_orders",
    "retail_order_items": "raw_order_items",
    "retail_payments": "raw_payments",
    "retail_products": "raw_products",
    "retail_reviews": "raw_reviews",
    "category_translation": "raw_category_translation",
}

UPLOADS = FileLoad(
    raw_tables={"sellers": "raw_sellers", "geolocation": "raw_geolocation"},
    ledger="upload_files",
    quarantine="upload_rejects",
    all_or_nothing=True,
)


def load_extracts(
    store: TableStore,
    csv_dir: str,
    line_sep: str = "\n",
    loaded_at: datetime | None = None,
) -> StoreSnapshot:
    """Overwrite the raw tables from the CSV directories ``<csv_dir>/<extract>`` and register them as views.

    A single malformed record fails the load and leaves all existing raw tables unchanged. Pass
    ``loaded_at`` if the review files lack that column.
    """

    def read_extract(extract: str) -> DataFrame:
        literal_cols = (
            {"loaded_at": timestamp_literal(loaded_at)}
            if loaded_at and "loaded_at" in TABLE_SCHEMAS[extract].names
            else {}
        )
        file_schema = StructType(
            [
                field
                for field in TABLE_SCHEMAS[extract]
                if field.name not in literal_cols
            ]
        )
        return read_csv(
            store.spark, f"{csv_dir}/{extract}", file_schema, line_sep
        ).withColumns(literal_cols)

    extracts = {table: read_extract(extract) for extract, table in EXTRACTS.items()}
    with store.transaction() as txn:
        txn.overwrite_all(extracts)
    txn.register_views()
    return txn


def read_uploads(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Return the records from files of ``kind`` with no malformed lines, as the raw table would store them."""
    validated = validate_lines(read_table(spark, data_dir, "csv_records"), [kind])
    malformed_files = validated.filter(is_malformed()).select(*FILE_KEY).distinct()
    return select_typed_records(
        skew_join(validated, malformed_files, FILE_KEY, "left_anti"), kind
    ).select(*CSV_SCHEMAS[kind].names)


def retail_strict_load(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Load the new seller and location files, each all-or-nothing, and return a load summary per file."""
    with TableStore(spark, home).transaction() as txn:
        UPLOADS.load_new(txn, read_table(spark, data_dir, "csv_records"))
    return UPLOADS.accounts(txn).select(
        *FILE_KEY, "status", "records", "bad_records", "loaded_rows", "first_bad_line"
    )
