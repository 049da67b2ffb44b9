"""The marketplace's staging layer: nine views from which every table and report is built."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradewind.operators.dedup import last_per_key
from tradewind.plans.retail.loads import EXTRACTS, UPLOADS, read_uploads
from tradewind.schemas import CSV_SCHEMAS, TABLE_SCHEMAS
from tradewind.sinks.store import StoreSnapshot, Transaction
from tradewind.sources.tables import read_table

# Maps each view to its source extract or upload type.
VIEWS = {
    "customers": "retail_customers",
    "orders": "retail_orders",
    "order_items": "retail_order_items",
    "payments": "retail_payments",
    "products": "retail_products",
    "reviews": "retail_reviews",
    "category_translation": "category_translation",
    "sellers": "sellers",
    "geolocation": "geolocation",
}

_RAW_TABLES = {**EXTRACTS, **UPLOADS.raw_tables}
_COLUMNS = {
    source: schema.names for source, schema in {**TABLE_SCHEMAS, **CSV_SCHEMAS}.items()
}


class Staging:
    """Non-materialized views by name, e.g. ``staging["orders"]``. Each selects its source's declared columns."""

    def __init__(self, read_source: Callable[[str], DataFrame]):
        self._read_source = read_source

    @classmethod
    def over_inputs(cls, spark: SparkSession, data_dir: str) -> Staging:
        """Create staging views over the Parquet input tables and landed uploads in ``data_dir``."""
        return cls(
            lambda source: (read_table if source in EXTRACTS else read_uploads)(
                spark, data_dir, source
            )
        )

    @classmethod
    def over_raw_tables(cls, snapshot: StoreSnapshot) -> Staging:
        """Create staging views over the raw tables loaded into a store."""
        return cls(lambda source: snapshot.read(_RAW_TABLES[source]))

    def __getitem__(self, view: str) -> DataFrame:
        source = VIEWS[view]
        return self._read_source(source).select(*_COLUMNS[source])

    def register_views(self) -> None:
        """Register the views as SQL temp views named ``src_customers``, ``src_orders`` and so on."""
        for view in VIEWS:
            self[view].createOrReplaceTempView(f"src_{view}")


def define_staging_views(txn: Transaction) -> None:
    """Persist the view definitions alongside the raw tables, for use in later sessions."""
    for view, source in VIEWS.items():
        txn.views[f"src_{view}"] = (
            f"SELECT {', '.join(_COLUMNS[source])} FROM {{{_RAW_TABLES[source]}}}"
        )


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each review. Prune unused columns first, as messages are long."""
    return last_per_key(reviews, ["review_id"], ["loaded_at"]).drop("loaded_at")
