"""The marketplace star schema: five dimension tables and four fact tables, built from the staging views.

The category lookup has no broadcast hint. Spark broadcasts it automatically because its file is small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradewind.operators.expectations import profile_tables
from tradewind.operators.joins import skew_join, union_all
from tradewind.plans.retail.staging import Staging, get_latest_reviews
from tradewind.schemas import TABLE_SCHEMAS
from tradewind.sinks.store import StoreSnapshot, TableStore, Transaction
from tradewind.sources.lookups import load_lookup

_OWNER = "the marketplace warehouse"


def get_translated_products(staging: Staging) -> DataFrame:
    """Return every product, with the English name of its category if there is one."""
    return staging["products"].join(
        staging["category_translation"], "product_category_name", "left"
    )


def join_orders_with_payments(staging: Staging) -> DataFrame:
    """Return each order once per payment row, or once with null payment columns if it has none.

    This is a left join written as an inner join plus an anti join, because Spark cannot split a skewed
    key on the nullable side of an outer join: a single task would process all of that order's payments.
    """
    orders = staging["orders"]
    payments = staging["payments"]
    unpaid_orders = orders.join(
        payments.select("order_id").distinct(), "order_id", "left_anti"
    )
    return union_all([skew_join(orders, payments, ["order_id"]), unpaid_orders])


def build_category_dimension(translations: DataFrame) -> DataFrame:
    return translations.select(
        col("product_category_name").alias("category_name_pt"),
        col("product_category_name_english").alias("category_name_en"),
    )


def order_dimension(staging: Staging) -> DataFrame:
    return staging["orders"].select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_estimated_delivery_date",
    )


def product_dimension(staging: Staging) -> DataFrame:
    measurement_columns = [
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ]
    return get_translated_products(staging).select(
        "product_id", "product_category_name_english", *measurement_columns
    )


def order_fact(staging: Staging) -> DataFrame:
    return join_orders_with_payments(staging).select(
        "order_id", "customer_id", "order_purchase_timestamp", "payment_value"
    )


def product_fact(staging: Staging) -> DataFrame:
    category_name_en = col("product_category_name_english").alias("category_name_en")
    return get_translated_products(staging).select(
        "product_id", "product_category_name", category_name_en
    )


def review_fact(staging: Staging) -> DataFrame:
    columns = [
        "review_id",
        "order_id",
        "review_score",
        "review_creation_date",
        "loaded_at",
    ]
    return get_latest_reviews(staging["reviews"].select(*columns))


STAR_TABLE_BUILDERS: dict[str, Callable[[Staging], DataFrame]] = {
    "dim_customers": lambda staging: staging["customers"],
    "dim_orders": order_dimension,
    "dim_products": product_dimension,
    "dim_product_category": lambda staging: build_category_dimension(
        staging["category_translation"]
    ),
    "dim_sellers": lambda staging: staging["sellers"],
    "fct_orders": order_fact,
    "fct_payments": lambda staging: staging["payments"],
    "fct_products": product_fact,
    "fct_reviews": review_fact,
}


def write_star_tables(
    txn: Transaction,
    staging: Staging,
    tables: Iterable[str] = tuple(STAR_TABLE_BUILDERS),
) -> None:
    txn.claim(_OWNER)
    txn.overwrite_all({table: STAR_TABLE_BUILDERS[table](staging) for table in tables})


def build_star_schema(store: TableStore, staging: Staging) -> StoreSnapshot:
    """Register the staging views, then rebuild all nine tables from them in a single transaction."""
    staging.register_views()
    with store.transaction() as txn:
        write_star_tables(txn, staging)
    return txn


def load_category_dimension(store: TableStore, lookup_file: str) -> DataFrame:
    """Overwrite the stored category lookup from a CSV file, and write it as the category dimension."""
    lookup = load_lookup(
        store, "category_lookup", lookup_file, TABLE_SCHEMAS["category_translation"]
    )
    return store.save("dim_product_category", build_category_dimension(lookup))


def retail_star_build(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Rebuild the marketplace star schema and return row and null counts for each table."""
    return profile_tables(
        build_star_schema(
            TableStore(spark, home), Staging.over_inputs(spark, data_dir)
        ),
        STAR_TABLE_BUILDERS,
    )


def retail_dim_customers(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write the customer dimension: one row per customer record, with the buyer's unique ID."""
    return _build_star_table(spark, data_dir, home, "dim_customers")


def retail_dim_orders(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write the order dimension: each order's customer, status, purchase time and estimated delivery date."""
    return _build_star_table(spark, data_dir, home, "dim_orders")


def retail_dim_products(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write the product dimension with English category names, weight and size."""
    return _build_star_table(spark, data_dir, home, "dim_products")


def retail_dim_sellers(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write the seller dimension, skipping corrupt seller files. Sellers are not deduplicated."""
    return _build_star_table(spark, data_dir, home, "dim_sellers")


def retail_fct_orders(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write the order fact table: orders left-joined to their payments."""
    return _build_star_table(spark, data_dir, home, "fct_orders")


def retail_fct_payments(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write the payment fact table: every payment row, with its type and installments."""
    return _build_star_table(spark, data_dir, home, "fct_payments")


def retail_fct_products(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write the product fact table: every product with its Portuguese and English category names."""
    return _build_star_table(spark, data_dir, home, "fct_products")


def retail_fct_reviews(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write the review fact table: each review's order, current score and creation date."""
    return _build_star_table(spark, data_dir, home, "fct_reviews")


def _build_star_table(
    spark: SparkSession, data_dir: str, home: str | None, table: str
) -> DataFrame:
    with TableStore(spark, home).transaction() as txn:
        write_star_tables(txn, Staging.over_inputs(spark, data_dir), [table])
    return txn.read(table)
