"""Business reports on the marketplace.

Payments and reviews are aggregated to one row per order before being joined to the items, to avoid
join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, when

from tradewind.functions.amounts import (
    to_money,
    zero_if_null,
    percent,
    safe_divide,
    sum_or_zero,
)
from tradewind.functions.text import fill_unknown
from tradewind.functions.times import month_start, seconds_between
from tradewind.operators.joins import skew_join
from tradewind.operators.ordering import exact_median
from tradewind.plans.retail.staging import Staging, get_latest_reviews
from tradewind.plans.retail.star import get_translated_products
from tradewind.session import materialize
from tradewind.sinks.store import TableStore

_SECONDS_PER_DAY = 86_400


def get_valid_deliveries(staging: Staging) -> DataFrame:
    """Return orders delivered at or after their purchase time, with ``actual_days`` and the customer columns."""
    purchased_at = col("order_purchase_timestamp")
    delivered_at = col("order_delivered_customer_date")
    delivery_days = (
        seconds_between(purchased_at, delivered_at).cast("double") / _SECONDS_PER_DAY
    )
    deliveries = (
        staging["orders"]
        .filter(delivered_at >= purchased_at)
        .withColumn("actual_days", delivery_days)
    )
    return skew_join(deliveries, staging["customers"], ["customer_id"], "left")


def retail_order_totals(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write a fact table with exactly one row per order, comparing the amount paid with the amount due."""
    staging = Staging.over_inputs(spark, data_dir)
    item_cost = zero_if_null(to_money("price")) + zero_if_null(
        to_money("freight_value")
    )
    item_totals = (
        staging["order_items"]
        .groupBy("order_id")
        .agg(count("*").alias("item_count"), F.sum(item_cost).alias("due"))
    )
    orders = (
        staging["orders"]
        .join(item_totals, "order_id", "left")
        .join(_aggregate_payments_per_order(staging), "order_id", "left")
    )
    order_totals = orders.select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        zero_if_null("item_count").alias("item_count"),
        zero_if_null("payment_count").alias("payment_count"),
        zero_if_null("due").cast("double").alias("amount_due"),
        zero_if_null("paid").cast("double").alias("amount_paid"),
        (zero_if_null("paid") - zero_if_null("due")).cast("double").alias("balance"),
    )
    return TableStore(spark, home).save("fct_order_totals", order_totals)


def retail_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue from delivered orders by month and English category, with its share of the monthly total."""
    staging = Staging.over_inputs(spark, data_dir)
    orders = _get_delivered_orders(staging).filter(
        col("order_purchase_timestamp").isNotNull()
    )
    items = _with_category(
        skew_join(staging["order_items"], orders, ["order_id"]), staging
    )
    category_totals = items.groupBy(
        month_start("order_purchase_timestamp").alias("purchase_month"), "category"
    ).agg(
        count("*").alias("item_count"),
        count_distinct("order_id").alias("order_count"),
        sum_or_zero(to_money("price")).alias("revenue"),
        sum_or_zero(to_money("freight_value")).cast("double").alias("freight"),
    )
    share_pct = percent(
        col("revenue"), F.sum("revenue").over(Window.partitionBy("purchase_month"))
    )
    return category_totals.withColumn("share_pct", share_pct).withColumn(
        "revenue", col("revenue").cast("double")
    )


def retail_state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered orders, buyers and payments by customer state."""
    staging = Staging.over_inputs(spark, data_dir)
    orders_with_payments = _get_delivered_orders(staging).join(
        _aggregate_payments_per_order(staging), "order_id", "left"
    )
    buyer_totals = (
        skew_join(orders_with_payments, staging["customers"], ["customer_id"], "left")
        .groupBy(
            fill_unknown("customer_state").alias("customer_state"), "customer_unique_id"
        )
        .agg(count("*").alias("orders"), F.sum("paid").alias("paid"))
    )
    return buyer_totals.groupBy("customer_state").agg(
        F.sum("orders").alias("order_count"),
        count("customer_unique_id").alias("buyer_count"),
        count(when(col("orders") > 1, col("customer_unique_id"))).alias(
            "repeat_buyers"
        ),
        sum_or_zero("paid").cast("double").alias("revenue"),
        safe_divide(sum_or_zero("paid"), F.sum("orders")).alias("avg_order_value"),
    )


def retail_seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's revenue, late shipments and review scores for delivered orders."""
    staging = Staging.over_inputs(spark, data_dir)
    items = staging["order_items"].filter(col("seller_id").isNotNull())
    sales = (
        skew_join(items, _get_delivered_orders(staging), ["order_id"])
        .groupBy("seller_id", "order_id")
        .agg(
            count("*").alias("items"),
            F.sum(to_money("price")).alias("earned"),
            count_if(
                col("order_delivered_carrier_date") > col("shipping_limit_date")
            ).alias("late"),
        )
    )
    sales_with_reviews = skew_join(
        sales, _aggregate_reviews_per_order(staging), ["order_id"], "left"
    )
    return sales_with_reviews.groupBy("seller_id").agg(
        F.sum("items").alias("item_count"),
        count("*").alias("order_count"),
        sum_or_zero("earned").cast("double").alias("revenue"),
        F.sum("late").alias("late_items"),
        sum_or_zero("reviews").alias("review_count"),
        safe_divide(F.sum("points"), F.sum("reviews")).alias("avg_review_score"),
    )


def retail_category_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review scores by English category. A review counts once for each category in its order."""
    staging = Staging.over_inputs(spark, data_dir)
    order_categories = (
        _with_category(staging["order_items"], staging)
        .select("order_id", "category")
        .distinct()
    )
    review_totals = _aggregate_reviews_per_order(
        staging,
        low=col("review_score") <= 2,
        commented=col("review_comment_message") != "",
    )
    return (
        skew_join(order_categories, review_totals, ["order_id"])
        .groupBy("category")
        .agg(
            F.sum("reviews").alias("review_count"),
            F.sum("low").alias("low_reviews"),
            F.sum("commented").alias("commented_reviews"),
            safe_divide(F.sum("points"), F.sum("reviews")).alias("avg_review_score"),
        )
    )


def retail_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery times and late deliveries by customer state and purchase month."""
    group_keys = ["customer_state", "purchase_month"]
    is_late = col("order_delivered_customer_date").cast("date") > col(
        "order_estimated_delivery_date"
    ).cast("date")
    orders = materialize(
        get_valid_deliveries(Staging.over_inputs(spark, data_dir)).select(
            fill_unknown("customer_state").alias("customer_state"),
            month_start("order_purchase_timestamp").alias("purchase_month"),
            "actual_days",
            is_late.alias("late"),
        )
    )
    totals = orders.groupBy(*group_keys).agg(
        count("*").alias("order_count"),
        avg("actual_days").alias("avg_days"),
        count_if("late").alias("late_orders"),
    )
    medians = exact_median(orders, group_keys, "actual_days").withColumnRenamed(
        "median", "median_days"
    )
    return totals.join(medians, group_keys).select(
        *group_keys, "order_count", "avg_days", "median_days", "late_orders"
    )


def _get_delivered_orders(staging: Staging) -> DataFrame:
    return staging["orders"].filter(col("order_status") == "delivered")


def _with_category(items: DataFrame, staging: Staging) -> DataFrame:
    items_with_products = skew_join(
        items, get_translated_products(staging), ["product_id"], "left"
    )
    return items_with_products.withColumn(
        "category", fill_unknown("product_category_name_english")
    )


def _aggregate_payments_per_order(staging: Staging) -> DataFrame:
    payments = (
        staging["payments"]
        .select("order_id", "payment_sequential", "payment_value")
        .distinct()
    )
    return payments.groupBy("order_id").agg(
        count("*").alias("payment_count"),
        F.sum(to_money("payment_value")).alias("paid"),
    )


def _aggregate_reviews_per_order(staging: Staging, **conditions: Column) -> DataFrame:
    """Aggregate each order's current reviews with a valid score, and count those that match each condition."""
    flags = [condition.alias(name) for name, condition in conditions.items()]
    reviews = get_latest_reviews(
        staging["reviews"].select(
            "review_id", "loaded_at", "order_id", "review_score", *flags
        )
    )
    return (
        reviews.filter(col("review_score").between(1, 5))
        .groupBy("order_id")
        .agg(
            count("*").alias("reviews"),
            F.sum("review_score").alias("points"),
            *(count_if(name).alias(name) for name in conditions),
        )
    )
