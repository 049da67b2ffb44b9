"""Predicting payment failures, order cancellations and delivery times from features known at creation time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, dayofweek, when

from tradewind.default_dates import MARKETPLACE_TRAINING_END, TRAINING_END
from tradewind.functions.times import timestamp_literal
from tradewind.operators.dedup import deduplicate_events
from tradewind.plans.fraud.rules import DEFAULT_THRESHOLDS
from tradewind.plans.models.fitting import (
    MAX_ITERATIONS,
    Features,
    bucketize,
    fit_classifier,
    fit_duration_regressor,
    normalize_category,
    log_scale,
    predict_probability,
    predict_duration,
)
from tradewind.plans.retail.reports import get_valid_deliveries
from tradewind.plans.retail.staging import Staging
from tradewind.plans.shop.orders import get_order_outcomes
from tradewind.sources.tables import read_table


def payment_features() -> Features:
    """Return the features for the payment failure model.

    Failures rise with the amount, but card testing makes tiny amounts fail too, so the amount is
    encoded both as a numeric feature and as buckets.
    """
    return {
        "method_label": normalize_category("payment_method"),
        "amount_size": F.round(log_scale("amount"), 1),
        "amount_band": bucketize(log_scale("amount")),
        "new_account": (
            col("account_age_days") < DEFAULT_THRESHOLDS.new_account_days
        ).cast("double"),
    }


def order_features() -> Features:
    value = when(col("order_total") > 0, col("order_total")).otherwise(
        col("unit_price")
    )
    return {
        "category_label": normalize_category("category"),
        "warehouse_label": normalize_category("warehouse_id"),
        "value_size": F.round(log_scale(value), 1),
    }


def delivery_features() -> Features:
    state = normalize_category("customer_state")
    return {
        "state_label": state,
        "region_label": concat_ws(
            "/", state, bucketize(col("customer_zip_code_prefix") / 10_000)
        ),
        "purchase_weekday": dayofweek(
            col("order_purchase_timestamp").cast("date")
        ).cast("string"),
    }


def payment_failure_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    training_end: datetime = TRAINING_END,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train a failure classifier and return scores and true labels for payments from ``training_end`` on."""
    completed = read_table(spark, data_dir, "payment_events").filter(
        col("status").isin("success", "failed")
    )
    input_cols = [
        "event_ts",
        "amount",
        "currency",
        "payment_method",
        "account_age_days",
    ]
    payments = deduplicate_events(
        completed, *input_cols, (col("status") == "failed").alias("failed")
    )
    in_training = col("event_ts") < timestamp_literal(training_end)

    model_dir = fit_classifier(
        payments.filter(in_training),
        payment_features(),
        "failed",
        model_dir,
        max_iterations,
    )
    scored = predict_probability(
        payments.filter(~in_training), payment_features(), model_dir, "failure_score"
    )
    return scored.select("event_id", "failed", "failure_score")


def order_cancellation_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    training_end: datetime = TRAINING_END,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train a cancellation classifier and score the orders placed from ``training_end`` on."""
    events = read_table(spark, data_dir, "order_events")
    input_cols = ["category", "warehouse_id", "unit_price", "order_total"]
    in_training = col("event_ts") < timestamp_literal(training_end)

    # Apply the training cutoff before deriving outcomes, so a later cancellation cannot leak into a label.
    train_df = get_order_outcomes(events.filter(in_training), *input_cols)
    model_dir = fit_classifier(
        train_df, order_features(), "cancelled", model_dir, max_iterations
    )
    test_df = get_order_outcomes(events, *input_cols).filter(~in_training)
    scored = predict_probability(test_df, order_features(), model_dir, "cancel_score")
    return scored.select("order_id", "cancelled", "cancel_score")


def retail_delivery_days_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    training_end: datetime = MARKETPLACE_TRAINING_END,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train on deliveries completed before ``training_end`` and predict delivery days for later purchases."""
    orders = get_valid_deliveries(Staging.over_inputs(spark, data_dir))
    train_df = orders.filter(
        col("order_delivered_customer_date") < timestamp_literal(training_end)
    )
    test_df = orders.filter(
        col("order_purchase_timestamp") >= timestamp_literal(training_end)
    )

    model_dir = fit_duration_regressor(
        train_df, delivery_features(), "actual_days", model_dir, max_iterations
    )
    scored = predict_duration(test_df, delivery_features(), model_dir, "predicted_days")
    return scored.select("order_id", "actual_days", "predicted_days")
