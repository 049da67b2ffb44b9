"""Anomaly scoring for payments that are below the fraud thresholds but unusual for their account or order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expm1,
    greatest,
    lit,
    log,
    struct,
    var_pop,
    when,
)

from tradewind.default_dates import TRAINING_END
from tradewind.functions.amounts import zero_if_null
from tradewind.functions.text import fill_unknown
from tradewind.functions.times import timestamp_literal
from tradewind.operators.dedup import last_per_key
from tradewind.operators.joins import skew_join
from tradewind.operators.ordering import with_row_number
from tradewind.plans.fraud.rules import matches_any_rule, is_active, threshold_rules
from tradewind.plans.models.fitting import normalize_category, log_scale
from tradewind.plans.shop.orders import get_order_placements
from tradewind.session import materialize
from tradewind.sources.tables import read_table

# Pseudo-count of average payments, used to smooth each account's statistics towards the global ones.
_PRIOR_PAYMENTS = 3

# Boolean risk indicators. The rarer a flag is in the training data, the more it adds to the score.
_RISK_FLAGS = ("paid_for_someone_else", "amount_differs_from_order")


def build_payment_features(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the latest active event of each payment with its model features."""
    valid_payments = payments.filter(is_active()).dropna(
        subset=["payment_id", "user_id", "amount"]
    )
    events = valid_payments.select(
        "payment_id",
        "event_ts",
        "event_id",
        "order_id",
        "user_id",
        "amount",
        log_scale("amount").alias("size"),
        fill_unknown(normalize_category("payment_method")).alias("method"),
    )
    placements = get_order_placements(
        orders.withColumnRenamed("user_id", "buyer"), "buyer", "order_total"
    )
    latest = last_per_key(events, ["payment_id"], ["event_ts", "event_id"])
    joined = skew_join(
        latest, placements.drop("event_ts", "event_id"), ["order_id"], "left"
    )
    flags = [col("user_id") != col("buyer"), col("amount") != col("order_total")]
    return joined.withColumns(
        {name: flag.eqNullSafe(True) for name, flag in zip(_RISK_FLAGS, flags)}
    )


def score_payments(history: DataFrame, payments: DataFrame) -> DataFrame:
    """Score payments by surprisal, in nats, given ``history``. Both inputs come from ``build_payment_features``."""
    global_stats = history.agg(
        struct(
            zero_if_null(avg("size")).alias("mean"),
            greatest(var_pop("size"), lit(0.01)).alias("variance"),
            *(
                ((count_if(flag) + 1) / (count("*") + 2)).alias(flag)
                for flag in _RISK_FLAGS
            ),
        )
    )
    account_stats = history.groupBy("user_id").agg(
        count("*").alias("past_payments"),
        F.sum("size").alias("size_sum"),
        var_pop("size").alias("size_variance"),
    )
    method_counts = history.groupBy("user_id", "method").agg(
        count("*").alias("method_uses")
    )
    with_account = skew_join(
        payments.withColumn("everybody", global_stats.scalar()),
        account_stats,
        ["user_id"],
        "left",
    )
    enriched = skew_join(with_account, method_counts, ["user_id", "method"], "left")

    past_count = zero_if_null("past_payments")
    mean = _smoothed_mean(zero_if_null("size_sum"), col("everybody.mean"))
    variance = _smoothed_mean(
        past_count * zero_if_null("size_variance"), col("everybody.variance")
    )
    surprisals = {
        "unusual_amount": (col("size") - mean) ** 2 / (2 * variance),
        "unusual_method": log((past_count + 1) / (zero_if_null("method_uses") + 1)),
        **{
            flag: when(col(flag), -log(f"everybody.{flag}")).otherwise(0.0)
            for flag in _RISK_FLAGS
        },
    }
    reasons = [
        struct(surprisal.alias("nats"), lit(name).alias("name"))
        for name, surprisal in surprisals.items()
    ]
    return enriched.select(
        "payment_id",
        "event_id",
        "event_ts",
        "user_id",
        "order_id",
        "amount",
        past_count.alias("past_payments"),
        expm1(mean).alias("usual_amount"),
        sum(surprisals.values()).alias("anomaly_score"),
        greatest(*reasons)["name"].alias("main_reason"),
    )


def payment_anomaly_scores(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Fit a baseline per account and rank the later payments that raise no alert, most anomalous first."""
    payments = read_table(spark, data_dir, "payment_events")
    orders = read_table(spark, data_dir, "order_events")
    in_training = col("event_ts") < timestamp_literal(training_end)

    history = materialize(
        build_payment_features(payments.filter(in_training), orders.filter(in_training))
    )
    flagged = (
        payments.filter(matches_any_rule(threshold_rules()))
        .select("payment_id")
        .distinct()
    )
    unflagged = build_payment_features(payments.filter(~in_training), orders).join(
        flagged, "payment_id", "left_anti"
    )
    scored = score_payments(history, unflagged)
    ranked = with_row_number(scored, [desc("anomaly_score"), "payment_id"], "rank_no")
    return ranked.select("rank_no", *scored.columns)


def _smoothed_mean(account_total: Column, prior_mean: Column) -> Column:
    return (account_total + _PRIOR_PAYMENTS * prior_mean) / (
        zero_if_null("past_payments") + _PRIOR_PAYMENTS
    )
