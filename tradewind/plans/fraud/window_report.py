"""The fraud team's per-window report of payments, failures, alerts and cancelled orders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tradewind.operators.joins import union_all
from tradewind.operators.tallies import explode_facets, format_ranked_items, total
from tradewind.plans.fraud.rules import Rule, matches_any_rule
from tradewind.schemas import ORDERS_TOPIC, PAYMENTS_TOPIC
from tradewind.sources.messages import filter_by_topic


def build_fraud_facets(
    events: DataFrame, time_col: str, window_size: timedelta, rules: Sequence[Rule]
) -> DataFrame:
    """Split events by ``topic`` into payments and orders, and explode them into facets."""
    alerts = matches_any_rule(rules).cast("int")
    payments = explode_facets(
        filter_by_topic(events, PAYMENTS_TOPIC),
        time_col,
        window_size,
        {"payment": "status"},
        alerts=alerts,
    )
    return union_all(
        [
            payments,
            explode_facets(
                filter_by_topic(events, ORDERS_TOPIC),
                time_col,
                window_size,
                {"order": "status"},
            ),
        ]
    )


def build_fraud_report(facet_counts: DataFrame) -> DataFrame:
    return facet_counts.groupBy("window_start").agg(
        total("payment").alias("payments"),
        format_ranked_items("payment").alias("statuses"),
        total("payment", item="failed").alias("failed_payments"),
        total("payment", "alerts").alias("alerts_raised"),
        total("order").alias("order_events"),
        total("order", item="cancelled").alias("cancelled_orders"),
    )
