"""Fraud rules, defined as column expressions so that batch and streaming jobs can share them."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from tradewind.functions.amounts import format_rupees
from tradewind.functions.text import first_null_column, fill_unknown

# Funds are transferred only in these statuses, so only they are checked against the thresholds.
ACTIVE_STATUSES = ("initiated", "success")

# A payment missing any of these fields cannot be evaluated or reported.
REQUIRED_FIELDS = ("amount", "account_age_days", "user_id", "payment_id", "order_id")


@dataclass(frozen=True)
class Thresholds:
    """An account younger than ``new_account_days`` is new. Amounts above a threshold raise an alert."""

    new_account_days: int = 7
    new_account_amount: float = 50_000
    any_account_amount: float = 200_000


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True, eq=False)
class Rule:
    """A predicate on a payment's columns and the alert that it raises."""

    name: str
    severity: str
    matches: Column
    detail: Column


def is_active() -> Column:
    return col("status").isin(*ACTIVE_STATUSES)


def missing_payment_field() -> Column:
    """Return the name of the first null required field. Inactive payments require only ``status``."""
    return coalesce(
        first_null_column(["status"]),
        when(is_active(), first_null_column(REQUIRED_FIELDS)),
    )


def threshold_rules(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> list[Rule]:
    """Return the two large-payment rules in descending order of severity."""
    amount = col("amount")
    age = col("account_age_days")
    return [
        Rule(
            "new_account_large_payment",
            "HIGH",
            is_active()
            & (amount > thresholds.new_account_amount)
            & (age < thresholds.new_account_days),
            format_string("account age=%d days, amount=%s", age, format_rupees(amount)),
        ),
        Rule(
            "very_large_payment",
            "MEDIUM",
            is_active() & (amount > thresholds.any_account_amount),
            format_string("amount=%s exceeds threshold", format_rupees(amount)),
        ),
    ]


def failed_payment_rule() -> Rule:
    """Return the optional rule that reports every failed payment."""
    detail = concat(lit("payment failed via "), fill_unknown("payment_method"))
    return Rule("failed_payment", "LOW", col("status") == "failed", detail)


def matches_any_rule(rules: Sequence[Rule]) -> Column:
    """Return a predicate for payments that raise an alert. It can be pushed down to the Parquet scan."""
    has_required_fields = reduce(
        operator.and_, (col(name).isNotNull() for name in REQUIRED_FIELDS)
    )
    return has_required_fields & reduce(operator.or_, (rule.matches for rule in rules))


def generate_alerts(
    payments: DataFrame, rules: Sequence[Rule], all_matches: bool = False
) -> DataFrame:
    """Return the payments that match a rule, with ``alert_id``, ``rule``, ``severity`` and ``detail``.

    By default only the first matching rule applies. With ``all_matches``, emit one row per matching rule.
    """
    rule_results = [when(rule.matches, _alert_struct(rule)) for rule in rules]
    alerts = (
        array_compact(array(*rule_results))
        if all_matches
        else array(coalesce(*rule_results))
    )
    alert_id = concat(lit("alert-"), "payment_id")
    return payments.filter(matches_any_rule(rules)).select(
        "*", alert_id.alias("alert_id"), inline(alerts)
    )


def _alert_struct(rule: Rule) -> Column:
    return struct(
        lit(rule.name).alias("rule"),
        lit(rule.severity).alias("severity"),
        rule.detail.alias("detail"),
    )
