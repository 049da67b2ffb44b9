"""Tests for held-out model accuracy and for data leakage across the training cutoff."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import mean

import numpy as np
import pytest

from tests.comparing import assert_same_rows, connect_duckdb
from tests.tables import add_rows, timestamp_at, browsed, order, payment, read_rows
from tradewind.default_dates import TRAINING_END
from tradewind.plans.models.anomalies import payment_anomaly_scores
from tradewind.plans.models.demand import category_demand_forecast
from tradewind.plans.models.fitting import predict_probability
from tradewind.plans.models.outcomes import (
    order_cancellation_model,
    payment_failure_model,
    payment_features,
    retail_delivery_days_model,
)
from tradewind.plans.models.recommendations import product_recommendations
from tradewind.sources.tables import read_table


def roc_auc(scored_df):
    """Return the ROC AUC: the probability that a positive row outscores a negative one, with ties counting half."""
    labels, scores = np.array([row[1:] for row in scored_df.collect()]).T
    assert ((scores >= 0) & (scores <= 1)).all()
    neg_scores = np.sort(scores[labels == 0])
    pos_scores = scores[labels == 1]
    doubled_ranks = np.searchsorted(neg_scores, pos_scores, "left") + np.searchsorted(
        neg_scores, pos_scores, "right"
    )
    return doubled_ranks.mean() / 2 / len(neg_scores)


@pytest.mark.parametrize(
    ("job", "folder", "least"),
    [
        (payment_failure_model, "large_sample_dir", 0.65),
        (payment_failure_model, "sample_dir", 0.55),
        (order_cancellation_model, "large_sample_dir", 0.70),
        (order_cancellation_model, "sample_dir", 0.60),
    ],
)
def test_classifiers_meet_minimum_holdout_auc(spark, request, job, folder, least):
    assert roc_auc(job(spark, request.getfixturevalue(folder))) >= least


@pytest.mark.parametrize(
    ("folder", "most"), [("large_sample_dir", 0.75), ("sample_dir", 0.9)]
)
def test_delivery_days_model_beats_mean_baseline(spark, request, folder, most):
    data_dir = request.getfixturevalue(folder)
    orders = read_rows(data_dir, "retail_orders")
    deliveries = [
        (row["order_purchase_timestamp"], row["order_delivered_customer_date"])
        for row in orders
    ]
    deliveries = [
        (ordered, delivered)
        for ordered, delivered in deliveries
        if ordered and delivered and ordered <= delivered
    ]
    baseline_days = mean(
        (delivered - ordered) / timedelta(days=1)
        for ordered, delivered in deliveries
        if delivered < datetime(2024, 9, 1)
    )

    predictions = retail_delivery_days_model(spark, data_dir).collect()
    assert len(predictions) == sum(
        ordered >= datetime(2024, 9, 1) for ordered, _ in deliveries
    )
    mae = mean(abs(row.predicted_days - row.actual_days) for row in predictions)
    assert mae <= most * mean(
        abs(baseline_days - row.actual_days) for row in predictions
    )


@pytest.mark.parametrize(
    ("job", "table", "changed"),
    [
        (
            payment_failure_model,
            "payment_events",
            {"success": "failed", "failed": "success"},
        ),
        (
            order_cancellation_model,
            "order_events",
            {"cancelled": "delivered", "packed": "cancelled"},
        ),
        (category_demand_forecast, "order_events", {"placed": "packed"}),
    ],
)
def test_edge_case_rows_are_scored_without_label_leakage(
    spark, odd_dir, data_dir, job, table, changed
):
    rows = read_rows(odd_dir, table)
    for row in rows:
        if row["event_ts"] >= TRAINING_END:
            row["status"] = changed.get(row["status"], row["status"])
    add_rows(data_dir, **{table: rows})

    before, after = (
        {row[:-2]: row[-1] for row in job(spark, input_dir).collect()}
        for input_dir in (odd_dir, data_dir)
    )
    assert before and all(
        math.isfinite(score) and score >= 0 for score in before.values()
    )
    assert after == pytest.approx(before, rel=1e-6)


def test_edge_case_deliveries_get_valid_predictions(spark, odd_dir):
    predictions = [
        row.predicted_days
        for row in retail_delivery_days_model(spark, odd_dir).collect()
    ]
    assert predictions and all(
        math.isfinite(days) and days >= 0 for days in predictions
    )


def test_saved_model_reproduces_job_score(spark, data_dir, home):
    history = [
        payment(payment_method=method, status=status)
        for method, status in [("a", "failed"), ("b", "success")]
    ]
    add_rows(
        data_dir,
        payment_events=[
            *history,
            payment(TRAINING_END, payment_method="A ", event_id="new"),
        ],
    )
    (prediction,) = payment_failure_model(spark, data_dir, home).collect()
    holdout_df = read_table(spark, data_dir, "payment_events").filter(
        "event_id = 'new'"
    )
    assert (
        predict_probability(holdout_df, payment_features(), home, "score").first().score
        == prediction.failure_score
        > 0.5
    )


def test_demand_forecast_beats_daily_mean_baseline(spark, large_sample_dir):
    with connect_duckdb(large_sample_dir) as connection:
        demand = connection.sql(
            """SELECT category, event_ts::DATE, sum(quantity) FROM (SELECT DISTINCT * FROM order_events)
               WHERE status = 'placed' AND quantity > 0 AND category IS NOT NULL GROUP BY ALL"""
        ).fetchall()
    actual = {(category, day): units for category, day, units in demand}
    baseline = Counter()
    for category, day, units in demand:
        if day < TRAINING_END.date():
            baseline[category] += units / 21

    forecasts = category_demand_forecast(spark, large_sample_dir).collect()
    keys = [
        (category, TRAINING_END.date() + timedelta(days))
        for category in baseline
        for days in range(7)
    ]
    assert_same_rows(
        [row[:3] for row in forecasts], [(*key, actual.get(key, 0)) for key in keys]
    )
    total_abs_error = sum(
        abs(row.forecast_units - row.actual_units) for row in forecasts
    )
    assert total_abs_error <= 0.6 * sum(
        abs(baseline[row.category] - row.actual_units) for row in forecasts
    )


def get_products_by_user(data_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in read_rows(data_dir, "behavior_events"):
        if row["product_id"] is not None:
            (train if row["event_ts"] < TRAINING_END else holdout)[row["user_id"]].add(
                row["product_id"]
            )
    return train, holdout


def get_recommendations_by_user(spark, data_dir):
    recommendations = defaultdict(list)
    for row in product_recommendations(spark, data_dir).orderBy("rank_no").collect():
        recommendations[row.user_id].append(row)
    return recommendations


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir):
    train, holdout = get_products_by_user(large_sample_dir)
    users_per_product = Counter(product for seen in train.values() for product in seen)
    popular = sorted(
        users_per_product, key=lambda product: (-users_per_product[product], product)
    )
    recommendations = get_recommendations_by_user(spark, large_sample_dir)

    hits = sum(
        any(row.product_id in holdout[user] for row in recommendations[user])
        for user in train
    )
    baseline = {
        user: [product for product in popular if product not in seen][:5]
        for user, seen in train.items()
    }
    assert hits >= 1.1 * sum(
        not holdout[user].isdisjoint(baseline[user]) for user in train
    )


def test_each_user_gets_five_unseen_products_or_all_remaining(
    spark, odd_dir, like_a_cluster
):
    train, _ = get_products_by_user(odd_dir)
    catalog = set().union(*train.values())
    recommendations = get_recommendations_by_user(spark, odd_dir)
    assert any(len(catalog - seen) < 5 for seen in train.values())
    for user, seen in train.items():
        rows = recommendations[user]
        assert [row.rank_no for row in rows] == list(
            range(1, min(5, len(catalog - seen)) + 1)
        )
        assert len({row.product_id for row in rows} & (catalog - seen)) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    visits = {
        (f"u{user}", (user * step * step) % 47)
        for user in range(1, 40)
        for step in range(user % 13 + 1)
    }
    rows = [
        browsed(user_id=user, product_id=f"p{product}", category=f"c{product % 3}")
        for user, product in visits
    ]
    add_rows(data_dir, behavior_events=rows)
    product_counts = Counter(product for _, product in visits)
    category_counts = Counter(product % 3 for _, product in visits)

    for user, recommendations in get_recommendations_by_user(spark, data_dir).items():
        seen = [product for visitor, product in visits if visitor == user]
        user_category_counts = Counter(product % 3 for product in seen)
        scores = [
            product_counts[product]
            * (
                user_category_counts[product % 3] / category_counts[product % 3]
                + 3 / len(visits)
            )
            / (len(seen) + 3)
            for product in product_counts.keys() - seen
        ]
        assert [row.score for row in recommendations] == pytest.approx(
            sorted(scores, reverse=True)[:5]
        )


def test_injected_anomalies_rank_first_with_expected_reason(spark, data_dir):
    orders, payments = [], []

    def add_purchase(ts, buyer, total, **payment_overrides):
        order_id = f"o{len(orders)}"
        orders.append(order(ts, order_id=order_id, user_id=buyer, order_total=total))
        payments.append(
            {
                **payment(ts, order_id=order_id, user_id=buyer, amount=total),
                **payment_overrides,
            }
        )

    for ts in [*(timestamp_at(days=-day) for day in range(30)), TRAINING_END]:
        for buyer, typical_amount in [("modest", 100.0), ("lavish", 150_000.0)]:
            add_purchase(ts, buyer, typical_amount + len(orders))
    add_purchase(TRAINING_END, "modest", 150_000.0, payment_id="unusual_amount")
    add_purchase(
        TRAINING_END,
        "modest",
        120.0,
        payment_id="unusual_method",
        payment_method="voucher",
    )
    add_purchase(
        TRAINING_END,
        "lavish",
        120.0,
        payment_id="paid_for_someone_else",
        user_id="modest",
    )
    add_purchase(
        TRAINING_END,
        "modest",
        120.0,
        payment_id="amount_differs_from_order",
        amount=110.0,
    )
    add_purchase(TRAINING_END, "modest", 900_000.0, payment_id="caught by a rule")
    add_rows(data_dir, order_events=orders, payment_events=payments)

    ranking = payment_anomaly_scores(spark, data_dir).orderBy("rank_no").collect()
    assert [row.payment_id == row.main_reason for row in ranking] == [True] * 4 + [
        False
    ] * 2


def test_edge_case_payments_get_finite_anomaly_scores(spark, odd_dir):
    ranking = payment_anomaly_scores(spark, odd_dir).orderBy("rank_no").collect()
    assert ranking and [row.rank_no for row in ranking] == list(
        range(1, len(ranking) + 1)
    )
    assert all(math.isfinite(row.anomaly_score) for row in ranking)


def test_fit_logs_convergence_warning_at_max_iterations(spark, sample_dir, caplog):
    payment_failure_model(spark, sample_dir)
    assert "may not have converged" not in caplog.text
    payment_failure_model(spark, sample_dir, max_iterations=2)
    assert "used all of its 2 iterations" in caplog.text
