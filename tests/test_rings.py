"""Tests for payer rings and link distances against a brute-force breadth-first search."""

import itertools
import random
from collections import defaultdict

import pytest

from tests.comparing import assert_same_rows
from tests.tables import add_rows, order, payment, read_rows
from tradewind import session
from tradewind.plans.fraud import rings
from tradewind.plans.fraud.rings import (
    PayerLinks,
    alert_link_distance,
    compute_distances_to_flagged,
    find_rings,
    payer_rings,
)
from tradewind.sources.tables import read_table


def build_adjacency_list(data_dir):
    buyers_by_order = defaultdict(set)
    adjacency = defaultdict(set)
    for row in read_rows(data_dir, "order_events"):
        buyers_by_order[row["order_id"]].add(row["user_id"])
    for row in read_rows(data_dir, "payment_events"):
        if (payer := row["user_id"]) is not None:
            for buyer in buyers_by_order[row["order_id"]] - {None, payer}:
                adjacency[buyer].add(payer)
                adjacency[payer].add(buyer)
    return dict(adjacency)


def compute_hop_distances(source, adjacency):
    hops, queue = {source: 0}, [source]
    for current in queue:
        for neighbor in adjacency.get(current, ()):
            if neighbor not in hops:
                hops[neighbor] = hops[current] + 1
                queue.append(neighbor)
    return hops


def reference_rings(adjacency):
    return [
        (user, min(ring), len(ring), len(adjacency[user]))
        for user in adjacency
        for ring in [compute_hop_distances(user, adjacency)]
    ]


def reference_distances(flagged_users, adjacency):
    distances_by_user = defaultdict(list)
    for source in flagged_users:
        for user, hops in compute_hop_distances(source, adjacency).items():
            distances_by_user[user].append((hops, source))
    return [(user, *min(distances)) for user, distances in distances_by_user.items()]


def get_flagged_users(data_dir):
    required_columns = ("user_id", "payment_id", "amount", "account_age_days")
    valid_payments = [
        row
        for row in read_rows(data_dir, "payment_events")
        if None not in [row[name] for name in required_columns]
    ]
    active_payments = [
        row for row in valid_payments if row["status"] in ("initiated", "success")
    ]
    return {
        row["user_id"]
        for row in active_payments
        if row["amount"] > 50_000 and row["account_age_days"] < 7
    }


@pytest.mark.parametrize("folder", ["large_sample_dir", "odd_dir"])
def test_jobs_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    adjacency = build_adjacency_list(data_dir)
    assert_same_rows(payer_rings(spark, data_dir), reference_rings(adjacency))
    assert_same_rows(
        alert_link_distance(spark, data_dir),
        reference_distances(get_flagged_users(data_dir), adjacency),
    )


@pytest.mark.parametrize("crowd", [0, 2, 100])
def test_hot_order_threshold_does_not_change_results(
    spark, data_dir, like_a_cluster, crowd
):
    rng = random.Random(3)
    users = [f"u{number}" for number in range(120)]

    def build_events(event_factory):
        users_per_order = [20, 6, 5, 4, 3, 3, *[1] * 30]
        return [
            event_factory(order_id=f"o{i}", user_id=user)
            for i, n in enumerate(users_per_order)
            for user in rng.sample(users, n)
        ]

    add_rows(
        data_dir, order_events=build_events(order), payment_events=build_events(payment)
    )
    links = PayerLinks(
        *(
            read_table(spark, data_dir, table)
            for table in ("order_events", "payment_events")
        ),
        crowd,
    )
    flagged_df = spark.createDataFrame(
        [(user,) for user in users[:6]], "user_id string"
    )
    assert_same_rows(find_rings(links), reference_rings(build_adjacency_list(data_dir)))
    assert_same_rows(
        compute_distances_to_flagged(flagged_df, links),
        reference_distances(users[:6], build_adjacency_list(data_dir)),
    )


def add_payment_chains(data_dir, *paths):
    """Add events in which each user in a path pays for the previous user's order."""
    edges = [edge for path in paths for edge in itertools.pairwise(path)]
    add_rows(
        data_dir,
        order_events=[
            order(order_id=f"{buyer} {payer}", user_id=buyer) for buyer, payer in edges
        ],
        payment_events=[
            payment(order_id=f"{buyer} {payer}", user_id=payer)
            for buyer, payer in edges
        ],
    )


def add_flagged_payments(data_dir, *users):
    add_rows(
        data_dir,
        payment_events=[
            payment(user_id=user, amount=60_000.0, account_age_days=1) for user in users
        ],
    )


@pytest.fixture
def steps(monkeypatch):
    """Record every intermediate DataFrame that is materialized."""
    materialized_dfs = []
    original_materialize = session.materialize

    def materialize_and_record(*args):
        materialized_dfs.append(df := original_materialize(*args))
        return df

    for module in (session, rings):
        monkeypatch.setattr(module, "materialize", materialize_and_record)
    return materialized_dfs


def test_long_chain_is_fully_traversed(spark, data_dir):
    users = [f"u{number:02d}" for number in random.Random(4).sample(range(41), 41)]
    add_payment_chains(data_dir, users)
    add_flagged_payments(data_dir, users[0], users[-1])
    adjacency = build_adjacency_list(data_dir)
    assert_same_rows(payer_rings(spark, data_dir), reference_rings(adjacency))
    assert_same_rows(
        alert_link_distance(spark, data_dir),
        reference_distances({users[0], users[-1]}, adjacency),
    )


def test_thousand_edge_chain_converges_in_few_iterations(spark, data_dir, steps):
    chain = [f"u{number}" for number in range(1001)]
    shortcut = ["u100", "d1", "d2", "u700"]
    attached_cycle = ["u900", "l1", "l2", "u900"]
    isolated_cycle = ["c1", "c2", "c3", "c1"]
    leaf_edges = [[f"u{number}", f"t{number}"] for number in (10, 20, 30)]
    add_payment_chains(
        data_dir, chain, shortcut, attached_cycle, isolated_cycle, *leaf_edges
    )
    add_flagged_payments(data_dir, "u0")
    assert_same_rows(
        alert_link_distance(spark, data_dir),
        reference_distances({"u0"}, build_adjacency_list(data_dir)),
    )
    assert len(steps) < 30


def test_small_orders_overlapping_hot_order_avoid_pair_explosion(
    spark, data_dir, steps
):
    def build_events(event_factory, role):
        return [
            event_factory(order_id=order_id, user_id=f"{role}{n}")
            for n in range(600)
            for order_id in ("hot", f"small{n // 10}")
        ]

    add_rows(
        data_dir,
        order_events=build_events(order, "buyer"),
        payment_events=build_events(payment, "payer"),
    )
    tables = (
        read_table(spark, data_dir, table)
        for table in ("order_events", "payment_events")
    )
    degrees_df = PayerLinks(*tables).degrees()
    assert [
        tuple(row) for row in degrees_df.groupBy("linked_users").count().collect()
    ] == [(600, 1200)]
    assert max(df.count() for df in steps) <= 2400
