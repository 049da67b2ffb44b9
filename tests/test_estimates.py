"""Test approximate aggregates against exact results, and partition key skew against Python's CRC-32."""

import bisect
import zlib
from collections import Counter, defaultdict

import pytest

from tests.comparing import assert_same_rows
from tests.tables import add_rows, browsed, read_rows
from tradewind.plans.fraud.payments import payment_amount_quantiles
from tradewind.plans.shop.topics import partition_key_skew
from tradewind.streaming.live import active_users_approx, trending_products_approx


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def run_incrementally(job, spark, rows, data_dir, home):
    for batch_index in range(3):
        add_rows(data_dir, behavior_events=rows[batch_index::3])
        result_df = job(spark, data_dir, home)
    return result_df.collect()


def fill_unknown(value):
    return "unknown" if value is None else value


def test_active_users(spark, source_dir, data_dir, home):
    rows = read_rows(source_dir, "behavior_events")
    users_by_group = defaultdict(list)
    for row in rows:
        day = row["event_ts"].date().isoformat()
        country = fill_unknown(row["country"])
        grains = {
            "day_country": (day, country),
            "day": (day, "all"),
            "country": ("all", country),
        }
        for grain, group in {**grains, "total": ("all", "all")}.items():
            users_by_group[(grain, *group)].append(row["user_id"])

    actual = run_incrementally(active_users_approx, spark, rows, data_dir, home)
    assert_same_rows(
        [row[:4] for row in actual],
        [(*group, len(user_ids)) for group, user_ids in users_by_group.items()],
    )
    for row in actual:
        exact_count = len(set(users_by_group[row[:3]]))
        assert row.approx_users >= 1 and abs(row.approx_users - exact_count) <= max(
            0.05 * exact_count, 3
        )


def assert_trending(actual, input_rows):
    exact_counts = Counter(
        (row["event_ts"].date(), row["product_id"])
        for row in input_rows
        if row["product_id"] is not None
    )
    daily_totals = Counter(day for day, _ in exact_counts.elements())
    actual_keys = {row[:2] for row in actual}
    assert len(actual_keys) == len(actual)
    assert actual_keys >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * daily_totals[key[0]]
    }
    for row in actual:
        assert row.day_events == daily_totals[row.event_day]
        assert exact_counts[row[:2]] >= 0.008 * row.day_events
        assert abs(row.approx_events - exact_counts[row[:2]]) <= 0.002 * row.day_events


def test_trending_products(spark, source_dir, data_dir, home):
    rows = read_rows(source_dir, "behavior_events")
    assert_trending(
        run_incrementally(trending_products_approx, spark, rows, data_dir, home), rows
    )


def test_product_at_threshold_is_trending_despite_batch_undercount(
    spark, data_dir, home
):
    rows = [browsed(product_id=f"rare{i}") for i in range(9000)]
    for index in [*range(0, 86 * 3, 3), 1, 4, 2, 5]:
        rows[index]["product_id"] = "heavy"
    actual = run_incrementally(trending_products_approx, spark, rows, data_dir, home)
    assert [row.approx_events for row in actual] == [86]
    assert_trending(actual, rows)


def test_amount_quantiles(spark, source_dir):
    amounts_by_group = defaultdict(list)
    for row in {
        row["event_id"]: row for row in read_rows(source_dir, "payment_events")
    }.values():
        if row["status"] in ("initiated", "success") and None not in (
            row["amount"],
            row["account_age_days"],
        ):
            bisect.insort(
                amounts_by_group[
                    fill_unknown(row["payment_method"]), row["account_age_days"] < 7
                ],
                row["amount"],
            )

    actual = payment_amount_quantiles(spark, source_dir).collect()
    expected = [
        (*group, percentile, len(values))
        for group, values in amounts_by_group.items()
        for percentile in (50, 90, 95, 99)
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for row in actual:
        ranks = [
            rank
            for rank, value in enumerate(amounts_by_group[row[:2]], start=1)
            if value == row.approx_amount
        ]
        target_rank = row.event_count * row.percentile / 100
        assert (
            min(abs(rank - target_rank) for rank in ranks)
            <= 0.001 * row.event_count + 1
        )


def test_partition_key_skew(spark, source_dir):
    expected = []
    topic_specs = [
        ("behavior", "behavior_events", "user_id", 6),
        ("orders", "order_events", "order_id", 3),
    ]
    for topic, table, key_column, num_partitions in [
        *topic_specs,
        ("payments", "payment_events", "order_id", 3),
    ]:
        keys = [row[key_column] for row in read_rows(source_dir, table)]
        for partition in range(num_partitions):
            if counts := Counter(
                key
                for key in keys
                if zlib.crc32(key.encode()) % num_partitions == partition
            ):
                negated_count, top_key = min(
                    (-count, key) for key, count in counts.items()
                )
                share_pct = 100 * counts.total() / len(keys)
                expected.append(
                    (
                        topic,
                        partition,
                        counts.total(),
                        len(counts),
                        share_pct,
                        top_key,
                        -negated_count,
                    )
                )
    assert_same_rows(partition_key_skew(spark, source_dir), expected)
