"""Compare raw message log jobs against Python reference implementations. Edge-case payloads are synthetic."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.odd_tables import odd_tables
from tests.tables import add_rows, timestamp_at, message, read_rows
from tradewind.plans.shop.schema_drift import topic_schema_drift
from tradewind.schemas import (
    BEHAVIOR_TOPIC,
    DOUBLE,
    INT,
    ORDERS_TOPIC,
    PAYMENTS_TOPIC,
    TIMESTAMP_NTZ,
    TOPIC_SCHEMAS,
)
from tradewind.sinks.envelopes import read_dead_letters
from tradewind.streaming.warehouse_feed import topics_to_warehouse


def read_json_events(data_dir):
    for row in read_rows(data_dir, "topic_messages"):
        try:
            event = json.loads((row["msg_value"] or b"").decode(), parse_constant=int)
        except ValueError:
            continue
        if row["topic"] in TOPIC_SCHEMAS and isinstance(event, dict):
            yield row["topic"], row["appended_at"], event


def classify_field(event, topic, name):
    if event.get(name) is None:
        return "null" if name in event else "missing"
    if name not in TOPIC_SCHEMAS[topic].names:
        return "ok"
    value = event[name]
    data_type = TOPIC_SCHEMAS[topic][name].dataType
    if data_type == INT:
        matches_type = type(value) is int and -(2**31) <= value < 2**31
    elif data_type == DOUBLE:
        matches_type = type(value) in (int, float) and math.isfinite(value)
    else:
        matches_type = type(value) is str and (
            data_type != TIMESTAMP_NTZ or is_iso_timestamp(value)
        )
    return "ok" if matches_type else "mistyped"


def is_iso_timestamp(text):
    try:
        return bool(
            re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z", text)
            and datetime.fromisoformat(text)
        )
    except ValueError:
        return False


def reference_schema_drift(data_dir):
    events_by_topic_day = defaultdict(list)
    for topic, ts, event in read_json_events(data_dir):
        events_by_topic_day[topic, ts.date()].append((ts, event))
    for (topic, day), events in events_by_topic_day.items():
        for name in set(TOPIC_SCHEMAS[topic].names).union(
            *(event for _, event in events)
        ):
            in_schema = name in TOPIC_SCHEMAS[topic].names
            states = [(ts, classify_field(event, topic, name)) for ts, event in events]
            drift_states = ("missing", "mistyped") if in_schema else ("null", "ok")
            counts = Counter(state for _, state in states)
            first_drift_ts = min(
                (ts for ts, state in states if state in drift_states), default=None
            )
            ordered_counts = [
                counts[state] for state in ("missing", "null", "mistyped", "ok")
            ]
            yield topic, day, name, in_schema, len(
                events
            ), *ordered_counts, first_drift_ts


def reference_window_metrics(data_dir):
    validated_fields = {
        BEHAVIOR_TOPIC: "action product_id category",
        ORDERS_TOPIC: "status order_total quantity product_id category warehouse_id",
        PAYMENTS_TOPIC: "status amount account_age_days user_id payment_id order_id",
    }
    windows = defaultdict(lambda: defaultdict(list))
    alert_windows = {}
    for topic, ts, event in read_json_events(data_dir):
        window_end = ts.replace(second=ts.second // 10 * 10, microsecond=0) + timedelta(
            seconds=10
        )
        states = {
            classify_field(event, topic, name)
            for name in validated_fields[topic].split()
        }
        if topic != PAYMENTS_TOPIC and "mistyped" not in states:
            windows[window_end][topic].append(
                {name: value for name, value in event.items() if value is not None}
            )
        elif (
            topic == PAYMENTS_TOPIC
            and states == {"ok"}
            and event["status"] in ("initiated", "success")
        ):
            if event["amount"] > (50_000 if event["account_age_days"] < 7 else 200_000):
                alert_windows[event["payment_id"]] = max(
                    window_end, alert_windows.get(event["payment_id"], window_end)
                )
    for window_end in {*windows, *alert_windows.values()}:
        behavior_events, orders = (
            windows[window_end][BEHAVIOR_TOPIC],
            windows[window_end][ORDERS_TOPIC],
        )
        product_counts = Counter(
            event.get("product_id", "unknown") for event in behavior_events
        )
        yield (
            window_end,
            len(behavior_events),
            len(orders),
            list(alert_windows.values()).count(window_end),
            float(sum(event.get("order_total", 0) for event in orders)),
            sum(
                event.get("quantity", 1)
                for event in orders
                if event.get("status") == "placed"
            ),
            min(
                product_counts,
                key=lambda product: (-product_counts[product], product),
                default="none",
            ),
        )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_schema_drift_matches_python_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        topic_schema_drift(spark, data_dir), reference_schema_drift(data_dir)
    )


def test_schema_drift_unescapes_keys_and_keeps_last_duplicate_key(spark, data_dir):
    payloads = [
        rb'{"quantity": 1, "quantit\u0079": "1", "": null}',
        b'{"quantity": "1", "quantity": 1, "": {"a": 1, "a": 2}}',
    ]
    add_rows(
        data_dir,
        topic_messages=[
            message(ORDERS_TOPIC, payload, timestamp_at(second))
            for second, payload in enumerate(payloads)
        ],
    )
    drift_df = (
        topic_schema_drift(spark, data_dir)
        .filter("missing_count = 0")
        .drop("topic", "append_day")
    )
    assert collect_sorted_rows(drift_df) == [
        ("", False, 2, 0, 1, 0, 1, timestamp_at(0)),
        ("quantity", True, 2, 0, 0, 1, 1, timestamp_at(0)),
    ]


def test_fact_totals_reconcile_with_accepted_messages(spark, sample_dir, home):
    assert_same_rows(
        topics_to_warehouse(spark, sample_dir, home),
        reference_window_metrics(sample_dir),
    )
    accepted_df = spark.read.parquet(f"{home}/intake/accepted")
    rejected_df = read_dead_letters(spark, f"{home}/intake/dead_letters")
    messages = [
        row
        for row in read_rows(sample_dir, "topic_messages")
        if row["topic"] in TOPIC_SCHEMAS
    ]
    assert accepted_df.count() + rejected_df.filter("error != ''").count() == len(
        messages
    )


def test_windows_are_not_double_counted_after_restart_with_late_messages(
    spark, data_dir, home
):
    for batch_index in range(2):
        add_rows(
            data_dir, topic_messages=odd_tables()["topic_messages"][batch_index::2]
        )
        windows_df = topics_to_warehouse(spark, data_dir, home)
    assert_same_rows(windows_df, reference_window_metrics(data_dir))
