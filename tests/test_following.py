"""Tests for the output of continuously running streaming jobs."""

import json
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.tables import add_rows, timestamp_at, browsed, message, order, payment
from tradewind.plain_sql import load_statement
from tradewind.plans.fraud.rules import Thresholds, Rule, threshold_rules
from tradewind.schemas import CSV_SCHEMAS, ORDERS_TOPIC, PAYMENTS_TOPIC
from tradewind.sources.tables import stream_table
from tradewind.streaming.breakdowns import OrderBreakdown
from tradewind.streaming.consumers import (
    PaymentConsumer,
    StockConsumer,
    consumers_run_health,
)
from tradewind.streaming.exports import AlertExport, InventoryExport
from tradewind.streaming.fraud import AlertPublisher, fraud_alerts_all_rules
from tradewind.streaming.ingest import TypedIngest
from tradewind.streaming.live import LiveWindowJob
from tradewind.streaming.monitor import consumer_live_monitor
from tradewind.streaming.order_tracking import PaymentDeadlineJob, PaymentMatcher
from tradewind.streaming.runs import Run
from tradewind.streaming.sessions import SessionizationJob
from tradewind.streaming.warehouse_feed import events_to_warehouse
from tradewind.streaming.windows import OPEN_WINDOWS_TABLE, WindowConfig


@pytest.fixture
def stream(spark, data_dir):
    return lambda table: stream_table(spark, data_dir, table)


@pytest.fixture
def following(data_dir):
    """Return a context manager that runs a job and yields a function to append rows and wait for processing."""

    @contextmanager
    def run_job(job):
        def send(**tables):
            add_rows(data_dir, **tables)
            # The first call may return early if a directory listing began before the new file arrived.
            job.query.processAllAvailable()
            job.query.processAllAvailable()

        job.start(interval=timedelta(0))
        try:
            yield send
        finally:
            job.stop()

    return run_job


def read_exported_cycles(output_dir: str, kind: str) -> list[list[list[str]]]:
    """Validate the CSV headers and return the records of each export cycle, including superseded records."""
    cycles = []
    for cycle_dir in sorted(Path(output_dir, kind).glob("cycle=*")):
        csv_paths = Path(output_dir).rglob(f"{kind}/{cycle_dir.name}/*.csv")
        parsed_files = [
            [line.split(",") for line in path.read_text().splitlines()]
            for path in csv_paths
        ]
        assert all(lines[0] == CSV_SCHEMAS[kind].names for lines in parsed_files)
        cycles.append(sorted(fields for lines in parsed_files for fields in lines[1:]))
    return cycles


def test_windows_are_exported_on_close_corrected_for_late_data_and_flushed_on_stop(
    stream, following, home
):
    window_config = WindowConfig(
        lateness=timedelta(seconds=20), correction_interval=timedelta(0)
    )
    export = InventoryExport(stream("order_events"), home, window_config)

    def read_cycles():
        return [
            [(row[0][14:19], int(row[1])) for row in cycle]
            for cycle in read_exported_cycles(home, export.kind)
        ]

    with following(export) as send:
        send(order_events=[order(timestamp_at(1)), order(timestamp_at(29))])
        send(order_events=[order(timestamp_at(2))])
        assert read_cycles() == []
        send(order_events=[order(timestamp_at(30))])
        send(order_events=[order(timestamp_at(31))])
        assert read_cycles() == [[("00:10", 2)]]
        send(order_events=[order(timestamp_at(3))])
        assert read_cycles()[1:] == [[("00:10", 3)]]
    assert read_cycles()[2:] == [[("00:30", 1), ("00:40", 2)]]
    assert collect_sorted_rows(
        export.result().select("window_end", "order_events")
    ) == [(timestamp_at(10), 3), (timestamp_at(30), 1), (timestamp_at(40), 2)]


def test_late_rows_are_deferred_to_next_correction_without_reexporting_other_windows(
    stream, following, home
):
    export = InventoryExport(
        stream("order_events"), home, WindowConfig(lateness=timedelta(0))
    )
    with following(export) as send:
        send(order_events=[order(timestamp_at(0)), order(timestamp_at(days=1))])
        send(order_events=[order(timestamp_at(1)), order(timestamp_at(days=2))])
        send(order_events=[order(timestamp_at(2)), order(timestamp_at(days=3))])
    cycles = [
        [(row[0][8:10], row[1]) for row in cycle]
        for cycle in read_exported_cycles(home, export.kind)
    ]
    assert cycles == [
        [("10", "1")],
        [("11", "1")],
        [("12", "1")],
        [("10", "3"), ("13", "1")],
    ]


def test_empty_windows_can_be_exported_once_and_corrected_later(
    stream, following, home
):
    window_config = WindowConfig(lateness=timedelta(seconds=15))
    export = InventoryExport(
        stream("order_events"), home, window_config, silent_windows=True
    )
    with following(export) as send:
        for second in (0, 45, 65, 12):
            send(order_events=[order(timestamp_at(second))])
    cycles = [
        [(row[0][14:19], row[1], row[6]) for row in cycle]
        for cycle in read_exported_cycles(home, export.kind)
    ]
    assert cycles == [
        [("00:10", "1", "w1"), ("00:20", "0", "none")],
        [("00:30", "0", "none"), ("00:40", "0", "none")],
        [(end, "1", "w1") for end in ("00:10", "00:20", "00:50")]
        + [("01:00", "0", "none"), ("01:10", "1", "w1")],
    ]
    assert [
        row.order_events for row in export.result().orderBy("window_end").collect()
    ] == [1, 1, 0, 0, 1, 0, 1]


def test_clock_skew_does_not_delay_other_windows_even_after_restart(
    stream, following, home
):
    def create_export():
        return InventoryExport(
            stream("order_events"),
            home,
            WindowConfig(lateness=timedelta(0)),
            silent_windows=True,
        )

    def get_window_ends(job):
        return [
            end for (end,) in collect_sorted_rows(job.result().select("window_end"))
        ]

    with following(first_job := create_export()) as send:
        send(
            order_events=[
                order(timestamp_at(0)),
                order(timestamp_at(days=365), received_at=timestamp_at(1)),
            ]
        )
        send(order_events=[order(timestamp_at(10))])
        assert get_window_ends(first_job) == [timestamp_at(10)]
    assert get_window_ends(first_job) == [
        timestamp_at(10),
        timestamp_at(20),
        timestamp_at(10, days=365),
    ]
    with following(restarted_job := create_export()) as send:
        send(order_events=[order(timestamp_at(20)), order(timestamp_at(40))])
        assert get_window_ends(restarted_job) == [
            timestamp_at(10),
            timestamp_at(20),
            timestamp_at(30),
            timestamp_at(40),
            timestamp_at(10, days=365),
        ]


def test_state_directory_count_stays_bounded_across_micro_batches(
    spark, data_dir, home
):
    for second in range(20):
        add_rows(data_dir, order_events=[order(timestamp_at(second))])
    export = InventoryExport(
        stream_table(spark, data_dir, "order_events", files_per_batch=1), home
    )
    export.start(follow=False).query.awaitTermination()
    assert len(export.store.latest().folders(OPEN_WINDOWS_TABLE)) == 5
    export.stop()
    assert collect_sorted_rows(
        export.result().select("window_end", "order_events")
    ) == [(timestamp_at(10), 10), (timestamp_at(20), 10)]


def test_cycle_without_alerts_writes_nothing(stream, following, home):
    publisher = AlertPublisher(
        stream("payment_events"), threshold_rules(), f"{home}/publisher"
    )
    export = AlertExport(publisher.published_stream(), home)
    with following(publisher) as send:
        for amount in (5.0, 250_000.0, 5.0):
            send(payment_events=[payment(amount=amount)])
            export.drain()
    assert [len(cycle) for cycle in read_exported_cycles(home, export.kind)] == [1]
    assert export.interval == timedelta(seconds=60)


def test_alerts_and_dead_letters_are_published_immediately(stream, following, home):
    def read_published(subdir):
        files = Path(home, subdir).glob("*/*.json")
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    consumer = PaymentConsumer(
        stream("topic_messages"), home, limits=Thresholds(30, 100, 1000)
    )
    payments = [
        payment(amount=100.5, account_age_days=29, payment_id="x"),
        payment(amount=1000.0, account_age_days=30),
    ]
    with following(consumer) as send:
        # The second batch contains a deliberately malformed payload.
        send(
            topic_messages=[
                message(PAYMENTS_TOPIC, fields, timestamp_at(0.25))
                for fields in payments
            ]
        )
        send(topic_messages=[message(ORDERS_TOPIC, b'{"status')])
        (alert,), (dead_letter,) = read_published("alerts"), read_published(
            "dead_letters"
        )
        assert consumer.result().count() == 0

    payload = json.loads(alert["value"])
    assert (alert["key"], payload["alert_id"], payload["raised_at"]) == (
        "u1",
        "alert-x",
        1741608000.25,
    )
    assert payload["detail"] == "account age=29 days, amount=Rs.100"
    assert (dead_letter["consumer_group"], dead_letter["original_message"]) == (
        "fraud",
        '{"status',
    )
    assert consumer.dead_letters().first().error_kind == "deserialization"
    assert collect_sorted_rows(consumer.result()) == [
        (timestamp_at(0), 2, "success=2", 0, 1, 0, 0)
    ]


def test_consumer_emits_window_when_next_window_starts(stream, following, home):
    consumer = StockConsumer(stream("topic_messages"), home)
    with following(consumer) as send:
        send(
            topic_messages=[
                message(ORDERS_TOPIC, order(quantity=3), timestamp_at(second))
                for second in (0, 9, 10)
            ]
        )
        assert collect_sorted_rows(
            consumer.result().select("window_start", "top_products")
        ) == [(timestamp_at(0), "p1=6units")]
        assert collect_sorted_rows(
            consumer.current_window().select("window_start", "top_products")
        ) == [(timestamp_at(10), "p1=3units")]
    assert consumer.result().count() == 2


def test_last_window_is_emitted_when_stream_is_idle(stream, following, home):
    consumer = StockConsumer(
        stream("topic_messages"),
        home,
        WindowConfig(timedelta(seconds=1), lateness=timedelta(0)),
    )
    with following(consumer) as send:
        send(topic_messages=[message(ORDERS_TOPIC, order())])
        assert consumer.result().isEmpty()
        ticks = Run(follow=True, duration=timedelta(minutes=1)).ticks(
            [consumer], every=timedelta(seconds=0.2)
        )
        assert any(not consumer.result().isEmpty() for _ in ticks)
        assert consumer.query.isActive


def test_open_live_windows_are_readable_after_every_batch(stream, following, home):
    job = LiveWindowJob(
        stream("behavior_events"),
        stream("order_events"),
        stream("payment_events"),
        home,
    )
    with following(job) as send:
        send(behavior_events=[browsed(timestamp_at(1))])
        assert collect_sorted_rows(job.result()) == [
            (timestamp_at(0), 1, 0, 0, 0, 0, 0.0)
        ]
        send(order_events=[order(timestamp_at(2), status="cancelled")])
        assert collect_sorted_rows(job.result()) == [
            (timestamp_at(0), 1, 1, 0, 1, 0, 10.0)
        ]


def test_open_fraud_window_lists_latest_three_alerts(stream, following, home):
    def make_fraud_message(second):
        return message(
            PAYMENTS_TOPIC,
            payment(amount=300_000.0, user_id=f"u{second}"),
            timestamp_at(second),
        )

    def get_alert_user_ids():
        return [
            alert.user_id for alert in consumer.current_window().first().last_alerts
        ]

    consumer = PaymentConsumer(stream("topic_messages"), home)
    with following(consumer) as send:
        send(topic_messages=map(make_fraud_message, [9, 11, 13]))
        assert get_alert_user_ids() == ["u13", "u11"]
        send(topic_messages=map(make_fraud_message, [12, 14]))
        assert get_alert_user_ids() == ["u14", "u13", "u12"]


def test_on_time_payments_match_immediately_and_late_payments_at_next_correction(
    stream, following, home
):
    matcher = PaymentMatcher(stream("order_events"), stream("payment_events"), home)
    with following(matcher) as send:
        send(
            order_events=[
                order(timestamp_at(days=-2), order_id="old"),
                order(timestamp_at(), order_id="new"),
            ]
        )
        late_payment = payment(
            timestamp_at(5, days=-2), order_id="old", received_at=timestamp_at(6)
        )
        send(payment_events=[payment(timestamp_at(5), order_id="new"), late_payment])
        assert collect_sorted_rows(matcher.result().select("order_id")) == [("new",)]
    assert collect_sorted_rows(matcher.result().select("order_id")) == [
        ("new",),
        ("old",),
    ]


def test_late_event_merges_two_closed_sessions(stream, following, home):
    job = SessionizationJob(stream("behavior_events"), home)
    with following(job) as send:
        send(
            behavior_events=[
                browsed(timestamp_at(0)),
                browsed(timestamp_at(3600)),
                browsed(timestamp_at(days=1)),
            ]
        )
        assert collect_sorted_rows(job.result()) == [
            ("u1", timestamp_at(0), timestamp_at(0), 1, 0),
            ("u1", timestamp_at(3600), timestamp_at(3600), 1, 0),
        ]
        send(behavior_events=[browsed(timestamp_at(1800), action="add_to_cart")])
        assert collect_sorted_rows(job.result()) == [
            ("u1", timestamp_at(0), timestamp_at(3600), 3, 1)
        ]
    assert job.result().count() == 2


def test_order_is_flagged_after_deadline_and_cleared_by_late_payment(
    stream, following, home
):
    window_config = WindowConfig(correction_interval=timedelta(0))
    job = PaymentDeadlineJob(
        stream("order_events"), stream("payment_events"), home, window_config
    )

    def get_flagged_order_ids():
        return [row.order_id for row in job.result().collect()]

    with following(job) as send:
        send(order_events=[order(timestamp_at(0), order_id="early")])
        send(
            payment_events=[
                payment(timestamp_at(3599), order_id="early", status="failed")
            ]
        )
        assert get_flagged_order_ids() == []
        send(order_events=[order(timestamp_at(4000), order_id="recent")])
        assert get_flagged_order_ids() == ["early"]
        send(payment_events=[payment(timestamp_at(3600), order_id="early")])
        assert get_flagged_order_ids() == []
    assert get_flagged_order_ids() == ["recent"]


def test_deadline_job_reads_history_only_during_corrections(stream, following, home):
    job = PaymentDeadlineJob(stream("order_events"), stream("payment_events"), home)
    with following(job) as send:
        send(
            payment_events=[
                payment(timestamp_at(days=-1), order_id="prepaid"),
                payment(timestamp_at(60), order_id="paid"),
            ]
        )
        send(
            order_events=[
                order(timestamp_at(0), order_id=order_id)
                for order_id in ("prepaid", "paid", "unpaid")
            ]
        )
        send(payment_events=[payment(timestamp_at(4000), order_id="other")])
        assert collect_sorted_rows(job.result().select("order_id")) == [
            ("prepaid",),
            ("unpaid",),
        ]
    assert collect_sorted_rows(job.result().select("order_id")) == [("unpaid",)]


def test_rejected_events_are_stored_with_full_payload(stream, data_dir, home):
    add_rows(
        data_dir, order_events=[order(), order(timestamp_at(0.000001), quantity=None)]
    )
    (reject,) = (
        OrderBreakdown(stream("order_events"), home)
        .drain()
        .store.read("rejects")
        .collect()
    )
    assert (reject.missing_field, json.loads(reject.event)["event_ts"]) == (
        "quantity",
        timestamp_at(0.000001).isoformat(),
    )


def test_every_shop_message_is_parsed_or_quarantined(spark, odd_dir):
    ingest = TypedIngest(stream_table(spark, odd_dir, "topic_messages")).drain()
    quarantine_df = ingest.store.read("quarantine")
    ids_df = (
        ingest.result()
        .select("message_id")
        .union(quarantine_df.filter("error != ''").select("message_id"))
    )
    topic_filter = "topic IN ('shop.user.behavior', 'shop.orders', 'shop.payments')"
    assert_matches_sql(
        ids_df, f"SELECT message_id FROM topic_messages WHERE {topic_filter}", odd_dir
    )


def test_supports_custom_fraud_rules(spark, data_dir):
    add_rows(
        data_dir,
        payment_events=[
            payment(amount=207_870.13, account_age_days=4, currency="XYZ"),
            payment(),
        ],
    )
    currency_rule = Rule(
        "foreign_currency", "LOW", col("currency") != "INR", col("currency")
    )
    alerts_df = fraud_alerts_all_rules(
        spark, data_dir, rules=[*threshold_rules(), currency_rule]
    )
    assert collect_sorted_rows(alerts_df.select("severity", "detail")) == [
        ("HIGH", "account age=4 days, amount=Rs.207,870"),
        ("LOW", "XYZ"),
        ("MEDIUM", "amount=Rs.207,870 exceeds threshold"),
    ]


def test_job_failure_stops_run_and_propagates_error(spark, data_dir):
    add_rows(data_dir, payment_events=[payment()])
    failing_rule = Rule(
        "broken", "LOW", lit(True), raise_error("the rule is broken").cast("string")
    )
    with pytest.raises(StreamingQueryException, match="the rule is broken"):
        fraud_alerts_all_rules(
            spark, data_dir, run=Run(follow=True), rules=[failing_rule]
        )
    assert spark.streams.active == []


def test_interrupted_pipeline_resumes_without_data_loss(spark, odd_dir, home):
    events_to_warehouse(
        spark,
        odd_dir,
        home,
        Run(follow=True, duration=timedelta(seconds=3), interval=timedelta(0)),
    )
    assert spark.streams.active == []
    assert_matches_sql(
        events_to_warehouse(spark, odd_dir, home),
        load_statement("events_to_warehouse"),
        odd_dir,
    )


def test_monitor_samples_consumers_until_backlog_is_drained(spark, sample_dir):
    samples_df = consumer_live_monitor(
        spark, sample_dir, refresh=timedelta(seconds=0.5)
    )
    latest_df = samples_df.filter(
        col("sampled_at") == samples_df.agg(F.max("sampled_at")).scalar()
    )
    health_df = consumers_run_health(spark, sample_dir)
    assert_same_rows(latest_df.select(*health_df.columns), health_df)
    assert (
        collect_sorted_rows(latest_df.select("state", "backlog"))
        == [("stopped", 0)] * 3
    )
    assert all(
        "window_start" in json.loads(sample.current_window)
        for sample in latest_df.collect()
    )
    assert samples_df.filter("state = 'running' AND uptime_seconds > 0").count() >= 3
    assert (
        samples_df.filter("messages_per_second > 0")
        .select("consumer_group")
        .distinct()
        .count()
        == 3
    )
