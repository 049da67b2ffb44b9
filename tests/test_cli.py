import json
import signal
import subprocess
import sys
import time
from collections import defaultdict
from pathlib import Path

import pytest

from tests.comparing import collect_sorted_rows
from tests.tables import (
    add_rows,
    timestamp_at,
    build_landed_records,
    message,
    order,
    payment,
)
from tradewind.cli import build_parser, run_job
from tradewind.commands import COMMANDS
from tradewind.jobs import JOBS
from tradewind.schemas import PAYMENTS_TOPIC
from tradewind.sinks import kafka


@pytest.fixture
def command(spark, tmp_path_factory):
    """Provide a function that runs a CLI command in the test SparkSession and returns its output DataFrame."""

    def run(*args):
        output_path = str(tmp_path_factory.mktemp("command") / "result")
        run_job(
            spark, build_parser().parse_args([*map(str, args), "--output", output_path])
        )
        return spark.read.parquet(output_path)

    return run


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for name in [*JOBS, *COMMANDS]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"usage: tradewind {name}" in capsys.readouterr().out


def test_every_job_is_documented():
    guide = (
        Path(__file__).parents[1].joinpath("docs/jobs.md").read_text(encoding="utf-8")
    )
    assert [name for name in [*JOBS, *COMMANDS] if f"`{name}`" not in guide] == []


def test_thresholds_and_windows_are_configurable(command, data_dir):
    add_rows(
        data_dir,
        payment_events=[
            payment(timestamp_at(0), amount=11.0),
            payment(timestamp_at(59), amount=9.0),
        ],
    )
    report_df = command(
        "fraud_window_report",
        "--data-dir",
        data_dir,
        "--any-account-amount",
        10,
        "--window",
        60,
    )
    assert collect_sorted_rows(
        report_df.select("window_start", "payments", "alerts_raised")
    ) == [(timestamp_at(0), 2, 1)]


def test_retention_periods_are_configurable(command, data_dir):
    add_rows(
        data_dir,
        topic_messages=[
            message(topic, None, timestamp_at(days=-3)) for topic in ("long", "short")
        ],
    )
    retention_args = ["--by-topic", '{"long": 5}', "--other-topics", 2]
    report_df = command(
        "topic_retention",
        "--data-dir",
        data_dir,
        "--now",
        timestamp_at().isoformat(),
        *retention_args,
    )
    assert collect_sorted_rows(report_df.select("topic", "kept_messages")) == [
        ("long", 1),
        ("short", 0),
    ]


def test_csv_ingestion_to_sql_query_end_to_end(command, tmp_path, home):
    landing_dir = tmp_path / "landing"
    data_dir = tmp_path / "collected"
    landing_dir.mkdir()
    for i in range(2):
        (landing_dir / f"sellers-{i}.csv").write_text(
            f'id,zip,city,state\ns{i},0100,"port, old",QA\n'
        )
        command(
            "collect_csv_lines", "--landing-dir", landing_dir, "--data-dir", data_dir
        )
        command("retail_strict_load", "--data-dir", data_dir, "--home", home)
    assert command("compact", "--home", home).count() > 0

    query = "SELECT seller_city, count(*) AS sellers FROM raw_sellers GROUP BY ALL"
    assert collect_sorted_rows(command("sql", "--home", home, "--query", query)) == [
        ("port, old", 2)
    ]


def test_strict_data_tests_fail_job_and_failing_rows_are_queryable(
    command, data_dir, home
):
    alert_lines = [
        f"{timestamp_at().isoformat()},{fields},pay,order,1,detail"
        for fields in ("a,rule,HIGH,u1", "b,rule,HIGH,")
    ]
    add_rows(
        data_dir,
        csv_records=build_landed_records("fraud_alerts", "alerts.csv", alert_lines),
    )
    with pytest.raises(
        ValueError, match="did not pass: not_null on fct_fraud.user_id$"
    ):
        command(
            "warehouse_data_tests", "--data-dir", data_dir, "--home", home, "--strict"
        )
    failing_df = command(
        "failing_rows", "--home", home, "--table", "fct_fraud", "--column", "user_id"
    )
    assert collect_sorted_rows(failing_df.select("alert_id")) == [("b",)]


def test_relay_publishes_alerts_and_dead_letters_to_kafka_once(
    command, data_dir, home, monkeypatch
):
    sent_by_topic = defaultdict(list)
    monkeypatch.setattr(
        kafka,
        "write_topic",
        lambda messages, servers, topic: sent_by_topic[topic].extend(
            messages.collect()
        ),
    )
    payloads = [payment(amount=300_000.0), None]
    add_rows(
        data_dir,
        topic_messages=[message(PAYMENTS_TOPIC, payload) for payload in payloads],
    )
    command("fraud_consumer", "--data-dir", data_dir, "--home", home)

    for dataset, flags in [("alerts", ["--keyed"]), ("dead_letters", [])] * 2:
        relay_args = [
            "--folder",
            f"{home}/{dataset}",
            "--home",
            f"{home}-{dataset}",
            "--kafka-servers",
            "unused",
        ]
        assert collect_sorted_rows(
            command("relay_to_kafka", "--topic", dataset, *relay_args, *flags)
        ) == [(dataset, 1)]
    (alert,), (dead_letter,) = sent_by_topic["alerts"], sent_by_topic["dead_letters"]
    assert (alert.key, json.loads(alert.value)["severity"]) == ("u1", "MEDIUM")
    assert (
        list(dead_letter.asDict()),
        json.loads(dead_letter.value)["original_message"],
    ) == (["value"], "empty")


def test_category_load_overwrites_previous_lookup(command, tmp_path, home):
    lookup_path = tmp_path / "lookup.csv"
    for line in ("old,old", "Café ,coffee"):
        lookup_path.write_text(
            f"product_category_name,product_category_name_english\n{line}\n",
            encoding="utf-8-sig",
        )
        dimension_df = command(
            "retail_category_load", "--lookup-file", lookup_path, "--home", home
        )
    assert [row.asDict() for row in dimension_df.collect()] == [
        dict(category_name_pt="Café ", category_name_en="coffee")
    ]


def test_follow_mode_flushes_open_window_on_sigterm(data_dir, home):
    add_rows(data_dir, order_events=[order()])
    args = [
        "inventory_summary_export",
        "--data-dir",
        data_dir,
        "--home",
        home,
        "--follow",
    ]
    command_line = [sys.executable, "-m", "tradewind", *args]
    process = subprocess.Popen(
        command_line, cwd=Path(__file__).parents[1], stdout=subprocess.PIPE, text=True
    )
    try:
        deadline = time.monotonic() + 120
        while not Path(home, "position/commits/0").exists():
            assert process.poll() is None and time.monotonic() < deadline
            time.sleep(0.2)
        assert not Path(home, "inventory_summary").exists()
        process.send_signal(signal.SIGTERM)
        stdout, _ = process.communicate(timeout=120)
    finally:
        process.kill()
    assert process.returncode == 0
    assert str(timestamp_at(10)) in stdout
