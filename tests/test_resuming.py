"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import inspect
import itertools
import os
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.odd_tables import odd_tables
from tests.side_by_side import parametrize_jobs
from tests.tables import add_rows, timestamp_at, create_tables, message, order, payment
from tradewind.files import HadoopDirectory
from tradewind.jobs import JOBS
from tradewind.plain_sql import load_statement, list_statement_names
from tradewind.sinks.store import TableStore
from tradewind.streaming.consumers import dead_letter_queue
from tradewind.streaming.exports import inventory_summary_export
from tradewind.streaming.fraud import fraud_detector
from tradewind.streaming.ingest import event_redelivery_dedup, topic_archive
from tradewind.streaming.job import LATEST
from tradewind.streaming.runs import Run
from tradewind.streaming.windows import WindowConfig

STREAMING_JOBS = {
    name for name, job in JOBS.items() if "run" in inspect.signature(job).parameters
}


def append_input_batch(data_dir: str, batch_index: int, num_batches: int) -> None:
    """Append one batch of each edge-case table, shuffled so that most rows arrive very late."""
    shuffled_tables = {
        name: random.Random(7).sample(rows, len(rows))
        for name, rows in odd_tables().items()
    }
    add_rows(
        data_dir,
        **{
            name: rows[batch_index::num_batches]
            for name, rows in shuffled_tables.items()
        },
    )


def delete_last_commits(home: str) -> None:
    """Simulate a crash between the sink write and the checkpoint commit, so Spark replays the last micro-batch."""
    for commits_dir in Path(home).rglob("position/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@parametrize_jobs(STREAMING_JOBS & list_statement_names() - {"topic_archive"})
def test_restarts_and_replays_do_not_change_results(spark, tmp_path, name):
    job = JOBS[name]
    data_dir = create_tables(tmp_path / name / "data")
    home = str(tmp_path / name / "home")
    append_input_batch(data_dir, 0, 3)
    job(spark, data_dir, home)
    delete_last_commits(home)
    append_input_batch(data_dir, 1, 3)
    append_input_batch(data_dir, 2, 3)
    job(spark, data_dir, home, Run(batch_size=1))
    assert_matches_sql(job(spark, data_dir, home), load_statement(name), data_dir)


@parametrize_jobs(
    [
        "card_testing_bursts",
        "events_to_warehouse",
        "inventory_consumer",
        "sessions_by_gap",
        "unpaid_orders",
    ]
)
def test_emitting_after_every_batch_does_not_change_results(spark, tmp_path, name):
    class ProcessAllAvailableRun(Run):
        def through(self, *stages):
            for job in itertools.chain(*stages):
                job.start(interval=timedelta(0)).query.processAllAvailable()
                job.stop()

    data_dir = create_tables(tmp_path / name)
    for batch_index in range(3):
        append_input_batch(data_dir, batch_index, 3)
    assert_matches_sql(
        JOBS[name](spark, data_dir, run=ProcessAllAvailableRun(batch_size=1)),
        load_statement(name),
        data_dir,
    )


@parametrize_jobs(
    [
        "analytics_summary_export",
        "consumers_run_health",
        "event_redelivery_dedup",
        "live_window_view",
    ]
)
def test_task_retries_do_not_change_results(spark, odd_dir, name):
    class FlakyRun(Run):
        def stream(self, spark, data_dir, table):
            row_counter = iter(range(10**6))

            @udf("boolean")
            def fail_on_first_attempt():
                if TaskContext.get().attemptNumber() == 0 and next(row_counter) > 150:
                    raise OSError("the executor is gone")
                return True

            return (
                super()
                .stream(spark, data_dir, table)
                .filter(fail_on_first_attempt.asNondeterministic()())
            )

    assert_matches_sql(
        JOBS[name](spark, odd_dir, run=FlakyRun()), load_statement(name), odd_dir
    )


def test_dead_letters_are_written_exactly_once_across_restarts(
    spark, data_dir, odd_dir, home
):
    for batch_index in range(2):
        append_input_batch(data_dir, batch_index, 2)
        dead_letters_df = dead_letter_queue(spark, data_dir, home)
        delete_last_commits(home)
    assert_same_rows(
        dead_letters_df.drop("failed_at"),
        dead_letter_queue(spark, odd_dir).drop("failed_at"),
    )


def test_reads_backfill_file_with_old_modification_time(spark, data_dir, home):
    table_dir = Path(data_dir, "payment_events.parquet")
    add_rows(data_dir, payment_events=[payment()])
    existing_files = set(table_dir.iterdir())
    event_redelivery_dedup(spark, data_dir, home)
    add_rows(data_dir, payment_events=[payment()])
    (backfill_file,) = set(table_dir.iterdir()) - existing_files
    os.utime(
        backfill_file,
        (0, backfill_file.stat().st_mtime - timedelta(days=30).total_seconds()),
    )
    assert event_redelivery_dedup(spark, data_dir, home).count() == 2


def test_job_on_decoded_events_rejects_kafka_config(spark, data_dir):
    with pytest.raises(ValueError, match="this job reads order_events"):
        inventory_summary_export(spark, data_dir, run=Run(kafka_servers="unused"))


def test_archive_reports_messages_added_per_run(spark, data_dir, home):
    def archive_offsets(*offsets):
        add_rows(
            data_dir,
            topic_messages=[
                {**message("any", None), "offset_no": offset} for offset in offsets
            ],
        )
        return collect_sorted_rows(topic_archive(spark, data_dir, home))

    assert archive_offsets(5, 9) == [("any", 0, 2, 5, 10)]
    delete_last_commits(home)
    assert archive_offsets(2) == [("any", 0, 1, 2, 10)]
    assert archive_offsets() == [("any", 0, 0, 2, 10)]


def test_latest_skips_initial_backlog_then_resumes_from_checkpoint(
    spark, data_dir, home
):
    def add_payment_and_detect_fraud(user):
        add_rows(data_dir, payment_events=[payment(user_id=user, amount=300_000.0)])
        return collect_sorted_rows(
            fraud_detector(spark, data_dir, home, Run(position=LATEST)).select(
                "user_id"
            )
        )

    assert add_payment_and_detect_fraud("backlog") == []
    assert add_payment_and_detect_fraud("while stopped") == [("while stopped",)]


@pytest.mark.parametrize(
    "dies_at",
    ["_versions/000000000002", "_versions/000000000003", "inventory_summary/"],
)
def test_exports_exactly_once_after_failure_between_steps(
    spark, data_dir, home, monkeypatch, dies_at
):
    original_publish = HadoopDirectory.publish

    def publish_or_fail(directory, temp_file, name):
        if name.startswith(dies_at):
            raise OSError("lost the connection")
        original_publish(directory, temp_file, name)

    add_rows(data_dir, order_events=[order(timestamp_at(0))])
    with monkeypatch.context() as patch, pytest.raises(
        (OSError, StreamingQueryException), match="lost the connection"
    ):
        patch.setattr(HadoopDirectory, "publish", publish_or_fail)
        inventory_summary_export(spark, data_dir, home)
    assert not list(Path(home).glob("inventory_summary/*/*.csv"))

    add_rows(data_dir, order_events=[order(timestamp_at(10))])
    inventory_summary_export(spark, data_dir, home)
    lines = [
        line
        for file in Path(home).glob("inventory_summary/*/*.csv")
        for line in file.read_text().split()[1:]
    ]
    assert sorted(line[:19] for line in lines) == [
        timestamp_at(10).isoformat(),
        timestamp_at(20).isoformat(),
    ]


def test_job_directory_rejects_different_job_or_window_duration(spark, data_dir, home):
    inventory_summary_export(spark, data_dir, home)
    with pytest.raises(ValueError, match="is the home of InventoryExport"):
        topic_archive(spark, data_dir, home)
    with pytest.raises(ValueError, match="window=0:01:00"):
        inventory_summary_export(
            spark, data_dir, home, windowing=WindowConfig(timedelta(minutes=1))
        )


def test_tables_reject_writes_from_different_checkpoint(spark, data_dir, home):
    add_rows(data_dir, topic_messages=[message("any", None)])
    topic_archive(spark, data_dir, home)
    Path(home, "position").rename(Path(home, "misplaced"))
    add_rows(data_dir, topic_messages=[message("any", None)])
    with pytest.raises(RuntimeError, match="saved position"):
        topic_archive(spark, data_dir, home)
    assert TableStore(spark, f"{home}/tables").read("messages").count() == 1
