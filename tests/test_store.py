"""Tests for the table store, merges, SCD Type 2 snapshots and data quality expectations."""

import hashlib
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.comparing import collect_sorted_rows
from tests.tables import timestamp_at
from tradewind.operators import merge
from tradewind.operators.expectations import Expectation, run_expectations
from tradewind.operators.history import as_of, write_scd2_snapshot
from tradewind.operators.merge import MergeOnReadTable, insert_if_absent, upsert_by_day
from tradewind.sinks.store import TableStore
from tradewind.sinks.upkeep import partition_recent_rows, list_orphaned_folders


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, time timestamp_ntz, value int"
    )


def test_failed_transaction_rolls_back_all_tables(store, table):
    store.save("first", table(("a", timestamp_at(), 1)))
    with pytest.raises(PySparkException, match="disk full"), store.transaction() as txn:
        txn.overwrite("first", table(("b", timestamp_at(), 2)))
        txn.notes["done"] = True
        txn.overwrite(
            "second",
            table(("c", timestamp_at(), 3)).withColumn(
                "key", raise_error("disk full").cast("string")
            ),
        )
    snapshot = store.latest()
    assert (
        list(snapshot),
        snapshot.notes,
        collect_sorted_rows(snapshot.read("first")),
    ) == (["first"], {}, [("a", timestamp_at(), 1)])


def test_second_concurrent_commit_fails(spark, home):
    with pytest.raises(FileExistsError), TableStore(
        spark, home
    ).transaction() as slow_txn:
        slow_txn.notes["writer"] = "slow"
        with TableStore(spark, home).transaction() as quick_txn:
            quick_txn.notes["writer"] = "quick"
    assert TableStore(spark, home).latest().notes == {"writer": "quick"}


def test_new_reader_finds_latest_version(spark, home):
    writer = TableStore(spark, home)
    for version in range(1, 20):
        with writer.transaction() as txn:
            txn.notes["version"] = version
        assert TableStore(spark, home).latest().notes == {"version": version}


def test_append_rejects_schema_mismatch(store, table):
    store.save("facts", table())
    with pytest.raises(ValueError, match="other columns"), store.transaction() as txn:
        txn.append("facts", table().withColumn("value", lit("text")))


def test_compaction_preserves_rows_and_orphans_old_folders(store, table):
    for value in range(3):
        with store.transaction() as txn:
            txn.append(
                "facts",
                table(
                    ("a", timestamp_at(), value),
                    ("b", timestamp_at(days=value + 1), value),
                ),
                by_day="time",
            )
    before = store.latest()
    with store.transaction() as txn:
        partition_recent_rows(txn, min_appends=1)
    assert len(txn.folders("facts")) == 4
    assert collect_sorted_rows(txn.read("facts")) == collect_sorted_rows(
        before.read("facts")
    )
    orphaned_paths = [
        f"{path}/stored_day=recent" for path in list_orphaned_folders(txn)
    ]
    assert sorted(orphaned_paths) == sorted(
        map(before.root.path, before.folders("facts"))
    )


def test_compaction_after_every_append_skips_already_compacted_rows(store, table):
    folder_counts = []
    for value in range(8):
        with store.transaction() as txn:
            txn.append("facts", table(("a", timestamp_at(), value)))
            partition_recent_rows(txn, min_appends=3)
        folder_counts.append(len(txn.folders("facts")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4]
    assert collect_sorted_rows(store.read("facts")) == [
        ("a", timestamp_at(), value) for value in range(8)
    ]


def test_cleanup_deletes_only_files_written_by_same_store_instance(spark, home, table):
    TableStore(spark, home).save("facts", table(("earlier run", timestamp_at(), 1)))
    store = TableStore(spark, home)
    earlier_df = store.read("facts")
    store.save("facts", table(("replaced", timestamp_at(), 2)))
    store.save("facts", table(("current", timestamp_at(), 3)))
    store.free_replaced(spared_versions=1)
    assert len(list_orphaned_folders(store.latest())) == 2
    store.free_replaced()
    assert len(list_orphaned_folders(store.latest())) == 1
    assert (
        earlier_df.first().key,
        TableStore(spark, home).read("facts").first().key,
    ) == ("earlier run", "current")


def test_upserts_are_visible_immediately_and_compaction_rewrites_only_affected_partitions(
    store, table, monkeypatch
):
    monkeypatch.setattr(merge, "UPDATES_BEFORE_FOLDING", 3)
    facts = MergeOnReadTable("facts", ["key"], "time")
    base_df = table(
        ("a", timestamp_at(), 1),
        ("b", timestamp_at(), 1),
        ("c", timestamp_at(days=1), 1),
        (None, timestamp_at(), 1),
        ("d", None, 1),
    )
    expected = [
        (None, timestamp_at(), 1),
        (None, timestamp_at(), 2),
        ("a", timestamp_at(days=2), 3),
        ("b", timestamp_at(), 1),
        ("c", timestamp_at(days=1), 1),
    ]
    with store.transaction() as txn:
        facts.overwrite(txn, base_df)
        base_folders = txn.folders(facts.base)
        unaffected_folders = txn.folders(facts.base, ["2025-03-11"])
        facts.upsert(
            txn,
            table(
                ("a", timestamp_at(days=3), 2),
                (None, timestamp_at(), 2),
                ("d", timestamp_at(), 2),
            ),
        )
        facts.upsert(txn, table(("a", timestamp_at(days=2), 3)))
    assert collect_sorted_rows(store.read("facts")) == [
        *expected,
        ("d", timestamp_at(), 2),
    ]
    assert txn.folders(facts.base) == base_folders

    with store.transaction() as txn:
        facts.upsert(txn, table(("d", timestamp_at(), 4)))
    assert (
        collect_sorted_rows(store.read("facts"))
        == collect_sorted_rows(store.read(facts.base))
        == [*expected, ("d", timestamp_at(), 4)]
    )
    assert txn.folders(facts.base, ["2025-03-11"]) == unaffected_folders
    assert txn.latest_time(facts.base) == timestamp_at(days=2)


def test_append_stays_unpartitioned_until_rows_are_replaced(store, table):
    with store.transaction() as txn:
        upsert_by_day(
            txn,
            "facts",
            table(("a", timestamp_at(), 1), ("b", timestamp_at(days=1), 1)),
            ["time"],
            "time",
        )
        assert (len(txn.folders("facts")), txn.days("facts")) == (1, [])
        upsert_by_day(txn, "facts", table(("a", timestamp_at(), 2)), ["time"], "time")
    assert collect_sorted_rows(store.read("facts")) == [
        ("a", timestamp_at(), 2),
        ("b", timestamp_at(days=1), 1),
    ]
    assert collect_sorted_rows(txn.read("facts", ["2025-03-11"])) == [
        ("b", timestamp_at(days=1), 1)
    ]


def test_read_since_prunes_older_partitions(store, table, capsys):
    with store.transaction() as txn:
        txn.overwrite(
            "facts",
            table(
                *(
                    ("a", timestamp_at(second, day), 1)
                    for day in range(3)
                    for second in (0, 2)
                )
            ),
            "time",
        )
    recent_df = txn.read_since("facts", timestamp_at(1, days=1))
    assert collect_sorted_rows(recent_df.select("time")) == [
        (timestamp_at(2, days=1),),
        (timestamp_at(0, days=2),),
        (timestamp_at(2, days=2),),
    ]
    assert len(recent_df.inputFiles()) == 2
    recent_df.explain()
    assert re.search(
        r"PartitionFilters: \[stored_day#\d+ IN \(2025-03-11,2025-03-12",
        capsys.readouterr().out,
    )


def test_upsert_is_idempotent(store, table):
    with store.transaction() as txn:
        for _ in range(3):
            upsert_by_day(
                txn,
                "facts",
                table(("a", timestamp_at(), 1), ("b", timestamp_at(days=1), 2)),
                ["key", "time"],
                "time",
            )
    assert collect_sorted_rows(store.read("facts")) == [
        ("a", timestamp_at(), 1),
        ("b", timestamp_at(days=1), 2),
    ]


def test_insert_if_absent_skips_existing_and_duplicate_rows(store, table):
    with store.transaction() as txn:
        insert_if_absent(
            txn, "events", table(("a", timestamp_at(), 1)), ["key"], "time"
        )
    incoming_df = table(
        ("a", timestamp_at(), 1), ("b", timestamp_at(), 2), ("b", timestamp_at(), 2)
    )
    with store.transaction() as txn:
        assert collect_sorted_rows(
            insert_if_absent(txn, "events", incoming_df, ["key"], "time")
        ) == [("b", timestamp_at(), 2)]
    assert collect_sorted_rows(store.read("events").drop(merge.EPOCH_SECOND)) == [
        ("a", timestamp_at(), 1),
        ("b", timestamp_at(), 2),
    ]


def test_scd2_snapshot_keeps_every_version(store, table):
    unchanged_null_row = ("nil", timestamp_at(), None)
    first_df = table(
        ("same", timestamp_at(), 1),
        ("edited", timestamp_at(), 1),
        ("filled", timestamp_at(), None),
        ("gone", timestamp_at(), 1),
        unchanged_null_row,
    )
    second_df = table(
        ("same", timestamp_at(5), 1),
        ("edited", timestamp_at(), 2),
        ("filled", timestamp_at(), 3),
        ("new", timestamp_at(), 4),
        unchanged_null_row,
    )
    for source_df, run_time in [
        (first_df, timestamp_at(days=1)),
        (second_df, timestamp_at(days=2)),
        (second_df, timestamp_at(days=2)),
        (first_df, timestamp_at(days=1)),
    ]:
        with store.transaction() as txn:
            write_scd2_snapshot(txn, "history", source_df, "key", ["value"], run_time)

    history_df = store.read("history")
    assert store.latest().version == 2
    assert collect_sorted_rows(
        history_df.select("key", "value", "valid_from", "valid_to")
    ) == [
        ("edited", 1, timestamp_at(days=1), timestamp_at(days=2)),
        ("edited", 2, timestamp_at(days=2), None),
        ("filled", None, timestamp_at(days=1), timestamp_at(days=2)),
        ("filled", 3, timestamp_at(days=2), None),
        ("gone", 1, timestamp_at(days=1), None),
        ("new", 4, timestamp_at(days=2), None),
        ("nil", None, timestamp_at(days=1), None),
        ("same", 1, timestamp_at(days=1), None),
    ]
    assert (
        history_df.filter("key = 'new'").first().scd_id
        == hashlib.md5(b"new|2025-03-12 12:00:00.000").hexdigest()
    )
    edited_df = history_df.filter("key = 'edited'")
    assert [
        collect_sorted_rows(as_of(edited_df, timestamp_at(days=days)).select("value"))
        for days in range(3)
    ] == [[], [(1,)], [(2,)]]


def test_all_expectations_run_and_report_failing_rows(store, table):
    store.save(
        "facts",
        table(
            ("a", timestamp_at(), 1),
            ("a", timestamp_at(), 2),
            (None, timestamp_at(), 3),
            (None, timestamp_at(), 4),
        ),
    )
    not_null = Expectation("facts", "key", "not_null")
    unique = Expectation("facts", "key", "unique")
    other_expectations = [
        Expectation("facts", "value", "unique"),
        Expectation("facts", "typo", "unique"),
    ]
    report_df = run_expectations(
        store.latest(),
        [Expectation("absent", "key", "unique"), not_null, unique, *other_expectations],
    )
    assert collect_sorted_rows(report_df) == [
        ("absent", "key", "unique", None, "error"),
        ("facts", "key", "not_null", 2, "fail"),
        ("facts", "key", "unique", 1, "fail"),
        ("facts", "typo", "unique", None, "error"),
        ("facts", "value", "unique", 0, "pass"),
    ]
    assert collect_sorted_rows(not_null.failing_rows(store.latest())) == [
        (None, timestamp_at(), 3),
        (None, timestamp_at(), 4),
    ]
    assert collect_sorted_rows(unique.failing_rows(store.latest())) == [("a", 2)]
    with pytest.raises(ValueError, match="unknown kind"):
        Expectation("facts", "key", "tidy")
