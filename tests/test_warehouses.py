"""Tests for warehouse loads, merges and rebuilds across repeated runs. The malformed records are synthetic."""

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.side_by_side import parametrize_jobs
from tests.tables import (
    add_rows,
    timestamp_at,
    build_landed_records,
    message,
    order,
    payment,
)
from tradewind.commands import collect_csv_lines, retail_raw_load, retail_star_from_raw
from tradewind.files import HadoopDirectory
from tradewind.jobs import JOBS
from tradewind.plain_sql import load_statement
from tradewind.plans.catalog import register_warehouses, warehouse_catalog
from tradewind.plans.retail.loads import EXTRACTS, retail_strict_load
from tradewind.plans.retail.staging import VIEWS
from tradewind.plans.warehouse import build
from tradewind.plans.warehouse.facts import INVENTORY_FACT
from tradewind.plans.warehouse.raw import (
    export_raw_load,
    growing_export_load,
    read_export,
)
from tradewind.plans.warehouse.staging import stg_inventory, drop_idle_windows
from tradewind.schemas import TABLE_SCHEMAS
from tradewind.sinks.store import TableStore
from tradewind.sinks.upkeep import list_orphaned_folders
from tradewind.sources.csv_files import write_csv
from tradewind.sources.tables import read_table
from tradewind.streaming.retention import RetentionPolicy, topic_retention


def alert_csv_line(alert_id: str, time: datetime | None, amount: int = 1) -> str:
    return f"{time.isoformat() if time else ''},{alert_id},rule,HIGH,user of {alert_id},pay,order,{amount},detail"


def stock_csv_line(time: datetime, order_events: int) -> str:
    return f"{time.isoformat()},{order_events},4,2,0,50.0,w1,p1,toys,4,1,3"


@pytest.fixture
def update(spark, data_dir, home):
    """Return a function that lands a new alert file, updates the warehouse and collects the fraud fact rows."""
    file_names = (f"alerts-{number}.csv" for number in range(100))

    def run_update(*records, lookback=None):
        add_rows(
            data_dir,
            csv_records=build_landed_records("fraud_alerts", next(file_names), records),
        )
        build.warehouse_update(spark, data_dir, home, lookback)
        return collect_sorted_rows(
            TableStore(spark, home)
            .read("fct_fraud")
            .select("alert_id", "amount", "run_no")
        )

    return run_update


@parametrize_jobs(
    [
        "export_raw_load",
        "retail_strict_load",
        "fct_analytics_incremental",
        "fct_inventory_incremental",
        "fct_inventory_count_key",
        "fct_fraud_incremental",
        "fct_fraud_lookback",
        "dim_users_snapshot",
        "retail_review_snapshot",
        "warehouse_update",
    ]
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, name):
    home = str(tmp_path / name)
    first_run_rows = collect_sorted_rows(JOBS[name](spark, odd_dir, home))
    version = TableStore(spark, home).latest().version
    assert_same_rows(JOBS[name](spark, odd_dir, home), first_run_rows)
    assert TableStore(spark, home).latest().version == version


def test_load_ingests_only_new_files_and_quarantines_malformed_lines(
    spark, data_dir, home
):
    for name in ("first.csv", "second.csv"):
        add_rows(
            data_dir,
            csv_records=build_landed_records(
                "fraud_alerts", name, [alert_csv_line("a", timestamp_at()), "cut,off"]
            ),
        )
        load_history_df = export_raw_load(spark, data_dir, home)
    snapshot = TableStore(spark, home).latest()
    assert collect_sorted_rows(load_history_df.select("file_name", "loaded_rows")) == [
        ("first.csv", 1),
        ("second.csv", 1),
    ]
    assert snapshot.read("raw_fraud").count() == 2
    rejects_df = snapshot.read("export_rejects").select(
        "file_name", "line_no", "line_text", "reason"
    )
    assert collect_sorted_rows(rejects_df) == [
        (name, 3, "cut,off", "2 fields instead of 9")
        for name in ("first.csv", "second.csv")
    ]


def test_strict_load_rejects_entire_malformed_file(spark, data_dir, home):
    files = {"good.csv": ["s1,01,,QA"], "bad.csv": ["s2,02,,QA", "s3,two,,QA"]}
    add_rows(
        data_dir,
        csv_records=[
            line
            for file in files.items()
            for line in build_landed_records("sellers", *file)
        ],
    )
    retail_strict_load(spark, data_dir, home)
    assert collect_sorted_rows(
        TableStore(spark, home).read("raw_sellers").select("seller_id")
    ) == [("s1",)]


def test_merge_skips_rows_at_or_before_high_watermark(update):
    update(alert_csv_line("a", timestamp_at(0)), alert_csv_line("b", timestamp_at(10)))
    merged_rows = update(
        alert_csv_line("a", timestamp_at(20), 2),
        alert_csv_line("late", timestamp_at(5)),
        alert_csv_line("tied", timestamp_at(10)),
        alert_csv_line("undated", None),
    )
    assert merged_rows == [("a", 2.0, 2), ("b", 1.0, 1)]


def test_fact_without_high_watermark_loads_rows_only_with_lookback(update):
    update()
    assert update(alert_csv_line("a", timestamp_at())) == []
    assert update(lookback=timedelta(0)) == [("a", 1.0, 3)]


def test_lookback_accepts_late_rows_but_not_stale_versions(update):
    hour = timedelta(hours=1)
    update(
        alert_csv_line("a", timestamp_at(0)),
        alert_csv_line("b", timestamp_at(-10)),
        lookback=hour,
    )
    late_records = [
        alert_csv_line("a", timestamp_at(0), 2),
        alert_csv_line("b", timestamp_at(-5), 2),
        alert_csv_line("inside", timestamp_at(-3599)),
        alert_csv_line("outside", timestamp_at(-3600)),
    ]
    assert update(*late_records, lookback=hour) == [
        ("a", 1.0, 1),
        ("b", 2.0, 2),
        ("inside", 1.0, 2),
    ]


def test_order_count_as_merge_key_collides_across_windows(spark, data_dir):
    add_rows(
        data_dir,
        csv_records=build_landed_records(
            "inventory_summary",
            "a.csv",
            [stock_csv_line(timestamp_at(0), 7), stock_csv_line(timestamp_at(10), 7)],
        ),
    )
    raw_df = read_export(spark, data_dir, "inventory_summary")
    assert INVENTORY_FACT.rows(raw_df).count() == 2
    assert collect_sorted_rows(
        replace(INVENTORY_FACT, key=["order_events"])
        .rows(raw_df)
        .select("inventory_time")
    ) == [(timestamp_at(10),)]


def test_staging_keeps_idle_windows_unless_explicitly_dropped(spark, data_dir):
    add_rows(
        data_dir,
        csv_records=build_landed_records(
            "inventory_summary",
            "a.csv",
            [stock_csv_line(timestamp_at(0), 0), stock_csv_line(timestamp_at(10), 7)],
        ),
    )
    stg_inventory(spark, data_dir)
    assert (
        spark.table("stg_inventory").count(),
        drop_idle_windows(spark.table("stg_inventory")).count(),
    ) == (2, 1)


def test_first_update_matches_full_build(spark, odd_dir):
    assert_matches_sql(
        build.warehouse_update(spark, odd_dir),
        load_statement("warehouse_full_build"),
        odd_dir,
    )
    assert_matches_sql(
        spark.table("stg_fraud"), load_statement("stg_fraud_latest"), odd_dir
    )


def test_build_failure_at_last_step_rolls_back_all_tables(
    spark, data_dir, odd_dir, home, monkeypatch
):
    def fail_rebuild(txn):
        raise OSError("disk full")

    counts_before = collect_sorted_rows(
        build.warehouse_full_build(spark, odd_dir, home)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(build, "rebuild_dimensions", fail_rebuild)
        build.warehouse_full_build(spark, data_dir, home)
    assert (
        collect_sorted_rows(build.count_table_rows(TableStore(spark, home).latest()))
        == counts_before
    )
    assert (
        collect_sorted_rows(build.warehouse_full_build(spark, odd_dir, home))
        == counts_before
    )


def test_collected_exports_feed_warehouse_and_dashboard(
    spark, data_dir, home, tmp_path
):
    add_rows(
        data_dir,
        order_events=[order(timestamp_at(0)), order(timestamp_at(10))],
        payment_events=[payment(amount=300_000.0)],
    )
    for job_name in ("analytics_summary_export", "fraud_alert_export"):
        JOBS[job_name](spark, data_dir, str(tmp_path / "exports" / job_name))
    collected_dir = str(tmp_path / "collected")
    collect_csv_lines(spark, str(tmp_path / "exports"), collected_dir)

    assert collect_sorted_rows(JOBS["dashboard_kpis"](spark, collected_dir)) == [
        (2, 0, 2, 20.0, 1, 0, 0, None)
    ]
    build.warehouse_update(
        spark, collected_dir, home, snapshot_time=timestamp_at(days=1)
    )
    assert collect_sorted_rows(
        TableStore(spark, home).read("snap_users").select("user_id", "valid_from")
    ) == [("u1", timestamp_at(days=1))]


def test_reports_read_stored_fact_tables(spark, data_dir, home):
    lines = build_landed_records(
        "inventory_summary",
        "stock.csv",
        [stock_csv_line(timestamp_at(0), 8), stock_csv_line(timestamp_at(10), 9)],
    )
    lines += build_landed_records(
        "analytics_summary",
        "traffic.csv",
        [f"{timestamp_at().isoformat()},9,view,p2,toys,2,5.25,10.5,1,1,0"],
    )
    lines += build_landed_records(
        "fraud_alerts",
        "alerts.csv",
        [
            alert_csv_line("a", timestamp_at(0), 5),
            alert_csv_line("a", timestamp_at(1), 7),
        ],
    )
    add_rows(data_dir, csv_records=lines)
    build.warehouse_full_build(spark, data_dir, home)

    def run_report(name):
        return collect_sorted_rows(JOBS[name](spark, "no data folder is read", home))

    assert run_report("fact_revenue_by_product") == [("p2", 1, 10.5, 1)]
    assert run_report("fact_fulfillment_by_warehouse") == [("w1", 8, 2, 25.0, 1)]
    assert run_report("fact_top_cancelled_products") == [(1, "p1", 6)]
    assert run_report("fact_alerts_by_severity") == [("HIGH", 1)]
    assert run_report("fact_top_fraud_users") == [(1, "user of a", 1, 7.0)]


@pytest.mark.parametrize(
    "figure", ["kpis", "status_breakdown", "time_series", "alert_feed"]
)
def test_dashboard_works_before_first_export(spark, tmp_path, figure):
    name = f"dashboard_{figure}"
    assert_matches_sql(
        JOBS[name](spark, str(tmp_path)), load_statement(name), str(tmp_path)
    )


def test_retention_deletes_expired_messages_from_archive_but_not_source(
    spark, data_dir, home
):
    times = [
        timestamp_at(days=-9),
        timestamp_at(-1, days=-2),
        timestamp_at(days=-2),
        timestamp_at(),
    ]
    add_rows(
        data_dir,
        topic_messages=[
            message(topic, None, time) for topic in ("short", "long") for time in times
        ],
    )
    report_df = topic_retention(
        spark,
        data_dir,
        home,
        now=timestamp_at(),
        retention=RetentionPolicy({"long": 5}, other_topics=2),
    )
    assert collect_sorted_rows(report_df) == [
        ("long", 5, 3, 1, times[1]),
        ("short", 2, 2, 2, times[2]),
    ]
    assert (
        spark.read.parquet(
            *map(str, Path(home, "tables/messages").rglob("*.parquet"))
        ).count()
        == 5
    )
    assert read_table(spark, data_dir, "topic_messages").count() == 8


def test_retention_expires_streamed_messages_in_multi_day_folder(spark, odd_dir, home):
    JOBS["topic_archive"](spark, odd_dir, home)
    assert_matches_sql(
        topic_retention(spark, odd_dir, home),
        load_statement("topic_retention"),
        odd_dir,
    )


def test_retention_archives_new_messages_before_each_expiry(spark, data_dir, home):
    def run_retention(run_day, *message_days):
        if message_days:
            add_rows(
                data_dir,
                topic_messages=[
                    message("any", None, timestamp_at(days=day)) for day in message_days
                ],
            )
        report_df = topic_retention(
            spark,
            data_dir,
            home,
            now=timestamp_at(days=run_day),
            retention=RetentionPolicy({}, other_topics=2),
        )
        return (
            collect_sorted_rows(report_df.drop("topic", "retention_days")),
            TableStore(spark, f"{home}/tables").latest().contents,
        )

    assert run_retention(0, -5, -1)[0] == [(1, 1, timestamp_at(days=-1))]
    assert (second_result := run_retention(2, 1, 2))[0] == [
        (2, 2, timestamp_at(days=1))
    ]
    assert run_retention(2) == second_result
    assert run_retention(9, 3)[0] == [(0, 5, None)]
    folders_on_disk = {
        str(file.parents[1])
        for file in Path(home, "tables/messages").rglob("*.parquet")
    }
    assert folders_on_disk <= set(
        list_orphaned_folders(TableStore(spark, f"{home}/tables").latest())
    )


@pytest.mark.parametrize("lookback", [None, timedelta(days=1)])
def test_corrected_window_is_not_double_counted(
    spark, data_dir, home, tmp_path, lookback
):
    exports_dir = tmp_path / "exports"
    collected_dir = str(tmp_path / "collected")
    for seconds in ([1, 600], [2]):
        add_rows(
            data_dir,
            order_events=[
                order(timestamp_at(second), order_total=100.0) for second in seconds
            ],
        )
        for job_name in ("analytics_summary_export", "inventory_summary_export"):
            JOBS[job_name](spark, data_dir, str(exports_dir / job_name))
        collect_csv_lines(spark, str(exports_dir), collected_dir)
        build.warehouse_update(spark, collected_dir, home, lookback)
    build.warehouse_update(spark, collected_dir, home, lookback)

    records = [
        line
        for file in exports_dir.glob("*/analytics_summary/*/*.csv")
        for line in file.read_text().split()[1:]
    ]
    assert sorted(record.split(",")[5:8] for record in records) == [
        ["1", "100.0", "100.0"],
        ["2", "100.0", "200.0"],
    ]
    assert collect_sorted_rows(
        JOBS["dashboard_kpis"](spark, collected_dir).select(
            "total_orders", "total_revenue"
        )
    ) == [(3, 300.0)]
    snapshot = TableStore(spark, home).latest()
    assert collect_sorted_rows(
        snapshot.read("fct_analytics").select("order_events", "total_revenue")
    ) == [(1, 100.0), (2, 200.0)]
    assert collect_sorted_rows(
        snapshot.read("fct_inventory").select("inventory_time", "order_events")
    ) == [(timestamp_at(10), 2), (timestamp_at(610), 1)]


def test_lines_appended_to_loaded_file_are_ingested_exactly_once(
    spark, home, tmp_path, monkeypatch
):
    (csv_path := tmp_path / "landing" / "fraud_alerts [1].csv").parent.mkdir()
    first_line = alert_csv_line("a", timestamp_at(1))
    second_line = alert_csv_line("b", timestamp_at(2))

    def append_and_load(text):
        with csv_path.open("ab") as csv_file:
            csv_file.write(text.encode())
        return collect_sorted_rows(
            growing_export_load(spark, str(csv_path.parent), home).drop(
                "file_kind", "file_name"
            )
        )

    def fail_publish(*args):
        raise OSError("lost the connection")

    assert append_and_load(
        f"\N{ZERO WIDTH NO-BREAK SPACE}header\r\n{first_line}\r\n{second_line[:-2]}"
    ) == [(1, 0, timestamp_at(1), timestamp_at(1), 1)]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopDirectory, "publish", fail_publish)
        append_and_load(f"{second_line[-2:]}\r\ncut,off\r\n{first_line}\r")
    assert append_and_load("\n") == [(2, 1, timestamp_at(1), timestamp_at(2), 3)]
    snapshot = TableStore(spark, home).latest()
    assert collect_sorted_rows(
        snapshot.read("export_rejects").select("line_no", "line_text")
    ) == [(4, "cut,off")]
    assert collect_sorted_rows(
        snapshot.read("raw_fraud").select("alert_id", "detail")
    ) == [(alert_id, "detail") for alert_id in "aab"]
    assert append_and_load("") == [(0, 0, None, None, 3)]
    assert TableStore(spark, home).latest().version == snapshot.version


def test_stored_row_counts_are_reported_without_scanning_raw_tables(
    spark, home, tmp_path
):
    (landing_dir := tmp_path / "landing").mkdir()
    line = alert_csv_line("a", timestamp_at(1))
    all_null_line = "," * 8

    def append_and_load(**text_by_file):
        for name, text in text_by_file.items():
            with (landing_dir / f"fraud_alerts-{name}.csv").open("a") as csv_file:
                csv_file.write(text)
        return growing_export_load(spark, str(landing_dir), home)

    append_and_load(
        bare="header\n",
        damaged="header\n\ncut,off\n",
        growing=f"header\n{line}\n",
        idle=f"header\n{line}\n",
    )
    report_df = append_and_load(
        damaged="\n", empty="", growing=f"{line}\n{line}\n{all_null_line}\n{line}"
    )
    assert {Path(row.file_name).stem: row[2:] for row in report_df.collect()} == {
        "fraud_alerts-bare": (0, 0, None, None, 0),
        "fraud_alerts-damaged": (0, 1, None, None, 0),
        "fraud_alerts-growing": (3, 0, timestamp_at(1), timestamp_at(1), 4),
        "fraud_alerts-idle": (0, 0, None, None, 1),
    }
    raw_counts_df = (
        TableStore(spark, home).read("raw_fraud").groupBy("file_name").count()
    )
    assert_same_rows(
        report_df.filter("stored_rows > 0").select("file_name", "stored_rows"),
        raw_counts_df,
    )
    assert {Path(file).parents[2].name for file in report_df.inputFiles()} == {
        "export_files"
    }


def test_rows_appended_to_collected_file_are_loaded_into_fact_table(
    spark, home, tmp_path
):
    (landing_dir := tmp_path / "landing").mkdir()
    for count in (1, 2):
        records = "".join(
            f"{alert_csv_line(f'a{number}', timestamp_at(number))}\n"
            for number in range(count)
        )
        (landing_dir / "fraud_alerts.csv").write_text(f"header\n{records}")
        collect_csv_lines(spark, str(landing_dir), str(tmp_path / "collected"))
        row_counts = dict(
            build.warehouse_update(spark, str(tmp_path / "collected"), home).collect()
        )
        assert (
            row_counts["raw_fraud"],
            row_counts["fct_fraud"],
            row_counts["dim_users"],
        ) == (count, count, count)


def test_warehouses_are_registered_in_separate_catalog_schemas(
    spark, odd_dir, data_dir, home
):
    catalog_df = warehouse_catalog(spark, odd_dir, home)
    for schema, job_name in {
        "shop": "warehouse_full_build",
        "retail": "retail_star_build",
    }.items():
        counts_df = catalog_df.filter(catalog_df.schema_name == schema).select(
            "table_name", "row_count"
        )
        assert_matches_sql(
            counts_df,
            f"SELECT table_name, row_count FROM ({load_statement(job_name)})",
            odd_dir,
        )
    assert_matches_sql(
        spark.table("shop.stg_fraud"), load_statement("stg_fraud_latest"), odd_dir
    )

    # Simulate a new Spark application, which starts with an empty catalog.
    for schema in ("shop", "retail", "retail_staging"):
        spark.sql(f"DROP SCHEMA {schema} CASCADE")
    build.warehouse_full_build(spark, data_dir, f"{home}/shop")
    register_warehouses(new_session := spark.newSession(), home)
    product_count = read_table(spark, odd_dir, "retail_products").count()
    table_names = [
        "shop.dim_products",
        "retail.dim_products",
        "retail_staging.src_products",
    ]
    assert [new_session.table(name).count() for name in table_names] == [
        0,
        product_count,
        product_count,
    ]
    with pytest.raises(ValueError, match="is the home of the marketplace warehouse"):
        build.warehouse_full_build(spark, data_dir, f"{home}/retail")


def test_builds_star_schema_from_csv_files(spark, odd_dir, home, tmp_path):
    for extract in EXTRACTS:
        write_csv(read_table(spark, odd_dir, extract), str(tmp_path / extract))
    retail_raw_load(spark, str(tmp_path), home)
    retail_strict_load(spark, odd_dir, home)

    (tmp_path / "category_translation" / "damaged.csv").write_text(
        "product_category_name\nonly one column\n"
    )
    with pytest.raises(Py4JJavaError):
        retail_raw_load(spark, str(tmp_path), home)

    for extract, table in EXTRACTS.items():
        assert_same_rows(spark.table(table), read_table(spark, odd_dir, extract))
    assert_matches_sql(
        retail_star_from_raw(spark, home), load_statement("retail_star_build"), odd_dir
    )
    assert all(spark.table(f"src_{view}").count() > 0 for view in VIEWS)


def test_review_changed_between_extracts_gets_new_scd2_version(
    spark, data_dir, home, tmp_path
):
    retail_strict_load(spark, data_dir, home)
    for day, score in enumerate([2, 5]):
        for extract in EXTRACTS:
            header = ",".join(
                name for name in TABLE_SCHEMAS[extract].names if name != "loaded_at"
            )
            records = (
                f"r1,o1,{score},,fine,2018-01-18 00:00:00,\n"
                if extract == "retail_reviews"
                else ""
            )
            (tmp_path / extract).mkdir(exist_ok=True)
            (tmp_path / extract / "extract.csv").write_text(f"{header}\n{records}")
        retail_raw_load(spark, str(tmp_path), home, loaded_at=timestamp_at(days=day))
        retail_star_from_raw(spark, home, snapshot_time=timestamp_at(days=day))

    history_df = (
        TableStore(spark, home)
        .read("snap_reviews")
        .select("review_score", "review_creation_date", "valid_to")
    )
    assert collect_sorted_rows(history_df) == [
        (2, datetime(2018, 1, 18), timestamp_at(days=1)),
        (5, datetime(2018, 1, 18), None),
    ]
