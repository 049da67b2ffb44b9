"""Check that the number of rows written for late data does not grow with the size of the history."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.side_by_side import parametrize_jobs
from tests.tables import (
    add_rows,
    timestamp_at,
    browsed,
    create_tables,
    build_landed_records,
    order,
    payment,
)
from tradewind.jobs import JOBS


def add_events(data_dir: str, user_indices: range, delay: int) -> None:
    """Append behavior, order, payment and alert records for each user, spreading the users over three days."""

    def build_events(event_factory, **fields):
        id_fields = [
            dict(user_id=f"u{i}", order_id=f"o{i}", payment_id=f"p{i}")
            for i in user_indices
        ]
        return [
            event_factory(timestamp_at(delay, days=i % 3), **ids, **fields)
            for i, ids in zip(user_indices, id_fields)
        ]

    alerts = [
        f"{timestamp_at(delay, days=i % 3).isoformat()},a{i},rule,HIGH,u{i},p,o,1,x"
        for i in user_indices
    ]
    add_rows(
        data_dir,
        behavior_events=build_events(browsed),
        order_events=build_events(order),
        payment_events=build_events(payment, amount=300_000.0),
        csv_records=build_landed_records("fraud_alerts", f"alerts-{delay}.csv", alerts),
    )


@parametrize_jobs(
    [
        "events_to_warehouse",
        "order_current_state",
        "order_payment_match",
        "sessions_by_gap",
        "unpaid_orders",
        "warehouse_update",
    ]
)
def test_rows_written_for_late_data_are_independent_of_history_size(
    spark, tmp_path, name
):
    options = {"lookback": timedelta(days=5)} if name == "warehouse_update" else {}

    def count_rows_written_for_late_data(num_users: int) -> int:
        data_dir = create_tables(tmp_path / f"{name}-{num_users}")
        output_dir = Path(tmp_path, f"{name}-{num_users}-home")
        add_events(data_dir, range(num_users), delay=0)
        JOBS[name](spark, data_dir, str(output_dir), **options)
        existing_files = set(output_dir.rglob("part-*.parquet"))
        add_events(data_dir, range(1), delay=1)
        JOBS[name](spark, data_dir, str(output_dir), **options)
        new_files = set(output_dir.rglob("part-*.parquet")) - existing_files
        return sum(
            pq.read_metadata(file).num_rows
            for file in new_files
            if "open_windows" not in file.parts
        )

    assert (
        0
        < count_rows_written_for_late_data(30)
        == count_rows_written_for_late_data(300)
    )
