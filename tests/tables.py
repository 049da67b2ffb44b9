"""Helpers for writing small input tables and building synthetic rows with overridable defaults."""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tradewind.schemas import CSV_SCHEMAS, TABLE_SCHEMAS

BASE_TIME = datetime(2025, 3, 10, 12)

_id_counter = itertools.count(1)


def timestamp_at(seconds: float = 0, days: int = 0) -> datetime:
    return BASE_TIME + timedelta(days=days, seconds=seconds)


def create_tables(base_dir: Path) -> str:
    for name in TABLE_SCHEMAS:
        (base_dir / f"{name}.parquet").mkdir(parents=True)
    return str(base_dir)


def add_rows(data_dir: str, **tables: Iterable[dict]) -> None:
    """Append one Parquet file to each table, using an atomic rename so streaming readers never see a partial file."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        file_name = f"{uuid.uuid4().hex}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name])),
            table_dir / f".{file_name}",
        )
        (table_dir / f".{file_name}").rename(table_dir / file_name)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def browsed(time: datetime = BASE_TIME, **fields) -> dict:
    defaults = dict(
        user_id="u1",
        action="view",
        product_id="p1",
        category="toys",
        device="web",
        country="DE",
    )
    return {**_build_base_event(time), **defaults, **fields}


def order(time: datetime = BASE_TIME, **fields) -> dict:
    defaults = dict(
        order_id="o1",
        user_id="u1",
        product_id="p1",
        category="toys",
        status="placed",
        warehouse_id="w1",
    )
    return {
        **_build_base_event(time),
        **defaults,
        "quantity": 1,
        "unit_price": 10.0,
        "order_total": 10.0,
        **fields,
    }


def payment(time: datetime = BASE_TIME, **fields) -> dict:
    defaults = dict(
        order_id="o1",
        user_id="u1",
        amount=10.0,
        payment_method="card",
        status="success",
    )
    return {
        **_build_base_event(time),
        **defaults,
        "payment_id": f"pay{next(_id_counter)}",
        "account_age_days": 100,
        **fields,
    }


def message(
    topic: str, payload: dict | bytes | None, time: datetime = BASE_TIME
) -> dict:
    if isinstance(payload, dict):
        fields = {
            name: value
            for name, value in payload.items()
            if not isinstance(value, datetime)
        }
        payload = json.dumps({"timestamp": f"{time.isoformat()}Z", **fields}).encode()
    message_id = next(_id_counter)
    return dict(
        message_id=message_id,
        topic=topic,
        partition_no=0,
        offset_no=message_id,
        appended_at=time,
        msg_value=payload,
    )


def build_landed_records(
    file_kind: str,
    name: str,
    data_lines: Iterable[str | None],
    time: datetime = BASE_TIME,
) -> list[dict]:
    lines = [",".join(CSV_SCHEMAS[file_kind].names), *data_lines]
    return [
        dict(
            record_id=next(_id_counter),
            file_kind=file_kind,
            file_name=name,
            line_no=line_no,
            landed_at=time,
            line_text=line,
        )
        for line_no, line in enumerate(lines, start=1)
    ]


def _build_base_event(time: datetime) -> dict:
    return {
        "event_id": f"e{next(_id_counter):06d}",
        "event_ts": time,
        "received_at": time,
    }
