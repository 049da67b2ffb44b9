"""A small edge-case dataset. All records, including the malformed ones, are synthetic.

Values have low cardinality, so ties, duplicates, hot keys and boundary values are common.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from functools import cache

from tests.tables import build_landed_records, message
from tradewind.schemas import (
    BEHAVIOR_TOPIC,
    DOUBLE,
    CSV_SCHEMAS,
    ORDERS_TOPIC,
    PAYMENTS_TOPIC,
    STRING,
    TIMESTAMP_NTZ,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "none",
    "unknown",
    'x,"y"\\',
    "l\r\nm",
]
# NFC and NFD forms of one letter, and two characters that sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS += [
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE}",
    "\N{WRAPPED PRESENT}",
]
AMOUNTS = [
    None,
    -0.4,
    0.0,
    0.01,
    0.02,
    2.5,
    19.99,
    50000.0,
    50000.01,
    64001.5,
    200000.0,
    200000.5,
    12345678.91,
]
ORDER_STATUSES = ["placed"] * 5 + [
    "confirmed",
    "packed",
    "shipped",
    "returned",
    "PLACED",
    "",
    None,
]
ORDER_STATUSES += ["delivered", "cancelled"] * 2
PAYMENT_STATUSES = (
    ["failed"] * 5 + ["success", "initiated"] * 2 + ["refunded", "success ", None]
)

# Timestamps near midnight, in a daylight saving time gap in some time zones, and after the models' cutoff.
BASE_TIMESTAMPS = [
    datetime(2025, 3, 8, 23, 30),
    datetime(2025, 3, 9, 2, 10),
    datetime(2025, 3, 23, 23, 59, 50),
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    0.000001,
    9.999999,
    10,
    25,
    1800,
    1800.000001,
    3600,
    3600.000001,
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"17",
    b'"text"',
    b"[{}]",
    b"{",
    b"{} {}",
    b"{'a': 1}",
    b'{"a": "\xff"}',
]
MISTYPED_VALUES = [
    None,
    17,
    1.0,
    2**31,
    "17",
    True,
    [],
    {"status": "placed"},
    "2025-02-30T00:00:00Z",
]
MALFORMED_CSV_FIELDS = [
    'a"b',
    '"open',
    "two",
    " 1",
    "1e3",
    "+1",
    "1.",
    "9" * 20,
    "2025-02-30T00:00:00",
    "a,b",
]


class EdgeCaseTableGenerator(random.Random):
    def time(self) -> datetime:
        return self.choice(BASE_TIMESTAMPS) + timedelta(
            seconds=self.choice(OFFSET_SECONDS)
        )

    def key(self, prefix: str, num_keys: int, nullable: bool = False) -> str | None:
        """Sample a key from a skewed distribution in which one hot key accounts for about a third of the rows."""
        if nullable and self.random() < 0.08:
            return None
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(num_keys)}"

    def text(self, *common_values: str) -> str | None:
        return (
            self.choice(common_values)
            if common_values and self.random() < 0.7
            else self.choice(EDGE_CASE_STRINGS)
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 10
        return self.sample(rows, len(rows))

    def event(self, **fields) -> dict:
        return {
            "event_id": f"{self.getrandbits(48):x}",
            "event_ts": self.time(),
            "received_at": self.time(),
            **fields,
        }

    def browsed(self) -> dict:
        return self.event(
            user_id=self.choice(
                ["", self.key("u", 25), self.key("u", 25), self.key("u", 25)]
            ),
            action=self.text("view", "add_to_cart"),
            product_id=self.text("p1", "p2", "p3"),
            category=self.text(),
            price=self.choice(AMOUNTS),
            device=self.text("web"),
            country=self.text("US", "us", "NA", "all"),
            session_id=self.text("s1"),
        )

    def order(self) -> dict:
        return self.event(
            order_id=self.key("o", 60),
            user_id=self.key("u", 25, nullable=True),
            product_id=self.text("p1", "p2", "p3"),
            category=self.text(),
            quantity=self.choice([None, -2, 0, 1, 1, 1, 2, 16]),
            unit_price=self.choice(AMOUNTS[:6]),
            order_total=self.choice(AMOUNTS),
            status=self.choice(ORDER_STATUSES),
            warehouse_id=self.text("w1", "w2"),
        )

    def payment(self) -> dict:
        return self.event(
            payment_id=self.choice([self.text(), self.key("pay", 60)]),
            order_id=self.key("o", 70),
            user_id=self.text(self.key("u", 25)),
            amount=self.choice(AMOUNTS),
            currency=self.text("INR"),
            payment_method=self.text("card"),
            status=self.choice(PAYMENT_STATUSES),
            account_age_days=self.choice([None, -1, 6, 7, 1500]),
        )

    def message(self) -> dict:
        factories = {
            BEHAVIOR_TOPIC: self.browsed,
            ORDERS_TOPIC: self.order,
            PAYMENTS_TOPIC: self.payment,
        }
        topic = self.choice(
            [*factories] * 5 + ["Shop.Orders", "heartbeat", "shop.", ""]
        )
        # Some payloads also include fields from another topic's schema.
        fields = {
            **(self.payment() if self.random() < 0.2 else {}),
            **factories.get(topic, self.order)(),
        }
        fields["timestamp"] = f"{fields.pop('event_ts').isoformat()}Z"
        del fields["received_at"]
        if self.random() < 0.3:
            fields[self.choice(list(fields))] = self.choice(MISTYPED_VALUES)
        if self.random() < 0.1:
            name = self.choice(list(fields))
            fields[name.upper()] = fields.pop(name)
        payload = json.dumps(
            fields, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        ).encode()
        if self.random() < 0.15:
            payload = self.choice(
                [*MALFORMED_PAYLOADS, payload[:-1], payload + b"]", b"\n " + payload]
            )
        retention_boundary = datetime(2025, 4, 10, 12) - timedelta(
            days=self.choice([30, 90, 91]), seconds=self.choice([0, 1])
        )
        appended_at = retention_boundary if self.random() < 0.2 else self.time()
        return {
            **message(topic, payload, appended_at),
            "partition_no": self.randrange(3),
        }

    def csv_field(self, name: str, data_type, day: int) -> str:
        if self.random() < 0.1:
            return self.choice(["", '""'])
        if data_type == TIMESTAMP_NTZ:
            return f"2025-02-{day - self.randrange(3):02d}T{self.choice(['00:00:00', '09:30:00.5', '23:59:59.999999'])}"
        if data_type == STRING:
            text = (
                self.key("alert-", 25)
                if name == "alert_id"
                else self.text("HIGH", "LOW", f"u{day}") or ""
            )
            return (
                '"' + text.replace('"', '""') + '"'
                if '"' in text or self.random() < 0.2
                else text
            )
        if data_type == DOUBLE:
            return self.choice(
                [
                    "-0.4",
                    "0",
                    "2.5",
                    '"3.50"',
                    "-90",
                    "90.000001",
                    "180",
                    "17.25",
                    "64001.5",
                ]
            )
        return self.choice(["0", "1", "007", "-3", '"12"'])

    def landed_files(self, file_kind: str) -> list[dict]:
        rows = build_landed_records(file_kind, f"{file_kind}-header-only.csv", [])
        for day in range(3, 13):
            records = [
                [
                    self.csv_field(field.name, field.dataType, day)
                    for field in CSV_SCHEMAS[file_kind]
                ]
                for _ in range(12)
            ]
            lines: list[str | None] = [",".join(fields) for fields in records]
            if day % 3 == 0:
                for fields in records:
                    fields[self.randrange(len(fields))] = self.choice(
                        MALFORMED_CSV_FIELDS
                    )
                lines += [
                    None,
                    "",
                    ",".join(CSV_SCHEMAS[file_kind].names),
                    *(",".join(fields) for fields in records),
                ]
            rows += build_landed_records(
                file_kind,
                f"{file_kind}-{day}.csv",
                lines,
                datetime(2025, 2, day + self.randrange(-1, 2)),
            )
        return rows

    def marketplace(self) -> dict[str, list[dict]]:
        def sample_timestamp(*day_offsets: int) -> datetime | None:
            offset = timedelta(
                days=self.choice(day_offsets), seconds=self.choice([0, 0.5, 86399])
            )
            return None if self.random() < 0.1 else datetime(2024, 8, 1) + offset

        load_times = [
            datetime(2024, 2, 1),
            datetime(2024, 3, 1),
            datetime(2024, 5, 1),
            datetime(2024, 7, 1, 2),
        ]
        load_times += [
            datetime(2024, 9, 1),
            datetime(2024, 12, 1),
            datetime(2025, 8, 1),
        ]
        customers = [
            dict(
                customer_id=f"c{i}",
                customer_unique_id=self.key("person", 15, nullable=True),
                customer_zip_code_prefix=self.choice([None, 1000, 75000]),
                customer_city=self.text(),
                customer_state=self.text("QA", "QB"),
            )
            for i in range(30)
        ]
        orders = [
            dict(
                order_id=f"o{i}",
                customer_id=self.key("c", 35, nullable=True),
                order_status=self.text("delivered") if i else "delivered",
                order_purchase_timestamp=sample_timestamp(0, 30, 31),
                order_delivered_carrier_date=sample_timestamp(1, 32),
                order_delivered_customer_date=sample_timestamp(0, 5, 31, 35, 40),
                order_estimated_delivery_date=sample_timestamp(5, 35),
            )
            for i in range(80)
        ]
        items = [
            dict(
                order_id=self.key("o", 90),
                order_item_id=i,
                product_id=self.key("p", 25, nullable=True),
                seller_id=self.key("s", 8, nullable=True),
                shipping_limit_date=sample_timestamp(1, 32),
                price=self.choice(AMOUNTS),
                freight_value=self.choice(AMOUNTS),
            )
            for i in range(150)
        ]
        payments = [
            dict(
                order_id=self.key("o", 90),
                payment_sequential=i,
                payment_value=self.choice(AMOUNTS),
            )
            for i in range(120)
        ]
        products = [
            dict(
                product_id=f"p{i}",
                product_category_name=self.text("a", "\xe9"),
                product_weight_g=i or None,
            )
            for i in range(20)
        ]
        reviews = [
            dict(
                review_id=f"r{i}",
                order_id=self.key("o", 90, nullable=True),
                review_score=self.choice([None, 0, 1, 2, 5, 5, 5, 5, 6]),
                review_comment_title=self.text(),
                review_comment_message=self.choice([None, None, None, "", self.text()]),
                review_creation_date=sample_timestamp(0),
                loaded_at=loaded_at,
            )
            for i in range(50)
            for loaded_at in self.sample(load_times, self.randint(1, len(load_times)))
        ]
        translations = {
            "a": "first",
            "\xe9": 'with "quotes", too',
            "": "unnamed",
            "a ": "first",
            "NA": " unknown",
        }
        return {
            "retail_customers": customers,
            "retail_orders": orders,
            "retail_order_items": items,
            "retail_payments": self.with_copies(payments),
            "retail_products": products,
            "retail_reviews": self.with_copies(reviews),
            "category_translation": [
                dict(
                    product_category_name=local_name,
                    product_category_name_english=english_name,
                )
                for local_name, english_name in translations.items()
            ],
        }


@cache
def odd_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = EdgeCaseTableGenerator(seed)
    return {
        "behavior_events": generator.with_copies(
            [generator.browsed() for _ in range(400)]
        ),
        "order_events": generator.with_copies([generator.order() for _ in range(300)]),
        "payment_events": generator.with_copies(
            [generator.payment() for _ in range(500)]
        ),
        "topic_messages": [generator.message() for _ in range(900)],
        "csv_records": [
            row
            for file_kind in CSV_SCHEMAS
            for row in generator.landed_files(file_kind)
        ],
        **generator.marketplace(),
    }
