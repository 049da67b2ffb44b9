"""Hand-computed expected results for ties, boundary values and each violation type. All rows are synthetic."""

from datetime import date

from tests.comparing import assert_same_rows
from tests.side_by_side import parametrize_jobs
from tests.tables import add_rows, timestamp_at, browsed, create_tables, order, payment
from tradewind.jobs import JOBS

MARCH = date(2025, 3, 1)
DAY_0 = date(2025, 3, 10)
DAY_1 = date(2025, 3, 11)


def build_order_lifecycle(order_id, *statuses):
    return [
        order(
            timestamp_at(i), event_id=f"{order_id}{i}", order_id=order_id, status=status
        )
        for i, status in enumerate(statuses)
    ]


def build_payment_attempts(order_id, *statuses):
    return [
        payment(timestamp_at(i), order_id=order_id, status=status)
        for i, status in enumerate(statuses)
    ]


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


MARKETPLACE_TABLES = dict(
    category_translation=rows(
        "product_category_name product_category_name_english", ("livros", "books")
    ),
    retail_products=rows(
        "product_id product_category_name", ("book", "livros"), ("odd", "untranslated")
    ),
    retail_customers=rows(
        "customer_id customer_unique_id customer_state",
        ("c1", "ana", "QA"),
        ("c2", "ana", "QA"),
    ),
    retail_orders=rows(
        "order_id customer_id order_status order_purchase_timestamp order_delivered_carrier_date"
        " order_delivered_customer_date order_estimated_delivery_date",
        (
            "o1",
            "c1",
            "delivered",
            timestamp_at(),
            timestamp_at(days=1),
            timestamp_at(days=2),
            timestamp_at(-43200, days=2),
        ),
        (
            "o2",
            "c2",
            "delivered",
            timestamp_at(),
            timestamp_at(1, days=1),
            timestamp_at(days=5),
            timestamp_at(days=4),
        ),
        ("o3", "nobody", "canceled", timestamp_at(), None, timestamp_at(-1), None),
    ),
    retail_order_items=rows(
        "order_id order_item_id product_id seller_id shipping_limit_date price freight_value",
        ("o1", 1, "book", "s1", timestamp_at(days=1), 10.1, 1.0),
        ("o1", 2, "book", "s1", timestamp_at(days=1), 19.9, None),
        ("o2", 1, "odd", "s1", timestamp_at(days=1), 10.0, 2.0),
    ),
    retail_payments=rows(
        "order_id payment_sequential payment_value",
        *[("o1", 1, 20.0)] * 2,
        ("o1", 2, 10.9),
    ),
    retail_reviews=rows(
        "review_id order_id review_score review_comment_message loaded_at",
        ("r1", "o1", 5, "fine", timestamp_at(days=3)),
        ("r1", "o1", 2, "", timestamp_at(days=4)),
        ("r2", "o2", 5, "good", timestamp_at(days=6)),
        ("r3", "o2", 4, None, timestamp_at(days=6)),
        ("r3", "o2", 9, None, timestamp_at(days=7)),
    ),
)

# Each job's input tables and its expected rows.
EXAMPLES = {
    "analytics_summary_export": (
        dict(
            order_events=[
                order(order_total=1e25),
                order(order_total=1e25),
                order(timestamp_at(10), order_total=1e22),
            ]
        ),
        [
            (timestamp_at(10), 0, "none", "none", "none", 2, 1e25, 2e25, 2, 0, 0),
            (timestamp_at(20), 0, "none", "none", "none", 1, 1e22, 1e22, 1, 0, 0),
        ],
    ),
    "card_testing_bursts": (
        dict(
            payment_events=[
                payment(timestamp_at(second), status="failed", amount=1e25)
                for second in range(5, 14)
            ]
            * 2
        ),
        [(timestamp_at(0), "u1", 5, 1, 5e25, timestamp_at(5), timestamp_at(9))],
    ),
    "events_to_warehouse": (
        dict(order_events=[order(order_total=1e300)]),
        [(DAY_0, 1, 1, 0, 0, 1, 1e300, 1)],
    ),
    "live_window_view": (
        dict(order_events=[order(order_total=-1e30)]),
        [(timestamp_at(0), 0, 1, 0, 0, 0, -1e30)],
    ),
    "conversion_funnel": (
        dict(
            behavior_events=[
                *(
                    browsed(timestamp_at(5), user_id=user)
                    for user in (
                        "all at once",
                        "carted first",
                        "ordered first",
                        "looked",
                    )
                ),
                browsed(timestamp_at(5), user_id="all at once", action="add_to_cart"),
                browsed(timestamp_at(4), user_id="carted first", action="add_to_cart"),
                browsed(timestamp_at(7), user_id="ordered first", action="add_to_cart"),
                browsed(product_id="never viewed", action="add_to_cart"),
            ],
            order_events=[
                order(timestamp_at(5), user_id=user)
                for user in ("all at once", "carted first", "ordered first")
            ],
        ),
        [("p1", 4, 2, 1, 25.0)],
    ),
    "reserved_stock_ledger": (
        dict(
            order_events=[
                order(timestamp_at(0), order_id="released too early", quantity=2),
                order(
                    timestamp_at(-1), order_id="released too early", status="cancelled"
                ),
                order(timestamp_at(0), order_id="moved", quantity=3),
                order(
                    timestamp_at(days=1),
                    order_id="moved",
                    status="delivered",
                    warehouse_id="w2",
                    quantity=9,
                ),
                order(timestamp_at(days=2), order_id="moved", status="cancelled"),
                order(order_id="nothing", quantity=0),
            ]
        ),
        [("w1", "p1", DAY_0, 5, 0, 5), ("w1", "p1", DAY_1, 0, 3, 2)],
    ),
    "order_lifecycle_violations": (
        dict(
            order_events=[
                *build_order_lifecycle("a", "confirmed", "packed"),
                *build_order_lifecycle("b", "placed", "placed"),
                *build_order_lifecycle("c", "placed", "cancelled", "confirmed"),
                *build_order_lifecycle("d", "placed", "packed", "confirmed"),
                *build_order_lifecycle(
                    "e",
                    "placed",
                    "confirmed",
                    "packed",
                    "shipped",
                    "delivered",
                    "cancelled",
                )
                * 2,
                *(
                    order(order_id="tied", status=status)
                    for status in ("confirmed", "Placed", "placed")
                ),
            ]
        ),
        [
            ("a0", "a", timestamp_at(0), None, "confirmed", "no_placement"),
            ("b1", "b", timestamp_at(1), "placed", "placed", "repeat"),
            ("c2", "c", timestamp_at(2), "cancelled", "confirmed", "after_end"),
            ("d1", "d", timestamp_at(1), "placed", "packed", "skip"),
            ("d2", "d", timestamp_at(2), "packed", "confirmed", "backward"),
            ("e5", "e", timestamp_at(5), "delivered", "cancelled", "after_end"),
        ],
    ),
    "repeated_payment_failures": (
        dict(
            payment_events=[
                *build_payment_attempts(
                    "recovered",
                    "failed",
                    "success",
                    "failed",
                    "refunded",
                    "failed",
                    "success",
                    "success",
                ),
                *build_payment_attempts("relapsed", "failed", "success", "failed"),
                *build_payment_attempts("once", "failed") * 2,
            ]
        ),
        [
            ("recovered", 3, 2, timestamp_at(0), timestamp_at(5)),
            ("relapsed", 2, 1, timestamp_at(0), None),
        ],
    ),
    "order_payment_match": (
        dict(
            order_events=[order(timestamp_at(0), event_id="placed")] * 2,
            payment_events=[
                payment(timestamp_at(-0.000001)),
                payment(timestamp_at(0), event_id="first", user_id=None),
                payment(timestamp_at(3600), event_id="last", user_id="u2", status=None),
                payment(timestamp_at(3600.000001)),
            ],
        ),
        [
            ("placed", "first", "o1", "success", 10.0, 10.0, 0.0, None),
            ("placed", "last", "o1", None, 10.0, 10.0, 3600.0, False),
        ],
    ),
    "unpaid_orders": (
        dict(
            order_events=[
                order(order_id=name)
                for name in ("just in time", "just too late", "prepaid")
            ],
            payment_events=[
                payment(timestamp_at(3600), order_id="just in time"),
                payment(timestamp_at(3600), order_id="just too late", status="failed"),
                payment(timestamp_at(3600.000001), order_id="just too late"),
                payment(timestamp_at(days=-3), order_id="prepaid"),
            ],
        ),
        [("just too late", timestamp_at(0), "u1", 10.0, 1)],
    ),
    "order_current_state": (
        dict(
            order_events=[
                order(timestamp_at(0)),
                order(timestamp_at(5), event_id="z", status="packed"),
                order(
                    timestamp_at(5), event_id="b", status="shipped", warehouse_id=None
                ),
                order(timestamp_at(5), event_id="a", status="shipped"),
                order(timestamp_at(9), status="Delivered"),
            ]
        ),
        [
            (
                "o1",
                "shipped",
                timestamp_at(5),
                timestamp_at(0),
                "u1",
                "p1",
                1,
                10.0,
                None,
            )
        ],
    ),
    "sessions_by_gap": (
        dict(
            behavior_events=[
                browsed(timestamp_at(0)),
                browsed(timestamp_at(1800), action="add_to_cart"),
                browsed(timestamp_at(3600.000001)),
            ]
            * 2
        ),
        [
            ("u1", timestamp_at(0), timestamp_at(1800), 2, 1),
            ("u1", timestamp_at(3600.000001), timestamp_at(3600.000001), 1, 0),
        ],
    ),
    "order_total_check": (
        dict(
            order_events=[
                order(quantity=3, unit_price=0.1, order_total=0.3),
                order(event_id="a", quantity=None),
                order(event_id="b", quantity=0),
                order(event_id="c", order_total=10.01),
            ]
        ),
        [
            ("a", "o1", "missing_value", 10.0, None, None),
            ("b", "o1", "bad_quantity", 10.0, 0.0, 10.0),
            ("c", "o1", "wrong_total", 10.01, 10.0, 0.01),
        ],
    ),
    "user_cancellation_rate": (
        dict(
            order_events=build_order_lifecycle("a", "cancelled", "placed")
            + build_order_lifecycle("b", "placed")
            + build_order_lifecycle("c", "packed")
        ),
        [("u1", 2, 1, 50.0, 10.0)],
    ),
    "top_products_by_revenue": (
        dict(
            order_events=[order(order_id=name, product_id=name) for name in "aBcdef"]
            + build_order_lifecycle("c", "cancelled")
        ),
        [(rank, product, 1, 1, 10.0) for rank, product in enumerate("Badef", start=1)],
    ),
    "warehouse_load_balance": (
        dict(
            order_events=[
                order(),
                order(),
                order(),
                order(warehouse_id="w2"),
                order(timestamp_at(3600)),
            ]
        ),
        [
            (timestamp_at(0), "w1", 3, 1.5, "normal"),
            (timestamp_at(0), "w2", 1, 0.5, "normal"),
            (timestamp_at(3600), "w1", 1, 2.0, "normal"),
            (timestamp_at(3600), "w2", 0, 0.0, "underused"),
        ],
    ),
    "retail_order_totals": (
        MARKETPLACE_TABLES,
        [
            ("o1", "c1", timestamp_at(), 2, 2, 31.0, 30.9, -0.1),
            ("o2", "c2", timestamp_at(), 1, 0, 12.0, 0.0, -12.0),
            ("o3", "nobody", timestamp_at(), 0, 0, 0.0, 0.0, 0.0),
        ],
    ),
    "retail_category_revenue": (
        MARKETPLACE_TABLES,
        [
            (MARCH, "books", 2, 1, 30.0, 1.0, 75.0),
            (MARCH, "unknown", 1, 1, 10.0, 2.0, 25.0),
        ],
    ),
    "retail_state_revenue": (MARKETPLACE_TABLES, [("QA", 2, 1, 1, 30.9, 15.45)]),
    "retail_seller_scorecard": (MARKETPLACE_TABLES, [("s1", 3, 2, 40.0, 1, 2, 3.5)]),
    "retail_category_reviews": (
        MARKETPLACE_TABLES,
        [("books", 1, 1, 0, 2.0), ("unknown", 1, 0, 1, 5.0)],
    ),
    "retail_delivery_performance": (
        MARKETPLACE_TABLES,
        [("QA", MARCH, 2, 3.5, 3.5, 1)],
    ),
}


@parametrize_jobs(EXAMPLES)
def test_job_returns_expected_rows(spark, tmp_path, name):
    tables, expected = EXAMPLES[name]
    data_dir = create_tables(tmp_path / name)
    add_rows(data_dir, **tables)
    assert_same_rows(JOBS[name](spark, data_dir), expected)
