"""Explicit schemas for every table, topic and file. The library never uses schema inference."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BINARY = BinaryType()
TIMESTAMP_NTZ = TimestampNTZType()
EPOCH_SECONDS = DecimalType(18, 6)


def make_schema(**fields: DataType) -> StructType:
    """Return a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Fields of each shop event type, excluding the event ID and timestamps.
_BEHAVIOR_FIELDS = dict(
    user_id=STRING,
    action=STRING,
    product_id=STRING,
    category=STRING,
    price=DOUBLE,
    device=STRING,
    country=STRING,
    session_id=STRING,
)
_ORDER_FIELDS = dict(
    order_id=STRING,
    user_id=STRING,
    product_id=STRING,
    category=STRING,
    quantity=INT,
    unit_price=DOUBLE,
    order_total=DOUBLE,
    status=STRING,
    warehouse_id=STRING,
)
_PAYMENT_FIELDS = dict(
    payment_id=STRING,
    order_id=STRING,
    user_id=STRING,
    amount=DOUBLE,
    currency=STRING,
    payment_method=STRING,
    status=STRING,
    account_age_days=INT,
)

BEHAVIOR_TOPIC = "shop.user.behavior"
ORDERS_TOPIC = "shop.orders"
PAYMENTS_TOPIC = "shop.payments"

# JSON payload schema for each topic.
TOPIC_SCHEMAS = {
    BEHAVIOR_TOPIC: make_schema(
        event_id=STRING, timestamp=TIMESTAMP_NTZ, **_BEHAVIOR_FIELDS
    ),
    ORDERS_TOPIC: make_schema(
        event_id=STRING, timestamp=TIMESTAMP_NTZ, **_ORDER_FIELDS
    ),
    PAYMENTS_TOPIC: make_schema(
        event_id=STRING, timestamp=TIMESTAMP_NTZ, **_PAYMENT_FIELDS
    ),
}

# Schema for each CSV file kind, with columns in file order.
CSV_SCHEMAS = {
    "analytics_summary": make_schema(
        timestamp=TIMESTAMP_NTZ,
        behavior_events=BIGINT,
        top_action=STRING,
        top_product=STRING,
        top_category=STRING,
        order_events=BIGINT,
        avg_order_value=DOUBLE,
        total_revenue=DOUBLE,
        orders_placed=BIGINT,
        orders_delivered=BIGINT,
        orders_cancelled=BIGINT,
    ),
    "inventory_summary": make_schema(
        timestamp=TIMESTAMP_NTZ,
        order_events=BIGINT,
        units_ordered=BIGINT,
        units_delivered=BIGINT,
        units_cancelled=BIGINT,
        fulfillment_rate=DOUBLE,
        top_warehouse=STRING,
        top_product=STRING,
        top_category=STRING,
        orders_placed=BIGINT,
        orders_delivered=BIGINT,
        orders_cancelled=BIGINT,
    ),
    "fraud_alerts": make_schema(
        timestamp=TIMESTAMP_NTZ,
        alert_id=STRING,
        rule=STRING,
        severity=STRING,
        user_id=STRING,
        payment_id=STRING,
        order_id=STRING,
        amount=DOUBLE,
        detail=STRING,
    ),
    "sellers": make_schema(
        seller_id=STRING,
        seller_zip_code_prefix=INT,
        seller_city=STRING,
        seller_state=STRING,
    ),
    "geolocation": make_schema(
        geolocation_zip_code_prefix=INT,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=STRING,
        geolocation_state=STRING,
    ),
}

# File kinds written by the shop's exporters. The first column of each is a timestamp.
EXPORT_KINDS = ("analytics_summary", "inventory_summary", "fraud_alerts")

# Input table schemas. The "lenght" misspelling in two columns comes from the marketplace source data.
TABLE_SCHEMAS = {
    "behavior_events": make_schema(
        event_id=STRING,
        event_ts=TIMESTAMP_NTZ,
        **_BEHAVIOR_FIELDS,
        received_at=TIMESTAMP_NTZ
    ),
    "order_events": make_schema(
        event_id=STRING,
        event_ts=TIMESTAMP_NTZ,
        **_ORDER_FIELDS,
        received_at=TIMESTAMP_NTZ
    ),
    "payment_events": make_schema(
        event_id=STRING,
        event_ts=TIMESTAMP_NTZ,
        **_PAYMENT_FIELDS,
        received_at=TIMESTAMP_NTZ
    ),
    "topic_messages": make_schema(
        message_id=BIGINT,
        topic=STRING,
        partition_no=INT,
        offset_no=BIGINT,
        appended_at=TIMESTAMP_NTZ,
        msg_key=BINARY,
        msg_value=BINARY,
    ),
    "csv_records": make_schema(
        record_id=BIGINT,
        file_kind=STRING,
        file_name=STRING,
        line_no=BIGINT,
        landed_at=TIMESTAMP_NTZ,
        line_text=STRING,
    ),
    "retail_customers": make_schema(
        customer_id=STRING,
        customer_unique_id=STRING,
        customer_zip_code_prefix=INT,
        customer_city=STRING,
        customer_state=STRING,
    ),
    "retail_orders": make_schema(
        order_id=STRING,
        customer_id=STRING,
        order_status=STRING,
        order_purchase_timestamp=TIMESTAMP_NTZ,
        order_approved_at=TIMESTAMP_NTZ,
        order_delivered_carrier_date=TIMESTAMP_NTZ,
        order_delivered_customer_date=TIMESTAMP_NTZ,
        order_estimated_delivery_date=TIMESTAMP_NTZ,
    ),
    "retail_order_items": make_schema(
        order_id=STRING,
        order_item_id=INT,
        product_id=STRING,
        seller_id=STRING,
        shipping_limit_date=TIMESTAMP_NTZ,
        price=DOUBLE,
        freight_value=DOUBLE,
    ),
    "retail_payments": make_schema(
        order_id=STRING,
        payment_sequential=INT,
        payment_type=STRING,
        payment_installments=INT,
        payment_value=DOUBLE,
    ),
    "retail_products": make_schema(
        product_id=STRING,
        product_category_name=STRING,
        product_name_lenght=INT,
        product_description_lenght=INT,
        product_photos_qty=INT,
        product_weight_g=INT,
        product_length_cm=INT,
        product_height_cm=INT,
        product_width_cm=INT,
    ),
    "retail_reviews": make_schema(
        review_id=STRING,
        order_id=STRING,
        review_score=INT,
        review_comment_title=STRING,
        review_comment_message=STRING,
        review_creation_date=TIMESTAMP_NTZ,
        review_answer_timestamp=TIMESTAMP_NTZ,
        loaded_at=TIMESTAMP_NTZ,
    ),
    "category_translation": make_schema(
        product_category_name=STRING, product_category_name_english=STRING
    ),
}
