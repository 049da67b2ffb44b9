"""Order state and payment tracking with support for out-of-order events."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    explode,
    lit,
    struct,
    when,
)

from tradewind.functions.times import timestamp_literal, seconds_between, window_start
from tradewind.operators.joins import skew_join, union_all
from tradewind.operators.merge import (
    AggregatingTable,
    MergeOnReadTable,
    insert_if_absent,
    read_overlapping_rows,
)
from tradewind.plans.shop.orders import STAGES, get_order_placements, stage_no
from tradewind.sinks.store import StoreSnapshot, Transaction
from tradewind.streaming.job import StreamJob
from tradewind.streaming.runs import CATCH_UP_RUN_CONFIG, Run
from tradewind.streaming.windows import (
    EVENT_TIME_WINDOW_CONFIG,
    CLOSED_WINDOWS_TABLE,
    OPEN_WINDOWS_TABLE,
    REPORTS_TABLE,
    IntervalTimer,
    WindowedJob,
    WindowConfig,
    get_watermark,
    compute_stream_time,
)

PAYMENT_TIMEOUT = timedelta(hours=1)

PAIRS_TABLE = "pairs"
_SEEN_TABLE = "seen"
_ARRIVED_TABLE = "arrived"
_UNCHECKED_ORDERS_TABLE = "unchecked_orders"
_PAYMENT_STATUS_TABLE = MergeOnReadTable(
    REPORTS_TABLE.name, ["order_id"], by_day="placed_at"
)

_STATE_FIELDS = ("user_id", "product_id", "quantity", "order_total", "warehouse_id")


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per order. Accepts state changes or previous outputs of this function."""
    state = struct("updated_at", "stage", "event_id", "status", *_STATE_FIELDS)
    latest = states.groupBy("order_id").agg(
        F.max(state).alias("state"), F.min("placed_at").alias("placed_at")
    )
    return latest.select("order_id", "state.*", "placed_at")


ORDER_STATES_TABLE = AggregatingTable(
    "order_states", ["order_id"], "updated_at", latest_states
)


class OrderStateJob(StreamJob):
    """Upserts each order's latest state, writing one row per order in the micro-batch."""

    interval = timedelta(minutes=5)

    def __init__(self, orders: DataFrame, home: str | None = None):
        state_changes = orders.filter(col("status").isin(*STAGES)).select(
            "order_id",
            col("event_ts").alias("updated_at"),
            stage_no().alias("stage"),
            "event_id",
            "status",
            *_STATE_FIELDS,
            when(col("status") == "placed", col("event_ts")).alias("placed_at"),
        )
        super().__init__(state_changes, home)

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        ORDER_STATES_TABLE.upsert(txn, latest_states(batch_df))

    def result(self) -> DataFrame:
        return ORDER_STATES_TABLE.read(self.store.latest()).select(
            "order_id", "status", "updated_at", "placed_at", *_STATE_FIELDS
        )


class PaymentMatcher(StreamJob):
    """Joins order placements to subsequent payments. A match is written once both events have arrived.

    A stream-stream join would evict events older than its watermark, so this job persists previous events
    in a table. Each micro-batch joins its on-time events to the last few hours of stored events. Late
    events would require scanning days of history, so they are buffered until the next correction or shutdown.
    """

    def __init__(
        self,
        orders: DataFrame,
        payments: DataFrame,
        home: str | None = None,
        period: timedelta = PAYMENT_TIMEOUT,
    ):
        super().__init__(_union_placements_and_payments(orders, payments), home)
        self.period = period
        self._corrections = IntervalTimer(EVENT_TIME_WINDOW_CONFIG.correction_interval)

    def fixed_settings(self) -> dict[str, object]:
        return {"period": self.period}

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        txn.append(_ARRIVED_TABLE, batch_df)

    def publish(self, txn: Transaction, final: bool) -> None:
        if _ARRIVED_TABLE not in txn:
            return
        if self._corrections.take_turn(at_once=final):
            events = txn.read(_ARRIVED_TABLE)
            txn.drop(_ARRIVED_TABLE)
        else:
            events = txn.read_added(_ARRIVED_TABLE)
            stream_time = events.agg(compute_stream_time(events, "event_ts")).scalar()
            events = events.filter(
                col("event_ts").between(
                    stream_time - self.period, stream_time + self.period
                )
            )
        prior_events = read_overlapping_rows(
            txn, _SEEN_TABLE, events, "event_ts", self.period
        )
        new_events = insert_if_absent(
            txn, _SEEN_TABLE, events, ["is_payment", "event_id"], "event_ts"
        )
        txn.append(
            PAIRS_TABLE,
            self._pairs(new_events, new_events.unionByName(prior_events)).unionByName(
                self._pairs(prior_events, new_events)
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read(PAIRS_TABLE)

    def _pairs(self, order_side: DataFrame, payment_side: DataFrame) -> DataFrame:
        """Join placements to payments on order ID and time bucket. Bucketing limits the fan-out for hot keys."""
        event = struct(*order_side.columns)
        time_bucket = window_start("event_ts", self.period).alias("slot")
        placements = order_side.filter(~col("is_payment")).select(
            "order_id", time_bucket, event.alias("placed")
        )
        payments = payment_side.filter(col("is_payment")).select(
            "order_id", time_bucket, event.alias("paid")
        )
        exploded_placements = placements.withColumn(
            "slot", explode(array("slot", col("slot") + self.period))
        )
        delay = seconds_between(col("placed.event_ts"), col("paid.event_ts"))
        pairs = skew_join(exploded_placements, payments, ["order_id", "slot"]).filter(
            delay.between(0, self.period.total_seconds())
        )
        return pairs.select(
            col("placed.event_id").alias("order_event_id"),
            col("paid.event_id").alias("payment_event_id"),
            "order_id",
            col("paid.status").alias("payment_status"),
            "placed.order_total",
            "paid.amount",
            delay.cast("double").alias("delay_seconds"),
            (col("placed.user_id") == col("paid.user_id")).alias("same_user"),
        )


class PaymentDeadlineJob(WindowedJob):
    """Evaluates an order's payment status once stream time passes its deadline, and again on late events.

    Windows stay open for the payment period, so a deadline check reads only open windows. Only corrections
    look orders up in closed windows, to handle late events and events that precede a placement.
    """

    interval = timedelta(minutes=5)

    def __init__(
        self,
        orders: DataFrame,
        payments: DataFrame,
        home: str | None = None,
        windowing: WindowConfig = EVENT_TIME_WINDOW_CONFIG,
        period: timedelta = PAYMENT_TIMEOUT,
    ):
        events = _union_placements_and_payments(
            orders, payments.filter(col("status").isin("success", "failed"))
        )
        extended_windowing = replace(windowing, lateness=windowing.lateness + period)
        super().__init__(events.drop("is_payment", "amount"), home, extended_windowing)
        self.period = period

    def fixed_settings(self) -> dict[str, object]:
        return {**super().fixed_settings(), "period": self.period}

    def partials(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn(
            "window_start", window_start("event_ts", self.windowing.window)
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        return partials

    def report(self, partials: DataFrame) -> DataFrame:
        placements = get_order_placements(
            partials, "user_id", "order_total"
        ).withColumnRenamed("event_ts", "placed_at")
        # Each placement matches its own event, so the inner join retains orders without payments.
        events = skew_join(
            partials.drop("user_id", "order_total"),
            placements.drop("event_id"),
            ["order_id"],
        )
        return (
            events.filter(col("event_ts") <= col("placed_at") + self.period)
            .groupBy("order_id", "placed_at", "user_id", "order_total")
            .agg(
                count_distinct(when(col("status") == "failed", col("event_id"))).alias(
                    "failed_payments"
                ),
                bool_or(col("status") == "success").alias("paid"),
            )
        )

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        """Store the batch and queue orders with late events for re-evaluation.

        An event that predates an expired deadline can change a payment status even if its own window is open.
        """
        super().absorb(batch_df, txn)
        if watermark := get_watermark(txn):
            late_events = txn.read_added(OPEN_WINDOWS_TABLE).filter(
                col("window_start") <= timestamp_literal(watermark + self.period)
            )
            txn.append(
                _UNCHECKED_ORDERS_TABLE, late_events.select("order_id").distinct()
            )

    def due_rows(
        self,
        snapshot: StoreSnapshot,
        candidate_rows: DataFrame,
        late_rows: DataFrame | None,
    ) -> DataFrame:
        """Return only unreported rows, since an event affects its own order rather than the whole window."""
        return candidate_rows.filter(~col("reported"))

    def emit(
        self, txn: Transaction, partials: DataFrame, reported_since: int | None
    ) -> None:
        txn.append(_UNCHECKED_ORDERS_TABLE, partials.select("order_id").distinct())

    def close_windows(self, txn: Transaction, final: bool, correcting: bool) -> None:
        events = union_all(
            map(
                txn.read,
                (
                    [OPEN_WINDOWS_TABLE, CLOSED_WINDOWS_TABLE]
                    if correcting and CLOSED_WINDOWS_TABLE in txn
                    else [OPEN_WINDOWS_TABLE]
                ),
            )
        )
        super().close_windows(txn, final, correcting)
        if _UNCHECKED_ORDERS_TABLE not in txn:
            return
        pending_orders = (
            txn.read(_UNCHECKED_ORDERS_TABLE)
            if correcting
            else txn.read_added(_UNCHECKED_ORDERS_TABLE)
        )
        statuses = self.report(
            skew_join(events, pending_orders, ["order_id"], "left_semi")
        )
        is_due = window_start("placed_at", self.windowing.window) <= timestamp_literal(
            get_watermark(txn)
        )
        _PAYMENT_STATUS_TABLE.upsert(
            txn,
            statuses if final else statuses.filter(is_due).select(*statuses.columns),
        )
        if correcting:
            txn.drop(_UNCHECKED_ORDERS_TABLE)

    def result(self) -> DataFrame:
        return super().result().filter(~col("paid")).drop("paid")


def order_current_state(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
) -> DataFrame:
    """Maintain a table of each order's current state. A late event never overwrites a newer state."""
    return run.result_of(
        OrderStateJob(run.stream(spark, data_dir, "order_events"), home)
    )


def order_payment_match(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    period: timedelta = PAYMENT_TIMEOUT,
) -> DataFrame:
    """Match each placed order with the payment events that follow it within ``period``."""
    orders, payments = (
        run.stream(spark, data_dir, table)
        for table in ("order_events", "payment_events")
    )
    return run.result_of(PaymentMatcher(orders, payments, home, period))


def unpaid_orders(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run: Run = CATCH_UP_RUN_CONFIG,
    period: timedelta = PAYMENT_TIMEOUT,
) -> DataFrame:
    """Flag orders that still have no successful payment ``period`` after placement."""
    orders, payments = (
        run.stream(spark, data_dir, table)
        for table in ("order_events", "payment_events")
    )
    return run.result_of(PaymentDeadlineJob(orders, payments, home, period=period))


def _union_placements_and_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    common_cols = [
        "event_id",
        "event_ts",
        "received_at",
        "order_id",
        "user_id",
        "status",
    ]
    placements = orders.filter(col("status") == "placed").select(
        *common_cols, lit(False).alias("is_payment"), "order_total"
    )
    return union_all(
        [
            placements,
            payments.select(*common_cols, lit(True).alias("is_payment"), "amount"),
        ]
    )
