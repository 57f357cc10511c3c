"""Queries on the trade change topic: streaming tables, alerts and order history reports."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.queries import _inputs as inputs
from peerlake.reports import lifecycles
from peerlake.runtime import new_work_folder
from peerlake.sources.chat import OUTCOME, Delivery, RecordedDelivery
from peerlake.sources.envelopes import parse_trade_events
from peerlake.sources.inputs import read_input
from peerlake.streaming.alerts import TradeAlerts
from peerlake.streaming.change_log import ChangeLog, DeadLetters, DistinctChanges
from peerlake.streaming.job import StreamJob
from peerlake.streaming.metrics import DailyMetrics, HourlyVolume
from peerlake.streaming.monitors import OrderCompletions, PriceDeviations, StalledOrders
from peerlake.streaming.replicas import LedgerReplica, SilverState
from peerlake.streaming.sessions import CounterpartySessions


def trade_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chat alert for each change and store it without sending (dry run).

    Returns one row per message that contains a trade, including redeliveries.
    """
    return _run_stream_job(TradeAlerts, spark, data_dir).select("message_id", "message")


def trade_alert_delivery(
    spark: SparkSession, data_dir: str, delivery: Delivery | None = None
) -> DataFrame:
    """Deliver every alert and return its outcome, using recorded responses by default.

    Rate limits, server errors and timeouts are retried three times with backoff. Alerts that still
    fail stay in the table for redelivery.
    """
    results = _deliver_alerts(spark, data_dir, delivery).read()
    return results.select(
        "message_id", "order_number", *OUTCOME.fieldNames(), "message"
    )


def failed_alert_replay(
    spark: SparkSession, data_dir: str, delivery: Delivery | None = None
) -> DataFrame:
    """Deliver every alert, replay failures from their stored text, and return the replayed alerts.

    Use this to clear the backlog after an outage. `attempts` counts both passes, and alerts that
    still fail are kept for the next replay.
    """
    alerts = _deliver_alerts(spark, data_dir, delivery)
    earlier_status_code = F.col("status_code").alias("earlier_status_code")
    failed = alerts.undelivered().select("message_id", earlier_status_code)
    alerts.redeliver()
    outcomes = alerts.read().select(
        "message_id", "delivered", "attempts", "status_code", "message"
    )
    return failed.join(outcomes, "message_id")


def change_parse_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic into a typed change log.

    Returns one row per message with an order number, including redeliveries, so downstream
    consumers do not have to parse JSON.
    """
    return _run_stream_job(ChangeLog, spark, data_dir)


def change_dead_letter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages without a usable trade to a dead-letter table, with the reason.

    Every message appears either here or in `change_parse_stream`, so none is silently dropped and
    none fails the stream.
    """
    return _run_stream_job(DeadLetters, spark, data_dir)


def change_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered change events.

    The topic has at-least-once delivery. The deduplication key is order, log position, op, time
    and status.
    """
    return _run_stream_job(DistinctChanges, spark, data_dir)


def silver_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one silver row per order, selected by status priority.

    Provides silver data without waiting for the daily job. Deletes are ignored, and message_id
    identifies the row's source event.
    """
    return _run_stream_job(SilverState, spark, data_dir).select(
        "order_number",
        "message_id",
        "order_status",
        "status_priority",
        "trade_type",
        "asset",
        "fiat",
        "amount",
        "total_price",
        "unit_price",
        "commission",
        "trade_date",
    )


def ledger_replica_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the topic's inserts, updates and deletes to a replica of the ledger.

    Events are applied in database log order, not arrival order, so a late event never overwrites
    a newer one.
    """
    replica = LedgerReplica(spark, new_work_folder(spark, "replica"))
    replica.load(inputs.ledger(spark, data_dir))
    return replica.run(inputs.topic(spark, data_dir))


def hourly_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new order counts and volume by hour, market and side.

    Each order is counted once, in the hour of its first create event, regardless of later changes.
    """
    return _run_stream_job(HourlyVolume, spark, data_dir)


def daily_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and completed volumes by day and market.

    Only an order's latest event counts, so updates and deletes retract its earlier contribution.
    """
    return _run_stream_job(DailyMetrics, spark, data_dir)


def stalled_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag open orders that have not changed for more than a day.

    Time is measured against the topic's latest change, so a replay produces the same flags. A flag
    clears when the order changes.
    """
    return _run_stream_job(StalledOrders, spark, data_dir)


def order_completion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from each order's creation to its completion.

    Returns one row per order with both events on the topic, regardless of arrival order.
    """
    return _run_stream_job(OrderCompletions, spark, data_dir)


def counterparty_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each counterparty's new orders.

    Returns one row per session. A gap of more than 30 minutes starts a new session.
    """
    return _run_stream_job(CounterpartySessions, spark, data_dir)


def price_deviation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag new orders whose price deviates from their market's last daily price in the ledger.

    Returns one row per order more than 5% off the weighted price of the market's previous trading
    day, which suggests a typo or a stale advert.
    """
    monitor = PriceDeviations(spark, new_work_folder(spark, "prices"))
    monitor.load(inputs.ledger(spark, data_dir))
    return monitor.run(inputs.topic(spark, data_dir))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's status history with validity intervals (SCD Type 2).

    Returns one row per continuous period in a status, which supports point-in-time lookups. A
    delete appears as DELETED.
    """
    return lifecycles.status_spells(_read_trade_events(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of order status transitions.

    Returns one row per pair of statuses, with the mean, median and maximum wait, to show where
    orders get stuck.
    """
    return lifecycles.transitions(_read_trade_events(spark, data_dir))


def status_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of eventual completion or cancellation from each open status.

    Observed transitions are propagated over any number of steps, which indicates how much of the
    open volume is likely to settle.
    """
    return lifecycles.outcome_odds(_read_trade_events(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in each open status at the end of each day.

    Returns one row per status and day on which an order entered, left or remained in that status.
    A growing or stagnant backlog shows where staff are needed.
    """
    return lifecycles.daily_backlog(_read_trade_events(spark, data_dir))


def change_capture_audit(
    spark: SparkSession,
    data_dir: str,
    capture_start: datetime = datetime(2025, 2, 1, tzinfo=timezone.utc),
    dump_time: datetime = datetime(2025, 2, 20, tzinfo=timezone.utc),
) -> DataFrame:
    """Reconcile each order's state, replayed from the topic, against the ledger dump.

    `finding` is agrees, not_captured, lost_insert, lost_update or lost_delete. Any value other than
    agrees means that replicas and alerts have missed a change.
    """
    events = _read_trade_events(spark, data_dir)
    dump = inputs.ledger(spark, data_dir)
    return lifecycles.capture_gaps(events, dump, capture_start, dump_time)


def _deliver_alerts(
    spark: SparkSession, data_dir: str, delivery: Delivery | None
) -> TradeAlerts:
    delivery = delivery or RecordedDelivery(
        answers=read_input(spark, data_dir, "chat_responses")
    )
    alerts = TradeAlerts(spark, new_work_folder(spark, "stream"), delivery)
    alerts.run(inputs.topic(spark, data_dir))
    return alerts


def _run_stream_job(
    job: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job(spark, new_work_folder(spark, "stream")).run(
        inputs.topic(spark, data_dir)
    )


def _read_trade_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_trade_events(read_input(spark, data_dir, "trade_changes"), [])
