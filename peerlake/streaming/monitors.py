"""Monitor the trade topic for stalled orders, order completions and price deviations."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.clock import (
    DAY_MS,
    DATE_PARTITION_COLUMNS,
    LOCAL_ZONE,
    local_date,
)
from peerlake.functions.numbers import exceeds_threshold
from peerlake.functions.partitions import day_of, day_partition
from peerlake.functions.statuses import FINAL_STATUSES, is_completed
from peerlake.functions.trades import (
    MARKET_COLUMNS,
    parse_ledger_number,
    normalize_market_codes,
)
from peerlake.operators.derived import (
    get_changed_partitions,
    build_progress_metadata,
    get_processed_version,
)
from peerlake.operators.joins import join_asof_prior_day
from peerlake.operators.merge import MergeRule, differs_in
from peerlake.reports.markets import compute_daily_prices
from peerlake.sources.envelopes import CREATE, is_delete, parse_trade_events
from peerlake.sources.table import Snapshot
from peerlake.streaming.events import (
    FIRST_CREATE_EVENT,
    LOG_ORDER,
    SEEN_PARTITIONS,
    EventSelector,
    change_partition_columns,
    parse_create_events,
    merge_with_partition_pruning,
    partition_columns,
)
from peerlake.streaming.job import KeyedJob

_OPEN_PARTITION_PREFIX = "is_open=true/"
_MIN_EPOCH_MS = -(2**63)


class StalledOrders(KeyedJob):
    """Flags open orders last changed more than `idle_ms` before the topic's latest event time.

    Flagged orders are partitioned by the date of their last change, and the latest event time is
    stored in the commit metadata. A micro-batch reads only the date partitions in which an open
    order changed and those that the idle cutoff advanced through.
    """

    # Partition by is_open so that flagging can skip the many closed orders.
    _LATEST = EventSelector(
        "order_number",
        ("ts_ms", *LOG_ORDER),
        True,
        ("is_open", *DATE_PARTITION_COLUMNS),
    )

    def __init__(self, spark: SparkSession, folder: object, idle_ms: int = DAY_MS):
        super().__init__(spark, folder)
        self.idle_ms = idle_ms

    def transform(self, messages: DataFrame) -> DataFrame:
        events = parse_trade_events(messages, []).where(F.col("ts_ms").isNotNull())
        is_closed = is_delete() | F.col("order_status").isin(*FINAL_STATUSES)
        is_open = F.coalesce(~is_closed, F.lit(True)).alias("is_open")
        state_columns = [
            "order_number",
            "order_status",
            *self._LATEST.order,
            is_open,
            *change_partition_columns(),
        ]
        return self._LATEST.pick(events.select(*state_columns))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        orders_table = self.table("orders", self._LATEST.partition_by)
        self._LATEST.merge(orders_table, batch_df)
        (batch_max_ms,) = batch_df.agg(
            F.coalesce(F.max("ts_ms"), F.lit(_MIN_EPOCH_MS))
        ).first()
        self._flag(orders_table.snapshot(), batch_max_ms)

    def read(self) -> DataFrame:
        snapshot = self.result.snapshot()
        idle_ms = F.try_subtract(F.lit(snapshot.marks.get("clock")), "last_change_ms")
        return (
            snapshot.read()
            .drop(*DATE_PARTITION_COLUMNS)
            .withColumn("idle_ms", idle_ms)
            .where(idle_ms > self.idle_ms)
        )

    def _flag(self, orders: Snapshot, batch_max_ms: int) -> None:
        target = self.result.snapshot()
        max_event_ms = max(target.marks.get("clock", _MIN_EPOCH_MS), batch_max_ms)
        prev_cutoff = target.marks.get("until", _MIN_EPOCH_MS)
        cutoff = max(max_event_ms - self.idle_ms, _MIN_EPOCH_MS)
        changed_days = _get_open_day_partitions(
            get_changed_partitions(orders, get_processed_version(target, orders))
        )
        cutoff_days = {
            day
            for day in _get_open_day_partitions(orders.partitions)
            if _overlaps_time_range(day, prev_cutoff, cutoff)
        }

        affected_days = changed_days | cutoff_days
        open_orders = orders.read(
            orders.folders_of({_OPEN_PARTITION_PREFIX + day for day in affected_days})
        )
        stalled_orders = open_orders.where(F.col("ts_ms") < cutoff).select(
            "order_number",
            "order_status",
            F.col("ts_ms").alias("last_change_ms"),
            *DATE_PARTITION_COLUMNS,
        )
        metadata = {
            "clock": max_event_ms,
            "until": cutoff,
            **build_progress_metadata(orders),
        }
        target.commit(stalled_orders, target.folders_of(affected_days), metadata)


def _get_open_day_partitions(partitions: set[str]) -> set[str]:
    return {
        name.removeprefix(_OPEN_PARTITION_PREFIX)
        for name in partitions
        if name.startswith(_OPEN_PARTITION_PREFIX)
    }


def _overlaps_time_range(partition: str, since_ms: int, until_ms: int) -> bool:
    if (day := day_of(partition)) is None:
        return True
    start_ms = 1000 * datetime.combine(day, time.min, LOCAL_ZONE).timestamp()
    return start_ms < until_ms and since_ms < start_ms + DAY_MS


class OrderCompletions(KeyedJob):
    """Computes each order's time from creation to completion, regardless of event arrival order.

    Unmatched events are held in the state store. A stored row is corrected only when a late
    event changes the order's creation or completion time.
    """

    _LATEST_PAIR_WINS = MergeRule(
        ["order_number"],
        update_when=differs_in("created_ms", "completed_ms"),
        delete_when=lambda order: order["completed_ms"] < order["created_ms"],
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        is_create = F.col("op") == CREATE
        event_time_ms = F.col("ts_ms")
        events = parse_trade_events(messages, []).where(
            ~is_delete() & (is_create | is_completed())
        )
        order_times = events.groupBy("order_number").agg(
            F.min(F.when(is_create, event_time_ms)).alias("created_ms"),
            F.min(F.when(is_completed(), event_time_ms)).alias("completed_ms"),
            F.collect_set(F.when(is_completed(), day_partition(event_time_ms))).alias(
                SEEN_PARTITIONS
            ),
        )
        duration = F.try_subtract("completed_ms", "created_ms").alias("duration_ms")
        return order_times.dropna().select(
            "*", duration, *partition_columns(F.col("completed_ms"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_with_partition_pruning(self.result, batch_df, self._LATEST_PAIR_WINS)


class PriceDeviations(KeyedJob):
    """Flags new orders that deviate by more than `tolerance` from their market's latest prior daily price."""

    def __init__(self, spark: SparkSession, folder: object, tolerance: float = 0.05):
        super().__init__(spark, folder)
        self.tolerance = tolerance
        self.baselines = self.table("baselines", partition_by=[])

    def load(self, ledger: DataFrame) -> None:
        """Store the ledger's daily prices as the baseline for subsequent orders."""
        column_mapping = {"trade_date": "baseline_date", "price": "baseline_price"}
        self.baselines.overwrite(
            compute_daily_prices(ledger).withColumnsRenamed(column_mapping)
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        if not self.baselines.exists():
            raise ValueError(
                f"{self.location} has no baseline prices; load a ledger snapshot"
            )
        create_events = parse_create_events(messages, [*MARKET_COLUMNS, "unit_price"])
        orders = create_events.withColumns(normalize_market_codes()).select(
            "order_number",
            "message_id",
            *MARKET_COLUMNS,
            parse_ledger_number("unit_price").alias("unit_price"),
            local_date(F.col("ts_ms")).alias("created_on"),
            *change_partition_columns(),
        )
        return FIRST_CREATE_EVENT.pick(orders)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        prices = self.baselines.read()
        joined_df = join_asof_prior_day(
            batch_df, prices, MARKET_COLUMNS, "created_on", "baseline_date"
        )
        ratio = F.col("unit_price").cast("double") / F.col("baseline_price")
        deviates = exceeds_threshold(F.abs(ratio - 1), self.tolerance)
        # Store orders within tolerance too, so a later create event for the same order cannot raise an alert.
        checked_df = joined_df.withColumns({"price_ratio": ratio, "deviates": deviates})
        FIRST_CREATE_EVENT.merge(self.result, checked_df)

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .where(F.col("deviates"))
            .drop("message_id", "created_on", "deviates")
        )
