"""Incremental sessionization of counterparty orders from the trade topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.clock import (
    DAY_MS,
    DATE_PARTITION_COLUMNS,
    LOCAL_OFFSET_MS,
    MINUTE_MS,
)
from peerlake.functions.partitions import day_of
from peerlake.functions.trades import (
    BUY,
    COUNTERPARTY_COLUMN,
    SELL,
    counterparty,
    is_side,
)
from peerlake.operators.derived import (
    get_changed_partitions,
    get_changed_rows,
    build_progress_metadata,
    refresh_totals,
    get_processed_version,
)
from peerlake.operators.frames import union_all
from peerlake.operators.merge import MergeRule, differs_in, merge_into
from peerlake.operators.sessions import sessionize_slots, aggregate_time_slots
from peerlake.runtime import materialize
from peerlake.sources.table import Snapshot
from peerlake.streaming.events import (
    FIRST_CREATE_EVENT,
    change_partition_columns,
    parse_create_events,
    partition_columns,
)
from peerlake.streaming.job import KeyedJob

_COUNT_COLUMNS = ("order_count", "buy_orders", "sell_orders")
_SESSION_KEY = [COUNTERPARTY_COLUMN, "start_ms"]
_MAX_SESSION_DAYS = "longest_days"

# A source row with a null end_ms marks the session for deletion.
_REPLACE_SESSIONS = MergeRule(
    _SESSION_KEY,
    update_when=differs_in("end_ms", *_COUNT_COLUMNS),
    delete_when=lambda session: session["end_ms"].isNull(),
)


class CounterpartySessions(KeyedJob):
    """Groups each counterparty's new orders into sessions with gaps of at most `gap_ms`.

    A late order can merge two sessions, so each micro-batch recomputes the sessions that touch a
    day with changes for their counterparty, using pre-aggregated time slots rather than orders.
    The longest session seen so far bounds the date range read around those days.
    """

    def __init__(
        self, spark: SparkSession, folder: object, gap_ms: int = 30 * MINUTE_MS
    ):
        super().__init__(spark, folder)
        self.gap_ms = gap_ms

    def transform(self, messages: DataFrame) -> DataFrame:
        orders = parse_create_events(
            messages, [COUNTERPARTY_COLUMN, "trade_type"]
        ).select(
            "order_number",
            "message_id",
            counterparty().alias(COUNTERPARTY_COLUMN),
            F.col("ts_ms").alias("start_ms"),
            F.col("ts_ms").alias("end_ms"),
            F.lit(1).alias("order_count"),
            F.when(is_side(BUY), 1).otherwise(0).alias("buy_orders"),
            F.when(is_side(SELL), 1).otherwise(0).alias("sell_orders"),
            *change_partition_columns(),
        )
        return FIRST_CREATE_EVENT.pick(orders)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        orders_table = self.table("orders")
        FIRST_CREATE_EVENT.merge(orders_table, batch_df)
        self._follow(
            refresh_totals(orders_table.snapshot(), self.table("slots"), self._slots)
        )

    def _slots(self, intervals: DataFrame) -> DataFrame:
        return aggregate_time_slots(
            intervals.dropna(subset=COUNTERPARTY_COLUMN),
            [COUNTERPARTY_COLUMN, *DATE_PARTITION_COLUMNS],
            self.gap_ms,
            _COUNT_COLUMNS,
        )

    def _sessions(self, slots: DataFrame) -> DataFrame:
        sessions = sessionize_slots(
            slots, [COUNTERPARTY_COLUMN], self.gap_ms, _COUNT_COLUMNS
        )
        return sessions.select("*", *partition_columns(F.col("start_ms")))

    def _follow(self, slots: Snapshot) -> None:
        target = self.result.snapshot()
        processed_version = get_processed_version(target, slots)
        max_session_days = target.marks.get(_MAX_SESSION_DAYS, 0)
        if processed_version == slots.version:
            return
        changed_partitions = get_changed_partitions(slots, processed_version)
        nearby_partitions = _get_nearby_partitions(
            changed_partitions, max_session_days, slots.partitions | target.partitions
        )
        sessions = self._sessions(slots.read(slots.folders_of(nearby_partitions)))
        if processed_version:
            existing_df = target.read(target.folders_of(nearby_partitions))
            sessions = self._renewed(
                sessions, existing_df, get_changed_rows(slots, processed_version)
            )
        sessions = materialize(sessions, "sessions")
        (batch_max_days,) = sessions.agg(F.max(F.size(self._days_in_reach()))).first()
        metadata = {
            _MAX_SESSION_DAYS: max(max_session_days, batch_max_days or 0),
            **build_progress_metadata(slots),
        }
        merge_into(
            self.result, sessions, _REPLACE_SESSIONS, metadata, within=nearby_partitions
        )

    def _renewed(
        self, recomputed_df: DataFrame, existing_df: DataFrame, changed_slots: DataFrame
    ) -> DataFrame:
        """Return recomputed sessions affected by a changed day, plus the keys of obsolete sessions."""
        day_number = _day_number("start_ms").alias("day_no")
        changed_days = materialize(
            changed_slots.select(COUNTERPARTY_COLUMN, day_number).distinct(), "days"
        )

        def filter_affected(sessions: DataFrame) -> DataFrame:
            candidates_df = sessions.join(
                changed_days, COUNTERPARTY_COLUMN, "left_semi"
            )
            exploded_df = candidates_df.withColumn(
                "day_no", F.explode(self._days_in_reach())
            )
            return (
                exploded_df.join(
                    changed_days, [COUNTERPARTY_COLUMN, "day_no"], "left_semi"
                )
                .drop("day_no")
                .distinct()
            )

        recomputed_df = filter_affected(recomputed_df)
        existing_keys = filter_affected(existing_df).select(*_SESSION_KEY)
        return union_all(
            [
                recomputed_df,
                existing_keys.join(recomputed_df, _SESSION_KEY, "left_anti"),
            ]
        )

    def _days_in_reach(self) -> Column:
        """Return the day numbers a session spans when extended by `gap_ms` on both sides."""
        return F.sequence(
            _day_number("start_ms", -self.gap_ms), _day_number("end_ms", self.gap_ms)
        )


def _day_number(epoch_ms_column: str, offset_ms: int = 0) -> Column:
    return F.floor(
        (F.col(epoch_ms_column).cast("double") + (LOCAL_OFFSET_MS + offset_ms)) / DAY_MS
    )


def _get_nearby_partitions(
    changed_partitions: set[str], margin_days: int, partitions: set[str]
) -> set[str]:
    """Return partitions within `margin_days` of a changed partition, plus the null-date partition."""
    changed_ordinals = [
        day.toordinal() for day in map(day_of, changed_partitions) if day
    ]
    nearby_ordinals = {
        ordinal + offset
        for ordinal in changed_ordinals
        for offset in range(-margin_days, margin_days + 1)
    }
    return {
        name
        for name in partitions
        if not (day := day_of(name)) or day.toordinal() in nearby_ordinals
    }
