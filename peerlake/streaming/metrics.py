"""Aggregates maintained incrementally from the trade topic.

Each job stores one row per order and refreshes its aggregates for the date partitions in which a
row was added, changed or removed. This retracts contributions invalidated by updates, deletes or
late messages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.functions.clock import DATE_PARTITION_COLUMNS, HOUR_MS
from peerlake.functions.numbers import sum_or_zero
from peerlake.functions.statuses import is_completed, order_counts
from peerlake.functions.trades import (
    BUY,
    MARKET_COLUMNS,
    SELL,
    is_side,
    parse_ledger_number,
    normalize_market_codes,
)
from peerlake.operators.derived import refresh_partitions, refresh_totals
from peerlake.sources.envelopes import is_delete, parse_trade_events
from peerlake.streaming.events import (
    FIRST_CREATE_EVENT,
    LAST_EVENT,
    LOG_ORDER,
    change_partition_columns,
    parse_create_events,
    partition_columns,
)
from peerlake.streaming.job import KeyedJob


class HourlyVolume(KeyedJob):
    """Aggregates the count, volume and value of new orders by hour, market and side."""

    def transform(self, messages: DataFrame) -> DataFrame:
        create_events = parse_create_events(
            messages, [*MARKET_COLUMNS, "trade_type", "amount", "total_price"]
        )
        orders = create_events.withColumns(normalize_market_codes()).select(
            "order_number",
            "message_id",
            F.try_subtract("ts_ms", F.pmod("ts_ms", HOUR_MS)).alias("hour_start_ms"),
            *MARKET_COLUMNS,
            F.upper("trade_type").alias("trade_type"),
            F.lit(1).alias("order_count"),
            parse_ledger_number("amount").alias("volume"),
            parse_ledger_number("total_price").alias("total_value"),
            *change_partition_columns(),
        )
        return FIRST_CREATE_EVENT.pick(orders)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        orders_table = self.table("orders")
        FIRST_CREATE_EVENT.merge(orders_table, batch_df)
        refresh_totals(orders_table.snapshot(), self.result, self._totals)

    @staticmethod
    def _totals(df: DataFrame) -> DataFrame:
        sums = [
            sum_or_zero(name).alias(name)
            for name in ("order_count", "volume", "total_value")
        ]
        return df.groupBy(
            *DATE_PARTITION_COLUMNS, "hour_start_ms", *MARKET_COLUMNS, "trade_type"
        ).agg(*sums)


class DailyMetrics(KeyedJob):
    """Aggregates each order's latest event into counts and completed volumes by trade date and market."""

    def transform(self, messages: DataFrame) -> DataFrame:
        events = parse_trade_events(
            messages, [*MARKET_COLUMNS, "trade_type", "amount", "create_time"]
        )
        order_states = events.withColumns(normalize_market_codes()).select(
            "order_number",
            *LOG_ORDER,
            *MARKET_COLUMNS,
            "trade_type",
            "order_status",
            parse_ledger_number("amount").alias("amount"),
            is_delete().alias("gone"),
            *partition_columns(F.col("create_time")),
        )
        return LAST_EVENT.pick(order_states)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        orders_table = self.table("orders")
        LAST_EVENT.merge(orders_table, batch_df)
        refresh_partitions(orders_table.snapshot(), self.result, self._totals)

    @staticmethod
    def _totals(orders: DataFrame) -> DataFrame:
        def sum_completed_volume(side: str) -> Column:
            return sum_or_zero(F.when(is_completed() & is_side(side), F.col("amount")))

        volumes = [
            sum_completed_volume(BUY).alias("buy_volume"),
            sum_completed_volume(SELL).alias("sell_volume"),
        ]
        return (
            orders.where(~F.col("gone"))
            .groupBy(
                *DATE_PARTITION_COLUMNS,
                F.make_date(*DATE_PARTITION_COLUMNS).alias("trade_date"),
                *MARKET_COLUMNS,
            )
            .agg(*order_counts(), *volumes)
        )
