"""Append-only tables from the trade topic: parsed events, dead letters and deduplicated changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.trades import parse_ledger_numbers
from peerlake.schemas import TRADE_COLUMNS
from peerlake.sources.envelopes import parse_trade_events, parse_trade_messages
from peerlake.streaming.events import (
    arrival_partition_columns,
    change_partition_columns,
)
from peerlake.streaming.job import KeyedJob, AppendOnlyJob, append_once

CHANGE_DEDUP_KEYS = ("order_number", "lsn", "op", "ts_ms", "order_status")


class ChangeLog(AppendOnlyJob):
    """Stores every valid event with typed columns, including redeliveries."""

    def transform(self, messages: DataFrame) -> DataFrame:
        events = (
            parse_trade_events(messages)
            .withColumns(parse_ledger_numbers())
            .fillna({"op": "unknown"})
        )
        return events.select(
            "message_id",
            "op",
            "lsn",
            "ts_ms",
            *TRADE_COLUMNS,
            *arrival_partition_columns()
        )


class DeadLetters(AppendOnlyJob):
    """Stores every raw message excluded from the change log, with its rejection reason."""

    def transform(self, messages: DataFrame) -> DataFrame:
        invalid_df = parse_trade_messages(messages, []).where(
            F.col("order_number").isNull()
        )
        reason = F.col("defect").alias("reason")
        return invalid_df.select(
            "message_id", reason, "message_key", "payload", *arrival_partition_columns()
        )


class DistinctChanges(KeyedJob):
    """Deduplicates change events, no matter how late a redelivery arrives.

    dropDuplicates would send every duplicate of a change to one task. An aggregation combines them
    before the shuffle. A change counts as new if it has been seen in only one micro-batch.
    """

    def transform(self, messages: DataFrame) -> DataFrame:
        events = parse_trade_events(messages, []).withColumn(
            "batch_time", F.current_timestamp()
        )
        is_new = F.min("batch_time") == F.max("batch_time")
        deduped_df = events.groupBy(*CHANGE_DEDUP_KEYS).agg(is_new.alias("is_new"))
        return deduped_df.where(F.col("is_new")).select(
            *CHANGE_DEDUP_KEYS, *change_partition_columns()
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        append_once(self.result, df, batch_id, rebalance=True)
