"""Deduplicate events by key, independently of arrival order and redelivery."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.functions.clock import (
    DATE_PARTITION_COLUMNS,
    date_partition_columns,
    local_date,
    to_epoch_ms,
)
from peerlake.functions.partitions import partition_name
from peerlake.operators.merge import MergeRule, greater_in, less_in, merge_into
from peerlake.sources.envelopes import CREATE, parse_trade_events
from peerlake.sources.table import Table

# Columns that sort events in the order of the database's change log.
LOG_ORDER = ("lsn", "message_id")
# The column that lists the partitions in which a key may be stored.
SEEN_PARTITIONS = "seen_in"


def partition_columns(epoch_ms: Column) -> list[Column]:
    """Return the local year, month and day partition columns for a timestamp."""
    return [
        part.alias(name)
        for name, part in date_partition_columns(local_date(epoch_ms)).items()
    ]


def arrival_partition_columns() -> list[Column]:
    """Return date partition columns based on when a message reached the topic."""
    return partition_columns(to_epoch_ms(F.col("arrived_at")))


def change_partition_columns() -> list[Column]:
    """Return date partition columns based on the change's event time."""
    return partition_columns(F.col("ts_ms"))


def parse_create_events(messages: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Parse create events with a non-null timestamp, including the given trade attributes."""
    events = parse_trade_events(messages, attributes)
    return events.where((F.col("op") == CREATE) & F.col("ts_ms").isNotNull())


def merge_with_partition_pruning(
    table: Table, source_df: DataFrame, rule: MergeRule
) -> None:
    """Merge rows into the table, reading only the partitions listed in SEEN_PARTITIONS.

    Partitions are date-based, so the number collected to the driver is bounded.
    """
    partitions = {
        name
        for (name,) in source_df.select(F.explode(SEEN_PARTITIONS)).distinct().collect()
    }
    merge_into(table, source_df.drop(SEEN_PARTITIONS), rule, within=partitions)


@dataclass(frozen=True)
class EventSelector:
    """Selects the first or last event per key, sorted by `order` with nulls first.

    Spark's state store holds each key's selected event and every partition seen for that key.
    This lets a merge find the stored row without a full table scan, even if an event changes
    its date partition.
    """

    key: str
    order: Sequence[str]
    last: bool
    partition_by: Sequence[str] = DATE_PARTITION_COLUMNS

    def pick(self, events: DataFrame) -> DataFrame:
        """Aggregate an event stream into the currently selected event per key, with SEEN_PARTITIONS."""
        agg_func = F.max_by if self.last else F.min_by
        selected_df = events.groupBy(self.key).agg(
            agg_func(F.struct(*events.columns), F.struct(*self.order)).alias("winner"),
            F.collect_set(partition_name(*self.partition_by)).alias(SEEN_PARTITIONS),
        )
        return selected_df.select("winner.*", SEEN_PARTITIONS)

    def merge(self, table: Table, selected_df: DataFrame) -> None:
        """Upsert a micro-batch of `pick` output into the table."""
        comparator = greater_in if self.last else less_in
        merge_with_partition_pruning(
            table,
            selected_df,
            MergeRule([self.key], update_when=comparator(*self.order)),
        )


LAST_EVENT = EventSelector("order_number", LOG_ORDER, last=True)
# An order that is deleted and recreated still counts as placed only once.
FIRST_CREATE_EVENT = EventSelector("order_number", ["message_id"], last=False)
