"""Maintain the current state of silver orders, the ledger and reviews from CDC topics."""

import uuid
from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.functions.clock import (
    DATE_PARTITION_COLUMNS,
    from_epoch_micros,
    parse_timestamp,
    to_epoch_ms,
)
from peerlake.functions.json_values import json_integer, json_text
from peerlake.functions.statuses import status_priority
from peerlake.functions.trades import parse_ledger_numbers
from peerlake.operators.frames import union_all
from peerlake.plans.silver import SILVER_COLUMNS, with_silver_types
from peerlake.schemas import INTEGER, REVIEW_COLUMNS, TRADE_COLUMNS
from peerlake.sources.envelopes import (
    is_delete,
    parse_review_events,
    parse_trade_events,
)
from peerlake.streaming.events import LOG_ORDER, EventSelector, partition_columns
from peerlake.streaming.job import KeyedJob


class SilverState(KeyedJob):
    """Keeps one silver row per order: the earliest event with the highest status priority.

    As in the batch pipeline, deletes are not applied. `result` has the same layout as the silver
    table, so gold jobs can also use it as a source.
    """

    _BEST = EventSelector("order_number", ("demotion", *LOG_ORDER), last=False)

    def transform(self, messages: DataFrame) -> DataFrame:
        priority = status_priority(F.col("order_status"))
        events = with_silver_types(parse_trade_events(messages).where(~is_delete()))
        ranked_df = events.withColumns(
            {"status_priority": priority, "demotion": -priority}
        )
        return self._BEST.pick(ranked_df.select(*SILVER_COLUMNS, *self._BEST.order))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._BEST.merge(self.result, batch_df)

    def read(self) -> DataFrame:
        return self.result.read().select(*SILVER_COLUMNS, "message_id")


class _Replica(KeyedJob):
    """Replicates a relational table by applying its inserts, updates and deletes.

    A deleted row is kept as a tombstone with its log position, so that an older, late-arriving
    event cannot restore it.
    """

    key: str
    columns: tuple[str, ...]

    @abstractmethod
    def events(self, messages: DataFrame) -> DataFrame:
        """Parse topic messages into change events with the table's column types."""

    @abstractmethod
    def created_ms(self) -> Column:
        """Return the row's creation time, used for partitioning because recent rows change most."""

    def load(self, snapshot_df: DataFrame) -> None:
        """Load the initial snapshot unless the replica exists. Any event supersedes these rows.

        Their keys and date partitions are also written to a seed folder, which the stream reads
        once to initialize its state.
        """
        if not self.result.exists():
            unsequenced_df = snapshot_df.withColumns(
                dict.fromkeys(LOG_ORDER, F.lit(None).cast(INTEGER))
            )
            initial_df = self._stored(unsequenced_df, gone=F.lit(False))
            seed_location = self.location / f"seed/keys-{uuid.uuid4().hex}"
            seed_location.create_folder(
                initial_df.select(self.key, *DATE_PARTITION_COLUMNS).write.format(
                    "parquet"
                )
            )
            self.result.append(initial_df)

    def transform(self, messages: DataFrame) -> DataFrame:
        df = self._stored(self.events(messages), gone=is_delete())
        if df.isStreaming:
            seed_reader = self.spark.readStream.schema(
                df.select(self.key, *DATE_PARTITION_COLUMNS).schema
            )
            df = union_all([df, seed_reader.parquet(f"{self.location}/seed/keys-*")])
        return self._last_event.pick(df).where(F.col("message_id").isNotNull())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._last_event.merge(self.result, batch_df)

    @property
    def _last_event(self) -> EventSelector:
        return EventSelector(self.key, LOG_ORDER, last=True)

    def read(self) -> DataFrame:
        return (
            self.result.read().where(~F.col("gone")).select(*self.columns, "message_id")
        )

    def _stored(self, df: DataFrame, gone: Column) -> DataFrame:
        date_columns = partition_columns(self.created_ms())
        return df.select(*self.columns, *LOG_ORDER, gone.alias("gone"), *date_columns)


class LedgerReplica(_Replica):
    """Replicates the relational trade table; message_id identifies the last event applied to a row."""

    key = "order_number"
    columns = TRADE_COLUMNS

    def events(self, messages: DataFrame) -> DataFrame:
        return parse_trade_events(messages).withColumns(parse_ledger_numbers())

    def created_ms(self) -> Column:
        return F.col("create_time")


class ReviewReplica(_Replica):
    """Replicates the reviews table; reads exclude deleted and soft-deleted (is_deleted) rows."""

    key = "review_id"
    columns = REVIEW_COLUMNS

    def events(self, messages: DataFrame) -> DataFrame:
        timestamp_columns = {
            name: _parse_review_time(F.col(name))
            for name in ("created_at", "updated_at")
        }
        return parse_review_events(messages).withColumns(timestamp_columns)

    def created_ms(self) -> Column:
        return to_epoch_ms(F.col("created_at"))

    def read(self) -> DataFrame:
        return super().read().where(~F.col("is_deleted").eqNullSafe(True))


def _parse_review_time(value: Column) -> Column:
    micros = F.nullif(json_integer(value), F.lit(0))
    return F.coalesce(from_epoch_micros(micros), parse_timestamp(json_text(value)))
