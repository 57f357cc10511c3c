"""Base classes for streaming jobs: storage location, checkpointing and restart-safe sinks.

Changes may arrive days late and must still be processed, so no job sets a watermark. State is
therefore kept off-heap, either in RocksDB or in a date-partitioned table.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from peerlake.functions.clock import DATE_PARTITION_COLUMNS
from peerlake.operators.frames import create_empty_df
from peerlake.runtime import work_scope
from peerlake.schemas import TOPIC_MESSAGE
from peerlake.sources.files import Location, staging_folder
from peerlake.sources.table import Table

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each partition's state store preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_LAST_BATCH = "last_micro_batch"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and results in a single folder."""

    input_schema: StructType = TOPIC_MESSAGE
    # Streaming aggregations use update mode, emitting the groups that each micro-batch touched.
    aggregates = False

    def __init__(self, spark: SparkSession, folder: object):
        self.spark = spark
        self.location = Location(spark, folder)

    @abstractmethod
    def transform(self, messages: DataFrame) -> DataFrame:
        """Transform the input stream into the rows written to the sink."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the writer with the job's sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the currently stored result."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        Runs every `trigger_interval` (e.g. "5 minutes"), or until caught up if none is given.
        """
        if self.aggregates:
            conf = stream.sparkSession.conf
            for key, default in STATE_STORE_DEFAULTS.items():
                conf.set(key, conf.get(key, default))
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update" if self.aggregates else "append")
            .option("checkpointLocation", (self.location / "_checkpoint").uri)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        return self.sink(writer).start()

    def run(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(stream).awaitTermination()
        return self.read()

    def _no_rows(self) -> DataFrame:
        return self.transform(create_empty_df(self.spark, self.input_schema))


class AppendOnlyJob(StreamJob):
    """An append-only job that writes to Spark's file sink, partitioned by year, month and day."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return (
            writer.format("parquet")
            .partitionBy(*DATE_PARTITION_COLUMNS)
            .option("path", self._rows.uri)
        )

    def read(self) -> DataFrame:
        df = self._no_rows()
        if self._rows.exists():
            df = self.spark.read.schema(df.schema).parquet(self._rows.uri)
        return df.drop(*DATE_PARTITION_COLUMNS)

    @property
    def _rows(self) -> Location:
        return self.location / "result"


class TableJob(StreamJob):
    """A job that commits each micro-batch to tables.

    Every `compact_every` micro-batches, it compacts partitions with more than `max_folders`
    folders to keep small files from accumulating.
    """

    compact_every = 50
    max_folders = 8

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the results of one micro-batch. Implementations must be idempotent."""

    @property
    def result(self) -> Table:
        """The output table, which `store` writes last."""
        return self.table("result")

    def table(
        self, name: str, partition_by: Sequence[str] = DATE_PARTITION_COLUMNS
    ) -> Table:
        """Return the named table in the job's folder."""
        return Table(self.spark, self.location / name, partition_by)

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._take)

    def read(self) -> DataFrame:
        return self.result.read().drop(*DATE_PARTITION_COLUMNS)

    def run(self, stream: DataFrame) -> DataFrame:
        self.start(stream).awaitTermination()
        if not self.result.exists():
            # No messages have arrived yet; create an empty table so readers get the correct schema.
            self.store(self._no_rows(), batch_id=-1)
        return self.read()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with work_scope():
            self._store_batch(batch_df, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            table_names = {
                path.partition("/")[0] for path in self.location.find("*/_versions")
            }
            for table in [*map(self.table, table_names - {"result"}), self.result]:
                table.compact(self.max_folders)

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(batch_df, batch_id)


class KeyedJob(TableJob):
    """A job that aggregates by key in the state store and writes each micro-batch's updated keys."""

    aggregates = True

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage the micro-batch as Parquet before storing it.

        Evaluating a stateful micro-batch advances the state, so it must happen exactly once.
        """
        with staging_folder(self.location / "_staging") as staging:
            staging_uri = (staging / "rows").uri
            batch_df.write.parquet(staging_uri)
            self.store(
                self.spark.read.schema(batch_df.schema).parquet(staging_uri), batch_id
            )


def append_once(
    table: Table, batch_df: DataFrame, batch_id: int, rebalance: bool = False
) -> None:
    """Append a micro-batch idempotently, skipping it if it was committed before a restart.

    Rows still in arrival order produce few files per date partition without rebalancing.
    """
    if is_batch_pending(table, batch_id):
        table.snapshot().commit(
            batch_df, marks={_LAST_BATCH: batch_id}, rebalance=rebalance
        )


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return True if `append_once` has not yet committed this micro-batch."""
    last_batch_id = table.snapshot().marks.get(_LAST_BATCH, batch_id - 1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.location} is ahead of the stream; was its checkpoint lost?"
        )
    return batch_id > last_batch_id
