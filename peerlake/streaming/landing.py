"""Streaming ingestion from new landing folders into the bronze table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.plans.bronze import append_batches, bronze_rows, bronze_table
from peerlake.schemas import LANDED_TRADE
from peerlake.sources.table import Table
from peerlake.streaming.job import TableJob

# Placeholder fingerprint, since the stream may have read only some of a batch's files.
_STREAMED = "streamed"


class BronzeIngestion(TableJob):
    """Appends each landed file to the bronze table at `folder` exactly once, without deleting data."""

    input_schema = LANDED_TRADE

    @property
    def result(self) -> Table:
        return bronze_table(self.spark, self.location)

    def transform(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn("landed_type", F.typeof("create_time"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Collects only one value per landing folder in this micro-batch.
        landing_batches = batch_df.select("batch_id").distinct().collect()
        append_batches(
            self.result,
            bronze_rows(batch_df),
            {name: _STREAMED for (name,) in landing_batches},
        )

    def read(self) -> DataFrame:
        return self.result.read()
