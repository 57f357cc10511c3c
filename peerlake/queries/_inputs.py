"""Input readers and setup helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.statuses import is_completed
from peerlake.operators.frames import repartition_if_needed
from peerlake.plans.daily_run import Lake
from peerlake.plans.silver import build_silver_orders
from peerlake.runtime import new_work_folder
from peerlake.sources.inputs import input_path, read_input
from peerlake.sources.topic import read_file_topic

# Queries that demonstrate an incremental load use the batches before this date as the initial load.
CUTOVER = "2025-02-01"


def read_landed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed trades."""
    return read_input(spark, data_dir, "trade_landing")


def split_landed_trades(
    spark: SparkSession, data_dir: str, cutover: str
) -> tuple[DataFrame, DataFrame]:
    """Split landed trades into batches before the cutover date and batches on or after it."""
    trades = read_landed_trades(spark, data_dir)
    is_before_cutover = F.col("batch_id") < cutover
    return trades.where(is_before_cutover), trades.where(~is_before_cutover)


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver orders from all landed trades without writing them."""
    return build_silver_orders(read_landed_trades(spark, data_dir))


def completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed silver orders. COMPLETED has top priority, so filter pushdown is safe."""
    return build_silver_orders(
        read_landed_trades(spark, data_dir).where(is_completed())
    )


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the relational trade table."""
    return read_input(spark, data_dir, "trade_ledger")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the relational review table."""
    return read_input(spark, data_dir, "product_reviews")


def read_runs_and_pages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the fetch runs and their fetched pages."""
    return read_input(spark, data_dir, "fetch_runs"), read_input(
        spark, data_dir, "fetch_pages"
    )


def topic(spark: SparkSession, data_dir: str, name: str = "trade_changes") -> DataFrame:
    """Read a change topic as a streaming DataFrame."""
    return read_file_topic(spark, input_path(data_dir, name))


def create_lake(spark: SparkSession) -> Lake:
    """Create an empty lake under the shared work directory."""
    return Lake(spark, new_work_folder(spark, "lake"))


def write_landing_batches(lake: Lake, batches: DataFrame) -> None:
    """Write trades to the lake's landing zone, one directory per batch."""
    lake.landing.land(repartition_if_needed(batches, "batch_id"))
