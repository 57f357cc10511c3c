"""Ingest the exchange's API response pages into landing batches."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.functions.clock import to_batch_id, to_epoch_ms
from peerlake.functions.ranges import calendar_range
from peerlake.operators.joins import broadcast_if_small
from peerlake.operators.ranking import first_per_key
from peerlake.schemas import MISSING_NUMBER_SENTINEL, NUMERIC_COLUMNS, TRADE_COLUMNS
from peerlake.sources.landing import LandingZone

logger = logging.getLogger(__name__)

SUCCESS_CODE = "000000"
# Only the latest invalid runs are logged; the fetch_run_ranges query lists all of them.
MAX_REPORTED_RUNS = 100


@dataclass(frozen=True)
class IngestReport:
    """The number of rows selected, and the errors for the latest runs with an invalid range."""

    rows: int
    refused_runs: dict[int, str]


def with_ranges(runs: DataFrame) -> DataFrame:
    """Add start_ms, end_ms and problem, resolving each run's range relative to its start time."""
    started_at_ms = to_epoch_ms(F.col("started_at"))
    return runs.withColumns(
        calendar_range(
            F.col("fetch_mode"), started_at_ms, F.col("start_date"), F.col("end_date")
        )
    )


def in_run_range(create_time: Column) -> Column:
    """Check whether `create_time` is between the start_ms and end_ms columns, inclusive."""
    return create_time.between(F.col("start_ms"), F.col("end_ms"))


def filter_successful_pages(pages: DataFrame) -> DataFrame:
    """Return pages with a successful response code. Failed pages may contain stale records."""
    return pages.where(F.col("response_code") == SUCCESS_CODE)


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode successful pages into one row per trade, with record_no as its index in the page."""
    page_columns = [name for name in pages.columns if name != "records"]
    records = filter_successful_pages(pages).select(
        *page_columns, F.posexplode("records").alias("record_no", "record")
    )
    return records.select(*page_columns, "record_no", "record.*")


def extract_fetched_trades(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the last fetched record per run and order within the run's time range."""
    ranges_df = with_ranges(runs).select("run_id", "started_at", "start_ms", "end_ms")
    joined_df = pages.join(broadcast_if_small(ranges_df), "run_id")
    records = explode_page_records(joined_df).where(in_run_range(F.col("create_time")))
    latest_first = [F.desc("page_no"), F.desc("record_no")]
    trades = first_per_key(records, ["run_id", "order_number"], latest_first)
    return trades.select("run_id", "started_at", *TRADE_COLUMNS)


def landing_rows(trades: DataFrame) -> DataFrame:
    """Convert trades to the landing schema: add batch_id and fill null numbers with the sentinel."""
    numeric_columns = {
        name: F.coalesce(name, F.lit(MISSING_NUMBER_SENTINEL))
        for name in NUMERIC_COLUMNS
    }
    batch_column = {"batch_id": to_batch_id(F.col("started_at"))}
    return trades.withColumns(numeric_columns | batch_column).drop("started_at")


def ingest(runs: DataFrame, pages: DataFrame, landing: LandingZone) -> IngestReport:
    """Write one landing batch per run that has trades. Retries are idempotent."""
    invalid_runs_df = (
        with_ranges(runs)
        .where(F.col("problem").isNotNull())
        .select("run_id", "problem")
    )
    errors_by_run = dict(
        invalid_runs_df.orderBy(F.desc("run_id")).take(MAX_REPORTED_RUNS)
    )
    for run_id, error in sorted(errors_by_run.items()):
        logger.warning("fetch run %d has no valid range: %s", run_id, error)
    batches_df = landing_rows(extract_fetched_trades(runs, pages)).hint(
        "rebalance", "batch_id"
    )
    report = IngestReport(landing.land(batches_df), errors_by_run)
    logger.info("landed %d rows in %s", report.rows, landing.location)
    return report
