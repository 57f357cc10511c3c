"""Bronze layer: raw landing rows, stored exactly once and partitioned by local trade date."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.clock import (
    DATE_PARTITION_COLUMNS,
    date_partition_columns,
    local_date,
)
from peerlake.functions.statuses import status_priority
from peerlake.operators.frames import create_literal_df
from peerlake.operators.ranking import hash_prefixed_keys
from peerlake.schemas import INTEGER, build_struct
from peerlake.sources.landing import CLEANUP_MODES, LandingZone
from peerlake.sources.table import Table

logger = logging.getLogger(__name__)

_BATCHES = "batches"
_NEWEST_BATCH = "newest_batch"
_RUNS = "runs"


@dataclass(frozen=True)
class BronzeReport:
    """The batches read and the number of rows appended by a bronze load."""

    batches: list[str] = field(default_factory=list, repr=False)
    rows: int = 0


def bronze_table(spark: SparkSession, path: object) -> Table:
    """Return the bronze table at `path`."""
    return Table(spark, path, DATE_PARTITION_COLUMNS)


def with_trade_date(df: DataFrame) -> DataFrame:
    """Add trade_date, the local date of create_time, and its year, month and day."""
    dated_df = df.withColumn("trade_date", local_date(F.col("create_time")))
    return dated_df.withColumns(date_partition_columns(F.col("trade_date")))


def bronze_rows(landed: DataFrame) -> DataFrame:
    """Drop exact duplicates and add date columns. An order keeps a row for each batch it is in."""
    return with_trade_date(landed.distinct())


def backlog_rows(landed: DataFrame) -> DataFrame:
    """Deduplicate to one row per order, adding date columns and the input row count, landing_rows.

    Keeps the row that silver would select, so deduplicating a backlog loses no data in silver.
    """
    negated_priority = -status_priority(F.col("order_status"))
    tiebreak_cols = [name for name in ("batch_id", "run_id") if name in landed.columns]
    other_cols = [
        name for name in landed.columns if name not in ("order_number", *tiebreak_cols)
    ]
    aggregated_df = landed.groupBy(hash_prefixed_keys("order_number")).agg(
        F.min(
            F.struct(negated_priority.alias("_demotion"), *tiebreak_cols, *other_cols)
        ).alias("row"),
        F.count("*").alias("landing_rows"),
    )
    orders_df = aggregated_df.select("order_number", "row.*", "landing_rows")
    return with_trade_date(orders_df).select(
        *landed.columns, "trade_date", *DATE_PARTITION_COLUMNS, "landing_rows"
    )


def get_loaded_batches(bronze: Table) -> dict[str, str]:
    """Return the landing batch IDs and their fingerprints as of the last bronze load."""
    return bronze.snapshot().marks.get(_BATCHES, {})


def get_unloaded_runs(runs_df: DataFrame, bronze: Table) -> DataFrame:
    """Return the fetch runs with no rows in bronze, using commit metadata instead of data files."""
    run_ranges = bronze.snapshot().marks.get(_RUNS, [])
    ranges_df = create_literal_df(
        bronze.spark, build_struct(first=INTEGER, last=INTEGER), run_ranges
    )
    loaded_runs_df = ranges_df.select(
        F.explode(F.sequence("first", "last")).alias("run_id")
    )
    return runs_df.join(loaded_runs_df, "run_id", "left_anti")


def append_batches(
    bronze: Table,
    df: DataFrame,
    batches: Mapping[str, str],
    marks: Mapping | None = None,
) -> int:
    """Append rows and record their batches in a single commit; return the number of rows added.

    Bronze is scanned for duplicates only for batch IDs at or below its high-water mark.
    """
    snapshot = bronze.snapshot()
    high_water_mark = snapshot.marks.get(_NEWEST_BATCH, "")
    if candidate_ids := sorted(
        batch_id for batch_id in batches if batch_id <= high_water_mark
    ):
        existing_df = snapshot.read().where(F.col("batch_id").isin(candidate_ids))
        df = df.subtract(existing_df.select(*df.columns))
    commit_metadata = {
        _BATCHES: dict(batches),
        _NEWEST_BATCH: max([high_water_mark, *batches]),
        **(marks or {}),
    }
    return snapshot.commit(df, marks=commit_metadata).rows_written


def load_bronze(
    landing: LandingZone,
    bronze: Table,
    cleanup_mode: str = "none",
    one_row_per_order: bool = False,
    ours_only: bool = False,
) -> BronzeReport:
    """Append new or changed landing batches to bronze, then clean up the loaded batches.

    `cleanup_mode` and `ours_only` are passed to `LandingZone.retire`. `one_row_per_order`
    deduplicates a backlog of overlapping batches; use the same value for every load of a table.
    """
    if cleanup_mode not in CLEANUP_MODES:
        raise ValueError(
            f"cleanup mode must be one of {CLEANUP_MODES}, not {cleanup_mode!r}"
        )
    fingerprints = {
        batch_id: batch.fingerprint for batch_id, batch in landing.batches().items()
    }
    pending_batches = dict(fingerprints.items() - get_loaded_batches(bronze).items())
    report = BronzeReport()
    if pending_batches:
        landed = landing.read(pending_batches)
        transform = backlog_rows if one_row_per_order else bronze_rows
        marks = {_BATCHES: fingerprints, _RUNS: _merge_run_ranges(bronze, landed)}
        rows_written = append_batches(bronze, transform(landed), pending_batches, marks)
        report = BronzeReport(sorted(pending_batches), rows_written)
    else:
        logger.warning("no new batches are waiting in %s", landing.location)
    retired_batches = clean_up_landing(landing, bronze, cleanup_mode, ours_only)
    logger.info(
        "bronze took %d rows from %d batches, %d retired",
        report.rows,
        len(pending_batches),
        len(retired_batches),
    )
    return report


def clean_up_landing(
    landing: LandingZone, bronze: Table, mode: str = "none", ours_only: bool = False
) -> list[str]:
    """Clean up landing batches committed to bronze, leaving data that arrived later in place."""
    return landing.retire(get_loaded_batches(bronze), mode, ours_only)


def _merge_run_ranges(bronze: Table, landed: DataFrame) -> list[list[int]]:
    """Merge the run IDs in bronze and `landed` into contiguous, inclusive [first, last] ranges."""
    # Each batch is written by one run, so the collect scales with batch count, not row count.
    new_ranges = [
        [run_id, run_id]
        for (run_id,) in landed.select("run_id").dropna().distinct().collect()
    ]
    merged_ranges = []
    for first, last in sorted([*bronze.snapshot().marks.get(_RUNS, []), *new_ranges]):
        if merged_ranges and first <= merged_ranges[-1][1] + 1:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], last)
        else:
            merged_ranges.append([first, last])
    return merged_ranges
