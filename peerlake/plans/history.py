"""Filter, sort and export trade history by calendar range."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.clock import to_epoch_ms, utc_literal
from peerlake.functions.ranges import calendar_range
from peerlake.operators.frames import create_literal_df
from peerlake.operators.ordered import number_rows
from peerlake.operators.ranking import first_per_key
from peerlake.plans.ingest import explode_page_records
from peerlake.runtime import materialize, run_concurrently
from peerlake.schemas import TEXT, TRADE_COLUMNS, build_struct
from peerlake.sources.exports import EXPORT_FORMATS, write_export

# Maps each range name to inclusive (start, end) epoch milliseconds; None means unbounded.
Ranges = Mapping[str, tuple[int | None, int | None]]


def resolve_ranges(
    spark: SparkSession,
    modes: Sequence[str],
    reference_time: datetime | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
) -> dict[str, tuple[int, int]]:
    """Return each mode's inclusive bounds in epoch milliseconds. The dates apply to `custom`.

    Raises ValueError for an unknown mode, an invalid date, or a custom range that is too long.
    """
    range_columns = calendar_range(
        F.col("mode"),
        to_epoch_ms(utc_literal(reference_time or datetime.now(timezone.utc))),
        F.lit(start_date).cast(TEXT),
        F.lit(end_date).cast(TEXT),
    )
    ranges = (
        create_literal_df(spark, build_struct(mode=TEXT), zip(modes))
        .withColumns(range_columns)
        .collect()
    )
    if errors := [f"{row.mode}: {row.problem}" for row in ranges if row.problem]:
        raise ValueError(f"no valid range for {', '.join(errors)}")
    return {row.mode: (row.start_ms, row.end_ms) for row in ranges}


def created_between(start_ms: int | None, end_ms: int | None) -> Column:
    """Check whether create_time is in an inclusive range. None is unbounded; nulls never match."""
    create_time = F.col("create_time")
    start_condition = (
        create_time.isNotNull() if start_ms is None else create_time >= start_ms
    )
    return (
        start_condition if end_ms is None else start_condition & (create_time <= end_ms)
    )


def filter_trades_by_ranges(trades: DataFrame, ranges: Ranges) -> DataFrame:
    """Return one row per trade and matching range, with range_mode first, in a single scan."""
    conditions = {mode: created_between(*bounds) for mode, bounds in ranges.items()}
    matching_modes = F.array_compact(
        F.array(*(F.when(condition, mode) for mode, condition in conditions.items()))
    )
    filtered_df = trades.where(reduce(or_, conditions.values()))
    return filtered_df.select(F.explode(matching_modes).alias("range_mode"), "*")


def get_latest_orders(landing_df: DataFrame) -> DataFrame:
    """Return each order's record from its latest landing batch, regardless of status."""
    return first_per_key(landing_df, ["order_number"], [F.desc("batch_id")]).select(
        *TRADE_COLUMNS
    )


def build_sorted_history(landing_df: DataFrame) -> DataFrame:
    """Return each order's latest record with its chronological position; null times sort as 0."""
    sort_keys = [F.coalesce("create_time", F.lit(0)), "order_number"]
    return number_rows(get_latest_orders(landing_df), sort_keys, "position")


def get_fetched_in_ranges(pages: DataFrame, ranges: Ranges) -> DataFrame:
    """Return the last fetched record per order within each named range. Ranges can be any length."""
    records = filter_trades_by_ranges(explode_page_records(pages), ranges)
    trades = first_per_key(
        records, ["range_mode", "order_number"], _latest_fetch_ordering()
    )
    return trades.select(F.col("range_mode").alias("range_name"), *TRADE_COLUMNS)


def get_fetched_between(pages: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Return the last fetched record per order within a range of up to 31 full days."""
    ranges = resolve_ranges(pages.sparkSession, ["custom"], None, start_date, end_date)
    records = explode_page_records(pages).where(created_between(*ranges["custom"]))
    # CSV reads empty strings back as null, so treat both as one key to keep it unique.
    dedup_key = F.coalesce("order_number", F.lit(""))
    trades = first_per_key(records, [dedup_key], _latest_fetch_ordering())
    return trades.select(*TRADE_COLUMNS)


def export_range(
    pages: DataFrame,
    start_date: str,
    end_date: str,
    formats: Sequence[str],
    output_dir: str,
) -> dict[str, str]:
    """Export a date range of fetched trades in chronological order and return each format's path.

    Each export is a directory named after its date range. Existing exports are never overwritten.
    """
    date_range = f"{start_date}_to_{end_date}".replace("-", "")
    paths = {
        fmt: f"{output_dir}/trade_history_{date_range}.{fmt}"
        for fmt in map(str.lower, formats)
    }
    if not paths or paths.keys() - EXPORT_FORMATS:
        raise ValueError(f"formats must be among {EXPORT_FORMATS}, not {formats!r}")
    trades = materialize(get_fetched_between(pages, start_date, end_date), "export")
    sorted_df = trades.orderBy("create_time", "order_number")
    write_tasks = [
        partial(write_export, sorted_df, path, fmt) for fmt, path in paths.items()
    ]
    run_concurrently(pages.sparkSession, *write_tasks)
    return paths


def _latest_fetch_ordering() -> list[Column]:
    return [F.desc(name) for name in ("run_id", "page_no", "record_no")]
