"""Subcommands for the batch pipeline."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from peerlake.cli.commands import (
    FETCH_OPTIONS,
    PAGES_OPTION,
    command,
    option,
    read_runs_and_pages,
    read_pages,
    required_option,
)
from peerlake.functions.clock import LOCAL_ZONE, SECOND_MS, resolve_day
from peerlake.plans import gold as star
from peerlake.plans.archive import merge_archive
from peerlake.plans.bronze import bronze_table, load_bronze
from peerlake.plans.daily_run import Lake, run_daily
from peerlake.plans.history import export_range, get_fetched_in_ranges
from peerlake.plans.ingest import ingest
from peerlake.plans.silver import load_silver, silver_table
from peerlake.sources.exports import EXPORT_FORMATS, write_export
from peerlake.sources.landing import CLEANUP_MODES, LandingZone
from peerlake.sources.releases import PublishTarget
from peerlake.sources.text_files import read_json_lines

_LANDING_OPTION = required_option("--landing", "the landing folder")
_BRONZE_OPTION = required_option("--bronze", "the bronze table")
_SILVER_OPTION = required_option("--silver", "the silver table")
_PUBLISH_OPTIONS = (
    option("--publish", "the folder that readers get gold from"),
    option("--prefix", "gold's place in that folder", default="gold"),
)
_CLEANUP_HELP = "what becomes of loaded landing batches"


@command(*FETCH_OPTIONS, _LANDING_OPTION)
def land(spark: SparkSession, options: Namespace) -> object:
    """Write each fetch run's trades to the landing zone as one batch."""
    return ingest(
        *read_runs_and_pages(spark, options), LandingZone(spark, options.landing)
    )


@command(
    _LANDING_OPTION,
    _BRONZE_OPTION,
    option("--cleanup", _CLEANUP_HELP, choices=CLEANUP_MODES, default="none"),
    option(
        "--ours-only", "leave other producers' batches in landing", action="store_true"
    ),
    option(
        "--one-row-per-order",
        "thin a backlog of overlapping batches",
        action="store_true",
    ),
)
def bronze(spark: SparkSession, options: Namespace) -> object:
    """Append the new landing batches to bronze."""
    if options.cleanup == "delete":
        raise ValueError(
            "only `daily` deletes, and only what it landed; use --cleanup processed"
        )
    landing = LandingZone(spark, options.landing)
    table = bronze_table(spark, options.bronze)
    return load_bronze(
        landing, table, options.cleanup, options.one_row_per_order, options.ours_only
    )


@command(
    _BRONZE_OPTION,
    _SILVER_OPTION,
    option("--day", "only yyyy-MM-dd, or yesterday", type=resolve_day),
)
def silver(spark: SparkSession, options: Namespace) -> object:
    """Merge the new bronze rows, or one trade date, into silver."""
    source = bronze_table(spark, options.bronze)
    target = silver_table(spark, options.silver)
    return load_silver(source, target, options.day)


@command(
    required_option("--files", "JSON-lines history files"),
    _SILVER_OPTION,
    required_option(
        "--run-date", "the date for lines without a time", type=resolve_day
    ),
)
def silver_archive(spark: SparkSession, options: Namespace) -> object:
    """Merge archived history files into silver, normalizing their field names."""
    lines = read_json_lines(spark, options.files)
    return merge_archive(lines, silver_table(spark, options.silver), options.run_date)


@command(
    _SILVER_OPTION,
    required_option("--gold", "the folder of the star schema"),
    option(
        "--fact", "what to do", choices=["orders", "merge", "daily"], default="orders"
    ),
    *_PUBLISH_OPTIONS,
)
def gold(spark: SparkSession, options: Namespace) -> object:
    """Rebuild or merge changed days in the order fact table, or refresh the daily fact table."""
    source = silver_table(spark, options.silver)
    target = star.Gold(spark, options.gold)
    if options.fact == "merge":
        if not source.exists():
            raise FileNotFoundError(f"there is no table at {source.location}")
        counts = star.merge_changed_days(source, target)
        star.publish_gold(
            target,
            [*star.ORDER_DIMENSIONS, star.ORDER_FACT],
            _build_publish_target(spark, options),
        )
        return counts
    load_fact = (
        star.load_daily_fact if options.fact == "daily" else star.load_order_fact
    )
    return {"rows": load_fact(source, target, _build_publish_target(spark, options))}


@command(
    *FETCH_OPTIONS,
    required_option("--lake", "the folder of landing, bronze, silver and gold"),
    option("--cleanup", _CLEANUP_HELP, choices=CLEANUP_MODES, default="delete"),
    *_PUBLISH_OPTIONS,
)
def daily(spark: SparkSession, options: Namespace) -> object:
    """Run the full batch pipeline, from fetched pages to the published star schema."""
    runs, pages = read_runs_and_pages(spark, options)
    lake = Lake(spark, options.lake)
    return run_daily(
        runs, pages, lake, _build_publish_target(spark, options), options.cleanup
    )


@command(
    PAGES_OPTION,
    required_option("--start", "the first day, yyyy-MM-dd"),
    required_option("--end", "the last day, yyyy-MM-dd"),
    option(
        "--format",
        "the kinds of files",
        choices=EXPORT_FORMATS,
        nargs="+",
        default=["csv"],
    ),
    required_option("--to", "the folder of exports"),
)
def export(spark: SparkSession, options: Namespace) -> object:
    """Export fetched trades for a date range of up to 31 days."""
    pages = read_pages(spark, options)
    paths = export_range(pages, options.start, options.end, options.format, options.to)
    return "\n".join(paths.values())


def _parse_epoch_ms(text: str) -> int:
    dt = datetime.fromisoformat(text)
    return round(dt.replace(tzinfo=dt.tzinfo or LOCAL_ZONE).timestamp() * SECOND_MS)


@command(
    PAGES_OPTION,
    option(
        "--since",
        "the earliest time, in ISO format; local without a zone",
        type=_parse_epoch_ms,
    ),
    option("--until", "the latest time", type=_parse_epoch_ms),
    option("--format", "the kind of files", choices=EXPORT_FORMATS, default="parquet"),
    required_option("--to", "a new folder"),
)
def history(spark: SparkSession, options: Namespace) -> None:
    """Extract fetched trades for a time range of any length; both bounds are optional."""
    trades = get_fetched_in_ranges(
        read_pages(spark, options), {"span": (options.since, options.until)}
    )
    write_export(trades.drop("range_name"), options.to, options.format)


def _build_publish_target(
    spark: SparkSession, options: Namespace
) -> PublishTarget | None:
    return (
        PublishTarget(spark, options.publish, options.prefix)
        if options.publish
        else None
    )


COMMANDS = (daily, land, bronze, silver, silver_archive, gold, export, history)
