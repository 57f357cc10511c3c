"""Subcommands that load the trade ledger and the review table."""

from argparse import Namespace

from pyspark.sql import SparkSession

from peerlake.cli.commands import (
    CHAT_OPTIONS,
    FETCH_OPTIONS,
    build_chat_delivery,
    command,
    option,
    read_runs_and_pages,
    required_option,
)
from peerlake.models.sentiment import SentimentModel
from peerlake.plans.hourly_run import run_hourly
from peerlake.plans.ledger import backfill_ledger, create_ledger, ledger_table
from peerlake.plans.review_loads import bulk_copy, load_uploads
from peerlake.plans.snapshot_diff import write_diff
from peerlake.plans.upsert import upsert_runs
from peerlake.schemas import LEDGER_TRADE
from peerlake.sources.files import Location
from peerlake.sources.table import Table
from peerlake.sources.text_files import read_csv_records, read_json_lines
from peerlake.streaming.alerts import TradeAlerts

_LEDGER_OPTIONS = (
    required_option("--ledger", "the ledger table"),
    option("--start-from", "a Parquet dump that a missing ledger is created from"),
)
_REVIEWS_OPTION = required_option("--reviews", "the review table")
_REJECTED_OPTION = required_option(
    "--refused", "the table for what cannot be loaded, with the reason"
)


@command(*FETCH_OPTIONS, *_LEDGER_OPTIONS)
def upsert(spark: SparkSession, options: Namespace) -> object:
    """Upsert the new fetch runs into the ledger."""
    return upsert_runs(
        *read_runs_and_pages(spark, options), _open_ledger(spark, options)
    )


@command(
    *FETCH_OPTIONS,
    *_LEDGER_OPTIONS,
    required_option("--topic", "the folder for change events"),
    required_option("--alerts", "the folder for the alerts and their checkpoint"),
    *CHAT_OPTIONS,
)
def hourly(spark: SparkSession, options: Namespace) -> object:
    """Upsert the new fetch runs, publish each change, and alert on it."""
    alerts = TradeAlerts(spark, options.alerts, build_chat_delivery(options))
    return run_hourly(
        *read_runs_and_pages(spark, options),
        _open_ledger(spark, options),
        options.topic,
        alerts,
    )


@command(
    required_option("--files", "JSON-lines history files"),
    *_LEDGER_OPTIONS,
    _REJECTED_OPTION,
)
def backfill(spark: SparkSession, options: Namespace) -> object:
    """Backfill missing ledger orders from archived history files."""
    lines = read_json_lines(spark, options.files)
    return backfill_ledger(
        lines, _open_ledger(spark, options), Table(spark, options.refused)
    )


@command(
    option(
        "--old",
        "a Parquet dump of the trade table; without it every row is a snapshot read",
    ),
    required_option("--new", "a later dump"),
    required_option("--to", "a new folder for the events"),
)
def diff(spark: SparkSession, options: Namespace) -> None:
    """Diff two snapshots of the trade table and write the change events as JSON lines."""
    reader = spark.read.schema(LEDGER_TRADE)
    old_snapshot = reader.parquet(options.old) if options.old else None
    write_diff(old_snapshot, reader.parquet(options.new), options.to)


@command(
    required_option("--files", "CSV files of comment and label"),
    _REVIEWS_OPTION,
    _REJECTED_OPTION,
    option("--export", "a new folder for the prepared rows as CSV"),
)
def load_reviews(spark: SparkSession, options: Namespace) -> object:
    """Load uploaded comments as new reviews."""
    records = read_csv_records(spark, options.files)
    reviews = Table(spark, options.reviews)
    rejected = Table(spark, options.refused)
    return load_uploads(records, reviews, rejected, options.export)


@command(
    required_option("--files", "CSV files of whole reviews"),
    _REVIEWS_OPTION,
    _REJECTED_OPTION,
)
def copy_reviews(spark: SparkSession, options: Namespace) -> object:
    """Bulk-load prepared reviews, loading each file atomically."""
    records = read_csv_records(spark, options.files)
    return bulk_copy(
        records, Table(spark, options.reviews), Table(spark, options.refused)
    )


@command(_REVIEWS_OPTION, required_option("--model", "a new folder for the model"))
def train_sentiment(spark: SparkSession, options: Namespace) -> None:
    """Train the sentiment model on the labelled reviews."""
    model = SentimentModel.train(Table(spark, options.reviews).read())
    model.save(Location(spark, options.model))


def _open_ledger(spark: SparkSession, options: Namespace) -> Table:
    ledger = ledger_table(spark, options.ledger)
    if options.start_from:
        create_ledger(
            spark.read.schema(LEDGER_TRADE).parquet(options.start_from), ledger
        )
    return ledger


COMMANDS = (hourly, upsert, backfill, diff, load_reviews, copy_reviews, train_sentiment)
