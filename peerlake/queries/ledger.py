"""Queries that load the relational trade table and extract data from it."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.clock import LOCAL_ZONE, SECOND_MS, local_date, format_month
from peerlake.functions.ranges import RANGE_MODES
from peerlake.functions.trades import parse_ledger_numbers
from peerlake.operators.frames import union_all
from peerlake.plans import history, upsert
from peerlake.plans.hourly_run import run_hourly
from peerlake.plans.ingest import extract_fetched_trades
from peerlake.plans.ledger import (
    backfill_ledger,
    create_ledger,
    ledger_table,
    overwrite_statuses,
)
from peerlake.plans.snapshot_diff import read_diff, write_diff
from peerlake.queries import _inputs as inputs
from peerlake.runtime import new_work_folder
from peerlake.schemas import TRADE_COLUMNS
from peerlake.sources.exports import EXPORT_FORMATS, read_export
from peerlake.sources.inputs import input_path, read_input
from peerlake.sources.relational import RelationalSource, save_catalog_table
from peerlake.sources.table import Table
from peerlake.streaming.alerts import TradeAlerts


def ingest_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetch runs into the ledger, updating only the status of existing orders.

    Runs are applied in start-time order, and trades that violate a constraint are rejected. Returns
    the ledger, where origin and status_changes record what happened to each row.
    """
    ledger = _create_stored_ledger(spark, data_dir)
    upsert.upsert_runs(*inputs.read_runs_and_pages(spark, data_dir), ledger)
    return ledger.read().select(*TRADE_COLUMNS, "origin", "status_changes")


def upsert_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades that an upsert would insert, update, skip and reject per fetch run.

    Each trade is classified against the ledger state after the preceding runs. Nothing is written,
    so this also serves as a dry run.
    """
    runs, pages = inputs.read_runs_and_pages(spark, data_dir)
    classified = upsert.classify_trades(
        extract_fetched_trades(runs, pages), inputs.ledger(spark, data_dir)
    )
    return upsert.build_run_report(runs, classified)


def hourly_change_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job end to end, and return the alert for each resulting change.

    Returns one row per insert or status update. An alert shows the stored row, not the fetched one;
    trades that change nothing produce no alert.
    """
    work_dir = new_work_folder(spark, "hourly")
    alerts = TradeAlerts(spark, f"{work_dir}/alerts")
    runs, pages = inputs.read_runs_and_pages(spark, data_dir)
    run_hourly(
        runs, pages, _create_stored_ledger(spark, data_dir), f"{work_dir}/topic", alerts
    )
    return alerts.read().select(
        "run_id", "order_number", "op", "old_status", "order_status", "message"
    )


def status_overwrite_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed rows into the ledger, using last-write-wins for the order status.

    Unlike in silver, a status can regress. A new order keeps the other values of its first valid
    row, and `writes` counts its valid rows.
    """
    ledger = _create_stored_ledger(spark, data_dir)
    overwrite_statuses(inputs.read_landed_trades(spark, data_dir), ledger)
    return ledger.read().select(*TRADE_COLUMNS, "writes")


def trade_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ledger from the archive, inserting only missing orders.

    line_id identifies the source line of each inserted order. Existing orders are never updated.
    """
    ledger = _create_stored_ledger(spark, data_dir)
    failures = Table(spark, new_work_folder(spark, "failures"))
    backfill_ledger(read_input(spark, data_dir, "trade_archive"), ledger, failures)
    return ledger.read().select(*TRADE_COLUMNS, "line_id")


def snapshot_diff_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the change events from diffing the ledger against the latest landed orders.

    This replaces log-based CDC when no database log is available. Returns one row per order that
    differs; changed_columns lists the columns that an update changed.
    """
    latest = history.get_latest_orders(
        inputs.read_landed_trades(spark, data_dir).dropna(subset="order_number")
    )
    events_dir = new_work_folder(spark, "events")
    write_diff(
        inputs.ledger(spark, data_dir),
        latest.withColumns(parse_ledger_numbers()),
        events_dir,
    )
    return read_diff(spark, events_dir).select(
        F.coalesce("after.order_number", "before.order_number").alias("order_number"),
        "op",
        "changed_columns",
        F.col("before.order_status").alias("before_status"),
        F.col("after.order_status").alias("after_status"),
        F.col("before.amount").alias("before_amount"),
        F.col("after.amount").alias("after_amount"),
    )


def ledger_extract_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract completed trades to a catalog table partitioned by month, refresh it, and return it.

    Analysts can then query the trades without adding load to the database. The second write shows
    that a refresh overwrites the rows rather than appending to them.
    """
    source = RelationalSource(
        input_path(data_dir, "trade_ledger"),
        query="SELECT * FROM {table} WHERE order_status = 'COMPLETED'",
    )
    month = format_month(local_date(F.col("create_time")))
    table_name = f"completed_trades_{uuid.uuid4().hex[:12]}"
    extract_dir = new_work_folder(spark, "extract")
    for _ in range(2):
        trades = source.read(spark).withColumn("trade_month", month)
        save_catalog_table(
            trades,
            table_name,
            f"{extract_dir}/completed_trades",
            "overwrite",
            ["trade_month"],
        )
    return spark.table(table_name)


def calendar_range_trades(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = datetime(2025, 2, 19, 10, tzinfo=LOCAL_ZONE),
    start_date: str = "2024-12-15",
    end_date: str = "2025-01-14",
) -> DataFrame:
    """Return the ledger's trades within the date range of each calendar mode.

    Ranges are relative to `clock`, except for the custom mode, which uses `start_date` and
    `end_date`. A trade can appear under several modes.
    """
    ranges = history.resolve_ranges(spark, RANGE_MODES, clock, start_date, end_date)
    return history.filter_trades_by_ranges(
        inputs.ledger(spark, data_dir), ranges
    ).select(
        "range_mode",
        "order_number",
        "create_time",
        "trade_type",
        "asset",
        "amount",
        "order_status",
    )


def open_range_extract(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 2, 25, tzinfo=LOCAL_ZONE),
) -> DataFrame:
    """Extract fetched trades for open-ended ranges: since `moment`, until `moment`, and unbounded.

    Returns one row per range and order, using the last version fetched within that range. Unlike
    export ranges, these have no length limit.
    """
    boundary_ms = round(moment.timestamp() * SECOND_MS)
    ranges = {
        "since": (boundary_ms, None),
        "until": (None, boundary_ms),
        "all": (None, None),
    }
    return history.get_fetched_in_ranges(
        read_input(spark, data_dir, "fetch_pages"), ranges
    )


def trade_history_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each landed order, sorted chronologically.

    `position` is the 1-based row number. Unlike silver, this shows an order's latest status, not
    its highest-priority one.
    """
    return history.build_sorted_history(inputs.read_landed_trades(spark, data_dir))


def export_trade_range(
    spark: SparkSession,
    data_dir: str,
    start_date: str = "2025-01-29",
    end_date: str = "2025-02-28",
) -> DataFrame:
    """Export the fetched trades in a date range to every format, and read the exports back.

    Returns one row per format and order, to show that values round-trip unchanged. The exception
    is CSV, which cannot distinguish an empty string from null.
    """
    pages = read_input(spark, data_dir, "fetch_pages")
    export_dir = new_work_folder(spark, "exports")
    paths = history.export_range(
        pages, start_date, end_date, EXPORT_FORMATS, export_dir
    )
    return union_all(
        read_export(spark, path, file_format).select(
            F.lit(file_format).alias("file_format"), "*"
        )
        for file_format, path in paths.items()
    )


def _create_stored_ledger(spark: SparkSession, data_dir: str) -> Table:
    ledger = ledger_table(spark, new_work_folder(spark, "ledger"))
    create_ledger(inputs.ledger(spark, data_dir), ledger)
    return ledger
