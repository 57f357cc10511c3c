"""Queries that load the landing, bronze and silver layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.clock import resolve_day
from peerlake.operators.frames import union_all
from peerlake.operators.merge import plan_merge_actions
from peerlake.plans import bronze, silver
from peerlake.plans.archive import to_silver_schema
from peerlake.plans.ingest import ingest
from peerlake.queries import _inputs as inputs
from peerlake.runtime import new_work_folder, run_concurrently
from peerlake.schemas import TRADE_COLUMNS
from peerlake.sources.inputs import read_input
from peerlake.sources.table import Table
from peerlake.streaming.landing import BronzeIngestion

_LINEAGE_COLUMNS = ("run_id", "landed_type")


def ingest_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each fetch run's trades to the landing zone as one batch, and return the landed rows.

    The exchange returns more than a run requests, so each run filters trades to its own calendar
    range and deduplicates orders, keeping the last copy read. Returns one row per run and order.
    """
    landing = inputs.create_lake(spark).landing
    ingest(*inputs.read_runs_and_pages(spark, data_dir), landing)
    return landing.read().select("run_id", "batch_id", *TRADE_COLUMNS)


def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landing batch into bronze, and return the bronze rows.

    Bronze is the raw layer that downstream layers can be rebuilt from: only exact duplicates are
    dropped, and an order has a row for every batch that it appears in.
    """
    lake = inputs.create_lake(spark)
    inputs.write_landing_batches(lake, inputs.read_landed_trades(spark, data_dir))
    bronze.load_bronze(lake.landing, lake.bronze)
    return lake.bronze_rows().drop(*_LINEAGE_COLUMNS)


def bronze_backlog_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a backlog of overlapping batches in one run, deduplicating to one row per order.

    This keeps bronze small after an outage. landing_rows is the number of source rows that each
    retained row represents.
    """
    lake = inputs.create_lake(spark)
    inputs.write_landing_batches(lake, inputs.read_landed_trades(spark, data_dir))
    bronze.load_bronze(lake.landing, lake.bronze, one_row_per_order=True)
    empty_df = bronze.backlog_rows(lake.landing.read([]))
    return (lake.bronze.read() if lake.bronze.exists() else empty_df).drop(
        *_LINEAGE_COLUMNS
    )


def landing_retire(
    spark: SparkSession, data_dir: str, cutover: str = inputs.CUTOVER
) -> DataFrame:
    """Archive loaded batches while new ones arrive, and count each batch's rows by location.

    Batches from `cutover` onward arrive between the load and the cleanup, and must stay in landing.
    Returns one row per batch.
    """
    lake = inputs.create_lake(spark)
    initial_batches, new_batches = inputs.split_landed_trades(spark, data_dir, cutover)
    inputs.write_landing_batches(lake, initial_batches)
    bronze.load_bronze(lake.landing, lake.bronze)
    inputs.write_landing_batches(lake, new_batches)
    bronze.clean_up_landing(lake.landing, lake.bronze, "processed")

    datasets = {
        "landing_rows": lake.landing.read(),
        "processed_rows": lake.landing.processed.read(),
        "bronze_rows": lake.bronze_rows(),
    }
    tagged = [
        df.select("batch_id", F.lit(name).alias("place"))
        for name, df in datasets.items()
    ]
    counts = [F.count_if(F.col("place") == name).alias(name) for name in datasets]
    return union_all(tagged).groupBy("batch_id").agg(*counts)


def landing_to_bronze_stream(
    spark: SparkSession, data_dir: str, cutover: str = inputs.CUTOVER
) -> DataFrame:
    """Stream the landing directories into bronze, stopping and restarting at the cutover.

    The checkpoint tracks processed files, so they do not have to be deleted to prevent duplicate
    loads. Returns the same rows as `bronze_append`.
    """
    lake = inputs.create_lake(spark)
    ingestion = BronzeIngestion(spark, lake.bronze.location)
    for batches in inputs.split_landed_trades(spark, data_dir, cutover):
        inputs.write_landing_batches(lake, batches)
        bronze_rows = ingestion.run(lake.landing.read_stream())
    return bronze_rows.drop(*_LINEAGE_COLUMNS)


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver from all of bronze, and return the silver orders.

    Returns one typed row per order, from the earliest batch with its highest-priority status. Rows
    without an order_number are quarantined.
    """
    lake = inputs.create_lake(spark)
    landed = inputs.read_landed_trades(spark, data_dir)
    lake.bronze.append(bronze.bronze_rows(landed))
    silver.load_silver(lake.bronze, lake.silver)
    return lake.orders()


def silver_merge(
    spark: SparkSession, data_dir: str, cutover: str = inputs.CUTOVER
) -> DataFrame:
    """Build silver from pre-cutover batches, merge in the rest, and show each order's merge action.

    An order is inserted, updated (its status advanced), kept (it reappeared without advancing) or
    untouched. The result equals a full backfill, but the merge only processes the new batches.
    """
    table = inputs.create_lake(spark).silver
    initial_batches, new_batches = inputs.split_landed_trades(spark, data_dir, cutover)
    silver.merge_silver(initial_batches, table)
    action_log = Table(spark, new_work_folder(spark, "actions"))
    silver.merge_silver(new_batches, table, log=action_log)
    return _with_action(table.read(), action_log.read())


def silver_day_refresh(
    spark: SparkSession,
    data_dir: str,
    day: str = "2025-01-30",
    cutover: str = inputs.CUTOVER,
) -> DataFrame:
    """Build silver from pre-cutover batches, then refresh one trade date from all of bronze.

    Use this to repair or backfill a single day. Returns the whole table, with merge actions as in
    `silver_merge`.
    """
    trade_date = resolve_day(day)
    lake = inputs.create_lake(spark)
    initial_batches, _ = inputs.split_landed_trades(spark, data_dir, cutover)
    run_concurrently(
        spark,
        lambda: silver.merge_silver(initial_batches, lake.silver),
        lambda: lake.bronze.append(
            bronze.bronze_rows(inputs.read_landed_trades(spark, data_dir))
        ),
    )
    silver_before = lake.silver.read()
    silver.load_silver(lake.bronze, lake.silver, trade_date)
    bronze_snapshot = lake.bronze.snapshot()
    day_rows = bronze_snapshot.read(silver.get_day_folders(bronze_snapshot, trade_date))
    actions = plan_merge_actions(
        silver_before,
        silver.build_silver_orders(day_rows),
        silver.UPDATE_ON_STATUS_ADVANCE,
    )
    return _with_action(lake.silver.read(), actions).select(
        "order_number",
        "trade_date",
        "order_status",
        "status_priority",
        "amount",
        "total_price",
        "net_volume",
        "action",
    )


def silver_layout_variants(
    spark: SparkSession, data_dir: str, run_date: date = date(2025, 3, 1)
) -> DataFrame:
    """Normalize archived history lines with varying field names to the silver schema.

    Returns one row per line that is a JSON object; orders are not deduplicated. A line without any
    time field defaults to `run_date`.
    """
    return to_silver_schema(
        read_input(spark, data_dir, "trade_archive"), run_date
    ).select(
        "line_id",
        "order_number",
        "adv_no",
        "trade_type",
        "asset",
        "fiat",
        "amount",
        "total_price",
        "unit_price",
        "commission",
        "net_volume",
        "order_status",
        "trade_time",
        "trade_date",
    )


def _with_action(orders: DataFrame, actions: DataFrame) -> DataFrame:
    return orders.join(actions, "order_number", "left").fillna({"action": "untouched"})
