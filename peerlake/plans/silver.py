"""Silver layer: one typed row per order, with the highest-priority status seen so far."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.clock import (
    DATE_PARTITION_COLUMNS,
    date_partition_columns,
    local_date,
    local_time,
)
from peerlake.functions.statuses import PRIORITIES, status_priority
from peerlake.functions.trades import net_volume, normalize_silver_columns
from peerlake.operators.derived import build_progress_metadata, get_processed_version
from peerlake.operators.merge import MergeCounts, MergeRule, greater_in, merge_into
from peerlake.operators.ranking import first_per_key
from peerlake.sources.table import Snapshot, Table

logger = logging.getLogger(__name__)

SILVER_COLUMNS = (
    "order_number",
    "adv_no",
    "trade_type",
    "asset",
    "fiat",
    "fiat_symbol",
    "amount",
    "total_price",
    "unit_price",
    "order_status",
    "trade_time",
    "trade_date",
    "commission",
    "total_vnd",
    "net_volume",
    "counter_part_nick_name",
    "advertisement_role",
    *DATE_PARTITION_COLUMNS,
    "status_priority",
)

# Update all columns of an existing order, but only if the new status has strictly higher priority.
UPDATE_ON_STATUS_ADVANCE = MergeRule(
    ["order_number"], update_when=greater_in("status_priority")
)


@dataclass(frozen=True)
class SilverReport:
    """Counts of bronze rows read, rows quarantined for a null key, and merge results."""

    rows_read: int = 0
    keyless_rows: int = 0
    merged: MergeCounts = MergeCounts()

    @property
    def rows(self) -> int:
        """The number of orders inserted or updated."""
        return self.merged.inserted + self.merged.updated


def silver_table(spark: SparkSession, path: object) -> Table:
    """Return the silver table at `path`."""
    return Table(spark, path, DATE_PARTITION_COLUMNS)


def null_key_quarantine_table(silver: Table) -> Table:
    """Return the quarantine table for bronze rows with a null order_number."""
    return Table(silver.spark, silver.location / "_keyless")


def with_silver_types(trades: DataFrame) -> DataFrame:
    """Cast and normalize string-typed trades row by row, adding local time and derived measures.

    total_vnd is total_price in the order's own fiat currency; no conversion is applied.
    """
    create_time = F.col("create_time")
    time_columns = {
        "trade_time": local_time(create_time),
        "trade_date": local_date(create_time),
    }
    derived_columns = {"total_vnd": F.col("total_price"), "net_volume": net_volume()}
    typed_df = trades.withColumns(normalize_silver_columns() | time_columns)
    return typed_df.withColumns(
        derived_columns | date_partition_columns(F.col("trade_date"))
    )


def build_silver_orders(
    raw_df: DataFrame, priorities: Mapping[str, int] = PRIORITIES
) -> DataFrame:
    """Deduplicate landing or bronze rows by order and convert them to the silver schema.

    Keeps the row with the highest status priority, breaking ties by earliest batch, then lowest
    run_id. Rows that did not come from a fetch run (null run_id) sort first within a batch.
    Deduplication runs before casting because it discards most rows.
    """
    keyed_df = raw_df.where(F.col("order_number").isNotNull())
    prioritized_df = keyed_df.withColumn(
        "status_priority", status_priority(F.col("order_status"), priorities)
    )
    arrival_columns = [
        name for name in ("batch_id", "run_id") if name in raw_df.columns
    ]
    deduped_df = first_per_key(
        prioritized_df, ["order_number"], [F.desc("status_priority"), *arrival_columns]
    )
    return with_silver_types(deduped_df).select(*SILVER_COLUMNS)


def merge_silver(
    raw_df: DataFrame,
    silver: Table,
    commit_metadata: Mapping[str, object] | None = None,
    priorities: Mapping[str, int] = PRIORITIES,
    log: Table | None = None,
) -> MergeCounts:
    """Upsert landing or bronze rows into silver, creating the table if needed. See `merge_into`."""
    counts = merge_into(
        silver,
        build_silver_orders(raw_df, priorities),
        UPDATE_ON_STATUS_ADVANCE,
        commit_metadata,
        log=log,
    )
    logger.info("merged into %s: %s", silver.location, counts)
    return counts


def get_day_folders(bronze: Snapshot, trade_date: date) -> list[str]:
    """Return the bronze partition folders for a trade date."""
    return bronze.folders_of(
        {f"year={trade_date.year}/month={trade_date.month}/day={trade_date.day}"}
    )


def load_silver(
    bronze: Table,
    silver: Table,
    trade_date: date | None = None,
    priorities: Mapping[str, int] = PRIORITIES,
) -> SilverReport:
    """Incrementally merge unprocessed bronze rows into silver. The first run loads all rows.

    If `trade_date` is set, read and merge only that date's entire partition instead. `priorities`
    ranks the statuses and must be the same for every load of a table.
    """
    source = bronze.snapshot()
    if trade_date:
        folders = get_day_folders(source, trade_date)
    else:
        folders = source.folders_added_since(
            get_processed_version(silver.snapshot(), source)
        )
    if not folders:
        logger.warning("%s has no rows for silver", bronze.location)
        return SilverReport()

    bronze_df = source.read(folders)
    rows_read, rows_with_key = bronze_df.agg(
        F.count("*"), F.count("order_number")
    ).first()
    if rows_with_key < rows_read:
        _quarantine_rows(
            bronze_df.where(F.col("order_number").isNull()),
            null_key_quarantine_table(silver),
        )
    logger.info(
        "silver read %d rows, %d without a key", rows_read, rows_read - rows_with_key
    )
    merge_counts = merge_silver(
        bronze_df,
        silver,
        None if trade_date else build_progress_metadata(source),
        priorities,
    )
    return SilverReport(rows_read, rows_read - rows_with_key, merge_counts)


def _quarantine_rows(df: DataFrame, table: Table) -> None:
    table.append(df.subtract(table.read()) if table.exists() else df)
