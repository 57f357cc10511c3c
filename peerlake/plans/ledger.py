"""Validation and loading for the ledger, the relational trade table.

The ledger has the fourteen trade attributes, is partitioned by trade year, month and day, and
includes four lineage columns:

- origin: `ledger` for rows from the initial load, otherwise `inserted`
- line_id: the archive line that the row was backfilled from
- status_changes: the number of updates made by fetch runs
- writes: the number of landing rows applied to the row, including those that changed nothing
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.clock import (
    DATE_PARTITION_COLUMNS,
    date_partition_columns,
    local_date,
)
from peerlake.functions.trades import (
    find_ledger_violations,
    parse_ledger_numbers_or_zero,
)
from peerlake.operators.frames import with_column_evaluated_once
from peerlake.operators.merge import (
    MergeCounts,
    MergeRule,
    ColumnMap,
    always,
    merge_into,
)
from peerlake.operators.ranking import first_per_key, hash_prefixed_keys
from peerlake.plans.archive import parse_archived_trades
from peerlake.runtime import cached
from peerlake.schemas import INTEGER, MISSING_NUMBER_SENTINEL, TRADE_COLUMNS
from peerlake.sources.table import Table

logger = logging.getLogger(__name__)

LANDING_NULL_VALUES = ("", MISSING_NUMBER_SENTINEL)


@dataclass(frozen=True)
class BackfillReport:
    """Counts of archive lines inserted, skipped and failed in a backfill."""

    inserted: int
    skipped: int
    failed: int


@dataclass(frozen=True)
class ValidationReport:
    """Counts of distinct rows that passed and failed ledger validation."""

    valid: int
    quarantined: int


def ledger_table(spark: SparkSession, path: object) -> Table:
    """Return the date-partitioned ledger table at `path`.

    Most changes affect recent orders, so an upsert rewrites only a few partitions.
    """
    return Table(spark, path, DATE_PARTITION_COLUMNS)


def to_ledger_schema(trades: DataFrame, **lineage: Column) -> DataFrame:
    """Convert trades with parsed numbers to the ledger schema; `lineage` overrides the defaults."""
    extra_columns = {
        **date_partition_columns(local_date(F.col("create_time"))),
        "origin": F.lit("inserted"),
        "line_id": F.lit(None).cast(INTEGER),
        "status_changes": F.lit(0).cast(INTEGER),
        "writes": F.lit(0).cast(INTEGER),
    } | lineage
    return trades.select(
        *TRADE_COLUMNS, *(expr.alias(name) for name, expr in extra_columns.items())
    )


def create_ledger(trades: DataFrame, ledger: Table) -> None:
    """Create the ledger from a copy of the relational table if it does not exist."""
    if not ledger.exists():
        ledger.append(to_ledger_schema(trades, origin=F.lit("ledger")))


def with_rule_violations(
    trades: DataFrame, null_values: Sequence[str] = ("",)
) -> DataFrame:
    """Add a broken_rules column to string-typed trades. It is empty for valid rows."""
    return with_column_evaluated_once(
        trades, "broken_rules", find_ledger_violations(null_values)
    )


def is_valid() -> Column:
    """Check whether broken_rules is empty."""
    return F.col("broken_rules") == ""


def upsert_statuses(
    trades: DataFrame,
    ledger: Table,
    order: Sequence[str],
    counters: Mapping[str, Column],
    null_values: Sequence[str] = ("",),
    marks: Mapping[str, object] | None = None,
    within: Collection[str] | None = None,
) -> MergeCounts:
    """Upsert valid string-typed trades, inserting new orders and updating existing orders' status.

    Each order's records are sequenced by the `order` columns and aggregated into one row with the
    first record's values and the last record's status. Each lineage column in `counters` is
    incremented by its aggregate over those records. `marks` and `within` are passed to `merge_into`.
    """
    attributes = [
        name for name in TRADE_COLUMNS if name not in ("order_number", "order_status")
    ]
    aggregated_df = trades.groupBy(hash_prefixed_keys("order_number")).agg(
        F.min_by(F.struct(*attributes), F.struct(*order)).alias("first"),
        F.max_by("order_status", F.struct(*order)).alias("order_status"),
        *(increment.alias(name) for name, increment in counters.items()),
    )
    typed_df = aggregated_df.select("*", "first.*").withColumns(
        parse_ledger_numbers_or_zero(null_values)
    )

    def build_updates(target: ColumnMap, source: ColumnMap) -> ColumnMap:
        updated_counters = {name: target[name] + source[name] for name in counters}
        return {"order_status": source["order_status"], **updated_counters}

    source_df = to_ledger_schema(typed_df, **{name: F.col(name) for name in counters})
    return merge_into(
        ledger,
        source_df,
        MergeRule(["order_number"], always, build_updates),
        marks,
        within,
    )


def overwrite_statuses(landing_df: DataFrame, ledger: Table) -> MergeCounts:
    """Upsert landing rows in batch order, so the latest row sets each order's status.

    Replaying the same rows leaves the trade attributes unchanged but increments `writes`.
    """
    valid_df = with_rule_violations(landing_df, LANDING_NULL_VALUES).where(is_valid())
    arrival_columns = [
        name for name in ("batch_id", "run_id") if name in landing_df.columns
    ]
    # Count duplicates once. The set holds at most one entry per batch and avoids a second shuffle.
    write_count = F.size(F.collect_set(F.concat_ws("/", *arrival_columns))).cast(
        INTEGER
    )
    counts = upsert_statuses(
        valid_df, ledger, arrival_columns, {"writes": write_count}, LANDING_NULL_VALUES
    )
    logger.info("overwrote statuses in %s: %s", ledger.location, counts)
    return counts


def backfill_ledger(
    lines: DataFrame, ledger: Table, quarantine: Table
) -> BackfillReport:
    """Insert orders missing from the ledger, using the first valid archive line for each.

    `quarantine` is overwritten with this load's malformed and invalid lines, each with a reason.
    """
    validated_df = with_rule_violations(parse_archived_trades(lines))
    reason = F.when(F.col("is_object"), F.col("broken_rules")).otherwise(
        "not_json_object"
    )
    with cached(
        validated_df.withColumn("payload", F.when(~is_valid(), F.col("payload")))
    ) as validated_df:
        total_count = validated_df.count()
        invalid_df = validated_df.where(~is_valid()).select(
            *lines.columns, reason.alias("reason")
        )
        failed_count = quarantine.overwrite(invalid_df).rows_written
        deduped_df = first_per_key(
            validated_df.where(is_valid()), ["order_number"], ["line_id"]
        )
        source_df = to_ledger_schema(
            deduped_df.withColumns(parse_ledger_numbers_or_zero()),
            line_id=F.col("line_id"),
        )
        inserted_count = merge_into(
            ledger, source_df, MergeRule(["order_number"])
        ).inserted
    report = BackfillReport(
        inserted_count, total_count - inserted_count - failed_count, failed_count
    )
    logger.info("backfilled %s: %s", ledger.location, report)
    return report


class LedgerValidation:
    """Splits landing rows into valid and quarantined rows using the ledger's constraints.

    Both are partitions of one table, so they are written in a single pass and committed atomically.
    """

    def __init__(self, spark: SparkSession, path: object):
        self.table = Table(spark, path, ["valid"])

    def screen(self, landing_df: DataFrame) -> ValidationReport:
        """Deduplicate and validate the rows, overwriting the previous results."""
        validated_df = with_rule_violations(
            landing_df.distinct(), LANDING_NULL_VALUES
        ).withColumn("valid", is_valid())
        snapshot = self.table.snapshot()
        total_count = snapshot.commit(
            validated_df, retire=snapshot.folders, rebalance=False
        ).rows_written
        quarantined_count = self.quarantine().count()
        report = ValidationReport(total_count - quarantined_count, quarantined_count)
        logger.info("screened into %s: %s", self.table.location, report)
        return report

    def valid_rows(self) -> DataFrame:
        """Return the rows that passed validation."""
        return self.table.read().where(F.col("valid")).drop("valid", "broken_rules")

    def quarantine(self) -> DataFrame:
        """Return the rows that failed validation, with their rule violations."""
        return self.table.read().where(~F.col("valid")).drop("valid")
