"""Upsert fetch runs into the ledger, writing and publishing only actual changes.

The outcome of each fetched trade is first committed to a write-ahead journal. The ledger and the
change topic then consume the journal, each tracking its own progress, so a job that fails between
the three steps neither loses nor duplicates a change. Only the first step scans the whole ledger:
the journal records each stored order's creation time, so later steps read only those partitions.
"""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlake.functions.clock import to_epoch_ms
from peerlake.functions.partitions import day_partition
from peerlake.operators.frames import create_literal_df, create_empty_df
from peerlake.operators.ordered import number_rows
from peerlake.plans.ingest import extract_fetched_trades
from peerlake.plans.ledger import (
    create_ledger,
    is_valid,
    upsert_statuses,
    with_rule_violations,
)
from peerlake.runtime import cached, work_scope
from peerlake.schemas import INTEGER, LEDGER_TRADE, TEXT, TRADE_COLUMNS, build_struct
from peerlake.sources.envelopes import CREATE, UPDATE, build_trade_payload
from peerlake.sources.files import Location
from peerlake.sources.table import Snapshot, Table
from peerlake.sources.topic import publish_segment

logger = logging.getLogger(__name__)

OUTCOMES = ("inserted", "updated", "skipped", "rejected")

_JOURNAL_VERSION_KEY = "journal_version"
# Number of log positions reserved for each journal version.
_POSITIONS_PER_VERSION = 2**40


def journal_table(ledger: Table) -> Table:
    """Return the journal table: every fetched trade with outcome, old_status and broken_rules."""
    return Table(ledger.spark, ledger.location / "_journal", ["run_id"])


def classify_trades(trades: DataFrame, existing_orders: DataFrame) -> DataFrame:
    """Add each fetched trade's upsert outcome in one pass, as if runs were applied in time order.

    A valid trade always sets the order's status, so each trade is compared with the order's
    previous valid trade, falling back to the stored status. An order has at most one trade per
    run, which bounds the window size.
    """
    state = F.struct("order_status")
    stored_create_time = F.col("create_time").alias("stored_create_time")
    stored_states = existing_orders.select(
        "order_number", stored_create_time, state.alias("_stored")
    )
    prior_runs = (
        Window.partitionBy("order_number")
        .orderBy("started_at", "run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_state = F.coalesce(
        F.last(F.when(is_valid(), state), ignorenulls=True).over(prior_runs), "_stored"
    )
    outcome = (
        F.when(~is_valid(), "rejected")
        .when(F.col("_met").isNull(), "inserted")
        .when(F.col("_met") != state, "updated")
        .otherwise("skipped")
    )
    joined = (
        with_rule_violations(trades)
        .join(stored_states, "order_number", "left")
        .withColumn("_met", prev_state)
    )
    return joined.select(
        *trades.columns,
        "broken_rules",
        "stored_create_time",
        F.col("_met.order_status").alias("old_status"),
        outcome.alias("outcome"),
    )


def build_run_report(runs: DataFrame, classified: DataFrame) -> DataFrame:
    """Count each run's fetched trades, in total and by outcome. Runs without trades get zeros."""
    outcome_counts = [
        F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES
    ]
    counts = classified.groupBy("run_id").agg(
        F.count("*").alias("fetched"), *outcome_counts
    )
    return runs.select("run_id").join(counts, "run_id", "left").fillna(0)


def upsert_runs(runs: DataFrame, pages: DataFrame, ledger: Table) -> dict[str, int]:
    """Upsert unprocessed runs into the ledger and return their trade counts by outcome.

    Rejected trades leave the ledger unchanged and can be looked up in the journal.
    """
    create_ledger(create_empty_df(ledger.spark, LEDGER_TRADE), ledger)
    journal = journal_table(ledger).snapshot()
    _apply_journal(journal, ledger)

    run_id_rows = zip(
        int(partition.removeprefix("run_id=")) for partition in journal.partitions
    )
    applied_runs = create_literal_df(
        ledger.spark, build_struct(run_id=INTEGER), run_id_rows
    )
    classified = create_empty_df(ledger.spark, build_struct(outcome=TEXT))
    with cached(
        extract_fetched_trades(runs.join(applied_runs, "run_id", "left_anti"), pages)
    ) as trades:
        if trades.count():
            existing_orders = ledger.read().join(trades, "order_number", "left_semi")
            journal = journal.commit(classify_trades(trades, existing_orders))
            classified = _read_added_rows(journal)
    _apply_journal(journal, ledger)

    counts = dict.fromkeys(OUTCOMES, 0) | dict(
        classified.groupBy("outcome").count().collect()
    )
    if counts["rejected"]:
        logger.warning(
            "rejected %d trades; see %s", counts["rejected"], journal.table.location
        )
    logger.info("upserted into %s: %s", ledger.location, counts)
    return counts


def publish_changes(ledger: Table, topic: Location) -> None:
    """Publish one JSON event to a file topic for each applied change not yet published."""
    topic.make_folder()
    for journal, segment in _iter_unpublished_snapshots(ledger, topic):
        first_position = journal.version * _POSITIONS_PER_VERSION
        changes = _filter_changes(_read_added_rows(journal))
        ledger_snapshot = ledger.snapshot()
        ledger_rows = ledger_snapshot.read(
            ledger_snapshot.folders_of(_get_affected_partitions(changes))
        )
        with work_scope():
            publish_segment(
                _build_change_messages(changes, ledger_rows, first_position), segment
            )


def _iter_unpublished_snapshots(
    ledger: Table, topic: Location
) -> Iterator[tuple[Snapshot, Location]]:
    published = set(topic.find("changes-*"))
    for version in range(1, _get_applied_version(ledger) + 1):
        if (name := f"changes-{version:010d}") not in published:
            yield journal_table(ledger).snapshot(version), topic / name


def _get_applied_version(ledger: Table) -> int:
    return ledger.snapshot().marks.get(_JOURNAL_VERSION_KEY, 0)


def _read_added_rows(journal: Snapshot) -> DataFrame:
    return journal.read(journal.folders_added_since(journal.version - 1))


def _filter_changes(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome").isin("inserted", "updated"))


def _get_affected_partitions(changes: DataFrame) -> set[str]:
    """Return the ledger partitions that contain the changed orders."""
    is_insert = F.col("outcome") == "inserted"
    create_time = F.when(is_insert, F.col("create_time")).otherwise(
        F.col("stored_create_time")
    )
    return {
        day
        for (day,) in changes.select(day_partition(create_time)).distinct().collect()
    }


def _apply_journal(journal: Snapshot, ledger: Table) -> None:
    applied_version = _get_applied_version(ledger)
    if applied_version < journal.version:
        changes = _filter_changes(
            journal.read(journal.folders_added_since(applied_version))
        )
        upsert_statuses(
            changes,
            ledger,
            order=["started_at", "run_id"],
            counters={"status_changes": F.count_if(F.col("outcome") == "updated")},
            marks={_JOURNAL_VERSION_KEY: journal.version},
            within=_get_affected_partitions(changes),
        )


def _build_change_messages(
    changes: DataFrame, ledger_rows: DataFrame, first_position: int
) -> DataFrame:
    """Build change topic messages from journal entries.

    An upsert only updates the status, so combining the stored row with an entry's status
    reconstructs that entry's after image.
    """
    entries = changes.select(
        "order_number", "run_id", "started_at", "outcome", "old_status", "order_status"
    ).join(ledger_rows.select(*TRADE_COLUMNS).drop("order_status"), "order_number")
    numbered = number_rows(
        entries, ["started_at", "run_id", "order_number"], "position"
    )
    position = F.col("position") + first_position
    is_update = F.col("outcome") == "updated"
    after_image = F.struct(*TRADE_COLUMNS)
    payload = build_trade_payload(
        op=F.when(is_update, UPDATE).otherwise(CREATE),
        before=F.when(
            is_update, after_image.withField("order_status", F.col("old_status"))
        ),
        after=after_image,
        source=F.struct(position.alias("lsn"), "run_id"),
        ts_ms=to_epoch_ms(F.col("started_at")),
    )
    return numbered.select(
        position.alias("message_id"),
        F.col("started_at").alias("arrived_at"),
        F.to_json(F.struct("order_number")).alias("message_key"),
        payload.alias("payload"),
    )
