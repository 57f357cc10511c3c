"""Tests for ledger and review table loads: reports, retries and failure recovery."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from peerlake.plans import review_loads
from peerlake.plans.hourly_run import run_hourly
from peerlake.plans.ledger import (
    BackfillReport,
    LedgerValidation,
    ValidationReport,
    backfill_ledger,
    create_ledger,
    ledger_table,
)
from peerlake.plans.review_loads import LoadReport
from peerlake.plans.snapshot_diff import build_diff_events
from peerlake.plans.upsert import journal_table, upsert_runs
from peerlake.schemas import REVIEW, REVIEW_COLUMNS
from peerlake.sources.exports import read_export
from peerlake.sources.table import Table
from peerlake.streaming.alerts import TradeAlerts
from peerlake.streaming.replicas import LedgerReplica
from tests.support import rows
from tests.support.compare import assert_same_rows, values
from tests.support.stops import Stopped


@pytest.fixture
def ledger(spark, tmp_path):
    table = ledger_table(spark, tmp_path / "ledger")
    create_ledger(
        rows.input_frame(spark, "trade_ledger", rows.ledger_trade("a", "PENDING")),
        table,
    )
    return table


@pytest.fixture
def fetched(spark):
    """Return two fetch runs and their pages; the run with the higher ID started first."""
    runs = [
        rows.fetch_run(2, "2025-01-10 10:00"),
        rows.fetch_run(1, "2025-01-10 11:00"),
    ]
    pages = [
        rows.page(
            2, rows.trade("a", "PENDING"), rows.trade("b", "TRADING", amount="5")
        ),
        rows.page(1, rows.trade("b", "CANCELLED"), rows.trade("a", amount="-1")),
    ]
    return (
        rows.input_frame(spark, "fetch_runs", *runs),
        rows.input_frame(spark, "fetch_pages", *pages),
    )


def test_upsert_runs_is_incremental_and_idempotent(ledger, fetched):
    runs, pages = fetched

    first_counts = upsert_runs(runs.where("run_id = 2"), pages, ledger)
    second_counts = upsert_runs(runs, pages, ledger)
    version = ledger.snapshot().version

    assert first_counts == {"inserted": 1, "updated": 0, "skipped": 1, "rejected": 0}
    assert second_counts == {"inserted": 0, "updated": 1, "skipped": 0, "rejected": 1}
    assert not any(upsert_runs(runs, pages, ledger).values())
    assert ledger.snapshot().version == version
    assert values(
        ledger.read(), "order_number", "order_status", "amount", "status_changes"
    ) == [
        ("a", "PENDING", 10, 0),
        ("b", "CANCELLED", 5, 1),
    ]
    rejected_df = journal_table(ledger).read().where("outcome = 'rejected'")
    assert values(rejected_df, "order_number", "broken_rules") == [
        ("a", "negative_number")
    ]


def test_hourly_job_scans_ledger_once(spark, tmp_path, fetched, folders_read):
    ledger = ledger_table(spark, tmp_path / "ledger")
    trades = [
        rows.ledger_trade("b", "PENDING", create_time=rows.local_ms("2025-01-05")),
        rows.ledger_trade("old", create_time=0),
    ]
    create_ledger(rows.input_frame(spark, "trade_ledger", *trades), ledger)
    alerts = TradeAlerts(spark, tmp_path / "alerts")

    run_hourly(*fetched, ledger, str(tmp_path / "topic"), alerts)

    assert sum("year=1970" in path for path in folders_read) == 1
    assert values(ledger.read(), "order_number", "day") == [
        ("a", 10),
        ("b", 5),
        ("old", 1),
    ]
    assert values(alerts.read(), "order_number", "op") == [
        ("a", "c"),
        ("b", "u"),
        ("b", "u"),
    ]


def test_hourly_job_alerts_exactly_once_when_any_step_fails(
    spark, tmp_path, ledger, fetched, stops
):
    alerts = TradeAlerts(spark, tmp_path / "alerts")
    topic = str(tmp_path / "topic")
    for table in (journal_table(ledger), ledger, alerts.result):
        stops.before_commit(table)
    stops.before(topic)

    while stops.planned:
        with pytest.raises((Stopped, StreamingQueryException)):
            run_hourly(*fetched, ledger, topic, alerts)
    run_hourly(*fetched, ledger, topic, alerts)

    assert values(
        alerts.read(), "op", "order_number", "old_status", "order_status"
    ) == [
        ("c", "b", None, "TRADING"),
        ("u", "b", "TRADING", "CANCELLED"),
    ]
    assert values(ledger.read(), "status_changes") == [0, 1]


def test_backfill_is_atomic_and_reports_invalid_lines(spark, tmp_path, ledger, stops):
    trades = [
        rows.trade("a"),
        rows.trade("b"),
        rows.trade("b"),
        rows.trade("c", trade_type="buy"),
    ]
    payloads = [*map(json.dumps, trades), "{"]
    lines = [{"line_id": n, "payload": payload} for n, payload in enumerate(payloads)]
    archive = rows.input_frame(spark, "trade_archive", *lines)
    failures = Table(spark, tmp_path / "failures")

    stops.before_commit(ledger)
    with pytest.raises(Stopped):
        backfill_ledger(archive, ledger, failures)
    assert ledger.read().count() == 1

    assert backfill_ledger(archive, ledger, failures) == BackfillReport(
        1, skipped=2, failed=2
    )
    assert values(failures.read(), "reason") == ["bad_trade_type", "not_json_object"]


def test_validation_writes_valid_and_quarantined_rows(spark, tmp_path):
    valid = rows.landed_trade("a", "PENDING", 1)
    invalid = rows.landed_trade(None, None, 1, amount="-1")
    validation = LedgerValidation(spark, tmp_path)

    report = validation.screen(
        rows.input_frame(spark, "trade_landing", valid, valid, invalid)
    )

    assert report == ValidationReport(valid=1, quarantined=1)
    assert values(validation.valid_rows(), "order_number") == ["a"]
    assert values(validation.quarantine(), "broken_rules") == [
        "missing_key,negative_number"
    ]


def test_applying_diff_events_to_old_snapshot_yields_new_snapshot(spark, tmp_path):
    unchanged = rows.ledger_trade("same")
    updated = rows.ledger_trade("changed", None, amount="0.00000001")
    old = [unchanged, rows.ledger_trade("changed"), rows.ledger_trade("gone")]
    new = [unchanged, updated, rows.ledger_trade("new", commission=None)]
    old, new = (
        rows.input_frame(spark, "trade_ledger", *snapshot) for snapshot in (old, new)
    )
    payloads = values(build_diff_events(old, new), "payload")
    messages = rows.input_frame(
        spark, "trade_changes", *map(rows.message, range(3), payloads)
    )

    replica = LedgerReplica(spark, tmp_path)
    replica.load(old)
    replica.store(replica.transform(messages), batch_id=0)

    assert len(payloads) == 3
    assert_same_rows(replica.read().drop("message_id"), new)


def test_diff_without_previous_snapshot_emits_read_events(spark):
    snapshot = rows.input_frame(
        spark, "trade_ledger", rows.ledger_trade("a", amount="0")
    )

    event = json.loads(build_diff_events(None, snapshot).first().payload)

    assert (event["op"], event["before"], event["after"]["amount"]) == (
        "r",
        None,
        "0.00000000",
    )
    assert Decimal(event["after"]["unit_price"]) == 25000


def test_upload_load_is_idempotent_with_quarantine_and_export(spark, tmp_path):
    records = [
        '"fine, ""really""",POS',
        '"fine, ""really""",POS',
        "one field",
        "x" * 1001 + ",NEG",
    ]
    lines = rows.input_frame(spark, "review_uploads", *rows.csv_lines(upload=records))
    table = Table(spark, tmp_path / "reviews")
    quarantine = Table(spark, tmp_path / "quarantine")
    export_path = str(tmp_path / "prepared")

    assert review_loads.load_uploads(
        lines, table, quarantine, export_path
    ) == LoadReport(2, refused=2)
    assert review_loads.load_uploads(lines, table, quarantine) == LoadReport(
        0, refused=2
    )

    assert values(quarantine.read(), "reason") == [
        "malformed_record",
        "review_too_long",
    ]
    assert len(set(values(table.read(), "review_id"))) == 2
    assert_same_rows(
        read_export(spark, export_path, "csv", REVIEW),
        table.read()[list(REVIEW_COLUMNS)],
    )


def test_bulk_copy_rejects_entire_file_on_invalid_record(spark, tmp_path, stops):
    csv_lines = rows.csv_lines(
        good=["r1,,,,,,,,"], bad=["r2,,,,,,,,", "r3,,,,,,maybe,,"]
    )
    lines = rows.input_frame(spark, "review_dumps", *csv_lines)
    table = Table(spark, tmp_path / "reviews")
    rejections = Table(spark, tmp_path / "refusals")

    stops.before_commit(table)
    with pytest.raises(Stopped):
        review_loads.bulk_copy(lines, table, rejections)
    assert not table.exists()

    assert review_loads.bulk_copy(lines, table, rejections) == LoadReport(
        inserted=1, refused=1
    )
    assert rejections.read().collect() == [("bad", 2, "bad_is_deleted", 1)]
