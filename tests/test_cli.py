"""Tests for the CLI subcommands, invoked as a scheduler would run them."""

import json
import re
from pathlib import Path

import pytest

from peerlake.cli import build_parser, main
from peerlake.cli.commands import CHAT_URL_VARIABLE, build_chat_delivery
from peerlake.operators.checks import DataQualityError
from peerlake.queries import all_queries
from peerlake.sources.releases import PublishTarget
from peerlake.sources.table import Table
from peerlake.streaming.alerts import TradeAlerts
from peerlake.streaming.replicas import LedgerReplica
from tests.support import rows
from tests.support.compare import values

FETCH_ARGS = "--runs @/fetch_runs.parquet --pages @/fetch_pages.parquet"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands @ to the input directory and returns captured stdout."""
    rows.write_tables(
        tmp_path,
        fetch_runs=[rows.fetch_run(1)],
        fetch_pages=[
            rows.page(1, rows.trade("a"), rows.trade("b", "PENDING", adv_no=None))
        ],
        trade_ledger=[rows.ledger_trade("a", "TRADING"), rows.ledger_trade("old")],
        review_changes=[rows.change_event(1, "c", rows.review("new", "awful", None))],
    )

    def run_command(command: str) -> str:
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_batch_pipeline_runs_stage_by_stage(spark, tmp_path, run):
    run(f"land {FETCH_ARGS} --landing @/lake/_landing")
    run("bronze --landing @/lake/_landing --bronze @/lake/bronze --cleanup processed")
    report = run(
        "silver --bronze @/lake/bronze --silver @/lake/silver --day 2025-01-10"
    )
    run("gold --silver @/lake/silver --gold @/lake/gold --fact daily --publish @/out")
    run(f"daily {FETCH_ARGS} --lake @/lake --publish @/out")

    published = PublishTarget(spark, tmp_path / "out").read()
    assert "inserted=2" in report
    assert values(
        published["fact_trades_daily"], "completed_orders", "total_orders"
    ) == [(1, 2)]
    assert values(published["fact_trades"], "order_number") == ["a", "b"]
    assert "usdt" in run("report dashboard --lake @/lake")
    assert run("compact @/lake/silver").strip() == ""
    with pytest.raises(DataQualityError, match="adv_no"):
        run("check @/lake/silver --unique order_number --not-null asset adv_no")


def test_standalone_bronze_rejects_delete_cleanup_mode(run):
    with pytest.raises(ValueError, match="processed"):
        run("bronze --landing @/lake/_landing --bronze @/lake/bronze --cleanup delete")


def test_load_reviews_rejects_malformed_records_and_loads_incrementally(
    spark, tmp_path, run
):
    # Synthetic files with unescaped quotes and a truncated last record.
    files = {
        "x/u.csv": 'one,POS\nsay "hi" there,POS\n"a"b,NEG\nok,"PO',
        "y/u.csv": "two,NEG\n",
    }
    load_command = (
        "load-reviews --files @/up/*/*.csv --reviews @/reviews --refused @/refused"
    )

    def write_upload(name: str, text: str) -> None:
        (tmp_path / "up" / name).parent.mkdir(parents=True)
        (tmp_path / "up" / name).write_text("comment,label\n" + text)

    for name, text in files.items():
        write_upload(name, text)
    assert "inserted=2, refused=3" in run(load_command)
    write_upload("a/early.csv", "three,POS\nthree,POS\n")
    assert "inserted=2, refused=3" in run(load_command)

    reviews_df = Table(spark, tmp_path / "reviews").read()
    assert values(reviews_df, "review") == ["one", "three", "three", "two"]


def test_copy_reviews_rejects_entire_file_with_malformed_record(spark, tmp_path, run):
    # Synthetic records: one valid, one with unescaped quotes and one truncated.
    for name, last_fields in {
        "a": "good,,,POS",
        "b": 'say "hi",,,POS',
        "c": 'good,,,"PO',
    }.items():
        (input_dir := tmp_path / "in" / name).mkdir(parents=True)
        (input_dir / "dump.csv").write_text(
            f"head\n{name}1,,,,,,,,\n{name}2,,,,,{last_fields}"
        )

    report = run("copy-reviews --files @/in/* --reviews @/reviews --refused @/refused")

    assert "inserted=2, refused=2" in report
    assert values(Table(spark, tmp_path / "reviews").read(), "review_id") == [
        "a1",
        "a2",
    ]


def test_replica_applies_cdc_events_from_hourly_job(spark, tmp_path, run):
    snapshot = "@/trade_ledger.parquet"
    run(
        f"hourly {FETCH_ARGS} --ledger @/ledger --start-from {snapshot} --topic @/topic --alerts @/alerts"
    )
    run(
        f"stream ledger-replica --topic @/topic --format json --folder @/copy --snapshot {snapshot}"
    )

    expected = [("a", "COMPLETED"), ("b", "PENDING"), ("old", "COMPLETED")]
    for table in (
        Table(spark, tmp_path / "ledger"),
        LedgerReplica(spark, tmp_path / "copy"),
    ):
        assert values(table.read(), "order_number", "order_status") == expected
    assert values(TradeAlerts(spark, tmp_path / "alerts").read(), "op") == ["c", "u"]


def test_history_files_are_backfilled(tmp_path, run):
    (tmp_path / "old.jsonl").write_text(json.dumps(rows.trade("z")) + "\n{\n")

    report = run("backfill --files @/old.jsonl --ledger @/ledger --refused @/refused")

    assert "inserted=1, skipped=0, failed=1" in report


def test_review_alerts_use_model_trained_on_uploaded_reviews(spark, tmp_path, run):
    (tmp_path / "upload.csv").write_text("comment,label\nawful,NEG\nlovely,POS\n")

    run("load-reviews --files @/upload.csv --reviews @/reviews --refused @/refused")
    run("train-sentiment --reviews @/reviews --model @/model")
    run(
        "stream review-alerts --topic @/review_changes.parquet --folder @/job --model @/model"
    )

    assert values(Table(spark, tmp_path / "job/result").read(), "review_id") == ["new"]


def test_queries_exports_and_extracts(spark, tmp_path, run):
    date_args = "--start 2025-01-10 --end 2025-01-10"
    export_path = run(
        f"export --pages @/fetch_pages.parquet {date_args} --format parquet --to @/exports"
    )
    run("extract --source @/trade_ledger.parquet --name extracted --folder @/extracted")
    run("history --pages @/fetch_pages.parquet --since 2025-01-10T12:00 --to @/since")
    run("diff --new @/trade_ledger.parquet --to @/events")

    assert values(spark.read.json(str(tmp_path / "events")), "op") == ["r", "r"]
    assert "USDT" in run("query top_assets --data @")
    assert spark.read.parquet(export_path.strip()).count() == 2
    assert spark.read.parquet(str(tmp_path / "since")).count() == 2
    assert spark.table("extracted").count() == 2


def test_chat_delivery_requires_webhook_url(monkeypatch):
    options = build_parser().parse_args(
        ["redeliver", "--folder", "alerts", "--chat-id", "desk"]
    )
    monkeypatch.delenv(CHAT_URL_VARIABLE, raising=False)

    with pytest.raises(ValueError, match=CHAT_URL_VARIABLE):
        build_chat_delivery(options)

    # Dummy URL for testing.
    monkeypatch.setenv(CHAT_URL_VARIABLE, "https://chat.invalid/send")
    assert build_chat_delivery(options).sender.chat_id == "desk"


def test_documentation_lists_every_query():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")

    assert set(re.findall(r"^\| `(\w+)`", docs, re.MULTILINE)) >= all_queries().keys()
