"""Tests for the landing, bronze and silver layers: retries, cleanup and incremental reads."""

import json
import logging
from datetime import date

import pytest
from pyspark.sql import functions as F

from peerlake.operators.merge import MergeCounts
from peerlake.plans.archive import merge_archive
from peerlake.plans.bronze import load_bronze, clean_up_landing
from peerlake.plans.daily_run import Lake
from peerlake.plans.ingest import ingest
from peerlake.plans.silver import SilverReport, null_key_quarantine_table, load_silver
from peerlake.sources.landing import LandingZone
from peerlake.streaming.landing import BronzeIngestion
from tests.support import rows
from tests.support.compare import values
from tests.support.stops import Stopped

FIRST_BATCH = "2025-01-01T01-00-00"
SECOND_BATCH = "2025-01-02T01-00-00"


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path)


def land(zone, *trades):
    return zone.land(rows.input_frame(zone.spark, "trade_landing", *trades))


def test_ingestion_is_idempotent_and_reports_rejected_runs(spark, lake):
    runs = rows.input_frame(
        spark,
        "fetch_runs",
        rows.fetch_run(1),
        rows.fetch_run(2, "2025-01-11", fetch_mode="all"),
        rows.fetch_run(3, "2025-01-12", fetch_mode="custom", start_date="2025-01-01"),
        rows.fetch_run(4, "2025-03-01"),
    )
    pages = [rows.page(run_id, rows.trade("a", amount=None)) for run_id in (1, 2, 3, 4)]

    for _ in range(2):
        report = ingest(
            runs, rows.input_frame(spark, "fetch_pages", *pages), lake.landing
        )

    assert report.refused_runs == {2: "unsupported_mode", 3: "bad_date"}
    assert lake.landing.batch_ids() == ["2025-01-10T10-00-00"]
    assert values(lake.landing.read(), "order_number", "amount") == [("a", "None")]


def test_empty_input_skips_bronze_and_silver_writes(lake):
    assert load_bronze(lake.landing, lake.bronze).rows == 0
    assert load_silver(lake.bronze, lake.silver) == SilverReport()
    assert not lake.bronze.location.exists() and not lake.silver.location.exists()


def test_failed_write_retains_landing_and_restart_adds_no_duplicates(lake, stops):
    land(
        lake.landing,
        rows.landed_trade("a", "PENDING", 1),
        rows.landed_trade("a", "PENDING", 1),
    )
    stops.before_commit(lake.bronze)
    stops.before(lake.landing.processed.location)

    for _ in range(2):
        with pytest.raises(Stopped):
            load_bronze(lake.landing, lake.bronze, "processed")
        assert lake.landing.batch_ids() == [FIRST_BATCH]

    assert load_bronze(lake.landing, lake.bronze, "processed").rows == 0
    assert lake.bronze.read().count() == 1
    assert lake.landing.batch_ids() == []
    assert lake.landing.processed.read().count() == 2


def test_cleanup_retains_batch_until_late_arriving_rows_are_loaded(lake):
    land(lake.landing, rows.landed_trade("a", "PENDING", 1))
    load_bronze(lake.landing, lake.bronze)
    land(lake.landing, rows.landed_trade("b", "PENDING", 1))

    assert clean_up_landing(lake.landing, lake.bronze, "delete") == []
    assert load_bronze(lake.landing, lake.bronze, "delete").rows == 1
    assert values(lake.bronze.read(), "order_number") == ["a", "b"]
    assert lake.landing.batch_ids() == []


def write_external_batch(
    zone, trade: dict, create_time_expr: str = "create_time"
) -> None:
    """Write a batch as an external producer would, setting create_time from a SQL expression."""
    batch = rows.input_frame(zone.spark, "trade_landing", trade)
    writer = batch.withColumn("create_time", F.expr(create_time_expr)).write.mode(
        "append"
    )
    writer.partitionBy("batch_id").parquet(zone.location.uri)


def test_restarted_job_cleans_up_own_batches_and_retains_external_batches(spark, lake):
    previous_run_zone = LandingZone(spark, lake.landing.location)
    land(previous_run_zone, rows.landed_trade("a", "PENDING", 1))
    land(
        lake.landing,
        rows.landed_trade("b", "PENDING", 2),
        rows.landed_trade("c", "PENDING", 3),
    )
    for batch in (3, 4):
        write_external_batch(lake.landing, rows.landed_trade("d", "PENDING", batch))

    assert load_bronze(lake.landing, lake.bronze, "delete").rows == 5

    assert lake.landing.batch_ids() == ["2025-01-03T01-00-00", "2025-01-04T01-00-00"]
    assert lake.landing.processed.batch_ids() == [FIRST_BATCH]


def test_bronze_casts_create_time_to_bigint_with_mixed_types_in_one_batch(lake):
    time_exprs = [
        "12.9D",
        "double('NaN')",
        "9.3e18D",
        "' -12.9 '",
        "'1e3'",
        "'soon'",
        "7",
        "8L",
    ]
    for i, time_expr in enumerate(time_exprs):
        write_external_batch(
            lake.landing, rows.landed_trade(str(i), "PENDING", 1 + i // 4), time_expr
        )

    row_counts = [load_bronze(lake.landing, lake.bronze).rows for _ in range(2)]

    bronze_rows = values(
        lake.bronze.read(), "order_number", "create_time", "landed_type"
    )
    assert row_counts == [8, 0]
    assert [row[1] for row in bronze_rows] == [12, None, None, -12, 1000, None, 7, 8]
    assert [row[2] for row in bronze_rows] == [
        *["double"] * 3,
        *["string"] * 3,
        "int",
        "bigint",
    ]


def test_rejects_unknown_cleanup_mode(lake):
    with pytest.raises(ValueError, match="cleanup mode"):
        load_bronze(lake.landing, lake.bronze, "purge")


def test_bronze_stream_deduplicates_across_micro_batches(spark, lake):
    trades = [
        rows.landed_trade("a", "PENDING", 1),
        rows.landed_trade(None, None, 2, create_time=None),
    ]
    batches = rows.input_frame(spark, "trade_landing", *trades)
    ingestion = BronzeIngestion(spark, lake.bronze.location)

    for _ in range(2):
        batches.write.mode("append").partitionBy("batch_id").parquet(
            lake.landing.location.uri
        )
        bronze_df = ingestion.run(lake.landing.read_stream())

    assert values(bronze_df, "batch_id", "order_number") == [
        (FIRST_BATCH, "a"),
        (SECOND_BATCH, None),
    ]


def test_silver_loads_incrementally_and_only_advances_status(lake):
    initial_trades = [
        rows.landed_trade(order, "TRADING", 1) for order in ("a", "b", None)
    ]
    land(lake.landing, *initial_trades)
    load_bronze(lake.landing, lake.bronze)
    assert load_silver(lake.bronze, lake.silver) == SilverReport(
        3, 1, MergeCounts(inserted=2)
    )

    null_time_trade = rows.landed_trade("a", "COMPLETED", 2, create_time=None)
    land(lake.landing, null_time_trade, rows.landed_trade("b", "CANCELLED", 2))
    load_bronze(lake.landing, lake.bronze)
    report = load_silver(lake.bronze, lake.silver)

    assert report == SilverReport(2, 0, MergeCounts(updated=1, kept=1))
    assert values(lake.silver.read(), "order_number", "order_status", "day") == [
        ("a", "COMPLETED", None),
        ("b", "TRADING", 10),
    ]
    assert null_key_quarantine_table(lake.silver).read().count() == 1
    assert load_silver(lake.bronze, lake.silver) == SilverReport()


def test_single_day_load_reads_only_that_day_and_is_idempotent(lake):
    earlier_trade = rows.landed_trade(
        "b", "PENDING", 1, create_time=rows.local_ms("2025-01-01")
    )
    land(
        lake.landing,
        rows.landed_trade("a", "PENDING", 1),
        rows.landed_trade(None, None, 1),
        earlier_trade,
    )
    load_bronze(lake.landing, lake.bronze)

    assert load_silver(lake.bronze, lake.silver, date(2025, 1, 9)) == SilverReport()
    assert load_silver(lake.bronze, lake.silver, date(2025, 1, 10)).rows_read == 2
    assert load_silver(lake.bronze, lake.silver, date(2025, 1, 10)).rows == 0
    assert values(lake.silver.read(), "order_number") == ["a"]
    assert null_key_quarantine_table(lake.silver).read().count() == 1


def test_archive_merges_into_silver_and_warns_on_missing_timestamps(
    spark, lake, caplog
):
    trades = [
        {"order_number": "a", "order_status": "PENDING", "createTime": 0},
        {
            "order_number": "a",
            "order_status": "COMPLETED",
            "totalPrice": 2.5,
            "total_price": "9",
        },
    ]
    lines = [
        {"line_id": n, "payload": json.dumps(trade)} for n, trade in enumerate(trades)
    ]
    archive = rows.input_frame(spark, "trade_archive", *lines)

    with caplog.at_level(logging.WARNING):
        merge_archive(archive, lake.silver, run_date=date(2025, 3, 4))

    assert values(lake.silver.read(), "total_price", "amount", "day") == [(2.5, 0, 4)]
    assert "1 lines have no time field" in caplog.text
