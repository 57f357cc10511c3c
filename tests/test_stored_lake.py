"""Tests that audit reports detect data integrity issues in persisted lake tables."""

import pytest
from pyspark.sql import functions as F

from peerlake.plans import gold
from peerlake.plans.bronze import load_bronze
from peerlake.plans.daily_run import Lake
from peerlake.plans.silver import load_silver
from peerlake.reports import stored
from tests.support import rows
from tests.support.compare import values


@pytest.fixture
def lake(spark, tmp_path):
    assets = {"a": "BTC", "b": "ETH", "c": "USDT", "d": "USDT", "e": None}
    trades = [
        rows.landed_trade(order, "COMPLETED", 1, asset=asset)
        for order, asset in assets.items()
    ]
    lake = Lake(spark, tmp_path)
    lake.landing.land(rows.input_frame(spark, "trade_landing", *trades))
    load_bronze(lake.landing, lake.bronze, "processed")
    load_silver(lake.bronze, lake.silver)
    gold.load_order_fact(lake.silver, lake.gold)
    return lake


def test_key_check_detects_stale_and_orphan_rows_after_dimension_keys_change(lake):
    dim_asset = lake.gold.table(gold.DIM_ASSET)
    dim_asset.overwrite(
        dim_asset.read().withColumn("asset_key", F.col("asset_key") + 1)
    )

    checks = {row.key_name: row for row in stored.key_check(lake).collect()}

    assert checks["asset_key"].asDict() == {
        "key_name": "asset_key",
        "fact_rows": 5,
        "null_rows": 1,
        "orphan_rows": 1,
        "stale_rows": 3,
        "members": 3,
        "unused_members": 1,
    }
    assert checks["fiat_key"][1:] == (5, 0, 0, 0, 1, 0)


def test_row_counts_and_layer_drift_detect_missing_silver_row(lake):
    lake.silver.overwrite(lake.silver.read().where("order_number != 'b'"))

    count_columns = ["landing_rows", "bronze_rows", "silver_rows", "fact_rows"]
    counts = values(stored.row_counts(lake), *count_columns)
    drift = values(stored.layer_drift(lake), "layer", "order_number", "finding")

    assert counts == [(5, 5, 4, 5)]
    assert drift == [("gold", "b", "extra"), ("silver", "b", "missing")]


def test_undated_rows_report_counts_null_and_out_of_range_timestamps(spark, tmp_path):
    valid_epoch_ms = 1_736_000_000_000
    batch_times = [
        (1, valid_epoch_ms),
        (2, valid_epoch_ms),
        (2, None),
        (2, valid_epoch_ms * 1000),
    ]
    batch_times.append((2, -(2**63)))
    trades = [
        rows.landed_trade(str(order), "COMPLETED", batch_id, create_time=create_time)
        for order, (batch_id, create_time) in enumerate(batch_times)
    ]
    lake = Lake(spark, tmp_path)
    lake.landing.land(rows.input_frame(spark, "trade_landing", *trades))
    load_bronze(lake.landing, lake.bronze)

    report_df = stored.REPORTS["undated-rows"](lake)

    assert values(report_df, "row_count", "missing", "off_calendar") == [(4, 1, 2)]


def test_all_reports_run_without_modifying_lake(lake, tmp_path):
    files_before = sorted(tmp_path.rglob("*"))

    row_counts = {
        name: len(report(lake).collect()) for name, report in stored.REPORTS.items()
    }

    assert sorted(tmp_path.rglob("*")) == files_before
    assert (row_counts["layer-drift"], row_counts["dashboard"]) == (0, 4)
