"""Tests for the gold star schema, its publication, and the end-to-end daily job."""

from pathlib import Path

import duckdb
import pytest

from peerlake.operators.checks import DataQualityError
from peerlake.operators.merge import MergeCounts
from peerlake.plans import gold
from peerlake.plans.daily_run import Lake, run_daily
from peerlake.plans.silver import merge_silver, build_silver_orders
from peerlake.sources.releases import PublishTarget
from peerlake.sources.table import Table
from tests.support import rows
from tests.support.compare import values
from tests.support.stops import Stopped


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def target(spark, tmp_path):
    return PublishTarget(spark, tmp_path / "published", "desk/gold")


@pytest.fixture
def landed(spark):
    return lambda *trades: rows.input_frame(spark, "trade_landing", *trades)


@pytest.mark.parametrize("load", [gold.load_order_fact, gold.load_daily_fact])
def test_empty_silver_skips_gold_write(lake, target, load):
    assert load(lake.silver, lake.gold, target) == 0
    assert not lake.gold.location.exists() and target.read() == {}


def test_duplicate_order_blocks_fact_write(lake, landed):
    orders = build_silver_orders(landed(rows.landed_trade("a", "COMPLETED", 1)))
    lake.silver.append(orders.union(orders))

    with pytest.raises(DataQualityError):
        gold.load_order_fact(lake.silver, lake.gold)
    with pytest.raises(DataQualityError):
        gold.merge_order_fact(lake.silver.read(), lake.gold)
    assert not lake.gold.table(gold.ORDER_FACT).exists()


def test_fact_merge_preserves_keys_and_prices_and_timestamps_only_changed_rows(
    lake, landed
):
    unchanged = rows.landed_trade("b", "COMPLETED", 1)
    first_batch = landed(rows.landed_trade("a", "TRADING", 1), unchanged)
    gold.merge_order_fact(build_silver_orders(first_batch), lake.gold)

    repriced = rows.landed_trade(
        "a", "COMPLETED", 2, unit_price="1", amount="3", asset="ETH"
    )
    second_batch = landed(
        repriced, unchanged, rows.landed_trade("c", "PROCESSING", 2, asset="BTC")
    )
    counts = gold.merge_order_fact(build_silver_orders(second_batch), lake.gold)

    a, b, c = sorted(lake.gold.read(gold.ORDER_FACT).collect())
    assert counts == MergeCounts(inserted=1, updated=1, kept=1)
    assert (a.status_key, a.amount, a.unit_price, a.asset_key) == (1, 3, 25000, 1)
    assert (c.status_key, c.asset_key) == (None, 2)
    assert b.last_updated < a.last_updated == c.last_updated


def test_daily_fact_overwrites_only_changed_days_and_recovers_from_failure(
    lake, landed, stops
):
    def make_trade(day, order, status):
        return rows.landed_trade(
            order, status, day, create_time=rows.local_ms(f"2025-01-0{day}")
        )

    fact = lake.gold.table(gold.DAILY_FACT)
    merge_silver(
        landed(make_trade(1, "a", "COMPLETED"), make_trade(2, "b", "TRADING")),
        lake.silver,
    )
    gold.load_daily_fact(lake.silver, lake.gold)
    initial_files = set(fact.read().inputFiles())
    merge_silver(landed(make_trade(3, "b", "COMPLETED")), lake.silver)

    stops.before_commit(fact)
    with pytest.raises(Stopped):
        gold.load_daily_fact(lake.silver, lake.gold)

    assert gold.load_daily_fact(lake.silver, lake.gold) == 1
    assert values(fact.read(), "date_key") == [20250101, 20250103]
    assert initial_files < set(fact.read().inputFiles())


def test_failed_publish_is_not_visible_to_readers(spark, tmp_path, target, stops):
    tables = {name: Table(spark, tmp_path / name, ["id"]) for name in ("left", "right")}

    def write_and_publish(row_id):
        for table in tables.values():
            table.overwrite(rows.table(spark, "text string, id int", [("row", row_id)]))
        target.publish(tables)

    def read_published_ids():
        return {name: values(df, "id") for name, df in target.read().items()}

    write_and_publish(1)
    stops.before(target.location / "right")
    with pytest.raises(Stopped):
        write_and_publish(2)
    assert read_published_ids() == {"left": [1], "right": [1]}

    assert target.publish(tables) == 1
    assert target.publish(tables) == 0
    assert read_published_ids() == {"left": [2], "right": [2]}


def test_external_engine_reads_only_latest_complete_release(
    lake, landed, target, stops
):
    def read_with_duckdb(table: str, column: str) -> list:
        root = Path(target.location.uri)
        manifest = (
            (max((root / "releases").iterdir()) / f"{table}.txt")
            .read_text()
            .splitlines()
        )
        relation = duckdb.read_parquet([str(root / path) for path in manifest])
        return sorted(value for (value,) in relation.select(column).fetchall())

    merge_silver(landed(rows.landed_trade("a", "TRADING", 1)), lake.silver)
    gold.load_order_fact(lake.silver, lake.gold, target)
    merge_silver(
        landed(*(rows.landed_trade(order, "COMPLETED", 2) for order in "ab")),
        lake.silver,
    )
    stops.before(target.location / "releases")
    with pytest.raises(Stopped):
        gold.load_order_fact(lake.silver, lake.gold, target)
    assert read_with_duckdb("fact_trades", "status_key") == [7]

    gold.load_order_fact(lake.silver, lake.gold, target)

    assert read_with_duckdb("fact_trades", "status_key") == [1, 1]
    assert read_with_duckdb("dim_order_status", "status_key") == list(range(1, 10))


def test_duplicate_of_order_in_unchanged_partition_fails_load(lake, landed):
    merge_silver(landed(rows.landed_trade("a", "COMPLETED", 1)), lake.silver)
    gold.load_order_fact(lake.silver, lake.gold)
    lake.silver.append(
        build_silver_orders(
            landed(rows.landed_trade("a", "COMPLETED", 2, create_time=0))
        )
    )

    with pytest.raises(DataQualityError):
        gold.load_order_fact(lake.silver, lake.gold)


def test_fact_merge_processes_only_changed_silver_partitions(lake, landed):
    merge_silver(
        landed(rows.landed_trade("a", "TRADING", 1, create_time=0)), lake.silver
    )
    gold.merge_changed_days(lake.silver, lake.gold)
    merge_silver(landed(rows.landed_trade("b", "TRADING", 2)), lake.silver)

    assert gold.merge_changed_days(lake.silver, lake.gold) == MergeCounts(inserted=1)
    assert gold.merge_changed_days(lake.silver, lake.gold) == MergeCounts()
    assert values(lake.gold.read(gold.DIM_DATE), "date_key") == [19700101, 20250110]


def test_second_daily_run_skips_old_bronze_and_scans_silver_once(
    spark, lake, folders_read
):
    runs = [rows.fetch_run(1), rows.fetch_run(2, "2025-01-20")]
    later_trade = rows.trade("b", asset="BTC", create_time=rows.local_ms("2025-01-19"))
    page_rows = [rows.page(1, rows.trade("a")), rows.page(2, later_trade)]
    pages = rows.input_frame(spark, "fetch_pages", *page_rows)
    run_daily(rows.input_frame(spark, "fetch_runs", runs[0]), pages, lake)
    folders_read.clear()

    write_counts = run_daily(rows.input_frame(spark, "fetch_runs", *runs), pages, lake)

    old_partitions = [
        path.split("/lake/")[1] for path in folders_read if path.endswith("day=10")
    ]
    assert [path.partition("/")[0] for path in old_partitions] == ["silver", "gold"]
    assert set(write_counts.values()) == {1}
    assert values(lake.gold.read(gold.DIM_DATE), "date_key") == [20250110, 20250119]
    assert values(lake.gold.read(gold.DIM_ASSET), "asset_code") == ["btc", "usdt"]


def test_daily_job_retries_once_and_resumes_after_failure(spark, lake, target, stops):
    runs = rows.input_frame(
        spark, "fetch_runs", rows.fetch_run(1), rows.fetch_run(2, "2025-01-11")
    )
    pages = rows.input_frame(
        spark,
        "fetch_pages",
        rows.page(1, rows.trade("a", "TRADING")),
        rows.page(2, rows.trade("a", "COMPLETED"), rows.trade("b", "PENDING")),
    )

    def restart_job():
        reopened_lake = Lake(spark, lake.bronze.location.sibling(""))
        return run_daily(runs, pages, reopened_lake, target, retry_pause_seconds=0)

    stops.before(lake.landing.location / "batch_id=2025-01-11")
    stops.before_commit(lake.bronze)
    stops.before_commit(lake.silver, times=2)
    with pytest.raises(Stopped):
        restart_job()
    assert not lake.gold.location.exists()

    stops.before(target.location / "releases")
    assert restart_job() == {"landing": 0, "bronze": 0, "silver": 2, "gold": 0}
    assert lake.landing.batch_ids() == []
    assert lake.bronze.read().count() == 3
    fact = target.read()[gold.ORDER_FACT]
    assert values(fact, "order_number", "status_key") == [("a", 1), ("b", 8)]
