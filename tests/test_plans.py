"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from peerlake.operators import joins
from peerlake.plans.facts import compute_daily_metrics
from peerlake.plans.silver import build_silver_orders
from peerlake.queries import analytics, ledger, quality
from peerlake.runtime import materialize
from peerlake.sources.inputs import read_input
from peerlake.streaming.alerts import TradeAlerts
from peerlake.streaming.change_log import ChangeLog
from peerlake.streaming.replicas import SilverState

# The JVM does not JIT-compile methods with more than this many bytes of bytecode.
JIT_LIMIT = 8000


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def large(spark):
    """Return a session with auto-broadcast off to mimic large tables and AQE off to show full plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def test_silver_deduplicates_map_side_before_single_shuffle(large, awkward_data, plan):
    plan_text = plan(
        build_silver_orders(read_input(large, awkward_data, "trade_landing"))
    )

    _, before_shuffle = plan_text.split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_daily_metrics_use_one_shuffle_and_no_join(large, awkward_data, plan):
    silver = materialize(
        build_silver_orders(read_input(large, awkward_data, "trade_landing")), "silver"
    )

    plan_text = plan(compute_daily_metrics(silver))

    assert (
        plan_text.count("Exchange") == 1
        and "Join" not in plan_text
        and "partial_sum" in plan_text
    )


def test_range_query_uses_predicate_pushdown_and_column_pruning(
    large, awkward_data, plan
):
    plan_text = plan(ledger.calendar_range_trades(large, awkward_data), "formatted")

    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(create_time", plan_text)
    assert "counter_part_nick_name" not in plan_text and "Exchange" not in plan_text


def test_latest_trades_avoids_global_sort(large, awkward_data, plan):
    plan_text = plan(analytics.latest_trades(large, awkward_data))

    assert "TakeOrderedAndProject" in plan_text and "Exchange" not in plan_text


def test_all_columns_are_checked_for_nulls_in_one_scan(large, awkward_data, plan):
    assert plan(quality.null_column_check(large, awkward_data)).count("FileScan") == 1


@pytest.mark.parametrize("job", [TradeAlerts, ChangeLog, SilverState])
def test_messages_are_parsed_once_and_codegen_fits_jit_limit(
    large, awkward_data, tmp_path, plan, job
):
    df = job(large, tmp_path).transform(
        read_input(large, awkward_data, "trade_changes")
    )

    plan_text = plan(df)
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))

    assert plan_text.count("from_json") == 1
    # Only aggregating jobs shuffle, to send each key's partial aggregate to its state partition.
    assert "Python" not in plan_text and plan_text.count("Exchange") == job.aggregates
    assert max(map(int, method_sizes)) <= JIT_LIMIT


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_join_side_is_broadcast_only_within_row_limit(
    large, plan, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)

    assert strategy in plan(
        large.range(100).join(joins.broadcast_if_small(large.range(10)), "id")
    )
