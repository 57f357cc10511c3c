"""Tests that approximate aggregates stay within error bounds of exact values computed in Python."""

import json
import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from random import Random

import pytest

from peerlake.functions.clock import DAY_MS, HOUR_MS, LOCAL_ZONE
from peerlake.functions.trades import COUNTERPARTY_COLUMN
from peerlake.reports import estimates
from tests.support import rows
from tests.support.compare import assert_same_rows


def get_trade_date(trade: dict) -> date | None:
    created_ms = trade["create_time"]
    return created_ms and datetime.fromtimestamp(created_ms // 1000, LOCAL_ZONE).date()


def assert_approx_distinct_count(estimate: int, distinct_values: set) -> None:
    assert estimate == pytest.approx(len(distinct_values - {None}), rel=0.05, abs=2)


def assert_quantiles(actual: tuple, probabilities: tuple, sample: list) -> None:
    sorted_sample = sorted(sample)
    for value, probability in zip(actual, probabilities, strict=True):
        min_rank = max(math.floor((probability - 0.005) * len(sorted_sample)), 1)
        assert (
            value
            in sorted_sample[
                min_rank - 1 : math.ceil((probability + 0.005) * len(sorted_sample))
            ]
        )


@pytest.fixture(scope="module")
def trades() -> list[dict]:
    random = Random(4)
    start_ms = rows.local_ms("2025-01-01")
    days = [*range(12), 19, 30, 31, 70]
    times = [
        start_ms + day * DAY_MS + offset_ms for day in days for offset_ms in (-1, 0)
    ]
    return [
        rows.landed_trade(
            random.choice([*[str(random.randrange(20_000))] * 9, "", None]),
            "PENDING",
            1,
            adv_no=random.choice(["", " ", "a", "A", None]),
            asset=random.choice([*["USDT"] * 9, "usdt", "BTC", None]),
            create_time=random.choice([*times, None]),
            counter_part_nick_name=random.choice(
                [*[f"n{number}"] * 4, "busy", "busy", "", None]
            ),
        )
        for number in range(30_000)
    ]


@pytest.fixture(scope="module")
def landed(spark, trades):
    return rows.input_frame(spark, "trade_landing", *trades)


def test_monthly_reach(landed, trades):
    groups = defaultdict(list)
    for trade in trades:
        day, asset = get_trade_date(trade), trade["asset"]
        groups[day and f"{day:%Y-%m}", asset and asset.lower()].append(trade)

    actual = estimates.monthly_reach(landed).collect()

    assert {row[:2]: row.row_count for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        for estimate, column in zip(
            row[3:], ["order_number", COUNTERPARTY_COLUMN, "adv_no"], strict=True
        ):
            assert_approx_distinct_count(
                estimate, {trade[column] for trade in groups[row[:2]]}
            )


def test_active_counterparties(landed, trades):
    names_by_date = defaultdict(set)
    for trade in trades:
        if trade[COUNTERPARTY_COLUMN] and get_trade_date(trade):
            names_by_date[get_trade_date(trade)].add(trade[COUNTERPARTY_COLUMN])

    actual = estimates.active_counterparties(landed).collect()

    assert sorted(row.trade_date for row in actual) == sorted(names_by_date)
    for window_end, *active_counts in actual:
        for estimate, window_days in zip(active_counts, (1, 7, 30), strict=True):
            days = (
                window_end - timedelta(days=offset) for offset in range(window_days)
            )
            assert_approx_distinct_count(
                estimate, set().union(*(names_by_date[day] for day in days))
            )


@pytest.mark.parametrize(
    "estimate", [estimates.monthly_reach, estimates.active_counterparties]
)
def test_estimates_are_unaffected_by_duplicates_and_row_order(landed, estimate):
    duplicated_df = landed.union(landed).repartition(5)

    assert_same_rows(
        estimate(duplicated_df), estimate(landed.coalesce(1)), ignore=["row_count"]
    )


def test_order_value_quantiles_preserve_input_values_beyond_double_precision(spark):
    random = Random(6)
    ledger = [
        rows.ledger_trade(
            str(number),
            random.choice(["COMPLETED"] * 9 + ["completed"]),
            fiat=random.choice(["VND"] * 30 + ["vnd", "USD", None]),
            total_price=random.choice([f"{number}.00000001"] * 5 + ["7", "0", None]),
        )
        for number in random.sample(range(10**15), 10_000)
    ]
    groups = defaultdict(list)
    for trade in ledger:
        if trade["order_status"] == "COMPLETED" and trade["total_price"]:
            groups[trade["fiat"] and trade["fiat"].lower()].append(trade["total_price"])

    quantiles_df = estimates.estimate_order_value_quantiles(
        rows.input_frame(spark, "trade_ledger", *ledger)
    )

    by_fiat = {row.fiat: row for row in quantiles_df.collect()}
    assert by_fiat.keys() == groups.keys()
    for fiat, row in by_fiat.items():
        assert (row.order_count, row.max_value) == (
            len(groups[fiat]),
            max(groups[fiat]),
        )
        assert_quantiles((row.p50, row.p90, row.p99), (0.5, 0.9, 0.99), groups[fiat])


def test_change_lag(spark):
    random = Random(8)
    arrived_ms = rows.local_ms("2025-01-11")
    lags = [round(random.lognormvariate(10, 3)) - 500 for _ in range(5000)] + [HOUR_MS]
    payloads = [json.dumps({"ts_ms": arrived_ms - lag}) for lag in lags]
    payloads += [None, "{}", '{"ts_ms": "5"}', '{"ts_ms": 5.5}', '{"ts_ms": 5']
    messages = [
        rows.message(n, p, "2025-01-10 17:00:00.000999") for n, p in enumerate(payloads)
    ]

    (daily_lag,) = estimates.estimate_change_lag(
        rows.input_frame(spark, "trade_changes", *messages)
    ).collect()

    assert daily_lag[:3] == (
        date(2025, 1, 11),
        len(lags),
        sum(lag > HOUR_MS for lag in lags),
    )
    assert daily_lag.max_lag_ms == max(lags)
    assert_quantiles(
        (daily_lag.p50_ms, daily_lag.p95_ms, daily_lag.p99_ms), (0.5, 0.95, 0.99), lags
    )
