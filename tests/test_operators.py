"""Tests for the generic operators against brute-force results on skewed data with one hot key."""

import statistics
from collections import defaultdict
from datetime import date, timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from peerlake.operators import checks, joins, ordered
from peerlake.operators.markov import compute_absorption_probabilities
from peerlake.operators.ranking import top_per_key
from peerlake.operators.sessions import sessionize_slots, aggregate_time_slots
from peerlake.operators.surrogate_keys import assign_surrogate_keys
from peerlake.queries.changes import order_status_history
from peerlake.queries.sql import render_sql
from tests.support import rows
from tests.support.compare import assert_same_rows, run_sql, values

KEYS = ["hot"] * 12 + ["a", "m", "z", None]
OUTCOMES = {"win": ["won"], "lose": ["lost", "void"]}


@pytest.fixture(scope="module")
def series() -> dict[str | None, list[tuple[int, int | None]]]:
    """Return the (step, value) pairs for each key, ordered by step."""
    rng, pairs_by_key = Random(2), defaultdict(list)
    for step in range(400):
        pairs_by_key[rng.choice(KEYS)].append(
            (step, rng.choice([None, rng.randint(-9, 90)]))
        )
    return pairs_by_key


@pytest.fixture(scope="module")
def steps(spark, series):
    records = [(key, *pair) for key, pairs in series.items() for pair in pairs]
    return rows.table(
        spark,
        "key string, step long, value long",
        Random(1).sample(records, len(records)),
    )


@pytest.mark.parametrize("arrange", [ordered.slice_groups, ordered.order_groups])
def test_scans_match_for_sliced_and_unsliced_groups(steps, series, arrange):
    scanned = arrange(steps, ["key"], ["step"]).scan(
        total=ordered.running_total(F.col("value"), "long"),
        size=ordered.group_total(F.lit(1)),
        known=ordered.last_non_null(F.col("value")),
        before=ordered.lag_value(F.col("step")),
        after=ordered.lead_value(F.col("step")),
    )

    expected = []
    for pairs in series.values():
        group_steps, group_values = zip(*pairs, strict=True)
        totals = accumulate(value or 0 for value in group_values)
        forward_filled = accumulate(
            group_values, lambda last, value: last if value is None else value
        )
        lag_lead = [None, *group_steps[:-1]], [*group_steps[1:], None]
        expected += zip(
            group_steps,
            totals,
            [len(pairs)] * len(pairs),
            forward_filled,
            *lag_lead,
            strict=True
        )
    columns = ["step", "total", "size", "known", "before", "after"]
    assert values(scanned.rows(), *columns) == sorted(expected)


def test_oversized_group_is_split_into_slices(steps, series, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_WHOLE_GROUP", 100)

    slice_counts = (
        ordered.order_groups(steps, ["key"], ["step"]).frame.groupBy("_slice").count()
    )

    assert max(values(slice_counts, "count")) < len(series["hot"]) * 0.6


def test_sliced_status_history_matches_sql_for_hot_key(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(ordered, "MAX_WHOLE_GROUP", 10)

    history = order_status_history(spark, awkward_data)

    assert_same_rows(history, run_sql(render_sql("order_status_history"), awkward_data))


def test_rows_are_numbered_without_gaps(steps):
    numbered = ordered.number_rows(steps, [F.desc("step")], "position")

    assert values(numbered, "position", "step") == [
        (n + 1, 399 - n) for n in range(400)
    ]


def test_top_per_key_includes_null_key(steps, series):
    top_df = top_per_key(steps, ["key"], [F.desc("step")], 2)

    assert values(top_df, "step") == sorted(
        s for pairs in series.values() for s, _ in pairs[-2:]
    )


def test_sessions_split_only_when_inactivity_exceeds_gap(steps, series):
    gap, event_time = 3, F.col("step") - 200
    events = steps.withColumns(
        {"start_ms": event_time, "end_ms": event_time, "events": F.lit(1)}
    )

    sessions = sessionize_slots(
        aggregate_time_slots(events, ["key"], gap, ["events"]), ["key"], gap, ["events"]
    )

    session_steps = []
    for pairs in series.values():
        session_steps.append([pairs[0][0]])
        for step, _ in pairs[1:]:
            if step - session_steps[-1][-1] > gap:
                session_steps.append([])
            session_steps[-1].append(step)
    expected = sorted(
        (session[0] - 200, session[-1] - 200, len(session)) for session in session_steps
    )
    assert values(sessions, "start_ms", "end_ms", "events") == expected


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_lookup_matches_left_join_with_or_without_salting(
    spark, steps, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    lookup = rows.table(
        spark, "key string, found int", [("hot", 1), ("a", 2), ("unused", 3)]
    )

    assert_same_rows(
        joins.join_lookup(steps, lookup, "key", "step"),
        steps.join(lookup, "key", "left"),
    )


def test_asof_join_matches_strictly_earlier_day_across_gaps(spark):
    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(9)]
    daily_prices = [
        ("a", days[1], 10),
        ("a", days[2], 20),
        ("a", days[6], 30),
        (None, days[0], 40),
    ]
    left_rows = [
        *(("a", day) for day in days),
        ("a", None),
        ("b", days[5]),
        (None, days[5]),
    ]

    joined = joins.join_asof_prior_day(
        rows.table(
            spark,
            "n int, key string, day date",
            [(n, *row) for n, row in enumerate(left_rows)],
        ),
        rows.table(spark, "key string, priced_on date, price int", daily_prices),
        ["key"],
        "day",
        "priced_on",
    )

    prices = [price for _, price in values(joined, "n", "price")]
    assert prices == [None, None, 10, 20, 20, 20, 20, 30, 30, None, None, None]


def collect_absorption_odds(spark, edges):
    transitions = rows.table(
        spark, "state string, next_state string, weight long", edges
    )
    return {
        row.state: row[1:]
        for row in compute_absorption_probabilities(transitions, OUTCOMES).collect()
    }


def test_absorption_probabilities_include_cycles_and_are_zero_for_closed_cycles(spark):
    edges = [("a", "b", 1), ("a", "won", 1), ("b", "a", 1), ("b", "lost", 1)]
    edges += [
        ("c", "spin", 1),
        ("c", "won", 3),
        ("spin", "spun", 1),
        ("spun", "spin", 1),
    ]

    assert collect_absorption_odds(spark, edges) == {
        "a": pytest.approx((2, 2 / 3, 1 / 3)),
        "b": pytest.approx((2, 1 / 3, 2 / 3)),
        "c": (4, 0.75, 0),
        "spin": (1, 0, 0),
        "spun": (1, 0, 0),
    }


def test_cycles_with_low_exit_probability_are_fully_absorbed(spark):
    edges = [("a", "b", 999), ("b", "a", 1), ("a", "won", 1)]
    edges += [(src, dst, 999) for src in "xyz" for dst in "xyz"]
    edges += [("x", "won", 1), ("x", "lost", 3)]

    probabilities = collect_absorption_odds(spark, edges)

    assert probabilities["a"] == (1000, 1, 0) and probabilities["b"] == (1, 1, 0)
    assert probabilities["z"] == pytest.approx((2997, 0.25, 0.75), abs=1e-12)


def test_large_chain_matches_fair_gamblers_ruin_probabilities(spark):
    states = ["lost", *map(str, range(1, 1100)), "won"]
    edges = [
        (states[n], states[n + step], 1) for n in range(1, 1100) for step in (-1, 1)
    ]

    probabilities = collect_absorption_odds(spark, edges)

    assert probabilities == {
        str(n): pytest.approx((2, n / 1100, 1 - n / 1100)) for n in range(1, 1100)
    }


def test_new_surrogate_keys_start_after_max_existing_key(spark):
    dimension = rows.table(spark, "code string, key int", [("m", 1), ("gone", 2)])
    codes = rows.table(spark, "code string", zip(["😀", "m", "ｚ", "", None, "a", "a"]))

    new_members = assign_surrogate_keys(codes, dimension, "code", "key")

    assert values(new_members, "key", "code") == [
        (3, ""),
        (4, "a"),
        (5, "ｚ"),
        (6, "😀"),
    ]


def test_failed_quality_checks_raise_descriptive_errors(steps):
    checks.require_unique(steps, ["key", "step"])
    checks.require_no_nulls(steps, ["step"])

    with pytest.raises(checks.DataQualityError, match="5 repeated value.* of key"):
        checks.require_unique(steps, ["key"])
    with pytest.raises(checks.DataQualityError, match="null values in value"):
        checks.require_no_nulls(steps, ["step", "value"])
