"""Tests for Hilbert sharding: curve correctness, shard balance and data skipping."""

import itertools
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from peerlake.llm.sharding import assign_shards, with_hilbert_index, write_shards
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    with_conflicting_columns,
)

DIMENSIONS = ("lang", "source", "n_chars")


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    grid = [
        (list(cell),) for cell in itertools.product(range(1 << bits), repeat=dimensions)
    ]
    cells_df = spark.createDataFrame(grid, "cells array<int>")

    curve = (
        with_hilbert_index(cells_df, dimensions, bits).orderBy("curve_index").collect()
    )

    assert [row.curve_index for row in curve] == list(range(len(grid)))
    for prev_row, next_row in itertools.pairwise(curve):
        assert (
            sum(abs(a - b) for a, b in zip(prev_row.cells, next_row.cells, strict=True))
            == 1
        )


def test_shards_of_a_skewed_grid_are_squares(spark, tmp_path):
    df = spark.range(1024).selectExpr(
        "pow(2, id % 32) AS x", "printf('%02d', id div 32) AS y"
    )

    sharded_df = write_shards(
        assign_shards(df, ["x", "y"], 16), str(tmp_path / "shards")
    )

    extents = (
        sharded_df.groupBy("shard")
        .agg(F.count_distinct("x"), F.count_distinct("y"))
        .collect()
    )
    assert sorted(map(tuple, extents)) == [(shard, 8, 8) for shard in range(16)]


@pytest.mark.parametrize("shards", [7, 200])
def test_shards_are_balanced_contiguous_and_order_independent_with_edge_cases(
    spark, shards
):
    rows = (
        edge_case_rows()
        + [(9, "same", "aa", "web")] * 40
        + [(n, str(n)) for n in range(100, 150)]
    )
    dfs = [documents(spark, rows), documents(spark, rows[::-1])]
    dfs = [with_conflicting_columns(df, "slot", "tie", "number") for df in dfs]

    actual, actual_reversed = (
        assign_shards(df, DIMENSIONS, shards).collect() for df in dfs
    )

    slots_by_shard = defaultdict(list)
    for row in actual:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(shards)]
    assert sort_rows(actual) == sort_rows(actual_reversed) and {
        row.number for row in actual
    } == {"mine"}
    assert sort_rows(row[:2] for row in actual) == sort_rows(row[:2] for row in rows)
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, []), DIMENSIONS, 4)

    assert write_shards(sharded_df, str(tmp_path / "shards")).collect() == []
