"""Hilbert curve sharding, so that a filter on any clustering column can skip most files.

Each dimension is quantised by rank, the cells are ordered along the curve, and the sorted rows are
split into equal-sized shards. Rows go through a single range shuffle, which also splits skewed cells.
"""

import bisect
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.llm.columns import row_hash, unpack
from peerlake.operators.ordered import (
    group_total,
    number_rows,
    running_total,
    slice_groups,
)
from peerlake.runtime import freeing_shuffles, materialize, run_concurrently, work_scope

BITS = 8
MAX_BITS = 12


def assign_shards(
    rows: DataFrame, dimensions: Sequence[str | Column], shards: int, bits: int = BITS
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot`, replacing any columns with those names.

    Shard row counts differ by at most one, and each shard's slots are consecutive from 0 in curve
    order. Dimensions may be of any orderable type; nulls sort first. Ties within a cell are broken
    deterministically by a hash of all columns, and duplicate rows get distinct slots. Some shards
    are empty if there are fewer rows than shards. Empty input yields empty output.
    """
    if shards < 1 or not 0 < bits <= MAX_BITS or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            f"need a shard, up to {MAX_BITS} bits per dimension, and 1 to 63 in all"
        )
    dimension_cols = [F.col(dim) if isinstance(dim, str) else dim for dim in dimensions]
    lower_bounds = run_concurrently(
        rows.sparkSession,
        *(
            partial(_compute_cell_lower_bounds, rows, col, bits)
            for col in dimension_cols
        ),
    )
    cells = [
        _find_cell(col, bounds, bits)
        for col, bounds in zip(dimension_cols, lower_bounds, strict=True)
    ]
    packed_df = rows.select(
        F.struct("*").alias("row"),
        row_hash(rows).alias("tie"),
        F.array(*cells).alias("cells"),
    )
    indexed_df = with_hilbert_index(packed_df, len(dimension_cols), bits).drop("cells")
    with freeing_shuffles(rows.sparkSession):
        numbered_df = number_rows(indexed_df, ["curve_index", "tie"], "number")

    row_count = max(numbered_df.count(), 1)
    sharded_df = numbered_df.withColumn(
        "shard", F.expr(f"int((number - 1) * {shards} div {row_count}L)")
    )
    slot = F.expr(f"number - 1 - (shard * {row_count}L + {shards - 1}) div {shards}")
    return unpack(sharded_df, "curve_index", "shard", slot.alias("slot"))


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write the output of `assign_shards` to a new folder, partitioned by shard, and read it back.

    Files are sorted in curve order, which keeps their Parquet min/max statistics tight.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(folder, compression="zstd")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def with_hilbert_index(rows: DataFrame, num_dimensions: int, bits: int) -> DataFrame:
    """Add `curve_index`, the Hilbert index of the coordinate array `cells` (Skilling, 2004).

    Starting at the most significant bit, the lower bits are reflected or exchanged to match the
    orientation of their sub-cube. Interleaving the bits then gives the index in Gray code.
    """
    axes = [f"axis_{i}" for i in range(num_dimensions)]
    rows = rows.withColumns(
        {axis: F.col("cells")[i].cast("long") for i, axis in enumerate(axes)}
    )
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            should_reflect = f"getbit({axis}, {bit}) = 1"
            swap_mask = f"(axis_0 ^ {axis}) & {low_mask}"
            updated_axes = {
                axis: F.expr(f"{axis} ^ if({should_reflect}, 0, {swap_mask})")
            }
            updated_axes["axis_0"] = F.expr(
                f"axis_0 ^ if({should_reflect}, {low_mask}, {swap_mask})"
            )
            rows = rows.withColumns(updated_axes)
    interleaved = " | ".join(
        f"shiftleft(bigint(getbit({axis}, {bit})), {bit * num_dimensions + offset})"
        for bit in range(bits)
        for offset, axis in enumerate(reversed(axes))
    )
    rows = rows.withColumn("curve_index", F.expr(interleaved)).drop(*axes)
    for shift in (1, 2, 4, 8, 16, 32):
        rows = rows.withColumn(
            "curve_index", F.expr(f"curve_index ^ (curve_index >> {shift})")
        )
    return rows


def _compute_cell_lower_bounds(rows: DataFrame, value: Column, bits: int) -> Column:
    """Return the minimum value in or above each cell of a dimension, or null if there is none.

    Each value is assigned to a cell by its midrank among all rows, computed from exact counts.
    """
    with work_scope():
        counts_df = materialize(rows.groupBy(value.alias("value")).count(), "values")
        ranks = slice_groups(counts_df, [], ["value"]).scan(
            end=running_total(F.col("count"), "long"), total=group_total(F.col("count"))
        )
        cell = F.expr(f"(2 * end - count) * {1 << bits} div (2 * total)").alias("cell")
        by_cell = ranks.rows().where(F.col("value").isNotNull()).groupBy(cell)
        cell_minima = sorted(by_cell.agg(F.min("value")).collect())
    cells = [row[0] for row in cell_minima]
    min_values = [*(row[1] for row in cell_minima), None]
    lower_bounds = [
        min_values[bisect.bisect_left(cells, cell)] for cell in range(1 << bits)
    ]
    return F.lit(lower_bounds).cast(
        f"array<{counts_df.schema['value'].dataType.simpleString()}>"
    )


def _find_cell(value: Column, lower_bounds: Column, bits: int) -> Column:
    """Binary search for the last cell whose lower bound is at most `value`."""
    steps = F.lit([1 << bit for bit in reversed(range(bits))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda cell, step: F.when(
            value >= lower_bounds[cell + step], cell + step
        ).otherwise(cell),
    )
