"""Running totals, lag/lead and row numbers over groups that are too large for one task.

A window partitioned by key sends all rows for a key to one task. This module instead
range-partitions by key *and* sort order into evenly sized slices, so a hot key spans many slices.
Each slice is scanned independently, and a one-row summary per slice propagates the result across
slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from peerlake.operators.joins import join_null_safe
from peerlake.runtime import materialize

# Maximum rows in a group that one task can process without becoming a straggler.
MAX_WHOLE_GROUP = 20_000

_SLICE = "_slice"
_POSITION = "_place"


@dataclass(frozen=True)
class WindowScan:
    """A window calculation split into within-slice and cross-slice steps."""

    inside: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_total(value: Column, kind: str) -> WindowScan:
    """Build a scan for the cumulative sum up to and including each row.

    `kind` is the SQL result type: an integer type or a 37-digit decimal.
    """

    def coalesce_to_zero(total: Column) -> Column:
        return F.coalesce(total, F.lit(0)).cast(kind)

    return WindowScan(
        inside=lambda window: F.sum(value).over(_through_current_row(window)),
        summary=F.sum(value),
        carry=lambda total, window: F.sum(total).over(_before_current_row(window)),
        combine=lambda partial, carry: (
            coalesce_to_zero(partial) + coalesce_to_zero(carry)
        ).cast(kind),
    )


def group_total(value: Column) -> WindowScan:
    """Build a scan for the sum over each row's entire group."""
    return WindowScan(
        inside=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=F.sum(value),
        carry=lambda total, window: F.sum(total).over(_unbounded_frame(window)),
        combine=lambda partial, carry: F.coalesce(carry, partial),
    )


def last_non_null(value: Column) -> WindowScan:
    """Build a forward-fill scan: the last non-null value up to and including each row."""
    return WindowScan(
        inside=lambda window: F.last(value, ignorenulls=True).over(
            _through_current_row(window)
        ),
        summary=F.max_by(value, F.when(value.isNotNull(), F.col(_POSITION))),
        carry=lambda last, window: F.last(last, ignorenulls=True).over(
            _before_current_row(window)
        ),
        combine=F.coalesce,
    )


def lag_value(value: Column) -> WindowScan:
    """Build a lag scan, which is null for a group's first row. `value` must never be null."""
    return WindowScan(
        inside=lambda window: F.lag(value).over(window),
        summary=F.max_by(value, _POSITION),
        carry=lambda last, window: F.lag(last).over(window),
        combine=F.coalesce,
    )


def lead_value(value: Column) -> WindowScan:
    """Build a lead scan, which is null for a group's last row. `value` must never be null."""
    return WindowScan(
        inside=lambda window: F.lead(value).over(window),
        summary=F.min_by(value, _POSITION),
        carry=lambda first, window: F.lead(first).over(window),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and ordered without ties, supporting chained scans and filters.

    This class uses standard windows. Create instances with `slice_groups` or `order_groups`.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str | Column]

    def where(self, condition: Column) -> Self:
        """Filter the rows; subsequent scans see only those that match."""
        return replace(self, frame=self.frame.where(condition))

    def scan(self, **scans: WindowScan) -> Self:
        """Add one new column per scan."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        columns = {
            name: scan.combine(scan.inside(window), F.lit(None))
            for name, scan in scans.items()
        }
        return replace(self, frame=self.frame.withColumns(columns))

    def rows(self) -> DataFrame:
        """Return the DataFrame with the scan results, dropping internal columns."""
        return self.frame.drop(_SLICE, _POSITION)


class _SlicedGroups(OrderedGroups):
    def scan(self, **scans: WindowScan) -> Self:
        slice_keys = [_SLICE, *self.keys]
        window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        # Use one task per slice; hash partitioning would colocate several slices of a hot key.
        num_partitions = int(
            self.frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned_df = self.frame.repartitionById(num_partitions, _SLICE)
        partial_df = partitioned_df.withColumns(
            {name: scan.inside(window) for name, scan in scans.items()}
        )
        combined_cols = {
            name: scan.combine(F.col(name), F.col(f"_carry_{name}"))
            for name, scan in scans.items()
        }
        # Only a slice's first and last keys can span other slices, so the broadcast
        # contains at most two rows per shuffle partition.
        joined_df = join_null_safe(
            partial_df, F.broadcast(self._carries(scans)), slice_keys, "left"
        )
        return replace(
            self, frame=joined_df.withColumns(combined_cols).select(*partial_df.columns)
        )

    def _carries(self, scans: dict[str, WindowScan]) -> DataFrame:
        """Compute each slice's carry-over values for keys that span multiple slices."""
        summaries_df = self.frame.groupBy(_SLICE, *self.keys).agg(
            *(scan.summary.alias(name) for name, scan in scans.items())
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        adjacent_slice = F.coalesce(
            F.lag(_SLICE).over(window), F.lead(_SLICE).over(window)
        )
        carry_cols = [
            scan.carry(F.col(name), window).alias(f"_carry_{name}")
            for name, scan in scans.items()
        ]
        return (
            summaries_df.select(
                _SLICE, *self.keys, adjacent_slice.alias("_neighbour"), *carry_cols
            )
            .where(F.col("_neighbour").isNotNull())
            .drop("_neighbour")
        )


def slice_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> OrderedGroups:
    """Range-partition and sort groups that are expected to be large. Triggers a Spark job."""
    return _SlicedGroups(_slice(rows, [*keys, *order]), keys, [_POSITION])


def order_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> OrderedGroups:
    """Order groups that are usually small, slicing only if a row count exceeds `MAX_WHOLE_GROUP`."""
    materialized_df = materialize(rows, "groups")
    (max_group_size,) = (
        materialized_df.groupBy(*keys).count().agg(F.max("count")).first()
    )
    if max_group_size and max_group_size > MAX_WHOLE_GROUP:
        return slice_groups(materialized_df, keys, order)
    return OrderedGroups(materialized_df, keys, order)


def number_rows(rows: DataFrame, order: Sequence[str | Column], name: str) -> DataFrame:
    """Assign consecutive global row numbers from 1 in one shuffle. `order` must have no ties."""
    sliced_df = _slice(rows, order)
    # One row per shuffle partition, so both the window and the broadcast are bounded.
    sizes_df = sliced_df.groupBy(_SLICE).agg(
        F.count("*").alias("size"), F.max(_POSITION).alias("last")
    )
    last_row_number = F.sum("size").over(_through_current_row(Window.orderBy(_SLICE)))
    offsets_df = sizes_df.select(
        _SLICE, (last_row_number - F.col("last")).alias("_shift")
    )
    row_number = (F.col(_POSITION) + F.col("_shift")).alias(name)
    return sliced_df.join(F.broadcast(offsets_df), _SLICE).select(
        row_number, *rows.columns
    )


def _slice(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort, then materialize to keep the sampled range boundaries stable."""
    sliced_df = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {_SLICE: F.spark_partition_id(), _POSITION: F.monotonically_increasing_id()}
        )
    )
    return materialize(sliced_df, "slices")
