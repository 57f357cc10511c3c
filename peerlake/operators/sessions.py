"""Skew-tolerant sessionization by inactivity gap.

session_window sorts all events for a key in one task. This module first pre-aggregates events into
time slots no longer than the gap. A slot never spans two sessions, so only the slots need sorting,
and the number of slots per key is bounded by the time range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F


def aggregate_time_slots(
    spans_df: DataFrame, keys: Sequence[str], gap_ms: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Aggregate events or partial aggregates by key and time slot.

    The input must have `sum_cols`, plus start_ms and end_ms, which are equal for a single event.
    """
    slot_start = F.try_subtract("start_ms", F.pmod("start_ms", gap_ms)).alias("_part")
    return _aggregate_spans(spans_df.groupBy(*keys, slot_start), sum_cols)


def sessionize_slots(
    slots_df: DataFrame, keys: Sequence[str], gap_ms: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's slots into sessions; only a gap longer than `gap_ms` starts a new session."""
    window = Window.partitionBy(*keys).orderBy("start_ms")
    is_same_session = F.try_subtract("start_ms", F.lag("end_ms").over(window)) <= gap_ms
    flagged_df = slots_df.withColumn("_opens", F.when(is_same_session, 0).otherwise(1))
    sessionized_df = flagged_df.withColumn("_part", F.sum("_opens").over(window))
    return _aggregate_spans(sessionized_df.groupBy(*keys, "_part"), sum_cols)


def _aggregate_spans(grouped: GroupedData, sum_cols: Sequence[str]) -> DataFrame:
    time_bounds = [F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")]
    return grouped.agg(
        *time_bounds, *(F.sum(name).alias(name) for name in sum_cols)
    ).drop("_part")
