"""Incrementally refresh derived tables from changes to their source table."""

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.operators.frames import union_all
from peerlake.sources.table import Snapshot, Table, partition_of

Derivation = Callable[[DataFrame], DataFrame]

_SOURCE_METADATA_KEY = "source"


def build_progress_metadata(source: Snapshot | None) -> dict[str, Any]:
    """Build commit metadata that records the processed `source` version, or no source if None."""
    return {_SOURCE_METADATA_KEY: {source.table_id: source.version} if source else {}}


def has_source_version(target: Snapshot) -> bool:
    """Return whether the target's metadata records a processed source version."""
    return bool(target.marks.get(_SOURCE_METADATA_KEY))


def get_processed_version(target: Snapshot, source: Snapshot) -> int:
    """Return the target's last processed `source` version, or 0 if not built from that source."""
    return target.marks.get(_SOURCE_METADATA_KEY, {}).get(source.table_id, 0)


def get_changed_partitions(source: Snapshot, version: int) -> set[str]:
    """Return the partitions with rows added or removed since `version`."""
    return _get_partitions(
        set(source.folders) ^ set(source.table.snapshot(version).folders)
    )


def refresh_partitions(
    source: Snapshot,
    target: Table,
    derive: Derivation = lambda df: df,
    rebalance: bool = True,
) -> Snapshot:
    """Recompute the target's partitions whose source partitions changed since the last refresh.

    Both tables must share the same partitioning, and `derive` must not move rows between
    partitions. A changed partition with no output rows is emptied; unchanged partitions are not
    rewritten. Progress is committed with the data, so an interrupted refresh is safe to rerun.
    """
    current = target.snapshot()
    processed_version = get_processed_version(current, source)
    if processed_version == source.version:
        return current
    changed_partitions = get_changed_partitions(source, processed_version)
    return current.commit(
        derive(source.read(source.folders_of(changed_partitions))),
        retire=(
            current.folders_of(changed_partitions)
            if processed_version
            else current.folders
        ),
        marks=build_progress_metadata(source),
        rebalance=rebalance,
    )


def refresh_totals(source: Snapshot, target: Table, add_up: Derivation) -> Snapshot:
    """Like `refresh_partitions`, for an aggregation that can re-aggregate its own output.

    Append-only partitions are not rescanned: their new rows are merged into the stored totals.
    """
    current = target.snapshot()
    processed_version = get_processed_version(current, source)
    if processed_version in (0, source.version):
        return refresh_partitions(source, target, add_up)
    added_folders = source.folders_added_since(processed_version)
    rewritten = _get_partitions(source.folders_retired_since(processed_version))
    append_only = _get_partitions(added_folders) - rewritten
    pending_df = source.read({*added_folders, *source.folders_of(rewritten)})
    totals_df = add_up(
        union_all([pending_df, current.read(current.folders_of(append_only))])
    )
    return current.commit(
        totals_df,
        current.folders_of(append_only | rewritten),
        build_progress_metadata(source),
    )


def get_changed_rows(source: Snapshot, version: int) -> DataFrame:
    """Return rows inserted or deleted since `version`. Assumes the table has no duplicate rows."""
    added_df = source.read(source.folders_added_since(version))
    removed_df = source.table.snapshot(version).read(
        source.folders_retired_since(version)
    )
    counts_df = added_df.unionByName(removed_df).groupBy(*added_df.columns).count()
    return counts_df.where(F.col("count") == 1).drop("count")


def _get_partitions(folders: Iterable[str]) -> set[str]:
    return set(map(partition_of, folders))
