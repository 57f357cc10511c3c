"""Tests that commits are atomic and that merges and refreshes rewrite only affected partitions."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from peerlake.operators import merge
from peerlake.operators.checks import DataQualityError
from peerlake.operators.derived import (
    get_changed_rows,
    refresh_partitions,
    refresh_totals,
)
from peerlake.operators.merge import MergeCounts, MergeRule, merge_into
from peerlake.sources.table import Table
from tests.support import rows
from tests.support.compare import values
from tests.support.stops import Stopped

INITIAL_ROWS = [("a", 1, 1), ("b", 1, 1), ("c", 1, 2), ("d", 1, None)]
HIGHEST_RANK_RULE = MergeRule(
    ["key"],
    update_when=merge.greater_in("rank"),
    delete_when=lambda row: row["rank"] < 0,
)


@pytest.fixture
def ranked(spark):
    return lambda *records: rows.table(spark, "key string, rank int, day int", records)


@pytest.fixture
def table(spark, tmp_path, ranked):
    partitioned_table = Table(spark, tmp_path / "a table", ["day"])
    partitioned_table.append(ranked(*INITIAL_ROWS))
    return partitioned_table


def read_table_rows(table):
    return values(table.read(), "key", "rank", "day")


def list_partition_files(table, day):
    return [path for path in table.read().inputFiles() if f"/day={day}/" in path]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_reader_has_snapshot_isolation_during_self_overwrite(table):
    snapshot_df = table.read()

    table.overwrite(snapshot_df.where(F.col("key") == "c"))

    assert read_table_rows(table) == [("c", 1, 2)]
    assert snapshot_df.count() == 4


def test_conflicting_commit_from_stale_snapshot_fails(table, ranked):
    base_snapshot = table.snapshot()
    base_snapshot.commit(ranked(("e", 1, 1)))

    with pytest.raises(FileExistsError):
        base_snapshot.commit(ranked(("f", 1, 1)))
    assert values(table.read(), "key") == [*"abcde"]


def test_append_rejects_schema_mismatch(table, ranked):
    with pytest.raises(ValueError, match="columns"):
        table.append(ranked(("e", 1, 1)).drop("rank"))


def test_compaction_preserves_rows_and_leaves_unreferenced_folders_on_disk(
    table, ranked
):
    table.append(ranked(("e", 1, 1)))
    rows_before = read_table_rows(table)

    assert len(table.compact(max_folders=1).folders) == 3
    assert read_table_rows(table) == rows_before
    assert table.unused_folders(keep_versions=2) == []
    assert [Path(folder).exists() for folder in table.unused_folders(1)] == [True, True]


def test_merge_inserts_updates_deletes_without_rewriting_other_partitions(
    table, ranked
):
    source_df = ranked(
        ("a", 2, 3), ("c", 1, 9), ("d", -1, 9), ("e", None, 2), ("x", -1, 9)
    )
    files_before = list_partition_files(table, 2)
    actions = dict(
        merge.plan_merge_actions(table.read(), source_df, HIGHEST_RANK_RULE).collect()
    )

    counts = merge_into(table, source_df, HIGHEST_RANK_RULE)

    assert actions == {
        "a": "updated",
        "c": "kept",
        "d": "deleted",
        "e": "inserted",
        "x": "kept",
    }
    assert counts == MergeCounts(inserted=1, updated=1, deleted=1, kept=1)
    assert read_table_rows(table) == [
        ("a", 2, 3),
        ("b", 1, 1),
        ("c", 1, 2),
        ("e", None, 2),
    ]
    assert set(files_before) < set(list_partition_files(table, 2))


def test_merge_is_atomic_and_idempotent(table, ranked, stops):
    source_df = ranked(("a", 2, None), ("e", 1, 1))
    stops.before_commit(table)

    with pytest.raises(Stopped):
        merge_into(table, source_df, HIGHEST_RANK_RULE)
    assert read_table_rows(table) == INITIAL_ROWS

    assert merge_into(table, source_df, HIGHEST_RANK_RULE) == MergeCounts(
        inserted=1, updated=1
    )
    assert merge_into(table, source_df, HIGHEST_RANK_RULE) == MergeCounts(kept=2)
    assert table.snapshot().version == 2


def test_merge_rejects_duplicate_keys(table, ranked):
    with pytest.raises(DataQualityError, match="1 repeated"):
        merge_into(table, ranked(("a", 2, 1), ("a", 3, 1)), HIGHEST_RANK_RULE)


def test_merge_updates_only_selected_columns_with_null_safe_comparison(table, ranked):
    rule = MergeRule(
        ["key"],
        update_when=merge.differs_in("rank"),
        update=merge.update_columns("rank"),
    )

    merge_into(table, ranked(("a", None, 9), ("b", 1, 9)), rule)

    assert read_table_rows(table) == [("a", None, 1), *INITIAL_ROWS[1:]]


@pytest.mark.parametrize("refresh", [refresh_partitions, refresh_totals])
def test_derived_totals_refresh_incrementally(spark, tmp_path, table, ranked, refresh):
    def sum_rank_by_day(df):
        return df.groupBy("day").agg(F.sum("rank").alias("rank"))

    totals = Table(spark, tmp_path / "totals", ["day"])
    refresh(table.append(ranked(("e", 7, 4))), totals, sum_rank_by_day)
    files_before = list_partition_files(totals, 4)

    merge_into(table, ranked(("a", 5, 2), ("d", -1, None)), HIGHEST_RANK_RULE)
    version = refresh(table.snapshot(), totals, sum_rank_by_day).version

    assert values(totals.read(), "day", "rank") == [(1, 1), (2, 6), (4, 7)]
    assert list_partition_files(totals, 4) == files_before
    assert refresh(table.snapshot(), totals, sum_rank_by_day).version == version


def test_get_changed_rows_excludes_rewritten_but_unchanged_rows(table, ranked):
    merge_into(table, ranked(("a", 2, 1)), HIGHEST_RANK_RULE)

    assert values(get_changed_rows(table.snapshot(), 1), "key", "rank") == [
        ("a", 1),
        ("a", 2),
    ]
