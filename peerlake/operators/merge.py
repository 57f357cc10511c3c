"""MERGE for Parquet tables: insert unmatched rows and conditionally update or delete matched ones."""

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.operators.checks import DataQualityError
from peerlake.runtime import cached
from peerlake.sources.table import Snapshot, Table

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"

# Columns of the stored (target) or incoming (source) row, keyed by name.
ColumnMap = Mapping[str, Column]
Condition = Callable[[ColumnMap, ColumnMap], Column]
Assignments = Callable[[ColumnMap, ColumnMap], Mapping[str, Column]]


def always(stored: ColumnMap, incoming: ColumnMap) -> Column:
    """Return a condition that is true for every matched row."""
    return F.lit(True)


def never(stored: ColumnMap, incoming: ColumnMap) -> Column:
    """Return a condition that is false for every matched row."""
    return F.lit(False)


def differs_in(*names: str) -> Condition:
    """Build a null-safe condition that is true when any of the given columns differs."""
    return lambda stored, incoming: _to_struct(incoming, names) != _to_struct(
        stored, names
    )


def greater_in(*names: str) -> Condition:
    """Build the condition incoming > stored, comparing the columns in order with nulls first."""
    return lambda stored, incoming: _to_struct(incoming, names) > _to_struct(
        stored, names
    )


def less_in(*names: str) -> Condition:
    """Build the condition incoming < stored, comparing the columns in order with nulls first."""
    return lambda stored, incoming: _to_struct(incoming, names) < _to_struct(
        stored, names
    )


def whole_row(stored: ColumnMap, incoming: ColumnMap) -> ColumnMap:
    """Return assignments that update every column."""
    return incoming


def update_columns(*names: str) -> Assignments:
    """Build assignments that update only the given columns."""
    return lambda stored, incoming: {name: incoming[name] for name in names}


@dataclass(frozen=True)
class MergeRule:
    """Merge keys and the actions for matched rows, which are left unchanged by default.

    An incoming row that satisfies `delete_when` deletes the matching row and is never inserted.
    """

    keys: Sequence[str]
    update_when: Condition = never
    update: Assignments = whole_row
    delete_when: Callable[[ColumnMap], Column] = lambda incoming: F.lit(False)


@dataclass(frozen=True)
class MergeCounts:
    """Number of incoming rows per merge action."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    kept: int = 0


def plan_merge_actions(
    stored: DataFrame, incoming: DataFrame, rule: MergeRule
) -> DataFrame:
    """Dry-run a merge and return the key and `action` of each incoming row."""
    stored_cols, incoming_cols = _get_column_maps(stored, incoming)
    unmatched = F.when(rule.delete_when(incoming_cols), KEPT).otherwise(INSERTED)
    action = F.when(stored_cols[rule.keys[0]].isNull(), unmatched).otherwise(
        _merge_action(stored_cols, incoming_cols, rule)
    )
    joined_df = _join_on_keys(stored, incoming, rule, "right")
    return joined_df.select(
        *(incoming_cols[key] for key in rule.keys), action.alias("action")
    )


def merge_into(
    table: Table,
    incoming: DataFrame,
    rule: MergeRule,
    marks: Mapping[str, Any] | None = None,
    within: Collection[str] | None = None,
    log: Table | None = None,
) -> MergeCounts:
    """Merge rows with unique, non-null keys into a table, creating it if it does not exist.

    The first pass reads only the keys and the columns the rule compares. Pass `within` to prune
    the scan to those partitions when no others can contain the incoming keys. Only directories
    with an updated or deleted row are rewritten; inserts are appended. `log` is overwritten with
    the key and `action` of each inserted or matched row.
    """
    snapshot = table.snapshot()
    candidate_dirs = snapshot.folders if within is None else snapshot.folders_of(within)
    is_upsert = ~rule.delete_when(
        {name: F.col(name) for name in incoming.columns}
    ).eqNullSafe(True)
    if not candidate_dirs:
        committed = snapshot.commit(incoming.where(is_upsert), marks=marks)
        if log:
            log.overwrite(
                _build_insert_actions(
                    committed.read(committed.folders_added_since(snapshot.version)),
                    rule,
                )
            )
        return MergeCounts(inserted=committed.rows_written)

    # Repartition once for all three joins. Materializing the cache also gives Spark the size of
    # the incoming side; if it is small enough to broadcast, the stored keys are not shuffled.
    with cached(incoming.repartition(*rule.keys)) as incoming:
        upsert_count = _count_unique(incoming, rule.keys, is_upsert)
        with cached(
            _find_matches(snapshot, candidate_dirs, incoming, rule)
        ) as matches_df:
            counts, dirs_to_rewrite = _summarize_matches(matches_df)
            counts[INSERTED] = upsert_count - counts[UPDATED] - counts[KEPT]
            inserts_df = incoming.where(is_upsert).join(
                matches_df, list(rule.keys), "left_anti"
            )
            if dirs_to_rewrite or counts[INSERTED] or marks:
                rewritten_df = _apply_changes(
                    snapshot.read(dirs_to_rewrite), incoming, rule
                )
                output_df = rewritten_df.unionByName(
                    inserts_df.select(*rewritten_df.columns)
                )
                snapshot.commit(output_df, retire=dirs_to_rewrite, marks=marks)
            if log:
                log.overwrite(
                    _build_insert_actions(inserts_df, rule).union(
                        matches_df.drop("_folder")
                    )
                )
    return MergeCounts(**counts)


def _build_insert_actions(df: DataFrame, rule: MergeRule) -> DataFrame:
    return df.select(*rule.keys, F.lit(INSERTED).alias("action"))


def _count_unique(df: DataFrame, keys: Sequence[str], condition: Column) -> int:
    """Count rows matching `condition`. Raise on duplicate keys, which would fan out stored rows."""
    key_counts_df = df.groupBy(*keys).agg(
        F.count("*").alias("all"), F.count_if(condition).alias("met")
    )
    duplicate_count, match_count = key_counts_df.agg(
        F.count_if(F.col("all") > 1), F.sum("met")
    ).first()
    if duplicate_count:
        raise DataQualityError(
            f"cannot merge {duplicate_count} repeated value(s) of {', '.join(keys)}"
        )
    return match_count or 0


def _find_matches(
    snapshot: Snapshot, directories: list[str], incoming: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the key, action and directory of each stored row that matches an incoming row."""
    stored = snapshot.read(directories).withColumn("_folder", snapshot.folder_column())
    stored_cols, incoming_cols = _get_column_maps(stored, incoming)
    return _join_on_keys(stored, incoming, rule, "inner").select(
        *(stored_cols[key] for key in rule.keys),
        _merge_action(stored_cols, incoming_cols, rule).alias("_action"),
        "_folder",
    )


def _summarize_matches(matches_df: DataFrame) -> tuple[Counter, list[str]]:
    """Return the row count per action and the directories to rewrite.

    Collects at most three rows per directory to the driver.
    """
    counts, dirs_to_rewrite = Counter(), set()
    for action, directory, row_count in (
        matches_df.groupBy("_action", "_folder").count().collect()
    ):
        counts[action] += row_count
        if action != KEPT:
            dirs_to_rewrite.add(directory)
    return counts, sorted(dirs_to_rewrite)


def _apply_changes(
    stored: DataFrame, incoming: DataFrame, rule: MergeRule
) -> DataFrame:
    """Apply updates and deletes to the stored rows."""
    stored_cols, incoming_cols = _get_column_maps(stored, incoming)
    action = F.when(incoming_cols[rule.keys[0]].isNull(), KEPT).otherwise(
        _merge_action(stored_cols, incoming_cols, rule)
    )
    is_updated = action == UPDATED
    updates = {
        name: F.when(is_updated, value).otherwise(stored_cols[name])
        for name, value in rule.update(stored_cols, incoming_cols).items()
        if name in stored_cols
    }
    retained_df = _join_on_keys(stored, incoming, rule, "left").where(action != DELETED)
    return retained_df.select(
        *(value.alias(name) for name, value in {**stored_cols, **updates}.items())
    )


def _join_on_keys(
    stored: DataFrame, incoming: DataFrame, rule: MergeRule, how: str
) -> DataFrame:
    join_condition = [
        F.col(f"stored.{key}") == F.col(f"incoming.{key}") for key in rule.keys
    ]
    return stored.alias("stored").join(incoming.alias("incoming"), join_condition, how)


def _get_column_maps(
    stored: DataFrame, incoming: DataFrame
) -> tuple[ColumnMap, ColumnMap]:
    return (
        {name: F.col(f"stored.{name}") for name in stored.columns},
        {name: F.col(f"incoming.{name}") for name in incoming.columns},
    )


def _merge_action(
    stored_cols: ColumnMap, incoming_cols: ColumnMap, rule: MergeRule
) -> Column:
    return (
        F.when(rule.delete_when(incoming_cols), DELETED)
        .when(rule.update_when(stored_cols, incoming_cols), UPDATED)
        .otherwise(KEPT)
    )


def _to_struct(columns: ColumnMap, names: Sequence[str]) -> Column:
    return F.struct(*(columns[name] for name in names))
