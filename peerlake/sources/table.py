"""Partitioned Parquet tables with atomic commits.

Overwriting Parquet in place is not atomic, so every write goes to its own directory:

    <table>/write=<id>/year=2025/month=1/day=30/part-....parquet
    <table>/_versions/0000000007.json

A version file, written last, lists the partition directories that make up the table. A job that
stops before then leaves the table unchanged. The file also stores progress markers (`marks`), so
a job can commit its progress atomically with its data. A table supports one writer at a time,
and partition columns must be numbers, dates or booleans.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peerlake.operators.frames import create_empty_df
from peerlake.schemas import TEXT, build_struct
from peerlake.sources.files import Location, find_last_sequence_number


def partition_of(folder: str) -> str:
    """Return the partition of a table directory, such as year=2025/month=1/day=30."""
    return folder.partition("/")[2]


class Table:
    """A versioned table at a path. `partition_by` applies only when the table is created."""

    def __init__(
        self, spark: SparkSession, path: object, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.partition_by = list(partition_by)

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return the snapshot at a version (default: latest). Version 0 precedes table creation."""
        if version is None:
            version = find_last_sequence_number(self.version_file)
        if version == 0:
            return Snapshot(self, 0, uuid.uuid4().hex, self.partition_by)
        return Snapshot(self, **json.loads(self.version_file(version).read_text()))

    def version_file(self, version: int) -> Location:
        """Return the location of a version's metadata file."""
        return self.location / f"_versions/{version:010d}.json"

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.snapshot().exists

    def read(self) -> DataFrame:
        """Read the latest snapshot; later commits do not affect the returned DataFrame."""
        return self.snapshot().read()

    def append(self, df: DataFrame, rebalance: bool = True) -> "Snapshot":
        """Append rows; see `Snapshot.commit`."""
        return self.snapshot().commit(df, rebalance=rebalance)

    def overwrite(self, df: DataFrame) -> "Snapshot":
        """Replace all rows; `df` may be derived from the table itself."""
        current = self.snapshot()
        return current.commit(df, retire=current.folders)

    def compact(self, max_folders: int = 8) -> "Snapshot":
        """Rewrite partitions that small writes split across more than `max_folders` directories."""
        current = self.snapshot()
        folder_counts = Counter(map(partition_of, current.folders))
        folders = current.folders_of(
            {name for name, n in folder_counts.items() if n > max_folders}
        )
        return (
            current.commit(current.read(folders), retire=folders)
            if folders
            else current
        )

    def unused_folders(self, keep_versions: int = 10) -> list[str]:
        """List directories unreferenced by recent versions, for a retention policy to expire."""
        current = self.snapshot()
        retained = range(
            max(current.version - keep_versions, 0) + 1, current.version + 1
        )
        referenced = {
            folder for version in retained for folder in self.snapshot(version).folders
        }
        pattern = "/".join(f"{name}=*" for name in ("write", *current.partition_by))
        return [
            f"{self.location}/{f}"
            for f in self.location.find(pattern)
            if f not in referenced
        ]


@dataclass(frozen=True)
class Snapshot:
    """One version of a table, and the base for the next commit.

    `retired` lists logically deleted directories that share a write ID with an entry in `folders`.
    """

    table: Table
    version: int
    table_id: str
    partition_by: list[str]
    schema: dict[str, Any] | None = None
    folders: list[str] = field(default_factory=list)
    retired: list[str] = field(default_factory=list)
    marks: dict[str, Any] = field(default_factory=dict)
    rows_written: int = 0

    @property
    def exists(self) -> bool:
        """Whether the table had been created at this version."""
        return self.version > 0

    @property
    def partitions(self) -> set[str]:
        """The non-empty partitions."""
        return set(map(partition_of, self.folders))

    def folders_of(self, partitions: Collection[str]) -> list[str]:
        """Return the directories of the given partitions."""
        return [folder for folder in self.folders if partition_of(folder) in partitions]

    def folders_added_since(self, version: int) -> list[str]:
        """Return the directories added since an earlier version."""
        return sorted(set(self.folders) - set(self.table.snapshot(version).folders))

    def folders_retired_since(self, version: int) -> list[str]:
        """Return the directories of an earlier version that this one no longer references."""
        return sorted(set(self.table.snapshot(version).folders) - set(self.folders))

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the given directories (default: all) without listing files in the others."""
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self.table.location}")
        root = self.table.location.uri
        schema = StructType.fromJson(self.schema)
        selected = set(self.folders if folders is None else folders)
        if not selected:
            return create_empty_df(self.table.spark, schema)
        paths = _collapse_paths(
            selected, avoiding={*self.folders, *self.retired} - selected
        )
        reader = self.table.spark.read.schema(build_struct(schema, write=TEXT))
        df = reader.option("basePath", root).parquet(
            *(f"{root}/{path}" for path in paths)
        )
        return df.select(*schema.fieldNames())

    def files(self) -> list[str]:
        """List this snapshot's Parquet files, relative to the table root."""
        active = set(self.folders)
        partition_glob = "/*" * len(self.partition_by)
        patterns = sorted(
            {f"{_get_write_id(folder)}{partition_glob}/*.parquet" for folder in active}
        )
        matches = (
            path for pattern in patterns for path in self.table.location.find(pattern)
        )
        return [path for path in matches if path.rpartition("/")[0] in active]

    def folder_column(self) -> Column:
        """Return a column with each row's directory. Valid only on the direct result of `read`."""
        depth = len(self.partition_by) + 1
        relative_path = F.substring_index(F.col("_metadata.file_path"), "/", -depth - 1)
        return F.substring_index(relative_path, "/", depth)

    def commit(
        self,
        df: DataFrame,
        retire: Collection[str] = (),
        marks: Mapping[str, Any] | None = None,
        rebalance: bool = True,
    ) -> "Snapshot":
        """Commit the next version, adding `df` and logically deleting the `retire` directories.

        Rebalancing coalesces small partitions into few files and splits large ones across many
        tasks. Disable it to avoid the shuffle when the rows are already grouped by partition.
        """
        retained = set(self.folders) - set(retire)
        if unknown := set(retire) - set(self.folders):
            raise ValueError(f"{self.table.location} has no folders {sorted(unknown)}")
        if retained and _column_types(df.schema) != _column_types(
            StructType.fromJson(self.schema)
        ):
            raise ValueError(f"rows do not have the columns of {self.table.location}")
        if rebalance:
            df = df.hint("rebalance", *self.partition_by)
        new_folders, row_count = self._write(df)
        active_write_ids = set(map(_get_write_id, retained))
        committed = replace(
            self,
            version=self.version + 1,
            schema=self.schema if retained else build_struct(df.schema).jsonValue(),
            folders=sorted(retained.union(new_folders)),
            retired=sorted(
                f
                for f in (*self.retired, *retire)
                if _get_write_id(f) in active_write_ids
            ),
            marks={**self.marks, **(marks or {})},
            rows_written=row_count,
        )
        metadata = {
            f.name: getattr(committed, f.name)
            for f in fields(self)
            if f.name != "table"
        }
        self.table.version_file(committed.version).create_text(json.dumps(metadata))
        return committed

    def _write(self, df: DataFrame) -> tuple[list[str], int]:
        write_id = f"write=v{self.version + 1}-{uuid.uuid4().hex[:8]}"
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.partitionBy(*self.partition_by).parquet(
            f"{self.table.location}/{write_id}"
        )
        row_count = observation.get["rows"]
        pattern = "/".join([write_id, *(f"{name}=*" for name in self.partition_by)])
        return (self.table.location.find(pattern) if row_count else []), row_count


def _get_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _collapse_paths(folders: Iterable[str], avoiding: Iterable[str]) -> list[str]:
    """Collapse directories into their highest ancestors that contain nothing in `avoiding`."""

    def iter_prefixes(folder: str) -> Iterable[str]:
        return accumulate(folder.split("/"), lambda parent, name: f"{parent}/{name}")

    excluded = {path for folder in avoiding for path in iter_prefixes(folder)}
    return sorted(
        {
            next(p for p in iter_prefixes(folder) if p not in excluded)
            for folder in folders
        }
    )


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
