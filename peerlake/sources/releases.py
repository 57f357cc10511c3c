"""Publish a set of tables atomically, so readers always see one consistent release.

Any engine that reads text and Parquet can use a release:

    <target>/releases/0000000002/fact_trades.txt    manifest of active files, one per line
    <target>/fact_trades/write=<id>/year=2025/...   data files, listed relative to <target>

The highest-numbered directory is the current release. It is created atomically, after its data
files are written.
"""

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from peerlake.operators.derived import refresh_partitions
from peerlake.runtime import run_concurrently
from peerlake.sources.files import Location, find_last_sequence_number, staging_folder
from peerlake.sources.table import Snapshot, Table

_VERSIONS_FILE = "versions.json"


class PublishTarget:
    """Table replicas under `<folder>/<prefix>`, and numbered releases that list their files."""

    def __init__(self, spark: SparkSession, folder: object, prefix: str = "gold"):
        self.spark = spark
        self.location = Location(spark, folder) / prefix

    def publish(self, tables: Mapping[str, Table]) -> int:
        """Copy each table's changes, publish a release and return the number of rows copied.

        Executors copy only the changed partitions. If any copy fails, no release is created.
        """

        def sync_table(name: str) -> tuple[int, int]:
            source = tables[name].snapshot()
            replica = Table(self.spark, self.location / name, source.partition_by)
            previous_version = replica.snapshot().version
            synced = refresh_partitions(source, replica, rebalance=False)
            return synced.version, (
                synced.rows_written if synced.version > previous_version else 0
            )

        release_number = find_last_sequence_number(self._release)
        released_versions = self._versions(release_number)
        results = run_concurrently(
            self.spark, *(partial(sync_table, name) for name in tables)
        )
        versions = released_versions | {
            name: version for name, (version, _) in zip(tables, results)
        }
        if versions != released_versions:
            with staging_folder(self.location / "_staging") as staging:
                for name, snapshot in self._snapshots(versions).items():
                    manifest = "".join(f"{name}/{path}\n" for path in snapshot.files())
                    (staging / f"release/{name}.txt").create_text(manifest)
                (staging / f"release/{_VERSIONS_FILE}").create_text(
                    json.dumps(versions)
                )
                staging.release("release", self._release(release_number + 1))
        return sum(row_count for _, row_count in results)

    def read(self) -> dict[str, DataFrame]:
        """Return the latest release's tables by name, or an empty dict if there is no release."""
        snapshots = self._snapshots(
            self._versions(find_last_sequence_number(self._release))
        )
        return {name: snapshot.read() for name, snapshot in snapshots.items()}

    def _snapshots(self, versions: Mapping[str, int]) -> dict[str, Snapshot]:
        return {
            n: Table(self.spark, self.location / n).snapshot(v)
            for n, v in versions.items()
        }

    def _versions(self, number: int) -> dict[str, int]:
        return (
            json.loads((self._release(number) / _VERSIONS_FILE).read_text())
            if number
            else {}
        )

    def _release(self, number: int) -> Location:
        return self.location / f"releases/{number:010d}"
