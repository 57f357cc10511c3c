"""The landing zone: raw trades as plain Parquet, one `batch_id=<UTC time>` directory per batch."""

import hashlib
import logging
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from peerlake.functions.numbers import truncate_to_long
from peerlake.operators.frames import create_empty_df, union_all
from peerlake.runtime import run_concurrently
from peerlake.schemas import INTEGER, LANDED_TRADE, build_struct
from peerlake.sources.files import Location, OwnFolder, staging_folder

logger = logging.getLogger(__name__)

CLEANUP_MODES = ("none", "delete", "processed")

_BATCH_PREFIX = "batch_id="
# File name prefix that distinguishes this library's files from those of other producers.
_NATIVE_FILE_MARKER = "peerlake"
_BATCHES_PER_LISTING = 32


@dataclass(frozen=True)
class BatchFingerprint:
    """A hash of a batch's file names, and whether this library wrote all of the files.

    Batches are append-only: files may be added but not modified.
    """

    fingerprint: str
    is_ours: bool


class LandingZone:
    """Batches pending ingestion into bronze. The archive is a sibling `_processed` directory."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.location = Location(spark, path)
        # Batch directories created by this instance, keyed by fingerprint as of its last write.
        self._made: dict[str, OwnFolder] = {}

    @property
    def processed(self) -> "LandingZone":
        """The archive of loaded batches."""
        return LandingZone(self.spark, self.location.sibling("_processed"))

    def batch_ids(self) -> list[str]:
        """Return the IDs of pending batches, oldest first."""
        return [
            name.removeprefix(_BATCH_PREFIX)
            for name in self.location.find(f"{_BATCH_PREFIX}*")
        ]

    def batches(
        self, batch_ids: Collection[str] | None = None
    ) -> dict[str, BatchFingerprint]:
        """Return fingerprints of the given batches (default: all), skipping any without files."""
        return {
            batch_id: BatchFingerprint(
                hashlib.sha256(" ".join(paths).encode()).hexdigest(),
                all(
                    path.partition("/")[2].startswith(_NATIVE_FILE_MARKER)
                    for path in paths
                ),
            )
            for batch_id, paths in self._files(
                self.batch_ids() if batch_ids is None else batch_ids
            )
        }

    def read(self, batch_ids: Collection[str] | None = None) -> DataFrame:
        """Read the given batches (default: all).

        Other producers may store create_time as a double or a string. It is truncated to a bigint,
        or set to null if it cannot be parsed, and `landed_type` records the source type.
        """
        batches = self.batches(batch_ids)
        paths_by_type = defaultdict(list)
        paths_by_type[INTEGER] = [
            _BATCH_PREFIX + name for name, b in batches.items() if b.is_ours
        ]
        probes = [
            partial(self._time_types, name)
            for name, b in batches.items()
            if not b.is_ours
        ]
        for types_by_path in run_concurrently(self.spark, *probes):
            for path, dtype in types_by_path.items():
                paths_by_type[dtype].append(path)
        return union_all(
            self._read_as(dtype, paths) for dtype, paths in paths_by_type.items()
        )

    def read_stream(self, max_files: int | None = None) -> DataFrame:
        """Stream landed files, reading each once. Requires create_time to be a bigint."""
        reader = self.spark.readStream.schema(LANDED_TRADE).option(
            "basePath", self.location.uri
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # Moved files keep their modification times, so the stream must not skip old files.
        reader = reader.option("maxFileAge", "36500d")
        return reader.parquet(f"{self.location}/{_BATCH_PREFIX}*").select(
            *LANDED_TRADE.fieldNames()
        )

    def land(self, df: DataFrame) -> int:
        """Write rows partitioned by batch_id and return the input row count.

        New batch directories are created atomically. Existing batches receive only missing rows,
        so the write is idempotent. Each task writes one file per batch it holds, so pass a
        DataFrame that is already partitioned by batch.
        """
        df = union_all(
            [create_empty_df(self.spark, LANDED_TRADE), _with_integer_create_time(df)]
        )
        observation = Observation()
        with staging_folder(self.location / "_staging") as staging:
            _write(df.observe(observation, F.count("*").alias("rows")), staging)
            self._take_in(staging)
        return observation.get["rows"]

    def retire(
        self, loaded: Mapping[str, str], mode: str, native_only: bool = False
    ) -> list[str]:
        """Clean up batches whose fingerprints are unchanged since loading, and return their IDs.

        `processed` archives them; `native_only` limits this to batches written by this library.
        `delete` always skips other producers' batches. It deletes those written by this instance
        and archives those from earlier runs, so a job only deletes data created in the same run.
        """
        if mode not in CLEANUP_MODES:
            raise ValueError(
                f"cleanup mode must be one of {CLEANUP_MODES}, not {mode!r}"
            )
        if mode == "none":
            return []
        any_producer = mode == "processed" and not native_only
        batches = self.batches(loaded.keys() & set(self.batch_ids())).items()
        eligible_ids = [
            n
            for n, b in batches
            if b.fingerprint == loaded[n] and (b.is_ours or any_producer)
        ]
        for batch_id in eligible_ids:
            folder = self._made.pop(loaded[batch_id], None)
            if mode == "delete" and folder:
                folder.remove()
                continue
            if mode == "delete":
                logger.warning(
                    "batch %s is from an earlier run, so it is archived", batch_id
                )
            self._archive(batch_id)
        return eligible_ids

    def _files(self, batch_ids: Collection[str]) -> Iterator[tuple[str, list[str]]]:
        """Yield each batch's ID and file paths, listing a bounded number of batches at a time."""
        patterns = [
            f"{_BATCH_PREFIX}{batch_id}/[^_.]*" for batch_id in sorted(batch_ids)
        ]
        for start in range(0, len(patterns), _BATCHES_PER_LISTING):
            matches = self.location.find(
                *patterns[start : start + _BATCHES_PER_LISTING]
            )
            for folder, paths in groupby(
                matches, key=lambda path: path.partition("/")[0]
            ):
                yield folder.removeprefix(_BATCH_PREFIX), list(paths)

    def _time_types(self, batch_id: str) -> dict[str, DataType]:
        """Infer the create_time type of a batch directory, or of each file if schemas conflict."""

        def infer_type(path: str) -> DataType:
            schema = self.spark.read.parquet(
                (self.location / path).uri, mergeSchema=True
            ).schema
            return build_struct(LANDED_TRADE, schema)["create_time"].dataType

        try:
            return {_BATCH_PREFIX + batch_id: infer_type(_BATCH_PREFIX + batch_id)}
        except Py4JJavaError:
            return {
                path: infer_type(path)
                for _, paths in self._files([batch_id])
                for path in paths
            }

    def _read_as(self, time_type: DataType, paths: list[str]) -> DataFrame:
        schema = build_struct(LANDED_TRADE, create_time=time_type)
        root = self.location.uri
        reader = self.spark.read.schema(schema).option("basePath", root)
        uris = [f"{root}/{path}" for path in paths]
        df = reader.parquet(*uris) if uris else create_empty_df(self.spark, schema)
        landed_type = F.lit(time_type.simpleString()).alias("landed_type")
        return _with_integer_create_time(df).select(
            *LANDED_TRADE.fieldNames(), landed_type
        )

    def _take_in(self, staging: OwnFolder) -> None:
        """Commit staged batches to the zone and track those written only by this instance."""
        staged = LandingZone(self.spark, staging)
        staged_ids = set(staged.batch_ids())
        existing_ids = staged_ids & set(self.batch_ids())
        owned = {
            n: self._made.pop(b.fingerprint, None)
            for n, b in self.batches(existing_ids).items()
        }
        try:
            for batch_id in sorted(staged_ids - existing_ids):
                owned[batch_id] = staging.release(
                    _BATCH_PREFIX + batch_id, self._folder(batch_id)
                )
            if existing_ids:
                staged_df, existing_df = (
                    zone.read(existing_ids).drop("landed_type")
                    for zone in (staged, self)
                )
                _write(staged_df.subtract(existing_df.distinct()), self.location)
        finally:
            batches = self.batches(
                [batch_id for batch_id, folder in owned.items() if folder]
            )
            self._made |= {
                batch.fingerprint: owned[name] for name, batch in batches.items()
            }

    def _archive(self, batch_id: str) -> None:
        folder = self._folder(batch_id)
        target = self.processed._folder(batch_id)
        if target.exists():
            # The batch was landed again. Use a hidden subdirectory, which archive readers skip.
            target = target / f"_again-{uuid.uuid4().hex}"
        folder.move_to(target)

    def _folder(self, batch_id: str) -> Location:
        return self.location / (_BATCH_PREFIX + batch_id)


def _with_integer_create_time(df: DataFrame) -> DataFrame:
    create_time = truncate_to_long(
        F.col("create_time"), df.schema["create_time"].dataType
    )
    return df.withColumn("create_time", create_time)


def _write(df: DataFrame, zone: Location) -> None:
    writer = df.write.option("mapreduce.output.basename", _NATIVE_FILE_MARKER)
    writer.mode("append").partitionBy("batch_id").parquet(zone.uri)
