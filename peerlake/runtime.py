"""Scratch space on shared storage and utilities for running Spark actions."""

import atexit
import functools
import io
import shutil
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

from pyspark import SparkContext, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from peerlake.sources.files import Location, OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_CONCURRENT_ACTIONS = 16

T = TypeVar("T")

_cleanup_scope: ContextVar[list[OwnFolder] | None] = ContextVar(
    "folders to release", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, which all executors can access.

    Falls back to a temporary folder only in local mode.
    """
    context = spark.sparkContext
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_path:
        return configured_path.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {SHARED_FOLDER_SETTING} to a folder on shared storage")
    return _temporary_folder()


@functools.cache
def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="peerlake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    This truncates lineage, freezes nondeterministic columns, and survives executor loss.
    The files are retained until the enclosing `work_scope` exits.
    """
    return _materialize_to_parquet(_cleanup_scope.get(), rows, label)


@contextmanager
def work_scope() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """On exit, delete the files that `materialize` wrote inside the block.

    Yields a `materialize` bound to the parent scope, for results that must outlive this one.
    """
    materialize_in_parent = functools.partial(
        _materialize_to_parquet, _cleanup_scope.get()
    )
    folders = []
    token = _cleanup_scope.set(folders)
    try:
        yield materialize_in_parent
    finally:
        _cleanup_scope.reset(token)
        for folder in folders:
            folder.remove()


def _materialize_to_parquet(
    scope: list[OwnFolder] | None, rows: DataFrame, label: str
) -> DataFrame:
    spark = rows.sparkSession
    folder = OwnFolder(spark, new_work_folder(spark, label))
    if scope is not None:
        scope.append(folder)
    rows.write.parquet(folder.uri)
    return spark.read.schema(rows.schema).parquet(folder.uri)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup immediately after each action inside the block.

    Otherwise, shuffle files accumulate on executor disks until JVM garbage collection runs.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@functools.cache
def ship_package(context: SparkContext) -> None:
    """Distribute this package as a zip so that executors can import it without installing it."""

    def add_to_archive(folder: Traversable, path: str) -> None:
        for entry in folder.iterdir():
            if entry.is_dir():
                add_to_archive(entry, f"{path}/{entry.name}")
            elif entry.name.endswith(".py"):
                archive.writestr(f"{path}/{entry.name}", entry.read_bytes())

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        add_to_archive(resources.files(__package__), __package__)
    spark = SparkSession.active()
    target = Location(spark, f"{new_work_folder(spark, __package__)}.zip")
    target.create_file(buffer.getvalue())
    context.addPyFile(target.qualified())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the block exits; lost partitions are recomputed from lineage."""
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so that small jobs do not leave the cluster idle.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
