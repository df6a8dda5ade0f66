"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelmill.storage import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory.

    It may be unset only in local mode, where all tasks run on one machine and a temporary directory is enough.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmill-"))
    return sc.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    """Generate a unique name that is valid as both a folder name and a catalog identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders and scratch lakes that this thread created inside the block."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def register_cleanup(callback: Callable[[], None]) -> None:
    """Run `callback` when the innermost `scratch_scope`, if any, exits. Callbacks run in LIFO order."""
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(callback)


class ScratchFolder:
    """A uniquely named temporary folder inside the shared folder.

    It is removed when its `with` block or `scratch_scope` exits. Otherwise it is kept until the application
    exits, because results are read lazily.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self.name = make_unique_name(prefix)
        self.path = f"{get_shared_folder(spark)}/{self.name}"
        self._file_system, self._location = folders.locate(spark, self.path)
        register_cleanup(self.discard)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def write(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write `rows` and return the materialized DataFrame with the `metrics` observed in the same pass."""
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        rows.write.options(**folders.NO_SUCCESS_MARKER_OPTIONS).parquet(self.path)
        self._file_system.deleteOnExit(self._location)
        return self._spark.read.schema(rows.schema).parquet(self.path), (
            observation.get if metrics else {}
        )

    def write_bucketed(self, rows: DataFrame, key: str, buckets: int) -> DataFrame:
        """Write one file per bucket of `key` and return a DataFrame that joins on `key` without a shuffle.

        Spark reads bucketing metadata only from the catalog. The table can be dropped immediately because the
        resolved scan retains the bucket spec.
        """
        writer = (
            rows.repartition(buckets, key)
            .write.options(**folders.NO_SUCCESS_MARKER_OPTIONS)
            .bucketBy(buckets, key)
        )
        writer.saveAsTable(
            self.name,
            format="parquet",
            path=folders.qualify_path(self._spark, self.path),
        )
        self._file_system.deleteOnExit(self._location)
        try:
            return self._spark.table(self.name)
        finally:
            self._spark.sql(f"DROP TABLE {self.name}")

    def discard(self) -> None:
        """Delete the folder. Call this only after all reads from it have finished."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to the shared folder and read them back.

    This truncates lineage like a checkpoint. Parquet also allows downstream column pruning and gives the
    optimizer the actual size instead of an estimate that grows with every join in a loop.
    """
    return materialize_with_metrics(rows, prefix)[0]


def materialize_with_metrics(
    rows: DataFrame, prefix: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the aggregate `metrics` in the same pass."""
    return ScratchFolder(rows.sparkSession, prefix).write(rows, **metrics)


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, retaining only the latest checkpoint."""

    def __init__(self, prefix: str):
        self._purpose = prefix
        self._latest: ScratchFolder | None = None

    def advance(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `materialize_with_metrics`, but invalidates the DataFrame returned by the previous call."""
        previous, self._latest = self._latest, ScratchFolder(
            rows.sparkSession, self._purpose
        )
        result = self._latest.write(rows, **metrics)
        if previous:
            previous.discard()
        return result
