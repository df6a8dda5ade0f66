"""Helpers for running NumPy and Arrow code inside Spark tasks on size-bounded chunks of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.storage import folders
from reelmill.storage.scratch import (
    ScratchFolder,
    materialize_with_metrics,
    scratch_scope,
    get_shared_folder,
    make_unique_name,
)

# The columns of an output batch in schema order, as Arrow arrays, NumPy arrays or lists.
Columns = Sequence[Any]

# Small enough for the arrays computed from a chunk of text to fit in the CPU cache.
CHUNK_BYTES = 256 << 10
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source to the executors once per application, so they don't need it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    path = folders.qualify_path(
        spark, f"{get_shared_folder(spark)}/{make_unique_name(package_dir.name)}.zip"
    )
    file_system, hadoop_path = folders.locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    file_system.deleteOnExit(hadoop_path)
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices that chunk rows by size. A chunk may exceed `limit` by less than the size of its last row."""
    if len(sizes):
        weights = sizes.astype(np.int64) + 1
        split_points = (
            np.flatnonzero(np.diff((np.cumsum(weights) - weights) // limit)) + 1
        )
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
        )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about `limit` bytes in the `text` column."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in iter_chunk_slices(
                pc.binary_length(batch["text"]).to_numpy(), limit
            )
        )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes. `bytes` methods recognize only ASCII whitespace and letter case."""
    return texts.cast(pa.large_binary()).to_pylist()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    output_schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields unnamed columns matching the DDL string `output_schema`."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    output_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of `df`. Each call may return any number of rows."""
    return map_partitions(
        df,
        lambda batches: map(func, iter_text_chunks(batches, chunk_bytes)),
        output_schema,
    )


def make_text_udf(
    func: Callable[[pa.Array], Columns], output_schema: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to a text column in chunks and returns an `output_schema` struct."""
    ship_library(SparkSession.active())
    return_type = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        results = (
            func(texts[row_slice])
            for row_slice in iter_chunk_slices(
                pc.binary_length(texts).to_numpy(), CHUNK_BYTES
            )
        )
        structs = [
            pa.record_batch(list(columns), schema=arrow_schema).to_struct_array()
            for columns in results
        ]
        return pa.chunked_array(structs, pa.struct(arrow_schema)).combine_chunks()

    return F.arrow_udf(process_texts, return_type)


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. Text shuffles are corpus-sized and otherwise accumulate until GC."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def checkpoint_with_metrics(
    df: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` to the shared folder, compute the aggregate `metrics` and clean up its shuffle files."""
    with _shuffle_file_cleanup(df.sparkSession):
        return materialize_with_metrics(df, label, **metrics)


def checkpoint_rows(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint `df` like `checkpoint_with_metrics`, without computing metrics."""
    return checkpoint_with_metrics(df, label)[0]


def checkpoint_stage(
    spark: SparkSession,
    build_stage: Callable[[], DataFrame],
    label: str,
    num_buckets: int = 0,
) -> DataFrame:
    """Checkpoint the output of `build_stage`, optionally bucketed by `doc_id`, then delete its intermediate data."""
    output_folder = ScratchFolder(spark, label)
    with scratch_scope():
        df = build_stage()
        with _shuffle_file_cleanup(spark):
            return (
                output_folder.write_bucketed(df, "doc_id", num_buckets)
                if num_buckets
                else output_folder.write(df)[0]
            )
