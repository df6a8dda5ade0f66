"""Build a version history with validity intervals (SCD Type 2) from repeated observations of a record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.operators.ordered import with_chunk_ids
from reelmill.storage.scratch import materialize


def build_version_history(
    observations: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return one row per run of consecutive equal `value_cols` for each key, ordered by `time_col` and `tiebreak_col`.

    The output has the key, `version` (from 1), the values, the run length (`observations`), `valid_from` and
    `valid_to` (null for the current version). Runs are detected independently within each chunk. Only a chunk's
    first and last runs can cross its boundaries, so the per-key window processes at most two rows per chunk.
    """
    records = observations.select(
        F.col(key).alias("key"),
        F.col(time_col).alias("valid_from"),
        F.col(tiebreak_col).alias("tiebreak"),
        F.struct(*value_cols).alias("content"),
    )
    runs = materialize(
        _find_runs_within_chunks(
            with_chunk_ids(records, ["key", "valid_from", "tiebreak"])
        ),
        "runs",
    )
    is_boundary = F.expr("run = 1 OR valid_to IS NULL")
    boundary_runs = _number_boundary_runs(runs.where(is_boundary))

    merged_runs = boundary_runs.groupBy("key", "version", "content").agg(
        F.sum("observations").alias("observations"),
        F.min("valid_from").alias("valid_from"),
        F.when(F.every(F.isnotnull("valid_to")), F.max("valid_to")).alias("valid_to"),
    )
    interior_runs = (
        runs.where(~is_boundary)
        .join(
            boundary_runs.where("run = 1").select("key", "chunk", "version"),
            ["key", "chunk"],
        )
        .withColumn("version", F.expr("version + run - 1"))
        .select(*merged_runs.columns)
    )
    return merged_runs.unionByName(interior_runs).select(
        F.col("key").alias(key),
        F.col("version").cast("int"),
        "content.*",
        "observations",
        "valid_from",
        "valid_to",
    )


def _find_runs_within_chunks(chunked: DataFrame) -> DataFrame:
    """Return one row per run within each key and chunk, numbered in `run`; `valid_to` is null for the last run."""
    chunk_window = Window.partitionBy("key", "chunk").orderBy("valid_from", "tiebreak")
    unbounded_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = chunked.withColumns(
        {
            "place": F.row_number().over(chunk_window),
            "end": F.count("*").over(unbounded_window) + 1,
            "continues": F.col("content").eqNullSafe(
                F.lag("content").over(chunk_window)
            ),
        }
    ).where("NOT continues")
    return run_starts.select(
        "key",
        "chunk",
        "content",
        "valid_from",
        F.row_number().over(chunk_window).alias("run"),
        (F.coalesce(F.lead("place").over(chunk_window), "end") - F.col("place")).alias(
            "observations"
        ),
        F.lead("valid_from").over(chunk_window).alias("valid_to"),
    )


def _number_boundary_runs(boundary_runs: DataFrame) -> DataFrame:
    """Assign a `version` to each chunk's first and last runs; a run that spans chunks keeps the same version."""
    key_window = Window.partitionBy("key").orderBy("chunk", "run")
    version_increment = (
        F.when(F.col("run") > 1, F.col("run") - 1)
        .when(F.col("content").eqNullSafe(F.lag("content").over(key_window)), 0)
        .otherwise(1)
    )
    valid_to = F.coalesce("valid_to", F.lead("valid_from").over(key_window))
    with_increments = boundary_runs.withColumns(
        {"step": version_increment, "valid_to": valid_to}
    )
    return with_increments.withColumn("version", F.sum("step").over(key_window))
