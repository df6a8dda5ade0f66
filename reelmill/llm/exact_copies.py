"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972), unaffected by hash collisions.

Texts are split into fixed-size blocks. Sorting groups equal blocks, and each run is assigned one integer id (the
`name` column). Adjacent ids within a document are then paired and assigned new ids the same way, until a single id
remains. Two documents end with the same id at the same level if and only if their texts are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmill.llm.corpus import (
    ASCII_WHITESPACE,
    select_texts_with_id,
    select_documents_by_id,
    read_documents,
)
from reelmill.llm.ragged import RaggedArray
from reelmill.llm.tasks import (
    Columns,
    as_bytes,
    map_partitions,
    map_texts,
    checkpoint_rows,
    checkpoint_with_metrics,
)
from reelmill.operators.joins import lookup_join, union_all

BLOCK_BYTES = 4_096
BLOCK_CHUNK_BYTES = 4 << 20
NAMES_PER_PARTITION = 1 << 40
# Locates a value: its document and its index (`place`) among that document's `width` values at the current level.
PLACE = "doc_id bigint, n_chars int, width int, place int"
PLACE_COLUMNS = ["doc_id", "n_chars", "width", "place"]

EXACT_COPY_GROUPS_SQL = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
    FROM documents
), grouped AS (
    SELECT *, first(doc_id) OVER (PARTITION BY text ORDER BY n_chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text) AS group_size
    FROM bare
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(text) AS text_sha256 FROM grouped
"""


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace to normalize the text for comparison."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), ASCII_WHITESPACE, text)


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Remove whitespace and emit one `value` row per block of each text. An empty text yields one empty block."""

    def split_chunk(chunk: pa.RecordBatch) -> Columns:
        stripped = [
            text.translate(None, ASCII_WHITESPACE.encode())
            for text in as_bytes(chunk["text"])
        ]
        blocks = [
            [
                text[start : start + block_bytes]
                for start in range(0, len(text) or 1, block_bytes)
            ]
            for text in stripped
        ]
        positions = RaggedArray.counting(
            np.array([len(doc_blocks) for doc_blocks in blocks])
        )
        doc_columns = (
            chunk["doc_id"].to_numpy(),
            pc.utf8_length(chunk["text"]).to_numpy(),
            positions.lengths,
        )
        return (
            *map(positions.spread, doc_columns),
            positions.values,
            [block for doc_blocks in blocks for block in doc_blocks],
        )

    return map_texts(
        select_texts_with_id(docs),
        split_chunk,
        f"{PLACE}, value binary",
        BLOCK_CHUNK_BYTES,
    )


def sort_key(column_name: str) -> Column:
    """Return the hash used as the leading sort key, so range partitioning samples and compares only eight bytes."""
    return F.xxhash64(column_name)


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Assign an id to each run of equal values in a sorted partition.

    Runs with the first or last sort key may span partitions, so they are also emitted with null `PLACE_COLUMNS`.
    """
    last_id = first_key = last_value = None
    boundary_runs: list[tuple[int, int, bytes]] = []
    for batch in batches:
        values, keys = batch["value"], batch["key"].to_numpy()
        if last_id is None:
            last_id, first_key = (
                batch["partition"][0].as_py() * NAMES_PER_PARTITION,
                keys[0],
            )
        is_run_start = np.append(
            values[0].as_py() != last_value,
            np.asarray(pc.not_equal(values[1:], values[:-1]), bool),
        )
        run_ids = last_id + np.cumsum(is_run_start)
        boundary_rows = np.flatnonzero(
            is_run_start & ((keys == first_key) | (keys == keys[-1]))
        )
        boundary_runs = [
            run for run in boundary_runs if run[0] in (first_key, keys[-1])
        ]
        boundary_runs += [
            (keys[row], run_ids[row], values[row].as_py()) for row in boundary_rows
        ]
        last_id = run_ids[-1]
        last_value = values[-1].as_py()
        yield *batch.select(PLACE_COLUMNS).columns, run_ids, pa.nulls(len(batch))
    if boundary_runs:
        _, run_ids, values = zip(*boundary_runs, strict=True)
        yield *[pa.nulls(len(run_ids))] * len(PLACE_COLUMNS), list(run_ids), list(
            values
        )


def _assign_value_ids(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Replace each distinct `value` with a unique id (`name`), and report whether any document has multiple values.

    The range partitioning key includes the document, so a very frequent block is spread over many tasks to avoid
    skew. Each task assigns it a different id. These aliases, at most about one per partition, are then merged.
    """
    spark = rows.sparkSession
    sorted_rows = (
        rows.withColumn("key", sort_key("value"))
        .repartitionByRange("key", "doc_id", "place")
        .sortWithinPartitions("key", "value")
        .withColumn("partition", F.spark_partition_id())
    )
    value_ids, metrics = checkpoint_with_metrics(
        map_partitions(
            sorted_rows, _assign_run_ids, f"{PLACE}, name bigint, value binary"
        ),
        "names",
        widest=F.max("width"),
    )
    canonical_id = F.min("name").over(Window.partitionBy("value")).alias("proper")
    aliases = (
        value_ids.where("doc_id IS NULL")
        .select("name", canonical_id)
        .where("name != proper")
        .toArrow()
    )
    value_ids = value_ids.where("doc_id IS NOT NULL")
    if len(aliases):
        value_ids = value_ids.join(
            F.broadcast(spark.createDataFrame(aliases)), "name", "left"
        )
        value_ids = value_ids.withColumn("name", F.coalesce("proper", "name"))
    return value_ids.select(*PLACE_COLUMNS, "name"), (metrics["widest"] or 0) > 1


def _pair_adjacent_ids(value_ids: DataFrame) -> DataFrame:
    """Combine each pair of adjacent ids in a document into one `value`. With an odd count, the last is unpaired."""
    pair_exprs = (
        "shiftright(width + 1, 1) AS width",
        "shiftright(place, 1) AS place",
        "place % 2 AS side",
    )
    pair_members = value_ids.selectExpr("doc_id", "n_chars", *pair_exprs, "name")
    member_ids = (
        F.max(F.when(F.col("side") == side, F.col("name"))).cast("string")
        for side in (0, 1)
    )
    return pair_members.groupBy(*PLACE_COLUMNS).agg(
        F.concat_ws(",", *member_ids).cast("binary").alias("value")
    )


def assign_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each `doc_id` with its `n_chars` and a content id (`level`, `name`) shared only by equal texts.

    The text is shuffled once. Each further level halves the number of ids in documents that still have several,
    so a longest text of n blocks needs log2(n) further levels. Ids are not comparable across calls.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    values = _split_into_blocks(docs, block_bytes)
    resolved = []
    for level in count():
        value_ids, has_unresolved = _assign_value_ids(values)
        resolved.append(
            value_ids.where("width = 1").select(
                "doc_id", "n_chars", F.lit(level).alias("level"), "name"
            )
        )
        if not has_unresolved:
            return checkpoint_rows(union_all(resolved).distinct(), "identities")
        values = _pair_adjacent_ids(value_ids.where("width > 1"))


def find_exact_duplicate_groups(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each `doc_id` with its duplicate group's `keep_id` and `group_size`, and whether it is `kept`.

    Texts are duplicates if they are identical after removing ASCII whitespace. Each group keeps the document with
    the most code points, breaking ties by smallest id.

    Null, empty and whitespace-only texts form one group. Repeated rows count once. Rows with a null id are dropped.
    """
    content_ids = assign_content_ids(docs, block_bytes)
    keep_id = F.min(F.struct(-F.col("n_chars"), "doc_id"))["doc_id"]
    groups = content_ids.groupBy("level", "name").agg(
        keep_id.alias("keep_id"), F.count("*").alias("group_size")
    )
    grouped = lookup_join(
        content_ids, groups.where("group_size > 1"), ["level", "name"], "left"
    )
    return grouped.selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
    ).withColumn("kept", F.col("doc_id") == F.col("keep_id"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row, with all its columns, for each document that `find_exact_duplicate_groups` keeps."""
    return select_documents_by_id(docs, find_exact_duplicate_groups(docs).where("kept"))


def run_exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact duplicate group and the SHA-256 digest of its text with whitespace removed."""
    docs = read_documents(spark, data_dir)
    digests = select_texts_with_id(docs).select(
        "doc_id", F.sha2(remove_whitespace(F.col("text")), 256).alias("text_sha256")
    )
    return find_exact_duplicate_groups(docs).join(digests, "doc_id")
