"""Remove boilerplate lines that appear in many documents, such as menus, footers and licence notices.

Most lines are unique, so two Bloom filters exclude them before any text is compared. Each line hash sets its bits
in the seen-once filter, and any bits already set there are set in the seen-twice filter. A line can only be a
duplicate if all its bits are in the seen-twice filter. These candidates are then counted by their full text, so a
false positive costs time but never removes a line.

All bits of a hash fall in one 64-bit word, and each filter is stored as a table of words. The filter scales with the
corpus, so it never saturates. The filter and the candidate line numbers are broadcast only while they are small.
Larger candidate sets are joined to their documents by id, which shuffles no text if the corpus is bucketed by `doc_id`.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.totals import total
from reelmill.llm.corpus import join_to_documents, select_texts_with_id, read_documents
from reelmill.llm.tasks import (
    Columns,
    as_bytes,
    map_partitions,
    map_texts,
    checkpoint_with_metrics,
)
from reelmill.operators.joins import lookup_join

# These settings give a false positive rate of about 0.1% for unique lines.
LINES_PER_WORD = 2
BITS_PER_HASH = 4
MOST_BROADCAST_WORDS = 500_000
# About 60 MB if every line belongs to a different document.
MOST_BROADCAST_LINES = 1_000_000
FILTER_WORDS = "word bigint, once bigint, twice bigint"
LINE_CHUNK_BYTES = 4 << 20

SHARED_LINE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def _normalize_line(line: bytes) -> bytes:
    return line.strip().lower()


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the line number and hash of every line with at least `min_chars` code points after normalization."""

    def hash_lines(chunk: pa.RecordBatch) -> Columns:
        doc_ids, line_numbers, hashes = [], [], []
        for doc_id, text in zip(
            chunk["doc_id"].to_pylist(), as_bytes(chunk["text"]), strict=True
        ):
            for line_number, key in enumerate(map(_normalize_line, text.split(b"\n"))):
                if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
                    doc_ids.append(doc_id)
                    line_numbers.append(line_number)
                    hashes.append(xxhash.xxh3_64_intdigest(key))
        return doc_ids, line_numbers, np.array(hashes, np.uint64).view(np.int64)

    return map_texts(
        docs, hash_lines, "doc_id bigint, line int, hash bigint", LINE_CHUNK_BYTES
    )


def merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge sorted `FILTER_WORDS` rows into one row per word. A bit set in `once` by two rows is set in `twice`."""
    carryover = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        word, once, twice = rows
        stride = 1
        while len(indices := np.flatnonzero(word[stride:] == word[:-stride]) + stride):
            twice[indices] |= twice[indices - stride] | (
                once[indices] & once[indices - stride]
            )
            once[indices] |= once[indices - stride]
            stride *= 2
        yield rows[:, np.flatnonzero(word[1:] != word[:-1])]
        carryover = rows[:, -1:]
    yield carryover


def suspected_lines(
    docs: DataFrame, min_chars: int, lines_per_word: int = LINES_PER_WORD
) -> DataFrame:
    """Return `doc_id` and the line numbers (`lines`) of its candidate duplicates, with no false negatives."""
    hashes, hash_metrics = checkpoint_with_metrics(
        _hash_lines(docs, min_chars), "line_hashes", lines=F.count("*")
    )
    lane_width = 64 // BITS_PER_HASH
    bit_exprs = (
        f"shiftleft(1L, int({lane_width * n} + pmod(xxhash64(hash, {n}), {lane_width})))"
        for n in range(BITS_PER_HASH)
    )
    n_words = hash_metrics["lines"] // lines_per_word + 1
    probes = hashes.selectExpr(
        "doc_id",
        "line",
        f"pmod(hash, {n_words}L) AS word",
        f"{' | '.join(bit_exprs)} AS bits",
    )

    def merge_within_partitions(df: DataFrame) -> DataFrame:
        return map_partitions(
            df.sortWithinPartitions("word"), merge_filters, FILTER_WORDS
        )

    partial_filters = merge_within_partitions(
        probes.selectExpr("word", "bits AS once", "0L AS twice")
    )
    global_filters = merge_within_partitions(partial_filters.repartition("word"))
    seen_twice, filter_metrics = checkpoint_with_metrics(
        global_filters.where(F.bit_count("twice") >= BITS_PER_HASH).drop("once"),
        "twice_seen",
        words=F.count("*"),
    )
    hits = lookup_join(
        probes,
        (
            F.broadcast(seen_twice)
            if filter_metrics["words"] <= MOST_BROADCAST_WORDS
            else seen_twice
        ),
        ["word"],
    )
    return (
        hits.where("twice & bits = bits")
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("lines"))
    )


def _extract_candidate_keys(chunk: pa.RecordBatch) -> Columns:
    """Group candidate line numbers into one row per document and normalized line."""
    positions: dict[tuple[int, bytes], set[int]] = {}
    rows = zip(
        chunk["doc_id"].to_pylist(),
        as_bytes(chunk["text"]),
        chunk["lines"].to_pylist(),
        strict=True,
    )
    for doc_id, text, line_numbers in rows:
        lines = text.split(b"\n")
        for line_number in line_numbers:
            if line_number < len(lines):
                positions.setdefault(
                    (doc_id, _normalize_line(lines[line_number])), set()
                ).add(line_number)
    return (
        [doc_id for doc_id, _ in positions],
        [key for _, key in positions],
        [sorted(numbers) for numbers in positions.values()],
    )


def _drop_lines(chunk: pa.RecordBatch) -> Columns:
    cleaned_texts = []
    line_counts = []
    dropped_counts = []
    for text, line_numbers in zip(
        as_bytes(chunk["text"]), chunk["lines"].to_pylist(), strict=True
    ):
        lines, to_drop = text.split(b"\n"), set(line_numbers or ())
        kept_lines = [
            line for line_number, line in enumerate(lines) if line_number not in to_drop
        ]
        cleaned_texts.append(b"\n".join(kept_lines))
        line_counts.append(len(lines))
        dropped_counts.append(len(lines) - len(kept_lines))
    return chunk["doc_id"], cleaned_texts, line_counts, dropped_counts


def remove_duplicate_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Deduplicate lines across documents.

    Returns `doc_id`, the cleaned `text`, the original line count `n_lines`, and `n_dropped` for each input row.

    Texts are split on line feeds. A line's key is the line with surrounding ASCII whitespace stripped and ASCII
    letters lowercased. A key of at least `min_chars` code points that appears in at least `min_documents` documents
    is kept only in the one with the smallest id (`keep="first"`) or the largest (`keep="last"`). That document
    keeps every occurrence.

    A null or empty text counts as one empty line. Duplicate rows count as one document and each gets the same
    result. Rows with a null id are dropped.
    """
    if min_documents < 2:
        raise ValueError("a shared line needs at least two documents")
    canonical_doc_id = {"first": F.min, "last": F.max}[keep]("doc_id").alias("keeper")
    docs = select_texts_with_id(docs)
    candidate_lines, metrics = checkpoint_with_metrics(
        suspected_lines(docs, min_chars),
        "suspected_lines",
        lines=total(F.size("lines")),
    )
    # Only candidates can be dropped, so this count also bounds the number of dropped lines.
    should_broadcast = metrics["lines"] <= MOST_BROADCAST_LINES
    candidate_docs = join_to_documents(docs, candidate_lines, few=should_broadcast)
    keys = map_texts(
        candidate_docs,
        _extract_candidate_keys,
        "doc_id bigint, key binary, lines array<int>",
        LINE_CHUNK_BYTES,
    )
    # Filter explicitly: Spark would infer this for only one of the two branches and then compute the keys twice.
    doc_keys = keys.where("doc_id IS NOT NULL").distinct()
    key_stats = doc_keys.groupBy("key").agg(
        F.count("lines").alias("documents"), canonical_doc_id
    )
    duplicates = lookup_join(
        doc_keys, key_stats.where(F.col("documents") >= min_documents), ["key"]
    ).where("doc_id != keeper")
    lines_to_drop = duplicates.groupBy("doc_id").agg(
        F.flatten(F.collect_list("lines")).alias("lines")
    )
    output_schema = "doc_id bigint, text string, n_lines bigint, n_dropped bigint"
    return map_texts(
        join_to_documents(docs, lines_to_drop, "left", few=should_broadcast),
        _drop_lines,
        output_schema,
        LINE_CHUNK_BYTES,
    )


def run_shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines with `keep="last"` and return each document's line counts and cleaned-text SHA-256."""
    cleaned = remove_duplicate_lines(read_documents(spark, data_dir), keep="last")
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
