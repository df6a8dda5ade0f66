"""Document fingerprints (Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting").

Every n-gram of `gram` code points is hashed, and the minimum of every `window` consecutive hashes is kept with its
position, taking the rightmost on ties. Two texts with a common substring of `gram + window - 1` code points are
guaranteed to share a hash, while common substrings shorter than `gram` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.corpus import sanitize_text
from reelmill.llm.hashing import ngram_hashes, window_argmin
from reelmill.llm.ragged import RaggedArray
from reelmill.llm.tasks import CHUNK_BYTES, Columns, iter_chunk_slices, map_partitions

GRAM = 16
WINDOW = 49
FINGERPRINT = "struct<hashes: array<bigint>, positions: array<int>>"
# Each code point expands to a dozen 64-bit values, so process only about this many at once, even within one text.
SEGMENT = 48 << 10


def winnow(texts: pa.Array, gram: int, window: int) -> pa.StructArray:
    """Compute each text's `FINGERPRINT`. Long texts are split into overlapping segments so no window is missed."""
    code_points = RaggedArray.code_points(texts)
    overlap = gram + window - 2
    segments = RaggedArray.counting(
        np.maximum(code_points.lengths - overlap - 1, 0) // SEGMENT + 1
    )
    offsets = segments.values * SEGMENT
    starts = segments.spread(code_points.starts) + offsets
    sizes = np.minimum(segments.spread(code_points.ends) - starts, SEGMENT + overlap)
    min_hashes, min_positions, counts = [], [], []
    for chunk_slice in iter_chunk_slices(sizes, SEGMENT):
        contents = [
            code_points.values[start : start + size]
            for start, size in zip(starts[chunk_slice], sizes[chunk_slice], strict=True)
        ]
        hashes = ngram_hashes(
            RaggedArray.of(np.concatenate(contents), sizes[chunk_slice]), gram
        )
        min_indices = window_argmin(hashes, window).without_runs()
        min_hashes.append(
            hashes.values[min_indices.spread(hashes.starts) + min_indices.values]
        )
        min_positions.append(
            min_indices.spread(offsets[chunk_slice]) + min_indices.values
        )
        counts.append(min_indices.lengths)
    positions = RaggedArray.of(
        np.concatenate(min_positions, dtype=np.int32),
        segments.holding(np.concatenate(counts)).sums(int),
    )
    fields = (
        field.where(positions.opens_run())
        for field in (positions.holding(np.concatenate(min_hashes)), positions)
    )
    return pa.StructArray.from_arrays(
        [field.to_arrow() for field in fields], ["hashes", "positions"]
    )


def fingerprint_columns(
    rows: DataFrame, names: Sequence[str], gram: int = GRAM, window: int = WINDOW
) -> DataFrame:
    """Replace each text column in `names` with its `FINGERPRINT`, preserving other columns. No shuffle is required.

    Hashes are ordered by position, a zero-based code point offset. A text shorter than one n-gram is hashed whole,
    and one shorter than a window keeps only its minimum hash. Null or empty text produces no hashes.
    """
    if gram < 1 or window < 1:
        raise ValueError("gram and window must be positive")

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sizes = sum(
                pc.binary_length(batch[name]).to_numpy() // len(names) for name in names
            )
            for chunk in (
                batch[row_slice] for row_slice in iter_chunk_slices(sizes, CHUNK_BYTES)
            ):
                columns = zip(chunk.column_names, chunk.columns, strict=True)
                yield [
                    winnow(column, gram, window) if name in names else column
                    for name, column in columns
                ]

    output_schema = (
        rows.withColumns({name: F.lit(None).cast(FINGERPRINT) for name in names})
        .schema.toNullable()
        .toDDL()
    )
    return map_partitions(
        rows.withColumns({name: sanitize_text(name) for name in names}),
        fingerprint_batches,
        output_schema,
    )


def fingerprint_documents(
    docs: DataFrame, gram: int = GRAM, window: int = WINDOW
) -> DataFrame:
    """Return `doc_id` and `fingerprint` for every row, including duplicates and rows with a null id."""
    return fingerprint_columns(
        docs.select("doc_id", F.col("text").alias("fingerprint")),
        ["fingerprint"],
        gram,
        window,
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint for reports as `hash:position` pairs, showing the leading 32 bits of each hash in hex."""
    entries = F.zip_with(
        fingerprint["hashes"],
        fingerprint["positions"],
        lambda hash_value, position: F.concat_ws(
            ":", F.hex(F.shiftright(hash_value, 31)), position.cast("string")
        ),
    )
    return F.array_join(entries, " ")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(F.array_union(left["hashes"], right["hashes"]))
        ),
        F.lit(1.0),
    )


def matching_positions(left: Column, right: Column) -> Column:
    """Return the first occurrence of each shared hash, as `position` in `left` and `other_position` in `right`."""

    def get_first_position(fingerprint: Column, shared_hash: Column) -> Column:
        return F.element_at(
            fingerprint["positions"],
            F.array_position(fingerprint["hashes"], shared_hash).cast("int"),
        )

    return F.transform(
        F.array_intersect(left["hashes"], right["hashes"]),
        lambda shared_hash: F.struct(
            get_first_position(left, shared_hash).alias("position"),
            get_first_position(right, shared_hash).alias("other_position"),
        ),
    )
