"""Harmonic packing of documents into training sequences (Lee and Lee, "A Simple On-Line Bin-Packing Algorithm")."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm.byte_pairs import byte_pair_encoder
from reelmill.llm.corpus import read_documents, select_texts, resolve_tokenizer_path
from reelmill.llm.tasks import Columns, map_partitions, iter_text_chunks
from reelmill.llm.word_cache import LOOKUP_BYTES

TOKEN_ID_DTYPE = np.dtype("<u4")
SEQUENCES_PER_PARTITION = 1 << 32
SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


class Piece(NamedTuple):
    """A contiguous slice of token ids, beginning at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


Bin = list[Piece]


def filled(pieces: Bin) -> int:
    """Return the number of tokens in a bin."""
    return sum(len(piece.ids) for piece in pieces)


class HarmonicBinPacker:
    """Online bin packer that keeps one open bin per size class.

    Class k holds pieces longer than 1/(k+1) and at most 1/k of the capacity, and its bins close at exactly k
    pieces. Pieces too short for any of the `classes` share a next-fit bin, which closes when a piece doesn't fit.
    """

    def __init__(self, capacity: int, classes: int, slack: float):
        self._capacity = capacity
        self._classes = classes
        self._slack = slack
        self._open: dict[int, Bin] = defaultdict(list)
        self._short: Bin = []
        self._short_ids = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> Iterator[Bin]:
        """Pack a document and yield any bins closed as a result."""
        start = 0
        while start < len(token_ids):
            length = self._next_length(len(token_ids) - start)
            yield from self._place(
                Piece(
                    doc_id,
                    start,
                    len(token_ids),
                    token_ids[start : start + length].astype(TOKEN_ID_DTYPE),
                )
            )
            start += length

    def close(self) -> list[Bin]:
        """Repack the open bins with first-fit decreasing, so that a task doesn't leave a half-empty bin per class."""
        bins: list[Bin] = []
        pending_pieces = [
            piece for pieces in (*self._open.values(), self._short) for piece in pieces
        ]
        for piece in sorted(pending_pieces, key=lambda piece: -len(piece.ids)):
            target_bin = next(
                (
                    pieces
                    for pieces in bins
                    if filled(pieces) + len(piece.ids) <= self._capacity
                ),
                None,
            )
            if target_bin is None:
                bins.append([piece])
            else:
                target_bin.append(piece)
        return bins

    def _next_length(self, remaining: int) -> int:
        """Return the length of the next piece, at most the capacity.

        Take all remaining tokens if they fill their class's slot to within `slack`, else one slot of the next class.
        """
        if remaining >= self._capacity:
            return self._capacity
        size_class = self._capacity // remaining
        exceeds_slack = size_class < self._classes and remaining < (1 - self._slack) * (
            self._capacity // size_class
        )
        return self._capacity // (size_class + 1) if exceeds_slack else remaining

    def _place(self, piece: Piece) -> Iterator[Bin]:
        size_class = self._capacity // len(piece.ids)
        if size_class <= self._classes:
            self._open[size_class].append(piece)
            if len(self._open[size_class]) == size_class:
                yield self._open.pop(size_class)
            return
        if self._short_ids + len(piece.ids) > self._capacity:
            yield self._short
            self._short, self._short_ids = [], 0
        self._short.append(piece)
        self._short_ids += len(piece.ids)


def _bins_to_sequences(
    bins: list[Bin], sequence_ids: Iterator[int], capacity: int, pad_id: int
) -> Columns:
    pad_bytes = np.array(pad_id, TOKEN_ID_DTYPE).tobytes()
    lengths, token_buffers, layouts = [], [], []
    for pieces in bins:
        *offsets, length = accumulate((len(piece.ids) for piece in pieces), initial=0)
        pad_length = 0 if length.bit_count() == 1 else capacity - length
        lengths.append(length)
        token_buffers.append(
            b"".join(piece.ids.tobytes() for piece in pieces) + pad_bytes * pad_length
        )
        layouts.append(
            [
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
                for piece, offset in zip(pieces, offsets, strict=True)
            ]
        )
    return [next(sequence_ids) for _ in bins], lengths, token_buffers, layouts


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    pad_id: int = 0,
    capacity: int = 2048,
    classes: int = 16,
    slack: float = 0.1,
) -> DataFrame:
    """Tokenize and pack the documents, returning one row per sequence with schema `SEQUENCES_SCHEMA`.

    `ids` holds little-endian uint32 token ids, padded to `capacity` unless `n_tokens` is a power of two.
    `pieces` records each piece's source document, token range and offset. Every token belongs to exactly one piece.

    Standard harmonic packing wastes about a fifth of the capacity, so a piece that would leave more than a `slack`
    fraction of its slot empty is split to fill a smaller slot. With `slack=1`, only documents longer than
    `capacity` are split.

    Each partition is packed independently, so there is no shuffle. Partitions are sorted by document id, so a
    retried task produces the same sequences. Sequence ids are unique but not consecutive.

    A null or empty text is encoded as just `end_id`. Every row is packed, including duplicates and rows with a null id.
    """
    if capacity < 1 or classes < 1:
        raise ValueError("capacity and classes must be positive")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        packer = HarmonicBinPacker(capacity, classes, slack)
        sequence_ids = None
        for chunk in iter_text_chunks(batches, LOOKUP_BYTES):
            sequence_ids = sequence_ids or count(
                chunk["partition"][0].as_py() * SEQUENCES_PER_PARTITION
            )
            encoded = byte_pair_encoder(tokenizer_json.value).encode(
                chunk["text"], end_id
            )
            documents = zip(chunk["doc_id"].to_pylist(), encoded, strict=True)
            closed_bins = [
                pieces
                for doc_id, token_ids in documents
                for pieces in packer.add(doc_id, token_ids)
            ]
            yield _bins_to_sequences(closed_bins, sequence_ids, capacity, pad_id)
        if sequence_ids:
            yield _bins_to_sequences(packer.close(), sequence_ids, capacity, pad_id)

    sorted_docs = (
        select_texts(docs)
        .sortWithinPartitions("doc_id", "text")
        .withColumn("partition", F.spark_partition_id())
    )
    return map_partitions(sorted_docs, pack_partition, SEQUENCES_SCHEMA)


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of `pack_sequences` into one row per piece, with its token `ids` and their CRC-32."""
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    ids_expr = f"substring(ids, {bytes_per_token} * piece.offset + 1, {bytes_per_token} * piece.length)"
    pieces = sequences.selectExpr(
        "sequence_id",
        f"inline(transform(pieces, piece -> struct(piece, {ids_expr} AS ids)))",
    )
    flattened = pieces.select(
        "piece.*", "sequence_id", "ids", F.crc32("ids").alias("ids_crc32")
    )
    return flattened.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 2,048-token sequences (50k byte-level BPE vocabulary, end id 1) and return the pieces."""
    return explode_sequence_pieces(
        pack_sequences(docs, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=1)
    )


def run_harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return build_packed_pieces(read_documents(spark, data_dir)).drop("ids")
