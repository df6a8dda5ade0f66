"""SentencePiece encoding and decoding, using dynamic programming over the last token of each prefix.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible: running BPE on
their concatenated text yields the same two tokens. So of all tokens that end a prefix, exactly one is compatible
with the last token of the preceding prefix. An Aho-Corasick automaton finds the candidates in one pass over a word,
and the ids are recovered by backtracking. Unlike iterative merging, this takes linear time on words of any length.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelmill.llm.corpus import read_documents, select_texts, resolve_tokenizer_path
from reelmill.llm.ragged import RaggedArray
from reelmill.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    as_bytes,
    iter_chunk_slices,
    map_partitions,
    map_texts,
)
from reelmill.llm.word_cache import ID_LIST_TYPE, LOOKUP_BYTES, WordCache

SPACE_MARK = "▁"
MAX_CACHED_PAIRS = 600_000


class TokenCompatibilityCache(dict):
    """Lazily computed cache of whether token b may follow token a, keyed by `a * stride + b`."""

    def __init__(self, pieces: list[str], scores: dict[str, float]):
        super().__init__()
        self._pieces, self._scores = pieces, scores
        self.stride = len(pieces)

    def __missing__(self, pair_key: int) -> bool:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        left, right = (
            self._pieces[token_id] for token_id in divmod(pair_key, self.stride)
        )
        self[pair_key] = compatible = self._merged(left + right) == (
            [left, right] if left else [right]
        )
        return compatible

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges until none remain, taking the highest-scoring pair first and the leftmost on ties."""
        symbols = list(text)
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
        return symbols


class SentencePieceCodec:
    """Codec for a BPE model with byte fallback. Uses `sentencepiece` to load the model and normalize text."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        pieces = [processor.id_to_piece(token_id) for token_id in range(len(processor))]
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            piece: token_id
            for token_id, piece in enumerate(pieces)
            if not any(check(token_id) for check in special_checks)
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)) or any(
            SPACE_MARK in p.lstrip(SPACE_MARK) for p in vocab
        ):
            raise ValueError(
                "the model must have byte fallback and no piece that spans words"
            )
        # An empty sentinel token ends the empty prefix and any prefix whose last character uses byte fallback.
        self._nothing = len(pieces)
        self._lengths = [len(piece) for piece in pieces]
        self._compatible = TokenCompatibilityCache(
            [*pieces, ""], {piece: processor.get_score(vocab[piece]) for piece in vocab}
        )
        self._automaton = ahocorasick.Automaton()
        for piece, token_id in vocab.items():
            self._automaton.add_word(piece, (token_id, len(piece)))
        self._automaton.make_automaton()
        self._cache = WordCache(
            lambda words: pa.array(
                map(self.encode_word, words.to_pylist()), ID_LIST_TYPE
            )
        )
        probe = "".join(list(vocab)[::64])
        if self.encode_word(processor.normalize(probe)) != processor.encode(probe):
            raise ValueError("the model doesn't encode by merges")

    def encode_word(self, word: str) -> list[int]:
        """Return the token ids for a span of normalized text."""
        sentinel = self._nothing
        compatible = self._compatible
        stride = self._compatible.stride
        # Last token of the prefix ending at each character; index -1 holds the empty prefix.
        last_tokens = [sentinel] * (len(word) + 1)
        for end, (token_id, length) in self._automaton.iter(word):
            if (
                last_tokens[end] == sentinel
                and compatible[last_tokens[end - length] * stride + token_id]
            ):
                last_tokens[end] = token_id
        reversed_ids, end = [], len(word) - 1
        while end >= 0:
            if (token_id := last_tokens[end]) == sentinel:
                reversed_ids += [
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                ]
                end -= 1
            else:
                reversed_ids.append(token_id)
                end -= self._lengths[token_id]
        return reversed_ids[::-1]

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids for each text, followed by the model's EOS id."""
        normalized = RaggedArray.utf8(
            pa.array(map(self._model.normalize, as_bytes(texts)), pa.large_binary())
        )
        marker = SPACE_MARK.encode()
        is_marker = np.logical_and.reduce(
            [
                np.roll(normalized.values, -offset) == byte
                for offset, byte in enumerate(marker)
            ]
        )
        return self._cache.encode(
            normalized,
            is_marker & ~np.roll(is_marker, len(marker)),
            self._model.eos_id(),
        )

    def decode(self, ids: RaggedArray) -> list[str]:
        """Decode each row of token ids to text."""
        return [self._model.decode(row.tolist()) for row in ids]


@lru_cache(maxsize=1)
def piece_codec(model: bytes) -> SentencePieceCodec:
    """Return the codec for a serialized model. Each worker reuses the codec and its caches across tasks."""
    return SentencePieceCodec(model)


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


def encode(
    docs: DataFrame, model_path: str, *, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and token `ids` for every row. The ids match `sentencepiece` output, with EOS but no BOS.

    `with_decoded` adds the round-tripped text as `decoded` in the same pass. No shuffle is required.
    Null or empty text encodes to just the EOS id. Duplicate rows and rows with a null id are encoded as usual.
    """
    model = _broadcast_model(docs, model_path)

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        codec = piece_codec(model.value)
        ids = codec.encode(chunk["text"])
        return (
            chunk["doc_id"],
            ids.to_arrow(),
            *([codec.decode(ids)] if with_decoded else []),
        )

    output_schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_texts(select_texts(docs), encode_chunk, output_schema, LOOKUP_BYTES)


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id` and the `text` decoded from `ids`. Control ids, null ids and null arrays produce no text."""
    model = _broadcast_model(encoded_df, model_path)

    def decode_batches(batches):
        for batch in batches:
            lengths = pc.list_value_length(batch["ids"]).to_numpy()
            for row_slice in iter_chunk_slices(lengths, CHUNK_BYTES):
                ids = RaggedArray.of(
                    batch["ids"][row_slice].flatten().to_numpy(), lengths[row_slice]
                )
                yield batch["doc_id"][row_slice], piece_codec(model.value).decode(ids)

    compacted_df = encoded_df.selectExpr(
        "doc_id", "coalesce(array_compact(ids), array()) AS ids"
    )
    return map_partitions(compacted_df, decode_batches, "doc_id bigint, text string")


def run_sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count under the 32k model, with SHA-256 digests of its ids and decoded text."""
    encoded_df = encode(
        read_documents(spark, data_dir),
        resolve_tokenizer_path("piece_bpe_32k.model"),
        with_decoded=True,
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
