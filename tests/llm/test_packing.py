"""Tests that harmonic bin packing places every token exactly once, with little padding."""

import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmill.llm import packing
from reelmill.llm.byte_pairs import BytePairEncoder
from reelmill.llm.corpus import read_documents, resolve_tokenizer_path
from reelmill.llm.ragged import RaggedArray
from reelmill.llm.word_cache import ID_LIST_TYPE, WordCache
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator

VOCABULARY = resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(Path(VOCABULARY).read_text("utf-8"))


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.lists(st.text("   \n\t\x85  \x1c'sat1..,\né漢") | st.text(), max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()), 1)
    ] == list(map(ids_of, texts))


def test_full_cache_still_encodes_every_word():
    cache = WordCache(
        lambda words: RaggedArray.utf8(words).to_arrow().cast(ID_LIST_TYPE),
        most_bytes=200,
    )
    for text in (TextGenerator(seed).text(80) for seed in range(3)):
        text_bytes = RaggedArray.utf8(pa.array([text]))
        assert cache.encode(text_bytes, text_bytes.values == 32, 0).values.tolist() == [
            *map(ord, text),
            0,
        ]


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(
            Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text("utf-8")
        )


def test_documents_per_bin_match_size_class_without_extra_splits():
    packer = packing.HarmonicBinPacker(capacity=120, classes=5, slack=1)
    closed_bins = [
        full_bin
        for doc_id in range(600)
        for full_bin in packer.add(doc_id, np.zeros(doc_id * 37 % 120 + 1))
    ]
    for pieces in closed_bins:
        size_classes = {min(120 // len(piece.ids), 6) for piece in pieces}
        assert size_classes in ({len(pieces)}, {6})
    all_bins = closed_bins + packer.close()
    assert sorted(piece.doc_id for pieces in all_bins for piece in pieces) == list(
        range(600)
    )
    assert max(map(packing.filled, all_bins)) <= 120


def test_edge_case_documents_can_be_reconstructed_from_sequences(documents, ids_of):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, TextGenerator(0).text(60_000)]),
        (5, "Two words"),
        (None, "No id"),
    ]
    sequences = packing.pack_sequences(
        documents(rows), VOCABULARY, end_id=1, pad_id=7, capacity=24
    ).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    actual = []
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            actual += [
                (piece.doc_id, piece.start + n, ids[offset + n])
                for n in range(piece.length)
            ]
            offset += piece.length
        assert offset == sequence.n_tokens <= 24
        assert ids[offset:] == (
            [] if offset in (1, 2, 4, 8, 16) else [7] * (24 - offset)
        )
    expected = [
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate(ids_of(text))
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_packs_all_sample_tokens_with_little_padding_and_no_shuffle(
    spark, sample_dir, ids_of, capsys
):
    result = packing.run_harmonic_packing(spark, sample_dir)
    pieces_by_doc = defaultdict(list)
    for piece in result.orderBy("start").collect():
        pieces_by_doc[piece.doc_id].append(piece)
    for doc in read_documents(spark, sample_dir).collect():
        ids, offset = np.array(ids_of(doc.text), "<u4"), 0
        for piece in pieces_by_doc[doc.doc_id]:
            assert (piece.start, piece.doc_tokens) == (offset, len(ids))
            assert piece.ids_crc32 == zlib.crc32(
                ids[offset : offset + piece.length].tobytes()
            )
            offset += piece.length
        assert offset == len(ids)
    all_pieces = sum(pieces_by_doc.values(), [])
    assert sum(piece.length for piece in all_pieces) > 0.97 * 2048 * len(
        {piece.sequence_id for piece in all_pieces}
    )
    result.explain()
    assert "Exchange" not in capsys.readouterr().out
