"""Tests for the NumPy helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm.hashing import (
    WordSpans,
    ngram_hashes,
    minhash_band_keys,
    window_argmin,
)
from reelmill.llm.linking import SimilarityConfig
from reelmill.llm.ragged import RaggedArray
from reelmill.llm.tasks import iter_chunk_slices
from tests.llm.support import (
    TextGenerator,
    brute_force_components,
    get_shingles,
    split_words,
)

TEXTS = st.lists(st.text("aAbé \n\t\0", max_size=40), max_size=6)
ROWS = st.lists(st.lists(st.integers(0, 3), max_size=20), max_size=5)
deterministic = settings(deadline=None, derandomize=True, database=None)


def make_ragged(rows):
    return RaggedArray.of(
        np.array(sum(rows, []), np.int64),
        np.array([len(row) for row in rows], np.int64),
    )


def assert_one_to_one(hashes, input_rows):
    assert hashes.lengths.tolist() == [len(row) for row in input_rows]
    pairs = set(zip(hashes.values.tolist(), sum(input_rows, []), strict=True))
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({item for _, item in pairs})
    )


@deterministic
@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    sliced = pa.array(["not this one", *texts], pa.string())[1:]
    assert_one_to_one(
        WordSpans.folded(sliced).hashes(), [split_words(text) for text in texts]
    )


@deterministic
@given(ROWS, st.integers(1, 6))
def test_ngrams_map_one_to_one_to_hashes(rows, size):
    ngrams = [
        [
            tuple(row[start : start + size])
            for start in range(max(len(row) - size + 1, bool(row)))
        ]
        for row in rows
    ]
    assert_one_to_one(ngram_hashes(make_ragged(rows), size), ngrams)


@deterministic
@given(ROWS, st.integers(1, 9))
def test_window_argmin_returns_rightmost_minimum(rows, size):
    def reference_argmin(row):
        windows = (
            range(start, min(start + size, len(row)))
            for start in range(max(len(row) - size + 1, bool(row)))
        )
        return [
            min(window, key=lambda index: (row[index], -index)) for window in windows
        ]

    assert [row.tolist() for row in window_argmin(make_ragged(rows), size)] == [
        reference_argmin(row) for row in rows
    ]


@deterministic
@given(TEXTS.filter(len), st.integers(1, 3), st.integers(1, 100))
def test_similarity_groups_match_brute_force(texts, shingle_size, threshold_percent):
    similarity = SimilarityConfig(shingle_size, threshold_percent)
    expected = brute_force_components(dict(enumerate(texts)), similarity)
    assert similarity.groups([text.encode() for text in texts]).tolist() == list(
        expected.values()
    )


def test_minhash_band_collision_rate_matches_jaccard_prediction():
    generator = TextGenerator(0)
    original = generator.text(300)
    texts = [original, generator.edited(original, 6)]
    a, b = (get_shingles(text, 5) for text in texts)
    keys_a, keys_b = minhash_band_keys(
        SimilarityConfig().shingle_hashes(pa.array(texts)), 4_000, 3
    )
    assert abs((keys_a == keys_b).mean() - (len(a & b) / len(a | b)) ** 3) < 0.025
    assert len(set(keys_a)) == 4_000


def test_chunks_cover_all_rows_and_split_after_oversized_row():
    assert list(iter_chunk_slices(np.array([4, 4, 50, 0, 0, 9, 1]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
        slice(6, 7),
    ]
    assert not list(iter_chunk_slices(np.array([]), 10))
