"""Tests for winnowing: agreement with a naive reference implementation, and the match detection guarantee."""

import pyarrow as pa
from pyspark.sql import functions as F

from reelmill.llm import winnowing
from reelmill.llm.hashing import ngram_hashes
from reelmill.llm.ragged import RaggedArray
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator
from tests.support import assert_rows


def reference_winnowing(text, gram_size, window_size):
    """Return the expected hashes and positions, hashing each n-gram independently instead of using a rolling hash."""
    ngrams = [
        text[start : start + gram_size]
        for start in range(max(len(text) - gram_size + 1, bool(text)))
    ]
    hashes = ngram_hashes(
        RaggedArray.code_points(pa.array(ngrams, pa.string())), gram_size
    ).values.tolist()
    windows = (
        range(len(hashes))[start : start + window_size]
        for start in range(max(len(hashes) - window_size + 1, bool(text)))
    )
    selected_positions = sorted(
        {min(window, key=lambda pos: (hashes[pos], -pos)) for window in windows}
    )
    return [hashes[pos] for pos in selected_positions], selected_positions


def test_edge_case_fingerprints_match_reference(documents):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a" * 50, "ab" * 40, TextGenerator(0).text(30_000)]
        ),
        (5, "Two words"),
        (None, "No id"),
    ]
    result = winnowing.fingerprint_documents(documents(rows), gram=4, window=6).select(
        "doc_id", "fingerprint.*"
    )
    assert_rows(
        result,
        [(doc_id, *reference_winnowing(text or "", 4, 6)) for doc_id, text in rows],
    )


def test_segmentation_does_not_change_fingerprints(monkeypatch):
    monkeypatch.setattr(winnowing, "SEGMENT", 5)
    texts = [TextGenerator(0).text(20)[:length] for length in range(40)]
    fingerprints = winnowing.winnow(pa.array(texts), gram=3, window=4).to_pylist()
    assert [tuple(fields.values()) for fields in fingerprints] == [
        reference_winnowing(text, 3, 4) for text in texts
    ]


def test_shared_substring_of_guaranteed_length_matches_at_correct_offset(table):
    generator = TextGenerator(0)
    guaranteed_length = winnowing.GRAM + winnowing.WINDOW - 1
    rows = []
    for shift in range(60):
        shared = generator.text(30, "south")[:guaranteed_length]
        rows.append(
            (
                shift,
                f"{'<' * 70}{shared}({generator.text(40)}",
                f"{'>' * shift}{shared}){generator.text(9, 'east')}",
            )
        )
    fingerprints_df = winnowing.fingerprint_columns(
        table("shift int, a string, b string", *rows), ["a", "b"]
    )
    for shift, matches in fingerprints_df.select(
        "shift", winnowing.matching_positions(F.col("a"), F.col("b"))
    ).collect():
        assert matches and all(
            position - 70 == other_position - shift
            for position, other_position in matches
        )


def test_formats_fingerprint_as_hash_position_pairs(documents):
    fingerprints_df = winnowing.fingerprint_documents(
        documents([(1, "a rose is a rose"), (2, None)]), gram=3, window=4
    )
    expected = (
        f"{value >> 31:X}:{pos}"
        for value, pos in zip(
            *reference_winnowing("a rose is a rose", 3, 4), strict=True
        )
    )
    assert_rows(
        fingerprints_df.select(winnowing.format_fingerprint(F.col("fingerprint"))),
        [(" ".join(expected),), ("",)],
    )


def test_similarity_ranges_from_zero_for_unrelated_to_one_for_identical_texts(table):
    generator = TextGenerator(0)
    text = generator.text(2_000)
    unrelated = generator.text(2_000, "east")
    pairs = [
        (0, text, unrelated),
        (1, text, None),
        (2, text, text[: len(text) // 2]),
        (3, text, text),
        (4, "", None),
    ]
    fingerprints_df = winnowing.fingerprint_columns(
        table("pair int, a string, b string", *pairs), ["a", "b"]
    )
    scores = dict(
        fingerprints_df.select(
            "pair", winnowing.fingerprint_similarity(F.col("a"), F.col("b"))
        ).collect()
    )
    assert [scores[pair] for pair in (0, 1, 3, 4)] == [0, 0, 1, 1]
    assert 0.45 < scores[2] < 0.55
