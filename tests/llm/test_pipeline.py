"""Tests for how each pipeline stage handles edge-case rows and columns."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelmill.llm import corpus
from reelmill.storage.scratch import materialize
from tests.llm.support import TextGenerator
from tests.support import assert_rows, rows_of

OWN = TextGenerator(0).text(90)
PASSAGE = TextGenerator(1).text(60, "south")
LONG = TextGenerator(2).text(30_000, "east")
ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, PASSAGE),
    (5, PASSAGE),
    (6, f"{OWN} {PASSAGE}"),
    (6, f"{OWN} {PASSAGE}"),
    (7, LONG),
    (8, f"{LONG} more"),
    (None, PASSAGE),
]
EDGE_CASE_COLUMNS = {
    "lang": "string(NULL)",
    "source": "string(NULL)",
    "n_chars": "bigint(NULL)",
    "cuts": "'mine'",
    "kept": "false",
    "a.b `c`": "1.50",
    "fetched": "timestamp'2026-03-08 01:30:00'",
    "headers": "map('type', array(struct(date'2026-03-08' AS day)))",
}


@pytest.fixture
def odd(documents):
    """Build documents with all-null columns and extra columns that have edge-case names and types."""
    return lambda rows: documents(rows).select(
        "*", *(F.expr(expr).alias(name) for name, expr in EDGE_CASE_COLUMNS.items())
    )


def assert_other_columns_unchanged(result, docs):
    assert result.dtypes == docs.dtypes
    before, after = (
        df.drop("doc_id", "text", "n_chars").collect() for df in (docs, result)
    )
    assert all(row == before[0] for row in after)


def test_quality_filter_evaluates_rows_independently(spark, sample_dir, odd):
    labels = corpus.read_labels(spark, sample_dir).where(
        corpus.held_out() & (F.col("quality") == 1)
    )
    held_out = corpus.read_documents(spark, sample_dir).join(labels, "doc_id")
    good_text = rows_of(held_out.where("n_chars BETWEEN 2000 AND 6000"), "text")[0][0]
    expected = [
        (4, good_text),
        (4, good_text),
        (None, good_text),
        (5, "\n".join([good_text] * 100)),
    ]
    docs = odd([(1, None), (2, ""), (3, "#@ 1234 $$$ " * 50), *expected])
    result = materialize(
        corpus_pipeline.quality_filter(spark, docs, sample_dir), "stage"
    )
    assert_other_columns_unchanged(result, docs)
    assert_rows(result.where("length(text) > 0").select("doc_id", "text"), expected)
    assert rows_of(result.where("doc_id < 3"), "doc_id") in ([], [(1,), (2,)])


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        (corpus_pipeline.exact_dedup, [3, 4, 6, 7, 8]),
        (corpus_pipeline.near_dedup, [1, 2, 3, 4, 6, 7]),
    ],
)
def test_dedup_keeps_one_row_per_duplicate_group(
    spark, sample_dir, odd, stage, staying
):
    docs = odd(ROWS)
    result = materialize(stage(spark, docs, sample_dir), "stage")
    assert_other_columns_unchanged(result, docs)
    assert_rows(
        result.select("doc_id", "text", "n_chars"),
        [(doc_id, dict(ROWS)[doc_id], None) for doc_id in staying],
    )


def test_substring_dedup_updates_length_or_drops_row_only_when_modified(
    spark, sample_dir, odd
):
    docs = odd(ROWS)
    result = materialize(
        corpus_pipeline.substring_dedup(spark, docs, sample_dir), "stage"
    )
    assert_other_columns_unchanged(result, docs)
    unchanged_rows = [
        (doc_id, text or "", None) for doc_id, text in ROWS if doc_id not in (5, 6, 8)
    ]
    assert_rows(
        result.select("doc_id", "text", "n_chars"),
        [*unchanged_rows, *[(6, OWN, len(OWN))] * 2],
    )


def test_packing_preserves_token_count_of_every_row(spark, sample_dir, odd):
    packed_tokens, doc_tokens = Counter(), {}
    for piece in corpus_pipeline.packing(spark, odd(ROWS), sample_dir).collect():
        packed_tokens[piece.doc_id] += piece.length
        doc_tokens[piece.doc_id] = piece.doc_tokens
    assert packed_tokens == {
        doc_id: count * doc_tokens[doc_id]
        for doc_id, count in Counter(row[0] for row in ROWS).items()
    }
    assert doc_tokens[1] == doc_tokens[2] == 1
