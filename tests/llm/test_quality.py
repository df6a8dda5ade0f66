"""Tests for the CRF against brute-force enumeration, and for the quality classifier on held-out documents."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmill.llm import corpus, quality
from reelmill.llm.chain_field import LinearChainCRF, fit_crf
from reelmill.llm.ragged import RaggedArray
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_rows, rows_of


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return quality.fit_on_training_labels(spark, sample_dir)


@pytest.fixture(scope="module")
def good_lines(spark, sample_dir):
    positive_labels = (
        corpus.read_labels(spark, sample_dir)
        .where("quality = 1")
        .where(corpus.held_out())
    )
    texts = rows_of(
        corpus.read_documents(spark, sample_dir).join(positive_labels, "doc_id"), "text"
    )
    return [
        line for (text,) in texts for line in text.split("\n") if 300 < len(line) < 500
    ]


def test_crf_marginals_and_log_partition_match_brute_force():
    rng = np.random.default_rng(0)
    crf = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    sequences = RaggedArray.of(rng.normal(size=(19, 3)), np.array([1, 7, 2, 9]))
    marginals, log_partition = [], 0.0
    for features in sequences:
        labellings = np.array(list(product((0, 1), repeat=len(features))))
        transition_scores = [
            sum(crf.transitions[pair] for pair in pairwise(labels))
            for labels in labellings
        ]
        potentials = np.exp(labellings @ (features @ crf.weights) + transition_scores)
        marginals += list(potentials @ labellings / potentials.sum())
        log_partition += np.log(potentials.sum())
    assert crf.marginals(sequences) == pytest.approx(marginals)
    assert crf.forward_backward(sequences)[1] == pytest.approx(log_partition)


def test_fitted_crf_outperforms_per_item_baseline():
    rng = np.random.default_rng(0)
    labels = np.cumsum(rng.random(8_000) < 0.04) % 2
    features = (labels - 0.5 + rng.normal(size=8_000) * 0.8)[:, None]
    train, test = (
        RaggedArray.of(split, np.full(40, 100))
        for split in (features[:4_000], features[4_000:])
    )
    predicted = fit_crf(train, labels[:4_000]).marginals(test) > 0.5
    assert (
        (predicted == labels[4_000:]).mean()
        > 0.9
        > 0.8
        > ((test.values[:, 0] > 0) == labels[4_000:]).mean()
    )


def test_predicts_quality_of_held_out_documents(spark, sample_dir):
    result = quality.run_line_quality(spark, sample_dir).join(
        corpus.read_labels(spark, sample_dir), "doc_id"
    )
    held_out = result.where("held_out").toPandas()
    assert len(held_out) > 80 and (held_out.predicted == (held_out.score >= 0.7)).all()
    assert all(
        (group.predicted == label).mean() >= 0.9
        for label, group in held_out.groupby("quality")
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flipped = F.when(corpus.held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    corpus.read_labels(spark, sample_dir).withColumn("quality", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = corpus.read_documents(spark, sample_dir).select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        quality.run_line_quality(spark, str(tmp_path)),
        quality.run_line_quality(spark, sample_dir).collect(),
    )


def test_document_score_is_length_weighted_mean_of_line_scores(
    model, good_lines, documents
):
    # Synthetic low-quality lines: repeated prose in uppercase with exclamation marks.
    bad_lines = [
        " ".join(f"{word.upper()}!!" for word in line.split() * 2)
        for line in good_lines[:4]
    ]
    lines = good_lines[4:10] + bad_lines
    (scored,) = quality.score_documents(
        documents([(1, "\n".join(lines))]), model
    ).collect()
    assert [score > 0.5 for score in scored.line_scores] == [True] * 6 + [False] * 4
    assert scored.score == pytest.approx(
        np.average(scored.line_scores, weights=[len(line) + 1 for line in lines])
    )


def test_edge_case_rows_are_scored_and_filter_preserves_columns(
    model, good_lines, documents
):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "\n".join(good_lines * 30), "\n" * 100_000])]
    rows += [(5, "Two words"), (None, good_lines[0])]
    docs = documents(rows)
    scored = quality.score_documents(docs, model).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert scores[0] == scores[1] and scores[len(EDGE_CASE_TEXTS)] > 0.9
    filtered_docs = quality.filter_by_quality(docs, model)
    assert filtered_docs.columns == docs.columns
    assert_rows(
        filtered_docs.select("doc_id", "text"),
        [row for row in rows if scores[row[0]] >= 0.7],
    )


def test_scores_default_to_one_half_without_usable_labels(documents, table):
    docs = documents([(1, "Some text."), (2, None)])
    untrained_model = quality.fit_quality_model(
        docs, table("doc_id bigint, quality int", (1, None), (None, 1), (9, 0))
    )
    assert_rows(
        quality.score_documents(docs, untrained_model).select("score"), [(0.5,), (0.5,)]
    )
