"""Tests that broadcast and bucketed joins attach annotations to documents without shuffling the text."""

import re

import pytest

from reelmill.llm import corpus
from reelmill.llm.tasks import checkpoint_stage
from tests.support import assert_rows


@pytest.fixture
def shuffles_text(capsys, settings):
    """Check whether a DataFrame's plan shuffles text or whole rows, with automatic broadcast joins disabled."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def has_text_shuffle(df):
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return any(re.search(r"(text|row)#", columns) for columns in exchange_inputs)

    return has_text_shuffle


@pytest.fixture
def docs(spark):
    return spark.range(100, numPartitions=3).selectExpr(
        "xxhash64(id) AS doc_id", "repeat('word ', int(id)) AS text"
    )


@pytest.fixture
def findings(spark):
    return (
        spark.range(10).selectExpr("xxhash64(id) AS doc_id").groupBy("doc_id").count()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcast_join_avoids_text_shuffle(docs, findings, shuffles_text, how):
    assert shuffles_text(corpus.join_to_documents(docs, findings, how))
    assert not shuffles_text(corpus.join_to_documents(docs, findings, how, few=True))


def test_bucketed_join_avoids_text_shuffle(spark, docs, findings, shuffles_text):
    num_buckets = corpus.bucket_count(docs)
    bucketed_docs = checkpoint_stage(spark, lambda: docs, "documents", num_buckets)
    assert_rows(
        corpus.select_documents_by_id(bucketed_docs, findings),
        corpus.select_documents_by_id(docs, findings).collect(),
    )
    assert shuffles_text(corpus.select_documents_by_id(docs, findings))
    assert not shuffles_text(
        corpus.select_documents_by_id(bucketed_docs, findings).repartition(
            num_buckets, "doc_id"
        )
    )
    assert not shuffles_text(
        corpus.join_to_documents(
            corpus.select_texts_with_id(bucketed_docs), findings, "left"
        )
    )
