"""Tests for language identification: held-out accuracy and rejection of low-confidence predictions."""

import pytest
from pyspark.sql import functions as F

from reelmill.llm import corpus, language
from tests.llm.support import EDGE_CASE_TEXTS, SYLLABLES, TextGenerator
from tests.support import assert_rows, rows_of

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture
def model(table):
    generator = TextGenerator(0)
    rows = [
        (doc_id, generator.prose(3, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30 + ["east"])
    ]
    rows += [rows[0], (None, "a", "no id"), (98, None, "east"), (99, "b", None)]
    return language.fit_language_model(table(LABELLED_SCHEMA, *rows))


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    result = language.run_compression_language_id(spark, sample_dir)
    held_out = (
        result.where("held_out")
        .join(corpus.read_documents(spark, sample_dir), "doc_id")
        .toPandas()
    )
    assert len(held_out) > 200 and (held_out.lang_pred == held_out.lang).mean() >= 0.98
    assert held_out.score.between(0, 1).all() and held_out.rejected.mean() < 0.03


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    corrupted_lang = F.when(corpus.held_out(), "wrong").otherwise(F.col("lang"))
    mislabelled_docs = corpus.read_documents(spark, sample_dir).withColumn(
        "lang", corrupted_lang
    )
    mislabelled_docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    expected = language.run_compression_language_id(spark, sample_dir).collect()
    assert_rows(language.run_compression_language_id(spark, str(tmp_path)), expected)


def test_predicts_from_full_text_and_rejects_low_margins(model, documents):
    generator = TextGenerator(1)
    assert model.languages == ("east", "north", "south")
    rows = [
        (1, generator.text(300, "north") + " " + generator.text(1_500, "south")),
        (2, generator.text(50, "south").upper().replace(" ", "!! ")),
        (None, generator.text(50, "north")),
        *[(4, "漢字かな交じり文")] * 2,
    ]
    predictions = language.identify_languages(documents(rows), model).select(
        "doc_id", "lang", "nearest", "rejected"
    )
    expected = [
        (1, "south", "south", False),
        (2, "south", "south", False),
        (None, "north", "north", False),
    ]
    assert_rows(predictions, expected + [(4, "und", "east", True)] * 2)


def test_identifies_very_long_text_without_rejection(model, documents):
    predictions = language.identify_languages(
        documents([(1, TextGenerator(1).text(200_000, "south"))]), model
    )
    assert rows_of(predictions, "lang", "rejected") == [("south", False)]


def test_returns_undetermined_for_text_without_letters_or_untrained_model(
    model, documents, table
):
    docs = documents(enumerate([*EDGE_CASE_TEXTS, "12 + 3 = 15 🙂"]))
    undetermined = language.identify_languages(docs, model).where("nearest = 'und'")
    assert_rows(
        undetermined,
        [
            (doc_id, "und", "und", 0.0, 0.0, True)
            for doc_id in (0, 1, 2, 3, len(EDGE_CASE_TEXTS))
        ],
    )
    untrained_predictions = language.identify_languages(
        docs, language.fit_language_model(table(LABELLED_SCHEMA))
    )
    assert set(rows_of(untrained_predictions, "nearest", "score")) == {("und", 0)}


def test_sample_and_dictionary_sizes_are_bounded(spark):
    docs = spark.range(9_000).selectExpr(
        "id AS doc_id",
        "string(id) || 'w' || hex(id * 7919) AS text",
        "if(id < 5, 'rare', 'hot') AS lang",
    )
    sample, counts = corpus.sample_texts_by_stratum(
        docs, docs.selectExpr("doc_id", "lang AS stratum"), 40
    )
    assert counts == {"hot": 8_995, "rare": 5}
    assert_rows(sample.groupBy("stratum").count(), [("hot", 40), ("rare", 5)])
    assert (
        max(
            map(
                len,
                language.fit_language_model(docs, dictionary_bytes=256).dictionaries,
            )
        )
        <= 256
    )
    with pytest.raises(ValueError, match="different values"):
        language.fit_language_model(docs.withColumn("lang", F.col("text")))
