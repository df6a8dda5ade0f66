"""End-to-end tests for the jobs and pipeline: SQL parity, empty input, and recovery from task and executor failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelmill.llm import (
    corpus,
    exact_copies,
    language,
    lines,
    near_copies,
    packing,
    passages,
    pieces,
    quality,
    sharding,
    winnowing,
)
from reelmill.sources.tables import table_path
from reelmill.storage.scratch import ScratchFolder, materialize
from tests.llm.support import TextGenerator, query_documents
from tests.support import make_arrow_table, assert_rows, rows_of
from tests.test_recovery import fail_first_attempt, simulate_executor_loss

SQL_BY_JOB = {
    exact_copies.run_exact_copy_groups: exact_copies.EXACT_COPY_GROUPS_SQL,
    lines.run_shared_line_removal: lines.SHARED_LINE_REMOVAL_SQL,
    near_copies.run_near_copy_components: near_copies.NEAR_COPY_COMPONENTS_SQL,
    sharding.run_extendible_shards: sharding.EXTENDIBLE_SHARDS_SQL,
}


def run_fingerprints(spark, data_dir):
    return winnowing.fingerprint_documents(corpus.read_documents(spark, data_dir))


JOBS = [
    *SQL_BY_JOB,
    language.run_compression_language_id,
    packing.run_harmonic_packing,
    passages.run_repeated_passage_removal,
    pieces.run_sentencepiece_round_trip,
    quality.run_line_quality,
    run_fingerprints,
]


@pytest.fixture(scope="module")
def no_documents(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_documents")
    for name, schema in {
        "documents": corpus.DOCUMENTS_SCHEMA,
        "labels": corpus.LABELS_SCHEMA,
    }.items():
        pq.write_table(make_arrow_table(schema, []), table_path(data_dir, name))
    return str(data_dir)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql_after_task_failure_and_executor_loss(
    spark, sample_dir, monkeypatch, tmp_path, job
):
    failure_marker = tmp_path / "a task died"
    original_write = ScratchFolder.write

    def write_with_failures(self, rows, **metrics):
        simulate_executor_loss(spark)
        return original_write(self, fail_first_attempt(rows, failure_marker), **metrics)

    monkeypatch.setattr(ScratchFolder, "write", write_with_failures)
    columns, expected = query_documents(sample_dir, SQL_BY_JOB[job])
    result = job(spark, sample_dir)
    assert result.columns == columns and failure_marker.exists()
    assert_rows(result, expected)


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, no_documents, job):
    result = job(spark, no_documents)
    assert result.columns[0] == "doc_id" and not result.collect()


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # Synthetic input containing a byte that is invalid in UTF-8.
    malformed_docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert_rows(
        corpus.select_texts(malformed_docs).select(F.hex("text")), [("61EFBFBD62",)]
    )


def test_each_stage_removes_only_its_target_content(spark, sample_dir, table):
    labels = corpus.read_labels(spark, sample_dir).where(corpus.held_out())
    held_out = (
        corpus.read_documents(spark, sample_dir)
        .join(labels, "doc_id")
        .where("n_chars BETWEEN 2000 AND 6000")
    )
    text_by_snippet = {
        text[200:220]: text
        for (text,) in rows_of(held_out.where("quality = 1"), "text")
    }
    first, second, third, base_text = list(text_by_snippet.values())[::4][:4]
    low_quality_text = rows_of(held_out.where("quality = 0"), "text")[0][0]
    insert_at = base_text.index(" ", 1_000)
    spliced_text = f"{base_text[:insert_at]} {' '.join(third.split(' ')[100:170])}{base_text[insert_at:]}"
    texts = [
        first,
        second,
        third,
        low_quality_text,
        first,
        TextGenerator(0).edited(second, 2),
        spliced_text,
    ]
    docs = table(
        corpus.DOCUMENTS_SCHEMA,
        *((doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)),
    )

    expected = dict(enumerate(texts))
    stage_changes = [{3: None}, {4: None}, {5: None}, {6: base_text}]
    for (_, stage), change in zip(
        corpus_pipeline.STAGES[:-1], stage_changes, strict=True
    ):
        docs = materialize(stage(spark, docs, sample_dir), "stage")
        expected = {
            doc_id: text for doc_id, text in (expected | change).items() if text
        }
        assert docs.dtypes == corpus.read_documents(spark, sample_dir).dtypes
        assert_rows(
            docs,
            [
                (doc_id, text, "en", "web", len(text))
                for doc_id, text in expected.items()
            ],
        )
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir).collect()
    assert {piece.doc_id for piece in packed} == {0, 1, 2, 6}
    assert all(len(piece.ids) == 4 * piece.length for piece in packed)
