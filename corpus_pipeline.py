"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the document schema. `sf_dir` is the data directory from which the quality filter reads its labels.

Every stage processes texts of any length without truncation and returns empty output for empty input. Decisions
depend only on `doc_id` and `text`: extra columns pass through regardless of their names, including null values.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm.corpus import bucket_count, read_documents
from reelmill.llm.exact_copies import drop_exact_duplicates
from reelmill.llm.near_copies import drop_near_duplicates
from reelmill.llm.packing import build_packed_pieces
from reelmill.llm.passages import remove_repeated_passages
from reelmill.llm.quality import fit_on_training_labels, filter_by_quality
from reelmill.llm.tasks import checkpoint_stage
from reelmill.storage.scratch import make_unique_name


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Rows are scored independently, including duplicates and rows with a null id. Null text is scored as empty text.
    """
    return filter_by_quality(docs, fit_on_training_labels(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts differ at most in whitespace, keeping the longest, then the lowest id.

    Null, empty and blank texts are duplicates of each other. Duplicate rows are kept once; null-id rows are dropped.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates, linked by 80 percent overlap in five-word shingles.

    Null, empty and blank texts never match and are kept. Duplicate rows are kept once; null-id rows are dropped.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents that become blank as a result.

    `n_chars` is recomputed for modified texts. Null text is kept as an empty string, and texts that were already empty
    or blank are kept too. Duplicate rows have the same passages removed. Rows with a null id are left unchanged.
    """
    cuts_col = make_unique_name("cuts")
    cleaned = remove_repeated_passages(docs, cuts=cuts_col)
    is_unchanged = F.size(cuts_col) == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return (
        cleaned.where(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .drop(cuts_col)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with its position and token ids.

    Null or empty text yields only the end token. Every row is packed, including duplicates and rows with a null id.
    """
    return build_packed_pieces(docs)


STAGES = [
    ("quality_filter", quality_filter),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]
# Stages followed by a stage that joins its results back to the documents on `doc_id`.
STAGES_BEFORE_JOINS = {"quality_filter", "exact_dedup", "near_dedup"}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result as Parquet in the shared directory.

    Checkpoints that feed joins are bucketed by `doc_id`, so the texts are shuffled by id once instead of six times.
    """
    docs = read_documents(spark, sf_dir)
    num_buckets = bucket_count(docs)
    for name, stage in STAGES:
        docs = checkpoint_stage(
            spark,
            partial(stage, spark, docs, sf_dir),
            name,
            num_buckets if name in STAGES_BEFORE_JOINS else 0,
        )
    return docs
