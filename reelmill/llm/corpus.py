"""Readers for the document and label tables, and transformations shared by several operators."""

from __future__ import annotations

import os
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmill.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Word separators: space and U+0009 to U+000D.
ASCII_WHITESPACE = " \t\n\v\f\r"
MAX_STRATA = 500


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents.parquet`."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `labels.parquet`."""
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Return a predicate for the holdout set: the 25% of ids excluded from all model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def sanitize_text(text: Column | str = "text") -> Column:
    """Coerce text to the non-null, valid UTF-8 form that all operators expect."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the sanitized `text` of every row."""
    return docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply `select_texts` and drop rows with a null id, which document comparisons could not reference."""
    return select_texts(docs).where("doc_id IS NOT NULL")


def join_to_documents(
    docs: DataFrame, doc_results: DataFrame, how: str = "inner", *, few: bool = False
) -> DataFrame:
    """Join narrow `doc_results` (at most one row per document) to `docs` without sorting the texts.

    Set `few` to broadcast results that were measured to be small. Otherwise the texts are shuffled by id, unless
    `docs` is a table bucketed by `doc_id`, which avoids the shuffle at any size.
    """
    return docs.join(
        doc_results.hint("broadcast" if few else "shuffle_hash"), "doc_id", how
    )


def bucket_count(docs: DataFrame) -> int:
    """Return the partition count of `docs`, clamped between the shuffle partition count and Spark's bucket limit.

    When both sides of a join are partitioned by the join key, Spark shuffles the side with fewer partitions.
    """
    get_conf = docs.sparkSession.conf.get
    min_buckets = int(get_conf("spark.sql.shuffle.partitions"))
    max_buckets = int(get_conf("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(docs.rdd.getNumPartitions(), min_buckets), max_buckets)


def select_documents_by_id(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each `doc_id` in `doc_ids`."""
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    selected = join_to_documents(
        rows.withColumn("copy", row_number).where("copy = 1"),
        doc_ids.select("doc_id"),
        "semi",
    )
    # Use the top-level `doc_id` rather than the struct field so that Spark still recognises the partitioning.
    return selected.select(
        *(
            name if name == "doc_id" else F.col("row")[name].alias(name)
            for name in docs.columns
        )
    )


def sample_texts_by_stratum(
    docs: DataFrame, labelled: DataFrame, sample_size: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return up to `sample_size` rows per `stratum` of `labelled`, with their texts, and each stratum's total count.

    Rows with the smallest id hashes are selected, so the sample doesn't depend on the partitioning.
    Each stratum is prefiltered to about twice the sample size before it is sorted.
    """
    labelled = labelled.where("doc_id IS NOT NULL AND stratum IS NOT NULL").distinct()
    counts = dict(labelled.groupBy("stratum").count().limit(MAX_STRATA + 1).collect())
    if len(counts) > MAX_STRATA:
        raise ValueError(f"the labels have more than {MAX_STRATA} different values")
    id_hash = F.xxhash64("doc_id")
    if counts:
        stratum_size = F.create_map(*map(F.lit, chain(*counts.items())))[
            F.col("stratum")
        ]
        labelled = labelled.where(
            (id_hash / 2.0**64 + 0.5) * stratum_size <= 2 * sample_size + 50
        )
    row_number = F.row_number().over(
        Window.partitionBy("stratum").orderBy(id_hash, *labelled.columns)
    )
    sampled = labelled.withColumn("turn", row_number).where(
        F.col("turn") <= sample_size
    )
    return (
        select_texts(docs)
        .join(F.broadcast(sampled), "doc_id")
        .dropDuplicates(["stratum", "turn"]),
        counts,
    )
