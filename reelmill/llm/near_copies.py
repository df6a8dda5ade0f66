"""Detect near-duplicate documents using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Standard banding needs independent MinHash values for each hash table. Here each document gets only m *half-keys* of
a few values each, and every pair of half-keys is the key for one table. This gives m(m-1)/2 tables for about the
square root of the hashing cost: at 85% similarity, 48 values replace 720. Every candidate is then verified on its
full shingle set.
"""

from __future__ import annotations

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm.corpus import (
    select_texts_with_id,
    select_documents_by_id,
    read_documents,
)
from reelmill.llm.hashing import minhash_band_keys
from reelmill.llm.linking import (
    SimilarityConfig,
    colliding,
    compute_digests,
    cluster_similar_items,
    representatives,
)
from reelmill.llm.tasks import Columns, map_texts, checkpoint_rows
from reelmill.operators.joins import lookup_join

HASHES_PER_HALF_KEY = 3
MISS_RATE = 1e-5

NEAR_COPY_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, if(len(words) = 0, [], list_distinct(list_transform(
               range(1, greatest(len(words) - 1, 2)), lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2])
           ))) AS shingles
    FROM worded
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""


def required_half_keys(similarity: SimilarityConfig, miss_rate: float) -> int:
    """Return the minimum number of half-keys for a false negative rate of at most `miss_rate` at the threshold.

    A pair is missed if fewer than two of its half-keys match.
    """
    match_prob = (similarity.percent / 100) ** HASHES_PER_HALF_KEY
    return next(
        m
        for m in count(2)
        if (1 - match_prob) ** (m - 1) * (1 - match_prob + m * match_prob) <= miss_rate
    )


def build_lsh_keys(sketches: DataFrame) -> DataFrame:
    """Build an (`item`, `key`) row for each pair of half-keys in an item's `keys`.

    A key can only collide if both its half-keys do. Half-keys unique to one item are therefore dropped first, so
    most documents shuffle m rows instead of m(m-1)/2.
    """
    half_keys = colliding(sketches.select("item", F.explode("keys").alias("key")))
    shared_half_keys = (
        half_keys.groupBy("item")
        .agg(F.sort_array(F.collect_set("key")).alias("halves"))
        .where("size(halves) > 1")
    )
    first_half_keys = checkpoint_rows(shared_half_keys, "shared_halves").selectExpr(
        "item", "halves", "posexplode(halves) AS (place, half)"
    )
    pairs = first_half_keys.selectExpr(
        "item", "half", "explode(slice(halves, place + 2, size(halves))) AS other"
    )
    return pairs.select("item", F.xxhash64("half", "other").alias("key"))


def find_near_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Clusters are the connected components of the similarity graph. A component's id is its smallest `doc_id`, and
    that document is kept. There are no false positive matches. A pair exactly at the threshold is missed with
    probability at most `miss_rate`, and more similar pairs far less often.

    A null, empty or whitespace-only text has no shingles and forms its own component. Duplicate rows count as one
    document and each gets the same result. Rows with a null id are dropped.
    """
    docs = select_texts_with_id(docs)
    n_half_keys = required_half_keys(similarity, miss_rate)

    def compute_sketches(chunk: pa.RecordBatch) -> Columns:
        shingles = similarity.shingle_hashes(chunk["text"]).distinct()
        keys = minhash_band_keys(shingles, n_half_keys, HASHES_PER_HALF_KEY)
        return (
            chunk["doc_id"],
            shingles.lengths,
            compute_digests(chunk["text"]),
            keys.to_arrow(),
        )

    def fetch_texts(items: DataFrame) -> DataFrame:
        return select_documents_by_id(docs, items.toDF("doc_id")).toDF("item", "text")

    sketches = map_texts(
        docs,
        compute_sketches,
        "item bigint, n_shingles bigint, digest binary, keys array<bigint>",
    )
    sketches = checkpoint_rows(sketches, "document_sketches")
    distinct_sketches = representatives(sketches.where("n_shingles > 0"))
    roots = cluster_similar_items(
        build_lsh_keys(distinct_sketches), fetch_texts, similarity
    )
    clustered = distinct_sketches.join(roots, "item", "left").where(
        "copies > 1 OR root IS NOT NULL"
    )
    sketches_with_roots = lookup_join(
        sketches,
        clustered.selectExpr("digest", "coalesce(root, item) AS root"),
        ["digest"],
        "left",
    )
    components = sketches_with_roots.selectExpr(
        "item AS doc_id", "n_shingles", "coalesce(root, item) AS component_id"
    )
    return components.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_components` marks as kept, once each and with all their columns."""
    return select_documents_by_id(
        docs, find_near_duplicate_components(docs, similarity).where("kept")
    )


def run_near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's near-duplicate component at 85% Jaccard similarity over three-word shingles."""
    return find_near_duplicate_components(
        read_documents(spark, data_dir), SimilarityConfig(words=3, percent=85)
    )
