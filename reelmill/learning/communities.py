"""Detect communities of authors who use the same tags.

Each author is represented by a TF-IDF vector of their distinct tags and clustered with spherical k-means. Vectors and
centroids are stored with one row per tag, so the vocabulary size is unbounded. With k set to the target number of
communities, k-means often splits one community and merges two others. It is therefore run with a k several times
larger, and the most similar clusters are then merged. Authors are never compared pairwise.

The vectors are written once, bucketed into blocks of whole authors, and never reshuffled. Each iteration sends a block
the centroid totals for its tags, once per tag regardless of how many authors use it, and aggregates its partial sums.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmill.operators.joins import lookup_join
from reelmill.session import joins_within_buckets
from reelmill.storage.scratch import IterationCheckpointer, ScratchFolder, materialize

NUM_COMMUNITIES = 12
CLUSTERS_PER_COMMUNITY = 3
MAX_ITERATIONS = 10
# K-means has converged when an iteration improves cluster compactness by less than this fraction.
CONVERGENCE_TOLERANCE = 0.005
# Minimum tag weight, since cosine similarity is undefined for a zero vector.
MIN_WEIGHT = 0.01
# Round cosine similarities to this many digits so that summation order doesn't affect tie-breaking.
COSINE_DIGITS = 9
# Target number of (author, tag) pairs per task; fewer if cores would otherwise be idle.
TAG_USES_PER_BLOCK = 1_000_000

AUTHOR_KEYS = ["yt_user", "block"]


def detect_author_communities(
    author_tags: DataFrame, num_communities: int = NUM_COMMUNITIES
) -> DataFrame:
    """Return each author's `community` and number of `tags`, given distinct (yt_user, tag) pairs.

    The community ranges from 0 to `num_communities` - 1, or is null if the author shares no tag with any community.
    """
    spark = author_tags.sparkSession
    num_authors, num_pairs = author_tags.agg(
        F.count_distinct("yt_user"), F.count("*")
    ).first()
    num_blocks = max(
        math.ceil(num_pairs / TAG_USES_PER_BLOCK), spark.sparkContext.defaultParallelism
    )
    vectors = ScratchFolder(spark, "vectors").write_bucketed(
        _build_unit_vectors(author_tags, num_authors, num_blocks), "block", num_blocks
    )
    with joins_within_buckets(spark):
        return _cluster_authors(vectors, num_communities)


def _cluster_authors(vectors: DataFrame, num_communities: int) -> DataFrame:
    authors = vectors.groupBy(*AUTHOR_KEYS).agg(
        F.count("*").alias("tags"), F.bool_or("shared").alias("shares")
    )
    num_clusters = num_communities * CLUSTERS_PER_COMMUNITY
    seed_authors = (
        authors.where("shares")
        .orderBy(F.xxhash64("yt_user"), "yt_user")
        .take(num_clusters)
    )
    if not seed_authors:
        return authors.select(
            "yt_user", F.lit(None).cast("int").alias("community"), "tags"
        )

    vocabularies = materialize(
        vectors.select("tag", "block").distinct(), "vocabularies"
    )
    seed_ids = F.lit([author.yt_user for author in seed_authors])
    assigned_vectors = vectors.withColumn(
        "cluster", F.array_position(seed_ids, F.col("yt_user")).cast("int") - 1
    )
    squared_norms = (
        F.sum(F.when(F.col("cluster") == cluster, F.col("total") ** 2))
        for cluster in range(num_clusters)
    )
    norms = F.array(
        *(F.sqrt(F.zeroifnull(squared_norm)) for squared_norm in squared_norms)
    )
    checkpointer = IterationCheckpointer("centres")
    compactness = 0.0
    for _ in range(MAX_ITERATIONS):
        cluster_sums = (
            assigned_vectors.where("cluster >= 0")
            .groupBy("tag", "cluster")
            .agg(F.sum("weight").alias("total"))
        )
        centroids, metrics = checkpointer.advance(cluster_sums, lengths=norms)
        assignments = _assign_nearest_centroids(
            vectors, vocabularies, centroids, metrics["lengths"]
        )
        prev_compactness = compactness
        compactness = sum(metrics["lengths"])
        if compactness < prev_compactness * (1 + CONVERGENCE_TOLERANCE):
            break
        assigned_vectors = vectors.join(assignments.hint("shuffle_hash"), AUTHOR_KEYS)

    community = F.get(
        F.lit(merge_clusters(_dot_products(centroids, num_clusters), num_communities)),
        "cluster",
    )
    labelled = authors.join(assignments.hint("shuffle_hash"), AUTHOR_KEYS, "left")
    return materialize(
        labelled.select("yt_user", community.alias("community"), "tags"), "communities"
    )


def _block_id(spark: SparkSession, num_blocks: int) -> Column:
    """Return an author's block id. One id is chosen per bucket, as consecutive ids would hash unevenly and cause skew."""
    id_per_bucket = (
        spark.range(32 * num_blocks)
        .groupBy(F.pmod(F.hash("id"), num_blocks))
        .agg(F.min("id").alias("id"))
    )
    block_ids = sorted(row.id for row in id_per_bucket.collect())
    return F.get(F.lit(block_ids), F.pmod(F.hash("yt_user"), len(block_ids))).cast(
        "bigint"
    )


def _build_unit_vectors(
    author_tags: DataFrame, num_authors: int, num_blocks: int
) -> DataFrame:
    """Return each author's `block`, the L2-normalised `weight` of each tag, and whether it is `shared` with others.

    Tags are weighted by IDF, and down-weighted when too few authors use them to be informative for clustering.
    """
    tag_counts = author_tags.groupBy("tag").agg(F.count("*").alias("authors"))
    idf = F.log(num_authors / F.col("authors"))
    weight = idf * (F.col("authors") - 1) / (F.col("authors") + 1) + MIN_WEIGHT
    weighted = lookup_join(author_tags, tag_counts, ["tag"]).withColumn(
        "block", _block_id(author_tags.sparkSession, num_blocks)
    )
    norm = F.sqrt(F.sum(weight**2).over(Window.partitionBy(*AUTHOR_KEYS)))
    return weighted.repartition(num_blocks, "block").select(
        *AUTHOR_KEYS,
        "tag",
        (weight / norm).alias("weight"),
        (F.col("authors") > 1).alias("shared"),
    )


def _group_centroids_by_tag(centroids: DataFrame) -> DataFrame:
    return centroids.groupBy("tag").agg(
        F.collect_list(F.struct("cluster", "total")).alias("totals")
    )


def _assign_nearest_centroids(
    vectors: DataFrame,
    vocabularies: DataFrame,
    centroids: DataFrame,
    norms: list[float],
) -> DataFrame:
    """Assign each author a `cluster` by cosine similarity. Dot products are summed within each task, without a shuffle."""
    tag_centroids = _group_centroids_by_tag(centroids).selectExpr(
        "tag", "totals.cluster AS clusters", "totals.total AS totals"
    )
    block_centroids = lookup_join(vocabularies, tag_centroids.hint("merge"), ["tag"])
    joined = vectors.join(block_centroids.hint("merge"), ["tag", "block"]).select(
        "*", F.posexplode("clusters").alias("n", "cluster")
    )
    cosine = F.sum(F.col("weight") * F.get("totals", "n")) / F.get(
        F.lit(list(norms)), "cluster"
    )
    similarities = joined.groupBy(*AUTHOR_KEYS, "cluster").agg(cosine.alias("cosine"))
    sort_key = F.round(F.col("cosine") * 10**COSINE_DIGITS) * len(norms) - F.col(
        "cluster"
    )
    return similarities.groupBy(*AUTHOR_KEYS).agg(
        F.max_by("cluster", sort_key).alias("cluster")
    )


def _dot_products(centroids: DataFrame, num_clusters: int) -> np.ndarray:
    """Return the pairwise dot products of the cluster sums as a `num_clusters` x `num_clusters` Gram matrix."""
    pairs = (
        _group_centroids_by_tag(centroids)
        .selectExpr("explode(totals) AS a", "totals")
        .selectExpr("a", "explode(totals) AS b")
    )
    gram_matrix = np.zeros((num_clusters, num_clusters))
    for a, b, dot_product in (
        pairs.groupBy("a.cluster", "b.cluster")
        .agg(F.expr("sum(a.total * b.total)"))
        .collect()
    ):
        gram_matrix[a, b] = dot_product
    return gram_matrix


def merge_clusters(gram_matrix: np.ndarray, max_groups: int) -> list[int]:
    """Merge clusters into at most `max_groups` groups and return each cluster's group, given their sums' dot products.

    A sum of unit vectors has a larger norm the more similar they are, so each step merges the pair losing the least norm.
    """
    groups = np.eye(len(gram_matrix))
    while len(groups) > max_groups:
        group_gram = groups @ gram_matrix @ groups.T
        squared_norms = np.diag(group_gram)
        loss = np.add.outer(np.sqrt(squared_norms), np.sqrt(squared_norms)) - np.sqrt(
            np.add.outer(squared_norms, squared_norms) + 2 * group_gram
        )
        np.fill_diagonal(loss, np.inf)
        target, source = np.unravel_index(
            loss.round(COSINE_DIGITS).argmin(), loss.shape
        )
        groups[target] += groups[source]
        groups = np.delete(groups, source, axis=0)
    return groups.argmax(axis=0).tolist()
