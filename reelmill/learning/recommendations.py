"""Recommend tags that are popular in an author's community and that the author has not used yet.

For an author with n tags, the top k unused tags are always within the community's top n + k. Considering only
those gives the same result as scoring every tag for every author, at a cost linear in the (author, tag) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.learning.communities import detect_author_communities
from reelmill.operators.joins import lookup_join, replicate_rows
from reelmill.operators.months import PublicationRange
from reelmill.operators.ordered import running_total
from reelmill.operators.ranking import first_k_per_group
from reelmill.plans.engagement import select_authored_posts_with_month
from reelmill.plans.tags import explode_tags
from reelmill.sources.tables import Inputs, load
from reelmill.storage.scratch import materialize, materialize_with_metrics

NUM_RECOMMENDATIONS = 5
HELD_OUT_MONTHS = 6

# Fallback community of all authors, used when an author has no community or it has too few unused tags.
GLOBAL_COMMUNITY_ID = -1
# Most tags have a single author, so tags with equal author counts are hashed into buckets to avoid skew in ranking.
TIE_BUCKETS = 256

AUTHOR_TAG_KEYS = ["yt_user", "tag"]


def recommend_tags(
    author_tags: DataFrame, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return `top_k` unused tags per author, with their `rank`. `author_tags` must be distinct (yt_user, tag) pairs."""
    authors = detect_author_communities(author_tags)
    tag_counts = (
        lookup_join(author_tags, authors, ["yt_user"])
        .groupBy("community", "tag")
        .agg(F.count("*").alias("authors"))
    )
    tag_counts = materialize(tag_counts, "reach")

    num_candidates = F.col("tags") + top_k
    # Safe to broadcast: one row per community, and the number of communities is fixed.
    tags_per_community = F.broadcast(
        tag_counts.groupBy("community").agg(F.count("*").alias("on_offer"))
    )
    source_community = F.when(
        num_candidates <= F.col("on_offer"), F.col("community")
    ).otherwise(GLOBAL_COMMUNITY_ID)
    authors, metrics = materialize_with_metrics(
        authors.join(tags_per_community, "community", "left").withColumn(
            "community", source_community
        ),
        "authors",
        outgrown=F.count_if(F.col("community") == GLOBAL_COMMUNITY_ID),
    )
    if metrics["outgrown"]:
        global_counts = tag_counts.groupBy("tag").agg(
            F.lit(GLOBAL_COMMUNITY_ID).alias("community"),
            F.sum("authors").alias("authors"),
        )
        tag_counts = tag_counts.unionByName(global_counts)

    # Force a sort-merge join: Spark estimates one row per author and would broadcast this, but it exceeds `author_tags`.
    candidate_ranks = replicate_rows(authors, num_candidates, "place").hint("merge")
    candidates = lookup_join(
        candidate_ranks, _rank_tags_by_community(tag_counts), ["community", "place"]
    )
    unused_tags = candidates.join(author_tags, AUTHOR_TAG_KEYS, "left_anti")
    return first_k_per_group(unused_tags, ["yt_user"], ["place"], top_k, "rank").select(
        "yt_user", "rank", "tag"
    )


def _rank_tags_by_community(tag_counts: DataFrame) -> DataFrame:
    """Rank tags within each community by descending author count; `place` is the zero-based rank."""
    sort_bucket = (
        F.pmod(F.xxhash64("tag"), TIE_BUCKETS) - F.col("authors") * TIE_BUCKETS
    )
    ranked = running_total(
        tag_counts.dropna(), ["community"], sort_bucket, ["tag"], F.lit(1)
    )
    return ranked.select("community", "tag", F.col("before").alias("place"))


def backtest_recommendations(posts: DataFrame) -> DataFrame:
    """Recommend tags from posts before the last `HELD_OUT_MONTHS`; `hit` flags tags the author used afterwards."""
    is_training = (
        F.col("month") <= PublicationRange.of(posts).last_month - HELD_OUT_MONTHS
    )
    author_tags = explode_tags(
        select_authored_posts_with_month(posts), "yt_user", "month"
    ).groupBy(*AUTHOR_TAG_KEYS)
    author_tags = materialize(
        author_tags.agg(F.bool_or(is_training).alias("known")), "uses"
    )
    adopted_tags = author_tags.where("NOT known").select(
        *AUTHOR_TAG_KEYS, F.lit(True).alias("hit")
    )
    recommendations = recommend_tags(
        author_tags.where("known").select(*AUTHOR_TAG_KEYS)
    ).join(adopted_tags, AUTHOR_TAG_KEYS, "left")
    return recommendations.select(
        "yt_user", "rank", "tag", F.isnotnull("hit").alias("hit")
    )


def run_recommend_tags(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Recommend five new tags per author with the last six months held out, and flag those adopted since."""
    return backtest_recommendations(load(spark, inputs, "posts_creator"))
