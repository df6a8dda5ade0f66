"""Content topics inferred from tag co-occurrence by author."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.learning.communities import NUM_COMMUNITIES, detect_author_communities
from reelmill.operators.joins import lookup_join
from reelmill.operators.ranking import first_k_per_group
from reelmill.plans.tags import explode_tags
from reelmill.sources.tables import Inputs, load
from reelmill.storage.scratch import materialize

TAGS_PER_LABEL = 8
# Additive smoothing of a tag's topic shares: a pseudo-count of authors, split evenly across topics.
PRIOR_AUTHORS = 2


def compute_topic_weights(posts: DataFrame, topics: int = NUM_COMMUNITIES) -> DataFrame:
    """Return the `weight` of each `topic` for every author with tags, along with its representative `topic_tags`.

    Each topic corresponds to an author community. A tag's score for a topic is the squared, smoothed share of its
    authors in that community, so both ubiquitous and single-author tags contribute little. An author's weights
    are their summed tag scores, normalised to sum to 1; they are uniform if no authors share a tag.
    """
    author_tags = materialize(
        explode_tags(posts.where("yt_user IS NOT NULL"), "yt_user").distinct(), "uses"
    )
    tag_counts = materialize(_count_authors_by_topic(author_tags, topics), "tags")

    smoothed_counts = (
        F.col("by_topic")[topic] + PRIOR_AUTHORS / topics for topic in range(topics)
    )
    topic_scores = [
        F.sum((count / (F.col("authors") + PRIOR_AUTHORS)) ** 2)
        for count in smoothed_counts
    ]
    weights = (
        lookup_join(author_tags, tag_counts, ["tag"])
        .groupBy("yt_user")
        .agg(
            F.array(*topic_scores).alias("evidence"),
            sum(topic_scores).alias("all_evidence"),
        )
        .select(
            "yt_user",
            "all_evidence",
            F.posexplode("evidence").alias("topic", "evidence"),
        )
        .withColumn("weight", F.col("evidence") / F.col("all_evidence"))
    )
    # Safe to broadcast: the labels are at most `topics` rows of `TAGS_PER_LABEL` tags.
    return weights.join(
        F.broadcast(_build_topic_labels(tag_counts)), "topic", "left"
    ).select(
        "yt_user",
        "topic",
        "weight",
        F.coalesce("topic_tags", F.array()).alias("topic_tags"),
    )


def _count_authors_by_topic(author_tags: DataFrame, topics: int) -> DataFrame:
    """Count the authors of each tag, in total (`authors`) and per topic (`by_topic`)."""
    by_topic = F.array(
        *(F.count_if(F.col("community") == topic) for topic in range(topics))
    )
    return (
        lookup_join(
            author_tags, detect_author_communities(author_tags, topics), ["yt_user"]
        )
        .groupBy("tag")
        .agg(F.count("*").alias("authors"), by_topic.alias("by_topic"))
    )


def _build_topic_labels(tag_counts: DataFrame) -> DataFrame:
    """Label each topic with the tags that are most frequent in, and specific to, its community."""
    topic_counts = tag_counts.select(
        "tag", "authors", F.posexplode("by_topic").alias("topic", "inside")
    ).where("inside > 0")
    top_tags = first_k_per_group(
        topic_counts,
        ["topic"],
        [F.expr("inside / authors * inside").desc(), "tag"],
        TAGS_PER_LABEL,
    )
    return top_tags.groupBy("topic").agg(
        F.sort_array(F.collect_list(F.struct("place", "tag")))["tag"].alias(
            "topic_tags"
        )
    )


def run_tag_topics(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each author's topic distribution, labelling topics with their representative tags."""
    return compute_topic_weights(load(spark, inputs, "posts_creator"))
