"""Impute the like counts that creators hide, which are stored as 0 at ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.times import month_number
from reelmill.learning.regression import fit_linear
from reelmill.operators.joins import lookup_join
from reelmill.operators.months import PublicationRange
from reelmill.sources.tables import Inputs, load
from reelmill.storage.scratch import materialize_with_metrics

# Smoothing pseudo-count: channel averages based on this many posts are weighted equally with the prior.
PRIOR_POSTS = 0.5


def estimate_likes(posts: DataFrame) -> DataFrame:
    """Return `estimated_likes` for viewed, dated posts that have hidden likes or fall in the latest month (the test set).

    Log likes per view is regressed on the post's views and on its channel's average like rate and views. Channel
    averages are leave-one-out for training posts; otherwise target leakage would make the model rely on a channel
    with one post as much as on one with a hundred.
    """
    split = (
        F.when(F.zeroifnull("likes") <= 0, "hidden")
        .when(
            month_number("published_at") < PublicationRange.of(posts).last_month,
            "training",
        )
        .otherwise("test")
    )
    is_training = F.col("kind") == "training"
    features_df = (
        posts.where("published_at IS NOT NULL AND views > 0")
        .select(
            "video_id",
            "channel_id",
            "views",
            "likes",
            split.alias("kind"),
            F.log("views").alias("log_views"),
        )
        .withColumn(
            "log_rate", F.when(is_training, F.log(F.col("likes") / F.col("views")))
        )
    )
    channel_totals = (
        features_df.where(is_training)
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("sum_posts"),
            F.sum("log_rate").alias("sum_rate"),
            F.sum("log_views").alias("sum_views"),
        )
    )
    features_df, rate_stats = materialize_with_metrics(
        lookup_join(features_df, channel_totals, ["channel_id"], "left"),
        "likes",
        mean=F.avg("log_rate"),
        least=F.min("log_rate"),
        most=F.max("log_rate"),
    )

    def leave_one_out(sum_col: str, row_value):
        return F.zeroifnull(sum_col) - F.when(is_training, row_value).otherwise(0)

    num_other_posts = leave_one_out("sum_posts", 1)
    channel_weight = num_other_posts / (num_other_posts + PRIOR_POSTS)
    channel_log_rate = leave_one_out("sum_rate", F.col("log_rate")) / (
        num_other_posts + PRIOR_POSTS
    )
    channel_log_views = leave_one_out("sum_views", F.col("log_views")) / (
        num_other_posts + PRIOR_POSTS
    )
    predicted_log_rate = fit_linear(
        features_df.where(is_training),
        F.col("log_rate"),
        [
            channel_log_rate,
            channel_log_views,
            channel_weight,
            F.col("log_views"),
            channel_weight * F.col("log_views"),
        ],
        prior=channel_log_rate + (1 - channel_weight) * F.lit(rate_stats["mean"]),
    )
    clipped_log_rate = F.least(
        F.greatest(predicted_log_rate, F.lit(rate_stats["least"])),
        F.lit(rate_stats["most"]),
    )
    return features_df.where(
        ~is_training & F.lit(rate_stats["mean"] is not None)
    ).select(
        "video_id",
        "kind",
        "views",
        "likes",
        (F.col("views") * F.exp(clipped_log_rate)).alias("estimated_likes"),
    )


def run_estimate_hidden_likes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report estimated likes for stored videos that show none, plus test-set estimates for evaluation."""
    return estimate_likes(load(spark, inputs, "raw_posts"))
