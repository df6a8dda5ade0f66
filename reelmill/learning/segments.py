"""K-means segmentation of authors by post volume, reach and engagement."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.sources.tables import Inputs, load
from reelmill.storage.scratch import materialize_with_metrics

NUM_SEGMENTS = 5
FEATURE_COLUMNS = ("log_posts", "log_views", "log_like_rate")
# A standard deviation below this is floating-point noise on a constant feature.
MIN_SPREAD = 1e-12


def segment_creators(posts: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Compute each author's `FEATURE_COLUMNS` from posts with views and likes, and assign a k-means `segment`.

    Features are log-transformed because audiences differ by orders of magnitude, then standardised so that each
    has equal weight.
    """
    authors = (
        posts.where("yt_user IS NOT NULL AND views > 0 AND likes > 0")
        .groupBy("yt_user")
        .agg(
            F.log(F.count("*")).alias("log_posts"),
            F.avg(F.log("views")).alias("log_views"),
            F.avg(F.log(F.col("likes") / F.col("views"))).alias("log_like_rate"),
        )
    )
    authors, metrics = materialize_with_metrics(
        authors,
        "authors",
        authors=F.count("*"),
        means=F.array(*map(F.avg, FEATURE_COLUMNS)),
        spreads=F.array(*map(F.stddev_pop, FEATURE_COLUMNS)),
    )
    if not metrics["authors"]:
        return authors.withColumn("segment", F.lit(0))
    standardised = (
        (F.col(feature) - mean) / stddev if stddev > MIN_SPREAD else F.lit(0.0)
        for feature, mean, stddev in zip(
            FEATURE_COLUMNS, metrics["means"], metrics["spreads"], strict=True
        )
    )
    author_features = authors.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    model = KMeans(
        k=num_segments,
        predictionCol="segment",
        solver="row",
        maxIter=100,
        tol=0.005,
        seed=0,
    ).fit(author_features)
    return model.transform(author_features).drop("features")


def run_creator_segments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster authors into five segments by post count, views and like rate."""
    return segment_creators(load(spark, inputs, "posts_creator"))
