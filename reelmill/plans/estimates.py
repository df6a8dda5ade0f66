"""Approximate aggregations that scan the data once and shuffle only fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.text import normal_tag, tag_set
from reelmill.functions.times import month_label, month_number
from reelmill.plans.analysis import RECENT_MONTHS
from reelmill.sources.tables import Inputs, load

# 2^14 HyperLogLog registers: a standard error of 0.8% in 8 KB.
DISTINCT_SKETCH_BITS = 14

# A percentile's rank error is at most 1 / PERCENTILE_ACCURACY of the group's row count.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many tags overestimates a count by at most 0.022% of all tag occurrences.
MAX_TRACKED_TAGS = 10_000
HEAVY_HITTER_MIN_SHARE = 0.0015
# Upper bound on the number of tags whose estimated share can reach `HEAVY_HITTER_MIN_SHARE`.
MAX_HEAVY_HITTERS = 1_000
MERGE_GROUPS = 256


def estimate_monthly_reach(posts: DataFrame) -> DataFrame:
    """Count posts per month, and estimate distinct authors and tags per month and trailing six-month window.

    The trailing estimates merge the monthly sketches, so no post is read or hashed twice.
    """
    exploded_tags = posts.where("published_at IS NOT NULL").select(
        month_number("published_at").alias("month"),
        "yt_user",
        F.posexplode_outer("tags").alias("index", "tag"),
    )
    is_first_row_of_post = F.zeroifnull("index") == 0
    author_hash = F.when(
        is_first_row_of_post & F.isnotnull("yt_user"), F.xxhash64("yt_user")
    )
    tag_hash = F.when(F.trim("tag") != "", F.xxhash64(normal_tag("tag")))
    sketches = exploded_tags.groupBy("month").agg(
        F.count_if(is_first_row_of_post).alias("posts"),
        F.hll_sketch_agg(author_hash, DISTINCT_SKETCH_BITS).alias("authors"),
        F.hll_sketch_agg(tag_hash, DISTINCT_SKETCH_BITS).alias("tags"),
    )
    is_report_month = F.col("month") == F.col("report")
    return (
        sketches.withColumn(
            "report", F.explode(F.sequence("month", F.col("month") + RECENT_MONTHS - 1))
        )
        .groupBy(month_label(F.col("report")).alias("year_month"))
        .agg(
            F.max(F.when(is_report_month, F.col("posts"))).alias("posts"),
            *(
                F.max(F.when(is_report_month, F.hll_sketch_estimate(name))).alias(name)
                for name in ("authors", "tags")
            ),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_6m")
                for name in ("authors", "tags")
            ),
        )
        .where("posts IS NOT NULL")
    )


def estimate_view_percentiles(posts: DataFrame) -> DataFrame:
    """Estimate the `PERCENTILES` of views per month, with a rollup row "all" covering every month."""
    quantiles = F.percentile_approx(
        "views", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        posts.where("published_at IS NOT NULL AND views IS NOT NULL")
        .withColumn("month", month_number("published_at"))
        .rollup("month")
        .agg(F.count("*").alias("posts"), quantiles.alias("quantiles"))
        .where("posts > 0")
        .select(
            F.coalesce(month_label(F.col("month")), F.lit("all")).alias("year_month"),
            "posts",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )


def find_heavy_hitter_tags(posts: DataFrame) -> DataFrame:
    """Return tags whose estimated `uses` (counted once per post) are at least `HEAVY_HITTER_MIN_SHARE` of the total.

    The long tail of rare tags is never shuffled. Per-task sketches are merged in two stages, so the
    final task receives at most `MERGE_GROUPS` sketches.
    """
    sketches = (
        posts.select(
            (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"), "tags"
        )
        .select("merge_group", F.explode(tag_set("tags")).alias("tag"))
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(tag, {MAX_TRACKED_TAGS}) AS sketch"),
            F.count("*").alias("uses"),
        )
    )
    # Grouping by a constant returns no rows on empty input, where a global aggregate would fail.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_TAGS}) AS sketch"),
        F.sum("uses").alias("all_uses"),
    )
    return (
        merged.selectExpr(
            "all_uses", f"inline(approx_top_k_estimate(sketch, {MAX_HEAVY_HITTERS}))"
        )
        .where(F.col("count") >= HEAVY_HITTER_MIN_SHARE * F.col("all_uses"))
        .selectExpr("item AS tag", "count AS uses")
    )


def run_approx_monthly_reach(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate distinct active authors and tags per month and trailing six-month window."""
    return estimate_monthly_reach(load(spark, inputs, "posts_creator"))


def run_approx_view_percentiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of post views per month."""
    return estimate_view_percentiles(load(spark, inputs, "posts_creator"))


def run_approx_heavy_tags(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the heavy-hitter tags with their estimated post counts."""
    return find_heavy_hitter_tags(load(spark, inputs, "posts_creator"))
