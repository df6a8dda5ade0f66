"""Creator engagement metrics: posting volume, posting frequency and post performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmill.functions.times import month_label, month_number
from reelmill.operators.joins import salted_lookup_join
from reelmill.operators.months import (
    PublicationRange,
    collect_monthly_series,
    explode_monthly_series,
)
from reelmill.operators.ordered import exact_median, distributed_rank
from reelmill.operators.ranking import first_k_per_group, top_k_values
from reelmill.plans.analysis import RECENT_MONTHS, TOP_K
from reelmill.sources.tables import Inputs, load, load_all
from reelmill.storage.scratch import materialize

# Breakout threshold as a multiple of the author's median views, and the minimum post count for a reliable median.
BREAKOUT_FACTOR = 10
BREAKOUT_MIN_POSTS = 5


def select_authored_posts_with_month(posts: DataFrame) -> DataFrame:
    """Filter to posts with a non-null author and publication date, and add a numeric `month` column."""
    valid_posts = posts.where("yt_user IS NOT NULL AND published_at IS NOT NULL")
    return valid_posts.withColumn("month", month_number("published_at"))


def build_scorecard(creators: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute each creator's totals, like rate, median views and rank by views, excluding undated posts."""
    dated_posts = posts.where("published_at IS NOT NULL")
    has_like_rate = F.expr("likes IS NOT NULL AND views > 0")
    totals = dated_posts.groupBy("channel_id").agg(
        F.count("*").alias("posts"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        (
            F.sum(F.when(has_like_rate, F.col("likes")))
            / F.sum(F.when(has_like_rate, F.col("views")))
        ).alias("like_rate"),
        F.max("published_at").alias("last_published_at"),
    )
    scorecards = (
        creators.select("handle", "channel_id")
        .join(totals, "channel_id", "left")
        .join(exact_median(dated_posts, ["channel_id"], "views"), "channel_id", "left")
        .fillna(0, ["posts", "views", "likes"])
        .selectExpr(
            "handle",
            "posts",
            "views",
            "likes",
            "like_rate",
            "median AS median_views",
            "last_published_at",
        )
    )
    # Rank all creators as one group. The constant key avoids Spark's warning about an unpartitioned window over buckets.
    scorecards = materialize(scorecards.withColumn("group", F.lit("all")), "scorecards")
    return (
        distributed_rank(scorecards, ["group"], "views")
        .drop("group")
        .withColumnRenamed("rank", "views_rank")
    )


def compute_monthly_trend(posts: DataFrame) -> DataFrame:
    """Compute monthly posts and views since each author's first post, with delta, moving average and running total."""
    by_author_month = select_authored_posts_with_month(posts).groupBy(
        "yt_user", "month"
    )
    totals = by_author_month.agg(
        F.count("*").alias("posts"), F.sum("views").alias("views")
    )
    month_range = F.sequence("first_month", PublicationRange.of(posts).last_month)
    author_window = Window.partitionBy("yt_user").orderBy("month")
    return explode_monthly_series(
        collect_monthly_series(totals, ["yt_user"], ["posts", "views"]), month_range
    ).select(
        "yt_user",
        month_label(F.col("month")).alias("year_month"),
        "posts",
        "views",
        (F.col("views") - F.lag("views").over(author_window)).alias("views_change"),
        F.avg("views").over(author_window.rowsBetween(-2, 0)).alias("views_avg_3m"),
        F.sum("posts")
        .over(author_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("posts_to_date"),
    )


def posting_streaks(posts: DataFrame) -> DataFrame:
    """Compute each author's active weeks, longest weekly streak (earliest on ties) and longest gap in days.

    Windows run over an author's distinct posting days, so their size is bounded by the date range, not the post count.
    """
    days = (
        select_authored_posts_with_month(posts)
        .select("yt_user", F.to_date("published_at").alias("day"))
        .distinct()
    )
    author_window = Window.partitionBy("yt_user").orderBy("day")
    week = F.trunc("day", "week")
    prev_week = F.trunc("day_before", "week")
    starts_streak = F.isnull("day_before") | (F.datediff(week, prev_week) > 7)
    streaks = (
        days.withColumn("day_before", F.lag("day").over(author_window))
        .withColumn(
            "streak_start", F.max(F.when(starts_streak, week)).over(author_window)
        )
        .groupBy("yt_user", "streak_start")
        .agg(
            F.count_if(~week.eqNullSafe(prev_week)).alias("weeks"),
            F.max(F.datediff("day", "day_before")).alias("gap"),
        )
    )
    return streaks.groupBy("yt_user").agg(
        F.sum("weeks").alias("active_weeks"),
        F.max("weeks").alias("longest_streak"),
        F.min_by("streak_start", F.struct(-F.col("weeks"), "streak_start")).alias(
            "streak_start"
        ),
        F.max("gap").alias("longest_gap_days"),
    )


def compute_cohort_retention(posts: DataFrame) -> DataFrame:
    """Compute monthly author retention, with cohorts defined by the month of each author's first post."""
    authors = (
        select_authored_posts_with_month(posts)
        .groupBy("yt_user")
        .agg(F.collect_set("month").alias("months"))
    )
    active_counts = (
        authors.select(
            F.array_min("months").alias("cohort"), F.explode("months").alias("month")
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_authors"))
    )
    cohorts = collect_monthly_series(
        active_counts, ["cohort"], ["active_authors"]
    ).withColumn("cohort_size", F.expr("series[cohort].active_authors"))
    return explode_monthly_series(
        cohorts, F.sequence("cohort", PublicationRange.of(posts).last_month)
    ).select(
        month_label(F.col("first_month")).alias("cohort"),
        (F.col("month") - F.col("first_month")).alias("months_since"),
        "cohort_size",
        "active_authors",
        (F.col("active_authors") / F.col("cohort_size")).alias("retention"),
    )


def rolling_top_posts(
    posts: DataFrame, window_months: int = RECENT_MONTHS, k: int = TOP_K
) -> DataFrame:
    """Return each author's top `k` posts by likes in the `window_months` calendar months through each `report_month`.

    A window's top like counts are a subset of its monthly top like counts, so only those are exploded per window.
    Their number per author is bounded by the date range, and each post's title is shuffled only once.
    """
    dated_posts = select_authored_posts_with_month(posts)
    last_report_month = F.least(
        F.col("month") + window_months - 1, PublicationRange.of(posts).last_month
    )
    monthly_top_k = first_k_per_group(
        dated_posts.select("yt_user", "month", "likes"),
        ["yt_user", "month"],
        [F.desc("likes")],
        k,
    )
    candidates = monthly_top_k.repartition("yt_user").withColumn(
        "report", F.explode(F.sequence("month", last_report_month))
    )
    top_likes = top_k_values(candidates, ["yt_user", "report"], "likes", k)
    return (
        salted_lookup_join(dated_posts, top_likes, ["yt_user", "likes"])
        .where(F.col("report").between(F.col("month"), last_report_month))
        .select(
            "yt_user",
            month_label(F.col("report")).alias("report_month"),
            "title",
            "published_at",
            "likes",
            "rank",
        )
    )


def find_breakout_posts(
    posts: DataFrame, factor: int = BREAKOUT_FACTOR, min_posts: int = BREAKOUT_MIN_POSTS
) -> DataFrame:
    """Return posts with at least `factor` times their author's median views."""
    valid_posts = posts.where("yt_user IS NOT NULL AND views IS NOT NULL")
    author_medians = exact_median(valid_posts, ["yt_user"], "views").where(
        F.col("observations") >= min_posts
    )
    return (
        salted_lookup_join(valid_posts, author_medians.where("median > 0"), ["yt_user"])
        .where(F.col("views") >= factor * F.col("median"))
        .selectExpr(
            "yt_user",
            "title",
            "published_at",
            "views",
            "median AS median_views",
            "views / median AS ratio",
        )
    )


def run_creator_scorecard(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row per stored creator with post count, views, like rate and overall rank by views."""
    return build_scorecard(*load_all(spark, inputs, "raw_creators", "raw_posts"))


def run_monthly_engagement_trend(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each author's monthly posts and views to show growth or decline."""
    return compute_monthly_trend(load(spark, inputs, "posts_creator"))


def run_posting_streaks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each author's posting consistency: active weeks, longest weekly streak and longest gap."""
    return posting_streaks(load(spark, inputs, "posts_creator"))


def run_creator_cohort_retention(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the share of each monthly cohort of new authors that posts in each subsequent month."""
    return compute_cohort_retention(load(spark, inputs, "posts_creator"))


def run_rolling_top_posts_6m(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each author's top three posts by likes for every rolling six-month window."""
    return rolling_top_posts(load(spark, inputs, "posts_creator"))


def run_breakout_posts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return posts with at least ten times their author's median views."""
    return find_breakout_posts(load(spark, inputs, "posts_creator"))
