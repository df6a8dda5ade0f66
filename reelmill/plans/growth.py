"""Time-series analysis of video readings, covering history that the post table (one row per video) does not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmill.operators.joins import salted_lookup_join
from reelmill.operators.ordered import distributed_rank
from reelmill.operators.ranking import last_row_per_group
from reelmill.operators.versions import build_version_history
from reelmill.sources.readings import get_latest_per_day, get_valid_readings
from reelmill.sources.tables import Inputs, load
from reelmill.storage.lake import Lake
from reelmill.storage.scratch import materialize

HOURS_PER_WEEK = 168


def build_edit_history(readings: DataFrame) -> DataFrame:
    """Return one row per version of each video's title and tags. Reverting to earlier values creates a new version."""
    metadata = get_valid_readings(readings).select(
        "video_id", "read_at", "reading_id", "title", "tags"
    )
    history = build_version_history(
        metadata.distinct(), "video_id", "read_at", "reading_id", ["title", "tags"]
    )
    return history.withColumnRenamed("observations", "readings")


def compute_daily_growth(readings: DataFrame) -> DataFrame:
    """Return each video's latest views and likes per day, with deltas from the previous day that has a reading."""
    daily_readings = get_latest_per_day(
        get_valid_readings(readings).where("views IS NOT NULL"), "views", "likes"
    )
    video_window = Window.partitionBy("video_id").orderBy("read_day")
    return daily_readings.withColumns(
        {
            "days_since": F.datediff("read_day", F.lag("read_day").over(video_window)),
            "views_gained": F.col("views") - F.lag("views").over(video_window),
            "likes_gained": F.col("likes") - F.lag("likes").over(video_window),
        }
    )


def find_counter_drops(readings: DataFrame) -> DataFrame:
    """Find decreases in each video's end-of-day view count and classify them using later readings.

    `views_after` is the next positive count, since a counter outage can last several days. The `verdict` is "glitch"
    if that count recovers to the previous level, "correction" if it doesn't, and "open" if there is none yet.
    """
    video_window = Window.partitionBy("video_id").orderBy("read_day")
    lookahead_window = (
        Window.partitionBy("video_id")
        .orderBy(F.desc("read_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_positive_views = F.last(
        F.when(F.col("views") > 0, F.col("views")), ignorenulls=True
    ).over(lookahead_window)
    verdict = F.when(F.isnull("views_after"), "open").when(
        F.expr("views_after >= views_before"), "glitch"
    )
    return (
        get_latest_per_day(
            get_valid_readings(readings).where("views IS NOT NULL"), "views"
        )
        .withColumns(
            {
                "views_before": F.lag("views").over(video_window),
                "views_after": next_positive_views,
            }
        )
        .where("views < views_before")
        .withColumn("verdict", verdict.otherwise("correction"))
    )


def channel_daily_views(readings: DataFrame) -> DataFrame:
    """Compute `views_gained` and the number of tracked `videos` per channel and `day`.

    A video is tracked from its first positive view count. Only views above its running maximum count as gains, so
    counter outages and drops don't distort the result. A gain spanning days without a positive count is distributed
    evenly across them in whole views. Each video is attributed to its first observed channel.
    """
    daily_readings = get_latest_per_day(
        get_valid_readings(readings).where("views > 0"), "channel_id", "views"
    )
    video_window = Window.partitionBy("video_id").orderBy("read_day")
    prev_max_views = F.max("views").over(
        video_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = daily_readings.select(
        F.first("channel_id").over(video_window).alias("channel_id"),
        "read_day",
        F.datediff("read_day", F.lag("read_day").over(video_window)).alias("days"),
        F.greatest(F.col("views") - prev_max_views, F.lit(0)).alias("gain"),
    )
    daily_gain = F.expr("gain div days + if(back < gain % days, 1, 0)")
    return (
        deltas.withColumn("back", F.explode(F.expr("sequence(0, days - 1)")))
        .groupBy("channel_id", F.date_sub("read_day", "back").alias("day"))
        .agg(F.count("*").alias("videos"), F.sum(daily_gain).alias("views_gained"))
    )


def views_at_age(readings: DataFrame, age_hours: int = HOURS_PER_WEEK) -> DataFrame:
    """Return each video's views as of `age_hours` after publication, and its `rank` within the channel.

    Videos with no reading after the cutoff are excluded: they are either too new or were not observed at that age.
    """
    valid_readings = get_valid_readings(readings)
    eligible_videos = (
        valid_readings.groupBy("video_id")
        .agg(
            F.min_by(F.struct("channel_id", "published_at"), "seen").alias("first"),
            F.max("read_at").alias("end"),
        )
        .select("video_id", "first.*", "end")
        .withColumn("mark", F.timestamp_add("HOUR", F.lit(age_hours), "published_at"))
        .where("end > mark")
    )
    view_counts = valid_readings.where("views IS NOT NULL").select(
        "video_id", "read_at", "views", "seen"
    )
    within_cutoff = salted_lookup_join(
        view_counts, eligible_videos, ["video_id"]
    ).where("read_at <= mark")
    views_at_cutoff = last_row_per_group(within_cutoff, ["video_id"], "seen").select(
        "video_id", "channel_id", "published_at", "read_at", "views"
    )
    ranked = distributed_rank(
        materialize(views_at_cutoff, "views_at_age"), ["channel_id"], "views"
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def run_post_edit_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write the SCD Type 2 history of each video's title and tags, with a validity interval per version."""
    history = build_edit_history(load(spark, inputs, "post_readings"))
    return Lake.scratch(spark, "history").overwrite(
        "mart", "post_edit_history", history
    )


def run_video_daily_growth(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the views and likes each video gained between consecutive daily readings."""
    return compute_daily_growth(load(spark, inputs, "post_readings"))


def run_view_counter_drops(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return day-over-day drops in each video's views, classified as transient glitches or real corrections."""
    return find_counter_drops(load(spark, inputs, "post_readings"))


def run_channel_daily_views(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each channel's new views per day, smoothing out spikes caused by missing days and counter glitches."""
    return channel_daily_views(load(spark, inputs, "post_readings"))


def run_first_week_views(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank each channel's videos by first-week views, which avoids bias against newer videos."""
    return views_at_age(load(spark, inputs, "post_readings"))
