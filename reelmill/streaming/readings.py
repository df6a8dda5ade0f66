"""Streaming jobs for video readings, which may be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.operators.ranking import top_k_with_ties
from reelmill.plans.analysis import TOP_K
from reelmill.plans.backlog import upsert_readings
from reelmill.plans.raw_layer import stored_posts, create_working_lake
from reelmill.sources.readings import get_valid_readings
from reelmill.sources.tables import Inputs, load
from reelmill.storage.lake import Lake, TableSpec
from reelmill.storage.scratch import ScratchFolder
from reelmill.streaming.landing import replay
from reelmill.streaming.sinks import for_each_batch, upsert_stream

MILESTONES = (1_000, 10_000, 100_000, 1_000_000)

VIDEO_VIEWS = TableSpec(
    "intermediate",
    "live_video_views",
    "video_id string, channel_id string, title string, views bigint",
    key=("video_id",),
    lookups=("video_id", "channel_id"),
)
TOP_VIDEOS = TableSpec(
    "mart",
    "live_top_posts_views",
    f"{VIDEO_VIEWS.columns}, rank int",
    key=("channel_id",),
)
VIEW_MILESTONES = TableSpec(
    "mart",
    "view_milestones",
    "video_id string, milestone bigint, reached_at timestamp_ntz, views bigint",
    key=("video_id", "milestone"),
)


def merge_readings(
    lake: Lake, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch of readings into the post table, using the same logic as the batch backlog job."""
    return for_each_batch(
        lake,
        "merge_readings",
        readings,
        lambda batch_df, _: upsert_readings(lake, batch_df),
        every,
    )


def rank_videos(
    lake: Lake, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each channel's top videos by current views, re-ranking only the channels affected by a batch.

    View counts can decrease and let any other video move up, so current counts are stored for all videos.
    """
    latest_views = (
        get_valid_readings(readings)
        .groupBy("video_id")
        .agg(
            F.min_by(F.struct("channel_id", "title"), "seen").alias("first"),
            F.max_by("views", F.when(F.isnotnull("views"), F.col("seen"))).alias(
                "views"
            ),
        )
        .select("video_id", "first.*", "views")
    )
    views_table = lake.table(VIDEO_VIEWS)
    ranking_table = lake.table(TOP_VIDEOS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        staged_write = views_table.stage_changes(batch_df)
        with ScratchFolder(lake.spark, "touched") as scratch:
            affected_channels, _ = scratch.write(
                views_table.touched_by(staged_write, "channel_id")
            )
            candidates = views_table.matching(affected_channels, including=staged_write)
            top_videos = top_k_with_ties(
                candidates.where("views IS NOT NULL"), ["channel_id"], "views", TOP_K
            )
            # Commit the ranking first so a retried batch can still find a moved video's previous channel.
            ranking_table.upsert(top_videos, replacing=affected_channels)
        views_table.publish(staged_write)

    return for_each_batch(lake, TOP_VIDEOS.name, latest_views, process_batch, every)


def record_milestones(
    lake: Lake, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Record the earliest reading at which each video reached each of the `MILESTONES`."""
    milestones = (
        get_valid_readings(readings)
        .withColumn(
            "milestone", F.explode(F.lit(list(MILESTONES)).cast("array<bigint>"))
        )
        .where("views >= milestone")
        .groupBy("video_id", "milestone")
        .agg(
            F.min_by(
                F.struct(F.col("read_at").alias("reached_at"), "views"), "seen"
            ).alias("first")
        )
        .select("video_id", "milestone", "first.*")
    )
    return upsert_stream(lake, VIEW_MILESTONES, milestones, every)


def run_stream_upsert_posts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Replay readings into a copy of the post table across restarts and return the updated table."""
    lake = create_working_lake(spark, inputs, "raw_posts")
    replay(lake, load(spark, inputs, "post_readings"), merge_readings)
    return stored_posts(lake)


def run_stream_top_posts_views(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Replay readings across restarts and return each channel's top three videos by current views."""
    lake = Lake.scratch(spark, "stream")
    replay(lake, load(spark, inputs, "post_readings"), rank_videos)
    return lake.table(TOP_VIDEOS).read()


def run_stream_view_milestones(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Replay readings across restarts and return when each video reached each view milestone."""
    lake = Lake.scratch(spark, "stream")
    replay(lake, load(spark, inputs, "post_readings"), record_milestones)
    return lake.table(VIEW_MILESTONES).read()
