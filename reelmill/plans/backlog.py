"""Upsert a backlog of video readings into the post table and propagate the changes to downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.times import time_literal
from reelmill.operators.joins import lookup_join
from reelmill.operators.ranking import last_row_per_group
from reelmill.plans.models import creators_posts, top_tags
from reelmill.plans.raw_layer import (
    CREATORS,
    POST_MERGE,
    POSTS,
    stored_posts,
    create_working_lake,
)
from reelmill.sources.readings import REQUIRED_COLUMNS, get_valid_readings
from reelmill.sources.tables import SCHEMAS, Inputs, load
from reelmill.sources.video_site import SEEN_SCHEMA
from reelmill.storage.lake import Lake, TableSpec
from reelmill.storage.scratch import ScratchFolder
from reelmill.storage.table import Table, TableWrite

# These columns are nullable in the post table, but must be non-null in the staged posts.
EXPECTED_NON_NULL_COLUMNS = ["published_at", "views", "likes"]

QUARANTINE = TableSpec(
    "audit", "quarantined_readings", SCHEMAS["post_readings"], key=("reading_id",)
)
TOP_TAGS = TableSpec(
    "mart",
    "mart_top_tags",
    "handle string, tag string, total bigint, rank int",
    key=("handle",),
)


def _stage_readings(posts: Table, readings: DataFrame) -> TableWrite:
    valid_readings = get_valid_readings(readings).withColumn(
        "loaded_at", F.col("read_at")
    )
    existing = posts.matching(valid_readings.select("video_id").distinct())
    return posts.stage_changes(
        POST_MERGE.changes(existing, POST_MERGE.condense(valid_readings, F.col("seen")))
    )


def upsert_readings(lake: Lake, readings: DataFrame) -> None:
    """Upsert readings into the post table, handling late, out-of-order and replayed readings."""
    posts = lake.table(POSTS)
    posts.publish(_stage_readings(posts, readings))


def build_change_feed(posts: DataFrame, readings: DataFrame) -> DataFrame:
    """Classify each video in `readings` as insert, update or unchanged, with its old and new metrics.

    If `posts` has `last_seen`, as the lake table does, older readings leave the row unchanged, as in the merge.
    """
    last_seen = (
        "last_seen"
        if "last_seen" in posts.columns
        else f"CAST(NULL AS {SEEN_SCHEMA}) AS last_seen"
    )
    incoming = get_valid_readings(readings).selectExpr(
        "video_id", "struct(views, likes, tags) AS new", "seen"
    )
    existing = posts.selectExpr(
        "video_id", "struct(views, likes, tags) AS old", last_seen
    )
    return (
        last_row_per_group(incoming, ["video_id"], "seen")
        .join(existing, "video_id", "left")
        .withColumn("new", F.expr("if(seen < last_seen, old, new)"))
        .selectExpr(
            "video_id",
            "CASE WHEN old IS NULL THEN 'insert' WHEN old <=> new THEN 'unchanged' ELSE 'update' END AS change",
            "old.views AS old_views",
            "new.views AS new_views",
            "old.likes AS old_likes",
            "new.likes AS new_likes",
            "old IS NOT NULL AND NOT old.tags <=> new.tags AS tags_changed",
        )
    )


def validate_readings(lake: Lake, readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate readings, quarantine those with a null required column, and write and return both sets.

    Accepted readings overwrite those of the previous backlog. The quarantine table retains earlier rows.
    """
    deduplicated = readings.distinct()
    is_invalid = F.expr(" OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS))
    quarantine = lake.table(QUARANTINE)
    staged = quarantine.stage_changes(deduplicated.where(is_invalid))
    quarantine.publish(staged)
    return lake.overwrite(
        "raw", "accepted_readings", deduplicated.where(~is_invalid)
    ), quarantine.rows_of(staged)


def find_null_violations(readings: DataFrame) -> DataFrame:
    """Return one row per null in a reading's checked columns. `blocking` marks columns the post table requires."""
    null_cols = F.array_compact(
        F.array(
            *(
                F.when(F.isnull(name), name)
                for name in REQUIRED_COLUMNS + EXPECTED_NON_NULL_COLUMNS
            )
        )
    )
    violations = readings.select(
        "reading_id", F.explode(null_cols).alias("column_name")
    )
    return violations.withColumn(
        "blocking", F.col("column_name").isin(REQUIRED_COLUMNS)
    )


def rebuild_top_tags(lake: Lake) -> None:
    """Fully rebuild the top-tags mart from the raw tables."""
    posts = creators_posts(lake.table(CREATORS).read(), lake.table(POSTS).read())
    lake.table(TOP_TAGS).overwrite(top_tags(posts))


def upsert_readings_and_top_tags(lake: Lake, readings: DataFrame) -> None:
    """Upsert readings into the post table and recompute the top-tags mart for the affected creators.

    The mart is published first, so if the job fails between the two commits, a retry detects the same changes.
    """
    posts = lake.table(POSTS)
    staged = _stage_readings(posts, readings)
    # A late-arriving earliest reading can reassign a video to another channel, affecting the old channel too.
    channels = posts.touched_by(staged, "channel_id")
    with ScratchFolder(lake.spark, "touched") as scratch:
        affected, _ = scratch.write(
            lookup_join(
                lake.table(CREATORS).read(), channels, ["channel_id"], "left_semi"
            )
        )
        updates = top_tags(
            creators_posts(
                affected,
                posts.matching(affected.select("channel_id"), including=staged),
            )
        )
        lake.table(TOP_TAGS).upsert(updates, replacing=affected)
    posts.publish(staged)


def run_upsert_post_readings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Upsert all readings into a copy of the post table, keeping the latest metrics and first-seen metadata."""
    lake = create_working_lake(spark, inputs, "raw_posts")
    upsert_readings(lake, load(spark, inputs, "post_readings"))
    return stored_posts(lake)


def run_refresh_change_feed(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the change feed for merging the readings, with the metrics before and after."""
    return build_change_feed(
        load(spark, inputs, "raw_posts", "last_seen"),
        load(spark, inputs, "post_readings"),
    )


def run_reading_constraint_violations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Split the readings into accepted and quarantined sets, and return the not-null violations in both."""
    accepted, quarantined = validate_readings(
        Lake.scratch(spark, "screen"), load(spark, inputs, "post_readings")
    )
    return find_null_violations(accepted.unionByName(quarantined))


def run_incremental_mart_top_tags(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the top-tags mart, then apply the backlog incrementally in two batches split by read time."""
    lake = create_working_lake(spark, inputs, "raw_creators", "raw_posts")
    rebuild_top_tags(lake)
    readings = load(spark, inputs, "post_readings")
    earliest, latest = readings.agg(F.min("read_at"), F.max("read_at")).first()
    in_first_batch = F.col("read_at") <= time_literal(
        earliest and earliest + (latest - earliest) / 2
    )
    for batch_filter in (in_first_batch, ~in_first_batch):
        upsert_readings_and_top_tags(lake, readings.where(batch_filter))
    return lake.table(TOP_TAGS).read()
