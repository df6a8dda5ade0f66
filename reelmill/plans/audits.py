"""Audits for issues no constraint prevents: duplicate ids, orphans, stale loads, removed videos, renamed handles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.text import bare_handle
from reelmill.functions.times import month_label, month_number
from reelmill.functions.totals import total
from reelmill.operators.graphs import connected_components
from reelmill.operators.joins import lookup_join, union_all
from reelmill.operators.months import PublicationRange
from reelmill.sources.tables import Inputs, load, load_all
from reelmill.sources.video_site import parse_channel_responses, parse_listed_videos
from reelmill.storage.scratch import materialize

STALE_AFTER_HOURS = 24


def find_duplicate_user_ids(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Return duplicate user ids with their wiki pages and the number of extra rows they add to a join with posts."""
    duplicates = (
        users.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("listings"),
            F.sort_array(F.collect_set("wiki_page")).alias("wiki_pages"),
        )
        .where("listings > 1")
    )
    counts = posts.groupBy(F.col("yt_user").alias("user_id")).agg(
        F.count("*").alias("posts")
    )
    with_counts = duplicates.join(counts, "user_id", "left").fillna(0, ["posts"])
    return with_counts.withColumn("extra_rows", F.expr("posts * (listings - 1)"))


def find_duplicate_posts(posts: DataFrame) -> DataFrame:
    """Return the authors with duplicate posts, and the extra rows and views that the duplicates add.

    The export has no post id, so the deduplication key is author, title and publication time, and the row
    with the most views is treated as canonical. Rows with a null title or publication time are duplicates only
    if all columns match.
    """
    fallback_key = F.when(
        F.isnull("title") | F.isnull("published_at"), F.struct("likes", "views", "tags")
    )
    return (
        posts.where("yt_user IS NOT NULL")
        .groupBy("yt_user", "title", "published_at", fallback_key)
        .agg(
            (F.count("*") - 1).alias("extra_rows"),
            (F.sum("views") - F.max("views")).alias("extra_views"),
        )
        .where("extra_rows > 0")
        .groupBy("yt_user")
        .agg(
            F.count("*").alias("posts"),
            *(total(name).alias(name) for name in ("extra_rows", "extra_views")),
        )
    )


def reconcile_monthly_posts(
    exported: DataFrame, creators: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return each stored creator's months where the export and the post table have different post counts.

    Only months within the publication ranges of both tables are compared.
    """

    def count_by_month(
        posts: DataFrame, creator_col: str, other_posts: DataFrame, alias: str
    ) -> DataFrame:
        other_range = PublicationRange.of(other_posts)
        month = month_number("published_at")
        in_range = posts.where(
            month.between(other_range.first_month, other_range.last_month)
        )
        return in_range.groupBy(
            creator_col, month_label(month).alias("year_month")
        ).agg(F.count("*").alias(alias))

    export_counts = count_by_month(
        exported.withColumnRenamed("yt_user", "handle"),
        "handle",
        stored,
        "exported_posts",
    )
    stored_counts = count_by_month(stored, "channel_id", exported, "stored_posts")
    return (
        union_all(
            [
                export_counts.join(creators, "handle"),
                stored_counts.join(creators, "channel_id"),
            ]
        )
        .groupBy("handle", "year_month")
        .agg(*(total(name).alias(name) for name in ("exported_posts", "stored_posts")))
        .where("exported_posts != stored_posts")
    )


def author_match_suggestions(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Match unresolved authors to user ids, ignoring case, surrounding spaces and trailing dots.

    `user_id` is the smallest matching id and `candidates` is the number of matches; a unique match is safe to use.
    """

    def match_key(column: str) -> Column:
        return F.lower(F.regexp_replace(F.trim(column), r"\.+\z", "")).alias("spelling")

    ids = users.select("user_id").distinct()
    matches = ids.groupBy(match_key("user_id")).agg(
        F.min("user_id").alias("user_id"), F.count("*").alias("candidates")
    )
    return (
        posts.groupBy("yt_user")
        .agg(F.count("*").alias("posts"))
        .join(ids, F.col("yt_user") == F.col("user_id"), "left_anti")
        .select("*", match_key("yt_user"))
        .join(matches, "spelling")
        .select("yt_user", "user_id", "candidates", "posts")
    )


def find_orphan_channels(creators: DataFrame, posts: DataFrame) -> DataFrame:
    """Return channels that have posts but no creator row, with the post and view counts missing from the marts."""
    channels = posts.groupBy("channel_id").agg(
        F.count("*").alias("posts"),
        F.count("published_at").alias("dated_posts"),
        total("views").alias("views"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return channels.join(creators, "channel_id", "left_anti")


def check_freshness(
    watchlist: DataFrame,
    creators: DataFrame,
    posts: DataFrame,
    stale_after_hours: int = STALE_AFTER_HOURS,
) -> DataFrame:
    """Return the freshness `status` and stale post count for every handle in the watchlist or creator table.

    Age is measured against the latest load of any creator, not the current time, so the audit is reproducible.
    """
    latest_load = creators.agg(F.max("loaded_at")).scalar()
    is_fresh = F.col("loaded_at") >= F.timestamp_add(
        "HOUR", F.lit(-stale_after_hours), latest_load
    )
    is_stale = F.coalesce(~is_fresh, F.isnull("loaded_at"))
    tracked = watchlist.groupBy(bare_handle("handle").alias("handle")).agg(
        F.count_if("active").alias("active_rows")
    )
    counts = posts.groupBy("channel_id").agg(
        F.count("*").alias("posts"), F.count_if(is_stale).alias("stale_posts")
    )
    status = (
        F.when(F.isnull("active_rows"), "unlisted")
        .when(F.col("active_rows") == 0, "inactive")
        .when(F.isnull("channel_id"), "never_loaded")
        .when(is_stale, "stale")
        .otherwise("fresh")
    )
    return (
        creators.join(counts, "channel_id", "left")
        .join(tracked, "handle", "full")
        .select("handle", status.alias("status"), "loaded_at", "posts", "stale_posts")
        .fillna(0, ["posts", "stale_posts"])
    )


def vanished_videos(posts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the stored videos missing from every playlist in the latest run that listed their channel."""
    listed = parse_listed_videos(responses, since=None).selectExpr(
        "run_date AS last_run", "channel_id", "video_id"
    )
    listed = materialize(listed, "listed")
    last_runs = listed.groupBy("channel_id").agg(F.max("last_run").alias("last_run"))
    expected = lookup_join(posts, last_runs, ["channel_id"]).select(
        "video_id", "channel_id", "title", "last_run"
    )
    observed = listed.select("last_run", "video_id").distinct()
    return lookup_join(expected, observed, ["video_id", "last_run"], "left_anti")


def find_watchlist_candidates(
    posts: DataFrame, users: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return the resolved creators who have posts and whose id matches no watchlist handle, ignoring case."""
    authors = posts.groupBy(F.col("yt_user").alias("user_id")).agg(
        F.count("*").alias("posts"),
        total("views").alias("views"),
        F.max("published_at").alias("last_published_at"),
    )
    tracked = watchlist.select(
        F.lower(bare_handle("handle")).alias("listed")
    ).distinct()
    resolved = authors.join(users.select("user_id").distinct(), "user_id")
    return resolved.join(tracked, F.lower("user_id") == F.col("listed"), "left_anti")


def find_identity_groups(creators: DataFrame, responses: DataFrame) -> DataFrame:
    """Group handles into connected components by shared channel, using stored creators and all API responses."""
    api_links = (
        parse_channel_responses(responses).select("handle", "channel_id").dropna()
    )
    links = materialize(
        api_links.unionByName(creators.select("handle", "channel_id")).distinct(),
        "identities",
    )
    # Represent each channel by its smallest handle, so a typical single-handle creator yields only a self-loop.
    representatives = links.groupBy("channel_id").agg(F.min("handle").alias("stand_in"))
    edges = lookup_join(links, representatives, ["channel_id"]).selectExpr(
        "handle AS a", "stand_in AS b"
    )
    roots = connected_components(edges).selectExpr("node AS handle", "root")
    handles = (
        edges.groupBy(F.col("a").alias("handle"))
        .agg(F.count_if(F.expr("a = b")).alias("stands_in_for"))
        .join(roots, "handle", "left")
        .withColumn("group_handle", F.coalesce("root", "handle"))
    )
    sizes = handles.groupBy("group_handle").agg(
        F.count("*").alias("handles"), F.sum("stands_in_for").alias("channels")
    )
    return lookup_join(
        handles.select("handle", "group_handle"), sizes, ["group_handle"]
    )


def run_duplicate_user_ids(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return duplicate user ids and the number of extra rows each adds to the creator analysis."""
    return find_duplicate_user_ids(
        *load_all(spark, inputs, "posts_creator", "users_yt")
    )


def run_repeated_export_posts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the authors with duplicate posts in the export, and how much the duplicates inflate their metrics."""
    return find_duplicate_posts(load(spark, inputs, "posts_creator"))


def run_export_refresh_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return mismatches in creators' monthly post counts between the file export and the daily refresh."""
    return reconcile_monthly_posts(
        *load_all(spark, inputs, "posts_creator", "raw_creators", "raw_posts")
    )


def run_author_match_suggestions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Suggest a user id for each misspelled author, with the number of posts that the correction would recover."""
    return author_match_suggestions(
        *load_all(spark, inputs, "posts_creator", "users_yt")
    )


def run_orphan_post_channels(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the channels missing from the creator table, whose stored posts are excluded from all marts."""
    return find_orphan_channels(*load_all(spark, inputs, "raw_creators", "raw_posts"))


def run_watchlist_freshness_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report which creators are up to date, were missed by the daily refresh, or are no longer tracked."""
    return check_freshness(
        *load_all(spark, inputs, "watchlist", "raw_creators", "raw_posts")
    )


def run_vanished_videos(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the stored videos that their channel no longer lists. They persist because the load never deletes."""
    return vanished_videos(*load_all(spark, inputs, "raw_posts", "api_responses"))


def run_watchlist_candidates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the known creators in the export who are not on the watchlist, with their post and view counts."""
    return find_watchlist_candidates(
        *load_all(spark, inputs, "posts_creator", "users_yt", "watchlist")
    )


def run_creator_identity_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group handles linked to the same channels by renames or reassignments, to help diagnose rejected creators."""
    return find_identity_groups(
        *load_all(spark, inputs, "raw_creators", "api_responses")
    )
