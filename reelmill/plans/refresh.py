"""Daily load of the raw creators and posts tables from the watchlist and landed API responses.

Each run re-fetches every followed creator and video and changes most rows, so each load writes a full snapshot.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.totals import total
from reelmill.operators.joins import lookup_join, union_all
from reelmill.operators.quality import TableChecks
from reelmill.operators.ranking import last_row_per_group
from reelmill.operators.upsert import upsert_rows
from reelmill.plans.extraction import (
    PLAYLIST_KEY,
    build_channel_lookup,
    get_latest_stats,
)
from reelmill.plans.raw_layer import (
    CREATOR_CONSTRAINTS,
    CREATORS,
    POST_CONSTRAINTS,
    POST_MERGE,
    POSTS,
    get_active_handles,
    stored_posts,
    create_working_lake,
)
from reelmill.sources.tables import Inputs, load_all
from reelmill.sources.video_site import (
    PUBLISHED_SINCE,
    ParsedResponses,
    parse_channel_responses,
)
from reelmill.storage.lake import Lake, TableSpec
from reelmill.storage.table import Table, TableWrite

log = logging.getLogger(__name__)

LOADED_RUNS = TableSpec(
    "audit",
    "loaded_runs",
    "run_date date, inserted bigint, updated bigint, posts bigint, total_views bigint",
    key=("run_date",),
)


def creator_candidates(
    watchlist: DataFrame, responses: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the latest channel resolved for each active handle, flagging conflicts as `refused`.

    Each channel maps to one handle, its `holder`: the existing handle if there is one, otherwise the candidate handle
    that sorts first. Observations older than the existing record for the same handle are excluded.
    """
    latest_per_run = last_row_per_group(
        parse_channel_responses(responses).drop("description"),
        ["handle", "run_date"],
        "seen",
    )
    observations = union_all(
        [
            latest_per_run.where("channel_id IS NOT NULL"),
            existing.selectExpr("handle", "last_seen AS seen"),
        ]
    )
    candidates = (
        last_row_per_group(
            observations, ["handle"], F.struct("seen", F.isnotnull("channel_id"))
        )
        .where("channel_id IS NOT NULL")
        .join(get_active_handles(watchlist), "handle")
        .selectExpr(
            "handle",
            "channel_id",
            "title",
            "seen.time AS loaded_at",
            "seen AS last_seen",
        )
    )
    handle_priorities = union_all(
        df.select(
            "channel_id",
            F.struct(F.lit(priority).alias("priority"), "handle").alias("claim"),
        )
        for priority, df in enumerate([existing, candidates])
    )
    canonical_handles = handle_priorities.groupBy("channel_id").agg(
        F.min("claim")["handle"].alias("holder")
    )
    return lookup_join(candidates, canonical_handles, ["channel_id"]).withColumn(
        "refused", F.expr("handle != holder")
    )


def refresh_creators(
    lake: Lake, watchlist: DataFrame, responses: DataFrame
) -> DataFrame:
    """Upsert into the creators table and return it. Rejected candidates are flagged in `audit.creator_candidates`."""
    creators_table = lake.table(CREATORS)
    existing = creators_table.read()
    candidates = lake.overwrite(
        "audit",
        "creator_candidates",
        creator_candidates(watchlist, responses, existing),
    )
    staged_write = creators_table.stage_snapshot(
        upsert_rows(existing, candidates.where("NOT refused"), "handle")
    )
    _validate_and_publish(creators_table, staged_write, CREATOR_CONSTRAINTS)
    return creators_table.read().drop("last_seen")


def _validate_and_publish(
    table: Table, staged_write: TableWrite, constraints: TableChecks
) -> None:
    constraints.require(table.name, table.rows_of(staged_write))
    table.publish(staged_write)


def get_followed_playlists(watchlist: DataFrame, parsed: ParsedResponses) -> DataFrame:
    """Return the distinct playlists that the active handles resolve to in each run."""
    channel_lookup = build_channel_lookup(parsed.channels, parsed.uploads)
    return (
        channel_lookup.join(get_active_handles(watchlist), "handle")
        .select(*PLAYLIST_KEY)
        .dropna()
        .distinct()
    )


def build_post_updates(playlists: DataFrame, parsed: ParsedResponses) -> DataFrame:
    """Build one merged row per video in `playlists`, with statistics from the latest run that listed it."""
    listings = lookup_join(
        parsed.listings, playlists, PLAYLIST_KEY, "left_semi"
    ).withColumn("loaded_at", F.col("seen.time"))
    videos = POST_MERGE.following("run_date", "loaded_at").condense(
        listings, F.col("seen")
    )
    return videos.join(
        get_latest_stats(parsed.stats), ["video_id", "run_date"], "left"
    ).withColumns(
        {
            "views": F.zeroifnull("views"),
            "likes": F.zeroifnull("likes"),
            "tags": F.coalesce("tags", F.array()),
        }
    )


def find_counter_losses(
    posts: DataFrame, watchlist: DataFrame, responses: DataFrame
) -> DataFrame:
    """Find existing videos whose view count the load would decrease, usually to 0 because of missing statistics."""
    parsed = ParsedResponses.parse(responses)
    updates = build_post_updates(get_followed_playlists(watchlist, parsed), parsed)
    return (
        posts.selectExpr("video_id", "channel_id", "views AS stored_views")
        .join(
            updates.selectExpr("video_id", "views AS loaded_views", "run_date"),
            "video_id",
        )
        .where("loaded_views < stored_views")
    )


def _stage_load(
    posts_table: Table, watchlist: DataFrame, parsed: ParsedResponses, label: str = ""
) -> TableWrite:
    updates = build_post_updates(get_followed_playlists(watchlist, parsed), parsed)
    return posts_table.stage_snapshot(
        POST_MERGE.merged(posts_table.read(), updates), label
    )


def refresh_posts(
    lake: Lake, watchlist: DataFrame, responses: DataFrame, since: str = PUBLISHED_SINCE
) -> DataFrame:
    """Upsert the videos from all runs in `responses` in a single batch, and return the posts table."""
    posts_table = lake.table(POSTS)
    _validate_and_publish(
        posts_table,
        _stage_load(posts_table, watchlist, ParsedResponses.parse(responses, since)),
        POST_CONSTRAINTS,
    )
    return stored_posts(lake)


def list_run_dates(responses: DataFrame) -> list[date]:
    """Return the distinct run dates in ascending order."""
    return sorted(
        row.run_date for row in responses.select("run_date").distinct().collect()
    )


def _build_run_labels(responses: DataFrame) -> dict[date, str]:
    """Label each run with its date, distinct response count and ID checksum, so late arrivals change the label."""
    ids_by_run = (
        responses.select("run_date", "response_id").distinct().groupBy("run_date")
    )
    runs = ids_by_run.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64("response_id")))
    ).collect()
    return {
        run_date: f"{run_date}_{response_count}_{checksum}"
        for run_date, response_count, checksum in sorted(runs)
    }


def _get_loaded_response_count(labels: set[str], run_date: date) -> int:
    """Return the highest response count recorded in `labels` for `run_date`, or 0 if no label matches."""
    return max(
        (
            int(label.split("_")[1])
            for label in labels
            if label.startswith(f"{run_date}_")
        ),
        default=0,
    )


def load_runs(
    lake: Lake,
    watchlist: DataFrame,
    responses: DataFrame,
    since: str = PUBLISHED_SINCE,
    should_stop: Callable[[date], bool] = lambda run_date: False,
) -> DataFrame:
    """Incrementally load pending runs into the posts table, oldest first, and return metrics for all loaded runs.

    A run's rows and its completion label are published atomically, so a restart after an interruption at any point
    resumes from the correct run. `should_stop` is called before each run is published, to check for a
    deadline or a shutdown signal.

    A run with late-arriving responses is reloaded; its metrics then describe the table after that reload.
    A run with fewer responses than when it was loaded, for example because of a retention policy, is skipped.
    """
    posts_table = lake.table(POSTS)
    metrics_table = lake.table(LOADED_RUNS)
    parsed = ParsedResponses.parse(responses, since)
    loaded_labels = {write.label for write in posts_table.history()}
    for run_date, label in _build_run_labels(responses).items():
        is_current_run = F.col("run_date") == run_date
        if label in loaded_labels:
            continue
        if _get_loaded_response_count({label}, run_date) < _get_loaded_response_count(
            loaded_labels, run_date
        ):
            log.warning(
                "The run of %s has fewer responses than when it was loaded, and is left as it is",
                run_date,
            )
            continue
        staged_write = _stage_load(
            posts_table, watchlist, parsed.where(is_current_run), label
        )
        if should_stop(run_date):
            break
        other_runs = metrics_table.read().where(~is_current_run)
        metrics_table.overwrite(
            other_runs.unionByName(
                _compute_run_metrics(posts_table.rows_of(staged_write), run_date)
            )
        )
        _validate_and_publish(posts_table, staged_write, POST_CONSTRAINTS)
        loaded_labels.add(label)
    return metrics_table.read().where(
        F.col("run_date")
        .cast("string")
        .isin(*{label.split("_")[0] for label in loaded_labels})
    )


def _compute_run_metrics(merged_posts: DataFrame, run_date: date) -> DataFrame:
    is_inserted, is_loaded = (
        F.col(f"{column}.day").eqNullSafe(run_date)
        for column in ("first_seen", "last_seen")
    )
    return merged_posts.agg(
        F.lit(run_date).alias("run_date"),
        F.count_if(is_inserted).alias("inserted"),
        F.count_if(is_loaded & ~is_inserted).alias("updated"),
        F.count("*").alias("posts"),
        total("views").alias("total_views"),
    )


def run_refresh_raw_creators(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Refresh a copy of the creators table, enforcing one handle per channel."""
    lake = create_working_lake(spark, inputs, "raw_creators")
    return refresh_creators(
        lake, *load_all(spark, inputs, "watchlist", "api_responses")
    )


def run_refresh_raw_posts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Refresh a copy of the posts table with the followed creators' videos and their statistics."""
    lake = create_working_lake(spark, inputs, "raw_posts")
    return refresh_posts(lake, *load_all(spark, inputs, "watchlist", "api_responses"))


def run_refresh_resume_after_stop(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Exercise recovery: stop the load before the middle run is published, resume it, and return per-run metrics."""
    lake = create_working_lake(spark, inputs, "raw_posts")
    watchlist, responses = load_all(spark, inputs, "watchlist", "api_responses")
    run_dates = list_run_dates(responses)
    load_runs(
        lake,
        watchlist,
        responses,
        should_stop=lambda run_date: run_date == run_dates[len(run_dates) // 2],
    )
    return load_runs(lake, watchlist, responses)


def run_refresh_counter_losses(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Dry-run the load and report which existing videos' view counts would decrease, and in which run."""
    return find_counter_losses(
        *load_all(spark, inputs, "raw_posts", "watchlist", "api_responses")
    )
