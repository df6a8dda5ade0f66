"""Per-run extraction from the video site's landed API responses, before any table is written.

A run resolves a handle to its channel and uploads playlist, paginates through the playlist, and fetches
statistics for the listed videos. If a request has multiple responses, the latest is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.json_text import is_json
from reelmill.functions.text import bare_handle
from reelmill.operators.graphs import find_nearest_roots
from reelmill.operators.joins import lookup_join, union_all
from reelmill.operators.ordered import running_total, with_chunk_ids
from reelmill.operators.ranking import first_k_per_group, last_row_per_group
from reelmill.sources.files import parse_proposal_lines
from reelmill.sources.tables import Inputs, load, load_all
from reelmill.sources.video_site import (
    PUBLISHED_SINCE,
    answers,
    parse_channel_responses,
    deduplicate_deliveries,
    parse_listed_videos,
    parse_playlist_pages,
    parse_uploads_responses,
    parse_video_stats,
)
from reelmill.storage.scratch import materialize

# Maximum number of ids the API accepts in one statistics request.
IDS_PER_REQUEST = 50

# Preview limits: videos per creator, title length in characters, and tags per video.
PREVIEW_VIDEOS = 2
PREVIEW_TITLE_LENGTH = 60
PREVIEW_TAGS = 3

PLAYLIST_KEY = ["run_date", "playlist_id"]
FETCH_ORDER = ["fetched_at", "response_id"]


def build_channel_lookup(channels: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the latest channel response per run and handle, with the channel's uploads `playlist_id`.

    Either id is null if it is missing from the response.
    """
    playlists = last_row_per_group(uploads, ["channel_id", "run_date"], "seen").drop(
        "seen"
    )
    return lookup_join(
        last_row_per_group(channels, ["handle", "run_date"], "seen"),
        playlists,
        ["channel_id", "run_date"],
        "left",
    )


def get_latest_stats(stats: DataFrame) -> DataFrame:
    """Return the latest views, likes and tags per run and video."""
    valid_stats = stats.where("video_id IS NOT NULL").select(
        "run_date", "video_id", "views", "likes", "tags", "seen"
    )
    return last_row_per_group(valid_stats, ["video_id", "run_date"], "seen").drop(
        "seen"
    )


def _parse_channel_lookup(responses: DataFrame) -> DataFrame:
    return build_channel_lookup(
        parse_channel_responses(responses), parse_uploads_responses(responses)
    )


def resolve_channels(responses: DataFrame) -> DataFrame:
    """Return the channel and uploads playlist for each handle resolved in a run."""
    resolved_channels = _parse_channel_lookup(responses).where("channel_id IS NOT NULL")
    return resolved_channels.select(
        "run_date",
        "handle",
        "channel_id",
        "title",
        "description",
        F.col("playlist_id").alias("uploads_id"),
    )


def build_request_batches(
    responses: DataFrame,
    batch_size: int = IDS_PER_REQUEST,
    since: str = PUBLISHED_SINCE,
) -> DataFrame:
    """Split each playlist's video ids into comma-separated batches of `batch_size`, preserving their order.

    An id's position is its page offset plus its index on the page. Offsets are computed with a chunked
    running total, so even the longest playlist is never sorted in a single task.
    """
    pages = parse_playlist_pages(responses, since).withColumn(
        "ids", F.array_compact("videos.resourceId.videoId")
    )
    pages = materialize(
        with_chunk_ids(
            pages.drop("videos").dropna().distinct(), [*PLAYLIST_KEY, *FETCH_ORDER]
        ),
        "pages",
    )
    pages_with_offsets = running_total(
        pages, PLAYLIST_KEY, F.col("chunk"), FETCH_ORDER, F.size("ids")
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("position", "video_id")))[
        "video_id"
    ]
    return (
        pages_with_offsets.select(
            *PLAYLIST_KEY, "before", F.posexplode("ids").alias("index", "video_id")
        )
        .withColumn("position", F.col("before") + F.col("index"))
        .groupBy(
            *PLAYLIST_KEY,
            (F.floor(F.col("position") / batch_size) + 1).cast("int").alias("batch_no"),
        )
        .agg(
            F.array_join(ordered_ids, ",").alias("video_ids"),
            F.count("*").cast("int").alias("id_count"),
        )
    )


def get_extraction_outcomes(
    watchlist: DataFrame, responses: DataFrame, since: str = PUBLISHED_SINCE
) -> DataFrame:
    """Return the channel, video count and extraction outcome for each run and active watchlist row."""
    run_dates = responses.agg(F.collect_set("run_date")).scalar()
    expected_handles = (
        watchlist.where("active")
        .select(
            F.col("handle").alias("listed_as"),
            bare_handle("handle").alias("handle"),
            run_dates.alias("runs"),
        )
        .select("listed_as", "handle", F.explode("runs").alias("run_date"))
    )
    pages = (
        parse_playlist_pages(responses, since)
        .withColumn("videos", F.array_size("videos"))
        .distinct()
    )
    video_counts = pages.groupBy(*PLAYLIST_KEY).agg(F.sum("videos").alias("videos"))
    channels_with_counts = lookup_join(
        _parse_channel_lookup(responses), video_counts, PLAYLIST_KEY, "left"
    )
    outcome = (
        F.when(F.isnull("seen"), "not_reached")
        .when(F.isnull("channel_id"), "channel_not_found")
        .when(F.isnull("playlist_id"), "no_playlist")
        .when(F.zeroifnull("videos") == 0, "no_videos")
        .otherwise("loaded")
    )
    return lookup_join(
        expected_handles, channels_with_counts, ["handle", "run_date"], "left"
    ).select(
        "run_date",
        F.col("listed_as").alias("handle"),
        "channel_id",
        F.zeroifnull("videos").alias("videos"),
        outcome.alias("outcome"),
    )


def preview(
    proposals: DataFrame, responses: DataFrame, since: str = PUBLISHED_SINCE
) -> DataFrame:
    """Return the first videos each run would load for each proposed handle, with fields truncated for display."""
    proposed_handles = (
        proposals.select(F.col("handle").alias("proposed_as")).dropna().distinct()
    )
    playlists = _parse_channel_lookup(responses).select("handle", *PLAYLIST_KEY)
    matched_handles = lookup_join(
        proposed_handles.withColumn("handle", bare_handle("proposed_as")),
        playlists,
        ["handle"],
    )
    samples = lookup_join(
        matched_handles, _get_preview_videos(responses, since), PLAYLIST_KEY
    )
    stats = get_latest_stats(
        parse_video_stats(responses).withColumn(
            "tags", F.slice("tags", 1, PREVIEW_TAGS)
        )
    )
    return lookup_join(samples, stats, ["video_id", "run_date"], "left").select(
        "run_date",
        F.col("proposed_as").alias("handle"),
        "sample_no",
        "published_day",
        "title",
        "views",
        "likes",
        F.coalesce("tags", F.array()).alias("tags"),
    )


def _get_preview_videos(responses: DataFrame, since: str) -> DataFrame:
    """Return each playlist's first videos, numbered by `sample_no`. Only the first videos of a page can qualify."""
    first_videos = F.posexplode(F.slice("videos", 1, PREVIEW_VIDEOS)).alias(
        "index", "video"
    )
    candidates = (
        parse_playlist_pages(responses, since)
        .select(*PLAYLIST_KEY, *FETCH_ORDER, first_videos)
        .withColumns(
            {
                "video_id": F.col("video.resourceId.videoId"),
                "published_day": F.substring("video.publishedAt", 1, len("yyyy-MM-dd")),
                "title": F.substring("video.title", 1, PREVIEW_TITLE_LENGTH),
            }
        )
        .drop("video")
    )
    return first_k_per_group(
        candidates.distinct(),
        PLAYLIST_KEY,
        [*FETCH_ORDER, "index"],
        PREVIEW_VIDEOS,
        "sample_no",
    )


def resolve_page_chains(responses: DataFrame) -> DataFrame:
    """Follow pagination tokens to compute each playlist response's `page_no` and flag missing next pages."""

    def build_token_key(token_col: str):
        return F.when(
            F.col(token_col) != "",
            F.struct("run_date", "request_key", F.col(token_col).alias("token")),
        )

    pages = answers(responses, "playlist").select(
        "response_id",
        "run_date",
        F.col("request_key").alias("playlist_id"),
        build_token_key("page_token").alias("token"),
        build_token_key("nextPageToken").alias("next_token"),
    )
    pages = materialize(pages.distinct(), "pages")
    # Each page is an edge from its next-page token back to the token it was fetched with.
    edges = pages.where("next_token IS NOT NULL").selectExpr(
        "next_token AS node", "token AS target", "token IS NULL AS arrived"
    )
    distances = find_nearest_roots(edges).selectExpr("node AS token", "steps")
    fetched_tokens = (
        pages.where("token IS NOT NULL")
        .selectExpr("token AS next_token", "true AS fetched")
        .distinct()
    )
    return lookup_join(
        lookup_join(pages, distances, ["token"], "left"),
        fetched_tokens,
        ["next_token"],
        "left",
    ).selectExpr(
        "response_id",
        *PLAYLIST_KEY,
        "CAST(if(token IS NULL, 1, steps + 1) AS int) AS page_no",
        "next_token IS NOT NULL AND fetched IS NULL AS next_missing",
    )


def unanswered_requests(
    responses: DataFrame, since: str = PUBLISHED_SINCE
) -> DataFrame:
    """Return each run's requests that never succeeded, with the status of the last attempt.

    A playlist's statistics requests share one key, so their attempts are indistinguishable. If any of them
    failed or is missing, a batch is treated as failed when fewer than half of its videos were returned (a few
    videos never have statistics). Each failed batch is reported with the `video_ids` to retry and the attempt
    count for its whole playlist.
    """
    key_cols = ["run_date", "endpoint", "request_key", "page_token"]
    is_successful = F.col("status").eqNullSafe(200) & is_json(F.col("body"))
    attempts = responses.select(
        *key_cols, "response_id", "fetched_at", "status", is_successful.alias("good")
    )
    requests = (
        attempts.distinct()
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
            F.max_by("status", F.struct("fetched_at", "response_id")).alias(
                "last_status"
            ),
            F.count_if("good").alias("answers"),
        )
    )
    requests = materialize(requests, "requests")
    batches = _get_batch_outcomes(responses, since).withColumns(
        {
            "endpoint": F.lit("stats"),
            "request_key": F.col("playlist_id"),
            "page_token": F.lit(None).cast("string"),
        }
    )
    batch_counts = batches.groupBy(*key_cols).agg(F.count("*").alias("batches"))
    failed_batches = (
        lookup_join(
            lookup_join(
                batches.where("2 * answered < id_count"), batch_counts, key_cols
            ),
            requests,
            key_cols,
            "left",
        )
        .fillna(0, ["attempts", "answers"])
        .where("answers < greatest(attempts, batches)")
    )
    other_failures = lookup_join(
        requests.where("answers = 0"),
        failed_batches.select(*key_cols),
        key_cols,
        "left_anti",
    )
    return union_all([failed_batches, other_failures]).select(
        *key_cols, "video_ids", "attempts", "last_attempt_at", "last_status"
    )


def _get_batch_outcomes(responses: DataFrame, since: str) -> DataFrame:
    """Return the planned statistics batches, with `answered` counting the ids the run received statistics for."""
    batch_key = [*PLAYLIST_KEY, "batch_no"]
    batches = build_request_batches(responses, since=since)
    expected_ids = batches.select(
        *batch_key, F.explode(F.split("video_ids", ",")).alias("video_id")
    )
    returned_ids = (
        parse_video_stats(responses)
        .select("run_date", "video_id", F.lit(True).alias("reported"))
        .distinct()
    )
    by_batch = lookup_join(
        expected_ids, returned_ids, ["run_date", "video_id"], "left"
    ).groupBy(*batch_key)
    return materialize(
        batches.join(by_batch.agg(F.count("reported").alias("answered")), batch_key),
        "batches",
    )


def run_resolve_channels(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resolve each handle to its channel and uploads playlist for each run."""
    return resolve_channels(load(spark, inputs, "api_responses"))


def run_parse_playlist_pages(
    spark: SparkSession, inputs: Inputs, since: str = PUBLISHED_SINCE
) -> DataFrame:
    """Parse landed playlist pages into one row per listed video published on or after `since`."""
    return deduplicate_deliveries(
        parse_listed_videos(load(spark, inputs, "api_responses"), since).drop(
            "playlist_id", "seen"
        )
    )


def run_parse_video_stats(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Parse each landed statistics response into one typed row of views, likes and tags per video."""
    return deduplicate_deliveries(
        parse_video_stats(load(spark, inputs, "api_responses")).drop("seen")
    )


def run_stats_request_batches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the statistics requests for each playlist, in batches of 50 video ids."""
    return build_request_batches(load(spark, inputs, "api_responses"))


def run_refresh_run_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report whether each active watchlist creator was loaded in each run, and if not, why."""
    return get_extraction_outcomes(
        *load_all(spark, inputs, "watchlist", "api_responses")
    )


def run_new_creator_preview(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return two sample videos per proposed creator for review before adding them. Nothing is stored."""
    lines, responses = load_all(spark, inputs, "watchlist_lines", "api_responses")
    return preview(parse_proposal_lines(lines), responses)


def run_playlist_page_chains(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the page number of each playlist response and flag gaps in pagination."""
    return resolve_page_chains(load(spark, inputs, "api_responses"))


def run_unanswered_requests(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List what the fetcher should retry: requests that never succeeded, and failed or missing statistics batches."""
    return unanswered_requests(load(spark, inputs, "api_responses"))
