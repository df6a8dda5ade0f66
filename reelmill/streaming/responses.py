"""Streaming jobs for the video site's API responses."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.functions.json_text import is_json
from reelmill.functions.totals import total
from reelmill.operators.joins import lookup_join, union_all
from reelmill.plans.extraction import PLAYLIST_KEY
from reelmill.plans.raw_layer import (
    POST_MERGE,
    POSTS,
    WATCHLIST,
    stored_posts,
    create_working_lake,
)
from reelmill.plans.refresh import get_followed_playlists, build_post_updates
from reelmill.sources.tables import Inputs, load, load_all
from reelmill.sources.video_site import ParsedResponses
from reelmill.storage.lake import Lake, TableSpec
from reelmill.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
    make_unique_name,
)
from reelmill.streaming.landing import replay
from reelmill.streaming.sinks import for_each_batch, upsert_stream

REFRESH_STREAM = "refresh_posts"
# A batch is large if it affects too many videos to broadcast cheaply and at least this fraction of the table's rows.
FEW_VIDEOS = 50_000
LARGE_SHARE = 0.25

HEALTH_WINDOW = "5 minutes"
IDS_PER_BLOCK = 1024
FETCH_COUNTS = TableSpec(
    "audit",
    "fetch_counts",
    "window_start timestamp_ntz, endpoint string, outcome string, id_block bigint, responses int",
    key=("window_start", "endpoint", "outcome", "id_block"),
)


class ResponseLog:
    """Append-only log of parsed responses, partitioned by run date and kind. `entries` is the unioned input stream."""

    def __init__(self, lake: Lake, parsed_responses: ParsedResponses):
        self._spark = lake.spark
        self._folder = f"{lake.stream_folder(REFRESH_STREAM)}/answers"
        self._kinds = parsed_responses._asdict()
        self.entries = union_all(
            df.withColumn("kind", F.lit(kind)) for kind, df in self._kinds.items()
        )

    def append(self, batch_df: DataFrame, batch_id: int) -> list[date]:
        """Append a batch of entries and return its distinct run dates.

        A retried batch appends duplicates, which is safe because only the first and last responses are used.
        """
        observation = Observation()
        entries = batch_df.withColumn("batch", F.lit(batch_id)).observe(
            observation, F.collect_set("run_date").alias("runs")
        )
        entries.write.partitionBy("run_date", "kind").mode("append").parquet(
            self._folder
        )
        return list(observation.get["runs"])

    def read(self) -> ParsedResponses:
        """Read all logged responses, with their batch IDs in the `batch` column."""
        log = self._spark.read.schema(
            f"{self.entries.schema.toDDL()}, batch int"
        ).parquet(self._folder)
        kinds = self._kinds.items()
        return ParsedResponses(
            *(
                log.where(F.col("kind") == kind).select(*df.columns, "batch")
                for kind, df in kinds
            )
        )


def refresh_as_landed(
    lake: Lake,
    responses: DataFrame,
    watchlist: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the post table to match a daily load of all responses received so far.

    A page may arrive before the response linking it to a followed handle, so all parsed responses are logged.
    After each batch, the affected videos are re-merged from the log entries for that batch's run dates.
    A later response can also unlink a playlist, which a merge cannot undo, so before-images of replaced rows
    are saved too. Unlinked videos are recomputed from the full log and the values that other jobs wrote to
    those rows. `watchlist` defaults to the lake's watchlist as of stream start.

    Small batches look up and upsert only the affected videos. For large batches, each lookup would add a shuffle
    of the table or log, so they are merged into a new snapshot in a single pass, like a daily load.
    """
    watchlist = lake.table(WATCHLIST).read() if watchlist is None else watchlist
    posts = lake.table(POSTS)
    before_images_root = f"{lake.stream_folder(REFRESH_STREAM)}/replaced"
    response_log = ResponseLog(lake, ParsedResponses.parse(responses))

    def read_before_images(folder: str) -> DataFrame:
        return lake.spark.read.schema(posts.schema).parquet(
            folder, recursiveFileLookup=True
        )

    def recompute_posts(videos: DataFrame, log: ParsedResponses) -> DataFrame:
        video_log = _filter_log_by_videos(videos, log)
        before_images = lookup_join(
            read_before_images(before_images_root), videos, ["video_id"], "left_semi"
        )
        updates = build_post_updates(get_followed_playlists(watchlist, log), video_log)
        return POST_MERGE.without(before_images, video_log.listings, updates)

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_dates = response_log.append(batch_df, batch_id)
        log = response_log.read()
        run_log = log.where(F.col("run_date").isin(run_dates))
        playlist_states = _get_playlists_before_and_after(watchlist, run_log, batch_id)
        playlists, playlist_metrics = materialize_with_metrics(
            playlist_states, "playlists", untied=F.count_if(F.isnull("now"))
        )
        videos, video_metrics = materialize_with_metrics(
            _get_affected_videos(playlists, run_log, batch_id),
            "videos",
            size=F.count("*"),
        )
        is_large = (
            video_metrics["size"] > FEW_VIDEOS
            and video_metrics["size"] >= LARGE_SHARE * posts.written_rows()
        )

        followed = playlists.where("now").select(*PLAYLIST_KEY)
        if is_large:
            existing = posts.read()
            updates = build_post_updates(followed, run_log).join(
                videos, "video_id", "left_semi"
            )
        else:
            existing = posts.matching(videos)
            updates = build_post_updates(
                followed, _filter_log_by_videos(videos, run_log)
            )
        # Save a separate before-image per attempt: after a crash, the batch may already be applied to the table.
        before_image_path = (
            f"{before_images_root}/{make_unique_name(f'batch_{batch_id}')}"
        )
        existing.write.parquet(before_image_path)
        merged = POST_MERGE.merged(read_before_images(before_image_path), updates)
        unlinked_videos = None
        if playlist_metrics["untied"]:
            unlinked_videos = materialize(
                _get_playlist_videos(
                    playlists.where("now IS NULL"), run_log
                ).distinct(),
                "untied",
            )
            merged = merged.join(unlinked_videos, "video_id", "left_anti").unionByName(
                recompute_posts(unlinked_videos, log)
            )
        if is_large:
            posts.overwrite(merged)
        else:
            posts.upsert(merged, replacing=unlinked_videos)

    return for_each_batch(
        lake, REFRESH_STREAM, response_log.entries, process_batch, every
    )


def _get_playlists_before_and_after(
    watchlist: DataFrame, log: ParsedResponses, batch_id: int
) -> DataFrame:
    """Return the playlists followed before (`then`) or after (`now`) the batch. Each flag is true or null."""
    previous = get_followed_playlists(
        watchlist, log.where(F.col("batch") < batch_id)
    ).withColumn("then", F.lit(True))
    return (
        get_followed_playlists(watchlist, log)
        .withColumn("now", F.lit(True))
        .join(previous, PLAYLIST_KEY, "full")
    )


def _filter_log_by_videos(videos: DataFrame, log: ParsedResponses) -> ParsedResponses:
    """Filter the log's listings and statistics to `videos`."""
    listings, stats = (
        lookup_join(df, videos, ["video_id"], "left_semi")
        for df in (log.listings, log.stats)
    )
    return log._replace(listings=listings, stats=stats)


def _get_playlist_videos(playlists: DataFrame, log: ParsedResponses) -> DataFrame:
    return lookup_join(log.listings, playlists, PLAYLIST_KEY, "left_semi").select(
        "video_id"
    )


def _get_affected_videos(
    playlists: DataFrame, log: ParsedResponses, batch_id: int
) -> DataFrame:
    """Return the IDs of videos in the batch or on playlists whose follow status it changed."""
    changed_playlists = playlists.where(F.isnull("then") | F.isnull("now"))
    batch_entries = (
        df.where(F.col("batch") == batch_id) for df in (log.listings, log.stats)
    )
    return (
        union_all([*batch_entries, _get_playlist_videos(changed_playlists, log)])
        .select("video_id")
        .dropna()
        .distinct()
    )


def count_fetches(
    lake: Lake, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain distinct counts of good, failed and malformed responses per endpoint and `HEALTH_WINDOW`.

    The state stores response IDs in sets of at most `IDS_PER_BLOCK`. Unlike `dropDuplicates`, this deduplicates
    before the shuffle. It also spreads a high-volume window across many tasks.
    """
    outcome = F.when(~F.col("status").eqNullSafe(200), "failed").when(
        is_json(F.col("body")), "good"
    )
    counts = (
        responses.groupBy(
            F.window("fetched_at", HEALTH_WINDOW),
            "endpoint",
            outcome.otherwise("malformed").alias("outcome"),
            F.expr(f"response_id div {IDS_PER_BLOCK}").alias("id_block"),
        )
        .agg(F.size(F.collect_set("response_id")).alias("responses"))
        .withColumn("window_start", F.col("window.start"))
    )
    return upsert_stream(lake, FETCH_COUNTS, counts, every)


def fetch_health(lake: Lake) -> DataFrame:
    """Aggregate the `count_fetches` output into response counts, error counts and error rate per window and endpoint."""
    error_counts = {
        outcome: F.when(F.col("outcome") == outcome, F.col("responses"))
        for outcome in ("failed", "malformed")
    }
    return (
        lake.table(FETCH_COUNTS)
        .read()
        .groupBy("window_start", "endpoint")
        .agg(
            F.sum("responses").alias("responses"),
            *(total(count).alias(outcome) for outcome, count in error_counts.items()),
        )
        .withColumn("error_rate", F.expr("(failed + malformed) / responses"))
    )


def run_stream_refresh_responses(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Replay out-of-order responses into a copy of the post table across restarts and return the updated table."""
    lake = create_working_lake(spark, inputs, "raw_posts")
    watchlist, responses = load_all(spark, inputs, "watchlist", "api_responses")
    replay(lake, responses, partial(refresh_as_landed, watchlist=watchlist))
    return stored_posts(lake)


def run_stream_fetch_health(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Replay responses across restarts and return each endpoint's error rate in five-minute windows."""
    lake = Lake.scratch(spark, "stream")
    replay(lake, load(spark, inputs, "api_responses"), count_fetches)
    return fetch_health(lake)
