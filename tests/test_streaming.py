"""Streaming tests for out-of-order data and recovery from a crash between a batch's write and its commit."""

from contextlib import suppress
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from reelmill.plans.backlog import upsert_readings
from reelmill.plans.raw_layer import POSTS, import_tables, stored_posts
from reelmill.reports import discover_reports
from reelmill.storage.table import Table
from reelmill.streaming import landing, posts, readings, responses, streams_sql
from tests.support import (
    assert_rows,
    parse_ts,
    make_channel_item,
    query_duckdb,
    playlist_item,
    make_reading,
    make_response,
    rows_of,
    make_stats_item,
    make_uploads_item,
)


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Return a helper that appends rows to the landing directory and runs a streaming job on all available data."""

    def run(job, df):
        df.write.mode("append").parquet(str(tmp_path))
        job(
            lake, landing.read_landed(spark, str(tmp_path), df.schema)
        ).awaitTermination()

    return run


@pytest.mark.parametrize(
    ("module", "name", "crash_after"),
    [
        (posts, "stream_posts_per_month", 2),
        (readings, "stream_upsert_posts", 2),
        (readings, "stream_top_posts_views", 3),
        (readings, "stream_top_posts_views", 4),
        (readings, "stream_view_milestones", 2),
        (responses, "stream_refresh_responses", 2),
        (responses, "stream_fetch_health", 2),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, messy_dir, monkeypatch, module, name, crash_after
):
    original_publish = Table.publish
    published = []
    crashes = []

    def publish_and_crash(self, write):
        original_publish(self, write)
        if not write.is_snapshot:
            published.append(write)
            if len(published) == crash_after:
                raise InterruptedError

    def replay_with_restart(lake, archive, job):
        def run_with_restart(lake, stream_df):
            query = job(lake, stream_df)
            try:
                query.awaitTermination()
                return query
            except StreamingQueryException as exc:
                crashes.append(exc)
                return job(lake, stream_df)

        landing.replay(lake, archive, run_with_restart)

    monkeypatch.setattr(Table, "publish", publish_and_crash)
    monkeypatch.setattr(module, "replay", replay_with_restart)
    _, expected = query_duckdb(messy_dir, getattr(streams_sql, f"{name.upper()}_SQL"))
    assert_rows(discover_reports()[name](spark, messy_dir), expected)
    assert len(crashes) == 1


def test_restart_appends_only_new_files(lake, table, deliver):
    for line_id in (1, 2):
        deliver(
            posts.append_posts,
            table("post_lines", (line_id, "posts.json", '{"views": 5}')),
        )
        assert_rows(
            posts.compute_file_stats(posts.appended_posts(lake)),
            [("posts.json", line_id, 0, 5 * line_id, None)],
        )


def test_running_stream_discovers_responses_in_new_partitions(
    spark, lake, table, tmp_path
):
    responses_df = table(
        "api_responses",
        make_response(1, "channel", "ana"),
        make_response(2, "stats", "p1", status=503),
    )
    query = responses.count_fetches(
        lake,
        landing.read_landed(spark, str(tmp_path), responses_df.schema),
        every="1 second",
    )
    try:
        responses_df.write.partitionBy("run_date", "endpoint").mode("append").parquet(
            str(tmp_path)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(responses.fetch_health(lake), "endpoint", "failed") == [
        ("channel", 0),
        ("stats", 1),
    ]


def test_video_drops_out_of_ranking_when_views_decrease(lake, table, deliver):
    ranking = lake.table(readings.TOP_VIDEOS)
    deliver(
        readings.rank_videos,
        table(
            "post_readings",
            *(make_reading(n, f"v{n}", 2, views=n * 10) for n in range(1, 5)),
        ),
    )
    assert rows_of(ranking.read(), "rank", "video_id") == [
        (1, "v4"),
        (2, "v3"),
        (3, "v2"),
    ]
    next_batch = [
        make_reading(5, "v4", 3, views=0),
        make_reading(6, "v3", 3, views=None),
        make_reading(7, "v1", 1, views=99),
    ]
    deliver(readings.rank_videos, table("post_readings", *next_batch))
    assert rows_of(ranking.read(), "rank", "video_id") == [
        (1, "v3"),
        (2, "v2"),
        (3, "v1"),
    ]


def test_late_arriving_reading_corrects_milestone(lake, table, deliver):
    deliver(
        readings.record_milestones,
        table("post_readings", make_reading(1, "v1", 9, views=10_000)),
    )
    deliver(
        readings.record_milestones,
        table("post_readings", make_reading(2, "v1", 3, views=1_000)),
    )
    expected = [
        ("v1", 1_000, parse_ts("2026-08-03 06:00"), 1_000),
        ("v1", 10_000, parse_ts("2026-08-09 06:00"), 10_000),
    ]
    assert_rows(lake.table(readings.VIEW_MILESTONES).read(), expected)


def test_responses_are_buffered_until_matched_and_reverted_when_superseded(
    lake, table, deliver
):
    import_tables(
        lake,
        {
            POSTS: table(
                "raw_posts", {"video_id": "old", "channel_id": "c1", "views": 5}
            )
        },
    )
    job = partial(
        responses.refresh_as_landed,
        watchlist=table("watchlist", ("@ana", None, True, None)),
    )

    def ingest_and_get_views(*batch):
        deliver(job, table("api_responses", *batch))
        return rows_of(stored_posts(lake), "video_id", "views")

    assert ingest_and_get_views(make_response(9, "channel", "ana", status=503)) == [
        ("old", 5)
    ]
    assert ingest_and_get_views(
        make_response(
            4, "stats", "p1", make_stats_item("old", "7"), make_stats_item("new", "3")
        ),
        make_response(3, "playlist", "p1", playlist_item("old"), playlist_item("new")),
        make_response(2, "uploads", "c1", make_uploads_item("p1")),
    ) == [("old", 5)]
    assert ingest_and_get_views(
        make_response(1, "channel", "ana", make_channel_item("c1"))
    ) == [("new", 3), ("old", 7)]
    assert ingest_and_get_views(
        make_response(5, "channel", "ana", make_channel_item("elsewhere"))
    ) == [("old", 5)]


def test_late_run_updates_only_first_seen_fields_and_revert_preserves_other_runs(
    lake, table, deliver
):
    job = partial(
        responses.refresh_as_landed,
        watchlist=table("watchlist", ("@ana", None, True, None)),
    )

    def make_run_responses(day):
        return [
            make_response(
                day * 10 + 1, "channel", "ana", make_channel_item("c1"), day=day
            ),
            make_response(
                day * 10 + 2, "uploads", "c1", make_uploads_item("p1"), day=day
            ),
            make_response(
                day * 10 + 3,
                "playlist",
                "p1",
                playlist_item("v1", title=f"Day {day}"),
                day=day,
            ),
            make_response(
                day * 10 + 4, "stats", "p1", make_stats_item("v1", str(day)), day=day
            ),
        ]

    for batch, expected in [
        (make_run_responses(2), ("Day 2", 2)),
        (make_run_responses(1), ("Day 1", 2)),
        ([make_response(29, "uploads", "c1", day=2)], ("Day 1", 1)),
    ]:
        deliver(job, table("api_responses", *batch))
        assert rows_of(stored_posts(lake), "title", "views") == [expected]


def test_reverting_playlist_preserves_earlier_and_later_upserts_from_other_jobs(
    lake, table, deliver
):
    job = partial(
        responses.refresh_as_landed,
        watchlist=table("watchlist", ("@ana", None, True, None)),
    )
    lookup_responses = make_response(
        1, "channel", "ana", make_channel_item("c1")
    ), make_response(2, "uploads", "c1", make_uploads_item("p1"))
    deliver(job, table("api_responses", *lookup_responses))
    upsert_readings(lake, table("post_readings", make_reading(1, "before", 5, views=3)))
    page = make_response(
        3, "playlist", "p1", *map(playlist_item, ["before", "after", "only streamed"])
    )
    deliver(job, table("api_responses", page))
    upsert_readings(
        lake,
        table(
            "post_readings",
            make_reading(2, "after", 5, views=9, read_at=parse_ts("2026-09-02")),
        ),
    )
    assert rows_of(stored_posts(lake), "video_id", "views") == [
        ("after", 9),
        ("before", 0),
        ("only streamed", 0),
    ]
    deliver(job, table("api_responses", make_response(5, "uploads", "c1")))
    assert rows_of(stored_posts(lake), "video_id", "channel_id", "views") == [
        ("after", "c1", 9),
        ("before", "c1", 3),
    ]


def test_only_videos_of_unlinked_playlist_are_deleted_and_recomputed(
    spark, lake, table, deliver
):
    job = partial(
        responses.refresh_as_landed,
        watchlist=table("watchlist", ("@ana", None, True, None)),
    )
    lookup_responses = make_response(
        1, "channel", "ana", make_channel_item("c1")
    ), make_response(2, "uploads", "c1", make_uploads_item("p1"))
    deliver(
        job,
        table(
            "api_responses",
            *lookup_responses,
            make_response(3, "playlist", "p1", *map(playlist_item, ["gone", "both"])),
        ),
    )
    page = make_response(5, "playlist", "p2", *map(playlist_item, ["both", "new"]))
    deliver(
        job,
        table(
            "api_responses",
            make_response(4, "uploads", "c1", make_uploads_item("p2")),
            page,
        ),
    )
    assert rows_of(stored_posts(lake), "video_id") == [("both",), ("new",)]
    posts_table = lake.table(POSTS)
    changes_df = spark.read.parquet(
        f"{posts_table.folder}/{posts_table.history()[-1].folder}"
    )
    assert rows_of(changes_df, "video_id", "_removed") == [
        ("both", False),
        ("both", True),
        ("gone", True),
        ("new", False),
    ]


def test_large_batches_merge_into_snapshots_idempotently_after_crash(
    spark, messy_dir, monkeypatch
):
    original_publish, published = Table.publish, []

    def publish_and_crash(self, write):
        original_publish(self, write)
        published.append(write)
        if len(published) == 1 + landing.DELIVERIES:
            raise InterruptedError

    def replay_with_restart(lake, archive, job):
        def run_with_restart(lake, stream_df):
            with suppress(StreamingQueryException):
                job(lake, stream_df).awaitTermination()
            return job(lake, stream_df)

        landing.replay(lake, archive, run_with_restart)

    monkeypatch.setattr(responses, "FEW_VIDEOS", 0)
    monkeypatch.setattr(responses, "replay", replay_with_restart)
    monkeypatch.setattr(Table, "publish", publish_and_crash)
    _, expected = query_duckdb(messy_dir, streams_sql.STREAM_REFRESH_RESPONSES_SQL)
    assert_rows(responses.run_stream_refresh_responses(spark, messy_dir), expected)
    assert [write.is_snapshot for write in published] == [True] * (
        2 + landing.DELIVERIES
    )
