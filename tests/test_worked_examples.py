"""Report tests on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from reelmill.reports import discover_reports
from tests.support import (
    assert_rows,
    parse_ts,
    make_channel_item,
    playlist_item,
    make_reading,
    make_response,
    make_stats_item,
    make_uploads_item,
)


@pytest.fixture
def report(spark, table):
    return lambda name, **tables: discover_reports()[name](
        spark, {key: table(key, *rows) for key, rows in tables.items()}
    )


def make_post(author, day=None, **columns):
    return {"yt_user": author, "published_at": day and parse_ts(day), **columns}


def make_daily_readings(video_id, *view_counts):
    """Build one reading per day starting August 1, skipping days whose view count is None."""
    return [
        make_reading(day, video_id, day, views=views)
        for day, views in enumerate(view_counts, 1)
        if views is not None
    ]


def august(day):
    return date(2026, 8, day)


def test_valid_items_keep_their_positions_among_malformed_items(report):
    # Synthetic items that are not JSON objects, including a string that contains a serialized object.
    malformed_items = ["junk", 7, ['{"id": "inner"}'], '{"id": "quoted"}']
    responses = [
        make_response(1, "channel", "ana", make_channel_item("c1"), *malformed_items),
        make_response(2, "channel", "bo", malformed_items[3], make_channel_item("c2")),
        make_response(3, "uploads", "c1", make_uploads_item("p1"), *malformed_items),
        make_response(
            4,
            "playlist",
            "p1",
            playlist_item("v1"),
            *malformed_items,
            playlist_item("v2"),
            next_token="t",
        ),
        *[
            make_response(
                5,
                "stats",
                "p1",
                make_stats_item("v1", "5"),
                malformed_items[3],
                {**make_stats_item("v2", "6"), "snippet": 1},
            )
        ]
        * 2,
    ]
    expected_by_report = {
        "resolve_channels": (
            ["handle", "channel_id", "uploads_id"],
            [("ana", "c1", "p1")],
        ),
        "parse_playlist_pages": (["item_no", "video_id"], [(1, "v1"), (6, "v2")]),
        "playlist_page_chains": (["page_no", "next_missing"], [(1, True)]),
        "parse_video_stats": (
            ["item_no", "video_id", "views"],
            [(1, "v1", 5), (2, None, 0), (3, "v2", 6)],
        ),
    }
    for name, (columns, expected) in expected_by_report.items():
        assert_rows(report(name, api_responses=responses).select(*columns), expected)


def test_unanswered_requests_include_failed_batch_when_another_batch_succeeds(report):
    video_ids = [f"v{index}" for index in range(53)]
    responses = [
        make_response(1, "channel", "retried", status=503),
        make_response(2, "channel", "retried", make_channel_item("c1")),
        make_response(3, "channel", "failed", status=None),
        *[make_response(4, "channel", "failed", status=500)] * 2,
        make_response(5, "playlist", "half", *map(playlist_item, video_ids)),
        make_response(
            6,
            "stats",
            "half",
            *(make_stats_item(video, "1") for video in video_ids[:48]),
        ),
        make_response(7, "stats", "half", status=503),
        make_response(8, "playlist", "private", playlist_item("hidden")),
        make_response(9, "stats", "private"),
        make_response(10, "playlist", "unasked", playlist_item("waiting")),
    ]
    result = report("unanswered_requests", api_responses=responses)
    assert_rows(
        result.select(
            "endpoint", "request_key", "video_ids", "attempts", "last_status"
        ),
        [
            ("channel", "failed", None, 2, 500),
            ("stats", "half", "v50,v51,v52", 2, 503),
            ("stats", "unasked", "waiting", 0, None),
        ],
    )


def test_counter_losses_report_listed_videos_with_missing_or_lower_views(report):
    responses = [
        make_response(1, "channel", "ana", make_channel_item("c1")),
        make_response(2, "uploads", "c1", make_uploads_item("p1")),
        make_response(
            3, "playlist", "p1", *map(playlist_item, ["grown", "fallen", "missing"])
        ),
        make_response(
            4,
            "stats",
            "p1",
            make_stats_item("grown", "11"),
            make_stats_item("fallen", "9"),
        ),
    ]
    stored_posts = [
        {"video_id": video, "channel_id": "c1", "views": 10}
        for video in ("grown", "fallen", "missing", "other")
    ]
    watchlist = [("@ana", None, True, None)]
    result = report(
        "refresh_counter_losses",
        raw_posts=stored_posts,
        watchlist=watchlist,
        api_responses=responses,
    )
    assert_rows(
        result.drop("run_date"), [("fallen", "c1", 10, 9), ("missing", "c1", 10, 0)]
    )


def test_multi_day_counter_outage_is_classified_as_glitch(report):
    readings = (
        make_daily_readings("out", 100, 0, 0, 110)
        + make_daily_readings("cut", 100, 60, 65)
        + make_daily_readings("new", 100, 0, 0)
    )
    assert_rows(
        report("view_counter_drops", post_readings=readings),
        [
            ("out", august(2), 0, 100, 110, "glitch"),
            ("cut", august(2), 60, 100, 65, "correction"),
            ("new", august(2), 0, 100, None, "open"),
        ],
    )


def test_daily_views_do_not_spike_after_initial_zero_gap_or_decrease(report):
    readings = make_daily_readings(
        "late", 0, 2_000_000, 2_000_010
    ) + make_daily_readings("gaps", 100, None, 0, 131, 90, 140)
    expected_gains = [(2, 1, 10), (3, 2, 20), (4, 1, 11), (5, 1, 0), (6, 1, 9)]
    result = report("channel_daily_views", post_readings=readings)
    assert_rows(
        result,
        [("c1", august(day), videos, views) for day, videos, views in expected_gains],
    )


def test_posts_without_title_or_date_are_duplicates_only_if_all_columns_match(report):
    posts = [
        make_post("ana", "2026-01-01", title="Same", views=views) for views in (5, 9, 7)
    ]
    posts += [make_post("ana", "2026-01-01", views=views) for views in (3, 3, 4)]
    posts += [make_post("bo", title="Undated", tags=[tag]) for tag in "xxy"] + [
        make_post(None)
    ] * 2
    assert_rows(
        report("repeated_export_posts", posts_creator=posts),
        [("ana", 2, 3, 15), ("bo", 1, 1, 0)],
    )


def test_reconciliation_compares_only_months_covered_by_both_sources(report):
    exported_posts = [
        make_post("ana", f"2026-0{month}-10") for month in (1, 2, 3, 3)
    ] + [make_post("unknown", "2026-04-10")]
    stored_posts = [
        {
            "video_id": str(n),
            "channel_id": "c1",
            "published_at": parse_ts(f"2026-0{n}-20"),
        }
        for n in (2, 3, 4, 5)
    ]
    creators = [("ana", "c1", None, None)]
    result = report(
        "export_refresh_reconciliation",
        posts_creator=exported_posts,
        raw_creators=creators,
        raw_posts=stored_posts,
    )
    assert_rows(result, [("ana", "2026/03", 2, 1), ("ana", "2026/04", 0, 1)])


def test_unresolved_authors_get_suggestions_by_normalized_id(report):
    posts = [make_post(author) for author in ("Ana ", "Ana ", "ana", "BO", "cy")]
    users = [(user_id, None) for user_id in ("ana", "ana", "bo.", "Bo", "c.y")]
    result = report("author_match_suggestions", posts_creator=posts, users_yt=users)
    assert_rows(result, [("Ana ", "ana", 1, 2), ("BO", "Bo", 2, 1)])


def test_redirected_pages_resolve_to_user_id_of_final_target(report):
    redirects = {"Oldest": "Old", "Old": "New", "Loop": "Loop", "Dead": "Nowhere"}
    html = {
        page: rf"<div class=\"redirect\"><a href=\"/wiki/{target}\">"
        for page, target in redirects.items()
    }
    html["New"] = "videos.example/@ana"
    body_template = '{"parse": {"text": {"*": "%s"}}}'
    responses = [
        (index, page, parse_ts("2026-08-20"), body_template % html[page])
        for index, page in enumerate(html)
    ]
    result = report("redirected_user_ids", wiki_responses=responses)
    assert_rows(
        result.select("wiki_page", "user_id"), [("Oldest", "ana"), ("Old", "ana")]
    )


def test_streaks_use_monday_start_weeks_and_break_ties_by_earliest(report):
    days = ["2026-01-04", "2026-01-05", "2026-01-05", "2026-02-02", "2026-02-15", None]
    result = report(
        "posting_streaks",
        posts_creator=[
            *(make_post("ana", day) for day in days),
            make_post("bo", "2026-01-07"),
        ],
    )
    assert_rows(
        result,
        [("ana", 4, 2, date(2025, 12, 29), 28), ("bo", 1, 1, date(2026, 1, 5), None)],
    )


def test_cohorts_are_zero_filled_through_latest_month(report):
    months = [("ana", 1), ("ana", 1), ("ana", 3), ("bo", 1), ("cy", 3)]
    result = report(
        "creator_cohort_retention",
        posts_creator=[make_post(name, f"2026-0{n}-15") for name, n in months],
    )
    january_cohort = [
        ("2026/01", month_offset, 2, active, active / 2)
        for month_offset, active in enumerate([2, 0, 1])
    ]
    assert_rows(result, [*january_cohort, ("2026/03", 0, 1, 1, 1.0)])


def test_first_week_views_require_readings_before_and_after_cutoff(report):
    initial_views = [1, 2, 3, 4, 5, 6]
    readings = (
        make_daily_readings("a", *initial_views, 70, 80)
        + make_daily_readings("b", *initial_views, None, 99)
        + make_daily_readings("young", *initial_views, 500)
    )
    readings += make_daily_readings(
        "tied", *initial_views, 70, 71
    ) + make_daily_readings("late", *[None] * 7, 900)
    result = report("first_week_views", post_readings=readings).selectExpr(
        "video_id", "day(read_at)", "views", "rank"
    )
    assert_rows(result, [("a", 7, 70, 1), ("tied", 7, 70, 1), ("b", 6, 6, 3)])


def test_trending_tags_compare_against_previous_calendar_month(report):
    tag_usage = [
        ("ana", 1, ["x"]),
        ("ana", 2, ["X ", "x", "y"]),
        ("bo", 2, ["x", "y", ""]),
        ("ana", 4, ["x"]),
    ]
    result = report(
        "trending_tags",
        posts_creator=[
            make_post(name, f"2026-0{n}-15", tags=tags) for name, n, tags in tag_usage
        ],
    )
    expected_gains = [
        ("01", "x", 1, 1, 1),
        ("02", "y", 2, 2, 1),
        ("02", "x", 2, 1, 2),
        ("04", "x", 1, 1, 1),
    ]
    assert_rows(result, [(f"2026/{month}", *rest) for month, *rest in expected_gains])


def test_tag_lift_is_relative_to_all_posts_by_same_author(report):
    posts = [
        make_post("ana", views=30, tags=["x", "X"]),
        make_post("ana", views=10),
        make_post("bo", views=0, tags=["x", "y"]),
    ]
    posts += [make_post("ana", tags=["unviewed"]), make_post(None, views=5, tags=["x"])]
    assert_rows(
        report("tag_performance", posts_creator=posts),
        [("x", 2, 2, 30, 1.5), ("y", 1, 1, 0, None)],
    )


def test_freshness_is_measured_from_latest_load(report):
    load_times = {
        "fresh": "2026-07-30",
        "stale": "2026-07-29 23:59:59",
        "inactive": "2026-01-01",
        "unlisted": "2026-07-31",
    }
    creators = [
        (handle, handle, None, parse_ts(loaded_at))
        for handle, loaded_at in load_times.items()
    ]
    active_flags = {
        "@fresh": True,
        "fresh": False,
        "@stale": True,
        "@inactive": None,
        "@@never_loaded": True,
    }
    watchlist = [
        (handle, None, active, None) for handle, active in active_flags.items()
    ]
    post_load_times = [parse_ts("2026-07-30"), parse_ts("2026-07-01"), None]
    posts = [
        {"video_id": str(loaded_at), "channel_id": "fresh", "loaded_at": loaded_at}
        for loaded_at in post_load_times
    ]
    result = report(
        "watchlist_freshness_audit",
        watchlist=watchlist,
        raw_creators=creators,
        raw_posts=posts,
    )
    expected_other_rows = [
        (status, status, 0, 0)
        for status in ("stale", "inactive", "unlisted", "never_loaded")
    ]
    assert_rows(
        result.drop("loaded_at"), [("fresh", "fresh", 3, 2), *expected_other_rows]
    )


def test_change_feed_compares_latest_reading_and_ignores_titles(report):
    stored_posts = [
        {"video_id": video, "channel_id": "c1", "views": 5}
        for video in ("same", "retagged", "unread")
    ]
    readings = [
        make_reading(1, "same", 2, views=5, title="Renamed"),
        make_reading(2, "same", 1, views=4),
    ]
    readings += [
        make_reading(3, "retagged", 1, views=5, tags=[]),
        make_reading(4, "new", 1, views=1, likes=2, tags=["x"]),
    ]
    assert_rows(
        report("refresh_change_feed", raw_posts=stored_posts, post_readings=readings),
        [
            ("same", "unchanged", 5, 5, None, None, False),
            ("retagged", "update", 5, 5, None, None, True),
            ("new", "insert", None, 1, None, 2, False),
        ],
    )
