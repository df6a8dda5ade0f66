"""Tests for creator deactivation, archiving, length limits and file formats, including reruns and interruptions."""

import pytest

from reelmill.operators.quality import QualityError
from reelmill.plans import upkeep
from reelmill.plans.raw_layer import CREATORS, POSTS, WATCHLIST, import_tables
from tests.support import (
    assert_rows,
    parse_ts,
    make_channel_item,
    make_response,
    rows_of,
)
from tests.test_refresh import fail_nth_publish

MARCH = parse_ts("2026-03-01")


def test_creator_is_deactivated_only_when_last_two_successful_responses_are_empty(
    lake, table
):
    daily_outcomes = {
        "gone": "c--",
        "gap": "-!-",
        "back": "--c",
        "once": "!!-",
        "undecided": "---",
        "wanted": "---",
    }
    active_flags = {"undecided": None}
    watchlist_df = table(
        "watchlist",
        *(
            (f"@{name}", name, active_flags.get(name, True), MARCH)
            for name in daily_outcomes
        ),
    )
    import_tables(lake, {WATCHLIST: watchlist_df})
    lookups = [
        (name, day, outcome)
        for name, outcomes in daily_outcomes.items()
        for day, outcome in enumerate(outcomes, 1)
    ]
    responses = (
        make_response(
            n,
            "channel",
            name,
            *[make_channel_item("c1")] * (outcome == "c"),
            day=day,
            status=503 if outcome == "!" else 200,
        )
        for n, (name, day, outcome) in enumerate(lookups)
    )
    responses_df = table("api_responses", *responses)
    expected = {
        "gone": False,
        "gap": False,
        "back": True,
        "once": True,
        "undecided": None,
        "wanted": True,
    }
    for _ in range(2):
        assert (
            dict(
                rows_of(
                    upkeep.update_creator_status(lake, responses_df, on=["wanted"]),
                    "name",
                    "active",
                )
            )
            == expected
        )
    with pytest.raises(ValueError, match="both"):
        upkeep.update_creator_status(lake, off=["@back"], on=["back"])


@pytest.mark.parametrize(
    "stopped",
    [upkeep.ARCHIVED_POSTS, POSTS, CREATORS],
    ids=lambda spec: spec.layer + spec.name,
)
def test_interrupted_archiving_resumes_without_data_loss_or_duplicates(
    lake, table, monkeypatch, stopped
):
    creators_df = table(
        "raw_creators", ("ana", "c1", None, None), ("bo", "c2", None, None)
    )
    videos = [
        ("v1", "c1", MARCH),
        ("v2", "c2", MARCH),
        ("v3", "c2", None),
        ("v4", "orphan", MARCH),
    ]
    posts_df = table(
        "raw_posts",
        *(
            (video, channel, None, day, 1, 1, ["x"], None)
            for video, channel, day in videos
        ),
    )
    import_tables(lake, {CREATORS: creators_df, POSTS: posts_df})
    watchlist_df = table(
        "watchlist",
        ("@@ana", None, True, None),
        ("@bo", None, False, None),
        ("Bo", None, True, None),
    )
    fail_nth_publish(monkeypatch, lake.table(stopped).name, nth=1)
    with pytest.raises(InterruptedError):
        upkeep.archive_unfollowed(lake, watchlist_df)
    for expected_archived in ([("bo",)], []):
        assert (
            rows_of(upkeep.archive_unfollowed(lake, watchlist_df), "handle")
            == expected_archived
        )
    assert_rows(
        upkeep.build_archive_report(lake),
        [("ana", False, 1, 0, 4), ("bo", True, 0, 2, 0)],
    )
    assert rows_of(lake.table(POSTS).read(), "video_id") == [("v1",), ("v4",)]


def test_length_check_counts_code_points_and_reports_untruncated_values(lake, table):
    creators_df = table(
        "raw_creators", ("🙂" * 100, "c1", " " * 256, None), ("bo", "c2", None, None)
    )
    summary_df = upkeep.check_lengths(
        lake, {"raw_creators": creators_df, "raw_posts": table("raw_posts")}
    )
    expected = [
        ("handle", 100, 2, 100, 0),
        ("channel_id", 100, 2, 2, 0),
        ("title", 255, 1, 256, 1),
    ]
    assert_rows(
        summary_df.drop("table_name"),
        expected + [(name, 100, 0, None, 0) for name in ("video_id", "channel_id")],
    )
    assert_rows(
        lake.read("audit", "over_long_values"),
        [("raw_creators", "🙂" * 100, "title", " " * 256, 255, 256)],
    )


def test_publish_replaces_copy_in_new_format_and_rejects_lossy_format(
    spark, lake, table
):
    timestamp = parse_ts("2026-03-08 02:30:00.000001")
    rows = [
        ("", None, timestamp, 1, 1, ["b", None, "a"]),
        *[(None, "", None, None, None, [])] * 2,
        {},
    ]
    posts_df = table("posts_creator", *rows)
    for file_format in ("orc", "PARQUET"):
        profile_df = upkeep.publish_copies(
            lake, {"posts": posts_df}, file_format
        ).where("column_name = 'tags'")
        assert_rows(profile_df, [("posts", "tags", file_format.lower(), 4, 1, 2)])
        assert (
            spark.catalog.getTable(lake.name("published", "posts")).tableType
            == "MANAGED"
        )
    with pytest.raises(QualityError, match="other rows"):
        upkeep.publish_copy(lake, "posts", posts_df, "json")

    posts_df.write.saveAsTable(lake.name("published", "theirs"))
    with pytest.raises(ValueError, match="not one of"):
        upkeep.publish_copy(lake, "theirs", posts_df.limit(0), "orc")
    assert lake.read("published", "theirs").count() == 4
