"""Test raw layer loads and downstream models under reruns, interruptions and failures."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from reelmill.operators.quality import QualityError
from reelmill.plans import backlog, daily, models, refresh
from reelmill.plans.raw_layer import (
    CREATORS,
    POSTS,
    WATCHLIST,
    add_to_watchlist,
    create_raw_layer,
    import_tables,
    create_proposals_df,
    stored_posts,
)
from reelmill.reports import load_lake_inputs
from reelmill.storage.table import Table
from tests.support import (
    assert_rows,
    parse_ts,
    make_channel_item,
    playlist_item,
    make_reading,
    make_response,
    rows_of,
    make_stats_item,
    make_uploads_item,
)

MARCH = parse_ts("2026-03-01")
JULY = parse_ts("2026-07-31")
STORED_POSTS = [
    ("kept", "c1", "Kept", MARCH, 1, 1, ["old"], JULY),
    ("v1", "c1", "Stored", MARCH, 5, 1, ["old"], JULY),
]
EXPECTED_AFTER_BOTH_RUNS = [
    STORED_POSTS[0],
    ("v1", "c1", "Stored", MARCH, 20, 1, ["New"], parse_ts("2026-09-02 06:00:23")),
    ("v2", "c1", "Day 1", MARCH, 0, 0, [], parse_ts("2026-09-02 06:00:23")),
]


@pytest.fixture
def inputs(lake, table):
    """Seed the lake with `STORED_POSTS` and return the watchlist and API responses for two runs."""
    import_tables(lake, {POSTS: table("raw_posts", *STORED_POSTS)})
    responses = []
    for day in (1, 2):
        items = [
            playlist_item(video_id, title=f"Day {day}") for video_id in ("v1", "v2")
        ]
        responses += [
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
                *items,
                playlist_item("v3", published="unknown"),
                day=day,
            ),
            make_response(
                day * 10 + 4,
                "stats",
                "p1",
                make_stats_item("v1", str(day * 10), tags=["New"]),
                day=day,
            ),
        ]
    return table("watchlist", ("@ana", None, True, None)), table(
        "api_responses", *responses
    )


def fail_nth_publish(monkeypatch, table_name, nth):
    """Make the `nth` publish of a table fail, as if the job were killed just before it."""
    original_publish, attempts = Table.publish, []

    def publish_or_fail(self, write):
        attempts.append(self.name)
        if self.name == table_name and attempts.count(table_name) == nth:
            raise InterruptedError
        original_publish(self, write)

    monkeypatch.setattr(Table, "publish", publish_or_fail)


def test_raw_layer_setup_and_watchlist_inserts_are_idempotent(spark, lake):
    proposals = create_proposals_df(
        spark,
        [("@a", "A"), ("@a", "Later"), ("@b", "n" * 256), ("@b", ""), ("", "Nobody")],
    )
    for added_at in (MARCH, JULY):
        create_raw_layer(lake)
        assert_rows(
            add_to_watchlist(lake, proposals, added_at),
            [("@a", "A", True, MARCH), ("@b", None, True, MARCH)],
        )
    assert all(
        spark.catalog.tableExists(lake.table(spec).name)
        for spec in (WATCHLIST, CREATORS, POSTS)
    )


def test_repeated_stale_and_empty_loads_are_no_ops(lake, inputs):
    watchlist, responses = inputs
    for batch in (
        responses,
        responses,
        responses.where("day(run_date) = 1"),
        responses.limit(0),
    ):
        assert_rows(
            refresh.refresh_posts(lake, watchlist, batch), EXPECTED_AFTER_BOTH_RUNS
        )


def test_rerun_loads_late_arriving_stats(lake, inputs):
    watchlist, responses = inputs
    refresh.refresh_posts(lake, watchlist, responses.where("endpoint != 'stats'"))
    assert_rows(
        refresh.refresh_posts(lake, watchlist, responses), EXPECTED_AFTER_BOTH_RUNS
    )


def test_refresh_creators_rejects_second_handle_for_same_channel(lake, table):
    import_tables(
        lake, {CREATORS: table("raw_creators", ("holder", "c1", "Stored", JULY))}
    )
    channels = {
        "a": "c1",
        "b": "c2",
        "c": "c2",
        "off": "c3",
        "undecided": "c4",
        "lost": None,
    }
    active_flags = {"off": False, "undecided": None}
    watchlist = table(
        "watchlist",
        *(
            (f"@{handle}", None, active_flags.get(handle, True), None)
            for handle in channels
        ),
    )
    responses = (
        make_response(n, "channel", handle, make_channel_item(channels[handle]))
        for n, handle in enumerate(channels)
    )
    creators = refresh.refresh_creators(
        lake, watchlist, table("api_responses", *responses)
    )
    assert rows_of(creators, "handle", "channel_id") == [("b", "c2"), ("holder", "c1")]
    rejected = lake.read("audit", "creator_candidates").where("refused")
    assert rows_of(rejected, "handle", "holder") == [("a", "holder"), ("c", "b")]


def test_creators_with_duplicate_channel_id_are_not_published(lake, table, inputs):
    import_tables(
        lake,
        {
            CREATORS: table(
                "raw_creators", ("x", "c9", None, None), ("y", "c9", None, None)
            )
        },
    )
    with pytest.raises(QualityError, match="channel_id"):
        daily.daily_refresh(lake, *inputs)
    assert lake.table(CREATORS).read().count() == 2
    assert not lake.spark.catalog.tableExists(lake.name("staging", "stg_creators"))


@pytest.mark.parametrize(
    "stopped", [POSTS, refresh.LOADED_RUNS], ids=lambda spec: spec.name
)
def test_load_runs_resumes_after_interruption(lake, inputs, monkeypatch, stopped):
    fail_nth_publish(monkeypatch, lake.table(stopped).name, nth=2)
    with pytest.raises(InterruptedError):
        refresh.load_runs(lake, *inputs)
    assert rows_of(stored_posts(lake), "video_id", "views") == [
        ("kept", 1),
        ("v1", 10),
        ("v2", 0),
    ]
    for _ in range(2):
        run_metrics = refresh.load_runs(lake, *inputs)
        assert_rows(
            run_metrics,
            [(date(2026, 9, 1), 1, 1, 3, 11), (date(2026, 9, 2), 0, 2, 3, 21)],
        )
        assert len(lake.table(POSTS).history()) == 3
    assert_rows(stored_posts(lake), EXPECTED_AFTER_BOTH_RUNS)


def test_daily_refresh_publishes_views_and_tables_and_is_safe_to_rerun(
    spark, lake, inputs
):
    for _ in range(2):
        checks = daily.daily_refresh(lake, *inputs)
        assert not checks.failed and checks.report.count() == 24
        assert_rows(
            lake.read("mart", "mart_top_tags"),
            [("ana", "new", 1, 1), ("ana", "old", 1, 1)],
        )
    for model in models.MODEL_CHECKS:
        entry = spark.catalog.getTable(lake.name(models.get_model_layer(model), model))
        assert (entry.tableType == "VIEW") == (not model.startswith("mart"))
        assert entry.database.endswith(
            {"stg": "staging", "int": "intermediate", "mar": "mart"}[model[:3]]
        )
    assert rows_of(lake.table(models.CHECK_RUNS).read(), "failed") == [
        (False,),
        (False,),
    ]


def test_failed_checks_are_recorded_and_marts_remain_published(lake, table):
    posts = table("raw_posts", ("v1", "c1", "No views", MARCH, None, 1, [None], JULY))
    import_tables(
        lake, {CREATORS: table("raw_creators", ("ana", "c1", None, None)), POSTS: posts}
    )
    checks = daily.rebuild_models(lake)
    failures = [
        ("int_creators_posts", "views"),
        ("mart_top_tags", "tag"),
        ("stg_posts", "views"),
    ]
    assert (
        checks.failed
        and rows_of(checks.report.where("NOT passed"), "model", "column_name")
        == failures
    )
    assert rows_of(lake.table(models.CHECK_RUNS).read(), "failed_checks", "failed") == [
        (3, True)
    ]
    assert lake.read("mart", "mart_top_posts_views").count() == 1


def test_model_failure_does_not_roll_back_raw_load(lake, inputs, monkeypatch):
    monkeypatch.setitem(
        models.MARTS,
        "mart_top_tags",
        lambda posts: posts.where(F.raise_error("broken").isNull()),
    )
    with pytest.raises(Exception, match="broken"):
        daily.daily_refresh(lake, *inputs)
    assert_rows(stored_posts(lake), EXPECTED_AFTER_BOTH_RUNS)


def test_each_reading_is_accepted_or_quarantined_unmodified(lake, table):
    rows = [
        make_reading(1, "v1", 1),
        make_reading(1, "v1", 1),
        make_reading(2, None, 1, title="Lost"),
        make_reading(3, "", 1, views=0),
    ]
    readings = table("post_readings", *rows)
    accepted, quarantined = backlog.validate_readings(lake, readings)
    assert rows_of(accepted, "reading_id") == [(1,), (3,)]
    assert_rows(quarantined, readings.where("reading_id = 2").collect())
    for _ in range(2):
        backlog.validate_readings(
            lake, table("post_readings", make_reading(4, "v1", 2, channel_id=None))
        )
        assert rows_of(lake.table(backlog.QUARANTINE).read(), "reading_id") == [
            (2,),
            (4,),
        ]


def test_tag_mart_recomputes_only_affected_creators_and_recovers_from_interruption(
    lake, table, monkeypatch
):
    creators = table(
        "raw_creators", *((f"h{i}", f"c{i}", None, None) for i in (1, 2, 3))
    )
    import_tables(
        lake,
        {
            CREATORS: creators,
            POSTS: table("raw_posts", ("v0", "c3", None, MARCH, 1, 1, ["z"], JULY)),
        },
    )
    backlog.rebuild_top_tags(lake)
    mart = lake.table(backlog.TOP_TAGS)
    backlog.upsert_readings_and_top_tags(
        lake, table("post_readings", make_reading(1, "v1", 5, tags=["x"]))
    )
    assert_rows(mart.rows_of(mart.history()[-1]), [("h1", "x", 1, 1)])

    channel_change = table(
        "post_readings", make_reading(2, "v1", 4, channel_id="c2", tags=["older"])
    )
    fail_nth_publish(monkeypatch, lake.table(POSTS).name, nth=1)
    with pytest.raises(InterruptedError):
        backlog.upsert_readings_and_top_tags(lake, channel_change)
    backlog.upsert_readings_and_top_tags(lake, channel_change)
    assert_rows(mart.read(), [("h2", "x", 1, 1), ("h3", "z", 1, 1)])


def test_load_runs_reprocesses_on_late_responses_but_not_on_removed_responses(
    lake, inputs
):
    watchlist, responses = inputs
    refresh.load_runs(lake, watchlist, responses.where("response_id NOT IN (13, 24)"))
    assert rows_of(stored_posts(lake), "video_id", "title", "views")[1:] == [
        ("v1", "Stored", 0),
        ("v2", "Day 2", 0),
    ]
    for batch in (responses, responses.where("response_id NOT IN (21, 24)"), responses):
        assert refresh.load_runs(lake, watchlist, batch).count() == 2
        assert_rows(stored_posts(lake), EXPECTED_AFTER_BOTH_RUNS)
        assert len(lake.table(POSTS).history()) == 5


def test_reloading_older_run_does_not_revert_creators(lake, table):
    import_tables(
        lake,
        {
            CREATORS: table(
                "raw_creators", ("ana", "c0", "Imported", parse_ts("2030-01-01"))
            )
        },
    )
    watchlist = table("watchlist", ("@ana", None, True, None))
    for day, expected in [(1, "c1"), (2, "c2"), (1, "c2")]:
        batch = table(
            "api_responses",
            make_response(day, "channel", "ana", make_channel_item(f"c{day}"), day=day),
        )
        assert rows_of(
            refresh.refresh_creators(lake, watchlist, batch), "channel_id"
        ) == [(expected,)]


def test_change_feed_matches_subsequent_upsert(spark, lake, table, inputs):
    refresh.refresh_posts(lake, *inputs)
    readings = table(
        "post_readings",
        *(
            make_reading(n, video, 5, views=7)
            for n, video in enumerate(["v1", "kept", "new"])
        ),
    )
    feed = backlog.run_refresh_change_feed(
        spark, load_lake_inputs(lake) | {"post_readings": readings}
    )
    changes = rows_of(feed, "video_id", "change", "new_views")
    assert changes == [
        ("kept", "update", 7),
        ("new", "insert", 7),
        ("v1", "unchanged", 20),
    ]
    backlog.upsert_readings(lake, readings)
    assert set(rows_of(stored_posts(lake), "video_id", "views")) >= {
        (video, views) for video, _, views in changes
    }
