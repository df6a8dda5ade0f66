"""End-to-end tests that run CLI commands in sequence, as a scheduler would."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelmill.cli import main
from reelmill.sources.tables import table_path
from reelmill.storage.lake import LAYERS, Lake
from reelmill.storage.scratch import make_unique_name
from tests.support import (
    parse_ts,
    make_channel_item,
    playlist_item,
    make_reading,
    make_response,
    rows_of,
    make_stats_item,
    make_uploads_item,
    write_tables,
)


@pytest.fixture
def data(tmp_path):
    tables = {
        "api_responses": [
            make_response(1, "channel", "ana", make_channel_item("c1")),
            make_response(2, "uploads", "c1", make_uploads_item("p1")),
            make_response(
                3, "playlist", "p1", playlist_item("v1", title="First video")
            ),
            make_response(
                4, "stats", "p1", make_stats_item("v1", "4321", tags=["Cats"])
            ),
        ],
        "wiki_responses": [
            (
                1,
                "Ana",
                parse_ts("2026-08-20"),
                '{"parse": {"text": {"*": "videos.example/@ana"}}}',
            )
        ],
        "post_readings": [
            make_reading(1, "v2", 2, views=None, likes=1),
            make_reading(2, None, 2, title="No id"),
        ],
        "watchlist": [("@stored", None, False, None)],
    }
    (tmp_path / "new.csv").write_text("handle,name\n@ana,Ana\n,No handle\n")
    return write_tables(tmp_path, tables)


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv, status=0):
        assert main(argv, spark) == status
        return "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def in_lake(tmp_path):
    return (
        "--lake",
        str(tmp_path / "lake"),
        "--namespace-prefix",
        make_unique_name("cli"),
    )


def test_pipeline_initializes_lake_builds_marts_and_reports_failed_check(
    run, data, in_lake
):
    response_args = "--responses", table_path(data, "api_responses")
    assert "4321" in run("preview", "--csv", f"{data}/new.csv", *response_args)
    init_output = run(
        "init",
        *in_lake,
        "--start-from",
        data,
        "--csv",
        f"{data}/new.csv",
        "--creator",
        "@bo",
        "Bo",
    )
    assert all(handle in init_output for handle in ("@stored", "@ana", "@bo"))
    rejected, watchlist = init_output.split("watchlist")
    assert "No handle" in rejected and "No handle" not in watchlist
    assert run("init", *in_lake, "--start-from", data) == "watchlist" + watchlist
    assert "2026-09-01" in run("catch-up", *in_lake, *response_args)
    assert "cats" in run("daily", *in_lake, *response_args, "--run-date", "2026-09-01")
    assert "4321" in run("report", "creator_scorecard", *in_lake)
    assert "First video" in run("report", "stg_posts", *in_lake)
    assert "not_reached" in run(
        "report", "refresh_run_report", *in_lake, "--data", data
    )
    assert "No id" in run(
        "readings", *in_lake, "--readings", table_path(data, "post_readings")
    )
    assert "not_null(stg_posts.views): 1" in run("models", *in_lake, status=3)
    assert "mart/mart_top_tags/0000000001_snapshot" in run("superseded", *in_lake)


def test_loads_and_analyzes_export_files(run, data, in_lake, tmp_path):
    (tmp_path / "pages.json").write_text('{"wiki_page": "Ana"}\n')
    (tmp_path / "posts.json").write_text(
        '{"yt_user": "ana", "title": "Hello", "published_at": 86400, "likes": 3}\n'
    )
    file_args = "--pages", f"{data}/pages.json", "--posts", f"{data}/posts.json"
    assert "timestamp_ntz" in run(
        "export",
        *in_lake,
        *file_args,
        "--responses",
        table_path(data, "wiki_responses"),
    )
    assert "1970/01" in run("analyze", *in_lake)


def test_rejects_uninitialized_lake_or_missing_table(run, data, in_lake):
    assert "run init first" in run(
        "daily", *in_lake, "--responses", table_path(data, "api_responses"), status=2
    )
    assert "posts_creator" in run("analyze", *in_lake, status=2)
    assert "raw_posts is missing" in run(
        "report", "vanished_videos", *in_lake, status=2
    )


def test_stream_processes_available_data_and_stops(spark, run, data, in_lake):
    spark.read.parquet(table_path(data, "api_responses")).write.parquet(f"{data}/inbox")
    run("stream", "fetch-health", *in_lake, "--inbox", f"{data}/inbox")
    assert spark.table(f"{in_lake[-1]}audit.fetch_counts").count() == 4


def test_report_prints_or_writes_output(run, data):
    assert "First video" in run("report", "parse_playlist_pages", "--data", data)
    run("report", "parse_video_stats", "--data", data, "--output", f"{data}/stats")
    assert pq.read_table(f"{data}/stats")["views"].to_pylist() == [4321]


@pytest.fixture
def loaded_lake(run, data, in_lake):
    run("init", *in_lake, "--csv", f"{data}/new.csv")
    assert "max_length" in run(
        "daily", *in_lake, "--responses", table_path(data, "api_responses")
    )
    return in_lake


def test_readings_update_tag_mart_and_disabled_creator_can_be_archived(
    spark, run, table, data, loaded_lake
):
    prefix = loaded_lake[-1]
    table("post_readings", make_reading(1, "v2", 2, tags=["Dogs"])).write.parquet(
        f"{data}/readings"
    )
    run("readings", *loaded_lake, "--readings", f"{data}/readings")
    assert rows_of(spark.table(f"{prefix}mart.mart_top_tags"), "tag") == [
        ("cats",),
        ("dogs",),
    ]
    assert "orc" in run("publish", *loaded_lake, "--format", "orc")
    assert spark.table(f"{prefix}published.raw_posts").count() == 2

    assert "@ana" in run("switch", *loaded_lake, "--off", "ana")
    assert "@ana" not in run(
        "switch",
        *loaded_lake,
        "--on",
        "@ana",
        "--responses",
        table_path(data, "api_responses"),
    )
    run("switch", *loaded_lake, "--off", "@ana")
    assert "c1" in run("archive", *loaded_lake)
    assert [
        spark.table(f"{prefix}{layer}.posts").count() for layer in ("raw", "archive")
    ] == [0, 2]


def test_report_cleans_up_scratch_tables_unless_keep_scratch_is_set(spark, run, data):
    def get_scratch_state():
        scratch_dirs = {
            path.name
            for path in Path(spark.conf.get("spark.checkpoint.dir")).glob("raw_*")
        }
        return scratch_dirs, {row[0] for row in spark.sql("SHOW DATABASES").collect()}

    before = get_scratch_state()
    assert "@stored" in run("report", "init_raw_layer", "--data", data)
    assert get_scratch_state() == before
    run("report", "init_raw_layer", "--data", data, "--keep-scratch")
    assert [
        len(current - previous)
        for current, previous in zip(get_scratch_state(), before, strict=True)
    ] == [1, 1]
    run("report", "stg_posts", "--data", data)
    assert Path(table_path(data, "raw_posts")).exists()


def test_analyze_sorts_output_by_creator_then_rank_or_month(spark, run, table, in_lake):
    lake = Lake(spark, in_lake[1], {layer: in_lake[-1] + layer for layer in LAYERS})
    posts = [
        (user, f"{user}{4 - n}", parse_ts(f"2026-0{n}-01"), n, n, [])
        for n in (2, 3, 1)
        for user in ("bo", "ana")
    ]
    lake.overwrite("export", "posts_creator", table("posts_creator", *posts))
    lake.overwrite("export", "users_yt", table("users_yt", ("bo", None), ("ana", None)))
    output = run("analyze", *in_lake).replace(" ", "")
    assert (
        re.findall(r"\|((?:ana|bo)\d)\|", output)
        == ["ana1", "ana2", "ana3", "bo1", "bo2", "bo3"] * 2
    )
    assert (
        re.findall(r"\|(ana|bo)\|2026/0(\d)", output)
        == [(user, n) for user in ("ana", "bo") for n in "123"] * 2
    )
