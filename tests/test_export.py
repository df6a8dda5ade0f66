"""Tests for loading and analyzing export files. The malformed lines are synthetic."""

import gzip
import json

import pytest

from reelmill.plans import analysis, export
from reelmill.plans.analysis import CreatorAnalysis
from reelmill.sources.files import parse_proposal_lines, read_csv_lines, read_json_lines
from tests.support import assert_rows, parse_ts, rows_of


def write_lines(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress("\n".join(lines).encode()))
    return str(path.parent)


def make_page_response(response_id, page, html):
    return (
        response_id,
        page,
        parse_ts("2026-08-20"),
        json.dumps({"parse": {"text": {"*": html}}}),
    )


def make_post(author, published, **overrides):
    return {
        "yt_user": author,
        "published_at": published and parse_ts(published),
        **overrides,
    }


def test_ingest_posts_casts_types_and_overwrites_on_reload(lake, tmp_path):
    valid_line = '{"yt_user": "a ", "published_at": "60.9", "likes": "1.2K", "views": 9000000000, "tags": ["x", null]}'
    write_lines(
        tmp_path / "posts" / "1.json.gz", valid_line, " ", '{"yt_user": "cut\roff'
    )
    posts_dir = write_lines(
        tmp_path / "posts" / "2.json.gz",
        valid_line + "\r",
        "",
        '{"tags": "x", "title": "t", "new": 1}',
    )
    expected = [
        *[
            (
                "a ",
                None,
                parse_ts("1970-01-01 00:01"),
                None,
                9_000_000_000,
                ["x", None],
                None,
            )
        ]
        * 2,
        (None, "t", None, None, None, None, None),
        (None, None, None, None, None, None, '{"yt_user": "cut\roff'),
    ]
    for _ in range(2):
        assert_rows(export.ingest_posts(lake, posts_dir), expected)


def test_only_large_gzip_files_are_repartitioned_before_parsing(
    spark, tmp_path, settings
):
    posts_dir = write_lines(tmp_path / "posts" / "1.json.gz", *map(str, range(2000)))
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    assert read_json_lines(spark, posts_dir).rdd.getNumPartitions() == 1
    repartitioned_df = read_json_lines(spark, posts_dir, large_gzip_bytes=100)
    assert (
        repartitioned_df.rdd.getNumPartitions() > 1 and repartitioned_df.count() == 2000
    )


def test_writes_user_table_when_no_ids_are_resolved(lake, table):
    users_df = export.resolve_user_ids(
        lake, table("wiki_page string", ("A",), (None,)), table("wiki_responses")
    )
    assert users_df.dtypes == [("user_id", "string"), ("wiki_page", "string")]
    assert_rows(users_df, [(None, "A"), (None, None)])


def test_export_pipeline_builds_all_analysis_tables(lake, table, tmp_path):
    pages_dir = write_lines(
        tmp_path / "pages" / "1.json.gz", '{"wiki_page": "Ana"}', '{"wiki_page": "Bo"}'
    )
    lines = (
        json.dumps({"yt_user": author, "published_at": 86_400, "likes": 4})
        for author in ("ana", "bo")
    )
    posts_dir = write_lines(tmp_path / "posts" / "1.json.gz", *lines)
    responses_df = table(
        "wiki_responses",
        make_page_response(1, "Ana", "videos.example/@ana"),
        make_page_response(2, "Bo", "videos.example/@bo"),
        (3, "Bo", parse_ts("2026-08-20"), None),
    )
    for _ in range(2):
        export.load_export(lake, pages_dir, posts_dir, responses_df)
        assert_rows(lake.read("export", "users_yt"), [("ana", "Ana"), (None, "Bo")])
    assert analysis.analyze_creators(lake).keys() == {
        *analysis.DISPLAY_ORDER,
        "recent_post_count",
    }
    assert_rows(
        lake.read("analysis", "recent_post_count"), [(parse_ts("1970-01-02"), 1)]
    )
    assert_rows(lake.read("analysis", "top_posts_by_likes_6m"), [("ana", None, 4, 1)])
    assert_rows(lake.read("analysis", "unresolved_authors"), [("bo",)])


@pytest.mark.parametrize(
    ("latest", "published", "recent"),
    [
        ("2024-08-15 23:00", "2024-02-15 00:00", 1),
        ("2024-08-31 00:00", "2024-02-29 12:00", 1),
        ("2024-08-30 10:00", "2024-02-29 09:00", 0),
        ("2024-08-15 00:00:01", "2024-02-14 23:59:59", 0),
    ],
)
def test_six_month_window_ends_at_latest_post_across_all_authors(
    table, latest, published, recent
):
    posts_df = table(
        "posts_creator",
        make_post("stranger", latest),
        make_post("a", published),
        make_post("a", None),
    )
    count_df = CreatorAnalysis(
        posts_df, table("users_yt", ("a", "A"))
    ).recent_post_count()
    assert_rows(count_df, [(parse_ts(latest), recent)])


@pytest.mark.parametrize(("dedupe", "k"), [(False, 2), (True, 1)])
def test_duplicate_user_id_causes_join_fanout_unless_deduplicated(table, dedupe, k):
    posts_df = table(
        "posts_creator",
        make_post("a", "2026-01-05", likes=2),
        make_post("a", "2026-03-05", likes=1),
        make_post("a", None),
    )
    creators = CreatorAnalysis(
        posts_df,
        table("users_yt", ("a", "A"), ("a", "B"), ("idle", "C")),
        dedupe_users=dedupe,
    )
    assert (
        rows_of(creators.top_recent_posts("likes"), "rank")
        == [(1,)] * k + [(k + 1,)] * k
    )
    assert_rows(
        creators.posts_per_month(),
        [("a", "2026/01", k), ("a", "2026/03", k), ("a", None, k)],
    )
    expected_dense = [("a", "2026/01", k), ("a", "2026/02", 0), ("a", "2026/03", k)] * k
    assert_rows(creators.posts_per_month_dense().where("user_id = 'a'"), expected_dense)
    pivot_df = creators.posts_per_month_pivot()
    assert pivot_df.columns == ["user_id", "2026/01", "2026/02", "2026/03"]
    assert_rows(pivot_df, [("a", k * k, 0, k * k), ("idle", 0, 0, 0)])
    assert_rows(
        creators.posts_per_month_pivot(["2026/03"]), [("a", k * k), ("idle", 0)]
    )


def test_undated_posts_produce_top_tags_but_no_monthly_series(table):
    posts_df = table(
        "posts_creator",
        *(make_post("a", None, tags=tags) for tags in ([" A", "a "], [None], [], None)),
    )
    creators = CreatorAnalysis(posts_df, table("users_yt", ("a", "A")))
    assert_rows(creators.recent_post_count(), [(None, 0)])
    assert (
        creators.posts_per_month_dense().isEmpty()
        and creators.posts_per_month_pivot().isEmpty()
    )
    assert_rows(creators.top_tags(), [("a", "a", 2, 1), ("a", None, 1, 2)])


def test_null_author_does_not_match_null_user_id(table):
    posts_df = table("posts_creator", make_post("a", None), make_post(None, None))
    users_df = table("users_yt", ("a", "A"), (None, "B"))
    assert_rows(CreatorAnalysis(posts_df, users_df).unresolved_authors(), [(None,)])


def test_csv_record_order_is_preserved_across_files_and_splits(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "64",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "a.csv").write_bytes(
        b'handle,name\r\n"@q","Last, ""First"""\r\n\r\n #x , y ,extra\r\n,""\r\n'
    )
    (tmp_path / "b.csv").write_text(
        "handle,name\n" + "".join(f"@h{number}\n" for number in range(50))
    )
    records_df = (
        parse_proposal_lines(read_csv_lines(spark, str(tmp_path)))
        .orderBy("line_id")
        .drop("line_id")
    )
    first_file_rows = [("@q", 'Last, "First"'), (" #x ", " y "), (None, None)]
    assert records_df.collect() == first_file_rows + [
        (f"@h{number}", None) for number in range(50)
    ]
