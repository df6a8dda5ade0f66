"""Ingestion of the file export: the encyclopedia page list, the posts, and the user ids on those pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.json_text import json_field_types
from reelmill.functions.text import VIDEO_SITE, channel_user_id
from reelmill.operators.joins import salted_lookup_join, union_all
from reelmill.plans.analysis import CreatorAnalysis
from reelmill.session import run_concurrently
from reelmill.sources.encyclopedia import parse_latest_pages
from reelmill.sources.files import (
    parse_page_lines,
    parse_post_lines,
    read_json_lines,
    write_gzip_lines,
)
from reelmill.sources.tables import Inputs, load, load_all
from reelmill.storage.lake import Lake


def ingest_wiki_pages(lake: Lake, path: str) -> DataFrame:
    """Overwrite the page table from the JSON Lines files at `path`."""
    return lake.overwrite(
        "export",
        "creators_scrape_wiki",
        parse_page_lines(read_json_lines(lake.spark, path)),
    )


def ingest_posts(lake: Lake, path: str) -> DataFrame:
    """Overwrite the post table from the JSON Lines files at `path`."""
    return lake.overwrite(
        "export", "posts_creator", parse_post_lines(read_json_lines(lake.spark, path))
    )


def extract_user_ids(
    pages: DataFrame, responses: DataFrame, site: str = VIDEO_SITE
) -> DataFrame:
    """Return each row of `pages` with the `user_id` parsed from its latest response, or null if there is none."""
    user_ids = parse_latest_pages(
        responses, user_id=lambda html: channel_user_id(html, site)
    )
    return salted_lookup_join(pages, user_ids, ["wiki_page"], "left").select(
        "user_id", "wiki_page"
    )


def resolve_user_ids(
    lake: Lake, pages: DataFrame, responses: DataFrame, site: str = VIDEO_SITE
) -> DataFrame:
    """Overwrite the user table with the user ids extracted for `pages`."""
    return lake.overwrite(
        "export", "users_yt", extract_user_ids(pages, responses, site)
    )


def load_export(
    lake: Lake,
    pages_path: str,
    posts_path: str,
    responses: DataFrame,
    site: str = VIDEO_SITE,
) -> CreatorAnalysis:
    """Overwrite the page, post and user tables, and return a `CreatorAnalysis` of the written tables."""
    steps = {
        "posts": lambda: ingest_posts(lake, posts_path),
        "users": lambda: resolve_user_ids(
            lake, ingest_wiki_pages(lake, pages_path), responses, site
        ),
    }
    return CreatorAnalysis(**run_concurrently(lake.spark, steps))


def get_top_posts_by_metric(analysis: CreatorAnalysis) -> DataFrame:
    """Union the recent top posts by likes and by views, labeled by a `metric` column."""
    return union_all(
        analysis.top_recent_posts(metric).select(
            F.lit(metric).alias("metric"),
            "user_id",
            "title",
            F.col(metric).alias("amount"),
            "rank",
        )
        for metric in ("likes", "views")
    )


def profile_schema(lines: DataFrame) -> DataFrame:
    """Count the lines and files containing each combination of top-level field and JSON type."""
    return (
        lines.select("file_name", F.inline(json_field_types(F.col("line"))))
        .groupBy("field", "json_type")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )


def _write_landing_files(lake: Lake, inputs: Inputs, table_name: str) -> str:
    return write_gzip_lines(
        load(lake.spark, inputs, table_name), f"{lake.root}/landing/{table_name}"
    )


def run_ingest_wiki_pages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Land the page list as gzip files and load it into the page table, keeping corrupt records."""
    lake = Lake.scratch(spark, "pages")
    return ingest_wiki_pages(lake, _write_landing_files(lake, inputs, "wiki_lines"))


def run_ingest_posts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Land the post export as gzip files and load it into the typed post table, keeping corrupt records."""
    lake = Lake.scratch(spark, "posts")
    return ingest_posts(lake, _write_landing_files(lake, inputs, "post_lines"))


def run_resolve_user_ids(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write the user table, mapping each listed page to the video-site user id in its HTML, if any."""
    lines, responses = load_all(spark, inputs, "wiki_lines", "wiki_responses")
    return resolve_user_ids(
        Lake.scratch(spark, "users"), parse_page_lines(lines), responses
    )


def run_export_files_to_top_posts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Process a new file export end to end and return the recent top posts by likes and by views."""
    lake = Lake.scratch(spark, "export")
    pages_path = _write_landing_files(lake, inputs, "wiki_lines")
    posts_path = _write_landing_files(lake, inputs, "post_lines")
    return get_top_posts_by_metric(
        load_export(lake, pages_path, posts_path, load(spark, inputs, "wiki_responses"))
    )


def run_post_file_schema_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile the post export's fields and JSON types to detect schema drift before ingestion masks it."""
    return profile_schema(load(spark, inputs, "post_lines"))
