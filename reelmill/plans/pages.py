"""Link analysis of encyclopedia pages: redirect resolution and PageRank of creator pages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.text import (
    VIDEO_SITE,
    channel_user_id,
    extract_linked_pages,
    redirect_target,
)
from reelmill.operators.graphs import find_nearest_roots, page_rank
from reelmill.operators.joins import lookup_join
from reelmill.sources.encyclopedia import parse_latest_pages
from reelmill.sources.tables import Inputs, load
from reelmill.storage.scratch import materialize

RANK_ITERATIONS = 20
DAMPING = 0.85


def resolve_redirects(responses: DataFrame) -> DataFrame:
    """Return each page's `final_page` after `hops` redirects, with a `status` of ok, missing or loop."""
    status = (
        F.when(F.isnull("final_page"), "loop")
        .when(F.col("has_html"), "ok")
        .otherwise("missing")
    )
    return _follow_redirects(responses).select(
        "wiki_page", "final_page", "hops", status.alias("status")
    )


def redirected_user_ids(responses: DataFrame, site: str = VIDEO_SITE) -> DataFrame:
    """Return the `user_id` on each redirect's final page, dropping redirects that resolve to none."""
    resolved = _follow_redirects(
        responses, user_id=lambda html: channel_user_id(html, site)
    )
    return resolved.where("hops > 0 AND user_id IS NOT NULL").select(
        "user_id", "wiki_page", "final_page"
    )


def _follow_redirects(
    responses: DataFrame, **extractors: Callable[[Column], Column]
) -> DataFrame:
    """Return each page's `final_page` and `hops`, plus the final page's `has_html` and `extractors` columns."""
    pages = materialize(
        parse_latest_pages(responses, target=redirect_target, **extractors), "pages"
    )
    redirects = pages.where("target IS NOT NULL")
    non_terminal_targets = redirects.selectExpr(
        "wiki_page AS target", "false AS arrived"
    )
    links = lookup_join(
        redirects.withColumnRenamed("wiki_page", "node"),
        non_terminal_targets,
        ["target"],
        "left",
    )
    roots = find_nearest_roots(links.fillna(True, ["arrived"])).withColumnRenamed(
        "node", "wiki_page"
    )
    resolved = pages.join(roots, "wiki_page", "left").selectExpr(
        "wiki_page",
        "if(target IS NULL, wiki_page, root) AS final_page",
        "CAST(if(target IS NULL, 0, steps) AS int) AS hops",
    )
    final_pages = pages.select(
        F.col("wiki_page").alias("final_page"), "has_html", *extractors
    )
    return lookup_join(resolved, final_pages, ["final_page"], "left")


def compute_page_influence(
    responses: DataFrame, iterations: int = RANK_ITERATIONS
) -> DataFrame:
    """Compute the in-degree (`in_links`) and PageRank `score` of every page that has HTML."""
    pages = parse_latest_pages(
        responses, targets=lambda html: F.array_distinct(extract_linked_pages(html))
    )
    pages = materialize(
        pages.where("has_html").selectExpr("wiki_page AS node", "targets"), "pages"
    )
    links = pages.selectExpr("node AS source", "explode(targets) AS target").where(
        "source != target"
    )
    edges = materialize(
        lookup_join(links, pages.selectExpr("node AS target"), ["target"], "left_semi"),
        "edges",
    )
    in_degrees = edges.groupBy(F.col("target").alias("node")).count()
    return (
        page_rank(pages.select("node"), edges, iterations, DAMPING)
        .join(in_degrees, "node", "left")
        .selectExpr("node AS wiki_page", "zeroifnull(count) AS in_links", "score")
    )


def run_resolve_wiki_redirects(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resolve every encyclopedia page to its final redirect target, flagging loops and missing pages."""
    return resolve_redirects(load(spark, inputs, "wiki_responses"))


def run_redirected_user_ids(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the user ID from each redirected page's final target, ready to insert into the user table."""
    return redirected_user_ids(load(spark, inputs, "wiki_responses"))


def run_creator_page_influence(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the PageRank of creators' encyclopedia pages to help decide which creators to follow first."""
    return compute_page_influence(load(spark, inputs, "wiki_responses"))
