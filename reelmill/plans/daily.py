"""End-to-end daily pipeline: load the raw tables, build the models and run data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators.joins import union_all
from reelmill.plans.models import CheckRun, build_models, check_models
from reelmill.plans.raw_layer import CREATORS, POSTS, create_working_lake
from reelmill.plans.refresh import refresh_creators, refresh_posts
from reelmill.session import run_concurrently
from reelmill.sources.tables import Inputs, load_all
from reelmill.sources.video_site import PUBLISHED_SINCE
from reelmill.storage.lake import Lake

# Each mart's label and measure columns, which map to `item` and `amount` in the common schema.
MART_ITEM_AMOUNT_COLUMNS = {
    "mart_top_posts_likes": ("title", "likes"),
    "mart_top_posts_views": ("title", "views"),
    "mart_posts_per_month": ("year_month", "publicacoes"),
    "mart_top_tags": ("tag", "total"),
}


def rebuild_models(lake: Lake) -> CheckRun:
    """Compact the raw tables into snapshots, build all models from them, and run the data quality checks."""
    run_concurrently(
        lake.spark, {spec.name: lake.table(spec).compact for spec in (CREATORS, POSTS)}
    )
    build_models(lake)
    return check_models(lake)


def daily_refresh(
    lake: Lake, watchlist: DataFrame, responses: DataFrame, since: str = PUBLISHED_SINCE
) -> CheckRun:
    """Load the responses into the raw tables and then rebuild the models.

    The load is published before the models are built. A failed load therefore leaves the existing marts
    unchanged, and a failed model or check does not roll back the load.
    """
    load_tasks = {
        "creators": lambda: refresh_creators(lake, watchlist, responses),
        "posts": lambda: refresh_posts(lake, watchlist, responses, since),
    }
    run_concurrently(lake.spark, load_tasks)
    return rebuild_models(lake)


def union_marts(lake: Lake) -> DataFrame:
    """Union the four published marts into a common schema: mart, handle, item, amount and rank (null if unranked)."""
    marts = (
        lake.read("mart", mart).withColumns(
            {"mart": F.lit(mart), "item": F.col(item_col), "amount": F.col(amount_col)}
        )
        for mart, (item_col, amount_col) in MART_ITEM_AMOUNT_COLUMNS.items()
    )
    return union_all(marts).select("mart", "handle", "item", "amount", "rank")


def run_daily_refresh_to_marts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run the daily pipeline on copies of the raw tables and return all rows of the published marts."""
    lake = create_working_lake(spark, inputs, "raw_creators", "raw_posts")
    daily_refresh(lake, *load_all(spark, inputs, "watchlist", "api_responses"))
    return union_marts(lake)
