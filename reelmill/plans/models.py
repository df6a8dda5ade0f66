"""Staging, intermediate and mart models, and their data quality checks.

Staging views clean the raw tables, one intermediate view joins them, and four mart tables read only that view.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.times import time_literal, utc_now
from reelmill.operators.joins import salt_count_sql, union_all
from reelmill.operators.months import collect_monthly_series, explode_monthly_series
from reelmill.operators.quality import TableChecks
from reelmill.operators.ranking import top_k_with_ties
from reelmill.plans.analysis import TOP_K, count_tags
from reelmill.plans.raw_layer import RAW_TABLES
from reelmill.session import run_concurrently
from reelmill.sources.tables import Inputs
from reelmill.storage.lake import Lake, TableSpec
from reelmill.storage.scratch import ScratchFolder, materialize_with_metrics

# Views are defined in SQL because the catalog stores a view as its query text.
STG_CREATORS = (
    "SELECT channel_id, handle, title AS channel_title, loaded_at FROM {creators}"
)

STG_POSTS = """
SELECT video_id, channel_id, title, published_at, views, likes, tags,
       date_format(trunc(published_at, 'MM'), 'yyyy/MM') AS year_month, loaded_at
FROM {posts} WHERE published_at IS NOT NULL
"""

# Salt the join to handle skew: hash a large channel's posts into `salts` buckets and replicate its creator row for each.
INT_CREATORS_POSTS = """
SELECT handle, channel_title, video_id, title, published_at, year_month, views, likes, tags
FROM (SELECT *, pmod(hash(video_id), {salts}) AS salt FROM {stg_posts})
JOIN (SELECT *, explode(sequence(0, {salts} - 1)) AS salt FROM {stg_creators}) USING (channel_id, salt)
"""

VIEW_LAYERS = {
    "stg_creators": "staging",
    "stg_posts": "staging",
    "int_creators_posts": "intermediate",
}


def top_posts(posts: DataFrame, measure: str) -> DataFrame:
    """Return each handle's top posts by `measure`. Nulls rank first so that missing counts are noticed."""
    candidates = posts.select("handle", "title", measure, "published_at")
    return top_k_with_ties(candidates, ["handle"], measure, TOP_K, nulls_first=True)


def posts_per_month(posts: DataFrame) -> DataFrame:
    """Count posts per handle and month, zero-filling the months in which only other handles posted."""
    counts = posts.groupBy("handle", F.col("year_month").alias("month")).agg(
        F.count("*").alias("publicacoes")
    )
    counts, metrics = materialize_with_metrics(
        counts, "monthly_posts", months=F.collect_set("month")
    )
    observed_months = F.lit(sorted(metrics["months"])).cast("array<string>")
    dense = explode_monthly_series(
        collect_monthly_series(counts, ["handle"], ["publicacoes"]), observed_months
    )
    return dense.select("handle", F.col("month").alias("year_month"), "publicacoes")


def top_tags(posts: DataFrame) -> DataFrame:
    """Return each handle's most used tags, including ties."""
    return top_k_with_ties(
        count_tags(posts, "handle").withColumnRenamed("uses", "total"),
        ["handle"],
        "total",
        TOP_K,
    )


MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "mart_top_posts_likes": partial(top_posts, measure="likes"),
    "mart_top_posts_views": partial(top_posts, measure="views"),
    "mart_posts_per_month": posts_per_month,
    "mart_top_tags": top_tags,
}

# The intermediate model columns that each mart needs, and how many times it scans them.
MART_READS = {
    "mart_top_posts_likes": ({"handle", "title", "published_at", "likes"}, 2),
    "mart_top_posts_views": ({"handle", "title", "published_at", "views"}, 2),
    "mart_posts_per_month": ({"handle", "year_month"}, 1),
    "mart_top_tags": ({"handle", "tags"}, 1),
}

DISPLAY_ORDER = {
    "mart_top_posts_likes": ("handle", "rank"),
    "mart_top_posts_views": ("handle", "rank"),
    "mart_posts_per_month": ("handle", "year_month"),
    "mart_top_tags": ("handle", "rank"),
}

MODEL_CHECKS = {
    "stg_creators": TableChecks(
        unique=("channel_id", "handle"), not_null=("channel_id", "handle")
    ),
    "stg_posts": TableChecks(
        unique=("video_id",),
        not_null=("video_id", "channel_id", "published_at", "views", "likes"),
    ),
    "int_creators_posts": TableChecks(
        unique=("video_id",), not_null=("video_id", "handle", "views", "likes")
    ),
    "mart_top_posts_likes": TableChecks(not_null=("handle", "rank")),
    "mart_top_posts_views": TableChecks(not_null=("handle", "rank")),
    "mart_posts_per_month": TableChecks(
        not_null=("handle", "year_month", "publicacoes")
    ),
    "mart_top_tags": TableChecks(not_null=("handle", "tag")),
}

CHECK_RUNS = TableSpec(
    "audit",
    "check_runs",
    "checked_at timestamp_ntz, failed_checks bigint, failed boolean",
    key=("checked_at",),
)


def get_model_layer(model_name: str) -> str:
    """Return the layer in which a model is published."""
    return VIEW_LAYERS.get(model_name, "mart")


def creators_posts(creators: DataFrame, posts: DataFrame) -> DataFrame:
    """Build the intermediate model from the given raw creators and posts, without salting or publishing."""
    sql = posts.sparkSession.sql
    staging_views = {
        "stg_creators": sql(STG_CREATORS, creators=creators),
        "stg_posts": sql(STG_POSTS, posts=posts),
    }
    return sql(INT_CREATORS_POSTS, salts=1, **staging_views)


def publish_staging(lake: Lake) -> dict[str, DataFrame]:
    """Publish the staging views over the raw layer's catalog tables."""
    sources = {source: lake.name("raw", source) for source in ("creators", "posts")}
    queries = {"stg_creators": STG_CREATORS, "stg_posts": STG_POSTS}
    return {
        view: lake.publish_view("staging", view, query.format(**sources))
        for view, query in queries.items()
    }


def publish_views(lake: Lake) -> dict[str, DataFrame]:
    """Publish the staging and intermediate views, salting the join for channels that are currently large."""
    staging_views = publish_staging(lake)
    salt_count_expr = salt_count_sql(staging_views["stg_posts"], ["channel_id"])
    query = INT_CREATORS_POSTS.format(
        salts=salt_count_expr,
        **{view: lake.name("staging", view) for view in staging_views},
    )
    return staging_views | {
        "int_creators_posts": lake.publish_view(
            "intermediate", "int_creators_posts", query
        )
    }


def build_models(
    lake: Lake, marts: Collection[str] = tuple(MARTS)
) -> dict[str, DataFrame]:
    """Publish the views, overwrite the selected marts, and return each model as read back from the lake.

    The intermediate model is materialized if the marts scan it more than once, so its join runs only once.
    """
    views = publish_views(lake)
    posts = views["int_creators_posts"]

    def write_mart(mart: str) -> DataFrame:
        return lake.overwrite("mart", mart, MARTS[mart](posts))

    with ScratchFolder(lake.spark, "creators_posts") as scratch:
        if sum(MART_READS[mart][1] for mart in marts) > 1:
            posts, _ = scratch.write(
                posts.select(
                    *sorted(set().union(*(MART_READS[mart][0] for mart in marts)))
                )
            )
        return views | run_concurrently(
            lake.spark, {mart: partial(write_mart, mart) for mart in marts}
        )


def build_model_inventory(models: dict[str, DataFrame]) -> DataFrame:
    """Return each model's layer, kind (view or table) and row count."""
    return union_all(
        df.agg(
            F.lit(model_name).alias("model"),
            F.lit(get_model_layer(model_name)).alias("layer"),
            F.lit("view" if model_name in VIEW_LAYERS else "table").alias("kind"),
            F.count("*").alias("row_count"),
        )
        for model_name, df in models.items()
    )


@dataclass(frozen=True)
class CheckRun:
    """The outcome of all model checks."""

    report: DataFrame
    failed: bool


def check_models(lake: Lake) -> CheckRun:
    """Run all data quality checks on the published models, continuing after a check fails.

    Overwrites `audit.model_checks` with the report and records the overall result in `audit.check_runs`.
    """
    reports = (
        checks.report(name, lake.read(get_model_layer(name), name))
        for name, checks in MODEL_CHECKS.items()
    )
    report = lake.overwrite("audit", "model_checks", union_all(reports).coalesce(1))
    failed_checks = sum(not check.passed for check in report.collect())
    summary_columns = {
        "checked_at": time_literal(utc_now()),
        "failed_checks": F.lit(failed_checks).cast("bigint"),
        "failed": F.lit(failed_checks > 0),
    }
    lake.table(CHECK_RUNS).upsert(
        lake.spark.range(1, numPartitions=1).withColumns(summary_columns)
    )
    return CheckRun(report, failed_checks > 0)


def _create_lake_from_inputs(spark: SparkSession, inputs: Inputs) -> Lake:
    lake = Lake.scratch(spark, "models")
    for name in ("raw_creators", "raw_posts"):
        lake.register_source("raw", RAW_TABLES[name].name, inputs, name)
    return lake


def _build_single_model(
    spark: SparkSession, inputs: Inputs, model_name: str
) -> DataFrame:
    return build_models(
        _create_lake_from_inputs(spark, inputs), marts=MARTS.keys() & {model_name}
    )[model_name]


def run_stg_creators(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish the creators staging view, which renames `title` to `channel_title`."""
    return publish_staging(_create_lake_from_inputs(spark, inputs))["stg_creators"]


def run_stg_posts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish the posts staging view, which drops rows with a null `published_at` and adds `year_month`."""
    return publish_staging(_create_lake_from_inputs(spark, inputs))["stg_posts"]


def run_int_creators_posts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish the intermediate view that joins staged posts to their creators and feeds all marts."""
    return _build_single_model(spark, inputs, "int_creators_posts")


def run_mart_top_posts_likes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write the mart of each channel's top three posts by likes, including ties."""
    return _build_single_model(spark, inputs, "mart_top_posts_likes")


def run_mart_top_posts_views(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write the mart of each channel's top three posts by views, including ties."""
    return _build_single_model(spark, inputs, "mart_top_posts_views")


def run_mart_posts_per_month(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write the mart of monthly post counts per channel, zero-filling months in which only others posted."""
    return _build_single_model(spark, inputs, "mart_posts_per_month")


def run_mart_top_tags(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write the mart of each channel's three most used tags, including ties."""
    return _build_single_model(spark, inputs, "mart_top_tags")


def run_build_model_layers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish all seven models to their layers and return an inventory with row counts."""
    return build_model_inventory(build_models(_create_lake_from_inputs(spark, inputs)))


def run_model_quality_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the models, record whether they pass their 24 data quality checks, and return each check's result."""
    lake = _create_lake_from_inputs(spark, inputs)
    build_models(lake)
    return check_models(lake).report
