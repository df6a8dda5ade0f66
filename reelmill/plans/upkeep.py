"""Raw layer maintenance: creator deactivation, archiving, string length checks and file format migration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.text import bare_handle
from reelmill.operators.joins import lookup_join, union_all
from reelmill.operators.quality import QualityError
from reelmill.operators.ranking import first_k_per_group, last_row_per_group
from reelmill.plans.daily import union_marts
from reelmill.plans.models import build_models
from reelmill.plans.raw_layer import (
    CREATORS,
    POSTS,
    WATCHLIST,
    get_active_handles,
    create_working_lake,
)
from reelmill.plans.refresh import refresh_creators, refresh_posts
from reelmill.session import run_concurrently
from reelmill.sources.tables import Inputs, load, load_all
from reelmill.sources.video_site import parse_channel_responses
from reelmill.storage import catalog
from reelmill.storage.lake import Lake, TableSpec
from reelmill.storage.scratch import materialize_with_metrics

# A handle is considered missing once the API returns no channel for it in this many consecutive runs.
EMPTY_RESPONSE_THRESHOLD = 2

ARCHIVED_CREATORS = TableSpec(
    "archive", "creators", CREATORS.columns, key=("handle", "channel_id")
)
ARCHIVED_POSTS = TableSpec("archive", "posts", POSTS.columns, POSTS.key)

# Each table's key column and the declared maximum lengths of its string columns, in code points.
TEXT_LIMITS = {
    "raw_creators": ("handle", {"handle": 100, "channel_id": 100, "title": 255}),
    "raw_posts": ("video_id", {"video_id": 100, "channel_id": 100}),
}
STORED_TABLES = ("posts_creator", "users_yt", "watchlist", "raw_creators", "raw_posts")


def find_missing_handles(responses: DataFrame) -> DataFrame:
    """Return handles with no channel in their last `EMPTY_RESPONSE_THRESHOLD` runs, ignoring runs with no response."""
    channels = parse_channel_responses(responses).select(
        "handle", "run_date", "channel_id", "seen"
    )
    latest_per_run = last_row_per_group(channels, ["handle", "run_date"], "seen")
    recent_runs = first_k_per_group(
        latest_per_run, ["handle"], [F.desc("run_date")], EMPTY_RESPONSE_THRESHOLD
    )
    empty_counts = recent_runs.where("channel_id IS NULL").groupBy("handle").count()
    return empty_counts.where(F.col("count") == EMPTY_RESPONSE_THRESHOLD).select(
        "handle"
    )


def update_creator_status(
    lake: Lake,
    responses: DataFrame | None = None,
    off: Sequence[str] = (),
    on: Sequence[str] = (),
) -> DataFrame:
    """Deactivate creators that `responses` show to be missing and return the watchlist. No rows are deleted.

    Handles in `off` and `on` are manual overrides that take precedence over responses; leading @ signs are ignored.
    """
    overrides = [{handle.lstrip("@") for handle in handles} for handles in (off, on)]
    if conflicts := overrides[0] & overrides[1]:
        raise ValueError(
            f"can't switch both off and on: {', '.join(sorted(conflicts))}"
        )
    watchlist = lake.table(WATCHLIST)
    df = watchlist.read().withColumn("bare", bare_handle("handle"))
    is_active = F.when(F.col("bare").isin(overrides[0]), False).when(
        F.col("bare").isin(overrides[1]), True
    )
    if responses is not None:
        df = lookup_join(
            df,
            find_missing_handles(responses).selectExpr(
                "handle AS bare", "true AS gone"
            ),
            ["bare"],
            "left",
        )
        is_active = is_active.when(F.col("active") & F.col("gone"), False)
    watchlist.overwrite(df.withColumn("active", is_active.otherwise(F.col("active"))))
    return watchlist.read()


def archive_unfollowed(lake: Lake, watchlist: DataFrame) -> DataFrame:
    """Archive creators with no active watchlist entry, along with their posts, and rebuild the marts.

    Rows are archived before they are deleted, and creators are deleted last, so after an interruption
    the next run finds the same creators and completes the move. Returns the creators archived by this run.
    """
    creators = lake.table(CREATORS)
    posts = lake.table(POSTS)
    unfollowed, metrics = materialize_with_metrics(
        creators.read().join(get_active_handles(watchlist), "handle", "left_anti"),
        "leaving",
        creators=F.count("*"),
    )
    if metrics["creators"]:
        channel_ids = unfollowed.select("channel_id").distinct()
        lake.table(ARCHIVED_CREATORS).upsert(unfollowed)
        lake.table(ARCHIVED_POSTS).upsert(posts.matching(channel_ids))
        posts.overwrite(
            lookup_join(posts.read(), channel_ids, ["channel_id"], "left_anti")
        )
        creators.overwrite(creators.read().join(unfollowed, "handle", "left_anti"))
    run_concurrently(
        lake.spark, {table.name: table.create for table in (creators, posts)}
    )
    build_models(lake)
    return unfollowed.drop("last_seen")


def build_archive_report(lake: Lake) -> DataFrame:
    """Return each creator's archive status and counts of live posts, archived posts and mart rows."""
    count_sources = {
        "live_posts": (lake.table(POSTS).read(), "channel_id"),
        "archived_posts": (lake.table(ARCHIVED_POSTS).read(), "channel_id"),
        "mart_rows": (union_marts(lake), "handle"),
    }
    report = union_all(
        lake.table(spec).read().withColumn("archived", F.lit(spec == ARCHIVED_CREATORS))
        for spec in (CREATORS, ARCHIVED_CREATORS)
    )
    for name, (df, join_key) in count_sources.items():
        report = report.join(
            df.groupBy(join_key).agg(F.count("*").alias(name)), join_key, "left"
        )
    return report.select("handle", "archived", *count_sources).fillna(
        0, list(count_sources)
    )


def check_lengths(lake: Lake, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return length statistics (`checked`, `longest`, `too_long`) for each column in `TEXT_LIMITS`.

    Overwrites `audit.over_long_values` with the values that exceed their limit. The source tables are unchanged.
    """
    summaries, violations = [], []
    for name, (key, limits) in TEXT_LIMITS.items():
        table_name_col = F.lit(name).alias("table_name")
        value_exprs = (
            f"struct('{column}' column_name, {column} value, {limits[column]} max_length)"
            for column in limits
        )
        unpivoted = tables[name].select(
            table_name_col,
            F.col(key).alias("row_key"),
            F.inline(F.array(*map(F.expr, value_exprs))),
        )
        violations.append(
            unpivoted.withColumn("length", F.length("value")).where(
                "length > max_length"
            )
        )
        agg_exprs = (
            f"struct('{column}' column_name, {limit} max_length, count({column}) checked, "
            f"max(length({column})) longest, count_if(length({column}) > {limit}) too_long)"
            for column, limit in limits.items()
        )
        summaries.append(
            tables[name]
            .agg(F.array(*map(F.expr, agg_exprs)).alias("all"))
            .select(table_name_col, F.inline("all"))
        )
    lake.overwrite("audit", "over_long_values", union_all(violations))
    return union_all(summaries)


def publish_copy(lake: Lake, name: str, rows: DataFrame, file_format: str) -> DataFrame:
    """Overwrite the managed table `published.<name>` with `rows` in `file_format` and return the written table.

    Raises `QualityError` if the round trip changed the schema or the data. Data is compared by row count
    and sums of per-row SHA-256 digests, which avoids shuffling the rows.
    """
    table_name = lake.name("published", name)
    catalog.save_managed(rows, table_name, file_format)
    published = lake.spark.table(table_name)
    if published.dtypes != rows.dtypes:
        raise QualityError(
            f"{table_name} has the columns {published.dtypes} in place of {rows.dtypes}"
        )
    if _compute_checksum(published) != _compute_checksum(rows):
        raise QualityError(f"{table_name} has other rows than its source")
    return published


def _compute_checksum(rows: DataFrame) -> tuple:
    row_json = F.to_json(
        F.struct("*"), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    digest_sums = (
        f"sum(CAST(conv(substring(digest, {start}, 16), 16, 10) AS decimal(28)))"
        for start in (1, 17)
    )
    return tuple(
        rows.select(F.sha2(row_json, 256).alias("digest"))
        .selectExpr("count(*)", *digest_sums)
        .first()
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return `row_count`, `null_count` and exact `distinct_count` for each column, even if the table is empty."""
    agg_exprs = (
        f"struct('{name}' column_name, count(*) row_count, count_if({name} IS NULL) null_count, "
        f"count(DISTINCT {name}) distinct_count)"
        for name in rows.columns
    )
    return rows.agg(F.array(*map(F.expr, agg_exprs)).alias("all")).select(
        F.inline("all")
    )


def publish_copies(
    lake: Lake, tables: Mapping[str, DataFrame], file_format: str
) -> DataFrame:
    """Run `publish_copy` for each table and return the column profiles with the format recorded in the catalog."""
    steps = {
        name: partial(publish_copy, lake, name, df, file_format)
        for name, df in tables.items()
    }
    profiles = (
        profile_columns(published).withColumns(
            {
                "table_name": F.lit(name),
                "format": F.lit(
                    catalog.get_table_format(lake.spark, lake.name("published", name))
                ),
            }
        )
        for name, published in run_concurrently(lake.spark, steps).items()
    )
    count_columns = "row_count", "null_count", "distinct_count"
    return union_all(profiles).select(
        "table_name", "column_name", "format", *count_columns
    )


def run_switch_off_creators(
    spark: SparkSession, inputs: Inputs, off: Sequence[str] = (), on: Sequence[str] = ()
) -> DataFrame:
    """Deactivate creators whose handles no longer resolve to a channel, in a working copy of the watchlist."""
    return update_creator_status(
        create_working_lake(spark, inputs, "watchlist"),
        load(spark, inputs, "api_responses"),
        off,
        on,
    )


def run_archive_unfollowed_creators(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Archive unfollowed creators in working copies of the raw tables and return a report covering all creators."""
    lake = create_working_lake(spark, inputs, "raw_creators", "raw_posts")
    archive_unfollowed(lake, load(spark, inputs, "watchlist"))
    return build_archive_report(lake)


def run_raw_length_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Refresh copies of the creator and post tables, and count the values that exceed their declared lengths."""
    lake = create_working_lake(spark, inputs, "raw_creators", "raw_posts")
    sources = load_all(spark, inputs, "watchlist", "api_responses")
    jobs = {"raw_creators": refresh_creators, "raw_posts": refresh_posts}
    return check_lengths(
        lake,
        run_concurrently(
            spark, {name: partial(job, lake, *sources) for name, job in jobs.items()}
        ),
    )


def run_migrate_table_format(
    spark: SparkSession, inputs: Inputs, file_format: str = "orc"
) -> DataFrame:
    """Publish the stored tables as managed tables in another file format, verify them, and profile their columns."""
    tables = {name: load(spark, inputs, name) for name in STORED_TABLES}
    return publish_copies(Lake.scratch(spark, "formats"), tables, file_format)
