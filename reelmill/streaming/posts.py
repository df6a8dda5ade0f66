"""Streaming jobs that ingest and aggregate exported posts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.functions.times import month_label, month_number
from reelmill.functions.totals import total
from reelmill.operators.joins import lookup_join
from reelmill.sources.files import parse_post_lines
from reelmill.sources.tables import SCHEMAS, Inputs, load, load_all
from reelmill.storage import folders
from reelmill.storage.lake import Lake, TableSpec
from reelmill.streaming.landing import replay
from reelmill.streaming.sinks import for_each_batch, start

APPENDED_POSTS = "appended_posts"
APPENDED_COLUMNS = (
    f"{SCHEMAS['posts_creator']}, corrupt_record string, file_name string"
)

MONTHLY_POSTS = TableSpec(
    "analysis",
    "live_posts_per_month",
    "user_id string, mes string, publicacoes bigint, views bigint",
    key=("user_id", "mes"),
)


def _get_append_folder(lake: Lake) -> str:
    folder = f"{lake.root}/export/{APPENDED_POSTS}"
    folders.make_folder(lake.spark, folder)
    return folder


def append_posts(
    lake: Lake, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Parse and append a stream of export lines. The file sink's metadata log ensures exactly-once writes."""
    writer = parse_post_lines(lines, "file_name").writeStream.format("parquet")
    return start(
        lake, APPENDED_POSTS, writer.option("path", _get_append_folder(lake)), every
    )


def appended_posts(lake: Lake) -> DataFrame:
    """Read all batches committed by `append_posts`."""
    return lake.spark.read.schema(APPENDED_COLUMNS).parquet(_get_append_folder(lake))


def compute_file_stats(posts: DataFrame) -> DataFrame:
    """Compute the post count, corrupt line count, total views and latest publication time per file."""
    return posts.groupBy("file_name").agg(
        F.count_if(F.isnull("corrupt_record")).alias("posts"),
        F.count("corrupt_record").alias("corrupt_lines"),
        total("views").alias("views"),
        F.max("published_at").alias("last_published_at"),
    )


def count_monthly_posts(
    lake: Lake,
    posts: DataFrame,
    users: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain monthly post and view counts per known creator. A user ID listed k times counts each post k times.

    Posts are pre-aggregated and only updated aggregates are joined to users, avoiding join skew from hot keys.
    `users` defaults to the lake's user table.
    """
    users = lake.read("export", "users_yt") if users is None else users
    grouped_posts = posts.where("yt_user IS NOT NULL").groupBy(
        F.col("yt_user").alias("user_id"), month_number("published_at").alias("month")
    )
    user_row_counts = users.groupBy("user_id").agg(F.count("*").alias("listings"))
    table = lake.table(MONTHLY_POSTS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        weighted_totals = lookup_join(batch_df, user_row_counts, ["user_id"]).select(
            "user_id",
            month_label(F.col("month")).alias("mes"),
            (F.col("posts") * F.col("listings")).alias("publicacoes"),
            (F.col("views") * F.col("listings")).alias("views"),
        )
        table.upsert(weighted_totals)

    monthly_totals = grouped_posts.agg(
        F.count("*").alias("posts"), total("views").alias("views")
    )
    return for_each_batch(
        lake, MONTHLY_POSTS.name, monthly_totals, process_batch, every
    )


def run_stream_ingest_posts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Replay export lines into a post table across restarts and return per-file statistics."""
    lake = Lake.scratch(spark, "stream")
    replay(lake, load(spark, inputs, "post_lines"), append_posts)
    return compute_file_stats(appended_posts(lake))


def run_stream_posts_per_month(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Replay all posts across restarts and return the resulting monthly post and view counts."""
    lake = Lake.scratch(spark, "stream")
    posts, users = load_all(spark, inputs, "posts_creator", "users_yt")
    replay(lake, posts, partial(count_monthly_posts, users=users))
    return lake.table(MONTHLY_POSTS).read()
