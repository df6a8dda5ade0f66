"""Raw layer tables: the watchlist, plus the creators and posts maintained by the daily refresh."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.text import bare_handle
from reelmill.functions.times import time_literal
from reelmill.operators.quality import TableChecks
from reelmill.operators.upsert import MergePolicy, find_new_rows
from reelmill.session import run_concurrently
from reelmill.sources.files import PROPOSAL_RECORD_SCHEMA, parse_proposal_lines
from reelmill.sources.tables import SCHEMAS, Inputs, load
from reelmill.sources.video_site import SEEN_SCHEMA
from reelmill.storage.lake import Lake, TableSpec

WATCHLIST = TableSpec("raw", "watchlist", SCHEMAS["watchlist"], key=("handle",))
CREATORS = TableSpec(
    "raw",
    "creators",
    f"{SCHEMAS['raw_creators']}, last_seen {SEEN_SCHEMA}",
    key=("handle",),
)
POSTS = TableSpec(
    "raw",
    "posts",
    f"{SCHEMAS['raw_posts']}, first_seen {SEEN_SCHEMA}, last_seen {SEEN_SCHEMA}",
    key=("video_id",),
    lookups=("video_id", "channel_id"),
)
# Maps each input table to the raw table it is a snapshot of.
RAW_TABLES = {"watchlist": WATCHLIST, "raw_creators": CREATORS, "raw_posts": POSTS}

CREATOR_CONSTRAINTS = TableChecks(
    unique=("handle", "channel_id"), not_null=("handle", "channel_id")
)
POST_CONSTRAINTS = TableChecks(
    unique=("video_id",), not_null=("video_id", "channel_id")
)
MAX_HANDLE_LENGTH = 100
MAX_NAME_LENGTH = 255

POST_MERGE = MergePolicy(
    key="video_id",
    keep_first=("channel_id", "title", "published_at"),
    keep_last=("views", "likes", "tags", "loaded_at"),
)

# Fixed `added_at` timestamp for proposals read from a data folder, so that reruns are deterministic.
PROPOSALS_ADDED_AT = datetime(2026, 9, 4)


def create_raw_layer(lake: Lake) -> None:
    """Create the raw namespace and its tables if they do not exist."""
    tables = (lake.table(spec) for spec in RAW_TABLES.values())
    run_concurrently(lake.spark, {table.name: table.create for table in tables})


def import_tables(lake: Lake, tables: Mapping[TableSpec, DataFrame]) -> None:
    """Overwrite raw tables with externally sourced data, conformed to each table's schema."""
    write_tasks = {}
    for spec, df in tables.items():
        table = lake.table(spec)
        write_tasks[spec.name] = partial(table.overwrite, df.to(table.schema))
    run_concurrently(lake.spark, write_tasks)


def create_working_lake(spark: SparkSession, inputs: Inputs, *table_names: str) -> Lake:
    """Create a scratch lake and seed its raw layer with copies of the named input tables."""
    lake = Lake.scratch(spark, "raw")
    import_tables(
        lake, {RAW_TABLES[name]: load(spark, inputs, name) for name in table_names}
    )
    return lake


def stored_posts(lake: Lake) -> DataFrame:
    """Read the posts table without its merge metadata columns."""
    return lake.table(POSTS).read().drop("first_seen", "last_seen")


def get_active_handles(watchlist: DataFrame) -> DataFrame:
    """Return the distinct active handles in the video site's format. A null `active` counts as inactive."""
    return (
        watchlist.where("active")
        .select(bare_handle("handle").alias("handle"))
        .distinct()
    )


def create_proposals_df(
    spark: SparkSession, creators: Sequence[tuple[str, str | None]]
) -> DataFrame:
    """Create a DataFrame from manually entered (handle, name) pairs, using the parsed CSV record schema."""
    rows = [
        (line_id, handle or None, name or None)
        for line_id, (handle, name) in enumerate(creators)
    ]
    return spark.createDataFrame(rows, f"line_id bigint, {PROPOSAL_RECORD_SCHEMA}")


def is_valid_proposal() -> Column:
    """Return a predicate that requires a non-empty handle and enforces the handle and name length limits."""
    handle_length, name_length = (
        F.zeroifnull(F.length(column)) for column in ("handle", "name")
    )
    return handle_length.between(1, MAX_HANDLE_LENGTH) & (
        name_length <= MAX_NAME_LENGTH
    )


def add_to_watchlist(lake: Lake, proposals: DataFrame, added_at: datetime) -> DataFrame:
    """Insert valid proposals with new handles as active entries, and return the updated watchlist."""
    watchlist = lake.table(WATCHLIST)
    valid_proposals = proposals.where(is_valid_proposal())
    existing_rows = watchlist.read()
    defaults = {"active": F.lit(True), "added_at": time_literal(added_at)}
    new_rows = find_new_rows(
        existing_rows, valid_proposals, key="handle", order="line_id"
    ).withColumns(defaults)
    watchlist.overwrite(existing_rows.unionByName(new_rows))
    return watchlist.read()


def run_init_raw_layer(
    spark: SparkSession, inputs: Inputs, added_at: datetime = PROPOSALS_ADDED_AT
) -> DataFrame:
    """Create the raw layer, seeded with the existing watchlist, and add the creators proposed in CSV files."""
    lake = create_working_lake(spark, inputs, "watchlist")
    create_raw_layer(lake)
    return add_to_watchlist(
        lake, parse_proposal_lines(load(spark, inputs, "watchlist_lines")), added_at
    )
