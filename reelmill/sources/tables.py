"""Input table schemas and loaders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Either a data directory with one `<name>.parquet` file or directory per table, or DataFrames keyed by table name.
Inputs = str | Mapping[str, DataFrame]

LINES_SCHEMA = "line_id bigint, file_name string, line string"
VIDEO_SCHEMA = (
    "video_id string, channel_id string, title string, published_at timestamp_ntz, "
    "views bigint, likes bigint, tags array<string>"
)

SCHEMAS = {
    "posts_creator": (
        "yt_user string, title string, published_at timestamp_ntz, likes bigint, views bigint, "
        "tags array<string>"
    ),
    "users_yt": "user_id string, wiki_page string",
    "post_lines": LINES_SCHEMA,
    "wiki_lines": LINES_SCHEMA,
    "wiki_responses": "response_id bigint, wiki_page string, fetched_at timestamp_ntz, body string",
    "watchlist": "handle string, name string, active boolean, added_at timestamp_ntz",
    "watchlist_lines": LINES_SCHEMA,
    "raw_creators": "handle string, channel_id string, title string, loaded_at timestamp_ntz",
    "raw_posts": f"{VIDEO_SCHEMA}, loaded_at timestamp_ntz",
    "post_readings": f"reading_id bigint, {VIDEO_SCHEMA}, read_at timestamp_ntz",
    "api_responses": (
        "response_id bigint, run_date date, endpoint string, request_key string, page_token string, "
        "fetched_at timestamp_ntz, status int, body string"
    ),
}


class MissingTableError(LookupError):
    """Raised when a required table was not provided or has not been written by an upstream job."""


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the input table `name`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files with the declared schema of table `name`, avoiding a job to infer it from the footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load(
    spark: SparkSession, inputs: Inputs, name: str, *optional_columns: str
) -> DataFrame:
    """Load one input table. Extra columns in a lake table are kept only if listed in `optional_columns`."""
    if not isinstance(inputs, Mapping):
        return read_table(spark, table_path(inputs, name), name)
    if name not in inputs:
        raise MissingTableError(f"the input table {name} is missing")
    extra_columns = (
        column for column in optional_columns if column in inputs[name].columns
    )
    return inputs[name].select(*StructType.fromDDL(SCHEMAS[name]).names, *extra_columns)


def load_all(spark: SparkSession, inputs: Inputs, *names: str) -> list[DataFrame]:
    """Load the named input tables in the order given."""
    return [load(spark, inputs, name) for name in names]


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(0).select(*null_columns).where(F.lit(False))
