"""Readers and parsers for JSON Lines export files and watchlist CSV files.

Reading and parsing are separate steps, so the same parsers work on files, tables of raw lines and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.json_text import parse_json_document
from reelmill.functions.text import has_text
from reelmill.functions.times import from_epoch_seconds

PAGE_RECORD_SCHEMA = "struct<wiki_page:string>"
# Numeric fields are read as strings because exports may or may not quote them.
POST_RECORD_SCHEMA = (
    "struct<yt_user:string, title:string, published_at:string, likes:string, views:string, "
    "tags:array<string>>"
)
PROPOSAL_RECORD_SCHEMA = "handle string, name string"
PROPOSAL_HEADER = "handle,name"

LARGE_GZIP_BYTES = 64 * 1024 * 1024


def write_gzip_lines(lines: DataFrame, output_dir: str) -> str:
    """Write the `line` column as gzipped text to the new directory `output_dir` and return its path."""
    lines.select("line").write.text(output_dir, compression="gzip")
    return output_dir


def read_json_lines(
    spark: SparkSession, path: str, large_gzip_bytes: int = LARGE_GZIP_BYTES
) -> DataFrame:
    """Read plain or gzipped JSON Lines files into a `line` column.

    Gzip is not splittable, so each file is decompressed by a single task. If any exceeds `large_gzip_bytes`,
    the lines are rebalanced across the cluster before the far more expensive parsing and writing.
    """
    lines = spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")
    gzip_files = (
        spark.read.format("binaryFile")
        .load(path, pathGlobFilter="*.gz")
        .select("length")
    )
    return (
        lines
        if gzip_files.where(F.col("length") > large_gzip_bytes).isEmpty()
        else lines.hint("rebalance")
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files into a `line` column, with a `line_id` that sorts by file path, then position in the file."""
    line_id = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return spark.read.text(path).select(
        line_id.alias("line_id"), F.col("value").alias("line")
    )


def _parse_json_records(lines: DataFrame, schema: str) -> DataFrame:
    """Parse non-blank lines into `record`; lines that are not JSON objects go to `corrupt_record`."""
    return (
        lines.where(has_text("line"))
        .withColumn(
            "record", F.explode_outer(parse_json_document(F.col("line"), schema))
        )
        .withColumn("corrupt_record", F.when(F.isnull("record"), F.col("line")))
    )


def parse_page_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line of the page list into `wiki_page` and `corrupt_record`."""
    return _parse_json_records(lines, PAGE_RECORD_SCHEMA).select(
        "record.wiki_page", "corrupt_record"
    )


def parse_post_lines(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse each non-blank line into a typed post, keeping `passthrough_columns` from the input.

    A field with a value of the wrong type becomes null without affecting the other fields.
    """
    return _parse_json_records(lines, POST_RECORD_SCHEMA).select(
        "record.yt_user",
        "record.title",
        from_epoch_seconds(F.col("record.published_at")).alias("published_at"),
        F.col("record.likes").try_cast("bigint").alias("likes"),
        F.col("record.views").try_cast("bigint").alias("views"),
        "record.tags",
        "corrupt_record",
        *passthrough_columns,
    )


def parse_proposal_lines(lines: DataFrame) -> DataFrame:
    """Return `line_id`, `handle` and `name` for each CSV record; empty and missing fields are null."""
    record = F.from_csv("line", PROPOSAL_RECORD_SCHEMA, {"escape": '"'})
    data_lines = lines.where(has_text("line") & (F.col("line") != PROPOSAL_HEADER))
    return data_lines.select("line_id", F.inline(F.array(record)))
