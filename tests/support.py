"""Helpers for building small test tables and comparing results."""

import json
import math
from datetime import date, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from reelmill.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

parse_ts = datetime.fromisoformat


def make_arrow_table(schema_ddl, rows):
    schema = pa.schema(
        (name, ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema_ddl.split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, schema, rows):
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir, tables):
    """Write every input table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema_ddl, tables.get(name, [])),
            table_path(data_dir, name),
        )
    return str(data_dir)


def query_duckdb(data_dir, query):
    """Run a DuckDB query on the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def _sort_key(row):
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def rows_of(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted deterministically by value."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def assert_rows(df, expected):
    """Collect a DataFrame and compare it with `expected` using `assert_same_rows`."""
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates. Floats use a tolerance to allow for summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert [_sort_key(row)[0] for row in actual] == [
        _sort_key(row)[0] for row in expected
    ]
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for a, b in zip(actual_row, expected_row, strict=True):
            assert (
                math.isclose(a, b, rel_tol=1e-9) if isinstance(b, float) else a == b
            ), (actual_row, expected_row)


def make_response(
    response_id, endpoint, key, *items, day=1, token=None, next_token=None, status=200
):
    """Build a video API response row for a day in September 2026, fetched `response_id` seconds into its run."""
    body = json.dumps({"nextPageToken": next_token, "items": items})
    fetched_at = datetime(2026, 9, day, 6) + timedelta(seconds=response_id)
    return (
        response_id,
        date(2026, 9, day),
        endpoint,
        key,
        token,
        fetched_at,
        status,
        body,
    )


def make_channel_item(channel_id, title="Channel"):
    return {"id": channel_id, "snippet": {"title": title}}


def make_uploads_item(playlist_id):
    return {"contentDetails": {"relatedPlaylists": {"uploads": playlist_id}}}


def playlist_item(
    video_id, channel_id="c1", title="Video", published="2026-03-01T00:00:00Z"
):
    snippet = {"publishedAt": published, "channelId": channel_id, "title": title}
    return {"snippet": {**snippet, "resourceId": {"videoId": video_id}}}


def make_stats_item(video_id, views, likes="1", tags=None):
    return {
        "id": video_id,
        "snippet": {"tags": tags},
        "statistics": {"viewCount": views, "likeCount": likes},
    }


def make_reading(reading_id, video_id, day, **overrides):
    """Build a `post_readings` row for a day in August 2026. The channel defaults to c1."""
    defaults = {
        "channel_id": "c1",
        "published_at": datetime(2026, 8, 1),
        "read_at": datetime(2026, 8, day, 6),
    }
    return {"reading_id": reading_id, "video_id": video_id, **defaults, **overrides}
