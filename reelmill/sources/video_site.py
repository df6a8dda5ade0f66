"""Parsers for raw video site API responses, stored as one row per response with a string body.

Only successful responses (status 200 with a valid JSON body) are read. Every parsed row has a `seen` sort key
of run date, fetch time, response ID and item number. Parsing needs no shuffle and keeps duplicate deliveries,
which don't affect first or last values; jobs that count items should apply `deduplicate_deliveries`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.json_text import (
    parse_json_document,
    extract_json_objects,
    extract_json_string,
)
from reelmill.functions.times import from_iso_time

# Videos published before this cutoff are not loaded. It is compared with publishedAt as a string.
PUBLISHED_SINCE = "2026-01-01T00:00:00Z"

# The item fields to parse for each endpoint.
ITEM_SCHEMAS = {
    "channel": "id:string, snippet:struct<title:string, description:string>",
    "uploads": "contentDetails:struct<relatedPlaylists:struct<uploads:string>>",
    "playlist": (
        "snippet:struct<publishedAt:string, channelId:string, title:string, "
        "resourceId:struct<videoId:string>>"
    ),
    "stats": (
        "id:string, snippet:struct<tags:array<string>>, statistics:struct<viewCount:string, likeCount:string>"
    ),
}

SEEN_SCHEMA = "struct<day:date, time:timestamp_ntz, id:bigint, item:int>"


def seen(day: Column, timestamp: Column, row_id: Column, item_no: Column) -> Column:
    """Build an observation's sort key (`SEEN_SCHEMA`). It is derived from the data, so replays are deterministic."""
    return F.struct(
        day.alias("day"),
        timestamp.alias("time"),
        row_id.alias("id"),
        item_no.alias("item"),
    ).alias("seen")


def deduplicate_deliveries(items: DataFrame) -> DataFrame:
    """Deduplicate items from redelivered responses. Only parsed fields are shuffled, not response bodies."""
    return items.dropDuplicates(["response_id", "item_no"])


def answers(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return the successful responses for `endpoint`, with the body parsed into `items` and `nextPageToken`.

    Items that are not JSON objects become null, so the other items keep their positions.
    """
    item_schema = f"struct<{ITEM_SCHEMAS[endpoint]}>"

    def parse_per_item(raw_json: Column) -> Column:
        token = extract_json_string(raw_json, "nextPageToken")
        return F.struct(
            token.alias("nextPageToken"),
            extract_json_objects(raw_json, "items", item_schema).alias("items"),
        )

    body = parse_json_document(
        F.col("body"),
        f"struct<nextPageToken:string, items:array<{item_schema}>>",
        parse_per_item,
    )
    successful = responses.where(
        (F.col("endpoint") == endpoint) & (F.col("status") == 200)
    )
    return successful.select(
        "response_id",
        "run_date",
        "request_key",
        "page_token",
        "fetched_at",
        F.inline(body),
    )


def _build_seen_key(item_no: Column) -> Column:
    return seen(F.col("run_date"), F.col("fetched_at"), F.col("response_id"), item_no)


def _explode_items(responses: DataFrame, endpoint: str) -> DataFrame:
    exploded = answers(responses, endpoint).select(
        "*", F.posexplode("items").alias("index", "item")
    )
    return exploded.withColumn("item_no", F.col("index") + 1)


def parse_channel_responses(responses: DataFrame) -> DataFrame:
    """Extract the first channel from each channel response; `channel_id` is null if there is none."""
    item = F.get("items", 0)
    return answers(responses, "channel").select(
        "run_date",
        F.col("request_key").alias("handle"),
        item["id"].alias("channel_id"),
        item["snippet"]["title"].alias("title"),
        F.coalesce(item["snippet"]["description"], F.lit("")).alias("description"),
        _build_seen_key(F.lit(1)),
    )


def parse_uploads_responses(responses: DataFrame) -> DataFrame:
    """Extract the uploads playlist from each uploads response; `playlist_id` is null if there is none."""
    return answers(responses, "uploads").select(
        "run_date",
        F.col("request_key").alias("channel_id"),
        F.get("items", 0)["contentDetails"]["relatedPlaylists"]["uploads"].alias(
            "playlist_id"
        ),
        _build_seen_key(F.lit(1)),
    )


def parse_playlist_pages(
    responses: DataFrame, since: str = PUBLISHED_SINCE
) -> DataFrame:
    """Return one row per playlist response; `videos` holds the snippets published at or after `since`, in order."""
    videos = F.filter("items.snippet", lambda snippet: snippet["publishedAt"] >= since)
    return answers(responses, "playlist").select(
        "run_date",
        F.col("request_key").alias("playlist_id"),
        "fetched_at",
        "response_id",
        videos.alias("videos"),
    )


def parse_listed_videos(
    responses: DataFrame, since: str | None = PUBLISHED_SINCE
) -> DataFrame:
    """Return playlist items published at or after `since`. Pass None for all items, including undated ones."""
    items = _explode_items(responses, "playlist")
    published_at = F.col("item.snippet.publishedAt")
    return (items if since is None else items.where(published_at >= since)).select(
        "response_id",
        "item_no",
        "run_date",
        F.col("request_key").alias("playlist_id"),
        F.col("item.snippet.resourceId.videoId").alias("video_id"),
        F.col("item.snippet.channelId").alias("channel_id"),
        "item.snippet.title",
        from_iso_time(published_at).alias("published_at"),
        _build_seen_key(F.col("item_no")),
    )


def parse_video_stats(responses: DataFrame) -> DataFrame:
    """Return one row per statistics item. Hidden or invalid counts default to 0, missing tags to an empty array."""
    return _explode_items(responses, "stats").select(
        "response_id",
        "item_no",
        "run_date",
        F.col("item.id").alias("video_id"),
        F.zeroifnull(F.col("item.statistics.viewCount").try_cast("bigint")).alias(
            "views"
        ),
        F.zeroifnull(F.col("item.statistics.likeCount").try_cast("bigint")).alias(
            "likes"
        ),
        F.coalesce("item.snippet.tags", F.array()).alias("tags"),
        _build_seen_key(F.col("item_no")),
    )


class ParsedResponses(NamedTuple):
    """Parsed data from the four endpoints needed to load posts."""

    channels: DataFrame
    uploads: DataFrame
    listings: DataFrame
    stats: DataFrame

    @classmethod
    def parse(
        cls, responses: DataFrame, since: str = PUBLISHED_SINCE
    ) -> ParsedResponses:
        """Parse raw responses, keeping only listed videos with both IDs and a valid publish timestamp."""
        listings = parse_listed_videos(responses, since).dropna(
            subset=["video_id", "channel_id", "published_at"]
        )
        return cls(
            parse_channel_responses(responses).drop("title", "description"),
            parse_uploads_responses(responses),
            listings.drop("response_id", "item_no"),
            parse_video_stats(responses).drop("response_id", "item_no"),
        )

    def where(self, condition: Column) -> ParsedResponses:
        """Filter all four DataFrames by `condition`."""
        return ParsedResponses(*(df.where(condition) for df in self))
