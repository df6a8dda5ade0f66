"""Parser for raw encyclopedia API responses, stored as one row per response with a string body."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.json_text import parse_json_document
from reelmill.operators.ranking import last_row_per_group

# `error` is a variant so that the key is detected regardless of its value, including JSON null.
PAGE_BODY_SCHEMA = "struct<error:variant, parse:struct<text:struct<`*`:string>>>"


def parse_latest_pages(
    responses: DataFrame, **extractors: Callable[[Column], Column]
) -> DataFrame:
    """Return `has_html` and one column per HTML extractor for the latest response of each `wiki_page`.

    A response has no HTML if its body is missing, malformed or reports an error. The `extractors` run
    before the shuffle, so the HTML itself is never shuffled.
    """
    parsed = responses.withColumn(
        "answer", F.explode_outer(parse_json_document(F.col("body"), PAGE_BODY_SCHEMA))
    )
    html = F.when(F.isnull("answer.error"), F.col("answer.parse.text").getField("*"))
    extracted = parsed.select(
        "wiki_page",
        F.struct("fetched_at", "response_id").alias("seen"),
        html.isNotNull().alias("has_html"),
        *(extract(html).alias(name) for name, extract in extractors.items()),
    )
    return last_row_per_group(extracted, ["wiki_page"], "seen").drop("seen")
