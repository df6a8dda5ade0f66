"""Helpers for starting streaming queries that write to the lake.

These queries use no watermarks, so late data is never dropped. Spark may redeliver a batch after a failure,
so sinks upsert complete rows by key to stay idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelmill.storage.lake import Lake, TableSpec


def start(
    lake: Lake, name: str, writer: DataStreamWriter, every: str | None = None
) -> StreamingQuery:
    """Start the stream `name`, or resume it from its checkpoint.

    `every` is the trigger interval, such as "5 minutes". If omitted, the query processes available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{lake.stream_folder(name)}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def for_each_batch(
    lake: Lake,
    name: str,
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch's new or updated rows and its batch ID."""
    return start(
        lake,
        name,
        df.writeStream.outputMode("update").foreachBatch(process_batch),
        every,
    )


def upsert_stream(
    lake: Lake, spec: TableSpec, df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table, writing only the groups updated by each micro-batch."""
    table = lake.table(spec)
    return for_each_batch(
        lake, spec.name, df, lambda batch_df, _: table.upsert(batch_df), every
    )
