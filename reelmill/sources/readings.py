"""Video readings: snapshots of each video's cumulative counters and metadata as of `read_at`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.ranking import last_row_per_group
from reelmill.sources.video_site import seen

REQUIRED_COLUMNS = ["video_id", "channel_id"]


def get_valid_readings(readings: DataFrame) -> DataFrame:
    """Return readings that have both IDs, adding the `seen` sort key (read time, then arrival order).

    Duplicate deliveries are kept because they don't affect first or last values.
    """
    sort_key = seen(
        F.to_date("read_at"), F.col("read_at"), F.col("reading_id"), F.lit(0)
    )
    return readings.where(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)
    ).select("*", sort_key)


def get_latest_per_day(valid_readings: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the latest reading per video and `read_day`.

    The result has at most one row per video per day, so window partitions by video stay small.
    """
    dated_readings = valid_readings.select(
        "video_id", F.col("seen.day").alias("read_day"), *columns, "seen"
    )
    return last_row_per_group(dated_readings, ["video_id", "read_day"], "seen").drop(
        "seen"
    )
