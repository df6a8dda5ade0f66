"""Gap-filled monthly time series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.times import month_number_of


@dataclass(frozen=True)
class PublicationRange:
    """The earliest and latest publication timestamps of a set of posts; both None if no post has a timestamp."""

    earliest: datetime | None
    latest: datetime | None

    @classmethod
    def of(cls, posts: DataFrame) -> PublicationRange:
        """Compute the bounds in one scan of `published_at` so that later query plans can use them as literals."""
        return cls(*posts.agg(F.min("published_at"), F.max("published_at")).first())

    @property
    def months(self) -> range:
        """The month numbers of all calendar months in the range, inclusive."""
        if self.latest is None:
            return range(0)
        return range(month_number_of(self.earliest), month_number_of(self.latest) + 1)

    @property
    def first_month(self) -> Column:
        return F.lit(self.months[0] if self.months else None).cast("int")

    @property
    def last_month(self) -> Column:
        return F.lit(self.months[-1] if self.months else None).cast("int")


def collect_monthly_series(
    monthly_rows: DataFrame, keys: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group with its `first_month` and `series`, a map from month to amounts.

    `monthly_rows` has at most one row per group and `month`, so the number of months bounds the map size. Rows
    are repartitioned before aggregating because map-side aggregation would not reduce the shuffle size.
    """
    series = F.map_from_entries(
        F.collect_list(F.struct("month", F.struct(*amount_cols)))
    )
    groups = monthly_rows.where("month IS NOT NULL").repartition(*keys).groupBy(*keys)
    return groups.agg(F.min("month").alias("first_month"), series.alias("series"))


def explode_monthly_series(monthly_series: DataFrame, calendar: Column) -> DataFrame:
    """Explode each series into one row per `month` in the `calendar` array, filling missing amounts with 0.

    Gaps are filled after all shuffles, which avoids a join to a grid of every group and month.
    """
    amount_cols = monthly_series.schema["series"].dataType.valueType.names
    month_amounts = F.try_element_at("series", F.col("month"))
    return (
        monthly_series.withColumn("_calendar", calendar)
        .withColumn("month", F.explode("_calendar"))
        .withColumns({name: F.zeroifnull(month_amounts[name]) for name in amount_cols})
        .drop("series", "_calendar")
    )
