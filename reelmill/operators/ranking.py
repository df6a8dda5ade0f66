"""Select the top-k, first or last rows of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.operators.joins import lookup_join


def top_k_values(
    rows: DataFrame,
    keys: Sequence[str],
    measure: str,
    k: int,
    nulls_first: bool = False,
) -> DataFrame:
    """Return each group's distinct `measure` values that rank in the top `k`, descending, with their `rank`.

    These values, and all rows that outrank them, fall within the group's first `k` rows. Spark applies that
    limit map-side, so each task shuffles at most `k` rows per group regardless of group size or ties.
    """
    order = F.desc_nulls_first(measure) if nulls_first else F.desc_nulls_last(measure)
    window = Window.partitionBy(*keys).orderBy(order)
    return (
        rows.select(*keys, measure)
        .withColumns(
            {"_place": F.row_number().over(window), "rank": F.rank().over(window)}
        )
        .where((F.col("_place") <= k) & (F.col("_place") == F.col("rank")))
        .drop("_place")
    )


def top_k_with_ties(
    rows: DataFrame,
    keys: Sequence[str],
    measure: str,
    k: int,
    nulls_first: bool = False,
) -> DataFrame:
    """Return each group's rows that rank in the top `k` by `measure`, with their `rank` (1, 1, 3 for ties).

    An entire group can be tied: a channel that hides its likes has 0 on every video. A ranking window would
    shuffle all those rows to a single task, so the top values are computed first and joined back to the rows.
    """
    return lookup_join(
        rows, top_k_values(rows, keys, measure, k, nulls_first), [*keys, measure]
    )


def first_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    row_number_col: str = "place",
) -> DataFrame:
    """Return each group's first `k` rows by `order`, numbered from 1 in `row_number_col`.

    Spark applies the limit map-side, before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(row_number_col, row_number).where(F.col(row_number_col) <= k)


def last_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Return each group's row with the greatest `order`, using map-side aggregation to reduce the shuffle."""
    non_key_values = F.struct(
        *(column for column in rows.columns if column not in keys)
    )
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(non_key_values, order).alias("_last"))
        .select(*keys, "_last.*")
    )
