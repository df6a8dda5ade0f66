"""Running totals, exact medians and full rankings for groups too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.operators.joins import lookup_join, salted_lookup_join

BANDS_PER_DOUBLING = 128
CHUNK_ROWS = 4_096


def with_chunk_ids(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a `chunk` ID that increases with the unique sort key `order`, with at most `CHUNK_ROWS` rows per chunk.

    Chunks are balanced regardless of the value distribution. Their boundaries are sampled and therefore
    nondeterministic, so the result must be materialized before it is used more than once.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_rows.withColumn(
        "chunk", F.expr(f"monotonically_increasing_id() div {CHUNK_ROWS}")
    )


def value_bucket(value: Column) -> Column:
    """Map a count to an order-preserving log-scale bucket.

    Each bucket is about 0.5% wide, and roughly 16,000 buckets cover all 64-bit integers.
    """
    as_double = value.cast("double")
    return (
        F.signum(as_double) * F.log2(F.abs(as_double) + 1) * BANDS_PER_DOUBLING
    ).cast("int")


def _sum_preceding(
    amount: str, keys: Sequence[str], order: Sequence[Column | str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(amount).over(preceding_window))


def _chunk_totals(chunked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each chunk's `_subtotal`, the sum of preceding chunks (`_offset`) and the group total (`overall`)."""
    subtotals = chunked.groupBy(*keys, "_chunk").agg(
        F.sum("_amount").alias("_subtotal")
    )
    group_total = F.sum("_subtotal").over(Window.partitionBy(*keys))
    return subtotals.withColumns(
        {
            "_offset": _sum_preceding("_subtotal", keys, ["_chunk"]),
            "overall": group_total,
        }
    )


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add `before`, the sum of `amount` over the preceding rows of the group.

    Rows are ordered by `chunk`, then `order`. Chunks are summed independently, so the group-wide window
    processes only one subtotal per chunk. Neither the keys nor the chunk may be null.
    """
    chunked = rows.withColumns({"_chunk": chunk, "_amount": amount})
    chunk_keys = [*keys, "_chunk"]
    return (
        chunked.withColumn("_within", _sum_preceding("_amount", chunk_keys, order))
        .join(_chunk_totals(chunked, keys), chunk_keys)
        .select(*rows.columns, F.expr("_offset + _within AS before"))
    )


def exact_median(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the `median` and count (`observations`) of the non-null integers in `value_col` for each group.

    The built-in median collects all of a group's values in one buffer. This version first counts rows per
    bucket to locate the median bucket, then counts rows per value within that bucket only.
    """
    chunk_keys = [*keys, "_chunk"]
    contains_median = F.expr(
        "overall BETWEEN 2 * _offset AND 2 * (_offset + _subtotal)"
    )
    bucketed = rows.where(F.isnotnull(value_col)).select(
        *keys, value_col, value_bucket(F.col(value_col)).alias("_chunk")
    )
    median_buckets = _chunk_totals(
        bucketed.withColumn("_amount", F.lit(1)), keys
    ).where(contains_median)
    return (
        salted_lookup_join(bucketed, median_buckets, chunk_keys)
        .groupBy(*chunk_keys, "_offset", "overall", value_col)
        .agg(F.count("*").alias("_subtotal"))
        .withColumn(
            "_offset",
            F.col("_offset") + _sum_preceding("_subtotal", chunk_keys, [value_col]),
        )
        .where(contains_median)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"), F.max("overall").alias("observations"))
    )


def distributed_rank(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add each row's `rank` within its group by the non-null integer `value_col`, descending (1, 1, 3 for ties).

    With no keys, the whole table is ranked, but only the bucket subtotals are shuffled to a single task.
    """
    counts = rows.groupBy(*keys, value_col).count()
    cumulative = running_total(
        counts,
        keys,
        -value_bucket(F.col(value_col)),
        [F.desc(value_col)],
        F.col("count"),
    )
    return lookup_join(
        rows,
        cumulative.select(*keys, value_col, (F.col("before") + 1).alias("rank")),
        [*keys, value_col],
    )
