"""Frequent itemset mining."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.totals import total
from reelmill.operators.joins import lookup_join, union_all
from reelmill.storage.scratch import materialize, materialize_with_metrics


def find_frequent_itemsets(
    baskets: DataFrame, max_size: int, min_count: int, min_share: Fraction
) -> DataFrame:
    """Return the frequent itemsets of size 2 to `max_size`, with their sorted `items`, `support` and `lift`.

    Each row of `baskets` has distinct strings in `items`. An itemset is frequent if it occurs in at least
    `min_count` baskets and in at least `min_share` of the non-empty baskets.

    Itemsets grow one item at a time, and each basket extends frequent itemsets only with items that were
    frequent with the same prefix. MLlib's FP-growth has no maximum itemset size, so it would enumerate every
    subset of a long basket that is repeated often enough.
    """
    by_items = baskets.where("size(items) > 0").groupBy(
        F.sort_array("items").alias("items")
    )
    unique_baskets = by_items.agg(F.count("*").alias("weight")).withColumn(
        "basket", F.monotonically_increasing_id()
    )
    weighted_baskets, metrics = materialize_with_metrics(
        unique_baskets, "baskets", baskets=total("weight")
    )
    min_support = max(min_count, math.ceil(min_share * metrics["baskets"]))

    def filter_by_support(occurrences: DataFrame, *keys: str) -> DataFrame:
        support_counts = occurrences.groupBy(*keys).agg(
            F.sum("weight").alias("support")
        )
        return materialize(
            support_counts.where(F.col("support") >= min_support), "frequent"
        )

    basket_items = weighted_baskets.select(
        "basket", "weight", F.explode("items").alias("item")
    )
    frequent_items = filter_by_support(basket_items, "item")
    pruned_baskets = (
        lookup_join(basket_items, frequent_items, ["item"], "left_semi")
        .groupBy("basket", "weight")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .where("size(rest) > 1")
    )
    candidates = materialize(pruned_baskets, "baskets").withColumn(
        "prefix", F.array().cast("array<string>")
    )

    itemset_dfs = []
    for _ in range(1, max_size):
        candidates = _extend_prefixes(candidates)
        itemsets = filter_by_support(
            candidates.withColumn("item", F.explode("rest")), "prefix", "item"
        )
        itemset_dfs.append(
            itemsets.select(
                F.array_append("prefix", F.col("item")).alias("items"), "support"
            )
        )
        extensions = itemsets.groupBy("prefix").agg(
            F.collect_list("item").alias("extensions")
        )
        candidates = lookup_join(candidates, extensions, ["prefix"]).withColumn(
            "rest", F.array_intersect("rest", "extensions")
        )
    return _with_lift(
        union_all(itemset_dfs), frequent_items, max(metrics["baskets"], 1)
    )


def _extend_prefixes(candidates: DataFrame) -> DataFrame:
    """Emit a row for each non-final item of `rest`, appending it to `prefix` and keeping later items in `rest`."""
    return (
        candidates.select(
            "weight", "prefix", "rest", F.posexplode("rest").alias("index", "item")
        )
        .where("index + 1 < size(rest)")
        .selectExpr(
            "weight",
            "array_append(prefix, item) AS prefix",
            "slice(rest, index + 2, size(rest)) AS rest",
        )
    )


def _with_lift(
    itemsets: DataFrame, frequent_items: DataFrame, num_baskets: int
) -> DataFrame:
    item_frequencies = frequent_items.select(
        "item", (F.col("support") / num_baskets).alias("share")
    )
    return (
        lookup_join(
            itemsets.withColumn("item", F.explode("items")), item_frequencies, ["item"]
        )
        .groupBy("items", "support")
        .agg((F.col("support") / num_baskets / F.product("share")).alias("lift"))
    )
