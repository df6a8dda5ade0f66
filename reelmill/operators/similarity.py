"""Jaccard similarity self-join using banded MinHash LSH, with exact verification.

Sets drawn from the same vocabulary overlap by chance, and the number of such pairs is quadratic in the set count.
Each band therefore gains one MinHash value per fivefold increase in sets, which keeps false-positive candidates per
set roughly constant. The number of bands is derived from the target recall. Bands sample values from small pools
(Christiani, "Fast Locality-Sensitive Hashing Frameworks for Approximate Near Neighbor Search", 2019), so extra bands
need no extra item hashing. Sets are never collected into a single row, and bucket sizes are not capped.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.joins import lookup_join, tiled_join
from reelmill.storage.scratch import materialize, materialize_with_metrics

MISS_RATE = 0.005
# Approximate maximum similarity of unrelated sets, and how many sets at that similarity may share a bucket.
BACKGROUND_SIMILARITY = 0.2
BACKGROUND_NEIGHBOURS = 25
HASHES_PER_POOL = 64
# Number of 64-bit words in the bitmap that summarises a set.
BITMAP_WORDS = 8


def find_similar_pairs(
    members: DataFrame, threshold: Fraction, min_size: int, miss_rate: float = MISS_RATE
) -> DataFrame:
    """Return the owner pairs `a` < `b` whose sets have a Jaccard `similarity` of at least `threshold`.

    `members` has columns `owner` and `item`; owners with fewer than `min_size` distinct items are excluded.
    `shared` is the intersection size. Items are compared by their 64-bit hashes, and identical sets are
    deduplicated before comparison.

    There are no false positives. With independent bands, the false-negative rate at the threshold would be
    `miss_rate`; sharing hash pools makes it a few times higher. The rate is much lower for more similar pairs.
    """
    members = materialize(
        members.withColumn("item", F.xxhash64("item")).distinct(), "members"
    )
    owners, metrics = materialize_with_metrics(
        _group_identical_sets(members, min_size), "owners", owners=F.count("*")
    )
    band_size = math.ceil(
        math.log(
            metrics["owners"] / BACKGROUND_NEIGHBOURS + 2, 1 / BACKGROUND_SIMILARITY
        )
    )
    num_bands = math.ceil(-math.log(miss_rate) / threshold**band_size)
    bucket_entries = _assign_lsh_buckets(
        lookup_join(members, owners.where("owner = set_id"), ["owner"]),
        band_size,
        num_bands,
    )
    candidates = _filter_by_bitmap_distance(
        _find_candidate_pairs(bucket_entries, threshold), owners, threshold
    )
    return _expand_to_owner_pairs(
        materialize(_verify_candidates(candidates, members, threshold), "similar"),
        owners,
    )


def _min_overlap_ratio(threshold: Fraction) -> Fraction:
    """Return a similar pair's minimum overlap as a fraction of the smaller set; for the larger it is `threshold`."""
    return 2 * threshold / (1 + threshold)


def _meets_ratio(amount: Column, min_ratio: Fraction, total: Column) -> Column:
    return amount * min_ratio.denominator >= total * min_ratio.numerator


def _group_identical_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Return each `owner` with its set's `size` and `bitmap`, grouping identical sets by fingerprint.

    `set_id` is the smallest owner in the group, and `twins` is the number of owners in it.
    """
    fingerprint = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2))
    )
    words = (
        f"bit_xor(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0))"
        for word in range(BITMAP_WORDS)
    )
    summaries = (
        members.withColumn("bit", F.pmod(F.hash("item"), 64 * BITMAP_WORDS))
        .groupBy("owner")
        .agg(
            F.count("*").alias("size"),
            fingerprint.alias("fingerprint"),
            F.array(*map(F.expr, words)).alias("bitmap"),
        )
        .where(F.col("size") >= min_size)
    )
    unique_sets = summaries.groupBy("size", "fingerprint").agg(
        F.min("owner").alias("set_id"), F.count("*").alias("twins")
    )
    return lookup_join(summaries, unique_sets, ["size", "fingerprint"]).drop(
        "fingerprint"
    )


def _assign_lsh_buckets(items: DataFrame, band_size: int, num_bands: int) -> DataFrame:
    """Assign each set a `bucket` per band by hashing one MinHash value from each of `band_size` pools."""
    minhash_sql = ", ".join(
        f"min(hash({seed}, pool, item))" for seed in range(HASHES_PER_POOL)
    )
    signatures = (
        items.withColumn("pool", F.explode(F.lit(list(range(band_size)))))
        .groupBy("set_id", "size", "pool")
        .agg(F.expr(f"array({minhash_sql}) AS minima"))
        .groupBy("set_id", "size")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(pool, minima))).minima) AS pools"
            )
        )
    )
    band_hashes = (
        f"pools[{pool * HASHES_PER_POOL} + pmod(hash(band, {pool}), {HASHES_PER_POOL})]"
        for pool in range(band_size)
    )
    # Each signature explodes into hundreds of rows, so use more partitions than the input size suggests.
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        materialize(signatures, "signatures")
        .repartition(num_partitions, "set_id")
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .selectExpr(
            "set_id", "size", f"xxhash64(band, {', '.join(band_hashes)}) AS bucket"
        )
    )


def _find_candidate_pairs(bucket_entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair sets that share a bucket and are close enough in size to meet `threshold`, with the smaller as `a`."""
    buckets = (
        bucket_entries.groupBy("bucket")
        .agg(F.count("*").alias("sets"))
        .where("sets > 1")
    )
    collisions = materialize(
        lookup_join(bucket_entries, buckets.hint("shuffle_hash"), ["bucket"]), "buckets"
    )
    smaller, larger = (
        collisions.selectExpr("bucket", "sets", f"set_id {side}", f"size size_{side}")
        for side in "ab"
    )
    return (
        tiled_join(smaller, larger, "bucket", left_rows="sets", spread="a")
        .where("size_a < size_b OR (size_a = size_b AND a < b)")
        .where(_meets_ratio(F.col("size_a"), threshold, F.col("size_b")))
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )


def _filter_by_bitmap_distance(
    candidates: DataFrame, owners: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop candidate pairs whose bitmaps differ too much for the sets to meet `threshold`.

    Each item flips one bit, so the Hamming distance is a lower bound on the size of the symmetric difference.
    """
    for side in ("a", "b"):
        candidates = lookup_join(
            candidates,
            owners.selectExpr(f"owner {side}", f"bitmap bitmap_{side}"),
            [side],
        )
    hamming_distance = sum(
        F.expr(f"bit_count(bitmap_a[{word}] ^ bitmap_b[{word}])")
        for word in range(BITMAP_WORDS)
    )
    total_size = F.expr("size_a + size_b")
    return candidates.where(
        _meets_ratio(
            total_size - hamming_distance, _min_overlap_ratio(threshold), total_size
        )
    )


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute the exact Jaccard similarity of each candidate pair and keep the pairs that meet `threshold`."""
    items_of_a = lookup_join(candidates, members.withColumnRenamed("owner", "a"), ["a"])
    union_size = F.expr("size_a + size_b - shared")
    return (
        lookup_join(
            items_of_a,
            members.withColumnRenamed("owner", "b"),
            ["b", "item"],
            "left_semi",
        )
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.count("*").alias("shared"))
        .where(_meets_ratio(F.col("shared"), threshold, union_size))
        .select("a", "b", "shared", (F.col("shared") / union_size).alias("similarity"))
    )


def _expand_to_owner_pairs(similar_sets: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand set pairs into owner pairs, including pairs of owners with identical sets."""
    identical_sets = owners.where("owner != set_id").selectExpr(
        "set_id a", "set_id b", "size shared", "1D similarity"
    )
    set_pairs = similar_sets.unionByName(identical_sets.distinct())
    with_owner_a = lookup_join(
        set_pairs, owners.selectExpr("set_id a", "owner owner_a"), ["a"]
    )
    with_owner_a = lookup_join(
        with_owner_a, owners.selectExpr("owner b", "twins"), ["b"]
    )
    return (
        tiled_join(
            owners.selectExpr("set_id b", "owner owner_b", "twins"),
            with_owner_a,
            "b",
            "twins",
            spread="owner_b",
        )
        .where("a != b OR owner_a < owner_b")
        .selectExpr(
            "least(owner_a, owner_b) a",
            "greatest(owner_a, owner_b) b",
            "shared",
            "similarity",
        )
    )
