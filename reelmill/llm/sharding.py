"""Size-bounded sharding with extendible hashing (Fagin et al., 1979), using only DataFrame operations.

A bucket holds the documents that share a hash prefix. It is split on the next bit only while it exceeds the byte
limit. As the corpus grows, a document therefore either stays in its shard or moves to one split from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.totals import total
from reelmill.llm.corpus import read_documents
from reelmill.operators.joins import lookup_join
from reelmill.storage.scratch import materialize, materialize_with_metrics

SHARD_BYTES = 64 << 20
# The hash is a prefix of the MD5 of the id cast to a string, so readers in any language can reproduce it.
HASH_DIGITS = 15
HASH_BITS = 4 * HASH_DIGITS
SPARE_BITS = 2
BITS_PER_OVERFLOW_PAGE = 10

EXTENDIBLE_SHARDS_SQL = f"""
WITH entries AS (
    SELECT doc_id, coalesce(strlen(text), 0) AS n_bytes,
           ('0x' || left(md5(coalesce(doc_id::VARCHAR, text, '')), {HASH_DIGITS}))::BIGINT AS hash
    FROM documents
), buckets AS (
    SELECT depth::INT AS depth, hash >> ({HASH_BITS} - depth) AS prefix, sum(n_bytes)::BIGINT AS shard_bytes,
           list(DISTINCT hash) AS hashes
    FROM entries, range({HASH_BITS + 1}) AS depths(depth) GROUP BY ALL
), homes AS (
    SELECT * EXCLUDE (hashes) FROM buckets, unnest(hashes) AS members(hash)
    WHERE shard_bytes <= {SHARD_BYTES} OR len(hashes) = 1
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY depth) = 1
)
SELECT doc_id, n_bytes, (1::BIGINT << depth) + prefix AS shard_id, depth, prefix, shard_bytes,
       shard_bytes > {SHARD_BYTES} AS oversized
FROM entries JOIN homes USING (hash)
"""


def _shard_hash() -> Column:
    key = F.coalesce(F.col("doc_id").cast("string"), "text", F.lit(""))
    return (
        F.conv(F.substring(F.md5(key), 1, HASH_DIGITS), 16, 10)
        .cast("bigint")
        .alias("hash")
    )


def _hash_prefix(bits: int) -> Column:
    return F.shiftright("hash", HASH_BITS - bits)


@dataclass(frozen=True)
class ShardDirectory:
    """Directory pages keyed by hash prefix length in bits. Each page maps every occupied `slot` to its `shard`.

    A slot that is still too large has a null shard and overflows to the next page, which uses a longer prefix. This
    keeps a single oversized document from doubling the whole directory.
    """

    pages: dict[int, DataFrame]

    def locate(self, df: DataFrame) -> DataFrame:
        """Add a `shard` struct column by looking up each row's `hash`. Spark broadcasts pages that are small enough."""
        shard_cols = [f"shard_{bits}" for bits in self.pages]
        for name, (bits, page) in zip(shard_cols, self.pages.items(), strict=True):
            df = lookup_join(
                df.withColumn("slot", _hash_prefix(bits)),
                page.withColumnRenamed("shard", name),
                ["slot"],
                "left",
            )
        return df.withColumn("shard", F.coalesce(*shard_cols)).drop("slot", *shard_cols)


def _build_directory_page(
    entries_df: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> DataFrame:
    """Map each `bits`-bit slot to its shallowest enclosing bucket that fits in `max_bytes` or cannot be split."""
    agg_exprs = [
        F.sum("n_bytes").alias("n_bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    slots_df = (
        entries_df.selectExpr("*", "hash AS lowest", "hash AS highest")
        .groupBy(_hash_prefix(bits).alias("slot"))
        .agg(*agg_exprs)
    )
    prefixes_df = slots_df.selectExpr(
        "*", f"explode(sequence({min_depth}, {bits})) AS depth"
    ).selectExpr("*", f"shiftright(slot, {bits} - depth) AS prefix")
    eligible_df = (
        prefixes_df.groupBy("depth", "prefix")
        .agg(*agg_exprs)
        .where(f"n_bytes <= {max_bytes} OR lowest = highest")
    )
    shard_expr = "struct(shiftleft(1L, depth) + prefix AS shard_id, depth, prefix, n_bytes AS shard_bytes) AS shard"
    shards_df = eligible_df.selectExpr("depth", "prefix", shard_expr)
    candidates_df = lookup_join(
        prefixes_df.select("slot", "depth", "prefix"),
        shards_df,
        ["depth", "prefix"],
        "left",
    )
    return candidates_df.groupBy("slot").agg(F.min("shard").alias("shard"))


def _plan_shards(docs: DataFrame, max_bytes: int) -> tuple[DataFrame, ShardDirectory]:
    """Return the id, hash and size of every row, along with the shard directory. The texts are scanned once."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    size_col = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    entries_df, corpus_metrics = materialize_with_metrics(
        docs.select("doc_id", _shard_hash(), size_col), "entries", size=total("n_bytes")
    )
    pending_df, pages = entries_df, {}
    min_depth = 0
    bits = min(
        (corpus_metrics["size"] // max_bytes).bit_length() + SPARE_BITS, HASH_BITS
    )
    while True:
        pages[bits], page_metrics = materialize_with_metrics(
            _build_directory_page(pending_df, min_depth, bits, max_bytes),
            "directory",
            overflowing=F.count_if(F.isnull("shard")),
        )
        if not page_metrics["overflowing"]:
            return entries_df, ShardDirectory(pages)
        overflow_df = lookup_join(
            pending_df.withColumn("slot", _hash_prefix(bits)),
            pages[bits].where("shard IS NULL"),
            ["slot"],
            "semi",
        )
        pending_df = materialize(overflow_df.drop("slot"), "overflow")
        min_depth = bits + 1
        bits = min(bits + BITS_PER_OVERFLOW_PAGE, HASH_BITS)


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return `doc_id`, the UTF-8 text size `n_bytes` and the shard assignment for every row.

    A shard contains the rows whose first `depth` hash bits equal `prefix`, totalling `shard_bytes`. Its `shard_id` is
    the prefix with a leading 1 bit. A shard is `oversized` only if it cannot be split: it holds a single document that
    exceeds the limit, or duplicates of one row, which always share a shard.

    Null text counts as 0 bytes. A row with a null id is assigned by the hash of its text.
    """
    entries_df, directory = _plan_shards(docs, max_bytes)
    is_oversized = F.col("shard.shard_bytes") > max_bytes
    return directory.locate(entries_df).select(
        "doc_id", "n_bytes", "shard.*", is_oversized.alias("oversized")
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> None:
    """Write each shard as one Parquet file in a `shard_id=<id>` partition under `path`, which must not exist.

    All columns are preserved; an existing `shard_id` column is replaced.
    """
    _, directory = _plan_shards(docs, max_bytes)
    assigned_df = directory.locate(
        docs.drop("shard_id").select(_shard_hash(), F.struct("*").alias("row"))
    )
    sharded_df = assigned_df.select("row.*", "shard.shard_id").repartition("shard_id")
    sharded_df.sortWithinPartitions("shard_id", "doc_id").write.partitionBy(
        "shard_id"
    ).parquet(path)


def run_extendible_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a shard, using a 64 MiB size limit."""
    return assign_shards(read_documents(spark, data_dir))
