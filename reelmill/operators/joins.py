"""Skew-resistant joins that let Spark split hot keys across tasks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot if it has more than 1 / MOST_HOT_KEYS of the rows, which also bounds the number of hot keys.
MOST_HOT_KEYS = 100
# Merge per-task sketches in this many groups so that no single reducer receives them all.
MERGE_GROUPS = 64
SALTS = 1_024
TILE_ROWS = 256
COPIES_PER_BLOCK = 1_000


def lookup_join(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to `lookup_table`, which has few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from a
    shuffle and nothing downstream relies on the join's partitioning. Joining rows to their own aggregate
    usually violates this and sends the hot key to one task. A null-safe join is partitioned on different
    expressions than a grouping by the same columns, so this join always qualifies. Spark still broadcasts
    `lookup_table` if it is small enough.

    Null keys match each other; filter them out of `lookup_table` if they should not.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup_table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salt_count_sql(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL for a key's salt count: `SALTS` if a top-k sketch of `rows` flags the key as hot, otherwise 1.

    A join is correct regardless of which keys are flagged, provided both sides use the same expression.
    """
    key_hash_sql = f"xxhash64({', '.join(keys)})"
    sketch = F.expr(
        f"approx_top_k({key_hash_sql}, {MOST_HOT_KEYS}, {2 * MOST_HOT_KEYS})"
    )
    groups = rows.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        "_group"
    )
    key_counts, total_rows = Counter(), 0
    for _, top_keys, group_size in groups.agg(sketch, F.count("*")).collect():
        key_counts.update(dict(top_keys))
        total_rows += group_size
    hot_keys = ", ".join(
        str(key_hash)
        for key_hash, count in key_counts.items()
        if count * MOST_HOT_KEYS > total_rows
    )
    return f"if({key_hash_sql} IN ({hot_keys}), {SALTS}, 1)" if hot_keys else "1"


def salted_lookup_join(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted `lookup_join` for input with many duplicate rows, at the cost of an extra scan of the keys.

    Duplicates compress so well that AQE, which detects skew by size in bytes, misses them. Salting by
    partition ID keeps the rows of a hot key distributed as they were in the input partitions.
    """
    num_salts = F.expr(salt_count_sql(rows, keys))
    salted_rows = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_lookup = lookup_table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(salted_rows, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, left_rows: str, spread: Column | str
) -> DataFrame:
    """Run a many-to-many inner join whose output is much larger than its input.

    AQE detects skew by input size and would not split these keys. Instead, each key's left rows are hashed on
    `spread` into tiles of about `TILE_ROWS` rows, and each right row is replicated to every tile of its key.
    Both sides must have the key's left-side row count in the column named by `left_rows`.
    """
    num_tiles = F.ceil(F.col(left_rows) / TILE_ROWS)
    tiled_left = left.withColumn("_tile", F.pmod(F.xxhash64(spread), num_tiles))
    replicated_right = right.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    return (
        tiled_left.drop(left_rows)
        .join(replicated_right.drop(left_rows), [key, "_tile"])
        .drop("_tile")
    )


def replicate_rows(rows: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Replicate each row `num_copies` times (must be at least 1), with a zero-based index in `index_col`.

    This is equivalent to joining a table with `num_copies` identical rows per key, but those compress so well
    that AQE would not split them. Instead, each row's copies are generated in blocks across many tasks.
    """
    blocks = rows.withColumn(
        "_start",
        F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(COPIES_PER_BLOCK))),
    )
    indices = F.sequence(
        "_start", F.least(num_copies, F.col("_start") + COPIES_PER_BLOCK) - 1
    )
    return (
        blocks.hint("rebalance")
        .withColumn(index_col, F.explode(indices))
        .drop("_start")
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union `parts` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )
