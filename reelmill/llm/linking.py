"""Cluster texts with colliding hash keys by exact similarity, without enumerating the pairs in any bucket.

The result is equivalent to comparing every pair of texts that share a key:

1. The smallest item in a bucket is its `head`, and buckets with the same head form a *candidate group*. A text
   shares many buckets with most of its near duplicates, but few candidate groups.
2. A task compares all texts in a group on their full shingle sets and returns a spanning forest of the similarity
   graph. A group too large for one task is split into blocks, with the head replicated to each. This connects a
   large cluster of near duplicates in linear time.
3. If a split group still has several components, edges between its blocks may be missing. A text that shares too
   few shingles with all other components combined can't have such an edge, which prunes texts that only share
   boilerplate. The remaining texts outside the largest component are compared with all others, tile by tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.hashing import WordSpans, ngram_hashes
from reelmill.llm.ragged import RaggedArray
from reelmill.llm.tasks import (
    Columns,
    as_bytes,
    map_partitions,
    map_texts,
    checkpoint_rows,
    checkpoint_with_metrics,
    iter_text_chunks,
)
from reelmill.operators.graphs import connected_components
from reelmill.operators.joins import lookup_join

# Target text size per block. Each text counts as at least `LEAST_WEIGHT` bytes, which also bounds texts per block.
BLOCK_BYTES = 1 << 20
LEAST_WEIGHT = 6 << 10
SHINGLES_PER_PRODUCT = 4_096
LINKS_PER_BATCH = 50_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`words`) and minimum Jaccard similarity (`percent`) for two texts to count as similar.

    Texts are split into words on ASCII whitespace, with ASCII letters lowercased. A text shorter than the shingle
    size is a single shingle, and a text with no words matches nothing.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be from 1 to 100 percent"
            )

    def shingle_hashes(self, texts: pa.Array) -> RaggedArray:
        """Hash every shingle of each text, preserving order and duplicates."""
        return ngram_hashes(WordSpans.folded(texts).hashes(), self.words)

    def groups(self, texts: list[bytes]) -> np.ndarray:
        """Label each text with the smallest index in its connected component, comparing shingles rather than hashes."""
        intersections = self._intersections(texts)
        sizes = intersections.diagonal()
        is_similar = (
            100 * intersections
            >= self.percent * (sizes[:, None] + sizes - intersections)
        ) & (intersections > 0)
        labels = np.arange(len(texts))
        while (
            (min_labels := np.where(is_similar, labels, labels[:, None]).min(axis=1))
            < labels
        ).any():
            labels = min_labels[min_labels]
        return labels

    def _intersections(self, texts: list[bytes]) -> np.ndarray:
        """Compute pairwise intersection sizes as a matrix product over the shingles found in more than one text."""
        vocabulary: dict[tuple[bytes, ...], int] = {}
        shingle_ids, sizes = [], []
        for text in texts:
            words = text.lower().split()
            shingles = zip(
                *(words[offset:] for offset in range(min(self.words, len(words)))),
                strict=False,
            )
            distinct_ids = {
                vocabulary.setdefault(shingle, len(vocabulary)) for shingle in shingles
            }
            shingle_ids += distinct_ids
            sizes.append(len(distinct_ids))
        shingle_ids = np.array(shingle_ids, np.int64)
        rows = np.repeat(np.arange(len(texts)), sizes)
        is_shared = np.bincount(shingle_ids) > 1
        rows = rows[is_shared[shingle_ids]]
        columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        intersections = np.zeros((len(texts), len(texts)), np.int64)
        for start in range(0, width := int(is_shared.sum()), SHINGLES_PER_PRODUCT):
            in_slice = (columns >= start) & (columns < start + SHINGLES_PER_PRODUCT)
            incidence = np.zeros(
                (len(texts), min(SHINGLES_PER_PRODUCT, width - start)), np.float32
            )
            incidence[rows[in_slice], columns[in_slice] - start] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(intersections, sizes)
        return intersections


def compute_digests(texts: pa.Array) -> list[bytes]:
    """Compute a 128-bit digest of each text, so that exact duplicates are sketched and compared only once."""
    return [xxhash.xxh3_128_digest(text) for text in as_bytes(texts)]


def representatives(sketches: DataFrame) -> DataFrame:
    """Deduplicate sketches by `digest`, returning the smallest `item`, the number of `copies` and their `keys`."""
    aggregations = (
        F.min("item").alias("item"),
        F.count("*").alias("copies"),
        F.first("keys").alias("keys"),
    )
    return checkpoint_rows(
        sketches.groupBy("digest").agg(*aggregations), "representatives"
    )


def colliding(keys: DataFrame, id_col: str = "item") -> DataFrame:
    """Return the rows whose `key` has more than one distinct `id_col` value, adding the smallest as `head`."""
    buckets = keys.groupBy("key").agg(
        F.min(id_col).alias("head"), F.max(id_col).alias("last")
    )
    return lookup_join(
        keys, buckets.where("head < last").drop("last").hint("shuffle_hash"), ["key"]
    )


def cluster_similar_items(
    keys: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each `item` to its `root`, the smallest item in its connected component. Roots themselves are omitted.

    Two items are connected if they share a `key` and their texts are similar. `fetch_texts` adds the `text` column
    to a DataFrame of items, and only receives items with a key collision.
    """
    candidate_groups = checkpoint_rows(
        colliding(keys).select("head", "item").distinct(), "circles"
    )
    weight = F.greatest(F.octet_length("text"), F.lit(LEAST_WEIGHT)).alias("weight")
    texts = checkpoint_rows(
        fetch_texts(candidate_groups.select("item").distinct()).select(
            "item", "text", weight
        ),
        "colliding_texts",
    )

    members = lookup_join(
        candidate_groups.where("item != head"), texts.select("item", "weight"), ["item"]
    )
    block_counts, metrics = checkpoint_with_metrics(
        members.groupBy("head").agg(
            _block_count(F.sum("weight"), F.count("*"), block_bytes).alias("blocks")
        ),
        "circle_sizes",
        dealt=F.count_if(F.col("blocks") > 1),
    )
    block_assignments = lookup_join(candidate_groups, block_counts, ["head"]).select(
        "head",
        F.explode(
            F.when(F.expr("item = head"), _all_block_ids("blocks")).otherwise(
                F.array(_assign_block("blocks"))
            )
        ).alias("block"),
        "item",
    )
    roots = _find_components(_compare_blocks(block_assignments, texts, similarity))
    if not metrics["dealt"]:
        return roots

    split_groups = _with_roots(
        lookup_join(
            candidate_groups, block_counts.where("blocks > 1"), ["head"], "semi"
        ),
        roots,
    )
    unresolved_groups, metrics = checkpoint_with_metrics(
        _filter_multi_component_groups(split_groups), "unsettled", members=F.count("*")
    )
    if not metrics["members"]:
        return roots
    tiles = _assign_tiles(
        checkpoint_rows(
            _prune_candidates(unresolved_groups, texts, similarity), "linkable"
        ),
        block_bytes,
    )
    edges = _compare_blocks(tiles, texts, similarity, name="root")
    edges, metrics = checkpoint_with_metrics(edges, "late_links", links=F.count("*"))
    if not metrics["links"]:
        return roots
    merged_roots = _find_components(edges)
    remapped = lookup_join(
        roots,
        merged_roots.selectExpr("item AS root", "root AS merged"),
        ["root"],
        "left",
    )
    return remapped.selectExpr("item", "coalesce(merged, root) AS root").unionByName(
        merged_roots
    )


def _block_count(weight: Column, members: Column, block_bytes: int) -> Column:
    return F.least(F.ceil(weight / block_bytes), members)


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("head", "item"), F.col(block_count_col))


def _all_block_ids(block_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(block_count_col) - 1)


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links).withColumnRenamed("node", "item")


def _with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup_join(members, roots, ["item"], "left").withColumn(
        "root", F.coalesce("root", "item")
    )


def _filter_multi_component_groups(members: DataFrame) -> DataFrame:
    multi_component_groups = (
        members.groupBy("head")
        .agg(F.expr("min(root) < max(root) AS mixed"))
        .where("mixed")
    )
    return lookup_join(members, multi_component_groups, ["head"], "semi")


def _compare_blocks(
    seated: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    name: str = "item",
) -> DataFrame:
    """Return edges (`a`, `b`) spanning the similar texts in each (`head`, `block`), with node ids from column `name`."""

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for chunk in iter_text_chunks(batches)
            for row in zip(
                *(column.to_pylist() for column in chunk.columns[:3]),
                as_bytes(chunk["text"]),
                strict=True,
            )
        )
        edges: set[tuple[int, int]] = set()
        for _, block in groupby(rows, itemgetter(0, 1)):
            _, _, node_ids, block_texts = zip(*block, strict=True)
            root_ids = (
                node_ids[label] for label in similarity.groups(list(block_texts))
            )
            edges.update(
                (a, b) for a, b in zip(node_ids, root_ids, strict=True) if a != b
            )
            if len(edges) >= LINKS_PER_BATCH:
                yield np.array(list(edges)).T
                edges.clear()
        if edges:
            yield np.array(list(edges)).T

    blocks = (
        seated.join(texts, "item")
        .repartition("head", "block")
        .sortWithinPartitions("head", "block", name)
    )
    return map_partitions(
        blocks.select("head", "block", name, "text"),
        compare_partition,
        "a bigint, b bigint",
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the group members, with their `weight`, that could be similar to a member of another component.

    Uses an upper bound on Jaccard similarity. The intersection is at most `common`, the number of the text's shingles
    found in any other component. The union is at least `size + smallest - common`, where `size` and `smallest` are
    the shingle counts of the text and of the group's smallest text.
    """

    def compute_shingle_sets(chunk: pa.RecordBatch) -> Columns:
        hashes = similarity.shingle_hashes(chunk["text"]).distinct()
        return (
            chunk["item"],
            chunk["root"],
            chunk["weight"],
            hashes.lengths,
            hashes.to_arrow(),
        )

    member_texts = texts.join(
        members.select("item", "root").distinct().hint("shuffle_hash"), "item"
    )
    shingle_sets = map_texts(
        member_texts,
        compute_shingle_sets,
        "item bigint, root bigint, weight int, size bigint, hashes array<bigint>",
    )
    shingle_sets = checkpoint_rows(shingle_sets, "shingle_sets")
    item_shingles = shingle_sets.select(
        "item", "root", F.explode("hashes").alias("key")
    )
    overlap_counts = (
        colliding(item_shingles, "root")
        .groupBy("item")
        .agg(F.count("*").alias("common"))
    )
    candidates = shingle_sets.select("item", "weight", "size").join(
        overlap_counts, "item"
    )
    candidates = candidates.where(f"100 * common >= {similarity.percent} * size")
    members = checkpoint_rows(lookup_join(members, candidates, ["item"]), "hopeful")
    min_sizes = members.groupBy("head").agg(F.min("size").alias("smallest"))
    can_meet_threshold = (
        f"100 * common >= {similarity.percent} * (size + smallest - common)"
    )
    return (
        lookup_join(members, min_sizes, ["head"])
        .where(can_meet_threshold)
        .select("head", "item", "root", "weight")
    )


def _assign_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign tiles so that each member outside its group's largest component shares a `block` with every other member.

    Members outside the largest component are hash-partitioned across the rows of a grid, and all members across its
    columns. Each cell is one block.
    """
    components = members.groupBy("head", "root").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("members")
    )
    group_stats = components.groupBy("head").agg(
        F.max(F.struct("weight", "members", "root")).alias("largest"),
        F.sum("weight").alias("weight"),
        F.sum("members").alias("members"),
    )
    grids = group_stats.where("members > largest.members").select(
        "head",
        F.col("largest.root").alias("largest"),
        _block_count(
            F.expr("weight - largest.weight"),
            F.expr("members - largest.members"),
            block_bytes,
        ).alias("rows"),
        _block_count(F.col("weight"), F.col("members"), block_bytes).alias("columns"),
    )
    column_cells = F.transform(
        _all_block_ids("rows"),
        lambda row: row * F.col("columns") + _assign_block("columns"),
    )
    row_cells = F.transform(
        _all_block_ids("columns"),
        lambda column: _assign_block("rows") * F.col("columns") + column,
    )
    cells = F.when(F.expr("root = largest"), column_cells).otherwise(
        F.array_union(column_cells, row_cells)
    )
    return lookup_join(members, grids, ["head"]).select(
        "head", F.explode(cells).alias("block"), "item", "root"
    )
