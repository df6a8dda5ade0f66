"""Tests for sharding against a recursive bucket-splitting reference implementation."""

import hashlib
import random

from reelmill.llm import sharding
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_rows, rows_of

LIMIT = 2_000


def split_recursively(rows, prefix=""):
    """Return the expected shard assignments for rows whose hashes all start with the bits `prefix`."""

    def hash_bits(doc_id, text):
        key = (text or "") if doc_id is None else str(doc_id)
        return f"{int(hashlib.md5(key.encode()).hexdigest(), 16):0128b}"[:60]

    sizes = [len((text or "").encode()) for _, text in rows]
    if sum(sizes) > LIMIT and len({hash_bits(*row) for row in rows}) > 1:
        buckets = {
            prefix
            + bit: [row for row in rows if hash_bits(*row).startswith(prefix + bit)]
            for bit in "01"
        }
        return [
            row
            for child_prefix, bucket in buckets.items()
            for row in split_recursively(bucket, child_prefix)
        ]
    shard = (
        int(f"1{prefix}", 2),
        len(prefix),
        int(f"0{prefix}", 2),
        sum(sizes),
        sum(sizes) > LIMIT,
    )
    return [
        (doc_id, size, *shard) for (doc_id, _), size in zip(rows, sizes, strict=True)
    ]


def make_corpus(count):
    rng = random.Random(0)
    return [(doc_id, "é" * rng.randrange(150)) for doc_id in range(100, 100 + count)]


def test_splits_only_oversized_buckets_with_large_and_duplicate_rows(documents):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *make_corpus(500),
        (-1, "x" * 500_000),
        *[(-2, "again")] * 900,
    ]
    rows += [(None, "No id"), (None, None)]
    result = sharding.assign_shards(documents(rows), LIMIT)
    assert_rows(result, split_recursively(rows))
    assert set(rows_of(result.where("oversized"), "doc_id")) == {(-1,), (-2,)}


def test_corpus_growth_moves_documents_only_to_descendant_shards(documents):
    results = (
        sharding.assign_shards(documents(make_corpus(size)), LIMIT)
        for size in (200, 260)
    )
    before, after = (dict(rows_of(result, "doc_id", "shard_id")) for result in results)
    assert all(
        f"{after[doc_id]:b}".startswith(f"{shard:b}")
        for doc_id, shard in before.items()
    )
    assert (
        0
        < sum(after[doc_id] == shard for doc_id, shard in before.items())
        < len(before)
    )


def test_writes_one_file_per_shard_with_all_columns(spark, documents, tmp_path):
    docs_df = documents(make_corpus(60))
    output_dir = tmp_path / "shards"
    sharding.write_shards(docs_df, str(output_dir), LIMIT)
    written_df = spark.read.parquet(str(output_dir))
    assert_rows(written_df.drop("shard_id"), docs_df.collect())
    assert_rows(
        written_df.select("doc_id", "shard_id"),
        [(row[0], row[2]) for row in split_recursively(make_corpus(60))],
    )
    assert all(
        len(list(shard_dir.glob("*.parquet"))) == 1
        for shard_dir in output_dir.glob("shard_id=*")
    )
