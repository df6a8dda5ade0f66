"""Tests for near-duplicate connected components against a brute-force all-pairs comparison."""

import pytest

from reelmill.llm import linking, near_copies
from reelmill.llm.linking import SimilarityConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    brute_force_components,
    get_shingles,
)
from tests.support import assert_rows

ITEMS_SCHEMA = "item bigint, text string"


def link_in_single_bucket(items, block_bytes):
    bucket_keys = items.selectExpr("item", "7L AS key")
    return linking.cluster_similar_items(
        bucket_keys,
        lambda ids: items.join(ids, "item"),
        SimilarityConfig(),
        block_bytes,
    )


def make_near_duplicate_clusters(generator):
    """Generate copies at varying edit distances, a chain with dissimilar ends, and texts sharing only boilerplate."""
    texts = [
        generator.edited(original, edits)
        for original in [generator.text(120) for _ in range(12)]
        for edits in range(8)
    ]
    chain = [generator.text(150)]
    for _ in range(25):
        chain.append(generator.edited(chain[-1], 2))
    boilerplate = generator.text(70)
    texts += chain + [f"{boilerplate} {generator.text(25)}" for _ in range(40)]
    return generator.sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 85), SimilarityConfig()], ids=str
)
def test_components_match_brute_force(documents, similarity):
    generator = TextGenerator(0)
    long_text = generator.text(20_000)
    duplicates = ["One text many times over"] * 30
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *make_near_duplicate_clusters(generator),
                *duplicates,
                long_text,
                generator.edited(long_text, 50),
            ]
        )
    )
    rows = [*texts.items(), (20, texts[20])]
    roots = brute_force_components(texts, similarity)
    expected = [
        (key, len(get_shingles(text, similarity.words)), roots[key], roots[key] == key)
        for key, text in rows
    ]
    assert_rows(
        near_copies.find_near_duplicate_components(
            documents([*rows, (None, long_text)]), similarity
        ),
        expected,
    )


def test_dedup_uses_inclusive_threshold_and_keeps_one_row_per_component(documents):
    prefix_by_size = {100: "a", 80: "a", 99: "b", 79: "b"}
    rows = [
        (size, " ".join(f"{prefix}{n}" for n in range(size + 4)))
        for size, prefix in prefix_by_size.items()
    ]
    docs = documents([*rows, rows[1]])
    result = near_copies.drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows(result.select("doc_id"), [(80,), (99,), (79,)])


@pytest.mark.parametrize("seed", range(2))
def test_splitting_bucket_into_blocks_preserves_components(table, seed):
    texts = dict(enumerate(make_near_duplicate_clusters(TextGenerator(seed))))
    result = link_in_single_bucket(
        table(ITEMS_SCHEMA, *texts.items()), block_bytes=16 << 10
    )
    assert_rows(
        result,
        [
            (item, root)
            for item, root in brute_force_components(texts, SimilarityConfig()).items()
            if item != root
        ],
    )


def test_large_cluster_with_outliers_skips_pairwise_block_comparison(
    table, monkeypatch
):
    generator = TextGenerator(0)
    candidate_counts = []
    original_compare = linking._compare_blocks
    original = generator.text(200)
    texts = [
        original,
        *(
            generator.edited(original, 20 if item % 3 == 0 else 2)
            for item in range(1, 1_500)
        ),
    ]

    def spy_compare_blocks(block_assignments, *args, **kwargs):
        candidate_counts.append(block_assignments.where("item != head").count())
        return original_compare(block_assignments, *args, **kwargs)

    monkeypatch.setattr(linking, "_compare_blocks", spy_compare_blocks)
    result = link_in_single_bucket(
        table(ITEMS_SCHEMA, *enumerate(texts)), block_bytes=64 << 10
    )
    assert_rows(result, [(item, 0) for item in range(1, 1_500) if item % 3])
    assert candidate_counts == [1_499, 0]


def test_target_recall_needs_fewer_hashes_than_lsh_tables():
    half_keys = near_copies.required_half_keys(
        SimilarityConfig(3, 85), near_copies.MISS_RATE
    )
    assert (
        half_keys * near_copies.HASHES_PER_HALF_KEY,
        half_keys * (half_keys - 1) // 2,
    ) == (48, 120)
