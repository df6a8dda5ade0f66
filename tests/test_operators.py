"""Compare operators with brute-force Python results on small random datasets with a hot key, ties and nulls."""

import random
import statistics
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, groupby, permutations
from math import prod

import pytest
from pyspark.sql import functions as F

from reelmill.operators import joins, ordered, similarity
from reelmill.operators.itemsets import find_frequent_itemsets
from reelmill.operators.ordered import exact_median, distributed_rank, running_total
from reelmill.operators.quality import TableChecks, QualityError
from reelmill.operators.ranking import last_row_per_group, top_k_with_ties
from reelmill.operators.upsert import MergePolicy, find_new_rows
from reelmill.operators.versions import build_version_history
from tests.support import assert_rows, parse_ts, rows_of


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(0)
    values = [
        -(2**62),
        -5,
        0,
        0,
        1,
        *range(10**6, 10**6 + 9),
        *(rng.randrange(10**10) for _ in range(30)),
    ]
    sizes = {"hot": 200, **{f"key{i}": i % 9 + 1 for i in range(60)}}
    return {key: rng.choices(values, k=size) for key, size in sizes.items()}


@pytest.fixture
def grouped(table, groups):
    return table(
        "key string, value bigint",
        *((key, value) for key, values in groups.items() for value in values),
    )


def test_top_k_ties_share_rank_and_may_exceed_k_rows(table):
    df = table("key string, likes int", *(("a", likes) for likes in [9, 9, 7, 7, 5]))
    assert_rows(
        top_k_with_ties(df, ["key"], "likes", 3),
        [("a", 9, 1), ("a", 9, 1), ("a", 7, 3), ("a", 7, 3)],
    )


def test_top_k_respects_null_ordering(table):
    df = table(
        "key string, likes int", (None, 3), (None, 1), (None, None), (None, None)
    )
    assert rows_of(top_k_with_ties(df, ["key"], "likes", 3), "likes", "rank") == [
        (1, 2),
        (3, 1),
        (None, 3),
        (None, 3),
    ]
    nulls_first = top_k_with_ties(df, ["key"], "likes", 3, nulls_first=True)
    assert rows_of(nulls_first, "likes", "rank") == [(3, 3), (None, 1), (None, 1)]


def test_ranks_match_brute_force(grouped, groups):
    def expected_ranks(get_values):
        return [
            (key, a, 1 + sum(b > a for b in get_values(key)))
            for key, values in groups.items()
            for a in values
        ]

    assert_rows(
        top_k_with_ties(grouped, ["key"], "value", 4),
        [row for row in expected_ranks(groups.get) if row[2] <= 4],
    )
    assert_rows(distributed_rank(grouped, ["key"], "value"), expected_ranks(groups.get))
    assert_rows(
        distributed_rank(grouped, [], "value"),
        expected_ranks(lambda _: sum(groups.values(), [])),
    )


def test_medians_are_exact_and_skip_nulls(table, grouped, groups):
    df = grouped.union(
        table("key string, value bigint", ("hot", None), ("unknown", None))
    )
    expected = [
        (key, float(statistics.median(values)), len(values))
        for key, values in groups.items()
    ]
    assert_rows(exact_median(df, ["key"], "value"), expected)


@pytest.mark.parametrize("chunk_size", [1, 4, 100])
def test_running_total_is_independent_of_chunk_size(table, chunk_size):
    df = table(
        "key string, place int",
        *((key, position) for key in "ab" for position in range(10)),
    )
    result = running_total(
        df, ["key"], F.floor(F.col("place") / chunk_size), ["place"], F.col("place")
    )
    expected = [
        (key, position, sum(range(position))) for key in "ab" for position in range(10)
    ]
    assert_rows(result, expected)


def test_last_row_per_group_preserves_null_values(table):
    df = table(
        "key string, seen int, value string",
        ("a", 2, None),
        ("a", 1, "x"),
        ("a", 2, None),
        ("b", 1, "y"),
    )
    assert_rows(
        last_row_per_group(df, ["key"], "seen"), [("a", 2, None), ("b", 1, "y")]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_preserves_join_results(table, how):
    keys = (
        ["hot"] * 100 + [None] * 50 + ["unknown"] * 50 + [f"key{i}" for i in range(100)]
    )
    names = {"hot": ["a", "b"], None: ["c"], "key1": ["d"], "unused": ["e"]}
    df = table("key string", *((key,) for key in keys)).repartition(7)
    lookup_df = table(
        "key string, name string",
        *((key, name) for key in names for name in names[key]),
    )
    expected = [
        (key, name)
        for key in keys
        for name in names.get(key, [None] if how == "left" else [])
    ]
    assert_rows(joins.salted_lookup_join(df, lookup_df, ["key"], how), expected)


def test_tiled_join_emits_each_pair_once(table, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    left = table(
        "key string, a int, size int",
        *(("hot", a, 30) for a in range(30)),
        ("alone", 0, 1),
    )
    right = table(
        "key string, b int, size int",
        *(("hot", b, 30) for b in range(20)),
        ("other", 0, 0),
    )
    expected = [("hot", a, b) for a in range(30) for b in range(20)]
    assert_rows(
        joins.tiled_join(left, right, "key", left_rows="size", spread="a"), expected
    )


def test_replicate_rows_numbers_replicas_across_blocks(table, monkeypatch):
    monkeypatch.setattr(joins, "COPIES_PER_BLOCK", 4)
    counts = [("one", 1), ("block", 4), ("more", 9), ("more", 9), (None, 2)]
    replicated = joins.replicate_rows(
        table("key string, times bigint", *counts), F.col("times"), "number"
    )
    assert_rows(
        replicated, [(key, count, i) for key, count in counts for i in range(count)]
    )


def test_merge_is_idempotent_and_independent_of_batch_order(table):
    policy = MergePolicy("key", keep_first=("title",), keep_last=("views",))
    target_schema = "key string, title string, first_seen int, views int, last_seen int"
    batches = [
        [("new", "first", 5, 1), ("old", "ignored", 1, 2)],
        [
            ("new", "edited", 9, 3),
            ("new", "edited", None, 5),
            ("new", "edited", None, 5),
        ],
        [("new", "middle", 7, 4), ("old", "ignored", 2, 6)],
    ]
    for order in permutations(batches):
        target = [("old", None, None, 100, None), ("unread", "kept", None, 3, None)]
        for batch in [*order, order[0]]:
            incoming = policy.condense(
                table("key string, title string, views int, seen int", *batch),
                F.col("seen"),
            )
            target = rows_of(policy.merged(table(target_schema, *target), incoming))
        assert target == [
            ("new", "first", 1, None, 5),
            ("old", None, None, 2, 6),
            ("unread", "kept", None, 3, None),
        ]
        assert policy.changes(table(target_schema, *target), incoming).isEmpty()


def test_find_new_rows_returns_first_row_per_new_key(table):
    incoming = table(
        "line int, key string, name string",
        (3, "a", "late"),
        (2, "a", None),
        (1, "known", "x"),
    )
    assert_rows(
        find_new_rows(table("key string", ("known",)), incoming, "key", "line"),
        [("a", None)],
    )


def test_checks_count_duplicate_values_and_null_rows(table):
    df = table(
        "id string, name string", *[("a", "")] * 3, ("A", ""), (None, ""), (None, "")
    )
    checks = TableChecks(unique=("id", "name"), not_null=("id", "name"))
    expected = [
        ("t", "id", "unique", 1, False),
        ("t", "id", "not_null", 2, False),
        ("t", "name", "not_null", 0, True),
    ]
    assert_rows(checks.report("t", df), [*expected, ("t", "name", "unique", 1, False)])
    with pytest.raises(QualityError, match=r"not_null\(t.id\): 2, unique\(t.id\): 1"):
        checks.require("t", df)
    checks.require("t", df.limit(0))


def test_chunks_preserve_order_and_size_limit_with_skewed_values(table, monkeypatch):
    monkeypatch.setattr(ordered, "CHUNK_ROWS", 8)
    df = table(
        "time int, number int", *((max(i - 180, 0), i * 7 % 200) for i in range(200))
    )
    chunked = ordered.with_chunk_ids(df.repartition(3), ["time", "number"])
    chunk_ids = [row.chunk for row in sorted(chunked.collect())]
    assert chunk_ids == sorted(chunk_ids) and max(Counter(chunk_ids).values()) == 8


@pytest.mark.parametrize("chunk_rows", [1, 16, 4_096])
def test_versions_are_merged_across_chunk_boundaries(
    table, monkeypatch, settings, chunk_rows
):
    monkeypatch.setattr(ordered, "CHUNK_ROWS", chunk_rows)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    rows, expected = [], []
    for key, size, values in [
        ("hot", 300, ["a", "b", None]),
        ("steady", 80, ["a"] * 9 + ["b"]),
        ("one", 1, [None]),
    ]:
        times = sorted(
            parse_ts("2026-08-01") + timedelta(seconds=15 * rng.randrange(60))
            for _ in range(size)
        )
        key_rows = [(key, time, i, rng.choice(values)) for i, time in enumerate(times)]
        runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, n + 1, run[0][3], len(run), run[0][1], end_times[n])
            for n, run in enumerate(runs)
        ]
        rows += key_rows
    observations = table(
        "id string, time timestamp_ntz, number int, title string", *rows
    )
    assert_rows(
        build_version_history(observations, "id", "time", "number", ["title"]), expected
    )


def test_frequent_itemsets_match_brute_force(table):
    rng = random.Random(0)
    baskets = [rng.sample("abcdefghij", rng.randrange(7)) for _ in range(200)] + [
        list("klmnopqrstuvwxyz")
    ] * 9
    non_empty = [sorted(basket) for basket in baskets if basket]
    counts = Counter(
        items
        for basket in non_empty
        for size in range(1, 5)
        for items in combinations(basket, size)
    )
    expected = [
        (
            list(items),
            count,
            count
            / len(non_empty)
            / prod(counts[(item,)] / len(non_empty) for item in items),
        )
        for items, count in counts.items()
        if len(items) > 1 and count >= len(non_empty) / 25
    ]
    df = table("items array<string>", (None,), *((basket,) for basket in baskets))
    assert_rows(
        find_frequent_itemsets(df, max_size=4, min_count=2, min_share=Fraction(1, 25)),
        expected,
    )


@pytest.mark.parametrize(
    ("threshold", "min_size"),
    [(Fraction(1, 2), 6), (Fraction(1, 2), 1), (Fraction(7, 10), 3)],
)
def test_similar_pairs_match_brute_force_jaccard(table, threshold, min_size):
    rng = random.Random(0)
    sets = {}
    for i in range(90):
        sets[f"owner{i}"] = set(
            rng.choices(range(24), weights=range(24, 0, -1), k=rng.randrange(1, 30))
        )
    sets.update({f"copy{i}": sets[f"owner{i % 3}"] for i in range(12)})
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            sorted(owner for owner, items in sets.items() if len(items) >= min_size), 2
        )
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    members = [(owner, str(item)) for owner, items in sets.items() for item in items]
    df = table("owner string, item string", *members, *members[:50])
    assert len(expected) > 20
    assert_rows(
        similarity.find_similar_pairs(df, threshold, min_size, miss_rate=1e-9), expected
    )


def test_similar_pairs_have_high_recall_at_threshold(spark):
    members = spark.range(2_000).selectExpr(
        "id AS owner",
        "explode(sequence(id div 2 * 100 + id % 2 * 5, id div 2 * 100 + id % 2 * 5 + 14)) AS item",
    )
    pairs = similarity.find_similar_pairs(members, Fraction(1, 2), 10).collect()
    assert all((pair.b - pair.a, pair.similarity) == (1, 0.5) for pair in pairs)
    assert len(pairs) >= 970
