"""Tests for sketch-based estimates against exact counts."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from reelmill.plans import estimates


@pytest.fixture(scope="module")
def rows():
    """Generate posts with enough distinct tags and views to exceed the sketches' capacity.

    Includes nulls, a missing month, and a month with a single post.
    """
    rng = random.Random(0)
    months = [None, 1, 1, 1, 2, 4, 5, 6, 7, 8, 9]
    return [
        {
            "yt_user": None,
            "published_at": datetime(2026, 12, 1),
            "views": 3,
            "tags": None,
        }
    ] + [
        {
            "yt_user": rng.choice([None, "hot", f"author{rng.randrange(30_000)}"]),
            "published_at": (month := rng.choice(months)) and datetime(2026, month, 1),
            "views": rng.choice(
                [None, 0, *(int(rng.lognormvariate(9, 3)) for _ in range(4))]
            ),
            "tags": [
                None,
                " ",
                "Hot",
                "hot ",
                *(f"t{int(400_000 ** rng.random())}" for _ in range(6)),
            ][index % 11 :],
        }
        for index in range(40_000)
    ]


@pytest.fixture
def posts(table, rows):
    return table("posts_creator", *rows).repartition(3)


def tags_of(row):
    return {tag.strip(" ").lower() for tag in row["tags"] or [] if tag} - {""}


def test_monthly_reach_is_within_five_percent(posts, rows):
    result = estimates.estimate_monthly_reach(posts).collect()
    assert sorted(int(row.year_month[-2:]) for row in result) == [
        1,
        2,
        4,
        5,
        6,
        7,
        8,
        9,
        12,
    ]
    for estimate in result:
        month = int(estimate.year_month[-2:])
        for suffix, start_month in [("_6m", month - 5), ("", month)]:
            window_rows = [
                row
                for row in rows
                if row["published_at"]
                and start_month <= row["published_at"].month <= month
            ]
            authors = {row["yt_user"] for row in window_rows} - {None}
            tags = set().union(*map(tags_of, window_rows))
            assert estimate[f"authors{suffix}"] == pytest.approx(len(authors), rel=0.05)
            assert estimate[f"tags{suffix}"] == pytest.approx(len(tags), rel=0.05)
        assert estimate.posts == len(window_rows)


def test_percentiles_are_observed_values_within_rank_error_bound(posts, rows):
    views_by_group = defaultdict(list)
    for row in rows:
        if row["published_at"] and row["views"] is not None:
            for group in ("all", f"{row['published_at']:%Y/%m}"):
                views_by_group[group].append(row["views"])
    result = estimates.estimate_view_percentiles(posts).collect()
    assert {row.year_month: row.posts for row in result} == {
        group: len(values) for group, values in views_by_group.items()
    }
    for row in result:
        values = views_by_group[row.year_month]
        for name, quantile in estimates.PERCENTILES.items():
            assert row[name] in values
            assert sum(value < row[name] for value in values) <= (
                quantile + 0.002
            ) * len(values)
            assert sum(value <= row[name] for value in values) >= (
                quantile - 0.002
            ) * len(values)


def test_heavy_hitters_include_all_frequent_tags_and_exclude_rare_tags(posts, rows):
    exact_counts = Counter(tag for row in rows for tag in tags_of(row))
    total_count = exact_counts.total()
    estimated_counts = dict(estimates.find_heavy_hitter_tags(posts).collect())
    assert len(exact_counts) > 3 * estimates.MAX_TRACKED_TAGS
    assert {
        tag for tag, count in exact_counts.items() if count >= 0.002 * total_count
    } <= estimated_counts.keys()
    for tag, estimate in estimated_counts.items():
        assert exact_counts[tag] >= 0.001 * total_count
        assert abs(estimate - exact_counts[tag]) <= 0.0005 * total_count
