"""Models beat simple baselines on held-out data, and held-out data never leaks into training."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmill.learning import (
    communities,
    forecasts,
    likes,
    recommendations,
    regression,
    segments,
    topics,
)
from reelmill.sources.sources_sql import TAGGED_POSTS
from reelmill.sources.tables import load
from reelmill.storage.scratch import IterationCheckpointer
from tests.support import assert_rows, parse_ts, query_duckdb, make_reading, rows_of

# Number of calendar months between a post and the latest post.
MONTHS_BACK = (
    "date_diff('month', published_at, (SELECT max(published_at) FROM posts_creator))"
)


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_estimate_likes_beats_constant_rate_baseline_without_leakage(spark, sample_dir):
    posts = load(spark, sample_dir, "raw_posts")
    estimated = likes.estimate_likes(posts)
    result = estimated.toPandas()
    training = posts.where(
        "views > 0 AND likes > 0 AND month(published_at) < 7"
    ).toPandas()
    assert (
        len(result) + len(training)
        == posts.where("views > 0 AND published_at IS NOT NULL").count()
    )
    assert (
        np.isfinite(result.estimated_likes).all() and (result.estimated_likes > 0).all()
    )
    assert ((result.kind == "test") == (result.likes > 0)).all() and set(
        result.kind
    ) == {"test", "hidden"}

    test = result[result.kind == "test"]
    baseline_rmse = root_mean_square(
        np.log(test.likes / test.views) - np.log(training.likes / training.views).mean()
    )
    assert (
        root_mean_square(np.log(test.estimated_likes / test.likes))
        < 0.6 * baseline_rmse
    )

    perturbed = likes.estimate_likes(
        posts.withColumn("likes", F.expr("if(month(published_at) = 7, 1, likes)"))
    )
    assert_rows(
        perturbed.select("video_id", "estimated_likes"),
        rows_of(estimated, "video_id", "estimated_likes"),
    )


def test_estimate_likes_requires_at_least_one_training_post(table):
    def make_post(video_id, day, views, like_count):
        return video_id, "c1", None, parse_ts(day), views, like_count, None, None

    latest = [
        make_post("hidden", "2026-02-01", 500, None),
        make_post("test", "2026-02-02", 10, 9),
    ]
    result = likes.estimate_likes(
        table("raw_posts", make_post("training", "2026-01-01", 100, 10), *latest)
    )
    assert_rows(
        result, [("hidden", "hidden", 500, None, 50.0), ("test", "test", 10, 9, 1.0)]
    )
    assert likes.estimate_likes(table("raw_posts", *latest)).isEmpty()


def test_monthly_posts_forecast_beats_naive_baseline_without_leakage(spark, sample_dir):
    posts = load(spark, sample_dir, "posts_creator")
    forecast = forecasts.forecast_monthly_posts(posts)
    _, counts = query_duckdb(
        sample_dir,
        f"""SELECT yt_user, count(*) FILTER (back = 1), count(*) FILTER (back = 2)
            FROM (SELECT yt_user, {MONTHS_BACK} AS back FROM posts_creator WHERE yt_user IS NOT NULL)
            GROUP BY yt_user HAVING max(back) > 1""",
    )
    assert_rows(
        forecast.drop("forecast_posts"),
        [(author, "2026/07", actual) for author, actual, _ in counts],
    )
    predicted = dict(rows_of(forecast, "yt_user", "forecast_posts"))
    error = root_mean_square(
        [np.log1p(predicted[author]) - np.log1p(actual) for author, actual, _ in counts]
    )
    assert error < 0.9 * root_mean_square(
        [np.log1p(previous) - np.log1p(actual) for _, actual, previous in counts]
    )

    inflated_posts = posts.union(
        posts.where("to_date(published_at) >= DATE '2026-07-01'")
    )
    perturbed = forecasts.forecast_monthly_posts(inflated_posts)
    assert_rows(perturbed.select("yt_user", "forecast_posts"), predicted.items())


def test_views_forecast_beats_naive_baseline_without_leakage(spark, sample_dir):
    readings = load(spark, sample_dir, "post_readings")
    forecast = forecasts.forecast_video_views(readings)
    result = forecast.toPandas()
    mape, baseline_mape = (
        (result[name] / result.actual_views - 1).abs().mean()
        for name in result.columns[[4, 2]]
    )
    assert len(result) > 100 and mape < 0.25 * baseline_mape

    with_cutoff = readings.join(
        forecast.selectExpr("video_id", "to_date(read_at) AS last_day"),
        "video_id",
        "left",
    )
    inflated = with_cutoff.withColumn(
        "views", F.expr("if(to_date(read_at) >= last_day, views * 3, views)")
    )
    perturbed = forecasts.forecast_video_views(inflated)
    assert_rows(
        perturbed.select("video_id", "forecast_views"),
        rows_of(forecast, "video_id", "forecast_views"),
    )


def test_views_forecast_requires_five_days_with_views_and_allows_null_published_at(
    table,
):
    rows = [make_reading(day, "short", day, views=day - 1) for day in range(1, 6)]
    rows += [
        make_reading(10 + day, "flat", day, views=7, published_at=None)
        for day in range(1, 6)
    ]
    rows += [
        make_reading(20, "flat", 5, views=8),
        make_reading(21, "flat", 6, views=None),
    ]
    forecast = forecasts.forecast_video_views(table("post_readings", *rows))
    assert_rows(forecast, [("flat", parse_ts("2026-08-05 06:00"), 7, 8, 7.0)])


def test_segmentation_converges_to_compact_clusters(spark, sample_dir):
    result = segments.segment_creators(load(spark, sample_dir, "posts_creator"))
    _, expected_features = query_duckdb(
        sample_dir,
        """SELECT yt_user, ln(count(*)), avg(ln(views)), avg(ln(likes / views)) FROM posts_creator
           WHERE yt_user IS NOT NULL AND views > 0 AND likes > 0 GROUP BY yt_user""",
    )
    assert_rows(result.drop("segment"), expected_features)
    authors = result.toPandas()
    points = authors[list(segments.FEATURE_COLUMNS)].to_numpy()
    points, labels = (points - points.mean(axis=0)) / points.std(
        axis=0
    ), authors.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert np.square(points - centroids[labels]).sum() <= 0.5 * np.square(points).sum()


def test_identical_authors_form_one_segment(table):
    posts = table(
        "posts_creator",
        *({"yt_user": author, "views": 30, "likes": 7} for author in "abc"),
    )
    assert rows_of(segments.segment_creators(posts), "segment") == [(0,)] * 3


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_recommendations_fill_top_k_with_unused_tags_and_beat_popularity_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    _, author_tags = query_duckdb(
        data_dir,
        f"""SELECT yt_user, {MONTHS_BACK} < 6, unnest(tags) FROM {TAGGED_POSTS}
            WHERE yt_user IS NOT NULL AND published_at IS NOT NULL""",
    )
    train_tags = defaultdict(set)
    test_tags = defaultdict(set)
    recommended = defaultdict(list)
    for author, is_held_out, tag in author_tags:
        (test_tags if is_held_out else train_tags)[author].add(tag)
    authors_per_tag = Counter(tag for tags in train_tags.values() for tag in tags)
    popular_tags = sorted(authors_per_tag, key=lambda tag: (-authors_per_tag[tag], tag))
    for row in recommendations.backtest_recommendations(
        load(spark, data_dir, "posts_creator")
    ).collect():
        recommended[row.yt_user].append(row)

    assert recommended.keys() <= train_tags.keys()
    hits = baseline_hits = 0
    for author, used_tags in train_tags.items():
        unused_tags = [tag for tag in popular_tags if tag not in used_tags]
        assert sorted(row.rank for row in recommended[author]) == list(
            range(1, min(5, len(unused_tags)) + 1)
        )
        assert len({row.tag for row in recommended[author]} & set(unused_tags)) == len(
            recommended[author]
        )
        assert all(
            row.hit == (row.tag in test_tags[author]) for row in recommended[author]
        )
        hits += sum(row.hit for row in recommended[author])
        baseline_hits += len(test_tags[author] & set(unused_tags[:5]))
    assert tables == "messy_dir" or hits >= 1.3 * baseline_hits


def test_recommendations_ignore_held_out_months(spark, sample_dir):
    posts = load(spark, sample_dir, "posts_creator")
    retagged = posts.withColumn(
        "tags", F.expr("if(published_at >= '2026-03-01', array(title), tags)")
    ).repartition(3)
    expected = rows_of(recommendations.backtest_recommendations(posts).drop("hit"))
    assert_rows(
        recommendations.backtest_recommendations(retagged).drop("hit"), expected
    )


def test_recommend_tags_does_not_broadcast_per_author_rank_lookups(spark, capsys):
    author_tags = (
        spark.range(2_000)
        .selectExpr("string(id % 20) AS yt_user", "string(id % 500) AS tag")
        .distinct()
    )
    recommendations.recommend_tags(author_tags).explain("formatted")
    exchange_types = re.findall(
        r"(\w*)Exchange\nInput .*yt_user.*place", capsys.readouterr().out
    )
    assert exchange_types and "Broadcast" not in exchange_types


def test_detects_one_community_per_distinct_tag_set(table):
    author_tags = [
        (f"author{n}", f"set{n % 5} tag{tag}")
        for n in range(3_000)
        for tag in range(n % 5 + 1)
    ]
    result = communities.detect_author_communities(
        table("yt_user string, tag string", *author_tags)
    )
    sizes = result.groupBy("community").agg(F.collect_set("tags"), F.count("*"))
    assert_rows(
        sizes.drop("community"), [([tag_count], 600) for tag_count in range(1, 6)]
    )


def test_clustering_iterations_do_not_shuffle_or_broadcast_authors(
    spark, monkeypatch, capsys
):
    original_advance = IterationCheckpointer.advance

    def explain_and_advance(self, df, **metrics):
        df.explain("formatted")
        return original_advance(self, df, **metrics)

    monkeypatch.setattr(IterationCheckpointer, "advance", explain_and_advance)
    tags_df = (
        spark.range(2_000)
        .selectExpr("string(id % 200) AS yt_user", "string(hash(id) % 50) AS tag")
        .distinct()
    )
    assert communities.detect_author_communities(tags_df).dropna().count() == 200
    exchange_inputs = re.findall(r"Exchange\nInput (.*)", capsys.readouterr().out)
    assert len(exchange_inputs) > 1 and not any(
        "yt_user" in columns for columns in exchange_inputs
    )
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


def test_merges_clusters_with_high_cosine_similarity():
    cluster_sums = np.array(
        [[9.0, 1, 0], [0, 7, 0], [5, 0, 1], [0, 0, 6], [1, 8, 0], [0, 0, 0]]
    )
    labels = communities.merge_clusters(cluster_sums @ cluster_sums.T, 3)
    assert (
        labels[0] == labels[2]
        and labels[1] == labels[4]
        and {labels[0], labels[1], labels[3]} == {0, 1, 2}
    )
    assert communities.merge_clusters(cluster_sums[:2] @ cluster_sums[:2].T, 3) == [
        0,
        1,
    ]


def test_topic_model_recovers_ground_truth_topics(table):
    rng = random.Random(0)
    true_topics = ["cooking", "gaming", "travel"]
    posts = [
        {
            "yt_user": f"{topic} fan {i}",
            "tags": [
                "Video",
                None,
                *(f"{topic} {n}" for n in rng.sample(range(12), 7)),
            ],
        }
        for topic in true_topics
        for i in range(40)
    ]
    posts += [
        {"yt_user": "loner", "tags": ["mine"]},
        {"yt_user": "untagged", "tags": [""]},
        {"tags": ["video"]},
    ]
    distributions = defaultdict(list)
    for row in topics.compute_topic_weights(
        table("posts_creator", *posts), topics=3
    ).collect():
        distributions[row.yt_user].append(row)

    assert [row.weight for row in distributions.pop("loner")] == pytest.approx(
        [1 / 3] * 3
    )
    assert len(distributions) == 120
    for author, distribution in distributions.items():
        dominant = max(distribution, key=lambda row: row.weight)
        assert sum(row.weight for row in distribution) == pytest.approx(1)
        assert (
            sum(tag.startswith(author.split()[0]) for tag in dominant.topic_tags)
            >= topics.TAGS_PER_LABEL - 1
        )


def test_topic_model_handles_large_vocabulary_and_authors_with_only_rare_tags(table):
    rng = random.Random(0)

    def sample_tags(topic):
        return [f"{topic} {int(10 ** rng.uniform(1, 7))}" for _ in range(60)]

    posts = [
        {"yt_user": f"{topic} {i}", "tags": sample_tags(topic)}
        for topic in "abcd"
        for i in range(800)
    ]
    authors_per_tag = Counter(tag for post in posts for tag in set(post["tags"]))
    assert len(authors_per_tag) > 100_000
    posts.append(
        {
            "yt_user": "d rare",
            "tags": [tag for tag in posts[-1]["tags"] if authors_per_tag[tag] == 1],
        }
    )
    result = topics.compute_topic_weights(table("posts_creator", *posts), topics=4)
    dominant = result.groupBy("yt_user").agg(
        F.max_by("topic", "weight").alias("topic"), F.max("weight").alias("weight")
    )
    assignments = set(rows_of(dominant.select(F.left("yt_user", F.lit(1)), "topic")))
    assert len(assignments) == len({topic for _, topic in assignments}) == 4
    assert dominant.where("weight < 0.5").isEmpty()


def test_regression_shrinks_less_toward_prior_as_sample_size_grows(spark):
    def fit_predict(num_samples):
        train_df = spark.range(num_samples).selectExpr("id % 2 * 2 - 1 AS x")
        model = regression.fit_linear(
            train_df, 3 * F.col("x"), [F.col("x")], prior=F.col("x")
        )
        return spark.range(1).selectExpr("1 AS x").select(model).first()[0]

    assert [fit_predict(n) for n in (0, 2, 8, 10, 998)] == pytest.approx(
        [3 - 2 / (n + 1) for n in (0, 2, 8, 10, 998)]
    )


def test_monthly_posts_forecast_includes_earliest_months_in_training(spark, sample_dir):
    posts = load(spark, sample_dir, "posts_creator")
    inflated_posts = posts.union(posts.where("published_at < '2024-01-01'"))
    results = map(forecasts.forecast_monthly_posts, (posts, inflated_posts))
    totals = [result.agg(F.sum("forecast_posts")).first()[0] for result in results]
    assert totals[0] != pytest.approx(totals[1], rel=1e-4)
