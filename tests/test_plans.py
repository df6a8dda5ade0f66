"""Check physical plans for large tables: pushdown, map-side reduction, skew handling and no cross joins."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from reelmill.operators.joins import lookup_join, replicate_rows, salted_lookup_join
from reelmill.operators.ranking import top_k_with_ties
from reelmill.plans import analysis, audits, engagement, extraction, growth, models
from reelmill.plans.raw_layer import CREATORS, POSTS, import_tables
from reelmill.sources.tables import load_all


@pytest.fixture(autouse=True)
def as_if_large(settings):
    """Simulate large tables by disabling auto-broadcast and lowering the skew threshold to a few kilobytes."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return 120,000 rows, a third of which share the same key and value."""
    return spark.range(120_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 20000)) AS key",
        "if(id % 3 = 0, 0, id) AS value",
        "xxhash64(id) AS payload",
    )


def max_partition_size(df):
    return (
        df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .task.value_counts()
        .max()
    )


def test_lookup_join_splits_hot_key_unlike_plain_join(skewed):
    means = skewed.groupBy("key").agg(F.avg("value"))
    assert max_partition_size(skewed.join(means, "key")) >= 40_000
    assert max_partition_size(lookup_join(skewed, means, ["key"])) < 8_000


def test_lookup_join_handles_skew_before_group_by_on_join_key(skewed, plan):
    means = skewed.groupBy("key").agg(F.avg("value").alias("mean"))
    aggregated = (
        lookup_join(skewed, means, ["key"])
        .groupBy("key")
        .agg(F.max(F.col("payload") + F.col("mean")))
    )
    aggregated.collect()
    assert "skew=true" in plan(aggregated)


def test_salted_lookup_join_distributes_duplicate_rows_missed_by_aqe(skewed):
    duplicates = skewed.drop("payload")
    means = duplicates.groupBy("key").agg(F.avg("value"))
    unsalted_size = max_partition_size(lookup_join(duplicates, means, ["key"]))
    assert unsalted_size >= 40_000
    # The hot key is split into 16 salt buckets, a few of which hash to the same one of the 32 partitions.
    assert (
        max_partition_size(salted_lookup_join(duplicates, means, ["key"]))
        < unsalted_size / 3
    )


def test_replicate_rows_distributes_replicas_across_partitions(skewed):
    counts = skewed.groupBy("key").count()
    assert max_partition_size(replicate_rows(counts, F.col("count"), "number")) < 8_000


def test_top_k_distributes_fully_tied_group_across_partitions(skewed, plan):
    top_k = top_k_with_ties(skewed, ["key"], "value", 3)
    assert "row_number(), 3, Partial" in plan(top_k)
    assert top_k.where("key = 'hot'").count() == 40_000
    assert max_partition_size(top_k) < 8_000


def test_intermediate_view_splits_skewed_channel_without_aqe(spark, lake, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    creators = spark.range(3_000).selectExpr(
        "string(id) AS handle", "string(id) AS channel_id"
    )
    posts = spark.range(96_000).selectExpr(
        "string(id) AS video_id",
        "string(if(id % 3 = 0, 0, id % 3000)) AS channel_id",
        "localtimestamp() published_at",
    )
    import_tables(lake, {CREATORS: creators, POSTS: posts})
    joined = models.publish_views(lake)["int_creators_posts"]
    assert joined.count() == 96_000
    assert max_partition_size(joined.select("handle")) < 2 * 96_000 / 32


def test_build_models_scans_and_joins_raw_posts_once(
    spark, lake, sample_dir, plan, monkeypatch
):
    creators, posts = load_all(spark, sample_dir, "raw_creators", "raw_posts")
    import_tables(lake, {CREATORS: creators, POSTS: posts})
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    models.build_models(lake)
    assert (
        len(
            re.findall(
                r"\(\d+\) Scan parquet \S+raw\.posts", "".join(map(plan, written_dfs))
            )
        )
        == 1
    )


def test_six_month_filter_is_pushed_down_and_columns_are_pruned(
    spark, sample_dir, plan
):
    plan_text = plan(analysis.run_top_posts_by_likes_6m(spark, sample_dir))
    assert (
        len(
            re.findall(
                r"PushedFilters: .*GreaterThanOrEqual\(published_at,2026-02-15",
                plan_text,
            )
        )
        == 2
    )
    assert not re.search(r"ReadSchema: .*(tags|views|wiki_page)", plan_text)


def test_valid_response_body_is_parsed_once_and_filters_are_pushed_down(
    spark, sample_dir, plan
):
    plan_text = plan(extraction.run_parse_playlist_pages(spark, sample_dir))
    valid_body_plan = re.sub(
        r"\.trouble\) THEN .*? ELSE .*? END, lambda \w+#\d+, false\)\)", "", plan_text
    )
    assert valid_body_plan.count("from_json(") == 1
    assert (
        "EqualTo(endpoint,playlist)" in plan_text and "EqualTo(status,200)" in plan_text
    )


@pytest.mark.parametrize(
    "report", [extraction.run_parse_playlist_pages, extraction.run_parse_video_stats]
)
def test_response_body_is_not_shuffled(spark, sample_dir, plan, report):
    (shuffled_columns,) = re.findall(
        r"\) Exchange\nInput (.*)", plan(report(spark, sample_dir))
    )
    assert "body" not in shuffled_columns


@pytest.mark.parametrize(
    "report",
    [
        analysis.run_posts_per_month_dense,
        analysis.run_recent_post_count,
        analysis.run_top_tags_per_user,
        audits.run_watchlist_freshness_audit,
        engagement.run_breakout_posts,
        engagement.run_creator_cohort_retention,
        engagement.run_monthly_engagement_trend,
        engagement.run_rolling_top_posts_6m,
        extraction.run_refresh_run_report,
        extraction.run_stats_request_batches,
        growth.run_first_week_views,
        lambda spark, data_dir: models.posts_per_month(
            models.creators_posts(
                *load_all(spark, data_dir, "raw_creators", "raw_posts")
            )
        ),
    ],
)
def test_plan_has_no_cross_joins_forced_broadcasts_or_python_udfs(
    spark, sample_dir, plan, report
):
    assert not re.search(
        "Cartesian|Broadcast|Python|InPandas", plan(report(spark, sample_dir))
    )
