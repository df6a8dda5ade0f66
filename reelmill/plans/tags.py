"""Tag analytics: performance, trends, frequent itemsets and creator similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmill.functions.text import normal_tag, tag_set
from reelmill.functions.times import month_label
from reelmill.operators.itemsets import find_frequent_itemsets
from reelmill.operators.joins import lookup_join
from reelmill.operators.ranking import top_k_values
from reelmill.operators.similarity import find_similar_pairs
from reelmill.plans.engagement import select_authored_posts_with_month
from reelmill.sources.tables import Inputs, load

TRENDING_TOP_N = 10

# Maximum itemset size, and minimum support both as a post count and as a fraction of all tagged posts.
ITEMSET_MAX_TAGS = 4
ITEMSET_MIN_POSTS = 5
ITEMSET_MIN_SUPPORT = Fraction(1, 1000)

# Minimum distinct tags for an author to be compared, and minimum Jaccard similarity for a pair to match.
SIMILAR_MIN_TAGS = 10
SIMILARITY_THRESHOLD = Fraction(1, 2)


def explode_tags(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode posts into one row per non-empty, normalized `tag`, keeping `columns`. Tags are not deduplicated."""
    exploded = posts.select(*columns, F.explode("tags").alias("tag"))
    return exploded.where(F.trim("tag") != "").withColumn("tag", normal_tag("tag"))


def tag_performance(posts: DataFrame) -> DataFrame:
    """Compute each tag's post, author and view counts, and `mean_lift`: mean views relative to the author's average."""
    valid_posts = posts.where("yt_user IS NOT NULL AND views IS NOT NULL")
    author_avg_views = valid_posts.groupBy("yt_user").agg(
        F.avg("views").alias("usual_views")
    )
    author_tag_totals = (
        valid_posts.select("yt_user", "views", F.explode(tag_set("tags")).alias("tag"))
        .groupBy("yt_user", "tag")
        .agg(F.count("*").alias("posts"), F.sum("views").alias("views"))
    )
    total_lift = F.sum(F.try_divide("views", "usual_views"))
    posts_with_lift = F.sum(F.when(F.col("usual_views") != 0, F.col("posts")))
    return (
        lookup_join(author_tag_totals, author_avg_views, ["yt_user"])
        .groupBy("tag")
        .agg(
            F.sum("posts").alias("posts"),
            F.count("*").alias("authors"),
            F.sum("views").alias("views"),
            (total_lift / posts_with_lift).alias("mean_lift"),
        )
    )


def trending_tags(posts: DataFrame, top_n: int = TRENDING_TOP_N) -> DataFrame:
    """Return each month's top tags by `gain` in distinct authors over the previous calendar month."""
    author_tags = explode_tags(
        select_authored_posts_with_month(posts), "month", "yt_user"
    ).distinct()
    author_counts = author_tags.groupBy("tag", "month").agg(
        F.count("*").alias("authors")
    )
    prev_month_window = Window.partitionBy("tag").orderBy("month").rangeBetween(-1, -1)
    gains = author_counts.withColumn(
        "gain",
        F.col("authors") - F.zeroifnull(F.max("authors").over(prev_month_window)),
    )
    # Safe to broadcast: each calendar month has at most `top_n` gain values, regardless of how many tags tie.
    top_gains = F.broadcast(
        top_k_values(gains.where("gain > 0"), ["month"], "gain", top_n)
    )
    return gains.join(top_gains, ["month", "gain"]).select(
        month_label(F.col("month")).alias("year_month"),
        "tag",
        "authors",
        "gain",
        "rank",
    )


def frequent_tag_sets(posts: DataFrame) -> DataFrame:
    """Find frequent tag itemsets and their `lift` relative to independent occurrence."""
    baskets = posts.select(tag_set("tags").alias("items"))
    itemsets = find_frequent_itemsets(
        baskets, ITEMSET_MAX_TAGS, ITEMSET_MIN_POSTS, ITEMSET_MIN_SUPPORT
    )
    return itemsets.withColumnsRenamed({"items": "tags", "support": "posts"})


def find_similar_creators(posts: DataFrame) -> DataFrame:
    """Find author pairs with similar tag sets. About 2% of the pairs near the threshold may be missed."""
    pairs = find_similar_pairs(
        explode_tags(posts, "yt_user").dropna().toDF("owner", "item"),
        SIMILARITY_THRESHOLD,
        SIMILAR_MIN_TAGS,
    )
    return pairs.withColumnsRenamed(
        {"a": "user_a", "b": "user_b", "shared": "shared_tags"}
    )


def run_tag_performance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each tag's usage and how its posts' views compare with their authors' averages."""
    return tag_performance(load(spark, inputs, "posts_creator"))


def run_trending_tags(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each month's top ten tags by month-over-month increase in distinct authors, including ties."""
    return trending_tags(load(spark, inputs, "posts_creator"))


def run_frequent_tag_sets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find sets of two to four tags that frequently co-occur on the same post."""
    return frequent_tag_sets(load(spark, inputs, "posts_creator"))


def run_similar_creators(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find author pairs whose tags have a Jaccard similarity of at least 0.5, such as sister or competing channels."""
    return find_similar_creators(load(spark, inputs, "posts_creator"))
