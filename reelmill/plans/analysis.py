"""Creator analysis: top recent posts, monthly post counts and top tags for the creators in the user table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.text import normal_tag
from reelmill.functions.times import (
    lookback_start_date,
    month_label,
    month_label_of,
    month_number,
    time_literal,
)
from reelmill.functions.totals import total
from reelmill.operators.joins import (
    lookup_join,
    replicate_rows,
    salted_lookup_join,
    union_all,
)
from reelmill.operators.months import (
    PublicationRange,
    collect_monthly_series,
    explode_monthly_series,
)
from reelmill.operators.ranking import top_k_values, top_k_with_ties
from reelmill.sources.tables import Inputs, load_all
from reelmill.storage.lake import Lake
from reelmill.storage.scratch import materialize

TOP_K = 3
RECENT_MONTHS = 6

# Sort columns for displaying each of the seven results. Tables are stored unsorted.
DISPLAY_ORDER = {
    "top_posts_by_likes_6m": ("user_id", "rank"),
    "top_posts_by_views_6m": ("user_id", "rank"),
    "unresolved_authors": ("yt_user",),
    "posts_per_month": ("user_id", "mes"),
    "posts_per_month_dense": ("user_id", "mes"),
    "posts_per_month_pivot": ("user_id",),
    "top_tags_per_user": ("user_id", "rank"),
}


class CreatorAnalysis:
    """Analytical queries over the posts whose `yt_user` exactly matches a `user_id` in the user table.

    Results follow join semantics: if an id appears k times in the user table, each of its posts counts k times,
    or once with `dedupe_users`. Posts are never joined directly to users: they are aggregated per author first,
    and the result is scaled by k.
    """

    def __init__(
        self,
        posts: DataFrame,
        users: DataFrame,
        top_k: int = TOP_K,
        recent_months: int = RECENT_MONTHS,
        dedupe_users: bool = False,
    ):
        listing_count = F.lit(1).cast("bigint") if dedupe_users else F.count("*")
        self._listings = (
            users.where("user_id IS NOT NULL")
            .groupBy("user_id")
            .agg(listing_count.alias("listings"))
        )
        self._posts = posts.withColumnRenamed("yt_user", "user_id")
        self._counts = self._posts.groupBy(
            "user_id", month_number("published_at").alias("month")
        ).count()
        self._top = top_k
        self._recent_months = recent_months

    @cached_property
    def span(self) -> PublicationRange:
        """The publication range of all posts, matched or not. Its end is the lookback window's reference time."""
        return PublicationRange.of(self._posts)

    def recent_post_count(self) -> DataFrame:
        """Return one row with the reference time and the number of recent posts by known creators."""
        counts = (
            self._recent_posts()
            .groupBy("user_id")
            .count()
            .join(self._listings, "user_id")
        )
        return counts.agg(
            time_literal(self.span.latest).alias("reference_time"),
            total(F.col("count") * F.col("listings")).alias("recent_posts"),
        )

    def top_recent_posts(self, measure: str) -> DataFrame:
        """Return each creator's top recent posts by `likes` or `views`, including ties and ranking nulls last."""
        recent_posts = self._recent_posts()
        top_values = (
            top_k_values(recent_posts, ["user_id"], measure, self._top)
            .join(self._listings, "user_id")
            .withColumn("rank", (F.col("rank") - 1) * F.col("listings") + 1)
            .where(F.col("rank") <= self._top)
        )
        top_posts = _replicate_per_listing(
            salted_lookup_join(recent_posts, top_values, ["user_id", measure])
        )
        return top_posts.select("user_id", "title", measure, F.col("rank").cast("int"))

    def unresolved_authors(self) -> DataFrame:
        """Return the authors missing from the user table, including null if a post has no author."""
        authors = self._counts.select("user_id").distinct()
        return authors.join(self._listings, "user_id", "left_anti").withColumnRenamed(
            "user_id", "yt_user"
        )

    def posts_per_month(self) -> DataFrame:
        """Count posts per creator and month, omitting empty months. Undated posts count under a null month."""
        return _format_monthly_posts(self._counts.join(self._listings, "user_id"))

    def posts_per_month_dense(self) -> DataFrame:
        """Count each known creator's posts for every month in the publication range, filling gaps with zero."""
        series = self._listings.join(
            collect_monthly_series(self._counts, ["user_id"], ["count"]),
            "user_id",
            "left",
        )
        calendar = F.sequence(self.span.first_month, self.span.last_month)
        return _format_monthly_posts(
            explode_monthly_series(_replicate_per_listing(series), calendar)
        )

    def posts_per_month_pivot(self, months: list[str] | None = None) -> DataFrame:
        """Pivot and sum the dense counts into one row per creator and one column per month.

        `months` selects the columns by yyyy/MM label and defaults to every month in the publication range.
        """
        months = (
            [month_label_of(month) for month in self.span.months]
            if months is None
            else months
        )
        if not months:
            return self._listings.select("user_id").where(F.lit(False))
        by_author = (
            self._counts.repartition("user_id")
            .withColumn("mes", _month_label_column())
            .groupBy("user_id")
        )
        pivoted = self._listings.join(
            by_author.pivot("mes", months).sum("count"), "user_id", "left"
        ).fillna(0)
        # An id that appears k times has k dense rows per month, each with its post count scaled by k.
        return pivoted.selectExpr(
            "user_id",
            *(f"`{month}` * listings * listings AS `{month}`" for month in months),
        )

    def top_tags(self) -> DataFrame:
        """Return each creator's most used tags over all time, including ties."""
        ranked_tags = top_k_with_ties(
            count_tags(self._posts, "user_id"), ["user_id"], "uses", self._top
        )
        return lookup_join(ranked_tags, self._listings, ["user_id"]).select(
            "user_id", "tag", (F.col("uses") * F.col("listings")).alias("qtd"), "rank"
        )

    def results(self) -> dict[str, DataFrame]:
        """Return the seven results by name. The monthly counts are materialized because four results reuse them."""
        self._counts = materialize(self._counts, "counts")
        return {
            "top_posts_by_likes_6m": self.top_recent_posts("likes"),
            "top_posts_by_views_6m": self.top_recent_posts("views"),
            "unresolved_authors": self.unresolved_authors(),
            "posts_per_month": self.posts_per_month(),
            "posts_per_month_dense": self.posts_per_month_dense(),
            "posts_per_month_pivot": self.posts_per_month_pivot(),
            "top_tags_per_user": self.top_tags(),
        }

    def _recent_posts(self) -> DataFrame:
        start = self.span.latest and lookback_start_date(
            self.span.latest, self._recent_months
        )
        return self._posts.where(F.col("published_at") >= time_literal(start))


def _format_monthly_posts(counts: DataFrame) -> DataFrame:
    return counts.select(
        "user_id", _month_label_column(), F.expr("count * listings AS publicacoes")
    )


def _replicate_per_listing(df: DataFrame) -> DataFrame:
    return replicate_rows(df, F.col("listings"), "listing")


def _month_label_column() -> Column:
    return month_label(F.col("month")).alias("mes")


def count_tags(posts: DataFrame, creator_col: str) -> DataFrame:
    """Count the `uses` of each `tag` per creator. Every array element counts, including nulls and duplicates."""
    exploded = posts.select(creator_col, F.explode("tags").alias("tag"))
    return exploded.groupBy(creator_col, normal_tag("tag").alias("tag")).agg(
        F.count("*").alias("uses")
    )


def pack_months(pivoted: DataFrame) -> DataFrame:
    """Convert the pivot to a fixed schema: user id, first month label and an array of monthly counts."""
    months = pivoted.columns[1:]
    return pivoted.select(
        "user_id",
        F.lit(months[0] if months else None).cast("string").alias("first_month"),
        F.array(*months).cast("array<bigint>").alias("counts"),
    )


def analyze_creators(lake: Lake, dedupe_users: bool = False) -> dict[str, DataFrame]:
    """Analyze the export layer's posts and users, and write every result to the analysis layer.

    Writes the seven results plus `recent_post_count`, which includes the reference time.
    """
    posts = lake.read("export", "posts_creator")
    users = lake.read("export", "users_yt")
    analysis = CreatorAnalysis(posts, users, dedupe_users=dedupe_users)
    results = {**analysis.results(), "recent_post_count": analysis.recent_post_count()}
    return lake.overwrite_all("analysis", results)


def compute_control_totals(results: dict[str, DataFrame]) -> DataFrame:
    """Return the `row_count` and measure `total` for each of the seven results."""
    month_counts = F.array(*results["posts_per_month_pivot"].columns[1:]).cast(
        "array<bigint>"
    )
    measures = {
        "top_posts_by_likes_6m": "likes",
        "top_posts_by_views_6m": "views",
        "unresolved_authors": F.lit(0),
        "posts_per_month": "publicacoes",
        "posts_per_month_dense": "publicacoes",
        "posts_per_month_pivot": F.aggregate(
            month_counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x
        ),
        "top_tags_per_user": "qtd",
    }
    return union_all(
        results[name].agg(
            F.lit(name).alias("analysis"),
            F.count("*").alias("row_count"),
            total(measure).alias("total"),
        )
        for name, measure in measures.items()
    )


def _load_analysis(spark: SparkSession, inputs: Inputs) -> CreatorAnalysis:
    return CreatorAnalysis(*load_all(spark, inputs, "posts_creator", "users_yt"))


def run_recent_post_count(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the latest post's timestamp and the number of posts by known creators in the six months up to it."""
    return _load_analysis(spark, inputs).recent_post_count()


def run_top_posts_by_likes_6m(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each known creator's top three posts by likes in the last six months, including ties."""
    return _load_analysis(spark, inputs).top_recent_posts("likes")


def run_top_posts_by_views_6m(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each known creator's top three posts by views in the last six months, including ties."""
    return _load_analysis(spark, inputs).top_recent_posts("views")


def run_unresolved_authors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the authors excluded from the analysis because no wiki page resolved to their id."""
    return _load_analysis(spark, inputs).unresolved_authors()


def run_posts_per_month(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each known creator's monthly post counts, omitting months with no posts."""
    return _load_analysis(spark, inputs).posts_per_month()


def run_posts_per_month_dense(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return zero-filled monthly post counts, for charts that must show months with no posts."""
    return _load_analysis(spark, inputs).posts_per_month_dense()


def run_posts_per_month_pivot(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write the creator-by-month pivot table and return it with the month columns packed into an array."""
    pivoted = _load_analysis(spark, inputs).posts_per_month_pivot()
    return pack_months(
        Lake.scratch(spark, "pivot").overwrite(
            "analysis", "posts_per_month_pivot", pivoted
        )
    )


def run_top_tags_per_user(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each known creator's three most used tags, including ties."""
    return _load_analysis(spark, inputs).top_tags()


def run_analyze_creators(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write all results of the creator analysis as tables, and return their control totals."""
    lake = Lake.scratch(spark, "analysis")
    for name in ("posts_creator", "users_yt"):
        lake.register_source("export", name, inputs, name)
    return compute_control_totals(analyze_creators(lake))
