"""Forecast authors' monthly post counts and video views, and report them alongside the actual values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmill.functions.times import EPOCH, month_label, time_literal
from reelmill.learning.regression import fit_linear
from reelmill.operators.months import (
    PublicationRange,
    collect_monthly_series,
    explode_monthly_series,
)
from reelmill.plans.engagement import select_authored_posts_with_month
from reelmill.sources.readings import get_latest_per_day, get_valid_readings
from reelmill.sources.tables import Inputs, load
from reelmill.storage.scratch import materialize, materialize_with_metrics

# Rolling window sizes, in months, for the features of the post count model.
LOOKBACK_MONTHS = (1, 2, 3, 6, 12)
# A training example this many months before the target month gets half the sample weight.
HALF_LIFE_MONTHS = 12

MIN_DAYS_READ = 5
# A decay estimate from this many examples is weighted equally with its prior. With none, growth decays as 1 / age.
PRIOR_EXAMPLES = 10
DEFAULT_DECAY = 1.0
SECONDS_PER_DAY = 86_400


def forecast_monthly_posts(posts: DataFrame) -> DataFrame:
    """Return `forecast_posts` and `actual_posts` in the last complete month for each author who posted before it.

    ln(1 + posts) is regressed on the author's mean post count over each of the `LOOKBACK_MONTHS` windows and on the
    recency of their last post. The model is trained on all months before the target, with recent ones weighted higher.
    Months in which nobody posted are excluded because they are gaps in the export.
    """
    target_month = PublicationRange.of(posts).last_month - 1
    monthly_counts = (
        select_authored_posts_with_month(posts)
        .groupBy("yt_user", "month")
        .agg(F.count("*").alias("posts"))
    )
    authors = collect_monthly_series(monthly_counts, ["yt_user"], ["posts"]).where(
        F.col("first_month") < target_month
    )

    author_window = Window.partitionBy("yt_user").orderBy("month")
    last_active = F.max(F.when(F.col("posts") > 0, F.col("month"))).over(
        author_window.rowsBetween(-max(LOOKBACK_MONTHS), -1)
    )
    features = {
        f"mean_{months}": F.log1p(
            F.avg("posts").over(author_window.rowsBetween(-months, -1))
        )
        for months in LOOKBACK_MONTHS
    }
    features["recency"] = F.zeroifnull(1 / (F.col("month") - last_active))
    features_df = explode_monthly_series(
        authors, F.sequence("first_month", target_month)
    ).withColumns(features)
    features_df, metrics = materialize_with_metrics(
        features_df.where("month > first_month"),
        "months",
        covered=F.collect_set(F.when(F.col("posts") > 0, F.col("month"))),
    )

    training_df = features_df.where(
        (F.col("month") < target_month) & F.col("month").isin(*metrics["covered"])
    )
    weight = HALF_LIFE_MONTHS / (HALF_LIFE_MONTHS + target_month - F.col("month"))
    predicted_log_posts = fit_linear(
        training_df,
        F.log1p("posts"),
        [F.col(name) for name in features],
        F.col("mean_3"),
        weight,
    )
    return features_df.where(F.col("month") == target_month).select(
        "yt_user",
        month_label(F.col("month")).alias("year_month"),
        F.col("posts").alias("actual_posts"),
        F.greatest(F.expm1(predicted_log_posts), F.lit(0.0)).alias("forecast_posts"),
    )


def forecast_video_views(readings: DataFrame) -> DataFrame:
    """Return `forecast_views` for the last daily reading of each video with at least `MIN_DAYS_READ` days of readings.

    Daily view gain is modelled as a power-law decay in the video's age. The exponent is fitted on all but each
    video's last reading, then used to extrapolate the latest gain to the time of that held-out reading.
    """
    daily_gains = materialize(_compute_daily_gains(readings), "growth")
    decay = _fit_decay_exponent(
        daily_gains.where("NOT is_last AND gain > 0 AND gain_before > 0 AND ageing > 1")
    )
    expected_gain = F.greatest("gain_before", F.lit(0.0)) * F.pow("ageing", -decay)
    return daily_gains.where(
        F.col("is_last") & (F.col("days_read") >= MIN_DAYS_READ)
    ).select(
        "video_id",
        "read_at",
        "previous_views",
        F.col("views").alias("actual_views"),
        (F.col("previous_views") + F.zeroifnull(expected_gain * F.col("days"))).alias(
            "forecast_views"
        ),
    )


def _compute_daily_gains(readings: DataFrame) -> DataFrame:
    """Compute each daily reading's view `gain` per day, the previous gain, and their intervals' age ratio (`ageing`)."""

    def to_epoch_days(timestamp: Column | str) -> Column:
        return (
            F.timestamp_diff("SECOND", time_literal(EPOCH), timestamp) / SECONDS_PER_DAY
        )

    daily_readings = get_latest_per_day(
        get_valid_readings(readings).where("views > 0"),
        "read_at",
        "published_at",
        "views",
    )
    video_window = Window.partitionBy("video_id").orderBy("read_day")
    # Publication times can be missing or change; a video is at least as old as its first reading.
    published_day = F.min(to_epoch_days(F.least("published_at", "read_at"))).over(
        video_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    age, age_lag1, age_lag2 = (
        F.lag(to_epoch_days("read_at"), offset).over(video_window) - published_day
        for offset in range(3)
    )
    views_lag1, views_lag2 = (
        F.lag("views", offset).over(video_window) for offset in (1, 2)
    )
    return daily_readings.select(
        "video_id",
        "read_at",
        "views",
        views_lag1.alias("previous_views"),
        F.row_number().over(video_window).alias("days_read"),
        F.lead("read_day").over(video_window).isNull().alias("is_last"),
        (age - age_lag1).alias("days"),
        F.try_divide(F.col("views") - views_lag1, age - age_lag1).alias("gain"),
        F.try_divide(views_lag1 - views_lag2, age_lag1 - age_lag2).alias("gain_before"),
        F.try_divide(age + age_lag1, age_lag1 + age_lag2).alias("ageing"),
        F.floor(2 * F.log2(1 + age_lag1)).alias("age_band"),
    )


def _fit_decay_exponent(training_df: DataFrame) -> Column:
    """Estimate the decay exponent per `age_band`, using the median because counter corrections cause extreme outliers.

    Each band is shrunk towards the global median according to its sample size, and the global median towards the
    default. Band width doubles every two bands, so there are fewer than fifty to collect.
    """
    exponent = F.log(F.col("gain_before") / F.col("gain")) / F.log("ageing")
    band_stats = training_df.rollup("age_band").agg(
        F.percentile_approx(exponent, 0.5, 1_000), F.count("*")
    )
    medians = {
        band: (max(median, 0.0), count) for band, median, count in band_stats.collect()
    }

    def shrink(median: float, count: int, prior: float) -> float:
        return (median * count + prior * PRIOR_EXAMPLES) / (count + PRIOR_EXAMPLES)

    global_decay = shrink(*medians.pop(None, (0.0, 0)), DEFAULT_DECAY)
    band_decays = (
        F.when(F.col("age_band") == band, shrink(*stats, global_decay))
        for band, stats in medians.items()
    )
    return F.coalesce(*band_decays, F.lit(global_decay))


def run_forecast_monthly_posts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each author's forecast and actual post counts for the last complete month."""
    return forecast_monthly_posts(load(spark, inputs, "posts_creator"))


def run_forecast_video_views(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each video's forecast and actual view counts at its latest reading."""
    return forecast_video_views(load(spark, inputs, "post_readings"))
