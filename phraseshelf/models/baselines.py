"""Baseline forecasts for benchmarking the other models.

A least-squares trend needs only two sums per phrase, and missing years contribute zero to both. The
baselines therefore run as a single aggregation over the stored rows, without building dense series.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.functions.numbers import (
    NEGLIGIBLE_THRESHOLD,
    snap_to_zero,
    zero_if_negligible,
)
from phraseshelf.models.series import HORIZON, forecast_steps
from phraseshelf.operators import corpus


def linear_forecast(bigrams: DataFrame) -> DataFrame:
    """Extrapolate each phrase's linear trend beyond the corpus's last year."""
    last_year = corpus.get_latest_year(bigrams)
    trends = _with_linear_trend(
        corpus.filter_valid_bigrams(bigrams)
        .groupBy("phrase")
        .agg(*_trend_aggregates(last_year))
    )
    return trends.withColumn("step", F.explode(forecast_steps())).select(
        "phrase",
        (F.col("step") + last_year).alias("pub_year"),
        snap_to_zero(F.col("slope")).alias("slope"),
        zero_if_negligible(_predict_trend(F.col("step"))).alias("forecast"),
    )


def backtest(bigrams: DataFrame) -> DataFrame:
    """Return each baseline's mean absolute error over the last ten years, and the `best` baseline.

    The baselines are the last known count ('last'), ten-year mean ('mean') and linear trend ('line').
    """
    origin = corpus.get_latest_year(bigrams) - HORIZON
    holdout_counts = [
        _sum_matches_between(year, year)
        for year in range(origin + 1, origin + HORIZON + 1)
    ]
    by_phrase = corpus.filter_valid_bigrams(bigrams).groupBy("phrase")
    aggregates = by_phrase.agg(
        *_trend_aggregates(origin),
        _sum_matches_between(origin, origin).alias("last"),
        (_sum_matches_between(origin - HORIZON + 1, origin) / HORIZON).alias("mean"),
        F.array(holdout_counts).alias("observed"),
    )
    baselines = {
        "last": lambda step: F.col("last"),
        "mean": lambda step: F.col("mean"),
        "line": lambda step: F.greatest(_predict_trend(step), F.lit(0.0)),
    }
    errors = {
        f"{name}_error": _mean_error(F.transform(forecast_steps(), predict))
        for name, predict in baselines.items()
    }
    scored = _with_linear_trend(
        aggregates.filter(F.col("years") >= HORIZON)
    ).withColumns(errors)
    tie_threshold = F.least(*errors) + NEGLIGIBLE_THRESHOLD
    best = F.coalesce(
        *(F.when(F.col(f"{name}_error") <= tie_threshold, name) for name in baselines)
    )
    return scored.select("phrase", *errors, best.alias("best"))


def _sum_matches_between(first_year: int, last_year: int) -> Column:
    in_range = F.col("pub_year").between(first_year, last_year)
    return F.sum(F.when(in_range, F.col("match_count")).otherwise(0))


def _trend_aggregates(origin: int) -> list[Column]:
    """Return the aggregates needed to fit a trend through `origin`, with years relative to it."""
    offset = F.col("pub_year").cast("double") - origin
    training_count = F.when(offset <= 0, F.col("match_count"))
    return [
        (1 - F.min(offset)).alias("years"),
        F.sum(training_count).alias("total"),
        F.sum(training_count * offset).alias("moment"),
    ]


def _with_linear_trend(aggregates: DataFrame) -> DataFrame:
    """Add the trend's `slope` and its `level` at the forecast origin."""
    years, total = F.col("years"), F.col("total")
    half_span = (years - 1) / 2
    year_sum_squares = years * (years * years - 1) / 12
    slope = F.coalesce(
        F.try_divide(F.col("moment") + half_span * total, year_sum_squares), F.lit(0.0)
    )
    return aggregates.withColumns(
        {"slope": slope, "level": total / years + slope * half_span}
    )


def _predict_trend(step: Column) -> Column:
    return F.col("level") + F.col("slope") * step


def _mean_error(forecast: Column) -> Column:
    abs_errors = F.zip_with(
        forecast, "observed", lambda predicted, actual: F.abs(predicted - actual)
    )
    return zero_if_negligible(
        F.aggregate(abs_errors, F.lit(0.0), lambda acc, x: acc + x) / HORIZON
    )
