"""Phrase frequency forecasts, trend clustering, and imputation of missing volume fields."""

from pyspark.sql import DataFrame, SparkSession

from phraseshelf.models import (
    arima,
    baselines,
    books,
    clusters,
    comparison,
    neighbors,
    pooled,
    shifts,
    smoothing,
)
from phraseshelf.models.curves import decade_curves
from phraseshelf.operators import corpus
from phraseshelf.operators.series import phrase_series
from phraseshelf.sources.tables import read_table, read_tables


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline ten-year forecast for every phrase from its linear trend.

    One row per phrase and forecast year. The trend is fitted to all years since the phrase first
    appeared, and `forecast` is clamped to a minimum of 0.
    """
    return baselines.linear_forecast(read_table(spark, data_dir, "bigrams"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three baseline forecasts on each phrase's last ten years, and select the best.

    One row per phrase with at least twenty years of history, with each baseline's mean absolute
    error: 'last' (last count), 'mean' (trailing ten-year mean) and 'line' (linear trend).
    """
    return baselines.backtest(read_table(spark, data_dir, "bigrams"))


def damped_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every phrase by exponential smoothing, with parameters tuned per phrase.

    One row per phrase and each of the next ten years. The trend is damped, so a recent rise is not
    extrapolated indefinitely. `alpha` and `beta` are the phrase's best-fit smoothing parameters.
    """
    return smoothing.forecast(*_load_series_and_last_year(spark, data_dir))


def auto_arima_forecast(
    spark: SparkSession, data_dir: str, *, max_order: int = arima.DEFAULT_MAX_ORDER
) -> DataFrame:
    """Select and fit an ARIMA model for every phrase, and forecast with 80% and 95% intervals.

    One row per phrase and each of the next ten years. It has the orders `p`, `d` and `q`, the
    coefficients and the `aicc` of the model of ln(1 + count), and the `forecast` and its bounds as
    counts. `p` and `q` are at most `max_order`, and `converged` flags whether the fit converged.
    """
    return arima.forecast(
        *_load_series_and_last_year(spark, data_dir), max_order=max_order
    )


def pooled_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model on all phrases, and backtest it and its 80% intervals on the last ten years.

    One row per phrase and holdout year, for phrases that predate the holdout period. Each row has
    the `observed` count and the out-of-sample `forecast`, `low` and `high`.
    """
    return pooled.backtest(*_load_series_and_last_year(spark, data_dir))


def forecast_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every forecast model on the last ten years, to choose the one to serve.

    One row per `model` and `years_ahead`, with its `log_error` and the `coverage` of its 80%
    interval.
    """
    return comparison.evaluate_models(*_load_series_and_last_year(spark, data_dir))


def phrase_level_shifts(
    spark: SparkSession, data_dir: str, *, min_explained: float = 0.8
) -> DataFrame:
    """Detect persistent level shifts in each phrase's share of the corpus.

    Returns the first year of the new level, and the matches per million `before` and `after`. The
    shift must explain at least `min_explained` of the variance in the phrase's share, and more than
    a linear trend does.
    """
    bigrams = read_table(spark, data_dir, "bigrams")
    # Safe to collect: one row per calendar year, regardless of corpus size.
    year_totals = dict(corpus.compute_year_totals(bigrams).collect())
    return shifts.detect_level_shifts(
        phrase_series(bigrams), year_totals, min_explained
    )


def trend_clusters(spark: SparkSession, data_dir: str, *, count: int = 8) -> DataFrame:
    """Cluster all phrases by trend curve, such as early decline or recent growth.

    A curve is the phrase's share of each decade, normalized so that only its shape matters. One row
    per phrase, with its `cluster_id` below `count` and its `distance` from the cluster centroid.
    """
    return clusters.cluster_curves(
        decade_curves(read_table(spark, data_dir, "bigrams")), count
    )


def approx_trend_neighbors(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Find each phrase's approximate nearest neighbors by trend curve.

    Returns `count` neighbors per phrase, nearest first. Curves are as in `trend_clusters`. Each
    `distance` is exact, but the search may miss a nearer phrase.
    """
    return neighbors.find_nearest_neighbors(
        decade_curves(read_table(spark, data_dir, "bigrams")), count
    )


def predict_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from titles, to recover volumes dropped for a missing category.

    One row per title, with its most frequent `category` and the `predicted` one. `data_set` is
    'train', 'unlabeled', or 'test' for the titles held out for model evaluation.
    """
    return books.predict_categories(read_table(spark, data_dir, "volume_hits"))


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for unrated volumes, so that a phrase's rating covers all its books.

    One row per book, with its mean `rating` and the `predicted` one. `data_set` is 'train',
    'unrated', or 'test' for the books held out for model evaluation.
    """
    return books.predict_ratings(
        *read_tables(spark, data_dir, "volume_hits", "reader_ratings")
    )


def _load_series_and_last_year(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, int]:
    bigrams = read_table(spark, data_dir, "bigrams")
    return phrase_series(bigrams), corpus.get_latest_year(bigrams)
