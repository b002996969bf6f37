"""A pooled forecast model for all phrases, with empirical prediction intervals.

A single phrase has too little history to learn how trends continue, so training data is pooled
across phrases. The model regresses future ln(1 + count) on the medians of lagged windows, which are
robust to single-year spikes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.models.regression import fit_linear
from phraseshelf.models.series import HORIZON, forecast_steps
from phraseshelf.operators.series import BLOCK_YEARS, concat_block_counts
from phraseshelf.scratch import materialize

# Feature windows as inclusive (min_lag, max_lag) ranges, in years before the forecast origin.
LAG_WINDOWS = (
    (0, 0),
    (1, 1),
    (0, 2),
    (0, 4),
    (5, 9),
    (10, 14),
    (15, 19),
    (20, 28),
    (29, 39),
)
# Residual quantiles for an 80% prediction interval.
INTERVAL = (0.1, 0.9)
# Iteratively reweighted least squares, with a floor on residuals, approximates median regression.
IRLS_ITERATIONS = 2
MIN_RESIDUAL = 0.05
# Rare phrases are noisier, so residuals are binned by the integer part of the predicted log count.
NUM_BANDS = 6
# Pseudocount that shrinks each band's residual quantiles toward the quantiles across all bands.
BAND_PRIOR = 25

_LEVEL_COLUMNS = [f"level_{min_lag}_{max_lag}" for min_lag, max_lag in LAG_WINDOWS]
_FEATURES = ["step", *_LEVEL_COLUMNS, *(f"{level}_by_step" for level in _LEVEL_COLUMNS)]


def backtest(series: DataFrame, last_year: int) -> DataFrame:
    """Forecast the ten holdout years through `last_year`, with prediction intervals."""
    origin = last_year - HORIZON
    features = materialize(_build_origin_features(series, [origin - HORIZON, origin]))
    training = _explode_horizons(features.filter(F.col("origin") < origin))
    log_forecast = F.greatest(_fit(training), F.lit(0.0))
    band = F.least(F.floor("centre"), F.lit(NUM_BANDS - 1))

    def add_predictions(examples: DataFrame) -> DataFrame:
        return examples.withColumn("centre", log_forecast).withColumn("band", band)

    def predict_count(margin: Column) -> Column:
        return F.expm1(F.greatest(F.col("centre") + margin, F.lit(0.0)))

    predictions = add_predictions(
        _explode_horizons(features.filter(F.col("origin") == origin))
    )
    margins = F.broadcast(_error_quantiles(add_predictions(training)))
    return predictions.join(margins, ["step", "band"], "left").select(
        "phrase",
        (F.col("origin") + F.col("step")).alias("pub_year"),
        "observed",
        F.expm1("centre").alias("forecast"),
        predict_count(F.least(F.get("margins", 0), F.lit(0.0))).alias("low"),
        predict_count(F.greatest(F.get("margins", 1), F.lit(0.0))).alias("high"),
    )


def _build_origin_features(series: DataFrame, origins: list[int]) -> DataFrame:
    """Build lag features and future target counts for each phrase and forecast origin."""
    min_year = min(origins) - max(max_lag for _, max_lag in LAG_WINDOWS)
    blocks = range(
        min_year - min_year % BLOCK_YEARS, max(origins) + HORIZON + 1, BLOCK_YEARS
    )

    def slice_counts(offset: int, num_years: int) -> Column:
        return F.expr(f"slice(counts, origin + {offset + 1 - blocks[0]}, {num_years})")

    def compute_log_median(min_lag: int, max_lag: int) -> Column:
        return F.log1p(
            F.sort_array(slice_counts(-max_lag, max_lag - min_lag + 1))[
                (max_lag - min_lag) // 2
            ]
        )

    dense = series.withColumn("counts", concat_block_counts(blocks))
    with_origin = dense.withColumn("origin", F.explode(F.lit(origins)))
    return with_origin.filter(F.col("first_year") <= F.col("origin")).select(
        "phrase",
        "origin",
        *(
            compute_log_median(*window).alias(name)
            for name, window in zip(_LEVEL_COLUMNS, LAG_WINDOWS)
        ),
        slice_counts(1, HORIZON).alias("followed"),
    )


def _explode_horizons(features: DataFrame) -> DataFrame:
    """Explode to one row per forecast step, adding interactions so level effects can vary by step."""
    exploded = features.withColumn("step", F.explode(forecast_steps()))
    observed = F.element_at("followed", F.col("step"))
    interactions = {
        f"{level}_by_step": F.col(level) * F.col("step") for level in _LEVEL_COLUMNS
    }
    return exploded.withColumns(
        {"observed": observed, "target": F.log1p(observed), **interactions}
    )


def _fit(examples: DataFrame) -> Column:
    if examples.isEmpty():
        return F.col(_LEVEL_COLUMNS[0])
    prediction = fit_linear(examples, _FEATURES, "target")
    for _ in range(IRLS_ITERATIONS):
        abs_residual = F.greatest(
            F.abs(F.col("target") - prediction), F.lit(MIN_RESIDUAL)
        )
        prediction = fit_linear(examples, _FEATURES, "target", weight=1 / abs_residual)
    return prediction


def _error_quantiles(predictions: DataFrame) -> DataFrame:
    """Compute residual quantiles per (step, band), shrinking sparse bands toward step-wide values."""
    # Rounding to two decimals keeps cardinality low, so exact quantiles need little memory.
    residual = F.rint((F.col("target") - F.col("centre")) * 100) / 100
    quantiles = predictions.groupingSets(
        [["step", "band"], ["step"]], "step", "band"
    ).agg(
        F.percentile(residual, list(INTERVAL)).alias("margins"),
        F.count("*").alias("examples"),
    )
    weight = F.when(F.isnull("band"), BAND_PRIOR).otherwise(F.col("examples"))
    target_bands = F.sequence(
        F.ifnull("band", F.lit(0)), F.ifnull("band", F.lit(NUM_BANDS - 1))
    )
    exploded = quantiles.withColumn("weight", weight).withColumn(
        "band", F.explode(target_bands)
    )
    smoothed = [
        F.sum(F.col("weight") * F.get("margins", i)) / F.sum("weight") for i in (0, 1)
    ]
    return exploded.groupBy("step", "band").agg(F.array(smoothed).alias("margins"))
