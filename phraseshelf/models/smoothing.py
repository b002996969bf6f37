"""Exponential smoothing of ln(1 + count) with a damped trend (Gardner and McKenzie, 1985).

The recurrence cannot be expressed as an aggregate, so it runs year by year in NumPy, vectorized
over all phrases in a batch and all candidate parameters.
"""

from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraseshelf.functions.numbers import NEGLIGIBLE_THRESHOLD, EPSILON
from phraseshelf.models.series import HORIZON, log_counts
from phraseshelf.operators.batches import map_batches, to_list_array
from phraseshelf.operators.series import count_in_year

DAMPING = 0.9
# Grid of smoothing parameters for the level (alpha) and trend (beta). Ties go to earlier values.
ALPHAS = (0.2, 0.5, 0.8)
BETAS = (0.0, 0.1, 0.3)

_FIT_SCHEMA = "STRUCT<alpha: DOUBLE, beta: DOUBLE, forecast: ARRAY<DOUBLE>>"


def forecast(
    series: DataFrame, last_year: int, keep: tuple[str, ...] = ("phrase",)
) -> DataFrame:
    """Return yearly forecasts after `last_year`, with the fitted parameters and `keep` columns."""
    fitted = _with_fits(series, {"fit": last_year}, keep=list(keep))
    exploded_forecast = F.posexplode("fit.forecast").alias("place", "forecast")
    pub_year = (F.col("place") + last_year + 1).alias("pub_year")
    forecasts = fitted.select(*keep, "fit.alpha", "fit.beta", exploded_forecast)
    return forecasts.select(*keep, pub_year, "alpha", "beta", "forecast")


def chart(series: DataFrame, last_year: int) -> DataFrame:
    """Return each phrase's `observed` series followed by its `forecast`.

    `backtest` indicates forecast accuracy: it holds the predictions for the last ten observed
    years when they are held out of the fit.
    """
    cutoff = last_year - HORIZON
    fitted = _with_fits(
        series, {"fit": last_year, "trial": cutoff}, keep=series.columns
    )
    year = F.col("pub_year")
    years = F.explode(F.sequence("first_year", F.lit(last_year + HORIZON)))
    backtest = F.when(
        F.col("first_year") <= cutoff, F.get("trial.forecast", year - cutoff - 1)
    )
    return fitted.withColumn("pub_year", years).select(
        "phrase",
        year,
        F.when(year <= last_year, count_in_year(year)).alias("observed"),
        F.get("fit.forecast", year - last_year - 1).alias("forecast"),
        backtest.alias("backtest"),
    )


def _with_fits(
    series: DataFrame, origins: dict[str, int], keep: list[str]
) -> DataFrame:
    """Fit the series up to each forecast origin, adding one column per key in `origins`."""
    schema = ", ".join(
        [
            series.select(keep).schema.toDDL(),
            *(f"{name} {_FIT_SCHEMA}" for name in origins),
        ]
    )
    return map_batches(series, partial(_fit_batch, origins=origins, keep=keep), schema)


def _fit_batch(
    batch: pa.RecordBatch, origins: dict[str, int], keep: list[str]
) -> pa.RecordBatch:
    fits = {name: _fit(*log_counts(batch, year)) for name, year in origins.items()}
    return pa.record_batch({name: batch[name] for name in keep} | fits)


def _fit(values: np.ndarray, active_mask: np.ndarray) -> pa.StructArray:
    alpha, beta = np.array(list(product(ALPHAS, BETAS))).T[:, :, None]
    phrase_idx = np.arange(values.shape[1])
    level = np.tile(values[active_mask.argmax(axis=0), phrase_idx], (len(alpha), 1))
    trend = np.zeros_like(level)
    sse = np.zeros_like(level)
    for value, is_active in zip(values[1:], active_mask):
        trend *= DAMPING
        level += trend
        error = (value - level) * is_active
        sse += error * error
        level += alpha * error
        trend += alpha * beta * error
    best_idx = (sse <= sse.min(axis=0) + EPSILON).argmax(axis=0)
    damping_sums = np.cumsum(DAMPING ** np.arange(1, HORIZON + 1))
    counts = np.expm1(
        level[best_idx, phrase_idx, None]
        + trend[best_idx, phrase_idx, None] * damping_sums
    )
    counts[counts < NEGLIGIBLE_THRESHOLD] = 0.0
    columns = [alpha[best_idx, 0], beta[best_idx, 0], to_list_array(counts)]
    return pa.StructArray.from_arrays(columns, ["alpha", "beta", "forecast"])
