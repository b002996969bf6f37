"""Changepoint detection: find the year in which a phrase's frequency shifted to a new level.

Counts are modeled as Poisson with a mean proportional to that year's corpus size (the exposure).
The changepoint is the maximum-likelihood split of a series into two constant-rate segments.
Cumulative sums give the likelihood of every split for all phrases in a batch at once. A steady rise
or fall also has a best split, so the split must fit better than the best exponential trend.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraseshelf.functions.numbers import NEGLIGIBLE_THRESHOLD
from phraseshelf.models.series import count_matrix
from phraseshelf.operators.batches import map_batches

# Minimum segment length in corpus years, so that a spike is not mistaken for a level shift.
MIN_SPAN = 5
# Slope bound (log growth per year) and iteration count for the bisection that fits the trend.
_MAX_TREND_SLOPE = 4
_BISECTION_STEPS = 40

_SCHEMA = "phrase STRING, pub_year INT, before DOUBLE, after DOUBLE, explained DOUBLE"


def detect_level_shifts(
    series: DataFrame, year_totals: Mapping[int, int], min_explained: float
) -> DataFrame:
    """Return phrases whose best changepoint fits better than a trend and meets `min_explained`.

    `pub_year` is the first year of the new level. `before` and `after` are the occurrences per
    million in the two segments, and `explained` is the fraction of Poisson deviance explained.
    """
    shifts = map_batches(
        series, partial(_find_best_changepoints, year_totals=year_totals), _SCHEMA
    )
    return shifts.filter(F.col("explained") >= min_explained)


def _find_best_changepoints(
    batch: pa.RecordBatch, year_totals: Mapping[int, int]
) -> pa.RecordBatch:
    last_year = max(year_totals)
    counts, active_mask = count_matrix(batch, last_year)
    years = np.arange(last_year - len(counts) + 1, last_year + 1, dtype=np.int32)
    exposure = active_mask * np.array(
        [[year_totals.get(year, 0) / 1e6] for year in years]
    )
    (counts_before, counts_after), (exposure_before, exposure_after) = map(
        _prefix_suffix_sums, (counts, exposure)
    )

    null_loglik = _log_likelihood(counts_after[0], exposure_after[0])
    split_loglik = _log_likelihood(counts_before, exposure_before)
    split_loglik += _log_likelihood(counts_after, exposure_after)
    deviance = _log_likelihood(counts, exposure).sum(axis=0) - null_loglik
    valid_splits = (exposure > 0) & (
        np.minimum(*_prefix_suffix_sums(exposure > 0)) >= MIN_SPAN
    )
    phrase_idx = np.flatnonzero(
        valid_splits.any(axis=0) & (deviance > NEGLIGIBLE_THRESHOLD * counts_after[0])
    )
    scores = np.where(valid_splits, split_loglik, -np.inf)
    phrase_idx = phrase_idx[
        scores.max(axis=0)[phrase_idx]
        > _trend_log_likelihood(counts[:, phrase_idx], exposure[:, phrase_idx])
    ]
    best_idx = scores.argmax(axis=0)[phrase_idx], phrase_idx
    return pa.record_batch(
        {
            "phrase": batch["phrase"].take(phrase_idx),
            "pub_year": years[best_idx[0]],
            "before": counts_before[best_idx] / exposure_before[best_idx],
            "after": counts_after[best_idx] / exposure_after[best_idx],
            "explained": (split_loglik[best_idx] - null_loglik[phrase_idx])
            / deviance[phrase_idx],
        }
    )


def _trend_log_likelihood(counts: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    """Return the log likelihood of the best-fitting exponential trend.

    The likelihood is maximized where the expected mean year of a match equals the observed mean.
    """
    years = np.arange(len(counts))[:, None]
    total = counts.sum(axis=0)
    mean_year = (years * counts).sum(axis=0) / total
    log_exposure = np.log(
        exposure, out=np.full_like(exposure, -np.inf), where=exposure > 0
    )
    slope = np.zeros(len(total))
    for step in range(1, _BISECTION_STEPS + 1):
        log_expected = log_exposure + slope * (years - mean_year)
        expected = np.exp(log_expected - log_expected.max(axis=0))
        error_sign = np.sign((expected * (years - mean_year)).sum(axis=0))
        slope -= error_sign * _MAX_TREND_SLOPE / 2**step
    return total * (np.log(total / expected.sum(axis=0)) - log_expected.max(axis=0))


def _prefix_suffix_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive prefix sums and inclusive suffix sums along the year axis."""
    return values.cumsum(axis=0) - values, values[::-1].cumsum(axis=0)[::-1]


def _log_likelihood(counts: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    """Return the maximized Poisson log likelihood, omitting terms constant across splits."""
    rates = np.divide(counts, exposure, out=np.ones_like(counts), where=counts > 0)
    return counts * np.log(rates)
