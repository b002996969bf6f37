"""Per-phrase ARIMA(p, d, q) models of ln(1 + count) with automatic order selection.

Order selection follows Hyndman and Khandakar, "Automatic Time Series Forecasting" (2008): a series
is differenced while the KPSS test rejects stationarity, then p and q are chosen to minimize AICc.
Coefficients minimize the conditional sum of squares. Arrays have one column per phrase, so fitting
is vectorized across each batch.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.functions.numbers import EPSILON, zero_if_negligible
from phraseshelf.models.series import HORIZON, log_counts, forecast_steps
from phraseshelf.operators.batches import map_batches, to_list_array

# Upper bound on the differencing order d. By default, p and q have the same bound.
MAX_DIFFERENCES = 2
DEFAULT_MAX_ORDER = 2
# The 5% critical value of the KPSS test for level stationarity.
KPSS_CRITICAL = 0.463
# Standard normal quantiles for the 80% and 95% prediction intervals.
INTERVAL_Z_SCORES = {80: 1.2815516, 95: 1.9599640}
# Models with a root whose modulus is below this are rejected as unstable.
MIN_ROOT = 1.01
# Convergence threshold on the actual or expected relative drop in the sum of squared errors (SSE).
FITTING_TOLERANCE = 1e-4
# A fit has stalled (e.g. at the stability boundary) if no step larger than this improves it.
MIN_STEP_SIZE = 1e-3
# Floating-point sums vary with the batch shape, so estimates are rounded for reproducibility.
DECIMALS = 8


def forecast(
    series: DataFrame,
    last_year: int,
    keep: tuple[str, ...] = ("phrase",),
    max_order: int = DEFAULT_MAX_ORDER,
) -> DataFrame:
    """Return the `keep` columns, model, forecast and intervals per series and year after `last_year`.

    There are `max_order` coefficients each for `ar` and `ma`; unused ones are 0. `constant` is the
    mean of the differenced series, i.e. the yearly drift when d = 1. `variance` is the innovation
    variance. `aicc` is null if the series is too short to compute it. If `converged` is false, the
    result is the best stable fit found.
    """
    if max_order < 1:
        raise ValueError("The highest order must be at least 1.")
    coefficient_names = [
        f"{term}{lag + 1}" for term in ("ar", "ma") for lag in range(max_order)
    ]
    double_fields = dict.fromkeys(
        [*coefficient_names, "constant", "variance", "aicc"], "DOUBLE"
    )
    model_fields = (
        dict.fromkeys("pdq", "INT") | double_fields | {"converged": "BOOLEAN"}
    )
    result_fields = model_fields | dict.fromkeys(
        ["centres", "spreads"], "ARRAY<DOUBLE>"
    )
    schema = ", ".join(
        [series.select(*keep).schema.toDDL(), *map(" ".join, result_fields.items())]
    )

    def fit(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [
            *batch.select(keep).columns,
            *_fit_batch(batch, last_year, max_order),
        ]
        return pa.record_batch(columns, [*keep, *result_fields])

    fitted = map_batches(series, fit, schema)

    def predict_count(z_score: float) -> Column:
        mean, std_error = (
            F.element_at(name, F.col("step")) for name in ("centres", "spreads")
        )
        return zero_if_negligible(
            F.expm1(F.least(mean + z_score * std_error, F.lit(700.0)))
        )

    bounds = [
        predict_count(sign * z_score).alias(f"{side}{level}")
        for level, z_score in INTERVAL_Z_SCORES.items()
        for side, sign in (("low", -1), ("high", 1))
    ]
    pub_year = (F.col("step") + last_year).alias("pub_year")
    exploded = fitted.withColumn("step", F.explode(forecast_steps()))
    return exploded.select(
        *keep, pub_year, *model_fields, predict_count(0).alias("forecast"), *bounds
    )


def _fit_batch(batch: pa.RecordBatch, last_year: int, max_order: int) -> list:
    values, valid_mask = log_counts(batch, last_year)
    d = np.zeros(len(batch), dtype=np.int32)
    last_values = []
    for diff_order in range(MAX_DIFFERENCES):
        nonstationary = (d == diff_order) & (_kpss(values, valid_mask) > KPSS_CRITICAL)
        last_values.append(values[-1])
        valid_mask = np.where(nonstationary, _lagged(valid_mask, 1), valid_mask)
        values = (
            np.where(nonstationary, values - _lagged(values, 1), values) * valid_mask
        )
        d += nonstationary
    num_obs = valid_mask.sum(axis=0)
    has_constant = d < 2
    constant = np.where(has_constant, values.sum(axis=0) / num_obs, 0).round(DECIMALS)
    centred = (values - constant) * valid_mask

    p, q, coefficients, aicc, converged = _select_best_order(
        centred, num_obs, has_constant, max_order
    )
    residuals = _innovations(centred, coefficients)[0]
    dof = np.maximum(num_obs - p - q - has_constant, 1)
    variance = ((residuals**2).sum(axis=0) / dof).round(DECIMALS)
    means = (
        _arma_response(np.pad(residuals, ((0, HORIZON), (0, 0))), coefficients)[
            -HORIZON:
        ]
        + constant
    )
    psi_weights = _arma_response(np.eye(HORIZON, 1) * np.ones(len(batch)), coefficients)
    for diff_order in reversed(range(MAX_DIFFERENCES)):
        means = np.where(
            d > diff_order, last_values[diff_order] + means.cumsum(axis=0), means
        )
        psi_weights = np.where(d > diff_order, psi_weights.cumsum(axis=0), psi_weights)
    std_errors = np.sqrt(variance * (psi_weights**2).cumsum(axis=0))

    model_columns = [
        p,
        d,
        q,
        *coefficients,
        constant,
        variance,
        pa.array(aicc, mask=np.isinf(aicc)),
    ]
    return [
        *model_columns,
        converged,
        to_list_array(means.T),
        to_list_array(std_errors.T),
    ]


def _kpss(values: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    num_obs = valid_mask.sum(axis=0)
    residuals = (values - values.sum(axis=0) / num_obs) * valid_mask
    lags = (3 * np.sqrt(num_obs) / 13).astype(int)
    long_run_sum = (residuals**2).sum(axis=0)
    for lag in range(1, lags.max() + 1):
        weight = np.maximum(1 - lag / (lags + 1), 0)
        long_run_sum += 2 * weight * (residuals * _lagged(residuals, lag)).sum(axis=0)
    return (residuals.cumsum(axis=0) ** 2).sum(axis=0) / (
        num_obs * np.maximum(long_run_sum, EPSILON)
    )


def _select_best_order(
    centred: np.ndarray, num_obs: np.ndarray, has_constant: np.ndarray, max_order: int
) -> tuple:
    """Fit every (p, q) and return the best fit's orders, coefficients, AICc and convergence flag."""
    fits = _fit_all_orders(centred, max_order)
    orders = np.array(list(fits), dtype=np.int32)
    coefficients, sse, converged = map(np.array, zip(*fits.values()))
    num_params = orders.sum(axis=1)[:, None] + has_constant + 1
    dof = num_obs - num_params - 1
    deviance = num_obs * (np.log(2 * np.pi * np.maximum(sse, EPSILON) / num_obs) + 1)
    aicc = np.where(
        dof > 0, deviance + 2 * num_params * num_obs / np.maximum(dof, 1), np.inf
    )
    best = aicc.argmin(axis=0)
    phrase_idx = np.arange(len(num_obs))
    best_coefs = coefficients[best, :, phrase_idx].T
    return (
        *orders[best].T,
        best_coefs,
        aicc[best, phrase_idx].round(DECIMALS),
        converged[best, phrase_idx],
    )


def _fit_all_orders(
    centred: np.ndarray, max_order: int
) -> dict[tuple[int, int], tuple]:
    """Return the `_least_squares` result for each (p, q), warm-started from a lower-order fit."""
    num_phrases = centred.shape[1]
    zero_coefs = np.zeros((2 * max_order, num_phrases))
    white_noise = zero_coefs, (centred**2).sum(axis=0), np.full(num_phrases, True)
    fits = {(0, 0): white_noise}
    for p, q in list(product(range(max_order + 1), repeat=2))[1:]:
        lower_p_coefs, lower_p_sse, _ = fits.get((p - 1, q), white_noise)
        lower_q_coefs, lower_q_sse, _ = fits.get((p, q - 1), white_noise)
        initial_coefs = np.where(
            lower_p_sse < lower_q_sse + EPSILON, lower_p_coefs, lower_q_coefs
        )
        fits[p, q] = _least_squares(centred, initial_coefs, p, q)
    return fits


def _least_squares(
    centred: np.ndarray, initial_coefs: np.ndarray, p: int, q: int
) -> tuple:
    """Return the fitted coefficients, their SSE, and whether each fit converged or stalled.

    Uses Gauss-Newton, backtracking when a step is unstable or does not reduce the SSE.
    """
    best_coefs = initial_coefs.copy()
    step = np.zeros_like(initial_coefs)
    best_sse = np.full(centred.shape[1], np.inf)
    active = np.arange(centred.shape[1])
    converged = np.zeros(len(active), dtype=bool)
    while len(active):
        trial = (best_coefs + step).round(DECIMALS).take(active, axis=1)
        ar, ma = np.split(trial, 2)
        trial = np.where(_is_stable(ar) & _is_stable(-ma), trial, best_coefs[:, active])
        sse, next_step, expected_reduction = _gauss_newton(
            centred.take(active, axis=1), trial, p, q
        )
        reduction = best_sse[active] - sse
        improved = reduction > EPSILON
        best_coefs[:, active[improved]], best_sse[active[improved]] = (
            trial[:, improved],
            sse[improved],
        )
        step[:, active] = np.where(improved, next_step, step[:, active] / 3)
        progress = np.where(
            improved, np.minimum(reduction, expected_reduction), expected_reduction
        )
        converged[active] = progress <= FITTING_TOLERANCE * sse
        active = active[
            ~converged[active] & (np.abs(step[:, active]).max(axis=0) > MIN_STEP_SIZE)
        ]
    return best_coefs, best_sse, converged


def _gauss_newton(
    centred: np.ndarray, coefficients: np.ndarray, p: int, q: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the SSE at `coefficients`, the Gauss-Newton step and its expected SSE reduction."""
    residuals, filtered_series = _innovations(centred, coefficients)
    max_order = len(coefficients) // 2
    filtered_residuals = _ar_filter(residuals, -coefficients[max_order:])
    neg_jacobian = np.array(
        [_lagged(filtered_series, lag + 1) for lag in range(p)]
        + [_lagged(filtered_residuals, lag + 1) for lag in range(q)]
    )
    gram = np.einsum("itn,jtn->nij", neg_jacobian, neg_jacobian) + np.sqrt(
        EPSILON
    ) * np.eye(p + q)
    neg_gradient = np.einsum("itn,tn->ni", neg_jacobian, residuals)
    solution = np.linalg.solve(gram, neg_gradient[..., None])[..., 0]
    step = np.zeros_like(coefficients)
    step[[*range(p), *range(max_order, max_order + q)]] = solution.T
    return (
        np.einsum("tn,tn->n", residuals, residuals),
        step,
        (solution * neg_gradient).sum(axis=1),
    )


def _is_stable(coefficients: np.ndarray) -> np.ndarray:
    """Check stability by step-down recursion: every reflection coefficient k must have |k| < 1."""
    polynomial = coefficients * MIN_ROOT ** np.arange(1, len(coefficients) + 1)[:, None]
    stable = np.full(coefficients.shape[1], True)
    while len(polynomial):
        stable &= np.abs(polynomial[-1]) < 1
        reflection = np.where(stable, polynomial[-1], 0)
        polynomial = (polynomial[:-1] + reflection * polynomial[-2::-1]) / (
            1 - reflection**2
        )
    return stable


def _innovations(
    centred: np.ndarray, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the one-step-ahead residuals and the series with only the inverse MA filter applied."""
    ar, ma = np.split(coefficients, 2)
    filtered_series = _ar_filter(centred, -ma)
    return _ma_filter(filtered_series, -ar), filtered_series


def _arma_response(innovations: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Apply the ARMA filter to `innovations` and return the resulting series."""
    ar, ma = np.split(coefficients, 2)
    return _ar_filter(_ma_filter(innovations, ma), ar)


def _ma_filter(values: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    result = values.copy()
    for lag, coef in enumerate(coefficients, start=1):
        result[lag:] += coef * values[:-lag]
    return result


def _ar_filter(values: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    nonzero_terms = [
        (lag, coef) for lag, coef in enumerate(coefficients, start=1) if coef.any()
    ]
    result = np.pad(values, ((len(coefficients), 0), (0, 0)))
    row_views = list(result)
    for t in range(len(coefficients), len(result) if nonzero_terms else 0):
        for lag, coef in nonzero_terms:
            row_views[t] += coef * row_views[t - lag]
    return result[len(coefficients) :]


def _lagged(values: np.ndarray, lag: int) -> np.ndarray:
    return np.pad(values, ((lag, 0), (0, 0)))[:-lag]
