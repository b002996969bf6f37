"""Shared forecasting utilities: the horizon and conversion of series to NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from phraseshelf.operators.series import BLOCK_YEARS

# Forecast horizon in years, also used as the length of the holdout period.
HORIZON = 10


def forecast_steps() -> Column:
    """Return an array column of the forecast steps 1 through `HORIZON`."""
    return F.sequence(F.lit(1), F.lit(HORIZON))


def count_matrix(
    batch: pa.RecordBatch, last_year: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a batch of `phrase_series` to a dense (year, phrase) matrix through `last_year`.

    Returns the counts and a boolean mask that is true from each phrase's first year onward.
    """
    first_years = batch["first_year"].to_numpy()
    match_maps = batch["matches"]
    start_year = min(int(first_years.min()), last_year)
    block_starts, block_counts = match_maps.values[
        match_maps.offsets[0].as_py() : match_maps.offsets[-1].as_py()
    ].flatten()
    counts = block_counts.flatten().to_numpy()
    years = np.add.outer(block_starts.to_numpy(), np.arange(BLOCK_YEARS)).ravel()
    phrase_idx = np.repeat(
        np.arange(len(batch)), np.diff(match_maps.offsets) * BLOCK_YEARS
    )
    is_observed = (counts > 0) & (years <= last_year)
    matrix = np.zeros((last_year - start_year + 1, len(batch)))
    matrix[years[is_observed] - start_year, phrase_idx[is_observed]] = counts[
        is_observed
    ]
    return matrix, np.arange(start_year, last_year + 1)[:, None] >= first_years


def log_counts(batch: pa.RecordBatch, last_year: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the output of `count_matrix` with each count transformed to ln(1 + count)."""
    counts, valid_mask = count_matrix(batch, last_year)
    return np.log1p(counts), valid_mask
