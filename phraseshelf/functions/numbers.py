"""Thresholding of near-zero floating-point results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Results within this tolerance of 0 are treated as floating-point rounding error.
EPSILON = 1e-9
# Predicted occurrence counts below this threshold are treated as zero.
NEGLIGIBLE_THRESHOLD = 1e-6


def snap_to_zero(value: Column) -> Column:
    """Replace values within `EPSILON` of zero with exactly 0."""
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def zero_if_negligible(value: Column) -> Column:
    """Replace values below `NEGLIGIBLE_THRESHOLD`, including negative ones, with exactly 0."""
    return F.when(value < NEGLIGIBLE_THRESHOLD, 0.0).otherwise(value)
