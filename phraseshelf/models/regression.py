"""Linear regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small ridge penalty keeps the solution unique when features are constant or collinear.
RIDGE_PENALTY = 1e-4
# Floating-point sums vary with task completion order, so round coefficients for reproducibility.
COEFFICIENT_DECIMALS = 6


def fit_linear(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    weight: Column | None = None,
) -> Column:
    """Fit a linear model and return its prediction expression. `examples` must not be empty."""
    training = examples.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.col(label_col).alias("label"),
        (F.lit(1.0) if weight is None else weight).alias("weight"),
    )
    # This is plain least squares. `LinearRegression` would rescan the data to build a summary.
    model = GeneralizedLinearRegression(regParam=RIDGE_PENALTY, weightCol="weight").fit(
        training
    )
    coefficients = model.coefficients.toArray().round(COEFFICIENT_DECIMALS).tolist()
    intercept = F.lit(round(model.intercept, COEFFICIENT_DECIMALS))
    return sum(
        (F.col(name) * coef for name, coef in zip(feature_cols, coefficients)),
        intercept,
    )
