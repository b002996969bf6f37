"""Compare the forecast models on the same holdout period."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraseshelf.models import arima, pooled, smoothing
from phraseshelf.models.series import HORIZON, forecast_steps
from phraseshelf.operators.series import count_in_year
from phraseshelf.scratch import materialize


def evaluate_models(series: DataFrame, last_year: int) -> DataFrame:
    """Return backtest metrics per `model` and `years_ahead` for the ten years through `last_year`.

    `log_error` is the mean absolute error of ln(1 + count), with all phrases weighted equally.
    `coverage` is the fraction of counts within the model's 80% prediction interval, if it has one.
    """
    origin = last_year - HORIZON
    eligible = materialize(series.filter(F.col("first_year") <= origin))
    # Pass the holdout counts through each model so forecasts can be scored without a join.
    holdout_counts = F.transform(
        forecast_steps(), lambda step: count_in_year(step + origin)
    )
    inputs = eligible.withColumn("followed", holdout_counts)
    keep = ("followed",)
    years_ahead = (F.col("pub_year") - origin).alias("years_ahead")
    observed = F.element_at("followed", years_ahead).alias("observed")
    exploded = inputs.withColumn(
        "pub_year", F.explode(F.sequence(F.lit(origin + 1), F.lit(last_year)))
    )
    forecast_cols = [
        "forecast",
        F.col("low80").alias("low"),
        F.col("high80").alias("high"),
    ]
    forecasts = {
        "last": exploded.select(
            years_ahead, observed, count_in_year(F.lit(origin)).alias("forecast")
        ),
        "damped": smoothing.forecast(inputs, origin, keep).select(
            years_ahead, observed, "forecast"
        ),
        "arima": arima.forecast(inputs, origin, keep).select(
            years_ahead, observed, *forecast_cols
        ),
        "pooled": pooled.backtest(eligible, last_year).withColumn(
            "years_ahead", years_ahead
        ),
    }
    predictions = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (df.withColumn("model", F.lit(name)) for name, df in forecasts.items()),
    )
    in_interval = F.col("observed").between(F.col("low"), F.col("high"))
    by_model = predictions.groupBy("model", "years_ahead")
    return by_model.agg(
        F.count("*").alias("phrases"),
        F.avg(F.abs(F.log1p("forecast") - F.log1p("observed"))).alias("log_error"),
        F.avg(in_interval.cast("int")).alias("coverage"),
    )
