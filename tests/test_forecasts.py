"""Tests for forecasts without an exact expected output, using holdout years and simulated series."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from phraseshelf.models import arima, pooled, shifts, smoothing
from phraseshelf.operators.series import phrase_series
from phraseshelf.plans import predictions, serving
from phraseshelf.sources.tables import read_table
from phraseshelf.specs import get_shared_sql
from tests.compare import collect_sorted_rows, run_sql
from tests.inputs import bigram

LAST_YEAR = 2008
CUTOFF_YEAR = LAST_YEAR - 10


def load_yearly_counts(data_dir) -> pd.DataFrame:
    """Return match counts pivoted to one row per phrase and one column per year."""
    counts = run_sql(get_shared_sql("yearly_counts"), data_dir).to_pandas()
    return counts.pivot(
        index="phrase", columns="pub_year", values="match_count"
    ).fillna(0)


def log_error(predicted, observed) -> float:
    return np.abs(
        np.log1p(np.asarray(predicted)) - np.log1p(np.asarray(observed))
    ).mean()


def test_chart_covers_every_year_for_each_searched_phrase(spark, awkward_dir):
    chart = serving.searched_phrase_forecast(spark, awkward_dir).toPandas()
    counts = load_yearly_counts(awkward_dir)
    searched_phrases = {
        row.phrase for row in read_table(spark, awkward_dir, "searches").collect()
    }
    assert set(chart.phrase) == searched_phrases & set(counts.index)
    for phrase, rows in chart.set_index("pub_year").sort_index().groupby("phrase"):
        observed_years = range(counts.loc[phrase].gt(0).idxmax(), LAST_YEAR + 1)
        assert rows.observed.dropna().equals(
            counts.loc[phrase].reindex(observed_years, fill_value=0)
        )
        assert list(rows.index[rows.forecast >= 0]) == list(
            range(LAST_YEAR + 1, LAST_YEAR + 11)
        )
        assert list(rows.index[rows.backtest >= 0]) == list(observed_years[-10:])


def test_phrase_first_seen_after_cutoff_has_no_backtest(spark, tables):
    data_dir = tables(
        bigrams=[bigram("a b", CUTOFF_YEAR + 1, 5), bigram("c d", LAST_YEAR, 5)]
    )
    chart = serving.searched_phrase_forecast(spark, data_dir, phrase="a b").toPandas()
    assert (len(chart), chart.backtest.count(), chart.forecast.count()) == (20, 0, 10)


def test_chart_backtest_beats_naive_baseline(spark, large_sample_dir):
    chart_df = serving.searched_phrase_forecast(spark, large_sample_dir)
    holdout = chart_df.dropna(subset="backtest").toPandas()
    naive_forecast = load_yearly_counts(large_sample_dir)[CUTOFF_YEAR][holdout.phrase]
    assert log_error(holdout.backtest, holdout.observed) < 0.96 * log_error(
        naive_forecast, holdout.observed
    )


def test_pooled_intervals_are_calibrated_and_narrow(spark, sample_dir):
    result = predictions.pooled_forecast_intervals(spark, sample_dir).toPandas()
    counts = load_yearly_counts(sample_dir)
    eligible = counts[counts.loc[:, :CUTOFF_YEAR].any(axis=1)]
    observed = result.pivot(index="phrase", columns="pub_year", values="observed")
    assert observed.astype(float).equals(eligible.loc[:, CUTOFF_YEAR + 1 :])

    naive_error = log_error(counts[CUTOFF_YEAR][result.phrase], result.observed)
    assert result.eval("0 <= low <= forecast <= high").all()
    assert 0.75 < result.eval("low <= observed <= high").mean() < 0.85
    assert log_error(result.forecast, result.observed) < 0.96 * naive_error
    assert log_error(result.low, result.high) < 3.5 * naive_error


@pytest.mark.parametrize(
    ("model", "columns"),
    [(pooled.backtest, ["forecast", "low", "high"]), (smoothing.chart, ["backtest"])],
)
def test_backtest_is_independent_of_holdout_values_and_row_order(
    spark, awkward_dir, model, columns
):
    bigrams_df = read_table(spark, awkward_dir, "bigrams")
    perturbed_count = F.when(F.col("pub_year") > CUTOFF_YEAR, 777).otherwise(
        F.col("match_count")
    )
    perturbed_df = bigrams_df.withColumn("match_count", perturbed_count).repartition(5)
    result_dfs = [
        model(phrase_series(df), LAST_YEAR) for df in (bigrams_df, perturbed_df)
    ]
    expected, actual = (
        collect_sorted_rows(df.select("phrase", "pub_year", *columns).dropna())
        for df in result_dfs
    )
    assert expected and expected == actual


def test_pooled_model_falls_back_to_naive_forecast_without_history(spark, tables):
    data_dir = tables(
        bigrams=[bigram("a b", CUTOFF_YEAR, 3), bigram("a b", LAST_YEAR, 9)]
    )
    result = predictions.pooled_forecast_intervals(spark, data_dir).toPandas()
    assert len(result) == 10
    assert np.allclose(result[["low", "forecast", "high"]], 3)


def simulate_log_counts(process: str, rng: np.random.Generator) -> np.ndarray:
    """Simulate 210 yearly log counts from ARIMA(0,1,1) with drift for "walk", otherwise AR(1)."""
    shocks = rng.normal(0, 0.1, 210)
    if process == "walk":
        return 8 + np.cumsum(0.03 + shocks - 0.5 * np.roll(shocks, 1))
    for year in range(1, len(shocks)):
        shocks[year] += 0.6 * shocks[year - 1]
    return 10 + shocks


def test_arima_recovers_known_processes(spark, tables):
    rng = np.random.default_rng(6)
    processes = ("walk", "level")
    series = {
        f"{process} {n}": simulate_log_counts(process, rng)
        for process in processes
        for n in range(150)
    }
    counts = (
        np.expm1(pd.DataFrame(series, index=range(1809, 2019))).astype(int).unstack()
    )
    rows = [
        bigram(phrase, year, n)
        for (phrase, year), n in counts.items()
        if year <= LAST_YEAR
    ]
    result = predictions.auto_arima_forecast(spark, tables(bigrams=rows)).toPandas()
    result = result.join(counts.rename("actual"), on=["phrase", "pub_year"])

    integrated, stationary = (
        result[result.phrase.str.startswith(process)] for process in ("walk", "level")
    )
    assert integrated.value_counts(["p", "d", "q"]).idxmax() == (0, 1, 1)
    assert stationary.value_counts(["p", "d", "q"]).idxmax() == (1, 0, 0)
    assert integrated.query("p == 0 and q == 1").ma1.mean() == pytest.approx(
        -0.5, abs=0.04
    )
    assert stationary.query("p == 1 and q == 0").ar1.mean() == pytest.approx(
        0.6, abs=0.04
    )
    assert integrated.constant.median() == pytest.approx(0.03, abs=0.003)
    assert result.variance.median() == pytest.approx(0.01, rel=0.05)
    assert result.eval("low80 <= actual <= high80").mean() == pytest.approx(
        0.8, abs=0.05
    )
    assert result.eval("low95 <= actual <= high95").mean() == pytest.approx(
        0.95, abs=0.03
    )


def test_arima_selects_ar3_when_max_order_allows(spark, tables):
    values = np.random.default_rng(7).normal(0, 0.1, (200, 40))
    for year in range(3, len(values)):
        values[year] += 0.7 * values[year - 3]
    counts = np.ndenumerate(np.expm1(10 + values))
    data_dir = tables(
        bigrams=[bigram(f"a {n}", 1809 + year, int(x)) for (year, n), x in counts]
    )
    result = predictions.auto_arima_forecast(spark, data_dir, max_order=3).toPandas()
    assert result.value_counts(["p", "d", "q"]).idxmax() == (3, 0, 0)
    ar3_fits = result.query("p == 3 and d == 0 and q == 0")
    assert (
        ar3_fits.ar3.mean() == pytest.approx(0.7, abs=0.05) and ar3_fits.converged.all()
    )


def test_arima_fits_edge_case_series_regardless_of_batch_size(
    spark, awkward_dir, configure
):
    series_df = phrase_series(read_table(spark, awkward_dir, "bigrams"))
    batched = (
        arima.forecast(series_df, LAST_YEAR).orderBy("phrase", "pub_year").toPandas()
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    unbatched = (
        arima.forecast(series_df, LAST_YEAR).orderBy("phrase", "pub_year").toPandas()
    )
    pd.testing.assert_frame_equal(batched, unbatched, check_exact=True)
    assert len(batched) == 10 * len(load_yearly_counts(awkward_dir))
    assert np.isfinite(batched.drop(columns=["phrase", "aicc"])).all(axis=None)
    assert batched.eval("0 <= low95 <= low80 <= forecast <= high80 <= high95").all()


def get_model_errors(spark, data_dir) -> pd.Series:
    """Assert that all models are scored on the same phrases and years, and return their mean errors."""
    scores = predictions.forecast_model_comparison(spark, data_dir).toPandas()
    counts = load_yearly_counts(data_dir)
    eligible = counts[counts.loc[:, :CUTOFF_YEAR].any(axis=1)]
    errors = scores.pivot(index="years_ahead", columns="model", values="log_error")
    naive_errors = [
        log_error(eligible[CUTOFF_YEAR], eligible[CUTOFF_YEAR + horizon])
        for horizon in range(1, 11)
    ]
    assert set(scores.phrases) == {len(eligible)}
    assert list(errors["last"]) == pytest.approx(naive_errors)
    assert set(scores.dropna().model) == {"arima", "pooled"}
    return errors.mean(skipna=False)


def test_every_model_beats_naive_baseline(spark, sample_dir):
    errors = get_model_errors(spark, sample_dir)
    assert (errors[["arima", "damped", "pooled"]] < errors["last"]).all()


def test_every_model_has_finite_error_on_edge_case_series(spark, awkward_dir):
    assert np.isfinite(get_model_errors(spark, awkward_dir)).sum() == 4


def find_best_changepoint(counts: pd.Series, totals: pd.Series) -> tuple[int, float]:
    """Find the best split by brute force and return its year and fraction of deviance explained."""
    counts = counts.loc[counts.gt(0).idxmax() :]

    def deviance(segment: pd.Series) -> float:
        expected = totals[segment.index] * segment.sum() / totals[segment.index].sum()
        return (segment * np.log((segment / expected)[segment > 0])).sum()

    splits = range(shifts.MIN_SPAN, len(counts) - shifts.MIN_SPAN + 1)
    residual_deviance, best_split = min(
        (deviance(counts.iloc[:n]) + deviance(counts.iloc[n:]), n) for n in splits
    )
    return counts.index[best_split], 1 - residual_deviance / deviance(counts)


def test_level_shifts_detect_steps_but_not_spikes_or_trends(spark, tables):
    years = np.arange(1950, 2009)
    rng = np.random.default_rng(8)
    rates = {
        "the rest": 10_000,
        "no change": 40,
        "step up": np.where(years < 1980, 20, 60),
        "died out": np.where(years < 1991, 30, 0),
        "one spike": np.where(years == 1975, 400, 20),
        "late start": np.where(years < 1985, 0, 50),
        "steady rise": 20 * 1.02 ** (years - 1950),
        "steady fall": 200 * 0.9 ** (years - 1950),
    }
    rows = [
        bigram(phrase, int(year), int(count))
        for phrase, rate in rates.items()
        for year, count in zip(years, rng.poisson(rate * 1.03 ** (years - 1950)))
    ]
    data_dir = tables(
        bigrams=[*rows, bigram("too young", 2004, 9), bigram(None, 1990, 5)]
    )
    detected = (
        predictions.phrase_level_shifts(spark, data_dir).toPandas().set_index("phrase")
    )
    assert detected.pub_year.to_dict() == {"step up": 1980, "died out": 1991}
    assert detected.after["step up"] / detected.before["step up"] == pytest.approx(
        3, rel=0.1
    )

    counts = load_yearly_counts(data_dir)
    all_changepoints = predictions.phrase_level_shifts(
        spark, data_dir, min_explained=0
    ).collect()
    assert {row.phrase for row in all_changepoints} >= {
        "step up",
        "died out",
        "one spike",
        "no change",
    }
    assert not [row for row in all_changepoints if row.phrase.startswith("steady")]
    for row in all_changepoints:
        expected = find_best_changepoint(counts.loc[row.phrase], counts.sum())
        assert (row.pub_year, row.explained) == pytest.approx(expected)
