"""Tests for sketches against exact counts, and model predictions against held-out books."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from phraseshelf.models import books as models
from phraseshelf.operators import sketches
from phraseshelf.plans import books, corpus, history, predictions
from phraseshelf.sources.tables import read_tables
from phraseshelf.specs import get_shared_sql
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.inputs import hit


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_book_counts_are_exact_at_low_cardinality(spark, data_dir):
    reference_sql = get_shared_sql("exact_books_per_phrase")
    result_df = books.approx_books_per_phrase(spark, data_dir)
    assert_same_rows(result_df.toArrow(), run_sql(reference_sql, data_dir))


def test_high_cardinality_book_estimates_are_order_independent(spark):
    hits_df = spark.range(200_000).selectExpr(
        "string(id % 2) AS phrase", "string(id) AS isbn13"
    )
    input_dfs = [hits_df.coalesce(1), hits_df.union(hits_df).repartition(7)]
    first, second = (
        collect_sorted_rows(sketches.estimate_books_per_phrase(df).drop("hits"))
        for df in input_dfs
    )
    assert first == second
    assert [estimate for _, estimate in first] == pytest.approx([100_000] * 2, rel=0.04)


def test_vocabulary_counts_are_exact_at_low_cardinality(spark, data_dir):
    reference_sql = get_shared_sql("exact_vocabulary_by_period")
    result_df = corpus.approx_vocabulary_by_period(spark, data_dir)
    assert_same_rows(result_df.toArrow(), run_sql(reference_sql, data_dir))


def test_large_vocabulary_estimate_deduplicates_phrases_across_years(spark):
    bigrams_df = spark.range(600_000).selectExpr(
        "string(id div 6) AS phrase",
        "int(1990 + id % 10) AS pub_year",
        "1 AS match_count",
        "1 AS volume_count",
    )
    for row in sketches.estimate_vocabulary_by_period(bigrams_df).collect():
        expected_count = 60_000 if row.grain == "year" else 100_000
        assert row.approx_phrases == pytest.approx(expected_count, rel=0.04)


@pytest.mark.parametrize("data_dir", ["large_sample_dir", "awkward_dir"], indirect=True)
def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    rows = run_sql(get_shared_sql("usable_bigrams"), data_dir).to_pandas()
    counts_by_year = {
        year: np.sort(counts) for year, counts in rows.groupby("pub_year").match_count
    }
    result = corpus.approx_count_quantiles(spark, data_dir).collect()
    assert {row.pub_year: row.row_count for row in result} == {
        y: len(c) for y, c in counts_by_year.items()
    }
    for row in result:
        tolerance = 0.001 * row.row_count + 1
        for name, quantile in sketches.QUANTILES.items():
            ranks = np.flatnonzero(counts_by_year[row.pub_year] == row[name]) + 1
            assert np.abs(ranks - quantile * row.row_count).min() <= tolerance


def test_frequent_searches_are_exact_on_small_input(spark, data_dir):
    counts = (
        run_sql("SELECT phrase FROM searches", data_dir)
        .to_pandas()
        .phrase.value_counts()
    )
    result = collect_sorted_rows(history.approx_frequent_searches(spark, data_dir))
    assert [(rank, count) for rank, _, count in result] == list(
        enumerate(counts[:20], 1)
    )
    assert all(counts[phrase] == count for _, phrase, count in result)


@pytest.mark.parametrize("popular", [3, 40])
def test_finds_heavy_hitters_in_long_tailed_searches(spark, popular):
    id_col = F.col("id")
    phrase_col = F.when(
        id_col < popular**2 * 50, F.floor(F.sqrt(id_col / 50))
    ).otherwise(id_col)
    searches_df = spark.range(300_000).select(phrase_col.cast("string").alias("phrase"))
    counts = searches_df.toPandas().phrase.value_counts()
    result = (
        sketches.estimate_frequent_phrases(searches_df, 20)
        .toPandas()
        .set_index("phrase")
    )
    assert list(result.place) == list(range(1, 21))
    assert (result.approx_searches - counts[result.index]).abs().max() <= 300
    assert counts.drop(result.index).max() <= counts[result.index].min() + 600


def test_each_title_has_modal_category_and_prediction_from_training_labels(
    spark, data_dir
):
    reference_sql = get_shared_sql("usual_title_categories")
    result = predictions.predict_categories(spark, data_dir).toArrow()
    assert_same_rows(result.drop_columns("predicted"), run_sql(reference_sql, data_dir))
    titles = result.to_pandas()
    assert set(titles.predicted) <= set(titles.query("data_set == 'train'").category)


def test_category_predictions_beat_majority_class_baseline(spark, sample_dir):
    titles = predictions.predict_categories(spark, sample_dir).toPandas()
    majority_class = titles.query("data_set == 'train'").category.mode()[0]
    test = titles.query("data_set == 'test'")
    assert (test.predicted == test.category).sum() > 2 * (
        test.category == majority_class
    ).sum()


def test_each_book_has_mean_rating_and_prediction_in_range(spark, data_dir):
    reference_sql = get_shared_sql("mean_book_ratings")
    result = predictions.predict_ratings(spark, data_dir).toArrow()
    assert_same_rows(result.drop_columns("predicted"), run_sql(reference_sql, data_dir))
    assert result.to_pandas().predicted.between(1, 5).all()


def test_rating_predictions_beat_mean_baseline(spark, sample_dir):
    ratings = predictions.predict_ratings(spark, sample_dir).toPandas()
    train_mean = ratings.query("data_set == 'train'").rating.mean()
    test = ratings.query("data_set == 'test'")
    assert ((test.predicted - test.rating) ** 2).mean() < 0.75 * (
        (train_mean - test.rating) ** 2
    ).mean()


def test_holdout_labels_do_not_leak_into_predictions(spark, sample_dir):
    hits_df, ratings_df = read_tables(
        spark, sample_dir, "volume_hits", "reader_ratings"
    )
    cases = [
        (models.predict_categories, "category", "Other"),
        (lambda df: models.predict_ratings(df, ratings_df), "rating", 1.0),
    ]
    for predict, label_col, wrong_label in cases:
        perturbed_label = F.when(F.length("title") % 5 == 0, wrong_label).otherwise(
            F.col(label_col)
        )
        perturbed_df = hits_df.withColumn(label_col, perturbed_label).repartition(5)
        expected, actual = (
            collect_sorted_rows(predict(df).drop(label_col, "data_set"))
            for df in (hits_df, perturbed_df)
        )
        assert expected == actual


@pytest.mark.parametrize(
    ("title", "category", "rating"), [("Title", None, None), ("Four", "Fiction", 4.0)]
)
def test_predictions_with_zero_or_one_training_row(
    spark, tables, title, category, rating
):
    data_dir = tables(
        volume_hits=[hit("a b", "13", title, date=None)], reader_ratings=[]
    )
    assert predictions.predict_categories(spark, data_dir).first().predicted == category
    assert predictions.predict_ratings(spark, data_dir).first().predicted == rating
