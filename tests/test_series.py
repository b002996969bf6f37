"""Tests that corpus-wide phrase reports shuffle each year block once and return exact results."""

import pytest

from phraseshelf.operators.series import BLOCK_YEARS
from phraseshelf.operators.trends import rank_phrase_totals
from phraseshelf.plans import corpus
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.inputs import bigram
from tests.usage import usage

PHRASES, YEARS = 100, range(1808, 2000)
NUM_BLOCKS = PHRASES * len(YEARS) // BLOCK_YEARS
LOWEST, HIGHEST = -(2**31), 2**31 - 1

# Synthetic invalid rows that the reports must ignore, dated before the phrase's valid rows.
INVALID_ROWS = [
    bigram(None, 1900, 5),
    bigram("a b", None, 5),
    bigram("a b", 1900, None),
    bigram("a b", 1901, 5, None),
    bigram("a b", 1902, 0),
    bigram("a b", 1903, -4),
]


@pytest.fixture
def long_series(tables, many_tasks):
    """Write phrases that occur in every year, a tenth of which have a case variant."""
    phrases = [f"ab {n}" for n in range(PHRASES - 5)] + [f"Ab {n}" for n in range(5)]
    return tables(
        bigrams=[
            bigram(phrase, year, 1 + year % 7) for phrase in phrases for year in YEARS
        ]
    )


@pytest.fixture
def scattered(tables, many_tasks):
    """Provide a writer that splits rows and INVALID_ROWS over three files and returns `data_dir`."""

    def write(rows: list[tuple]) -> str:
        for offset in range(3):
            data_dir = tables(bigrams=[*rows, *INVALID_ROWS][offset::3])
        return data_dir

    return write


def shuffled_rows(spark, job, data_dir: str) -> int:
    with usage(spark) as metrics:
        assert_matches_sql(job(spark, data_dir), job, data_dir)
    return metrics.shuffled_rows


def test_only_blocks_with_case_variants_are_shuffled_twice(spark, long_series):
    assert (
        shuffled_rows(spark, corpus.case_insensitive_series, long_series)
        < 1.6 * NUM_BLOCKS
    )


def test_case_insensitive_series_handles_duplicates_nulls_and_extreme_years(
    spark, scattered
):
    rows = [
        *[bigram("a b", 1999, 2)] * 2,
        bigram("A b", 1999, 3),
        *[bigram(phrase, 2000, 5) for phrase in ("a b", "A b", "a B")],
        bigram("a B", LOWEST, 1),
        bigram("a B", HIGHEST, 1),
        bigram("a b", HIGHEST, 2),
        bigram("É D", 1950, 1),
        bigram("É d", 1950, 6),
        bigram("Only One", 1950, 8),
        bigram("only one", 1950, 0),
        bigram("a_X b", 1950, 9),
        bigram("a_x b", 1950, 4),
        bigram("", 1950, 1),
    ]
    assert collect_sorted_rows(
        corpus.case_insensitive_series(spark, scattered(rows))
    ) == [
        ("", 1950, 1, 1, ""),
        ("a b", LOWEST, 1, 1, "a B"),
        ("a b", 1999, 7, 2, "a b"),
        ("a b", 2000, 15, 3, "A b"),
        ("a b", HIGHEST, 3, 2, "a b"),
        ("a_x b", 1950, 4, 1, "a_x b"),
        ("only one", 1950, 8, 1, "Only One"),
        ("é d", 1950, 7, 2, "É d"),
    ]


def test_yearly_changes_shuffle_each_block_once(spark, long_series):
    assert (
        shuffled_rows(spark, corpus.phrase_year_series, long_series) < 1.5 * NUM_BLOCKS
    )


def test_yearly_changes_span_blocks_with_duplicates_nulls_and_extreme_years(
    spark, scattered
):
    rows = [
        *[bigram("a b", 1983, HIGHEST)] * 2,
        *[bigram("a b", year, 3) for year in (1984, 1999, 2016)],
        bigram("a b", 2015, 7, None),
        bigram("A b", 1984, 5),
        *[bigram("", year, 2) for year in (LOWEST, -1, 0, HIGHEST)],
    ]
    assert collect_sorted_rows(corpus.phrase_year_series(spark, scattered(rows))) == [
        ("", LOWEST, 2, 1, None),
        ("", -1, 2, 1, 2),
        ("", 0, 2, 1, 0),
        ("", HIGHEST, 2, 1, 2),
        ("A b", 1984, 5, 1, None),
        ("a b", 1983, 2 * HIGHEST, 2, None),
        ("a b", 1984, 3, 1, 3 - 2 * HIGHEST),
        ("a b", 1999, 3, 1, 3),
        ("a b", 2016, 3, 1, 3),
    ]


def test_totals_shuffle_blocks_without_duplicates_once(spark, long_series):
    assert shuffled_rows(spark, corpus.phrase_totals, long_series) < 1.3 * NUM_BLOCKS


def test_totals_sum_duplicate_years_and_handle_nulls_and_extreme_years(
    spark, scattered
):
    rows = [
        *[bigram("a b", 1990, 3)] * 2,
        *[bigram("a b", year, 5) for year in (1950, 1991)],
        *[bigram("early repeat", 1950, 3)] * 2,
        bigram("early repeat", 1990, 6),
        *[bigram("late repeat", 1990, 3)] * 2,
        bigram("late repeat", 1950, 6),
        *[bigram("", year, HIGHEST, -1) for year in (LOWEST, HIGHEST)],
        *[bigram("huge", year, HIGHEST) for year in (LOWEST, HIGHEST, HIGHEST)],
    ]
    assert collect_sorted_rows(corpus.phrase_totals(spark, scattered(rows))) == [
        ("", 2 * HIGHEST, -2, 2, LOWEST, HIGHEST, LOWEST, HIGHEST, 2),
        ("a b", 16, 4, 3, 1950, 1991, 1990, 6, 3),
        ("early repeat", 12, 3, 2, 1950, 1990, 1950, 6, 4),
        ("huge", 3 * HIGHEST, 3, 2, LOWEST, HIGHEST, HIGHEST, 2 * HIGHEST, 1),
        ("late repeat", 12, 3, 2, 1950, 1990, 1950, 6, 4),
    ]


def test_peak_is_exact_for_bigint_counts(spark):
    counts_by_year = {1900: 7, 1950: 2**60, 1970: 2**60 + 1, 1990: 2**60 + 1}
    bigrams_df = spark.createDataFrame(
        [("a b", year, count, 1) for year, count in counts_by_year.items()],
        "phrase STRING, pub_year INT, match_count BIGINT, volume_count BIGINT",
    )
    assert collect_sorted_rows(
        rank_phrase_totals(bigrams_df).select("peak_year", "peak_count")
    ) == [(1970, 2**60 + 1)]
