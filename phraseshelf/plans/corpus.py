"""Reports on yearly phrase frequencies in the corpus."""

from pyspark.sql import DataFrame, SparkSession

from phraseshelf.operators import charts, corpus, sketches, trends
from phraseshelf.sources.tables import read_table

# Defaults for reports that take a single phrase or pattern.
DEFAULT_PHRASE = "thalen voric"
DEFAULT_PATTERN = "thalen *"


def phrase_lookup(
    spark: SparkSession, data_dir: str, *, phrase: str = DEFAULT_PHRASE
) -> DataFrame:
    """Fetch the stored rows for one phrase, reading only its shard.

    Rows are returned as stored, including duplicates and nulls.
    """
    return corpus.lookup_phrase(read_table(spark, data_dir, "bigrams"), phrase).select(
        *corpus.COLUMNS
    )


def phrase_year_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each phrase's yearly time series with its year-over-year change.

    Returns one row per phrase and year in which it occurs. `match_change` is null in its first year.
    """
    return charts.with_yearly_change(read_table(spark, data_dir, "bigrams"))


def phrase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each phrase's total frequency, rank, year range and peak.

    Returns one row per phrase. Tied totals share a `frequency_rank`, and tied peaks resolve to the
    earliest year.
    """
    return trends.rank_phrase_totals(read_table(spark, data_dir, "bigrams"))


def smoothed_relative_frequency(
    spark: SparkSession, data_dir: str, *, radius: int = 3
) -> DataFrame:
    """Compute each phrase's frequency relative to corpus size, gap-filled and smoothed.

    Raw counts mostly reflect growth in publishing. Each corpus year from a phrase's first onward
    therefore has its matches `per_million`, and `smoothed`, their mean within `radius` years.
    """
    return charts.compute_smoothed_frequency(
        read_table(spark, data_dir, "bigrams"), radius
    )


def case_insensitive_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build case-insensitive yearly time series, with the most frequent spelling.

    Returns one row per `folded_phrase` and year. Phrases with part-of-speech tags are excluded.
    """
    return charts.merge_case_variants(read_table(spark, data_dir, "bigrams"))


def wildcard_phrase_series(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = DEFAULT_PATTERN,
    count: int = 10
) -> DataFrame:
    """Build time series for the most frequent phrases matching a pattern (`*` matches any text).

    Returns one row per year for each of the top `count` phrases, with its `share` of that year's
    total for the pattern.
    """
    return charts.get_top_pattern_matches(
        read_table(spark, data_dir, "bigrams"), pattern, count
    )


def top_phrases_per_decade(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Find the most frequent phrases of each decade.

    Returns `count` phrases per decade, each with its `share` of the decade's matches.
    """
    return corpus.get_top_phrases_per_decade(
        read_table(spark, data_dir, "bigrams"), count
    )


def rising_and_falling_phrases(
    spark: SparkSession, data_dir: str, *, count: int = 50, min_matches: int = 100
) -> DataFrame:
    """Find the phrases that grew and declined the most in the corpus's last ten years.

    Returns `count` phrases per `direction`. `growth` is the ratio of matches in those years to the
    previous ten, with add-one smoothing. A phrase needs at least `min_matches` over all twenty.
    """
    return trends.find_top_movers(
        read_table(spark, data_dir, "bigrams"), count, min_matches
    )


def phrase_bursts(
    spark: SparkSession, data_dir: str, *, min_count: int = 50, factor: int = 4
) -> DataFrame:
    """Find the years in which a phrase's frequency spiked.

    Bursts indicate events and distort forecasts. A burst has at least `min_count` matches and
    `factor` times its `baseline`, the mean of the previous ten years. A phrase's first ten years
    are excluded.
    """
    return trends.detect_bursts(
        read_table(spark, data_dir, "bigrams"), min_count, factor
    )


def next_word_suggestions(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Suggest the most frequent next words to autocomplete a phrase.

    Returns `count` second words per first word, with their conditional `probability` and their
    `lift` over their marginal probability.
    """
    return corpus.get_top_next_words(read_table(spark, data_dir, "bigrams"), count)


def similar_trends(
    spark: SparkSession, data_dir: str, *, phrase: str = DEFAULT_PHRASE, count: int = 20
) -> DataFrame:
    """Find the phrases whose frequency trends are most similar to a given phrase's.

    Returns the `count` phrases whose yearly share of the corpus has the highest `correlation` with
    that of `phrase`. The result is empty if `phrase` is unknown or its share is constant.
    """
    return trends.find_most_correlated(
        read_table(spark, data_dir, "bigrams"), phrase, count
    )


def word_context_drift(
    spark: SparkSession, data_dir: str, *, years: int = 50, min_matches: int = 100
) -> DataFrame:
    """Measure how much each word's phrase distribution has changed.

    Compares the last two periods of `years` years, for words with at least `min_matches` in each.
    `drift` ranges from 0 (same distribution) to 1 (no phrases in common).
    """
    return trends.compute_context_drift(
        read_table(spark, data_dir, "bigrams"), years, min_matches
    )


def vocabulary_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the retention of each decade's new phrases across later decades.

    Returns one row per `debut` and `decade`, with the cohort's `survival` rate and its `share` of
    the decade's matches.
    """
    return trends.compute_cohort_survival(read_table(spark, data_dir, "bigrams"))


def approx_vocabulary_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct phrases per year, decade and century.

    Returns one row per `grain` and `start_year`. `match_count` is exact; `approx_phrases` is exact
    up to a few thousand and has about 1% error above that.
    """
    return sketches.estimate_vocabulary_by_period(
        read_table(spark, data_dir, "bigrams")
    )


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's count quantiles to distinguish rare phrases from frequent ones.

    Returns one row per year, with its exact `row_count` and approximate `p50`, `p90` and `p99`.
    """
    return sketches.estimate_count_quantiles(read_table(spark, data_dir, "bigrams"))
