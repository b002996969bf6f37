"""Phrase frequency trends over time. Missing years are treated as a count of 0."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phraseshelf.functions.numbers import snap_to_zero
from phraseshelf.operators import corpus, series
from phraseshelf.operators.ranking import (
    top_n_per_group,
    top_n,
    desc_rounded,
    with_rank,
)
from phraseshelf.scratch import materialize

# Length in years of the burst lookback window and of each period in the growth comparison.
COMPARED_YEARS = 10


def rank_phrase_totals(bigrams: DataFrame) -> DataFrame:
    """Return each phrase's total counts, year range, peak and rank. Ties share a rank.

    Rows are aggregated map-side as if each were a distinct year. Only blocks with duplicate years
    are shuffled a second time to correct the result.
    """
    valid_df = corpus.filter_valid_bigrams(bigrams)
    base_df = valid_df.withColumns({"years": F.lit(1), "peak": F.col("match_count")})
    corrected_df = base_df.unionByName(
        _compute_duplicate_year_corrections(valid_df), allowMissingColumns=True
    )
    totals_df = materialize(
        corrected_df.groupBy("phrase").agg(
            *corpus.sum_counts(),
            F.sum("years").alias("year_count"),
            F.min("pub_year").alias("first_year"),
            F.max("pub_year").alias("last_year"),
            _peak_year().alias("peak_year"),
            F.max("peak").alias("peak_count"),
        )
    )
    return with_rank(totals_df, "frequency_rank", "match_count")


def detect_bursts(bigrams: DataFrame, min_count: int, factor: int) -> DataFrame:
    """Find years with at least `min_count` matches and `factor` times the prior ten-year mean."""
    matches = F.col("match_count")
    lookback_sum = sum(series.lag_count(lag) for lag in range(1, COMPARED_YEARS + 1))
    blocks_df = series.with_lookback(series.build_year_blocks(bigrams))
    return (
        series.explode_years(blocks_df.filter(F.array_max("matches") >= min_count))
        .filter(
            (matches >= min_count)
            & (F.col("pub_year") - COMPARED_YEARS >= F.col("first_year"))
        )
        .filter(matches * COMPARED_YEARS >= factor * lookback_sum)
        .select(
            "phrase",
            "pub_year",
            "match_count",
            (lookback_sum / COMPARED_YEARS).alias("baseline"),
        )
    )


def find_top_movers(bigrams: DataFrame, count: int, min_matches: int) -> DataFrame:
    """Return the top `count` rising and top `count` falling phrases over the last two periods."""
    periods_df = _sum_last_two_periods(bigrams, COMPARED_YEARS)
    earlier = F.col("earlier")
    recent = F.col("recent")
    growth = F.col("growth")
    changed_df = periods_df.filter(
        (earlier + recent >= min_matches) & (recent != earlier)
    ).withColumns(
        {
            "growth": (recent + 1) / (earlier + 1),
            "direction": F.when(recent > earlier, "rising").otherwise("falling"),
        }
    )
    sort_key = F.when(recent > earlier, -growth).otherwise(growth)
    ranked_df = top_n_per_group(changed_df, ["direction"], [sort_key, "phrase"], count)
    return ranked_df.select(
        "direction", "place", "phrase", "earlier", "recent", "growth"
    )


def compute_context_drift(
    bigrams: DataFrame, period_years: int, min_matches: int
) -> DataFrame:
    """Measure the change in each word's phrase distribution between the last two periods.

    `drift` is the cosine distance between the two periods' phrase counts: 0 for the same
    distribution, 1 if no phrase occurs in both. A word needs at least `min_matches` per period.
    """
    pairs_df = corpus.split_word_pairs(_sum_last_two_periods(bigrams, period_years))
    words = F.array_distinct(F.array("first_word", "second_word"))
    earlier = F.col("earlier").cast("double")
    recent = F.col("recent").cast("double")
    norm_product = F.sqrt(F.sum(earlier * earlier) * F.sum(recent * recent))

    def get_top_phrase(period_col: str) -> Column:
        return F.min_by("phrase", F.struct(-F.col(period_col), "phrase")).alias(
            f"{period_col}_phrase"
        )

    by_word = pairs_df.withColumn("word", F.explode(words)).groupBy("word")
    drift_df = by_word.agg(
        F.count("*").alias("phrases"),
        F.sum("earlier").alias("earlier"),
        F.sum("recent").alias("recent"),
        get_top_phrase("earlier"),
        get_top_phrase("recent"),
        snap_to_zero(1 - F.try_divide(F.sum(earlier * recent), norm_product)).alias(
            "drift"
        ),
    )
    return drift_df.filter(F.least("earlier", "recent") >= min_matches)


def compute_cohort_survival(bigrams: DataFrame) -> DataFrame:
    """Count phrases per `decade` and cohort (`debut`, the decade of first occurrence).

    `survival` is the fraction of the cohort present in the decade, and `share` is the cohort's
    fraction of the decade's matches. Each window partition has at most one row per decade.
    """
    debut = F.min("decade").over(Window.partitionBy("phrase"))
    by_cohort_decade = (
        corpus.decade_counts(bigrams)
        .withColumn("debut", debut)
        .groupBy("debut", "decade")
    )
    cohorts_df = by_cohort_decade.agg(
        F.count("*").alias("phrases"), F.sum("match_count").alias("match_count")
    )
    survival = F.col("phrases") / F.max("phrases").over(Window.partitionBy("debut"))
    share = F.col("match_count") / F.sum("match_count").over(
        Window.partitionBy("decade")
    )
    return cohorts_df.withColumns({"survival": survival, "share": share})


def find_most_correlated(bigrams: DataFrame, phrase: str, count: int) -> DataFrame:
    """Return the `count` phrases whose yearly corpus share correlates best with that of `phrase`.

    Missing years are not zero-filled; their contribution to the sums of squares is derived instead.
    """
    years_df = _compute_centred_shares(bigrams, phrase)
    year_count, target_sum_squares = years_df.agg(
        F.count("*"), F.sum(F.pow("target", 2))
    ).first()
    candidates_df = series.yearly_counts(bigrams).filter(F.col("phrase") != phrase)
    share = F.col("match_count") / F.col("year_total")
    missing_fraction = 1 - F.try_divide(F.count("*"), F.lit(year_count))
    # The centred target sums to 0 over all years, so use an exact 0 to avoid floating-point error.
    offset = F.when(missing_fraction > 0, F.avg(share) * F.avg("target")).otherwise(0.0)
    sum_products = F.count("*") * (F.covar_pop(share, "target") + offset)
    sum_squares = F.count("*") * (
        F.var_pop(share) + missing_fraction * F.pow(F.avg(share), 2)
    )
    correlation = F.try_divide(
        sum_products, F.sqrt(sum_squares * F.lit(target_sum_squares))
    )
    # `years_df` is safe to broadcast: it has at most one row per calendar year.
    by_phrase = candidates_df.join(F.broadcast(years_df), "pub_year").groupBy("phrase")
    correlations_df = by_phrase.agg(correlation.alias("correlation")).dropna()
    return top_n(correlations_df, [desc_rounded("correlation"), "phrase"], count)


def _compute_duplicate_year_corrections(df: DataFrame) -> DataFrame:
    """Return a negative `years` delta, the `peak` and its `pub_year` per block with duplicate years.

    Match counts are positive, so no single row of a duplicated year reaches that peak.
    """
    # Set `volume_count` to 1 so that `all_volumes` is the block's row count.
    blocks_df = series.build_year_blocks(df.withColumn("volume_count", F.lit(1)))
    year_count_delta = F.array_size(F.array_remove("matches", 0)) - F.col("all_volumes")
    peak = F.array_max("matches")
    peak_year = (F.col("block") + F.array_position("matches", peak) - 1).cast("int")
    return blocks_df.filter(year_count_delta < 0).select(
        "phrase",
        year_count_delta.alias("years"),
        peak.alias("peak"),
        peak_year.alias("pub_year"),
    )


def _peak_year() -> Column:
    """Return an aggregate for the `pub_year` with the highest `peak`, taking the earliest on ties.

    A struct ordering key would force a sort-based aggregation. Decimals are slow, so they are only
    used for peaks whose packed key would overflow a long.
    """

    def get_peak_year_where(condition: Column, data_type: str) -> Column:
        sort_key = F.col("peak").cast(data_type) * 2**32 - F.col("pub_year")
        return F.max_by("pub_year", F.when(condition, sort_key))

    needs_decimal = F.col("peak") >= 2**31
    return F.coalesce(
        get_peak_year_where(needs_decimal, "decimal(20)"),
        get_peak_year_where(~needs_decimal, "long"),
    )


def _sum_last_two_periods(bigrams: DataFrame, period_years: int) -> DataFrame:
    """Sum matches per phrase for the corpus's last period (`recent`) and the prior (`earlier`)."""
    cutoff_year = corpus.get_latest_year(bigrams) - period_years
    year = F.col("pub_year")
    matches = F.col("match_count")
    by_phrase = (
        corpus.filter_valid_bigrams(bigrams)
        .filter(year > cutoff_year - period_years)
        .groupBy("phrase")
    )
    return by_phrase.agg(
        F.sum(F.when(year <= cutoff_year, matches).otherwise(0)).alias("earlier"),
        F.sum(F.when(year > cutoff_year, matches).otherwise(0)).alias("recent"),
    )


def _compute_centred_shares(bigrams: DataFrame, phrase: str) -> DataFrame:
    """Return each corpus year's total matches and the phrase's mean-centred share (`target`)."""
    phrase_total = F.sum(
        F.when(F.col("phrase") == phrase, F.col("match_count")).otherwise(0)
    )
    year_total = F.sum("match_count")
    by_year = corpus.filter_valid_bigrams(bigrams).groupBy("pub_year")
    years_df = materialize(
        by_year.agg(
            year_total.alias("year_total"), (phrase_total / year_total).alias("target")
        )
    )
    # Averaging equal floats can add rounding error, giving a constant series nonzero deviations.
    is_constant = F.min("target") == F.max("target")
    mean = years_df.agg(
        F.when(is_constant, F.min("target")).otherwise(F.avg("target"))
    ).first()[0]
    return years_df.withColumn("target", F.col("target") - F.lit(mean))
