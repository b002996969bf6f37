"""Yearly time series for the front-end charts. Missing years are treated as 0."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.functions.text import matches_wildcard, has_pos_tag
from phraseshelf.operators import corpus, series
from phraseshelf.operators.joins import lookup_join
from phraseshelf.operators.placement import repartition_by_key
from phraseshelf.operators.ranking import top_n
from phraseshelf.operators.series import BLOCK_YEARS
from phraseshelf.scratch import materialize


def with_yearly_change(bigrams: DataFrame) -> DataFrame:
    """Return yearly counts with the year-over-year `match_change`, null in the first year."""
    change = F.col("match_count") - series.lag_count(1)
    is_first_year = F.col("pub_year").eqNullSafe(F.col("first_year"))
    return series.explode_years(
        series.with_lookback(series.build_overlapping_blocks(bigrams))
    ).select(*corpus.COLUMNS, F.when(~is_first_year, change).alias("match_change"))


def merge_case_variants(bigrams: DataFrame) -> DataFrame:
    """Sum yearly counts of untagged phrases case-insensitively, with each year's top spelling.

    Only phrases with multiple case variants are shuffled a second time, as whole blocks.
    """
    untagged = bigrams.filter(~has_pos_tag(F.col("phrase")))
    flagged = series.build_year_blocks(
        untagged, marks=_flag_case_variant_blocks(bigrams)
    )
    blocks = _with_lowercase_phrase(
        materialize(flagged.select("phrase", "block", "matches", "has_rivals"))
    )
    is_single_variant = F.isnull("has_rivals")
    group_cols = ["folded_phrase", "block"]
    multi_variant_counts = series.explode_years(
        repartition_by_key(blocks.filter(~is_single_variant), *group_cols)
    )
    merged = multi_variant_counts.groupBy(*group_cols, "pub_year").agg(
        F.sum("match_count").alias("match_count"),
        F.count("*").alias("spellings"),
        F.min_by("phrase", F.struct(-F.col("match_count"), "phrase")).alias(
            "top_spelling"
        ),
    )
    single_variant_counts = series.explode_years(blocks.filter(is_single_variant))
    return merged.drop("block").union(
        single_variant_counts.select(
            "folded_phrase", "pub_year", "match_count", F.lit(1), "phrase"
        )
    )


def get_top_pattern_matches(bigrams: DataFrame, pattern: str, count: int) -> DataFrame:
    """Return yearly counts for the `count` most frequent phrases matching `pattern`.

    `share` is a phrase's fraction of that year's total across all matching phrases.
    """
    matched = materialize(
        series.yearly_counts(bigrams.filter(matches_wildcard(F.col("phrase"), pattern)))
    )
    total_matches = F.sum("match_count")
    phrase_totals = matched.groupBy("phrase").agg(total_matches.alias("total"))
    top_phrases = top_n(phrase_totals, [F.desc("total"), "phrase"], count)
    year_totals = matched.groupBy("pub_year").agg(total_matches.alias("year_total"))
    share = F.col("match_count") / F.col("year_total")
    joined = matched.join(F.broadcast(top_phrases), "phrase").join(
        year_totals, "pub_year"
    )
    return joined.select(
        "place", "phrase", "pub_year", "match_count", share.alias("share")
    )


def compute_smoothed_frequency(bigrams: DataFrame, radius: int) -> DataFrame:
    """Compute occurrences per million for every corpus year since a phrase first appeared.

    `smoothed` is a centered moving average over those years, up to `radius` years on each side.
    """
    padding = ceil(radius / BLOCK_YEARS) * BLOCK_YEARS
    window_blocks = [
        F.col("block") + offset for offset in range(-padding, padding + 1, BLOCK_YEARS)
    ]
    phrase_years = (
        series.phrase_series(bigrams)
        .select("*", F.inline(_build_smoothing_calendar(bigrams, radius)))
        .filter(F.col("block") > F.col("first_year") - BLOCK_YEARS)
        .withColumn("counts", series.concat_block_counts(window_blocks))
        .select("phrase", "first_year", "counts", F.inline("years"))
        .filter(F.col("pub_year") >= F.col("first_year"))
    )

    def per_million_sql(offset: int) -> str:
        return (
            f"get(counts, place + {padding + offset}) * get(weights, {radius + offset})"
        )

    window_sum_sql = " + ".join(
        per_million_sql(offset) for offset in range(-radius, radius + 1)
    )
    return phrase_years.selectExpr(
        "phrase",
        "pub_year",
        f"get(counts, place + {padding}) AS match_count",
        f"{per_million_sql(0)} AS per_million",
        f"({window_sum_sql}) / get(reach, least(pub_year - first_year, {radius})) AS smoothed",
    )


def _with_lowercase_phrase(df: DataFrame) -> DataFrame:
    return df.withColumn("folded_phrase", F.lower("phrase"))


def _flag_case_variant_blocks(bigrams: DataFrame) -> DataFrame:
    """Set `has_rivals` on every block, first to last, of phrases with multiple case variants."""
    block = series.block_for_year(F.col("pub_year"))
    block_ranges = bigrams.groupBy("phrase").agg(
        F.min(block).alias("first"), F.max(block).alias("last")
    )
    spellings = _with_lowercase_phrase(materialize(block_ranges))
    multi_variant_keys = materialize(
        spellings.groupBy("folded_phrase").count().filter("count > 1")
    )
    variants = lookup_join(spellings, multi_variant_keys, "folded_phrase").select(
        block_ranges.columns
    )
    # Safe to broadcast: at most one row per calendar block, regardless of corpus size.
    calendar = F.broadcast(bigrams.select(block.alias("block")).distinct())
    in_range = F.col("block").between(F.col("first"), F.col("last"))
    variant_blocks = repartition_by_key(variants, "phrase").join(calendar, in_range)
    return variant_blocks.select("phrase", "block", F.lit(True).alias("has_rivals"))


def _build_smoothing_calendar(bigrams: DataFrame, radius: int) -> Column:
    """Build an array of the corpus's blocks, each with its `years`, as a scalar subquery.

    Each year's `weights` convert the counts within `radius` years of it to occurrences per million,
    and are 0 for years outside the corpus. Its `reach` holds the number of corpus years in that
    window for a phrase that first appeared 0, 1, ... `radius` years earlier.
    """
    year, width = F.col("pub_year"), 2 * radius + 1
    entries = F.collect_list(F.struct(year, 1e6 / F.col("year_total")))
    weight_lookup = corpus.compute_year_totals(bigrams).agg(
        F.map_from_entries(entries).alias("known")
    )
    weights = F.transform(
        F.sequence(year - radius, year + radius),
        lambda window_year: F.coalesce(
            F.try_element_at("known", window_year), F.lit(0.0)
        ),
    )
    window_sizes = F.transform(
        F.sequence(F.lit(0), F.lit(radius)),
        lambda age: F.array_size(
            F.array_remove(F.slice(weights, radius - age + 1, width), 0)
        ),
    )
    offset = series.offset_in_block(year)
    year_struct = F.struct(
        year,
        offset.alias("place"),
        weights.alias("weights"),
        window_sizes.alias("reach"),
    )
    years = weight_lookup.withColumn("pub_year", F.explode(F.map_keys("known")))
    by_block = years.groupBy((year - offset).alias("block"))
    blocks = by_block.agg(F.collect_list(year_struct).alias("years"))
    return blocks.agg(F.collect_list(F.struct("block", "years"))).scalar()
