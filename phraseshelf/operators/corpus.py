"""Aggregations, rankings and data quality checks over yearly bigram counts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.functions.dates import decade_of
from phraseshelf.functions.text import shard_of
from phraseshelf.operators.joins import is_broadcastable, lookup_join
from phraseshelf.operators.placement import aggregate_by_range
from phraseshelf.operators.ranking import top_n_per_group
from phraseshelf.scratch import materialize

COLUMNS = ("phrase", "pub_year", "match_count", "volume_count")


def filter_valid_bigrams(bigrams: DataFrame) -> DataFrame:
    """Return rows that have all required fields and a positive `match_count`."""
    return bigrams.filter(_has_required_fields() & (F.col("match_count") > 0)).select(
        *COLUMNS
    )


def sum_counts() -> list[Column]:
    """Return aggregate expressions that sum `match_count` and `volume_count`."""
    return [
        F.sum("match_count").alias("match_count"),
        F.sum("volume_count").alias("volume_count"),
    ]


def phrase_counts(bigrams: DataFrame) -> DataFrame:
    """Sum each phrase's counts across all years."""
    return filter_valid_bigrams(bigrams).groupBy("phrase").agg(*sum_counts())


def decade_counts(bigrams: DataFrame) -> DataFrame:
    """Sum `match_count` by phrase and decade."""
    grouped = filter_valid_bigrams(bigrams).groupBy(
        "phrase", decade_of(F.col("pub_year")).alias("decade")
    )
    return grouped.agg(F.sum("match_count").alias("match_count"))


def compute_decade_totals(bigrams: DataFrame) -> DataFrame:
    """Sum the matches of all phrases per decade as `decade_total`."""
    grouped = filter_valid_bigrams(bigrams).groupBy(
        decade_of(F.col("pub_year")).alias("decade")
    )
    return grouped.agg(F.sum("match_count").alias("decade_total"))


def compute_year_totals(bigrams: DataFrame) -> DataFrame:
    """Sum the matches of all phrases per year as `year_total`."""
    return (
        filter_valid_bigrams(bigrams)
        .groupBy("pub_year")
        .agg(F.sum("match_count").alias("year_total"))
    )


def get_latest_year(bigrams: DataFrame) -> int:
    """Return the latest year with a valid row, or 0 if there is none.

    The unfiltered maximum is tried first: it scans one narrow column and is nearly always valid.
    """
    latest_year = bigrams.agg(F.max("pub_year")).first()[0]
    if filter_valid_bigrams(bigrams).filter(F.col("pub_year") == latest_year).isEmpty():
        latest_year = filter_valid_bigrams(bigrams).agg(F.max("pub_year")).first()[0]
    return latest_year or 0


def lookup_phrase(bigrams: DataFrame, phrase: str) -> DataFrame:
    """Return the stored rows for one phrase. The shard filter enables partition pruning."""
    return bigrams.filter(
        (F.col("shard") == shard_of(F.lit(phrase))) & (F.col("phrase") == phrase)
    )


def aggregate_for_phrases(
    bigrams: DataFrame,
    requested_phrases: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the rows of `aggregate(bigrams)` whose phrase is in `requested_phrases`.

    A small phrase set is broadcast to filter the corpus before aggregation. A large one is joined
    afterwards, so `aggregate` must process each phrase independently. Neither join shuffles raw
    corpus rows.
    """
    phrases = materialize(requested_phrases.select("phrase").distinct())
    if is_broadcastable(phrases, "phrase"):
        return aggregate(bigrams.join(F.broadcast(phrases), "phrase", "left_semi"))
    return aggregate(bigrams).join(phrases, "phrase", "left_semi")


def split_word_pairs(phrases: DataFrame) -> DataFrame:
    """Filter to two-word phrases and add `first_word` and `second_word`."""
    tokenized = phrases.withColumn("words", F.split("phrase", " "))
    pairs = tokenized.filter(
        (F.array_size("words") == 2) & ~F.array_contains("words", "")
    )
    word_cols = {"first_word": F.get("words", 0), "second_word": F.get("words", 1)}
    return pairs.withColumns(word_cols).drop("words")


def get_top_phrases_per_decade(bigrams: DataFrame, count: int) -> DataFrame:
    """Return the `count` most frequent phrases per decade, with their `share` of its total."""
    counts = decade_counts(bigrams)
    top_phrases = top_n_per_group(
        counts, ["decade"], [F.desc("match_count"), "phrase"], count
    )
    share = F.col("match_count") / F.col("decade_total")
    return lookup_join(top_phrases, compute_decade_totals(bigrams), "decade").select(
        "decade", "place", "phrase", "match_count", share.alias("share")
    )


def get_top_next_words(bigrams: DataFrame, count: int) -> DataFrame:
    """Return the `count` most frequent second words for each first word.

    `lift` is P(second word | first word) / P(second word).
    """
    pairs = materialize(
        split_word_pairs(phrase_counts(bigrams)).drop("phrase", "volume_count")
    )
    total_matches = F.sum("match_count")
    first_totals = pairs.groupBy("first_word").agg(total_matches.alias("first_total"))
    second_totals = pairs.groupBy("second_word").agg(
        total_matches.alias("second_total")
    )
    top_pairs = top_n_per_group(
        pairs, ["first_word"], [F.desc("match_count"), "second_word"], count
    )
    probability = F.col("match_count") / F.col("first_total")
    marginal_probability = F.col("second_total") / pairs.agg(total_matches).scalar()
    return lookup_join(
        top_pairs.join(first_totals, "first_word"), second_totals, "second_word"
    ).select(
        "first_word",
        "place",
        "second_word",
        "match_count",
        probability.alias("probability"),
        (probability / marginal_probability).alias("lift"),
    )


def count_rows_per_shard(bigrams: DataFrame) -> DataFrame:
    """Count the rows in each shard as `stored_rows`."""
    return bigrams.groupBy("shard").agg(F.count("*").alias("stored_rows"))


def check_quality_by_shard(bigrams: DataFrame) -> DataFrame:
    """Count rows with nulls, rows with invalid counts, and duplicate keys in each shard."""
    matches = F.col("match_count")
    volumes = F.col("volume_count")
    violations = {
        "null_rows": ~_has_required_fields(),
        "nonpositive_rows": (matches <= 0) | (volumes <= 0),
        "inverted_rows": volumes > matches,
    }
    key_stats = aggregate_by_range(
        bigrams,
        ["shard", "phrase", "pub_year"],
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
        (_has_conflicting_values(matches) | _has_conflicting_values(volumes)).alias(
            "conflicting"
        ),
    )
    is_duplicate = (
        F.isnotnull("phrase") & F.isnotnull("pub_year") & (F.col("row_count") > 1)
    )
    return key_stats.groupBy("shard").agg(
        *(F.sum(name).alias(name) for name in ("row_count", *violations)),
        F.count_if(is_duplicate).alias("repeated_keys"),
        F.count_if(is_duplicate & F.col("conflicting")).alias("conflicting_keys"),
    )


def _has_required_fields() -> Column:
    return (
        F.isnotnull("phrase")
        & F.isnotnull("pub_year")
        & F.isnotnull("match_count")
        & F.isnotnull("volume_count")
    )


def _has_conflicting_values(column: Column) -> Column:
    """Check whether a group has multiple distinct values, counting null as a value."""
    return (F.min(column) < F.max(column)) | F.count(column).between(
        1, F.count("*") - 1
    )
