"""Approximate aggregates using mergeable sketches, which shuffle bounded summaries, not rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.functions.dates import period_start
from phraseshelf.operators import corpus
from phraseshelf.operators.batches import Batches, map_partitions
from phraseshelf.operators.ranking import top_n

# The theta sketch keeps the 2**13 smallest hashes. It is exact up to that many distinct values, has
# a standard error of 1.1% above that, and is independent of row order.
DISTINCT_SKETCH_BITS = 13
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000
# With this many counters, the frequency error is less than 0.0001 times the row count.
FREQUENCY_COUNTERS = 10_000

PERIOD_YEARS = {"year": 1, "decade": 10, "century": 100}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_books_per_phrase(hits: DataFrame) -> DataFrame:
    """Return each phrase's exact count of hits with an ISBN and approximate distinct book count."""
    with_isbn = hits.filter(F.col("isbn13").isNotNull())
    book_count = F.theta_sketch_estimate(_distinct_sketch("isbn13"))
    return with_isbn.groupBy("phrase").agg(
        F.count("*").alias("hits"), book_count.alias("approx_books")
    )


def estimate_vocabulary_by_period(bigrams: DataFrame) -> DataFrame:
    """Estimate the distinct phrases per year, decade and century by merging yearly sketches."""
    by_year = corpus.filter_valid_bigrams(bigrams).groupBy("pub_year")
    sketches = by_year.agg(
        F.sum("match_count").alias("matches"), _distinct_sketch("phrase")
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(F.col("pub_year"), length).alias("start_year"),
        )
        for grain, length in PERIOD_YEARS.items()
    ]
    phrase_count = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
    )
    return (
        sketches.select(F.inline(F.array(periods)), "matches", "sketch")
        .groupBy("grain", "start_year")
        .agg(
            F.sum("matches").alias("match_count"), phrase_count.alias("approx_phrases")
        )
    )


def estimate_count_quantiles(bigrams: DataFrame) -> DataFrame:
    """Estimate the quantiles of row-level match counts for each year."""
    estimates = F.percentile_approx(
        "match_count", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        corpus.filter_valid_bigrams(bigrams)
        .groupBy("pub_year")
        .agg(F.count("*").alias("row_count"), *quantile_cols)
    )


def estimate_frequent_phrases(searches: DataFrame, count: int) -> DataFrame:
    """Return the `count` most searched phrases with their approximate search counts.

    Each partition builds a bounded heavy-hitters summary (Misra and Gries, 1982), and the counters
    are then summed. Estimates never exceed the true count. Counters decremented to 0 keep their
    phrase, so all ranks are filled even if there are no heavy hitters.
    """
    capacity = max(count, FREQUENCY_COUNTERS)

    def summarize_partition(batches: Batches) -> Batches:
        counters = pa.schema({"phrase": pa.string(), "count": pa.int64()}).empty_table()
        for batch in batches:
            increments = pa.table(
                {"phrase": batch["phrase"], "count": np.ones(len(batch), np.int64)}
            )
            by_phrase = pa.concat_tables([counters, increments]).group_by("phrase")
            sums = by_phrase.aggregate([("count", "sum")])
            ordered = sums.sort_by(
                [("count_sum", "descending"), ("phrase", "ascending")]
            )
            counts = ordered["count_sum"].to_numpy()
            decremented = counts[:capacity] - counts[capacity:].max(initial=0)
            counters = pa.table(
                {"phrase": ordered["phrase"][:capacity], "count": decremented}
            )
        yield from counters.to_batches()

    counters = map_partitions(
        searches.select("phrase"), summarize_partition, "phrase STRING, count BIGINT"
    )
    estimates = counters.groupBy("phrase").agg(F.sum("count").alias("approx_searches"))
    return top_n(estimates, [F.desc("approx_searches"), "phrase"], count)


def _distinct_sketch(col_name: str) -> Column:
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    return F.theta_sketch_agg(F.xxhash64(col_name), DISTINCT_SKETCH_BITS).alias(
        "sketch"
    )
