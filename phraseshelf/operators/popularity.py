"""Phrase popularity reports that combine corpus frequency with book ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraseshelf.operators import corpus, ratings, volumes
from phraseshelf.operators.ranking import RANKING_DECIMALS, with_rank
from phraseshelf.operators.volumes import BOOK_KEY
from phraseshelf.scratch import materialize


def build_report(
    hits: DataFrame, reader_ratings: DataFrame, bigrams: DataFrame
) -> DataFrame:
    """Return one row per phrase in `hits`, including those with no corpus counts or rated books."""
    frequency = corpus.aggregate_for_phrases(bigrams, hits, corpus.phrase_counts)
    books_by_phrase = ratings.rate_books_per_phrase(hits, reader_ratings).groupBy(
        "phrase"
    )
    rating_stats = books_by_phrase.agg(
        F.count("*").alias("books"),
        F.count_distinct("category").alias("categories"),
        F.avg("rating").alias("rating"),
    )
    phrases = hits.select("phrase").distinct()
    joined = phrases.join(frequency, "phrase", "left").join(
        rating_stats, "phrase", "left"
    )
    return joined.fillna(0, ["match_count", "volume_count", "books", "categories"])


def rank_phrases(reports: DataFrame, prior_books: int) -> DataFrame:
    """Rank the phrases from `build_report` by frequency, by rating, and by the sum of both ranks.

    `weighted_rating` is a Bayesian average: each phrase gets `prior_books` extra books at the
    global mean rating, so that a single highly rated book cannot rank it first.
    """
    phrases = materialize(reports.select("phrase", "match_count", "books", "rating"))
    rating_sum = F.coalesce(F.col("books") * F.col("rating"), F.lit(0.0))
    global_mean = phrases.agg(F.try_divide(F.sum(rating_sum), F.sum("books"))).first()[
        0
    ]
    bayesian_avg = F.try_divide(
        rating_sum + prior_books * F.lit(global_mean), F.col("books") + prior_books
    )
    weighted = phrases.withColumn(
        "weighted_rating", F.round(bayesian_avg, RANKING_DECIMALS)
    )
    by_frequency = materialize(with_rank(weighted, "frequency_rank", "match_count"))
    by_rating = with_rank(by_frequency, "rating_rank", "weighted_rating")
    combined_score = -(F.col("frequency_rank") + F.col("rating_rank"))
    scored = materialize(by_rating.withColumn("standing", combined_score))
    return with_rank(scored, "popularity_rank", "standing").drop("standing")


def build_decade_report(
    hits: DataFrame, reader_ratings: DataFrame, bigrams: DataFrame
) -> DataFrame:
    """Return one row per phrase in `hits` and decade with corpus matches or rated books."""
    frequency = corpus.aggregate_for_phrases(bigrams, hits, corpus.decade_counts)
    dated_volumes = volumes.dated(volumes.rated(hits))
    books = ratings.merge(
        dated_volumes, reader_ratings, ["phrase", "decade", *BOOK_KEY]
    )
    rating_stats = ratings.summarize_ratings(books, ["phrase", "decade"])
    return frequency.join(rating_stats, ["phrase", "decade"], "full").fillna(
        0, ["match_count", "books"]
    )
