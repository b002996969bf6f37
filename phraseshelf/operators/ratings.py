"""Merge volume ratings with reader ratings for the same book.

Each volume is paired with every reader row that shares its identifier. A pair's score is the mean
of both ratings if the reader rating is above 0. Otherwise, or if no reader row matches, it falls
back to the volume rating. A book's merged rating is the mean score of its pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.functions.dates import decade_of
from phraseshelf.operators import volumes
from phraseshelf.operators.joins import filter_by_keys, lookup_join
from phraseshelf.operators.ranking import (
    RANKING_DECIMALS,
    as_of_join,
    top_n_per_group,
    desc_rounded,
    with_running_totals,
)
from phraseshelf.operators.volumes import BOOK_KEY
from phraseshelf.scratch import materialize


def valid_reader_rating() -> Column:
    """Return the reader rating if it is positive, otherwise null (the book is unrated)."""
    return F.when(F.col("rating") > 0, F.col("rating"))


def score_rating_pairs(
    rated_volumes: DataFrame, reader_ratings: DataFrame
) -> DataFrame:
    """Return every (volume, reader row) pair with its `score`, to explain a merged rating.

    Uses an inner join plus an anti join: Spark can split a skewed key on either side of an inner
    join, but not on the right side of a left join.
    """
    readers = reader_ratings.select(
        "isbn13", F.lit(True).alias("matched"), F.col("rating").alias("reader_rating")
    )
    matched = rated_volumes.join(readers, "isbn13")
    unmatched = lookup_join(
        rated_volumes, readers.select("isbn13").distinct(), "isbn13", "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        *rated_volumes.drop("rating").columns,
        F.col("rating").alias("volume_rating"),
        F.isnotnull("matched").alias("matched"),
        "reader_rating",
        _pair_score().alias("score"),
    )


def blend_ratings(
    books: DataFrame, reader_ratings: DataFrame, on: str = "isbn13"
) -> DataFrame:
    """Replace each book's mean volume `rating` with its merged rating, and add `matched`.

    The mean pair score is the volume rating plus half the difference to the reader mean, scaled by
    the fraction of reader rows with a rating. Both sides can therefore be pre-aggregated, avoiding
    a many-to-many join: an identifier that is frequent on both costs no more than a rare one.
    """
    readers_by_key = reader_ratings.filter(F.col(on).isNotNull()).groupBy(on)
    reader_stats = readers_by_key.agg(
        F.avg(valid_reader_rating()).alias("_reader_mean"),
        (F.count(valid_reader_rating()) / F.count("*")).alias("_rated_share"),
    )
    adjustment = F.col("_rated_share") * (F.col("_reader_mean") - F.col("rating")) / 2
    merged_cols = {
        "rating": F.col("rating") + F.coalesce(adjustment, F.lit(0.0)),
        "matched": F.isnotnull("_rated_share"),
    }
    joined = lookup_join(books, reader_stats, on, "left")
    return joined.withColumns(merged_cols).drop("_reader_mean", "_rated_share")


def merge(
    volume_rows: DataFrame, reader_ratings: DataFrame, book_key: Sequence[str]
) -> DataFrame:
    """Return one row per `book_key` with its merged `rating`. The key must include `isbn13`.

    The rating stays null for books with no rated volume rows.
    """
    books = volume_rows.groupBy(*book_key).agg(F.avg("rating").alias("rating"))
    return blend_ratings(books, reader_ratings).drop("matched")


def summarize_ratings(books: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the book count and unweighted mean rating for each group."""
    return books.groupBy(*group_by).agg(
        F.count("*").alias("books"), F.avg("rating").alias("rating")
    )


def rate_books_per_phrase(hits: DataFrame, reader_ratings: DataFrame) -> DataFrame:
    """Return each phrase's rated books with their merged ratings."""
    return merge(volumes.rated(hits), reader_ratings, ["phrase", *BOOK_KEY])


def rank_books_by_category(books: DataFrame) -> DataFrame:
    """Number each phrase's books in `place`, ordered by category and then by descending rating."""
    order_by = ["category", desc_rounded("rating"), "title", "isbn13"]
    return with_running_totals(books, {"place": F.lit(1)}, ["phrase"], order_by)


def category_summary(hits: DataFrame, reader_ratings: DataFrame) -> DataFrame:
    """Return total and rated book counts and the mean merged rating per phrase and category."""
    return summarize_merged_books(
        merge(volumes.filter_with_metadata(hits), reader_ratings, ["phrase", *BOOK_KEY])
    )


def summarize_merged_books(books: DataFrame) -> DataFrame:
    """Compute `category_summary` for books whose ratings are already merged."""
    return books.groupBy("phrase", "category").agg(
        F.count("*").alias("books"),
        F.count("rating").alias("rated_books"),
        F.avg("rating").alias("rating"),
    )


def get_best_per_category(books: DataFrame) -> DataFrame:
    """Return each category's book count (including unrated), mean rating and top-rated title."""
    sort_key = F.struct(-F.round("rating", RANKING_DECIMALS), "title")
    return books.groupBy("category").agg(
        F.count("*").alias("books"),
        F.avg("rating").alias("rating"),
        F.min(F.when(F.isnotnull("rating"), sort_key))["title"].alias("best_title"),
    )


def summarize_updated_categories(
    hits: DataFrame, reader_ratings: DataFrame, updated_isbns: DataFrame
) -> DataFrame:
    """Run `summarize_ratings` only for phrase and category pairs with a book in `updated_isbns`."""
    rated = volumes.rated(hits)
    group_by = ["phrase", "category"]
    updated_books = (
        filter_by_keys(rated, updated_isbns, "isbn13")
        .select("phrase", *BOOK_KEY)
        .distinct()
    )
    affected_groups = materialize(
        updated_books.groupBy(group_by).agg(F.count("*").alias("updated_books"))
    )
    affected_volumes = materialize(
        lookup_join(rated.drop("published_date"), affected_groups, group_by)
    )
    readers = filter_by_keys(reader_ratings, affected_volumes, "isbn13")
    books = merge(affected_volumes, readers, ["phrase", "updated_books", *BOOK_KEY])
    return summarize_ratings(books, [*group_by, "updated_books"])


def get_top_rated_phrases(books: DataFrame, count: int, min_books: int) -> DataFrame:
    """Return each category's `count` top-rated phrases with at least `min_books` books in it."""
    candidates = summarize_ratings(books, ["category", "phrase"]).filter(
        F.col("books") >= min_books
    )
    order_by = [desc_rounded("rating"), F.desc("books"), "phrase"]
    top_phrases = top_n_per_group(candidates, ["category"], order_by, count)
    return top_phrases.select("category", "place", "phrase", "books", "rating")


def aggregate_by_identifier(hits: DataFrame, reader_ratings: DataFrame) -> DataFrame:
    """Return one row per ISBN with its earliest edition's metadata and overall merged rating."""
    by_isbn = volumes.dated(volumes.rated(hits)).groupBy("isbn13")
    books = by_isbn.agg(
        F.min(F.struct("pub_year", "published_date", "title", "category")).alias(
            "earliest"
        ),
        F.avg("rating").alias("rating"),
    )
    return blend_ratings(books, reader_ratings).select(
        "isbn13",
        "earliest.title",
        "earliest.category",
        "earliest.published_date",
        "rating",
        decade_of(F.col("earliest.pub_year")).alias("decade"),
    )


def compute_ratings_as_of_searches(
    results: DataFrame, searches: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute the merged rating per search and category, using `updates` as of the search time."""
    books = (
        volumes.rated(results)
        .groupBy("search_id", *BOOK_KEY)
        .agg(F.avg("rating").alias("rating"))
    )
    versions = updates.selectExpr(
        "isbn13",
        "fetched_at AS since",
        "record_id AS number",
        "rating AS reader_rating",
    )
    timestamped = lookup_join(books, searches, "search_id")
    joined = as_of_join(timestamped, versions, "isbn13", "searched_at")
    return joined.groupBy("search_id", "category", "phrase").agg(
        F.count("*").alias("books"),
        F.count_if(F.col("reader_rating") > 0).alias("reader_rated_books"),
        F.avg(_pair_score()).alias("rating"),
    )


def _pair_score() -> Column:
    volume_rating = F.col("rating")
    reader_rating = F.col("reader_rating")
    return F.when(reader_rating > 0, (volume_rating + reader_rating) / 2).otherwise(
        volume_rating
    )
