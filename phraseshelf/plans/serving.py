"""Serving tables for the front end."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraseshelf.functions.numbers import EPSILON
from phraseshelf.models import smoothing
from phraseshelf.operators import (
    categories,
    corpus,
    crawl,
    popularity,
    ratings,
    series,
    volumes,
)
from phraseshelf.operators.joins import lookup_join
from phraseshelf.operators.volumes import BOOK_KEY
from phraseshelf.plans.books import read_hits_and_ratings
from phraseshelf.plans.corpus import DEFAULT_PHRASE
from phraseshelf.plans.readers import READER_RATINGS
from phraseshelf.scratch import materialize
from phraseshelf.sinks.corpus_store import CorpusStore
from phraseshelf.sinks.warehouse import Warehouse
from phraseshelf.sources.tables import read_table, read_tables


def rating_and_decade_tables(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace the table `ratings`, one row per identifier, and `decades`, which counts its books.

    Returns each book with the number of books in its decade and category.
    """
    warehouse = warehouse or Warehouse(spark)
    hits, reader_ratings = read_tables(spark, data_dir, "volume_hits", "reader_ratings")
    books = warehouse.draft(
        "ratings", ratings.aggregate_by_identifier(hits, reader_ratings)
    )
    counts = books.rows.groupBy("decade", "category").agg(
        F.count("*").alias("decade_books")
    )
    decades = warehouse.draft("decades", counts)
    require_counts_add_up(decades.rows, books.rows)
    warehouse.publish(books, decades)
    return lookup_join(books.rows, decades.rows, ["decade", "category"])


def phrase_category_report(
    spark: SparkSession,
    data_dir: str,
    *,
    phrase: str = DEFAULT_PHRASE,
    count: int = 10,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Report one phrase's books, rating, top-rated book and peak decade per category.

    Also overwrites only this phrase's partition in the tables `category_summary`,
    `category_decade_counts`, `top_decade_categories` (with `count` rows) and
    `books_by_category_rating`. They are partitioned by `phrase_key`, which is `sha2(phrase, 256)`.
    """
    warehouse = warehouse or Warehouse(spark)
    hits, reader_ratings = read_hits_and_ratings(spark, data_dir, phrase)
    hits_with_metadata = materialize(volumes.filter_with_metadata(hits))
    books = materialize(
        ratings.merge(hits_with_metadata, reader_ratings, ["phrase", *BOOK_KEY])
    )
    dated_volumes = volumes.dated(hits_with_metadata)
    reports = {
        "category_summary": ratings.summarize_merged_books(books),
        "category_decade_counts": (
            decade_shares := categories.compute_decade_shares(dated_volumes)
        ),
        "top_decade_categories": categories.get_top_decade_categories(
            dated_volumes, count
        ),
        "books_by_category_rating": ratings.rank_books_by_category(
            books.dropna(subset="rating")
        ),
    }
    phrase_key = sha256(phrase.encode()).hexdigest()
    for table, report_df in reports.items():
        keyed_df = report_df.withColumn("phrase_key", F.lit(phrase_key))
        warehouse.write_partitions(
            table, keyed_df, ["phrase_key"], replacing={(phrase_key,)}
        )
    peak_decades = categories.get_peak_decades(decade_shares)
    return ratings.get_best_per_category(books).join(peak_decades, "category", "left")


def crawl_to_served_ratings(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert a new crawl into `reader_ratings`, and update served ratings per phrase and category.

    The table `served_ratings` is seeded from the current reader ratings. Only rows with an updated
    book are recomputed, and those that change are also appended to `rating_corrections`.
    Returns every row with its `old_rating`. The served table is replaced last, so a rerun completes
    an interrupted run, and further reruns change nothing.
    """
    warehouse = warehouse or Warehouse(spark)
    group_cols = ["phrase", "category"]
    hits, records = read_tables(spark, data_dir, "volume_hits", "rating_records")
    reader_ratings = warehouse.read_or_create(
        READER_RATINGS, read_table(spark, data_dir, READER_RATINGS)
    )
    initial = ratings.summarize_ratings(
        ratings.rate_books_per_phrase(hits, reader_ratings), group_cols
    )
    served = warehouse.read_or_create("served_ratings", initial)

    reader_ratings = warehouse.replace(
        READER_RATINGS, crawl.upsert(reader_ratings, records)
    )
    recomputed = ratings.summarize_updated_categories(
        hits, reader_ratings, reader_ratings.filter(F.col("outcome") != "kept")
    )
    old = F.col("old.rating")
    new = F.col("new.rating")
    comparison = materialize(
        served.alias("old")
        .join(recomputed.alias("new"), group_cols, "full")
        .select(
            *group_cols,
            F.coalesce("new.books", "old.books").alias("books"),
            F.ifnull("updated_books", F.lit(0)).alias("updated_books"),
            old.alias("old_rating"),
            F.when(new.isNull() | (F.abs(new - old) <= EPSILON), old)
            .otherwise(new)
            .alias("rating"),
        )
    )
    changed = comparison.filter(~F.col("rating").eqNullSafe(F.col("old_rating")))
    version = F.lit(warehouse.version("served_ratings")).alias("corrected_version")
    corrections = changed.select(version, *group_cols, "old_rating", "rating")
    warehouse.append_new(
        "rating_corrections", corrections, ["corrected_version", *group_cols]
    )
    warehouse.replace("served_ratings", comparison.select(served.columns))
    return comparison


def popularity_report(
    spark: SparkSession,
    data_dir: str,
    *,
    phrase: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Report each searched phrase's corpus frequency and book ratings.

    Covers `phrase` or all phrases, and replaces the table `popularity`.
    """
    warehouse = warehouse or Warehouse(spark)
    hits, reader_ratings = read_hits_and_ratings(spark, data_dir, phrase)
    bigrams = read_table(spark, data_dir, "bigrams")
    if phrase is not None:
        bigrams = corpus.lookup_phrase(bigrams, phrase)
    return warehouse.replace(
        "popularity", popularity.build_report(hits, reader_ratings, bigrams)
    )


def popularity_ranking(
    spark: SparkSession, data_dir: str, *, prior_books: int = 5
) -> DataFrame:
    """Rank the searched phrases by both frequency and Bayesian average rating.

    One row per phrase, with both ranks and the `popularity_rank` of their sum. To discount small
    samples, each rating is weighted as if the phrase had `prior_books` more average-rated books.
    """
    return popularity.rank_phrases(
        popularity.build_report(*_read_popularity_inputs(spark, data_dir)), prior_books
    )


def searched_phrase_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    phrase: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build chart data with a phrase's yearly counts, a ten-year forecast and its backtest.

    Covers `phrase` or all searched phrases, and replaces the table `forecasts`.
    """
    warehouse = warehouse or Warehouse(spark)
    bigrams = read_table(spark, data_dir, "bigrams")
    if phrase is None:
        searches = read_table(spark, data_dir, "searches")
        selected_series = corpus.aggregate_for_phrases(
            bigrams, searches, series.phrase_series
        )
    else:
        selected_series = series.phrase_series(corpus.lookup_phrase(bigrams, phrase))
    stored_last_year = CorpusStore(Warehouse(spark, data_dir)).last_year(
        with_matches=True
    )
    last_year = (
        corpus.get_latest_year(bigrams)
        if stored_last_year is None
        else stored_last_year
    )
    return warehouse.replace("forecasts", smoothing.chart(selected_series, last_year))


def frequency_rating_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each searched phrase's frequency with the rating of its books, per decade.

    One row per phrase and decade in which it occurs in the corpus or has a rated book published.
    """
    return popularity.build_decade_report(*_read_popularity_inputs(spark, data_dir))


def require_counts_add_up(decades: DataFrame, books: DataFrame) -> None:
    """Raise if the decade table's counts do not sum to the rating table's row count."""
    decade_total = decades.agg(F.sum("decade_books")).first()[0] or 0
    book_count = books.count()
    if decade_total != book_count:
        raise RuntimeError(
            f"The decade table counts {decade_total} books, but {book_count} are stored."
        )


def _read_popularity_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "volume_hits", "reader_ratings", "bigrams")
