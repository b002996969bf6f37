"""Pipelines that turn search result pages into merged ratings and the search history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraseshelf.folders import exists
from phraseshelf.operators import (
    crawl,
    history,
    pages,
    ratings,
    results,
    retrieval,
    volumes,
)
from phraseshelf.operators.joins import filter_by_keys, lookup_join
from phraseshelf.operators.ranking import RANKING_DECIMALS
from phraseshelf.operators.volumes import BOOK_KEY
from phraseshelf.plans.history import HISTORY_FOLDER
from phraseshelf.plans.readers import catalog_reader_ratings
from phraseshelf.scratch import materialize
from phraseshelf.sinks.documents import append_documents, find_outdated_documents
from phraseshelf.sinks.warehouse import Warehouse
from phraseshelf.sources.pages import read_pages
from phraseshelf.sources.tables import read_or_empty, read_table, read_tables


def search_to_history(
    spark: SparkSession,
    data_dir: str,
    *,
    phrase: str | None = None,
    first_search_id: int | None = None,
    files: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Aggregate each search's book ratings by category, and append them to the search history.

    This is the main job. It processes all searches, optionally filtered by `phrase` and starting at
    `first_search_id`, and returns one row per search and category. It replaces the tables
    `search_volumes` and `search_books`, and registers the merge inputs as the temp views
    `search_volumes` and `search_reader_ratings`. Reruns append no duplicate documents; if
    late-arriving pages or new reader ratings change a published rating, a row is appended to
    `history_corrections` instead.
    """
    warehouse = warehouse or Warehouse(spark)
    searches = read_table(spark, data_dir, "searches")
    raw_pages = read_pages(spark, data_dir, files)
    if first_search_id is not None:
        is_new = F.col("search_id") >= first_search_id
        searches = searches.filter(is_new)
        raw_pages = raw_pages.filter(is_new)
    if phrase is not None:
        searches = materialize(searches.filter(F.col("phrase") == phrase))
        raw_pages = raw_pages.join(searches, "search_id", "left_semi")
    rated_volumes = volumes.rated(pages.flatten(raw_pages)).select(
        "search_id", *BOOK_KEY, "rating"
    )

    search_volumes = warehouse.replace(
        "search_volumes", lookup_join(rated_volumes, searches, "search_id")
    )
    reader_ratings = catalog_reader_ratings(warehouse, data_dir)
    if phrase is not None or first_search_id is not None:
        reader_ratings = filter_by_keys(reader_ratings, search_volumes, "isbn13")
    search_volumes.createOrReplaceTempView("search_volumes")
    reader_ratings.createOrReplaceTempView("search_reader_ratings")

    search_cols = ["search_id", "phrase", "searched_at"]
    books = warehouse.replace(
        "search_books",
        ratings.merge(search_volumes, reader_ratings, [*search_cols, *BOOK_KEY]),
    )
    category_ratings = ratings.summarize_ratings(books, [*search_cols, "category"])
    documents = materialize(history.build_search_documents(category_ratings))
    folder = warehouse.path(HISTORY_FOLDER)
    if exists(spark, folder):
        outdated = find_outdated_documents(documents, folder)
        corrections = outdated.withColumn("rating", F.round("rating", RANKING_DECIMALS))
        warehouse.append_new("history_corrections", corrections, ["doc_id", "rating"])
    append_documents(documents, folder)
    return documents.select(
        "search_id", "category", "phrase", "rating", "logged_minute", "index_name"
    )


def dated_rating_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    search_id: int | None = None,
    files: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Merge both rating sources per search, book and cleaned publication date.

    Processes one search or all, and replaces the tables `dated_volumes` and `dated_books`.
    """
    warehouse = warehouse or Warehouse(spark)
    raw_volumes = pages.flatten(read_pages(spark, data_dir, files, search_id))
    edition_cols = ["search_id", *BOOK_KEY, "date_text", "pub_year", "decade"]
    dated_volumes = volumes.dated(volumes.rated(raw_volumes)).select(
        *edition_cols, "rating"
    )
    stored_volumes = warehouse.replace("dated_volumes", dated_volumes)
    reader_ratings = catalog_reader_ratings(warehouse, data_dir)
    if search_id is not None:
        reader_ratings = filter_by_keys(reader_ratings, stored_volumes, "isbn13")
    return warehouse.replace(
        "dated_books", ratings.merge(stored_volumes, reader_ratings, edition_cols)
    )


def ratings_as_of_search(
    spark: SparkSession, data_dir: str, *, files: str | None = None
) -> DataFrame:
    """Compute point-in-time category ratings, using the reader ratings as of each search.

    The main job uses current ratings; this one rebuilds a lost history without look-ahead bias. It
    uses only the crawl's records, because the stored `reader_ratings` have no effective
    timestamp.
    """
    searches, records = read_tables(spark, data_dir, "searches", "rating_records")
    raw_volumes = pages.flatten(read_pages(spark, data_dir, files))
    return ratings.compute_ratings_as_of_searches(
        raw_volumes, searches, crawl.extract_rating_updates(records)
    )


def replace_phrase_results(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Refresh the table `volume_hits`, keeping only the latest search result for each phrase.

    The table is seeded from the input table, if any. `search_id` identifies a row's source search.
    """
    warehouse = warehouse or Warehouse(spark)
    hits = read_or_empty(spark, data_dir, "volume_hits")
    initial = hits.withColumn("search_id", F.lit(None).cast("bigint"))
    existing = warehouse.read_or_create("volume_hits", initial)
    raw_volumes = pages.flatten(read_pages(spark, data_dir, files))
    refreshed = results.upsert_latest_results(
        existing, read_table(spark, data_dir, "searches"), raw_volumes
    )
    return warehouse.replace("volume_hits", refreshed)


def search_stored_titles(
    spark: SparkSession, data_dir: str, *, phrase: str | None = None, count: int = 10
) -> DataFrame:
    """Search the stored titles, as a fallback when the volume service's quota is exhausted.

    Returns the `count` most relevant titles, by BM25, for `phrase` or for every searched phrase.
    """
    if phrase is None:
        phrases = read_table(spark, data_dir, "searches").select("phrase")
    else:
        phrases = spark.range(1).select(F.lit(phrase).alias("phrase"))
    return retrieval.search_titles(
        phrases, read_table(spark, data_dir, "volume_hits"), count
    )


def search_result_changes(
    spark: SparkSession, data_dir: str, *, files: str | None = None
) -> DataFrame:
    """Diff the books returned by consecutive searches for the same phrase.

    One row per non-empty search that follows another non-empty search for its phrase. Identifiers
    are counted as `added`, `dropped` or `kept`, and `rerated` counts the kept ones whose rating
    changed.
    """
    raw_volumes = pages.flatten(read_pages(spark, data_dir, files))
    return results.diff_consecutive_searches(
        read_table(spark, data_dir, "searches"), raw_volumes
    )
