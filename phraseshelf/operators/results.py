"""Upsert and compare the results of repeated searches for the same phrase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraseshelf.operators.joins import lookup_join
from phraseshelf.operators.ranking import with_previous_row
from phraseshelf.scratch import materialize

_SEARCH_ORDER = ["searched_at", "search_id"]


def upsert_latest_results(
    existing: DataFrame, searches: DataFrame, volumes: DataFrame
) -> DataFrame:
    """Replace each phrase's existing rows with the results of its latest search.

    Searches with no results are ignored, since they may have failed.
    """
    incoming = materialize(volumes.drop("page_id", "item_no"))
    non_empty_searches = searches.join(
        incoming.select("search_id").distinct(), "search_id"
    )
    latest_id = F.max_by("search_id", F.struct(*_SEARCH_ORDER))
    latest = materialize(
        non_empty_searches.groupBy("phrase").agg(latest_id.alias("search_id"))
    )
    unchanged = existing.join(latest, "phrase", "left_anti")
    return unchanged.unionByName(incoming.join(latest, "search_id")).select(
        existing.columns
    )


def diff_consecutive_searches(searches: DataFrame, volumes: DataFrame) -> DataFrame:
    """Count each search's added, dropped, kept and rerated books since the phrase's last search."""
    with_isbn = volumes.filter(F.col("isbn13").isNotNull())
    books = materialize(
        with_isbn.groupBy("search_id", "isbn13").agg(F.max("rating").alias("rating"))
    )
    search_sizes = searches.join(
        books.groupBy("search_id").agg(F.count("*").alias("size")), "search_id"
    )
    lagged = with_previous_row(
        search_sizes, ["search_id", "size"], ["phrase"], _SEARCH_ORDER
    )
    search_pairs = materialize(
        lagged.filter(F.col("previous").isNotNull()).select(
            "search_id",
            "phrase",
            "size",
            F.col("previous.search_id").alias("previous_search_id"),
            F.col("previous.size").alias("previous_size"),
        )
    )
    compared = search_pairs.join(
        _count_retained_books(books, search_pairs), "search_id", "left"
    )
    return compared.fillna(0, ["kept", "rerated"]).select(
        "search_id",
        "phrase",
        "previous_search_id",
        (F.col("size") - F.col("kept")).alias("added"),
        (F.col("previous_size") - F.col("kept")).alias("dropped"),
        "kept",
        "rerated",
    )


def _count_retained_books(books: DataFrame, search_pairs: DataFrame) -> DataFrame:
    current = lookup_join(
        books, search_pairs.select("search_id", "previous_search_id"), "search_id"
    )
    previous = books.withColumnsRenamed(
        {"search_id": "previous_search_id", "rating": "old_rating"}
    )
    rating_changed = ~F.col("rating").eqNullSafe(F.col("old_rating"))
    return (
        current.join(previous, ["previous_search_id", "isbn13"])
        .groupBy("search_id")
        .agg(F.count("*").alias("kept"), F.count_if(rating_changed).alias("rerated"))
    )
