"""Transformations for crawl records from the reader ratings site, one record per request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.functions.fields import plain_decimal
from phraseshelf.operators.joins import lookup_join
from phraseshelf.operators.ranking import with_previous_row, with_running_totals
from phraseshelf.scratch import materialize

# The site's language code for English.
ENGLISH = "eng"


def is_successful() -> Column:
    """Check whether a fetch returned a book."""
    return F.col("fetch_error").isNull()


def english(records: DataFrame) -> DataFrame:
    """Filter to successful fetches of English-language books."""
    return records.filter(is_successful() & (F.col("language_code") == ENGLISH))


def get_latest_records(records: DataFrame, key_col: str) -> DataFrame:
    """Return the most recently fetched record per `key_col`, for batch or streaming input."""
    value_cols = records.drop(key_col, "fetched_at", "record_id").columns
    latest = F.max(F.struct("fetched_at", "record_id", *value_cols))
    return (
        records.groupBy(key_col).agg(latest.alias("record")).select(key_col, "record.*")
    )


def extract_rating_updates(records: DataFrame) -> DataFrame:
    """Return fetches of English-language books with an ISBN-13 and a parseable `rating`."""
    ratings = english(records).select(
        "fetched_at",
        "record_id",
        "title",
        F.col("isbn").alias("isbn10"),
        "isbn13",
        plain_decimal(F.col("average_rating")).alias("rating"),
    )
    return ratings.filter((F.col("isbn13") != "") & F.col("rating").isNotNull())


def upsert(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the latest rating for each ISBN-13, replacing all stored rows for that key.

    `outcome` indicates whether a row was 'kept', 'updated' or 'inserted'.
    """
    columns = ["title", "isbn10", "isbn13", "rating"]
    updates = materialize(
        get_latest_records(extract_rating_updates(records), "isbn13").select(columns)
    )
    existing_keys = stored.select(
        "isbn13", F.lit("updated").alias("outcome")
    ).distinct()
    upserted = updates.join(existing_keys, "isbn13", "left").fillna(
        {"outcome": "inserted"}
    )
    unchanged = lookup_join(
        stored.select(columns), updates.select("isbn13"), "isbn13", "left_anti"
    )
    return unchanged.withColumn("outcome", F.lit("kept")).unionByName(upserted)


def detect_changes(records: DataFrame) -> DataFrame:
    """Return fetches whose rating or language differs from the book's previous successful fetch."""
    rating = plain_decimal(F.col("average_rating")).alias("rating")
    order_by = ["fetched_at", "record_id"]
    tracked_cols = ["rating", "language_code"]
    fetches = records.filter(is_successful()).select(
        "book_id", *order_by, rating, "language_code"
    )
    lagged = with_previous_row(
        fetches.distinct(), ["fetched_at", *tracked_cols], ["book_id"], order_by
    )
    previous_values = F.struct(
        [F.col(f"previous.{name}").alias(name) for name in tracked_cols]
    )
    return lagged.filter(
        F.isnotnull("previous") & (F.struct(tracked_cols) != previous_values)
    ).select(
        "book_id",
        "record_id",
        "fetched_at",
        F.col("previous.fetched_at").alias("previous_fetched_at"),
        F.col("previous.rating").alias("old_rating"),
        F.col("rating").alias("new_rating"),
        F.col("previous.language_code").alias("old_language"),
        F.col("language_code").alias("new_language"),
    )


def find_id_gaps(records: DataFrame) -> DataFrame:
    """Find maximal ranges of book IDs with no successful fetch, within the attempted ID range.

    IDs inside a gap are never enumerated, so cost is independent of gap length. A running count of
    successful IDs numbers the gaps; each successful ID bounds its own gap and the previous one.
    """
    attempted = records.groupBy("book_id").agg(F.bool_or(is_successful()).alias("done"))
    book_id = F.col("book_id")
    succeeded = F.col("done")
    gap_id = F.col("gap")
    running_counts = with_running_totals(
        attempted, {"done_so_far": succeeded.cast("int")}, [], ["book_id"]
    )
    current_gap_id = F.col("done_so_far")
    gap_members = running_counts.withColumn(
        "gap",
        F.explode(F.sequence(current_gap_id - succeeded.cast("int"), current_gap_id)),
    )
    gap_bounds = gap_members.groupBy("gap").agg(
        F.max(F.when(succeeded & (gap_id == current_gap_id), book_id)).alias(
            "done_below"
        ),
        F.max(F.when(succeeded & (gap_id < current_gap_id), book_id)).alias(
            "done_above"
        ),
        F.min(F.when(~succeeded, book_id)).alias("first_failed"),
        F.max(F.when(~succeeded, book_id)).alias("last_failed"),
        F.count_if(~succeeded).alias("failed_ids"),
    )
    ranges = gap_bounds.select(
        F.coalesce(F.try_add("done_below", F.lit(1)), "first_failed").alias("first_id"),
        F.coalesce(F.try_add("done_above", F.lit(-1)), "last_failed").alias("last_id"),
        "failed_ids",
    )
    untried_count = F.col("last_id") - F.col("first_id") - F.col("failed_ids") + 1
    return ranges.filter(F.col("first_id") <= F.col("last_id")).withColumn(
        "untried_ids", untried_count
    )
