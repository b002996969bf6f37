"""Completeness rules and date cleaning for flattened volume records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.functions import dates
from phraseshelf.operators.placement import with_column_evaluated_once

# Composite key that identifies a book within a search or a phrase.
BOOK_KEY = ("title", "isbn13", "category")


def filter_with_metadata(volumes: DataFrame) -> DataFrame:
    """Return the volumes with a non-null title, identifier and category."""
    return volumes.filter(_has_metadata())


def rated(volumes: DataFrame) -> DataFrame:
    """Return the volumes with complete metadata and a rating."""
    return filter_with_metadata(volumes).filter(F.col("rating").isNotNull())


def dated(volumes: DataFrame, *, complete_dates: bool = True) -> DataFrame:
    """Keep volumes with a year in `published_date` and add `pub_year`, `decade` and `date_text`.

    `date_text` is padded to a full date unless `complete_dates` is False.
    """
    published_date = F.col("published_date")
    with_year_df = with_column_evaluated_once(
        volumes, "pub_year", dates.year_in(published_date)
    )
    return with_year_df.filter(F.col("pub_year").isNotNull()).withColumns(
        {
            "decade": dates.decade_of(F.col("pub_year")),
            "date_text": (
                dates.completed_date(published_date)
                if complete_dates
                else published_date
            ),
        }
    )


def with_typed_dates(dated_volumes: DataFrame) -> DataFrame:
    """Add `pub_date` and `pub_datetime` (at noon); both are null if `date_text` is invalid."""
    parsed_df = dated_volumes.withColumn(
        "pub_date", dates.real_date(F.col("date_text"))
    )
    midnight = F.col("pub_date").cast("timestamp_ntz")
    return parsed_df.withColumn("pub_datetime", midnight + F.expr("INTERVAL 12 HOURS"))


def compute_completeness(volumes: DataFrame, group_col: str) -> DataFrame:
    """Count the volumes missing each field and passing each rule set, grouped by `group_col`."""
    with_year_df = volumes.withColumn(
        "pub_year", dates.year_in(F.col("published_date"))
    )
    has_rating = F.col("rating").isNotNull()
    has_year = F.col("pub_year").isNotNull()
    return with_year_df.groupBy(group_col).agg(
        F.count("*").alias("item_count"),
        F.count_if(F.isnull("title")).alias("no_title"),
        F.count_if(F.isnull("isbn13")).alias("no_identifier"),
        F.count_if(F.isnull("category")).alias("no_category"),
        F.count_if(~has_rating).alias("no_rating"),
        F.count_if(~has_year).alias("no_year"),
        F.count_if(_has_metadata() & has_rating).alias("rated"),
        F.count_if(_has_metadata() & has_year).alias("dated"),
        F.count_if(_has_metadata() & has_rating & has_year).alias("rated_dated"),
    )


def find_identifier_conflicts(volumes: DataFrame) -> DataFrame:
    """Return identifiers with conflicting titles, categories or years, with distinct counts."""
    with_isbn_df = volumes.filter(F.col("isbn13") != "")
    # Pre-aggregate duplicates, because three distinct counts expand the rows threefold.
    pub_year = dates.year_in(F.col("published_date")).alias("pub_year")
    variants_df = with_isbn_df.groupBy("isbn13", "title", "category", pub_year).count()
    counts_df = variants_df.groupBy("isbn13").agg(
        F.sum("count").alias("hits"),
        F.count_distinct("title").alias("titles"),
        F.count_distinct("category").alias("categories"),
        F.count_distinct("pub_year").alias("years"),
    )
    return counts_df.filter(F.greatest("titles", "categories", "years") > 1)


def _has_metadata() -> Column:
    return F.isnotnull("title") & F.isnotnull("isbn13") & F.isnotnull("category")
