"""Reports on the dates, categories and merged ratings of books returned by previous searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraseshelf.operators import categories, ratings, sketches, volumes
from phraseshelf.operators.joins import filter_by_keys
from phraseshelf.operators.ranking import top_n
from phraseshelf.operators.volumes import BOOK_KEY
from phraseshelf.sources.tables import read_table, read_tables


def volume_preview(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Return the first rated volumes, sorted alphabetically for a deterministic preview."""
    columns = ["phrase", *BOOK_KEY, "rating"]
    rated_df = volumes.rated(read_table(spark, data_dir, "volume_hits"))
    return top_n(rated_df.select(columns), columns, count)


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw publication dates into a year, a decade, a date and a noon timestamp.

    Returns one row per hit whose date contains a year. `date_text` is padded to a full date;
    `pub_date` and `pub_datetime` are null if it is not a valid calendar date.
    """
    dated_df = volumes.dated(read_table(spark, data_dir, "volume_hits"))
    return volumes.with_typed_dates(dated_df).drop("title", "category", "rating")


def ratings_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join rated volumes to reader ratings and score each pair.

    This breaks down a merged rating, which is the mean `score` of a book's rows. A volume with no
    matching reader rating appears once, with `matched` set to false.
    """
    hits_df, ratings_df = read_tables(spark, data_dir, "volume_hits", "reader_ratings")
    return ratings.score_rating_pairs(
        volumes.rated(hits_df).drop("published_date"), ratings_df
    )


def books_by_category_rating(
    spark: SparkSession, data_dir: str, *, phrase: str | None = None
) -> DataFrame:
    """Rank each phrase's books by category, then by descending merged rating.

    Returns one row per phrase and rated book. `place` is the 1-based position within the phrase, so
    the front end can paginate without sorting. Filters to `phrase` if given.
    """
    return ratings.rank_books_by_category(
        ratings.rate_books_per_phrase(*read_hits_and_ratings(spark, data_dir, phrase))
    )


def category_summary(
    spark: SparkSession, data_dir: str, *, phrase: str | None = None
) -> DataFrame:
    """Compute the book count and mean merged rating per phrase and category.

    `books` includes unrated books; `rated_books` counts only those that contribute to `rating`.
    Filters to `phrase` if given.
    """
    return ratings.category_summary(*read_hits_and_ratings(spark, data_dir, phrase))


def top_phrases_per_category(
    spark: SparkSession, data_dir: str, *, count: int = 10, min_books: int = 3
) -> DataFrame:
    """Find the phrases with the highest-rated books in each category.

    Returns `count` phrases per category. A phrase needs at least `min_books` rated books in the
    category, so that a single highly rated book cannot determine the ranking.
    """
    hits_df, ratings_df = read_tables(spark, data_dir, "volume_hits", "reader_ratings")
    return ratings.get_top_rated_phrases(
        ratings.rate_books_per_phrase(hits_df, ratings_df), count, min_books
    )


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct categories with their usage counts and canonical spelling.

    Categories are free text. Variants differ only in case or leading and trailing spaces.
    `usual_spelling` is the variant with the most `hits`, which charts can use as a grouping key.
    """
    return categories.spellings(read_table(spark, data_dir, "volume_hits"))


def category_decade_counts(
    spark: SparkSession, data_dir: str, *, phrase: str | None = None
) -> DataFrame:
    """Count each phrase's volumes per decade and category, with their share of the decade.

    This feeds the chart of categories over time. Includes both rated and unrated dated hits.
    Filters to `phrase` if given.
    """
    return categories.compute_decade_shares(_read_dated_hits(spark, data_dir, phrase))


def top_decade_categories(
    spark: SparkSession, data_dir: str, *, count: int = 10, phrase: str | None = None
) -> DataFrame:
    """Find each phrase's most frequent combinations of decade and category.

    Returns the top `count` per phrase by `total` dated hits. Filters to `phrase` if given.
    """
    return categories.get_top_decade_categories(
        _read_dated_hits(spark, data_dir, phrase), count
    )


def top_categories(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Find the largest categories across all searches, with their book and phrase counts.

    Returns `count` rows. `total` counts dated hits; `books` and `phrases` are distinct counts.
    """
    return categories.largest(_read_dated_hits(spark, data_dir), count)


def category_decade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume counts and ratings by category and decade, with subtotals and a grand total.

    `grain` is 'cell', 'category', 'decade' or 'all'. `books` is a distinct count within each group,
    so unlike `hits` it is not additive.
    """
    return categories.rollup_by_category_and_decade(_read_dated_hits(spark, data_dir))


def identifier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the identifiers with conflicting titles, categories or publication years.

    The rating table has one row per identifier and keeps only the earliest of these versions.
    """
    return volumes.find_identifier_conflicts(read_table(spark, data_dir, "volume_hits"))


def approx_books_per_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct books per phrase in a single shuffle.

    Returns one row per phrase. `hits` is exact; `approx_books` is exact up to a few thousand and
    has about 1% error above that.
    """
    return sketches.estimate_books_per_phrase(
        read_table(spark, data_dir, "volume_hits")
    )


def read_hits_and_ratings(
    spark: SparkSession, data_dir: str, phrase: str | None
) -> list[DataFrame]:
    """Read volume hits and reader ratings, filtering both to the hits for `phrase` if given."""
    hits_df = _hits(spark, data_dir, phrase)
    ratings_df = read_table(spark, data_dir, "reader_ratings")
    return [
        hits_df,
        ratings_df if phrase is None else filter_by_keys(ratings_df, hits_df, "isbn13"),
    ]


def _hits(spark: SparkSession, data_dir: str, phrase: str | None) -> DataFrame:
    hits_df = read_table(spark, data_dir, "volume_hits")
    return hits_df if phrase is None else hits_df.filter(F.col("phrase") == phrase)


def _read_dated_hits(
    spark: SparkSession, data_dir: str, phrase: str | None = None
) -> DataFrame:
    return volumes.dated(volumes.filter_with_metadata(_hits(spark, data_dir, phrase)))
