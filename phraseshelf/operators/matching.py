"""Coverage and agreement of the two rating sources, and matching beyond exact identifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.functions.identifiers import normal_isbn, detect_scheme
from phraseshelf.functions.numbers import EPSILON, snap_to_zero
from phraseshelf.functions.text import title_key
from phraseshelf.operators import ratings, volumes
from phraseshelf.operators.joins import lookup_join
from phraseshelf.operators.placement import with_column_evaluated_once
from phraseshelf.operators.ranking import with_running_totals
from phraseshelf.operators.ratings import valid_reader_rating
from phraseshelf.operators.volumes import BOOK_KEY
from phraseshelf.scratch import materialize

MIN_BOOKS_TO_CORRELATE = 5


def compute_coverage_by_scheme(hits: DataFrame, reader_ratings: DataFrame) -> DataFrame:
    """Count the identifiers in each scheme that match reader data by ISBN-13 and by ISBN-10."""
    identifiers = hits.groupBy("isbn13").agg(F.count("*").alias("hits"))
    by_isbn13 = (
        reader_ratings.filter(F.col("isbn13") != "")
        .groupBy("isbn13")
        .agg((F.count(valid_reader_rating()) > 0).alias("is_rated"))
    )
    by_isbn10 = (
        reader_ratings.filter(F.col("isbn10") != "")
        .groupBy(F.col("isbn10").alias("isbn13"))
        .agg(F.count("*").alias("isbn10_rows"))
    )
    joined = identifiers.join(by_isbn13, "isbn13", "left").join(
        by_isbn10, "isbn13", "left"
    )
    return joined.groupBy(detect_scheme(F.col("isbn13")).alias("scheme")).agg(
        F.sum("hits").alias("hits"),
        F.count_if(F.col("isbn13") != "").alias("identifiers"),
        F.count("is_rated").alias("matched"),
        F.count_if("is_rated").alias("rated"),
        F.count("isbn10_rows").alias("matched_by_isbn10"),
    )


def normalize_reader_isbn() -> Column:
    """Return a reader row's normalized ISBN-13, falling back to its converted ISBN-10."""
    return F.coalesce(normal_isbn(F.col("isbn13")), normal_isbn(F.col("isbn10")))


def merge_on_normalized_isbn(hits: DataFrame, reader_ratings: DataFrame) -> DataFrame:
    """Compute each book's merged rating, joining after normalizing both sides to ISBN-13."""
    books = volumes.rated(hits).groupBy(*BOOK_KEY).agg(F.avg("rating").alias("rating"))
    merged = ratings.blend_ratings(
        books.withColumn("normal_isbn", normal_isbn(F.col("isbn13"))),
        with_column_evaluated_once(
            reader_ratings, "normal_isbn", normalize_reader_isbn()
        ),
        on="normal_isbn",
    )
    return merged.select(*BOOK_KEY, "normal_isbn", "matched", "rating")


def merge_on_work(
    hits: DataFrame, reader_ratings: DataFrame, editions: DataFrame
) -> DataFrame:
    """Compute each book's merged rating using reader ratings for all editions of its `work`.

    `editions` maps each `identifier` to a `group_id`, which both ISBNs of a reader row share.
    """
    works = materialize(editions.selectExpr("identifier AS isbn13", "group_id AS work"))
    books = volumes.rated(hits).groupBy(*BOOK_KEY).agg(F.avg("rating").alias("rating"))
    reader_isbn = F.coalesce(F.nullif("isbn13", F.lit("")), "isbn10")
    isbn_ratings = reader_ratings.select(reader_isbn.alias("isbn13"), "rating")
    merged = ratings.blend_ratings(
        lookup_join(books, works, "isbn13", "left"),
        lookup_join(isbn_ratings, works, "isbn13"),
        "work",
    )
    return merged.select(*BOOK_KEY, "work", "matched", "rating")


def rank_unrated_isbns(hits: DataFrame, reader_ratings: DataFrame) -> DataFrame:
    """Rank the ISBNs in `hits` that have no reader rating by hit count, descending.

    `covered_share` is the cumulative share of all hits on these ISBNs, including the current row.
    """
    raw_counts = hits.groupBy("isbn13").agg(
        F.count("*").alias("hits"), F.min("title").alias("title")
    )
    normalized = with_column_evaluated_once(
        raw_counts, "isbn13", normal_isbn(F.col("isbn13"))
    )
    by_isbn = normalized.filter(F.isnotnull("isbn13")).groupBy("isbn13")
    hit_counts = by_isbn.agg(F.min("title").alias("title"), F.sum("hits").alias("hits"))
    rated = reader_ratings.filter(valid_reader_rating().isNotNull()).select(
        normalize_reader_isbn().alias("isbn13")
    )
    unrated = materialize(lookup_join(hit_counts, rated.distinct(), "isbn13", "anti"))
    increments = {"place": F.lit(1), "hits_so_far": F.col("hits")}
    ranked = with_running_totals(unrated, increments, [], [F.desc("hits"), "isbn13"])
    covered_share = F.col("hits_so_far") / unrated.agg(F.sum("hits")).scalar()
    return ranked.select(
        "place", "isbn13", "title", "hits", covered_share.alias("covered_share")
    )


def match_ratings_by_title(hits: DataFrame, reader_ratings: DataFrame) -> DataFrame:
    """Look up the mean reader rating by title for volumes with no identifier match."""
    books = hits.select("title", "isbn13").dropna().distinct()
    unmatched = lookup_join(
        books, reader_ratings.select("isbn13").distinct(), "isbn13", "anti"
    )
    title_ratings = (
        _with_title_key(reader_ratings.filter(valid_reader_rating().isNotNull()))
        .groupBy("title_key")
        .agg(F.count("*").alias("candidates"), F.avg("rating").alias("reader_rating"))
    )
    return lookup_join(_with_title_key(unmatched), title_ratings, "title_key")


def compute_source_agreement(hits: DataFrame, reader_ratings: DataFrame) -> DataFrame:
    """Compute per-category agreement metrics for books rated by both sources."""
    volume_means = (
        hits.dropna(subset=["isbn13", "category", "rating"])
        .groupBy("category", "isbn13")
        .agg(F.avg("rating").alias("own"))
    )
    reader_means = (
        reader_ratings.filter(valid_reader_rating().isNotNull())
        .groupBy("isbn13")
        .agg(F.avg("rating").alias("theirs"))
    )
    can_correlate = (
        (F.count("*") >= MIN_BOOKS_TO_CORRELATE)
        & _has_variance("own")
        & _has_variance("theirs")
    )
    stddev_product = F.stddev_pop("own") * F.stddev_pop("theirs")
    metrics = {
        "volume_rating": F.avg("own"),
        "reader_rating": F.avg("theirs"),
        "mean_gap": F.avg(F.abs(F.col("own") - F.col("theirs"))),
        "correlation": F.when(
            can_correlate, F.try_divide(F.covar_pop("own", "theirs"), stddev_product)
        ),
    }
    metric_cols = [snap_to_zero(metric).alias(name) for name, metric in metrics.items()]
    joined = lookup_join(volume_means, reader_means, "isbn13")
    return joined.groupBy("category").agg(F.count("*").alias("books"), *metric_cols)


def _with_title_key(df: DataFrame) -> DataFrame:
    keyed = with_column_evaluated_once(df, "title_key", title_key(F.col("title")))
    return keyed.filter(F.col("title_key") != "")


def _has_variance(col_name: str) -> Column:
    return F.max(col_name) - F.min(col_name) >= EPSILON
