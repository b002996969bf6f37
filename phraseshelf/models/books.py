"""Predict missing volume metadata: categories from titles, and ratings from other features.

A deterministic fifth of the titles is held out as a test set so that every run can be evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.functions.dates import year_in
from phraseshelf.functions.identifiers import normal_isbn
from phraseshelf.functions.text import extract_distinct_words
from phraseshelf.models.regression import fit_linear
from phraseshelf.operators import volumes
from phraseshelf.operators.joins import lookup_join
from phraseshelf.operators.matching import normalize_reader_isbn
from phraseshelf.operators.ratings import valid_reader_rating
from phraseshelf.operators.retrieval import retrieve_top_items
from phraseshelf.operators.volumes import BOOK_KEY
from phraseshelf.scratch import materialize

# Pseudocount added to each word's title count to downweight rare words.
WORD_PRIOR = 2
# Pseudocount of average-rated books that shrinks each category's mean toward the global mean.
CATEGORY_PRIOR = 5
RATING_SCALE = (1.0, 5.0)


def predict_categories(hits: DataFrame) -> DataFrame:
    """Return each title's most frequent `category`, `data_set` and word-based `predicted` category.

    Titles with no words in the training vocabulary fall back to the most common category.
    """
    category_counts = (
        hits.filter(F.col("title").isNotNull()).groupBy("title", "category").count()
    )
    titles = category_counts.groupBy("title").agg(
        _top_category(F.col("count")).alias("category")
    )
    titles = titles.withColumn("data_set", _assign_split("category", "unlabeled"))
    # Use a surrogate key to avoid shuffling the full title with each of its words.
    titles = materialize(titles.withColumn("query", F.monotonically_increasing_id()))
    training = titles.filter(F.col("data_set") == "train")

    top_items = retrieve_top_items(
        _words(titles).select("query", "word"), _fit_word_weights(training), 1
    )
    predictions = top_items.selectExpr("query", "item AS predicted")
    fallback_category = (
        training.groupBy("category").count().agg(_top_category(F.col("count"))).scalar()
    )
    joined = titles.join(predictions, "query", "left").drop("query")
    return joined.withColumn("predicted", F.coalesce("predicted", fallback_category))


def predict_ratings(hits: DataFrame, reader_ratings: DataFrame) -> DataFrame:
    """Return each book's mean `rating`, its `data_set`, and the rating `predicted` by regression.

    Features are derived from the reader rating, the category's mean rating and the publication year.
    """
    books = materialize(_rated_books(hits, reader_ratings))
    is_training = F.col("data_set") == "train"
    mean_rating, mean_year = (
        books.filter(is_training).agg(F.avg("rating"), F.avg("year")).first()
    )
    predicted = F.lit(None).cast("double")
    if mean_rating is not None:
        books, features = _with_features(books, is_training, mean_rating, mean_year)
        estimate = F.round(fit_linear(books.filter(is_training), features, "rating"), 6)
        predicted = F.least(
            F.greatest(estimate, F.lit(RATING_SCALE[0])), F.lit(RATING_SCALE[1])
        )
    return books.select(*BOOK_KEY, "rating", "data_set", predicted.alias("predicted"))


def _assign_split(label_col: str, unlabeled_split: str) -> Column:
    is_test = F.length("title") % 5 == 0
    return (
        F.when(F.isnull(label_col), unlabeled_split)
        .when(is_test, "test")
        .otherwise("train")
    )


def _top_category(weight: Column) -> Column:
    """Return the group's highest-weighted category, breaking ties by name and ranking null last."""
    return F.min_by("category", F.struct(F.isnull("category"), -weight, "category"))


def _words(titles: DataFrame) -> DataFrame:
    return titles.withColumn("word", F.explode(extract_distinct_words(F.col("title"))))


def _fit_word_weights(training: DataFrame) -> DataFrame:
    """Compute a `weight` for each (word, category) pair in the training data."""
    pair_counts = (
        _words(training).groupBy("word", "category").agg(F.count("*").alias("titles"))
    )
    word_totals = pair_counts.groupBy("word").agg(F.sum("titles").alias("word_titles"))
    share = F.col("titles") / (F.col("word_titles") + WORD_PRIOR)
    # Squaring lets one discriminative word outweigh several ambiguous ones. Integer weights make
    # the sums independent of aggregation order.
    weight = F.ceil(share * share * 1e12).alias("weight")
    joined = lookup_join(pair_counts, word_totals, "word")
    return joined.select("word", F.col("category").alias("item"), weight)


def _rated_books(hits: DataFrame, reader_ratings: DataFrame) -> DataFrame:
    by_book = volumes.filter_with_metadata(hits).groupBy(*BOOK_KEY)
    books = by_book.agg(
        F.avg("rating").alias("rating"),
        F.min(year_in(F.col("published_date"))).alias("year"),
    )
    books = books.withColumns(
        {
            "isbn": normal_isbn(F.col("isbn13")),
            "data_set": _assign_split("rating", "unrated"),
        }
    )
    by_isbn = reader_ratings.groupBy(normalize_reader_isbn().alias("isbn"))
    mean_reader_ratings = by_isbn.agg(
        F.avg(valid_reader_rating()).alias("reader_rating")
    ).dropna()
    return lookup_join(books, mean_reader_ratings, "isbn", "left")


def _with_features(
    books: DataFrame, is_training: Column, mean_rating: float, mean_year: float | None
) -> tuple[DataFrame, list[str]]:
    residual = F.when(is_training, F.col("rating") - mean_rating).otherwise(0.0)
    category_stats = books.groupBy("category").agg(
        F.sum(residual).alias("category_surplus"),
        F.count_if(is_training).alias("category_books"),
    )
    # Leave each training book out of its own category's mean to avoid target leakage.
    smoothed_count = F.col("category_books") - is_training.cast("int") + CATEGORY_PRIOR
    category_effect = (F.col("category_surplus") - residual) / smoothed_count
    year_effect = F.coalesce(
        F.tanh((F.col("year") - F.lit(mean_year)) / 200), F.lit(0.0)
    )
    has_reader_rating = F.isnotnull("reader_rating").cast("double")
    features = {
        "is_read": has_reader_rating,
        "reader_effect": F.coalesce(F.col("reader_rating") - mean_rating, F.lit(0.0)),
        "category_effect": category_effect,
        "year_effect": year_effect,
        "category_effect_if_read": category_effect * has_reader_rating,
        "year_effect_if_read": year_effect * has_reader_rating,
    }
    joined = lookup_join(books, materialize(category_stats), "category")
    return joined.withColumns(features), list(features)
