"""Search history publishing and reports.

The reports read the table `search_history`. With `files`, they read a folder of published documents
instead, such as the one that the main job appends to.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraseshelf.operators import history, sketches, typos
from phraseshelf.scratch import materialize
from phraseshelf.sinks.documents import JSON_FORMAT, append_documents, read_documents
from phraseshelf.sinks.warehouse import Warehouse
from phraseshelf.sources.tables import read_table

# The warehouse folder that holds the daily indexes of JSON documents.
HISTORY_FOLDER = "history_documents"


def history_documents(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Idempotently publish the search history as JSON documents in daily indexes.

    Returns one row per entry with its `document` and `doc_id`. `time_id_shared` flags the entries
    that would collide and overwrite each other under a timestamp-only id.
    """
    warehouse = warehouse or Warehouse(spark)
    entries = materialize(
        history.deduplicate_entries(read_table(spark, data_dir, "search_history"))
    )
    append_documents(
        history.build_entry_documents(entries), warehouse.path(HISTORY_FOLDER)
    )
    return history.build_entry_documents(
        history.flag_time_id_collisions(entries)
    ).select(
        "entry_id",
        "index_name",
        "time_id",
        "logged_minute",
        "time_id_shared",
        "doc_id",
        F.to_json("document", JSON_FORMAT).alias("document"),
    )


def daily_top_searches(
    spark: SparkSession, data_dir: str, *, count: int = 10, files: str | None = None
) -> DataFrame:
    """Return the most searched phrases of each day.

    Keeps the top `count` phrases per day. Each search counts once in `runs`, regardless of how many
    categories it logged, and `share` is the phrase's fraction of that day's runs.
    """
    return history.get_daily_top_phrases(_read_entries(spark, data_dir, files), count)


def daily_category_ratings(
    spark: SparkSession, data_dir: str, *, files: str | None = None
) -> DataFrame:
    """Compute each searched phrase's daily rating per category.

    One row per phrase, category and log date. Duplicate entries are counted once.
    """
    return history.compute_daily_ratings(_read_entries(spark, data_dir, files))


def trending_searches(
    spark: SparkSession,
    data_dir: str,
    *,
    min_runs: int = 5,
    factor: int = 3,
    files: str | None = None,
) -> DataFrame:
    """Flag the days on which a phrase's search count spiked relative to the previous week.

    A flagged day has at least `min_runs` searches and `factor` times the previous week's daily
    mean. `prior_runs` is that week's search count.
    """
    return history.find_trending_phrases(
        _read_entries(spark, data_dir, files), min_runs, factor
    )


def rating_drift(
    spark: SparkSession, data_dir: str, *, files: str | None = None
) -> DataFrame:
    """Measure how a phrase's rating in a category drifts across repeated searches.

    One row per phrase and category that was rated at least twice, with its first and last rating
    and the `largest_step` between consecutive entries.
    """
    return history.compute_rating_drift(_read_entries(spark, data_dir, files))


def shard_demand(
    spark: SparkSession, data_dir: str, *, files: str | None = None
) -> DataFrame:
    """Compare each corpus shard's size with its search demand, to choose which shards to load.

    One row per shard. `covered_share` is the cumulative fraction of all requests served, with the
    shards ordered by their `answerable` requests.
    """
    bigrams = read_table(spark, data_dir, "bigrams")
    return history.compute_shard_demand(_read_entries(spark, data_dir, files), bigrams)


def unknown_phrase_suggestions(
    spark: SparkSession, data_dir: str, *, files: str | None = None
) -> DataFrame:
    """Suggest spelling corrections for searched phrases that are missing from the corpus.

    One row per unknown phrase. `suggestion` is the most frequent known phrase at edit distance 1
    (one insertion, deletion or substitution), or null if there is none.
    """
    bigrams = read_table(spark, data_dir, "bigrams")
    return typos.suggest_phrases(_read_entries(spark, data_dir, files), bigrams)


def approx_frequent_searches(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Estimate the most searched phrases of all time with a sketch instead of exact counts.

    Returns `count` phrases. The error in `approx_searches` is below 0.03% of all searches.
    """
    return sketches.estimate_frequent_phrases(
        read_table(spark, data_dir, "searches"), count
    )


def _read_entries(spark: SparkSession, data_dir: str, files: str | None) -> DataFrame:
    if files is None:
        return read_table(spark, data_dir, "search_history")
    return history.from_documents(read_documents(spark, files))
