"""Time-based analysis of the search history, which has one entry per search and category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phraseshelf.functions import dates
from phraseshelf.functions.text import shard_of
from phraseshelf.operators import corpus
from phraseshelf.operators.joins import lookup_join
from phraseshelf.operators.ranking import top_n_per_group, top_n, with_range_slice
from phraseshelf.scratch import materialize

INDEX_PREFIX = "history_"
WEEK_DAYS = 7


def index_name(timestamp: Column) -> Column:
    """Return the name of the daily index for entries logged at `timestamp`."""
    return F.concat(F.lit(INDEX_PREFIX), dates.format_date_key(timestamp))


def log_day() -> Column:
    """Return the date an entry was logged, based on event time rather than arrival time."""
    return F.col("logged_at").cast("date").alias("log_day")


def to_documents(
    entries: DataFrame, timestamp: Column, run: Column, entry_key: Column
) -> DataFrame:
    """Add a `document`, `doc_id` and index name for each phrase, category and rating.

    IDs start with the timestamp so they sort chronologically, and end with `entry_key` so entries
    from the same millisecond cannot overwrite each other. `run` identifies the originating search.
    """
    labelled = entries.withColumns(
        {
            "index_name": index_name(timestamp),
            "time_id": dates.millisecond_label(timestamp),
            "logged_minute": dates.minute_label(timestamp),
        }
    )
    document = F.struct(
        F.col("phrase").alias("query"),
        "category",
        "rating",
        F.col("logged_minute").alias("timestamp"),
    )
    doc_id = F.concat_ws("-", "time_id", entry_key)
    return labelled.withColumns({"doc_id": doc_id, "run": run, "document": document})


def build_entry_documents(entries: DataFrame) -> DataFrame:
    """Apply `to_documents` to stored history entries."""
    run = F.concat(F.lit("run-"), "run_id")
    return to_documents(entries, F.col("logged_at"), run, F.col("entry_id"))


def build_search_documents(categories: DataFrame) -> DataFrame:
    """Apply `to_documents` to the rated categories of new searches."""
    run = F.concat(F.lit("search-"), "search_id")
    entry_key = F.concat_ws("-", "search_id", F.md5("category"))
    return to_documents(categories, F.col("searched_at"), run, entry_key)


def from_documents(documents: DataFrame) -> DataFrame:
    """Convert published documents to history entries with hashed IDs and millisecond precision."""
    return documents.select(
        F.xxhash64("doc_id").alias("entry_id"),
        F.xxhash64("run").alias("run_id"),
        F.col("document.query").alias("phrase"),
        "document.category",
        "document.rating",
        dates.parse_millisecond_label(F.substring_index("doc_id", "-", 1)).alias(
            "logged_at"
        ),
    )


def flag_time_id_collisions(entries: DataFrame) -> DataFrame:
    """Add `time_id_shared`, which is true if a timestamp-only ID would have collided."""
    with_millis = entries.withColumn(
        "millisecond", dates.to_milliseconds(F.col("logged_at"))
    )
    collisions = with_millis.groupBy("millisecond").count().filter(F.col("count") > 1)
    joined = lookup_join(with_millis, collisions, "millisecond", "left")
    return joined.select(*entries.columns, F.isnotnull("count").alias("time_id_shared"))


def count_runs_per_phrase(history: DataFrame) -> DataFrame:
    """Count the distinct `runs` for each searched phrase."""
    return history.groupBy("phrase").agg(F.count_distinct("run_id").alias("runs"))


def get_daily_top_phrases(history: DataFrame, count: int) -> DataFrame:
    """Return the `count` most searched phrases per day, with their `share` of its searches."""
    daily_runs = _count_daily_runs(history)
    daily_totals = daily_runs.groupBy("log_day").agg(F.sum("runs").alias("day_runs"))
    top_phrases = top_n_per_group(
        daily_runs, ["log_day"], [F.desc("runs"), "phrase"], count
    )
    return lookup_join(top_phrases, daily_totals, "log_day").select(
        "log_day",
        "place",
        "phrase",
        "runs",
        (F.col("runs") / F.col("day_runs")).alias("share"),
    )


def get_top_phrases(entries: DataFrame, count: int) -> DataFrame:
    """Return category ratings for the top `count` phrases by `runs` in deduplicated entries."""
    run_counts = entries.groupBy("phrase").agg(F.count_distinct("run_id").alias("runs"))
    top_phrases = F.broadcast(top_n(run_counts, [F.desc("runs"), "phrase"], count))
    by_category = entries.join(top_phrases, "phrase").groupBy(
        "place", "phrase", "runs", "category"
    )
    return by_category.agg(
        F.avg("rating").alias("mean_rating"),
        F.max_by("rating", F.struct("logged_at", "entry_id")).alias("latest_rating"),
        F.max("logged_at").alias("last_logged_at"),
    )


def compute_daily_ratings(history: DataFrame) -> DataFrame:
    """Compute the entry count and mean rating per phrase, category and day."""
    entries = deduplicate_entries(history.drop("run_id")).filter(
        F.col("category").isNotNull()
    )
    return entries.groupBy("phrase", "category", log_day()).agg(
        F.count("*").alias("entries"), F.avg("rating").alias("rating")
    )


def find_trending_phrases(
    history: DataFrame, min_runs: int, spike_factor: int
) -> DataFrame:
    """Find days when a phrase's runs reach `min_runs` and `spike_factor` times its prior-week mean.

    The first week of history is excluded because it has no complete lookback window.
    """
    prior_week_window = (
        Window.partitionBy("phrase")
        .orderBy(F.unix_date("log_day"))
        .rangeBetween(-WEEK_DAYS, -1)
    )
    prior_runs = F.coalesce(F.sum("runs").over(prior_week_window), F.lit(0))
    first_day = history.agg(F.min("logged_at").cast("date")).scalar()
    return (
        _count_daily_runs(history)
        .withColumn("prior_runs", prior_runs)
        .filter(F.col("log_day") >= F.date_add(first_day, WEEK_DAYS))
        .filter(F.col("runs") >= min_runs)
        .filter(F.col("runs") * WEEK_DAYS >= spike_factor * F.col("prior_runs"))
    )


def compute_rating_drift(history: DataFrame) -> DataFrame:
    """Compute the first rating, last rating and largest step per phrase and category.

    Only series with at least two ratings are returned. A series may be too large for one task, so
    it is aggregated in two stages: within each range slice, then across slices.
    """
    series_cols = ["phrase", "category"]
    order_cols = ["logged_at", "entry_id"]
    rated = deduplicate_entries(history.drop("run_id")).dropna(
        subset=["category", "rating"]
    )
    spans = with_range_slice(rated, series_cols, order_cols).withColumns(
        {
            "entries": F.lit(1),
            "first_rating": F.col("rating"),
            "last_rating": F.col("rating"),
            "last_logged_at": F.col("logged_at"),
            "largest_step": F.lit(0.0),
        }
    )
    slices = _merge_spans(spans, [*series_cols, "slice"], order_cols)
    return _merge_spans(slices, series_cols, ["slice"]).filter(F.col("entries") >= 2)


def compute_shard_demand(history: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Compute the request count, answerable request count and size of each corpus shard.

    `covered_share` is the cumulative share of all searches answered, with shards ordered by
    answerable requests, descending.
    """
    run_counts = materialize(count_runs_per_phrase(history))
    known_phrases = lookup_join(
        bigrams.select("phrase").distinct(), run_counts, "phrase", "left_semi"
    )
    demand = (
        run_counts.join(
            known_phrases.withColumn("known", F.lit(True)), "phrase", "left"
        )
        .groupBy(shard_of(F.col("phrase")).alias("shard"))
        .agg(
            F.sum("runs").alias("requests"),
            F.sum(F.when(F.col("known"), F.col("runs"))).alias("answerable"),
        )
    )
    shard_sizes = corpus.count_rows_per_shard(bigrams)
    # An unpartitioned window is safe: there is one row per shard and only 676 two-letter shards.
    demand_window = Window.orderBy(F.desc("answerable"), "shard")
    total_window = demand_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    covered_share = F.try_divide(
        F.sum("answerable").over(demand_window), F.sum("requests").over(total_window)
    )
    return (
        demand.join(shard_sizes, "shard", "full")
        .fillna(0)
        .withColumn("covered_share", covered_share)
    )


def deduplicate_entries(history: DataFrame) -> DataFrame:
    """Drop `arrived_at` and deduplicate entries that were delivered more than once."""
    return history.drop("arrived_at").distinct()


def _merge_spans(
    spans: DataFrame, group_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Aggregate each group's consecutive spans of entries into a single span."""
    window = Window.partitionBy(group_cols).orderBy(order_cols)
    step = F.abs(F.col("first_rating") - F.lag("last_rating").over(window))
    ranked = spans.withColumns({"step": step, "place": F.row_number().over(window)})
    return ranked.groupBy(group_cols).agg(
        F.sum("entries").alias("entries"),
        F.min_by("first_rating", "place").alias("first_rating"),
        F.max_by("last_rating", "place").alias("last_rating"),
        F.max("last_logged_at").alias("last_logged_at"),
        F.max(F.greatest("largest_step", "step")).alias("largest_step"),
    )


def _count_daily_runs(history: DataFrame) -> DataFrame:
    return history.groupBy("phrase", log_day()).agg(
        F.count_distinct("run_id").alias("runs")
    )
