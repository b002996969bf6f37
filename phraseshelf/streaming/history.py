"""Streaming jobs that persist search history entries and maintain the live dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraseshelf.operators import history
from phraseshelf.sinks.warehouse import Warehouse
from phraseshelf.sources.tables import stream_table
from phraseshelf.streaming.live import LiveTable, run_stream
from phraseshelf.streaming.repeats import deduplicate_stream

# An entry is late if it arrives more than this long after it was logged.
LATENESS_THRESHOLD = "INTERVAL 1 HOUR"

SEARCH_POPULARITY = LiveTable(
    "live_search_popularity",
    "log_day DATE, phrase STRING, runs BIGINT, last_logged_at TIMESTAMP_NTZ",
    key=("log_day", "phrase"),
)
CATEGORY_RATINGS = LiveTable(
    "live_category_ratings",
    "start_day DATE, category STRING, entries BIGINT, rating DOUBLE, lowest DOUBLE, highest DOUBLE",
    key=("start_day", "category"),
)
RATED_ENTRIES = LiveTable(
    "live_rated_entries",
    "log_day DATE, entry_id BIGINT, run_id BIGINT, phrase STRING, category STRING, rating DOUBLE,"
    " logged_at TIMESTAMP_NTZ",
    key=("log_day", "entry_id"),
)
DASHBOARD = LiveTable(
    "live_dashboard",
    "place INT, phrase STRING, runs BIGINT, category STRING, mean_rating DOUBLE,"
    " latest_rating DOUBLE, last_logged_at TIMESTAMP_NTZ",
    key=("place", "category"),
)


def stream_history_append(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Append each incoming entry exactly once to the partition for the day it was logged.

    Returns the stored history. `late` flags entries that took more than an hour to arrive.
    """
    warehouse = warehouse or Warehouse(spark)
    entries_df = _deduplicate_entries(
        _read_entry_stream(spark, data_dir), ["entry_id"]
    ).select(
        "entry_id",
        history.index_name(F.col("logged_at")).alias("index_name"),
        "run_id",
        "phrase",
        "category",
        "rating",
        "logged_at",
        (F.col("arrived_at") > F.col("logged_at") + F.expr(LATENESS_THRESHOLD)).alias(
            "late"
        ),
    )
    path = f"{warehouse.path('live_history')}/entries"
    writer = (
        entries_df.writeStream.format("parquet")
        .partitionBy("index_name")
        .option("path", path)
    )
    run_stream(writer, warehouse, "live_history", every)
    return spark.read.schema(entries_df.schema).parquet(path).select(entries_df.columns)


def stream_search_popularity(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Count distinct searches per phrase and day, regardless of how many entries each has.

    The table `live_search_popularity` attributes a late entry to the day it was logged.
    """
    entries_df = _read_entry_stream(spark, data_dir).select(
        history.log_day(), "phrase", "run_id", "logged_at", "position"
    )
    new_runs_df = _deduplicate_entries(entries_df, ["log_day", "phrase", "run_id"])
    flagged_df = entries_df.withColumn("new", F.lit(False)).union(
        new_runs_df.withColumn("new", F.lit(True))
    )
    counts_df = flagged_df.groupBy("log_day", "phrase").agg(
        F.count_if("new").alias("runs"), F.max("logged_at").alias("last_logged_at")
    )
    return SEARCH_POPULARITY.follow_updates(
        warehouse or Warehouse(spark), counts_df, every
    )


def stream_category_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Maintain mean, min and max ratings per category over a seven-day window that slides daily.

    The table `live_category_ratings` has one row per `start_day` and category, across all phrases.
    """
    rated_df = _read_entry_stream(spark, data_dir).dropna(subset=["category", "rating"])
    entries_df = rated_df.select(
        "entry_id", "category", "rating", "logged_at", "position"
    )
    sliding_window = F.window("logged_at", f"{history.WEEK_DAYS} days", "1 day")
    window_stats_df = (
        _deduplicate_entries(entries_df, ["entry_id"])
        .groupBy(sliding_window, "category")
        .agg(
            F.count("*").alias("entries"),
            F.avg("rating").alias("rating"),
            F.min("rating").alias("lowest"),
            F.max("rating").alias("highest"),
        )
        .withColumn("start_day", F.col("window.start").cast("date"))
    )
    return CATEGORY_RATINGS.follow_updates(
        warehouse or Warehouse(spark), window_stats_df, every
    )


def stream_live_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    every: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Maintain the current week's most searched phrases, with their latest rating per category.

    The week ends on the day of the latest rated entry. `live_rated_entries` stores deduplicated
    entries by day, and each batch recomputes the top `count` phrases in `live_dashboard` from the
    last seven days of those entries.
    """
    warehouse = warehouse or Warehouse(spark)
    rated_df = stream_table(spark, data_dir, "search_history").dropna(
        subset=["category", "rating"]
    )
    entry = F.max(
        F.struct("run_id", "phrase", "category", "rating", "logged_at")
    ).alias("entry")
    entries_df = (
        rated_df.groupBy(history.log_day(), "entry_id")
        .agg(entry)
        .select("*", "entry.*")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        stored_last_day = (
            warehouse.partitioned(RATED_ENTRIES.name).notes().get("last_day")
        )
        batch_last_day = batch_df.agg(F.max(F.unix_date("log_day"))).first()[0]
        last_day = max(
            (day for day in (stored_last_day, batch_last_day) if day is not None),
            default=None,
        )
        RATED_ENTRIES.upsert(warehouse, batch_df, last_day=last_day)
        day = F.date_from_unix_date((F.lit(last_day) - F.col("id")).cast("int")).alias(
            "log_day"
        )
        week_df = RATED_ENTRIES.matching(
            warehouse, spark.range(history.WEEK_DAYS).select(day)
        )
        DASHBOARD.replace(warehouse, history.get_top_phrases(week_df, count))

    return DASHBOARD.follow(warehouse, entries_df.drop("entry"), every, process_batch)


def _read_entry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream entries with `position`, a file and row hash that distinguishes exact duplicates."""
    position = F.hash("_metadata.file_name", "_metadata.row_index")
    return stream_table(spark, data_dir, "search_history").withColumn(
        "position", position
    )


def _deduplicate_entries(entries_df: DataFrame, key: Sequence[str]) -> DataFrame:
    return deduplicate_stream(entries_df, key, spread_by=F.col("position"))
