"""Live tables built from the volume service's response pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraseshelf.operators import pages, ratings, volumes
from phraseshelf.operators.joins import broadcast_if_small, lookup_join
from phraseshelf.operators.volumes import BOOK_KEY
from phraseshelf.sinks.warehouse import Warehouse
from phraseshelf.sources.tables import read_tables, stream_table
from phraseshelf.streaming.live import LiveTable

# A page is timely if it is fetched at most this long after its search.
TIMELINESS_THRESHOLD = "INTERVAL 60 SECONDS"

SEARCH_RATINGS = LiveTable(
    "live_search_ratings",
    "search_id BIGINT, category STRING, phrase STRING, books BIGINT, rating DOUBLE",
    key=("search_id", "category"),
)
SEARCH_PROGRESS = LiveTable(
    "live_search_progress",
    "search_id BIGINT, phrase STRING, timely_pages BIGINT, timely_items BIGINT,"
    " first_page_at TIMESTAMP_NTZ",
    key=("search_id",),
)
DECADE_COUNTS = LiveTable(
    "live_decade_counts",
    "decade INT, category STRING, hits BIGINT, books BIGINT",
    key=("decade", "category"),
)


def stream_search_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Maintain the blended rating per search and category as pages arrive.

    The table `live_search_ratings` has one row per search and category, with the same ratings as
    `search_to_history`. Each batch recomputes only the searches that have new pages.
    """
    rated_df = volumes.rated(
        pages.flatten(stream_table(spark, data_dir, "volume_pages"))
    )
    detail_key = ("search_id", *BOOK_KEY)
    books_df = rated_df.groupBy(*detail_key).agg(F.avg("rating").alias("rating"))

    def summarize_by_category(affected_df: DataFrame) -> DataFrame:
        searches_df, reader_ratings_df = read_tables(
            spark, data_dir, "searches", "reader_ratings"
        )
        isbns_df = broadcast_if_small(affected_df.select("isbn13").distinct(), "isbn13")
        blended_df = ratings.blend_ratings(
            affected_df, reader_ratings_df.join(isbns_df, "isbn13", "left_semi")
        )
        min_id, max_id = affected_df.agg(F.min("search_id"), F.max("search_id")).first()
        candidates_df = searches_df.filter(F.col("search_id").between(min_id, max_id))
        return lookup_join(
            ratings.summarize_ratings(blended_df, SEARCH_RATINGS.key),
            candidates_df,
            "search_id",
        )

    return SEARCH_RATINGS.follow_summaries(
        warehouse or Warehouse(spark),
        books_df,
        every,
        detail_key=detail_key,
        summarize=summarize_by_category,
    )


def stream_search_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Track whether each search receives its pages within a minute.

    The two streams are unioned into one event sequence per search. A stream-stream outer join
    would require a watermark, which drops late pages and delays output for the latest searches.
    """
    searches_df = stream_table(spark, data_dir, "searches").withColumnRenamed(
        "searched_at", "time"
    )
    responses_df = pages.filter_successful_pages(
        stream_table(spark, data_dir, "volume_pages")
    ).select(
        "search_id",
        F.col("fetched_at").alias("time"),
        F.lit(1).alias("pages"),
        "item_count",
    )
    events_df = searches_df.unionByName(responses_df, allowMissingColumns=True)
    return SEARCH_PROGRESS.follow_summaries(
        warehouse or Warehouse(spark),
        _aggregate_by_event_time(events_df),
        every,
        detail_key=("search_id", "time"),
        summarize=_compute_search_progress,
    )


def stream_decade_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Maintain hit counts and distinct book counts per decade and category as pages arrive.

    The table `live_decade_counts` counts each book once, no matter how many searches return it.
    """
    hits_df = pages.flatten(stream_table(spark, data_dir, "volume_pages"))
    detail_key = ("isbn13", "decade", "category")
    books_df = (
        volumes.dated(volumes.filter_with_metadata(hits_df))
        .groupBy(*detail_key)
        .agg(F.count("*").alias("hits"))
    )
    amounts = {"hits": F.col("hits"), "books": F.lit(1)}
    return DECADE_COUNTS.follow_sums(
        warehouse or Warehouse(spark),
        books_df,
        every,
        detail_key=detail_key,
        amounts=amounts,
    )


def _aggregate_by_event_time(events: DataFrame) -> DataFrame:
    return events.groupBy("search_id", "time").agg(
        F.max("phrase").alias("phrase"),
        F.sum("pages").alias("pages"),
        F.sum("item_count").alias("item_count"),
    )


def _compute_search_progress(events: DataFrame) -> DataFrame:
    searches_df = events.filter(F.col("phrase").isNotNull())
    start_times_df = searches_df.select("search_id", F.col("time").alias("searched_at"))
    responses_df = lookup_join(
        events.filter(F.col("pages").isNotNull()), start_times_df, "search_id"
    )
    start = F.col("searched_at")
    timely_df = responses_df.filter(
        F.col("time").between(start, start + F.expr(TIMELINESS_THRESHOLD))
    )
    totals_df = timely_df.groupBy("search_id").agg(
        F.sum("pages").alias("timely_pages"),
        F.sum("item_count").alias("timely_items"),
        F.min("time").alias("first_page_at"),
    )
    progress_df = searches_df.select("search_id", "phrase").join(
        totals_df, "search_id", "left"
    )
    return progress_df.fillna(0, ["timely_pages", "timely_items"])
