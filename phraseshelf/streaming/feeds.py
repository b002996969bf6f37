"""Live tables over the rating crawl and corpus deliveries, using the latest record per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraseshelf.functions.fields import plain_decimal
from phraseshelf.operators import corpus, crawl, deliveries
from phraseshelf.sinks.warehouse import Warehouse
from phraseshelf.sources import corpus_files
from phraseshelf.sources.tables import stream_table
from phraseshelf.streaming.live import LiveTable

LATEST_RATINGS = LiveTable(
    "live_reader_ratings",
    "book_id BIGINT, title STRING, isbn13 STRING, rating DOUBLE, fetched_at TIMESTAMP_NTZ",
    key=("book_id",),
)
PHRASE_TOTALS = LiveTable(
    "live_phrase_totals",
    "phrase STRING, year_count BIGINT, last_year INT, match_count BIGINT, volume_count BIGINT",
    key=("phrase",),
)


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Maintain the latest reader rating for each English book, handling out-of-order records.

    The language filter applies after the latest record is selected, so a book relabelled as
    non-English is deleted.
    """
    successful_df = stream_table(spark, data_dir, "rating_records").filter(
        crawl.is_successful()
    )
    records_df = successful_df.select(
        "book_id",
        "fetched_at",
        "record_id",
        "title",
        "isbn13",
        plain_decimal(F.col("average_rating")).alias("rating"),
        F.col("language_code").eqNullSafe(crawl.ENGLISH).alias("english"),
    )
    latest_df = crawl.get_latest_records(records_df, "book_id")
    return LATEST_RATINGS.follow_updates(
        warehouse or Warehouse(spark), latest_df, every, present=F.col("english")
    )


def stream_phrase_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Maintain totals per phrase as corpus files arrive; redelivered counts replace earlier ones.

    The table `live_phrase_totals` has one row per phrase. Each phrase and year uses the counts
    from the latest delivery, regardless of file arrival order.
    """
    lines_df = corpus_files.parse_shard_lines(
        stream_table(spark, data_dir, "bigram_lines")
    )
    return PHRASE_TOTALS.follow_summaries(
        warehouse or Warehouse(spark),
        deliveries.get_latest_counts(lines_df.filter(deliveries.is_valid_count())),
        every,
        detail_key=("phrase", "pub_year"),
        summarize=_aggregate_phrase_totals,
    )


def _aggregate_phrase_totals(years: DataFrame) -> DataFrame:
    return years.groupBy("phrase").agg(
        F.count("*").alias("year_count"),
        F.max("pub_year").alias("last_year"),
        *corpus.sum_counts(),
    )
