"""Ingestion of reader ratings, the second rating source, from crawled records and files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phraseshelf.operators import crawl, matching
from phraseshelf.scratch import new_scratch_path
from phraseshelf.sinks.exports import write_delimited, write_lines
from phraseshelf.sinks.warehouse import Warehouse
from phraseshelf.sources import rating_files
from phraseshelf.sources.lines import read_lines
from phraseshelf.sources.tables import (
    SCHEMAS,
    read_or_empty,
    read_table,
    read_tables,
    find_refreshed_path,
    get_table_path,
)

READER_RATINGS = "reader_ratings"
# Output file that earlier merges wrote alongside the crawl's files.
MERGED_FILE = "merged.csv"


def export_english_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    first_id: int | None = None,
    last_id: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the crawl's English books as CSV files, and return the rows read back from them.

    `first_id` and `last_id` limit the export to an inclusive range of book ids.
    """
    records = crawl.english(read_table(spark, data_dir, "rating_records"))
    if first_id is not None:
        records = records.filter(F.col("book_id") >= first_id)
    if last_id is not None:
        records = records.filter(F.col("book_id") <= last_id)
    export_df = records.select("title", "isbn", "isbn13", "average_rating")
    return write_delimited(export_df, output or new_scratch_path(spark, "export"), ",")


def merge_rating_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Concatenate the crawl's CSV files into one dataset, and count the occurrences of each line.

    The output is written as `.txt` files, so a later merge cannot pick it up as input.
    """
    lines = read_lines(
        spark, data_dir, "rating_lines", "*.csv", files=files, numbered=False
    )
    input_lines = lines.filter(F.col("file_name") != MERGED_FILE)
    merged = write_lines(input_lines, output or new_scratch_path(spark, "export"))
    return merged.groupBy("line").agg(F.count("*").alias("copies"))


def load_reader_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = rating_files.PATTERN,
    tab_separated: bool = False,
    files: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the crawl's CSV files matching `pattern`, replacing the table `reader_ratings`.

    Lines that are not exactly one complete record go to the table `quarantined_rating_lines`.
    """
    warehouse = warehouse or Warehouse(spark)
    lines = read_lines(spark, data_dir, "rating_lines", pattern, files=files)
    separator = "\t" if tab_separated else ","
    warehouse.replace(
        "quarantined_rating_lines", rating_files.bad_lines(lines, separator)
    )
    return warehouse.replace(
        READER_RATINGS, rating_files.parse_rating_lines(lines, separator)
    )


def upsert_reader_ratings(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert newly crawled ratings into the table `reader_ratings`, keeping the latest per ISBN.

    Only English books with a parseable rating are upserted. Returns the new table, in which
    `outcome` indicates whether a row was 'kept', 'updated' or 'inserted'.
    """
    warehouse = warehouse or Warehouse(spark)
    initial = read_or_empty(spark, data_dir, READER_RATINGS)
    existing = warehouse.read_or_create(READER_RATINGS, initial)
    records = read_table(spark, data_dir, "rating_records")
    return warehouse.replace(READER_RATINGS, crawl.upsert(existing, records))


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of book ids that the crawl has not fetched yet.

    One row per range from `first_id` to `last_id` without a successful request, with counts of its
    failed and never-attempted ids.
    """
    return crawl.find_id_gaps(read_table(spark, data_dir, "rating_records"))


def crawl_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritize books in search results that have no reader rating, for the rate-limited crawl.

    One row per ISBN-13, with its rank by descending hit count in `place`. `covered_share` is the
    cumulative fraction of these books' hits that crawling up to that rank would cover.
    """
    return matching.rank_unrated_isbns(
        *read_tables(spark, data_dir, "volume_hits", READER_RATINGS)
    )


def reader_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the refetches that changed a book's rating or language, to see how fast data goes stale.

    One row per such refetch, with the old and new values and the timestamps of both requests.
    """
    return crawl.detect_changes(read_table(spark, data_dir, "rating_records"))


def catalog_reader_ratings(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Read reader ratings from the warehouse, attaching the input table if none are loaded."""
    if warehouse.exists(READER_RATINGS):
        return warehouse.read(READER_RATINGS)
    refreshed_path = find_refreshed_path(warehouse.spark, data_dir, READER_RATINGS)
    location = refreshed_path or get_table_path(data_dir, READER_RATINGS)
    return warehouse.attach(
        READER_RATINGS, location, StructType.fromDDL(SCHEMAS[READER_RATINGS])
    )
