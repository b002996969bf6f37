"""Input table schemas and readers. Each table is a Parquet file or directory, `<table>.parquet`.

Timestamps are UTC. The data directory may also serve as the warehouse. In that case, a table
refreshed by a job takes precedence over the original for all later jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from phraseshelf.folders import exists
from phraseshelf.partitions import PartitionedTable
from phraseshelf.versions import VersionedDirectory

SCHEMAS = {
    # One row per user search.
    "searches": "search_id BIGINT, phrase STRING, searched_at TIMESTAMP_NTZ",
    # One row per volume service response, with its raw JSON.
    "volume_pages": (
        "page_id BIGINT, search_id BIGINT, start_index INT, fetched_at TIMESTAMP_NTZ, body STRING"
    ),
    # Stored results of earlier searches, one row per volume found.
    "volume_hits": (
        "phrase STRING, title STRING, isbn13 STRING, category STRING, rating DOUBLE,"
        " published_date STRING"
    ),
    # Raw lines from earlier volume exports.
    "volume_lines": "file_name STRING, line_no BIGINT, line STRING",
    # One row per crawler request to the reader ratings site.
    "rating_records": (
        "record_id BIGINT, book_id BIGINT, fetched_at TIMESTAMP_NTZ, fetch_error STRING,"
        " title STRING, isbn STRING, isbn13 STRING, language_code STRING, average_rating STRING"
    ),
    # Raw lines from the files in the crawler's output directory.
    "rating_lines": "file_name STRING, line_no BIGINT, line STRING",
    # Stored ratings from the reader ratings site; 0 means unrated.
    "reader_ratings": "title STRING, isbn10 STRING, isbn13 STRING, rating DOUBLE",
    # Snapshots of the index page that lists the corpus files.
    "index_pages": "index_id BIGINT, url STRING, html STRING",
    # Raw lines from newly delivered corpus files.
    "bigram_lines": "delivery_id BIGINT, file_name STRING, line_no BIGINT, line STRING",
    # Stored yearly bigram counts.
    "bigrams": "phrase STRING, pub_year INT, match_count INT, volume_count INT, shard STRING",
    # One entry per category of each earlier search.
    "search_history": (
        "entry_id BIGINT, run_id BIGINT, phrase STRING, category STRING, rating DOUBLE,"
        " logged_at TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ"
    ),
}

# Cap the micro-batch size to limit reprocessing if a stream fails while catching up on a backlog.
MAX_BATCH_BYTES = 256 * 1024**3


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`."""
    return f"{data_dir}/{name}.parquet"


def find_refreshed_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the path of the table's latest refreshed version in `data_dir`, or None."""
    return VersionedDirectory(spark, f"{data_dir}/{name}").latest()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema; refreshed tables use wider types for summed counts."""
    partitioned_table = PartitionedTable(spark, f"{data_dir}/{name}")
    if partitioned_table.manifest():
        stored_df = partitioned_table.read()
    elif refreshed_path := find_refreshed_path(spark, data_dir, name):
        stored_df = spark.read.parquet(refreshed_path)
    else:
        return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))
    return stored_df.select(StructType.fromDDL(SCHEMAS[name]).names)


def read_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a job-maintained table, or return an empty DataFrame if it does not exist yet."""
    partitioned_table = PartitionedTable(spark, f"{data_dir}/{name}")
    is_stored = partitioned_table.manifest() or find_refreshed_path(
        spark, data_dir, name
    )
    if is_stored or exists(spark, get_table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet()


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream with its declared schema, picking up new files as they arrive."""
    if not exists(spark, get_table_path(data_dir, name)):
        raise FileNotFoundError(
            f"There is no table at {get_table_path(data_dir, name)}."
        )
    # The streaming source rejects single-file paths; a glob works for both files and directories.
    glob_pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(glob_pattern)
