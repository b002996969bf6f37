"""Search history as JSON Lines, partitioned by day, for ingestion by a dashboard's indexer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraseshelf.folders import exists
from phraseshelf.functions.numbers import EPSILON

SCHEMA = (
    "doc_id STRING, run STRING,"
    " document STRUCT<query: STRING, category: STRING, rating: DOUBLE, timestamp: STRING>,"
    " index_name STRING"
)

# Write nulls explicitly, and escape non-ASCII text so no Unicode line separator is written raw.
JSON_FORMAT = {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"}

# The v2 committer publishes files on task commit. The default hides them until job commit, so
# files left by an interrupted job would be missed by the next job's deduplication and then
# published by its commit, duplicating those documents.
_COMMIT_PER_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def append_documents(documents: DataFrame, folder: str) -> None:
    """Append documents partitioned by `index_name`, skipping those whose `doc_id` exists."""
    spark = documents.sparkSession
    new_docs = documents.select("doc_id", "run", "document", "index_name")
    if exists(spark, folder):
        new_docs = new_docs.join(
            _read_documents_in_date_range(new_docs, folder), "doc_id", "left_anti"
        )
    writer = new_docs.hint("rebalance", "index_name").write.options(
        **JSON_FORMAT, **_COMMIT_PER_TASK
    )
    writer.partitionBy("index_name").json(folder, mode="append")


def find_outdated_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Return `doc_id`, `published_rating` and `rating` for documents whose rating has changed."""
    rating = F.col("document.rating")
    published = _read_documents_in_date_range(documents, folder).select(
        "doc_id", rating.alias("published_rating")
    )
    joined = published.join(documents.select("doc_id", rating), "doc_id")
    return joined.filter(F.abs(F.col("rating") - F.col("published_rating")) > EPSILON)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents from all daily partitions."""
    return spark.read.schema(SCHEMA).json(folder)


def _read_documents_in_date_range(documents: DataFrame, folder: str) -> DataFrame:
    min_index, max_index = documents.agg(
        F.min("index_name"), F.max("index_name")
    ).first()
    published = read_documents(documents.sparkSession, folder)
    return published.filter(F.col("index_name").between(min_index, max_index))
