"""Raw responses from the volume service, parsed with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraseshelf.operators.placement import with_column_evaluated_once
from phraseshelf.sources.tables import read_table

# The response and item fields used by the jobs; all other fields are ignored.
PAGE_SCHEMA = """STRUCT<
    totalItems: INT, items: ARRAY<{item}>, error: STRUCT<code: INT, message: STRING>>"""
VOLUME_ITEM_SCHEMA = """STRUCT<volumeInfo: STRUCT<
    title: STRING,
    industryIdentifiers: ARRAY<STRUCT<identifier: STRING>>,
    categories: ARRAY<STRING>,
    averageRating: DOUBLE,
    publishedDate: STRING>>"""
# For jobs that only count items and do not need their fields decoded.
COUNT_ONLY_ITEM_SCHEMA = "STRUCT<>"

_ENVELOPE_SCHEMA = f"pages ARRAY<{PAGE_SCHEMA}>, closed BOOLEAN, unreadable STRING"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def read_pages(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    search_id: int | None = None,
) -> DataFrame:
    """Read raw pages from the table or the `files` directory, optionally filtered by `search_id`.

    The directory holds one file per response: `search_id=<id>/start_index=<offset>/<page_id>.json`.
    The file's modification time is used as `fetched_at`.
    """
    if files is None:
        pages = read_table(spark, data_dir, "volume_pages")
    else:
        pages = _read_page_files(spark, files)
    return pages if search_id is None else pages.filter(F.col("search_id") == search_id)


def parse_pages(pages: DataFrame, item_schema: str = VOLUME_ITEM_SCHEMA) -> DataFrame:
    """Parse `body` into a `page` column, which is null unless the body is one complete JSON object.

    Spark's parser ignores anything after the first JSON value. To detect trailing content, the body
    is wrapped in an envelope between two sentinels, derived from its hash so they are hard to
    forge. Trailing content then either corrupts the envelope or displaces a sentinel.
    """
    sentinel = F.concat(F.lit('{"totalItems":'), "_seal", F.lit("}"))
    elements = F.concat_ws(",", sentinel, F.ifnull("body", F.lit("")), sentinel)
    envelope_json = F.concat(F.lit('{"pages":['), elements, F.lit('],"closed":true}'))
    schema = _ENVELOPE_SCHEMA.format(item=item_schema)
    hashed = pages.withColumn("_seal", F.hash("body"))
    parsed = with_column_evaluated_once(
        hashed, "_envelope", F.from_json(envelope_json, schema, _STRICT_JSON_OPTIONS)
    )
    envelope = F.col("_envelope")
    is_valid = (
        envelope.closed
        & envelope.unreadable.isNull()
        & (F.array_size(envelope.pages) == 3)
    )
    for index in (0, 2):
        is_valid &= F.get(envelope.pages, index).totalItems == F.col("_seal")
    page = F.when(is_valid, F.get(envelope.pages, 1))
    return parsed.withColumn("page", page).drop("_envelope", "_seal")


def _read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.read.schema("body STRING, search_id BIGINT, start_index INT")
    page_id = F.substring_index("_metadata.file_name", ".", 1).cast("bigint")
    files = reader.text(folder, wholetext=True, pathGlobFilter="*.json")
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    fetched_at = F.convert_timezone(None, F.lit("UTC"), modified_at).alias("fetched_at")
    return files.select(
        page_id.alias("page_id"), "search_id", "start_index", fetched_at, "body"
    )
