"""Readers for text lines, from either a directory of raw files or a table of ingested lines."""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phraseshelf.folders import qualify_path
from phraseshelf.functions.text import matches_wildcard
from phraseshelf.operators.joins import broadcast_if_small
from phraseshelf.scratch import materialize
from phraseshelf.sources.named_files import read_named_files
from phraseshelf.sources.tables import SCHEMAS, read_table

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_BLOCK_KEY = ["_path", "_block_start"]


def read_lines(
    spark: SparkSession,
    data_dir: str,
    table: str,
    pattern: str = "*",
    *,
    files: str | None = None,
    among: DataFrame | None = None,
    named: DataFrame | None = None,
    numbered: bool = True,
) -> DataFrame:
    """Read lines from files whose names match `pattern`, using the declared schema of `table`.

    If `files` is set, read plain or gzipped UTF-8 files from that directory, where any extra table
    columns are partition directories such as `delivery_id=3/`. Otherwise, read from the table.
    `among` is a materialized subset of `list_files`; other files are not opened. Numbering the
    lines of raw files requires an extra pass, which `numbered=False` skips.

    For a flat directory of uncompressed files where each `file_name` is known, pass the names as
    `named` instead of using `among`. This avoids listing a potentially large directory.
    """
    if files is None:
        lines = read_table(spark, data_dir, table).filter(
            matches_wildcard(F.col("file_name"), pattern)
        )
        if among is not None:
            lines = lines.join(
                broadcast_if_small(among, "file_name"), among.columns, "left_semi"
            )
        return lines if numbered else lines.drop("line_no")
    schema = StructType.fromDDL(SCHEMAS[table])
    if named is None:
        raw_lines = _read_listed_files(spark, schema, files, pattern, among)
    else:
        raw_lines = read_named_files(
            named.filter(matches_wildcard(F.col("file_name"), pattern)), files
        )
        raw_lines = raw_lines.withColumns(
            {"_path": F.col("file_name"), "_block_start": F.col("start")}
        )
    lines = raw_lines.withColumn("line", _strip_carriage_return(F.col("line")))
    if numbered:
        return _with_line_numbers(lines).select(schema.names)
    return lines.select([name for name in schema.names if name != "line_no"])


def list_files(
    spark: SparkSession, data_dir: str, table: str, files: str | None
) -> DataFrame:
    """Return one row per file that `read_lines` would read, with the file's key columns.

    Raw files are listed without being opened, and also get a `path` column.
    """
    schema = StructType.fromDDL(SCHEMAS[table])
    partition_fields = [
        field for field in schema if field.name not in ("file_name", "line_no", "line")
    ]
    partition_cols = [field.name for field in partition_fields]
    if files is None:
        return (
            read_table(spark, data_dir, table)
            .select(*partition_cols, "file_name")
            .distinct()
        )
    listing_schema = StructType(
        [*StructType.fromDDL(_BINARY_FILE_SCHEMA), *partition_fields]
    )
    listing = spark.read.schema(listing_schema).format("binaryFile").load(files)
    path = F.col("_metadata.file_path").alias("path")
    return listing.select(*partition_cols, _file_name().alias("file_name"), path)


def _read_listed_files(
    spark: SparkSession,
    schema: StructType,
    folder: str,
    pattern: str,
    among: DataFrame | None,
) -> DataFrame:
    file_filter = F.lit(True)
    if among is not None:
        # The driver already holds the full file listing, and Spark prunes it with this predicate.
        file_filter = F.col("_metadata.file_path").isin(
            [row.path for row in among.collect()]
        )
    read_schema = StructType(
        [field for field in schema if field.name not in ("file_name", "line_no")]
    )
    reader = spark.read.schema(read_schema).options(
        lineSep="\n", pathGlobFilter=pattern
    )
    raw_lines = (
        _read_top_level_files(spark, reader, folder)
        if read_schema.names == ["line"]
        else reader.text(folder)
    )
    return raw_lines.filter(file_filter).withColumns(
        {
            "file_name": _file_name(),
            "_path": F.col("_metadata.file_path"),
            "_block_start": F.col("_metadata.file_block_start"),
        }
    )


def _read_top_level_files(
    spark: SparkSession, reader: DataFrameReader, folder: str
) -> DataFrame:
    """Read only the files directly under `folder`.

    By default, Spark treats a subdirectory such as `version=1` as a partition and reads only that.
    Recursive lookup disables partition discovery, and the depth filter prunes the file listing.
    """
    expected_depth = len(re.findall("[^/]+", qualify_path(spark, folder))) + 1
    file_depth = F.regexp_count("_metadata.file_path", F.lit("[^/]+"))
    return reader.text(folder, recursiveFileLookup=True).filter(
        file_depth == expected_depth
    )


def _file_name() -> Column:
    # Spark reports a URI-encoded name in which "+" is literal, so it must not decode to a space.
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a per-file `line_no`, even when a file is split into blocks read by different tasks."""
    indexed = materialize(lines.withColumn("_place", F.monotonically_increasing_id()))
    blocks = indexed.groupBy(_BLOCK_KEY).agg(
        F.count("*").alias("size"), F.max("_place").alias("last")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("_path").orderBy("_block_start")
    )
    offsets = blocks.select(*_BLOCK_KEY, (last_line_no - F.col("last")).alias("_shift"))
    joined = indexed.join(materialize(offsets), _BLOCK_KEY)
    return joined.withColumn("line_no", F.col("_place") + F.col("_shift"))
