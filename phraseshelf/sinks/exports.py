"""Text exports. Each rerun writes a new version directory that supersedes the previous output."""

from collections.abc import Iterator
from itertools import groupby, islice
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phraseshelf.folders import as_uri, get_fs_and_path
from phraseshelf.functions.fields import BYTE_ORDER_MARK, quote_if_needed
from phraseshelf.operators.batches import BATCH_ROWS, Batches, map_partitions
from phraseshelf.scratch import materialize
from phraseshelf.versions import VersionedDirectory

# Multiline CSV files are not splittable, so keep them small.
MAX_RECORDS_PER_FILE = 1_000_000
_COPY_BYTES = 8 * 2**20
# A segment is the byte range [`start`, `end`) of `part`, copied into `file_name` in `rank` order.
_SEGMENT_SCHEMA = "file_name STRING, rank BIGINT, part STRING, start BIGINT, end BIGINT"

# With these options, Spark's CSV reader returns every field exactly as it was exported.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "multiLine": True,
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "mode": "FAILFAST",
}


def write_delimited(df: DataFrame, folder: str, separator: str) -> DataFrame:
    """Export `df` as delimited UTF-8 files without a header, and read them back.

    Fields containing the separator, quotes or line breaks are quoted, with inner quotes doubled.
    The format does not distinguish null from empty strings; both are read back as empty.
    """
    spark = df.sparkSession
    fields = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in df.columns)
    records = df.select(
        F.concat_ws(separator, *(quote_if_needed(field, separator) for field in fields))
    )
    writer = records.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    writer.text(VersionedDirectory(spark, folder).next(), lineSep="\n")
    return read_delimited(spark, folder, df.schema, separator)


def read_delimited(
    spark: SparkSession, folder: str, schema: StructType | str, separator: str
) -> DataFrame:
    """Read the current version of an export written by `write_delimited`."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(get_current_version_path(spark, folder), sep=separator).fillna("")


def write_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Export the `line` column as text files and read them back."""
    spark, line = lines.sparkSession, F.col("line")
    # Readers strip a file's leading BOM, so prepend an extra one if the first line starts with one.
    first_id = F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    flagged = lines.withColumn(
        "opens_file", F.monotonically_increasing_id() == first_id
    )
    extra_bom = F.when(
        F.col("opens_file") & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    escaped = flagged.select(F.concat_ws("", extra_bom, line))
    escaped.write.text(VersionedDirectory(spark, folder).next(), lineSep="\n")
    return spark.read.schema("line STRING").text(
        get_current_version_path(spark, folder), lineSep="\n"
    )


def write_named_files(lines: DataFrame, folder: str) -> str:
    """Export each `line` to the file given by its `file_name`, and return the output directory.

    Spark's writers generate their own file names, so tasks write these files directly. Lines are
    range-partitioned and sorted, so a large file is written in parallel as segments. Only the final
    concatenation runs in a single task, which writes to a hidden temporary file and renames it.
    """
    spark = lines.sparkSession
    versions = VersionedDirectory(lines.sparkSession, folder)
    location = versions.next()
    parts_dir = f"{location}/_parts-{uuid4().hex}"
    output_uri = as_uri(spark, location)
    parts_uri = as_uri(spark, parts_dir)
    # Salt with a row hash so any extra columns spread a heavily repeated line across partitions.
    partitioned = lines.repartitionByRange(
        "file_name", "line", F.xxhash64(*lines.columns)
    )
    sorted_lines = partitioned.select("file_name", "line").sortWithinPartitions(
        "file_name", "line"
    )
    file_system, hadoop_path = get_fs_and_path(spark, parts_dir)
    file_system.mkdirs(hadoop_path)
    try:
        lazy_segments = map_partitions(
            sorted_lines,
            lambda batches: _batch_rows(_write_part(batches, parts_uri)),
            _SEGMENT_SCHEMA,
        )
        segments = materialize(lazy_segments)
        # Without an explicit partition count, Spark would coalesce these few metadata rows into
        # one task, regardless of how much data they describe.
        num_partitions = max(1, segments.select("part").distinct().count())
        segments_by_file = segments.repartition(
            num_partitions, "file_name"
        ).sortWithinPartitions("file_name", "rank")
        output_files = map_partitions(
            segments_by_file,
            lambda batches: _batch_rows(
                _concat_segments(batches, parts_uri, output_uri)
            ),
            "file_name STRING",
        )
        output_files.write.format("noop").save(mode="append")
    finally:
        file_system.delete(hadoop_path, True)
    versions.finish(location)
    return location


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the directory of the latest committed export."""
    location = VersionedDirectory(spark, folder).latest()
    if location is None:
        raise FileNotFoundError(f"No export has been written to {folder}.")
    return location


def _batch_rows(rows: Iterator[dict]) -> Batches:
    """Group rows into Arrow batches, as per-batch overhead costs more than writing a small file."""
    while chunk := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk)


def _write_part(batches: Batches, parts_uri: str) -> Iterator[dict]:
    """Write a task's sorted lines to a new part file, yielding one segment per output file."""
    file_system, root = FileSystem.from_uri(parts_uri)
    part = uuid4().hex
    rank = TaskContext.get().partitionId()
    with file_system.open_output_stream(f"{root}/{part}") as file:
        for name, chunks in groupby(
            _file_stretches(batches), key=lambda chunk: chunk[0]
        ):
            segment = {
                "file_name": name,
                "rank": rank,
                "part": part,
                "start": file.tell(),
            }
            file.writelines(content for _, content in chunks)
            yield segment | {"end": file.tell()}


def _concat_segments(
    batches: Batches, parts_uri: str, output_uri: str
) -> Iterator[dict]:
    """Concatenate each output file's sorted segments, yielding one row per completed file."""
    file_system, root = FileSystem.from_uri(output_uri)
    _, parts_dir = FileSystem.from_uri(parts_uri)
    all_segments = (segment for batch in batches for segment in batch.to_pylist())
    for name, segments in groupby(
        all_segments, key=lambda segment: segment["file_name"]
    ):
        temp_path = f"{root}/_{uuid4().hex}"
        with file_system.open_output_stream(temp_path) as file:
            for segment in segments:
                with file_system.open_input_file(
                    f"{parts_dir}/{segment['part']}"
                ) as part:
                    for offset in range(segment["start"], segment["end"], _COPY_BYTES):
                        file.write(
                            part.read_at(
                                min(_COPY_BYTES, segment["end"] - offset), offset
                            )
                        )
        file_system.move(temp_path, f"{root}/{name}")
        yield {"file_name": name}


def _file_stretches(batches: Batches) -> Iterator[tuple[str, bytes]]:
    """Yield (file name, encoded lines) for each run of rows in a batch that share a `file_name`."""
    for batch in batches:
        names = pc.run_end_encode(batch["file_name"])
        lines = batch["line"].to_pylist()
        run_ends = names.run_ends.to_pylist()
        for name, start, end in zip(names.values.to_pylist(), [0, *run_ends], run_ends):
            yield name, "\n".join([*lines[start:end], ""]).encode()
