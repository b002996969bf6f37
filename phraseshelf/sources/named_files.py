"""Reader for plain text files with known names that avoids a directory listing.

Spark's built-in reader lists a directory on one node, holds the listing there, and launches a task
per few dozen files. Here the names stay in a DataFrame and each task opens thousands of small files.
"""

from codecs import BOM_UTF8
from math import ceil

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraseshelf.folders import as_uri
from phraseshelf.operators.batches import Batches, map_partitions
from phraseshelf.operators.placement import repartition_by_key
from phraseshelf.scratch import materialize

# Large files are split across tasks in blocks of this size.
BLOCK_BYTES = 8 * 2**20
# Target input size per task, counting each file open as _OPEN_COST_BYTES.
_TASK_BYTES = 64 * 2**20
_OPEN_COST_BYTES = 8 * 2**10
_BLOCK_SCHEMA = "file_name STRING, start BIGINT, end BIGINT"


def read_named_files(file_names: DataFrame, folder: str) -> DataFrame:
    """Read every `line` of each distinct `file_name`, in order within the block at offset `start`.

    A file's leading BOM is stripped, as in Spark's reader. The read fails if any file is missing.
    """
    folder_uri = as_uri(file_names.sparkSession, folder)
    distinct_names = repartition_by_key(
        file_names.select("file_name").distinct(), "file_name"
    )
    blocks = materialize(
        map_partitions(
            distinct_names,
            lambda batches: _split_into_blocks(batches, folder_uri),
            _BLOCK_SCHEMA,
        )
    )
    cost_bytes = (
        blocks.agg(F.sum(F.col("end") - F.col("start") + _OPEN_COST_BYTES)).first()[0]
        or 1
    )
    partitioned = blocks.repartition(
        ceil(cost_bytes / _TASK_BYTES), "file_name", "start"
    )
    schema = f"{_BLOCK_SCHEMA}, lines ARRAY<BINARY>"
    block_lines = map_partitions(
        partitioned, lambda batches: _read_block_lines(batches, folder_uri), schema
    )
    lines = block_lines.select("file_name", "start", F.explode("lines").alias("line"))
    return lines.withColumn("line", F.col("line").cast("string"))


def _split_into_blocks(batches: Batches, folder_uri: str) -> Batches:
    file_system, root = FileSystem.from_uri(folder_uri)
    for batch in batches:
        names, blocks = batch["file_name"].to_pylist(), []
        for name, file in zip(
            names, file_system.get_file_info([f"{root}/{n}" for n in names])
        ):
            if not file.is_file:
                raise FileNotFoundError(f"There is no file {file.path}.")
            blocks += [
                {
                    "file_name": name,
                    "start": start,
                    "end": min(start + BLOCK_BYTES, file.size),
                }
                for start in range(0, file.size, BLOCK_BYTES)
            ]
        if blocks:
            yield pa.RecordBatch.from_pylist(blocks)


def _read_block_lines(batches: Batches, folder_uri: str) -> Batches:
    """Add the `lines` that start in each block, yielding batches of roughly `BLOCK_BYTES`."""
    file_system, root = FileSystem.from_uri(folder_uri)
    buffer, buffered_bytes = [], 0
    for block in (block for batch in batches for block in batch.to_pylist()):
        with file_system.open_input_file(f"{root}/{block['file_name']}") as file:
            start, end = _find_next_line_start(
                file, block["start"]
            ), _find_next_line_start(file, block["end"])
            content = file.read_at(end - start, start)
        if content := content.removeprefix(BOM_UTF8) if start == 0 else content:
            buffer.append(block | {"lines": content.removesuffix(b"\n").split(b"\n")})
            buffered_bytes += len(content)
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _find_next_line_start(file: pa.NativeFile, place: int) -> int:
    """Return the byte offset of the first line start at or after `place`, or of EOF if none."""
    if place in (0, file.size()):
        return place
    for offset in range(place - 1, file.size(), _OPEN_COST_BYTES):
        if (
            newline_index := file.read_at(
                min(_OPEN_COST_BYTES, file.size() - offset), offset
            ).find(b"\n")
        ) >= 0:
            return offset + newline_index + 1
    return file.size()
