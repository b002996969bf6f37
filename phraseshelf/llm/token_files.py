"""Store a corpus as a single stream of token ids in directly addressable code (DAC) files.

Tasks write uniquely named files. Spark then commits a Parquet index of the files from successful
attempts, with each file's stream offset, so files orphaned by a failed attempt are never read.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraseshelf.folders import as_uri, exists
from phraseshelf.llm.codes import CHUNK_WIDTHS, CodeFile, validate_widths, encode_file
from phraseshelf.llm.tasks import map_arrow_partitions, sanitized_text
from phraseshelf.llm.texts import run_offsets, iter_slices
from phraseshelf.llm.tokens import as_binary, make_document_encoder
from phraseshelf.operators.batches import Batches
from phraseshelf.operators.joins import lookup_join
from phraseshelf.operators.placement import repartition_by_key
from phraseshelf.operators.ranking import with_running_totals
from phraseshelf.scratch import materialize

# Approximate amount of source text per file. Documents are never split across files.
FILE_TEXT_BYTES = 8 * 1024**2
# Bucket size for the range join of positions to files, roughly the token count of one file.
_TOKENS_PER_SLICE = 2**21
_INDEX_SCHEMA = "file STRING, start BIGINT, n_tokens BIGINT, first_doc_id BIGINT, last_doc_id BIGINT"


def write_token_files(
    documents_df: DataFrame,
    corpus_dir: str,
    tokenizer_path: str,
    *,
    end_id: int,
    widths: tuple[int, ...] = CHUNK_WIDTHS,
) -> None:
    """Tokenize each `text`, append `end_id`, and write all token ids in ascending `doc_id` order.

    Null or empty text is stored as just `end_id`. Every row is written: null ids sort first, and
    rows with the same id are ordered by a hash of their text. Other columns are ignored, and empty
    input gives an empty index. Raises FileExistsError if `corpus_dir` holds a completed corpus.
    """
    spark = documents_df.sparkSession
    validate_widths(widths)
    if exists(spark, f"{corpus_dir}/index"):
        raise FileExistsError(f"There are token files in {corpus_dir} already.")
    encode = make_document_encoder(spark, tokenizer_path, end_id)
    corpus_uri = as_uri(spark, corpus_dir)

    def write_partition(batches: Batches) -> Batches:
        file_system, root = FileSystem.from_uri(corpus_uri)
        file_system.create_dir(root)
        file_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], FILE_TEXT_BYTES)
        )
        for file_number, file_batch in enumerate(file_batches):
            ids, offsets = encode(file_batch["text"])
            partition_id = file_batch["part"][0].as_py()
            doc_ids = file_batch["doc_id"]
            name = f"tokens-{partition_id:06d}-{file_number:05d}-{uuid4().hex}.dac"
            with file_system.open_output_stream(f"{root}/{name}") as file:
                file.write(encode_file(doc_ids, ids, offsets[1:], widths))
            entry = {
                "part": [partition_id],
                "number": [file_number],
                "file": [name],
                "n_tokens": [len(ids)],
            }
            id_range = {"first_doc_id": doc_ids[:1], "last_doc_id": doc_ids[-1:]}
            yield pa.record_batch(entry | id_range)

    texts_df = documents_df.select(F.col("doc_id").cast("long"), sanitized_text())
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = (
        "part BIGINT, number BIGINT, file STRING, n_tokens BIGINT, first_doc_id BIGINT,"
        " last_doc_id BIGINT"
    )
    files_df = map_arrow_partitions(
        sorted_df.withColumn("part", F.spark_partition_id()), write_partition, schema
    )
    running_totals = {"end": F.col("n_tokens")}
    offsets_df = with_running_totals(
        materialize(files_df), running_totals, [], ["part", "number"]
    )
    start = (F.col("end") - F.col("n_tokens")).alias("start")
    index_df = offsets_df.select(
        "file", start, "n_tokens", "first_doc_id", "last_doc_id"
    )
    index_df.write.parquet(f"{corpus_dir}/index")


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the stream, `n_tokens` and binary `ids`."""
    corpus_uri = as_uri(spark, corpus_dir)

    def read_partition(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with _open_code_file(corpus_uri, entry["file"]) as file:
                doc_ids, offsets = file.documents()
                ids = as_binary(file.all_ids(), offsets)
            starts = entry["start"] + offsets[:-1]
            token_counts = np.diff(offsets)
            columns = {
                "doc_id": doc_ids,
                "start": starts,
                "n_tokens": token_counts,
                "ids": ids,
            }
            yield pa.record_batch(columns)

    files_df = repartition_by_key(
        _read_index(spark, corpus_dir).select("file", "start"), "file"
    )
    return map_arrow_partitions(
        files_df,
        read_partition,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )


def lookup_tokens(positions_df: DataFrame, corpus_dir: str) -> DataFrame:
    """Look up the `token_id` at each `position` in the stream without decoding other tokens.

    Null and out-of-range positions are dropped.
    """
    spark = positions_df.sparkSession
    corpus_uri = as_uri(spark, corpus_dir)

    def read_token_ids(batches: Batches) -> Batches:
        for batch in batches:
            boundaries = run_offsets(batch["start"].to_numpy())
            for file_batch in (
                batch[start:end] for start, end in zip(boundaries, boundaries[1:])
            ):
                indices = (
                    file_batch["position"].to_numpy() - file_batch["start"].to_numpy()
                )
                with _open_code_file(corpus_uri, file_batch["file"][0].as_py()) as file:
                    ids = [file.id_at(index) for index in indices.tolist()]
                yield pa.record_batch(
                    {"position": file_batch["position"], "token_id": ids}
                )

    position = F.col("position").cast("long")
    first_pos = F.col("start")
    last_pos = first_pos + F.col("n_tokens") - 1
    buckets = F.sequence(
        F.floor(first_pos / _TOKENS_PER_SLICE), F.floor(last_pos / _TOKENS_PER_SLICE)
    )
    files_df = _read_index(spark, corpus_dir).withColumn("stretch", F.explode(buckets))
    requests_df = positions_df.select(
        position, F.floor(position / _TOKENS_PER_SLICE).alias("stretch")
    )
    matched_df = lookup_join(requests_df, files_df, "stretch").filter(
        position.between(first_pos, last_pos)
    )
    sorted_df = matched_df.select("file", "start", "position").sortWithinPartitions(
        "position"
    )
    return map_arrow_partitions(
        sorted_df, read_token_ids, "position BIGINT, token_id BIGINT"
    )


def _read_index(spark: SparkSession, corpus_dir: str) -> DataFrame:
    if not exists(spark, f"{corpus_dir}/index/_SUCCESS"):
        raise FileNotFoundError(f"There are no finished token files in {corpus_dir}.")
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{corpus_dir}/index")


@contextmanager
def _open_code_file(address: str, name: str) -> Iterator[CodeFile]:
    file_system, root = FileSystem.from_uri(address)
    with file_system.open_input_file(f"{root}/{name}") as file:
        yield CodeFile(file)
