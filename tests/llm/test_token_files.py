"""Tests for directly addressable codes (DAC) and token ID files."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from phraseshelf.llm import jobs
from phraseshelf.llm.codes import CHUNK_WIDTHS, CodeFile, encode_file
from phraseshelf.llm.token_files import (
    read_token_files,
    lookup_tokens,
    write_token_files,
)
from phraseshelf.llm.tokens import resolve_tokenizer_path
from tests.compare import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def tokenizer():
    return resolve_tokenizer_path(jobs.BYTE_TOKENIZER)


def encode_texts(tokenizer, texts):
    encodings = Tokenizer.from_file(tokenizer).encode_batch(
        [text or "" for text in texts]
    )
    return [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]


@pytest.mark.parametrize("widths", [CHUNK_WIDTHS, (8, 8, 8, 8), (1, 1, 2, 4, 8, 8, 8)])
@pytest.mark.parametrize("size", [1, 511, 512, 513, 3000])
def test_ids_round_trip_with_random_access_and_full_decode(widths, size):
    rng = np.random.default_rng(size)
    ids = (rng.integers(0, 2**32, size) >> rng.integers(0, 33, size)).astype(np.uint32)
    file = CodeFile(
        pa.BufferReader(encode_file(pa.array([5]), ids, np.array([size]), widths))
    )
    assert (
        file.all_ids().tolist() == [file.id_at(i) for i in range(size)] == ids.tolist()
    )


def test_single_id_lookup_avoids_full_file_read():
    class CountingReader(pa.BufferReader):
        bytes_read = 0

        def read_at(self, size, offset):
            self.bytes_read += size
            return super().read_at(size, offset)

    ids = np.arange(1_000_000, dtype=np.uint32) % 50_000
    reader = CountingReader(encode_file(pa.array([1]), ids, np.array([len(ids)])))
    assert CodeFile(reader).id_at(949_999) == 49_999 and reader.bytes_read < 300


def test_rejects_truncated_file():
    content = encode_file(
        pa.array([1]), np.arange(900, dtype=np.uint32), np.array([900])
    )
    with pytest.raises(ValueError, match="bytes"):
        CodeFile(pa.BufferReader(content[:-1]))


def test_sample_documents_round_trip_in_order(
    spark, sample_dir, sample_documents, tokenizer
):
    rows = sorted(sample_documents, key=lambda row: row["doc_id"])
    ids_per_doc = encode_texts(tokenizer, [row["text"] for row in rows])
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(rows, starts, ids_per_doc)
    ]
    assert collect_sorted_rows(jobs.store_token_ids(spark, sample_dir)) == expected


def test_edge_case_rows_across_files_form_contiguous_stream(
    spark, documents, tokenizer, tmp_path, many_tasks
):
    rows = [
        (None, "no id"),
        (-1, "twice"),
        (-1, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(20_000)]),
    ]
    output_dir = tmp_path / "token files"
    documents_df = with_conflicting_columns(documents(rows[::-1]))
    write_token_files(documents_df, str(output_dir), tokenizer, end_id=0)
    assert len(list(output_dir.glob("*.dac"))) > 3
    # Simulate an orphan file left by a failed task attempt.
    (output_dir / "tokens-000000-00000-lost.dac").write_bytes(b"DAC1")

    ids_per_doc = encode_texts(tokenizer, [text for _, text in rows])
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in stored_rows] == [
        (doc_id, ids.tobytes()) for (doc_id, _), ids in zip(rows, ids_per_doc)
    ]
    token_stream = np.concatenate(ids_per_doc).tolist()
    positions_df = spark.range(-7, len(token_stream) + 20, 7).toDF("position")
    assert (
        collect_sorted_rows(lookup_tokens(positions_df, str(output_dir)))
        == list(enumerate(token_stream))[::7]
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, str(output_dir), tokenizer, end_id=0)


def test_empty_input_writes_empty_corpus(spark, documents, tokenizer, tmp_path):
    write_token_files(documents([]), str(tmp_path), tokenizer, end_id=0)
    assert read_token_files(spark, str(tmp_path)).collect() == []
