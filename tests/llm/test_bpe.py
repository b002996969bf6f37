"""Tests for byte-pair encoding and decoding against the `tokenizers` library."""

import json
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from phraseshelf.llm import bpe, jobs
from phraseshelf.llm.tokens import resolve_tokenizer_path
from tests.compare import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def file():
    return resolve_tokenizer_path(jobs.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def library(file):
    return Tokenizer.from_file(file)


@pytest.fixture(scope="module")
def encoder(file):
    return bpe.Codec(json.loads(Path(file).read_text(encoding="utf-8")))


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_sample_digests_match_reference_tokenizer(
    spark, sample_dir, sample_documents, library
):
    expected = []
    for row in sample_documents:
        ids, decoded = round_trip(library, row["text"])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(jobs.encode_and_decode(spark, sample_dir)) == sorted(
        expected
    )


def test_edge_cases_and_duplicates_match_reference_tokenizer(documents, file, library):
    rows = [
        (None, "no id"),
        (-1, "twice"),
        (-1, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(100_000)]),
    ]
    result_df = bpe.decode(
        bpe.encode(with_conflicting_columns(documents(rows)), file), file
    )
    expected = [(doc_id, *round_trip(library, text), "extra") for doc_id, text in rows]
    assert (
        collect_sorted_rows(result_df.select("doc_id", "ids", "decoded", "row"))
        == expected
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text() | st.text("aehlo!.' \n"), min_size=1, max_size=5))
def test_arbitrary_text_matches_reference_tokenizer(encoder, library, texts):
    expected = [round_trip(library, text)[0] for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_decode_skips_null_and_unknown_ids(spark, file, library):
    id_lists = [None, [], [320, None, -4, 10**6, 49407]]
    df = spark.createDataFrame(zip(id_lists), "ids ARRAY<INT>")
    expected = ["", "", library.decode([320, 49407], skip_special_tokens=False)]
    assert [row.decoded for row in bpe.decode(df, file).collect()] == expected


def test_rejects_unsupported_vocabulary(documents):
    with pytest.raises(ValueError, match="word ends"):
        bpe.encode(documents([]), resolve_tokenizer_path(jobs.BYTE_TOKENIZER))


def test_empty_input_returns_no_rows(documents, file):
    assert bpe.decode(bpe.encode(documents([]), file), file).collect() == []
