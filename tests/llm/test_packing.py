"""Tests for splitting documents into pieces and best-fit vector bin packing."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from phraseshelf.llm import jobs
from phraseshelf.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from phraseshelf.llm.tokens import resolve_tokenizer_path
from tests.compare import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns


def expected_pieces(texts, max_tokens, tokenizer_file=jobs.BYTE_TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -max_tokens))):
            start = max(end - max_tokens, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def get_sequence_lengths(packed_rows, capacity):
    """Return piece lengths per sequence, asserting contiguous offsets and all capacity limits."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    for lengths in sequences.values():
        usage = [sum(lengths), len(lengths), sum(length**2 for length in lengths)]
        assert (usage <= capacity.vector()).all()
    return list(sequences.values())


def test_sample_packing_is_near_optimal(spark, sample_dir, sample_documents):
    packed_rows = jobs.pack_documents(spark, sample_dir).collect()
    texts = [(row["doc_id"], row["text"]) for row in sample_documents]
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(texts, 1024)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    min_sequences = math.ceil(sum(row.length for row in packed_rows) / 1024)
    assert (
        len(get_sequence_lengths(packed_rows, SequenceCapacity()))
        <= 1.01 * min_sequences
    )


@pytest.mark.parametrize("file", [jobs.BYTE_TOKENIZER, jobs.WORD_TOKENIZER])
def test_splitting_edge_cases_and_duplicates_matches_reference_tokenizer(
    documents, file
):
    texts = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(30_000)]),
        (4, "a"),
        (None, "no id"),
    ]
    df = with_conflicting_columns(documents(texts))
    pieces = tokenize_and_split(
        df, resolve_tokenizer_path(file), tokens=16, end_id=2
    ).collect()
    assert Counter(map(tuple, pieces)) == Counter(expected_pieces(texts, 16, file))


def test_assembled_sequences_contain_each_piece_at_its_offset(documents):
    tokenizer_path = resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    df = documents([generate_text(num_words, num_words) for num_words in range(40)])
    packed_df = pack_pieces(
        tokenize_and_split(df, tokenizer_path, tokens=32, end_id=2),
        SequenceCapacity(32),
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        assert piece.doc_id in sequence.doc_ids and len(sequence.ids) == 4 * sum(
            sequence.lengths
        )


@pytest.mark.parametrize("measure", ["norm", "dot"])
def test_distributes_duplicates_across_pools_within_capacity(spark, measure):
    rows = [(7, 0, 3)] * 300 + [(doc_id, 0, doc_id % 60 + 1) for doc_id in range(600)]
    pieces_df = spark.createDataFrame(rows, "doc_id BIGINT, piece INT, length BIGINT")
    pieces_df = pieces_df.selectExpr(
        "*", "'extra' AS offset", "'extra' AS pool", "'extra' AS row"
    )
    capacity = SequenceCapacity(tokens=100, documents=4, attention=4000)
    packed_rows = pack_pieces(
        pieces_df, capacity, measure=measure, weights=(1, 1, 1), pool_pieces=200
    ).collect()
    assert sorted(row[:3] for row in packed_rows) == sorted(rows)
    assert len({row.sequence_id % 5 for row in packed_rows if row.doc_id == 7}) == 5
    assert {row.pool for row in packed_rows} == {"extra"} and get_sequence_lengths(
        packed_rows, capacity
    )


@pytest.mark.parametrize("measure", ["norm", "dot"])
def test_bin_assignments_match_brute_force(measure):
    capacity = SequenceCapacity(64, 4, 2048)
    weights = (1.0, 0.5, 0.25)
    lengths = np.sort(np.random.default_rng(1).integers(1, 45, 300))[::-1]
    residual_capacities, expected = [], []
    for length in lengths:
        demand = np.array([length, 1, length**2]) / capacity.vector()
        costs = {
            bin_index: (
                weights @ (residual - demand) ** 2
                if measure == "norm"
                else -(weights * demand) @ residual
            )
            for bin_index, residual in enumerate(residual_capacities)
            if (residual >= demand).all()
        }
        expected.append(min(costs, key=costs.get, default=len(residual_capacities)))
        if not costs:
            residual_capacities.append(np.ones(3))
        residual_capacities[expected[-1]] -= demand
    assert pack_best_fit(lengths, capacity, measure, weights)[0].tolist() == expected


def test_oversized_piece_is_packed_alone_and_null_length_counts_as_zero(spark):
    rows = [(1, 0, 9), (2, 0, 1), (3, 0, None)]
    pieces_df = spark.createDataFrame(rows, "doc_id BIGINT, piece INT, length BIGINT")
    packed_df = pack_pieces(pieces_df, SequenceCapacity(tokens=10, attention=50))
    assert collect_sorted_rows(packed_df) == [
        (1, 0, 9, 0, 0),
        (2, 0, 1, 1, 0),
        (3, 0, None, 1, 1),
    ]


def test_empty_input_returns_no_rows(documents):
    assert jobs.build_packing_plan(documents([])).collect() == []
