"""Byte-pair encoding (BPE) using an inverted index of symbol pairs, and decoding.

The distinct words in a slice of a partition are stored in one linked list of symbols. An index maps
the rank of each mergeable pair to its positions in that list. Merges are applied in ascending rank
order, each to all its positions at once, and only the pairs adjacent to a merge are reindexed.
Only the normalizer and pre-tokenizer of the `tokenizers` library are used, so that both
implementations handle every Unicode character the same way.
"""

import heapq
import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from phraseshelf.llm.tasks import map_column_slices, broadcast_lazy, sanitized_text
from phraseshelf.llm.texts import (
    ElementwiseCache,
    to_list_array,
    concat_lists,
    lengths_to_offsets,
    run_offsets,
    split_words,
)

# Sentinel for word boundaries and for positions that were merged into their left neighbor.
_NO_TOKEN = -1


def encode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize the full `text` into an `ids` column. Special token strings map to their ids.

    `tokenizer_path` is a `tokenizers` file for a BPE that drops whitespace and uses an end-of-word
    suffix. When identical pairs overlap, the leftmost is merged. Null or blank text yields no ids.
    Rows are encoded independently, so duplicates and null ids get no special handling. Other
    columns are preserved, but an existing `ids` column is overwritten.
    """
    get_codec = _broadcast_codec(df.sparkSession, tokenizer_path)
    ids = map_column_slices(
        lambda texts: get_codec().encode(texts), sanitized_text(), "ARRAY<INT>"
    )
    return df.withColumn("ids", ids)


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a `decoded` column with the vocabulary strings for `ids`, joined by spaces.

    Null and unknown ids are skipped, and a null or empty list yields an empty string. Other columns
    are preserved, but an existing `decoded` column is overwritten.
    """
    get_codec = _broadcast_codec(df.sparkSession, tokenizer_path)
    decoded = map_column_slices(
        lambda id_lists: get_codec().decode(id_lists), F.col("ids"), "STRING"
    )
    return df.withColumn("decoded", decoded)


def round_trip(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine `encode` and `decode`, using one Python worker per task instead of two."""
    get_codec = _broadcast_codec(df.sparkSession, tokenizer_path)
    column_names = ["ids", "decoded"]

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays([ids, get_codec().decode(ids)], column_names)

    result = map_column_slices(
        encode_and_decode, sanitized_text(), "ids ARRAY<INT>, decoded STRING"
    )
    return df.withColumns({name: result[name] for name in column_names})


class MergeTable:
    """BPE merge rules, stored as (left id, right id, merged id) rows in rank order."""

    def __init__(self, table: np.ndarray):
        self._table = table.tolist()
        keys = _pair_keys(table[:, 0], table[:, 1])
        self._ranks = np.argsort(keys)
        self._keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Merge the symbols within each word until no merge rule applies."""
        symbols = np.insert(symbols.astype(np.int64), offsets, _NO_TOKEN)
        next_pos = np.arange(len(symbols)) + 1
        prev_pos = np.arange(len(symbols)) - 1
        positions_by_rank: dict[int, list[np.ndarray]] = {}
        rank_heap: list[int] = []

        def index_pairs(starts: np.ndarray) -> None:
            for rank, positions in self._by_rank(
                starts, symbols[starts], symbols[next_pos[starts]]
            ):
                if rank not in positions_by_rank:
                    heapq.heappush(rank_heap, rank)
                positions_by_rank.setdefault(rank, []).append(positions)

        index_pairs(np.arange(len(symbols) - 1))
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left, right, merged = self._table[rank]
            pos = np.concatenate(positions_by_rank.pop(rank))
            # Skip stale entries: a merge may have consumed either symbol since it was indexed.
            pos = pos[(symbols[pos] == left) & (symbols[next_pos[pos]] == right)]
            if not len(pos):
                continue
            if left == right:
                pos = _drop_overlapping_pairs(np.sort(pos), next_pos)
            symbols[pos], symbols[next_pos[pos]] = merged, _NO_TOKEN
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            predecessors = prev_pos[pos]
            index_pairs(
                np.concatenate([predecessors[symbols[predecessors] != merged], pos])
            )
        token_positions = np.flatnonzero(symbols != _NO_TOKEN)
        token_offsets = token_positions.searchsorted(offsets + np.arange(len(offsets)))
        return to_list_array(symbols[token_positions].astype(np.int32), token_offsets)

    def _by_rank(
        self, positions: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        keys = _pair_keys(left_ids, right_ids)
        key_indices = self._keys.searchsorted(keys)
        is_mergeable = self._keys[key_indices] == keys
        ranks = self._ranks[key_indices[is_mergeable]]
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[is_mergeable][order]
        offsets = run_offsets(ranks).tolist()
        runs = zip(offsets, offsets[1:])
        return [(int(ranks[start]), positions[start:end]) for start, end in runs]


class Codec:
    """BPE encoder and decoder that merges each distinct word only once."""

    def __init__(self, config: dict):
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        rows = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b])
            for a, b in model["merges"]
        ]
        self._merges = MergeTable(np.array(rows, dtype=np.int64).reshape(-1, 3))
        alphabet = [token for token in vocabulary if len(token) == 1]
        self._inner, self._final = np.full((2, max(map(ord, alphabet)) + 1), _NO_TOKEN)
        for char in alphabet:
            self._inner[ord(char)] = vocabulary[char]
            self._final[ord(char)] = vocabulary[char + suffix]
        preprocessor_config = config | {"model": model | {"vocab": {}, "merges": []}}
        preprocessor = Tokenizer.from_str(json.dumps(preprocessor_config))
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '$^'})"
        )
        self._memo = ElementwiseCache(self._encode_runs)
        id_to_token = {
            id_: token for token, id_ in (vocabulary | self._special).items()
        }
        self._spellings = pa.array(
            [id_to_token[id_] for id_ in range(len(id_to_token))]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        segments = split_words(texts)
        return concat_lists(
            self._memo(segments.distinct), segments.codes, segments.offsets
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into a string."""
        ids = id_lists.flatten().fill_null(_NO_TOKEN).to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        unknown_pos = np.flatnonzero((ids < 0) | (ids >= len(self._spellings)))
        tokens = self._spellings.take(np.delete(ids, unknown_pos))
        return pc.binary_join(
            to_list_array(tokens, offsets - unknown_pos.searchsorted(offsets)), " "
        )

    def _encode_runs(self, segments: pa.Array) -> pa.ListArray:
        """Encode whitespace-free segments, each of which may contain several words."""
        # Special tokens take the first codes, keyed by integer id so they can't collide with words.
        code_map: dict[int | str, int] = {
            id_: n for n, id_ in enumerate(self._special.values())
        }
        codes, offsets = [], [0]
        for segment in segments.to_numpy(zero_copy_only=False):
            codes.extend(
                code_map.setdefault(word, len(code_map))
                for word in self._words(segment)
            )
            offsets.append(len(codes))
        special_ids = pa.array(
            [[id_] for id_ in self._special.values()], pa.list_(pa.int32())
        )
        merged_ids = self._merge_words(list(code_map)[len(special_ids) :])
        id_lists = pa.concat_arrays([special_ids, merged_ids])
        return concat_lists(
            id_lists, np.array(codes, dtype=np.int64), np.array(offsets)
        )

    def _words(self, segment: str) -> list[int | str]:
        words = []
        for part in self._special_pattern.split(segment):
            if part in self._special:
                words.append(self._special[part])
            else:
                words.extend(word for word, _ in self._split(self._normalize(part)))
        return words

    def _merge_words(self, words: list[str]) -> pa.ListArray:
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets([len(word) for word in words])
        symbols = self._inner[code_points]
        symbols[offsets[1:] - 1] = self._final[code_points[offsets[1:] - 1]]
        return self._merges.apply(symbols, offsets)


def _broadcast_codec(spark: SparkSession, tokenizer_path: str) -> Callable[[], Codec]:
    config_json = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(config_json)
    model = config["model"]
    if model["type"] != "BPE" or not model["end_of_word_suffix"] or config["decoder"]:
        raise ValueError(
            f"{tokenizer_path} is not a BPE with marked word ends and without a decoder."
        )
    return broadcast_lazy(spark, lambda: Codec(json.loads(config_json)))


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    """Pack each pair of ids into one integer key, which is negative if either is `_NO_TOKEN`."""
    return left_ids << 32 | right_ids


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of identical symbols, starting with the leftmost."""
    indices = np.arange(len(positions))
    continues_run = np.concatenate([[False], next_pos[positions[:-1]] == positions[1:]])
    run_starts = np.maximum.accumulate(np.where(continues_run, 0, indices))
    return positions[(indices - run_starts) % 2 == 0]
