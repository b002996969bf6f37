"""Tokenization with the `tokenizers` library, cached so each distinct word is encoded only once."""

import os
from collections.abc import Callable, Iterable
from itertools import chain
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from phraseshelf.llm.tasks import broadcast_lazy
from phraseshelf.llm.texts import (
    ElementwiseCache,
    to_list_array,
    concat_lists,
    lengths_to_offsets,
    iter_slices,
    utf8_bytes,
)

# Token ids are serialized to binary with this dtype when passed between operators.
ID_TYPE = np.dtype("<u4")
# Limit the input per call, since encodings use a few hundred times the memory of their text.
_BYTES_PER_CALL = 64 * 1024
# Per-text overhead is high, so up to this many uncached words are encoded as a single text.
_WORDS_PER_TEXT = 100
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR.")
    return str(Path(tokenizer_dir, name))


def make_document_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Encoder:
    """Return a worker-side encoder from texts to token ids and offsets, appending `end_id` per text."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_tokenizer = broadcast_lazy(spark, lambda: _WordwiseTokenizer(tokenizer_json))

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = get_tokenizer().encode(texts)
        offsets = id_lists.offsets.to_numpy().astype(np.int64)
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))

    return encode


def as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of token ids into a single binary value."""
    byte_offsets = pa.array(offsets * ID_TYPE.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


class _WordwiseTokenizer:
    """Splits texts at boundaries that no token can span and encodes the distinct segments."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _splits_after_words(self._tokenizer)
        self._memo = ElementwiseCache(self._encode_words)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._marks = set(punctuation).difference(
            *(token.content for token in added_tokens.values())
        )
        byte_lengths = {
            id_: len(token) for token, id_ in self._tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            id_: len(token.content.encode()) for id_, token in added_tokens.items()
        }
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._may_cut:
            return self._encode_each(texts)
        data, offsets = utf8_bytes(texts)
        is_boundary = _word_ends(data, self._marks)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _to_string_array(data, boundaries).dictionary_encode()
        return concat_lists(
            self._memo(words.dictionary),
            words.indices,
            boundaries.searchsorted(offsets),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words concatenated at safe boundaries, then split the ids per word by byte offset."""
        data, offsets = utf8_bytes(words)
        is_text_boundary = ~_word_ends(data, self._marks)[offsets]
        is_text_boundary[::_WORDS_PER_TEXT] = True
        ids = self._encode_each(
            _to_string_array(data, offsets[is_text_boundary])
        ).values.to_numpy()
        return to_list_array(
            ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids, lengths = [np.empty(0, ID_TYPE)], []
        for row_slice in iter_slices(texts, _BYTES_PER_CALL):
            batch = texts[row_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), ID_TYPE))
            lengths.extend(map(len, id_lists))
        return to_list_array(np.concatenate(ids), lengths_to_offsets(lengths))


def _splits_after_words(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer always splits at the boundaries found by `_word_ends`."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(token.rstrip or token.single_word for token in added_tokens)
        and all(token.content.split() == [token.content] for token in added_tokens)
    )


def _word_ends(data: np.ndarray, delimiters: set[str]) -> np.ndarray:
    """Flag spaces and newlines after known non-whitespace, and `delimiters` after an ASCII letter."""

    def is_one_of(characters: Iterable[str], values: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(256), list(map(ord, characters)))[values]

    candidates = np.flatnonzero(is_one_of([" ", "\n", *delimiters], data[2:])) + 2
    prev_bytes = data[candidates - 1]
    may_be_space = (prev_bytes <= ord(" ")) | (prev_bytes >= 0x80) & np.isin(
        data[candidates - 2], _UNICODE_SPACE_BYTES
    )
    is_end = np.zeros(len(data) + 1, dtype=bool)
    is_end[candidates] = np.where(
        data[candidates] <= ord(" "),
        ~may_be_space,
        is_one_of(ascii_letters, prev_bytes),
    )
    return is_end


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
