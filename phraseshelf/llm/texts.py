"""Dictionary-encoded texts as NumPy arrays, so expensive work runs once per distinct word."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate amount of text a task processes at a time, which bounds its memory usage.
SLICE_BYTES = 4 * 1024**2
# A cache that exceeds this size evicts its least frequently used keys.
CACHE_BYTES = 48 * 1024**2
# 2^64 divided by the golden ratio, the standard multiplier for bit mixing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch: text `i` is `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which has one value per distinct word, over the words of each text."""
        return run_sums(word_values[self.codes], self.offsets)


class ElementwiseCache:
    """Memoizes an elementwise function of Arrow arrays, using LFU eviction with aging."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], limit: int = CACHE_BYTES
    ):
        self._compute, self._limit = compute, limit
        self._keys = self._values = None
        self._hits = np.zeros(0, dtype=np.int32)

    def __call__(self, distinct_keys: pa.Array) -> pa.Array:
        if self._keys is None:
            self._keys, self._values = distinct_keys[:0], self._compute(
                distinct_keys[:0]
            )
        if self._keys.nbytes + self._values.nbytes > self._limit:
            keep_mask = self._hits > np.median(self._hits)
            self._keys, self._values = self._keys.filter(
                keep_mask
            ), self._values.filter(keep_mask)
            self._hits = self._hits[keep_mask] // 2
        input_indices = (
            pc.index_in(self._keys, value_set=distinct_keys).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_keys), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        self._hits[hit_indices] += 1
        if len(miss_indices := np.flatnonzero(cache_indices < 0)):
            cache_indices[miss_indices] = len(self._keys) + np.arange(len(miss_indices))
            new_keys = distinct_keys.take(miss_indices)
            self._values = pa.concat_arrays([self._values, self._compute(new_keys)])
            self._keys = pa.concat_arrays([self._keys, new_keys])
            self._hits = np.pad(self._hits, (0, len(miss_indices)))
        return self._values.take(cache_indices)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces an empty word.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return EncodedWords(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - empty_indices.searchsorted(offsets),
    )


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array of texts or id lists into slices of roughly `limit` bytes."""
    if pa.types.is_list(values.type):
        sizes = 4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(
            np.int64
        )
    else:
        sizes = pc.binary_length(values).to_numpy()
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return map(slice, boundaries[:-1], boundaries[1:])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their byte offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(
    lists: pa.ListArray, codes: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists indexed by each run of `codes`."""
    selected = lists.take(codes)
    return to_list_array(selected.values, selected.offsets.to_numpy()[offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros(
        len(offsets) - 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence hash in `prefix_hashes` with the hash of the next element."""
    mixed = prefix_hashes * np.uint64(_HASH_MULTIPLIER)
    mixed ^= mixed >> np.uint64(32)
    mixed += next_hashes
    return mixed
