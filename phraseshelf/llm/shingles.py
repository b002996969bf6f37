"""Word shingle sets for texts, with each shingle represented as a 64-bit hash."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from phraseshelf.llm.tasks import map_column_slices, sanitized_text
from phraseshelf.llm.texts import (
    to_list_array,
    combine_hashes,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct `width`-word shingle hashes and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than `width` words produces one shingle, and a
    text with no words produces none.
    """
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    hashes = hash_words(pc.ascii_lower(words.distinct))[words.codes]
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(hashes, np.repeat(words.offsets[1:], pad_lengths), 0)
    shingles = padded
    for step in range(1, width):
        shingles = combine_hashes(shingles[:-1], padded[step:])
    counts = np.maximum(lengths + pad_lengths - width + 1, 0)
    shingles = shingles[
        concat_ranges(lengths_to_offsets(lengths + pad_lengths)[:-1], counts)
    ].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, dtype=bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], unique_indices.searchsorted(offsets)


def text_shingles(width: int) -> Column:
    """Return the shingle set of `text` as an array column."""

    def compute_shingles(texts: pa.Array) -> pa.ListArray:
        return to_list_array(*shingle_sets(texts, width))

    return map_column_slices(compute_shingles, sanitized_text(), "ARRAY<BIGINT>")


def shingle_summary(width: int) -> Column:
    """Return a struct with the shingle set's size, `n_shingles`, and its 128-bit `fingerprint`."""

    def summarize(texts: pa.Array) -> pa.StructArray:
        shingles, offsets = shingle_sets(texts, width)
        fingerprints = [
            xxhash.xxh3_128_digest(hashes)
            for hashes in np.split(shingles, offsets[1:-1])
        ]
        columns = [pa.array(np.diff(offsets)), pa.array(fingerprints, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "fingerprint"])

    return map_column_slices(
        summarize, sanitized_text(), "n_shingles BIGINT, fingerprint BINARY"
    )
