"""Directly addressable codes (DACs; Brisaboa, Ladra and Navarro, 2013) and their file format.

Each id is split into chunks, least significant bits first. Level 0 stores the first chunk of every
id, level 1 the second chunk of ids that need one, and so on. Each level has a continuation bitmap
and a rank directory counting the set bits before each bitmap block. The rank of an id's bit is its
index in the next level, so random access takes a few small reads and decodes no neighboring ids.

File layout (little-endian, no padding):

    magic, number of documents, number of levels       4 bytes, 2 x uint32
    per level: chunk width in bits, number of chunks   2 x uint32
    per document: id, null flag, end offset            int64, uint8, uint32
    per level: chunks, bitmap, rank directory          packed bits, packed bits, uint32 per block
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAGIC = b"DAC1"
# Vocabularies give frequent tokens the lowest ids. These widths store ids below 256 in 9 bits,
# below 4,096 in 14 bits and below 65,536 in 19 bits.
CHUNK_WIDTHS = (8, 4, 4, 8, 8)
BLOCK_BITS = 512

_COUNT_DTYPE = np.dtype("<u4")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("end", _COUNT_DTYPE)])


class _Level(NamedTuple):
    width: int
    size: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


def validate_widths(widths: tuple[int, ...]) -> None:
    """Raise ValueError if the widths would cross byte boundaries or do not sum to 32 bits."""
    if sum(widths) != 32 or not set(widths) <= {1, 2, 4, 8}:
        raise ValueError("Chunks are 1, 2, 4 or 8 bits wide, and 32 in all.")


def encode_file(
    doc_ids: pa.Array,
    ids: np.ndarray,
    end_offsets: np.ndarray,
    widths: tuple[int, ...] = CHUNK_WIDTHS,
) -> bytes:
    """Serialize documents in the DAC format. `end_offsets` marks where each one ends in `ids`."""
    documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"], documents["is_null"] = doc_ids.fill_null(0), doc_ids.is_null()
    documents["end"] = end_offsets
    level_headers, sections = [], []
    for width in widths:
        if not len(ids):
            break
        high_bits = ids >> width
        has_next_chunk = high_bits > 0
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        popcounts = np.bitwise_count(bitmap)
        ranks = (np.cumsum(popcounts, dtype=_COUNT_DTYPE) - popcounts)[
            :: BLOCK_BITS // 8
        ]
        level_headers += [width, len(ids)]
        sections += [
            _pack_bits(ids.astype(np.uint8) & (2**width - 1), width),
            bitmap,
            ranks,
        ]
        ids = high_bits.compress(has_next_chunk)
    header = np.array(
        [len(documents), len(level_headers) // 2, *level_headers], _COUNT_DTYPE
    )
    return b"".join(
        [MAGIC, *(part.tobytes() for part in (header, documents, *sections))]
    )


class CodeFile:
    """Reader for an open DAC file. Only the header is read on initialization."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("This is not a file of directly addressable codes.")
        self._n_documents, n_levels = self._read(len(MAGIC), 2, _COUNT_DTYPE).tolist()
        level_headers_offset = len(MAGIC) + 2 * _COUNT_DTYPE.itemsize
        level_headers = self._read(level_headers_offset, 2 * n_levels, _COUNT_DTYPE)
        self._documents_at = level_headers_offset + level_headers.nbytes
        self._levels, offset = (
            [],
            self._documents_at + self._n_documents * _DOCUMENT_DTYPE.itemsize,
        )
        for width, size in level_headers.reshape(-1, 2).tolist():
            bitmap_offset = offset + -(-size * width // 8)
            ranks_offset = bitmap_offset + -(-size // 8)
            self._levels.append(
                _Level(width, size, offset, bitmap_offset, ranks_offset)
            )
            offset = ranks_offset + -(-size // BLOCK_BITS) * _COUNT_DTYPE.itemsize
        if offset != file.size():
            raise ValueError(
                f"The file should have {offset} bytes, but has {file.size()}."
            )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets."""
        table = self._read(self._documents_at, self._n_documents, _DOCUMENT_DTYPE)
        doc_ids = pa.array(table["doc_id"].copy(), mask=table["is_null"].copy())
        return doc_ids, np.concatenate([[0], table["end"]], dtype=np.int64)

    def id_at(self, index: int) -> int:
        """Decode the token id at `index`, using at most three small reads per level."""
        value = shift = 0
        for level in self._levels:
            byte, bit = divmod(index * level.width, 8)
            chunk = self._file.read_at(1, level.chunks_at + byte)[0] >> bit & (
                2**level.width - 1
            )
            value = value | chunk << shift
            shift = shift + level.width
            block, block_bit = divmod(index, BLOCK_BITS)
            raw = self._file.read_at(
                block_bit // 8 + 1, level.bitmap_at + block * BLOCK_BITS // 8
            )
            bits = int.from_bytes(raw, "little")
            if not bits >> block_bit & 1:
                break
            block_rank = self._read(
                level.ranks_at + block * _COUNT_DTYPE.itemsize, 1, _COUNT_DTYPE
            ).item()
            index = block_rank + (bits & (2**block_bit - 1)).bit_count()
        return value

    def all_ids(self) -> np.ndarray:
        """Decode all token ids in order, processing the levels from last to first."""
        high_bits = np.empty(0, np.uint32)
        for level in reversed(self._levels):
            chunks = self._read(level.chunks_at, level.bitmap_at - level.chunks_at)
            bitmap = self._read(level.bitmap_at, level.ranks_at - level.bitmap_at)
            ids = _unpack_bits(chunks, level.width)[: level.size].astype(np.uint32)
            has_next_chunk = np.unpackbits(
                bitmap, count=level.size, bitorder="little"
            ).view(bool)
            ids[np.flatnonzero(has_next_chunk)] |= high_bits << level.width
            high_bits = ids
        return high_bits

    def _read(
        self, offset: int, count: int, dtype: np.dtype = np.dtype(np.uint8)
    ) -> np.ndarray:
        return np.frombuffer(self._file.read_at(count * dtype.itemsize, offset), dtype)


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    per_byte = 8 // width
    padded = np.pad(chunks, (0, -len(chunks) % per_byte))
    return np.bitwise_or.reduce(
        [padded[i::per_byte] << i * width for i in range(per_byte)]
    )


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    return np.stack(
        [packed >> bit & (2**width - 1) for bit in range(0, 8, width)], axis=1
    ).ravel()
