"""Segmentation lattices over a fixed subword vocabulary, with exact forward-backward inference."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from phraseshelf.llm.texts import (
    lengths_to_offsets,
    concat_ranges,
    run_ids,
    run_offsets,
    utf8_bytes,
)

# Target input size per lattice. A lattice uses about 200 times the memory of its input.
LATTICE_BYTES = 64 * 1024
# Rescale forward probabilities to 1 at this byte interval, well before they could underflow.
_RESCALE_BYTES = 16


class Vocabulary:
    """A byte-level trie of subword pieces. Includes all single bytes, so any text can be segmented.

    Transitions are stored in a single table, indexed by the state's base plus the input byte.
    """

    def __init__(self, pieces: Sequence[str]):
        single_bytes = {bytes([byte]) for byte in range(256)}
        self.pieces = sorted(single_bytes | {piece.encode() for piece in pieces})
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        states = {prefix: state_id for state_id, prefix in enumerate(prefixes)}
        self._piece_of_state = np.full(len(prefixes), -1, dtype=np.int32)
        self._piece_of_state[[states[piece] for piece in self.pieces]] = range(
            len(self.pieces)
        )

        edges = sorted(
            (states[prefix[:-1]], prefix[-1], states[prefix]) for prefix in prefixes[1:]
        )
        parents, labels, children = np.array(edges).T
        gaps = np.where(np.diff(parents) == 0, np.diff(labels), 1)
        slots = 256 + lengths_to_offsets(gaps)
        self._bases = np.zeros(len(prefixes), dtype=np.int32)
        self._bases[parents] = slots - labels
        self._parents, self._children = np.full(
            (2, slots[-1] + 256), -1, dtype=np.int32
        )
        self._parents[slots], self._children[slots] = parents, children

        self._side_by_side = np.zeros((256, 256), dtype=bool)
        for first, second in {prefix[-2:] for prefix in prefixes if len(prefix) > 1}:
            self._side_by_side[first, second] = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load a SentencePiece model's regular pieces, mapping the word-start marker to a space."""
        model = SentencePieceProcessor(model_file=path)
        reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
        ids = [
            id_
            for id_ in range(len(model))
            if not any(check(id_) for check in reserved_checks)
        ]
        return cls([model.id_to_piece(id_).replace("▁", " ") for id_ in ids])

    def lattices(self, words: pa.Array) -> Iterator[tuple["Lattice", np.ndarray]]:
        """Split words into chunks and yield small lattices along with each chunk's word index.

        Words are split only between bytes that are never adjacent in a piece. This preserves all
        segmentations, so a word's probability is the product of its chunks' probabilities, even
        for an entire text with no spaces.
        """
        data, offsets = utf8_bytes(words)
        is_split = np.ones(len(data) + 1, dtype=bool)
        is_split[1:-1] = ~self._side_by_side[data[:-1], data[1:]]
        is_split[offsets] = True
        chunk_offsets = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        )
        word_indices = run_ids(chunk_offsets.searchsorted(offsets))
        batch_offsets = run_offsets(chunk_offsets[:-1] // LATTICE_BYTES)
        for start, end in zip(batch_offsets, batch_offsets[1:]):
            yield Lattice(self, chunks[start:end]), word_indices[start:end]

    def occurrences(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the last byte index, length and ID of every piece in the words at `offsets`."""
        has_next = np.ones(len(data), dtype=bool)
        has_next[offsets[1:] - 1] = False
        matches = []
        positions = np.arange(len(data))
        states = self._children.take(self._bases[0] + data)
        while len(positions):
            piece_ids = self._piece_of_state.take(states)
            terminal = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (
                    positions[terminal],
                    np.full(len(terminal), len(matches) + 1),
                    piece_ids[terminal],
                )
            )
            slots = self._bases.take(states) + data.take(positions + 1, mode="clip")
            active = np.flatnonzero(
                (self._parents.take(slots) == states) & has_next[positions]
            )
            positions = positions[active] + 1
            states = self._children.take(slots[active])
        return [np.concatenate(column) for column in zip(*matches)]


class Lattice:
    """A segmentation lattice for a batch of non-empty words, processed one byte position at a time.

    Row `n` has one node per word of at least `n` bytes, longest word first. Each arc represents a
    piece and points to its word's node in the row where the piece ends. Arcs are sorted by that row.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = utf8_bytes(words)
        word_lengths = np.diff(offsets)
        self._longest_first = np.argsort(-word_lengths, kind="stable")
        self._place_of_word = np.argsort(self._longest_first)
        self._widths = np.bincount(word_lengths)[::-1].cumsum()[::-1]
        self._rows = lengths_to_offsets(self._widths)
        self._last_nodes = self._rows[word_lengths] + self._place_of_word

        ends, piece_lengths, piece_ids = vocabulary.occurrences(data, offsets)
        rows = concat_ranges(np.ones_like(word_lengths), word_lengths)[ends]
        order = np.argsort(
            rows.astype(np.min_scalar_type(word_lengths.max())), kind="stable"
        )
        self._places = np.repeat(self._place_of_word, word_lengths)[ends[order]]
        self._sources = self._rows[(rows - piece_lengths)[order]] + self._places
        self._pieces = piece_ids[order].astype(np.intp)
        self._reach = piece_lengths.max()
        self._first_arcs = lengths_to_offsets(np.bincount(rows))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under a unigram model, marginalized over segmentations."""
        return self._forward(np.exp(log_probabilities, dtype=np.float64)[self._pieces])

    def add_expected_uses(
        self,
        expected_counts: np.ndarray,
        log_probabilities: np.ndarray,
        model_ids: np.ndarray,
        word_counts: np.ndarray,
    ) -> None:
        """Accumulate expected piece counts under each word's model, weighted by `word_counts`.

        `expected_counts` and `log_probabilities` have one row per model and one column per piece.
        """
        flat_indices = (model_ids[self._longest_first] * expected_counts.shape[1])[
            self._places
        ] + self._pieces
        arc_counts = np.empty(len(flat_indices))
        self._forward(np.exp(log_probabilities.reshape(-1)[flat_indices]), arc_counts)
        node_counts = np.zeros(self._rows[-1])
        node_counts[self._last_nodes] = word_counts
        for row in range(len(self._widths) - 1, 0, -1):
            arcs = self._arcs(row)
            arc_counts[arcs] *= node_counts[self._nodes(row)][self._places[arcs]]
            node_counts[self._sources[arcs]] += arc_counts[arcs]
        np.add.at(expected_counts.reshape(-1), flat_indices, arc_counts)

    def _forward(
        self, weights: np.ndarray, arc_fractions: np.ndarray | None = None
    ) -> np.ndarray:
        """Run the forward pass and return each word's log-likelihood.

        If given, `arc_fractions` is filled with each arc's fraction of its target node's total.
        """
        alpha = np.ones(self._rows[-1])
        log_scales = np.zeros(self._widths[0])
        for row in range(1, len(self._widths)):
            arcs = self._arcs(row)
            incoming = alpha[self._sources[arcs]] * weights[arcs]
            targets = self._places[arcs]
            alpha[self._nodes(row)] = node_totals = np.bincount(targets, incoming)
            if arc_fractions is not None:
                arc_fractions[arcs] = incoming / node_totals[targets]
            if row % _RESCALE_BYTES == 0:
                active_row_offsets = self._rows[max(row + 1 - self._reach, 0) : row + 1]
                alpha[
                    active_row_offsets[:, None] + np.arange(len(node_totals))
                ] /= node_totals
                log_scales[: len(node_totals)] += np.log(node_totals)
        return np.log(alpha[self._last_nodes]) + log_scales[self._place_of_word]

    def _nodes(self, row: int) -> slice:
        return slice(self._rows[row], self._rows[row + 1])

    def _arcs(self, row: int) -> slice:
        return slice(self._first_arcs[row], self._first_arcs[row + 1])
