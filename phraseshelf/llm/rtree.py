"""An R-tree over count vectors for set similarity search (based on Zhang et al., 2020).

Tokens are hashed into groups, and each set is represented by its vector of per-group counts. The
overlap of two sets is at most the sum of their element-wise minima. The upper corner of a node's
bounding box gives the same bound for all sets below it, so a search can prune whole subtrees
without false negatives.
"""

from typing import NamedTuple

import numpy as np

from phraseshelf.llm.texts import concat_ranges

FANOUT = 16


def meets_jaccard_threshold(overlap, size, other_size, threshold_pct: int):
    """Return whether Jaccard similarity meets the threshold. Accepts integers, arrays or columns."""
    return (100 + threshold_pct) * overlap >= threshold_pct * (size + other_size)


class _BoundingBoxes(NamedTuple):
    """Upper corners and set size ranges of the bounding boxes at one tree level."""

    upper: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


class CountTree:
    """A bulk-loaded R-tree in which the children of node `i` start at index `i * FANOUT`."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._order = _bulk_load_order(
            np.column_stack([sizes, points]), np.arange(len(points))
        )
        self._levels = [
            _BoundingBoxes(points[self._order], sizes[self._order], sizes[self._order])
        ]
        while len((children := self._levels[0]).upper) > FANOUT:
            child_starts = np.arange(0, len(children.upper), FANOUT)
            parents = _BoundingBoxes(
                np.maximum.reduceat(children.upper, child_starts),
                np.minimum.reduceat(children.smallest, child_starts),
                np.maximum.reduceat(children.largest, child_starts),
            )
            self._levels.insert(0, parents)

    def search(self, point: np.ndarray, size: int, threshold_pct: int) -> np.ndarray:
        """Return the indices of sets that may meet the threshold, highest similarity bound first."""
        nodes = np.zeros(1, dtype=np.int64)
        for boxes in self._levels:
            child_starts = nodes * FANOUT
            nodes = concat_ranges(
                child_starts, np.minimum(FANOUT, len(boxes.upper) - child_starts)
            )
            overlap = np.minimum(boxes.upper[nodes], point).sum(axis=1, dtype=np.int64)
            overlap = np.minimum(overlap, boxes.largest[nodes])
            min_sizes = boxes.smallest[nodes]
            is_candidate = meets_jaccard_threshold(
                overlap, size, min_sizes, threshold_pct
            )
            nodes = nodes[is_candidate]
            scores = (overlap / (size + min_sizes))[is_candidate]
        return self._order[nodes[np.argsort(-scores)]]


def _bulk_load_order(coordinates: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points by recursively splitting along the widest axis, always at a subtree boundary."""
    if len(indices) <= FANOUT:
        return indices
    points = coordinates[indices]
    indices = indices[
        np.argsort(points[:, np.ptp(points, axis=0).argmax()], kind="stable")
    ]
    split_index = 2 ** ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _bulk_load_order(coordinates, part)
            for part in np.split(indices, [split_index])
        ]
    )
