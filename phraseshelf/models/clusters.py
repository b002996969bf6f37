"""Deterministic k-means clustering of phrase curves.

MLlib's k-means samples initial centres by row position, so its results depend on partitioning. This
implementation samples by hash and aggregates in fixed-point integers, making the sums independent
of row order. Initialization follows k-means|| (Bahmani et al., 2012): a few rounds sample
candidates, favouring curves far from the existing candidates, and the resulting groups are then
clustered.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraseshelf.operators.batches import map_batches, to_list_array, to_matrix

SAMPLING_ROUNDS = 3
CANDIDATES_PER_CLUSTER = 16
NUM_INITS = 8
SEED = 1
# Clustering has converged once at most this fraction of the curves would be reassigned.
TOLERANCE = 0.01

_FIXED_POINT_SCALE = 2**40
# Curves whose squared distance is below this are treated as duplicates.
_DUPLICATE_TOLERANCE = 1e-12
# Every iteration reduces the sum of squared errors (SSE), so reaching this limit indicates a bug.
_MAX_ITERATIONS = 1000


class _ClusterStats(NamedTuple):
    """Per-cluster means and sizes, and the fraction of curves that were reassigned."""

    means: np.ndarray
    sizes: np.ndarray
    moved_share: float


def cluster_curves(curves: DataFrame, count: int) -> DataFrame:
    """Assign each phrase a `cluster_id` and the `distance` from its curve to the cluster mean.

    Clusters are numbered chronologically by usage-weighted mean decade, with 0 the earliest.
    """
    centres = means = np.empty((0, 0))
    if not curves.isEmpty():
        centres, means = _run_until_converged(curves, _starting_centres(curves, count))
    assign_batch = partial(_assign_clusters, centres=centres, means=means)
    return map_batches(
        curves, assign_batch, "phrase STRING, cluster_id INT, distance DOUBLE"
    )


def _run_until_converged(
    curves: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the final centres and the means of their assigned curves."""
    stats = _compute_cluster_stats(curves, centres, centres)
    for iteration in range(_MAX_ITERATIONS):
        if stats.sizes.all():
            means = stats.means
            stats = _compute_cluster_stats(curves, stats.means, centres)
            if stats.moved_share <= TOLERANCE:
                return centres, means
            centres = means
        else:
            nonempty = stats.means[stats.sizes > 0]
            centres = _sample_distant_curves(
                curves,
                nonempty,
                len(centres) - len(nonempty),
                seed=SAMPLING_ROUNDS + iteration,
            )
            stats = _compute_cluster_stats(curves, centres, centres)
    raise RuntimeError(f"The clusters have not settled after {_MAX_ITERATIONS} passes.")


def _starting_centres(curves: DataFrame, count: int) -> np.ndarray:
    """Return initial centres from the best of several k-means runs on the candidate groups.

    Each group is represented by its mean, weighted by its size. The SSE over these means differs
    from the SSE over all curves by a constant, so runs are effectively compared on the full dataset.
    """
    candidates = None
    for seed in range(SAMPLING_ROUNDS):
        candidates = _sample_distant_curves(
            curves, candidates, CANDIDATES_PER_CLUSTER * count, seed
        )
    means, sizes, _ = _compute_cluster_stats(curves, candidates, candidates)
    points = means[sizes > 0]
    weights = sizes[sizes > 0]
    rng = np.random.default_rng(SEED)
    trials = [_cluster_points(points, weights, count, rng) for _ in range(NUM_INITS)]
    return min(
        trials, key=lambda centres: weights @ _squared_distances(points, centres)
    )


def _sample_distant_curves(
    curves: DataFrame, centres: np.ndarray | None, count: int, seed: int
) -> np.ndarray:
    """Extend `centres` with up to `count` curves, sampled in proportion to squared distance."""

    def sample_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        points = to_matrix(batch["curve"])
        weights = (
            np.ones(len(points))
            if centres is None
            else _squared_distances(points, centres)
        )
        eligible = np.flatnonzero(weights > _DUPLICATE_TOLERANCE)
        sort_keys = batch["course"].to_numpy()[eligible] / weights[eligible]
        selected = np.argsort(sort_keys)[:count]
        return pa.record_batch(
            {
                "time": sort_keys[selected],
                "curve": batch["curve"].take(eligible[selected]),
            }
        )

    exponential_variate = -F.ln(
        (F.shiftrightunsigned(F.xxhash64("phrase", F.lit(seed)), 12) + 1) / 2.0**52
    )
    with_variates = curves.withColumn("course", exponential_variate)
    samples = map_batches(
        with_variates, sample_batch, "time DOUBLE, curve ARRAY<DOUBLE>"
    )
    candidates = [] if centres is None else list(centres)
    for row in samples.orderBy("time").take(count):
        if (
            not candidates
            or ((np.array(candidates) - row.curve) ** 2).sum(axis=1).min()
            > _DUPLICATE_TOLERANCE
        ):
            candidates.append(row.curve)
    return np.array(candidates)


def _cluster_points(
    points: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    centres = rng.choice(points, 1, p=weights / weights.sum())
    while len(centres) < min(count, len(points)):
        costs = weights * _squared_distances(points, centres)
        centres = np.vstack([centres, rng.choice(points, p=costs / costs.sum())])
    best_sse = np.inf
    while (sse := weights @ _squared_distances(points, centres)) < best_sse:
        best_sse = sse
        labels = _nearest_centroid(points, centres)
        for cluster_id in np.unique(labels):
            centres[cluster_id] = np.average(
                points, axis=0, weights=weights * (labels == cluster_id)
            )
    return centres


def _compute_cluster_stats(
    curves: DataFrame, centres: np.ndarray, earlier: np.ndarray
) -> _ClusterStats:
    """Compute cluster statistics in one pass, counting reassignments from the `earlier` centres."""
    schema = "number BIGINT, members BIGINT, moved BIGINT, sums ARRAY<BIGINT>"
    partial_sums = map_batches(
        curves, partial(_partial_cluster_sums, centres=centres, earlier=earlier), schema
    )
    sum_exprs = (
        f"sum(CAST(sums[{dim}] AS DECIMAL(28)))" for dim in range(centres.shape[1])
    )
    totals = partial_sums.groupBy("number").agg(
        F.sum("members").alias("members"),
        F.sum("moved").alias("moved"),
        *map(F.expr, sum_exprs),
    )
    clusters = totals.collect()
    means = centres.copy()
    sizes = np.zeros(len(centres))
    for cluster_id, size, _, *coordinate_sums in clusters:
        means[cluster_id] = [
            int(total) / (size * _FIXED_POINT_SCALE) for total in coordinate_sums
        ]
        sizes[cluster_id] = size
    return _ClusterStats(means, sizes, sum(row.moved for row in clusters) / sizes.sum())


def _partial_cluster_sums(
    batch: pa.RecordBatch, centres: np.ndarray, earlier: np.ndarray
) -> pa.RecordBatch:
    points = to_matrix(batch["curve"])
    labels = _nearest_centroid(points, centres)
    quantized = np.rint(points * _FIXED_POINT_SCALE).astype(np.int64)
    cluster_ids, sizes = np.unique(labels, return_counts=True)
    moved = np.bincount(
        labels[labels != _nearest_centroid(points, earlier)], minlength=len(centres)
    )
    sums = np.array(
        [quantized[labels == cluster_id].sum(axis=0) for cluster_id in cluster_ids]
    )
    return pa.record_batch(
        {
            "number": cluster_ids,
            "members": sizes,
            "moved": moved[cluster_ids],
            "sums": to_list_array(sums),
        }
    )


def _assign_clusters(
    batch: pa.RecordBatch, centres: np.ndarray, means: np.ndarray
) -> pa.RecordBatch:
    points = to_matrix(batch["curve"])
    labels = _nearest_centroid(points, centres)
    mean_decades = means @ np.arange(means.shape[1]) / means.sum(axis=1)
    cluster_ids = mean_decades.argsort().argsort().astype(np.int32)[labels]
    distances = np.linalg.norm(points - means[labels], axis=1).round(10)
    return pa.record_batch(
        {"phrase": batch["phrase"], "cluster_id": cluster_ids, "distance": distances}
    )


def _nearest_centroid(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points - centres[_nearest_centroid(points, centres)]) ** 2).sum(axis=1)
