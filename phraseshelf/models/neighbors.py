"""Approximate nearest neighbor search over curves in near-linear time.

Pivot curves partition the space into cells. Each curve is assigned to the cells of its two nearest
pivots so that neighbors across a cell boundary can still be found. Oversized cells are split
recursively using their own pivots. The search within a cell is exact.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraseshelf.operators.batches import BATCH_ROWS, apply_to_groups, to_matrix
from phraseshelf.operators.joins import lookup_join
from phraseshelf.operators.placement import repartition_by_key
from phraseshelf.operators.ranking import top_n_per_group
from phraseshelf.scratch import materialize

CURVES_PER_PIVOT = 256
# Maximum number of child cells per split; children that are still oversized are split again.
FANOUT = 1000
CELLS_PER_CURVE = 2
# Maximum leaf cell size, and roughly the number of curves a task assigns to pivots at a time.
BLOCK_SIZE = 4096
# Curves that are equal at this precision are treated as duplicates.
_PRECISION = 1e-9


def find_nearest_neighbors(curves: DataFrame, count: int) -> DataFrame:
    """Return `count` approximate nearest neighbors for each phrase, with exact distances.

    Only `count + 1` representatives of each group of duplicate curves are searched. The remaining
    duplicates take their neighbors from those representatives.
    """
    dedup_key = F.transform("curve", lambda x: F.rint(x / _PRECISION))
    keyed_curves = curves.withColumn("shape", dedup_key)
    representatives = materialize(
        top_n_per_group(keyed_curves, ["shape"], ["phrase"], count + 1)
    )
    cutoffs = representatives.filter(F.col("place") > count).selectExpr(
        "shape", "phrase AS last_delegate"
    )
    duplicates = lookup_join(keyed_curves, cutoffs, "shape").filter(
        "phrase > last_delegate"
    )
    top_representatives = representatives.filter(F.col("place") <= count)
    candidates = top_representatives.selectExpr("shape", "place", "phrase AS neighbor")
    duplicate_neighbors = lookup_join(duplicates, candidates, "shape").withColumn(
        "distance", F.lit(0.0)
    )
    neighbors = _search(representatives.select("phrase", "curve"), count)
    return neighbors.union(duplicate_neighbors.select(neighbors.columns))


def _search(curves: DataFrame, count: int) -> DataFrame:
    # Add fallback candidates to every cell so that small cells still yield enough neighbors.
    standby = curves.orderBy(F.xxhash64("phrase"), "phrase").limit(count + 1).toArrow()
    search = partial(_search_cell, standby=standby, count=count)
    # Splitting cannot separate duplicate curves, so a cell must fit a few groups of representatives.
    cells = reduce(
        DataFrame.union, _iter_leaf_cells(curves, max(BLOCK_SIZE, 4 * (count + 1)))
    )
    schema = "phrase STRING, neighbor STRING, distance DOUBLE"
    candidates = apply_to_groups(
        repartition_by_key(cells, "cell"), ["cell"], search, schema
    )
    sorted_candidates = F.sort_array(F.collect_set(F.struct("distance", "neighbor")))
    by_phrase = candidates.repartition("phrase").groupBy("phrase")
    nearest = by_phrase.agg(F.slice(sorted_candidates, 1, count).alias("closest"))
    return nearest.select(
        "phrase", F.posexplode("closest").alias("index", "offer")
    ).select(
        "phrase",
        (F.col("index") + 1).alias("place"),
        "offer.neighbor",
        "offer.distance",
    )


def _iter_leaf_cells(curves: DataFrame, limit: int) -> Iterator[DataFrame]:
    """Yield the members of the leaf cells at each level, splitting cells larger than `limit`."""
    members = curves.withColumn("cell", F.lit(0).cast("bigint"))
    while True:
        sizes = members.groupBy("cell").agg(F.count("*").alias("size"))
        oversized = materialize(sizes.filter(F.col("size") > limit))
        yield lookup_join(members, oversized, "cell", "left_anti")
        if oversized.isEmpty():
            return
        members = materialize(
            _split_cells(lookup_join(members, oversized, "cell"), limit)
        )


def _split_cells(members: DataFrame, limit: int) -> DataFrame:
    """Split cells by hashing members into buckets and replicating the cell's pivots to each one."""
    size = F.col("size")
    row_hash = F.xxhash64("phrase", "cell")
    num_buckets = F.ceil(size / limit)
    sampled = top_n_per_group(members, ["cell"], [row_hash], FANOUT)
    pivots = sampled.filter(F.col("place") <= size / min(CURVES_PER_PIVOT, limit / 8))
    replicated_pivots = pivots.withColumn(
        "portion", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    bucketed = members.withColumn("portion", F.pmod(row_hash, num_buckets))
    combined = bucketed.unionByName(replicated_pivots, allowMissingColumns=True).drop(
        "size"
    )
    schema = "phrase STRING, curve ARRAY<DOUBLE>, cell BIGINT, pivot BIGINT"
    assigned = apply_to_groups(
        repartition_by_key(combined, "cell", "portion"),
        ["cell", "portion"],
        _place,
        schema,
    )
    return assigned.select("phrase", "curve", F.xxhash64("cell", "pivot").alias("cell"))


def _place(portion: pa.Table) -> pa.Table:
    """Emit each member once per nearest pivot. Pivots are the rows with a non-null `place`."""
    members = portion.filter(pc.field("place").is_null()).select(
        ["phrase", "curve", "cell"]
    )
    if not len(members):
        return members.append_column("pivot", pa.array([], pa.int64()))
    pivots = np.unique(
        _curve_matrix(portion.filter(pc.field("place").is_valid())), axis=0
    )
    # With only two pivots, assigning members to both would not reduce the cell size.
    nearest = _knn_indices(
        _curve_matrix(members), pivots, min(CELLS_PER_CURVE, (len(pivots) + 1) // 2)
    )
    row_idx = np.repeat(np.arange(len(members)), nearest.shape[1])
    return members.take(row_idx).append_column("pivot", pa.array(nearest.ravel()))


def _search_cell(cell: pa.Table, standby: pa.Table, count: int) -> pa.Table:
    members = cell.select(["phrase", "curve"]).cast(standby.schema).sort_by("phrase")
    not_in_cell = pc.invert(
        pc.is_in(standby["phrase"], members["phrase"].combine_chunks())
    )
    candidates = pa.concat_tables([members, standby.filter(not_in_cell)])
    points = _curve_matrix(candidates)
    neighbor_idx = _knn_indices(
        points[: len(members)], points, min(count, len(candidates) - 1), skip_self=True
    )
    row_idx = np.repeat(np.arange(len(members)), neighbor_idx.shape[1])
    neighbor_idx = neighbor_idx.ravel()
    distances = np.linalg.norm(points[row_idx] - points[neighbor_idx], axis=1)
    phrases = candidates["phrase"].take(row_idx)
    neighbors = candidates["phrase"].take(neighbor_idx)
    return pa.table({"phrase": phrases, "neighbor": neighbors, "distance": distances})


def _knn_indices(
    points: np.ndarray, candidates: np.ndarray, count: int, *, skip_self: bool = False
) -> np.ndarray:
    """Return the indices of each point's `count` nearest `candidates`, optionally excluding itself."""
    # Subtract the mean to preserve floating-point precision when all curves are nearly equal.
    mean = candidates.mean(axis=0)
    points = points - mean
    candidates = candidates - mean
    indices = np.empty((len(points), count), dtype=np.int64)
    for start in range(0, len(points), BATCH_ROWS):
        scores = points[start : start + BATCH_ROWS] @ candidates.T
        scores -= (candidates**2).sum(axis=1) / 2
        row_idx = np.arange(len(scores))
        if skip_self:
            scores[row_idx, start + row_idx] = -np.inf
        for rank in range(count):
            indices[start + row_idx, rank] = nearest = scores.argmax(axis=1)
            scores[row_idx, nearest] = -np.inf
    return indices


def _curve_matrix(table: pa.Table) -> np.ndarray:
    return to_matrix(table["curve"].combine_chunks())
