"""Connected components of a graph of any size and shape.

The first iteration assigns each list of linked nodes its minimum as the root. Nodes with multiple
candidate roots create edges between them, forming a much smaller graph for the next iteration.
After that, each task contracts its edges to one root per local component. Roots are chosen by a
hash reseeded on every iteration, so even a long chain takes a logarithmic number of iterations
(Bögeholz et al., "In-database connected component analysis", 2020).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraseshelf.operators.batches import Batches, map_partitions
from phraseshelf.operators.joins import lookup_join
from phraseshelf.scratch import materialize

# Each task contracts its edges in chunks of roughly this size to bound memory usage.
EDGES_PER_PORTION = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Label string or numeric nodes by component. Each `nodes` array connects all its elements.

    Returns `node`, `component` (the minimum node in its component) and `component_size`.
    """
    rooted = links.withColumn("root", F.array_min("nodes"))
    candidate_roots = rooted.select(F.explode("nodes").alias("node"), "root").distinct()
    levels = []
    while True:
        roots, root_edges = _resolve_roots(materialize(candidate_roots))
        levels.append(roots)
        if root_edges is None:
            break
        candidate_roots = _contract_edges(root_edges, seed=len(levels))
    labels = _compose_root_mappings(levels)
    components = labels.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(labels, components, "root").drop("root")


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find over the edges; `roots` maps each index to the minimum of its component."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _resolve_roots(candidate_roots: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return each node's minimum root, and the edges from it to the node's other roots, if any."""
    has_multiple_roots = (F.min("root") < F.max("root")).alias("contested")
    resolved = materialize(
        candidate_roots.groupBy("node").agg(
            F.min("root").alias("root"), has_multiple_roots
        )
    )
    roots = resolved.drop("contested")
    conflicts = resolved.filter("contested")
    if conflicts.isEmpty():
        return roots, None
    root_pairs = lookup_join(
        candidate_roots.withColumnRenamed("root", "rival"), conflicts, "node"
    )
    root_edges = (
        root_pairs.filter(F.col("root") != F.col("rival"))
        .select("root", "rival")
        .distinct()
    )
    return roots, root_edges.toDF("node", "neighbor")


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    forward = F.struct("node", "neighbor")
    backward = F.struct(
        F.col("neighbor").alias("node"), F.col("node").alias("neighbor")
    )
    symmetric_edges = edges.select(
        F.inline(F.array_distinct(F.array(forward, backward)))
    )
    # Rebalancing co-locates each node's edges but splits skewed, high-degree nodes across tasks.
    rebalanced = symmetric_edges.hint("rebalance", "node").sortWithinPartitions("node")
    prioritized = rebalanced.withColumn("priority", F.xxhash64("neighbor", F.lit(seed)))
    prioritized = prioritized.withColumn(
        "own_priority", F.xxhash64("node", F.lit(seed))
    )
    node_type = edges.schema["node"].dataType.simpleString()
    return map_partitions(
        prioritized, _contract_partition, f"node {node_type}, root {node_type}"
    )


def _compose_root_mappings(levels: list[DataFrame]) -> DataFrame:
    """Resolve each node's final root by composing the per-iteration mappings, last to first."""
    labels = levels[-1]
    for level in reversed(levels[:-1]):
        joined = lookup_join(level, labels.toDF("root", "later_root"), "root", "left")
        labels = materialize(
            joined.select("node", F.coalesce("later_root", "root").alias("root"))
        )
    return labels


def _contract_partition(batches: Batches) -> Batches:
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(batch)
        edge_count += len(batch)
        if edge_count >= EDGES_PER_PORTION:
            yield _find_local_roots(pa.concat_batches(chunk))
            chunk, edge_count = [], 0
    if edge_count:
        yield _find_local_roots(pa.concat_batches(chunk))


def _find_local_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the node with the lowest priority value in its local component."""
    endpoints = pa.concat_arrays([edges["node"], edges["neighbor"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priority[codes] = np.concatenate([edges["own_priority"], edges["priority"]])
    order = np.argsort(priority, kind="stable")
    left, right = np.argsort(order)[codes].reshape(2, -1)
    roots = union_components(np.arange(len(order)), left, right)
    nodes = endpoints.dictionary.take(order)
    return pa.record_batch({"node": nodes, "root": nodes.take(roots)})
