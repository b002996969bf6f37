"""Near-duplicate vector detection using a forest of random-projection spill trees.

Each node splits its vectors along a random direction, and vectors near the boundary go to both
children. Spark builds the upper levels until a node fits in one task; the task builds the remaining
levels and compares the vectors within each leaf. Verified edges are merged immediately, so a task
emits only a spanning forest. The number of trees is derived from their depth so that a pair at the
similarity threshold is found with the target recall; more similar pairs have higher recall. Every
tree shuffles all vectors, so large tables build a few trees per round and materialize their edges
before starting the next round.

Dense clusters get the same recall. A task stops splitting them once it has separated as many close
pairs as it would for uniformly distributed vectors, and extra trees are added if the upper levels
alone exceed that budget.

Each vector's degree is then computed exactly within its connected component.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.llm.texts import combine_hashes
from phraseshelf.llm.tiles import replicate_to_tiles, map_tiles, assign_diagonal_tiles
from phraseshelf.operators.batches import map_batches, to_matrix
from phraseshelf.operators.components import connected_components, union_components
from phraseshelf.operators.joins import broadcast_if_few_rows, lookup_join
from phraseshelf.scratch import materialize

VECTORS_PER_LEAF = 256
VECTORS_PER_TASK = 8192
# Vector budget across all trees built in one round. Does not affect the results.
VECTORS_PER_ROUND = 50_000_000
# Spill margin on each side of a split, as a fraction of the distance of a pair at the threshold.
SPILL_FACTOR = 0.25
# More than this fraction on one side of a split indicates a dense cluster no hyperplane can divide.
_DENSE_NODE_RATIO = 0.85
# Up to this many vectors, pairwise comparison is cheaper than computing a centroid.
_SMALL_VECTOR_COUNT = 16


def find_similar_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.999,
    seed: int = 0,
    task_vectors: int = VECTORS_PER_TASK,
    wave_vectors: int = VECTORS_PER_ROUND,
) -> DataFrame:
    """Link rows whose `embedding` cosine similarity is at least `threshold`, in double precision.

    Returns one row per `vec_id` with `n_links`, `component_id` (the minimum id in its connected
    component) and `kept`, which flags that minimum id. Pairs below the threshold are never linked.

    Vectors that are null, empty or zero, or contain a null, infinite or NaN element, have no links.
    Vectors of different dimensions are never linked. Identical vectors with different ids are.
    Duplicate ids collapse to one row, using the minimum vector; null ids collapse to one unlinked
    row, which is kept. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("member"), "embedding")
    valid_vector = F.when(
        F.col("member").isNotNull() & _is_valid_vector("embedding"), F.col("embedding")
    )
    deduplicated = materialize(
        rows.groupBy("member").agg(F.min(valid_vector).alias("vector"))
    )
    vectors = deduplicated.filter(F.col("vector").isNotNull())
    num_vectors = vectors.count()
    trees_per_round = max(1, wave_vectors // max(num_vectors, 1))
    edge_dfs, cell_count_dfs = [], []

    def build_trees(tree_ids: range) -> None:
        for start in range(0, len(tree_ids), trees_per_round):
            root_nodes = _assign_root_cells(
                vectors, list(tree_ids[start : start + trees_per_round]), seed
            )
            round_edges, terminal_cells = _build_forest_edges(
                root_nodes, num_vectors, threshold, task_vectors
            )
            edge_dfs.append(materialize(round_edges))
            cell_count_dfs.extend(terminal_cells)

    num_trees = estimate_num_trees(num_vectors, threshold, recall)
    build_trees(range(1, num_trees + 1))
    deep_cells = reduce(DataFrame.union, cell_count_dfs).filter(
        F.col("depth") > _uniform_tree_depth(num_vectors, threshold)
    )
    depth = deep_cells.agg(
        F.sum(F.col("depth") * F.col("count")) / F.sum("count")
    ).first()[0]
    build_trees(
        range(
            num_trees + 1,
            estimate_num_trees(num_vectors, threshold, recall, depth or 0) + 1,
        )
    )
    edges = reduce(DataFrame.union, edge_dfs)
    components = connected_components(
        edges.select(F.array("member", "root").alias("nodes"))
    )
    labels = components.select(
        F.col("node").alias("member"), F.col("component").alias("cell")
    )
    linked_vectors = materialize(vectors.join(labels, "member"))
    degrees = _compute_degrees(linked_vectors, threshold, task_vectors)
    component = F.coalesce("cell", "member")
    return deduplicated.join(degrees, "member", "left").select(
        F.col("member").alias("vec_id"),
        F.ifnull("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("member")).alias("kept"),
    )


def estimate_num_trees(
    num_vectors: int, threshold: float, recall: float, depth: float = 0
) -> int:
    """Estimate the trees needed for a pair at the threshold to share a leaf with probability `recall`.

    Uses the expected depth for uniformly distributed vectors, or the observed `depth` if greater.
    """
    same_leaf_prob = (1 - _separation_probability(threshold)) ** max(
        depth, _uniform_tree_depth(num_vectors, threshold)
    )
    return math.ceil(math.log1p(-recall) / math.log1p(-same_leaf_prob))


def _separation_probability(threshold: float) -> float:
    """Return the probability that a split of uniform vectors separates a pair at the threshold.

    Projected onto a random direction, unit vectors are roughly standard normal, and the gap between
    the pair is normal with their distance as its standard deviation. The pair is separated if that
    gap spans the entire spill zone.
    """
    spill_width = 2 * SPILL_FACTOR
    peak_density = 1 / math.sqrt(2 * math.pi)
    expected_excess = (
        peak_density * math.exp(-(spill_width**2) / 2)
        - spill_width * math.erfc(spill_width / math.sqrt(2)) / 2
    )
    return math.acos(threshold) / math.pi * expected_excess / peak_density


def _uniform_spill_fraction(threshold: float) -> float:
    """Return the fraction of uniformly distributed vectors that a split sends to both children."""
    return math.erf(SPILL_FACTOR * _cosine_to_euclidean(threshold) / math.sqrt(2))


def _uniform_tree_depth(num_vectors: int, threshold: float) -> int:
    child_fraction = (1 + _uniform_spill_fraction(threshold)) / 2
    return max(
        1, math.ceil(math.log(VECTORS_PER_LEAF / max(num_vectors, 1), child_fraction))
    )


def _assign_root_cells(vectors: DataFrame, tree_ids: list[int], seed: int) -> DataFrame:
    """Assign each vector to a root `cell` in every tree, with a separate root per dimensionality."""
    root = F.xxhash64("tree", F.size("vector"), F.lit(seed)).alias("cell")
    return vectors.withColumn("tree", F.explode(F.lit(tree_ids))).select(
        root, "member", "vector"
    )


def _build_forest_edges(
    nodes: DataFrame, size: int, threshold: float, capacity: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split nodes until each fits in a task or is a dense cluster, and return similarity edges.

    Also returns the `depth` and `count` of the cells where splitting stopped.
    """
    tile_dfs, edge_dfs, terminal_cells = [], [], []
    nodes = nodes.withColumns(
        {"before": F.lit(size).cast("long"), "depth": F.lit(0).cast("long")}
    )
    is_dense = F.col("count") > _DENSE_NODE_RATIO * F.col("before")
    while True:
        levels = F.greatest(F.ceil(F.log2(2 * F.col("before") / capacity)), F.lit(0))
        parents = nodes.withColumns(
            {"levels": levels, "depth": F.col("depth") + levels}
        )
        descendants = map_batches(
            parents, lambda batch: _descend(batch, threshold), nodes.schema
        )
        # Spark cannot prune columns returned from Python, and the counts do not need the vectors.
        group_keys = ["cell", "before", "depth"]
        cells = map_batches(
            parents,
            lambda batch: _descend(batch, threshold).select(group_keys),
            nodes.select(group_keys).schema,
        )
        cell_counts = materialize(cells.groupBy(group_keys).count())
        terminal_cells.append(
            cell_counts.filter((F.col("count") <= capacity) | is_dense)
        )
        oversized_cells = materialize(
            cell_counts.filter(F.col("count") > capacity).select("cell", "count")
        )
        if oversized_cells.isEmpty():
            tile_dfs.append(assign_diagonal_tiles(descendants.drop("before"), F.lit(0)))
            break
        with_counts = descendants.join(
            broadcast_if_few_rows(oversized_cells), "cell", "left"
        )
        tile_dfs.append(
            assign_diagonal_tiles(
                with_counts.filter(F.isnull("count")).drop("before", "count"), F.lit(0)
            )
        )
        remaining = materialize(with_counts.filter(F.isnotnull("count")))
        dense_members = materialize(
            _mark_near_anchor(
                remaining.filter(is_dense).drop("before", "count"), threshold
            )
        )
        edge_dfs.append(
            dense_members.filter("settled").select(
                "member", F.col("anchor").alias("root")
            )
        )
        tile_dfs.append(
            replicate_to_tiles(dense_members.drop("anchor"), F.lit(1), capacity // 2)
        )
        nodes = (
            remaining.filter(~is_dense)
            .drop("before")
            .withColumnRenamed("count", "before")
        )
    schema = "member BIGINT, root BIGINT"
    depth = _uniform_tree_depth(size, threshold)
    for tile_df in tile_dfs:
        edge_dfs.append(
            map_tiles(
                tile_df, lambda tile: _find_tile_edges(tile, threshold, depth), schema
            )
        )
    return reduce(DataFrame.union, edge_dfs), terminal_cells


def _descend(batch: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Route each vector down the tree by its `levels`, using hyperplanes through the origin."""
    widths = batch["vector"].value_lengths().to_numpy()
    routed_batches = []
    for width in np.unique(widths):
        sub_batch = batch.filter(widths == width)
        unit_vectors = _l2_normalize(sub_batch["vector"])
        levels = sub_batch["levels"].to_numpy()
        rows = np.arange(len(sub_batch))
        cells = sub_batch["cell"].to_numpy().view(np.uint64)
        for level in range(levels.max()):
            projections = np.einsum(
                "ij,ij->i", unit_vectors[rows], _random_directions(cells, width)
            )
            is_active = levels[rows] > level
            below, above = (
                mask & is_active for mask in _split_masks(projections, threshold)
            )
            rows = np.concatenate([rows[~is_active], rows[below], rows[above]])
            children = [
                combine_hashes(cells[below], np.uint64(1)),
                combine_hashes(cells[above], np.uint64(2)),
            ]
            cells = np.concatenate([cells[~is_active], *children])
        routed = sub_batch.drop_columns("levels").take(rows)
        routed_batches.append(
            routed.set_column(0, "cell", pa.array(cells.view(np.int64)))
        )
    return pa.concat_batches(routed_batches)


def _random_directions(cells: np.ndarray, width: int) -> np.ndarray:
    """Return a random direction per cell, seeded by the cell id, with unit-variance components."""
    hashes = combine_hashes(
        np.repeat(cells[:, None], width, axis=1), np.arange(width, dtype=np.uint64)
    )
    for _ in range(3):
        hashes = combine_hashes(hashes, np.uint64(0))
    return hashes.view(np.int64) * (math.sqrt(3) / 2**63)


def _split_masks(
    projections: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    margin = SPILL_FACTOR * _cosine_to_euclidean(threshold)
    return projections <= margin, projections >= -margin


def _split_into_leaves(
    unit_vectors: np.ndarray, threshold: float, seed: int, levels: int
) -> Iterator[np.ndarray]:
    """Split at the median, with spill, until nodes are small, stop shrinking or exhaust `levels`.

    A split separates close pairs in proportion to the number of vectors near its boundary, so one
    that spills twice as many as expected for uniformly distributed vectors counts as two levels.
    """
    rng = np.random.default_rng(seed % 2**64)
    stack = [(np.arange(len(unit_vectors)), levels)]
    while stack:
        node, remaining_levels = stack.pop()
        if len(node) > VECTORS_PER_LEAF:
            projections = unit_vectors[node] @ rng.normal(size=unit_vectors.shape[1])
            below, above = _split_masks(projections - np.median(projections), threshold)
            remaining_levels -= np.mean(below & above) / _uniform_spill_fraction(
                threshold
            )
            if remaining_levels >= 0 and max(
                below.sum(), above.sum()
            ) <= _DENSE_NODE_RATIO * len(node):
                stack += [
                    (node[below], remaining_levels),
                    (node[above], remaining_levels),
                ]
                continue
        yield node


def _find_tile_edges(
    tile: pa.RecordBatch, threshold: float, depth: int
) -> pa.RecordBatch:
    matrix = _rescale_vectors(tile["vector"])
    roots = np.arange(len(tile))
    levels = depth - tile["depth"][0].as_py()
    for leaf in _split_into_leaves(
        _l2_normalize(tile["vector"]), threshold, tile["cell"][0].as_py(), levels
    ):
        for start in range(0, len(leaf), VECTORS_PER_LEAF):
            block = leaf[start : start + VECTORS_PER_LEAF]
            candidates = leaf[start:]
            is_similar = (
                _cosine_similarities(matrix[block], matrix[candidates]) >= threshold
            )
            left, right = np.nonzero(
                is_similar & (roots[block, None] != roots[candidates])
            )
            roots = union_components(roots, block[left], candidates[right])
    edges = pa.record_batch(
        {"member": tile["member"], "root": tile["member"].take(roots)}
    )
    return edges.filter(roots != np.arange(len(tile)))


def _compute_degrees(
    linked_vectors: DataFrame, threshold: float, capacity: int
) -> DataFrame:
    """Compute each member's degree within its `cell` without materializing the edges.

    A small component fits in one tile. In a larger one, the vectors within half the threshold angle
    of the centroid form a clique, so counting them is enough. Only the other pairs are compared.
    """
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    with_centroids = lookup_join(
        linked_vectors,
        _cell_centroids(linked_vectors, _SMALL_VECTOR_COUNT),
        "cell",
        "left",
    )
    members = materialize(
        with_centroids.select(
            *linked_vectors.columns, _is_close_to("centre", half_angle_cosine)
        )
    )
    clique_members = members.filter("settled").select("cell", "member")
    clique_degrees = clique_members.groupBy("cell").agg(
        (F.count("*") - 1).alias("n_links")
    )
    tile_degrees = map_tiles(
        replicate_to_tiles(members, F.lit(1), capacity // 2),
        lambda tile: _count_tile(tile, threshold),
        "cell BIGINT, member BIGINT, n_links BIGINT",
    )
    partial_degrees = lookup_join(clique_members, clique_degrees, "cell").unionByName(
        tile_degrees
    )
    return partial_degrees.groupBy("member", "cell").agg(
        F.sum("n_links").alias("n_links")
    )


def _count_tile(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    matrix = _rescale_vectors(tile["vector"])
    chunk_ids = tile["chunk"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    rows = np.flatnonzero(chunk_ids == low)
    columns = np.flatnonzero(chunk_ids == high)
    degrees = np.zeros(len(tile), dtype=np.int64)
    for start in range(0, len(rows), VECTORS_PER_LEAF):
        block = rows[start : start + VECTORS_PER_LEAF]
        is_similar = _cosine_similarities(matrix[block], matrix[columns]) >= threshold
        if low == high:
            is_similar &= block[:, None] < columns
        degrees[block] += is_similar.sum(axis=1)
        degrees[columns] += is_similar.sum(axis=0)
    return tile.select(["cell", "member"]).append_column("n_links", pa.array(degrees))


def _mark_near_anchor(members: DataFrame, min_cosine: float) -> DataFrame:
    """Sample one `anchor` per cell and flag members at least `min_cosine` similar as `settled`."""
    sampled_anchor = F.min_by(
        F.struct("member", "vector"), F.xxhash64("member", "cell")
    )
    anchors = members.groupBy("cell").agg(sampled_anchor.alias("drawn"))
    return lookup_join(members, anchors, "cell").select(
        *members.columns,
        F.col("drawn.member").alias("anchor"),
        _is_close_to("drawn.vector", min_cosine),
    )


def _cell_centroids(members: DataFrame, size: int) -> DataFrame:
    """Compute the mean direction (`centre`) of each cell with more than `size` members."""
    large_cells = members.groupBy("cell").count().filter(F.col("count") > size)
    vector = F.col("vector").cast("array<double>")
    with_norms = lookup_join(members, large_cells, "cell").withColumn(
        "length", F.sqrt(_dot(vector, vector))
    )
    values = with_norms.select(
        "cell", "length", F.posexplode(vector).alias("axis", "value")
    )
    sums = values.groupBy("cell", "axis").agg(
        F.sum(F.try_divide("value", "length")).alias("sum")
    )
    by_axis = F.sort_array(F.collect_list(F.struct("axis", "sum")))
    return sums.groupBy("cell").agg(by_axis["sum"].alias("centre"))


def _is_close_to(direction: str, min_cosine: float) -> Column:
    """Check whether `vector` is at least `min_cosine` similar to the nullable `direction` column."""
    vector, reference = (
        F.col(name).cast("array<double>") for name in ("vector", direction)
    )
    similarity = F.try_divide(
        _dot(reference, vector),
        F.sqrt(_dot(reference, reference)) * F.sqrt(_dot(vector, vector)),
    )
    return F.ifnull(similarity.between(min_cosine, 1 + 1e-9), F.lit(False)).alias(
        "settled"
    )


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _is_valid_vector(vector_col: str) -> Column:
    is_finite = F.forall(vector_col, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector_col, lambda value: value != 0)


def _cosine_to_euclidean(cosine: float) -> float:
    return math.sqrt(2 - 2 * cosine)


def _rescale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Scale vectors by powers of two so squaring stays in range; cosine similarity is unchanged."""
    matrix = to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    matrix = _rescale_vectors(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
