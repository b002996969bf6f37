"""Exact Jaccard self-join on word shingles, using R-trees of count vectors.

Identical sets are deduplicated first, and `routing` groups the remaining candidates into cells.
Within a cell, an R-tree bounds each overlap, and the surviving pairs are verified against their
shingles. Tasks emit only edges that merge components, so groups are never expanded into all pairs.

Shingles are compared by 64-bit hash and identical sets are detected by 128-bit fingerprint. Barring
hash collisions, the result matches an all-pairs comparison.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraseshelf.llm import routing
from phraseshelf.llm.rtree import CountTree, meets_jaccard_threshold
from phraseshelf.llm.shingles import text_shingles, shingle_summary
from phraseshelf.llm.texts import lengths_to_offsets, concat_ranges, run_ids, run_sums
from phraseshelf.llm.tiles import replicate_to_tiles, map_tiles, assign_diagonal_tiles
from phraseshelf.operators.components import connected_components
from phraseshelf.operators.joins import broadcast_if_few_rows, lookup_join
from phraseshelf.operators.ranking import top_n_per_group
from phraseshelf.scratch import materialize

# Count vectors have about as many groups as their sets have shingles, clamped to this range.
MIN_GROUPS, MAX_GROUPS = 16, 1024
# Approximate shingles plus coordinates per chunk of a cell, or about 1,000 short documents.
CHUNK_WEIGHT = 1_200_000
# Number of members replicated to every chunk of a large cell, to connect clusters across chunks.
ANCHORS = 16


def find_similar_documents(
    documents: DataFrame,
    *,
    width: int = 5,
    percent: int = 75,
    chunk_weight: int = CHUNK_WEIGHT,
) -> DataFrame:
    """Group documents whose `width`-word shingle sets have Jaccard similarity of at least `percent`.

    Returns `doc_id`, `n_shingles` and `component_id` (the minimum id in the connected component)
    for each row. The threshold is inclusive. A null or blank `text` matches nothing. A row with a
    null id matches nothing and has a null component. Rows that share an id count as one document,
    with the edges of all its texts. Other columns are ignored; empty input produces empty output.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle has at least one word, and the similarity is 1 to 100 percent."
        )
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    summaries = texts.select("doc_id", shingle_summary(width).alias("set"))
    shingle_sets = materialize(summaries.select("doc_id", "set.*"))
    valid_sets = shingle_sets.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    distinct_sets = materialize(
        valid_sets.groupBy("fingerprint", "n_shingles").agg(
            F.min("doc_id").alias("root"), F.count("*").alias("copies")
        )
    )
    duplicate_sets = distinct_sets.filter(F.col("copies") > 1).select(
        "fingerprint", "root"
    )
    duplicate_edges = lookup_join(valid_sets, duplicate_sets, "fingerprint").select(
        "doc_id", "root"
    )

    representatives = distinct_sets.select(F.col("root").alias("doc_id"), "n_shingles")
    candidates = materialize(
        routing.find_candidate_documents(texts, representatives, width, percent)
    )
    shingled = materialize(
        texts.join(broadcast_if_few_rows(candidates), "doc_id", "semi")
        .select("doc_id", text_shingles(width).alias("shingles"))
        .withColumn("member", F.monotonically_increasing_id())
    )
    all_edges = duplicate_edges.union(
        _find_similarity_edges(shingled, percent, chunk_weight)
    )
    edges = all_edges.filter(F.col("doc_id") != F.col("root"))
    components = connected_components(
        edges.select(F.array("doc_id", "root").alias("nodes"))
    )
    labels = components.select(F.col("node").alias("doc_id"), "component")
    component = F.coalesce("component", "doc_id").alias("component_id")
    return lookup_join(shingle_sets, labels, "doc_id", "left").select(
        "doc_id", "n_shingles", component
    )


def drop_similar_documents(
    documents: DataFrame, *, width: int = 5, percent: int = 75
) -> DataFrame:
    """Drop near-duplicate documents, keeping the full row with the minimum id in each group.

    If several rows share that id, the first by `text` is kept. All rows with a null id are kept.
    """
    components = find_similar_documents(documents, width=width, percent=percent)
    id_counts = (
        components.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_representative = F.col("doc_id") == F.col("component_id")
    affected_ids = materialize(
        id_counts.filter(~is_representative | (F.col("count") > 1))
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    deduplicated = rows.join(
        broadcast_if_few_rows(affected_ids.select("doc_id")), "doc_id", "anti"
    )
    duplicate_ids = affected_ids.filter(is_representative).select("doc_id")
    if not duplicate_ids.isEmpty():
        duplicate_rows = rows.join(
            broadcast_if_few_rows(duplicate_ids), "doc_id", "semi"
        )
        deduplicated = deduplicated.union(
            top_n_per_group(duplicate_rows, ["doc_id"], ["row.text"], 1).drop("place")
        )
    return deduplicated.select("row.*")


def _find_similarity_edges(
    shingled: DataFrame, percent: int, chunk_weight: int
) -> DataFrame:
    """Return (`doc_id`, `root`) edges with the same connected components as all similar pairs."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        rows = tiles.drop("size", "members", "chunks").join(shingled, "member")
        order_by = (F.desc("anchor"), "member")
        schema = "cell BIGINT, member BIGINT, doc_id BIGINT, root BIGINT"
        return map_tiles(
            rows, lambda tile: _find_tile_edges(tile, percent), schema, order_by
        )

    routed = materialize(routing.assign_prefix_cells(shingled, percent))
    members = routing.prune_unmatchable_members(routed, percent)
    weight = F.col("size") + MAX_GROUPS
    cell_stats = members.groupBy("cell").agg(
        F.count("*").alias("members"),
        F.ceil(F.sum(weight) / chunk_weight).alias("chunks"),
    )
    members = materialize(
        lookup_join(members, cell_stats.filter(F.col("members") > 1), "cell")
    )
    member_hash = F.xxhash64("member", "cell")
    num_chunks = F.col("chunks")
    members = members.withColumn("anchor", F.pmod(member_hash, "members") < ANCHORS)
    anchor_chunks = F.when(F.col("anchor"), F.sequence(F.lit(0), num_chunks - 1))
    intra_chunk_edges = find_edges(
        assign_diagonal_tiles(
            members,
            F.explode(
                anchor_chunks.otherwise(F.array(F.pmod(member_hash, num_chunks)))
            ),
        )
    )
    multi_chunk_members = members.filter(num_chunks > 1)
    if multi_chunk_members.isEmpty():
        return intra_chunk_edges.select("doc_id", "root")
    intra_chunk_edges = materialize(intra_chunk_edges)
    cross_chunk_edges = find_edges(
        replicate_to_tiles(
            materialize(
                _mark_dominant_component(multi_chunk_members, intra_chunk_edges)
            ),
            weight,
            chunk_weight,
        )
    )
    return intra_chunk_edges.union(cross_chunk_edges).select("doc_id", "root")


def _mark_dominant_component(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Flag members connected to their cell's most frequent root as `settled`."""
    root_counts_by_cell = edges.groupBy("cell", "root").count().groupBy("cell")
    dominant_roots = root_counts_by_cell.agg(
        F.max_by("root", F.struct("count", "root")).alias("root")
    )
    dominant_members = (
        lookup_join(edges, dominant_roots, ["cell", "root"])
        .select("cell", "member")
        .distinct()
    )
    flagged = members.join(
        dominant_members.withColumn("settled", F.lit(True)), ["cell", "member"], "left"
    )
    return flagged.fillna({"settled": False})


class _TileShingleSets:
    """A tile's shingle sets, restricted to shingles that occur in at least two sets."""

    def __init__(self, shingle_lists: pa.ListArray):
        self.sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
        shingles = shingle_lists.flatten()
        codes = shingles.dictionary_encode().indices.to_numpy()
        doc_frequencies = np.bincount(codes)
        shared_indices = np.flatnonzero(doc_frequencies[codes] > 1)
        self._codes, self._offsets = codes[shared_indices], shared_indices.searchsorted(
            lengths_to_offsets(self.sizes)
        )
        self._marks = np.zeros(len(doc_frequencies), dtype=bool)
        num_groups = int(np.clip(self.sizes.mean(), MIN_GROUPS, MAX_GROUPS))
        flat_indices = (
            run_ids(self._offsets) * num_groups
            + shingles.to_numpy()[shared_indices] % num_groups
        )
        counts = np.bincount(
            flat_indices, minlength=len(shingle_lists) * num_groups
        ).reshape(-1, num_groups)
        self.points = counts.astype(np.min_scalar_type(counts.max()))

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of the probe set with each candidate set."""
        probe_codes = self._codes[self._offsets[probe] : self._offsets[probe + 1]]
        lengths = self._offsets[candidates + 1] - self._offsets[candidates]
        self._marks[probe_codes] = True
        in_probe = self._marks[
            self._codes[concat_ranges(self._offsets[candidates], lengths)]
        ]
        self._marks[probe_codes] = False
        return run_sums(in_probe, lengths_to_offsets(lengths))


def _find_tile_edges(tile: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Probe the high chunk's R-tree with each set in the low chunk and verify the candidates."""
    sets = _TileShingleSets(tile["shingles"])
    chunk_ids = tile["chunk"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    indexed_rows = np.flatnonzero(chunk_ids == high)
    tree = CountTree(sets.points[indexed_rows], sets.sizes[indexed_rows])
    in_dominant_component = tile["settled"].to_numpy(zero_copy_only=False)
    roots = np.where(
        in_dominant_component, in_dominant_component.argmax(), np.arange(len(tile))
    )
    for probe in np.flatnonzero(chunk_ids == low):
        size = sets.sizes[probe]
        candidates = indexed_rows[tree.search(sets.points[probe], size, percent)]
        candidates = candidates[candidates > probe] if low == high else candidates
        batch_size = 4
        # One edge into a component is enough, so verify candidates a few at a time.
        while len(candidates := candidates[roots[candidates] != roots[probe]]):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            matches = batch[
                meets_jaccard_threshold(
                    sets.overlaps(probe, batch), size, sets.sizes[batch], percent
                )
            ]
            merge_mask = np.zeros(len(tile), dtype=bool)
            merge_mask[roots[matches]] = merge_mask[roots[probe]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    members = tile.select(["cell", "member", "doc_id"])
    edges = members.append_column("root", tile["doc_id"].take(roots))
    return edges.filter(np.bincount(roots)[roots] > 1)
