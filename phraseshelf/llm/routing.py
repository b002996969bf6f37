"""Group shingle sets into cells, one R-tree per cell, without missing any similar pair.

Count vectors of unrelated texts are too similar for a single corpus-wide tree to prune well, so
two lossless steps build small cells first. A prefilter drops documents with too many unshared
shingles to match any other. Prefix filtering then assigns the rest to cells by their rarest shingles.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phraseshelf.llm.rtree import meets_jaccard_threshold
from phraseshelf.llm.shingles import shingle_sets
from phraseshelf.llm.tasks import map_arrow_partitions, sanitized_text
from phraseshelf.llm.texts import to_list_array, run_ids, run_offsets, iter_slices
from phraseshelf.operators.batches import Batches, apply_to_groups
from phraseshelf.operators.joins import lookup_join

# The prefilter sorts about this many shingles at a time; the minimum bucket count keeps it parallel.
SHINGLES_PER_BUCKET = 2_000_000
MIN_BUCKETS = 32


def find_candidate_documents(
    texts: DataFrame, set_sizes: DataFrame, width: int, threshold_pct: int
) -> DataFrame:
    """Return each `doc_id` in `set_sizes` whose shingle set may be similar to another.

    At least `threshold_pct` percent of a set's `n_shingles` must occur elsewhere. Only shingles
    with an even hash are checked against all `texts`; the rest are assumed to be shared. This
    halves the shuffle and can only introduce false positives.
    """
    total_shingles = set_sizes.agg(F.sum("n_shingles")).first()[0] or 0
    num_buckets = max(MIN_BUCKETS, math.ceil(total_shingles / 2 / SHINGLES_PER_BUCKET))

    def emit_postings(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield _build_postings(batch[row_slice], width, num_buckets)

    texts_with_id = texts.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", sanitized_text()
    )
    postings = map_arrow_partitions(
        texts_with_id,
        emit_postings,
        "bucket BIGINT, keys ARRAY<INT>, holders ARRAY<BIGINT>",
    )
    unshared_counts = apply_to_groups(
        postings, ["bucket"], _count_unshared_shingles, "doc_id BIGINT, private BIGINT"
    )
    shared_count = F.sum("n_shingles") - F.ifnull(F.sum("private"), F.lit(0))
    return (
        set_sizes.unionByName(unshared_counts, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (100 * shared_count >= threshold_pct * F.min("n_shingles")).alias("suspect")
        )
        .filter("suspect")
        .select("doc_id")
    )


def assign_prefix_cells(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Assign each `member` to cells by its `shingles`, so that every similar pair shares a cell.

    Shingles are ordered by document frequency. A shingle's `reach` counts the shingles from that
    position onward, which bounds the overlap of any pair whose first shared shingle it is. Its cell
    ID is the lowest member containing it, so a group of duplicates maps to the same few cells.
    """
    size = F.size("shingles").cast("long").alias("size")
    sets_with_size = sets.select("member", size, "shingles")
    postings = sets_with_size.select(
        "member", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("member").alias("cell")
    )
    shared_postings = lookup_join(
        postings, shingle_stats.filter(F.col("holders") > 1), "shingle"
    )
    shingle_counts = shared_postings.groupBy(
        "member", "size", "holders", "cell"
    ).count()
    frequency_window = Window.partitionBy("member").orderBy(
        F.desc("holders"), F.desc("cell")
    )
    return (
        shingle_counts.withColumn("reach", F.sum("count").over(frequency_window))
        .filter(100 * F.col("reach") >= threshold_pct * F.col("size"))
        .groupBy("member", "size", "cell")
        .agg(F.max("reach").alias("reach"))
    )


def prune_unmatchable_members(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Drop members that cannot match any other set in their cell. Scans `members` twice.

    The smaller set of a similar pair has enough `reach` to match a set of its own size. A group of
    dissimilar texts that share a template contains no such set, so it is never compared.
    """
    max_overlap, size = F.col("reach"), F.col("size")
    cell_stats = members.groupBy("cell").agg(
        F.count("*").alias("members"),
        F.min(
            F.when(
                meets_jaccard_threshold(max_overlap, size, size, threshold_pct), size
            )
        ).alias("smallest"),
    )
    joined = lookup_join(members, cell_stats.filter(F.col("members") > 1), "cell")
    candidates = joined.filter(
        meets_jaccard_threshold(max_overlap, size, F.col("smallest"), threshold_pct)
    )
    return candidates.select("cell", "member", "size")


def _build_postings(
    texts: pa.RecordBatch, width: int, num_buckets: int
) -> pa.RecordBatch:
    """Return one row of postings per bucket.

    Each shingle is emitted at most twice, which is enough to show that it is shared.
    """
    shingles, offsets = shingle_sets(texts["text"], width)
    sampled = np.flatnonzero(shingles & 1 == 0)
    codes = pa.array(shingles[sampled]).dictionary_encode().indices.to_numpy()
    first = np.full(len(sampled), len(shingles))
    last = np.zeros(len(sampled), dtype=np.int64)
    np.minimum.at(first, codes, sampled)
    np.maximum.at(last, codes, sampled)
    selected = sampled[(sampled == first[codes]) | (sampled == last[codes])]
    bucket = ((shingles[selected] & 0xFFFFFFFF) // 2 % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    selected = selected[order]
    bucket_offsets = run_offsets(bucket[order])
    doc_ids = texts["doc_id"].to_numpy()[run_ids(offsets)[selected]]
    return pa.record_batch(
        {
            "bucket": bucket[order][bucket_offsets[:-1]].astype(np.int64),
            # A key collision makes two shingles look shared, which can only add false positives.
            "keys": to_list_array(
                (shingles[selected] >> 32).astype(np.int32), bucket_offsets
            ),
            "holders": to_list_array(doc_ids, bucket_offsets),
        }
    )


def _count_unshared_shingles(bucket: pa.Table) -> pa.Table:
    keys, posting_doc_ids = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("keys", "holders")
    )
    order = np.argsort(keys)
    key_offsets = run_offsets(keys[order])
    unshared = order[key_offsets[:-1][np.diff(key_offsets) == 1]]
    doc_ids, counts = np.unique(posting_doc_ids[unshared], return_counts=True)
    return pa.table({"doc_id": doc_ids, "private": counts})
