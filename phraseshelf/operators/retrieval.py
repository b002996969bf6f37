"""Top-k retrieval, where an item's score is the sum of its weights for the query's words.

Results are exact, but the long posting lists of common words are not joined to every query that
contains them. An item that matches only one query word cannot outrank that word's own top items.
An item is also pruned if its score upper bound is below a threshold that enough other items already
reach (Turtle and Flood's MaxScore, 1995).

Queries with many common words still have many candidates. These are scored in tiles, each pairing a
bounded shard of queries with a bounded shard of items, so only a tile's top pairs are materialized.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phraseshelf.functions.numbers import NEGLIGIBLE_THRESHOLD
from phraseshelf.functions.text import extract_words, extract_distinct_words
from phraseshelf.operators.batches import apply_to_cogroups
from phraseshelf.operators.joins import filter_by_keys, lookup_join
from phraseshelf.operators.placement import repartition_by_key
from phraseshelf.operators.ranking import (
    RANKING_DECIMALS,
    top_n_per_group,
    desc_rounded,
)
from phraseshelf.scratch import materialize

# BM25 term frequency saturation (k1) and title length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75
# A query is scored in tiles if its candidate count times its word count exceeds this limit.
MAX_JOINED_ROWS = 1000
# Approximate limits per tile: rows on each side (weights and terms), and score additions.
TILE_ROWS = 1_000_000
ADDITIONS_PER_TILE = 200_000_000


def retrieve_top_items(terms: DataFrame, weights: DataFrame, count: int) -> DataFrame:
    """Return each query's top `count` items with `place` and `score`, breaking ties by lowest item.

    `terms` must contain distinct (`query`, `word`) rows, and `weights` a positive `weight` for each
    (`word`, `item`) pair.
    """
    weights = materialize(weights.select("word", "item", "weight"))
    by_weight = [desc_rounded("weight"), "item"]
    ranked_postings = materialize(
        top_n_per_group(weights, ["word"], by_weight, count + 1)
    )
    top_postings = ranked_postings.filter(F.col("place") <= count).drop("place")
    term_bounds = materialize(
        _with_score_bounds(terms, weights, ranked_postings, count)
    )
    join_scores = _score_with_joins(
        term_bounds.filter("NOT tiled"), top_postings, weights
    )
    scores = join_scores.unionByName(
        _score_in_tiles(term_bounds.filter("tiled"), weights, count)
    )
    return top_n_per_group(scores, ["query"], [desc_rounded("score"), "item"], count)


def search_titles(phrases: DataFrame, hits: DataFrame, count: int) -> DataFrame:
    """Return the top `count` stored titles for each distinct `phrase`, ranked by BM25."""
    # Use surrogate IDs to avoid shuffling the full text with each of its words. Title IDs follow
    # the title sort order, so they break ties the same way.
    row_id = F.monotonically_increasing_id()
    distinct_titles = hits.select("title").dropna().distinct().orderBy("title")
    titles = materialize(
        distinct_titles.withColumns(
            {"item": row_id, "words": extract_words(F.col("title"))}
        )
    )
    num_titles, mean_length = titles.agg(
        F.count("*"), F.avg(F.array_size("words"))
    ).first()
    queries = materialize(
        phrases.select("phrase").distinct().withColumn("query", row_id)
    )
    terms = queries.select(
        "query", F.explode(extract_distinct_words(F.col("phrase"))).alias("word")
    )

    length = F.array_size("words").alias("length")
    occurrences = filter_by_keys(
        titles.select("item", length, F.explode("words").alias("word")), terms, "word"
    )
    postings = materialize(
        occurrences.groupBy("word", "item", "length").agg(F.count("*").alias("uses"))
    )
    doc_freq = F.count("*")
    occurrences = F.col("uses")
    idf = F.log1p((num_titles - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / (mean_length or 1))
    weight = F.col("rarity") * (BM25_K1 + 1) * occurrences / (occurrences + length_norm)
    with_idf = lookup_join(postings, postings.groupBy("word").agg(idf), "word")
    top_items = retrieve_top_items(
        terms, with_idf.select("word", "item", weight.alias("weight")), count
    )
    results = lookup_join(
        top_items.join(queries, "query"), titles.select("item", "title"), "item"
    )
    return results.select("phrase", "place", "title", "score")


def _with_score_bounds(
    terms: DataFrame, weights: DataFrame, ranked_postings: DataFrame, count: int
) -> DataFrame:
    """Return the terms that match any item, with score bounds from each word's top postings.

    `assured` is a score that at least `count` items reach for the query. A word's candidates are
    its top postings, or its full posting list if `needed`. For any other item, `unseen` is an upper
    bound on its weight for that word, and `all_unseen` sums those bounds over the query.
    """

    def weight_at(rank: int) -> Column:
        return F.max(F.when(F.col("place") == rank, F.col("weight")).otherwise(0))

    kth_weight = weight_at(count).alias("last")
    next_weight = weight_at(count + 1).alias("following")
    posting_counts = weights.groupBy("word").agg(F.count("*").alias("items"))
    word_stats = posting_counts.join(
        ranked_postings.groupBy("word").agg(kth_weight, next_weight), "word"
    )
    query_window = Window.partitionBy("query")
    matched_terms = lookup_join(terms, word_stats, "word").withColumn(
        "assured", F.max("last").over(query_window)
    )

    by_frequency = query_window.orderBy(F.desc("items"), "word")
    running_window = by_frequency.rowsBetween(Window.unboundedPreceding, 0)
    can_reach_threshold = (
        F.sum("following").over(running_window)
        >= F.col("assured") - NEGLIGIBLE_THRESHOLD
    )
    needs_full_list = (
        can_reach_threshold
        & (F.row_number().over(running_window) > 1)
        & (F.col("items") > count)
    )
    unseen_bound = F.when(F.col("needed"), 0).otherwise(F.col("following"))
    num_candidates = F.when(F.col("needed"), F.col("items")).otherwise(
        F.least("items", F.lit(count))
    )
    needs_tiling = (
        F.sum(num_candidates).over(query_window) * F.count("*").over(query_window)
        > MAX_JOINED_ROWS
    )
    bounds = {
        "unseen": unseen_bound,
        "all_unseen": F.sum(unseen_bound).over(query_window),
        "tiled": needs_tiling,
    }
    return (
        matched_terms.withColumn("needed", needs_full_list)
        .withColumns(bounds)
        .drop("last", "following")
    )


def _score_with_joins(
    term_bounds: DataFrame, top_postings: DataFrame, weights: DataFrame
) -> DataFrame:
    """Score each candidate whose upper bound reaches its query's `assured` threshold."""
    top_candidates = lookup_join(term_bounds.filter("NOT needed"), top_postings, "word")
    candidates = top_candidates.unionByName(
        lookup_join(term_bounds.filter("needed"), weights, "word")
    )
    upper_bound = F.sum(F.col("weight") - F.col("unseen")) + F.max("all_unseen")
    can_reach_threshold = (
        upper_bound >= F.max("assured") - NEGLIGIBLE_THRESHOLD
    ).alias("may_win")
    eligible = (
        repartition_by_key(candidates, "query")
        .groupBy("query", "item")
        .agg(can_reach_threshold)
        .filter("may_win")
    )
    candidate_terms = eligible.join(term_bounds.select("query", "word"), "query")
    matched = lookup_join(candidate_terms, weights, ["word", "item"])
    return (
        repartition_by_key(matched, "query")
        .groupBy("query", "item")
        .agg(F.sum("weight").alias("score"))
    )


def _score_in_tiles(
    term_bounds: DataFrame, weights: DataFrame, count: int
) -> DataFrame:
    """Return each query's top items within every item shard, with their `score`."""
    lists = materialize(filter_by_keys(weights, term_bounds, "word"))
    num_terms, num_additions = term_bounds.agg(
        F.count("*"), F.ifnull(F.sum("items"), F.lit(0))
    ).first()
    item_shards = max(1, ceil(lists.count() / TILE_ROWS))
    query_shards = max(
        1,
        ceil(num_terms / TILE_ROWS),
        ceil(num_additions / item_shards / ADDITIONS_PER_TILE),
    )
    shard_counts = {"query": query_shards, "item": item_shards}
    tile_key = ["query_share", "item_share"]

    def partition_by_tile(
        df: DataFrame, shard_by: str, replicate_across: str
    ) -> DataFrame:
        shard_id = F.pmod(F.hash(shard_by), F.lit(shard_counts[shard_by]))
        replica_ids = F.explode(
            F.sequence(F.lit(0), F.lit(shard_counts[replicate_across] - 1))
        )
        replicated = df.withColumn(f"{shard_by}_share", shard_id).withColumn(
            f"{replicate_across}_share", replica_ids
        )
        return replicated.repartition(query_shards * item_shards, *tile_key)

    dtypes = dict(term_bounds.dtypes + weights.dtypes)
    return apply_to_cogroups(
        partition_by_tile(
            term_bounds.select("query", "word", "assured"), "query", "item"
        ),
        partition_by_tile(lists, "item", "query"),
        tile_key,
        partial(_get_top_items_in_tile, count=count),
        "query {query}, item {item}, score {weight}".format(**dtypes),
    )


def _get_top_items_in_tile(terms: pa.Table, lists: pa.Table, count: int) -> pa.Table:
    """Accumulate scores over each query's posting lists and return its top `count` items."""
    words = pc.unique(lists["word"]).sort()
    items = pc.unique(lists["item"]).sort()
    terms = terms.filter(pc.is_in(terms["word"], words)).sort_by("word")
    queries = pc.unique(terms["query"])
    item_codes = pc.index_in(lists["item"], items).to_numpy()
    all_weights = lists["weight"].to_numpy()
    postings = [
        (item_codes[rows], all_weights[rows])
        for rows in _group_row_indices(lists["word"], words)
    ]
    word_codes = pc.index_in(terms["word"], words).to_numpy()
    thresholds = terms["assured"].to_numpy()

    totals = np.zeros(len(items), all_weights.dtype)
    query_indices = []
    item_indices = []
    scores = []
    for query_index, rows in enumerate(_group_row_indices(terms["query"], queries)):
        query_postings = [postings[word_code] for word_code in word_codes[rows]]
        for posting_items, weights in query_postings:
            totals[posting_items] += weights
        matched = np.concatenate([posting_items for posting_items, _ in query_postings])
        eligible = np.unique(
            matched[totals[matched] >= thresholds[rows[0]] - NEGLIGIBLE_THRESHOLD]
        )
        top_items = eligible[
            np.argsort(-totals[eligible].round(RANKING_DECIMALS), kind="stable")[:count]
        ]
        query_indices += [query_index] * len(top_items)
        item_indices += top_items.tolist()
        scores += totals[top_items].tolist()
        totals[matched] = 0
    return pa.table(
        {
            "query": queries.take(pa.array(query_indices, pa.int64())),
            "item": items.take(pa.array(item_indices, pa.int64())),
            "score": pa.array(scores, lists["weight"].type),
        }
    )


def _group_row_indices(column: pa.ChunkedArray, values: pa.Array) -> list[np.ndarray]:
    """Return the row indices for each of the column's distinct `values`."""
    codes = pc.index_in(column, values).to_numpy()
    return np.split(np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes)))[
        :-1
    ]
