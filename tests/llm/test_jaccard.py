"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from phraseshelf.llm import jobs, routing
from phraseshelf.llm.jaccard import drop_similar_documents, find_similar_documents
from phraseshelf.llm.rtree import CountTree, meets_jaccard_threshold
from phraseshelf.llm.shingles import text_shingles
from tests.compare import collect_sorted_rows
from tests.llm.compare import assert_matches_sql, find_component_roots
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def brute_force_groups(texts, width=5, percent=75):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))
    ]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            find_component_roots(len(shingle_sets), edges),
        )
    )


def make_mixed_texts():
    """Mix near duplicates and outliers, a similarity chain, shared passages and short texts."""
    rng = random.Random(0)
    base = generate_text(120, 1)
    cluster = [
        replace_random_words(base, rng.randint(0, 6), seed) for seed in range(150)
    ]
    words = generate_text(400, 2).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    passage = generate_text(60, 3)
    texts_with_passage = [
        f"{generate_text(rng.randint(1, 25), seed)} {passage}"
        for seed in range(100, 160)
    ]
    short_texts = [
        " ".join(rng.choices("aAbc", k=rng.randint(1, 9))) for _ in range(100)
    ]
    return rng.sample(
        texts := cluster + chain + texts_with_passage + short_texts, len(texts)
    )


def test_samples_match_reference_sql(spark, sample_dir):
    assert_matches_sql(spark, jobs.group_similar_documents, sample_dir, "documents")


def test_cluster_split_across_tiles_matches_brute_force(documents, many_tasks):
    texts = make_mixed_texts()
    result_df = find_similar_documents(documents(texts), chunk_weight=25_000)
    assert collect_sorted_rows(result_df) == brute_force_groups(texts)


def test_custom_shingle_width_and_threshold(documents):
    texts = make_mixed_texts()
    result_df = find_similar_documents(documents(texts), width=2, percent=50)
    assert collect_sorted_rows(result_df) == brute_force_groups(
        texts, width=2, percent=50
    )


def test_edge_cases_and_threshold_boundary(documents):
    long_text = generate_text(60_000)
    at_threshold = ["a b c d e f g", "A b\nc d e f g h"]
    below_threshold = ["t u v w x y", "t u v w x y z"]
    texts = [
        *EDGE_CASE_TEXTS,
        "",
        *"AÉé",
        *at_threshold,
        *below_threshold,
        long_text,
        replace_random_words(long_text, 900, 0),
    ]
    assert collect_sorted_rows(
        find_similar_documents(with_conflicting_columns(documents(texts)))
    ) == brute_force_groups(texts)


def test_deduplication_handles_null_and_duplicate_ids(documents):
    text = generate_text(100, 1)
    other_text = generate_text(100, 2)
    rows = [
        (3, text),
        (3, text),
        (5, replace_random_words(text, 1, 0)),
        (5, other_text),
        (8, other_text),
        (9, None),
    ]
    df = with_conflicting_columns(documents([*rows, (None, text), (10, None)]))
    deduplicated_df = drop_similar_documents(df)
    assert deduplicated_df.columns == df.columns
    expected = [(None, text), (3, text), (9, None), (10, None)]
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == expected


def test_prunes_candidates_that_only_share_a_template(documents):
    template = generate_text(84, 1)
    texts = [
        template + "".join(f" own{doc_id}x{word_index}" for word_index in range(20))
        for doc_id in range(50)
    ]
    columns = {"member": F.col("doc_id"), "shingles": text_shingles(5)}
    shingles_df = documents(texts).withColumns(columns)
    members_df = routing.assign_prefix_cells(shingles_df, 75)
    assert (
        members_df.count() == 50
        and routing.prune_unmatchable_members(members_df, 75).isEmpty()
    )


@pytest.mark.parametrize("count", [1, 16, 17, 700])
def test_tree_search_matches_linear_scan(count):
    rng = np.random.default_rng(count)
    points = rng.poisson(rng.uniform(0.5, 6, (count, 1)), (count, 12)) + (
        np.arange(12) == 0
    )
    sizes = points.sum(axis=1)
    tree = CountTree(points, sizes)
    for point, size in zip(points, sizes):
        expected = np.flatnonzero(
            meets_jaccard_threshold(
                np.minimum(points, point).sum(axis=1), size, sizes, 70
            )
        )
        assert sorted(tree.search(point, size, 70)) == expected.tolist()


def test_empty_input_returns_no_rows(documents):
    assert drop_similar_documents(documents([])).collect() == []
