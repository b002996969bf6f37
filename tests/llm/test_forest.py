"""Tests for near-duplicate vector detection against brute force, using synthetic vectors."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from phraseshelf.llm import forest, jobs
from phraseshelf.llm.forest import find_similar_vectors, estimate_num_trees
from tests.compare import collect_sorted_rows
from tests.llm.compare import assert_matches_sql, find_component_roots
from tests.llm.texts import with_conflicting_columns


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the inputs."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_embedding_table(vectors):
    return pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})


def brute_force_groups(vectors):
    is_similar = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    roots = find_component_roots(
        len(vectors), np.argwhere(np.triu(is_similar, 1)).tolist()
    )
    neighbor_counts = (is_similar.sum(axis=1) - 1).tolist()
    return [
        (vec_id, neighbor_counts[vec_id], root, root == vec_id)
        for vec_id, root in enumerate(roots)
    ]


def test_synthetic_groups_match_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(400, 32)))
    near_duplicates = rotate_vectors(
        base[rng.integers(0, 50, 200)], rng.uniform(0.85, 1, (200, 1)), rng
    )
    vectors = np.vstack([base, 3 * near_duplicates]).astype(np.float32)
    pq.write_table(make_embedding_table(vectors), tmp_path / "embeddings.parquet")
    assert_matches_sql(spark, jobs.group_similar_vectors, str(tmp_path), "embeddings")


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(10_000, 64)))
    above = rotate_vectors(base[:5000], 0.9001, rng)
    below = rotate_vectors(base[5000:], 0.8999, rng)
    vectors = np.vstack([base, above, below])
    duplicates = (
        find_similar_vectors(spark.createDataFrame(make_embedding_table(vectors)))
        .filter("NOT kept")
        .collect()
    )
    assert all(row.component_id == row.vec_id - 10_000 < 5000 for row in duplicates)
    assert len(duplicates) >= 0.99 * 5000


@pytest.mark.parametrize("task_vectors", [forest.VECTORS_PER_TASK, 1000])
def test_high_recall_near_threshold_in_dense_cluster(spark, task_vectors):
    rng = np.random.default_rng(5)
    base = normalize_vectors(rng.normal(size=(2000, 127)))
    # The shared first axis raises cosine similarity to about 0.8 overall and 0.901 within each pair.
    paired = np.vstack([base, rotate_vectors(base, 0.505, rng)])
    vectors = np.hstack([np.full((4000, 1), math.sqrt(0.8)), math.sqrt(0.2) * paired])
    result_df = find_similar_vectors(
        spark.createDataFrame(make_embedding_table(vectors)), task_vectors=task_vectors
    )
    num_correct = len(
        set(collect_sorted_rows(result_df)) & set(brute_force_groups(vectors))
    )
    assert num_correct >= 0.997 * len(vectors)


def test_oversized_cluster_is_split_and_matches_brute_force(spark, many_tasks):
    rng = np.random.default_rng(2)
    background = normalize_vectors(rng.normal(size=(1200, 32)))
    center = np.repeat(background[:1], 600, axis=0)
    cluster = rotate_vectors(center, 0.99999, rng)
    boundary = rotate_vectors(center[:40], rng.uniform(0.88, 0.97, (40, 1)), rng)
    vectors = rng.permutation(np.vstack([background, cluster, boundary]))
    result_df = find_similar_vectors(
        spark.createDataFrame(make_embedding_table(vectors)), task_vectors=300
    )
    assert collect_sorted_rows(result_df) == brute_force_groups(vectors)


def test_counts_loose_cluster_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = rotate_vectors(
        np.repeat(normalize_vectors(rng.normal(size=(1, 32))), 600, axis=0), 0.98, rng
    )
    monkeypatch.setattr(forest, "_count_tile", lambda *_: 1 / 0)
    result_df = find_similar_vectors(
        spark.createDataFrame(make_embedding_table(vectors)), task_vectors=1000
    )
    assert collect_sorted_rows(result_df) == brute_force_groups(vectors)


def test_invalid_vectors_have_no_neighbors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    valid = [
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
    ]
    rows = [*enumerate(invalid * 2 + valid), (12, [1.0, 1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (None, *range(12))]
    connected = [(12, 2, 12, True), (13, 2, 12, False), (14, 2, 12, False)]
    expected = [*singletons, *connected, (15, 0, 15, True), (16, 0, 16, True)]
    assert (
        collect_sorted_rows(find_similar_vectors(with_conflicting_columns(df)))
        == expected
    )


def test_building_trees_in_batches_does_not_change_results(spark):
    rng = np.random.default_rng(4)
    base = normalize_vectors(rng.normal(size=(1500, 64)))
    df = spark.createDataFrame(
        make_embedding_table(np.vstack([base, rotate_vectors(base, 0.9001, rng)]))
    )
    # With so few trees, some pairs are missed and each tree contributes unique matches.
    unbatched_df = find_similar_vectors(df, recall=0.8)
    assert (
        estimate_num_trees(3000, 0.9, 0.8) == 2
        and 1200 < unbatched_df.filter("NOT kept").count() < 1500
    )
    assert collect_sorted_rows(
        find_similar_vectors(df, recall=0.8, wave_vectors=1)
    ) == collect_sorted_rows(unbatched_df)


def test_tree_count_increases_with_row_count():
    tree_counts = [
        estimate_num_trees(count, 0.9, 0.99) for count in (0, 10**4, 10**7, 10**10)
    ]
    assert tree_counts == sorted(set(tree_counts))


def test_empty_input_returns_no_rows(spark):
    df = spark.createDataFrame([], "vec_id BIGINT, embedding ARRAY<FLOAT>")
    assert find_similar_vectors(df).collect() == []
