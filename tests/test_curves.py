"""Tests for trend clustering and nearest-neighbor search against brute-force NumPy distances."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from phraseshelf.models import clusters, neighbors
from phraseshelf.models.clusters import cluster_curves
from phraseshelf.models.curves import decade_curves
from phraseshelf.operators.batches import to_list_array
from phraseshelf.plans import predictions
from phraseshelf.sources.tables import read_table
from tests.compare import collect_sorted_rows
from tests.inputs import bigram
from tests.test_forecasts import load_yearly_counts


def compute_expected_curves(data_dir) -> pd.DataFrame:
    decade_counts = (
        load_yearly_counts(data_dir).T.groupby(lambda year: year // 10).sum().T
    )
    shares = decade_counts / decade_counts.sum()
    return shares.div(np.linalg.norm(shares, axis=1), axis=0)


def pairwise_distances(points: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
    rows = zip(targets.index, targets.values)
    columns = {name: np.linalg.norm(points.values - row, axis=1) for name, row in rows}
    return pd.DataFrame(columns, index=points.index)


def check_neighbor_accuracy(result: pd.DataFrame, curves: pd.DataFrame) -> float:
    """Assert invariants and return the share of neighbors within tolerance of the exact k-NN radius."""
    k = min(5, len(curves) - 1)
    result = result.sort_values(["phrase", "place"])
    assert list(result.place) == list(range(1, k + 1)) * len(curves)
    assert not result.duplicated(["phrase", "neighbor"]).any()
    assert (result.phrase != result.neighbor).all()
    assert (result.groupby("phrase").distance.diff().dropna() >= 0).all()
    diffs = curves.loc[result.phrase].values - curves.loc[result.neighbor].values
    assert np.allclose(result.distance, np.linalg.norm(diffs, axis=1))
    kth_distances = pd.Series(
        np.sort(pairwise_distances(curves, curves))[:, k], curves.index
    )
    return (result.distance <= 0.01 + 1.2 * kth_distances[result.phrase].values).mean()


def test_clusters_are_compact_and_converged(spark, sample_dir):
    curves = compute_expected_curves(sample_dir)
    clustered_df = predictions.trend_clusters(spark, sample_dir)
    result = clustered_df.toPandas().set_index("phrase").sort_index()
    centroids = curves.groupby(result.cluster_id).mean()
    distances = pairwise_distances(curves, centroids)
    assert list(centroids.index) == list(range(8))
    assert np.allclose(
        result.distance, distances.values[np.arange(len(curves)), result.cluster_id]
    )
    assert (distances.idxmin(axis=1) == result.cluster_id).mean() > 0.98
    assert (result.distance**2).sum() < 0.4 * (
        (curves - curves.mean()) ** 2
    ).values.sum()
    assert (
        centroids @ centroids.columns / centroids.sum(axis=1)
    ).is_monotonic_increasing


def test_clusters_are_independent_of_partitioning(spark, sample_dir, configure):
    bigrams_df = read_table(spark, sample_dir, "bigrams")
    expected = collect_sorted_rows(cluster_curves(decade_curves(bigrams_df), 8))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_sorted_rows(cluster_curves(decade_curves(bigrams_df).repartition(5), 8))
        == expected
    )


def test_empty_clusters_are_reseeded(spark, sample_dir, monkeypatch):
    curves_df = decade_curves(read_table(spark, sample_dir, "bigrams"))
    curve = np.array(curves_df.first().curve)
    monkeypatch.setattr(
        clusters, "_starting_centres", lambda *_: np.array([curve, -curve, -2 * curve])
    )
    assert collect_sorted_rows(
        cluster_curves(curves_df, 3).select("cluster_id").distinct()
    ) == [(0,), (1,), (2,)]


def test_neighbor_accuracy_on_one_million_random_curves(spark, tmp_path):
    num_curves = 1_000_000
    curves = np.exp(
        np.random.default_rng(0).normal(0, 0.5, (num_curves, 21)).cumsum(axis=1)
    )
    curves /= np.linalg.norm(curves, axis=1, keepdims=True)
    table = pa.table(
        {
            "phrase": pa.array(range(num_curves)).cast("string"),
            "curve": to_list_array(curves),
        }
    )
    pq.write_table(table, tmp_path / "curves.parquet", row_group_size=50_000)
    neighbors_df = neighbors.find_nearest_neighbors(
        spark.read.parquet(str(tmp_path)), 5
    )
    sample = neighbors_df.where(F.col("phrase").cast("int") % 2500 == 0).toPandas()
    kth_distances = {
        phrase: np.sqrt(2 - 2 * np.partition(curves @ curves[int(phrase)], -6)[-6])
        for phrase in set(sample.phrase)
    }
    assert len(sample) == 5 * 400
    assert (
        sample.distance <= 0.01 + 1.2 * sample.phrase.map(kth_distances)
    ).mean() > 0.97


def test_neighbor_accuracy_on_sample_data(spark, sample_dir):
    result = predictions.approx_trend_neighbors(spark, sample_dir).toPandas()
    assert check_neighbor_accuracy(result, compute_expected_curves(sample_dir)) > 0.98


def test_neighbor_accuracy_when_cells_exceed_block_size(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(neighbors, "BLOCK_SIZE", 64)
    result = predictions.approx_trend_neighbors(spark, sample_dir).toPandas()
    assert check_neighbor_accuracy(result, compute_expected_curves(sample_dir)) > 0.9


@pytest.mark.parametrize("copies", [0, 1, 3, 400])
def test_handles_few_or_duplicate_curves(spark, tables, monkeypatch, copies):
    monkeypatch.setattr(neighbors, "BLOCK_SIZE", 16)
    duplicates = [
        bigram(f"copy {n}", year, n + 1) for n in range(copies) for year in (1950, 1990)
    ]
    data_dir = tables(
        bigrams=[*duplicates, bigram("lone one", 1900, 1), bigram(None, 1800, 1)]
    )
    assignments = predictions.trend_clusters(spark, data_dir).toPandas()
    assert len(assignments) == copies + 1
    assert assignments.cluster_id.nunique() == min(copies + 1, 2)
    assert np.allclose(assignments.distance, 0)

    result = predictions.approx_trend_neighbors(spark, data_dir).toPandas()
    if copies == 0:
        assert result.empty
    else:
        assert check_neighbor_accuracy(result, compute_expected_curves(data_dir)) == 1
