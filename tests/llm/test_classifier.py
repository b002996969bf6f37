"""Tests for the quality classifier."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from phraseshelf.llm import jobs
from phraseshelf.llm.classifier import (
    HashedFeatures,
    TrainingConfig,
    fit_quality_model,
    score_quality,
)
from tests.compare import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

FAST_TRAINING = TrainingConfig(bucket_bits=12, epochs=2, min_steps=500)


def test_classifies_held_out_samples(spark, large_sample_dir):
    scored_df = jobs.classify_quality(spark, large_sample_dir)
    results = scored_df.join(
        jobs.read(spark, large_sample_dir, "labels"), "doc_id"
    ).toPandas()
    assert results.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in results.doc_id
    ]
    assert (results.predicted == (results.score >= 0.7)).all()
    positive_rate_by_label = (
        results[results.held_out].groupby("quality").predicted.mean()
    )
    assert positive_rate_by_label[1] > 0.98 and positive_rate_by_label[0] < 0.05


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = jobs.read(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = jobs.read(spark, sample_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    scores = [
        jobs.classify_quality(spark, data_dir)
        for data_dir in (sample_dir, str(tmp_path))
    ]
    assert np.array(collect_sorted_rows(scores[0])) == pytest.approx(
        np.array(collect_sorted_rows(scores[1]))
    )


def test_scoring_and_training_use_same_features():
    features = HashedFeatures(
        pa.array([text or "" for text in [*EDGE_CASE_TEXTS, generate_text(500)]]), 1024
    )
    values = np.random.default_rng(0).normal(size=1024)
    vectors = [features.of_text(index) for index in range(len(EDGE_CASE_TEXTS) + 1)]
    expected = [weights @ values[buckets] for buckets, weights in vectors]
    assert features.averages(values) == pytest.approx(expected, abs=1e-6)


def test_trains_on_edge_cases_and_scores_full_text(spark, documents):
    # The negative examples are deliberately corrupted for the test.
    positives = [(generate_text(60, seed), 1) for seed in range(40)]
    negatives = [(text.replace(" ", "$$$ "), 0) for text, _ in positives]
    edge_cases = [
        (None, 0),
        ("", 1),
        ("unlabelled", None),
        ("out of range", 7),
        positives[0],
    ]
    train_df = spark.createDataFrame(
        [*positives, *negatives, *edge_cases], "text STRING, label INT"
    )
    model = fit_quality_model(with_conflicting_columns(train_df), FAST_TRAINING)
    text_with_corrupt_tail = generate_text(500, 77) + generate_text(50_000, 78).replace(
        " ", "$$$ "
    )
    rows = [
        *EDGE_CASE_TEXTS,
        (-1, generate_text(80, 79)),
        (None, generate_text(80, 79)),
        (-2, text_with_corrupt_tail),
    ]
    scored_df = score_quality(with_conflicting_columns(documents(rows)), model)
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[0] == scores[1] == scores[2]
    )
    assert scores[-1] == scores[None] > 0.9 and scores[-2] < 0.1


def test_empty_training_set_gives_neutral_score(spark, documents):
    model = fit_quality_model(
        spark.createDataFrame([], "text STRING, label INT"), FAST_TRAINING
    )
    assert collect_sorted_rows(score_quality(documents(["any text"]), model)) == [
        (0, "any text", 0.5)
    ]
    assert score_quality(documents([]), model).collect() == []
