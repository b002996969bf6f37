"""Tests for text statistics and the quality rules that vote on them."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from phraseshelf.llm import jobs
from phraseshelf.llm.rules import (
    QualityRule,
    fit_label_model,
    evaluate_quality,
    drop_low_quality,
)
from tests.compare import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(text):
    words = re.findall(WORD_PATTERN, text := text or "")
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_sample_counts_match_reference(spark, sample_dir, sample_documents):
    evaluated_df = jobs.apply_quality_rules(spark, sample_dir)
    expected = [
        (row["doc_id"], *compute_expected_counts(row["text"]))
        for row in sample_documents
    ]
    assert collect_sorted_rows(evaluated_df.select("doc_id", *BASE_COLUMNS)) == sorted(
        expected
    )


def test_edge_case_counts_match_reference(documents):
    repetition_cases = [
        "a b c",
        "a b c",
        "a a a a",
        "x\nx\n \n \nx \nx\r\nx",
        "a b c d a b c",
        "a b",
    ]
    texts = [*EDGE_CASE_TEXTS, *repetition_cases, generate_text(700_000)]
    evaluated_df = evaluate_quality(with_conflicting_columns(documents(texts)))
    expected = [
        (doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(evaluated_df.select("doc_id", *BASE_COLUMNS)) == expected


def test_predictions_agree_with_unseen_labels(spark, large_sample_dir):
    evaluated_df = jobs.apply_quality_rules(spark, large_sample_dir)
    results = evaluated_df.join(
        jobs.read(spark, large_sample_dir, "labels"), "doc_id"
    ).toPandas()
    assert not (results.kept & results.base_failed).any()
    base_passed = results[~results.base_failed]
    assert base_passed[base_passed.quality == 1].kept.mean() > 0.99
    assert base_passed[base_passed.quality == 0].kept.mean() < 0.05


def test_label_model_recovers_accuracies_from_rule_agreement(spark):
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    is_good = rng.random(20_000) < 0.7
    votes = {
        f"rule{index}": np.where(
            rng.random(len(is_good)) < 0.2,
            1,
            2 * (is_good != (rng.random(len(is_good)) < accuracy)),
        )
        for index, accuracy in enumerate(accuracies)
    }
    votes_df = spark.createDataFrame(pd.DataFrame(votes).assign(one=1))
    rules = [
        QualityRule(name, name, "one", good=(0, 0), tolerated=(0, 1)) for name in votes
    ]
    model = fit_label_model(votes_df, F.struct(votes_df.columns), rules)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)


def test_tolerates_single_rule_violation_but_drops_corrupted_text(documents):
    clean_texts = [generate_text(200, seed) for seed in range(30)]
    text_with_repeated_lines = generate_text(300, 99).replace("\n", " ") + "\nla la" * 5
    # Deliberately corrupted for the test.
    corrupted_texts = [
        clean_texts[0].replace(" ", "### "),
        clean_texts[1].upper().replace(" ", "!! "),
    ]
    texts = [
        *clean_texts,
        text_with_repeated_lines,
        *corrupted_texts,
        None,
        "too short",
        (0, clean_texts[0]),
        (None, clean_texts[2]),
    ]
    df = with_conflicting_columns(documents(texts))
    filtered_df = drop_low_quality(df)
    assert filtered_df.columns == df.columns
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (None,),
        (0,),
        *((doc_id,) for doc_id in range(31)),
    ]
    evaluated_df = evaluate_quality(df)
    assert collect_sorted_rows(
        evaluated_df.where("kept").select("doc_id")
    ) == collect_sorted_rows(filtered_df.select("doc_id"))
    assert evaluated_df.where("doc_id = 30").first().objections == "repeated_lines"


def test_empty_input_returns_no_rows(documents):
    assert (
        evaluate_quality(documents([])).collect()
        == drop_low_quality(documents([])).collect()
        == []
    )
