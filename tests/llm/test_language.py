"""Tests for segmentation lattice likelihoods and the language identification built on them."""

import math

import numpy as np
import pyarrow as pa
import pytest

from phraseshelf.llm import jobs
from phraseshelf.llm.language import (
    fit_language_model,
    identify_languages,
    filter_identified_languages,
)
from phraseshelf.llm.lattice import Lattice, Vocabulary
from tests.compare import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

SMALL_VOCABULARY = Vocabulary(["ab", "ba", "aba", "abab", "é", "aé", "bbb"])
WORDS = ["a", "ababa", "aébbbbab", "zé"]


def spellings(remaining: bytes):
    if not remaining:
        yield []
    for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *suffix_ids]
                for suffix_ids in spellings(remaining[len(piece) :])
            )


@pytest.fixture(scope="module")
def probabilities():
    return np.random.default_rng(0).dirichlet(
        np.ones(len(SMALL_VOCABULARY.pieces)), size=2
    )


@pytest.fixture(scope="module")
def model(spark):
    # Both languages are synthetic.
    rows = [
        (generate_text(300), "one"),
        ("qwx yyf wqf " * 100, "two"),
        ("no label", None),
        (None, "none"),
    ]
    train_df = spark.createDataFrame(
        [*rows, ("12 !", "digits")], "text STRING, lang STRING"
    )
    return fit_language_model(with_conflicting_columns(train_df), SMALL_VOCABULARY)


def test_forward_pass_sums_over_all_segmentations(probabilities):
    likelihoods = [
        sum(
            probabilities[0][segmentation].prod()
            for segmentation in spellings(w.encode())
        )
        for w in WORDS
    ]
    actual = Lattice(SMALL_VOCABULARY, pa.array(WORDS)).log_likelihoods(
        np.log(probabilities[0])
    )
    assert actual == pytest.approx(np.log(likelihoods))


def test_expected_counts_are_weighted_over_all_segmentations(probabilities):
    language_ids = np.array([0, 1, 0, 1])
    counts = np.array([1, 2, 3, 4])
    expected, actual = np.zeros((2, *probabilities.shape))
    for word, language_id, count in zip(WORDS, language_ids, counts):
        segmentations = list(spellings(word.encode()))
        weights = np.array(
            [
                probabilities[language_id][segmentation].prod()
                for segmentation in segmentations
            ]
        )
        for segmentation, weight in zip(segmentations, weights / weights.sum()):
            np.add.at(expected[language_id], segmentation, count * weight)
    Lattice(SMALL_VOCABULARY, pa.array(WORDS)).add_expected_uses(
        actual, np.log(probabilities), language_ids, counts
    )
    assert actual == pytest.approx(expected)


def test_scores_every_byte_of_very_long_word(probabilities):
    actual = Lattice(SMALL_VOCABULARY, pa.array(["z" * 100_000])).log_likelihoods(
        np.log(probabilities[0])
    )
    assert actual[0] == pytest.approx(
        100_000 * math.log(probabilities[0][SMALL_VOCABULARY.pieces.index(b"z")])
    )


@pytest.mark.parametrize("word", ["ab" * 700, "b" * 999, "aébbbzabab" * 8000], ids=len)
def test_lattices_cover_all_segmentations_of_long_word(word, probabilities):
    data = word.encode()
    log_probs = np.log(probabilities)
    log_prob_by_piece = dict(zip(SMALL_VOCABULARY.pieces, log_probs[0]))
    forward = [0.0]
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(end - 4, 0), end)
            if data[start:end] in log_prob_by_piece
        ]
        forward.append(
            np.logaddexp.reduce(
                [
                    forward[start] + log_prob_by_piece[data[start:end]]
                    for start in starts
                ]
            )
        )
    actual = np.zeros(3)
    piece_counts = np.zeros(log_probs.shape)
    for lattice, word_indices in SMALL_VOCABULARY.lattices(pa.array(["ba", word, "a"])):
        np.add.at(actual, word_indices, lattice.log_likelihoods(log_probs[0]))
        lattice.add_expected_uses(
            piece_counts, log_probs, np.zeros_like(word_indices), word_indices == 1
        )
    assert actual[1] == pytest.approx(forward[-1], rel=1e-10)
    assert piece_counts[0] @ list(map(len, SMALL_VOCABULARY.pieces)) == pytest.approx(
        len(data)
    )


def test_identifies_languages_of_held_out_samples(spark, sample_dir):
    predictions_df = jobs.predict_languages(spark, sample_dir)
    results = predictions_df.join(
        jobs.read(spark, sample_dir, "documents"), "doc_id"
    ).toPandas()
    held_out = results[results.held_out]
    assert (
        0.15 < len(held_out) / len(results) < 0.25 and results.score.between(0, 1).all()
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97
    high_quality = (
        jobs.read(spark, sample_dir, "labels").where("quality = 1").toPandas()
    )
    assert held_out.merge(high_quality, on="doc_id").familiar.all()


def test_only_texts_without_letters_are_undetermined(documents, model):
    assert model.languages == ["one", "two"]
    df = with_conflicting_columns(documents([*EDGE_CASE_TEXTS, (-1, "12 ... 😀")]))
    for row in identify_languages(df, model).collect():
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in model.languages and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_filter_uses_full_text_and_keeps_rows_unchanged(documents, model):
    mixed_text = generate_text(500) + " qwx yyf" * 20_000
    df = with_conflicting_columns(
        documents([(None, mixed_text), (1, "yyf"), (1, "yyf"), (2, generate_text(9))])
    )
    filtered_df = filter_identified_languages(df, model, languages=["two"])
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        df.where("doc_id IS DISTINCT FROM 2")
    )


def test_drops_unknown_language_despite_high_score(documents, model):
    unknown_language_texts = [
        "Это текст на другом языке. " * 20,
        "日本語のテキスト、空白なし。" * 20,
    ]
    text_with_quote = f"{generate_text(200, 1)} Это цитата."
    df = documents(
        [
            *(f"{generate_text(10)} {text}" for text in unknown_language_texts),
            text_with_quote,
        ]
    )
    predictions = identify_languages(df, model).orderBy("doc_id").collect()
    assert all(row.score > 0.99 for row in predictions)
    assert [row.familiar for row in predictions] == [False, False, True]
    assert collect_sorted_rows(filter_identified_languages(df, model)) == [
        (2, text_with_quote)
    ]


def test_tie_predicts_first_language_and_is_dropped_as_low_confidence(spark, documents):
    train_df = spark.createDataFrame(
        [("same", "zz"), ("same", "aa")], "text STRING, lang STRING"
    )
    tied_model = fit_language_model(train_df, SMALL_VOCABULARY, passes=1)
    predictions_df = identify_languages(documents(["same"]), tied_model)
    assert collect_sorted_rows(predictions_df) == [(0, "same", "aa", 0.5, True)]
    assert filter_identified_languages(documents(["same"]), tied_model).collect() == []


def test_handles_empty_training_set_and_empty_input(spark, documents, model):
    empty_model = fit_language_model(
        spark.createDataFrame([], "text STRING, lang STRING"), SMALL_VOCABULARY
    )
    predictions_df = identify_languages(documents(["text"]), empty_model)
    assert collect_sorted_rows(predictions_df) == [(0, "text", "und", 0.0, False)]
    assert identify_languages(documents([]), model).collect() == []
