"""Language identification using unigram models that marginalise over all segmentations.

Each language has its own distribution over the pieces of a fixed, shared vocabulary. A text's
likelihood is summed over all of its segmentations with the forward algorithm. Pieces never cross
word boundaries, so the sum factorises over words and each distinct word is scored once. The
probabilities are fitted by expectation-maximisation on the word counts of all labelled texts.

Even text in an unknown language has a most likely label. To detect this, each text is also scored
by a uniform baseline model and is flagged `familiar` only if some language beats that baseline.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phraseshelf.llm.lattice import Vocabulary
from phraseshelf.llm.tasks import (
    map_arrow_partitions,
    map_column_slices,
    broadcast_lazy,
    sanitized_text,
)
from phraseshelf.llm.texts import (
    SLICE_BYTES,
    ElementwiseCache,
    run_ids,
    iter_slices,
    split_words,
)
from phraseshelf.operators.batches import Batches, to_list_array
from phraseshelf.scratch import materialize

UNDETERMINED = "und"
# Bounds the size of the broadcast model: 128 kB per language with 32,000 pieces.
MAX_LANGUAGES = 500
# Fraction of each language's probability mass spread over all pieces, to cover unseen ones.
SMOOTHING = 1e-3
# Each word has one score per language, so slices shrink above this number of languages.
_SMALL_LANGUAGE_COUNT = 16
# Fallback prediction for text that cannot be scored.
_DEFAULT_PREDICTION = {"lang_pred": UNDETERMINED, "score": 0.0, "familiar": False}


@dataclass(frozen=True)
class LanguageModel:
    """The languages in alphabetical order, with their log priors and piece log probabilities."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    examples: DataFrame, vocabulary: Vocabulary, *, passes: int = 3
) -> LanguageModel:
    """Fit a model on the full `text` of every row that has a `lang` and contains a letter.

    Duplicate rows each count, and case is ignored. `passes` is the number of
    expectation-maximisation iterations. If no rows qualify, the model has no languages.
    """
    is_valid = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    labelled = examples.select(F.col("lang").cast("string"), sanitized_text()).filter(
        is_valid
    )
    language_counts = sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"There are more than {MAX_LANGUAGES} different values of lang."
        )
    languages = [language for language, _ in language_counts]
    log_probabilities = np.tile(_uniform_log_probs(vocabulary), (len(languages), 1))
    if languages:
        word_counts = materialize(_word_counts(labelled, languages))
        for _ in range(passes):
            piece_counts = _expected_piece_counts(
                word_counts, vocabulary, log_probabilities
            )
            probabilities = piece_counts / np.maximum(
                piece_counts.sum(axis=1, keepdims=True), 1
            )
            smoothed = (1 - SMOOTHING) * probabilities + SMOOTHING / len(
                vocabulary.pieces
            )
            log_probabilities = np.log(smoothed).astype(np.float32)
    doc_counts = np.array([count for _, count in language_counts], dtype=float)
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(vocabulary, languages, log_priors, log_probabilities)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and its probability as `score`.

    The score is relative to the known languages only; `familiar` flags whether the text is in any.

    Text that is null or has no letters gets "und", a score of 0 and `familiar` false, as does all
    text if the model has no languages. Ties are broken alphabetically. Only the text is read, so
    duplicate rows get identical results. These three columns are overwritten; others are preserved.
    """
    prediction = _predict_language(documents.sparkSession, model)
    return documents.withColumns(
        {name: prediction[name] for name in _DEFAULT_PREDICTION}
    )


def filter_identified_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.65,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: all known) with at least `min_score`.

    Rows are returned unchanged. Text that is null, has no letters or is in a language unseen in
    training is dropped.
    """
    prediction = _predict_language(documents.sparkSession, model)
    is_target_language = prediction["lang_pred"].isin(
        model.languages if languages is None else languages
    )
    return documents.filter(
        is_target_language & prediction["familiar"] & (prediction["score"] >= min_score)
    )


def _word_counts(labelled: DataFrame, languages: list[str]) -> DataFrame:
    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                words = split_words(batch["text"][row_slice])
                language_ids = pc.index_in(
                    batch["lang"][row_slice], pa.array(languages)
                ).to_numpy()
                packed_keys = (
                    language_ids.astype(np.int64)[run_ids(words.offsets)] << 32
                    | words.codes
                )
                packed_keys, counts = np.unique(packed_keys, return_counts=True)
                word_values = words.distinct.take(packed_keys & 0xFFFFFFFF)
                columns = {
                    "language": packed_keys >> 32,
                    "word": _normalize_words(word_values),
                    "count": counts,
                }
                yield pa.record_batch(columns).filter(_has_letter(word_values))

    partial_counts = map_arrow_partitions(
        labelled, count_words, "language BIGINT, word STRING, count BIGINT"
    )
    return partial_counts.groupBy("language", "word").agg(F.sum("count").alias("count"))


def _expected_piece_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language over all words and segmentations (the E-step)."""
    get_params = broadcast_lazy(
        word_counts.sparkSession, lambda: (vocabulary, log_probabilities)
    )

    def accumulate_counts(batches: Batches) -> Batches:
        vocab, log_probs = get_params()
        piece_counts = np.zeros(log_probs.shape)
        for batch in batches:
            language_ids = batch["language"].to_numpy()
            counts = batch["count"].to_numpy()
            for lattice, word_indices in vocab.lattices(batch["word"]):
                lattice.add_expected_uses(
                    piece_counts,
                    log_probs,
                    language_ids[word_indices],
                    counts[word_indices],
                )
        flat_indices = np.flatnonzero(piece_counts)
        yield pa.record_batch(
            {"cell": flat_indices, "uses": piece_counts.reshape(-1)[flat_indices]}
        )

    partial_counts = map_arrow_partitions(
        word_counts, accumulate_counts, "cell BIGINT, uses DOUBLE"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.zeros(log_probabilities.size)
    piece_counts[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return piece_counts.reshape(log_probabilities.shape)


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            *(F.lit(value).alias(name) for name, value in _DEFAULT_PREDICTION.items())
        )
    get_score_cache = broadcast_lazy(
        spark, lambda: ElementwiseCache(lambda words: _score_words(model, words))
    )
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        words = split_words(texts)
        word_scores = (
            get_score_cache()(words.distinct)
            .flatten()
            .to_numpy()
            .reshape(-1, len(labels))
        )
        totals = np.column_stack(
            [words.totals(column.copy()) for column in word_scores.T]
        )
        log_likelihoods = totals[:, :-1]
        baseline = totals[:, -1]
        has_letter = baseline < 0
        log_joint = log_likelihoods + log_priors
        label_indices = np.where(has_letter, log_joint.argmax(axis=1), len(log_priors))
        score = has_letter / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
        is_known_language = log_likelihoods.max(axis=1) > baseline
        columns = [
            pa.array(labels).take(label_indices),
            pa.array(score),
            pa.array(is_known_language),
        ]
        return pa.StructArray.from_arrays(columns, list(_DEFAULT_PREDICTION))

    max_slice_bytes = (
        SLICE_BYTES
        * _SMALL_LANGUAGE_COUNT
        // max(len(model.languages), _SMALL_LANGUAGE_COUNT)
    )
    schema = "lang_pred STRING, score DOUBLE, familiar BOOLEAN"
    return map_column_slices(predict_batch, sanitized_text(), schema, max_slice_bytes)


def _score_words(model: LanguageModel, words: pa.Array) -> pa.ListArray:
    """Return each word's log likelihood under each language, then under the uniform baseline.

    Words without letters score 0.
    """
    distributions = [*model.log_probabilities, _uniform_log_probs(model.vocabulary)]
    scores = np.zeros((len(distributions), len(words)))
    valid_indices = np.flatnonzero(_has_letter(words))
    for lattice, word_indices in model.vocabulary.lattices(
        _normalize_words(words.take(valid_indices))
    ):
        for totals, log_probabilities in zip(scores, distributions):
            np.add.at(
                totals,
                valid_indices[word_indices],
                lattice.log_likelihoods(log_probabilities),
            )
    return to_list_array(np.ascontiguousarray(scores.T, dtype=np.float32))


def _uniform_log_probs(vocabulary: Vocabulary) -> np.ndarray:
    return np.full(
        len(vocabulary.pieces), -np.log(len(vocabulary.pieces)), dtype=np.float32
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and prepend a space, the vocabulary's word-start marker."""
    return pc.utf8_replace_slice(pc.utf8_lower(words), 0, 0, " ")


def _has_letter(words: pa.Array) -> pa.Array:
    return pc.match_substring_regex(words, r"\pL")
