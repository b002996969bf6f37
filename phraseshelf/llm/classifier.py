"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2016).

Words, word bigrams and within-word character n-grams are hashed to rows of an embedding table. A
document is represented by the mean of its embeddings, with the three feature types weighted
equally, and a softmax layer maps that to probabilities for labels 0 and 1. Both layers are trained
by stochastic gradient descent (SGD): each task trains on its partition, then models are averaged.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraseshelf.llm.tasks import (
    map_arrow_partitions,
    map_column_slices,
    broadcast_lazy,
    sanitized_text,
)
from phraseshelf.llm.texts import (
    combine_hashes,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
    run_ids,
    run_sums,
    iter_slices,
    split_words,
)
from phraseshelf.operators.batches import Batches
from phraseshelf.scratch import materialize

NGRAM_LENGTHS = (2, 3, 4)
_NUM_FEATURE_TYPES = 3
# Features use about 20 times as much memory as the input text.
_SLICE_BYTES = 2 * 1024**2


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `max_examples` caps the number of labeled rows sampled."""

    max_examples: int = 20_000
    bucket_bits: int = 18
    dimensions: int = 8
    learning_rate: float = 0.1
    epochs: int = 3
    # Minimum SGD steps per task per epoch. A task repeats its examples if needed to reach this.
    min_steps: int = 2_000
    tasks: int = 6
    seed: int = 0


class QualityModel(NamedTuple):
    """Model parameters: one embedding per hash bucket and a two-class output layer."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_quality_model(
    examples_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model to predict `label` from the full `text`, on at most `config.max_examples` rows.

    Rows are sampled by a hash of text and label, so duplicates count once and the result does not
    depend on partitioning. Rows with a label other than 0 or 1 are excluded, and null text is
    treated as empty. With no examples, the model scores every text 0.5.
    """
    rng = np.random.default_rng(config.seed)
    model = QualityModel(
        np.zeros((2**config.bucket_bits, config.dimensions), dtype=np.float32),
        rng.normal(size=(config.dimensions, 2)).astype(np.float32),
        np.zeros(2, dtype=np.float32),
    )
    sample_df = materialize(_sample_examples(examples_df, config))
    n_examples = sample_df.count()
    n_tasks = min(config.tasks, -(-n_examples // config.min_steps))
    for epoch in range(config.epochs if n_examples else 0):
        train_df = sample_df.withColumn("task", F.pmod("draw", F.lit(n_tasks)))
        n_passes = -(-config.min_steps * n_tasks // n_examples)
        model = _train_averaged_epoch(train_df, model, config, epoch, n_passes)
    return model


def score_quality(df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability of label 1 for the full `text`.

    Null or blank text is scored from the bias alone. Only `text` is read, so duplicate rows get the
    same score. Other columns are preserved, but an existing `score` column is overwritten.
    """
    # Mean pooling and the output layer are both linear, so precompute the logits for each bucket.
    bias = model.bias
    logit_table = (model.embeddings @ model.output).T.copy()
    get_logit_table = broadcast_lazy(df.sparkSession, lambda: logit_table)

    def score_texts(texts: pa.Array) -> pa.Array:
        features = HashedFeatures(texts, get_logit_table().shape[1])
        logits = np.column_stack(
            [features.averages(values) for values in get_logit_table()]
        )
        return pa.array(_softmax(logits + bias)[:, 1])

    return df.withColumn(
        "score",
        map_column_slices(score_texts, sanitized_text(), "DOUBLE", _SLICE_BYTES),
    )


class HashedFeatures:
    """Hashed word, word bigram and character n-gram features for a batch of texts."""

    def __init__(self, texts: pa.Array, buckets: int):
        self._words = words = split_words(texts)
        self._shift = np.uint64(64 - (buckets.bit_length() - 1))
        word_hashes = hash_words(words.distinct)
        self._of_word = self._bucket(word_hashes)
        current = word_hashes[words.codes]
        previous = np.roll(current, 1)
        previous[words.offsets[:-1][np.diff(words.offsets) > 0]] = 0
        # All repeated-word bigrams share one feature, so it generalizes to unseen words.
        self._of_pair = self._bucket(
            combine_hashes(previous, current) * (previous != current)
        )
        self._of_ngram, self._ngram_offsets = self._ngrams(words.distinct)

    def averages(self, values: np.ndarray) -> np.ndarray:
        """Average `values` over each text's buckets, returning 0 for texts with no words."""
        words = self._words
        word_sums = words.totals(values[self._of_word]) + run_sums(
            values[self._of_pair], words.offsets
        )
        ngram_sums = words.totals(run_sums(values[self._of_ngram], self._ngram_offsets))
        n_words = np.diff(words.offsets)
        n_ngrams = words.totals(np.diff(self._ngram_offsets))
        return (
            word_sums / np.maximum(n_words, 1) + ngram_sums / np.maximum(n_ngrams, 1)
        ) / _NUM_FEATURE_TYPES

    def of_text(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's sparse feature vector as distinct buckets and their pooling weights."""
        span = slice(*self._words.offsets[index : index + 2])
        codes = self._words.codes[span]
        offsets = self._ngram_offsets
        ngrams = self._of_ngram[
            concat_ranges(offsets[codes], offsets[codes + 1] - offsets[codes])
        ]
        feature_groups = (self._of_word[codes], self._of_pair[span], ngrams)
        sizes = np.array([len(group) for group in feature_groups])
        encoded = pa.array(np.concatenate(feature_groups)).dictionary_encode()
        feature_weights = np.repeat(
            1 / (_NUM_FEATURE_TYPES * np.maximum(sizes, 1)), sizes
        )
        bucket_weights = np.bincount(encoded.indices.to_numpy(), feature_weights)
        return encoded.dictionary.to_numpy(), bucket_weights.astype(np.float32)

    def _ngrams(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram buckets and per-word offsets, padding words with a space on each side."""
        padded = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
        remaining_chars = offsets[1:][run_ids(offsets)] - np.arange(len(code_points))
        hashes, buckets = code_points, []
        for length in range(2, max(NGRAM_LENGTHS) + 1):
            hashes = combine_hashes(hashes, np.roll(code_points, 1 - length))
            if length in NGRAM_LENGTHS:
                buckets.append(self._bucket(hashes))
        in_bounds = remaining_chars[:, None] >= NGRAM_LENGTHS
        return (
            np.column_stack(buckets)[in_bounds],
            lengths_to_offsets(in_bounds.sum(axis=1))[offsets],
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (combine_hashes(hashes, np.uint64(0)) >> self._shift).astype(np.int32)


def _sample_examples(examples_df: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample the examples with the lowest hashes, finding the cutoff without shuffling text."""
    labeled_df = examples_df.filter(F.col("label").isin(0, 1))
    cleaned_df = labeled_df.select(sanitized_text(), F.col("label").cast("int"))
    hashed_df = cleaned_df.withColumn(
        "draw", F.xxhash64("text", "label", F.lit(config.seed))
    )
    bottom_k_df = (
        hashed_df.select("draw").distinct().orderBy("draw").limit(config.max_examples)
    )
    cutoff = bottom_k_df.agg(F.max("draw")).first()[0]
    return hashed_df.filter(F.col("draw") <= F.lit(cutoff)).distinct()


def _train_averaged_epoch(
    train_df: DataFrame,
    model: QualityModel,
    config: TrainingConfig,
    epoch: int,
    n_passes: int,
) -> QualityModel:
    get_model = broadcast_lazy(train_df.sparkSession, lambda: model)
    learning_rate = config.learning_rate * (1 - epoch / config.epochs) ** 2

    def train_partition(batches: Batches) -> Batches:
        local_model = QualityModel(*(layer.copy() for layer in get_model()))
        rng = np.random.default_rng([config.seed, epoch])
        n_examples = 0
        for batch in batches:
            for chunk in (
                batch[span] for span in iter_slices(batch["text"], _SLICE_BYTES)
            ):
                features = HashedFeatures(chunk["text"], len(local_model.embeddings))
                vectors = [features.of_text(index) for index in range(len(chunk))]
                labels = chunk["label"].to_numpy()
                n_examples = n_examples + len(chunk)
                for index in rng.permutation(n_passes * len(chunk)) % len(chunk):
                    _sgd_step(
                        local_model, *vectors[index], labels[index], learning_rate
                    )
        if n_examples:
            layers = {
                name: [layer.tobytes()] for name, layer in local_model._asdict().items()
            }
            yield pa.record_batch(layers)

    shuffled_df = train_df.repartitionById(config.tasks, F.col("task").cast("int"))
    shuffled_df = shuffled_df.sortWithinPartitions(F.xxhash64("draw", F.lit(epoch)))
    schema = "embeddings BINARY, output BINARY, bias BINARY"
    task_models = map_arrow_partitions(
        shuffled_df.select("text", "label"), train_partition, schema
    ).toArrow()

    def average_layer(name: str) -> np.ndarray:
        layers = [
            np.frombuffer(value.as_buffer(), np.float32) for value in task_models[name]
        ]
        return np.mean(layers, axis=0).reshape(getattr(model, name).shape)

    return QualityModel(*map(average_layer, QualityModel._fields))


def _sgd_step(
    model: QualityModel,
    buckets: np.ndarray,
    weights: np.ndarray,
    label: int,
    learning_rate: float,
) -> None:
    """Update the model in place with one SGD step on a single example's cross-entropy loss."""
    embeddings, output, bias = model
    rows = embeddings.take(buckets, axis=0)
    hidden = weights @ rows
    error = _softmax(hidden @ output + bias)
    error[label] -= 1
    # Scale the step so the mean embedding moves about equally for long and short texts.
    step_size = learning_rate / (weights @ weights + 0.01)
    embeddings[buckets] = rows - np.outer(weights, step_size * (output @ error))
    # Every example updates the output layer, so it uses a lower learning rate.
    output -= np.outer(hidden, learning_rate / 10 * error)
    bias -= learning_rate / 10 * error


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
