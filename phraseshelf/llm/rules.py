"""Quality rules combined by weak supervision.

Each rule votes for or against a document, or abstains. No ground-truth labels are needed:
expectation-maximization estimates each rule's accuracy on good and bad documents from agreement
between rules across the corpus (Dawid and Skene, 1979). Documents are filtered on their posterior
probability of being good, so one unreliable rule cannot veto a document as it would if every rule
had to pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.llm.signals import text_counts
from phraseshelf.scratch import materialize

FOR, ABSTAIN, AGAINST = 1, 0, -1

# Documents that are shorter or more repetitive than this are rejected regardless of the votes.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Caps the number of distinct vote patterns at 3^12, regardless of corpus size.
MAX_RULES = 12

# Priors and their weight as a pseudo-count of documents. They assume that most documents are good,
# and that a rule rarely votes against a good document but detects only some kinds of bad ones.
_PRIORS = {"good_share": 0.8, "accuracy_on_good": 0.98, "accuracy_on_bad": 0.5}
_PRIOR_WEIGHT = 10
_TOLERANCE = 1e-9
_MAX_STEPS = 100_000


@dataclass(frozen=True)
class QualityRule:
    """A labeling function on a ratio of counts: FOR within `good`, AGAINST outside `tolerated`."""

    name: str
    count: str
    total: str
    good: tuple[float, float]
    tolerated: tuple[float, float]
    min_total: int = 1

    def vote(self, counts: Column) -> Column:
        """Return the vote. Abstain if the ratio is only tolerated or the total is below `min_total`."""
        total = counts[self.total]
        ratio = F.when(total >= self.min_total, counts[self.count] / total)
        out_of_range = ~ratio.between(*self.tolerated)
        return (
            F.when(ratio.between(*self.good), FOR)
            .when(out_of_range, AGAINST)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", (0, 0.02), (0, 0.1)),
    QualityRule("word_length", "word_chars", "n_words", (3.5, 8), (3, 10)),
    QualityRule("letters", "n_letter_words", "n_words", (0.9, 1), (0.8, 1)),
    QualityRule("plain_words", "n_plain_words", "n_words", (0.85, 1), (0.7, 1)),
    QualityRule(
        "short_words",
        "n_short_words",
        "n_words",
        (0.15, 0.7),
        (0.05, 0.85),
        min_total=30,
    ),
    QualityRule("capitals", "n_capital_words", "n_words", (0, 0.1), (0, 0.4)),
    QualityRule("noise", "n_noisy_words", "n_words", (0, 0.02), (0, 0.15)),
    QualityRule(
        "sentences",
        "n_sentence_ends",
        "n_words",
        (0.02, 0.25),
        (0.004, 0.5),
        min_total=50,
    ),
    QualityRule("echoes", "n_echo_words", "n_words", (0, 0.08), (0, 0.25)),
    QualityRule("repeated_windows", "n_repeat_words", "n_words", (0, 0.2), (0, 0.45)),
    QualityRule(
        "repeated_lines", "n_dup_lines", "n_lines", (0, 0.1), (0, 0.4), min_total=4
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and bad documents."""

    rules: Sequence[QualityRule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and the weights of FOR and AGAINST votes."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_bad
        prior = np.log(self.good_share / (1 - self.good_share))
        return (
            float(prior),
            np.log(sensitivity / (1 - specificity)),
            np.log((1 - sensitivity) / specificity),
        )

    def probability(self, counts: Column) -> Column:
        """Return the posterior probability that a document with these counts is good."""
        log_odds, for_weights, against_weights = self.log_odds()
        for rule, for_weight, against_weight in zip(
            self.rules, for_weights.tolist(), against_weights.tolist()
        ):
            log_odds += F.lit([against_weight, 0.0, for_weight])[
                rule.vote(counts) - AGAINST
            ]
        return 1 / (1 + F.exp(-log_odds))


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id`, counts over its full `text`, and quality results.

    `base_failed` flags texts that are too short or too repetitive. `kept` flags the remaining texts
    whose `quality_probability` is at least `min_probability`. `objections` lists the rules that
    voted against the document.

    Null or blank text has zero counts and fails. Duplicate rows and rows with a null ID are
    evaluated normally. Other columns are ignored. Empty input yields empty output.
    """
    with_counts = materialize(documents.select("doc_id", text_counts().alias("counts")))
    counts = F.col("counts")
    probability = fit_label_model(with_counts, counts, rules).probability(counts)
    failed_rules = [F.when(rule.vote(counts) == AGAINST, rule.name) for rule in rules]
    return with_counts.select(
        "doc_id",
        "counts.*",
        _fails_base_checks(counts).alias("base_failed"),
        (~_fails_base_checks(counts) & (probability >= min_probability)).alias("kept"),
        probability.alias("quality_probability"),
        F.concat_ws(",", *failed_rules).alias("objections"),
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, preserving all columns.

    Counts are computed twice, to fit and to filter, which is cheaper than shuffling the texts.
    """
    with_counts = documents.select(
        F.struct("*").alias("row"), text_counts().alias("counts")
    )
    counts = F.col("counts")
    probability = fit_label_model(with_counts, counts, rules).probability(counts)
    return with_counts.filter(
        ~_fails_base_checks(counts) & (probability >= min_probability)
    ).select("row.*")


def fit_label_model(
    df: DataFrame, counts: Column, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Fit the label model on all rows with EM, collecting only the vote pattern frequencies."""
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"There must be between 1 and {MAX_RULES} rules.")
    vote_cols = [
        rule.vote(counts).alias(f"vote_{index}") for index, rule in enumerate(rules)
    ]
    patterns = np.array(df.groupBy(vote_cols).count().collect()).reshape(
        -1, len(rules) + 1
    )
    patterns = np.unique(patterns, axis=0)
    voted_for = patterns[:, :-1] == FOR
    voted_against = patterns[:, :-1] == AGAINST
    voted = voted_for | voted_against
    frequency = patterns[:, -1]

    def estimate_model(good_counts: np.ndarray, bad_counts: np.ndarray) -> LabelModel:
        return LabelModel(
            rules,
            _smoothed_rate(
                "good_share", good_counts.sum(), good_counts.sum() + bad_counts.sum()
            ),
            _smoothed_rate(
                "accuracy_on_good", good_counts @ voted_for, good_counts @ voted
            ),
            _smoothed_rate(
                "accuracy_on_bad", bad_counts @ voted_against, bad_counts @ voted
            ),
        )

    posterior = np.zeros(len(patterns))
    model = estimate_model(posterior, posterior)
    for _ in range(_MAX_STEPS):
        prior, for_weights, against_weights = model.log_odds()
        log_odds = prior + voted_for @ for_weights + voted_against @ against_weights
        previous_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_odds))
        model = estimate_model(frequency * posterior, frequency * (1 - posterior))
        if np.allclose(previous_posterior, posterior, rtol=0, atol=_TOLERANCE):
            return model
    raise RuntimeError("The rules' accuracies did not settle.")


def _smoothed_rate(
    prior_name: str, successes: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    return (successes + _PRIOR_WEIGHT * _PRIORS[prior_name]) / (trials + _PRIOR_WEIGHT)


def _fails_base_checks(counts: Column) -> Column:
    num_words = counts["n_words"]
    return (num_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * num_words
    )
