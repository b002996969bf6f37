"""Statistical randomness tests for strings, implemented as column expressions.

A string's encoding is inferred from its characters. In a random key, symbols are independent and
uniformly distributed over that alphabet. Three tests check this null hypothesis: a chi-squared
uniformity test, a runs test on digits, uppercase and lowercase letters, and serial correlation.
"""

import math
from collections import Counter
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from phraseshelf.llm.spans import let

_ALPHANUMERIC = digits + ascii_uppercase + ascii_lowercase
_CHAR_CLASSES = str.maketrans(
    "+/-_" + _ALPHANUMERIC, "+" * 4 + "0" * 10 + "A" * 26 + "a" * 26
)
_MIXED_CASE = "(?=.+[A-Z])(?=.*[a-z])"
# Symbols are grouped into bins with at least this expected count, as the chi-squared test requires.
_MIN_EXPECTED_PER_BIN = 5


class Encoding(NamedTuple):
    """An alphabet and the regex that identifies strings drawn from it."""

    name: str
    pattern: str
    alphabet: str

    def as_struct(self) -> Column:
        """Return `name`, `alphabet` and the probabilities that 2 and 3 symbols share a class."""
        class_sizes = Counter(self.alphabet.translate(_CHAR_CLASSES)).values()
        class_probabilities = [size / len(self.alphabet) for size in class_sizes]
        return F.struct(
            F.lit(self.name).alias("name"),
            F.lit(self.alphabet).alias("alphabet"),
            F.lit(sum(p**2 for p in class_probabilities)).alias("two_alike"),
            F.lit(sum(p**3 for p in class_probabilities)).alias("three_alike"),
        )


# The first match wins. Single-case letters with no digits are treated as a word, not an encoding.
ENCODINGS = (
    Encoding("decimal", "[0-9]{24,}", digits),
    Encoding("hex", "(?=.*[a-f])[0-9a-f]+", digits + "abcdef"),
    Encoding("hex", "(?=.*[A-F])[0-9A-F]+", digits + "ABCDEF"),
    Encoding("base32", "(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+", ascii_uppercase + "234567"),
    Encoding("base36", "(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+", digits + ascii_uppercase),
    Encoding("base36", "(?=.*[0-9])(?=.*[a-z])[0-9a-z]+", digits + ascii_lowercase),
    Encoding("base62", _MIXED_CASE + "[0-9A-Za-z]+", _ALPHANUMERIC),
    Encoding("base64", _MIXED_CASE + "[0-9A-Za-z+/]+", "+/" + _ALPHANUMERIC),
    Encoding("base64url", _MIXED_CASE + "[0-9A-Za-z_-]+", "-_" + _ALPHANUMERIC),
)


def infer_encoding(text: Column) -> Column:
    """Return the text's encoding as a struct, or null if none matches."""
    return F.coalesce(
        *(F.when(text.rlike(f"^{e.pattern}$"), e.as_struct()) for e in ENCODINGS)
    )


def combined_p_value(text: Column, encoding: Column) -> Column:
    """Combine the p-values of the randomness tests using Fisher's method."""
    neg_log_sum = _sum(randomness_p_values(text, encoding), lambda p: -F.ln(p + 1e-300))
    has_runs_test = _has_multiple_char_classes(encoding).cast("int")
    return let(
        neg_log_sum,
        lambda s: F.least(F.exp(-s) * (1 + s + has_runs_test * s * s / 2), F.lit(1.0)),
    )


def randomness_p_values(text: Column, encoding: Column) -> Column:
    """Return the p-values of the uniformity, runs and serial correlation tests."""
    alphabet = encoding["alphabet"]
    alphabet_size = F.length(alphabet)

    def compute_p_values(values: Column) -> Column:
        runs_p = _runs_p_value(text, encoding)
        return F.array(
            _uniformity_p_value(values, alphabet_size),
            runs_p,
            _serial_correlation_p_value(values, alphabet_size),
        )

    symbol_indices = F.transform(
        F.split(text, ""), lambda char: F.position(char, alphabet) - 1
    )
    return let(symbol_indices, compute_p_values)


def _uniformity_p_value(values: Column, alphabet_size: Column) -> Column:
    sample_size = F.size(values).cast("double")

    def chi_squared_term(edges: Column) -> Column:
        observed = F.size(
            F.filter(values, lambda value: (value >= edges[0]) & (value < edges[1]))
        )
        expected = sample_size * (edges[1] - edges[0]) / alphabet_size
        return F.pow(observed - expected, 2) / expected

    def chi_squared_p_value(num_bins: Column) -> Column:
        def bin_term(bin_number: Column) -> Column:
            edges = [
                F.floor(i * alphabet_size / num_bins)
                for i in (bin_number - 1, bin_number)
            ]
            return let(F.array(edges), chi_squared_term)

        statistic = _sum(F.sequence(F.lit(1), num_bins), bin_term)
        variance = 2 / (9 * (num_bins - 1))
        # The cube root of a chi-squared variable is nearly normal (Wilson and Hilferty, 1931).
        return _normal_upper_tail(
            (F.cbrt(statistic / (num_bins - 1)) - 1 + variance) / F.sqrt(variance)
        )

    return let(
        F.greatest(
            F.least(F.floor(sample_size / _MIN_EXPECTED_PER_BIN), alphabet_size),
            F.lit(2),
        ),
        chi_squared_p_value,
    )


def _runs_p_value(text: Column, encoding: Column) -> Column:
    num_runs = F.regexp_count(text, F.lit("[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"))
    num_pairs = F.length(text) - 1
    p_pair = encoding["two_alike"]
    p_triple = encoding["three_alike"]
    variance = num_pairs * p_pair * (1 - p_pair) + 2 * (num_pairs - 1) * (
        p_triple - p_pair * p_pair
    )
    p_value = _two_tailed_p_value(
        (num_runs - 1 - num_pairs * (1 - p_pair)) / F.sqrt(variance)
    )
    return F.when(_has_multiple_char_classes(encoding), p_value).otherwise(1.0)


def _has_multiple_char_classes(encoding: Column) -> Column:
    """Return whether the runs test applies. A digits-only string is always a single run."""
    return encoding["two_alike"] < 1


def _serial_correlation_p_value(values: Column, alphabet_size: Column) -> Column:
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    num_pairs = F.size(values) - 1

    def lag_product(index: Column) -> Column:
        return (values[index - 1] - mean) * (values[index] - mean)

    return _two_tailed_p_value(
        _sum(F.sequence(F.lit(1), num_pairs), lag_product)
        / variance
        / F.sqrt(num_pairs)
    )


def _sum(elements: Column, term: Callable[[Column], Column]) -> Column:
    return F.aggregate(elements, F.lit(0.0), lambda acc, x: acc + term(x))


def _two_tailed_p_value(z: Column) -> Column:
    return 2 * _normal_upper_tail(F.abs(z))


def _normal_upper_tail(z: Column) -> Column:
    """Approximate the standard normal survival function (Abramowitz and Stegun, 26.2.16)."""

    def survival_function(value: Column) -> Column:
        density = F.exp(-value * value / 2) / math.sqrt(2 * math.pi)
        polynomial = let(
            1 / (1 + 0.33267 * F.abs(value)),
            lambda t: t * (0.4361836 + t * (-0.1201676 + t * 0.9372980)),
        )
        return let(
            density * polynomial,
            lambda tail: F.when(value >= 0, tail).otherwise(1 - tail),
        )

    return let(z, survival_function)
