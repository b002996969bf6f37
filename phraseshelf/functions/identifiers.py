"""Book identifier helpers. A volume's `isbn13` holds its first identifier, regardless of scheme."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISBN13 = r"\A[0-9]{13}\z"
_ISBN10 = r"\A[0-9]{9}[0-9Xx]\z"
_ISBN10_PREFIX = "978"


def detect_scheme(identifier: Column) -> Column:
    """Classify the raw identifier by format as 'missing', 'isbn13', 'isbn10' or 'other'."""
    return (
        F.when(identifier.isNull() | (identifier == ""), "missing")
        .when(identifier.rlike(_ISBN13), "isbn13")
        .when(identifier.rlike(r"\A[0-9]{9}[0-9X]\z"), "isbn10")
        .otherwise("other")
    )


def normal_isbn(identifier: Column) -> Column:
    """Normalize an ISBN to ISBN-13, ignoring hyphens and spaces. Return null for non-ISBNs.

    Check digits are not validated, but a new one is computed when converting an ISBN-10.
    """
    digits = _strip_separators(identifier)
    payload = F.concat(F.lit(_ISBN10_PREFIX), F.substring(digits, 1, 9))
    check_digit = F.pmod(-_weighted_digit_sum(payload, _isbn13_weight), F.lit(10)).cast(
        "string"
    )
    converted = F.concat(payload, check_digit)
    return F.when(digits.rlike(_ISBN13), digits).when(digits.rlike(_ISBN10), converted)


def strip_check_digit(isbn13: Column) -> Column:
    """Remove the check digit from an ISBN-13, since it is redundant and may be incorrect."""
    return F.substring(isbn13, 1, 12)


def has_right_check_digit(identifier: Column) -> Column:
    """Return whether the identifier is an ISBN with a valid checksum, ignoring separators."""
    digits = _strip_separators(identifier)
    return (
        F.when(
            digits.rlike(_ISBN13), _weighted_digit_sum(digits, _isbn13_weight) % 10 == 0
        )
        .when(
            digits.rlike(_ISBN10),
            _weighted_digit_sum(digits, lambda place: 10 - place) % 11 == 0,
        )
        .otherwise(False)
    )


def _strip_separators(identifier: Column) -> Column:
    return F.replace(F.replace(identifier, F.lit("-")), F.lit(" "))


def _isbn13_weight(place: Column) -> Column:
    return 1 + 2 * (place % 2)


def _weighted_digit_sum(
    digits: Column, weight_fn: Callable[[Column], Column]
) -> Column:
    """Sum the digits, weighting each by `weight_fn` of its zero-based index. X counts as 10."""

    def apply_weight(digit: Column, place: Column) -> Column:
        return F.least(F.ascii(digit) - ord("0"), F.lit(10)) * weight_fn(place)

    return F.aggregate(
        F.transform(F.split(digits, ""), apply_weight), F.lit(0), lambda acc, x: acc + x
    )
