"""Text spans as arrays of structs, implemented with built-in Spark functions only.

Offsets are zero-based code point positions, and `end` is exclusive. Cost is linear in text length
and near-linear in the number of spans, so a key dump is no slower per byte than prose.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`; inside a lambda, Spark would re-evaluate every reference."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan of non-negative integers, doubling the stride each step."""
    exponents = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )

    def scan_step(acc: Column, exponent: Column) -> Column:
        def combine_with_earlier(value: Column, index: Column) -> Column:
            earlier = F.get(acc, index - F.pow(2, exponent).cast("int"))
            return combine(value, F.ifnull(earlier, F.lit(0)))

        return F.transform(acc, combine_with_earlier)

    return F.aggregate(exponents, values, scan_step)


def matches(text: Column, pattern: str) -> Column:
    """Return the `text` and `end` of each leftmost non-overlapping match. Matches must be non-empty."""

    def add_end_offsets(match_texts: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(match_texts))
        deltas = F.zip_with(
            gaps, match_texts, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = let(deltas, lambda lengths: cumulative_scan(lengths, lambda a, b: a + b))
        return F.zip_with(
            match_texts,
            ends,
            lambda match, end: F.struct(match.alias("text"), end.alias("end")),
        )

    empty = F.array().cast("array<struct<text: string, end: int>>")
    extracted = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        extracted,
        lambda found: F.when(F.size(found) > 0, add_end_offsets(found)).otherwise(
            empty
        ),
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span with `replacement`, merging overlaps. `spans` must be sorted by `start`."""

    def rebuild_text(chars: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.ifnull(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                span.start >= prev_end,
                F.concat(substring(prev_end, span.start), F.lit(replacement)),
            )

        tail = substring(F.array_max(max_ends), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    max_ends = cumulative_scan(spans["end"], F.greatest)
    result = let(
        F.split(text, ""),
        lambda chars: let(max_ends, lambda ends: rebuild_text(chars, ends)),
    )
    return F.when(F.size(spans) > 0, result).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated `kind:start:end` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
