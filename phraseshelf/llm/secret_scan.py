"""Detect and redact secrets using only built-in Spark functions.

Three regexes match secrets with a known format. In addition, every long run of key characters is a
candidate for randomness testing. A candidate is tested whole if it matches an encoding; otherwise
its long segments that match one are tested. A candidate with no such segment, such as a
single-case word, is treated as ordinary text.

A candidate is cleared as ordinary text if its p-value is below a threshold, and reported otherwise.
The threshold controls the false discovery rate across the corpus. It is computed per length bucket
because the tests have much more power on long strings than on short ones.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phraseshelf.llm.randomness import infer_encoding, combined_p_value
from phraseshelf.llm.spans import let, matches, replace_spans, cumulative_scan
from phraseshelf.llm.tasks import sanitized_text

REDACTION_MARKER = "[SECRET]"
# Spans with the same start are sorted in this order. The first three kinds are regex-based.
SECRET_KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_RUN = "[0-9a-f]{16,}"
CANDIDATE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
_PART = "[A-Za-z0-9]{20,}"
_BASE64_PARTS = ("[A-Za-z0-9+/]{20,}", "[A-Za-z0-9_-]{20,}")
# Character class transitions that do not occur in plain words or numbers.
_CHAR_CLASS_TRANSITION = "[a-z0-9][A-Z]|[0-9][a-z]|[A-Z]{2}[a-z]"

# P-values are rounded up to a log-scale grid so that their histogram has a fixed size. The grid
# step index is the evidence score against randomness.
_STEPS_PER_DECADE = 20
_MIN_P_VALUE = 1e-15


@dataclass(frozen=True)
class ErrorRates:
    """Allowed fractions of cleared candidates that are random and reported ones that are text."""

    cleared: float = 0.01
    reported: float = 0.05


def find_secrets(documents: DataFrame, rates: ErrorRates = ErrorRates()) -> DataFrame:
    """Add a `secrets` column of spans (`kind`, `start`, `end`) detected in the full `text`.

    The kinds are "assign" (a name such as `password` and its value), "access" (an access key ID),
    "hex" (a long hexadecimal string), and "random" (a candidate that passed the randomness tests
    and is not contained in one of the others). Spans may overlap and are sorted by start, then kind.

    Null or empty text has no spans. Duplicate rows get identical spans, and duplicate candidates
    count as one test. An existing `secrets` column is replaced; other columns pass through unread.
    Empty input yields empty output.
    """
    return documents.withColumn(
        "secrets", _find_secret_spans(documents, rates, with_names=True)
    )


def redact_secrets(
    documents: DataFrame,
    rates: ErrorRates = ErrorRates(),
    *,
    marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace each region of `text` detected by `find_secrets` with `marker`.

    For assignments, only the value is redacted, since the name is not sensitive. All rows and other
    columns are preserved, as is any text without secrets, including null text.
    """
    secrets = _find_secret_spans(documents, rates, with_names=False)
    text = F.make_valid_utf8(F.col("text"))
    return documents.withColumn(
        "text", let(secrets, lambda spans: replace_spans(text, spans, marker))
    )


def compute_evidence_thresholds(
    documents: DataFrame, rates: ErrorRates = ErrorRates()
) -> dict[int, int]:
    """Return the minimum evidence score that clears a candidate, for each length bucket with one.

    The Benjamini-Hochberg procedure clears candidates that are clearly non-random. In buckets that
    are mostly text, this leaves too many false positives. Half of all random candidates have a
    p-value above 0.5 while text rarely does, so their number can be estimated (Storey, 2002). The
    p-value threshold is raised until that estimate accounts for the reported candidates.
    """
    extracted = F.explode(F.regexp_extract_all(sanitized_text(), F.lit(CANDIDATE), 0))
    candidates = documents.select(extracted.alias("run"))
    candidate = F.col("run")
    segments = candidates.select(
        F.explode(_candidate_segments(candidate)["text"]).alias("run")
    ).distinct()
    histogram = segments.groupBy(
        _length_bucket(candidate).alias("band"),
        _nonrandomness_score(candidate).alias("evidence"),
    ).count()
    bucket_window = Window.partitionBy("band")
    p = F.pow(10, -F.col("evidence") / _STEPS_PER_DECADE)
    num_tested = F.sum(F.when(p.isNotNull(), F.col("count")))
    empirical_cdf = num_tested.over(
        bucket_window.orderBy(F.desc("evidence"))
    ) / num_tested.over(bucket_window)
    num_high_p = F.sum(F.when(p > 0.51, F.col("count")).otherwise(0)).over(
        bucket_window
    )
    # Add a margin of two standard errors so that a bucket of only a few real keys is not cleared.
    estimated_random = 2 * (num_high_p + 2 * F.sqrt(num_high_p) + 1)
    num_reported = num_tested.over(bucket_window.orderBy("evidence"))
    # The reported count includes this entire grid step, whose p-values extend down to the next one.
    expected_reported = (1 - p * 10 ** (-1 / _STEPS_PER_DECADE)) * estimated_random
    is_overreported = (p < 0.51) & (
        (1 - rates.reported) * num_reported > expected_reported + 1
    )
    decisions = histogram.withColumn(
        "clears", (p <= rates.cleared * empirical_cdf) | is_overreported
    )
    return dict(
        decisions.filter("clears").groupBy("band").agg(F.min("evidence")).collect()
    )


def _find_secret_spans(
    documents: DataFrame, rates: ErrorRates, *, with_names: bool
) -> Column:
    thresholds = compute_evidence_thresholds(documents, rates)
    threshold_array = F.array(
        *(F.lit(thresholds.get(bucket)).cast("int") for bucket in range(32))
    )

    def is_random(candidate: Column) -> Column:
        return _nonrandomness_score(candidate) < F.ifnull(
            threshold_array[_length_bucket(candidate)], F.lit(2**31 - 1)
        )

    def find_spans(text: Column) -> Column:
        matches_by_kind = (
            _find_assignments(text, with_names),
            matches(text, ACCESS_KEY),
            matches(text, HEX_RUN),
            F.filter(_candidates(text), lambda match: is_random(match.text)),
        )
        spans = F.concat(
            *(
                _as_spans(rank, kind_matches)
                for rank, kind_matches in enumerate(matches_by_kind)
            )
        )
        return let(F.sort_array(spans), _drop_covered_spans)

    return let(sanitized_text(), find_spans)


def _find_assignments(text: Column, with_names: bool) -> Column:
    """Find assignments with a long enough value. Return only the value unless `with_names` is set."""

    def extract_value(match: Column) -> Column:
        return F.regexp_extract(match.text, ASSIGNMENT, 2)

    all_matches = matches(text, ASSIGNMENT)
    assignments = F.filter(
        all_matches, lambda match: F.length(extract_value(match)) >= MIN_ASSIGNED_LENGTH
    )
    if with_names:
        return assignments
    return F.transform(
        assignments, lambda match: match.withField("text", extract_value(match))
    )


def _candidates(text: Column) -> Column:
    """Return all candidate segments, each with its `text` and `end` offset in the full text."""

    def locate_segments(candidate: Column) -> Column:
        def shift_offsets(start: Column) -> Column:
            return F.transform(
                _candidate_segments(candidate.text),
                lambda segment: segment.withField("end", start + segment.end),
            )

        return let(candidate.end - F.length(candidate.text), shift_offsets)

    return F.flatten(F.transform(matches(text, CANDIDATE), locate_segments))


def _candidate_segments(candidate: Column) -> Column:
    """Return the whole candidate if it matches an encoding, otherwise its long segments.

    Each base64 variant uses two of the four separators as symbols, so segments spanning them are
    also tested, unless they add only plain words to the long alphanumeric segments.
    """

    def has_encoded_remainder(segment: Column) -> Column:
        return F.regexp_replace(segment.text, _PART, "").rlike(_CHAR_CLASS_TRANSITION)

    unsplit = F.array(
        F.struct(candidate.alias("text"), F.length(candidate).alias("end"))
    )
    base64_segments = F.filter(
        F.concat(*(matches(candidate, pattern) for pattern in _BASE64_PARTS)),
        has_encoded_remainder,
    )
    segments = F.concat(matches(candidate, _PART), base64_segments)
    return F.when(infer_encoding(candidate).isNotNull(), unsplit).otherwise(segments)


def _as_spans(rank: int, kind_matches: Column) -> Column:
    def to_span(match: Column) -> Column:
        start = (match.end - F.length(match.text)).alias("start")
        longest_first = (-match.end).alias("order")
        return F.struct(
            start, F.lit(rank).alias("rank"), longest_first, match.end.alias("end")
        )

    return F.transform(kind_matches, to_span)


def _drop_covered_spans(spans: Column) -> Column:
    """Label sorted spans with their kind and drop "random" spans contained in an earlier span."""

    def label_span(span: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span["rank"]]
        return F.struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    def filter_spans(running_max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            extends_coverage = span.end > F.ifnull(
                F.get(running_max_ends, index - 1), F.lit(0)
            )
            return (span["rank"] != SECRET_KINDS.index("random")) | extends_coverage

        return F.filter(spans, should_keep)

    return F.transform(
        let(cumulative_scan(spans["end"], F.greatest), filter_spans), label_span
    )


def _length_bucket(candidate: Column) -> Column:
    """Return the candidate's length bucket, floor(log2(length))."""
    return (F.length(F.bin(F.length(candidate))) - 1).cast("int")


def _nonrandomness_score(candidate: Column) -> Column:
    """Return the candidate's evidence score against randomness, or null if no encoding matches."""

    def compute_score(encoding: Column) -> Column:
        p = F.greatest(combined_p_value(candidate, encoding), F.lit(_MIN_P_VALUE))
        return F.when(
            encoding.isNotNull(), F.floor(-_STEPS_PER_DECADE * F.log10(p)).cast("int")
        )

    return let(infer_encoding(candidate), compute_score)
