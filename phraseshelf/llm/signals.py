"""Document-level text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from phraseshelf.llm.tasks import map_column_slices, sanitized_text
from phraseshelf.llm.texts import (
    EncodedWords,
    run_ids,
    run_sums,
    split_words,
    utf8_bytes,
)

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3

# Word categories to count, each defined by a regex searched for within the word.
_WORD_PATTERNS = {
    "n_letter_words": r"\pL",
    "n_plain_words": r"^\pP?[\pL\pM]+(['’-][\pL\pM]+)*[\pP]?[.,;:]?$",
    "n_short_words": r"^\pL{1,3}\pP?$",
    "n_capital_words": r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$",
    "n_sentence_ends": r"[^.!?][.!?。।]['\"”)]?$",
    "n_noisy_words": r"[!?]{2}|[^\pL\pM\pN.]{3}",
}
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_echo_words",
    *_WORD_PATTERNS,
)


def text_counts() -> Column:
    """Return a struct of the COUNT_FIELDS for `text`. All counts are 0 for null or blank text.

    Words are delimited by spaces, tabs and line breaks, and `word_chars` counts their code points.
    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts words covered by a trigram that occurs more than once in the text, and
    `n_echo_words` counts words equal to the previous word.
    """
    return map_column_slices(
        _compute_counts,
        sanitized_text(),
        ", ".join(f"{name} BIGINT" for name in COUNT_FIELDS),
    )


def _compute_counts(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    text_ids = run_ids(words.offsets)
    data, byte_offsets = utf8_bytes(words.distinct)
    repeats_previous = (words.codes[1:] == words.codes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": words.totals(pc.utf8_length(words.distinct).to_numpy()),
        "n_symbols": words.totals(
            run_sums(np.isin(data, list(SYMBOLS.encode())), byte_offsets)
        ),
        "n_repeat_words": run_sums(_in_repeated_window(words, text_ids), words.offsets),
        "n_echo_words": np.bincount(
            text_ids[1:][repeats_previous], minlength=len(texts)
        ),
    }
    counts["n_lines"], counts["n_dup_lines"] = _lines(texts)
    for name, pattern in _WORD_PATTERNS.items():
        matches = pc.match_substring_regex(words.distinct, pattern)
        counts[name] = words.totals(matches.to_numpy(zero_copy_only=False))
    return pa.StructArray.from_arrays(
        [pa.array(counts[name]) for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _in_repeated_window(words: EncodedWords, text_ids: np.ndarray) -> np.ndarray:
    """Flag words in n-grams that repeat within a text, pruning candidates one word at a time."""
    lookahead = WINDOW_WORDS - 1
    starts = np.flatnonzero(text_ids[lookahead:] == text_ids[:-lookahead])
    prefix_ids = text_ids[starts]
    for step in range(WINDOW_WORDS):
        prefix_keys = pa.array(
            prefix_ids * len(words.distinct) + words.codes[starts + step]
        )
        prefix_ids = prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        repeated = np.flatnonzero(np.bincount(prefix_ids)[prefix_ids] > 1)
        starts = starts[repeated]
        prefix_ids = prefix_ids[repeated]
    is_covered = np.zeros(len(words.codes), dtype=bool)
    is_covered[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return is_covered


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    codes = lines.indices.to_numpy()
    dictionary_size = len(lines.dictionary)
    is_nonblank = (
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.dictionary)).to_numpy()[codes]
        > 0
    )
    text_ids = run_ids(line_lists.offsets.to_numpy())[is_nonblank]
    line_counts = np.bincount(text_ids, minlength=len(texts))
    distinct_line_text_ids = (
        np.unique(text_ids * dictionary_size + codes[is_nonblank]) // dictionary_size
    )
    return line_counts, line_counts - np.bincount(
        distinct_line_text_ids, minlength=len(texts)
    )
