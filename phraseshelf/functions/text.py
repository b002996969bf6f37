"""Text normalization and key derivation for phrases and titles."""

import re
import unicodedata
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER_SHARD = "other"

# Translation table from non-ASCII Latin letters to their unaccented forms.
_LATIN = "".join(map(chr, range(0xC0, 0x180)))
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _LATIN)


def shard_of(phrase: Column) -> Column:
    """Return the corpus shard key: the lowercased two-letter ASCII prefix, or `OTHER_SHARD`."""
    prefix = F.substring(phrase, 1, 2)
    # Avoid `lower`: its first call in a JVM loads Unicode tables, which takes longer than a lookup.
    lower_prefix = F.translate(prefix, ascii_uppercase, ascii_lowercase)
    return F.when(prefix.rlike("[A-Za-z]{2}"), lower_prefix).otherwise(OTHER_SHARD)


def matches_wildcard(text: Column, pattern: str) -> Column:
    """Return whether the text matches a pattern where `*` matches zero or more characters."""
    return text.like(re.sub(r"[\\%_]", r"\\\g<0>", pattern).replace("*", "%"))


def has_pos_tag(phrase: Column) -> Column:
    """Return whether any word in the phrase ends in a part-of-speech tag, as in 'river_NOUN'."""
    return phrase.contains("_") & phrase.rlike(r"_[A-Z]+( |\z)")


def plain_words(text: Column) -> Column:
    """Normalize text to lowercase alphanumeric words separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", " "))


def title_key(title: Column) -> Column:
    """Lowercase a title and strip punctuation and any parenthesized suffix like ' (Series, #2)'."""
    return plain_words(F.substring_index(title, "(", 1))


def extract_words(text: Column) -> Column:
    """Split text into lowercase words, keeping duplicates."""
    return F.array_remove(F.split(plain_words(text), " "), "")


def extract_distinct_words(text: Column) -> Column:
    """Return the distinct lowercase words in the text."""
    return F.array_distinct(extract_words(text))


def without_accents(text: Column) -> Column:
    """Strip both precomposed and combining accents from Latin letters."""
    stripped = F.translate(
        F.regexp_replace(text, r"[\u0300-\u036f]", ""), _LATIN, _UNACCENTED
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, text).otherwise(stripped)
