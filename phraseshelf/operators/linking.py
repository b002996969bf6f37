"""Record linkage from volumes to reader books when neither identifiers nor titles suffice alone.

Each link records its `evidence`, listed from strongest to weakest:

- 'identifier': the normalized ISBNs match, ignoring the check digit, and the titles also match.
- 'title': the title matches exactly one reader book. This takes precedence over an ISBN match to a
  book with a substantially different title.
- 'similar_title': the title is one edit or one adjacent transposition away from that of exactly
  one reader book. This also takes precedence over such an ISBN match.
- 'retitled': the ISBNs match but the titles do not, as with a translation.
- 'known_alias': another volume with this title was linked by ISBN.
- 'other_edition': several ISBNs share the title, but its words are too rare for a coincidence.
  The volume is linked to the lowest of those ISBNs in the reader data.

An unlinked volume is labelled 'shared_title' if a generic title matches several books, and
'unknown' otherwise. A title may omit another title's bracketed text, but titles with different
bracketed text or numbers are different books. Every step joins to a lookup table with one row per
key, so no candidate pairs are generated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.functions.identifiers import (
    has_right_check_digit,
    strip_check_digit,
    normal_isbn,
)
from phraseshelf.functions.text import plain_words, title_key, without_accents
from phraseshelf.operators.joins import lookup_join
from phraseshelf.operators.matching import normalize_reader_isbn
from phraseshelf.operators.ratings import valid_reader_rating
from phraseshelf.operators.typos import best_neighbors, swapped_neighbors
from phraseshelf.scratch import materialize

# Maximum edit distance between matching titles, as a fraction of the longer title's length, so a
# single error counts for more in a short title.
MAX_TITLE_DIFFERENCE = 0.3
# A title is distinctive if fewer titles than this are expected to contain all its words by chance.
MAX_CHANCE_TITLES = 0.3
# A reader book's ID is its ISBN-13, or this prefix plus its title key if it has no ISBN.
NO_ISBN_PREFIX = "title:"

_AMBIGUOUS = "*"


def link_books(hits: DataFrame, reader_ratings: DataFrame) -> DataFrame:
    """Link each distinct volume title and identifier to a reader book, recording the evidence."""
    records = materialize(_assign_reader_books(reader_ratings))
    books = materialize(_aggregate_reader_books(records))
    volumes = materialize(_match_by_isbn(_build_volume_keys(hits, records), books))
    title_lookup = materialize(_build_title_lookup(records, volumes))
    with_title_matches = lookup_join(volumes, title_lookup, "key", "left")
    fuzzy_matches = _match_similar_titles(
        volumes.filter(~_is_confirmed_isbn_match()), title_lookup
    )
    with_matches = materialize(
        lookup_join(with_title_matches, fuzzy_matches, "key", "left")
    )
    resolved = _resolve_links(
        lookup_join(with_matches, _build_title_aliases(with_matches), "key", "left")
    )
    return lookup_join(resolved, books, "reader_book", "left").select(
        "title", "isbn13", "evidence", "reader_book", "reader_title", "reader_rating"
    )


def _keys() -> list[Column]:
    """Return the normalized title as `key` and the part before any bracket as `short_key`."""
    title = without_accents(F.col("title"))
    full_key, short_key = (
        F.nullif(normalize(title), F.lit("")) for normalize in (plain_words, title_key)
    )
    return [full_key.alias("key"), F.coalesce(short_key, full_key).alias("short_key")]


def _is_confirmed_isbn_match() -> Column:
    return F.isnotnull("by_isbn") & F.col("titles_agree")


def _extract_digits(key: Column | str) -> Column:
    return F.regexp_replace(key, "[^0-9]", "")


def _unique_or_ambiguous(value: Column | str) -> Column:
    """Return the group's only distinct value, null if it has none, or `_AMBIGUOUS` if several."""
    return F.when(F.min(value) != F.max(value), _AMBIGUOUS).otherwise(F.min(value))


def _assign_reader_books(reader_ratings: DataFrame) -> DataFrame:
    """Assign each reader row a book ID. Rows without an ISBN use their title's ISBN if unique."""
    isbn = normalize_reader_isbn().alias("isbn")
    records = materialize(reader_ratings.select("title", "rating", *_keys(), isbn))
    title_isbns = (
        _explode_title_keys(records)
        .groupBy("key")
        .agg(_unique_or_ambiguous("isbn").alias("title_isbn"))
    )
    book_id = F.coalesce(
        F.nullif("title_isbn", F.lit(_AMBIGUOUS)),
        F.concat(F.lit(NO_ISBN_PREFIX), "key"),
    )
    without_isbn = lookup_join(
        records.filter(F.isnull("isbn") & F.isnotnull("key")), title_isbns, "key"
    )
    with_isbn = records.filter(F.isnotnull("isbn")).withColumn(
        "reader_book", F.col("isbn")
    )
    return with_isbn.unionByName(
        without_isbn.withColumn("reader_book", book_id).drop("title_isbn")
    )


def _explode_title_keys(records: DataFrame) -> DataFrame:
    key_variants = F.array_distinct(F.array("key", "short_key"))
    keyed_records = records.filter(F.isnotnull("key")).withColumn(
        "whole_key", F.col("key")
    )
    return keyed_records.withColumn("key", F.explode(key_variants))


def _aggregate_reader_books(records: DataFrame) -> DataFrame:
    return records.groupBy("reader_book").agg(
        F.min("title").alias("reader_title"),
        F.min_by(F.struct("key", "short_key"), "key").alias("reader_key"),
        F.avg(valid_reader_rating()).alias("reader_rating"),
    )


def _build_volume_keys(hits: DataFrame, records: DataFrame) -> DataFrame:
    """Build join keys for distinct volumes, using `short_key` if only it matches a reader title."""
    stem = strip_check_digit(normal_isbn(F.col("isbn13"))).alias("stem")
    distinct_volumes = hits.select("title", "isbn13").dropna(how="all").distinct()
    volumes = distinct_volumes.select("*", *_keys(), stem)
    reader_keys = records.select("key", F.lit(True)).dropna().distinct()
    flagged = lookup_join(volumes, reader_keys.toDF("key", "is_known"), "key", "left")
    flagged = lookup_join(
        flagged, reader_keys.toDF("short_key", "is_known_bare"), "short_key", "left"
    )
    fallback_key = F.when(
        F.isnull("is_known") & F.col("is_known_bare"), F.col("short_key")
    )
    return flagged.withColumn("key", F.coalesce(fallback_key, "key")).select(
        volumes.columns
    )


def _match_by_isbn(volumes: DataFrame, books: DataFrame) -> DataFrame:
    books_with_isbn = books.filter(~F.col("reader_book").startswith(NO_ISBN_PREFIX))
    stem_lookup = books_with_isbn.groupBy(
        strip_check_digit(F.col("reader_book")).alias("stem")
    ).agg(
        F.min("reader_book").alias("by_isbn"),
        F.min_by("reader_key", "reader_book").alias("theirs"),
    )
    reader_keys = F.col("theirs")
    both_bracketed = (F.col("key") != F.col("short_key")) & (
        reader_keys["key"] != reader_keys["short_key"]
    )
    volume_key = F.when(both_bracketed, F.col("key")).otherwise(F.col("short_key"))
    reader_key = F.when(both_bracketed, reader_keys["key"]).otherwise(
        reader_keys["short_key"]
    )
    max_distance = MAX_TITLE_DIFFERENCE * F.greatest(
        F.length(volume_key), F.length(reader_key)
    )
    is_fuzzy_match = (F.levenshtein(volume_key, reader_key) <= max_distance) & (
        _extract_digits(volume_key) == _extract_digits(reader_key)
    )
    titles_agree = (volume_key == reader_key) | is_fuzzy_match
    is_valid_isbn = has_right_check_digit(F.col("isbn13"))
    return lookup_join(volumes, stem_lookup, "stem", "left").select(
        "title",
        "isbn13",
        "key",
        "by_isbn",
        F.coalesce(titles_agree, F.lit(True)).alias("titles_agree"),
        # A valid ISBN missing from the reader data is a separate book, regardless of its title.
        F.when(F.isnull("by_isbn") & is_valid_isbn, F.col("stem")).alias("stem"),
    )


def _build_title_lookup(records: DataFrame, volumes: DataFrame) -> DataFrame:
    """Map each title to its reader book, flagging titles shared by several ISBNs as `contested`."""
    keyed_records = _explode_title_keys(records)
    reader_titles = keyed_records.select(
        "key",
        F.nullif("whole_key", "short_key").alias("bracketed"),
        F.col("reader_book").alias("bearer"),
        strip_check_digit(F.col("isbn")).alias("stem"),
    )
    confirmed_stem = F.when(F.col("titles_agree"), strip_check_digit(F.col("by_isbn")))
    volume_titles = volumes.select(
        "key", F.coalesce("stem", confirmed_stem).alias("stem")
    )
    all_titles = reader_titles.unionByName(
        volume_titles, allowMissingColumns=True
    ).filter(F.isnotnull("key"))
    has_multiple_isbns = _unique_or_ambiguous("stem").eqNullSafe(_AMBIGUOUS)
    has_reader_book = F.count("bearer") > 0
    title_lookup = all_titles.groupBy("key").agg(
        has_multiple_isbns.alias("contested"),
        F.coalesce(
            F.when(has_multiple_isbns & has_reader_book, _AMBIGUOUS),
            _unique_or_ambiguous("bearer"),
        ).alias("by_title"),
        F.when(
            ~_unique_or_ambiguous("bracketed").eqNullSafe(_AMBIGUOUS), F.min("bearer")
        ).alias("first_bearer"),
    )
    edition = F.when(F.col("chance_titles") < MAX_CHANCE_TITLES, F.col("first_bearer"))
    scored = title_lookup.join(_estimate_chance_matches(keyed_records), "key", "left")
    return scored.select("key", "contested", "by_title", edition.alias("by_edition"))


def _estimate_chance_matches(records: DataFrame) -> DataFrame:
    """Estimate how many titles contain all words of each reader title, assuming independence."""
    titles = records.select("key").distinct()
    title_count = titles.count()
    words = titles.withColumn("word", F.explode(F.array_distinct(F.split("key", " "))))
    with_word_counts = lookup_join(words, words.groupBy("word").count(), "word")
    expected_matches = title_count * F.product(F.col("count") / title_count)
    return with_word_counts.groupBy("key").agg(
        F.round(expected_matches, 9).alias("chance_titles")
    )


def _match_similar_titles(volumes: DataFrame, title_lookup: DataFrame) -> DataFrame:
    # Append each title's digits so that titles with different numbers are more than one edit apart.
    spelling = F.concat("key", _extract_digits("key")).alias("spelling")
    reader_titles = title_lookup.filter(F.isnotnull("by_title")).select(
        "key", spelling, "by_title"
    )
    eligible_keys = (
        volumes.filter(MAX_TITLE_DIFFERENCE * F.length("key") >= 1)
        .select("key")
        .distinct()
    )
    unmatched = materialize(
        eligible_keys.join(reader_titles, "key", "left_anti").select("key", spelling)
    )
    matchers = (best_neighbors, swapped_neighbors)
    edit_matches, swap_matches = (
        matcher(unmatched, reader_titles, "spelling", F.col("by_title"))
        for matcher in matchers
    )
    book = F.explode(F.array("best", "worst")).alias("book")
    candidate_books = edit_matches.union(swap_matches).select("spelling", book)
    fuzzy_matches = candidate_books.groupBy("spelling").agg(
        _unique_or_ambiguous("book").alias("by_typo")
    )
    return unmatched.join(fuzzy_matches, "spelling").drop("spelling")


def _build_title_aliases(volumes: DataFrame) -> DataFrame:
    """Map each title to the book its volumes match by ISBN, ignoring overridden ISBN matches."""
    linked = volumes.filter(
        F.isnotnull("key") & (_direct_link().reader_book == F.col("by_isbn"))
    )
    alias = F.when(F.bool_or("contested"), _AMBIGUOUS).otherwise(
        _unique_or_ambiguous("by_isbn")
    )
    return linked.groupBy("key").agg(alias.alias("by_alias"))


def _build_link(evidence: str, book_id: Column | str) -> Column:
    return F.named_struct(
        F.lit("evidence"), F.lit(evidence), F.lit("reader_book"), book_id
    )


def _has_other_isbn(book_id: Column) -> Column:
    return F.isnotnull("stem") & ~book_id.startswith(NO_ISBN_PREFIX)


def _direct_link() -> Column:
    """Return the link derived from a volume's own identifier and title, or null if none."""
    is_fuzzy_match = (F.col("by_typo") != _AMBIGUOUS) & ~_has_other_isbn(
        F.col("by_typo")
    )
    return (
        F.when(_is_confirmed_isbn_match(), _build_link("identifier", "by_isbn"))
        .when(F.col("by_title") != _AMBIGUOUS, _build_link("title", "by_title"))
        .when(is_fuzzy_match, _build_link("similar_title", "by_typo"))
        .when(F.isnotnull("by_isbn"), _build_link("retitled", "by_isbn"))
    )


def _resolve_links(volumes: DataFrame) -> DataFrame:
    null_book_id = F.lit(None).cast("string")
    title_match = F.coalesce("by_title", "by_alias", "by_typo")
    fallback_link = (
        F.when(F.isnotnull("by_edition"), _build_link("other_edition", "by_edition"))
        .when(
            (title_match == _AMBIGUOUS) | _has_other_isbn(title_match),
            _build_link("shared_title", null_book_id),
        )
        .when(F.isnotnull("by_alias"), _build_link("known_alias", "by_alias"))
        .otherwise(_build_link("unknown", null_book_id))
    )
    resolved = volumes.withColumn("link", F.coalesce(_direct_link(), fallback_link))
    return resolved.select("title", "isbn13", "link.*")
