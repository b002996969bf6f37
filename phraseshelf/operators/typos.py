"""Fuzzy matching of strings at edit distance 1 using equi-joins.

A single edit affects only one quarter of a string. Each string therefore gets four blocking keys,
each masking one quarter, and keys absent from the other side are pruned first. Remaining known
strings are indexed by every single-character deletion in the masked quarter, and typed strings look
up the keys consistent with a substitution, deletion or insertion. There are no false positives, so
each key can be aggregated to its best candidate before the join, which avoids generating pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.operators import corpus, history
from phraseshelf.operators.joins import lookup_join
from phraseshelf.operators.placement import repartition_by_key
from phraseshelf.scratch import materialize

_PARTS = 4
# Edit types, encoded as the known string's length minus the typed string's length.
_MISSING, _REPLACED, _EXTRA = 1, 0, -1
_UNCUT = 0
# Sorting by hash first avoids most comparisons between near-identical strings.
_KEY = ["hash", "cut", "rest"]


def best_neighbors(
    typed: DataFrame, known: DataFrame, text: str, preference: Column
) -> DataFrame:
    """Return the min and max `preference` of known rows at edit distance 1 from each typed `text`.

    Typed strings must not appear in `known`. Those without a match are omitted.
    """
    edits_df = typed.select(
        text, F.explode(F.lit([_MISSING, _REPLACED, _EXTRA])).alias("error")
    )
    scored_df = known.select(text, preference.alias("preference"))
    typed_keys_df = _build_blocking_keys(
        edits_df, text, F.length(text) + F.col("error")
    )
    candidates_df = materialize(
        _filter_shared_blocking_keys(
            _build_blocking_keys(scored_df, text, F.length(text)), typed_keys_df
        )
    )
    queries_df = _filter_shared_blocking_keys(typed_keys_df, candidates_df)

    matches_by_text = (
        _build_query_keys(queries_df, text)
        .join(_build_candidate_index(candidates_df, text), _KEY)
        .groupBy(text)
    )
    return matches_by_text.agg(
        F.min("best").alias("best"), F.max("worst").alias("worst")
    )


def swapped_neighbors(
    typed: DataFrame, known: DataFrame, text: str, preference: Column
) -> DataFrame:
    """Like `best_neighbors`, but match on a transposition of two adjacent characters."""
    anagram_key = F.xxhash64(F.sort_array(F.split(text, ""))).alias("letters")
    anagrams_df = lookup_join(
        typed.select(text, anagram_key), known.select(anagram_key).distinct(), "letters"
    )
    position = F.col("place")
    char_pair = F.substr(text, position, F.lit(2))
    transposed = F.concat(
        F.left(text, position - 1), F.reverse(char_pair), F.substr(text, position + 2)
    )
    positions_df = anagrams_df.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length(text)))
    )
    candidates_df = known.select(
        F.col(text).alias("swapped"), preference.alias("preference")
    )
    matches_by_text = (
        positions_df.select(text, transposed.alias("swapped"))
        .join(candidates_df, "swapped")
        .groupBy(text)
    )
    return matches_by_text.agg(
        F.min("preference").alias("best"), F.max("preference").alias("worst")
    )


def suggest_phrases(search_history: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Suggest the most frequent corpus phrase one edit away from each unknown searched phrase."""
    known_df = materialize(
        corpus.phrase_counts(bigrams).select("phrase", "match_count")
    )
    unknown_df = materialize(
        history.count_runs_per_phrase(search_history).join(
            known_df, "phrase", "left_anti"
        )
    )
    frequency_desc = F.struct((-F.col("match_count")).alias("rarity"), "phrase")
    neighbors_df = best_neighbors(unknown_df, known_df, "phrase", frequency_desc)
    return unknown_df.join(neighbors_df, "phrase", "left").select(
        "phrase",
        "runs",
        F.col("best.phrase").alias("suggestion"),
        (-F.col("best.rarity")).alias("suggestion_count"),
    )


def _build_blocking_keys(df: DataFrame, text: str, known_length: Column) -> DataFrame:
    """Emit one row per segment of a `known_length` string, hashing the text outside that segment.

    The segment covers the 1-based positions from `start` (exclusive) to `end` (inclusive).
    """
    segment = F.col("part")
    start = F.col("start")
    end = F.col("end")
    segments_df = df.withColumn(
        "part", F.explode(F.lit(list(range(_PARTS))))
    ).withColumns(
        {
            "start": (known_length * segment / _PARTS).cast("int"),
            "end": (known_length * (segment + 1) / _PARTS).cast("int"),
        }
    )
    blocking_key = F.xxhash64(
        known_length, segment, F.left(text, start), F.right(text, known_length - end)
    )
    return segments_df.withColumn("outline", blocking_key)


def _filter_shared_blocking_keys(df: DataFrame, other_df: DataFrame) -> DataFrame:
    return lookup_join(
        df, other_df.select("outline").distinct(), "outline", "left_semi"
    )


def _build_candidate_index(known: DataFrame, text: str) -> DataFrame:
    delete_position = F.when(F.col("place") <= F.col("end"), F.col("place")).otherwise(
        _UNCUT
    )
    by_key = _explode_edit_keys(
        known, text, delete_position, _delete_char_at(text, delete_position)
    ).groupBy(_KEY)
    return by_key.agg(
        F.min("preference").alias("best"), F.max("preference").alias("worst")
    )


def _build_query_keys(typed: DataFrame, text: str) -> DataFrame:
    edit_type = F.col("error")
    position = F.col("place")
    delete_position = F.when(edit_type == _EXTRA, _UNCUT).otherwise(position)
    remaining_text = F.when(edit_type == _MISSING, F.col(text)).otherwise(
        _delete_char_at(text, position)
    )
    return _explode_edit_keys(typed, text, delete_position, remaining_text)


def _explode_edit_keys(
    segments_df: DataFrame, text: str, delete_position: Column, remaining_text: Column
) -> DataFrame:
    """Emit a join key row for each position in the masked segment, plus one for an insertion."""
    positions = F.explode(F.sequence(F.col("start") + 1, F.col("end") + 1))
    exploded_df = repartition_by_key(segments_df, text).withColumn("place", positions)
    keyed_df = exploded_df.withColumns({"cut": delete_position, "rest": remaining_text})
    return keyed_df.withColumn("hash", F.xxhash64("cut", "rest"))


def _delete_char_at(text: str, position: Column) -> Column:
    """Remove the character at the 1-based `position`, if there is one."""
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))
