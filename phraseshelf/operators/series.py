"""Yearly time series of phrase counts, with duplicate rows summed and missing years set to 0.

Grouping by phrase and year would shuffle nearly every input row. Instead, years are grouped into
blocks with one sum per year, so each task shuffles one row per phrase and block. A phrase's block
count is bounded by the year range regardless of its row count, so window functions and collected
lists over its blocks are safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phraseshelf.operators import corpus
from phraseshelf.operators.placement import aggregate_by_range, repartition_by_key

# Wider blocks mean fewer rows to shuffle, but more sums to update per input row.
BLOCK_YEARS = 16


def build_year_blocks(
    bigrams: DataFrame,
    *,
    zeros: bool = False,
    ranged: bool = False,
    overlap: bool = False,
    marks: DataFrame | None = None,
) -> DataFrame:
    """Aggregate to one row per phrase and `block`, identified by the block's start year.

    `matches` and `volumes` are arrays of yearly sums, totaled in `all_matches` and `all_volumes`.
    With `zeros`, all input rows must be valid, and years with zero matches are included.
    With `ranged`, phrases are range partitioned to bound the number of input rows per task.
    With `overlap`, `before` holds the matches of the year preceding the (possibly empty) block.

    `marks` has at most one row per phrase and block, and its other columns are added to that block.
    A marked block with no input rows is returned with no years. Marks are unioned into the
    aggregation's shuffle, since a join would have to sort the blocks or hold all marks in memory.
    """
    valid_bigrams = bigrams if zeros else corpus.filter_valid_bigrams(bigrams)
    with_offset = valid_bigrams.withColumn("place", offset_in_block(F.col("pub_year")))
    df = with_offset.withColumn("block", F.col("pub_year") - F.col("place"))
    key = ["phrase", "block"]
    aggregates = [
        _sum_per_offset("match_count").alias("matches"),
        _sum_per_offset("volume_count").alias("volumes"),
        F.sum("match_count").alias("all_matches"),
        F.sum("volume_count").alias("all_volumes"),
        F.min("pub_year").alias("first_year"),
        F.max("pub_year").alias("last_year"),
    ]
    if overlap:
        df = _with_overlap(df)
        aggregates.append(F.sum(F.coalesce("before", F.lit(0))).alias("before"))
    if marks is not None:
        df = df.unionByName(marks, allowMissingColumns=True)
        aggregates += [
            F.max(name).alias(name) for name in marks.columns if name not in key
        ]
    return (
        aggregate_by_range(df, key, *aggregates)
        if ranged
        else df.groupBy(key).agg(*aggregates)
    )


def explode_years(blocks: DataFrame) -> DataFrame:
    """Explode each block into one row per `pub_year` with matches, with its offset in `place`."""
    years = blocks.select("*", F.posexplode("matches").alias("place", "match_count"))
    derived_cols = {"pub_year": F.col("block") + F.col("place")}
    if "volumes" in blocks.columns:
        derived_cols["volume_count"] = F.get("volumes", "place")
    return years.filter(F.col("match_count") > 0).withColumns(derived_cols)


def yearly_counts(bigrams: DataFrame) -> DataFrame:
    """Return one row per phrase and year in which it occurs."""
    return explode_years(build_year_blocks(bigrams)).select(*corpus.COLUMNS)


def build_overlapping_blocks(bigrams: DataFrame) -> DataFrame:
    """Build blocks that overlap by a year. A phrase's first block has its first year in `debut`."""
    first_years = (
        corpus.filter_valid_bigrams(bigrams)
        .groupBy("phrase")
        .agg(F.min("pub_year").alias("debut"))
    )
    marks = repartition_by_key(
        first_years.withColumn("block", block_for_year(F.col("debut"))),
        "phrase",
        "block",
    )
    return build_year_blocks(bigrams, overlap=True, marks=marks)


def with_lookback(blocks: DataFrame) -> DataFrame:
    """Add the phrase's `first_year` and the `past` array used by `lag_count` to each block.

    Requires another shuffle unless the blocks come from `build_overlapping_blocks`. Those support
    only a one-year lookback, and their `first_year` is null after the block that contains it.
    """
    if "debut" in blocks.columns:
        previous_counts = F.array("before")
        first_year = F.col("debut")
    else:
        window = Window.partitionBy("phrase").orderBy("block")
        is_consecutive = F.lag("block").over(window) + BLOCK_YEARS == F.col("block")
        previous_counts = F.when(
            is_consecutive, F.lag("matches").over(window)
        ).otherwise(_empty_block())
        first_year = F.min("first_year").over(window)
    return blocks.withColumns(
        {"past": F.concat(previous_counts, "matches"), "first_year": first_year}
    )


def lag_count(years: int) -> Column:
    """Return the count lagged by `years`, which must not exceed BLOCK_YEARS.

    Use on the output of `explode_years(with_lookback(...))`.
    """
    return F.element_at("past", F.col("place") - BLOCK_YEARS - years)


def phrase_series(bigrams: DataFrame, *, zeros: bool = False) -> DataFrame:
    """Return one row per phrase with `first_year` and `matches`, a map of block to yearly sums."""
    blocks = build_year_blocks(bigrams, zeros=zeros).select(
        "phrase", "block", "first_year", "matches"
    )
    entries = F.collect_list(F.struct("block", "matches"))
    by_phrase = repartition_by_key(blocks, "phrase").groupBy("phrase")
    return by_phrase.agg(
        F.min("first_year").alias("first_year"),
        F.map_from_entries(entries).alias("matches"),
    )


def concat_block_counts(blocks: Sequence[Column | int]) -> Column:
    """Concatenate the yearly counts of the given blocks for a `phrase_series` row."""
    block_counts = (F.try_element_at("matches", F.lit(block)) for block in blocks)
    return F.concat(*(F.coalesce(counts, _empty_block()) for counts in block_counts))


def count_in_year(year: Column) -> Column:
    """Return the count for `year` from a `phrase_series` row."""
    offset = offset_in_block(year)
    return F.coalesce(
        F.get(F.try_element_at("matches", year - offset), offset), F.lit(0)
    )


def offset_in_block(year: Column) -> Column:
    """Return the zero-based offset of `year` within its block."""
    return F.pmod(year, F.lit(BLOCK_YEARS))


def block_for_year(year: Column) -> Column:
    """Return the start year of the block that contains `year`."""
    return year - offset_in_block(year)


def _with_overlap(df: DataFrame) -> DataFrame:
    """Copy each block's last-year rows to the next block, with only their matches as `before`."""
    is_last_year = F.col("place") == BLOCK_YEARS - 1
    is_copy = F.col("is_copy")
    copy_flags = F.when(is_last_year, F.lit([False, True])).otherwise(F.lit([False]))
    next_block = F.try_add("block", F.lit(BLOCK_YEARS))
    source_cols = ("place", "pub_year", "match_count", "volume_count")
    return df.withColumn("is_copy", F.explode(copy_flags)).select(
        "phrase",
        F.when(is_copy, next_block).otherwise(F.col("block")).alias("block"),
        F.when(is_copy, F.col("match_count")).alias("before"),
        *(F.when(~is_copy, F.col(name)).alias(name) for name in source_cols),
    )


def _sum_per_offset(count: str) -> Column:
    sums = (f"sum(if(place = {offset}, {count}, 0))" for offset in range(BLOCK_YEARS))
    return F.expr(f"array({', '.join(sums)})")


def _empty_block() -> Column:
    return F.expr(f"array_repeat(0L, {BLOCK_YEARS})")
