"""Ranking and window operations that scale to groups of any size.

A window function processes each group in a single task. To avoid skew, the top-k operators limit
each partition before the shuffle, and the cumulative operators work on range partitions (slices),
carrying over one value per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from phraseshelf.operators.joins import lookup_join
from phraseshelf.scratch import materialize

Order = Sequence[Column | str]

# Rank ratings and correlations at this precision so that floating-point error cannot break ties.
RANKING_DECIMALS = 9
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def desc_rounded(col_name: str) -> Column:
    """Return a descending sort expression for a float column, rounded to RANKING_DECIMALS."""
    return F.round(col_name, RANKING_DECIMALS).desc()


def top_n(df: DataFrame, order_by: Order, count: int) -> DataFrame:
    """Return the first `count` rows, with their row number in `place`."""
    top_rows = df.orderBy(*order_by).limit(count)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with their row number in `place`.

    Spark's window group limit applies before and after the shuffle, which shrinks skewed groups.
    It only covers small limits, so larger ones fall back to numbering the rows in range slices.
    """
    if count > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        numbered = with_running_totals(df, {"place": F.lit(1)}, group_by, order_by)
        return numbered.filter(F.col("place") <= count).withColumn(
            "place", F.expr("int(place)")
        )
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def with_range_slice(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Range partition evenly by `group_by`, then `order_by`, and add the partition ID as `slice`.

    Range boundaries are sampled, so materialize the result before reading it more than once.
    """
    return df.repartitionByRange(*group_by, *order_by).withColumn(
        "slice", F.spark_partition_id()
    )


def with_running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    group_by: Sequence[str],
    order_by: Order,
) -> DataFrame:
    """Add a per-group running total for each named measure, including the current row.

    `order_by` must be unique within a group. An empty `group_by` treats all rows as one group.
    """
    sliced = materialize(with_range_slice(df, group_by, order_by))
    slice_key = [*group_by, "slice"]
    sums = {name: F.sum(measure) for name, measure in measures.items()}
    totals = sliced.groupBy(slice_key).agg(
        *(total.alias(name) for name, total in sums.items())
    )
    preceding_slices = _preceding_rows_window(group_by, ["slice"])
    offsets = F.struct(
        [F.sum(name).over(preceding_slices).alias(name) for name in sums]
    )
    carryover = totals.select(
        *slice_key,
        F.when(F.count("*").over(preceding_slices) > 0, offsets).alias("_carried"),
    )
    running_window = (
        Window.partitionBy(slice_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = sliced.withColumns(
        {name: total.over(running_window) for name, total in sums.items()}
    )
    total_cols = [
        (F.col(name) + F.ifnull(f"_carried.{name}", F.lit(0))).alias(name)
        for name in sums
    ]
    return _join_carryover(local_totals, carryover, slice_key).select(
        *df.columns, *total_cols
    )


def with_rank(df: DataFrame, output_col: str, value_col: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a higher `value_col`. Scans `df` twice.

    Only distinct values are sorted, so heavily tied values add no cost.
    """
    value_counts = df.groupBy(value_col).agg(F.count("*").alias("tied"))
    cumulative = with_running_totals(
        value_counts, {"at_least": F.col("tied")}, [], [F.desc(value_col)]
    )
    rank = F.col("at_least") - F.col("tied") + 1
    return lookup_join(
        df, cumulative.select(value_col, rank.alias(output_col)), value_col
    )


def with_previous_row(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `columns` (null for a group's first row).

    `order_by` is ascending and must be unique within a group.
    """
    return _with_last_non_null(df, "previous", F.struct(*columns), group_by, order_by)


def as_of_join(
    df: DataFrame, versions: DataFrame, join_key: str, time_col: str
) -> DataFrame:
    """Add the values in effect for each row's `join_key` at `time_col`, or null if none exist yet.

    `versions` holds the key, the values, an effective time `since` and an integer `number`. Among
    versions with the same time, the highest number is used. Both sides are unioned, sorted and
    forward filled, which avoids joining each row to every version of its key.
    """
    values = F.struct(versions.drop(join_key, "since", "number").columns)
    changes = versions.select(join_key, "since", "number", values.alias("values"))
    # Salt with a row hash so that rows with the same key and time can be split across slices.
    lookups = df.select(
        join_key,
        F.col(time_col).alias("since"),
        F.xxhash64(*df.columns).alias("number"),
        F.struct(df.columns).alias("row"),
    )
    events = changes.unionByName(lookups, allowMissingColumns=True)
    flagged = events.withColumn("asks", F.isnotnull("row"))
    filled = _with_last_non_null(
        flagged, "answer", F.col("values"), [join_key], ["since", "asks", "number"]
    )
    return filled.filter("asks").select("row.*", "answer.*")


def _with_last_non_null(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the last non-null `value` from the preceding rows of each row's group."""
    sliced = materialize(with_range_slice(df, group_by, order_by))
    slice_key = [*group_by, "slice"]
    last_per_slice = sliced.groupBy(slice_key).agg(
        F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by))).alias("_end")
    )
    carried_value = F.last("_end", ignorenulls=True).over(
        _preceding_rows_window(group_by, ["slice"])
    )
    local_value = F.last(value, ignorenulls=True).over(
        _preceding_rows_window(slice_key, order_by)
    )
    carryover = last_per_slice.select(*slice_key, carried_value.alias("_carried"))
    joined = _join_carryover(
        sliced.withColumn(output_col, local_value), carryover, slice_key
    )
    return joined.select(
        *df.columns, F.coalesce(output_col, "_carried").alias(output_col)
    )


def _preceding_rows_window(group_by: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_carryover(
    sliced: DataFrame, carryover: DataFrame, slice_key: Sequence[str]
) -> DataFrame:
    # Only a slice's first group can start earlier, so at most one row per slice is broadcast.
    non_null_carryover = carryover.filter(F.col("_carried").isNotNull())
    return lookup_join(sliced, F.broadcast(non_null_carryover), slice_key, "left")
