"""Utilities to control partitioning and avoid re-evaluating expensive expressions."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sorting or grouping this many narrow rows uses a few hundred megabytes per task.
TASK_ROWS = 1_000_000
# Rows sampled per TASK_ROWS input rows; enough to detect any key that would fill a task.
_SAMPLES_PER_TASK = 100


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but guarantee that it is evaluated only once per row.

    Predicate pushdown inlines a projected expression into the filter once per reference. Wrapping
    it in a generator prevents this, as Spark does not push a filter below its column's generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def repartition_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Hash partition by `key` across all shuffle partitions, ahead of a compute-heavy step.

    Spark coalesces partitions that are small in bytes unless the partition count is explicit.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def repartition_by_range(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the rows, then range partition by `key` with up to about TASK_ROWS per partition.

    Spark only coalesces its configured partitions, so by default their size grows with the table.
    """
    tasks = df.count() / TASK_ROWS
    cores = df.sparkSession.sparkContext.defaultParallelism
    # Allow partitions down to a tenth of the target size if cores would otherwise be idle.
    return df.repartitionByRange(
        max(1, ceil(tasks), min(cores, ceil(10 * tasks))), *key
    )


def aggregate_by_range(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by a high-cardinality `key` in bounded partitions. Scans `df` several times.

    Map-side aggregation would not reduce the data and would hold all rows in memory, so it is used
    only for hot keys that would skew a partition. Sampling finds them without affecting the result.
    """
    key_hash = F.xxhash64(*key)
    sampled = df.sample(_SAMPLES_PER_TASK / TASK_ROWS, seed=0).groupBy(key_hash).count()
    hot_hashes = [
        row[0]
        for row in sampled.filter(F.col("count") >= _SAMPLES_PER_TASK / 2).collect()
    ]
    if not hot_hashes:
        return repartition_by_range(df, key).groupBy(*key).agg(*aggregates)
    is_hot_key = key_hash.isin(hot_hashes)
    non_hot_agg = (
        repartition_by_range(df.filter(~is_hot_key), key).groupBy(*key).agg(*aggregates)
    )
    return non_hot_agg.union(df.filter(is_hot_key).groupBy(*key).agg(*aggregates))
