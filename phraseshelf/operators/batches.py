"""Helpers for the few steps that run NumPy on Arrow batches inside Spark tasks."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]

# Small enough for a batch's matrix of yearly counts to fit in the CPU cache.
BATCH_ROWS = 1024


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    register_pickle_by_value()
    return df.mapInArrow(func, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to non-empty batches of at most BATCH_ROWS rows."""

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                yield func(batch.slice(start, BATCH_ROWS))

    return map_partitions(df, process_partition, schema)


def apply_to_groups(
    df: DataFrame,
    group_cols: list[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group. The caller must ensure that group sizes are bounded."""
    register_pickle_by_value()
    return df.groupBy(group_cols).applyInArrow(lambda table: func(table), schema)


def apply_to_cogroups(
    left: DataFrame,
    right: DataFrame,
    group_cols: list[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like `apply_to_groups`, but for two cogrouped DataFrames. Either side may be empty."""
    register_pickle_by_value()
    cogrouped = left.groupBy(group_cols).cogroup(right.groupBy(group_cols))
    return cogrouped.applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )


def to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def register_pickle_by_value() -> None:
    """Register this package for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules["phraseshelf"])
