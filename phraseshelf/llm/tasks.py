"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phraseshelf.llm.texts import SLICE_BYTES, iter_slices
from phraseshelf.operators.batches import (
    Batches,
    map_partitions,
    register_pickle_by_value,
)

Built = TypeVar("Built")

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(F.ifnull(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def map_column_slices(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    kind: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to size-bounded slices of `values` as an Arrow UDF with return type `kind`."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            func(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch, limit)
        )
        _release_memory()

    _limit_arrow_batch_size(SparkSession.active())
    register_pickle_by_value()
    return F.arrow_udf(apply, kind)(values)


def map_arrow_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return map_partitions(df, apply, schema)


def broadcast_lazy(
    spark: SparkSession, build: Callable[[], Built]
) -> Callable[[], Built]:
    """Broadcast `build` and return a getter that calls it once per Python worker.

    The result is cached in the broadcast value, which a worker retains while its tasks use it.
    """
    register_pickle_by_value()
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]

    return get_or_build


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the default 64 MB Arrow batch size, since Spark buffers several times that off-heap."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * SLICE_BYTES)


def _release_memory() -> None:
    """Release unused Arrow memory.

    Spark keeps idle workers of every type alive, and each would otherwise retain its peak memory.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
