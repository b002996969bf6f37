"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from phraseshelf.folders import get_fs_and_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_root(spark).rstrip('/')}/phraseshelf-{app_id}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the scratch directory as Parquet and read them back.

    This truncates the lineage at files that survive executor loss. Downstream steps benefit from
    column pruning, and Spark has accurate size statistics for broadcast decisions. Only the
    subdirectory created by this call is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path, mode="errorifexists")
    file_system, hadoop_path = get_fs_and_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame, reader: SparkSession) -> Iterator[DataFrame]:
    """Like `materialize`, but for long-running jobs: delete the subdirectory on context exit."""
    path = new_scratch_path(reader, "batch")
    rows.write.parquet(path, mode="errorifexists")
    try:
        yield reader.read.schema(rows.schema).parquet(path)
    finally:
        file_system, hadoop_path = get_fs_and_path(reader, path)
        file_system.delete(hadoop_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="phraseshelf-"))
    return context.getCheckpointDir()
