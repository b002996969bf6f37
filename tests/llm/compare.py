"""Reference implementations and assertions for verifying operator results."""

from collections.abc import Callable, Iterable

import duckdb
from pyspark.sql import SparkSession

from phraseshelf.specs import get_query_sql
from tests.compare import assert_same_rows


def assert_matches_sql(
    spark: SparkSession, job: Callable, data_dir: str, table: str
) -> None:
    """Assert that the job's schema and rows match those of its reference SQL in DuckDB."""
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = connection.sql(get_query_sql(job)).to_arrow_table()
    assert_same_rows(job(spark, data_dir).toArrow(), expected)


def find_component_roots(count: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """For each node in `range(count)`, return the smallest ID in its connected component."""
    parents = list(range(count))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return [find_root(node) for node in range(count)]
