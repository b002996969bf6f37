"""Shared fixtures for the training-data operator tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture
def documents(spark):
    """Return a factory for document DataFrames with at most three partitions.

    Each row is a `(doc_id, text)` pair or a text, whose zero-based index becomes its ID.
    """

    def create_df(rows):
        pairs = [
            row if isinstance(row, tuple) else (index, row)
            for index, row in enumerate(rows)
        ]
        return spark.createDataFrame(pairs, "doc_id BIGINT, text STRING").coalesce(3)

    return create_df
