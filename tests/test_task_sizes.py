"""Tests that full-corpus jobs keep the number of rows per task bounded as the corpus grows."""

import pytest

from phraseshelf.operators import placement
from phraseshelf.plans import deliveries
from tests.compare import assert_matches_sql
from tests.inputs import bigram
from tests.usage import usage

TASK_ROWS = 500


@pytest.fixture(params=[0, 5000], ids=["even", "hot key"])
def bigrams(request, monkeypatch, many_tasks):
    """Return rows for 20 tasks, optionally with a skewed (phrase, year) key that fills 10 more."""
    monkeypatch.setattr(placement, "TASK_ROWS", TASK_ROWS)
    rows = [bigram(f"ab {i // 50}", 1900 + i % 50, 3) for i in range(20 * TASK_ROWS)]
    return rows + rows[:7] + [bigram("ab 9", 1901, i % 3) for i in range(request.param)]


def test_quality_audit_bounds_rows_per_task(spark, tables, bigrams):
    job = deliveries.bigram_quality_audit
    data_dir = tables(bigrams=bigrams)
    with usage(spark) as metrics:
        assert_matches_sql(job(spark, data_dir), job, data_dir)
    assert metrics.most_rows < 2 * TASK_ROWS


def test_upsert_bounds_rows_per_task(spark, tables, bigrams):
    file_name = "corpus-eng-all-2gram-20120701-ab.gz"
    lines = [
        (1, file_name, 1, "ab 3\t1901\t8\t2"),
        (1, file_name, 2, "ab 9\t2001\t5\t1"),
    ]
    job = deliveries.upsert_bigram_deliveries
    data_dir = tables(bigrams=bigrams, bigram_lines=lines)
    with usage(spark) as metrics:
        assert_matches_sql(job(spark, data_dir), job, data_dir)
    assert metrics.most_rows < 2 * TASK_ROWS
