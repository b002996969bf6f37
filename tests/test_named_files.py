"""Tests that reading files by name matches Spark's built-in reader and uses few tasks."""

import pytest
from pyspark.errors import PySparkException

from phraseshelf.plans import volume_files
from phraseshelf.sources import named_files
from phraseshelf.sources.lines import read_lines
from tests.awkward import START
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.inputs import body, item
from tests.usage import usage


def test_read_by_name_matches_directory_scan_across_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(named_files, "BLOCK_BYTES", 7)
    # Synthetic file contents; one file contains invalid UTF-8.
    contents = {
        "a b+.tsv": "\ufeffone\r\n\n\ufeffé\ttwo\nsix6\n\na line of several blocks\nopen".encode(),
        "blank.tsv": b"\n",
        "broken.tsv": b"a\xff\rb\n",
        "empty.tsv": b"",
        "other.txt": b"unread\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    file_names_df = spark.createDataFrame(
        [(name,) for name in [*contents] * 2], "file_name STRING"
    )

    def collect_lines(**options):
        lines_df = read_lines(
            spark, "", "volume_lines", "*.tsv", files=str(tmp_path), **options
        )
        return collect_sorted_rows(
            lines_df.selectExpr("file_name", "line_no", "hex(line)")
        )

    expected = collect_lines()
    assert len(expected) == 9 and collect_lines(named=file_names_df) == expected
    with pytest.raises(PySparkException, match="There is no file"):
        collect_lines(named=spark.sql("SELECT 'lost.tsv' AS file_name"))


def test_reloading_many_small_exports_uses_few_tasks(spark, tables, configure):
    configure({"spark.sql.files.maxPartitionBytes": "16m"})
    page = body(item("Title", ["13"], ["Law"], 4, "1983"))
    data_dir = tables(volume_pages=[(n, n, 0, START, page) for n in range(500)])
    job = volume_files.export_search_files
    with usage(spark) as metrics:
        assert_matches_sql(job(spark, data_dir), job, data_dir)
    assert metrics.tasks < 100
