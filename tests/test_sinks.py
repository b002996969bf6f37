"""Tests that sinks preserve text and stay consistent when a run is interrupted at any point."""

import csv
import json
from collections import Counter
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from phraseshelf import Warehouse, scratch
from phraseshelf.sinks import documents, exports
from phraseshelf.sinks.catalog import TableExistsError
from tests.compare import collect_sorted_rows


def local(uri: str) -> Path:
    return Path(urlparse(uri).path)


def generate_special_char_texts(count: int) -> list[str]:
    """Generate random strings from characters that text formats often mishandle."""
    rng = Random(4)
    alphabet = "a \"\\\t\n\r,#'é\U0001f4d6\x00\x1a\x85 ﻿"
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 4))) for _ in range(count)]


def write_incomplete_output(df, path: str) -> None:
    """Simulate an interrupted job by writing Parquet files without a _SUCCESS marker."""
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)


@pytest.mark.parametrize("separator", ["\t", ","])
def test_delimited_export_round_trips_special_characters(spark, tmp_path, separator):
    texts = generate_special_char_texts(9000)
    rows = list(zip(texts[::3], texts[1::3], texts[2::3]))
    df = spark.createDataFrame(rows, "a STRING, b STRING, c STRING").repartition(60)
    exported_df = exports.write_delimited(df, str(tmp_path), separator)
    assert Counter(collect_sorted_rows(exported_df)) == Counter(rows)

    csv_row_counts = Counter()
    for path in tmp_path.glob("*/part-*"):
        with path.open(encoding="utf-8", newline="") as file:
            csv_row_counts.update(map(tuple, csv.reader(file, delimiter=separator)))
    assert csv_row_counts == Counter(rows)


def test_line_export_round_trips_special_characters(spark, tmp_path):
    lines = [(text.replace("\n", ""),) for text in generate_special_char_texts(2000)]
    df = spark.createDataFrame(lines, "line STRING").repartition(60)
    assert Counter(
        collect_sorted_rows(exports.write_lines(df, str(tmp_path)))
    ) == Counter(lines)


def test_export_replaces_previous_version_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    exports.write_delimited(spark.range(5), str(tmp_path), ",")
    assert collect_sorted_rows(
        exports.write_delimited(spark.range(1), str(tmp_path), ",")
    ) == [(0,)]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_replace_can_read_from_target_table(spark, warehouse):
    original_df = warehouse.replace("numbers", spark.range(2))
    warehouse.replace("numbers", original_df.select((F.col("id") + 5).alias("id")))
    assert collect_sorted_rows(
        spark.sql(f"SELECT * FROM {warehouse.table_name('numbers')}")
    ) == [(5,), (6,)]


def test_failed_or_incomplete_replace_preserves_existing_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        warehouse.replace("numbers", failing_df)
    write_incomplete_output(spark.range(7), f"{warehouse.path('numbers')}/version=9")
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,)]
    assert collect_sorted_rows(warehouse.replace("numbers", spark.range(2))) == [
        (0,),
        (1,),
    ]


def test_warehouse_reopens_from_storage_without_catalog_metadata(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    reopened = Warehouse(spark, warehouse.root, database="reopened")
    assert collect_sorted_rows(reopened.read("numbers")) == [(0,)]
    with pytest.raises(TableExistsError):
        reopened.create("numbers", spark.range(3))


def test_managed_table_with_same_name_is_not_overwritten(spark, tmp_path):
    spark.range(1).write.saveAsTable("default.precious")
    with pytest.raises(TableExistsError):
        Warehouse(spark, str(tmp_path), "default").replace(
            "precious", spark.range(2).toDF("other")
        )
    assert collect_sorted_rows(spark.table("default.precious")) == [(0,)]


def test_append_skips_existing_keys_and_ignores_incomplete_writes(spark, warehouse):
    rows = [("a", 1, "x y"), ("a", 2, "it's"), ("b", 3, "x y")]
    df = spark.createDataFrame(rows, "file STRING, value INT, part STRING")
    warehouse.append_new("loads", df.filter("file = 'a'"), ["file"])
    write_incomplete_output(df, f"{warehouse.path('loads')}/append=2")
    for _ in range(2):
        assert collect_sorted_rows(warehouse.append_new("loads", df, ["file"])) == rows
    assert collect_sorted_rows(warehouse.read("loads")) == rows


def test_write_partitions_appends_overwrites_and_ignores_incomplete_writes(
    spark, warehouse
):
    def write_and_read(rows, **options):
        df = spark.createDataFrame(rows, "part STRING, value INT")
        warehouse.write_partitions("loads", df, ["part"], **options)
        catalog_rows = collect_sorted_rows(spark.table(warehouse.table_name("loads")))
        assert (
            collect_sorted_rows(
                Warehouse(spark, warehouse.root, "elsewhere").read("loads")
            )
            == catalog_rows
        )
        assert collect_sorted_rows(spark.table("elsewhere.loads")) == catalog_rows
        return catalog_rows

    assert write_and_read([]) == []
    write_and_read([("x y", 1), ("it's", 2), ("007", 3)])
    spark.range(1).toDF("value").write.parquet(
        f"{warehouse.path('loads')}/write=7/part=x y"
    )
    assert write_and_read([("x y", 4)]) == [
        ("007", 3),
        ("it's", 2),
        ("x y", 1),
        ("x y", 4),
    ]
    assert write_and_read([("x y", 5)], replacing={("x y",), ("it's",)}) == [
        ("007", 3),
        ("x y", 5),
    ]
    assert write_and_read([]) == [("007", 3), ("x y", 5)]
    assert list(local(warehouse.path("loads")).glob("write=2/part=x y/*.parquet"))


def test_documents_from_interrupted_job_are_not_duplicated(spark, tmp_path):
    document = {
        "query": "a b",
        "category": None,
        "rating": 1.0,
        "timestamp": "2024-03-10 02:30",
    }
    for doc_id, subdir in (
        ("1", "index_name=h"),
        ("2", "_temporary/0/task_1/index_name=h"),
    ):
        (tmp_path / subdir).mkdir(parents=True)
        line = json.dumps({"doc_id": doc_id, "run": "r", "document": document})
        (tmp_path / subdir / f"part-{doc_id}.json").write_text(line)
    df = spark.createDataFrame(
        [(n, "r", document, "h") for n in "123"], documents.SCHEMA
    )
    documents.append_documents(df, str(tmp_path))
    assert collect_sorted_rows(
        documents.read_documents(spark, str(tmp_path))
    ) == collect_sorted_rows(df)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(local(file).is_relative_to(checkpoint_dir) for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_temp_dir(master):
    mock_context = SimpleNamespace(
        master=master, applicationId="1", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=mock_context), "step"
        )


def test_large_named_file_is_written_in_parallel_and_concatenated_in_order(
    spark, many_tasks, monkeypatch, tmp_path
):
    original = exports._file_stretches

    def enforce_task_row_limit(batches):
        batches = list(batches)
        if sum(map(len, batches)) > 3000:
            raise RuntimeError("One task got too many lines.")
        return original(batches)

    monkeypatch.setattr(exports, "_file_stretches", enforce_task_row_limit)
    expected = {
        "a.tsv": ["", "é"],
        "large.tsv": [f"é {i}" for i in range(5000)] + ["again"] * 4000,
        "z.tsv": ["last"],
    }
    file_lines = [(name, line) for name, lines in expected.items() for line in lines]
    rows = [(i, *row) for i, row in enumerate(file_lines)]
    df = spark.createDataFrame(rows, "number BIGINT, file_name STRING, line STRING")
    export_dir = local(exports.write_named_files(df, str(tmp_path / "out")))
    assert {path.name for path in export_dir.glob("[!.]*")} == {*expected, "_SUCCESS"}
    for name, lines in expected.items():
        assert (export_dir / name).read_bytes().decode().split("\n") == [
            *sorted(lines),
            "",
        ]
