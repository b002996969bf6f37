"""Tests for rerunning jobs that persist output, after new input arrives or after a failure."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from phraseshelf import Warehouse
from phraseshelf.plans import (
    books,
    deliveries,
    fetching,
    history,
    readers,
    searches,
    serving,
)
from phraseshelf.plans import volume_files as files
from phraseshelf.sinks.exports import get_current_version_path
from phraseshelf.specs import get_query_sql
from tests.awkward import START, TABLES
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.inputs import body, hit, item, write_tables
from tests.test_jobs import read_warehouse_table
from tests.together import run_jobs_concurrently

# The input table that receives new rows between runs of each job.
INCREMENTAL_INPUTS = {
    deliveries.load_bigram_shards: "bigram_lines",
    deliveries.load_corpus_editions: "bigram_lines",
    deliveries.upsert_bigram_deliveries: "bigram_lines",
    fetching.page_fetch_plan: "volume_pages",
    fetching.page_validation: "volume_pages",
    files.export_search_files: "volume_pages",
    files.load_and_merge_volume_files: "volume_lines",
    files.volume_file_validation: "volume_lines",
    readers.load_reader_ratings: "rating_lines",
    searches.dated_rating_merge: "volume_pages",
    searches.replace_phrase_results: "volume_pages",
    searches.search_to_history: "volume_pages",
    serving.phrase_category_report: "volume_hits",
    serving.popularity_report: "volume_hits",
    serving.rating_and_decade_tables: "volume_hits",
}


def split_into_two_batches(table: str) -> list[list[tuple]]:
    """Split a table's edge-case rows into two batches, keeping each file's lines together."""
    rows = TABLES[table]
    keys = [row[:-2] if table.endswith("_lines") else row for row in rows]
    early_keys = set(list(dict.fromkeys(keys))[1::2])
    return [
        [row for row, key in zip(rows, keys) if (key in early_keys) == is_first]
        for is_first in (1, 0)
    ]


def inject_warehouse_failure(monkeypatch, method: str, table: str):
    original = getattr(Warehouse, method)

    def fail_on_table(warehouse, name, *args):
        if name == table:
            raise InterruptedError
        return original(warehouse, name, *args)

    monkeypatch.setattr(Warehouse, method, fail_on_table)


@pytest.fixture(scope="module")
def after_two_runs(request, spark, tmp_path_factory):
    def run_twice(job):
        base_dir = tmp_path_factory.mktemp(job.__name__)
        warehouse = Warehouse(spark, str(base_dir / "warehouse"))
        first_batch, second_batch = split_into_two_batches(INCREMENTAL_INPUTS[job])
        job(
            spark,
            write_tables(base_dir, TABLES | {INCREMENTAL_INPUTS[job]: first_batch}),
            warehouse=warehouse,
        )
        data_dir = write_tables(base_dir, {INCREMENTAL_INPUTS[job]: second_batch})
        return job(spark, data_dir, warehouse=warehouse).toArrow()

    return run_jobs_concurrently(request, run_twice)


@pytest.mark.parametrize("job", INCREMENTAL_INPUTS)
def test_incremental_runs_match_full_run(job, after_two_runs, awkward_dir):
    assert_same_rows(
        after_two_runs[job].result(), run_sql(get_query_sql(job), awkward_dir)
    )


def test_new_file_updates_rating_and_rerun_is_idempotent(spark, tables, warehouse):
    def run_merge(**table_rows):
        result_df = files.load_and_merge_volume_files(
            spark, tables(**table_rows), warehouse=warehouse
        )
        return collect_sorted_rows(result_df.select("rating"))

    line = "13\tLaw\t1983-05-15\t{}\tTitle\t1983\t1980"
    assert run_merge(
        volume_lines=[("a.rated.tsv", 1, line.format(2))], reader_ratings=[]
    ) == [(2.0,)]
    assert (
        run_merge(volume_lines=[("b.rated.tsv", 1, line.format(5))])
        == run_merge()
        == [(3.5,)]
    )
    assert collect_sorted_rows(
        read_warehouse_table(warehouse, "merged_ratings").select("rating")
    ) == [(2.0,), (3.5,)]


def test_late_page_is_recorded_as_history_correction(spark, tables, warehouse):
    tables(searches=[(1, "a b", START)], reader_ratings=[])
    for pages in ([(1, 2)], [(2, 5)], []):
        page_rows = [
            (n, 1, 0, START, body(item("T", ["13"], ["Law"], rating)))
            for n, rating in pages
        ]
        searches.search_to_history(
            spark, tables(volume_pages=page_rows), warehouse=warehouse
        )
    assert collect_sorted_rows(
        warehouse.read("history_corrections").drop("doc_id")
    ) == [(2.0, 3.5)]


def test_new_history_entries_are_appended_to_published_documents(
    spark, tables, warehouse
):
    for entry_id in (1, 2):
        entry = (entry_id, entry_id, "a b", "Law", 4.0, START, START)
        history.history_documents(
            spark, tables(search_history=[entry]), warehouse=warehouse
        )
    history_path = warehouse.path(history.HISTORY_FOLDER)
    assert history.daily_top_searches(spark, "", files=history_path).first().runs == 2


def test_category_tables_recover_from_interrupted_run(
    spark, awkward_dir, warehouse, monkeypatch
):
    job = files.top_category_tables
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        inject_warehouse_failure(patched, "draft", "top_category_volumes")
        job(spark, awkward_dir, warehouse=warehouse)
    assert not warehouse.exists("top_categories")
    assert_matches_sql(job(spark, awkward_dir, warehouse=warehouse), job, awkward_dir)


def test_tables_that_fail_validation_are_not_published(
    spark, awkward_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(serving, "require_counts_add_up", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        serving.rating_and_decade_tables(spark, awkward_dir, warehouse=warehouse)
    assert not warehouse.exists("ratings") and not warehouse.exists("decades")


def test_each_crawl_corrects_served_ratings_exactly_once(
    spark, tables, warehouse, monkeypatch
):
    def run_crawl(*ratings):
        records = [
            (n, 1, START + timedelta(n), None, "T", None, "13", "eng", text)
            for n, text in ratings
        ]
        serving.crawl_to_served_ratings(
            spark, tables(rating_records=records), warehouse=warehouse
        )
        return collect_sorted_rows(
            read_warehouse_table(warehouse, "served_ratings").select("phrase", "rating")
        )

    tables(
        volume_hits=[hit("a", "13"), hit("b", "14")],
        reader_ratings=[("T", None, "13", 2.0)],
    )
    assert run_crawl((1, "5")) == run_crawl() == [("a", 4.5), ("b", 4.0)]
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        inject_warehouse_failure(patched, "replace", "served_ratings")
        run_crawl((2, "2"))
    assert run_crawl() == [("a", 3.0), ("b", 4.0)]
    assert run_crawl((3, "5"))[0] == ("a", 4.5)
    corrections = (
        read_warehouse_table(warehouse, "rating_corrections")
        .orderBy("corrected_version")
        .collect()
    )
    assert [(row.old_rating, row.rating) for row in corrections] == [
        (3, 4.5),
        (4.5, 3),
        (3, 4.5),
    ]


def test_phrase_report_overwrites_only_its_own_partitions(
    spark, awkward_dir, empty_dir, warehouse
):
    job = serving.phrase_category_report
    for phrase in ("thalen voric", "Thalen voric"):
        job(spark, awkward_dir, phrase=phrase, warehouse=warehouse)
    cleared_df = job(spark, empty_dir, phrase="Thalen voric", warehouse=warehouse)
    assert cleared_df.isEmpty()
    for report in (
        books.category_summary,
        books.category_decade_counts,
        books.top_decade_categories,
        books.books_by_category_rating,
    ):
        expected = (
            report(spark, awkward_dir).filter("phrase = 'thalen voric'").toArrow()
        )
        assert len(expected) > 0
        assert_same_rows(
            report(spark, awkward_dir, phrase="thalen voric").toArrow(), expected
        )
        assert_same_rows(
            read_warehouse_table(warehouse, report.__name__)
            .drop("phrase_key")
            .toArrow(),
            expected,
        )


def test_bulk_export_writes_and_replaces_loadable_files_per_search(
    spark, tables, warehouse, tmp_path
):
    def run_export(page_id, search_id, *items):
        data_dir = tables(volume_pages=[(page_id, search_id, 0, START, body(*items))])
        files.export_search_files(
            spark, data_dir, output=f"{tmp_path}/out", warehouse=warehouse
        )
        export_dir = Path(
            urlparse(get_current_version_path(spark, str(tmp_path / "out"))).path
        )
        return export_dir, {
            path.name: path.read_bytes().decode() for path in export_dir.glob("*.tsv")
        }

    invalid_cases = [
        ("a\tb", 4, "1983"),
        ("a\nb", None, "1983"),
        ("T", None, "1983-02-30"),
    ]
    invalid_items = [
        item(title, ["14"], ["Law"], rating, date)
        for title, rating, date in invalid_cases
    ]
    _, contents = run_export(
        1, 7, item('"Red", é', ["13"], ["Law"], 0.0001, "1983-05"), *invalid_items
    )
    assert contents == {
        "search-7.rated.tsv": '13\tLaw\t1983-05-15\t0.0001\t"""Red"", é"\t1983\t1980\n',
        "search-7.dated.tsv": (
            '13\tLaw\t1983-05-15\t"""Red"", é"\t1983\t1980\t1983-05-15 12:00:00\n'
        ),
    }
    reasons_df = read_warehouse_table(warehouse, "quarantined_export_lines").select(
        "reason"
    )
    assert collect_sorted_rows(reasons_df) == [
        ("date",),
        ("fields",),
        ("fields",),
        ("line break",),
    ]

    export_dir, contents = run_export(2, 7, item("U", ["15"], ["Art"], -1, "1990"))
    assert sorted(text.count("\n") for text in contents.values()) == [1, 2]
    assert files.top_category_tables(spark, "", files=str(export_dir)).count() == 2
