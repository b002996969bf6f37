"""Tests for batch job options, warehouse tables, file I/O and idempotency."""

import json
from pathlib import Path

import pytest

from phraseshelf.plans import (
    corpus,
    deliveries,
    fetching,
    history,
    readers,
    searches,
    serving,
)
from phraseshelf.plans import volume_files as files
from phraseshelf.sinks.catalog import TableExistsError
from phraseshelf.sinks.documents import read_documents
from phraseshelf.sources.corpus_files import EDITION
from phraseshelf.sources.tables import get_table_path
from tests.awkward import START, TABLES
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.inputs import bigram, body, hit, item, write_files


def read_warehouse_table(warehouse, name):
    return warehouse.spark.table(warehouse.table_name(name))


def read_exported_text(folder: Path) -> str:
    return "".join(path.read_text(encoding="utf-8") for path in folder.glob("*/part-*"))


@pytest.mark.parametrize(
    "job",
    [
        searches.dated_rating_merge,
        searches.replace_phrase_results,
        files.load_and_merge_volume_files,
        readers.load_reader_ratings,
        deliveries.load_bigram_shards,
        serving.rating_and_decade_tables,
    ],
)
def test_rerun_is_idempotent(spark, job, awkward_dir, warehouse):
    job(spark, awkward_dir, warehouse=warehouse)
    assert_matches_sql(job(spark, awkward_dir, warehouse=warehouse), job, awkward_dir)


@pytest.mark.parametrize(
    "job", [readers.upsert_reader_ratings, deliveries.upsert_bigram_deliveries]
)
def test_upsert_is_idempotent(spark, job, awkward_dir, warehouse):
    runs = [job(spark, awkward_dir, warehouse=warehouse) for _ in range(2)]
    outcome_columns = ["outcome", "updated_years", "inserted_years"]
    first, second = (collect_sorted_rows(run.drop(*outcome_columns)) for run in runs)
    assert first == second


def test_search_to_history_publishes_each_document_once(spark, awkward_dir, warehouse):
    phrase_df = searches.search_to_history(
        spark, awkward_dir, phrase="thalen voric", warehouse=warehouse
    )
    assert {row.phrase for row in phrase_df.collect()} == {"thalen voric"}
    assert {
        row.phrase for row in read_warehouse_table(warehouse, "search_books").collect()
    } == {"thalen voric"}

    for _ in range(2):
        all_phrases_df = searches.search_to_history(
            spark, awkward_dir, warehouse=warehouse
        )
    published_df = read_documents(spark, warehouse.path(history.HISTORY_FOLDER))
    assert_same_rows(
        published_df.select("index_name", "document.*").toArrow(),
        all_phrases_df.select(
            "index_name", "phrase", "category", "rating", "logged_minute"
        )
        .toDF("index_name", "query", "category", "rating", "timestamp")
        .toArrow(),
    )
    assert (
        spark.table("search_volumes").count()
        == read_warehouse_table(warehouse, "search_volumes").count()
    )
    assert spark.table("search_reader_ratings").count() == len(TABLES["reader_ratings"])


def test_search_to_history_uses_warehouse_ratings(spark, tables, warehouse):
    data_dir = tables(
        searches=[(1, "a b", START)],
        volume_pages=[(1, 1, 0, START, body(item("T", ["13"], ["Law"], 2)))],
        rating_lines=[("reviews.csv", 1, "T,10,13,5")],
    )
    readers.load_reader_ratings(spark, data_dir, warehouse=warehouse)
    assert (
        searches.search_to_history(spark, data_dir, warehouse=warehouse).first().rating
        == 3.5
    )


def test_documents_are_published_once_and_preserve_nulls(
    spark, awkward_dir, warehouse, tmp_path
):
    for _ in range(2):
        result = history.history_documents(
            spark, awkward_dir, warehouse=warehouse
        ).collect()
    on_disk = [
        (path.parent.name, record["doc_id"], record["document"])
        for path in (tmp_path / "warehouse" / history.HISTORY_FOLDER).glob("*/*.json")
        for record in map(json.loads, path.read_text().splitlines())
    ]
    expected = [
        (f"index_name={r.index_name}", r.doc_id, json.loads(r.document)) for r in result
    ]
    assert sorted(on_disk) == sorted(expected)


def test_single_search_export_matches_loader_format(spark, tables, tmp_path):
    page = body(item('"Red", é', ["13"], ["Law"], 4, "1983-05"))
    data_dir = tables(
        volume_pages=[(n, n, 0, START, page) for n in (1, 2)], reader_ratings=[]
    )
    files.export_rated_volumes(
        spark, data_dir, search_id=1, output=str(tmp_path / "rated")
    )
    files.export_dated_volumes(
        spark,
        data_dir,
        search_id=1,
        complete_dates=False,
        output=str(tmp_path / "dated"),
    )
    rated_tsv = read_exported_text(tmp_path / "rated")
    dated_tsv = read_exported_text(tmp_path / "dated")
    assert rated_tsv == '13\tLaw\t1983-05-15\t4.0\t"""Red"", é"\t1983\t1980\n'
    assert dated_tsv == '13\tLaw\t1983-05\t"""Red"", é"\t1983\t1980\t1983-05 12:00:00\n'

    folder = write_files(
        tmp_path / "inbox", [("one.rated.tsv", 1, rated_tsv.rstrip("\n"))]
    )
    for quoted, title in ((True, '"Red", é'), (False, '"""Red"", é"')):
        loaded_df = files.load_and_merge_volume_files(
            spark, data_dir, quoted=quoted, files=folder
        )
        assert loaded_df.first().title == title


@pytest.fixture(scope="module")
def raw_folders(tmp_path_factory):
    """Write the edge-case tables as raw source files and return the folder for each source."""
    root = tmp_path_factory.mktemp("raw")
    corpus_lines = [
        (f"delivery_id={n}/{name}", *rest) for n, name, *rest in TABLES["bigram_lines"]
    ]
    responses = [
        (
            f"search_id={search_id}/start_index={start_index}/{page_id}.json",
            1,
            text or "",
        )
        for page_id, search_id, start_index, _, text in TABLES["volume_pages"]
    ]
    return {
        "volumes": write_files(root / "volumes", TABLES["volume_lines"]),
        "ratings": write_files(root / "ratings", TABLES["rating_lines"]),
        "corpus": write_files(root / "corpus", corpus_lines),
        "pages": write_files(root / "pages", responses),
    }


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (fetching.flatten_volumes, "pages"),
        (searches.search_to_history, "pages"),
        (files.volume_file_validation, "volumes"),
        (files.load_and_merge_volume_files, "volumes"),
        (files.top_category_tables, "volumes"),
        (readers.merge_rating_files, "ratings"),
        (readers.load_reader_ratings, "ratings"),
        (deliveries.load_bigram_shards, "corpus"),
        (deliveries.upsert_bigram_deliveries, "corpus"),
        (deliveries.load_corpus_editions, "corpus"),
        (deliveries.shard_delivery_audit, "corpus"),
    ],
)
def test_raw_file_input_matches_sql(spark, job, folder, raw_folders, awkward_dir):
    assert_matches_sql(
        job(spark, awkward_dir, files=raw_folders[folder]), job, awkward_dir
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    valid_line = "13\tLaw\t1983-05-15\t4\tTitle\t1983\t1980\r"
    names = ["a.rated.tsv", "b.rated.tsv"]
    lines = [
        (name, n, valid_line if n % 7 else "cut")
        for name in names
        for n in range(1, 200)
    ]
    result = files.volume_file_validation(spark, "", files=write_files(tmp_path, lines))
    assert collect_sorted_rows(result) == [
        (name, n, "fields") for name, n, line in lines if line == "cut"
    ]


def test_merge_into_input_folder_ignores_own_output(spark, tmp_path):
    folder = write_files(
        tmp_path, [("a.csv", 1, "x"), ("b.csv", 1, "x"), ("merged.csv", 1, "old")]
    )
    for _ in range(2):
        merged_df = readers.merge_rating_files(spark, "", files=folder, output=folder)
        assert collect_sorted_rows(merged_df) == [("x", 2)]


def test_reject_tables_list_files_with_invalid_lines(spark, awkward_dir, warehouse):
    invalid_df = files.volume_file_validation(spark, awkward_dir, warehouse=warehouse)
    files.load_and_merge_volume_files(spark, awkward_dir, warehouse=warehouse)
    files.top_category_tables(spark, awkward_dir, warehouse=warehouse)
    rated_df, dated_df = (
        read_warehouse_table(warehouse, f"{kind}_export_rejects")
        for kind in ("rated", "dated")
    )
    rejects_df = rated_df.union(dated_df)
    assert collect_sorted_rows(rejects_df.drop("reasons")) == collect_sorted_rows(
        invalid_df.groupBy("file_name").count()
    )
    quarantined_df = read_warehouse_table(warehouse, "quarantined_volume_lines").drop(
        "reason"
    )
    assert set(collect_sorted_rows(quarantined_df)) < set(TABLES["volume_lines"])


def test_top_category_tables_are_not_overwritten(
    spark, awkward_dir, empty_dir, warehouse
):
    original_rows = collect_sorted_rows(
        files.top_category_tables(spark, awkward_dir, warehouse=warehouse)
    )
    with pytest.raises(TableExistsError):
        files.top_category_tables(spark, empty_dir, warehouse=warehouse)
    assert collect_sorted_rows(warehouse.read("top_category_volumes")) == original_rows


def test_every_rating_line_is_loaded_or_quarantined(spark, awkward_dir, warehouse):
    loaded_df = readers.load_reader_ratings(spark, awkward_dir, warehouse=warehouse)
    lines = [
        row
        for row in TABLES["rating_lines"]
        if row[0] in ("reviews.csv", "reviews_1.csv")
    ]
    assert loaded_df.count() + read_warehouse_table(
        warehouse, "quarantined_rating_lines"
    ).count() == len(lines)


def test_skipped_corpus_lines_are_quarantined(spark, awkward_dir, warehouse):
    deliveries.upsert_bigram_deliveries(spark, awkward_dir, warehouse=warehouse)
    skipped = {
        row.line
        for row in read_warehouse_table(warehouse, "quarantined_bigram_lines").collect()
    }
    assert {"", "no tabs 2008 1 1", "ab new\t2001\t1"} <= skipped
    assert "ab new\t2001\t1\t1\textra" not in skipped


def test_failed_pages_and_missing_offsets_are_stored(spark, tables, warehouse):
    bodies = [body(item("T"), total=100), "<html>", None]
    pages = [(n, 1, 40 * n, START, text) for n, text in enumerate(bodies)]
    data_dir = tables(searches=[(1, "a b", START)], volume_pages=pages)
    fetching.page_validation(spark, data_dir, warehouse=warehouse)
    fetching.page_fetch_plan(spark, data_dir, warehouse=warehouse)
    quarantined_df = read_warehouse_table(warehouse, "quarantined_pages").select(
        "page_id", "page_status", "body"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (1, "malformed", "<html>"),
        (2, "missing", None),
    ]
    assert collect_sorted_rows(
        read_warehouse_table(warehouse, "pages_to_fetch").select("start_index")
    ) == [(40,), (80,)]


def test_json_injection_in_body_is_classified_as_malformed(spark, tables):
    # All but the first body are deliberately malformed to try to escape the JSON wrapper.
    valid_body = '{"totalItems":1,"items":[{}]}'
    bodies = [
        valid_body,
        valid_body + '],"x":[1',
        '{}],"pages":[{},' + valid_body,
        valid_body + ',{}],"x":[1',
    ]
    data_dir = tables(
        volume_pages=[(n, 1, 0, START, text) for n, text in enumerate(bodies)]
    )
    status_df = fetching.page_validation(spark, data_dir).select(
        "page_id", "page_status"
    )
    assert collect_sorted_rows(status_df) == [
        (0, "ok"),
        (1, "malformed"),
        (2, "malformed"),
        (3, "malformed"),
    ]


def test_shard_manifest_writes_file_names(spark, awkward_dir, tmp_path):
    manifest_rows = deliveries.shard_manifest(
        spark, awkward_dir, output=str(tmp_path)
    ).collect()
    assert sorted(read_exported_text(tmp_path).splitlines()) == sorted(
        row.file_name for row in manifest_rows
    )


def test_loads_selected_shards_then_remaining_shards(spark, awkward_dir, warehouse):
    job = deliveries.load_bigram_shards
    job(spark, awkward_dir, shards=["ab"], warehouse=warehouse)
    suffixes = {
        row.file_name[-5:]
        for row in read_warehouse_table(warehouse, "delivered_bigrams").collect()
    }
    assert suffixes == {"ab.gz"}
    assert_matches_sql(job(spark, awkward_dir, warehouse=warehouse), job, awkward_dir)


def test_earlier_delivery_partitions_are_pruned(spark, tables, tmp_path):
    name = f"{EDITION}-ab.gz"
    lines = [(f"delivery_id={n}/{name}", 1, f"ab cd\t2000\t{n}\t1") for n in (9, 10)]
    options = {"files": write_files(tmp_path / "inbox", lines), "first_delivery_id": 10}
    (tmp_path / "inbox" / "delivery_id=9" / name).write_text(
        "Made-up damage: this is no gzip."
    )
    data_dir = tables(bigrams=[bigram("ab cd", 2000, 9)])
    loaded_df = deliveries.load_bigram_shards(spark, data_dir, **options)
    merged_df = deliveries.upsert_bigram_deliveries(spark, data_dir, **options)
    assert collect_sorted_rows(loaded_df) == [("ab cd", 2000, 10, 1, "ab")]
    assert collect_sorted_rows(merged_df) == [("ab cd", 1, 10, 1, 1, 0)]


def test_phrase_lookup_prunes_other_shards(spark, awkward_dir, tmp_path):
    deliveries.partition_corpus(spark, awkward_dir, output=str(tmp_path))
    other_shard_files = list(
        Path(get_table_path(str(tmp_path), "bigrams")).glob("shard=other/*.parquet")
    )
    assert other_shard_files
    for file in other_shard_files:
        file.write_text("Made-up damage: reading this file would fail.")
    job = corpus.phrase_lookup
    assert_matches_sql(job(spark, str(tmp_path)), job, awkward_dir)


def test_only_asterisk_is_a_wildcard(spark, tables):
    phrases = ["5% a_b", "5% a_", "55 a_b", "5% axb"]
    data_dir = tables(bigrams=[bigram(phrase, 2000, 1) for phrase in phrases])
    result = corpus.wildcard_phrase_series(spark, data_dir, pattern="5% a_*")
    assert collect_sorted_rows(result.select("phrase", "share")) == [
        ("5% a_", 0.5),
        ("5% a_b", 0.5),
    ]


def test_loads_tab_separated_reader_ratings(spark, tables):
    data_dir = tables(rating_lines=[("reviews.csv", 1, "One, two\t10\t13\t3.5")])
    loaded_df = readers.load_reader_ratings(spark, data_dir, tab_separated=True)
    assert collect_sorted_rows(loaded_df) == [("One, two", "10", "13", 3.5)]


def test_rating_export_filters_by_id_range(spark, tables):
    records = [(n, n, START, None, f"T{n}", None, "", "eng", "4") for n in range(5)]
    data_dir = tables(rating_records=records)
    result = readers.export_english_ratings(spark, data_dir, first_id=1, last_id=2)
    assert collect_sorted_rows(result) == [("T1", "", "", "4"), ("T2", "", "", "4")]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (serving.popularity_report, "popularity"),
        (serving.searched_phrase_forecast, "forecasts"),
    ],
)
def test_single_phrase_run_matches_filtered_full_run(
    spark, job, table, awkward_dir, warehouse
):
    expected = (
        job(spark, awkward_dir, warehouse=warehouse)
        .filter("phrase = 'Thalen voric'")
        .toArrow()
    )
    job(spark, awkward_dir, phrase="Thalen voric", warehouse=warehouse)
    assert len(expected) > 0
    assert_same_rows(read_warehouse_table(warehouse, table).toArrow(), expected)


def test_single_phrase_search_ranks_stored_titles(spark, tables):
    titles = ["Red River", "Red red red", "A River Runs", "Other", "...", "Red River"]
    data_dir = tables(volume_hits=[hit("any", "13", title) for title in titles])
    result = searches.search_stored_titles(
        spark, data_dir, phrase="river, RED!", count=2
    )
    assert collect_sorted_rows(result.select("place", "title")) == [
        (1, "Red River"),
        (2, "Red red red"),
    ]


def test_decade_count_mismatch_raises(spark):
    with pytest.raises(RuntimeError, match="counts 1 books, but 3"):
        serving.require_counts_add_up(
            spark.range(2).toDF("decade_books"), spark.range(3)
        )
