"""End-to-end tests in which each job reads the output of an upstream job."""

from datetime import timedelta

from phraseshelf import Warehouse
from phraseshelf.plans import (
    books,
    corpus,
    deliveries,
    history,
    readers,
    searches,
    serving,
)
from phraseshelf.plans.volume_files import export_dated_volumes, top_category_tables
from phraseshelf.sinks.exports import get_current_version_path
from phraseshelf.sources.corpus_files import EDITION
from tests.awkward import START
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.inputs import bigram, body, hit, item


def test_reports_read_tables_refreshed_in_place(spark, tables):
    delivery_lines = ["ab cd\t2000\t50\t5", "ab cd\t2001\t7\t1"]
    data_dir = tables(
        bigrams=[
            bigram("ab cd", 1900, 1),
            bigram("ab cd", 1900, 2),
            bigram("ab cd", 2000, 9),
        ],
        bigram_lines=[
            (1, f"{EDITION}-ab.gz", n, line) for n, line in enumerate(delivery_lines, 1)
        ],
        reader_ratings=[("New", "10", "13", 1.0)],
        rating_records=[(1, 1, START, None, "New", "10", "13", "eng", "5")],
        volume_hits=[hit("ab cd", "stale")],
        searches=[(1, "ab cd", START)],
        volume_pages=[(1, 1, 0, START, body(item("New", ["13"], ["Law"], 2, "1999")))],
    )
    warehouse = Warehouse(spark, data_dir)
    deliveries.upsert_bigram_deliveries(spark, data_dir, warehouse=warehouse)
    readers.upsert_reader_ratings(spark, data_dir, warehouse=warehouse)
    searches.replace_phrase_results(spark, data_dir, warehouse=warehouse)

    lookup_df = corpus.phrase_lookup(spark, data_dir, phrase="ab cd").drop("phrase")
    assert collect_sorted_rows(lookup_df) == [(1900, 3, 2), (2000, 50, 5), (2001, 7, 1)]
    assert collect_sorted_rows(books.category_summary(spark, data_dir)) == [
        ("ab cd", "Law", 1, 1, 3.5)
    ]
    assert collect_sorted_rows(serving.popularity_report(spark, data_dir)) == [
        ("ab cd", 60, 8, 1, 1, 3.5)
    ]
    assert serving.searched_phrase_forecast(spark, data_dir).count() == len(
        range(1900, 2012)
    )
    assert searches.search_to_history(spark, data_dir).first().rating == 3.5


def test_exports_can_be_loaded_from_their_output_paths(spark, tables, tmp_path):
    page = body(item('"Red", é', ["13"], ["Law"], None, "1983"))
    data_dir = tables(
        volume_pages=[(1, 7, 0, START, page)],
        rating_records=[(1, 1, START, None, '"Red", é', None, "13", "eng", "4.5")],
    )
    volumes_dir = str(tmp_path / "volumes")
    ratings_dir = str(tmp_path / "ratings")
    export_dated_volumes(spark, data_dir, search_id=7, output=volumes_dir)
    readers.export_english_ratings(spark, data_dir, output=ratings_dir)

    def load(job, export_dir):
        return job(
            spark,
            data_dir,
            files=get_current_version_path(spark, export_dir),
            pattern="part-*",
        )

    top_df = load(top_category_tables, volumes_dir).selectExpr(
        "title", "string(pub_datetime)", "total"
    )
    assert collect_sorted_rows(top_df) == [('"Red", é', "1983-07-01 12:00:00", 1)]
    assert collect_sorted_rows(load(readers.load_reader_ratings, ratings_dir)) == [
        ('"Red", é', "", "13", 4.5)
    ]


def test_dashboard_reflects_appended_search_history(spark, tables, warehouse):
    later_timestamp = START + timedelta(milliseconds=1020)
    for search_id, timestamp, rating in ((1, START, 2), (2, later_timestamp, 5)):
        page = body(item("T", ["13"], ["Law"], rating), item("U", ["14"], ["Art"], 3))
        data_dir = tables(
            searches=[(search_id, "a b", timestamp)],
            volume_pages=[(search_id, search_id, 0, timestamp, page)],
            reader_ratings=[],
        )
        appended_df = searches.search_to_history(
            spark, data_dir, first_search_id=search_id, warehouse=warehouse
        )
        assert appended_df.count() == 2

    history_path = warehouse.path(history.HISTORY_FOLDER)
    top_searches_df = history.daily_top_searches(spark, data_dir, files=history_path)
    assert collect_sorted_rows(top_searches_df) == [(START.date(), 1, "a b", 2, 1.0)]
    assert collect_sorted_rows(
        history.rating_drift(spark, data_dir, files=history_path)
    ) == [
        ("a b", "Art", 2, 3.0, 3.0, later_timestamp, 0.0),
        ("a b", "Law", 2, 2.0, 5.0, later_timestamp, 3.0),
    ]


def test_daily_reports_from_published_history_match_sql(spark, awkward_dir, warehouse):
    history.history_documents(spark, awkward_dir, warehouse=warehouse)
    history_path = warehouse.path(history.HISTORY_FOLDER)
    for job in (history.daily_top_searches, history.daily_category_ratings):
        assert_matches_sql(
            job(spark, awkward_dir, files=history_path), job, awkward_dir
        )
