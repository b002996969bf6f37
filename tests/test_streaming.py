"""Streams reach the same table whatever the arrival order, batch borders and restarts."""

from datetime import timedelta
from random import Random

import pytest

from phraseshelf import Warehouse
from phraseshelf.sources.corpus_files import EDITION
from phraseshelf.specs import get_query_sql
from phraseshelf.streaming import feeds, history, searches
from phraseshelf.streaming.live import LiveTable
from tests.awkward import START, TABLES
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.inputs import body, item, write_tables
from tests.together import run_jobs_concurrently

STREAMED_TABLES = {
    searches.stream_search_ratings: ["volume_pages"],
    searches.stream_search_progress: ["volume_pages", "searches"],
    searches.stream_decade_counts: ["volume_pages"],
    history.stream_history_append: ["search_history"],
    history.stream_search_popularity: ["search_history"],
    history.stream_category_ratings: ["search_history"],
    history.stream_live_dashboard: ["search_history"],
    feeds.stream_latest_ratings: ["rating_records"],
    feeds.stream_phrase_totals: ["bigram_lines"],
}
NUM_BATCHES = 4


def delete_checkpoint_commit(folder, batch_id):
    """Leave the checkpoint as a stop does that comes after a batch's output, before its commit."""
    commits = list(folder.glob(f"warehouse/*/checkpoint/commits/*{batch_id}*"))
    assert commits
    for path in commits:
        path.unlink()


@pytest.fixture(scope="module")
def after_each_run(request, spark, tmp_path_factory):
    """Per job and run, its table and what its statement gives for the rows landed by then."""

    def feed(job):
        folder = tmp_path_factory.mktemp(job.__name__)
        names = STREAMED_TABLES[job]
        warehouse = Warehouse(spark, str(folder / "warehouse"))
        arriving = {
            name: Random(5).sample(TABLES[name], len(TABLES[name])) for name in names
        }
        data_dir = write_tables(
            folder, {name: TABLES[name] for name in TABLES.keys() - names}
        )
        outcomes = []

        def run():
            table = job(spark, data_dir, warehouse=warehouse).toArrow()
            outcomes.append((table, run_sql(get_query_sql(job), data_dir)))

        for batch_id in range(NUM_BATCHES):
            write_tables(
                folder,
                {name: rows[batch_id::NUM_BATCHES] for name, rows in arriving.items()},
            )
            run()
            if batch_id % 2 == 0:
                delete_checkpoint_commit(folder, batch_id)
        run()
        return outcomes

    return run_jobs_concurrently(request, feed)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_shuffled_arrivals_with_replayed_batches(job, after_each_run):
    for table, expected in after_each_run[job].result():
        assert_same_rows(table, expected)


def test_a_book_is_inserted_updated_and_deleted(spark, tables, warehouse):
    def after(record_id, hour, language, rating):
        record = (
            record_id,
            7,
            START.replace(hour=hour),
            None,
            "T",
            None,
            "13",
            language,
            rating,
        )
        feeds.stream_latest_ratings(
            spark, tables(rating_records=[record]), warehouse=warehouse
        )
        return [row.rating for row in feeds.LATEST_RATINGS.read(warehouse).collect()]

    assert after(1, 5, "eng", "1") == [1.0]
    assert after(2, 6, "eng", "2") == [2.0]
    assert after(3, 9, "fre", "3") == []
    assert after(4, 8, "eng", "4") == []
    assert after(5, 9, "eng", "5") == [5.0]


def test_a_small_batch_opens_only_the_buckets_that_it_touches(
    spark, tables, warehouse, tmp_path
):
    def deliver(delivery_id, phrases):
        lines = [f"ab {phrase}\t2000\t{delivery_id}\t1" for phrase in phrases]
        rows = [(delivery_id, f"{EDITION}-ab.gz", *line) for line in enumerate(lines)]
        feeds.stream_phrase_totals(
            spark, tables(bigram_lines=rows), warehouse=warehouse
        )

    deliver(1, range(100))
    deliver(2, [7])
    (bucket,) = {path.name for path in tmp_path.glob("warehouse/*/write=2/bucket=*")}
    for file in tmp_path.glob("warehouse/*/write=1/*/*.parquet"):
        file.write_text("Made-up damage: reading this file would fail.")
    deliver(3, [7])
    table = spark.table(warehouse.table_name("live_phrase_totals"))
    assert table.filter(f"{bucket} AND phrase = 'ab 7'").first().match_count == 3


def test_sums_move_once_if_a_batch_stops_halfway(spark, tables, warehouse, monkeypatch):
    def counts(*page_ids):
        pages = [
            (n, 1, 0, START, body(item("T", ["13"], ["Law"], 4, "1983")))
            for n in page_ids
        ]
        job = searches.stream_decade_counts
        return collect_sorted_rows(
            job(spark, tables(volume_pages=pages), warehouse=warehouse)
        )

    def stopping(table, *arguments, upsert=LiveTable.upsert, **notes):
        assert not table.name.endswith("details"), "stopped"
        upsert(table, *arguments, **notes)

    assert counts(1) == [(1980, "Law", 1, 1)]
    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(LiveTable, "upsert", stopping)
        counts(2)
    assert counts() == [(1980, "Law", 2, 1)]


def test_another_session_follows_the_dashboard_by_name_as_its_week_moves(
    spark, tables, warehouse
):
    reader = spark.newSession()

    def shown(entry_id, phrase, day):
        entry = (
            entry_id,
            entry_id,
            phrase,
            "Law",
            float(entry_id),
            START + timedelta(day),
            START,
        )
        history.stream_live_dashboard(
            spark, tables(search_history=[entry]), warehouse=warehouse
        )
        table = warehouse.table_name("live_dashboard")
        return collect_sorted_rows(
            reader.sql(f"SELECT place, phrase, runs, latest_rating FROM {table}")
        )

    assert shown(1, "a", 0) == [(1, "a", 1, 1.0)]
    assert shown(2, "b", 6) == [(1, "a", 1, 1.0), (2, "b", 1, 2.0)]
    assert shown(3, "b", 7) == [(1, "b", 2, 3.0)]
    assert shown(4, "b", 1) == [(1, "b", 3, 3.0)]


def test_a_missing_table_is_not_taken_for_an_empty_one(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="rating_records"):
        feeds.stream_latest_ratings(spark, str(tmp_path))
