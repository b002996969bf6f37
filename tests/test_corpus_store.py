"""End-to-end tests for the sharded corpus, from gzip ingestion to lookups and forecasts."""

from pathlib import Path

import numpy as np
import pytest

from phraseshelf import partitions
from phraseshelf.plans import corpus, deliveries, serving
from phraseshelf.sources.corpus_files import EDITION
from phraseshelf.specs import get_shared_sql
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.inputs import bigram, write_files
from tests.test_jobs import read_warehouse_table

CORRUPT_CONTENT = "Made-up damage: reading this file would fail."


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes a gzip file to the landing directory and returns the directory."""

    def write_delivery(delivery_id, shard, *lines, edition=EDITION):
        relative_path = f"delivery_id={delivery_id}/corpus-{edition}-{shard}.gz"
        return write_files(
            tmp_path / "in box", [(relative_path, *line) for line in enumerate(lines)]
        )

    return write_delivery


def corrupt_files(directory, pattern):
    files = list(Path(directory).glob(pattern))
    assert files
    for file in files:
        file.write_text(CORRUPT_CONTENT)


def test_gzip_ingestion_to_lookup_and_forecast_end_to_end(
    spark, deliver, warehouse, tmp_path
):
    def run_trends(landing_dir, **options):
        chart_df = deliveries.shards_to_trends(
            spark, "", files=landing_dir, warehouse=warehouse, **options
        )
        return collect_sorted_rows(
            chart_df.select("phrase", "pub_year", "observed").dropna()
        )

    def get_shard_files(shard):
        return {
            file
            for file in warehouse.read("bigrams").inputFiles()
            if f"={shard}/" in file
        }

    deliver(1, "ab", "ab cd\t2000\t0\t0", "ab cd\t2001\t5\t1", "ab cd\t20081\t1\t1")
    landing_dir = deliver(1, "th", "th is\t2002\t7\t1")
    expected = [
        ("ab cd", 2000, 0),
        ("ab cd", 2001, 5),
        ("ab cd", 2002, 0),
        ("th is", 2002, 7),
    ]
    assert run_trends(landing_dir) == expected
    files_before = get_shard_files("th")

    corrupt_files(landing_dir, "*/*.gz")
    assert run_trends(landing_dir) == expected
    assert run_trends(deliver(2, "ab", "ab cd\t2001\t6\t1", "cut"))[1] == (
        "ab cd",
        2001,
        6,
    )
    assert get_shard_files("th") == files_before
    quarantined_df = read_warehouse_table(warehouse, "quarantined_bigram_lines").select(
        "delivery_id", "line"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (1, "ab cd\t20081\t1\t1"),
        (2, "cut"),
    ]
    assert read_warehouse_table(warehouse, "bigrams").count() == 3

    corrupt_files(tmp_path, "warehouse/bigrams/*/shard=th/*.parquet")
    assert len(run_trends(landing_dir, phrase="ab cd")) == 3
    assert (
        read_warehouse_table(warehouse, "forecasts").dropna(subset="forecast").count()
        == 10
    )
    assert corpus.phrase_lookup(spark, warehouse.root, phrase="ab cd").count() == 2
    assert (
        serving.searched_phrase_forecast(spark, warehouse.root, phrase="ab cd").count()
        == 12
    )
    assert read_warehouse_table(warehouse, "bigrams").where("shard = 'ab'").count() == 2


def test_late_arriving_file_does_not_overwrite_newer_delivery(
    spark, tables, deliver, warehouse
):
    data_dir = tables(bigrams=[bigram("ab cd", 2000, 1)])

    def run_upsert(landing_dir):
        job = deliveries.upsert_bigram_deliveries
        return collect_sorted_rows(
            job(spark, data_dir, files=landing_dir, warehouse=warehouse)
        )

    assert run_upsert(deliver(2, "ab", "ab cd\t2000\t20\t2")) == [
        ("ab cd", 1, 20, 2, 1, 0)
    ]
    late_landing_dir = deliver(1, "ab", "ab cd\t2000\t10\t1", "ab cd\t2001\t5\t1")
    assert run_upsert(late_landing_dir) == [("ab cd", 2, 25, 3, 1, 1)]


def test_failure_before_manifest_write_commits_nothing(
    spark, deliver, warehouse, monkeypatch
):
    def run_upsert(landing_dir):
        return deliveries.upsert_bigram_deliveries(
            spark, landing_dir, files=landing_dir, warehouse=warehouse
        )

    def raise_interrupted(*_):
        raise InterruptedError

    run_upsert(deliver(1, "ab", "ab cd\t2000\t1\t1"))
    landing_dir = deliver(2, "ab", "ab cd\t2000\t2\t1", "xy z\t2000\t3\t1", "cut")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(partitions, "write_text", raise_interrupted)
        run_upsert(landing_dir)
    assert collect_sorted_rows(warehouse.read("bigrams").select("match_count")) == [
        (1,)
    ]
    assert collect_sorted_rows(run_upsert(landing_dir).select("match_count")) == [
        (2,),
        (3,),
    ]
    assert read_warehouse_table(warehouse, "quarantined_bigram_lines").count() == 1


def test_charts_cover_every_year_and_beat_naive_baseline(spark, large_sample_dir):
    charts = deliveries.shards_to_trends(spark, large_sample_dir).toArrow()
    expected = run_sql(get_shared_sql("delivered_series"), large_sample_dir)
    assert_same_rows(charts.select(expected.column_names), expected)
    rows = charts.to_pandas()
    assert (rows.forecast.isna() == rows.observed.notna()).all()
    holdout = rows.dropna(subset="backtest")
    last_observed = (
        rows[rows.pub_year == holdout.pub_year.min() - 1].set_index("phrase").observed
    )
    assert len(holdout) == 10 * len(last_observed) > 5000
    model_error, naive_error = (
        (np.log1p(predicted) - np.log1p(holdout.observed)).abs().mean()
        for predicted in (holdout.backtest, holdout.phrase.map(last_observed))
    )
    assert model_error < naive_error


def test_editions_load_incrementally_and_independently(spark, deliver, warehouse):
    french_edition = "fre-all-2gram-20120701"
    unigram_edition = "eng-us-1gram-20090715"
    deliver(
        1, "ab", "ab cd\t2000\t1\t1", "ab ef\t2000\t3\t1", "cut", edition=french_edition
    )
    deliver(1, "a", "ab cd\t2000\t0\t0", edition=unigram_edition)
    landing_dir = deliver(1, "a", "ab cd\t2000\t9\t9", edition=french_edition)

    def load_editions(editions):
        job = deliveries.load_corpus_editions
        loaded_df = job(
            spark, "", editions=editions, files=landing_dir, warehouse=warehouse
        )
        reasons_df = read_warehouse_table(warehouse, "unloaded_corpus_files").select(
            "reason"
        )
        return collect_sorted_rows(
            loaded_df.select("edition", "phrase", "per_million")
        ), collect_sorted_rows(reasons_df)

    french_rows = [
        (french_edition, "ab cd", 250_000),
        (french_edition, "ab ef", 750_000),
    ]
    assert load_editions([french_edition]) == (
        french_rows,
        [("not asked for",), ("unknown name",)],
    )
    files_before = set(warehouse.read("corpus_editions").inputFiles())
    corrupt_files(landing_dir, "*/*fre*.gz")
    assert load_editions(None) == (
        [(unigram_edition, "ab cd", None), *french_rows],
        [("unknown name",)],
    )
    assert files_before < set(warehouse.read("corpus_editions").inputFiles())
    assert read_warehouse_table(warehouse, "quarantined_edition_lines").count() == 1


def test_delivery_revisions_include_lines_superseded_by_later_delivery(spark, tables):
    lines = [(1, 1, 7), (1, 2, 9999), (2, 1, 10)]
    data_dir = tables(
        bigrams=[bigram("ab cd", 2000, 10)],
        bigram_lines=[
            (id_, f"{EDITION}-ab.gz", line_no, f"ab cd\t2000\t{count}\t1")
            for id_, line_no, count in lines
        ],
    )
    assert collect_sorted_rows(deliveries.delivery_revisions(spark, data_dir)) == [
        (1, 2000, 0, 0, 1, 0, 1, 998.9),
        (2, 2000, 0, 1, 0, 0, 0, 0.0),
    ]
