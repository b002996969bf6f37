"""Tests for the query plans and partitioning that keep jobs fast on large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraseshelf.operators import joins, popularity, ranking, ratings, series
from phraseshelf.operators.joins import lookup_join
from phraseshelf.plans import books, deliveries, serving
from phraseshelf.plans import corpus as reports
from phraseshelf.sources.tables import read_tables
from tests.compare import assert_matches_sql, get_physical_plan

NUM_ROWS = 300_000


@pytest.fixture
def like_a_cluster(configure):
    """Lower Spark's size thresholds so NUM_ROWS rows are too many for a broadcast or one partition."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )


@pytest.fixture
def lopsided(spark, like_a_cluster):
    """Return skewed ratings where one identifier accounts for a third of the rows."""
    return spark.range(NUM_ROWS, numPartitions=32).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS isbn13", "3 + sin(id) AS rating"
    )


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_join_splits_hot_key_joined_to_own_aggregate(lopsided):
    counts_df = lopsided.groupBy("isbn13").count()
    predicate = F.col("count") + F.col("rating") > 0
    assert (
        largest_task_share(lopsided.join(counts_df, "isbn13").filter(predicate)) > 0.33
    )
    assert (
        largest_task_share(lookup_join(lopsided, counts_df, "isbn13").filter(predicate))
        < 0.1
    )


def test_score_rating_pairs_splits_hot_key_on_either_side(spark, lopsided):
    unique_keys_df = spark.range(NUM_ROWS).selectExpr(
        "string(id) AS isbn13", "3 + cos(id) AS rating"
    )
    for join_inputs in ((lopsided, unique_keys_df), (unique_keys_df, lopsided)):
        assert (
            largest_task_share(
                ratings.score_rating_pairs(*join_inputs).filter("score > 0")
            )
            < 0.1
        )


def test_merge_avoids_join_explosion_with_hot_key_on_both_sides(lopsided):
    merged_df = ratings.merge(lopsided, lopsided, ["isbn13"]).filter("isbn13 = '0'")
    assert merged_df.first().rating == pytest.approx(3, abs=0.001)


def test_running_totals_spread_hot_key_across_partitions(lopsided):
    numbered_df = ranking.with_running_totals(
        lopsided, {"place": F.lit(1)}, ["isbn13"], ["rating"]
    )
    assert largest_task_share(numbered_df.filter("place > 0")) < 0.2
    assert numbered_df.agg(F.max("place")).first()[0] == NUM_ROWS // 3


@pytest.mark.parametrize(
    "job", [serving.frequency_rating_by_decade, deliveries.delivery_revisions]
)
def test_skips_broadcast_when_phrases_exceed_size_limit(
    spark, job, awkward_dir, many_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    result = job(spark, awkward_dir)
    assert "Broadcast" not in get_physical_plan(result)
    assert_matches_sql(result, job, awkward_dir)


def test_repeated_phrase_aggregates_to_one_row_per_year_block(spark):
    bigrams_df = spark.range(NUM_ROWS).selectExpr(
        "'a b' AS phrase",
        "int(2000 + id % 32) AS pub_year",
        "1 AS match_count",
        "1 AS volume_count",
    )
    assert series.build_year_blocks(bigrams_df).count() == 32 // series.BLOCK_YEARS


def test_phrase_lookup_pushes_down_phrase_and_shard_filters(spark, awkward_dir):
    plan = get_physical_plan(reports.phrase_lookup(spark, awkward_dir, phrase="Ab cd"))
    assert re.search(
        r"PushedFilters: .*EqualTo\(shard,ab\).*EqualTo\(phrase,Ab cd\)", plan
    )


def test_category_summary_prunes_unused_columns(spark, awkward_dir):
    read_schemas = re.findall(
        "ReadSchema: (.*)",
        get_physical_plan(books.category_summary(spark, awkward_dir)),
    )
    assert sorted(read_schemas) == [
        "struct<isbn13:string,rating:double>",
        "struct<phrase:string,title:string,isbn13:string,category:string,rating:double>",
    ]


def semi_join_precedes_aggregate(df: DataFrame, aggregate: str) -> bool:
    """Return whether a left semi join filters the aggregate's input within the same stage."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "LeftSemi" in plan.partition(aggregate)[2].partition("Exchange")[0]


def test_corpus_and_reader_ratings_are_filtered_before_aggregation(spark, awkward_dir):
    inputs = read_tables(spark, awkward_dir, "volume_hits", "reader_ratings", "bigrams")
    assert semi_join_precedes_aggregate(
        popularity.build_report(*inputs), "partial_sum(match_count"
    )
    phrase_df = books.category_summary(spark, awkward_dir, phrase="thalen voric")
    assert semi_join_precedes_aggregate(phrase_df, "partial_avg(CASE WHEN")
    assert "EqualTo(phrase,thalen voric)" in get_physical_plan(phrase_df)


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, awkward_dir):
    assert "20, Partial" in get_physical_plan(
        reports.top_phrases_per_decade(spark, awkward_dir)
    )
