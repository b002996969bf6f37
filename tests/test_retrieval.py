"""Tests that top-k retrieval is exact and avoids an all-pairs join, using a synthetic vocabulary."""

from collections import Counter
from random import Random

import pytest

from phraseshelf.operators import retrieval
from phraseshelf.plans import searches
from tests.awkward import START
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.inputs import hit
from tests.usage import usage

WORDS = [f"w{n}" for n in range(40)]


@pytest.mark.parametrize(
    ("count", "joined_rows"), [(1, 10**9), (3, 10**9), (1, 0), (3, 60)]
)
def test_join_and_tiled_retrieval_match_brute_force(
    spark, monkeypatch, count, joined_rows
):
    monkeypatch.setattr(retrieval, "MAX_JOINED_ROWS", joined_rows)
    monkeypatch.setattr(retrieval, "TILE_ROWS", 150)
    rng = Random(count)
    postings = {
        word: {
            f"é{item}": rng.randint(1, 4) ** 2
            for item in rng.sample(range(60), 60 // rank)
        }
        for rank, word in enumerate(WORDS, start=1)
    }
    queries = [rng.sample([*WORDS, "unknown"], rng.randint(1, 8)) for _ in range(200)]
    expected = []
    for query_id, words in enumerate(queries):
        scores = sum((Counter(postings.get(word)) for word in words), Counter())
        top_items = sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:count]
        expected += [
            (query_id, *pair, rank) for rank, pair in enumerate(top_items, start=1)
        ]
    terms = [
        (query_id, word) for query_id, words in enumerate(queries) for word in words
    ]
    weights = [
        (word, *pair) for word, items in postings.items() for pair in items.items()
    ]
    result = retrieval.retrieve_top_items(
        spark.createDataFrame(terms, "query BIGINT, word STRING"),
        spark.createDataFrame(weights, "word STRING, item STRING, weight BIGINT"),
        count,
    )
    assert collect_sorted_rows(result) == sorted(expected)


def test_long_queries_with_common_words_avoid_all_pairs_shuffle(spark, tables):
    rng = Random(0)
    titles = [" ".join(rng.choices(WORDS, k=rng.randint(2, 5))) for _ in range(3000)]
    phrases = [" ".join(rng.sample(WORDS, 20)) for _ in range(40)]
    data_dir = tables(
        volume_hits=[hit("any", "13", title) for title in titles],
        searches=[
            (search_id, phrase, START) for search_id, phrase in enumerate(phrases)
        ],
    )
    job = searches.search_stored_titles
    with usage(spark) as metrics:
        assert_matches_sql(job(spark, data_dir), job, data_dir)
    assert metrics.shuffled_rows < len(titles) * len(phrases) / 2
