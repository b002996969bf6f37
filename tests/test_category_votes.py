"""Tests on synthetic titles that category voting cost is independent of the category count."""

from random import Random

from phraseshelf.models import books
from tests.usage import usage


def test_common_words_do_not_fan_out_titles_to_every_category(spark):
    rng = Random(0)
    words = [f"w{i}" for i in range(8)]
    titles = [" ".join([*rng.sample(words, 4), f"{i:04}"]) for i in range(3000)]
    labels = [f"c{i % 100}" if i % 3 else "usual" for i in range(1000)]
    rows = list(zip(titles, labels + [None] * 2000))
    hits_df = spark.createDataFrame(rows, "title STRING, category STRING")
    with usage(spark) as metrics:
        result = books.predict_categories(hits_df).collect()
    assert sorted(row.title for row in result) == sorted(titles)
    assert {row.predicted for row in result} == {"usual"}
    assert metrics.shuffled_rows < 30 * len(titles)
