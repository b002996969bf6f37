"""Phrase usage curves, normalized to be independent of overall phrase frequency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.functions.dates import decade_of
from phraseshelf.operators import corpus
from phraseshelf.scratch import materialize


def decade_curves(bigrams: DataFrame) -> DataFrame:
    """Return each phrase's `curve`: its L2-normalized vector of relative frequencies by decade."""
    # Safe to collect: one row per decade, regardless of corpus size.
    totals = sorted(corpus.compute_decade_totals(bigrams).collect())
    frequencies = [
        F.expr(f"sum(if(decade = {decade}, match_count, 0)) / {total}")
        for decade, total in totals
    ]
    with_decade = corpus.filter_valid_bigrams(bigrams).withColumn(
        "decade", decade_of(F.col("pub_year"))
    )
    curves = with_decade.groupBy("phrase").agg(
        F.array(frequencies).cast("array<double>").alias("curve")
    )
    with_norm = curves.withColumn("length", _l2_norm(F.col("curve")))
    normalized = F.transform("curve", lambda x: x / F.col("length"))
    return materialize(with_norm.select("phrase", normalized.alias("curve")))


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
