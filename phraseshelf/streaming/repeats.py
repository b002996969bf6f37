"""Streaming deduplication for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each key's duplicates are spread over this many tasks. Existing stream state depends on the value.
NUM_SALT_BUCKETS = 64


def deduplicate_stream(
    stream_df: DataFrame, key: Sequence[str], spread_by: Column
) -> DataFrame:
    """Emit one row per `key`, no matter how far apart its duplicates arrive.

    Streaming deduplication has no map-side combine, so all duplicates of a key would be shuffled
    to one task. A salted first stage reduces them to at most `NUM_SALT_BUCKETS` rows. `spread_by`
    must vary across duplicates and be deterministic when a batch is replayed.
    """
    salted_df = stream_df.withColumn(
        "_salt", F.pmod(F.hash(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    return (
        salted_df.dropDuplicates([*key, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(key))
    )
