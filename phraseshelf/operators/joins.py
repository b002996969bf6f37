"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraseshelf.scratch import materialize

# With a few numeric columns, a hash table of this many rows takes tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
# Broadcast threshold for string keys, counting each key's bytes plus hash table entry overhead.
MAX_BROADCAST_BYTES = 64 * 1024**2
_ENTRY_BYTES = 64


def broadcast_if_few_rows(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint if `ids` has at most `MAX_BROADCAST_ROWS` rows.

    Triggers a count. Expects a materialized DataFrame with a few numeric columns.
    """
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_ROWS else ids


def is_broadcastable(keys: DataFrame, key_col: str) -> bool:
    """Return whether the estimated size of `keys` is within `MAX_BROADCAST_BYTES`.

    Triggers a job. Expects a materialized DataFrame dominated by the string column `key_col`.
    """
    estimated_bytes = (
        keys.agg(F.sum(F.octet_length(key_col) + _ENTRY_BYTES)).first()[0] or 0
    )
    return estimated_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(keys: DataFrame, key_col: str) -> DataFrame:
    """Add a broadcast hint if `keys` passes `is_broadcastable`."""
    return F.broadcast(keys) if is_broadcastable(keys, key_col) else keys


def filter_by_keys(df: DataFrame, filter_df: DataFrame, key_col: str) -> DataFrame:
    """Semi-join `df` to `filter_df` on `key_col`, broadcasting small key sets to avoid a shuffle."""
    keys = materialize(filter_df.select(key_col).distinct())
    return df.join(broadcast_if_small(keys, key_col), key_col, "left_semi")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one or a few rows per key, such as an aggregate of `df`.

    Spark broadcasts `lookup_df` if its measured size is small. Otherwise, AQE splits skewed
    partitions across tasks, but only if each side comes directly from its own shuffle and nothing
    downstream relies on the join's partitioning. Neither condition holds next to an aggregation
    on the same key. Wrapping the join key in a struct restores both.

    The join is null-safe: as in `groupBy`, null keys are treated as equal.
    """
    key_cols = [on] if isinstance(on, str) else list(on)
    value_cols = [name for name in lookup_df.columns if name not in key_cols]
    keyed_lookup = lookup_df.select(
        F.struct(*key_cols).alias("_lookup_key"), *value_cols
    )
    return df.join(keyed_lookup, F.struct(*key_cols) == F.col("_lookup_key"), how).drop(
        "_lookup_key"
    )
