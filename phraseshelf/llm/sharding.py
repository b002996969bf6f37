"""Balanced, stable sharding with Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and the shards claim
their next free slot in round-robin order (Eisenbud et al., "Maglev", 2016). Slot counts therefore
differ by at most one, and adding or removing a shard reassigns few other slots. The table depends
only on the parameters and is broadcast, so assigning a row takes one hash and one lookup.
"""

import math
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
# Caps the broadcast size while still allowing 100 slots per shard for 10,000 shards.
MAX_TABLE_SIZE = 2**20


def build_lookup_table(shards: Iterable[int], size: int = TABLE_SIZE) -> list[int]:
    """Return the shard id for each slot. The result does not depend on the order of `shards`."""
    shard_ids = sorted(set(shards))
    divisors = (n for n in range(2, math.isqrt(size) + 1) if size % n == 0)
    if not 2 <= size <= MAX_TABLE_SIZE or any(divisors):
        raise ValueError(
            f"The table's size must be a prime up to {MAX_TABLE_SIZE}, not {size}."
        )
    if not 1 <= len(shard_ids) <= size:
        raise ValueError(f"There must be between 1 and {size} shards.")
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _slot_permutation(shard, size)) for shard in shard_ids]
    )
    for shard, permutation in islice(round_robin, size):
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def assign_shards(
    df: DataFrame, shards: Iterable[int], *, key: str = "doc_id", size: int = TABLE_SIZE
) -> DataFrame:
    """Add `slot` and `shard` columns without a shuffle.

    The slot depends only on the key cast to a string, so equal keys and duplicate rows share a
    shard, as do all null keys. Use a high-cardinality key such as the id. Existing `slot` and
    `shard` columns are replaced; other columns pass through. Empty input gives an empty result.
    """
    slot_shards = F.split(
        F.lit(",".join(map(str, build_lookup_table(shards, size)))), ","
    ).cast("array<int>")
    lookup_df = df.sparkSession.range(1).select(
        F.posexplode(slot_shards).alias("slot", "shard")
    )
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size)).cast("int")
    slotted_df = df.withColumn("slot", slot).drop("shard")
    return slotted_df.join(
        F.broadcast(lookup_df), slotted_df["slot"] == lookup_df["slot"]
    ).drop(slotted_df["slot"])


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the rows to a new Parquet directory partitioned by `shard`, and read them back.

    Spark splits a large shard across several tasks and files, even if all its rows share one key.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Return the shard's slot permutation. Any stride is coprime to a prime size, so no slot repeats."""
    digest = sha256(f"shard-{shard}".encode()).digest()
    offset = int.from_bytes(digest[:8], "big") % size
    stride = int.from_bytes(digest[8:16], "big") % (size - 1) + 1
    return ((offset + step * stride) % size for step in range(size))
