"""Split pairwise comparisons within arbitrarily large cells into tiles of bounded size.

Each cell is hash-partitioned into chunks, and a tile pairs a chunk with itself or with another
chunk of the same cell. Members marked `settled` are already known to be connected, so their chunks
are never paired with each other. A cell containing only settled duplicates needs no tiles, and one
with a few unsettled members needs one tile per chunk.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.llm.tasks import map_arrow_partitions
from phraseshelf.llm.texts import run_offsets
from phraseshelf.operators.batches import Batches
from phraseshelf.operators.joins import lookup_join
from phraseshelf.operators.placement import repartition_by_key

# A tile is identified by its cell and its two chunk indices.
TILE_KEYS = ("cell", "low", "high")
_RESULTS_PER_BATCH = 256


def replicate_to_tiles(
    members_df: DataFrame, weight: Column, chunk_weight: int
) -> DataFrame:
    """Replicate each `member` of a `cell` to every tile of its `chunk`. Reads `members_df` twice.

    Unless both are settled, two members are paired in exactly one tile, that of their two chunks.
    """
    is_settled = F.col("settled")

    def count_chunks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / chunk_weight)

    by_cell = members_df.groupBy("cell")
    chunk_counts_df = by_cell.agg(
        count_chunks(~is_settled).alias("open"), count_chunks(is_settled).alias("shut")
    )
    unsettled_chunks = F.col("open")
    settled_chunks = F.col("shut")
    member_hash = F.xxhash64("cell", "member")
    chunk = F.when(
        is_settled, unsettled_chunks + F.pmod(member_hash, settled_chunks)
    ).otherwise(F.pmod(member_hash, unsettled_chunks))
    partner_chunks = F.sequence(
        F.lit(0),
        F.when(is_settled, unsettled_chunks).otherwise(
            unsettled_chunks + settled_chunks
        )
        - 1,
    )
    replicated_df = lookup_join(
        members_df, chunk_counts_df.filter(unsettled_chunks > 0), "cell"
    ).select(
        *members_df.columns,
        chunk.alias("chunk"),
        F.explode(partner_chunks).alias("partner"),
    )
    tile_columns = {
        "low": F.least("chunk", "partner"),
        "high": F.greatest("chunk", "partner"),
    }
    return replicated_df.withColumns(tile_columns).drop("partner")


def assign_diagonal_tiles(members_df: DataFrame, chunk: Column) -> DataFrame:
    """Assign each member to the tile that pairs its `chunk` with itself."""
    chunked_df = members_df.withColumn("chunk", chunk).withColumn(
        "settled", F.lit(False)
    )
    return chunked_df.withColumns(
        dict.fromkeys(("chunk", "low", "high"), F.col("chunk").cast("long"))
    )


def map_tiles(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    order_by: tuple[Column | str, ...] = ("member",),
) -> DataFrame:
    """Apply `func` to each tile's rows, sorted by `order_by`, with one tile in memory at a time.

    Most tiles have only a few rows, so Spark's per-group call overhead would exceed the work itself.
    """

    def apply(batches: Batches) -> Batches:
        tiles = groupby(_iter_tile_slices(batches), key=lambda item: item[0])
        results = (
            func(pa.concat_batches([batch for _, batch in slices]))
            for _, slices in tiles
        )
        while buffered := list(islice(results, _RESULTS_PER_BATCH)):
            yield pa.concat_batches(buffered)

    return map_arrow_partitions(
        repartition_by_key(df, *TILE_KEYS).sortWithinPartitions(*TILE_KEYS, *order_by),
        apply,
        schema,
    )


def _iter_tile_slices(batches: Batches) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in batches:
        keys = [batch[name].to_numpy() for name in TILE_KEYS]
        boundaries = run_offsets(*keys).tolist()
        for start, end in zip(boundaries, boundaries[1:]):
            yield [key[start] for key in keys], batch[start:end]
