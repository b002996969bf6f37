"""Pack documents into training sequences using best-fit vector bin packing.

Each sequence is a bin with three capacities: tokens, documents, and attention cost (the sum of
squared piece lengths). Pieces are placed longest first. Among the bins that satisfy all three
limits, each piece goes to the one that scores best on a weighted measure of remaining capacity
(Panigrahy et al., "Heuristics for vector bin packing", 2011).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraseshelf.llm.tasks import map_arrow_partitions, sanitized_text
from phraseshelf.llm.texts import lengths_to_offsets, concat_ranges, iter_slices
from phraseshelf.llm.tokens import as_binary, make_document_encoder
from phraseshelf.operators.batches import Batches, apply_to_groups
from phraseshelf.operators.placement import repartition_by_key
from phraseshelf.scratch import materialize

# Pieces are randomly assigned to pools of about this size, which are packed independently. Pools
# share the same length distribution, so this is nearly as efficient as packing globally.
POOL_PIECES = 20_000


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits. `attention` defaults to the cost of one full-length piece."""

    tokens: int = 1024
    documents: int = 256
    attention: int | None = None

    def __post_init__(self):
        if self.vector().min() < 1:
            raise ValueError("Every capacity must be at least 1.")

    def vector(self) -> np.ndarray:
        """Return the token, document and attention limits as an array."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention])


def tokenize_and_split(
    documents: DataFrame, tokenizer: str, *, tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split the result only if it exceeds `tokens`.

    All pieces of a split document except the first are full length. Returns `doc_id`, `piece`
    (zero-based), `start` (token offset in the document), `length` and `ids` (32-bit little-endian).

    Null or empty text yields one piece containing only `end_id`. Duplicate rows and rows with a
    null ID are processed normally. Other columns are ignored. Empty input yields empty output.
    """
    encode = make_document_encoder(documents.sparkSession, tokenizer, end_id)

    def split_documents(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                token_ids, offsets = encode(batch["text"][row_slice])
                doc_lengths = np.diff(offsets)
                piece_counts = -(-doc_lengths // tokens)
                doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
                piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
                end = (
                    doc_lengths[doc_index]
                    - (piece_counts[doc_index] - 1 - piece_index) * tokens
                )
                start = np.maximum(end - tokens, 0)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_index),
                        "piece": piece_index.astype(np.int32),
                        "start": start,
                        "length": end - start,
                        "ids": as_binary(token_ids, lengths_to_offsets(end - start)),
                    }
                )

    texts = documents.select(F.col("doc_id").cast("long"), sanitized_text())
    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return map_arrow_partitions(texts, split_documents, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    *,
    measure: str = "norm",
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6),
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    `measure` is "norm" to pick the bin with the least capacity left after placement, or "dot" to
    pick the bin whose remaining capacity best aligns with the piece. `weights` apply to tokens,
    documents and attention, each normalized by its capacity. By default the last two only break
    ties, which produces the fewest sequences.

    Ties go to the lower `doc_id` and `piece`, and to the earlier sequence. A piece that exceeds a
    capacity gets its own sequence, and a null `length` is treated as 0. Duplicate rows are all
    packed. Existing `sequence_id` and `offset` columns are replaced; other columns are preserved.
    """
    if measure not in ("norm", "dot"):
        raise ValueError(f'The measure is "norm" or "dot", not {measure!r}.')
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    # Hashing a row ID spreads even duplicates across pools. Materialize to keep IDs stable on retry.
    rows_with_id = materialize(
        rows.withColumn("number", F.monotonically_increasing_id())
    )
    num_pools = max(1, math.ceil(rows_with_id.count() / pool_pieces))
    pooled = rows_with_id.select(
        F.pmod(F.xxhash64("number"), F.lit(num_pools)).alias("pool"),
        F.ifnull("row.length", F.lit(0)).cast("long").alias("length"),
        "row.doc_id",
        "row.piece",
        "row",
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        pool = pool.sort_by(sort_keys)
        bins, offsets = pack_best_fit(
            pool["length"].to_numpy(), capacity, measure, weights
        )
        sequence_ids = bins * num_pools + pool["pool"][0].as_py()
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        pooled.select("row").schema.add("sequence_id", "long").add("offset", "long")
    )
    packed = apply_to_groups(
        repartition_by_key(pooled, "pool"), ["pool"], pack_pool, schema
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `lengths`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray,
    capacity: SequenceCapacity,
    measure: str,
    weights: tuple[float, float, float],
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the pieces in input order and return each piece's bin index and offset."""
    limits = capacity.vector()
    scale = np.array(weights) / limits.astype(float) ** 2
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    bins, offsets = np.zeros((2, len(lengths)), dtype=np.int64)
    first_open = num_bins = 0
    for index, demand in enumerate(demands):
        while first_open < num_bins and remaining[:, first_open].min() <= 0:
            first_open += 1
        candidates = first_open + np.flatnonzero(
            remaining[0, first_open:num_bins] >= demand[0]
        )
        available = remaining.take(candidates, axis=1)
        residual = available - demand[:, None]
        feasible = (residual[1] >= 0) & (residual[2] >= 0)
        if feasible.any():
            cost = (
                scale @ residual**2.0
                if measure == "norm"
                else -(scale * demand) @ available
            )
            best_bin = candidates[np.where(feasible, cost, np.inf).argmin()]
        else:
            best_bin, num_bins = num_bins, num_bins + 1
        bins[index], offsets[index] = best_bin, capacity.tokens - remaining[0, best_bin]
        remaining[:, best_bin] -= demand
    return bins, offsets
