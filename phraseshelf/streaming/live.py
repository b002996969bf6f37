"""Keyed tables that support streaming upserts and deletes, and can be queried by name in SQL.

Each table is hash-partitioned into buckets on its first key column. A batch reads and rewrites
only the affected buckets, and its changes become visible to readers atomically.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from phraseshelf.operators.joins import lookup_join
from phraseshelf.partitions import Partition, collect_partitions
from phraseshelf.scratch import staged
from phraseshelf.sinks.warehouse import Warehouse

Transform = Callable[[DataFrame], DataFrame]

_BUCKET_COLUMN = "bucket"


@dataclass(frozen=True)
class LiveTable:
    """The definition of a table with one row per `key`."""

    name: str
    schema: str
    key: tuple[str, ...]

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the table as of the last committed batch. Safe to call while the stream runs."""
        return self._stored(warehouse, None)

    def follow_updates(
        self,
        warehouse: Warehouse,
        updates_df: DataFrame,
        every: str | None,
        present: Column | None = None,
    ) -> DataFrame:
        """Upsert a streaming aggregate by `key`, deleting rows that do not satisfy `present`."""
        return self.follow(
            warehouse,
            updates_df,
            every,
            lambda df, _: self.upsert(warehouse, df, present),
        )

    def follow_summaries(
        self,
        warehouse: Warehouse,
        details_df: DataFrame,
        every: str | None,
        *,
        detail_key: tuple[str, ...],
        summarize: Transform,
    ) -> DataFrame:
        """Maintain a chained streaming aggregation, which Spark only supports with a watermark.

        Spark's state store holds `details_df`, and changed rows are upserted into a detail table.
        `summarize` then receives all detail rows whose first key column value occurs in the batch.
        """
        detail_table = self._details(details_df, detail_key)

        def process_batch(batch_df: DataFrame, _: int) -> None:
            detail_table.upsert(warehouse, batch_df)
            affected_df = detail_table.matching(warehouse, batch_df.select(self.key[0]))
            with staged(summarize(affected_df), warehouse.spark) as summaries_df:
                self.upsert(warehouse, summaries_df)

        return self.follow(warehouse, details_df, every, process_batch)

    def follow_sums(
        self,
        warehouse: Warehouse,
        details_df: DataFrame,
        every: str | None,
        *,
        detail_key: tuple[str, ...],
        amounts: Mapping[str, Column],
    ) -> DataFrame:
        """Maintain sums of `amounts` over a streaming aggregate by applying each batch's deltas."""
        detail_table = self._details(details_df, detail_key)

        def apply_sign(df: DataFrame, sign: int) -> DataFrame:
            signed_amounts = [
                (sign * amount).alias(name) for name, amount in amounts.items()
            ]
            return df.select(*self.key, *signed_amounts)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Update the sums before the details; the batch ID check makes replays idempotent.
            if warehouse.partitioned(self.name).notes().get("batch_id") != batch_id:
                previous_df = detail_table.matching(
                    warehouse, batch_df.select(*detail_key)
                )
                sums_df = self.matching(warehouse, batch_df.select(*self.key))
                terms_df = sums_df.unionByName(apply_sign(batch_df, 1)).unionByName(
                    apply_sign(previous_df, -1)
                )
                updated_df = terms_df.groupBy(*self.key).agg(
                    *(F.sum(name).alias(name) for name in amounts)
                )
                with staged(updated_df, warehouse.spark) as staged_df:
                    self.upsert(warehouse, staged_df, batch_id=batch_id)
            detail_table.upsert(warehouse, batch_df)

        return self.follow(warehouse, details_df, every, process_batch)

    def follow(
        self,
        warehouse: Warehouse,
        updates_df: DataFrame,
        every: str | None,
        process_batch: Callable[[DataFrame, int], None],
    ) -> DataFrame:
        """Run a streaming aggregate, calling `process_batch` with each batch's changed rows."""

        def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
            with staged(batch_df, warehouse.spark) as staged_df:
                process_batch(staged_df, batch_id)

        if warehouse.exists(self.name):
            warehouse.read(self.name)
        writer = updates_df.writeStream.outputMode("update").foreachBatch(
            stage_and_process
        )
        run_stream(writer, warehouse, self.name, every)
        return self.read(warehouse)

    def matching(self, warehouse: Warehouse, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching `keys_df`, which must include the first key column."""
        candidates_df = self._stored(warehouse, self._buckets_of(warehouse, keys_df))
        return lookup_join(
            candidates_df, keys_df.distinct(), keys_df.columns, "left_semi"
        )

    def upsert(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        present: Column | None = None,
        **notes,
    ) -> None:
        """Upsert rows by key, treating those that do not satisfy `present` as deletes."""
        affected_buckets = self._buckets_of(warehouse, df)
        output_df = (df if present is None else df.filter(present)).select(
            self._columns()
        )
        if warehouse.exists(self.name):
            stored_df = self._stored(warehouse, affected_buckets)
            output_df = lookup_join(
                stored_df, df.select(*self.key), self.key, "left_anti"
            ).union(output_df)
        self._write(warehouse, output_df, affected_buckets, notes)

    def replace(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        all_buckets = {
            (str(bucket),) for bucket in range(self._bucket_count(warehouse))
        }
        self._write(warehouse, df.select(self._columns()), all_buckets, {})

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _details(self, details_df: DataFrame, key: tuple[str, ...]) -> "LiveTable":
        schema = ", ".join(f"{name} {dtype}" for name, dtype in details_df.dtypes)
        return LiveTable(f"{self.name}_details", schema, key)

    def _stored(
        self, warehouse: Warehouse, buckets: set[Partition] | None
    ) -> DataFrame:
        table = warehouse.partitioned(self.name)
        if table.manifest() is None:
            return warehouse.spark.read.schema(self.schema).parquet()
        return table.read(buckets).drop(_BUCKET_COLUMN)

    def _write(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        replacing: set[Partition],
        notes: dict,
    ) -> None:
        metadata = notes | {"buckets": self._bucket_count(warehouse)}
        rebalanced_df = self._with_bucket(warehouse, df).hint(
            "rebalance", _BUCKET_COLUMN
        )
        warehouse.write_partitions(
            self.name,
            rebalanced_df,
            [_BUCKET_COLUMN],
            replacing=replacing,
            note=lambda _: metadata,
        )

    def _buckets_of(self, warehouse: Warehouse, df: DataFrame) -> set[Partition]:
        return collect_partitions(self._with_bucket(warehouse, df), [_BUCKET_COLUMN])

    def _with_bucket(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        num_buckets = F.lit(self._bucket_count(warehouse))
        return df.withColumn(
            _BUCKET_COLUMN, F.pmod(F.xxhash64(self.key[0]), num_buckets)
        )

    def _bucket_count(self, warehouse: Warehouse) -> int:
        """Return the bucket count, fixed at the initial shuffle partition count like Spark state."""
        default_count = int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))
        return warehouse.partitioned(self.name).notes().get("buckets", default_count)


def run_stream(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None
) -> None:
    """Process available data and stop, or run indefinitely if `every` is set, e.g. '1 minute'."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    checkpoint_path = f"{warehouse.path(name)}/checkpoint"
    query = (
        writer.trigger(**trigger).option("checkpointLocation", checkpoint_path).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
