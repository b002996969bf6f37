"""The corpus table: one row per phrase and year, partitioned by shard and sorted by phrase.

A merge rewrites only the shards affected by the incoming files. Each row records its source
delivery, so files can be merged in any order. A ledger of loaded files prevents them from being
processed twice.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.operators import deliveries
from phraseshelf.partitions import PartitionedTable, collect_partitions
from phraseshelf.scratch import materialize
from phraseshelf.sinks.warehouse import Warehouse

DELIVERED_FILE_KEY = ["delivery_id", "file_name"]


@dataclass(frozen=True)
class CorpusStore:
    """Manages the warehouse table `name` and its `quarantine` table for rejected lines."""

    warehouse: Warehouse
    name: str = "bigrams"
    quarantine: str = "quarantined_bigram_lines"
    partition_by: tuple[str, ...] = ("shard",)

    @property
    def table(self) -> PartitionedTable:
        """The underlying partitioned table."""
        return self.warehouse.partitioned(self.name)

    def start_from(self, bigrams: DataFrame) -> None:
        """Seed the store with an existing table's yearly totals, unless already initialized."""
        if self.table.manifest() is None:
            self._write(deliveries.to_stored_rows(bigrams))

    def merge(
        self, files: DataFrame, parsed_lines: DataFrame, is_valid: Column
    ) -> DataFrame:
        """Atomically upsert valid lines from `files`, quarantine the rest, and return the table."""
        is_initialized = self.table.manifest() is not None
        if is_initialized and files.isEmpty():
            return self.warehouse.read(self.name)
        invalid_lines = parsed_lines.filter(~is_valid).select(
            *DELIVERED_FILE_KEY, "line_no", "line"
        )
        self.warehouse.append_new(self.quarantine, invalid_lines, DELIVERED_FILE_KEY)
        counts = deliveries.with_shard(parsed_lines.filter(is_valid))
        combined = updates = materialize(
            deliveries.to_update_rows(counts, self.partition_by)
        )
        affected_partitions = collect_partitions(updates, self.partition_by)
        if is_initialized:
            combined = self.table.read(affected_partitions).unionByName(updates)
        merged = deliveries.get_latest_per_year(combined, self.partition_by)
        self._write(
            merged,
            replacing=affected_partitions,
            loaded=files.select(DELIVERED_FILE_KEY),
        )
        return self.table.read()

    def last_year(self, *, with_matches: bool = False) -> int | None:
        """Return the latest year from the partition statistics, without scanning the data.

        If `with_matches` is set, consider only rows with a positive `match_count`.
        """
        stat_name = "with_matches" if with_matches else "any"
        years = (stats[stat_name] for stats in self.table.notes().values())
        return max((year for year in years if year is not None), default=None)

    def _write(self, df: DataFrame, **options) -> None:
        self.warehouse.write_partitions(
            self.name, df, self.partition_by, note=self._last_years, **options
        )

    def _last_years(self, df: DataFrame) -> dict:
        max_years = F.struct(
            F.max("pub_year").alias("any"),
            F.max(F.when(F.col("match_count") > 0, F.col("pub_year"))).alias(
                "with_matches"
            ),
        )
        shard_stats = df.groupBy(F.concat_ws("/", *self.partition_by)).agg(max_years)
        return {shard: stats.asDict() for shard, stats in shard_stats.collect()}
