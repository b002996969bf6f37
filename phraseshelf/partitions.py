"""A partitioned table that supports atomically replacing or appending individual partitions.

Each write stores its partitions in a new `write=N` directory, then commits by writing a small
manifest listing the directories of all current partitions. Files in other partitions are left
untouched, and an interrupted write leaves the table unchanged.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from phraseshelf.folders import read_text, list_partition_values, write_text
from phraseshelf.versions import VersionedDirectory

WRITE_LABEL = "write"
_MANIFEST = "_manifest.json"

# Partition column values, as strings.
Partition = tuple[str, ...]


@dataclass(frozen=True)
class Manifest:
    """Table snapshot metadata. `folders` and `ledger` are paths relative to the table root."""

    columns: list[tuple[str, str]]
    partition_by: list[str]
    folders: list[str] = field(default_factory=list)
    ledger: str | None = None
    notes: dict = field(default_factory=dict)

    def schema(self) -> StructType:
        """Return the table schema, including partition columns."""
        return StructType.fromDDL(
            ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns)
        )


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table stored in `folder`. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    def manifest(self) -> Manifest | None:
        """Return the manifest of the latest committed write, or None if there is none."""
        if latest := self._writes().latest():
            return Manifest(
                **json.loads(read_text(self.spark, f"{latest}/{_MANIFEST}"))
            )
        return None

    def notes(self) -> dict:
        """Return the custom table metadata accumulated across committed writes."""
        return manifest.notes if (manifest := self.manifest()) else {}

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        manifest = self.manifest()
        folders = [
            path
            for path in manifest.folders
            if partitions is None or parse_partition(path) in partitions
        ]
        return self._read(manifest, folders)

    def not_loaded(self, files: DataFrame) -> DataFrame:
        """Return the `files` that no committed write has recorded in the ingestion ledger."""
        ledger_df = self._ledger(self.manifest())
        return (
            files
            if ledger_df is None
            else files.join(ledger_df, ledger_df.columns, "left_anti")
        )

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        *,
        replacing: Collection[Partition] = (),
        loaded: DataFrame | None = None,
        note: Callable[[DataFrame], dict] | None = None,
    ) -> None:
        """Append `df`, replacing all existing rows in the partitions listed in `replacing`.

        The same commit records the source files in `loaded` in the ingestion ledger and merges in
        the metadata that the `note` callback computes from the written rows.
        """
        columns = [
            (column.name, column.dataType.simpleString()) for column in df.schema
        ]
        manifest = self.manifest() or Manifest(columns, list(partition_by))
        output_path = self._writes().next()
        df.write.parquet(output_path, partitionBy=partition_by)
        new_folders = [write_dir_name := output_path.rpartition("/")[2]]
        for column in partition_by:
            new_folders = [
                f"{path}/{column}={value}"
                for path in new_folders
                for value in list_partition_values(
                    self.spark, f"{self.folder}/{path}", column
                )
            ]
        if loaded is not None:
            previous_ledger_df = self._ledger(manifest)
            ledger_df = (
                loaded
                if previous_ledger_df is None
                else previous_ledger_df.unionByName(loaded)
            )
            ledger_df.hint("rebalance").write.parquet(f"{output_path}/ledger")
            manifest = replace(manifest, ledger=f"{write_dir_name}/ledger")
        if note is not None:
            manifest = replace(
                manifest, notes=manifest.notes | note(self._read(manifest, new_folders))
            )
        retained_folders = [
            path for path in manifest.folders if parse_partition(path) not in replacing
        ]
        manifest = replace(manifest, folders=retained_folders + new_folders)
        write_text(
            self.spark, f"{output_path}/{_MANIFEST}", json.dumps(asdict(manifest))
        )

    def _read(self, manifest: Manifest, folders: list[str]) -> DataFrame:
        schema = manifest.schema()
        reader = self.spark.read.schema(schema)
        if folders:
            reader = reader.option("basePath", self.folder)
        return reader.parquet(*(f"{self.folder}/{path}" for path in folders)).select(
            schema.names
        )

    def _ledger(self, manifest: Manifest | None) -> DataFrame | None:
        if manifest is None or manifest.ledger is None:
            return None
        return self.spark.read.parquet(f"{self.folder}/{manifest.ledger}")

    def _writes(self) -> VersionedDirectory:
        return VersionedDirectory(
            self.spark, self.folder, WRITE_LABEL, marker=_MANIFEST
        )


def parse_partition(path: str) -> Partition:
    """Extract the partition values from a directory path listed in a manifest."""
    return tuple(parse_path_labels(path).values())[1:]


def parse_path_labels(path: str) -> dict[str, str]:
    """Parse a path's `key=value` segments (write version and partition columns) into a dict."""
    segments = (segment.partition("=") for segment in path.split("/"))
    return {label: unquote(value) for label, _, value in segments}


def collect_partitions(df: DataFrame, partition_by: Sequence[str]) -> set[Partition]:
    """Collect the distinct partition values in `df` to the driver."""
    return {
        tuple(map(str, row)) for row in df.select(*partition_by).distinct().collect()
    }
