"""Warehouse tables, stored as Parquet under one root and registered in the Spark catalog."""

from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phraseshelf import scratch
from phraseshelf.folders import qualify_path
from phraseshelf.functions.numbers import EPSILON
from phraseshelf.operators.joins import lookup_join
from phraseshelf.partitions import PartitionedTable
from phraseshelf.sinks.catalog import Catalog, TableExistsError
from phraseshelf.versions import NO_SUCCESS_MARKER_OPTIONS, VersionedDirectory

# Partition column, and subdirectory prefix, that identifies each append to a table.
APPEND = "append"


class StagedVersion(NamedTuple):
    """A table version that is written and readable through `rows`, but not yet committed."""

    name: str
    location: str
    rows: DataFrame


class Warehouse:
    """Manages external tables under `root`, registered in the catalog database `database`.

    Every write goes to a new subdirectory, so readers always see a consistent snapshot and a job
    can read the table it is replacing. A table consists of its latest `version=N`, all of its
    `append=N` partitions, or the partitions listed by its latest `write=N`. Table state lives
    entirely on the file system, so a new session can resume without a metastore.

    `root` defaults to a new directory under `spark.checkpoint.dir`, for one-off runs.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.root = qualify_path(
            spark, root or scratch.new_scratch_path(spark, "warehouse")
        )
        self.database = (
            database or f"phraseshelf_{sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self._catalog = Catalog(spark, self.database, self.root)

    def path(self, name: str) -> str:
        """Return the directory of a table or export."""
        return f"{self.root}/{name}"

    def table_name(self, name: str) -> str:
        """Return the qualified table name for use in SQL."""
        return self._catalog.full_name(name)

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed write."""
        latest_path = self._versions(name).latest() or self._appends(name).latest()
        return bool(latest_path or self.partitioned(name).manifest())

    def read(self, name: str) -> DataFrame:
        """Read a table written by this or an earlier session, and register it in the catalog."""
        if manifest := self.partitioned(name).manifest():
            self._catalog.show_partitions(name, self.path(name), manifest)
            return self.partitioned(name).read()
        if appends := self._appends(name).complete():
            return self._attach_appends(
                name, self.spark.read.parquet(*appends).schema
            ).drop(APPEND)
        location = self._versions(name).latest()
        if location is None:
            raise FileNotFoundError(f"No table has been written to {self.path(name)}.")
        return self.attach(name, location, self.spark.read.parquet(location).schema)

    def version(self, name: str) -> int:
        """Return the current version number of a versioned table."""
        return int(self._versions(name).latest().rpartition("=")[2])

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and read it back."""
        location = self._versions(name).next()
        df.write.parquet(location)
        return self.attach(name, location, df.schema)

    def draft(self, name: str, df: DataFrame) -> StagedVersion:
        """Stage a new table version so it can be validated or used downstream before commit."""
        location = self._versions(name).next()
        df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(location)
        return StagedVersion(
            name, location, self.spark.read.schema(df.schema).parquet(location)
        )

    def publish(self, *staged_versions: StagedVersion) -> None:
        """Commit the staged versions sequentially, then register them in the catalog."""
        for staged in staged_versions:
            self._versions(staged.name).finish(staged.location)
        for staged in staged_versions:
            self.attach(staged.name, staged.location, staged.rows.schema)

    def create(self, name: str, df: DataFrame) -> DataFrame:
        """Like `replace`, but fail if the table already exists."""
        self.require_absent(name)
        return self.replace(name, df)

    def read_or_create(self, name: str, initial_df: DataFrame) -> DataFrame:
        """Read the table, creating it from `initial_df` if it does not exist."""
        return self.read(name) if self.exists(name) else self.replace(name, initial_df)

    def require_absent(self, name: str) -> None:
        """Raise `TableExistsError` if the table exists."""
        if self.exists(name):
            raise TableExistsError(
                f"Refusing to overwrite the table in {self.path(name)}."
            )

    def append_new(
        self, name: str, df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Append the rows whose key is not yet in the table, and return the full table.

        The append is atomic, so `key_cols` may also identify a group of rows, such as those from
        the same source file.
        """
        if self.exists(name):
            existing = self._attach_appends(name, df.schema)
            # Materialize for accurate size statistics, so a small key set is broadcast and `df`
            # is not shuffled.
            existing_keys = scratch.materialize(existing.select(*key_cols).distinct())
            df = lookup_join(df, existing_keys, key_cols, "left_anti")
        df.write.parquet(self._appends(name).next())
        return self._attach_appends(name, df.schema).drop(APPEND)

    def append_changed(self, name: str, df: DataFrame, value_col: str) -> DataFrame:
        """Append the rows whose numeric `value_col` is new or changed, keyed by all other columns.

        The table retains the full revision history. Return the view `current_<name>`, which holds
        the latest value for each key.
        """
        key_cols = df.drop(value_col).columns
        view = f"current_{name}"
        latest_expr = f"max_by({value_col}, {APPEND}) AS {value_col}"
        select_list = ", ".join(
            column if column in key_cols else latest_expr for column in df.columns
        )

        def refresh_current_view() -> DataFrame:
            self._attach_appends(name, df.schema)
            self._catalog.show(
                view, f"SELECT {select_list} FROM {self.table_name(name)} GROUP BY ALL"
            )
            return self.spark.table(self.table_name(view))

        changed = df
        if self.exists(name):
            joined = lookup_join(
                df,
                refresh_current_view().withColumnRenamed(value_col, "_old"),
                key_cols,
                "left",
            )
            is_unchanged = F.ifnull(
                F.abs(F.col(value_col) - F.col("_old")) <= EPSILON, F.lit(False)
            )
            changed = joined.filter(~is_unchanged).drop("_old")
        changed.write.parquet(self._appends(name).next())
        return refresh_current_view()

    def partitioned(self, name: str) -> PartitionedTable:
        """Return a handle to a table maintained by `write_partitions`."""
        return PartitionedTable(self.spark, self.path(name))

    def write_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str], **options
    ) -> None:
        """Write `df`, passing `options` to `PartitionedTable.write`, and update the catalog."""
        table = self.partitioned(name)
        previous_manifest = table.manifest()
        table.write(df, partition_by, **options)
        superseded = previous_manifest.folders if previous_manifest else ()
        self._catalog.show_partitions(name, table.folder, table.manifest(), superseded)

    def attach(self, name: str, location: str, schema: StructType) -> DataFrame:
        """Register existing Parquet data as the catalog table `name` and return it."""
        return self._catalog.point_at(name, qualify_path(self.spark, location), schema)

    def _attach_appends(self, name: str, schema: StructType) -> DataFrame:
        partitions = {
            location.rpartition("/")[2] for location in self._appends(name).complete()
        }
        table_schema = StructType(list(schema)).add(APPEND, "integer")
        self._catalog.list_folders(
            name, self.path(name), table_schema, [APPEND], partitions
        )
        return self.spark.table(self.table_name(name))

    def _versions(self, name: str) -> VersionedDirectory:
        return VersionedDirectory(self.spark, self.path(name))

    def _appends(self, name: str) -> VersionedDirectory:
        return VersionedDirectory(self.spark, self.path(name), APPEND)
