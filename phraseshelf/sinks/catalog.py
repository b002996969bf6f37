"""Spark catalog registration for warehouse tables. Data files are never modified."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.catalog import Table
from pyspark.sql.types import StructType

from phraseshelf.partitions import WRITE_LABEL, Manifest, parse_path_labels

_VIEW_COMMENT = "The current rows of a warehouse table."


class TableExistsError(RuntimeError):
    """Raised when a job would overwrite a table that it is only allowed to create."""


@dataclass(frozen=True)
class Catalog:
    """Manages the external tables and views in `database`, located at `root`."""

    spark: SparkSession
    database: str
    root: str

    def full_name(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"`{self.database}`.`{name}`"

    def point_at(self, name: str, location: str, schema: StructType) -> DataFrame:
        """Register the Parquet data at `location` as an external table and return it."""
        table = self.full_name(name)
        location_clause = f"LOCATION {_quote_literal(location)}"
        entry = self._entry(name)
        is_table = entry is not None and entry.tableType != "VIEW"
        if is_table and _get_column_types(
            self.spark.table(table).schema
        ) == _get_column_types(schema):
            self.spark.sql(f"ALTER TABLE {table} SET {location_clause}")
        else:
            self._create_table(name, schema, location_clause)
        return self.spark.table(table)

    def list_folders(
        self,
        name: str,
        location: str,
        schema: StructType,
        partition_by: list[str],
        partitions: set[str],
    ) -> None:
        """Register a partitioned table and sync it to the given `partitions` under `location`."""
        table = self.full_name(name)
        entry = self._entry(name)
        if entry is None or entry.description != location:
            clauses = f"LOCATION {_quote_literal(location)} COMMENT {_quote_literal(location)}"
            self._create_table(
                name, schema, f"PARTITIONED BY ({', '.join(partition_by)}) {clauses}"
            )
            registered = set()
        else:
            registered = {
                row[0] for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
            }
        if to_add := partitions - registered:
            self.spark.sql(
                f"ALTER TABLE {table} ADD {' '.join(map(_format_partition_spec, to_add))}"
            )
        if to_drop := registered - partitions:
            self.spark.sql(
                f"ALTER TABLE {table} DROP {', '.join(map(_format_partition_spec, to_drop))}"
            )

    def show_partitions(
        self,
        name: str,
        location: str,
        manifest: Manifest,
        superseded: Iterable[str] = (),
    ) -> None:
        """Expose the manifest's partitions as the view `name`, switching readers atomically.

        The backing table retains the `superseded` partitions for in-flight queries.
        """
        schema = manifest.schema()
        backing_table = f"{name}_parts"
        columns = ", ".join(f"`{column}`" for column in schema.names)
        partition_by = [WRITE_LABEL, *manifest.partition_by]
        partitions = {*manifest.folders, *superseded}
        self.list_folders(
            backing_table,
            location,
            schema.add(WRITE_LABEL, "integer"),
            partition_by,
            partitions,
        )
        partitions_by_write = defaultdict(list)
        for path in manifest.folders:
            write_id, *values = parse_path_labels(path).values()
            partitions_by_write[write_id].append(_quote_literal("/".join(values)))
        partition_expr = f"concat_ws('/', {', '.join(manifest.partition_by)})"
        predicates = [
            f"{WRITE_LABEL} = {write_id} AND {partition_expr} IN ({', '.join(values)})"
            for write_id, values in partitions_by_write.items()
        ]
        condition = f"array_contains(array({', '.join(['false', *predicates])}), true)"
        self.show(
            name,
            f"SELECT {columns} FROM {self.full_name(backing_table)} WHERE {condition}",
        )

    def show(self, name: str, query: str) -> None:
        """Create or replace the view `name`, defined by `query`."""
        view = self.full_name(name)
        entry = self._entry(name)
        if entry is not None and entry.tableType == "VIEW":
            self.spark.sql(f"ALTER VIEW {view} AS {query}")
        else:
            self._free(name)
            self.spark.sql(
                f"CREATE VIEW {view} COMMENT {_quote_literal(_VIEW_COMMENT)} AS {query}"
            )

    def _create_table(self, name: str, schema: StructType, clauses: str) -> None:
        self._free(name)
        columns = ", ".join(
            f"`{column}` {data_type}" for column, data_type in _get_column_types(schema)
        )
        self.spark.sql(
            f"CREATE TABLE {self.full_name(name)} ({columns}) USING parquet {clauses}"
        )

    def _free(self, name: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_literal(self.root)}"
        )
        if entry := self._entry(name):
            object_type = "VIEW" if entry.tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {object_type} {self.full_name(name)}")

    def _entry(self, name: str) -> Table | None:
        """Return the catalog entry, if any, or raise if replacing it could lose data.

        Only external tables and views created by the warehouse are safe to drop.
        """
        table = self.full_name(name)
        if not self.spark.catalog.tableExists(table):
            return None
        entry = self.spark.catalog.getTable(table)
        if entry.tableType != "EXTERNAL" and entry.description != _VIEW_COMMENT:
            raise TableExistsError(
                f"The catalog has a {table} that this warehouse did not make."
            )
        return entry


def _format_partition_spec(path: str) -> str:
    values = ", ".join(
        f"{column}={_quote_literal(value)}"
        for column, value in parse_path_labels(path).items()
    )
    return f"PARTITION ({values})"


def _get_column_types(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema]


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
