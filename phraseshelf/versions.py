"""Versioned subdirectories that become visible once Spark has committed the write.

Writing to a new subdirectory leaves earlier output untouched, and the success marker that Spark
writes last makes the commit atomic. This also holds on object stores.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from phraseshelf.folders import exists, list_int_partition_values, write_text

# Disables Spark's success marker, so that a write is committed only by calling `finish`.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


@dataclass(frozen=True)
class VersionedDirectory:
    """The versions `<label>=1`, `<label>=2`, ... under `folder`. Supports one writer at a time."""

    spark: SparkSession
    folder: str
    label: str = "version"
    marker: str = "_SUCCESS"

    def next(self) -> str:
        """Return the path for the next version."""
        return self._path(max(self._numbers(), default=0) + 1)

    def finish(self, path: str) -> None:
        """Commit a version by writing its success marker when Spark has not done so."""
        write_text(self.spark, f"{path}/{self.marker}", "")

    def complete(self) -> list[str]:
        """Return the paths of all committed versions, oldest first."""
        return [
            self._path(version)
            for version in self._numbers()
            if self._is_complete(version)
        ]

    def latest(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        newest_first = reversed(self._numbers())
        return next((self._path(v) for v in newest_first if self._is_complete(v)), None)

    def _numbers(self) -> list[int]:
        return list_int_partition_values(self.spark, self.folder, self.label)

    def _path(self, version: int) -> str:
        return f"{self.folder}/{self.label}={version}"

    def _is_complete(self, version: int) -> bool:
        return exists(self.spark, f"{self._path(version)}/{self.marker}")
