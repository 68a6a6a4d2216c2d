"""Day-partitioned tables that use versioning to replace partitions safely."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.sources.files import Folder, RunFolderTracker
from tickloom.sources.table import Table, column_names

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DayPartitionedTable:
    """A Parquet table laid out as ``<day column>=<day>/version=<n>``.

    Reads use each day's latest version. An in-place overwrite would break readers and lose data
    if the job failed mid-write, so a new version is published atomically alongside the old one.
    A run that repeatedly replaces a day deletes its own older versions, never those of earlier runs.

    Args:
        schema: The schema as a DDL string. The last column is the day partition column.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._columns = column_names(schema)
        self._day = self._columns[-1]
        self._table = Table(
            spark, path, f"{schema}, version long", (self._day, "version")
        ).create()
        self._folder = Folder(spark, path)
        self._own = RunFolderTracker(spark)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self.read_days(["*"])

    def read_days(self, days: Collection[str]) -> DataFrame:
        """Read the given day partitions without scanning any others."""
        return self._table.read_folders(self.current_folders(days).values()).drop(
            "version"
        )

    def days_of(self, rows: DataFrame) -> DataFrame:
        """Read the stored partitions for the days present in ``rows``."""
        if not self._folder.values(self._day):
            return self.read()
        days = (
            rows.select(col(self._day).cast("string"))
            .fillna(_NULL_PARTITION)
            .distinct()
        )
        return self.read_days([day for (day,) in days.collect()])

    def replace_days(self, rows: DataFrame) -> None:
        """Replace the day partitions present in ``rows``, leaving the others unchanged."""
        new_version = (
            max((version for version, _, _ in self._versions()), default=0) + 1
        )
        self._table.write_batch(rows, new_version, regroup=True)
        for version, day, path in self._versions():
            if version == new_version:
                self._own.add_version(day, path)

    def superseded(self) -> list[str]:
        """Return the paths of superseded partition versions, for external cleanup."""
        current_paths = self.current_folders(["*"])
        return [path for _, day, path in self._versions() if path != current_paths[day]]

    def current_folders(self, days: Collection[str]) -> dict[str, str]:
        """Map each given day to the path of its latest version, omitting missing days."""
        return {day: path for _, day, path in self._versions(days)}

    def _versions(self, days: Collection[str] = ("*",)) -> list[tuple[int, str, str]]:
        """Return ``(version, day, path)`` for every version of the given days, oldest first."""
        versions = []
        for path in self._folder.find(f"{self._day}={{{','.join(days)}}}/version=*"):
            day, version = (
                segment.partition("=")[2] for segment in path.split("/")[-2:]
            )
            versions.append((int(version), day, path))
        return sorted(versions)
