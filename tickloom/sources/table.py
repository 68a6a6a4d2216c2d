"""Append-only Parquet tables with an explicit schema."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, struct

from tickloom.operators.joins import broadcast_if_small
from tickloom.session import cached
from tickloom.sources.files import Folder

ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory.

    New files become visible only when a write job commits, so a lost executor never corrupts a
    table. The commit itself is not atomic across partitions: use one writer per table at a time,
    and retry failed jobs.

    Attributes:
        schema: The DDL schema, with primitive types only and the partition columns last.
        partition_by: The partition columns.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return column_names(self.schema)

    def create(self) -> Table:
        """Create the table directory if missing, so that it can be read before the first write."""
        Folder(self.spark, self.path).create()
        return self

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_folders(self, paths: Iterable[str]) -> DataFrame:
        """Read the given partition directories without listing the rest of the table."""
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the rows whose first partition column is in ``values``."""
        return self.read_folders(
            f.path for f in map(self.partition, values) if f.exists()
        )

    def partition(self, value: object) -> Folder:
        """Return the directory for ``value`` of the first partition column."""
        return Folder(self.spark, f"{self.path}/{self.partition_by[0]}={value}")

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Read the table as a stream of existing and newly added files.

        Each micro-batch reads all pending files, or the oldest ones up to ``batch_bytes``.
        """
        path = self.path
        if Folder(self.spark, path).is_file():
            # File streams accept only directories and globs, so use a glob matching just this file.
            parent, separator, filename = path.rpartition("/")
            path = f"{parent}{separator}{{{filename}}}"
        options = {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
        return (
            self.spark.readStream.schema(self.schema).options(**options).parquet(path)
        )

    def append(self, rows: DataFrame, regroup: bool = False) -> None:
        """Append rows. Set ``regroup`` to rebalance input that is not clustered by partition."""
        self._writer(rows, regroup).mode("append").parquet(self.path)

    def insert_missing(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert the rows whose key is not already in the table."""
        self.append(
            rows.join(self.create().read(), list(key_cols), "left_anti"), regroup=True
        )

    def write_batch(
        self, rows: DataFrame, batch_id: int, regroup: bool = False
    ) -> None:
        """Write ``rows`` idempotently, with ``batch_id`` in the last partition column.

        Partitions committed by an earlier attempt with this ID are skipped, so a retry produces
        no duplicates in the table or in downstream streams.
        """
        *parent_cols, batch_col = self.partition_by
        rows = rows.withColumn(batch_col, lit(batch_id))
        pattern = (
            "".join(f"{name}=*/" for name in parent_cols) + f"{batch_col}={batch_id}"
        )
        if committed_paths := Folder(self.spark, self.path).find(pattern):
            partition_key = struct(*self.partition_by)
            committed_df = (
                self.read_folders(committed_paths)
                .select(partition_key.alias("done"))
                .distinct()
            )
            is_committed = partition_key == col("done")
            rows = rows.join(
                broadcast_if_small(committed_df, len(committed_paths)),
                is_committed,
                "left_anti",
            )
        # Nothing is overwritten. Dynamic mode makes Spark commit each new partition in one rename.
        writer = self._writer(rows, regroup).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def write_sized(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` with :meth:`write_batch`, using as few files as the row count requires."""
        with well_sized(rows, *self.partition_by[:-1]) as repartitioned_df:
            if repartitioned_df is not None:
                self.write_batch(repartitioned_df, batch_id)

    def _writer(self, rows: DataFrame, regroup: bool) -> DataFrameWriter:
        rows = rows.select(*self.columns)
        if regroup:
            # AQE coalesces small partitions and splits skewed ones to produce well-sized files.
            rows = rows.hint("rebalance", *self.partition_by)
        return rows.write.partitionBy(*self.partition_by)


@contextmanager
def well_sized(rows: DataFrame, *order: str) -> Iterator[DataFrame | None]:
    """Cache ``rows`` and yield them with one partition per output file, or ``None`` if empty.

    A micro-batch inherits the partition count of its stream's state regardless of its row count,
    and AQE is disabled there. If ``order`` is given, range-partition by those columns.
    """
    with cached(rows):
        num_files = math.ceil(rows.count() / ROWS_PER_FILE)
        if not num_files:
            yield None
        else:
            yield (
                rows.repartitionByRange(num_files, *order)
                if order
                else rows.coalesce(num_files)
            )


def column_names(schema: str) -> list[str]:
    """Parse the column names from the DDL schema of a :class:`Table`."""
    return [field.split()[0] for field in schema.split(",")]


def schema_ddl(rows: DataFrame) -> str:
    """Return the schema of ``rows`` as a DDL string for a :class:`Table`."""
    return ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)


def batch_log(spark: SparkSession, path: str, schema: str) -> Table:
    """Open or create a table with ``schema`` and one ``batch_id`` partition per micro-batch."""
    return Table(spark, path, f"{schema}, batch_id long", ("batch_id",)).create()


def create_table(rows: DataFrame, path: str) -> Table:
    """Write ``rows`` to a new table. The path must not exist."""
    rows.write.mode("errorifexists").parquet(path)
    return Table(rows.sparkSession, path, schema_ddl(rows))
