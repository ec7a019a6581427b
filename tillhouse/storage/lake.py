"""Read and write the Parquet tables of a data lake through Spark."""

from __future__ import annotations

import logging
import threading
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import ddl, create_literal_df
from tillhouse.operators.lookup import lookup_join
from tillhouse.session import run_concurrently, apply_tuning_defaults
from tillhouse.storage.files import Location
from tillhouse.storage.layout import ERASED_ACCOUNTS
from tillhouse.storage.lock import Lease, exclusive
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.storage.table import TOMBSTONE_COLUMN, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WriteMetrics:
    """Row count and partition values observed during a write."""

    rows: int
    partitions: list[str] = field(default_factory=list)


class Lake:
    """Parquet tables under one root directory. Use `staged_update` for multi-table updates."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        apply_tuning_defaults(spark)
        self.spark = spark
        self.root = Location.of(spark, root)
        self._writing_thread: int | None = None
        self._claim: Lease | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared checkpoint directory, deleted on application exit."""
        return cls(spark, create_scratch_folder(spark, "lake").path)

    @contextmanager
    def locked(self, wait_seconds: float = 0) -> Iterator[None]:
        """Hold the lake's exclusive write lock. The lock is reentrant within the same thread."""
        if self._writing_thread == threading.get_ident():
            yield
            return
        with exclusive(self.root / "_locks", wait_seconds) as lease:
            self._writing_thread, self._claim = threading.get_ident(), lease
            try:
                yield
            finally:
                self._writing_thread, self._claim = None, None

    def confirm_lock(self) -> None:
        """Renew the lease if this job acquired the lock, raising if it may have been lost."""
        if self._claim:
            self._claim.renew()

    def location(self, table: Table) -> Location:
        return self.root / table.folder

    def exists(self, table: Table) -> bool:
        return self.location(table).exists()

    def partitions(self, table: Table) -> list[str]:
        """List a table's existing partition values, such as dates."""
        prefix = f"{table.partitioning.column}="
        names = self.location(table).names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current rows. If `partitions` is given, skip file listing for all others."""
        df = self.read_files(table, partitions)
        key = table.revised_by
        if key and set(self.partitions(table)) - {"0"}:
            latest_revisions_df = (
                df.filter("revision > 0")
                .groupBy(key)
                .agg(F.max("revision").alias("last"))
            )
            df = lookup_join(df, latest_revisions_df, key, how="left")
            df = df.filter(f"revision = coalesce(last, 0) AND NOT {TOMBSTONE_COLUMN}")
        return df.select(*table.columns)

    def read_files(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the underlying files, including all stored columns and superseded revisions."""
        table_dir = self.location(table)
        if partitions is None:
            return self._scan(table, [table_dir])
        matched_partitions = sorted(set(partitions) & set(self.partitions(table)))
        if not matched_partitions:
            return create_literal_df(self.spark, [], table.stored_columns)
        return self._scan(
            table,
            [
                table_dir / f"{table.partitioning.column}={value}"
                for value in matched_partitions
            ],
        )

    def without_erased(self, df: DataFrame) -> DataFrame:
        """Filter out incoming rows that belong to accounts erased from this lake."""
        if "customer_id" not in df.columns or not self.exists(ERASED_ACCOUNTS):
            return df
        erased_df = self.read(ERASED_ACCOUNTS).toDF("customer_id")
        return lookup_join(df, erased_df, "customer_id", how="anti")

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist."""
        if self.exists(table):
            return self.read(table)
        return create_literal_df(self.spark, [], table.columns)

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.overwrite(table, df)
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> WriteMetrics:
        """Append rows to the table as new files."""
        return self._write(table, df, "append")

    def overwrite(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> WriteMetrics:
        """Overwrite the entire table, or the given partitions, with `df`."""
        if table.partitioning is None:
            return self._write(table, df, "overwrite")
        stale_partitions = set(self.partitions(table))
        if partitions is not None:
            stale_partitions &= set(partitions)
        metrics = self._write(table, df, "overwrite")
        self.empty_partitions(table, stale_partitions - set(metrics.partitions))
        return metrics

    def empty(self, directory: Location) -> None:
        """Truncate a table directory using an empty partitioned write, which leaves no data files."""
        empty_writer = create_literal_df(
            self.spark, [], {"value": "int", "part": "int"}
        ).write
        empty_writer.option("partitionOverwriteMode", "static").parquet(
            directory.path, "overwrite", "part"
        )

    def empty_partitions(self, table: Table, partitions: Collection[str]) -> None:
        """Truncate the given partitions, which dynamic partition overwrite cannot do."""
        if not partitions:
            return
        column = table.partitioning.column
        view = f"emptied_{uuid4().hex}"
        nulls = ", ".join("NULL" for name in table.stored_columns if name != column)
        self._scan(table, [self.location(table)]).createTempView(view)
        try:
            for value in sorted(partitions):
                self.spark.sql(
                    f"INSERT OVERWRITE {view} PARTITION ({column} = :value) "
                    f"SELECT {nulls} WHERE false",
                    {"value": value},
                )
        finally:
            self.spark.catalog.dropTempView(view)
        log.info("%s: emptied %s", table.folder, ", ".join(sorted(partitions)))

    def make_room(
        self, table: Table, replaced: Collection[str] | None, incoming: Collection[str]
    ) -> None:
        """Truncate a table, or its `replaced` and `incoming` partitions, before moving files in."""
        table_dir = self.location(table)
        if not table_dir.exists():
            return
        existing = set(self.partitions(table)) if table.partitioning else set()
        if replaced is None or existing <= {*replaced, *incoming}:
            self.empty(table_dir)
            return
        overlapping_dirs = (
            table_dir / f"{table.partitioning.column}={value}"
            for value in existing & set(incoming)
        )
        run_concurrently(
            self.spark,
            (partial(self.empty, directory) for directory in overlapping_dirs),
        )
        self.empty_partitions(table, existing & set(replaced) - set(incoming))

    def _scan(self, table: Table, directories: list[Location]) -> DataFrame:
        reader = self.spark.read.schema(ddl(table.stored_columns))
        reader = reader.option("basePath", self.location(table).path)
        return reader.parquet(*(directory.path for directory in directories))

    def _write(self, table: Table, df: DataFrame, mode: str) -> WriteMetrics:
        self.confirm_lock()
        observation = Observation()
        metric_exprs = [F.expr("count(*) AS rows")]
        partition_columns = []
        if table.partitioning:
            metric_exprs.append(table.partition_names())
            partition_columns.append(table.partitioning.column)
        writer = table.arrange(df).observe(observation, *metric_exprs).write.mode(mode)
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            *partition_columns
        )
        writer.parquet(self.location(table).path)
        metrics = WriteMetrics(**observation.get)
        log.info("%s: wrote %d rows", table.folder, metrics.rows)
        return metrics
