"""Serving tables: the copies of the marts that dashboards and reports query."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from string import Template
from typing import Protocol
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tillhouse.functions.columns import conform, ddl, create_literal_df
from tillhouse.functions.dates import month_key
from tillhouse.storage.files import Location
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import CUSTOMER_SEGMENTS, DAILY_SALES, PRODUCT_PERFORMANCE
from tillhouse.storage.scratch import is_scratch
from tillhouse.storage.table import Table

log = logging.getLogger(__name__)

DEFAULT_DATABASE = "analytics"

# Sort columns for each mart in the serving layer.
SORT_KEYS = {
    DAILY_SALES: ("order_date", "region", "category"),
    CUSTOMER_SEGMENTS: ("segment", "region", "customer_id"),
    PRODUCT_PERFORMANCE: ("category", "revenue", "product_id"),
}

_SLOTS = ("a", "b")
_MONTH_KEY_COLUMN = "month_key"


class ServingTableConflictError(RuntimeError):
    """Raised when a serving table with the same name belongs to another lake."""


class ServingLayer(Protocol):
    """Interface for a backend that serves the three marts."""

    def create(self) -> None:
        """Create any missing tables, preserving existing data."""

    def load(self, mart: Table, rows: DataFrame) -> None:
        """Overwrite the mart's serving table."""

    def read(self, mart: Table) -> DataFrame:
        """Read the serving table with the mart's schema."""


@dataclass(frozen=True)
class CatalogServingLayer:
    """Sorted Parquet tables in Spark's catalog, stored in the lake's `serving` directory.

    Loads use a blue-green swap: write to the inactive directory, then point the table at it, so
    the old data is served until the new data is complete. Tables owned by another lake are never
    modified, except those of a scratch lake, which any lake may take over.
    """

    lake: Lake
    database: str = DEFAULT_DATABASE

    @classmethod
    def private(cls, lake: Lake) -> CatalogServingLayer:
        """Return a layer with an isolated database, so trial runs don't overwrite live tables."""
        return cls(lake, f"{DEFAULT_DATABASE}_{uuid4().hex}")

    def create(self) -> None:
        self.lake.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
            {"name": self.database, "path": (self.lake.root / "serving").path},
        )
        for mart in SORT_KEYS:
            active_dir = self._home(mart) / self._current_slot(mart)
            if not active_dir.exists():
                (active_dir / "_SUCCESS").write_text("")
            partition_clause = (
                f"PARTITIONED BY ({_MONTH_KEY_COLUMN} int)"
                if mart is DAILY_SALES
                else ""
            )
            is_new = not self.lake.spark.catalog.tableExists(self._name(mart))
            if is_new:
                table_ddl = f"({ddl(mart.columns)}) USING parquet {partition_clause}"
                self._sql(
                    mart,
                    f"CREATE TABLE IDENTIFIER(:name) {table_ddl} LOCATION :path",
                    active_dir,
                )
            # The files may predate this catalog, or a load may have been interrupted mid-swap.
            if is_new or self._own_location(mart) != active_dir.path:
                self._point_at(mart, active_dir)

    def load(self, mart: Table, rows: DataFrame) -> None:
        table_dir = self._home(mart)
        old_slot = self._current_slot(mart)
        if self._own_location(mart) != (table_dir / old_slot).path:
            self._point_at(mart, table_dir / old_slot)
        (new_slot,) = set(_SLOTS) - {old_slot}
        rows = conform(rows, mart.columns)
        partition_cols = []
        if mart is DAILY_SALES:
            rows = rows.withColumn(_MONTH_KEY_COLUMN, month_key("order_date"))
            partition_cols = [_MONTH_KEY_COLUMN]
        writer = rows.orderBy(*partition_cols, *SORT_KEYS[mart]).write.partitionBy(
            partition_cols
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            (table_dir / new_slot).path, "overwrite"
        )

        self.lake.confirm_lock()
        (table_dir / "current").write_text(new_slot)
        self._point_at(mart, table_dir / new_slot)
        if (table_dir / old_slot).names() != ["_SUCCESS"]:
            self.lake.empty(table_dir / old_slot)
        log.info("loaded %s", self._name(mart))

    def read(self, mart: Table) -> DataFrame:
        return self.lake.spark.table(self._name(mart)).select(*mart.columns)

    def _name(self, mart: Table) -> str:
        return f"{self.database}.{mart.name}"

    def _home(self, mart: Table) -> Location:
        return self.lake.root / "serving" / mart.name

    def _current_slot(self, mart: Table) -> str:
        pointer_file = self._home(mart) / "current"
        return pointer_file.read_text() if pointer_file.exists() else _SLOTS[0]

    def _sql(
        self, mart: Table, statement: str, location: Location | None = None
    ) -> DataFrame:
        path_args = {"path": location.path} if location else {}
        return self.lake.spark.sql(statement, {"name": self._name(mart), **path_args})

    def _own_location(self, mart: Table) -> str:
        """Return the table's location, raising if another non-scratch lake owns it."""
        (metadata_json,) = self._sql(
            mart, "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON"
        ).first()
        path = Location.of(
            self.lake.spark, unquote(json.loads(metadata_json)["location"])
        ).path
        if not path.startswith(f"{self._home(mart).path}/") and not is_scratch(path):
            raise ServingTableConflictError(
                f"{self._name(mart)} serves {path}; use another database"
            )
        return path

    def _point_at(self, mart: Table, location: Location) -> None:
        """Repoint the table (metadata only). Its location is set last to mark the swap complete."""
        alter_table = "ALTER TABLE IDENTIFIER(:name)"
        if mart is DAILY_SALES:
            catalog_partitions = {
                spec
                for (spec,) in self._sql(
                    mart, "SHOW PARTITIONS IDENTIFIER(:name)"
                ).collect()
            }
            storage_partitions = {
                name
                for name in location.names()
                if name.startswith(f"{_MONTH_KEY_COLUMN}=")
            }
            for spec in storage_partitions & catalog_partitions:
                self._sql(
                    mart,
                    f"{alter_table} PARTITION ({spec}) SET LOCATION :path",
                    location / spec,
                )
            for spec in storage_partitions - catalog_partitions:
                self._sql(
                    mart,
                    f"{alter_table} ADD PARTITION ({spec}) LOCATION :path",
                    location / spec,
                )
            for spec in catalog_partitions - storage_partitions:
                self._sql(mart, f"{alter_table} DROP PARTITION ({spec})")
        self._sql(mart, f"{alter_table} SET LOCATION :path", location)


@dataclass(frozen=True)
class JdbcServingLayer:
    """Tables in an existing external database, loaded by the executors in parallel batches.

    `options` are Spark's JDBC options. `layout` is a database-specific CREATE TABLE suffix, where
    `$sort_key` expands to the mart's sort columns and `$month_key` to its month partition
    expression (a constant except in the daily mart). `table_options` overrides it by mart name.
    """

    lake: Lake
    url: str
    database: str = DEFAULT_DATABASE
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_options: Mapping[str, str] = field(default_factory=dict)
    layout: str = ""
    connections: int = 8

    def create(self) -> None:
        for mart in SORT_KEYS:
            empty_df = create_literal_df(self.lake.spark, [], mart.columns)
            self._writer(mart, empty_df).mode("ignore").save()

    def load(self, mart: Table, rows: DataFrame) -> None:
        sort_cols = SORT_KEYS[mart]
        rows = conform(rows, mart.columns).repartitionByRange(
            self.connections, *sort_cols
        )
        writer = self._writer(mart, rows.sortWithinPartitions(*sort_cols))
        writer.option("truncate", True).mode("overwrite").save()
        log.info("loaded %s.%s", self.database, mart.name)

    def read(self, mart: Table) -> DataFrame:
        reader = self.lake.spark.read.format("jdbc").options(**self._options(mart))
        return conform(reader.options(**self._split(mart)).load(), mart.columns)

    def table_clause(self, mart: Table) -> str:
        """Render the suffix of the mart's CREATE TABLE statement."""
        month_expr = (
            "EXTRACT(YEAR FROM order_date) * 100 + EXTRACT(MONTH FROM order_date)"
        )
        return Template(self.table_options.get(mart.name, self.layout)).safe_substitute(
            sort_key=", ".join(SORT_KEYS[mart]),
            month_key=month_expr if mart is DAILY_SALES else "0",
        )

    def _split(self, mart: Table) -> dict[str, object]:
        """Return JDBC options for a parallel read, range-partitioned on the mart's first column.

        The bounds come from gold. They only set the partition stride and do not filter rows.
        """
        partition_col = next(iter(mart.columns))
        lower, upper = (
            self.lake.read_or_empty(mart)
            .agg(F.min(partition_col), F.max(partition_col))
            .first()
        )
        if lower is None:
            return {}
        bounds = {"lowerBound": lower, "upperBound": upper}
        return {
            "partitionColumn": partition_col,
            "numPartitions": self.connections,
            **bounds,
        }

    def _writer(self, mart: Table, rows: DataFrame) -> DataFrameWriter:
        writer = rows.write.format("jdbc").options(**self._options(mart))
        return writer.option("createTableOptions", self.table_clause(mart))

    def _options(self, mart: Table) -> dict[str, str]:
        target_options = {"url": self.url, "dbtable": f"{self.database}.{mart.name}"}
        return {
            "batchsize": "50000",
            "fetchsize": "50000",
            **self.options,
            **target_options,
        }
