"""Parquet table definitions: location, schema and partitioning."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import Columns, conform

# Optional zero-based index that assigns rows to output files instead of grouping them by size.
# The column's `slots` metadata holds the number of slots.
FILE_SLOT_COLUMN = "file_slot"
# Marks a key as deleted in a table with `revised_by` set.
TOMBSTONE_COLUMN = "removed"


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column, stored with the rows or derived from them by a SQL expression.

    Values are days, weeks or revisions: low-cardinality, non-null, and passed as strings.
    """

    column: str
    sql_type: str
    derived_by: str | None = None
    # Set when partition size does not grow with sales volume.
    stays_small: bool = False

    @property
    def expression(self) -> str:
        return self.derived_by or self.column


REVISION_PARTITION_SPEC = PartitionSpec("revision", "int")


@dataclass(frozen=True, eq=False)
class Table:
    """A lake table stored under LAYER/NAME, always read and written with its declared schema.

    For sparse updates, set `revised_by` to the key column to use merge-on-read. The full load is
    revision 0, each update appends a revision, and each key resolves to its latest revision.
    """

    layer: str
    name: str
    columns: Columns
    partitioning: PartitionSpec | None = None
    revised_by: str | None = None

    @property
    def folder(self) -> str:
        return f"{self.layer}/{self.name}"

    @property
    def stored_columns(self) -> Columns:
        """The physical schema, including the partition column, which readers only see if declared."""
        if self.partitioning is None:
            return self.columns
        tombstone_field = {TOMBSTONE_COLUMN: "boolean"} if self.revised_by else {}
        return {
            **self.columns,
            **tombstone_field,
            self.partitioning.column: self.partitioning.sql_type,
        }

    def partition_name(self) -> Column:
        """Return an expression for a row's partition value as a string."""
        return F.expr(f"CAST({self.partitioning.expression} AS string)")

    def partition_names(self) -> Column:
        """Return an aggregate that collects distinct partition values as a sorted string array."""
        values_expr = f"collect_set({self.partitioning.expression})"
        return F.expr(f"sort_array(CAST({values_expr} AS array<string>)) AS partitions")

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the partition values in `df`, or None (the whole table) if unpartitioned."""
        if self.partitioning is None:
            return None
        return df.agg(self.partition_names()).first().partitions

    def within(self, partitions: Collection[str]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        if not partitions:
            return F.lit(False)
        literals = (
            f"CAST({value!r} AS {self.partitioning.sql_type})" for value in partitions
        )
        return F.expr(f"{self.partitioning.expression} IN ({', '.join(literals)})")

    def arrange(self, df: DataFrame) -> DataFrame:
        """Conform to the physical schema and repartition to write few, large files per partition."""
        if self.partitioning is None:
            return conform(df, self.columns)
        partition_col = self.partitioning.column
        if self.revised_by:
            if partition_col not in df.columns:
                df = df.withColumns(
                    {partition_col: F.lit(0), TOMBSTONE_COLUMN: F.lit(False)}
                )
            return conform(df, self.stored_columns)
        slot_field = {FILE_SLOT_COLUMN: "int"} if FILE_SLOT_COLUMN in df.columns else {}
        output_df = df.withColumn(partition_col, F.expr(self.partitioning.expression))
        output_df = conform(output_df, self.stored_columns | slot_field)
        if slot_field:
            num_slots = df.schema[FILE_SLOT_COLUMN].metadata["slots"]
            return output_df.repartitionById(num_slots, FILE_SLOT_COLUMN).drop(
                FILE_SLOT_COLUMN
            )
        if self.partitioning.stays_small:
            return output_df.repartition(
                df.sparkSession.sparkContext.defaultParallelism, partition_col
            )
        # Rebalancing coalesces small partitions and splits skewed ones across tasks.
        return output_df.hint("rebalance", partition_col)
