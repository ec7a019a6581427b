"""Helpers for column expressions, schemas and DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ColumnOrName = Column | str
Columns = Mapping[str, str]  # Ordered mapping of column name to SQL type.


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


def conform(df: DataFrame, columns: Columns) -> DataFrame:
    """Select only the schema's columns, by name and in schema order, and cast them to its types."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items())
    )


def with_columns_no_pushdown(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown on the new columns.

    Use this for expensive expressions that are filtered on later. The optimizer inlines a projected
    expression into every filter it pushes down, but cannot do so through a generator. Filters on
    other columns are still pushed down to the scan.
    """
    struct_col = F.struct(*(expr.alias(name) for name, expr in expressions.items()))
    exploded = df.withColumn("computed", F.explode(F.array(struct_col)))
    unpacked = {name: F.col("computed")[name] for name in expressions}
    return exploded.withColumns(unpacked).drop("computed")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union DataFrames by column name, tagging rows with their source. Missing columns are null."""
    tagged = (df.withColumn(source_column, F.lit(name)) for name, df in dfs.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small local relation that the optimizer can inspect and that needs no tasks."""
    schema = StructType.fromDDL(ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
