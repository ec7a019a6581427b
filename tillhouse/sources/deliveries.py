"""Load order deliveries with schema drift into a single table with a declared schema."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import create_literal_df, union_all
from tillhouse.quality.checks import QualityError
from tillhouse.sources.schemas import ORDERS
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import DELIVERED_ORDERS, SCHEMA_DIFFERENCES
from tillhouse.storage.updates import staged_update


class SchemaDifference(NamedTuple):
    """A single mismatch between a delivery's column and the declared schema."""

    delivery: str
    column_name: str
    difference: str  # missing, extra, type or position
    declared: str | None
    delivered: str | None


def schema_differences(delivery: str, df: DataFrame) -> Iterator[SchemaDifference]:
    """Yield the differences between a delivery's schema and the declared orders schema."""
    source_types = {name.lower(): sql_type for name, sql_type in df.dtypes}
    source_positions = {
        name: position for position, name in enumerate(source_types, start=1)
    }
    for position, (name, sql_type) in enumerate(ORDERS.items(), start=1):
        if name not in source_types:
            yield SchemaDifference(delivery, name, "missing", sql_type, None)
            continue
        if source_types[name] != sql_type:
            yield SchemaDifference(delivery, name, "type", sql_type, source_types[name])
        if source_positions[name] != position:
            yield SchemaDifference(
                delivery, name, "position", str(position), str(source_positions[name])
            )
    for name, sql_type in source_types.items():
        if name not in ORDERS:
            yield SchemaDifference(delivery, name, "extra", None, sql_type)


def load_deliveries(lake: Lake, deliveries: Mapping[str, DataFrame]) -> None:
    """Union the deliveries by column name into one table and record their schema drift.

    A missing order column, or a value that cannot be safely cast to its declared type, fails the
    load and leaves the table unchanged. Extra columns are kept only if the table declares them.
    """
    differences = [
        diff for name, df in deliveries.items() for diff in schema_differences(name, df)
    ]
    with staged_update(lake) as update:
        differences_df = create_literal_df(
            lake.spark, differences, SCHEMA_DIFFERENCES.columns
        )
        lake.overwrite(SCHEMA_DIFFERENCES, differences_df)
        for diff in differences:
            if diff.difference == "missing":
                raise QualityError(
                    f"delivery {diff.delivery} lacks column {diff.column_name}"
                )
        aligned_dfs = (_align_schema(name, df) for name, df in deliveries.items())
        update.replace(DELIVERED_ORDERS, union_all(aligned_dfs))


def _align_schema(delivery: str, df: DataFrame) -> DataFrame:
    df = df.withColumn("delivery", F.lit(delivery))
    source_types = {name.lower(): sql_type for name, sql_type in df.dtypes}
    return df.select(
        *(
            _cast_or_fail(delivery, name, source_types.get(name), target_type).alias(
                name
            )
            for name, target_type in DELIVERED_ORDERS.columns.items()
        )
    )


def _cast_or_fail(
    delivery: str, name: str, source_type: str | None, target_type: str
) -> Column:
    if source_type is None:
        return F.lit(None).cast(target_type)
    value = F.col(name)
    if source_type == target_type:
        return value
    converted = value.try_cast(target_type)
    is_safe_cast = (
        converted.isNotNull()
        if source_type == "string"
        else converted.cast(source_type) == value
    )
    cast_error = F.raise_error(
        f"delivery {delivery} has a {name} that is no {target_type}"
    )
    return F.when(value.isNull() | is_safe_cast, converted).otherwise(cast_error)
