"""Profile raw export columns for nulls, blanks, skew and spelling variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import create_literal_df, union_all
from tillhouse.functions.text import normal_label
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans import gold, silver
from tillhouse.sources.exports import Exports
from tillhouse.storage.layout import BRONZE

# Columns that marts group by or filter on, mapped to their source datasets.
LABEL_COLUMNS = {
    "region": "customers",
    "category": "products",
    "status": "orders",
    "event_type": "events",
}

_VALUE_FIELD_TYPES = {"text": "string", "whole": "bigint", "fraction": "double"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact statistics for every string, bigint and double column in a single scan.

    All columns are unpivoted into one value frequency table, from which the statistics are derived.
    """
    dtypes = {
        name: dtype for name, dtype in df.dtypes if dtype in _VALUE_FIELD_TYPES.values()
    }
    structs = [_to_value_struct(name, dtype) for name, dtype in dtypes.items()]
    counts = (
        df.select(F.inline(F.array(*structs)))
        .groupBy("column_name", *_VALUE_FIELD_TYPES)
        .count()
    )
    # Zero-count rows keep every column in the result when the dataset is empty.
    defaults = [(name, 0) for name in dtypes]
    defaults = create_literal_df(
        df.sparkSession, defaults, {"column_name": "string", "count": "bigint"}
    )

    def count_when(condition: Column) -> Column:
        return F.when(condition, F.col("count")).otherwise(0)

    is_null = F.isnull("text") & F.isnull("whole") & F.isnull("fraction")
    is_blank = (F.trim("text") == "") | F.isnan("fraction")
    by_column = counts.unionByName(defaults, allowMissingColumns=True).groupBy(
        "column_name"
    )
    return by_column.agg(
        F.sum("count").alias("row_count"),
        F.sum(count_when(is_null)).alias("null_count"),
        F.sum(count_when(is_blank)).alias("blank_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.max(count_when(~is_null)).alias("top_count"),
        F.max(F.length("text")).alias("max_length"),
    )


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the four raw datasets."""
    datasets = Exports(spark, source_dir).read_all(*BRONZE)
    return union_all(
        profile_columns(df).select(F.lit(name).alias("dataset"), "*")
        for name, df in datasets.items()
    )


def build_canonical_label_map(labels: DataFrame) -> DataFrame:
    """Map each `label` to the most frequent spelling of its normalized form, per `column_name`."""
    spellings = labels.filter(F.isnotnull("label")).groupBy("column_name", "label")
    spellings = spellings.agg(F.count("*").alias("row_count"))
    window = Window.partitionBy("column_name", "normal").orderBy(
        F.desc("row_count"), "label"
    )
    return (
        spellings.withColumn("normal", normal_label("label"))
        .withColumn("usual_label", F.first("label").over(window))
        .withColumn("is_variant", F.col("label") != F.col("usual_label"))
        .drop("normal")
    )


def label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag case, spacing and Unicode variants of labels that split mart groups or miss filters."""
    exports = Exports(spark, source_dir)
    labels = (
        _select_labels(exports.read(dataset), column)
        for column, dataset in LABEL_COLUMNS.items()
    )
    return build_canonical_label_map(union_all(labels))


def normalize_labels(df: DataFrame, column: str) -> DataFrame:
    """Replace every variant in a label column with its canonical spelling."""
    label_map = build_canonical_label_map(_select_labels(df, column)).selectExpr(
        f"label AS {column}", "usual_label"
    )
    joined = lookup_join(df, label_map, column, how="left")
    return joined.withColumn(column, F.col("usual_label")).drop("usual_label")


def daily_sales_usual_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the daily sales mart with canonical region and category labels."""
    exports = Exports(spark, source_dir)
    customers = normalize_labels(exports.read("customers"), "region")
    products = normalize_labels(exports.read("products"), "category")
    return gold.daily_sales(
        silver.build_sales(exports.read("orders"), customers, products)
    )


def _select_labels(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.lit(column), column).toDF("column_name", "label")


def _to_value_struct(name: str, sql_type: str) -> Column:
    """Build a struct of a column's name and value, with the value in the field for its type."""
    fields = (
        (F.col(name) if sql_type == field_type else F.lit(None).cast(field_type)).alias(
            field_name
        )
        for field_name, field_type in _VALUE_FIELD_TYPES.items()
    )
    return F.struct(F.lit(name).alias("column_name"), *fields)
