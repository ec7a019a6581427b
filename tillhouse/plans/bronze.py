"""Raw to bronze: parse event times, apply the ingestion rules and write the four datasets."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import with_columns_no_pushdown, union_all
from tillhouse.functions.dates import real_time
from tillhouse.quality.checks import (
    QualityError,
    evaluate_rules,
    run_quality_gate,
    read_gate_report,
)
from tillhouse.quality.rules import (
    NotEmpty,
    filter_valid,
    filter_invalid,
    rejection_struct,
    no_nulls,
    positive,
    row_violations,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import Exports
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import BRONZE, REJECTED
from tillhouse.storage.updates import SET_ASIDE_DIR, staged_update, writing

RULES = [
    *(NotEmpty(dataset) for dataset in BRONZE),
    *no_nulls("customers", "customer_id", "customer_name", "region"),
    *no_nulls("products", "product_id", "product_name", "category"),
    *no_nulls(
        "orders", "order_id", "customer_id", "product_id", "order_date", "status"
    ),
    *no_nulls("events", "event_id", "customer_id", "event_time", "event_type"),
    *positive("products", "base_price"),
    *positive("orders", "quantity", "total_amount"),
]


def cast_to_bronze(df: DataFrame) -> DataFrame:
    """Cast to the bronze schema: a string `event_time` becomes a timestamp, null if unparseable."""
    if ("event_time", "string") in df.dtypes:
        return with_columns_no_pushdown(df, event_time=real_time("event_time"))
    return df


def get_accepted_rows(dataset: str, df: DataFrame) -> DataFrame:
    """Return the raw or bronze rows that pass the dataset's ingestion rules, in bronze types."""
    return filter_valid(cast_to_bronze(df), row_violations(RULES, dataset))


def get_rejected_rows(dataset: str, df: DataFrame) -> DataFrame:
    """Return the rows that fail an ingestion rule, with their original values and `reasons`."""
    typed_df = cast_to_bronze(df.withColumn("delivered", F.struct(*df.columns)))
    return filter_invalid(typed_df, row_violations(RULES, dataset)).select(
        "delivered.*", "reasons"
    )


def classify_rows(dataset: str, df: DataFrame) -> DataFrame:
    """Cast all rows to bronze types and flag the rejected ones for quarantine."""
    typed_df = cast_to_bronze(df.withColumn("delivered", F.struct(*df.columns)))
    return typed_df.withColumn(
        SET_ASIDE_DIR,
        rejection_struct(F.col("delivered"), row_violations(RULES, dataset)),
    )


def valid_events(events: DataFrame) -> DataFrame:
    """Return the accepted events with exact duplicates removed."""
    return get_accepted_rows("events", events).distinct()


def load(lake: Lake, raw: Mapping[str, DataFrame]) -> None:
    """Write the given datasets, quarantining invalid rows. Only an empty dataset fails the load.

    Each dataset is read once. As in every other load, rows of erased accounts are excluded.
    """
    with staged_update(lake) as update:

        def stage_dataset(name: str) -> None:
            classified_df = classify_rows(name, lake.without_erased(raw[name]))
            _, rejected_df = update.sort_out(BRONZE[name], classified_df)
            update.publish_as_replacement(BRONZE[name], None)
            update.replace(REJECTED[name], rejected_df)

        evaluate_rules(raw, [NotEmpty(dataset) for dataset in raw]).enforce()
        run_concurrently(lake.spark, (partial(stage_dataset, name) for name in raw))


def load_strictly(lake: Lake, raw: Mapping[str, DataFrame]) -> None:
    """Write the given datasets in full if every rule passes; otherwise write none and fail."""
    with writing(lake):
        datasets = {
            name: cast_to_bronze(lake.without_erased(df)) for name, df in raw.items()
        }
        run_quality_gate(
            lake,
            "bronze",
            datasets,
            [rule for rule in RULES if rule.dataset in datasets],
        )
        writes = (
            partial(lake.overwrite, BRONZE[name], df) for name, df in datasets.items()
        )
        run_concurrently(lake.spark, writes)


def read_datasets(lake: Lake, *datasets: str) -> dict[str, DataFrame]:
    """Read the named datasets from bronze."""
    return {dataset: lake.read(BRONZE[dataset]) for dataset in datasets}


def bronze_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the strict load and return its quality gate report, even if a rule failed."""
    lake = Lake.scratch(spark)
    with suppress(QualityError):
        load_strictly(lake, Exports(spark, source_dir).read_all(*BRONZE))
    return read_gate_report(lake, "bronze")


def bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all four datasets and count the rows read, written and rejected."""
    lake = Lake.scratch(spark)
    raw = Exports(spark, source_dir).read_all(*BRONZE)
    load(lake, raw)
    datasets_by_metric = {
        "rows_read": raw,
        "rows_written": read_datasets(lake, *BRONZE),
        "rows_rejected": {dataset: lake.read(REJECTED[dataset]) for dataset in BRONZE},
    }
    tagged_df = union_all(
        df.select(F.lit(dataset).alias("dataset"), F.lit(metric).alias("place"))
        for metric, datasets in datasets_by_metric.items()
        for dataset, df in datasets.items()
    )
    counts = (
        F.count_if(F.col("place") == metric).alias(metric)
        for metric in datasets_by_metric
    )
    return tagged_df.groupBy("dataset").agg(*counts)


def bronze_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the event log and return the resulting bronze table."""
    return _load_dataset(Exports(spark, source_dir), "events")


def bronze_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the orders and return the resulting bronze table."""
    return _load_dataset(Exports(spark, source_dir), "orders")


def _load_dataset(exports: Exports, dataset: str) -> DataFrame:
    lake = Lake.scratch(exports.spark)
    load(lake, exports.read_all(dataset))
    return lake.read(BRONZE[dataset])
