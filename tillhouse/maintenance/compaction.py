"""Compact partitions that have accumulated small files from streaming writes and retries."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.quality.checks import QualityError
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import SALES
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import FILE_SLOT_COLUMN, Table
from tillhouse.storage.updates import staged_update

TARGET_FILE_BYTES = 128 * 1024 * 1024


def get_partition_file_stats(lake: Lake, table: Table) -> DataFrame:
    """Return the number of data `files` and `bytes` per `partition` without opening any file."""
    listing = lake.spark.read.format("binaryFile").load(lake.location(table).path)
    partition = F.regexp_extract("path", r"=([^/]*)/[^/]*$", 1).alias("partition")
    return listing.groupBy(partition).agg(
        F.count("*").cast("int").alias("files"), F.sum("length").alias("bytes")
    )


def compact(
    lake: Lake, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions with too many files for their size; return the pre-compaction file stats.

    Each output file is written once by its own task, and row counts are validated before
    publishing. For a table with `revised_by`, the revisions are merged into a new full load.
    """
    with staged_update(lake) as update:
        stats_before = materialize(get_partition_file_stats(lake, table))
        if table.revised_by:
            if set(lake.partitions(table)) - {"0"}:
                update.replace(table, lake.read(table))
            return stats_before
        with_targets = stats_before.withColumn(
            "needed", F.ceil(F.col("bytes") / target_bytes)
        )
        fragmented = with_targets.filter(F.col("files") > F.col("needed"))
        target_files = dict(fragmented.select("partition", "needed").collect())
        if target_files:
            stored = lake.read_files(table, target_files)
            staged = update.replace(
                table, _with_file_slots(stored, table, target_files), target_files
            )
            _validate_row_counts(table, stored, staged)
    return stats_before


def compact_sales(lake: Lake, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact silver sales; return the resulting daily totals and file counts before and after."""
    file_stats = {"files_before": compact(lake, SALES, target_bytes)}
    file_stats["files_after"] = get_partition_file_stats(lake, SALES)
    by_day = lake.read(SALES).groupBy("order_date")
    summary = by_day.agg(
        F.count("*").alias("sale_rows"),
        F.count_distinct("order_id").alias("orders_count"),
        money_sum("total_amount").alias("gmv"),
    )
    for name, stats in file_stats.items():
        stats = stats.selectExpr(
            "CAST(partition AS date) AS order_date", f"files AS {name}"
        )
        summary = summary.join(stats, "order_date", "left")
    return summary


def _with_file_slots(
    df: DataFrame, table: Table, file_counts: dict[str, int]
) -> DataFrame:
    """Assign file slots by hashing row position, so duplicates spread evenly and retries match."""

    def lookup_by_partition(values: Iterable[int]) -> Column:
        return F.map_from_arrays(F.lit(list(file_counts)), F.lit(list(values)))[
            table.partition_name()
        ]

    count = lookup_by_partition(file_counts.values())
    end = lookup_by_partition(accumulate(file_counts.values()))
    offset = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index"), count)
    slot = (end - count + offset).alias(
        FILE_SLOT_COLUMN, metadata={"slots": sum(file_counts.values())}
    )
    return df.select("*", slot)


def _validate_row_counts(table: Table, stored: DataFrame, staged: DataFrame) -> None:
    partition = table.partition_name().alias("partition")
    removed = stored.select(partition, F.lit(-1).alias("rows"))
    added = staged.select(partition, F.lit(1).alias("rows"))
    count_diffs = (
        removed.union(added).groupBy("partition").agg(F.sum("rows").alias("rows"))
    )
    if mismatch := count_diffs.filter(F.col("rows") != 0).first():
        raise QualityError(
            f"compaction would change {mismatch.partition} by {mismatch.rows} rows"
        )
