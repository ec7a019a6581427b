"""Merge a customer CDC stream into the live customer table, handling out-of-order events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.changes import is_delete, latest_changes
from tillhouse.sources.schemas import CDC_COLUMNS, CUSTOMERS
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import LIVE_CUSTOMERS
from tillhouse.storage.updates import StagedUpdate, staged_update
from tillhouse.streaming.batches import follow


def start_customer_cdc_stream(
    changes_df: DataFrame,
    lake: Lake,
    listed: DataFrame,
    interval: str | None = None,
    name: str = "customer_changes",
) -> StreamingQuery:
    """Merge CDC events into the live customer table, using `listed` as the initial snapshot.

    Each row stores its latest change and deletes are retained as tombstones, so a late-arriving
    event cannot overwrite newer state.
    """
    if not lake.exists(LIVE_CUSTOMERS):
        null_cdc_cols = {
            col_name: F.lit(None).cast(sql_type)
            for col_name, sql_type in CDC_COLUMNS.items()
        }
        with staged_update(lake) as update:
            update.replace(
                LIVE_CUSTOMERS, lake.without_erased(listed).withColumns(null_cdc_cols)
            )
    return follow(changes_df, lake, name, _stage_batch, interval)


def read_current_customers(lake: Lake) -> DataFrame:
    """Return non-deleted customers, each with the ID of its last applied change."""
    return (
        lake.read(LIVE_CUSTOMERS).filter(~is_delete()).select(*CUSTOMERS, "change_id")
    )


def _stage_batch(update: StagedUpdate, batch: DataFrame) -> None:
    changes_df = update.keep(latest_changes(batch, "customer_id"))
    update.merge(
        LIVE_CUSTOMERS,
        changes_df.select("customer_id"),
        lambda existing_df: latest_changes(
            existing_df.unionByName(changes_df), "customer_id"
        ),
    )
