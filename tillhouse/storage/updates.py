"""Write-audit-publish: crash-safe table updates with no data loss or duplication.

A job first writes its final output files to a staging directory and validates them there, while
the existing tables remain readable. It then commits by writing a manifest of the changes. No table
is modified before the manifest exists; once it does, publishing is idempotent and can be retried
by this job or the next one. Publishing copies no rows: it clears the data being overwritten and
moves the staged files into place.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.columns import conform
from tillhouse.session import run_concurrently
from tillhouse.storage.files import Location
from tillhouse.storage.lake import Lake, WriteMetrics
from tillhouse.storage.layout import TABLES
from tillhouse.storage.scratch import save_and_reopen
from tillhouse.storage.table import TOMBSTONE_COLUMN, Table

log = logging.getLogger(__name__)

_STAGING_DIR = "_staging"
_COMMIT_MANIFEST_FILE = "decided.json"
_EMPTIED_MARKER = "emptied"
_PUBLISHED_MARKER = "published"

# Name of the struct column that holds a rejected row's quarantine record. Null for valid rows.
SET_ASIDE_DIR = "set_aside"


class StagedUpdate:
    """A job's staged changes, which are not visible to lake reads until published."""

    def __init__(self, lake: Lake, staging_dir: Location) -> None:
        self.lake = lake
        self._staging = staging_dir
        self._staged = Lake(lake.spark, staging_dir.path)
        self._plan: dict = {"replace": {}, "append": [], "markers": {}}

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate DataFrame for the duration of the update."""
        return save_and_reopen(df, self._staging.new_folder("rows"), self.lake.spark)

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Stage an overwrite of a table or the given partitions, and return the staged rows."""
        if partitions is not None and not partitions:
            return df.limit(0)
        self.write(table, df)
        self.publish_as_replacement(table, partitions)
        return self.staged(table)

    def merge(
        self,
        table: Table,
        keys_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Stage a merge that replaces rows matching the distinct `keys_df` with `merge_fn(matched)`.

        Tables with `revised_by` append a revision for just those keys. Others are fully rewritten.
        """
        existing_df = self.lake.read(table)
        merged_df = merge_fn(
            existing_df.join(keys_df, keys_df.columns, "left_semi")
        ).select(*table.columns)
        if not table.revised_by:
            self.replace(
                table,
                existing_df.join(keys_df, keys_df.columns, "left_anti").unionByName(
                    merged_df
                ),
            )
            return
        next_revision = max(map(int, self.lake.partitions(table)), default=0) + 1
        revision_df = keys_df.join(
            merged_df.withColumn(TOMBSTONE_COLUMN, F.lit(False)),
            table.revised_by,
            "left",
        )
        self.append(
            table,
            revision_df.withColumns(
                {
                    "revision": F.lit(next_revision),
                    TOMBSTONE_COLUMN: F.isnull(TOMBSTONE_COLUMN),
                }
            ),
        )

    def append(self, table: Table, df: DataFrame) -> WriteMetrics:
        """Stage rows to append to a table."""
        metrics = self.write(table, df)
        self.publish_as_addition(table)
        return metrics

    def write(self, table: Table, df: DataFrame) -> WriteMetrics:
        """Write files to staging. The caller must then register them as an append or overwrite."""
        return self._staged.append(table, df)

    def sort_out(self, table: Table, df: DataFrame) -> tuple[WriteMetrics, DataFrame]:
        """Stage valid rows (null `SET_ASIDE_DIR`) and extract rejected records in the same pass."""
        split_dir = self._staging.new_folder("rows")
        observation = Observation()
        rejected_type = df.schema[SET_ASIDE_DIR].dataType.simpleString()
        schema = table.stored_columns | {
            SET_ASIDE_DIR: rejected_type,
            "kept": "boolean",
        }
        df = df.withColumn("kept", F.isnull(SET_ASIDE_DIR))
        partition_cols = ["kept"]
        if table.partitioning:
            partition_cols.append(table.partitioning.column)
            partition_expr = F.when(
                F.col("kept"), F.expr(table.partitioning.expression)
            )
            df = conform(
                df.withColumn(partition_cols[-1], partition_expr), schema
            ).hint("rebalance", *partition_cols)
        df = conform(df, schema).observe(observation, F.count_if("kept").alias("rows"))
        df.write.parquet(split_dir.path, "append", partition_cols)

        (split_dir / "kept=true").move_into(self._staged.location(table))
        (split_dir / "kept=false").move_into(split_dir / "rest")
        rejected = self.lake.spark.read.schema(f"{SET_ASIDE_DIR} {rejected_type}")
        rejected = rejected.option("recursiveFileLookup", True).parquet(
            (split_dir / "rest").path
        )
        log.info("%s: wrote %d rows", table.folder, observation.get["rows"])
        return WriteMetrics(
            observation.get["rows"], self._arriving(table)
        ), rejected.select(f"{SET_ASIDE_DIR}.*")

    def publish_as_replacement(
        self, table: Table, partitions: Collection[str] | None
    ) -> None:
        """Register an overwrite of the staged and given partitions, or the whole table if None."""
        overwrite_partitions = None if partitions is None else list(partitions)
        self._plan["replace"][table.folder] = overwrite_partitions, self._arriving(
            table
        )

    def publish_as_addition(self, table: Table) -> None:
        self._plan["append"].append(table.folder)

    def staged(self, table: Table) -> DataFrame:
        """Read a table's staged rows from the files that will be published."""
        return self._staged.read(table)

    def mark(self, name: str, text: str) -> None:
        """Register a marker file to be written to the lake when the tables are published."""
        self._plan["markers"][name] = text

    def _arriving(self, table: Table) -> list[str]:
        return self._staged.partitions(table) if table.partitioning else []

    def _decide(self) -> None:
        temp_manifest = self._staging / "draft.json"
        temp_manifest.write_text(json.dumps(self._plan))
        temp_manifest.move_to(self._staging / _COMMIT_MANIFEST_FILE)


@contextmanager
def staged_update(lake: Lake, wait_seconds: float = 0) -> Iterator[StagedUpdate]:
    """Publish all staged changes on exit, or discard them if the block raises."""
    with writing(lake, wait_seconds):
        staging_dir = (lake.root / _STAGING_DIR).new_folder("update")
        update = StagedUpdate(lake, staging_dir)
        try:
            yield update
            lake.confirm_lock()
        except BaseException:
            staging_dir.remove()
            raise
        update._decide()
        _publish_staged_changes(lake, staging_dir)
        staging_dir.remove()


@contextmanager
def writing(lake: Lake, wait_seconds: float = 0) -> Iterator[None]:
    """Acquire the lake's lock and finish publishing any interrupted commits before yielding."""
    with lake.locked(wait_seconds):
        for staging_dir in list_orphaned_staging_dirs(lake):
            if (staging_dir / _COMMIT_MANIFEST_FILE).exists() and not (
                staging_dir / _PUBLISHED_MARKER
            ).exists():
                _publish_staged_changes(lake, staging_dir)
                log.warning(
                    "finished an interrupted update; %s is no longer needed",
                    staging_dir.path,
                )
        yield


def list_orphaned_staging_dirs(lake: Lake) -> list[Location]:
    """List staging directories of interrupted jobs, retained for manual inspection and cleanup."""
    return [
        lake.root / _STAGING_DIR / name for name in (lake.root / _STAGING_DIR).names()
    ]


def _publish_staged_changes(lake: Lake, staging_dir: Location) -> None:
    manifest = json.loads((staging_dir / _COMMIT_MANIFEST_FILE).read_text())
    for name in manifest["append"]:
        (staging_dir / name).move_into(lake.root / name)
    if not (staging_dir / _EMPTIED_MARKER).exists():
        cleanup_tasks = (
            partial(lake.make_room, TABLES[name], *partition_args)
            for name, partition_args in manifest["replace"].items()
        )
        run_concurrently(lake.spark, cleanup_tasks)
        (staging_dir / _EMPTIED_MARKER).write_text("")
    for name in manifest["replace"]:
        (staging_dir / name).move_into(lake.root / name)
    for name, text in manifest["markers"].items():
        (lake.root / name).write_text(text)
    (staging_dir / _PUBLISHED_MARKER).write_text("")
