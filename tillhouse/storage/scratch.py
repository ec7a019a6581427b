"""Intermediate data stored in the shared checkpoint directory so it survives executor loss."""

from __future__ import annotations

import re
import tempfile
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.storage.files import Location, OwnedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Create a shared scratch directory that is removed when the application exits."""
    return _application_folder(spark, _shared_root(spark)).new_folder(prefix)


def is_scratch(path: str) -> bool:
    """Return whether the path is inside any application's scratch directory."""
    return bool(re.search("/tillhouse-[0-9a-f]{32}/", path))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in a scratch directory.

    Reading it back truncates lineage, allows column pruning, and gives the optimizer accurate
    size statistics for join planning.
    """
    return save_and_reopen(
        rows, create_scratch_folder(rows.sparkSession, "rows"), rows.sparkSession
    )


def save_and_reopen(
    rows: DataFrame, output_dir: Location, spark: SparkSession
) -> DataFrame:
    """Write a DataFrame as Parquet under `output_dir` and read it back in the given session."""
    path = (output_dir / "data").path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpoint:
    """A checkpoint for an iterative job that retains only the latest iteration's state."""

    def __init__(self) -> None:
        self._latest: OwnedFolder | None = None

    def advance(self, rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Checkpoint the next state and collect aggregate metrics in the same pass."""
        spark = rows.sparkSession
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        previous_dir, self._latest = self._latest, create_scratch_folder(spark, "step")
        checkpoint_df = save_and_reopen(rows, self._latest, spark)
        if previous_dir:
            previous_dir.remove()
        return checkpoint_df, observation.get if metrics else {}


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


@cache
def _application_folder(spark: SparkSession, root: str) -> OwnedFolder:
    app_dir = Location.of(spark, root).new_folder("tillhouse")
    app_dir.remove_on_exit()
    return app_dir
