"""Test that data per task stays bounded as the input grows, regardless of core count."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F
from tests.shops import write_exports
from tillhouse.plans import bronze
from tillhouse.session import apply_tuning_defaults
from tillhouse.sources.exports import Exports


@pytest.fixture
def many_files(spark, tmp_path):
    """Create an events export with eight files per core. Spark assumes a 4 MB open cost per file."""
    write_exports(tmp_path, events=[(1, 1, "2024-03-01 10:00:00", "view", 1)])
    events_dir = tmp_path / "exports" / "events"
    events_dir.mkdir(parents=True)
    for number in range(8 * spark.sparkContext.defaultParallelism):
        shutil.copy(tmp_path / "raw_events.parquet", events_dir / f"{number}.parquet")
    return events_dir


def views(event_ids) -> list[tuple]:
    return [
        (event_id, 1, "2024-03-01 10:00:00", "view", event_id % 2 or None)
        for event_id in event_ids
    ]


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_export_scan_partition_size_is_bounded(spark, many_files):
    events_df = Exports(spark.newSession(), str(many_files.parent)).read("events")
    assert events_df.rdd.getNumPartitions() == len(events_df.inputFiles()) / 4


def test_shuffle_partitions_scale_with_export_size_and_never_decrease(
    spark, many_files, monkeypatch
):
    total_bytes = sum(file.stat().st_size for file in many_files.iterdir())
    monkeypatch.setattr(
        "tillhouse.session.EXPORT_BYTES_PER_PARTITION", total_bytes // 8
    )
    for configured, expected in [(2, 8), (11, 11)]:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", configured)
        events_df = bronze.valid_events(
            Exports(session, str(many_files.parent)).read("events")
        )
        plan = events_df._jdf.queryExecution().executedPlan().toString()
        assert f", {expected}), ENSURE_REQUIREMENTS" in plan


def test_high_cardinality_aggregation_uses_multiple_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    apply_tuning_defaults(session)
    # Generate about 50 MB of incompressible data.
    values_df = session.range(700_000).selectExpr(
        "unhex(sha2(string(id), 512)) AS value"
    )
    assert values_df.groupBy("value").count().rdd.getNumPartitions() > 1
