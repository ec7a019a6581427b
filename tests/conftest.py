from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import shops
from tillhouse.sources.exports import Exports
from tillhouse.storage.lake import Lake

# Mimic large datasets by disabling automatic broadcast joins and shuffle partition coalescing.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session with task retries and a DST time zone, which must not affect results."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def scattered(configure):
    configure(FORCE_SHUFFLE_CONF)


@pytest.fixture(scope="session")
def scattered_spark(spark) -> SparkSession:
    session = spark.newSession()
    for key, value in FORCE_SHUFFLE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return shops.write_exports(
        tmp_path_factory.mktemp("odd_shop"), **shops.generate_dirty_datasets(seed=7)
    )


@pytest.fixture(scope="session")
def odd_exports(spark, odd_shop) -> Exports:
    return Exports(spark, odd_shop)


@pytest.fixture(scope="session")
def clean_exports(spark, tmp_path_factory) -> Exports:
    return Exports(
        spark,
        shops.write_exports(tmp_path_factory.mktemp("clean"), **shops.CLEAN_DATASETS),
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def raw(spark):
    """Return a factory that builds a DataFrame from tuples using an export's schema."""
    return lambda dataset, *rows: shops.create_export_df(spark, dataset, rows)
