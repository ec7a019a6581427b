"""End-to-end tests that invoke the CLI commands as a scheduler would."""

from __future__ import annotations

import pytest

from tests.compare import row_multiset
from tillhouse import cli
from tillhouse.catalog import all_queries
from tillhouse.models import forecast
from tillhouse.models.store import ModelStore
from tillhouse.storage.layout import (
    BRONZE,
    CUSTOMER_SEGMENTS,
    DAILY_SALES,
    LIVE_SESSIONS,
    SALES,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda name: spark)


def run_succeeds(command: str) -> bool:
    return cli.main(command.split()) == 0


def test_pipeline_runs_end_to_end_on_sample_data(spark, lake, tmp_path, capsys):
    exports_arg = f"--exports {tmp_path}/raw"
    lake_arg = f"--lake {lake.root.path}"
    assert run_succeeds(f"generate {exports_arg} --orders 40")
    assert run_succeeds(f"run {exports_arg} {lake_arg} --database sample_shop --strict")
    assert run_succeeds(f"reconcile {exports_arg} {lake_arg}")
    assert run_succeeds(f"report categories {lake_arg} --database sample_shop")
    assert "Electronics" in capsys.readouterr().out
    assert run_succeeds(f"train forecast {lake_arg} --cutoff 2024-06-15")
    assert ModelStore(lake, forecast.MODEL).quality()["model_error"] > 0
    assert run_succeeds(f"train clusters {lake_arg} --cutoff 2024-06-15")
    assert run_succeeds(
        f"score clusters {lake_arg} --cutoff 2024-07-01 --output {tmp_path}/scored"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/scored").count()
        == lake.read(CUSTOMER_SEGMENTS).count()
    )


def test_corrections_propagate_to_serving_tables(spark, lake, odd_shop):
    lake_arg = f"--lake {lake.root.path}"
    path_args = f"--exports {odd_shop} {lake_arg}"
    date_args = "--first-day 2024-03-25 --last-day 2024-04-01"
    assert run_succeeds(f"run {path_args} --database corrected")
    assert run_succeeds(f"backfill {path_args} {date_args} --dataset order_redelivery")
    assert run_succeeds(f"apply-changes {path_args}")
    assert run_succeeds(f"retry-parked {path_args}")
    assert run_succeeds(f"compact {lake_arg}")
    assert run_succeeds(f"serve {lake_arg} --database corrected")
    serving_df = spark.table("corrected.daily_sales").drop("month_key")
    assert row_multiset(serving_df) == row_multiset(lake.read(DAILY_SALES))

    buyer_count = spark.table("corrected.customer_segments").count()
    assert run_succeeds(f"erase {path_args} --database corrected")
    assert spark.table("corrected.customer_segments").count() < buyer_count


def test_stage_runs_in_isolation_and_strict_mode_fails_on_rule_violation(
    lake, odd_shop, caplog
):
    command = f"run --exports {odd_shop} --lake {lake.root.path} --stage bronze"
    assert not run_succeeds(f"{command} --strict")
    assert "run stopped: customers.customer_name contains null values" in caplog.text
    assert run_succeeds(command)
    assert lake.exists(BRONZE["orders"]) and not lake.exists(SALES)


def test_stream_processes_all_inbox_files(lake, clean_exports, tmp_path):
    clean_exports.read("events").write.parquet(str(tmp_path / "inbox"))
    path_args = f"--inbox {tmp_path}/inbox --exports {clean_exports.folder} --lake {lake.root.path}"
    assert run_succeeds(f"stream events {path_args}")
    assert lake.read(LIVE_SESSIONS).count() == 2


def test_queries_are_listed_and_run_by_name(spark, clean_exports, tmp_path, capsys):
    assert run_succeeds("queries")
    assert "top_products" in capsys.readouterr().out
    assert run_succeeds(
        f"query top_products --exports {clean_exports.folder} --output {tmp_path}/top"
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3


def test_jobs_doc_lists_every_query(pytestconfig):
    jobs_doc = (pytestconfig.rootpath / "JOBS.md").read_text(encoding="utf-8")
    assert [name for name in all_queries() if f"`{name}`" not in jobs_doc] == []
