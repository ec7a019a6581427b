"""Check that every query handles empty exports and matches its DuckDB reference SQL."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

import tillhouse
from tests.compare import assert_matches_sql
from tests.shops import write_exports
from tillhouse.catalog import all_queries
from tillhouse.crosscheck import crosscheck_sql
from tillhouse.quality.checks import QualityError

QUERIES = all_queries()
STATEMENTS = {
    path.stem: crosscheck_sql(f"{path.parent.name}/{path.stem}")
    for path in sorted(Path(tillhouse.__file__).parent.glob("*/*.sql"))
    if path.stem not in ("shared_definitions", "changed_exports")
}


def run_selected_queries(request, spark, exports_dir: str) -> dict[str, Future]:
    """Run the query for each selected test that uses the requesting fixture.

    Queries run four at a time because they spend most of their time waiting.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(QUERIES[name], spark, exports_dir) for name in query_names
        }


@pytest.fixture(scope="module")
def shared_tables(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def of_shared_tables(request, spark, shared_tables):
    return run_selected_queries(request, spark, shared_tables)


@pytest.fixture(scope="module")
def of_odd_rows(request, scattered_spark, odd_shop):
    return run_selected_queries(request, scattered_spark, odd_shop)


@pytest.fixture(scope="module")
def of_nothing(request, spark, tmp_path_factory):
    return run_selected_queries(
        request, spark, write_exports(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_duckdb_on_dirty_data_with_shuffle_joins(of_odd_rows, odd_shop, name):
    assert_matches_sql(of_odd_rows[name].result(), STATEMENTS[name], odd_shop)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_duckdb_on_shared_tables(of_shared_tables, shared_tables, name):
    assert_matches_sql(of_shared_tables[name].result(), STATEMENTS[name], shared_tables)


@pytest.mark.parametrize("name", QUERIES)
def test_succeeds_or_raises_quality_error_on_empty_exports(of_nothing, name):
    try:
        of_nothing[name].result().collect()
    except QualityError as error:
        assert str(error).endswith(" is empty")
