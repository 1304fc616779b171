"""Test that each built-in query with reference SQL returns the same rows as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart.analytics.figures import get_query_metrics_schema
from starmart.queries import all_queries
from tests.awkward import write_extract
from tests.support import assert_matches_sql, assert_rows_equal, data_folder

STATED_IN_SQL = {
    name: (query, sql)
    for name, query in all_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=["awkward", "sf0.001"])
def comparisons(request, spark, awkward_folder):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    data_dir = (
        awkward_folder if request.param == "awkward" else data_folder(request.param)
    )

    def compare(query, sql):
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    names = [case["name"] for case in cases if case.get("comparisons") == request.param]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, *STATED_IN_SQL[name]) for name in names}


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "dim_office",
        "etl_dim_office",
        "land_table_bulk",
        "upsert_orders",
        "bulk_load_files",
    ],
)
def test_query_that_writes_tables_is_idempotent(spark, tmp_path, name):
    query, sql = STATED_IN_SQL[name]
    data_dir = write_extract(tmp_path)
    query(spark, data_dir)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    ("rule", "failures"),
    [("equal_rowcount", 1), ("fewer_rows_than", 1), ("equality", 12)],
)
def test_comparison_checks_record_failure_count(spark, awkward_folder, rule, failures):
    all_queries()[f"check_{rule}"](spark, awkward_folder)
    assert_rows_equal(
        get_query_metrics_schema(spark, awkward_folder)[f"check_{rule}"],
        [("failures", failures)],
    )
