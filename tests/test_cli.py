import pytest

from starmart.cli import main
from starmart.queries import natural_star, refreshes
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture
def run(awkward_folder, warehouse):
    def run_cli(*args, source=awkward_folder):
        warehouse_args = "--warehouse", warehouse.location, "--name", warehouse.name
        return main([*args, *warehouse_args, *(("--source", source) if source else ())])

    return run_cli


def test_warehouse_jobs_end_to_end(run, warehouse, awkward_folder):
    assert run("build", "elt", "--retry-delay", "0") == 0
    sales_df = warehouse.star["fact_sales"].drop("order_date", "order_month")
    assert_matches_sql(sales_df, natural_star.FACT_SALES_SQL, awkward_folder)
    assert run("check", source=None) == 1
    assert warehouse.audit["star_checks"].count() == 6

    assert run("stream", "sales") == 0
    assert_rows_equal(warehouse.live["fact_sales"], warehouse.star["fact_sales"])
    assert run("merge-orders") == 0
    assert_matches_sql(
        warehouse.landing["raw_orders"], refreshes.UPSERT_ORDERS_SQL, awkward_folder
    )
    assert run("compact-orders", source=None) == 0
    assert_matches_sql(
        warehouse.landing["raw_orders"], refreshes.UPSERT_ORDERS_SQL, awkward_folder
    )
    for job in ("refresh-sales", "refresh"):
        assert run(job) == 0
        assert_rows_equal(warehouse.star["fact_sales"], warehouse.live["fact_sales"])


def test_warn_only_suite_succeeds_and_stores_failures(run, warehouse, tmp_path):
    suite_path = tmp_path / "checks.toml"
    suite_path.write_text("""
        [[check]]
        name = "office_has_code"
        table = "raw_offices"
        rule = "not_null"
        column = "office_code"
        severity = "warn"
        """)
    assert run("check", "--checks", str(suite_path), "--store-failures") == 0
    assert_rows_equal(
        warehouse.audit["source_checks_office_has_code"].select("office_code"),
        [(None,)],
    )


def test_aborted_file_load_returns_nonzero_exit_code(run, warehouse, tmp_path):
    (tmp_path / "a.txt").write_text("1|CK|2024-01-02|7\n")
    assert run("load-payments", source=str(tmp_path)) == 0
    # The malformed line is synthetic test data.
    (tmp_path / "b.txt").write_text("one|CK|2024-01-02|7\n")
    assert run("load-payments", source=str(tmp_path)) == 1
    assert warehouse.landing["file_payments"].count() == 1


def test_load_csv_accepts_type_overrides(run, warehouse, tmp_path):
    (tmp_path / "codes.csv").write_text("code\n007\n")
    assert run("load-csv", "codes", "--types", "code=string", source=str(tmp_path)) == 0
    assert_rows_equal(warehouse.landing["codes"], [("007",)])


def test_load_csv_single_line_mode_splits_file_across_tasks(
    run, warehouse, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    (tmp_path / "numbers.csv").write_text(
        "n\n" + "".join(f"{n}\n" for n in range(2000))
    )
    assert run("load-csv", "numbers", "--single-line", source=str(tmp_path)) == 0
    assert_rows_equal(warehouse.landing["numbers"], [(n,) for n in range(2000)])
    assert len(warehouse.landing["numbers"].inputFiles()) > 4


def test_query_writes_parquet_to_output_path(spark, awkward_folder, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "check_unique",
                "--source",
                awkward_folder,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(output_path), [("", 2), ("2", 2), ("CASH", 2)])
