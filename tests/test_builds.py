import gzip
from collections import ChainMap, Counter

import pytest
from pyspark.sql import functions as F

from starmart import plans, quality
from starmart.models import STAR_TABLES, GeneratedStar, NaturalStar
from starmart.models.facts import with_period
from starmart.scratch import scratch_folder
from starmart.sources import Schema
from tests.support import assert_rows_equal, get_final_plan, jan


def inject_write_failures(monkeypatch, method_name, failing_table, times):
    """Fail the first `times` writes to a table and return a counter of write attempts per table."""
    attempts = Counter()
    original_write = getattr(Schema, method_name)

    def flaky_write(schema, name, *args):
        attempts[name] += 1
        if name == failing_table and attempts[name] <= times:
            raise OSError("storage is away")
        original_write(schema, name, *args)

    monkeypatch.setattr(Schema, method_name, flaky_write)
    return attempts


def test_failed_elt_stage_retries_once_blocks_downstream_and_recovers_on_rerun(
    awkward, warehouse, monkeypatch
):
    attempts = inject_write_failures(
        monkeypatch, "materialize_table", "dim_employee", times=3
    )
    with pytest.raises(OSError):
        plans.build_star_elt(awkward, warehouse)
    assert attempts["dim_employee"] == 2
    assert attempts["dim_product"] == 1
    assert not {"dim_customer", "fact_sales", "fact_payments"} & attempts.keys()

    plans.build_star_elt(awkward, warehouse)
    star = NaturalStar(awkward)
    expected = ChainMap({"fact_sales": with_period(star.dated_sales())}, star)
    for table in ("stg_date_range", *STAR_TABLES):
        assert_rows_equal(warehouse.star[table], expected[table])


def test_models_do_not_run_until_all_raw_tables_are_loaded(
    awkward, warehouse, monkeypatch
):
    attempts = inject_write_failures(
        monkeypatch, "materialize_table", "raw_payments", times=2
    )
    with pytest.raises(OSError):
        plans.build_star_elt(awkward, warehouse)
    assert not set(STAR_TABLES) & attempts.keys()


def test_etl_load_retries_twice_and_rerun_preserves_referential_integrity(
    awkward, warehouse, monkeypatch
):
    star = warehouse.generated_star
    attempts = inject_write_failures(
        monkeypatch, "truncate_load", "dim_customer", times=3
    )
    with pytest.raises(OSError):
        plans.build_star_etl(awkward, star)
    assert attempts["dim_customer"] == 3 and "fact_sales" not in attempts

    plans.build_star_etl(awkward, star)
    assert_rows_equal(star["fact_sales"], GeneratedStar(awkward)["fact_sales"])
    for dimension in ("product", "customer", "employee", "office"):
        key = f"{dimension}_key"
        assert quality.relationships(
            star["fact_sales"], key, star[f"dim_{dimension}"], key
        ).isEmpty()


def test_etl_load_preserves_existing_table_schema(awkward, warehouse):
    columns_ddl = GeneratedStar(awkward)["dim_office"].schema.toNullable().toDDL()
    warehouse.generated_star.create_table("dim_office", f"remark string, {columns_ddl}")
    plans.build_star_etl(awkward, warehouse.generated_star, ["dim_office"])
    stored_df = warehouse.generated_star["dim_office"]
    assert stored_df.columns[:2] == ["remark", "office_key"]
    assert_rows_equal(
        stored_df.select("remark", "office_key"), [(None, key) for key in range(1, 7)]
    )


def test_only_generated_star_accepts_single_day_date_range(awkward):
    single_day_df = awkward["raw_orders"].withColumn("order_date", F.lit(jan(1)))
    raw = ChainMap({"raw_orders": single_day_df}, awkward)
    assert GeneratedStar(raw)["dim_date"].count() == 1
    with pytest.raises(ValueError, match="is empty"):
        NaturalStar(raw)["fact_sales"]
    with pytest.raises(ValueError, match="is empty"):
        GeneratedStar({"raw_orders": single_day_df.limit(0)})["dim_date"]


def test_build_cleans_up_intermediate_tables(spark, awkward, warehouse):
    target = warehouse.generated_star
    count_before = scratch_folder(spark).count("*")
    plans.build_star_etl(awkward, target)
    assert scratch_folder(spark).count("*") == count_before


def test_quarantine_stores_full_rows_and_is_idempotent(awkward, warehouse):
    for _ in range(2):
        plans.quarantine_dropped_rows(awkward, warehouse.audit)
    assert_rows_equal(
        warehouse.audit["dropped_order_lines"].where("outcome = 'no_date'"),
        [(103, "P1", 5, 9.99, 1, "no_date"), (107, "P1", 5, 9.99, 1, "no_date")],
    )
    assert warehouse.audit["dropped_payments"].count() == 5


def test_daily_partitions_preserve_rows_and_enable_partition_pruning(
    awkward, warehouse
):
    plans.build_star_elt(awkward, warehouse, daily_partitions=True)
    stored_df = warehouse.star["fact_sales"]
    expected_df = NaturalStar(awkward)["fact_sales"]
    assert_rows_equal(stored_df.select(*expected_df.columns), expected_df)
    query_plan = get_final_plan(stored_df.where("order_day = 20240102"))
    assert "PartitionFilters: [isnotnull(order_day" in query_plan
