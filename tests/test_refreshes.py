"""Test that table updates never lose or duplicate rows, even when interrupted."""

from collections import ChainMap
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starmart import plans
from starmart.models import NaturalStar
from starmart.sources import KeyedTable, Schema, find_tables
from starmart.sources.rewrite import finish_rewrite
from tests.support import assert_rows_equal, with_failing_task, make_df, jan


def inject_overwrite_failure(monkeypatch):
    """Make the next overwrite truncate its target partitions and fail before writing new rows."""

    def truncate_and_fail(schema, table, df, column, values):
        monkeypatch.undo()
        for value in values:
            partition_path = f"{schema.version(table).folder}/{column}={value}"
            df.drop(column).limit(0).write.parquet(partition_path, mode="overwrite")
        raise OSError("stopped")

    monkeypatch.setattr(Schema, "overwrite_partitions", truncate_and_fail)


class TestSalesFact:
    OLD = {
        1: date(2023, 11, 5),
        2: jan(27),
        3: jan(28),
        4: jan(31),
        5: date(2024, 2, 1),
        6: None,
    }

    @pytest.fixture
    def extract(self, awkward):
        def make_extract(order_dates, status):
            orders = [
                (n, day, None, None, status, None, 4) for n, day in order_dates.items()
            ]
            lines = [(order_number, "P3", 1, 1.0, 1) for order_number in range(10)]
            overrides = {
                "raw_orders": make_df("raw_orders", *orders),
                "raw_orderdetails": make_df("raw_orderdetails", *lines),
            }
            return ChainMap(overrides, awkward)

        return make_extract

    @staticmethod
    def statuses(schema):
        return plans.read_sales_fact(schema).select("order_number", "order_status")

    @pytest.mark.parametrize("period", ["order_month", "order_day"])
    def test_refresh_overwrites_only_lookback_window(self, extract, warehouse, period):
        star = warehouse.star
        plans.store_sales_fact(
            NaturalStar(extract(self.OLD, "old")), star, period=period
        )
        november_files = {
            file for file in star["fact_sales"].inputFiles() if "=202311" in file
        }

        new_dates = {**self.OLD, 7: jan(2), 8: date(2024, 3, 1), 9: None}
        del new_dates[5]
        assert plans.refresh_sales_fact(extract(new_dates, "new"), star) == jan(28)
        expected = [
            (1, "old"),
            (2, "old"),
            (3, "new"),
            (4, "new"),
            (6, "old"),
            (8, "new"),
        ]
        assert_rows_equal(self.statuses(star), expected)
        assert november_files and november_files <= set(star["fact_sales"].inputFiles())

        plans.refresh_sales_fact(extract(new_dates, "new"), star)
        assert_rows_equal(self.statuses(star), expected)

    def test_interrupted_refresh_recovers_on_next_run(
        self, extract, warehouse, monkeypatch
    ):
        plans.refresh_sales_fact(extract(self.OLD, "same"), warehouse.star)
        new_extract = extract(
            {**self.OLD, 7: date(2024, 2, 20), 8: date(2024, 2, 21)}, "same"
        )
        inject_overwrite_failure(monkeypatch)
        with pytest.raises(OSError):
            plans.refresh_sales_fact(new_extract, warehouse.star)
        plans.refresh_sales_fact(new_extract, warehouse.star)
        assert_rows_equal(
            plans.read_sales_fact(warehouse.star),
            NaturalStar(new_extract).dated_sales(),
        )

    @pytest.mark.parametrize("stored", [{}, {1: jan(9), 2: None}])
    def test_refresh_falls_back_to_full_load_without_date_keys(
        self, extract, warehouse, stored
    ):
        plans.refresh_sales_fact(
            extract({50: jan(1), 51: jan(9), **stored}, "old"), warehouse.star
        )
        assert (
            plans.refresh_sales_fact(extract(self.OLD, "new"), warehouse.star) is None
        )
        assert_rows_equal(self.statuses(warehouse.star), [(n, "new") for n in self.OLD])

    def test_refresh_clears_window_with_no_source_rows(self, extract, warehouse):
        plans.refresh_sales_fact(
            extract({1: jan(20), 2: jan(21)}, "old"), warehouse.star
        )
        plans.refresh_sales_fact(extract({3: jan(1), 4: jan(2)}, "new"), warehouse.star)
        assert self.statuses(warehouse.star).isEmpty()

    def test_refresh_is_incremental_after_full_build(self, extract, warehouse):
        star = warehouse.star
        plans.build_star_elt(extract(self.OLD, "old"), warehouse)
        original_dtypes = star["fact_sales"].dtypes
        november_files = {
            file for file in star["fact_sales"].inputFiles() if "=202311" in file
        }
        assert plans.refresh_sales_fact(extract(self.OLD, "new"), star) == jan(28)
        plans.refresh_star(extract(self.OLD, "newer"), warehouse)
        assert star["fact_sales"].dtypes == original_dtypes
        assert november_files and november_files <= set(star["fact_sales"].inputFiles())
        assert_rows_equal(
            self.statuses(star),
            [(n, "newer" if 3 <= n <= 5 else "old") for n in self.OLD],
        )

    def test_full_load_supersedes_interrupted_refresh(
        self, extract, warehouse, monkeypatch
    ):
        star = warehouse.star
        plans.refresh_sales_fact(extract(self.OLD, "old"), star)
        inject_overwrite_failure(monkeypatch)
        with pytest.raises(OSError):
            plans.refresh_sales_fact(extract(self.OLD, "stopped"), star)
        plans.store_sales_fact(NaturalStar(extract(self.OLD, "fresh")), star)
        finish_rewrite(star, "fact_sales")
        # A truncated journal entry is also ignored.
        star.version("fact_sales").journal().write_text('{"rows": "/half')
        finish_rewrite(star, "fact_sales")
        assert_rows_equal(self.statuses(star), [(n, "fresh") for n in self.OLD])


class TestKeyedTable:
    CHANGE = "k bigint, v string, at int"
    STORED = [(1, "a"), (1, "b"), (2, "c"), (25, "d"), (25, "d"), (None, "e")]
    CHANGES = [(1, "x", 4), (1, None, 5), (-(2**63), "f", 5), (None, "ignored", 5)]
    MERGED = STORED[2:] + [(1, None), (-(2**63), "f")]

    @pytest.fixture
    def table(self, warehouse):
        warehouse.landing.materialize_table(
            "t", make_df("k bigint, v string", *self.STORED)
        )
        return KeyedTable(warehouse.landing, "t", "k", version=["at"])

    def test_repeated_or_empty_merge_is_noop(self, spark, table):
        for changes in (self.CHANGES, self.CHANGES, []):
            table.merge(make_df(self.CHANGE, *changes))
            assert_rows_equal(spark.table(table.schema.qualified("t")), self.MERGED)
        assert list(find_tables(spark, table.schema.name, "t%")) == [
            (table.schema.name, "t")
        ]

    @pytest.mark.parametrize("compacting", [False, True])
    @pytest.mark.parametrize("direction", [1, -1])
    def test_merges_are_order_independent(self, table, direction, compacting):
        for changes in [self.CHANGES, [(1, "late", 3), (3, "g", 3)]][::direction]:
            table.merge(make_df(self.CHANGE, *changes))
            if compacting:
                table.compact()
        assert_rows_equal(table.read(), [*self.MERGED, (3, "g")])
        assert table.schema.logged_changes("t").isEmpty() == compacting

    def test_failed_merge_can_be_retried_without_catalog_entry(self, spark, table):
        changes = make_df(self.CHANGE, *self.CHANGES)
        failing_changes = with_failing_task(changes).fillna(0, "k")
        with pytest.raises((Py4JJavaError, PySparkException), match="broken task"):
            table.merge(failing_changes)
        spark.sql(f"DROP VIEW {table.schema.qualified('t')}")
        assert_rows_equal(table.read(), self.STORED)
        table.merge(changes)
        assert_rows_equal(table.read(), self.MERGED)

    def test_full_load_supersedes_earlier_merges(self, table):
        table.merge(make_df(self.CHANGE, *self.CHANGES))
        for _ in range(2):
            table.load(make_df("k bigint, v string", (2, "fresh")))
        table.merge(make_df(self.CHANGE, (3, "g", 0)))
        assert_rows_equal(table.read(), [(2, "fresh"), (3, "g")])

    def test_sparse_merge_logs_changes_without_rewriting_base_files(self, spark, table):
        table.load(spark.range(10_000).selectExpr("id AS k", "'old' AS v"))
        base_files = set(table.read().inputFiles())
        table.merge(
            spark.range(0, 10_000, 100).selectExpr("id AS k", "'new' AS v", "1 AS at")
        )
        assert set(table.schema.stored_rows("t").inputFiles()) == base_files
        assert table.schema.logged_changes("t").count() == 100
        assert_rows_equal(
            table.read().groupBy("v").count(), [("old", 9900), ("new", 100)]
        )


def test_load_files_reports_malformed_files_and_loads_each_line_once(warehouse):
    def load(*lines):
        lines_df = make_df("payment_file_lines", *lines)
        return plans.load_files(lines_df, "n int, v string", warehouse.landing, "t")

    valid = ("a", 1, "1|x"), ("a", 2, "1|x")
    # The malformed lines are synthetic test data.
    assert_rows_equal(
        load(*valid, ("b", 1, "2|y"), ("b", 2, "?|y"), ("b", 3, "")),
        [("b", 3, 2, 2, "n")],
    )
    assert_rows_equal(
        plans.loaded_rows(warehouse.landing, "t"), [("a", 1, 1, "x"), ("a", 2, 1, "x")]
    )
    for _ in range(2):
        assert load(*valid, ("b", 1, "2|y")).isEmpty()
        assert plans.loaded_rows(warehouse.landing, "t").count() == 3
