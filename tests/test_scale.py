"""Test physical plan properties that determine whether jobs scale to large, skewed input."""

import re
from collections import ChainMap

import pytest
from pyspark.sql import functions as F

from starmart import operators, quality
from starmart.analytics.base import get_orders_with_totals
from starmart.models import NaturalStar
from starmart.operators import HotKeys, ordering
from starmart.plans.quarantine import line_outcomes
from starmart.queries import audits, checks, reports, reshaping
from starmart.sources import Extract
from tests.support import (
    assert_rows_equal,
    data_folder,
    get_final_plan,
    make_df,
    get_shuffle_row_counts,
)

NUM_ROWS = 60_000


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Make both the library and Spark treat the test tables as large."""
    monkeypatch.setattr(ordering, "input_megabytes", lambda df: 1_000_000)
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.fixture
def skewed(spark):
    """An extract in which one order, one product and one customer each hold a third of the rows."""
    lines = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 1, id) AS order_number",
        "if(id % 3 = 1, 'hot', string(id)) AS product_code",
        "id AS quantity_ordered",
        "sqrt(id) AS price_each",
        "id AS order_line_number",
    )
    orders = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id AS order_number",
        "DATE '2024-01-01' + int(id % 300) AS order_date",
        "order_date + 1 AS shipped_date",
        "'Shipped' AS status",
        "if(id % 3 = 0, 1, id) AS customer_number",
    )
    base_extract = Extract(spark, data_folder("sf0.001"))
    return ChainMap({"raw_orderdetails": lines, "raw_orders": orders}, base_extract)


def get_skew_join_keys(df):
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", get_final_plan(df)))


def max_partition_fraction(df, partition_expr):
    partition_counts = df.select(partition_expr.alias("part")).groupBy("part").count()
    return partition_counts.agg(F.max("count") / F.sum("count")).first()[0]


class TestSaltedJoins:
    """Salted joins handle skewed keys with adaptive query execution (AQE) disabled."""

    @pytest.fixture(autouse=True)
    def unaided(self, configure):
        configure(
            {
                "spark.sql.shuffle.partitions": "64",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.enabled": "false",
            }
        )

    def test_salts_hot_product_and_customer_keys_above_2000_partitions(
        self, skewed, configure
    ):
        lookups = NaturalStar(skewed).sales_lookups()
        configure({"spark.sql.shuffle.partitions": "2001"})
        lines = lookups.costed_lines(skewed["raw_orderdetails"])
        for joined_df in (lines, lookups.keyed_orders(skewed["raw_orders"])):
            task_ids = joined_df.select(
                F.spark_partition_id().alias("task")
            ).toPandas()["task"]
            assert task_ids.value_counts(normalize=True).max() < 0.01

    def test_salted_facts_are_evenly_partitioned_and_match_unsalted(
        self, skewed, monkeypatch
    ):
        payments = skewed["raw_orders"].selectExpr(
            "200001 + if(customer_number = 1, 0, customer_number % 100) AS customer_number",
            "'CASH' AS check_number",
            "order_date AS payment_date",
            "double(order_number) AS amount",
        )
        raw = skewed.new_child({"raw_payments": payments})
        facts = {
            table: NaturalStar(raw)[table] for table in ("fact_sales", "fact_payments")
        }
        monkeypatch.setattr(HotKeys, "between", lambda *args: False)
        for table, salted_df in facts.items():
            unsalted_df = NaturalStar(raw)[table]
            partition_id = F.spark_partition_id()
            assert (
                max_partition_fraction(salted_df, partition_id) < 0.1
                and max_partition_fraction(unsalted_df, partition_id) > 0.25
            )
            assert_rows_equal(salted_df, unsalted_df)

    def test_salts_all_hot_keys_on_both_sides(self, spark):
        dim_df = spark.range(NUM_ROWS).selectExpr("id % 12 AS k", "id AS v")
        df = spark.range(-NUM_ROWS, 30).selectExpr(
            "if(id < -30000, NULL, greatest(id, -1)) k", "id"
        )
        hot_keys = HotKeys.between(df.select("k"), dim_df.select("k"))
        assert sum(num_salts > 1 for num_salts in hot_keys.right_parts.values()) == 12
        salted_df = operators.lookup(df, dim_df, "k", "v", hot_keys=hot_keys)
        assert_rows_equal(salted_df, operators.lookup(df, dim_df, "k", "v"))
        assert max_partition_fraction(salted_df, F.spark_partition_id()) < 0.1


@pytest.mark.usefixtures("as_if_large")
class TestHotKeys:
    def test_skew_join_applies_when_one_side_is_aggregated(self, skewed):
        skewed_columns = {"order_number", "product_code", "customer_number"}
        assert skewed_columns <= get_skew_join_keys(line_outcomes(skewed))
        lines = skewed["raw_orderdetails"]
        orders = skewed["raw_orders"]
        assert get_skew_join_keys(
            quality.relationships(lines, "order_number", orders, "order_number")
        )
        skewed_orders = orders.selectExpr(
            "customer_number AS order_number", "order_number AS row"
        )
        assert get_skew_join_keys(
            get_orders_with_totals(skewed.new_child({"raw_orders": skewed_orders}))
        )

    def test_assign_keys_distributes_duplicate_rows_across_tasks(self, skewed):
        keyed_df = operators.assign_keys(
            skewed["raw_orderdetails"].select("order_number"), "key"
        )
        assert max_partition_fraction(keyed_df, F.input_file_name()) < 0.1
        key_stats = keyed_df.agg(F.min("key"), F.max("key"), F.count_distinct("key"))
        assert key_stats.first() == (1, NUM_ROWS, NUM_ROWS)

    def test_with_previous_distributes_hot_key_duplicates_across_tasks(self, skewed):
        lines = skewed["raw_orderdetails"].select("order_number", F.lit(1).alias("v"))
        lagged_df = operators.with_previous(
            lines, "v", "v", partition_by="order_number"
        )
        lagged_df = lagged_df.where("previous IS NOT NULL")
        assert lagged_df.count() == NUM_ROWS // 3
        assert max_partition_fraction(lagged_df, F.spark_partition_id()) < 0.2
        assert "SinglePartition" not in get_final_plan(lagged_df)

    def test_sequence_check_uses_one_full_shuffle(self, spark):
        numbers = spark.range(NUM_ROWS, numPartitions=16).where("id % 1000 != 500")
        full_count, extra_count = get_shuffle_row_counts(
            quality.sequential_values(numbers, "id")
        )
        assert full_count == NUM_ROWS - 60 and extra_count <= 60 + 2 * 32

    @pytest.mark.parametrize(
        "query", [reports.sales_by_year_product_line, audits.reconcile_star_flavours]
    )
    def test_reports_scan_and_shuffle_order_lines_once(self, spark, query):
        folder = data_folder("sf0.01")
        report = query(spark, folder)
        num_lines = Extract(spark, folder)["raw_orderdetails"].count()
        assert (
            sum(
                num_rows > 0.9 * num_lines
                for num_rows in get_shuffle_row_counts(report)
            )
            == 1
        )
        assert get_final_plan(report).count("raw_orderdetails.parquet") == 1
        assert all("/raw_" in file for file in report.inputFiles())


@pytest.mark.parametrize(
    "query", [reshaping.deduplicate_latest, reports.best_products_by_month]
)
def test_window_group_limit_is_applied_before_shuffle(spark, query):
    plan = get_final_plan(query(spark, data_folder("sf0.001")))
    assert re.search("WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        reports.sales_by_year_product_line,
        reports.daily_sales_trend,
        reports.receivables_ageing,
        reports.team_sales_rollup,
        reshaping.filter_by_single_value,
        checks.check_exclusive_ranges,
    ],
)
def test_plan_avoids_cross_joins_python_udfs_and_long_text_columns(spark, query):
    plan = get_final_plan(query(spark, data_folder("sf0.001")))
    assert not re.search("Cartesian|NestedLoop|Python|comments|_description", plan)


def test_row_checks_are_pushed_down_to_scan(spark):
    plan = get_final_plan(checks.check_not_null(spark, data_folder("sf0.001")))
    assert "PushedFilters: [IsNull(product_code)]" in plan


def test_rows_with_keys_pushes_key_range_down_to_scan(spark):
    lines = Extract(spark, data_folder("sf0.001"))["raw_orderdetails"]
    orders = make_df("order_number bigint", 7, 5_001_190, 5_001_195)
    plan = get_final_plan(operators.rows_with_keys(lines, orders, "order_number"))
    assert "GreaterThanOrEqual(order_number,5001190)" in plan


def test_equality_check_uses_one_shuffle(awkward):
    plan = get_final_plan(
        quality.equality(awkward["raw_orders"], awkward["prior_orders"])
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 1)
