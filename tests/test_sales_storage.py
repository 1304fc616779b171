"""Test sales fact writes for shuffle volume, file count and identical rows across strategies."""

from collections import ChainMap

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from starmart import plans
from starmart.models import NaturalStar
from starmart.models.facts import with_period
from tests.support import (
    assert_rows_equal,
    with_failing_task,
    get_final_plan,
    make_df,
    get_shuffle_row_counts,
)

NUM_ORDER_LINES = 400_000


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr("starmart.sources.warehouse.input_megabytes", lambda df: 100)


def test_large_write_shuffles_each_input_once_and_limits_file_count(
    spark, awkward, warehouse, configure, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "100k",
            "spark.sql.shuffle.partitions": str(3 * cores),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    lines = spark.range(NUM_ORDER_LINES).selectExpr(
        "id div 5 AS order_number",
        "string(id % 7) AS product_code",
        "id % 9 AS quantity_ordered",
        "id / 100 AS price_each",
        "id % 5 AS order_line_number",
    )
    orders = spark.range(NUM_ORDER_LINES // 5).selectExpr(
        "id AS order_number",
        "DATE '2024-01-01' + int(id % 50) AS order_date",
        "order_date + 1 AS shipped_date",
        "'Shipped' AS status",
        "id + 1000000 AS customer_number",
    )
    shuffle_row_counts = []
    original_write = DataFrameWriter.parquet

    def record_shuffles_and_write(writer, path, **options):
        if options.get("partitionBy"):
            shuffle_row_counts.extend(get_shuffle_row_counts(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
    raw_tables = ChainMap({"raw_orderdetails": lines, "raw_orders": orders}, awkward)
    plans.store_sales_fact(NaturalStar(raw_tables), warehouse.star)
    fact_sales = warehouse.star["fact_sales"]
    assert shuffle_row_counts == [NUM_ORDER_LINES, NUM_ORDER_LINES // 5]
    assert fact_sales.count() == NUM_ORDER_LINES
    assert warehouse.star.partitions("fact_sales") == [202401, 202402]
    assert len(fact_sales.inputFiles()) <= 2 * cores


@pytest.mark.usefixtures("as_if_large")
def test_write_without_shuffle_is_complete_and_atomic(spark, awkward, warehouse):
    star = NaturalStar(awkward)
    target = warehouse.star
    expected = with_period(star.dated_sales())
    plans.store_sales_fact(star, target)
    with pytest.raises((Py4JJavaError, PySparkException), match="broken task"):
        target.materialize_table(
            "fact_sales", with_failing_task(expected), "order_month", partition_count=3
        )
    assert_rows_equal(target["fact_sales"], expected)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_products_broadcast_join_runs_after_orders_join(awkward, configure):
    sales = NaturalStar(awkward).dated_sales()
    last_join = next(
        node for node in get_final_plan(sales).splitlines() if "Join" in node
    )
    assert "BroadcastHashJoin [product_code" in last_join
    broadcast_join_rows = sales.collect()
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_rows_equal(broadcast_join_rows, NaturalStar(awkward).dated_sales())


def test_compression_defaults_to_zstd_unless_session_sets_codec(warehouse, configure):
    warehouse.star.materialize_table("unset", make_df("v int", 1))
    configure({"spark.sql.parquet.compression.codec": "snappy"})
    warehouse.star.materialize_table("chosen", make_df("v int", 1))
    for table, codec in (("unset", "zstd"), ("chosen", "snappy")):
        assert {file.split(".")[-2] for file in warehouse.star[table].inputFiles()} == {
            codec
        }
