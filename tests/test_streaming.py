"""Test that streams match batch results for any micro-batching and resume from checkpoints."""

import pytest
from pyspark.errors import StreamingQueryException

from starmart import plans, streaming
from starmart.models import NaturalStar
from starmart.models.facts import SALES_COLUMNS
from starmart.queries import refreshes
from starmart.sources import Extract, KeyedTable, Schema
from tests.awkward import TABLES
from tests.support import assert_matches_sql, write_rows


@pytest.fixture
def deliveries(spark, tmp_path):
    """Write a table as three out-of-order files, yielding a stream after the first and last."""

    def generate_streams(table):
        for part in (2, 0, 1):
            write_rows(
                tmp_path / f"{table}.parquet/{part}.parquet",
                table,
                TABLES[table][part::3],
            )
            if part:
                yield Extract(spark, str(tmp_path)).stream(table, files_per_batch=1)

    return generate_streams


def inject_failure_before_checkpoint(monkeypatch, target, method_name):
    """Fail one micro-batch after it writes its output but before it commits its checkpoint."""
    original = getattr(target, method_name)

    def write_then_fail(*args):
        monkeypatch.undo()
        original(*args)
        raise OSError("stopped")

    monkeypatch.setattr(target, method_name, write_then_fail)


@pytest.mark.parametrize("compact_every", [1, 1000])
def test_appends_each_order_line_exactly_once(
    spark, deliveries, awkward, warehouse, monkeypatch, compact_every
):
    star, live = NaturalStar(awkward), warehouse.live

    def run_stream(lines):
        query = streaming.append_sales(
            lines, awkward, star, live, compact_every=compact_every
        )
        query.awaitTermination()
        return query

    for lines in deliveries("raw_orderdetails"):
        inject_failure_before_checkpoint(monkeypatch, Schema, "log_changes")
        with pytest.raises(StreamingQueryException):
            run_stream(lines)
        query = run_stream(lines)
        assert not live["fact_sales"].isEmpty()
        spark.sql(f"DROP VIEW {live.qualified('fact_sales')}")
    assert [progress.batchId for progress in query.recentProgress] == [1, 2]
    facts = live["fact_sales"].select(*SALES_COLUMNS)
    assert_matches_sql(facts, refreshes.STREAM_FACT_SALES_SQL, awkward.folder)
    assert bool(live.partitions("fact_sales")) == (compact_every == 1)
    plans.store_sales_fact(star, warehouse.star)
    assert live["fact_sales"].dtypes == warehouse.star["fact_sales"].dtypes


def test_daily_totals_include_late_payments_without_double_counting_replays(
    deliveries, awkward_folder, warehouse, monkeypatch
):
    for payments in deliveries("raw_payments"):
        inject_failure_before_checkpoint(monkeypatch, Schema, "truncate_load")
        with pytest.raises(StreamingQueryException):
            streaming.total_daily_payments(payments, warehouse.live).awaitTermination()
        streaming.total_daily_payments(payments, warehouse.live).awaitTermination()
        assert not warehouse.live["daily_payments"].isEmpty()
    totals = warehouse.live["daily_payments"]
    assert_matches_sql(totals, refreshes.STREAM_DAILY_PAYMENTS_SQL, awkward_folder)


def test_late_and_replayed_updates_do_not_overwrite_newer_state(
    deliveries, awkward_folder, warehouse, monkeypatch
):
    live = warehouse.live
    for updates in deliveries("order_updates"):
        inject_failure_before_checkpoint(monkeypatch, KeyedTable, "merge")
        with pytest.raises(StreamingQueryException):
            streaming.track_order_state(
                updates, live, compact_every=2
            ).awaitTermination()
        streaming.track_order_state(updates, live, compact_every=2).awaitTermination()
        assert not live["order_state"].isEmpty()
    assert_matches_sql(
        live["order_state"], refreshes.STREAM_ORDER_STATE_SQL, awkward_folder
    )
