"""Incremental loads that update stored tables without a full rebuild."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.models import NaturalStar, Star
from starmart.models.facts import DEFAULT_PERIOD, SALES_PERIODS, with_period
from starmart.operators import require_keys, rows_with_keys
from starmart.parallel import run_in_parallel
from starmart.scratch import releasing_pins
from starmart.sources import KeyedTable, Schema, Tables
from starmart.sources.rewrite import finish_rewrite, rewrite_partitions
from starmart.sources.schemas import CHANGE_ORDER_ASC

LOOKBACK_DAYS = 3


def store_sales_fact(
    star: Star, target: Schema, table: str = "fact_sales", period: str | None = None
) -> None:
    """Write the full sales fact, including the source ``order_date``, partitioned by ``period``.

    ``period`` is ``"order_month"`` or ``"order_day"``. It defaults to the existing partition column,
    or to monthly for a new table. Partitions are counted first, which can avoid a shuffle on write.
    """
    period = period or _get_stored_partition_column(target, table) or DEFAULT_PERIOD
    periods_df = with_period(star.raw["raw_orders"], period).select(period).distinct()
    with releasing_pins():
        sales_df, period_count = run_in_parallel(
            target.spark, star.dated_sales, periods_df.count
        )
        target.materialize_table(
            table, with_period(sales_df, period), period, None, period_count
        )


def refresh_sales_fact(
    raw: Tables,
    target: Schema,
    table: str = "fact_sales",
    lookback_days: int = LOOKBACK_DAYS,
    dimensions: Tables | None = None,
) -> date | None:
    """Incrementally refresh the sales fact from a newer extract and return the cutoff date.

    The cutoff is ``lookback_days`` before the latest stored order date that has a date key. Only
    rows dated on or after it are recomputed from the extract, and only their partitions are
    rewritten. Older and undated rows are unchanged. If there is no cutoff, a full load runs and
    ``None`` is returned. If ``dimensions`` is omitted, they are computed from the extract.
    """
    star = NaturalStar(raw, dimensions, require_calendar=False)
    finish_rewrite(target, table)
    cutoff = get_lookback_cutoff(target, table, lookback_days)
    if cutoff is None:
        store_sales_fact(star, target, table)
        return None

    period = _get_stored_partition_column(target, table)
    cutoff_partition = (
        target.spark.sql("VALUES (0)").select(SALES_PERIODS[period](cutoff)).first()[0]
    )
    retained_df = target[table].where(
        (F.col(period) == cutoff_partition) & (F.col("order_date") < cutoff)
    )
    affected_partitions = [
        value for value in target.partitions(table) if value >= cutoff_partition
    ]
    orders_df = raw["raw_orders"].where(F.col("order_date") >= cutoff)
    with releasing_pins():
        order_lines_df = rows_with_keys(
            raw["raw_orderdetails"], orders_df, "order_number"
        )
        refreshed_df = with_period(
            star.sales_lookups().facts(orders_df, order_lines_df), period
        )
        rewrite_partitions(
            target, table, retained_df.unionByName(refreshed_df), affected_partitions
        )
    return cutoff


def read_sales_fact(target: Schema, table: str = "fact_sales") -> DataFrame:
    """Read the stored sales fact without its partition column."""
    return target[table].drop(*SALES_PERIODS)


def get_lookback_cutoff(
    target: Schema, table: str, lookback_days: int = LOOKBACK_DAYS
) -> date | None:
    """Return the latest stored order date with a date key minus ``lookback_days``, or ``None``."""
    if (period := _get_stored_partition_column(target, table)) is None:
        return None
    keyed_df = require_keys(target[table], "order_date_key")
    # The latest order date has no date key, so the result is almost always in the last two partitions.
    recent_df = keyed_df.where(F.col(period).isin(target.partitions(table)[-2:]))
    for df in (recent_df, keyed_df):
        if latest_date := df.agg(F.max("order_date")).first()[0]:
            return latest_date - timedelta(days=lookback_days)
    return None


def landed_orders(landing: Schema) -> KeyedTable:
    """Return the orders landing table as a merge target for change data capture (CDC).

    The latest version of an order replaces all its rows, even with late or duplicate changes.
    """
    return KeyedTable(landing, "raw_orders", "order_number", CHANGE_ORDER_ASC)


def _get_stored_partition_column(target: Schema, table: str) -> str | None:
    version = target.version(table)
    return (
        version.partition_by
        if version and version.partition_by in SALES_PERIODS
        else None
    )
