"""Incremental loads using a lookback window, upserts and streaming."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession

from starmart import plans, streaming
from starmart.models import NaturalStar
from starmart.models.facts import SALES_COLUMNS
from starmart.models.history import build_status_history
from starmart.operators import union_tables
from starmart.queries.natural_star import (
    FACT_SALES_SQL,
    NATURAL_STAR_CTES,
    PRIOR_STAR_CTES,
)
from starmart.scratch import pin
from starmart.sources import Extract, Warehouse


def fact_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales fact from last week's order extract, then refresh it from the current one."""
    current_extract = Extract(spark, data_dir)
    prior_extract = ChainMap(
        {"raw_orders": current_extract["prior_orders"]}, current_extract
    )
    target = Warehouse.scratch(spark, "incremental").star
    for extract in (prior_extract, current_extract):
        plans.refresh_sales_fact(extract, target)
    return plans.read_sales_fact(target)


FACT_SALES_INCREMENTAL_SQL = f"""
WITH stored AS MATERIALIZED (WITH {PRIOR_STAR_CTES} SELECT * FROM f_sales),
     fresh AS (WITH {NATURAL_STAR_CTES} SELECT * FROM f_sales),
     edge AS (SELECT max(order_date) - 3 AS cutoff FROM stored WHERE order_date_key IS NOT NULL)
SELECT stored.* FROM stored, edge
WHERE cutoff IS NOT NULL AND (order_date < cutoff OR order_date IS NULL)
UNION ALL
SELECT fresh.* FROM fresh, edge WHERE cutoff IS NULL OR order_date >= cutoff
"""


def build_then_refresh_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from last week's orders, refresh it, and summarize each run by day."""
    extract = Extract(spark, data_dir)
    target = Warehouse.scratch(spark, "build_then_refresh", data_dir)
    plans.build_star_elt(
        ChainMap({"raw_orders": extract["prior_orders"]}, extract), target
    )
    build_summary = pin(plans.daily_summary(target.star), "built-days")
    plans.refresh_star(extract, target)
    summaries = {"build": build_summary, "refresh": plans.daily_summary(target.star)}
    return union_tables(summaries, source_column="run_name")


def _daily_summary_sql(run: str, star_ctes: str, sales: str) -> str:
    return f"""
    (WITH {star_ctes}
     SELECT '{run}' AS run_name, table_name, date_key, count(*) AS row_count,
            sum(amount) AS amount_total
     FROM (SELECT 'dim_date' AS table_name, date_key, NULL AS amount FROM d_date
           UNION ALL SELECT 'fact_payments', payment_date_key, amount FROM f_payments
           UNION ALL SELECT 'fact_sales', order_date_key, total_line_amount FROM {sales})
     GROUP BY ALL)"""


BUILD_THEN_REFRESH_STAR_SQL = f"""
WITH refreshed AS ({FACT_SALES_INCREMENTAL_SQL})
{_daily_summary_sql("build", PRIOR_STAR_CTES, "f_sales")}
UNION ALL
{_daily_summary_sql("refresh", NATURAL_STAR_CTES, "refreshed")}
"""


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders into the landing table, then upsert the CDC records."""
    extract = Extract(spark, data_dir)
    orders = plans.landed_orders(Warehouse.scratch(spark, "upsert", data_dir).landing)
    orders.load(extract["raw_orders"])
    orders.merge(extract["order_updates"])
    return orders.read()


_NEWEST_UPDATES = """
SELECT *, min(captured_at) OVER (PARTITION BY order_number) AS first_captured_at
FROM order_updates WHERE order_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY captured_at DESC, update_id DESC) = 1
"""

UPSERT_ORDERS_SQL = f"""
SELECT * FROM raw_orders ANTI JOIN order_updates USING (order_number)
UNION ALL
SELECT * EXCLUDE (update_id, captured_at, first_captured_at) FROM ({_NEWEST_UPDATES})
"""


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order lines into a new sales fact table."""
    extract = Extract(spark, data_dir)
    target = Warehouse.scratch(spark, "sales_stream").live
    star = NaturalStar(extract, require_calendar=False)
    order_lines = extract.stream("raw_orderdetails")
    streaming.append_sales(order_lines, extract, star, target).awaitTermination()
    return target["fact_sales"].select(*SALES_COLUMNS)


STREAM_FACT_SALES_SQL = FACT_SALES_SQL


def stream_daily_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payments into a new table of daily totals."""
    target = Warehouse.scratch(spark, "payment_stream").live
    payments = Extract(spark, data_dir).stream("raw_payments")
    streaming.total_daily_payments(payments, target).awaitTermination()
    return target["daily_payments"]


STREAM_DAILY_PAYMENTS_SQL = """
SELECT payment_date, count(*) AS payment_count, sum(amount) AS amount_total
FROM raw_payments GROUP BY payment_date
"""


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CDC records into a new table of each order's current state."""
    target = Warehouse.scratch(spark, "order_stream").live
    updates = Extract(spark, data_dir).stream("order_updates")
    streaming.track_order_state(updates, target).awaitTermination()
    return target["order_state"]


STREAM_ORDER_STATE_SQL = f"""
SELECT order_number, update_id, captured_at, status, shipped_date, customer_number,
       first_captured_at
FROM ({_NEWEST_UPDATES})
"""


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each order's status from the CDC records."""
    return build_status_history(Extract(spark, data_dir)["order_updates"])


ORDER_STATUS_HISTORY_SQL = """
SELECT order_number, status, captured_at AS valid_from,
       lead(captured_at) OVER (PARTITION BY order_number ORDER BY captured_at, update_id)
           AS valid_to
FROM (SELECT * FROM order_updates WHERE order_number IS NOT NULL
      WINDOW versions AS (PARTITION BY order_number ORDER BY captured_at, update_id)
      QUALIFY row_number() OVER versions = 1 OR lag(status) OVER versions IS DISTINCT FROM status)
"""
