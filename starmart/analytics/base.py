"""Source table views shared by several reports."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import Expression, as_column
from starmart.models import NaturalStar
from starmart.operators import HotKeys, join_header_lines, lookup, one_row_per_key
from starmart.parallel import run_in_parallel
from starmart.sources import Tables

LINE_AMOUNT = "quantity_ordered * price_each"


def get_orders_with_totals(
    raw: Tables, line_amount: Expression = LINE_AMOUNT
) -> DataFrame:
    """Return order rows that have lines, with their ``total``. Lines are summed before the join."""
    total = F.sum(as_column(line_amount)).alias("total")
    totals = one_row_per_key(raw["raw_orderdetails"], "order_number", total)
    return lookup(raw["raw_orders"], totals, "order_number", "total", required=True)


def get_product_line_sales(raw: Tables) -> DataFrame:
    """Inner-join order lines to orders and products, adding order columns and ``product_line``."""
    lines = raw["raw_orderdetails"]
    products = raw["raw_products"]
    enriched = lookup(
        lines, products, "product_code", "product_line", True, hot_keys=True
    )
    return join_header_lines(
        raw["raw_orders"], enriched, "order_number", find_hot_order_keys(raw)
    )


def find_hot_order_keys(raw: Tables) -> HotKeys:
    """Find the order numbers frequent enough to skew the join of headers and lines."""
    return HotKeys.on("order_number", raw["raw_orderdetails"], raw["raw_orders"])


def get_orders_with_join_counts(star: NaturalStar) -> DataFrame:
    """Return each order row with its join fan-out in the natural-key star.

    ``customers`` is the number of matching customer dimension rows, or null if there are none.
    ``repeats`` is the number of header rows produced after the second sales rep lookup.
    """
    orders = star.raw["raw_orders"].select(
        "order_number", "order_date", "customer_number"
    )
    customers, hot_keys = run_in_parallel(
        orders.sparkSession,
        lambda: star["dim_customer"],
        lambda: HotKeys.on("customer_number", orders, star.raw["raw_customers"]),
    )
    rep_counts = one_row_per_key(
        star["dim_employee"], "employee_key", F.count("*").alias("reps")
    )
    rep_join_key = ("sales_rep_employee_key", "employee_key")
    with_reps = lookup(
        customers, rep_counts, rep_join_key, "reps", hot_keys=star.hot_reps
    )
    counts = F.count("*").alias("customers"), F.expr(
        "sum(coalesce(reps, 1)) AS repeats"
    )
    fanout = one_row_per_key(with_reps, "customer_number", *counts)
    orders = lookup(
        orders, fanout, "customer_number", ["customers", "repeats"], hot_keys=hot_keys
    )
    return orders.fillna(1, "repeats")


def aggregate_product_totals(
    star: NaturalStar,
    build_headers: Callable[[], DataFrame],
    period: str,
    *aggregates: Column
) -> DataFrame:
    """Join lines to the orders from ``build_headers`` and aggregate by ``period`` and product code.

    The product dimension is joined after aggregation. It adds each code's dimension row count
    (``products``), the count (``costed``) and sum (``costs``) of its non-null buy prices, and its
    alphabetically first ``product_line``.
    """
    lines = star.raw["raw_orderdetails"]
    orders, hot_keys = run_in_parallel(
        lines.sparkSession, build_headers, lambda: find_hot_order_keys(star.raw)
    )
    sales = join_header_lines(orders, lines, "order_number", hot_keys)
    by_code = star["dim_product"].groupBy("product_code")
    products = by_code.agg(
        F.count("*").alias("products"),
        F.count("buy_price").alias("costed"),
        F.sum("buy_price").alias("costs"),
        F.min("product_line").alias("product_line"),
    )
    return (
        sales.groupBy(period, "product_code")
        .agg(*aggregates)
        .join(products, "product_code", "left")
    )
