"""Accounts receivable reports. Amounts are rounded to cents first, so all sums are exact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.analytics.base import get_orders_with_totals
from starmart.functions import safe_divide, to_cents
from starmart.operators import lookup, require_keys
from starmart.sources import Tables


def compute_customer_balances(raw: Tables) -> DataFrame:
    """Compute each known customer's balance and headroom under their highest credit limit."""
    customers = (
        require_keys(raw["raw_customers"], "customer_number")
        .groupBy("customer_number")
        .agg(to_cents(F.max("credit_limit")).alias("credit_limit"))
    )
    order_totals = (
        _get_billed_orders(raw)
        .groupBy("customer_number")
        .agg(F.sum("total").alias("ordered"))
    )
    accounts = lookup(customers, order_totals, "customer_number", "ordered")
    accounts = lookup(
        accounts,
        _sum_payments_by_customer(raw["raw_payments"]),
        "customer_number",
        "paid",
    )

    balance = F.col("ordered") - F.col("paid")
    paid_share = safe_divide(
        F.col("paid").cast("double"), F.col("ordered").cast("double")
    )
    return accounts.withColumns(
        {name: _coalesce_zero(name) for name in ("ordered", "paid")}
    ).select(
        "*",
        to_cents(balance).alias("balance"),
        to_cents(_coalesce_zero("credit_limit") - balance).alias("headroom"),
        paid_share.alias("paid_share"),
    )


def get_open_charges(raw: Tables) -> DataFrame:
    """Return daily charges outstanding as of the latest order date, applying payments FIFO.

    Charges are aggregated per customer and day before the running total, so window partition size
    is bounded by the number of days regardless of order volume.
    """
    report_date = raw["raw_orders"].agg(F.max("order_date")).scalar()
    charges = (
        require_keys(_get_billed_orders(raw), ["customer_number", "order_date"])
        .groupBy("customer_number", "order_date")
        .agg(to_cents(F.sum("total")).alias("charged"))
        .where(F.col("charged") > 0)
    )
    cumulative_window = Window.partitionBy("customer_number").orderBy("order_date")
    running_totals = charges.withColumn(
        "charged_so_far", F.sum("charged").over(cumulative_window)
    )
    payment_totals = _sum_payments_by_customer(
        raw["raw_payments"].where(F.col("payment_date") <= report_date)
    )

    outstanding = F.col("charged_so_far") - F.greatest("paid", F.lit(0))
    return (
        lookup(running_totals, payment_totals, "customer_number", "paid")
        .where(outstanding > 0)
        .select(
            *charges.columns,
            to_cents(F.least("charged", outstanding)).alias("open_amount"),
            F.datediff(report_date, "order_date").alias("age_days"),
        )
    )


def _get_billed_orders(raw: Tables) -> DataFrame:
    orders = get_orders_with_totals(
        raw, F.col("quantity_ordered") * to_cents("price_each")
    )
    return orders.where(~F.col("status").eqNullSafe("Cancelled"))


def _sum_payments_by_customer(payments: DataFrame) -> DataFrame:
    return payments.groupBy("customer_number").agg(
        F.sum(to_cents("amount")).alias("paid")
    )


def _coalesce_zero(column_name: str) -> Column:
    return F.coalesce(column_name, to_cents(0))
