"""Quarantine for source rows that the surrogate-key star schema silently drops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.models.calendar import get_order_date_range
from starmart.operators import lookup, one_row_per_key, union_all, union_tables
from starmart.parallel import parallel_map
from starmart.sources import Store, Tables

LOADED = "loaded"
QUARANTINE_TABLES = {
    "raw_orderdetails": "dropped_order_lines",
    "raw_payments": "dropped_payments",
}


def line_outcomes(raw: Tables) -> DataFrame:
    """Label each order line with the first reason the surrogate-key star schema drops it, if any.

    The ``outcome`` is 'no_order', 'no_product', 'no_customer', 'no_date' or otherwise 'loaded'.
    Parent tables are deduplicated on the join key first to prevent join fan-out.
    """
    orders_df = _flag_matched_keys(
        raw["raw_orders"], raw["raw_customers"], "customer_number", "has_customer"
    )
    is_loadable = F.col("has_customer") & F.col("order_date").isNotNull()
    order_flags_df = one_row_per_key(
        orders_df,
        "order_number",
        F.bool_or("has_customer").alias("has_customer"),
        F.bool_or(is_loadable).alias("is_loadable"),
    )
    order_lines_df = raw["raw_orderdetails"]
    flagged_df = _flag_matched_keys(
        order_lines_df, raw["raw_products"], "product_code", "has_product"
    )
    outcome = (
        F.when(F.col("has_customer").isNull(), "no_order")
        .when(~F.col("has_product"), "no_product")
        .when(~F.col("has_customer"), "no_customer")
        .when(~F.col("is_loadable"), "no_date")
        .otherwise(LOADED)
    )
    joined_df = lookup(
        flagged_df, order_flags_df, "order_number", ["has_customer", "is_loadable"]
    )
    return joined_df.select(*order_lines_df.columns, outcome.alias("outcome"))


def payment_outcomes(raw: Tables) -> DataFrame:
    """Label each payment with one ``outcome``: 'no_customer', 'no_date' or 'loaded'."""
    start_date, end_date = get_order_date_range(raw["raw_orders"]).first()
    payments_df = raw["raw_payments"]
    flagged_df = _flag_matched_keys(
        payments_df, raw["raw_customers"], "customer_number", "has_customer"
    )
    outcome = (
        F.when(~F.col("has_customer"), "no_customer")
        .when(F.col("payment_date").between(start_date, end_date), LOADED)
        .otherwise("no_date")
    )
    return flagged_df.select(*payments_df.columns, outcome.alias("outcome"))


def quarantine_dropped_rows(raw: Tables, target: Store) -> DataFrame:
    """Overwrite both quarantine tables and return ``row_count`` per source table and outcome."""
    classifiers = {"raw_orderdetails": line_outcomes, "raw_payments": payment_outcomes}

    def write_quarantine_table(table: str) -> None:
        dropped_df = classifiers[table](raw).where(F.col("outcome") != LOADED)
        target.materialize_table(QUARANTINE_TABLES[table], dropped_df)

    parallel_map(target.spark, write_quarantine_table, QUARANTINE_TABLES)
    counts_by_table = {
        table: _count_outcomes(raw[table], target[QUARANTINE_TABLES[table]])
        for table in classifiers
    }
    return union_tables(
        counts_by_table, source_column="source_table", where="row_count > 0"
    )


def _flag_matched_keys(
    df: DataFrame, parent_df: DataFrame, join_key: str, flag_column: str
) -> DataFrame:
    joined_df = lookup(
        df, one_row_per_key(parent_df, join_key), join_key, {flag_column: True}
    )
    return joined_df.withColumn(flag_column, F.col(flag_column).isNotNull())


def _count_outcomes(source_df: DataFrame, dropped_df: DataFrame) -> DataFrame:
    """Count rows per outcome, treating non-quarantined rows as loaded to avoid repeating joins."""
    loaded_count = F.count("*") - dropped_df.agg(F.count("*")).scalar()
    return union_all(
        [
            dropped_df.groupBy("outcome").agg(F.count("*").alias("row_count")),
            source_df.agg(
                F.lit(LOADED).alias("outcome"), loaded_count.alias("row_count")
            ),
        ]
    )
