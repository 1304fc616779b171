"""Reconcile warehouse totals against the source and between star schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.analytics.base import (
    LINE_AMOUNT,
    get_orders_with_join_counts,
    find_hot_order_keys,
    aggregate_product_totals,
)
from starmart.models import NaturalStar
from starmart.operators import lookup, one_row_per_key, require_keys, union_tables
from starmart.sources import Tables
from starmart.sources.schemas import INTENDED_KEYS

# Order columns that feed the sales fact table.
_FACT_INPUT_COLUMNS = (
    "order_number",
    "order_date",
    "shipped_date",
    "status",
    "customer_number",
)


def profile_source_keys(raw: Tables) -> DataFrame:
    """Profile each source table's intended primary key for nulls and duplicates.

    Rows with a null key column never match in a join, and duplicate keys cause join fan-out.
    """
    profiles = {
        table: _profile_table_key(raw[table], key)
        for table, key in INTENDED_KEYS.items()
    }
    return union_tables(profiles, source_column="table_name")


def build_sales_waterfall(raw: Tables) -> DataFrame:
    """Build a reconciliation waterfall from source order lines to the natural-key sales fact.

    The steps' ``line_count`` and ``revenue`` sum to the fact table's totals. Each line is weighted
    by the fan-out of each join, so the duplicate rows are never materialized.
    """
    star = NaturalStar(raw, require_calendar=False)
    counts = F.count("*").alias("orders"), F.sum("repeats").alias("headers")
    per_order = one_row_per_key(
        get_orders_with_join_counts(star), "order_number", *counts
    )
    products = one_row_per_key(
        star["dim_product"], "product_code", F.count("*").alias("products")
    )
    lines = lookup(
        raw["raw_orderdetails"], products, "product_code", "products", hot_keys=True
    )
    hot_keys = find_hot_order_keys(raw)
    lines = lookup(
        lines, per_order, "order_number", ["orders", "headers"], hot_keys=hot_keys
    )

    row_deltas = {
        "source_lines": "1",
        "without_order": "if(orders IS NULL, -1, 0)",
        "repeated_order": "orders - 1",
        "repeated_customer_or_rep": "headers - orders",
        "repeated_product": "headers * (products - 1)",
    }
    steps = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(step).alias("step"),
            F.expr(f"coalesce(sum({delta}), 0)").alias("line_count"),
            F.expr(f"coalesce(sum(({delta}) * ({LINE_AMOUNT})), 0)").alias("revenue"),
        )
        for position, (step, delta) in enumerate(row_deltas.items(), start=1)
    ]
    return lines.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))


def reconcile_stars(raw: Tables) -> DataFrame:
    """Compare row counts and revenue of both stars' sales facts by source order month.

    Neither fact table is built: a single pass weights each line by its fan-out in each star.
    Surrogate keys are unique, so the generated-key star has no second fan-out on the sales rep.
    """
    star = NaturalStar(raw, require_calendar=False)

    def build_headers() -> DataFrame:
        return get_orders_with_join_counts(star).selectExpr(
            "order_number",
            "trunc(order_date, 'month') AS order_month",
            "repeats",
            "if(order_date IS NULL, NULL, customers) AS resolved",
        )

    totals = aggregate_product_totals(
        star,
        build_headers,
        "order_month",
        F.expr("sum(repeats) AS lines"),
        F.expr("sum(resolved) AS resolved_lines"),
        F.expr(f"sum({LINE_AMOUNT} * repeats) AS amount"),
        F.expr(f"sum({LINE_AMOUNT} * resolved) AS resolved_amount"),
    )
    natural_rows = F.expr("sum(lines * coalesce(products, 1))")
    generated_rows = F.expr("coalesce(sum(resolved_lines * products), 0)")
    return totals.groupBy("order_month").agg(
        natural_rows.alias("natural_rows"),
        generated_rows.alias("generated_rows"),
        (natural_rows - generated_rows).alias("row_difference"),
        F.expr("sum(amount * coalesce(products, 1)) AS natural_revenue"),
        F.expr("sum(resolved_amount * products) AS generated_revenue"),
    )


def compute_required_lookback(
    old_orders: DataFrame, new_orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Count orders added, changed and removed between two extracts, by required lookback.

    An order is added or removed if its number is in only one extract, and changed if it is in both
    but its rows differ, including duplicate counts. Columns that feed no fact table are ignored.

    A refresh with a lookback shorter than ``lookback_days`` misses these orders. As in the refresh,
    it is measured from the last day that has a sale with a date key in the old extract. It is null
    for undated rows, which require a full load, and 0 if the refresh would be a full load anyway.
    """
    combined = union_tables(
        {"old": old_orders, "new": new_orders},
        include=_FACT_INPUT_COLUMNS,
        source_column="side",
    )
    row_counts = require_keys(combined, "order_number").groupBy(*_FACT_INPUT_COLUMNS)
    row_counts = row_counts.agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in ("old", "new"))
    )
    order_diffs = row_counts.groupBy("order_number").agg(
        F.expr("max(old) > 0 AS has_old"),
        F.expr("max(new) > 0 AS has_new"),
        F.expr("bool_or(order_date IS NULL) FILTER (WHERE old != new) AS undated"),
        F.expr("min(order_date) FILTER (WHERE old != new) AS first_date"),
    )
    with_date_key = old_orders.where(
        F.col("order_date") < old_orders.agg(F.max("order_date")).scalar()
    )
    with_lines = with_date_key.join(
        one_row_per_key(lines, "order_number"), "order_number", "left_semi"
    )
    lookback_days = F.lit(0)
    if watermark := with_lines.agg(F.max("order_date")).first()[0]:
        days = F.greatest(F.datediff(F.lit(watermark), "first_date"), F.lit(0))
        lookback_days = F.when(~F.col("undated"), days)
    return (
        order_diffs.where("undated IS NOT NULL")
        .groupBy(lookback_days.alias("lookback_days"))
        .agg(
            F.expr("count_if(NOT has_old) AS added"),
            F.expr("count_if(has_old AND has_new) AS changed"),
            F.expr("count_if(NOT has_new) AS removed"),
        )
    )


def _profile_table_key(df: DataFrame, key_columns: tuple[str, ...]) -> DataFrame:
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_columns)
    counts = df.groupBy(*key_columns).count()
    group_sizes = counts.selectExpr(
        "count AS all_rows", f"if({key_not_null}, count, 0) AS keyed_rows"
    )
    return group_sizes.selectExpr(
        "sum(all_rows) AS row_count",
        "sum(all_rows - keyed_rows) AS null_key_rows",
        "count_if(keyed_rows > 0) AS distinct_keys",
        "count_if(keyed_rows > 1) AS repeated_keys",
        "sum(greatest(keyed_rows - 1, 0)) AS surplus_rows",
        "max(keyed_rows) AS most_rows_per_key",
    ).fillna(0)
