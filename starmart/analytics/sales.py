"""Sales and active customer reports by product, period and office."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.analytics.base import (
    LINE_AMOUNT,
    get_orders_with_join_counts,
    get_product_line_sales,
    aggregate_product_totals,
)
from starmart.functions import slugify
from starmart.models import NaturalStar
from starmart.models.calendar import get_order_date_range
from starmart.operators import join_header_lines, lookup, require_keys
from starmart.sources import Tables

# 2**14 registers give a standard error of 0.8 percent in at most 16 KB per group.
_HLL_PRECISION_BITS = 14

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 5000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def sales_by_year_and_line(star: Tables) -> DataFrame:
    """Aggregate line count, revenue and profit by calendar year and product line.

    Nulls in either column form their own group. A product listed in several product lines is
    assigned to the alphabetically first one to avoid double counting.
    """
    sales = lookup(
        star["fact_sales"], star["dim_date"], ("order_date_key", "date_key"), "year"
    )
    per_product = sales.groupBy("year", "product_key").agg(*_fact_aggregates())
    product_lines = (
        star["dim_product"]
        .groupBy("product_key")
        .agg(F.min("product_line").alias("line"))
    )
    enriched = lookup(
        per_product, product_lines, "product_key", {"product_line": "line"}
    )
    return enriched.groupBy("year", "product_line").agg(*_rollup_aggregates())


def unbuilt_sales_by_year_and_line(star: NaturalStar) -> DataFrame:
    """Compute ``sales_by_year_and_line`` from the source without building the fact table.

    Lines are joined only to their headers. Fan-out from duplicate keys is applied as weights.
    """

    def build_headers() -> DataFrame:
        orders = star.add_date_keys(
            get_orders_with_join_counts(star), {"date_key": "order_date"}
        )
        return orders.selectExpr(
            "order_number", "int(date_key DIV 10000) AS year", "repeats"
        )

    totals = aggregate_product_totals(
        star,
        build_headers,
        "year",
        F.expr("sum(repeats) AS lines"),
        F.expr(f"sum({LINE_AMOUNT} * repeats) AS amount"),
        F.expr(
            "sum(if(price_each IS NULL, NULL, double(quantity_ordered) * repeats)) AS units"
        ),
    )
    return totals.groupBy("year", "product_line").agg(
        F.expr("sum(lines * coalesce(products, 1)) AS line_count"),
        F.expr("sum(amount * coalesce(products, 1)) AS revenue"),
        F.expr("sum(amount * costed - units * costs) AS profit"),
    )


def sales_by_office_and_rep(star: Tables) -> DataFrame:
    """Roll up line count, revenue and profit at each ``level``: 'rep', 'office' and 'total'."""
    keys = ["office_key", "employee_key"]
    per_rep = star["fact_sales"].groupBy(*keys).agg(*_fact_aggregates())
    level_index = F.grouping("office_key") + F.grouping("employee_key")
    level = F.lit(["rep", "office", "total"])[level_index].alias("level")
    report = per_rep.rollup(*keys).agg(level, *_rollup_aggregates())
    return report.select("level", *per_rep.columns)


def daily_units_trend(raw: Tables) -> DataFrame:
    """Return units for every product line and day, with rolling 7-day and year-to-date totals.

    The windows run over daily totals, so even the largest product line has only one row per day.
    """
    days = (
        get_order_date_range(raw["raw_orders"])
        .select(F.sequence("min_date", "max_date"))
        .scalar()
    )
    product_lines = (
        require_keys(raw["raw_products"], "product_line")
        .select("product_line")
        .distinct()
    )
    spine = product_lines.withColumn("days", days).select(
        "product_line", F.explode("days").alias("full_date"), F.lit(0).alias("units")
    )
    sales = require_keys(
        get_product_line_sales(raw), ["product_line", "order_date"]
    ).select(
        "product_line",
        F.col("order_date").alias("full_date"),
        F.col("quantity_ordered").alias("units"),
    )
    daily = sales.unionByName(spine).groupBy("product_line", "full_date")

    rolling_window = (
        Window.partitionBy("product_line").orderBy("full_date").rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("product_line", F.year("full_date")).orderBy(
        "full_date"
    )
    return daily.agg(F.sum("units").alias("units")).select(
        "*",
        F.sum("units").over(rolling_window).alias("units_7_days"),
        F.sum("units").over(ytd_window).alias("units_year_to_date"),
    )


def top_products_by_month(raw: Tables, per_month: int = 10) -> DataFrame:
    """Return each month's top product codes by units sold, with their rank as ``position``."""
    sales = join_header_lines(
        raw["raw_orders"], raw["raw_orderdetails"], "order_number"
    )
    monthly = (
        require_keys(sales, ["order_date", "product_code", "quantity_ordered"])
        .groupBy(_order_month(), "product_code")
        .agg(F.sum("quantity_ordered").alias("units"))
    )
    # Spark applies the monthly top-N limit within each partition before the shuffle.
    rank_window = Window.partitionBy("order_month").orderBy(
        F.desc("units"), "product_code"
    )
    position = F.row_number().over(rank_window).alias("position")
    ranked = monthly.select("order_month", position, "product_code", "units")
    return ranked.where(F.col("position") <= per_month)


def monthly_units_by_line(raw: Tables) -> DataFrame:
    """Pivot monthly units into one ``units_<line>`` column per product line in the catalogue.

    Product lines with the same slug share a column. Raises ``ValueError`` if the number of pivot
    columns exceeds ``spark.sql.pivotMaxValues``.
    """
    products = require_keys(raw["raw_products"], "product_line")
    column_name = slugify(F.concat(F.lit("units_"), "product_line")).alias(
        "column_name"
    )
    max_columns = int(products.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_names = (
        products.select("product_line").distinct().select(column_name).distinct()
    )
    pivot_values = sorted(
        row.column_name for row in distinct_names.take(max_columns + 1)
    )
    if len(pivot_values) > max_columns:
        raise ValueError(
            f"There are more than {max_columns} product lines, too many to be columns."
        )

    units = F.sum("quantity_ordered").alias("units")
    monthly = (
        get_product_line_sales(raw).groupBy(_order_month(), "product_line").agg(units)
    )
    pivot_input = monthly.select("order_month", column_name, "units")
    return (
        pivot_input.groupBy("order_month")
        .pivot("column_name", pivot_values)
        .sum("units")
        .fillna(0)
    )


def active_customers(raw: Tables) -> DataFrame:
    """Count order lines and approximate distinct customers per order month and product line."""
    customer_count = F.hll_sketch_estimate(
        F.hll_sketch_agg("customer_number", _HLL_PRECISION_BITS)
    )
    return (
        get_product_line_sales(raw)
        .groupBy(_order_month(), "product_line")
        .agg(F.count("*").alias("line_count"), customer_count.alias("approx_customers"))
    )


def line_amount_quantiles(lines: DataFrame) -> DataFrame:
    """Return the count and approximate quantiles of non-null line amounts per product code."""
    amounts = lines.select("product_code", F.expr(LINE_AMOUNT).alias("amount"))
    estimates = F.percentile_approx(
        "amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = [estimates[i].alias(name) for i, name in enumerate(_QUANTILES)]
    valid_amounts = require_keys(amounts, "amount")
    return valid_amounts.groupBy("product_code").agg(
        F.count("*").alias("line_count"), *quantiles
    )


def _order_month() -> Column:
    return F.trunc("order_date", "month").alias("order_month")


def _fact_aggregates() -> list[Column]:
    return [
        F.count("*").alias("line_count"),
        F.sum("total_line_amount").alias("revenue"),
        F.sum("profit").alias("profit"),
    ]


def _rollup_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("line_count", "revenue", "profit")]
