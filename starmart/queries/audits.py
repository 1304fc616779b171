"""Audit queries for rows that builds and refreshes drop, duplicate or miss."""

from pyspark.sql import DataFrame, SparkSession

from starmart import plans
from starmart.analytics import reconciliation
from starmart.queries.generated_star import GENERATED_STAR_CTES
from starmart.queries.natural_star import NATURAL_STAR_CTES
from starmart.sources import Extract, Warehouse
from starmart.sources.schemas import INTENDED_KEYS


def dropped_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine order lines and payments dropped by the generated-key star, and count outcomes."""
    target = Warehouse.scratch(spark, "dropped_rows", data_dir).audit
    return plans.quarantine_dropped_rows(Extract(spark, data_dir), target)


DROPPED_ROWS_AUDIT_SQL = """
WITH served AS (SELECT * FROM raw_orders SEMI JOIN raw_customers USING (customer_number))
SELECT source_table, outcome, count(*) AS row_count
FROM (
    SELECT 'raw_orderdetails' AS source_table, CASE
        WHEN NOT EXISTS (FROM raw_orders WHERE order_number = l.order_number) THEN 'no_order'
        WHEN NOT EXISTS (FROM raw_products WHERE product_code = l.product_code) THEN 'no_product'
        WHEN NOT EXISTS (FROM served WHERE order_number = l.order_number) THEN 'no_customer'
        WHEN NOT EXISTS (FROM served WHERE order_number = l.order_number AND order_date IS NOT NULL)
            THEN 'no_date'
        ELSE 'loaded' END AS outcome
    FROM raw_orderdetails l
    UNION ALL
    SELECT 'raw_payments', CASE
        WHEN NOT EXISTS (FROM raw_customers WHERE customer_number = p.customer_number)
            THEN 'no_customer'
        WHEN payment_date BETWEEN (SELECT min(order_date) FROM raw_orders)
                              AND (SELECT max(order_date) FROM raw_orders) THEN 'loaded'
        ELSE 'no_date' END
    FROM raw_payments p
) GROUP BY ALL
"""


def reconcile_star_flavours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sales facts of the natural-key and generated-key star schemas by month."""
    return reconciliation.reconcile_stars(Extract(spark, data_dir))


RECONCILE_STAR_FLAVOURS_SQL = f"""
WITH {NATURAL_STAR_CTES}, {GENERATED_STAR_CTES}, n AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS lines,
           sum(total_line_amount) AS revenue
    FROM f_sales GROUP BY 1
), g AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS lines,
           sum(total_line_amount) AS revenue
    FROM g_sales GROUP BY 1
)
SELECT n.order_month, n.lines AS natural_rows, coalesce(g.lines, 0) AS generated_rows,
       n.lines - coalesce(g.lines, 0) AS row_difference, n.revenue AS natural_revenue,
       g.revenue AS generated_revenue
FROM n LEFT JOIN g ON n.order_month = g.order_month
"""


def source_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and duplicate keys in each source table."""
    return reconciliation.profile_source_keys(Extract(spark, data_dir))


SOURCE_KEY_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
           (SELECT count(*) FROM {table}) - count(*) AS null_key_rows,
           count(*) FILTER (copy = 1) AS distinct_keys, count(*) FILTER (copy = 2) AS repeated_keys,
           count(*) FILTER (copy > 1) AS surplus_rows, coalesce(max(copy), 0) AS most_rows_per_key
    FROM (SELECT row_number() OVER (PARTITION BY {", ".join(key_columns)}) AS copy FROM {table}
          WHERE COLUMNS({list(key_columns)}) IS NOT NULL)"""
    for table, key_columns in INTENDED_KEYS.items()
)


def fact_sales_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue step by step, from source order lines to the sales fact."""
    return reconciliation.build_sales_waterfall(Extract(spark, data_dir))


FACT_SALES_WATERFALL_SQL = f"""
WITH {NATURAL_STAR_CTES}, lines AS (
    SELECT order_number, coalesce(quantity_ordered * price_each, 0) AS amount FROM raw_orderdetails
), levels(position, step, n, total) AS (
    SELECT 1, 'source_lines', count(*), sum(amount) FROM lines
    UNION ALL SELECT 2, 'without_order', count(*), sum(amount)
    FROM lines SEMI JOIN raw_orders USING (order_number)
    UNION ALL SELECT 3, 'repeated_order', count(*), sum(amount)
    FROM lines JOIN raw_orders USING (order_number)
    UNION ALL SELECT 4, 'repeated_customer_or_rep', count(*), sum(amount)
    FROM lines JOIN raw_orders USING (order_number) LEFT JOIN d_customer USING (customer_number)
    LEFT JOIN d_employee ON sales_rep_employee_key = employee_key
    UNION ALL SELECT 5, 'repeated_product', count(*), sum(total_line_amount) FROM f_sales
)
SELECT position, step, n - lag(n, 1, 0) OVER steps AS line_count,
       coalesce(total, 0) - coalesce(lag(total) OVER steps, 0) AS revenue
FROM levels WINDOW steps AS (ORDER BY position)
"""


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count last week's order changes by the refresh lookback (in days) needed to capture them."""
    extract = Extract(spark, data_dir)
    tables = (
        extract[name] for name in ("prior_orders", "raw_orders", "raw_orderdetails")
    )
    return reconciliation.compute_required_lookback(*tables)


LOOKBACK_COVERAGE_SQL = """
WITH earlier AS (SELECT * EXCLUDE (required_date, comments) FROM prior_orders),
     later AS (SELECT * EXCLUDE (required_date, comments) FROM raw_orders),
     differences AS ((FROM later EXCEPT ALL FROM earlier)
                     UNION ALL (FROM earlier EXCEPT ALL FROM later)),
     anchor AS (SELECT max(order_date) AS day
                FROM prior_orders SEMI JOIN raw_orderdetails USING (order_number)
                WHERE order_date < (SELECT max(order_date) FROM prior_orders))
SELECT CAST(if(day IS NULL OR day < first_date, 0, day - first_date) AS INTEGER) AS lookback_days,
       count(*) FILTER (NOT was) AS added, count(*) FILTER (was AND stays) AS changed,
       count(*) FILTER (NOT stays) AS removed
FROM anchor, (
    SELECT first(order_date ORDER BY order_date NULLS FIRST) AS first_date,
           EXISTS (FROM earlier WHERE order_number = d.order_number) AS was,
           EXISTS (FROM later WHERE order_number = d.order_number) AS stays
    FROM differences d WHERE order_number IS NOT NULL GROUP BY d.order_number)
GROUP BY 1
"""
