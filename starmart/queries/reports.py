"""Reports on sales, receivables and the sales force."""

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import receivables, sales, staff
from starmart.models import NaturalStar
from starmart.queries.natural_star import NATURAL_STAR_CTES
from starmart.sources import Extract


def sales_by_year_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and profit by year and product line from the natural-key star schema."""
    star = NaturalStar(Extract(spark, data_dir), require_calendar=False)
    return sales.unbuilt_sales_by_year_and_line(star)


SALES_BY_YEAR_PRODUCT_LINE_SQL = f"""
WITH {NATURAL_STAR_CTES}
SELECT order_date_key // 10000 AS year, product_line, count(*) AS line_count,
       sum(total_line_amount) AS revenue, sum(profit) AS profit
FROM f_sales
LEFT JOIN (SELECT product_code, min(product_line) AS product_line FROM raw_products GROUP BY 1)
    ON product_key = product_code
GROUP BY ALL
"""


def sales_rollup_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and profit per sales rep, with office subtotals and a grand total."""
    star = NaturalStar(Extract(spark, data_dir), require_calendar=False)
    return sales.sales_by_office_and_rep(star)


SALES_ROLLUP_BY_OFFICE_SQL = f"""
WITH {NATURAL_STAR_CTES}
SELECT CASE grouping(office_key, employee_key) WHEN 0 THEN 'rep' WHEN 1 THEN 'office'
            ELSE 'total' END AS level,
       office_key, employee_key, count(*) AS line_count, sum(total_line_amount) AS revenue,
       sum(profit) AS profit
FROM f_sales GROUP BY ROLLUP (office_key, employee_key) HAVING count(*) > 0
"""


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zero-filled daily units per product line, with rolling 7-day and YTD totals."""
    return sales.daily_units_trend(Extract(spark, data_dir))


DAILY_SALES_TREND_SQL = """
WITH days AS (
    SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM raw_orders
), grid AS (
    SELECT product_line, CAST(unnest((FROM days)) AS DATE) AS full_date
    FROM (SELECT DISTINCT product_line FROM raw_products WHERE product_line IS NOT NULL)
), sold AS (
    SELECT product_line, order_date AS full_date, sum(quantity_ordered) AS sold
    FROM raw_orders JOIN raw_orderdetails USING (order_number)
    JOIN raw_products USING (product_code) GROUP BY ALL
), daily AS (
    SELECT product_line, full_date, CAST(coalesce(sold, 0) AS BIGINT) AS units
    FROM grid LEFT JOIN sold USING (product_line, full_date)
)
SELECT *,
       CAST(sum(units) OVER (PARTITION BY product_line ORDER BY full_date
                             RANGE INTERVAL 6 DAYS PRECEDING) AS BIGINT) AS units_7_days,
       CAST(sum(units) OVER (PARTITION BY product_line, year(full_date) ORDER BY full_date)
            AS BIGINT) AS units_year_to_date
FROM daily
"""


def best_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten products by units sold in each month."""
    return sales.top_products_by_month(Extract(spark, data_dir), per_month=10)


BEST_PRODUCTS_BY_MONTH_SQL = """
SELECT order_month,
       CAST(row_number() OVER (PARTITION BY order_month ORDER BY units DESC, product_code)
            AS INTEGER) AS position,
       product_code, units
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, product_code,
             CAST(sum(quantity_ordered) AS BIGINT) AS units
      FROM raw_orders JOIN raw_orderdetails USING (order_number) GROUP BY ALL)
WHERE order_month IS NOT NULL AND product_code IS NOT NULL AND units IS NOT NULL
QUALIFY position <= 10
"""


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count per product line and month."""
    return sales.active_customers(Extract(spark, data_dir))


def approx_line_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of line amounts per product."""
    return sales.line_amount_quantiles(Extract(spark, data_dir)["raw_orderdetails"])


def _cents_sql(column: str) -> str:
    return f"CAST(CAST({column} AS VARCHAR) AS DECIMAL(38, 2))"


_BILLED_LINES = f"""
SELECT customer_number, order_date, quantity_ordered * {_cents_sql("price_each")} AS billed
FROM raw_orders JOIN raw_orderdetails USING (order_number)
WHERE status IS DISTINCT FROM 'Cancelled'
"""


def customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's balance and available credit from their orders and payments."""
    return receivables.compute_customer_balances(Extract(spark, data_dir))


CUSTOMER_BALANCES_SQL = f"""
SELECT *, ordered - paid AS balance, coalesce(credit_limit, 0) - (ordered - paid) AS headroom,
       CAST(paid AS DOUBLE) / CAST(nullif(ordered, 0) AS DOUBLE) AS paid_share
FROM (
    SELECT customer_number, credit_limit, coalesce(ordered, 0) AS ordered, coalesce(paid, 0) AS paid
    FROM (SELECT customer_number, max({_cents_sql("credit_limit")}) AS credit_limit
          FROM raw_customers WHERE customer_number IS NOT NULL GROUP BY 1)
    LEFT JOIN (SELECT customer_number, sum(billed) AS ordered FROM ({_BILLED_LINES}) GROUP BY 1)
        USING (customer_number)
    LEFT JOIN (SELECT customer_number, sum({_cents_sql("amount")}) AS paid
               FROM raw_payments GROUP BY 1) USING (customer_number)
)
"""


def receivables_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each customer's payments to orders (FIFO) and list open charges with their age."""
    return receivables.get_open_charges(Extract(spark, data_dir))


RECEIVABLES_AGEING_SQL = f"""
WITH report AS (SELECT max(order_date) AS report_date FROM raw_orders), charges AS (
    SELECT customer_number, order_date, sum(billed) AS charged FROM ({_BILLED_LINES})
    WHERE customer_number IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL HAVING charged > 0
), credits AS (
    SELECT customer_number, sum({_cents_sql("amount")}) AS credit
    FROM raw_payments WHERE payment_date <= (FROM report) GROUP BY 1 HAVING credit > 0
), settled AS (
    SELECT *, coalesce(credit, 0) + charged
              - sum(charged) OVER (PARTITION BY customer_number ORDER BY order_date) AS credit_left
    FROM charges LEFT JOIN credits USING (customer_number)
)
SELECT customer_number, order_date, charged, charged - greatest(credit_left, 0) AS open_amount,
       CAST((FROM report) - order_date AS INTEGER) AS age_days
FROM settled WHERE credit_left < charged
"""


_REPORTING_LINES = """
people AS (
    SELECT DISTINCT employee_number FROM raw_employees WHERE employee_number IS NOT NULL
), links AS (
    SELECT DISTINCT e.employee_number AS low, p.employee_number AS high
    FROM raw_employees e JOIN people p ON e.reports_to = p.employee_number
), walks AS (
    SELECT employee_number, employee_number AS manager_number, [employee_number] AS seen FROM people
    UNION ALL
    SELECT employee_number, high, list_append(seen, high)
    FROM walks JOIN links ON manager_number = low WHERE NOT list_contains(seen, high)
), bridge AS (
    SELECT employee_number, manager_number, CAST(min(len(seen)) - 1 AS INTEGER) AS distance
    FROM walks GROUP BY ALL
)"""


def employee_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bridge table linking each employee to all direct and indirect managers."""
    return staff.build_reporting_bridge(Extract(spark, data_dir)["raw_employees"])


EMPLOYEE_HIERARCHY_SQL = f"WITH RECURSIVE {_REPORTING_LINES} SELECT * FROM bridge"


def team_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each employee's own revenue and the rolled-up revenue of their team."""
    return staff.team_sales(Extract(spark, data_dir))


TEAM_SALES_ROLLUP_SQL = f"""
WITH RECURSIVE {_REPORTING_LINES}, own AS (
    SELECT employee_number, coalesce(sum(quantity_ordered * price_each), 0) AS revenue
    FROM people
    LEFT JOIN (SELECT DISTINCT sales_rep_employee_number, customer_number FROM raw_customers)
        ON sales_rep_employee_number = employee_number
    LEFT JOIN raw_orders USING (customer_number) LEFT JOIN raw_orderdetails USING (order_number)
    GROUP BY 1
)
SELECT manager_number AS employee_number, count(*) AS team_size,
       max(revenue) FILTER (distance = 0) AS own_revenue, sum(revenue) AS team_revenue
FROM bridge JOIN own USING (employee_number) GROUP BY manager_number
"""
