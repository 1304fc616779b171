"""Data quality checks on the sales tables, run individually and as suites."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmart import quality
from starmart.analytics.figures import get_query_metrics_schema, store_metrics
from starmart.models import NaturalStar
from starmart.parallel import parallel_map
from starmart.queries.natural_star import NATURAL_STAR_CTES
from starmart.scratch import pin
from starmart.sources import Extract, Warehouse
from starmart.sources.schemas import ORDER_STATUSES


def _store_failure_count(rule: str, result_df: DataFrame, data_dir: str) -> DataFrame:
    """Store the failure count for a rule where it is not simply the result's row count."""
    materialized_df = pin(result_df, rule)
    metrics = materialized_df.agg(quality.failure_count(rule)).first().asDict()
    store_metrics(
        get_query_metrics_schema(materialized_df.sparkSession, data_dir),
        f"check_{rule}",
        metrics,
    )
    return materialized_df


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines with a null product code."""
    return quality.not_null(
        Extract(spark, data_dir)["raw_orderdetails"], "product_code"
    )


CHECK_NOT_NULL_SQL = "SELECT * FROM raw_orderdetails WHERE product_code IS NULL"


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order statuses that are not in the list of accepted values."""
    return quality.accepted_values(
        Extract(spark, data_dir)["raw_orders"], "status", ORDER_STATUSES
    )


CHECK_ACCEPTED_VALUES_SQL = """
SELECT status AS value_field, count(*) AS n_records FROM raw_orders
WHERE status NOT IN ('Shipped', 'Open', 'On Hold', 'Back-Ordered', 'Cancelled', 'Returned')
GROUP BY status
"""


def check_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disallowed order statuses (test, void or deleted) in the extract."""
    orders = Extract(spark, data_dir)["raw_orders"]
    return quality.not_accepted_values(orders, "status", ["TEST", "Void", "Deleted"])


CHECK_NOT_ACCEPTED_VALUES_SQL = """
SELECT DISTINCT status AS value_field FROM raw_orders WHERE status IN ('TEST', 'Void', 'Deleted')
"""


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders shipped before their order date or after their required date."""
    orders = Extract(spark, data_dir)["raw_orders"]
    return quality.accepted_range(orders, "shipped_date", "order_date", "required_date")


CHECK_ACCEPTED_RANGE_SQL = """
SELECT * FROM raw_orders WHERE shipped_date < order_date OR shipped_date > required_date
"""


def check_expression_is_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose quantity or price is not positive."""
    order_lines = Extract(spark, data_dir)["raw_orderdetails"]
    return quality.expression_is_true(
        order_lines, "quantity_ordered > 0 AND price_each > 0"
    )


CHECK_EXPRESSION_IS_TRUE_SQL = """
SELECT * FROM raw_orderdetails WHERE quantity_ordered <= 0 OR price_each <= 0
"""


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose comment is empty or contains only spaces."""
    orders = Extract(spark, data_dir)["raw_orders"].select("order_number", "comments")
    return quality.not_empty_string(orders, "comments")


CHECK_NOT_EMPTY_STRING_SQL = """
SELECT order_number, '' AS comments FROM raw_orders o WHERE regexp_full_match(o.comments, ' *')
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate check numbers in the payments table."""
    return quality.unique(Extract(spark, data_dir)["raw_payments"], "check_number")


CHECK_UNIQUE_SQL = """
SELECT check_number, count(*) AS n_records FROM raw_payments
GROUP BY check_number HAVING count(check_number) > 1
"""


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate combinations of order number and line number."""
    order_lines = Extract(spark, data_dir)["raw_orderdetails"]
    return quality.unique_combination(
        order_lines, ["order_number", "order_line_number"]
    )


CHECK_UNIQUE_COMBINATION_SQL = """
SELECT order_number, order_line_number FROM raw_orderdetails GROUP BY ALL HAVING count(*) > 1
"""


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned order lines, which reference an order that does not exist."""
    extract = Extract(spark, data_dir)
    return quality.relationships(
        extract["raw_orderdetails"],
        "order_number",
        extract["raw_orders"],
        "order_number",
    )


CHECK_RELATIONSHIPS_SQL = """
SELECT * FROM raw_orderdetails ANTI JOIN raw_orders USING (order_number)
WHERE order_number IS NOT NULL
"""


def check_relationships_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipped orders that do not match a customer with a positive credit limit."""
    extract = Extract(spark, data_dir)
    return quality.relationships_where(
        extract["raw_orders"],
        "customer_number",
        to=extract["raw_customers"],
        field="customer_number",
        from_condition="status = 'Shipped'",
        to_condition="credit_limit > 0",
    )


CHECK_RELATIONSHIPS_WHERE_SQL = """
SELECT customer_number AS id, CAST(NULL AS BIGINT) AS right_id
FROM raw_orders ANTI JOIN (FROM raw_customers WHERE credit_limit > 0) USING (customer_number)
WHERE status = 'Shipped' AND customer_number IS NOT NULL
"""


def check_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order-to-shipment date ranges that are invalid or overlap the customer's next range."""
    orders = Extract(spark, data_dir)["raw_orders"]
    return quality.mutually_exclusive_ranges(
        orders, lower="order_date", upper="shipped_date", by="customer_number"
    )


CHECK_EXCLUSIVE_RANGES_SQL = """
SELECT *, (lower_bound < upper_bound) IS TRUE AS range_ok,
       is_last_record OR (upper_bound <= next_lower_bound) IS TRUE AS next_ok
FROM (SELECT customer_number, order_date AS lower_bound, shipped_date AS upper_bound,
             lead(order_date) OVER spans AS next_lower_bound,
             lead(1) OVER spans IS NULL AS is_last_record
      FROM raw_orders
      WINDOW spans AS (PARTITION BY customer_number
                       ORDER BY order_date NULLS LAST, shipped_date NULLS LAST))
WHERE NOT (range_ok AND next_ok)
"""


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose orders all have a null shipped date."""
    orders = Extract(spark, data_dir)["raw_orders"]
    return quality.at_least_one(orders, "shipped_date", by="customer_number")


CHECK_AT_LEAST_ONE_SQL = """
SELECT customer_number, CAST(0 AS BIGINT) AS filler_column FROM raw_orders
GROUP BY customer_number HAVING bool_and(shipped_date IS NULL)
"""


def check_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with only one distinct sale price."""
    order_lines = Extract(spark, data_dir)["raw_orderdetails"]
    return quality.not_constant(order_lines, "price_each", by="product_code")


CHECK_NOT_CONSTANT_SQL = """
SELECT product_code, count(DISTINCT price_each) AS filler_column FROM raw_orderdetails
GROUP BY product_code HAVING filler_column = 1
"""


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with a non-null shipped date on fewer than 90% of their orders."""
    orders = Extract(spark, data_dir)["raw_orders"]
    return quality.not_null_proportion(
        orders, "shipped_date", at_least=0.9, by="customer_number"
    )


CHECK_NOT_NULL_PROPORTION_SQL = """
SELECT customer_number, count(shipped_date) / count(*) AS not_null_proportion FROM raw_orders
GROUP BY customer_number HAVING 10 * count(shipped_date) < 9 * count(*)
"""


def check_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose latest order update was captured over 30 days before 1 April 2025."""
    updates = Extract(spark, data_dir)["order_updates"]
    now = datetime(2025, 4, 1)
    return quality.recency(
        updates, "captured_at", "day", 30, by="customer_number", now=now
    )


CHECK_RECENCY_SQL = """
SELECT customer_number, max(captured_at) AS most_recent, TIMESTAMP '2025-03-02' AS threshold
FROM order_updates GROUP BY customer_number HAVING most_recent < threshold
"""


def check_sequential_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in the line numbers of each order."""
    order_lines = Extract(spark, data_dir)["raw_orderdetails"]
    return quality.sequential_values(
        order_lines, "order_line_number", by="order_number"
    )


CHECK_SEQUENTIAL_LINES_SQL = """
SELECT order_number, order_line_number,
       lag(order_line_number) OVER (PARTITION BY order_number ORDER BY order_line_number)
           AS previous_order_line_number
FROM raw_orderdetails WHERE order_line_number IS NOT NULL
QUALIFY CAST(order_line_number AS HUGEINT) - previous_order_line_number <> 1
"""


def check_sequential_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in the order numbers across the whole table."""
    return quality.sequential_values(
        Extract(spark, data_dir)["raw_orders"], "order_number"
    )


CHECK_SEQUENTIAL_ORDERS_SQL = """
SELECT order_number, lag(order_number) OVER (ORDER BY order_number) AS previous_order_number
FROM raw_orders WHERE order_number IS NOT NULL
QUALIFY CAST(order_number AS HUGEINT) - previous_order_number <> 1
"""


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose order count differs between the current and prior extracts."""
    extract = Extract(spark, data_dir)
    return quality.cardinality_equality(
        extract["raw_orders"],
        "customer_number",
        extract["prior_orders"],
        "customer_number",
    )


CHECK_CARDINALITY_EQUALITY_SQL = """
SELECT * FROM (SELECT customer_number, count(*) AS num_rows FROM raw_orders GROUP BY 1
               UNION ALL SELECT customer_number, count(*) FROM prior_orders GROUP BY 1)
GROUP BY ALL HAVING count(*) = 1
"""


def check_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily order counts between the current and prior extracts."""
    extract = Extract(spark, data_dir)
    counts = quality.equal_rowcount(
        extract["raw_orders"], extract["prior_orders"], by="order_date"
    )
    return _store_failure_count("equal_rowcount", counts, data_dir)


CHECK_EQUAL_ROWCOUNT_SQL = """
SELECT order_date_a, order_date_b, count_a, count_b, abs(count_a - count_b) AS diff_count
FROM (SELECT order_date AS order_date_a, count(*) AS count_a FROM raw_orders GROUP BY 1)
FULL JOIN (SELECT order_date AS order_date_b, count(*) AS count_b FROM prior_orders GROUP BY 1)
    ON order_date_a = order_date_b
"""


def check_fewer_rows_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each customer has fewer payments than orders."""
    extract = Extract(spark, data_dir)
    payments = extract["raw_payments"]
    orders = extract["raw_orders"]
    counts = quality.fewer_rows_than(payments, orders, by="customer_number")
    return _store_failure_count("fewer_rows_than", counts, data_dir)


CHECK_FEWER_ROWS_THAN_SQL = """
SELECT a.customer_number AS customer_number_a, b.customer_number AS customer_number_b,
       a.n AS count_our_model, b.n AS count_comparison_model,
       CASE sign(a.n - b.n) WHEN 1 THEN a.n - b.n WHEN 0 THEN 1 ELSE 0 END AS row_count_delta
FROM (SELECT customer_number, count(*) AS n FROM raw_payments GROUP BY 1) a
FULL JOIN (SELECT customer_number, count(*) AS n FROM raw_orders GROUP BY 1) b
    ON a.customer_number = b.customer_number
"""


def check_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric difference of the order rows in the current and prior extracts."""
    extract = Extract(spark, data_dir)
    diff_df = quality.equality(extract["raw_orders"], extract["prior_orders"])
    return _store_failure_count("equality", diff_df, data_dir)


CHECK_EQUALITY_SQL = """
SELECT 'a_minus_b' AS which_diff, * FROM (FROM raw_orders EXCEPT FROM prior_orders)
UNION ALL SELECT 'b_minus_a', * FROM (FROM prior_orders EXCEPT FROM raw_orders)
"""


def source_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the packaged checks on the source tables and return a single report."""
    checks = quality.packaged_checks("source")
    report = quality.check_report(spark, Extract(spark, data_dir), checks)
    return report.select("check_name", "severity", "failures", "status")


SOURCE_CHECK_SUITE_SQL = """
SELECT check_name, severity, failures,
       CASE WHEN severity = 'error' AND failures > error_above THEN 'fail'
            WHEN failures > warn_above THEN 'warn' ELSE 'pass' END AS status
FROM (VALUES
    ('shipped_has_date', 'warn', 0, 0,
     (SELECT count(*) FROM raw_orders WHERE status = 'Shipped' AND shipped_date IS NULL)),
    ('order_unique', 'error', 0, 100,
     (SELECT count(*) FROM (SELECT 1 FROM raw_orders GROUP BY order_number
                            HAVING count(order_number) > 1))),
    ('price_positive', 'error', 10, 1000,
     (SELECT count(*) FROM raw_orderdetails WHERE price_each <= 0)),
    ('quantity_limit', 'error', 0, 0,
     (SELECT count(*) FROM raw_orderdetails WHERE quantity_ordered > 10000)),
    ('line_has_order', 'error', 0, 0,
     (SELECT count(order_number) FROM raw_orderdetails ANTI JOIN raw_orders USING (order_number))),
    ('payment_has_customer', 'warn', 100, 0,
     (SELECT count(customer_number) FROM raw_payments
      ANTI JOIN raw_customers USING (customer_number) WHERE amount > 0))
) AS checks(check_name, severity, warn_above, error_above, failures)
"""


def star_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact and the customer dimension, and run the star schema checks on them."""
    star = NaturalStar(Extract(spark, data_dir), require_calendar=False)
    target = Warehouse.scratch(spark, "star_checks", data_dir).star
    tables = {table: star[table] for table in ("fact_sales", "dim_customer")}
    parallel_map(
        spark, lambda table: target.materialize_table(table, tables[table]), tables
    )
    report = quality.check_report(spark, target, quality.packaged_checks("star"))
    return report.selectExpr(
        "table_name", "column_name", "rule AS check_name", "failures", "status"
    )


STAR_CHECK_REPORT_SQL = f"""
WITH {NATURAL_STAR_CTES}
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (VALUES
    ('fact_sales', 'order_date_key', 'not_null',
     (SELECT count(*) - count(order_date_key) FROM f_sales)),
    ('fact_sales', 'product_key', 'not_null', (SELECT count(*) - count(product_key) FROM f_sales)),
    ('fact_sales', 'customer_key', 'not_null',
     (SELECT count(*) - count(customer_key) FROM f_sales)),
    ('fact_sales', 'customer_key', 'relationships',
     (SELECT count(customer_key) FROM f_sales ANTI JOIN d_customer USING (customer_key))),
    ('dim_customer', 'customer_key', 'not_null',
     (SELECT count(*) - count(customer_key) FROM d_customer)),
    ('dim_customer', 'customer_key', 'unique',
     (SELECT count(*) FROM (SELECT 1 FROM d_customer GROUP BY customer_key
                            HAVING count(customer_key) > 1)))
) AS checks(table_name, column_name, check_name, failures)
"""
