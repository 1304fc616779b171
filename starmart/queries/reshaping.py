"""Table operators applied to the sales tables: unions, pivots, key assignment and series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import operators
from starmart.analytics.sales import monthly_units_by_line
from starmart.functions import whole_number
from starmart.sources import Extract, Warehouse
from starmart.sources.schemas import CHANGE_ORDER_DESC, ORDER_STATUSES


def union_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the non-cancelled orders from both extracts and the CDC feed, tagged by source."""
    extract = Extract(spark, data_dir)
    return operators.union_tables(
        {
            table: extract[table]
            for table in ("prior_orders", "raw_orders", "order_updates")
        },
        column_types={"customer_number": "string"},
        exclude=["COMMENTS"],
        where="status != 'Cancelled'",
    )


UNION_RELATIONS_SQL = """
SELECT * EXCLUDE (comments) REPLACE (CAST(customer_number AS VARCHAR) AS customer_number)
FROM (SELECT 'prior_orders' AS source_relation, * FROM prior_orders
      UNION ALL BY NAME SELECT 'raw_orders' AS source_relation, * FROM raw_orders
      UNION ALL BY NAME SELECT 'order_updates' AS source_relation, * FROM order_updates)
WHERE status <> 'Cancelled'
"""


def select_all_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all product columns except description and stock, adding a name prefix and suffix."""
    return operators.select_except(
        Extract(spark, data_dir)["raw_products"],
        exclude=["PRODUCT_DESCRIPTION", "Quantity_In_Stock", "no_such_column"],
        prefix="src_",
        suffix="_v1",
    )


SELECT_ALL_EXCEPT_SQL = r"""
SELECT COLUMNS(* EXCLUDE (product_description, quantity_in_stock)) AS "src_\0_v1" FROM raw_products
"""


def select_join_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join employees to their managers, selecting each side's columns by its alias."""
    employees = Extract(spark, data_dir)["raw_employees"]
    join_condition = whole_number("staff.reports_to") == F.col("boss.employee_number")
    joined = employees.alias("staff").join(
        employees.alias("boss"), join_condition, "left"
    )
    employee_cols = operators.columns_of(
        joined, ["EXTENSION", "Email"], relation_alias="staff"
    )
    excluded = ["extension", "EMAIL", "Reports_To"]
    manager_cols = operators.columns_of(
        joined, excluded, prefix="manager_", relation_alias="boss"
    )
    return joined.select(*employee_cols, *manager_cols)


SELECT_JOIN_SIDES_SQL = """
SELECT staff.* EXCLUDE (extension, email), boss.employee_number AS manager_employee_number,
       boss.last_name AS manager_last_name, boss.first_name AS manager_first_name,
       boss.office_code AS manager_office_code, boss.job_title AS manager_job_title
FROM raw_employees staff LEFT JOIN raw_employees boss ON staff.reports_to = boss.employee_number
"""


def empty_text_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings with null in the customers table."""
    return operators.empty_to_null(Extract(spark, data_dir)["raw_customers"])


EMPTY_TEXT_TO_NULL_SQL = r"""
SELECT customer_number,
       nullif(COLUMNS(* EXCLUDE (customer_number, sales_rep_employee_number, credit_limit)), '')
           AS "\0",
       sales_rep_employee_number, credit_limit
FROM raw_customers
"""


def filter_by_single_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders placed after the latest order date in the prior extract."""
    extract = Extract(spark, data_dir)
    dates = (
        extract["prior_orders"]
        .select("order_date")
        .orderBy(F.desc_nulls_last("order_date"))
    )
    cutoff = operators.single_value(dates, default=date(1900, 1, 1))
    orders = extract["raw_orders"].select(
        "order_number", "order_date", "customer_number"
    )
    return orders.withColumn("cutoff", cutoff).where("order_date > cutoff")


FILTER_BY_SINGLE_VALUE_SQL = """
SELECT order_number, order_date, customer_number, cutoff
FROM raw_orders,
     (SELECT if(count(*) = 0, DATE '1900-01-01', max(order_date)) AS cutoff FROM prior_orders)
WHERE order_date > cutoff
"""


def group_by_leading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines and units by the table's first two columns, order and product."""
    order_lines = Extract(spark, data_dir)["raw_orderdetails"]
    aggregates = F.count("*").alias("line_count"), F.sum("quantity_ordered").alias(
        "units"
    )
    return operators.group_by_first(order_lines, 2, *aggregates)


GROUP_BY_LEADING_COLUMNS_SQL = """
SELECT order_number, product_code, count(*) AS line_count,
       CAST(sum(quantity_ordered) AS BIGINT) AS units
FROM raw_orderdetails GROUP BY ALL
"""


def pivot_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each customer's order counts into one column per valid status."""
    orders = Extract(spark, data_dir)["raw_orders"]
    return operators.pivot(
        orders,
        "customer_number",
        "status",
        ORDER_STATUSES,
        prefix="n_",
        slugify_names=True,
    )


PIVOT_ORDER_STATUS_SQL = """
SELECT customer_number,
       count(*) FILTER (status = 'Shipped') AS n_shipped,
       count(*) FILTER (status = 'Open') AS n_open,
       count(*) FILTER (status = 'On Hold') AS n_on_hold,
       count(*) FILTER (status = 'Back-Ordered') AS n_back_ordered,
       count(*) FILTER (status = 'Cancelled') AS n_cancelled,
       count(*) FILTER (status = 'Returned') AS n_returned
FROM raw_orders GROUP BY customer_number
"""


def pivot_discovered_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a dynamic pivot of monthly units by product line, and return it unpivoted."""
    reports = Warehouse.scratch(spark, "monthly_units", data_dir).reports
    reports.materialize_table(
        "monthly_units", monthly_units_by_line(Extract(spark, data_dir))
    )
    return operators.unpivot(
        reports["monthly_units"],
        keep=["order_month"],
        cast_to="bigint",
        field_name="column_name",
        value_name="units",
    )


PIVOT_DISCOVERED_VALUES_SQL = """
WITH products AS (
    SELECT product_code, 'units_' || regexp_replace(
        regexp_replace(lower(product_line), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g') AS name
    FROM raw_products
), sold AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, name,
           sum(quantity_ordered) AS units
    FROM raw_orderdetails JOIN raw_orders USING (order_number) JOIN products USING (product_code)
    GROUP BY ALL
)
SELECT order_month, column_name,
       CAST(coalesce(sum(units) FILTER (name = column_name), 0) AS BIGINT) AS units
FROM sold, (SELECT DISTINCT name AS column_name FROM products WHERE name IS NOT NULL)
GROUP BY ALL
"""


def unpivot_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each order's columns, except comments, into rows of field name and string value."""
    orders = Extract(spark, data_dir)["raw_orders"]
    return operators.unpivot(orders, keep=["ORDER_NUMBER"], remove=["Comments"])


UNPIVOT_ORDER_FIELDS_SQL = " UNION ALL ".join(
    f"SELECT order_number, '{name}' AS field_name, CAST({name} AS VARCHAR) AS value FROM raw_orders"
    for name in (
        "order_date",
        "required_date",
        "shipped_date",
        "status",
        "customer_number",
    )
)


def deduplicate_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the CDC records, keeping the latest version of each order."""
    updates = Extract(spark, data_dir)["order_updates"]
    return operators.deduplicate(updates, "order_number", CHANGE_ORDER_DESC)


DEDUPLICATE_LATEST_SQL = """
SELECT DISTINCT ON (order_number) * FROM order_updates ORDER BY captured_at DESC, update_id DESC
"""


def assign_dense_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign payments deterministic, consecutive surrogate keys from 1, in natural-key order."""
    return operators.assign_keys(
        Extract(spark, data_dir)["raw_payments"], "payment_key"
    )


ASSIGN_DENSE_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY customer_number NULLS LAST, check_number NULLS LAST,
                                   payment_date NULLS LAST, amount NULLS LAST) AS payment_key, *
FROM raw_payments
"""


def column_values_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 most frequently ordered product codes."""
    order_lines = Extract(spark, data_dir)["raw_orderdetails"]
    top_products = operators.column_values(
        spark,
        order_lines,
        "product_code",
        max_records=100,
        where="quantity_ordered > 0",
    )
    return top_products.withColumn("position", F.col("position").cast("int"))


COLUMN_VALUES_BY_FREQUENCY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, product_code NULLS LAST) AS INTEGER)
           AS position,
       product_code AS value, count(*) AS n_records
FROM raw_orderdetails WHERE quantity_ordered > 0 GROUP BY product_code ORDER BY 1 LIMIT 100
"""


def number_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the integers from 1 to the number of order lines."""
    return operators.generate_series(
        spark, Extract(spark, data_dir)["raw_orderdetails"].count()
    )


NUMBER_SERIES_SQL = (
    "SELECT row_number() OVER () AS generated_number FROM raw_orderdetails"
)


def period_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate hourly, daily and monthly date spines between the first and last CDC timestamps."""
    updates = Extract(spark, data_dir)["order_updates"]
    start, end = updates.agg(F.min("captured_at"), F.max("captured_at")).first()
    spines = {
        datepart: operators.date_spine(spark, datepart, start, end).toDF("spine_time")
        for datepart in ("hour", "day", "month")
    }
    return operators.union_tables(spines, source_column="datepart")


PERIOD_SPINE_SQL = " UNION ALL ".join(f"""
    SELECT '{unit}' AS datepart, opening + INTERVAL (i) {unit} AS spine_time
    FROM (SELECT min(captured_at) AS opening,
                 unnest(range(date_diff('{unit}', date_trunc('{unit}', min(captured_at)),
                                        date_trunc('{unit}', max(captured_at))))) AS i
          FROM order_updates)""" for unit in ("hour", "day", "month"))
