"""Queries that build the natural-key star schema, per table and as two full daily jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import plans
from starmart.models import NaturalStar
from starmart.models.facts import SALES_COLUMNS
from starmart.sources import Extract, Warehouse


def _star_sql(orders: str = "raw_orders", prefix: str = "raw") -> str:
    return f"""
d_date AS (
    SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, CAST(day AS DATE) AS full_date
    FROM (SELECT unnest(range(min(order_date), max(order_date), INTERVAL 1 DAY)) AS day
          FROM {orders})
), d_employee AS (
    SELECT e.employee_number AS employee_key, o.office_code AS office_key, e.employee_number,
           last_name, first_name, job_title, email, o.office_code, reports_to
    FROM {prefix}_employees e LEFT JOIN {prefix}_offices o ON e.office_code = o.office_code
), d_customer AS (
    SELECT customer_number AS customer_key, customer_number, customer_name, contact_last_name,
           contact_first_name, phone, city, state, country, credit_limit,
           employee_key AS sales_rep_employee_key
    FROM raw_customers LEFT JOIN d_employee ON sales_rep_employee_number = employee_number
), d_product AS (
    SELECT product_code AS product_key, product_code, product_name, product_scale, product_vendor,
           buy_price, msrp, p.product_line, text_description
    FROM {prefix}_products p LEFT JOIN {prefix}_productlines l ON p.product_line = l.product_line
), f_payments AS (
    SELECT date_key AS payment_date_key, customer_key, check_number, amount
    FROM raw_payments JOIN d_customer USING (customer_number)
    JOIN d_date ON payment_date = full_date
), f_sales AS (
    SELECT ordered.date_key AS order_date_key, shipped.date_key AS shipped_date_key, product_key,
           customer_key, employee_key, office_key, o.order_number, order_line_number,
           status AS order_status, quantity_ordered, price_each,
           quantity_ordered * price_each AS total_line_amount,
           (price_each - buy_price) * quantity_ordered AS profit, order_date
    FROM {orders} o JOIN {prefix}_orderdetails l ON o.order_number = l.order_number
    LEFT JOIN d_product p ON l.product_code = p.product_code
    LEFT JOIN d_customer c ON o.customer_number = c.customer_number
    LEFT JOIN d_employee ON sales_rep_employee_key = employee_key
    LEFT JOIN d_date ordered ON order_date = ordered.full_date
    LEFT JOIN d_date shipped ON shipped_date = shipped.full_date
)"""


NATURAL_STAR_CTES = _star_sql()
PRIOR_STAR_CTES = _star_sql(orders="prior_orders")


def _stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    target = Warehouse.scratch(spark, table, data_dir).star
    target.materialize_table(table, NaturalStar(Extract(spark, data_dir))[table])
    return target[table]


def stg_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a temp view of the min and max order dates, which bound the date dimension."""
    NaturalStar(Extract(spark, data_dir)).stg_date_range().createOrReplaceTempView(
        "stg_date_range"
    )
    return spark.table("stg_date_range")


STG_DATE_RANGE_SQL = """
SELECT min(order_date) AS min_date, max(order_date) AS max_date FROM raw_orders
"""


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the date dimension from the first order date to the last (exclusive)."""
    return _stored(spark, data_dir, "dim_date")


DIM_DATE_SQL = f"""
WITH {NATURAL_STAR_CTES}
SELECT date_key, full_date, dayname(full_date) AS day_name,
       CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week,
       CAST(day(full_date) AS INTEGER) AS day_of_month, monthname(full_date) AS month_name,
       CAST(month(full_date) AS INTEGER) AS month_of_year,
       CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(year(full_date) AS INTEGER) AS year,
       isodow(full_date) >= 6 AS is_weekend
FROM d_date
"""


def dim_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the office dimension, keyed by office code."""
    return _stored(spark, data_dir, "dim_office")


DIM_OFFICE_SQL = "SELECT office_code AS office_key, * FROM raw_offices"


def dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the employee dimension, keyed by employee number, with an office key."""
    return _stored(spark, data_dir, "dim_employee")


DIM_EMPLOYEE_SQL = f"WITH {NATURAL_STAR_CTES} SELECT * FROM d_employee"


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the customer dimension, keyed by customer number, with a sales rep key."""
    return _stored(spark, data_dir, "dim_customer")


DIM_CUSTOMER_SQL = f"WITH {NATURAL_STAR_CTES} SELECT * FROM d_customer"


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the product dimension, keyed by product code, with product line descriptions."""
    return _stored(spark, data_dir, "dim_product")


DIM_PRODUCT_SQL = f"WITH {NATURAL_STAR_CTES} SELECT * FROM d_product"


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the payments fact, keeping rows that match the customer and date dimensions."""
    return _stored(spark, data_dir, "fact_payments")


FACT_PAYMENTS_SQL = f"WITH {NATURAL_STAR_CTES} SELECT * FROM f_payments"


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the sales fact: order lines with six dimension keys, line amount and profit."""
    target = Warehouse.scratch(spark, "fact_sales", data_dir).star
    plans.store_sales_fact(NaturalStar(Extract(spark, data_dir)), target)
    return target["fact_sales"].select(*SALES_COLUMNS)


FACT_SALES_SQL = f"WITH {NATURAL_STAR_CTES} SELECT * EXCLUDE (order_date) FROM f_sales"


def build_star_elt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source unchanged, rebuild the star schema, and summarize each published table."""
    target = Warehouse.scratch(spark, "elt", data_dir)
    plans.build_star_elt(Extract(spark, data_dir), target)
    return plans.star_summary(target.star).drop("distinct_keys")


BUILD_STAR_ELT_SQL = f"""
WITH {NATURAL_STAR_CTES}
SELECT 'fact_sales' AS table_name, count(*) AS row_count, sum(total_line_amount) AS amount_total
FROM f_sales
UNION ALL SELECT 'fact_payments', count(*), sum(amount) FROM f_payments
UNION ALL SELECT 'dim_date', count(*), NULL FROM d_date
UNION ALL SELECT 'dim_office', count(*), NULL FROM raw_offices
UNION ALL SELECT 'dim_employee', count(*), NULL FROM d_employee
UNION ALL SELECT 'dim_customer', count(*), NULL FROM d_customer
UNION ALL SELECT 'dim_product', count(*), NULL FROM d_product
"""


def build_star_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the source via delimited files, rebuild the star schema, and aggregate sales."""
    target = Warehouse.scratch(spark, "bulk", data_dir)
    plans.build_star_bulk(
        Extract(spark, data_dir), f"{target.location}/staging", target
    )
    sales = target.star["fact_sales"].groupBy("order_status", "office_key")
    return sales.agg(
        F.count("*").alias("line_count"), F.sum("total_line_amount").alias("revenue")
    )


def _landed_sql(table: str, *columns: str) -> str:
    sanitized_columns = ", ".join(
        rf"""nullif(regexp_replace({name}, '[\n\r|"`]', ' ', 'g'), '') AS {name}"""
        for name in columns
    )
    return (
        f"landed_{table} AS (SELECT * REPLACE ({sanitized_columns}) FROM raw_{table})"
    )


BUILD_STAR_BULK_SQL = f"""
WITH {_landed_sql("orders", "status")},
     {_landed_sql("orderdetails", "product_code")},
     {_landed_sql("products", "product_code", "product_line")},
     {_landed_sql("productlines", "product_line")},
     {_landed_sql("employees", "office_code")},
     {_landed_sql("offices", "office_code")},
     {_star_sql(orders="landed_orders", prefix="landed")}
SELECT order_status, office_key, count(*) AS line_count, sum(total_line_amount) AS revenue
FROM f_sales GROUP BY ALL
"""
