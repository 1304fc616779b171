"""Queries that build the generated-key star schema, per table and as the full daily job.

Generated surrogate keys have no business meaning, so each table is returned with the natural keys
looked up from the stored dimensions through its foreign keys.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart import plans
from starmart.models import DIMENSIONS
from starmart.operators import lookup
from starmart.sources import Extract, Schema, Warehouse

_NATURAL_KEYS = {
    "product": "product_code",
    "customer": "customer_number",
    "employee": "employee_number",
    "office": "office_code",
}
_UP_TO_CUSTOMER = ("dim_office", "dim_employee", "dim_customer")

GENERATED_STAR_CTES = """
g_date AS (
    SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, CAST(day AS DATE) AS full_date
    FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS day
          FROM raw_orders)
), g_office AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY t) AS office_key, * FROM raw_offices t
), g_employee AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY t) AS employee_key, *
    FROM (SELECT employee_number, last_name, first_name, job_title, email, office_key,
                 reports_to AS reports_to_employee_number
          FROM raw_employees LEFT JOIN g_office USING (office_code)) t
), g_customer AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY t) AS customer_key, *
    FROM (SELECT customer_number, customer_name, contact_last_name, contact_first_name, phone,
                 city, state, country, credit_limit, employee_key AS sales_rep_employee_key
          FROM raw_customers LEFT JOIN g_employee ON sales_rep_employee_number = employee_number) t
), g_product AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY t) AS product_key, *
    FROM (SELECT product_code, product_name, product_scale, product_vendor, buy_price, msrp,
                 product_line, text_description
          FROM raw_products LEFT JOIN raw_productlines USING (product_line)) t
), g_payments AS (
    SELECT date_key AS payment_date_key, customer_key, check_number, amount, customer_number
    FROM raw_payments JOIN g_customer USING (customer_number)
    JOIN g_date ON payment_date = full_date
), g_sales AS (
    SELECT ordered.date_key AS order_date_key, shipped.date_key AS shipped_date_key, product_key,
           customer_key, employee_key, office_key, order_number, order_line_number,
           status AS order_status, quantity_ordered, price_each,
           quantity_ordered * price_each AS total_line_amount,
           (price_each - buy_price) * quantity_ordered AS profit,
           product_code, customer_number, employee_number, office_code, order_date
    FROM raw_orders JOIN raw_orderdetails USING (order_number)
    JOIN g_product USING (product_code) JOIN g_customer USING (customer_number)
    JOIN g_date ordered ON order_date = ordered.full_date
    LEFT JOIN g_date shipped ON shipped_date = shipped.full_date
    LEFT JOIN g_employee ON sales_rep_employee_key = employee_key
    LEFT JOIN g_office USING (office_key)
)"""


def _load_star_tables(spark: SparkSession, data_dir: str, *tables: str) -> Schema:
    target = Warehouse.scratch(spark, f"etl_{tables[-1]}", data_dir).generated_star
    plans.build_star_etl(Extract(spark, data_dir), target, tables)
    return target


def _with_natural_keys(star: Schema, table: str, *entities: str) -> DataFrame:
    df = star[table]
    for entity in entities:
        df = lookup(df, star[f"dim_{entity}"], f"{entity}_key", _NATURAL_KEYS[entity])
    return df


def etl_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension, including the last order date, with Monday as weekday 0."""
    return _load_star_tables(spark, data_dir, "dim_date")["dim_date"]


ETL_DIM_DATE_SQL = f"""
WITH {GENERATED_STAR_CTES}
SELECT date_key, full_date, dayname(full_date) AS day_name,
       CAST(isodow(full_date) - 1 AS INTEGER) AS day_of_week,
       CAST(day(full_date) AS INTEGER) AS day_of_month, monthname(full_date) AS month_name,
       CAST(month(full_date) AS INTEGER) AS month_of_year,
       CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(year(full_date) AS INTEGER) AS year,
       isodow(full_date) >= 6 AS is_weekend
FROM g_date
"""


def etl_dim_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the office dimension with surrogate keys."""
    return _load_star_tables(spark, data_dir, "dim_office")["dim_office"]


ETL_DIM_OFFICE_SQL = f"WITH {GENERATED_STAR_CTES} SELECT * FROM g_office"


def etl_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension with surrogate keys and product line descriptions."""
    return _load_star_tables(spark, data_dir, "dim_product")["dim_product"]


ETL_DIM_PRODUCT_SQL = f"WITH {GENERATED_STAR_CTES} SELECT * FROM g_product"


def etl_dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employee dimension with employee and office surrogate keys."""
    star = _load_star_tables(spark, data_dir, "dim_office", "dim_employee")
    return _with_natural_keys(star, "dim_employee", "office")


ETL_DIM_EMPLOYEE_SQL = f"""
WITH {GENERATED_STAR_CTES}
SELECT e.*, office_code FROM g_employee e LEFT JOIN g_office USING (office_key)
"""


def etl_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension with customer and sales rep surrogate keys."""
    star = _load_star_tables(spark, data_dir, *_UP_TO_CUSTOMER)
    return lookup(
        star["dim_customer"],
        star["dim_employee"],
        on=("sales_rep_employee_key", "employee_key"),
        take={"rep_employee_number": "employee_number"},
    )


ETL_DIM_CUSTOMER_SQL = f"""
WITH {GENERATED_STAR_CTES}
SELECT c.*, employee_number AS rep_employee_number
FROM g_customer c LEFT JOIN g_employee ON sales_rep_employee_key = employee_key
"""


def etl_fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments that match the customer and date dimensions, with surrogate keys."""
    star = _load_star_tables(
        spark, data_dir, *_UP_TO_CUSTOMER, "dim_date", "fact_payments"
    )
    return _with_natural_keys(star, "fact_payments", "customer")


ETL_FACT_PAYMENTS_SQL = f"WITH {GENERATED_STAR_CTES} SELECT * FROM g_payments"


def etl_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order lines matching the date, product and customer dimensions, with surrogate keys."""
    star = _load_star_tables(spark, data_dir, *DIMENSIONS, "fact_sales")
    return _with_natural_keys(star, "fact_sales", *_NATURAL_KEYS)


ETL_FACT_SALES_SQL = (
    f"WITH {GENERATED_STAR_CTES} SELECT * EXCLUDE (order_date) FROM g_sales"
)


def build_star_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full generated-key star schema and return summary metrics for each table."""
    target = Warehouse.scratch(spark, "etl", data_dir).generated_star
    plans.build_star_etl(Extract(spark, data_dir), target)
    return plans.star_summary(target)


BUILD_STAR_ETL_SQL = f"""
WITH {GENERATED_STAR_CTES}
SELECT 'fact_sales' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS distinct_keys,
       sum(total_line_amount) AS amount_total
FROM g_sales
UNION ALL SELECT 'fact_payments', count(*), NULL, sum(amount) FROM g_payments
UNION ALL SELECT 'dim_date', count(*), count(*), NULL FROM g_date
UNION ALL SELECT 'dim_office', count(*), count(*), NULL FROM g_office
UNION ALL SELECT 'dim_employee', count(*), count(*), NULL FROM g_employee
UNION ALL SELECT 'dim_customer', count(*), count(*), NULL FROM g_customer
UNION ALL SELECT 'dim_product', count(*), count(*), NULL FROM g_product
"""
