"""Queries that apply the column functions to the sales tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import functions
from starmart.analytics.staff import office_distances
from starmart.sources import Extract


def intervals_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the day, month, quarter and year boundaries between order date and shipped date."""
    interval_columns = [
        functions.intervals_between("order_date", "shipped_date", unit).alias(
            f"n_{unit}s"
        )
        for unit in ("day", "month", "quarter", "year")
    ]
    orders = Extract(spark, data_dir)["raw_orders"]
    return orders.select(
        "order_number", "order_date", "shipped_date", *interval_columns
    )


INTERVALS_BETWEEN_SQL = """
SELECT order_number, order_date, shipped_date,
       date_diff('day', order_date, shipped_date) AS n_days,
       date_diff('month', order_date, shipped_date) AS n_months,
       date_diff('quarter', order_date, shipped_date) AS n_quarters,
       date_diff('year', order_date, shipped_date) AS n_years
FROM raw_orders
"""


def hash_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a hashed surrogate key per order line, and a legacy key treating null as empty."""
    key_columns = ["order_number", "order_line_number", "product_code"]
    return Extract(spark, data_dir)["raw_orderdetails"].select(
        *key_columns,
        functions.surrogate_key(key_columns).alias("line_key"),
        functions.surrogate_key(key_columns, null_marker="").alias("legacy_key"),
    )


HASH_SURROGATE_KEYS_SQL = """
SELECT order_number, order_line_number, product_code,
       md5(coalesce(CAST(order_number AS VARCHAR), '_surrogate_key_null_') || '-'
           || coalesce(CAST(order_line_number AS VARCHAR), '_surrogate_key_null_') || '-'
           || coalesce(product_code, '_surrogate_key_null_')) AS line_key,
       md5(concat(order_number, '-', order_line_number, '-', product_code)) AS legacy_key
FROM raw_orderdetails
"""


def null_safe_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null-safe sum, difference and ratio of each product's MSRP and buy price."""
    return Extract(spark, data_dir)["raw_products"].select(
        "product_code",
        "buy_price",
        "msrp",
        functions.safe_add(["msrp", "buy_price"]).alias("price_sum"),
        functions.safe_subtract(["msrp", "buy_price"]).alias("margin"),
        functions.safe_divide("msrp", "buy_price").alias("markup"),
    )


NULL_SAFE_ARITHMETIC_SQL = """
SELECT product_code, buy_price, msrp, ifnull(msrp, 0) + ifnull(buy_price, 0) AS price_sum,
       ifnull(msrp, 0) - ifnull(buy_price, 0) AS margin,
       CASE WHEN buy_price <> 0 THEN msrp / buy_price END AS markup
FROM raw_products
"""


def price_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of order line prices with 20 equal-width buckets from 10 to 210."""
    bucket = functions.width_bucket("price_each", 10, 210, 20).alias("bucket")
    order_lines = Extract(spark, data_dir)["raw_orderdetails"]
    return order_lines.groupBy(bucket).agg(
        F.count("*").alias("line_count"),
        F.min("price_each").alias("min_price"),
        F.max("price_each").alias("max_price"),
    )


PRICE_BUCKETS_SQL = """
SELECT CAST(CASE WHEN price_each < 10 THEN 0 WHEN price_each >= 210 THEN 21
                 ELSE floor(floor(price_each) / 10) END AS BIGINT) AS bucket,
       count(*) AS line_count, min(price_each) AS min_price, max(price_each) AS max_price
FROM raw_orderdetails GROUP BY 1
"""


def customer_office_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance from each customer's city to their sales rep's office."""
    return office_distances(Extract(spark, data_dir))


CUSTOMER_OFFICE_DISTANCE_SQL = """
WITH points AS (
    SELECT city, country, cos(radians(latitude)) * cos(radians(longitude)) AS x,
           cos(radians(latitude)) * sin(radians(longitude)) AS y, sin(radians(latitude)) AS z
    FROM city_locations
), chords AS (
    SELECT customer_number, o.office_code,
           sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 + (a.z - b.z) ^ 2) AS chord
    FROM raw_customers c LEFT JOIN raw_employees e ON sales_rep_employee_number = employee_number
    LEFT JOIN raw_offices o ON e.office_code = o.office_code
    LEFT JOIN points a ON c.city = a.city AND c.country = a.country
    LEFT JOIN points b ON o.city = b.city AND o.country = b.country
)
SELECT customer_number, office_code, 2 * 3961 * asin(if(chord > 2, 1, chord / 2)) AS miles,
       miles * 1.60934 AS km
FROM chords
"""


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the host, path and two query parameters from each page URL."""
    return Extract(spark, data_dir)["pages"].select(
        "page_id",
        functions.url_host("url").alias("host"),
        functions.url_path("url").alias("path"),
        functions.url_parameter("url", "source").alias("source_param"),
        functions.url_parameter("url", "page").alias("page_param"),
    )


URL_PARTS_SQL = """
SELECT page_id, regexp_split_to_array(bare, '[/?]')[1] AS host,
       CASE WHEN contains(rest, '/') THEN string_split(rest[strpos(rest, '/') + 1:], '?')[1]
            WHEN contains(rest, '?') THEN '' ELSE rest END AS path,
       nullif(regexp_extract(url, '(?s)source=(.*?)(&|source=|$)', 1), '') AS source_param,
       nullif(regexp_extract(url, '(?s)page=(.*?)(&|page=|$)', 1), '') AS page_param
FROM (SELECT page_id, url, url.replace('http://', '').replace('https://', '') AS rest,
             url.replace('android-app://', '').replace('http://', '').replace('https://', '')
                 AS bare
      FROM pages)
"""


def slugify_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each product name to a slug that can be used as an identifier."""
    slug = functions.slugify("product_name").alias("slug")
    return Extract(spark, data_dir)["raw_products"].select(
        "product_code", "product_name", slug
    )


SLUGIFY_NAMES_SQL = r"""
SELECT product_code, product_name,
       lower(product_name).regexp_replace('[ -]+', '_', 'g').regexp_replace('[^a-z0-9_]', '', 'g')
           .regexp_replace('^(\d)', '_\1') AS slug
FROM raw_products
"""
