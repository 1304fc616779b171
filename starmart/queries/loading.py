"""Queries that ingest source tables into the landing schema, and export or load delimited files."""

from pyspark.sql import DataFrame, SparkSession

from starmart import plans, sources
from starmart.sources import Extract, Warehouse
from starmart.sources.schemas import SOURCE_SCHEMAS

_PAYMENT_COLUMNS = SOURCE_SCHEMAS["raw_payments"]


def load_and_profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the eight source tables into a landing schema and profile every column."""
    landing = Warehouse.scratch(spark, "land", data_dir).landing
    plans.land_tables(Extract(spark, data_dir), landing)
    return plans.column_profile(landing)


LAND_RAW_TABLES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({name} IS NULL) AS null_count,
           CAST({f"coalesce(sum(length({name})), 0)" if dtype == "string" else "NULL"} AS BIGINT)
               AS text_length
    FROM {table}"""
    for table, schema_ddl in SOURCE_SCHEMAS.items()
    for name, dtype in map(str.split, schema_ddl.split(","))
)


def land_table_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customers as sanitized delimited files, then bulk load them with strict validation."""
    target = Warehouse.scratch(spark, "land_bulk", data_dir)
    staging = f"{target.location}/staging"
    plans.land_tables_in_bulk(
        Extract(spark, data_dir), staging, target.landing, ["raw_customers"]
    )
    return target.landing["raw_customers"]


LAND_TABLE_BULK_SQL = r"""
SELECT customer_number,
       nullif(regexp_replace(
           COLUMNS(* EXCLUDE (customer_number, sales_rep_employee_number, credit_limit)),
           '[\n\r|"`]', ' ', 'g'), '') AS "\0",
       CAST(sales_rep_employee_number AS BIGINT) AS sales_rep_employee_number, credit_limit
FROM raw_customers
"""


def export_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders as pipe-delimited files for a bulk loader, and return the written lines."""
    output_dir = f"{Warehouse.scratch(spark, 'export', data_dir).location}/raw_orders"
    sources.export_delimited(Extract(spark, data_dir)["raw_orders"], output_dir)
    return spark.read.text(output_dir).toDF("line_text")


EXPORT_DELIMITED_SQL = r"""
SELECT concat(order_number, '|', order_date, '|', required_date, '|', shipped_date, '|',
              regexp_replace(status, '[\n\r|"`]', ' ', 'g'), '|',
              regexp_replace(comments, '[\n\r|"`]', ' ', 'g'), '|', customer_number) AS line_text
FROM raw_orders
"""

_PARSED_PAYMENT_LINES = r"""
cut AS (
    SELECT *, regexp_full_match(line_text, '(`[^`]*`|[^`|]*)(\|(`[^`]*`|[^`|]*)){3}') AS shaped,
           list_transform(regexp_extract_all(line_text || '|', '(`[^`]*`|[^`|]*)\|', 1),
                          lambda field: nullif(trim(field, '`'), '')) AS f
    FROM payment_file_lines
), parsed AS (
    SELECT file_name, line_number, line_text,
           if(regexp_full_match(f[1], '-?\d+'), try_cast(f[1] AS BIGINT), NULL) AS customer_number,
           f[2] AS check_number,
           if(regexp_full_match(f[3], '\d{4}-\d\d-\d\d') AND f[3] >= '0001',
              try_cast(f[3] AS DATE), NULL) AS payment_date,
           if(regexp_full_match(f[4], '-?\d+(\.\d+)?([eE][-+]?\d+)?'),
              try_cast(f[4] AS DOUBLE), NULL) AS amount,
           CASE WHEN NOT shaped THEN 'shape'
                WHEN f[1] IS NOT NULL AND customer_number IS NULL THEN 'customer_number'
                WHEN f[3] IS NOT NULL AND payment_date IS NULL THEN 'payment_date'
                WHEN f[4] IS NOT NULL AND amount IS NULL THEN 'amount' END AS reason
    FROM cut
)"""


def bulk_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending payment files into a new table, rejecting any file with a malformed line."""
    landing = Warehouse.scratch(spark, "payment_files").landing
    file_lines = Extract(spark, data_dir)["payment_file_lines"]
    plans.load_files(file_lines, _PAYMENT_COLUMNS, landing, "file_payments")
    return plans.loaded_rows(landing, "file_payments")


BULK_LOAD_FILES_SQL = f"""
WITH {_PARSED_PAYMENT_LINES}
SELECT file_name, line_number, customer_number, check_number, payment_date, amount
FROM parsed WHERE file_name NOT IN (SELECT file_name FROM parsed WHERE reason IS NOT NULL)
"""


def bulk_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payment file lines that would abort a load, with the rejection reason."""
    return plans.bad_lines(
        Extract(spark, data_dir)["payment_file_lines"], _PAYMENT_COLUMNS
    )


BULK_LOAD_ERRORS_SQL = f"""
WITH {_PARSED_PAYMENT_LINES}
SELECT file_name, line_number, line_text, reason FROM parsed WHERE reason IS NOT NULL
"""
