"""Batch loading of delimited files, with all-or-nothing semantics per file.

Files are passed as a DataFrame of ``file_name``, ``line_number`` and ``line_text``, so that a large
file can be parsed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.sources import Schema, parse_lines

_LOAD_NUMBER_COLUMN = "load_number"


def bad_lines(lines_df: DataFrame, schema_ddl: str) -> DataFrame:
    """Return the lines that fail to parse against ``schema_ddl``, each with its ``reason``."""
    parsed_df = parse_lines(lines_df, StructType.fromDDL(schema_ddl))
    return parsed_df.where(F.col("reason").isNotNull()).select(
        *lines_df.columns, "reason"
    )


def build_file_report(lines_df: DataFrame, schema_ddl: str) -> DataFrame:
    """Count ``lines`` and ``bad_lines`` per file, with the first bad line's number and reason."""
    reason_counts_df = (
        parse_lines(lines_df, StructType.fromDDL(schema_ddl))
        .groupBy("file_name", "reason")
        .agg(F.count("*").alias("lines"), F.min("line_number").alias("first_line"))
    )
    is_bad = F.col("reason").isNotNull()
    first_bad_line = F.when(is_bad, F.col("first_line"))
    return reason_counts_df.groupBy("file_name").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(is_bad, F.col("lines")).otherwise(0)).alias("bad_lines"),
        F.min(first_bad_line).alias("first_bad_line"),
        F.min_by("reason", first_bad_line).alias("reason"),
    )


def load_files(
    lines_df: DataFrame, schema_ddl: str, target: Schema, table: str
) -> DataFrame:
    """Append files with no bad lines to ``table`` and return the report for the rejected files.

    The report for all files in this run is written to ``<table>_report``. Each run adds one
    partition and skips lines that are already loaded, so reruns do not create duplicates.
    """
    target.materialize_table(f"{table}_report", build_file_report(lines_df, schema_ddl))
    report_df = target[f"{table}_report"]
    rejected_files_df = report_df.where(F.col("bad_lines") > 0)
    pending_df = lines_df.join(rejected_files_df, "file_name", "left_anti")

    table_ddl = (
        f"file_name string, line_number bigint, {schema_ddl}, {_LOAD_NUMBER_COLUMN} int"
    )
    target.create_table(table, table_ddl, partition_by=_LOAD_NUMBER_COLUMN)
    if previous_loads := target.partitions(table):
        existing_df = target[table].join(report_df, "file_name", "left_semi")
        pending_df = pending_df.join(
            existing_df, ["file_name", "line_number"], "left_anti"
        )

    load_number = max(previous_loads, default=0) + 1
    parsed_df = parse_lines(pending_df, StructType.fromDDL(schema_ddl))
    parsed_df = parsed_df.withColumn(_LOAD_NUMBER_COLUMN, F.lit(load_number)).to(
        target[table].schema
    )
    target.overwrite_partitions(table, parsed_df, _LOAD_NUMBER_COLUMN, [load_number])
    return rejected_files_df


def loaded_rows(target: Schema, table: str) -> DataFrame:
    """Return all rows written by ``load_files``, with their file name and line number."""
    return target[table].drop(_LOAD_NUMBER_COLUMN)
