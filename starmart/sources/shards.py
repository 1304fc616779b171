"""Find and union sharded tables, such as those stored as one catalog table per month."""

import re
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import quoted
from starmart.operators import union_tables
from starmart.sources.warehouse import PART_SUFFIXES


def find_tables(
    spark: SparkSession,
    schema_pattern: str,
    table_pattern: str,
    exclude: str = "",
    catalog: str | None = None,
) -> dict[tuple[str, str], DataFrame]:
    """Return the matching tables and views, keyed by lowercase schema and table name.

    Patterns use ILIKE syntax and match the whole name: ``%`` matches any text, ``_`` matches one
    character, and a backslash escapes either. Tables that match ``exclude`` are skipped, as are
    the backing tables of a table with a change log, whose rows would be double-counted.
    """
    quoted_catalog = quoted(catalog or spark.catalog.currentCatalog())
    name = F.col("tableName")
    is_match = name.ilike(table_pattern) & ~name.ilike(exclude) & ~F.col("isTemporary")
    schema_name = F.btrim("namespace", F.lit("`"))
    schemas = spark.sql(f"SHOW SCHEMAS IN {quoted_catalog}").where(
        schema_name.ilike(schema_pattern)
    )
    tables = {}
    for [schema] in schemas.select(schema_name).collect():
        prefix = f"{quoted_catalog}.{quoted(schema)}"
        for [table] in (
            spark.sql(f"SHOW TABLES IN {prefix}").where(is_match).select(name).collect()
        ):
            if not table.endswith(PART_SUFFIXES):
                tables[schema.lower(), table.lower()] = spark.table(
                    f"{prefix}.{quoted(table)}"
                )
    return {key: tables[key] for key in sorted(tables)}


def union_by_pattern(
    spark: SparkSession,
    schema_pattern: str,
    table_pattern: str,
    exclude: str = "",
    catalog: str | None = None,
    **options: Any,
) -> DataFrame:
    """Union the tables matched by ``find_tables``, tagging each row with its ``schema.table``.

    Additional ``options`` are passed to ``union_tables``.
    """
    tables = find_tables(spark, schema_pattern, table_pattern, exclude, catalog)
    if not tables:
        raise LookupError(f"No table matches {schema_pattern}.{table_pattern}.")
    return union_tables({".".join(key): df for key, df in tables.items()}, **options)


def union_by_prefix(
    spark: SparkSession,
    schema: str,
    prefix: str,
    exclude: str = "",
    catalog: str | None = None,
    **options: Any,
) -> DataFrame:
    """Union a schema's tables that start with ``prefix``, tagging each row with its table name.

    Additional ``options`` are passed to ``union_tables``.
    """
    tables = find_tables(
        spark,
        _escape_like_pattern(schema),
        f"{_escape_like_pattern(prefix)}%",
        exclude,
        catalog,
    )
    if not tables:
        raise LookupError(f"No table of {schema} starts with {prefix}.")
    return union_tables({table: df for (_, table), df in tables.items()}, **options)


def _escape_like_pattern(text: str) -> str:
    return re.sub(r"[%_\\]", r"\\\g<0>", text)
