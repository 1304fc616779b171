"""Operators that extract values from one query to parameterize another."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.columns import Expression, as_column, literal, named
from starmart.operators.ordering import assign_keys


def single_value(query: DataFrame, default: object = None) -> Column:
    """Return the first column of a query's first row as a scalar subquery.

    ``default`` is used only if the query is empty; a null value stays null. Spark evaluates the
    subquery once and can push a comparison with its result down to a file scan.
    """
    value = F.when(F.count("*") > 0, F.first(named(query.columns[0]))).otherwise(
        literal(default)
    )
    return query.limit(1).agg(value).scalar()


def column_values(
    spark: SparkSession,
    table: DataFrame | str,
    column: Expression,
    order_by: Expression = "count(*)",
    descending: bool = True,
    max_records: int | None = None,
    default: Sequence[object] | None = None,
    where: Expression = True,
) -> DataFrame:
    """Return distinct column values, including null, as ``position``, ``value`` and ``n_records``.

    Values are ranked by the aggregate ``order_by``, with ties broken by value. ``table`` is a
    DataFrame or a catalog table name. If the table is missing or no row matches ``where``, the
    ``default`` values are returned with a count of 0. A missing table without a default raises
    ``LookupError``.
    """
    if isinstance(table, str):
        if spark.catalog.tableExists(table):
            table = spark.table(table)
        elif default is None:
            raise LookupError(f"Table {table} does not exist and no default was given.")
        else:
            return _default_values(spark, default)
    filtered_df = table.where(as_column(where))
    if default is not None and filtered_df.isEmpty():
        return _default_values(spark, default)

    counts_df = filtered_df.groupBy(as_column(column).alias("value")).agg(
        F.count("*").alias("n_records"), as_column(order_by).alias("score")
    )
    sort_order = [
        F.desc_nulls_last("score") if descending else F.asc_nulls_last("score"),
        F.asc_nulls_last("value"),
    ]
    if max_records is None:
        ranked_df = assign_keys(counts_df, "position", sort_order)
    else:
        position = F.row_number().over(Window.orderBy(*sort_order)).cast("bigint")
        ranked_df = (
            counts_df.orderBy(*sort_order)
            .limit(max_records)
            .withColumn("position", position)
        )
    return ranked_df.select("position", "value", "n_records")


def _default_values(spark: SparkSession, values: Sequence[object]) -> DataFrame:
    exploded_df = spark.range(1).select(F.posexplode(F.array(*map(literal, values))))
    return exploded_df.selectExpr(
        "pos + 1L AS position", "col AS value", "0L AS n_records"
    )
