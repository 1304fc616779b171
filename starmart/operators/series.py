"""Gap-free number series and date spines, generated in parallel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import add_periods, intervals_between
from starmart.functions.columns import Expression, as_column
from starmart.functions.dates import WHOLE_DAY_PARTS, normalize_date_part


class EmptySeriesError(ValueError):
    """Raised for an empty series, which would silently drop all rows in downstream joins."""


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Generate the integers from 1 to ``upper_bound`` inclusive as ``generated_number``."""
    if upper_bound < 1:
        raise EmptySeriesError(f"The series from 1 to {upper_bound} is empty.")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def date_spine(
    spark: SparkSession,
    datepart: str,
    start: Expression,
    end: Expression,
    include_end: bool = False,
) -> DataFrame:
    """Generate a date spine from ``start`` in steps of one ``datepart``, as ``date_<datepart>``.

    The period containing ``end`` is excluded unless ``include_end`` is set. Values are dates if
    ``start`` is a date and the step spans whole days, and ``timestamp_ntz`` otherwise. Raises
    ``EmptySeriesError`` if the series is empty.
    """
    unit = normalize_date_part(datepart)
    bounds = spark.sql("VALUES (0)").select(
        as_column(start).cast("timestamp_ntz").alias("first"),
        as_column(end).cast("timestamp_ntz").alias("last"),
        (F.typeof(as_column(start)) == "date").alias("starts_on_date"),
    )
    length = intervals_between("first", "last", unit) + int(include_end)
    start_ts, end_ts, start_is_date, num_periods = bounds.select("*", length).first()
    if num_periods is None or num_periods < 1:
        raise EmptySeriesError(
            f"The series of {unit}s from {start_ts} to {end_ts} is empty."
        )

    date_col = add_periods(start_ts, unit, F.col("generated_number") - 1)
    if start_is_date and unit in WHOLE_DAY_PARTS:
        date_col = date_col.cast("date")
    return generate_series(spark, num_periods).select(date_col.alias(f"date_{unit}"))
