"""Calendar dimension covering the order date range."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import calendar_attributes, date_key
from starmart.functions.columns import named
from starmart.operators import EmptySeriesError

DATE_RANGE_COLUMNS = ("min(order_date) AS min_date", "max(order_date) AS max_date")


def get_order_date_range(orders: DataFrame) -> DataFrame:
    """Return one row with the min and max order dates, both null if no order has a date."""
    return orders.selectExpr(*DATE_RANGE_COLUMNS)


def get_calendar_span(
    date_range: DataFrame, include_end: bool, required: bool
) -> tuple[date, int]:
    """Return the start date and day count. Raise ``EmptySeriesError`` if empty and ``required``."""
    [(start_date, end_date)] = date_range.collect()
    num_days = (end_date - start_date).days + include_end if start_date else 0
    if required and not num_days:
        raise EmptySeriesError(
            f"The calendar from {start_date} to {end_date} is empty."
        )
    return start_date or date.max, num_days


def build_calendar(
    spark: SparkSession, span: tuple[date, int], weekday: str
) -> DataFrame:
    """Build one row per day in ``span``. A single partition is enough, even through year 9999."""
    start_date, num_days = span
    full_date = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    dates_df = spark.range(0, num_days, numPartitions=1).select(
        full_date.alias("full_date")
    )
    keyed_df = dates_df.select(date_key("full_date").alias("date_key"), "full_date")
    return keyed_df.withColumns(calendar_attributes("full_date", weekday))


def date_key_in_span(span: tuple[date, int], column: str) -> Column:
    """Return the date key for ``column``, or null if the date is outside ``span``."""
    start_date, num_days = span
    day = named(column).cast("date")
    return F.when(
        F.datediff(day, F.lit(start_date)).between(0, num_days - 1), date_key(day)
    )
