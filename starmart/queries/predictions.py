"""Models trained on historical orders. Those with a holdout period store evaluation metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics.figures import get_query_metrics_schema, store_metrics
from starmart.analytics.forecast import forecast_daily_lines
from starmart.analytics.late_shipments import predict_late_shipments
from starmart.analytics.segments import segment_customers
from starmart.sources import Extract


def late_shipment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the orders placed since July 2024 by their risk of shipping late."""
    prediction = predict_late_shipments(
        Extract(spark, data_dir), split_date=date(2024, 7, 1)
    )
    store_metrics(
        get_query_metrics_schema(spark, data_dir),
        "late_shipment_model",
        prediction.figures(),
    )
    return prediction.rows


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily order lines per product line for the last quarter of 2024."""
    forecast_period = date(2024, 10, 1), date(2024, 12, 31)
    prediction = forecast_daily_lines(Extract(spark, data_dir), *forecast_period)
    store_metrics(
        get_query_metrics_schema(spark, data_dir),
        "daily_sales_forecast",
        prediction.figures(),
    )
    return prediction.rows


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(Extract(spark, data_dir), segments=5)
