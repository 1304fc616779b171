"""Metrics reported alongside query results, stored as small audit tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starmart.sources import Schema, Store, Warehouse

log = logging.getLogger(__name__)


def store_metrics(
    target: Store, table: str, metrics: Mapping[str, float | None]
) -> None:
    """Log the metrics and overwrite ``table`` with one (``figure``, ``value``) row per metric."""
    log.info("%s: %s", table, metrics)
    rows = (
        F.struct(
            F.lit(name).alias("figure"), F.lit(value).cast("double").alias("value")
        )
        for name, value in metrics.items()
    )
    target.materialize_table(
        table, target.spark.sql("VALUES (0)").select(F.inline(F.array(*rows)))
    )


def get_query_metrics_schema(spark: SparkSession, data_dir: str) -> Schema:
    """Return an extract's audit schema, with metrics tables named after the built-in queries."""
    return Warehouse.scratch(spark, "figures", data_dir).audit
