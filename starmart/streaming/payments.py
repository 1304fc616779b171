"""Streaming aggregation of daily payment totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.session import temporary_setting
from starmart.sources import Schema
from starmart.streaming.progress import checkpointed_writer

# The state is one small row per day, regardless of payment volume.
_STATE_PARTITIONS = "4"


def total_daily_payments(
    payments: DataFrame,
    target: Schema,
    table: str = "daily_payments",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the count and sum of a stream of payments per payment date.

    There is no watermark, because late payments must always count toward their date. Each batch
    overwrites all totals, so replaying one after a restart does not double-count.
    """
    totals = payments.groupBy("payment_date").agg(
        F.count("*").alias("payment_count"), F.sum("amount").alias("amount_total")
    )
    target.create_table(table, totals.schema.toNullable().toDDL())

    def overwrite_totals(batch_df: DataFrame, _batch_id: int) -> None:
        target.truncate_load(table, batch_df)

    writer = checkpointed_writer(totals, target, table, every).outputMode("complete")
    with temporary_setting(
        target.spark, "spark.sql.shuffle.partitions", _STATE_PARTITIONS
    ):
        return writer.foreachBatch(overwrite_totals).start()
