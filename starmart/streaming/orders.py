"""Track each order's current state from updates that may be late, out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.sources import KeyedTable, Schema
from starmart.sources.schemas import CHANGE_ORDER_ASC
from starmart.streaming.progress import COMPACT_EVERY, checkpointed_writer

_ORDER_STATE_COLUMNS = (
    "order_number",
    "update_id",
    "captured_at",
    "status",
    "shipped_date",
    "customer_number",
)


def track_order_state(
    updates: DataFrame,
    target: Schema,
    table: str = "order_state",
    every: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Upsert each order's latest version and first capture time, keyed by order number.

    The table is the only state, so nothing expires and late updates are never dropped. The merge
    is idempotent and independent of arrival order, so a batch can be replayed safely after a
    restart. Each batch writes only its own changes, which are compacted into the base data every
    ``compact_every`` batches.
    """
    state = KeyedTable(
        target, table, "order_number", CHANGE_ORDER_ASC, least=["first_captured_at"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        state.merge(batch_df)
        if (batch_id + 1) % compact_every == 0:
            state.compact()

    versions = updates.select(
        *_ORDER_STATE_COLUMNS, F.col("captured_at").alias("first_captured_at")
    )
    return (
        checkpointed_writer(versions, target, table, every)
        .foreachBatch(upsert_batch)
        .start()
    )
