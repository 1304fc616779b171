"""Load the sales fact table incrementally from a stream of order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.models.facts import DEFAULT_PERIOD, SalesLookups, with_period
from starmart.operators import near_keys
from starmart.sources import Schema, Tables
from starmart.sources.rewrite import finish_rewrite, rewrite_partitions
from starmart.sources.versions import ChangeLog
from starmart.streaming.progress import COMPACT_EVERY, checkpointed_writer

_APPEND_CHANGES_SQL = "SELECT * FROM stored UNION ALL SELECT * FROM changes"


def append_sales(
    order_lines: DataFrame,
    raw: Tables,
    dimensions: Tables,
    target: Schema,
    table: str = "fact_sales",
    every: str | None = None,
    period: str = DEFAULT_PERIOD,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Append fact rows from a stream of order lines. Dimensions must not change while it runs.

    A plain stream-static join would shuffle all orders for every batch, so each batch reads only
    the orders near its own order numbers. A line that arrives before its order is dropped.

    The table has the same layout as the batch-built fact table. Each batch overwrites its own
    change log folder, so replaying it after a restart creates no duplicates. Every
    ``compact_every`` batches, the log is compacted into the affected partitions and cleared.
    ``compact_every`` must not change between runs.
    """
    lookups = SalesLookups.of(dimensions)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders_df = raw["raw_orders"].where(near_keys(batch_df, "order_number"))
        facts_df = with_period(lookups.facts(orders_df, batch_df), period)
        log = ChangeLog(facts_df.schema.toNullable().toDDL(), _APPEND_CHANGES_SQL)
        target.create_table(table, log.columns, period, log)
        cycle, batch_index = divmod(batch_id, compact_every)
        if cycle and not batch_index:
            _compact(target, table, f"cycle-{(cycle - 1) % 2}")
        target.log_changes(
            table, log, facts_df, f"cycle-{cycle % 2}/batch-{batch_index}"
        )

    return (
        checkpointed_writer(order_lines, target, table, every)
        .foreachBatch(append_batch)
        .start()
    )


def _compact(target: Schema, table: str, completed_cycle: str) -> None:
    """Compact a completed cycle's batches, which can no longer be replayed, into the partitions."""
    finish_rewrite(target, table)
    changes_df = target.logged_changes(table, completed_cycle)
    period = target.version(table).partition_by
    affected_partitions = [
        row[0] for row in changes_df.select(period).distinct().collect()
    ]
    base_df = target.stored_rows(table).where(F.col(period).isin(affected_partitions))
    rewrite_partitions(
        target, table, base_df.unionByName(changes_df), absorbed=completed_cycle
    )
