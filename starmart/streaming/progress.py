"""Checkpoint and trigger configuration shared by all streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starmart.sources import Schema

# Number of batches between compactions of a table's change log into its base data.
COMPACT_EVERY = 1000


def checkpointed_writer(
    stream: DataFrame, target: Schema, table: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Return a writer that checkpoints alongside its table and resumes from that checkpoint.

    ``trigger_interval`` is a duration such as ``"1 minute"``. Without one, the query processes
    all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_path = f"{target.location}/_progress/{table}"
    return stream.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )
