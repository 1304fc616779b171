"""Crash-safe partition rewrites for updates that read from the table they overwrite.

Plain Parquet has no transactions: an interrupted overwrite destroys rows that a retry would
need. The new rows are therefore fully staged and recorded in the table's journal first. The
rewrite can then be replayed idempotently, without reading the table.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from starmart.files import NewFolder
from starmart.sources.versions import read_json_entry, write_json_entry
from starmart.sources.warehouse import Schema


def rewrite_partitions(
    schema: Schema,
    table: str,
    df: DataFrame,
    partitions: Collection[int] = (),
    absorbed: str | None = None,
) -> None:
    """Overwrite the listed ``partitions``, and any partitions present in ``df``, with ``df``.

    ``absorbed`` names a change log delivery already merged into ``df``; the rewrite clears it.
    Call ``finish_rewrite`` before reading the table to compute ``df``.
    """
    version = schema.version(table)
    df = df.to(schema.stored_rows(table).schema).hint("rebalance", version.partition_by)
    staging = NewFolder(schema.spark, f"{schema.location}/_rewrites", table)
    entry = {
        "rows": f"{staging.uri}/rows",
        "partitions": sorted(partitions),
        "absorbed": absorbed,
    }
    try:
        df.write.parquet(entry["rows"])
    except Exception:
        staging.remove()
        raise
    write_json_entry(version.journal(), entry)
    finish_rewrite(schema, table)
    staging.remove()


def finish_rewrite(schema: Schema, table: str) -> None:
    """Apply the pending rewrite in the table's journal, if there is one."""
    version = schema.version(table)
    if not (entry := version and read_json_entry(version.journal())):
        return
    staged_df = schema.spark.read.parquet(entry["rows"])
    partition_col = version.partition_by
    staged_partitions = {
        row[0] for row in staged_df.select(partition_col).distinct().collect()
    }
    for empty_partition in set(entry["partitions"]) - staged_partitions:
        folder = f"{version.folder}/{partition_col}={empty_partition}"
        staged_df.drop(partition_col).limit(0).write.parquet(folder, mode="overwrite")
    schema.overwrite_partitions(table, staged_df, partition_col, staged_partitions)
    if entry["absorbed"]:
        schema.log_changes(
            table, version.change_log(), staged_df.limit(0), entry["absorbed"]
        )
    version.journal().write_text("")
