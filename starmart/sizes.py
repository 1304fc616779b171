"""Size estimates from Spark's query plan statistics."""

from pyspark.sql import DataFrame


def input_megabytes(df: DataFrame) -> int:
    """Return the total input size of ``df`` in MiB. Unknown sizes default to a very large value."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
        // 2**20
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
