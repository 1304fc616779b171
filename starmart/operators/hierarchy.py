"""Flatten a parent-child hierarchy into a bridge table."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.scratch import pin, pinned


def ancestors(df: DataFrame, child: str, parent: str) -> DataFrame:
    """Return the transitive closure: each ``child``, its ancestors and the shortest ``distance``.

    Self-pairs are excluded. Multiple parents, cycles and any depth are supported. Each iteration
    doubles the distance covered, so a chain of a thousand edges takes ten. A shortest path longer
    than ``max_distance`` starts with a shortest path of exactly that length, so only those are
    extended, and a tree produces no duplicate pairs.
    """
    edges = df.select(F.col(child).alias("low"), F.col(parent).alias("high"))
    candidates = edges.withColumn("distance", F.lit(1))
    max_distance = 1
    with ExitStack() as stack:
        prev_scope = ExitStack()
        while True:
            scope = stack.enter_context(ExitStack())
            paths = scope.enter_context(
                pinned(_keep_shortest_paths(candidates), "paths")
            )
            prev_scope.close()
            if (frontier := paths.where(F.col("distance") == max_distance)).isEmpty():
                return pin(paths.toDF(child, parent, "distance"), "ancestors")
            path_cols = {"high": "high", "distance": F.col("distance") + max_distance}
            extended = lookup(
                frontier,
                paths,
                ("high", "low"),
                path_cols,
                required=True,
                hot_keys=True,
            )
            candidates, max_distance, prev_scope = (
                paths.unionByName(extended),
                2 * max_distance,
                scope,
            )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    pairs = paths.where(F.col("low") != F.col("high")).groupBy("low", "high")
    return pairs.agg(F.min("distance").alias("distance"))
