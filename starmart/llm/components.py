"""Distributed connected components for graphs of any size and topology."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.groups import salted_join
from starmart.llm.runtime import Steps, prepare_workers


def connected_components(
    edges: DataFrame, intermediates: Steps, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node id in its component. Roots have no row.

    ``edges`` is a materialized table with two long columns, and the result is materialized in
    ``intermediates``. Each iteration contracts the edges within each partition, then merges
    components across partitions with a large-star and a small-star step (Kiveris et al., 2014).
    """
    prepare_workers(edges.sparkSession)
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    edges = edges.toDF("node", "root")
    previous_tables = Steps()
    while True:
        current_tables = intermediates.enter_context(Steps())
        contracted = edges.repartition(num_partitions).mapInArrow(
            _contract_partition_edges, "node long, root long"
        )
        edges = current_tables.store(contracted, "components")
        previous_tables.close()
        if _is_star_forest(edges):
            return edges
        edges = _small_star(current_tables.store(_large_star(edges), "large-star"))
        previous_tables = current_tables


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit an edge from each non-root node to the minimum node in its partition-local component."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1).ravel(), return_inverse=True
    )
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        src, dst = root[src], root[dst]
    is_non_root = nodes[root] != nodes
    yield pa.record_batch(
        [nodes[is_non_root], nodes[root][is_non_root]], ["node", "root"]
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("uses")
    )
    return degrees.where("end = 0 AND uses > 1").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _min_neighbours(edges).toDF("root", "least")
    joined = salted_join(edges, min_neighbours, "root", "node", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = salted_join(edges, _min_neighbours(edges), "node", "root")
    new_src = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(new_src.alias("node"), F.col("least").alias("root")).distinct()
