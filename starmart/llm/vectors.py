"""Shared vector search utilities: input validation, blockwise search and top-k merging."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import lengths_to_offsets
from starmart.llm.runtime import prepare_workers

# The IDs and scores of each query's top candidates.
TopLists = Sequence[tuple[np.ndarray, np.ndarray]]


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by non-null ``vec_id``, keeping the minimum all-finite ``embedding``."""

    def is_finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))

    df = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    valid_df = df.where(F.col("vec_id").isNotNull() & F.forall("embedding", is_finite))
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def get_max_dimension(vectors: pa.Array | pa.ChunkedArray) -> int:
    """Return the dimension of the longest vector."""
    return pc.max(pc.list_value_length(vectors)).as_py() or 0


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_dim: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to at least ``min_dim`` columns."""
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros(
        (len(vectors), max(min_dim, get_max_dimension(vectors))), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def search_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], TopLists],
    score_type: str,
) -> DataFrame:
    """Apply ``search_fn`` to the queries and candidates in each (``shard``, ``block``) group.

    Both tables are passed sorted by ``vec_id``. Returns one row of ``hits`` per query and shard.
    """
    prepare_workers(queries.sparkSession)

    def search_block(table: pa.Table) -> pa.Table:
        query_rows = table.filter(pc.field("is_query")).sort_by("vec_id")
        shard_rows = table.filter(~pc.field("is_query")).sort_by("vec_id")
        results = (
            search_fn(query_rows, shard_rows)
            if len(query_rows) and len(shard_rows)
            else []
        )
        ids = np.concatenate([np.zeros(0, np.int64), *(ids for ids, _ in results)])
        scores = np.concatenate(
            [np.zeros(0, score_type), *(scores for _, scores in results)]
        )
        offsets = pa.array(
            lengths_to_offsets([len(ids) for ids, _ in results]), pa.int32()
        )
        hits = pa.StructArray.from_arrays([-scores, ids], ["cost", "vec_id"])
        keys = query_rows.select(["vec_id", "shard"]).rename_columns(
            ["query_id", "shard"]
        )
        return keys[: len(results)].append_column(
            "hits", pa.ListArray.from_arrays(offsets, hits)
        )

    combined_df = queries.withColumn("is_query", F.lit(True)).unionByName(
        candidates.withColumn("is_query", F.lit(False)), allowMissingColumns=True
    )
    combined_df = combined_df.withColumn("shard", F.col("shard").cast("long"))
    # Scores are negated so that an ascending sort orders hits by highest score, then smallest ID.
    schema = f"query_id long, shard long, hits array<struct<cost: {score_type}, vec_id: long>>"
    return combined_df.groupBy("shard", "block").applyInArrow(search_block, schema)


def merge_top_lists(df: DataFrame, num_shards: int, k: int, fan_in: int) -> DataFrame:
    """Tree-reduce per-shard hits, ``fan_in`` lists at a time, to each query's ranked top ``k``."""
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2.")
    top_hits = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias(
        "hits"
    )
    while num_shards > fan_in:
        parent = F.floor(F.col("shard") / fan_in).alias("shard")
        df = df.groupBy("query_id", parent).agg(top_hits)
        num_shards = -(-num_shards // fan_in)
    hits_df = (
        df.groupBy("query_id").agg(top_hits).select("query_id", F.posexplode("hits"))
    )
    rank = (F.col("pos") + 1).alias("rank")
    score = (0 - F.col("col.cost")).alias("score")
    return hits_df.select("query_id", rank, "col.vec_id", score)
