"""Exact maximum inner product search using tiled matrix multiplication."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starmart.llm.vectors import (
    TopLists,
    as_matrix,
    get_max_dimension,
    merge_top_lists,
    search_blocks,
    get_valid_vectors,
)

_SCORES_PER_TILE = 2**19
_MAX_LONG = 2**63 - 1


def quantize(embedding: Column | str, scale: float) -> Column:
    """Quantize each component ``x`` to the integer ``floor(scale * x)``, or null if non-finite."""

    def quantize_component(x: Column) -> Column:
        x = x.cast("double")
        return F.when(F.abs(x) < math.inf, F.floor(x * scale))

    return F.transform(embedding, quantize_component)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 8192,
    fan_in: int = 32,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Each block of about ``block_rows`` queries is scored against each shard of about ``shard_rows``
    candidates within a single task. Each tile of the product emits only ``k`` scores per query.

    Self-matches are excluded, ties go to the smaller ID, and fewer than ``k`` rows are returned if
    there are too few candidates. Rows with a null ID or vector, or a null or non-finite component,
    are dropped. IDs are deduplicated and short vectors are zero-padded. Integer vectors produce
    exact integer scores, clamped to the range of a long.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    score_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))

    def bucket_and_replicate(
        df: DataFrame, bucket_col: str, buckets: int, replica_col: str, replicas: int
    ) -> DataFrame:
        bucketed_df = get_valid_vectors(df).withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), buckets)
        )
        return bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))
        )

    shard_hits_df = search_blocks(
        bucket_and_replicate(queries, "block", num_blocks, "shard", num_shards),
        bucket_and_replicate(candidates, "shard", num_shards, "block", num_blocks),
        lambda block, shard: _search_shard(block, shard, k),
        score_type,
    )
    return merge_top_lists(shard_hits_df, num_shards, k, fan_in)


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> TopLists:
    dim = max(
        get_max_dimension(queries["embedding"]), get_max_dimension(shard["embedding"])
    )
    left, right = (as_matrix(table["embedding"], dim) for table in (queries, shard))
    is_integer = left.dtype.kind == "i"
    # float64 multiplication is fastest and represents integer sums exactly below 2**53.
    needs_bigint = (
        is_integer and _max_abs_value(left) * _max_abs_value(right) * dim >= 2**53
    )
    left, right = (
        matrix.astype(object if needs_bigint else np.float64)
        for matrix in (left, right)
    )

    ids = shard["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    tile_rows = max(1, _SCORES_PER_TILE // len(ids))
    results = []
    for start in range(0, len(left), tile_rows):
        tile = left[start : start + tile_rows] @ right.T
        if needs_bigint:
            tile = tile.clip(-_MAX_LONG, _MAX_LONG)
        # Finite components can overflow to both +inf and -inf, giving NaN. Rank these scores last.
        tile = (
            tile.astype(np.int64)
            if is_integer
            else np.where(np.isnan(tile), -np.inf, tile)
        )
        results += _top_k_in_tile(tile, query_ids[start : start + tile_rows], ids, k)
    return results


def _top_k_in_tile(
    tile: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int
) -> TopLists:
    # Select k + 1 candidates because one may be the query itself.
    cutoff_idx = max(0, len(ids) - k - 1)
    cutoffs = np.partition(tile, cutoff_idx, axis=1)[:, cutoff_idx]
    results = []
    for scores, cutoff, query_id in zip(tile, cutoffs, query_ids):
        tied_idx = np.flatnonzero(scores == cutoff)[: k + 1]
        top_idx = np.concatenate([np.flatnonzero(scores > cutoff), tied_idx])
        top_idx = top_idx[ids[top_idx] != query_id][:k]
        results.append((ids[top_idx], scores[top_idx]))
    return results


def _max_abs_value(matrix: np.ndarray) -> int:
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
