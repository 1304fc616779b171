"""Approximate nearest neighbours by cosine similarity, using a kd-tree over Gaussian projections.

After projection onto ``m`` Gaussian directions, the squared distance between two unit vectors is
their true squared distance times a chi-square variable with ``m`` degrees of freedom. A search
scores candidates in order of projected distance and terminates early once the next is too far away
to be likely to beat the current k-th best (Sun et al., "SRS", VLDB 2014).

The top-level tree partitions the vectors into shards, each with its own subtree. A query searches
its home shard first, then only the shards that the stopping criterion does not prune.
"""

import math
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.groups import uniform
from starmart.llm.kdtree import KdTree, PointTree
from starmart.llm.runtime import Steps, make_batch_udf, store
from starmart.llm.vectors import (
    TopLists,
    as_matrix,
    get_max_dimension,
    merge_top_lists,
    search_blocks,
    get_valid_vectors,
)

_SAMPLES_PER_CELL = 16
# Prevents floating-point error from pruning an exact duplicate of the k-th best vector.
_ROUNDING_TOLERANCE = 1e-12


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square inverse CDF for ``dof`` degrees of freedom by bisection."""

    def cdf(x: float) -> float:
        shapes = (dof / 2 + i for i in range(100 + 2 * int(x)))
        return sum(
            math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a + 1)) for a in shapes
        )

    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class _IndexLayout:
    """The projection matrix and top-level tree. The shards of cell ``i`` begin at ``starts[i]``."""

    directions: np.ndarray
    cells: KdTree
    starts: list[int]

    def home_shard(self) -> Column:
        """Assign a row to one of the shards of its ``cell`` by hashing its id."""
        start, end = (F.lit(np.array(self.starts))[F.col("cell") + i] for i in (0, 1))
        return start + F.pmod(F.xxhash64("vec_id"), end - start)

    def shards_within(self, point: np.ndarray, reach: float) -> list[int]:
        """Return the shards of all cells within squared distance ``reach`` of a projected point."""
        nearby_cells = takewhile(
            lambda cell: cell[0] <= reach, self.cells.nearest_leaves(point)
        )
        return [
            shard
            for _, i in nearby_cells
            for shard in range(self.starts[i], self.starts[i + 1])
        ]


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of stored vectors, each assigned to the kd-tree cell containing its projection.

    Rows with a null id, and vectors that are null, zero or contain a null or non-finite component,
    are excluded from both the index and the queries. Ids are deduplicated, and short vectors are
    zero-padded.
    """

    vectors: DataFrame
    layout: _IndexLayout

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        num_projections: int = 12,
        shard_rows: int = 8192,
        sample_rows: int = 65_536,
        seed: int = 0,
    ) -> "NeighbourIndex":
        """Index all vectors, fitting the top-level tree on about ``sample_rows`` projected points.

        A cell with over ``shard_rows`` vectors, e.g. due to duplicates, is split across shards.
        """
        with Steps() as tables:
            vectors = tables.store(_filter_nonzero_vectors(embeddings), "vectors")
            count, dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
            directions = np.random.default_rng(seed).standard_normal(
                (dim or 1, num_projections)
            )
            sample = _sample_points(vectors, directions, sample_rows / max(count, 1))
            target_cells = min(
                math.ceil(count / shard_rows), len(sample) // _SAMPLES_PER_CELL
            )
            tree = KdTree(sample, max(0, target_cells - 1).bit_length())
            indexed = store(_with_cells(vectors, directions, tree), "index")
        cell_sizes = dict(indexed.groupBy("cell").count().collect())
        shard_counts = [
            math.ceil(cell_sizes.get(cell, 1) / shard_rows)
            for cell in range(tree.leaves)
        ]
        return cls(
            indexed,
            _IndexLayout(directions, tree, np.cumsum([0, *shard_counts]).tolist()),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 0.97,
        block_rows: int = 4096,
        fan_in: int = 32,
    ) -> DataFrame:
        """Return the approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Each true neighbour is found with probability at least ``confidence``. Ranks start at 1 and
        scores are exact cosine similarities. A query never matches its own id, ties go to the
        smaller id, and fewer than ``k`` rows are returned if there are too few candidates. Each
        task searches one shard for about ``block_rows`` queries.
        """
        layout = self.layout
        quantile = chi_square_quantile(confidence, layout.directions.shape[1])
        search = _NeighbourSearch(layout, k, quantile)
        indexed = self.vectors.select(
            "vec_id", "embedding", layout.home_shard().alias("shard")
        )
        with Steps() as tables:
            query_cells = _with_cells(
                _filter_nonzero_vectors(queries), layout.directions, layout.cells
            )
            home_probes = query_cells.select(
                "vec_id", "embedding", layout.home_shard().alias("shard")
            )
            home_probes = tables.store(
                home_probes.withColumn("to_beat", F.lit(-math.inf)), "queries"
            )
            home_hits = tables.store(
                _search_shards(home_probes, indexed, search, block_rows), "home-hits"
            )
            routed_queries = tables.store(
                _route_to_other_shards(home_probes, home_hits, search), "visits"
            )
            other_probes = routed_queries.withColumn("shard", F.explode("shards")).drop(
                "shards"
            )
            all_hits = home_hits.unionByName(
                _search_shards(other_probes, indexed, search, block_rows)
            )
            return store(
                merge_top_lists(all_hits, layout.starts[-1], k, fan_in), "neighbours"
            )


@dataclass(frozen=True)
class _NeighbourSearch:
    layout: _IndexLayout
    k: int
    quantile: float

    def reach(self, cosine: float) -> float:
        """Return the squared projected distance beyond which a score of ``cosine`` is unlikely."""
        return self.quantile * (2 - 2 * cosine + _ROUNDING_TOLERANCE)

    def open_shards(self, embeddings: pa.Array, thresholds: pa.Array) -> pa.Array:
        """Return the shards that the stopping criterion does not prune for each query."""
        points = _project(_normalize_rows(embeddings), self.layout.directions)
        shards = map(
            self.layout.shards_within, points, self.reach(thresholds.to_numpy())
        )
        return pa.array(shards, pa.list_(pa.int64()))

    def in_shard(self, queries: pa.Table, shard: pa.Table) -> TopLists:
        """Score each query's projected neighbours in a shard until the stopping criterion is met."""
        dim = max(
            get_max_dimension(queries["embedding"]),
            get_max_dimension(shard["embedding"]),
        )
        query_vectors, shard_vectors = (
            _normalize_rows(table["embedding"], dim) for table in (queries, shard)
        )
        tree = PointTree(_project(shard_vectors, self.layout.directions))
        ids = shard["vec_id"].to_numpy()

        def find_top_k(
            query_id: int, query_vector: np.ndarray, point: np.ndarray, threshold: float
        ) -> tuple:
            top_ids = np.zeros(0, np.int64)
            top_scores = np.zeros(0)
            for rows, next_distance in tree.nearest_points(point):
                scores = np.einsum(
                    "ij,j->i", shard_vectors.take(rows, axis=0), query_vector
                )
                is_candidate = (scores >= threshold) & (ids[rows] != query_id)
                if is_candidate.any():
                    top_ids = np.concatenate([top_ids, ids[rows[is_candidate]]])
                    top_scores = np.concatenate([top_scores, scores[is_candidate]])
                    order = np.lexsort((top_ids, -top_scores))[: self.k]
                    top_ids = top_ids[order]
                    top_scores = top_scores[order]
                    threshold = top_scores[-1] if len(top_ids) == self.k else threshold
                if next_distance > self.reach(threshold):
                    break
            return top_ids, top_scores

        points = _project(query_vectors, self.layout.directions)
        query_ids, thresholds = (
            queries[name].to_numpy() for name in ("vec_id", "to_beat")
        )
        return list(map(find_top_k, query_ids, query_vectors, points, thresholds))


def _filter_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return get_valid_vectors(embeddings.where(F.exists("embedding", lambda x: x != 0)))


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray, dim: int = 0) -> np.ndarray:
    rows = as_matrix(vectors, dim).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _project(rows: np.ndarray, directions: np.ndarray) -> np.ndarray:
    dim = min(rows.shape[1], len(directions))
    # Unlike matmul, einsum rounds a row the same way regardless of its position in the batch.
    return np.einsum("ij,jk->ik", rows[:, :dim], directions[:dim])


def _sample_points(
    vectors: DataFrame, directions: np.ndarray, fraction: float
) -> np.ndarray:
    def project(embeddings: pa.Array) -> pa.Array:
        return pa.array(_project(_normalize_rows(embeddings), directions).tolist())

    sampled_vectors = vectors.where(
        uniform(F.col("vec_id"), F.lit("sample")) < fraction
    )
    point = make_batch_udf(project, "array<double>")("embedding").alias("point")
    sample = sampled_vectors.select("vec_id", point).toArrow()
    return as_matrix(sample.sort_by("vec_id")["point"], directions.shape[1])


def _with_cells(vectors: DataFrame, directions: np.ndarray, tree: KdTree) -> DataFrame:
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            tree.leaf_of(_project(_normalize_rows(embeddings), directions)), pa.int32()
        )

    return vectors.withColumn("cell", make_batch_udf(assign_cells, "int")("embedding"))


def _search_shards(
    probes: DataFrame, indexed: DataFrame, search: _NeighbourSearch, block_rows: int
) -> DataFrame:
    """Search each shard for the queries routed to it, replicating hot shards per query block."""
    block_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    block = F.pmod(F.hash("vec_id"), F.col("blocks"))
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return search_blocks(
        probes.join(block_counts, "shard").withColumn("block", block).drop("blocks"),
        indexed.join(block_counts, "shard")
        .withColumn("block", all_blocks)
        .drop("blocks"),
        search.in_shard,
        "double",
    )


def _route_to_other_shards(
    home_probes: DataFrame, home_hits: DataFrame, search: _NeighbourSearch
) -> DataFrame:
    """Return each query with its score threshold and the other ``shards`` that may improve on it."""
    kth_score = F.coalesce(-F.get("hits", search.k - 1)["cost"], F.lit(-math.inf))
    thresholds = home_hits.select(
        F.col("query_id").alias("vec_id"), kth_score.alias("to_beat")
    )
    queries = (
        home_probes.drop("to_beat")
        .join(thresholds, "vec_id", "left")
        .fillna(-math.inf, "to_beat")
    )
    shards = make_batch_udf(search.open_shards, "array<long>")("embedding", "to_beat")
    other_shards = F.array_remove(shards, F.col("shard")).alias("shards")
    return queries.select("vec_id", "embedding", "to_beat", other_shards)
