"""Tests for exact and approximate vector search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.kdtree import PointTree
from starmart.llm.neighbours import NeighbourIndex, chi_square_quantile
from starmart.llm.top_k import quantize, top_k_inner_products
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, make_df

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_ROWS = [
    (-50, None),
    (-100, [1.0, None]),
    (-150, [math.nan, 1.0]),
    (-200, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def table(matrix):
    rows = list(enumerate(matrix.tolist()))
    return with_conflicting_columns(
        make_df(EMBEDDING_SCHEMA, *rows, *rows[:3], *INVALID_ROWS),
        "shard",
        "score",
        "cell",
    )


def brute_force_top_k(matrix, query_ids, k):
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        top_ids = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ][:k]
        yield from (
            (query_id, rank, i, scores[i].item())
            for rank, i in enumerate(top_ids, start=1)
        )


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class TestTopK:
    @pytest.mark.parametrize(
        "sizes", [{}, {"shard_rows": 20, "block_rows": 10, "fan_in": 3}]
    )
    def test_matches_brute_force_for_any_tiling_and_breaks_ties_by_id(self, sizes):
        matrix = np.random.default_rng(0).normal(size=(300, 4))
        matrix[::3], matrix[10] = matrix[0], 0
        df = table(matrix).withColumn("embedding", quantize("embedding", 2))
        result_df = top_k_inner_products(df.where("vec_id % 10 = 0"), df, 7, **sizes)
        assert_rows_equal(
            result_df,
            brute_force_top_k(np.floor(2 * matrix).astype(int), range(0, 300, 10), 7),
        )

    def test_zero_pads_short_vectors_and_handles_fewer_than_k_candidates(self):
        df = make_df(EMBEDDING_SCHEMA, (1, [0.5, 2.0]), (2, [3.0]), (3, []))
        result_df = top_k_inner_products(df.where("vec_id = 1"), df, 5)
        assert_rows_equal(result_df, [(1, 1, 2, 1.5), (1, 2, 3, 0.0)])

    def test_quantize_floors_and_clamps_to_long_range(self):
        df = make_df(EMBEDDING_SCHEMA, (1, [-0.01, 0.99, 1e30, math.nan, None]))
        assert df.select(quantize("embedding", 64)).first()[0] == [
            -1,
            63,
            2**63 - 1,
            None,
            None,
        ]

    def test_preserves_large_integer_precision(self):
        large_int = 2**30 + 1
        vectors = (
            (1, [large_int, 1]),
            (2, [large_int, 1]),
            (3, [large_int, 2]),
            (4, [2**62, 0]),
        )
        df = make_df("vec_id bigint, embedding array<bigint>", *vectors)
        result_df = top_k_inner_products(df.where("vec_id = 1"), df, 3)
        assert_rows_equal(
            result_df,
            [
                (1, 1, 4, 2**63 - 1),
                (1, 2, 3, large_int**2 + 2),
                (1, 3, 2, large_int**2 + 1),
            ],
        )

    @pytest.mark.parametrize("rows", [[], [(0, [1.0])], INVALID_ROWS])
    def test_returns_no_rows_without_candidates(self, rows):
        assert top_k_inner_products(
            make_df(EMBEDDING_SCHEMA, *rows), make_df(EMBEDDING_SCHEMA, *rows), 3
        ).isEmpty()


class TestNeighbours:
    def test_chi_square_quantiles_match_reference_values(self):
        assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
        assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)

    def test_kd_tree_yields_all_points_in_distance_order(self):
        points = np.random.default_rng(0).normal(size=(700, 3))
        points[::3] = points[0]
        distances = ((points - 0.3) ** 2).sum(axis=1)
        visited = []
        for indices, lower_bound in PointTree(points, leaf_size=4).nearest_points(
            np.full(3, 0.3)
        ):
            visited += indices.tolist()
            assert (np.delete(distances, visited) >= lower_bound - 1e-12).all()
        assert sorted(visited) == list(range(700))
        assert (np.diff(distances[visited]) >= -1e-12).all()

    @pytest.mark.parametrize("shard_rows", [8192, 100])
    def test_recall_is_high_and_scores_are_exact_cosines(self, shard_rows):
        rng = np.random.default_rng(1)
        matrix = rng.normal(size=(1500, 48)) * rng.uniform(0.1, 9, (1500, 1))
        df = table(matrix)
        index = NeighbourIndex.build(df, shard_rows=shard_rows, sample_rows=300)
        results = index.search(
            df.where("vec_id % 25 = 0"), 5, block_rows=40, fan_in=4
        ).collect()
        expected = {
            (row[0], row[2])
            for row in brute_force_top_k(l2_normalize(matrix), range(0, 1500, 25), 5)
        }
        assert index.vectors.count() == 1500 and len(results) == len(expected)
        assert len(
            expected & {(row.query_id, row.vec_id) for row in results}
        ) >= 0.95 * len(expected)
        cosines = l2_normalize(matrix) @ l2_normalize(matrix).T
        assert all(
            abs(row.score - cosines[row.query_id, row.vec_id]) < 1e-14
            for row in results
        )

    def test_spreads_duplicates_across_shards_breaks_ties_by_id_and_prunes_distant_shards(
        self,
    ):
        matrix = np.random.default_rng(2).normal(size=(600, 7))
        matrix[::3] = matrix[0]
        df = table(matrix)
        index = NeighbourIndex.build(df, shard_rows=50)
        result_df = index.search(df.where("vec_id % 150 = 0"), 4)
        assert_rows_equal(
            result_df, brute_force_top_k(l2_normalize(matrix), range(0, 600, 150), 4)
        )
        layout = index.layout
        shard_sizes_df = index.vectors.groupBy(layout.home_shard()).count()
        assert shard_sizes_df.agg(F.max("count")).first()[0] < 75
        nearby_shards = layout.shards_within(
            l2_normalize(matrix)[1] @ layout.directions, reach=1e-6
        )
        assert len(nearby_shards) < layout.starts[-1] / 2

    def test_excludes_zero_vectors_and_handles_extreme_magnitudes(self):
        df = make_df(
            EMBEDDING_SCHEMA,
            (1, [3e200, 4e200]),
            (2, [1e-200]),
            (3, [0.0, 0.0]),
            (4, []),
        )
        result_df = NeighbourIndex.build(df).search(df, 5)
        assert_rows_equal(result_df, [(1, 1, 2, 0.6), (2, 1, 1, 0.6)])

    @pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
    def test_returns_no_rows_without_candidates(self, rows):
        index = NeighbourIndex.build(make_df(EMBEDDING_SCHEMA, *rows))
        assert index.search(make_df(EMBEDDING_SCHEMA, (0, [1.0, 2.0])), 3).isEmpty()
