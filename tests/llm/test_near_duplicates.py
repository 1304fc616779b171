import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import shingles
from starmart.llm.components import connected_components
from starmart.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from starmart.llm.runtime import Steps
from starmart.llm.shingles import OrderMinHash, banded_lcs_length
from tests.llm.corpus import make_documents, prose, with_conflicting_columns, words
from tests.support import assert_rows_equal, make_df


def lcs_length(left, right):
    row = np.zeros(len(right) + 1, int)
    for symbol in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == symbol))
        )
    return row[-1]


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        min_root, max_root = sorted(roots[node] for node in edge)
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def brute_force_clusters(texts):
    def hash_shingles(text):
        tokens = text.lower().split()
        return np.array(
            [hash(tuple(tokens[i : i + 5])) for i in range(max(1, len(tokens) - 4))]
        )

    def is_near_duplicate(left, right):
        if not set(left) & set(right):
            return False
        matches = lcs_length(left, right)
        return 5 * matches >= 4 * (len(left) + len(right) - matches)

    sequences = list(map(hash_shingles, texts))
    ids = range(len(texts))
    edges = [
        (i, j)
        for i, j in combinations(ids, 2)
        if is_near_duplicate(sequences[i], sequences[j])
    ]
    return find_component_roots(ids, edges)


def apply_random_edits(tokens, num_edits, rng):
    edited = list(tokens)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 1)] = [
            f"new{rng.random()}"
        ] * rng.randint(0, 1)
    return edited


@pytest.mark.parametrize("rows_at_once", [1, 7, 1024])
def test_banded_lcs_is_consistent_with_full_lcs(monkeypatch, rows_at_once):
    monkeypatch.setattr(shingles, "_ROWS_AT_ONCE", rows_at_once)
    rng = np.random.default_rng(0)
    for _ in range(200):
        left, right = (rng.integers(3, size=rng.integers(1, 50)) for _ in range(2))
        expected = int(lcs_length(left, right))
        assert (
            banded_lcs_length(left, right, expected)
            == banded_lcs_length(left, right, 0)
            == expected
        )
        assert banded_lcs_length(left, right, expected + 1) <= expected


def test_sketches_and_alignment_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(sketches=200)
    parts = [prose(i, 200) for i in range(6)]
    variants = [[*parts, "more"], parts[::-1], parts * 3]
    texts = pa.array([" ".join(variant) for variant in [parts, *variants]])
    original_buckets, *variant_buckets = map(
        set, minhash.sketch(texts).field("buckets").to_pylist()
    )
    extended, reordered, repeated = (
        len(original_buckets & buckets) for buckets in variant_buckets
    )
    assert extended > 190 and reordered < 30 and repeated < 30
    assert minhash.aligned(texts.take([0] * 3), texts[1:]).to_pylist() == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("tile_rows", [512, 3])
def test_clusters_match_brute_force(tile_rows):
    rng = random.Random(0)
    edit_chain = [words("chain", 120)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    variants = [
        apply_random_edits(words("family", 90), rng.randint(0, 4), rng)
        for _ in range(45)
    ]
    boilerplate = [
        words("passage", 60) + words(i, rng.randint(3, 40)) for i in range(25)
    ]
    periodic = [apply_random_edits(words("line", 7) * 15, i, rng) for i in range(5)]
    at_threshold = [words("short", count) for count in (4, 7, 8, 9)]
    texts = [
        " ".join(tokens)
        for tokens in edit_chain + variants + boilerplate + periodic + at_threshold
    ]
    texts += [prose(i, 50) for i in range(100, 110)] + texts[:5]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 25 < len(set(expected.values())) < 70
    assert_rows_equal(
        cluster_near_duplicates(make_documents(texts), tile_rows=tile_rows),
        expected.items(),
    )


def test_clusters_and_deduplicates_edge_case_rows():
    long_tokens = words("long", 60_000)
    near_duplicate = " ".join(apply_random_edits(long_tokens, 600, random.Random(0)))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A  b"),
        (5, "a b"),
        (6, "twice"),
        (6, "twice"),
    ]
    rows += [
        (None, "a b"),
        (None, "alone"),
        (8, " ".join(long_tokens)),
        (-7, near_duplicate),
    ]
    docs = with_conflicting_columns(
        make_df("doc_id bigint, text string", *rows), "node", "row", "class_id"
    )
    clusters = [1, 1, 1, 4, 4, 6, 6, None, None, -7, -7]
    assert_rows_equal(
        cluster_near_duplicates(docs),
        [(row[0], cluster) for row, cluster in zip(rows, clusters)],
    )
    expected = [(*rows[i], "mine", "mine", "mine") for i in (0, 3, 5, 7, 8, 10)]
    assert_rows_equal(drop_near_duplicates(docs), expected)


@pytest.mark.parametrize("texts", [[], ["only one"]])
def test_empty_or_single_document_input_is_unchanged(texts):
    assert_rows_equal(drop_near_duplicates(make_documents(texts)), enumerate(texts))


def test_connected_components_merge_across_tasks():
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(50, 90)),
        (100, 100),
        (60, 99),
    ]
    expected = [
        (node, root)
        for node, root in find_component_roots(range(101), edges).items()
        if node != root
    ]
    with Steps() as intermediates:
        result_df = connected_components(
            make_df("a bigint, b bigint", *edges), intermediates, links_per_task=20
        )
        assert_rows_equal(result_df, expected)
