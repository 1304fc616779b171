"""Test that range-partitioned operators match a global sort for any partition boundaries."""

import random
from collections import deque
from itertools import groupby, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart import operators as op
from starmart.functions.columns import parse_sort_orders
from tests.support import assert_rows_equal, make_df

pytestmark = pytest.mark.usefixtures("many_slices")


def nulls_last(row):
    return [(value is None, value) for value in row]


def random_rows(seed, count):
    """Generate skewed rows with nulls and ties; about a third are duplicates of one row."""
    choice = random.Random(seed).choice
    base_rows = [
        (choice([None, "10", "2", "a"]), choice([None, *range(9)]))
        for _ in range(count)
    ]
    return [choice([row, row, ("2", 4)]) for row in base_rows]


@pytest.mark.parametrize("count", [0, 1, 9, 300])
def test_assign_keys_numbers_rows_in_sort_order(count):
    rows = random_rows(count, count)
    result = op.assign_keys(make_df("g string, v int", *rows).repartition(5), "key")
    assert_rows_equal(
        result,
        [(i, *row) for i, row in enumerate(sorted(rows, key=nulls_last), start=1)],
    )


def test_assign_keys_supports_custom_sort_order():
    result = op.assign_keys(make_df("v int", 1, None, 3), "key", "v DESC NULLS FIRST")
    assert_rows_equal(result, [(1, None), (2, 3), (3, 1)])


@pytest.mark.parametrize("count", [0, 1, 2, 9, 30, 300])
@pytest.mark.parametrize("only_changes", [False, True])
def test_with_previous_adds_preceding_row_within_group(count, only_changes):
    rows = random_rows(count, count)
    expected = [
        (*row, previous and (previous[1],))
        for _, group in groupby(sorted(rows, key=nulls_last), key=lambda row: row[0])
        for previous, row in pairwise([None, *group])
        if not (only_changes and previous == row)
    ]
    where = (
        "previous IS NULL OR previous.v IS DISTINCT FROM v" if only_changes else True
    )
    df = make_df("g string, v int", *rows).repartition(5)
    assert_rows_equal(
        op.with_previous(df, "v", "v", partition_by="g", where=where), expected
    )


def test_with_previous_uses_global_order_without_partition_by(spark):
    result = op.with_previous(spark.range(100), "id", order_by=F.desc("id"))
    assert_rows_equal(result, [(99, None), *((i, (i + 1,)) for i in range(99))])


@pytest.mark.parametrize(
    "order", ["v", "v desc", "v nulls first", "v desc nulls first"]
)
def test_with_previous_matches_lag_for_any_sort_order_with_nulls_and_infinities(order):
    values = [None, float("-inf"), float("inf"), *(i / 7 for i in range(40))] * 2
    df = make_df("v double", *values)
    previous = F.lag(F.struct("v")).over(Window.orderBy(*parse_sort_orders(order)))
    assert_rows_equal(
        op.with_previous(df, "v", order), df.withColumn("previous", previous)
    )


def test_shuffle_recomputation_does_not_drop_or_duplicate_tied_rows(spark):
    result = op.with_previous(
        spark.range(900, numPartitions=9).selectExpr("id % 3 AS v"), "v", "v"
    )
    first_shuffle_id = spark._jsc.sc().newShuffleId() + 1
    expected = result.collect()

    # Simulate executor loss by unregistering every other map output so Spark recomputes them.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    server_id = spark_env.blockManager().shuffleServerId()
    shuffle_ids = range(first_shuffle_id, spark._jsc.sc().newShuffleId())
    output_counts = [
        tracker.getNumAvailableOutputs(shuffle_id) for shuffle_id in shuffle_ids
    ]
    for shuffle_id, num_outputs in zip(shuffle_ids, output_counts):
        for map_index in range(0, num_outputs, 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, server_id)
        assert tracker.getNumAvailableOutputs(shuffle_id) < num_outputs

    assert_rows_equal(result, expected)
    assert (
        output_counts
        and [tracker.getNumAvailableOutputs(i) for i in shuffle_ids] == output_counts
    )


def test_deduplicate_keeps_entire_latest_row_including_nulls():
    rows = (1, 1, "old"), (1, 2, None), (1, 2, None), (1, None, "undated")
    rows += (None, 1, "a"), (None, 0, "b")
    deduplicated = op.deduplicate(
        make_df("k int, version int, v string", *rows), "k", "version desc"
    )
    assert_rows_equal(deduplicated, [(1, 2, None), (None, 1, "a")])


def breadth_first_search(edges):
    ancestors = []
    for start in {child for child, _ in edges}:
        distances, queue = {start: 0}, deque([start])
        while queue:
            node = queue.popleft()
            for child, parent in edges:
                if child == node and parent not in distances:
                    distances[parent] = distances[node] + 1
                    queue.append(parent)
        ancestors += [
            (start, node, distance) for node, distance in distances.items() if distance
        ]
    return ancestors


@pytest.mark.parametrize(
    "links",
    [
        pytest.param([], id="none"),
        pytest.param([(i, i + 1) for i in range(130)], id="deep"),
        pytest.param([(i, (i + 1) % 8) for i in range(8)] + [(3, 3)], id="loop"),
        pytest.param(
            [(i, i * k % 23) for i in range(23) for k in (2, 2, 7)], id="tangle"
        ),
    ],
)
def test_ancestors_matches_breadth_first_search(links):
    df = make_df("child int, parent int", *links, (None, 1), (1, None))
    assert_rows_equal(op.ancestors(df, "child", "parent"), breadth_first_search(links))
