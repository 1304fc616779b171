"""Assign rows to shards by weighted rendezvous hashing over a region/rack/shard hierarchy.

At each level, the row key and child name are hashed to give each child an exponentially distributed
score with a rate equal to its weight. The lowest score wins, so children are selected in proportion
to their weights. Scores are independent of siblings, so rows only move into or out of subtrees
whose weight has changed.
"""

import json
import math
from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import named
from starmart.llm.groups import get_shuffle_partitions, uniform, with_running_totals
from starmart.operators.projection import columns_except

_LEVELS = ("region", "rack", "number")


class Shard(NamedTuple):
    """A leaf of the shard tree. A rack's or region's weight is the sum of its shard weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_shard_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build ``num_shards`` equally weighted shards, filling racks and regions in order.

    If all regions are full, an added shard starts a new region and rows move only to that shard.
    Adding a shard to a partially filled region also moves rows to that region's other shards.
    """
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, shards: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. Null is hashed like any other key."""
    if not shards or len({shard.number for shard in shards}) < len(shards):
        raise ValueError("There must be at least one shard, and no number may repeat.")
    if not all(0 < shard.weight < math.inf for shard in shards):
        raise ValueError("The weight of a shard must be positive.")
    node = F.from_json(
        F.lit(json.dumps(_build_subtree("", shards, _LEVELS))),
        _node_schema(len(_LEVELS)),
    )
    for level in _LEVELS:
        node = _select_weighted_child(key, node["children"], level)
    return node["name"].cast("int")


def assign_shards(
    df: DataFrame,
    shards: Sequence[Shard],
    key: str = "doc_id",
    group: str | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by key hash, which randomizes row order and avoids sorting a whole shard in
    one task. Rows with the same key, including null, get consecutive slots in the same shard.
    Empty input produces empty output.

    If ``group`` is set (e.g. to a duplicate cluster ID column), it determines the shard instead of
    the key. Each group, including null, stays in one shard, but large groups still span many tasks.
    """
    sharded_df = df.withColumn("shard", shard_for_key(named(group or key), shards))
    sort_key = uniform(named(key), F.lit("slot"))
    max_fraction = max(shard.weight for shard in shards) / sum(
        shard.weight for shard in shards
    )
    # Use several buckets per task to reduce skew from hash partitioning.
    bucket = F.floor(
        sort_key
        * math.ceil(8 * get_shuffle_partitions(df) * (1 if group else max_fraction))
    )
    numbered_df = with_running_totals(
        sharded_df, {"slot": F.lit(1)}, ["shard"], [sort_key, named(key)], bucket
    )
    other_columns = map(named, columns_except(df, ["shard", "slot"]))
    return numbered_df.select(
        *other_columns, "shard", (F.col("slot") - 1).alias("slot")
    )


def write_shards(
    df: DataFrame,
    shards: Sequence[Shard],
    path: str,
    key: str = "doc_id",
    group: str | None = None,
) -> None:
    """Write a new Parquet dataset partitioned by shard, with a contiguous slot range per file."""
    sharded_df = assign_shards(df, shards, key, group).repartitionByRange(
        "shard", "slot"
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _select_weighted_child(key: Column, children: Column, level: str) -> Column:
    def score_child(child: Column) -> Column:
        score = -F.log(uniform(key, F.lit(level), child["name"])) / child["weight"]
        return F.struct(score.alias("wait"), child.alias("child"))

    return F.array_min(F.transform(children, score_child))["child"]


def _build_subtree(
    name: object, shards: Sequence[Shard], levels: Sequence[str]
) -> dict:
    node = {"name": str(name), "weight": math.fsum(shard.weight for shard in shards)}
    if levels:
        level_key = attrgetter(levels[0])
        groups = groupby(sorted(shards, key=level_key), level_key)
        node["children"] = [
            _build_subtree(child, list(group), levels[1:]) for child, group in groups
        ]
    return node


def _node_schema(depth: int) -> str:
    children_field = f", children: array<{_node_schema(depth - 1)}>" if depth else ""
    return f"struct<name: string, weight: double{children_field}>"
