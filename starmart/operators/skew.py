"""Salted joins that spread hot keys across tasks, regardless of session configuration.

Adaptive query execution (AQE) does not handle skew reliably. It misses hot keys above 2000 shuffle
partitions unless Spark was started with a special setting, and it never splits a key that is skewed
on the right side of a left join.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType

from starmart.functions.columns import named, quoted

_SAMPLE_FRACTION = 0.01
# A key with fewer sampled rows than this has no reliable frequency estimate.
_MIN_SAMPLED_ROWS = 10

_KEY_HASH = "_key_hash"
_LEFT_PART = "_left_part"
_RIGHT_PART = "_right_part"


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets per hot key on each side of a join, indexed by key hash.

    A key is hot if it accounts for more than one task's share of the join cost. There are therefore
    fewer hot keys than tasks, and all of them can be tracked. ``null_parts`` is the number of salt
    buckets for left rows with a null key.
    """

    key_types: Sequence[DataType]
    left_parts: Mapping[int, int]
    right_parts: Mapping[int, int]
    null_parts: int

    @classmethod
    def on(cls, key: str, left: DataFrame, right: DataFrame) -> "HotKeys":
        """Detect hot keys for a join on a column shared by both sides."""
        return cls.between(left.select(named(key)), right.select(named(key)))

    @classmethod
    def between(cls, left_keys: DataFrame, right_keys: DataFrame) -> "HotKeys":
        """Detect hot keys by sampling the join key columns of both sides.

        The sample only affects how rows are distributed across tasks. It may come from tables other
        than those joined, provided every sampled right key exists on the right side of the join.
        """
        num_tasks = int(left_keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        key_names = [f"key_{i}" for i in range(len(left_keys.columns))]
        left_sample, right_sample = (
            keys.toDF(*key_names)
            .sample(_SAMPLE_FRACTION, side)
            .selectExpr("*", f"{side} AS side")
            for side, keys in enumerate((left_keys, right_keys))
        )
        sample_df = left_sample.union(right_sample)
        keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_names)
        key_hash = f"if({keys_not_null}, xxhash64({', '.join(key_names)}), NULL)"
        stacked_df = sample_df.where(f"side = 0 OR {keys_not_null}").selectExpr(
            "side",
            f"stack(2, false, {key_hash}, true, bigint(NULL)) AS (is_total, key)",
        )
        counts_df = stacked_df.groupBy("is_total", "key").agg(
            F.expr("count_if(side = 0) AS lefts"),
            F.expr("count_if(side = 1) AS rights"),
        )
        pair_count = f"if(rights < {_MIN_SAMPLED_ROWS}, 0, lefts / {_SAMPLE_FRACTION}D * rights) AS pairs"
        counts_df = counts_df.selectExpr("*", pair_count)
        # A key's cost is its input rows plus, if the right side has duplicates, its join fan-out.
        ranked_df = counts_df.orderBy(
            F.expr("struct(is_total, lefts + rights + pairs)").desc()
        )
        rows = ranked_df.take(num_tasks + 1)
        total_cost = sum(
            row.lefts + row.rights if row.is_total else row.pairs for row in rows
        )

        left_parts, right_parts = {}, {}
        for _, key_hash, left_count, right_count, pair_count in rows[1:]:
            buckets = math.ceil(
                num_tasks * (left_count + right_count + pair_count) / total_cost
            )
            if buckets > 1 and left_count + right_count >= _MIN_SAMPLED_ROWS:
                right_buckets = min(
                    buckets,
                    max(
                        1, round(math.sqrt(buckets * right_count / max(left_count, 1)))
                    ),
                )
                left_parts[key_hash], right_parts[key_hash] = (
                    math.ceil(buckets / right_buckets),
                    right_buckets,
                )
        null_parts = left_parts.pop(None, 1)
        key_types = [field.dataType for field in sample_df.schema[: len(key_names)]]
        return cls(key_types, left_parts, right_parts, null_parts)

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        key_pairs: Sequence[tuple[Column, Column]],
        how: str,
    ) -> DataFrame:
        """Perform an ``"inner"`` or ``"left"`` join on ``key_pairs``, salting the hot keys.

        The two sides must not share any column names. Hot key rows are salted into their own side's
        buckets and replicated for every bucket of the other side.
        """
        left_keys, right_keys = zip(*key_pairs)
        conditions = list(map(operator.eq, left_keys, right_keys))
        if not self.left_parts and self.null_parts == 1:
            return left.join(right, conditions, how)
        left_buckets = _salt_count_for_key(self.left_parts)
        right_buckets = _salt_count_for_key(self.right_parts)
        has_null_key = reduce(operator.or_, (key.isNull() for key in left_keys))
        effective_left_buckets = F.when(has_null_key, self.null_parts).otherwise(
            left_buckets
        )
        salted_left = self._salted(
            left, left_keys, effective_left_buckets, right_buckets
        )
        salted_right = self._salted(right, right_keys, right_buckets, left_buckets)
        joined_df = salted_left.toDF(
            *left.columns, _KEY_HASH, _LEFT_PART, _RIGHT_PART
        ).join(
            salted_right.drop(_KEY_HASH).toDF(*right.columns, "_own_part", "_met_part"),
            [
                *conditions,
                F.expr(f"{_LEFT_PART} = _met_part AND {_RIGHT_PART} = _own_part"),
            ],
            how,
        )
        # Drop unmatched replicas: a key salted on the right has matches, but maybe not in every bucket.
        filtered_df = joined_df.where(
            (right_buckets == 1) | F.col("_own_part").isNotNull()
        )
        return filtered_df.selectExpr(*map(quoted, left.columns + right.columns))

    def _salted(
        self,
        df: DataFrame,
        keys: Sequence[Column],
        num_buckets: Column,
        num_replicas: Column,
    ) -> DataFrame:
        """Append the key hash and salt, then replicate each row per salt bucket of the other side."""
        key_hash = F.xxhash64(*map(Column.cast, keys, self.key_types))
        # Unlike a random salt, this is deterministic across task retries. String columns are left
        # out to allow column pruning, and the partition ID distinguishes identical rows.
        salt_cols = [
            f.name for f in df.schema if isinstance(f.dataType, NumericType | DateType)
        ]
        bucket = F.pmod(
            F.hash(F.spark_partition_id(), *map(named, salt_cols)), num_buckets
        )
        salt = F.when(num_buckets == 1, 0).otherwise(bucket)
        salted_df = df.withColumn(_KEY_HASH, key_hash).withColumn("_salt", salt)
        return salted_df.select("*", F.explode(F.sequence(F.lit(0), num_replicas - 1)))


def _salt_count_for_key(bucket_counts: Mapping[int, int]) -> Column:
    salted_counts = {key: count for key, count in bucket_counts.items() if count > 1}
    if not salted_counts:
        return F.lit(1)
    keys_sql = ", ".join(f"{key}L" for key in salted_counts)
    entries_sql = ", ".join(f"{key}L, {count}" for key, count in salted_counts.items())
    return F.expr(
        f"if({_KEY_HASH} IN ({keys_sql}), map({entries_sql})[{_KEY_HASH}], 1)"
    )
