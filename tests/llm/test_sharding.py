import pytest
from pyspark.sql import functions as F

from starmart.llm.groups import salted_join
from starmart.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_shard_tree,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, get_shuffle_row_counts

NUM_KEYS = 40_000


def count_shard_moves(spark, old_tree, new_tree):
    shard_cols = (shard_for_key(F.col("id"), tree) for tree in (old_tree, new_tree))
    moved_df = (
        spark.range(NUM_KEYS).select(*shard_cols).toDF("old", "new").where("old != new")
    )
    return moved_df.groupBy("old", "new").count().collect()


def test_rows_are_distributed_by_shard_weight(spark):
    shards = [Shard(0, "a", "r", 1), Shard(1, "a", "r", 2), Shard(5, "a", "s", 3)]
    shards.append(Shard(9, "b", "r", 4))
    counts = dict(
        spark.range(NUM_KEYS)
        .groupBy(shard_for_key(F.col("id"), shards))
        .count()
        .collect()
    )
    assert counts == pytest.approx(
        {s.number: NUM_KEYS * s.weight / 10 for s in shards}, rel=0.05
    )


def test_adding_shard_in_new_region_moves_proportional_share_only_to_that_shard(spark):
    moves = count_shard_moves(
        spark, build_uniform_shard_tree(16), build_uniform_shard_tree(17)
    )
    assert {row.new for row in moves} == {16}
    assert sum(row["count"] for row in moves) == pytest.approx(NUM_KEYS / 17, rel=0.1)


def test_reweighting_within_rack_does_not_affect_other_racks(spark):
    reweighted = build_uniform_shard_tree(16)
    reweighted[4:6] = reweighted[4]._replace(weight=0.5), reweighted[5]._replace(
        weight=1.5
    )
    moves = count_shard_moves(spark, build_uniform_shard_tree(16), reweighted[::-1])
    assert moves and all({row.old, row.new} <= {4, 5, 6, 7} for row in moves)


def test_assigns_contiguous_slots_and_handles_edge_case_rows(many_slices):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 200),
        (None, "a"),
        (None, "b"),
        (7, "x" * 10**6),
    ] + [(8, "")] * 9
    docs = with_conflicting_columns(
        make_df("doc_id bigint, text string", *rows), "section", "slot", "a.b"
    )
    sharded_df = assign_shards(docs, build_uniform_shard_tree(3))
    assert sharded_df.columns == ["doc_id", "text", "section", "a.b", "shard", "slot"]
    assert_rows_equal(sharded_df.drop("shard", "slot"), docs.drop("slot"))
    result_pdf = sharded_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert result_pdf.groupby("doc_id", dropna=False)["shard"].nunique().max() == 1
    for _, shard in result_pdf.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
        assert shard["task"].nunique() > 4


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_skewed_group_maps_to_one_shard_but_spans_partitions(spark, many_slices, hot):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", f"if(id < 1000, {hot}, id DIV 2) AS copies"
    )
    sharded_df = assign_shards(df, build_uniform_shard_tree(16), group="copies")
    result_pdf = sharded_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert result_pdf.groupby("copies", dropna=False)["shard"].nunique().max() == 1
    assert result_pdf[result_pdf["doc_id"] < 1000]["task"].value_counts().max() < 350
    for _, shard in result_pdf.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


@pytest.mark.parametrize("broadcast_limit", ["-1", "100k"])
def test_slot_assignment_shuffles_rows_once(spark, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    num_partitions, num_sections = 4, 64
    df = spark.range(NUM_KEYS, numPartitions=num_partitions)
    largest_count, *other_counts = get_shuffle_row_counts(
        assign_shards(df, build_uniform_shard_tree(4), key="id")
    )
    assert (
        largest_count == NUM_KEYS and max(other_counts) == num_partitions * num_sections
    )


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    docs = make_documents(map(str, range(60)))
    path = str(tmp_path / "shards")
    write_shards(docs, build_uniform_shard_tree(2), path)
    expected_df = (
        assign_shards(docs, build_uniform_shard_tree(2))
        .where("shard = 1")
        .drop("shard")
    )
    assert_rows_equal(spark.read.parquet(f"{path}/shard=1"), expected_df)


def test_handles_empty_input_and_rejects_invalid_shard_trees():
    assert assign_shards(make_documents([]), build_uniform_shard_tree(4)).isEmpty()
    for tree in ([], build_uniform_shard_tree(1) * 2, [Shard(0, "a", "r", 0)]):
        with pytest.raises(ValueError):
            shard_for_key(F.lit(1), tree)


def test_salted_join_spreads_hot_key_across_partitions(spark, configure, many_slices):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    join_key_expr = "if(id < 3990, 0, nullif(id, 3999)) AS k"
    skewed_df = spark.range(4000).selectExpr("id", join_key_expr, "1 AS salt")
    lookup_df = make_df("k bigint, v string", (0, "hot"), (3991, "rare"))
    joined_df = salted_join(skewed_df, lookup_df, "k", "id", "left")
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "k", "left"))
    assert (
        joined_df.where("k = 0").select(F.spark_partition_id()).distinct().count() > 3
    )
