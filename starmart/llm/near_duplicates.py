"""Cluster near-duplicate documents with Order MinHash, verifying matches by banded alignment.

The result is identical to aligning every pair in every bucket, but takes less work:

1. Exact duplicates are collapsed into one node, identified by their minimum id.
2. A node is pruned from a bucket if too many of its shingles are unique among the candidate nodes.
   This empties buckets of unrelated texts that collide only because of shared boilerplate.
3. Each bucket is split into bounded blocks, and each node is aligned with a few likely originals
   from its blocks. This connects a group of duplicates of any size with linear work.
4. Nodes still outside their bucket's largest cluster are prefiltered against the bucket in tiles
   of bounded size, and the pairs that pass the filter are aligned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import named
from starmart.llm.components import connected_components
from starmart.llm.groups import salted_join
from starmart.llm.runtime import Steps, make_batch_udf, store
from starmart.llm.screening import PAIRS_SCHEMA, CandidatePairFilter
from starmart.llm.shingles import SKETCH, OrderMinHash
from starmart.operators.ordering import deduplicate

# Candidates to verify per node before the exhaustive pass. Affects performance, not results.
_INITIAL_CANDIDATES_PER_NODE = 3


def cluster_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash(), tile_rows: int = 512
) -> DataFrame:
    """Return each document's ``doc_id`` and ``class_id``, the minimum id in its cluster.

    Clusters are connected components of near-duplicate pairs. Whitespace and ASCII case are
    ignored, so null, empty and blank texts form one cluster. Rows with a null id are never matched
    and get a null ``class_id``. Ids should be unique: duplicate rows are preserved in the output,
    and if an id has several texts, only the first in byte order is aligned.

    ``tile_rows`` limits the work per task and does not affect the result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with Steps() as tables:
        sketch = make_batch_udf(minhash.sketch, SKETCH)("text").alias("sketch")
        sketches = texts.select("doc_id", sketch).select("doc_id", "sketch.*")
        sketches = tables.store(sketches, "sketches")
        nodes = tables.store(_deduplicate_texts(sketches), "distinct-texts")
        collisions = tables.store(_find_bucket_collisions(nodes), "shared-buckets")
        candidates = tables.store(_with_texts(collisions, texts), "candidates")
        members = tables.store(
            _filter_bucket_candidates(candidates, minhash), "members"
        )

        pair_filter = CandidatePairFilter(minhash.matching_share)
        initial_pairs = tables.store(
            _find_initial_pairs(members, pair_filter, tile_rows), "likely-pairs"
        )
        initial_edges = tables.store(
            _verify_pairs(initial_pairs, candidates, minhash), "likely-links"
        )
        initial_clusters = connected_components(initial_edges, tables)
        remaining_pairs = tables.store(
            _find_remaining_pairs(members, initial_clusters, pair_filter, tile_rows),
            "other-pairs",
        )
        edges = initial_clusters.union(
            tables.store(
                _verify_pairs(remaining_pairs, candidates, minhash), "other-links"
            )
        )

        roots = nodes.join(connected_components(edges, tables), "node", "left")
        clusters = roots.select("digest", F.coalesce("root", "node").alias("class_id"))
        clustered_docs = salted_join(sketches, clusters, "digest", "doc_id", "left")
        class_id = F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias(
            "class_id"
        )
        return store(clustered_docs.select("doc_id", class_id), "duplicate-classes")


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, plus all rows with a null id."""
    canonical_ids = (
        cluster_near_duplicates(docs, minhash)
        .where("doc_id = class_id")
        .select("doc_id")
        .distinct()
    )
    rows = docs.select("doc_id", F.struct(*map(named, docs.columns)).alias("row"))
    unique_rows = deduplicate(rows.where("doc_id IS NOT NULL"), "doc_id", "row.text")
    canonical_docs = unique_rows.join(
        canonical_ids.hint("shuffle_hash"), "doc_id", "left_semi"
    ).select("row.*")
    return canonical_docs.unionByName(docs.where("doc_id IS NULL"))


def _deduplicate_texts(sketches: DataFrame) -> DataFrame:
    sketch_aggs = (F.first(name).alias(name) for name in ("size", "buckets"))
    by_digest = sketches.where("doc_id IS NOT NULL").groupBy("digest")
    return by_digest.agg(F.min("doc_id").alias("node"), *sketch_aggs)


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with each shared bucket's node count and minimum size."""
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("size").alias("shortest")
    )
    collisions = salted_join(
        members, bucket_stats.where("members > 1"), "bucket", "node"
    )
    return collisions.groupBy("node").agg(
        F.max("size").alias("size"),
        F.collect_list(F.struct("bucket", "members", "shortest")).alias("buckets"),
    )


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    node_texts = texts.groupBy(F.col("doc_id").alias("node")).agg(
        F.min("text").alias("text")
    )
    return node_texts.join(nodes.hint("shuffle_hash"), "node")


def _filter_bucket_candidates(
    candidates: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return each node with its parity and only the buckets that may contain a near duplicate."""
    shingles = make_batch_udf(minhash.labelled, "array<long>")("text").alias("shingles")
    node_shingles = candidates.select("node", shingles).selectExpr(
        "node", "explode(shingles) AS shingle"
    )
    shingle_counts = node_shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("uses")
    )
    unshared_counts = (
        shingle_counts.where("uses = 1")
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
    )
    max_matches = F.col("size") - F.col("unshared")

    def can_match(bucket: Column) -> Column:
        combined_size = F.col("size") + F.greatest(bucket["shortest"], max_matches)
        return max_matches >= minhash.matching_share * combined_size

    parity = make_batch_udf(minhash.parities, "binary")("text").alias("parity")
    nodes = candidates.select("node", "size", "buckets", parity)
    nodes = nodes.join(unshared_counts, "node", "left").fillna(0, "unshared")
    buckets = F.filter("buckets", can_match).alias("buckets")
    return nodes.select("node", "size", "unshared", "parity", buckets)


def _find_initial_pairs(
    nodes: DataFrame, pair_filter: CandidatePairFilter, tile_rows: int
) -> DataFrame:
    """Return the top few candidate pairs linking each node to other nodes in its blocks."""
    members = nodes.select("*", F.inline("buckets"))
    block = F.pmod(F.xxhash64("node", "bucket"), F.ceil(F.col("members") / tile_rows))
    tiles = members.groupBy("bucket", block).agg(
        F.collect_list(F.struct("node", "size", "unshared", "parity")).alias("members")
    )
    pairs = tiles.select(
        make_batch_udf(pair_filter.spanning_pairs, PAIRS_SCHEMA)("members").alias(
            "pairs"
        )
    )
    ranked_partners = F.sort_array(F.collect_set(F.struct("place", "partner")))[
        "partner"
    ]
    top_partners = F.slice(
        F.array_distinct(ranked_partners), 1, _INITIAL_CANDIDATES_PER_NODE
    ).alias("partners")
    partners_by_node = pairs.select(F.inline("pairs")).groupBy("node").agg(top_partners)
    return partners_by_node.select("node", F.explode("partners").alias("partner"))


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return the pairs whose texts meet the alignment threshold."""
    endpoints = pairs.withColumn("pair", F.hash("node", "partner"))
    endpoints = endpoints.withColumn("end", F.explode(F.array("node", "partner")))
    endpoint_texts = salted_join(
        endpoints, candidates.selectExpr("node AS end", "text"), "end", "pair"
    )
    text_pairs = endpoint_texts.groupBy("node", "partner").agg(
        F.expr("min(text) a"), F.expr("max(text) b")
    )
    return text_pairs.where(
        make_batch_udf(minhash.aligned, "boolean")("a", "b")
    ).select("node", "partner")


def _find_remaining_pairs(
    nodes: DataFrame,
    clusters: DataFrame,
    pair_filter: CandidatePairFilter,
    tile_rows: int,
) -> DataFrame:
    """Return candidate pairs that share a bucket but are not yet in the same cluster."""
    label = F.coalesce("root", "node").alias("label")
    labelled = nodes.join(clusters, "node", "left").withColumn(
        "buckets", F.col("buckets.bucket")
    )
    members = labelled.select(
        "node", "size", "parity", label, "buckets", F.explode("buckets").alias("bucket")
    )
    main_cluster = F.max(F.struct("count", "label"))
    layouts = members.groupBy("bucket", "label").count().groupBy("bucket")
    layouts = layouts.agg(
        main_cluster["label"].alias("main_label"),
        F.ceil(main_cluster["count"] / tile_rows).alias("main_blocks"),
        F.ceil((F.sum("count") - main_cluster["count"]) / tile_rows).alias(
            "stray_blocks"
        ),
    )
    members = salted_join(members, layouts.where("stray_blocks > 0"), "bucket", "node")

    # Minor blocks (nodes outside the main cluster) come first. A tile pairs one with any block.
    minor_blocks = F.col("stray_blocks")
    main_blocks = F.col("main_blocks")
    node_hash = F.xxhash64("node")
    is_minor = F.col("label") != F.col("main_label")
    block = F.when(is_minor, F.pmod(node_hash, minor_blocks)).otherwise(
        minor_blocks + F.pmod(node_hash, main_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_minor, minor_blocks + main_blocks).otherwise(minor_blocks) - 1,
    )
    members = members.withColumn("own", block).withColumn(
        "met", F.explode(paired_blocks)
    )
    # Bit 1 marks the tile's first block and bit 2 its second; a pair must cover both.
    side_mask = F.expr("int(own <= met) + 2 * int(own >= met)").alias("sides")
    earlier_buckets = F.filter("buckets", lambda other: other < F.col("bucket")).alias(
        "earlier"
    )
    tiles = members.groupBy(
        "bucket", F.least("own", "met"), F.greatest("own", "met")
    ).agg(
        F.collect_list(
            F.struct("size", "node", "label", side_mask, earlier_buckets, "parity")
        ).alias("members")
    )
    pairs = tiles.select(
        make_batch_udf(pair_filter.remaining_pairs, PAIRS_SCHEMA)("members").alias(
            "pairs"
        )
    )
    return pairs.select(F.inline("pairs")).drop("place")
