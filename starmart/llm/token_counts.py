"""Token totals, length quantiles and truncation statistics from an exact length histogram."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.bpe import BytePairTokenizer
from starmart.llm.groups import with_running_totals
from starmart.llm.runtime import store

_LENGTHS_PER_BUCKET = 64


def length_histogram(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Return one row per token length, ``n_tokens``, with its ``documents`` count and suffix sums.

    ``documents_at_least`` and ``tokens_at_least`` cover documents of this length or longer.
    ``truncated_tokens`` is the corpus token count after truncating every document to this length,
    and ``share_at_most`` is the fraction of documents that need no truncation. ``total_documents``
    and ``total_tokens`` are constant across rows.

    Input rows are not deduplicated. Null text has length 0, and empty input produces empty output.
    """
    length = F.col("n_tokens")
    doc_count = F.col("documents")
    lengths_df = docs.select(tokenizer.count("text").alias("n_tokens"))
    counts_df = store(
        lengths_df.groupBy(length).agg(F.count("*").alias("documents")), "lengths"
    )
    sum_exprs = {"documents_at_least": doc_count, "tokens_at_least": doc_count * length}
    totals = counts_df.agg(*map(F.sum, sum_exprs.values())).first()
    total_documents, total_tokens = (F.lit(total).cast("long") for total in totals)

    bucket = -F.floor(length / _LENGTHS_PER_BUCKET)
    cumulative_df = with_running_totals(
        counts_df, sum_exprs, [], [length.desc()], bucket
    )
    tokens_lost = F.col("tokens_at_least") - length * F.col("documents_at_least")
    longer_doc_count = F.col("documents_at_least") - doc_count
    return cumulative_df.withColumns(
        {
            "truncated_tokens": total_tokens - tokens_lost,
            "share_at_most": (total_documents - longer_doc_count) / total_documents,
            "total_documents": total_documents,
            "total_tokens": total_tokens,
        }
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return, per quantile (``share``), the smallest length covering that fraction of documents."""
    exploded_df = histogram.withColumn(
        "share", F.explode(F.lit([float(q) for q in quantiles]))
    )
    eligible_df = exploded_df.where(F.col("share_at_most") >= F.col("share"))
    return eligible_df.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count truncated documents and retained and dropped tokens for each ``context_limit``."""
    exploded_df = histogram.withColumn("context_limit", F.explode(F.lit(list(limits))))
    limit = F.col("context_limit")
    # Suffix sums decrease with length, so the max comes from the first length above the limit.
    doc_count, token_count = (
        F.max(F.when(F.col("n_tokens") > limit, F.col(suffix_sum)).otherwise(0))
        for suffix_sum in ("documents_at_least", "tokens_at_least")
    )
    tokens_lost = token_count - limit * doc_count
    return exploded_df.groupBy(limit).agg(
        doc_count.alias("documents_cut"),
        (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )
