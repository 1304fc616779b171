"""Mix sources to target weights with Pareto order sampling, using only DataFrame expressions.

If a source's target is 2.4 times its word count, every document is included twice and the remaining
0.4 is sampled. Sampling is stratified by source and power-of-two size bucket, which preserves the
source's length distribution and keeps its word count close to the target.

Within a stratum, inclusion probability increases with document size. Documents are ranked by the
odds of a uniform random value divided by their inclusion odds, and a fixed-size sample is selected.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import named
from starmart.llm.groups import salted_join, uniform, with_running_totals
from starmart.llm.runtime import Steps, store
from starmart.operators.ordering import assign_keys
from starmart.sizes import input_megabytes

WeightFunction = Callable[[DataFrame], DataFrame]

_BROADCAST_MEGABYTES = 8


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def weight_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source's weight by name."""
    weight = F.lit(float(default))
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def weight_round_robin(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    weight_array = F.lit([float(weight) for weight in weights])
    weight = weight_array[((F.col("place") - 1) % len(weights)).cast("int")]
    return lambda sources: assign_keys(sources, "place", "source").withColumn(
        "weight", weight
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan that sets each document's copy count. Deterministic for a given ``seed``."""

    sizes: DataFrame
    strata: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weight_fn: WeightFunction,
        fraction: float = 1.0,
        max_repeats: int = 3,
        seed: int = 0,
    ) -> "Mix":
        """Allocate ``fraction`` of the total word count to sources by weight and draw the samples.

        ``weight_fn`` adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
        Each target is capped at ``max_repeats`` times the source's size, and the excess is
        redistributed to the other sources by weight.

        Null is treated as a regular source, and sources with no words or weight contribute nothing.
        Rows with the same id, source and size get the same sampling decision, even if the id is
        null. Empty input produces an empty mix.
        """
        sizes = store(
            docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
        )
        with Steps() as tables:
            size = F.col("size")
            stratum_stats = sizes.groupBy(_stratum()).agg(
                F.count("*").alias("documents"),
                F.sum(size).alias("words"),
                F.sum((size * size).cast("decimal(38, 0)"))
                .cast("double")
                .alias("squares"),
            )
            source_stats = stratum_stats.groupBy(
                F.col("stratum.source").alias("source")
            ).agg(
                F.sum("words").alias("source_size"),
                F.collect_list(F.struct(*stratum_stats.columns)).alias("strata"),
            )
            sources = tables.store(
                weight_fn(tables.store(source_stats, "sources")), "weights"
            )
            strata = tables.store(
                _compute_sample_sizes(
                    _compute_source_targets(sources, fraction, max_repeats)
                ),
                "quotas",
            )
            cutoffs = _compute_rank_cutoffs(_with_pareto_ranking(sizes, strata, seed))
            return cls(
                sizes, store(strata.join(cutoffs, "stratum", "left"), "strata"), seed
            )

    def allocation(self) -> DataFrame:
        """Return one row per document with its ``copies`` and its source's size and target."""
        columns = ["doc_id", "source", "size", "source_size", "target", "copies"]
        return self._with_copies(self.sizes).select(*columns)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of the planned documents according to its copy count."""
        row = F.struct(*map(named, docs.columns)).alias("row")
        sized_docs = docs.select(
            "doc_id", "source", word_count("text").alias("size"), row
        )
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return self._with_copies(sized_docs).select("row", repeats).select("row.*")

    def _with_copies(self, sizes: DataFrame) -> DataFrame:
        extra_copy = F.when(F.col("ranking") <= F.col("cutoff"), 1).otherwise(0)
        copies = (F.col("whole_copies") + extra_copy).cast("int")
        return _with_pareto_ranking(sizes, self.strata, self.seed).withColumn(
            "copies", copies
        )


def _stratum() -> Column:
    size_bucket = F.floor(F.log2(F.col("size") + 0.5))
    return F.struct("source", size_bucket.alias("band")).alias("stratum")


def _compute_source_targets(
    sources: DataFrame, fraction: float, max_repeats: int
) -> DataFrame:
    """Compute targets by water-filling: raise words per unit weight until no new source is capped."""
    size = F.col("source_size")
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    max_words = size * max_repeats
    level = 0.0
    while True:
        is_capped = max_words < weight * level
        remaining_words = F.sum(size) * float(fraction) - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        [next_level] = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(max_words.cast("double"), weight * level)
            )
        level = next_level


def _compute_sample_sizes(sources: DataFrame) -> DataFrame:
    """Return one row per stratum with its guaranteed copy count and sample size.

    The word count error from rounding a sample size carries over to strata of shorter documents.
    """
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    strata = sources.select(
        F.inline("strata"),
        "source_size",
        "target",
        F.floor(rate).alias("whole_copies"),
        (rate - F.floor(rate)).alias("fraction"),
    )
    expected_draws = F.col("documents") * _inclusion_probability(
        F.col("words") / F.col("documents")
    )
    words_per_draw = F.coalesce(
        F.try_divide(F.col("fraction") * F.col("words"), expected_draws), F.lit(0.0)
    )
    quota = F.struct(
        "documents", expected_draws.alias("expected"), words_per_draw.alias("per_draw")
    )

    def round_sample_size(carry: Column, stratum: Column) -> Column:
        adjustment = F.coalesce(F.try_divide(carry, stratum["per_draw"]), F.lit(0.0))
        return F.greatest(
            F.lit(0.0),
            F.least(F.rint(stratum["expected"] + adjustment), stratum["documents"]),
        )

    def update_carry(carry: Column, stratum: Column) -> Column:
        return (
            carry
            + (stratum["expected"] - round_sample_size(carry, stratum))
            * stratum["per_draw"]
        )

    window = Window.partitionBy("stratum.source").orderBy(F.desc("stratum.band"))
    preceding_quotas = F.collect_list(quota).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sample_size = round_sample_size(
        F.aggregate(preceding_quotas, F.lit(0.0), update_carry), quota
    )
    return strata.withColumn("sample_size", sample_size.cast("long"))


def _inclusion_probability(size: Column) -> Column:
    """Return the inclusion probability that samples ``fraction`` of a stratum's words on average.

    It is proportional to size for fractions up to 0.5, then flattens to stay below 1.
    """
    fraction = F.col("fraction")
    relative_size = F.try_divide(size.cast("double") * F.col("words"), "squares")
    return fraction + F.least(fraction, 1 - fraction) * (
        F.coalesce(relative_size, F.lit(1.0)) - 1
    )


def _odds(probability: Column) -> Column:
    return F.try_divide(probability, 1 - probability)


def _with_pareto_ranking(sizes: DataFrame, strata: DataFrame, seed: int) -> DataFrame:
    """Add stratum statistics and the Pareto ``ranking``, which is null if nothing is sampled."""
    stratified = sizes.select("*", _stratum())
    if input_megabytes(strata) < _BROADCAST_MEGABYTES:
        joined = stratified.join(F.broadcast(strata), "stratum", "left")
    else:
        joined = salted_join(stratified, strata, "stratum", "doc_id", "left")
    random_odds = _odds(uniform(F.col("doc_id"), F.col("size"), F.lit(seed)))
    return joined.withColumn(
        "ranking",
        F.try_divide(random_odds, _odds(_inclusion_probability(F.col("size")))),
    )


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return the ranking of the last sampled document in each stratum."""
    ranking = F.col("ranking")
    # Approximate the ranking's quantile within its stratum so that partitions are balanced.
    quantile = 1 - 1 / (1 + ranking * _odds(F.col("fraction")))
    partition = F.floor(quantile * F.sqrt("documents"))
    eligible = ranked.where((F.col("sample_size") > 0) & ranking.isNotNull())
    eligible = eligible.select(
        "stratum", "sample_size", ranking, partition.alias("part")
    )
    numbered = with_running_totals(
        eligible, {"rank": F.lit(1)}, ["stratum"], [ranking], F.col("part")
    )
    return numbered.where("rank = sample_size").select(
        "stratum", ranking.alias("cutoff")
    )
