"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), without pruning.

Each text is tokenised into ASCII-lowercased words followed by an end-of-sequence (EOS) token.
Contexts are left-padded with beginning-of-sequence (BOS) tokens as needed.

Orders are counted from highest to lowest, each with one pass over the texts and a shuffle on the
n-gram hash. An n-gram that occurs ``c`` times adds ``1 / c`` per occurrence to the counts of its
``n - 1`` token prefix and suffix. This turns Kneser-Ney's distinct counts into plain sums, so no
single task has to process all the predecessors or successors of a frequent word.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starmart.files import Location
from starmart.llm.arrays import combine_hashes, split_words
from starmart.llm.hash_arrays import Distinct, HashArrays, ShardLayout, HashCounts
from starmart.llm.runtime import make_batch_udf
from starmart.scratch import new_scratch_path

# Words never contain spaces, so the BOS and EOS markers cannot clash with a real word.
_BEGINNING, _END = (
    np.uint64(xxh3_64_intdigest(marker)) for marker in (b" beginning", b" end")
)

# Lower-order table columns: the continuation count (distinct preceding tokens); the total count of
# the n-gram's extensions; the number of extensions with count 1, 2 and 3+; and raw occurrences.
# The highest-order table has a single column, since its count is the number of occurrences.
_COUNT = 0
_TOTAL = 1
_EXTENSIONS = slice(2, 5)
_OCCURRENCES = -1
_LOWER_ORDER_WIDTH = 6

_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_SCORES_SCHEMA = (
    "struct<n_tokens: long, n_known: long, unigram_score: double, score: double,"
    " perplexity: double>"
)


class Census(NamedTuple):
    """Per-order statistics: distinct n-grams, count and occurrence totals, and counts of counts."""

    distinct: int
    total: int
    occurrences: int
    once: int
    twice: int
    thrice: int
    four_times: int

    @classmethod
    def of(cls, columns: np.ndarray) -> "Census":
        """Compute the statistics for a set of n-grams from their count columns."""
        counts = columns[_COUNT]
        count_freqs = np.bincount(counts.clip(max=5), minlength=6)[1:5]
        return cls(
            np.count_nonzero(counts),
            counts.sum(),
            columns[_OCCURRENCES].sum(),
            *count_freqs,
        )

    def discounts(self) -> np.ndarray:
        """Estimate discounts for counts 0, 1, 2 and 3+, using defaults if data is too sparse."""
        count_freqs = np.array(
            [self.once, self.twice, self.thrice, self.four_times], float
        )
        counts = np.arange(1, 4)
        if count_freqs.all():
            scale = self.once / (self.once + 2 * self.twice)
            estimates = (
                counts - (counts + 1) * scale * count_freqs[1:] / count_freqs[:-1]
            )
            if (estimates > 0).all():
                return np.array([0, *estimates])
        return np.array([0, *_DEFAULT_DISCOUNTS])


@dataclass(frozen=True)
class KneserNeyModel:
    """A persisted n-gram model. ``censuses`` holds per-order statistics, starting with unigrams."""

    folder: str
    layout: ShardLayout
    censuses: list[Census]

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        order: int = 3,
        folder: str | None = None,
        shard_bytes: int = 6 << 20,
        fan_out: int = 128,
    ) -> "KneserNeyModel":
        """Fit a model on all rows, including duplicates, and write it to a new ``folder``.

        ``folder`` defaults to a shared scratch directory that lasts until the application ends.
        Each shard accounts for at most ``shard_bytes`` of text, which bounds task memory.
        ``fan_out`` limits the ranges that a batch's counts are split into and the shards per file.
        Neither affects scores. A model fitted on no documents assigns every token probability 1.
        """
        if order < 1 or fan_out < 2:
            raise ValueError("The order must be at least 1 and fan_out at least 2.")
        spark = docs_df.sparkSession
        texts_df = docs_df.select("text")
        location = Location(spark, folder or new_scratch_path(spark, "language-model"))
        if location.exists():
            raise FileExistsError(f"{location.uri} exists already.")
        total_bytes = (
            texts_df.agg(
                F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
            ).first()[0]
            or 0
        )
        layout = ShardLayout(
            max(1, (total_bytes // shard_bytes).bit_length()), fan_out.bit_length() - 1
        )
        tables = _get_ngram_tables(location.absolute(), layout, order)

        stats = [_count(texts_df, tables[-1], _HighestOrderCounter(order))]
        for n in range(order - 1, 0, -1):
            stats.insert(
                0, _count(texts_df, tables[n - 1], _LowerOrderCounter(n + 1, tables[n]))
            )
        Location(spark, f"{location.uri}/model.json").write_text(
            json.dumps([layout, stats])
        )
        return cls(location.absolute(), layout, stats)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNeyModel":
        """Load a model saved by ``fit``."""
        folder = Location(spark, folder).absolute()
        layout, stats = json.loads(Location(spark, f"{folder}/model.json").read_text())
        return cls(
            folder,
            ShardLayout(*layout),
            [Census(*order_stats) for order_stats in stats],
        )

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training data."""
        return self.censuses[0].occurrences

    def score(self, text: Column | str) -> Column:
        """Return a struct column with each text's log10 probability (``score``) and ``perplexity``.

        The struct also has ``n_tokens``, ``n_known`` (tokens seen in training) and an add-one
        smoothed baseline, ``unigram_score``. A null or empty text is scored as a single EOS token.
        """
        tables = _get_ngram_tables(self.folder, self.layout, len(self.censuses))

        def score_texts(texts: pa.Array) -> pa.Array:
            return _score(_Tokens.of(texts), tables, self.censuses)

        return make_batch_udf(score_texts, _SCORES_SCHEMA)(text)


class _Tokens(NamedTuple):
    """Token hashes for a batch of texts, with the start offset of each text."""

    hashes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        words = split_words(texts)
        hashes = np.insert(words.hashes(), words.offsets[1:], _END)
        return cls(hashes, words.offsets[:-1] + np.arange(len(texts)))

    def previous(self, values: np.ndarray, fill_value: object) -> np.ndarray:
        """Lag ``values`` by one token within each text, using ``fill_value`` for the first."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def grams(self, order: int) -> Iterator[np.ndarray]:
        """For each order up to ``order``, yield the hashes of the n-grams ending at each token."""
        yield (ngrams := self.hashes)
        for _ in range(1, order):
            yield (
                ngrams := combine_hashes(self.previous(ngrams, _BEGINNING), self.hashes)
            )


class _HighestOrderCounter(NamedTuple):
    """Counts occurrences of the highest-order n-grams in a batch."""

    order: int

    def __call__(self, tokens: _Tokens) -> HashCounts:
        *_, ngrams = tokens.grams(self.order)
        hashes, occurrences = np.unique(ngrams, return_counts=True)
        return hashes, [occurrences]


class _LowerOrderCounter(NamedTuple):
    """Computes a batch's partial counts for ``order - 1`` from the completed ``order`` table."""

    order: int
    table: HashArrays

    def __call__(self, tokens: _Tokens) -> HashCounts:
        *_, lower_ngrams, ngrams = tokens.grams(self.order)
        distinct, unique_idx, ngram_ids = Distinct.of(ngrams)
        count, occurrences = self.table.lookup(distinct, [_COUNT, _OCCURRENCES])
        batch_counts = np.bincount(ngram_ids)
        weight = batch_counts / np.maximum(occurrences, batch_counts)

        hashes, _, inverse = Distinct.of(np.append(lower_ngrams, _BEGINNING))
        suffix = inverse[unique_idx]
        context = tokens.previous(inverse[:-1], inverse[-1])[unique_idx]
        extensions = [
            (context, weight * mask) for mask in (count == 1, count == 2, count > 2)
        ]
        updates = [
            (suffix, weight),
            (context, weight * count),
            *extensions,
            (suffix, batch_counts),
        ]
        return hashes, [
            np.bincount(indices, values, len(hashes)) for indices, values in updates
        ]


def _get_ngram_tables(folder: str, layout: ShardLayout, order: int) -> list[HashArrays]:
    widths = [_LOWER_ORDER_WIDTH] * (order - 1) + [1]
    return [
        HashArrays(f"{folder}/order-{n}", layout, w) for n, w in enumerate(widths, 1)
    ]


def _count(
    texts_df: DataFrame, table: HashArrays, count_fn: Callable[[_Tokens], HashCounts]
) -> Census:
    """Write the n-gram counts for one order to ``table`` and return their statistics."""

    def count_batch(batch: pa.RecordBatch) -> HashCounts:
        return count_fn(_Tokens.of(batch["text"]))

    return Census(*table.write(texts_df, count_batch, Census.of, Census._fields))


def _score(tokens: _Tokens, tables: list[HashArrays], stats: list[Census]) -> pa.Array:
    unigrams = stats[0]
    # The base distribution is uniform over the vocabulary plus one unknown token.
    probs = np.full(len(tokens.hashes), 1 / (unigrams.distinct + 1))
    total = unigrams.total
    num_frequent = unigrams.distinct - unigrams.once - unigrams.twice
    backoff_mass = unigrams.discounts()[1:] @ [
        unigrams.once,
        unigrams.twice,
        num_frequent,
    ]

    for n, ngrams in enumerate(tokens.grams(len(tables))):
        distinct, _, inverse = Distinct.of(np.append(ngrams, _BEGINNING))
        columns = tables[n].lookup(distinct, range(tables[n].width))
        ngram_ids = inverse[:-1]
        discounted = columns[_COUNT] - stats[n].discounts().take(
            columns[_COUNT], mode="clip"
        )
        np.divide(
            discounted[ngram_ids] + backoff_mass * probs,
            total,
            out=probs,
            where=total > 0,
        )
        if n == 0:
            occurrences = columns[_OCCURRENCES][ngram_ids]
        if n + 1 < len(tables):
            context = tokens.previous(ngram_ids, inverse[-1])
            total = columns[_TOTAL][context]
            backoff_mass = sum(
                stats[n + 1].discounts()[1:, None] * columns[_EXTENSIONS]
            )[context]

    add_one_probs = (occurrences + 1) / (unigrams.occurrences + unigrams.distinct + 1)
    per_token = {
        "n_tokens": np.ones_like(occurrences),
        "n_known": (occurrences > 0).astype(np.int64),
        "unigram_score": np.log10(add_one_probs),
        "score": np.log10(probs),
    }
    sums = {
        name: np.add.reduceat(values, tokens.starts)
        for name, values in per_token.items()
    }
    sums["perplexity"] = 10 ** (-sums["score"] / sums["n_tokens"])
    return pa.StructArray.from_arrays(list(sums.values()), list(sums))
