import math
import random
import re
from collections import Counter, defaultdict

import pytest

from starmart.llm.language_model import KneserNeyModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

BEGINNING, END = object(), object()


def extract_ngrams(text, order):
    tokens = (
        [BEGINNING] * (order - 1)
        + re.findall(rb"\S+", (text or "").encode().lower())
        + [END]
    )
    return list(zip(*(tokens[i:] for i in range(order))))


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        self.words = Counter(
            word for text in texts for [word] in extract_ngrams(text, 1)
        )
        self.following = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            self.discounts[n] = self.estimate_discounts(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: sum(word_counts.values())
            for context, word_counts in self.following.items()
        }
        self.reserves = {
            context: sum(
                self.discounts[len(context) + 1][min(count, 3)]
                for count in word_counts.values()
            )
            for context, word_counts in self.following.items()
        }

    @staticmethod
    def estimate_discounts(n):
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        context = ngram[:-1]
        lower_order_prob = self.chance(ngram[1:])
        if context not in self.totals:
            return lower_order_prob
        count = self.following[context].get(ngram[-1], 0)
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.reserves[context] * lower_order_prob
        ) / self.totals[context]

    def scores(self, text):
        ngrams = extract_ngrams(text, self.order)
        unigram_counts = [self.words[ngram[-1]] for ngram in ngrams]
        smoothed_total = self.words.total() + len(self.words) + 1
        unigram_score = sum(
            math.log10((count + 1) / smoothed_total) for count in unigram_counts
        )
        score = sum(math.log10(self.chance(ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(map(bool, unigram_counts)),
            unigram_score,
            score,
            10 ** (-score / len(ngrams)),
        )


def make_skewed_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(num_words))


def score_texts(model, texts):
    scored_df = make_documents(texts).select(
        "doc_id", model.score("text").alias("scores")
    )
    return scored_df.select("doc_id", "scores.*")


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(order, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    training = [
        *EDGE_CASE_TEXTS,
        *(make_skewed_text(i % 45, 80) for i in range(60)),
        make_skewed_text(0, 20_000),
    ]
    docs = with_conflicting_columns(make_documents(training), "shard", "block")
    model = KneserNeyModel.fit(docs, order, shard_bytes=20_000)
    texts = [*training, make_skewed_text(99, 500), "never seen ONE"]
    reference = ReferenceKneserNey(training, order)
    assert reference.discounts[order][1] != 0.5
    assert model.train_tokens == reference.words.total()
    assert_rows_equal(
        score_texts(model, texts),
        [(i, *reference.scores(text)) for i, text in enumerate(texts)],
    )


@pytest.mark.parametrize(
    ("training", "shard_bytes"),
    [([make_skewed_text(i, 300) for i in range(40)], 4000), (["a a a a"], 1)],
)
def test_multi_pass_partitioning_matches_reference_model(
    tmp_path, training, shard_bytes
):
    model_dir = tmp_path / "model"
    model = KneserNeyModel.fit(
        make_documents(training), 2, str(model_dir), shard_bytes, fan_out=2
    )
    assert model.layout == (4, 1) and len(list(model_dir.glob("order-2/*"))) == 8
    texts = [*training, make_skewed_text(99, 500)]
    reference = ReferenceKneserNey(training, 2)
    assert_rows_equal(
        score_texts(model, texts),
        [(i, *reference.scores(text)) for i, text in enumerate(texts)],
    )


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKneserNey([make_skewed_text(i, 200) for i in range(9)], 3)
    for context in [(BEGINNING, BEGINNING), (b"w1", b"w2"), (b"unseen", b"w1")]:
        probabilities = (
            reference.chance((*context, word))
            for word in [*reference.words, b"unknown"]
        )
        assert sum(probabilities) == pytest.approx(1)


def test_saved_model_prefers_training_word_order_and_rejects_overwrite(spark, tmp_path):
    model_dir = str(tmp_path / "a model")
    phrases = [prose(i, 6) for i in range(20)]
    docs = make_documents(
        " ".join(random.Random(i).sample(phrases, 9)) for i in range(30)
    )
    KneserNeyModel.fit(docs, folder=model_dir)
    fluent_text = " ".join(phrases)
    texts = [fluent_text, " ".join(reversed(fluent_text.split()))]
    fluent_row, reversed_row = sorted(
        score_texts(KneserNeyModel.load(spark, model_dir), texts).collect()
    )
    assert fluent_row.score > fluent_row.unigram_score > reversed_row.score
    with pytest.raises(FileExistsError):
        KneserNeyModel.fit(docs, folder=model_dir)


def test_handles_empty_corpus():
    model = KneserNeyModel.fit(make_documents([]))
    assert_rows_equal(score_texts(model, ["a b"]), [(0, 3, 0, 0.0, 0.0, 1.0)])
    assert score_texts(model, []).isEmpty()
