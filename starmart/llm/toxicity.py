"""Toxicity scoring using ordinal regression on word and prefix features.

A term is a word, such as ``idiot``, or a prefix, such as ``idi*``, which lets the model generalize
to inflections and compounds. Each term's feature value is ``log2(1 + n)``, where ``n`` is the
number of matching words in the text. Terms can only increase the grade, so surrounding an insult
with benign text does not dilute its score.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    Words,
    gather_segments,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
)
from starmart.llm.learning import sample_labelled_docs, load_parameters, save_parameters
from starmart.llm.ordinal import OrdinalRegression, SparseMatrix
from starmart.llm.runtime import Steps, make_batch_udf, prepare_workers

TOXICITY_THRESHOLD = 0.5

_STEM_LENGTHS = (3, 4, 5, 7)
_ASSESSMENT_SCHEMA = (
    "struct<severity: double, grade: double, probabilities: array<double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of selected ``terms`` and an ordinal regression with one weight per term."""

    terms: list[str]
    regression: OrdinalRegression

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_examples: int = 20_000,
        max_terms: int = 1000,
        penalty: float = 1.0,
    ) -> "ToxicityModel":
        """Train on ``labels``, which map ``doc_id`` values to any number of ordinal grades.

        Uses the full text of up to ``max_examples`` labelled documents. Spark selects the
        ``max_terms`` terms most correlated with high grades, and only those features are collected
        to the driver for fitting, with rare grades upweighted. Null labels are ignored. If there
        are no labels, the model predicts grade 0 for every text.
        """
        with Steps() as tables:
            examples = sample_labelled_docs(docs, labels, label_col, max_examples)
            examples = tables.store(
                examples.withColumn("text", F.make_valid_utf8("text")), "graded"
            )
            terms = _select_top_terms(examples, max_terms)
            features, grades = _collect_features(examples, terms)
        model = OrdinalRegression.fit(
            features, len(terms), grades, penalty, balance=True
        )
        nonzero = np.flatnonzero(model.weights)
        return cls(
            [terms[i] for i in nonzero], replace(model, weights=model.weights[nonzero])
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        params = load_parameters(spark, path)
        terms = params.pop("terms").tolist()
        return cls(terms, OrdinalRegression(**params))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file so later jobs get the same scores without retraining."""
        terms = np.array(self.terms, object)
        save_parameters(spark, path, {"terms": terms, **asdict(self.regression)})

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the expected ``severity``, median ``grade`` and ``probabilities``.

        The full text is scored, and ``probabilities`` has one entry per grade. Null or empty text
        is treated as having no matching terms.
        """
        return make_batch_udf(self._assess, _ASSESSMENT_SCHEMA)(F.make_valid_utf8(text))

    def keep(self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD) -> DataFrame:
        """Return rows with severity below ``threshold`` unchanged, scoring each independently."""
        return docs.where(self.assess("text")["severity"] < threshold)

    def _assess(self, texts: pa.Array) -> pa.Array:
        grades = self.regression.grades
        probs = self.regression.probabilities(_build_features(texts, self.terms))
        median = grades[np.count_nonzero(probs.cumsum(axis=1) < 0.5, axis=1)]
        columns = [(probs * grades).sum(axis=1), median, pa.array(probs.tolist())]
        return pa.StructArray.from_arrays(
            columns, ["severity", "grade", "probabilities"]
        )


def _select_top_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select the terms most correlated with the grade that occur in at least two examples."""
    prepare_workers(examples.sparkSession)
    total, mean_grade = examples.agg(F.count("*"), F.avg("label")).first()
    if not total:
        return []
    counts_df = examples.mapInArrow(
        _count_terms, "term string, texts long, grades double"
    )
    doc_freq = F.sum("texts")
    grade_sum = F.sum("grades")
    score = F.try_divide(
        grade_sum - doc_freq * mean_grade, F.sqrt(doc_freq * (total - doc_freq))
    )
    scored_df = counts_df.groupBy("term").agg(
        F.when(doc_freq > 1, score).alias("strength")
    )
    top_df = (
        scored_df.where("strength > 0")
        .orderBy(F.desc("strength"), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_df.collect()]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vocabulary, text_idx, word_idx = _tokenize(batch["text"])
        for terms in map(pc.dictionary_encode, _expand_terms(vocabulary)):
            row_idx, term_idx, _ = _count_pairs(
                text_idx, terms.indices.fill_null(-1).to_numpy()[word_idx]
            )
            grade_sums = np.bincount(
                term_idx, batch["label"].to_numpy()[row_idx]
            ).astype(float)
            columns = [terms.dictionary, np.bincount(term_idx), grade_sums]
            yield pa.record_batch(columns, ["term", "texts", "grades"])


def _collect_features(
    examples: DataFrame, terms: list[str]
) -> tuple[SparseMatrix, np.ndarray]:
    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = _build_features(texts, terms)
        offsets = pa.array(
            lengths_to_offsets(np.bincount(matrix.rows, minlength=len(texts))),
            pa.int32(),
        )
        columns = [matrix.columns.astype(np.int32), matrix.values.astype(np.float32)]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, ["i", "x"])
        )

    features = make_batch_udf(extract_features, "array<struct<i: int, x: float>>")(
        "text"
    )
    sample = (
        examples.select("doc_id", "label", features.alias("lists"))
        .toArrow()
        .sort_by("doc_id")
    )
    entries = pc.list_flatten(sample["lists"])
    columns, values = (pc.struct_field(entries, name).to_numpy() for name in "ix")
    rows = pc.list_parent_indices(sample["lists"]).to_numpy()
    return SparseMatrix(rows, columns, values, len(sample)), sample["label"].to_numpy()


def _build_features(texts: pa.Array, terms: list[str]) -> SparseMatrix:
    vocabulary, text_idx, word_idx = _tokenize(texts)
    model_terms = pa.array(terms, vocabulary.type)
    matches = np.column_stack(
        [
            pc.index_in(expanded, model_terms).fill_null(-1).to_numpy()
            for expanded in _expand_terms(vocabulary)
        ]
    )
    has_match = (matches >= 0).any(axis=1)[word_idx]
    row_idx = np.repeat(text_idx[has_match], matches.shape[1])
    rows, columns, counts = _count_pairs(row_idx, matches[word_idx[has_match]].ravel())
    return SparseMatrix(rows, columns, np.log2(1 + counts), len(texts))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercase alphanumeric vocabulary and each token's text and vocabulary index."""
    tokens = split_words(texts)
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM\pN]+")
    words = Words.from_lists(parts)
    codes, token_offsets = gather_segments(words.codes, words.offsets, tokens.codes)
    return (
        words.vocabulary,
        offsets_to_segment_ids(token_offsets[tokens.offsets]),
        codes,
    )


def _expand_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their prefixes of each length (null where a word is too short)."""
    yield words
    lengths = pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words, length, 2**31 - 1, "*")
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct pairs and their counts, skipping pairs where ``right`` is negative."""
    pairs, counts = np.unique(((left << 32) | right)[right >= 0], return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
