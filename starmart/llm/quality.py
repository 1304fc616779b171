"""Text quality classification with a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from starmart.llm import convnet
from starmart.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from starmart.llm.convnet import CHUNK_SIZE, Chunks
from starmart.llm.learning import (
    Parameters,
    sample_labelled_docs,
    load_parameters,
    minimise_with_adam,
    save_parameters,
)
from starmart.llm.runtime import make_batch_udf

QUALITY_THRESHOLD = 0.3

_TEXTS_PER_STEP = 48
_CHUNKS_PER_TEXT_AND_STEP = 2
_LEARNING_RATE = 0.015


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality classifier whose only input is the full document text."""

    weights: Parameters

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = 8000,
        chunks_per_example: int = 8,
        steps: int = 500,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on ``labels``, which maps some ``doc_id`` values to 0 or 1 in ``label_col``.

        Training uses up to ``max_examples`` labelled documents, each represented by up to
        ``chunks_per_example`` evenly spaced chunks (33 MB with the defaults). Null labels are
        ignored. If there are no labels, every text scores 0.5.
        """

        def extract_chunks(texts: pa.Array) -> pa.Array:
            return _sample_chunks(texts, chunks_per_example)

        chunks = make_batch_udf(extract_chunks, "array<smallint>")("text").alias(
            "chunks"
        )
        examples = sample_labelled_docs(docs, labels, label_col, max_examples)
        sample = examples.select("doc_id", "label", chunks).toArrow().sort_by("doc_id")
        rng = np.random.default_rng(seed)
        weights = convnet.init_weights(rng)
        if len(sample):
            _train(weights, sample, steps, rng)
        return cls(weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a classifier written by ``save``."""
        return cls(load_parameters(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new file so later jobs get the same scores without retraining."""
        save_parameters(spark, path, self.weights)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text of any length is high quality. Null counts as empty."""
        return make_batch_udf(self._score, "double")(text)

    def keep(self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD) -> DataFrame:
        """Return rows scoring at least ``threshold``, unchanged. Rows are scored independently."""
        return docs.where(self.score("text") >= threshold)

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(convnet.probabilities(self.weights, Chunks.covering(texts)))


def _sample_chunks(texts: pa.Array, max_chunks: int) -> pa.Array:
    chunks = Chunks.covering(texts)
    chunk_counts = np.diff(chunks.offsets)
    sample_counts = np.minimum(chunk_counts, max_chunks)
    offsets = lengths_to_offsets(sample_counts)
    text_idx = offsets_to_segment_ids(offsets)
    positions = (np.arange(len(text_idx)) - offsets[text_idx] + 0.5) * (
        chunk_counts / sample_counts
    )[text_idx]
    symbols = chunks.symbols[chunks.offsets[text_idx] + positions.astype(int)]
    return pa.ListArray.from_arrays(
        pa.array(offsets * CHUNK_SIZE, pa.int32()), symbols.ravel()
    )


def _train(
    weights: Parameters, sample: pa.Table, steps: int, rng: np.random.Generator
) -> None:
    chunk_lists = sample["chunks"].combine_chunks()
    symbols = chunk_lists.flatten().to_numpy().reshape(-1, CHUNK_SIZE)
    offsets = lengths_to_offsets(chunk_lists.value_lengths().to_numpy() // CHUNK_SIZE)
    labels = sample["label"].to_numpy()
    batch_offsets = np.arange(_TEXTS_PER_STEP + 1) * _CHUNKS_PER_TEXT_AND_STEP

    def compute_batch_gradients() -> Parameters:
        text_idx = rng.integers(len(labels), size=_TEXTS_PER_STEP)
        chunk_text_idx = np.repeat(text_idx, _CHUNKS_PER_TEXT_AND_STEP)
        chunk_idx = rng.integers(offsets[chunk_text_idx], offsets[chunk_text_idx + 1])
        return convnet.compute_gradients(
            weights, Chunks(symbols[chunk_idx], batch_offsets), labels[text_idx]
        )

    minimise_with_adam(weights, compute_batch_gradients, steps, _LEARNING_RATE)
