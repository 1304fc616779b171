"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. The bytes of each chunk are embedded, convolved and
max-pooled, then passed to a hidden layer. Hidden activations are averaged across chunks, weighted
by chunk length, so text length does not bias the predicted probability.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from starmart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_byte_buffer,
)
from starmart.llm.learning import Parameters, sigmoid

CHUNK_SIZE = 256
CHUNK_OVERLAP = 16
PADDING_ID = 256

EMBEDDING_DIM = 8
FILTER_WIDTH = 5
NUM_FILTERS = 48
HIDDEN_DIM = 32

# Sized so that the convolution output fits in the CPU cache.
_CHUNKS_PER_BATCH = 8


class Chunks(NamedTuple):
    """Right-padded byte chunks. Text ``i`` is rows ``offsets[i]:offsets[i + 1]`` of ``symbols``."""

    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def covering(cls, texts: pa.Array) -> "Chunks":
        """Split texts into chunks covering every byte. An empty text gets one all-padding chunk."""
        data, byte_offsets = to_byte_buffer(texts)
        stride = CHUNK_SIZE - CHUNK_OVERLAP
        offsets = lengths_to_offsets(
            np.maximum(1, -((CHUNK_OVERLAP - np.diff(byte_offsets)) // stride))
        )
        text_ids = offsets_to_segment_ids(offsets)
        starts = (
            byte_offsets[text_ids]
            + (np.arange(len(text_ids)) - offsets[text_ids]) * stride
        )
        padded = np.pad(data, (0, CHUNK_SIZE))
        symbols = sliding_window_view(padded, CHUNK_SIZE)[starts].astype(np.int16)
        symbols[
            np.arange(CHUNK_SIZE) >= (byte_offsets[text_ids + 1] - starts)[:, None]
        ] = PADDING_ID
        return cls(symbols, offsets)


class _HeadOutput(NamedTuple):
    inputs: np.ndarray
    hidden: np.ndarray
    shares: np.ndarray
    logits: np.ndarray


def init_weights(rng: np.random.Generator) -> Parameters:
    """Initialise the weights so that the network predicts 0.5 for every text."""
    fan_in = FILTER_WIDTH * EMBEDDING_DIM
    weights = {
        "embedding": rng.normal(0, 0.5, (PADDING_ID + 1, EMBEDDING_DIM)),
        "filters": rng.normal(0, fan_in**-0.5, (NUM_FILTERS, fan_in)),
        "filter_bias": np.full(NUM_FILTERS, -1.0),
        "hidden": rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS + 1, HIDDEN_DIM)),
        "hidden_bias": np.zeros(HIDDEN_DIM),
        "output": np.zeros(HIDDEN_DIM),
        "output_bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def probabilities(weights: Parameters, chunks: Chunks) -> np.ndarray:
    """Return the predicted probability of label 1 for each text."""
    pooled = [
        _convolve(weights, batch).max(axis=2) for batch in _split_into_batches(chunks)
    ]
    return sigmoid(_forward_head(weights, np.concatenate(pooled), chunks).logits)


def compute_gradients(
    weights: Parameters, chunks: Chunks, labels: np.ndarray
) -> Parameters:
    """Compute the gradients of the mean log loss with respect to the weights."""
    starts = [
        _convolve(weights, batch).argmax(axis=2)
        for batch in _split_into_batches(chunks)
    ]
    positions = np.concatenate(starts)[:, :, None] + np.arange(FILTER_WIDTH)
    # Only the windows selected by max pooling receive a gradient. Shape: (filter, chunk, byte).
    byte_ids = chunks.symbols[
        np.arange(len(positions))[:, None, None], positions
    ].swapaxes(0, 1)
    windows = (
        weights["embedding"]
        .take(byte_ids, axis=0)
        .reshape(NUM_FILTERS, len(positions), -1)
    )
    head = _forward_head(
        weights, np.einsum("fcw,fw->cf", windows, weights["filters"]), chunks
    )

    d_logits = (sigmoid(head.logits) - labels) / len(labels)
    d_chunk_logits = (
        d_logits[offsets_to_segment_ids(chunks.offsets)] * head.shares
    ).astype(windows.dtype)
    d_hidden = np.outer(d_chunk_logits, weights["output"]) * (head.hidden > 0)
    d_pooled = weights["hidden"][:NUM_FILTERS] @ d_hidden.T
    d_bytes = (d_pooled[:, :, None] * weights["filters"][:, None, :]).reshape(
        -1, EMBEDDING_DIM
    )
    d_embedding = [
        np.bincount(byte_ids.ravel(), column, PADDING_ID + 1) for column in d_bytes.T
    ]
    return {
        "embedding": np.column_stack(d_embedding),
        "filters": np.einsum("fc,fcw->fw", d_pooled, windows),
        "filter_bias": d_pooled.sum(axis=1),
        "hidden": head.inputs.T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "output": d_chunk_logits @ head.hidden,
        "output_bias": d_logits.sum(keepdims=True),
    }


def _split_into_batches(chunks: Chunks) -> list[np.ndarray]:
    return np.split(
        chunks.symbols, range(_CHUNKS_PER_BATCH, len(chunks.symbols), _CHUNKS_PER_BATCH)
    )


def _convolve(weights: Parameters, symbols: np.ndarray) -> np.ndarray:
    """Embed and convolve the chunks, returning an array of shape (chunk, filter, position)."""
    embedded = weights["embedding"].take(symbols, axis=0).reshape(len(symbols), -1)
    windows = sliding_window_view(embedded, FILTER_WIDTH * EMBEDDING_DIM, axis=1)[
        :, ::EMBEDDING_DIM
    ]
    return weights["filters"] @ np.ascontiguousarray(windows).swapaxes(1, 2)


def _forward_head(
    weights: Parameters, pooled: np.ndarray, chunks: Chunks
) -> _HeadOutput:
    # Max-pooled activations are lower for short chunks, so include the fill ratio as a feature.
    fill_ratio = (
        np.maximum(np.count_nonzero(chunks.symbols != PADDING_ID, axis=1), 1)
        / CHUNK_SIZE
    )
    inputs = np.column_stack(
        [pooled + weights["filter_bias"], np.log(fill_ratio).astype(pooled.dtype)]
    )
    # Unlike matmul, einsum rounds a row identically regardless of its position in the batch.
    hidden = np.einsum("ci,ih->ch", inputs, weights["hidden"]) + weights["hidden_bias"]
    hidden = hidden.clip(min=0)
    text_ids = offsets_to_segment_ids(chunks.offsets)
    chunk_weights = fill_ratio / np.bincount(text_ids, fill_ratio)[text_ids]
    chunk_logits = np.einsum("ch,h->c", hidden, weights["output"])
    return _HeadOutput(
        inputs,
        hidden,
        chunk_weights,
        np.bincount(text_ids, chunk_weights * chunk_logits) + weights["output_bias"],
    )
