"""A small convolutional network over a document's bytes.

    chunk:     bytes -> embeddings -> convolution -> max pooling -> hidden layer
    document:  mean and max pooling of its chunks' hidden activations -> one logit

Adjacent chunks overlap by more than the filter width, so no pattern is lost at a chunk boundary.
"""

import numpy as np
import pyarrow as pa

from spoolhouse.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
)
from spoolhouse.llm.learning import Adam, Weights, random_weights, sigmoid

CHUNK_BYTES = 256
CHUNK_STRIDE = 240

_EMBEDDING = 8
_WIDTH = 8
_STRIDE = 2
_FILTERS = 32
_HIDDEN = 32
_POSITIONS = (CHUNK_BYTES - _WIDTH) // _STRIDE + 1
# This byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF
_CHUNKS_PER_BATCH = 32
_DOCUMENTS_PER_CLASS = 16


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping byte chunks, and return the chunks and per-text chunk offsets.

    The last chunk is aligned with the end of its text. Texts shorter than one chunk are padded.
    """
    data, byte_offsets = flatten_bytes(texts)
    lengths = np.diff(byte_offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_offsets = lengths_to_offsets(-(-last_starts // CHUNK_STRIDE) + 1)
    doc_indices = offsets_to_parent_indices(chunk_offsets)
    starts = np.minimum(
        (np.arange(chunk_offsets[-1]) - chunk_offsets[doc_indices]) * CHUNK_STRIDE,
        last_starts[doc_indices],
    )
    padded = np.append(data, np.zeros(CHUNK_BYTES, np.uint8))
    chunks = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[
        byte_offsets[doc_indices] + starts
    ]
    chunks[np.arange(CHUNK_BYTES) >= lengths[doc_indices, None]] = _PAD_BYTE
    return chunks, chunk_offsets


def init_weights(seed: int) -> Weights:
    """Initialise the weights so that every document starts with a logit of 0."""
    rng = np.random.default_rng(seed)
    return {
        "embeddings": random_weights(rng, 1.0, 256, _EMBEDDING),
        "filters": random_weights(rng, 0.05, _WIDTH * _EMBEDDING, _FILTERS),
        "filter_bias": np.full(_FILTERS, -1, np.float32),
        "hidden": random_weights(rng, _FILTERS**-0.5, _FILTERS, _HIDDEN),
        "hidden_bias": np.zeros(_HIDDEN, np.float32),
        "output": np.zeros(2 * _HIDDEN, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def compute_logits(
    weights: Weights, chunks: np.ndarray, chunk_offsets: np.ndarray
) -> np.ndarray:
    """Return one logit per document. Chunks are convolved in small batches to stay in cache."""
    pooled = np.empty((len(chunks), _FILTERS))
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        batch = slice(start, start + _CHUNKS_PER_BATCH)
        pooled[batch] = _apply_filters(
            weights, _embed_windows(weights, chunks[batch])
        ).max(axis=0)
    return _forward_head(weights, pooled + weights["filter_bias"], chunk_offsets)[-1]


def train(
    chunks: np.ndarray,
    chunk_offsets: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> Weights:
    """Train the network by minimising cross-entropy over class-balanced mini-batches."""
    weights = init_weights(seed)
    rng = np.random.default_rng(seed)
    optimiser = Adam(weights, rate=0.01, steps=steps, decay=0.02)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    for _ in range(steps):
        sampled = np.concatenate(
            [rng.choice(indices, _DOCUMENTS_PER_CLASS) for indices in class_indices]
        )
        chunk_counts = chunk_offsets[sampled + 1] - chunk_offsets[sampled]
        batch = chunks[ranges(chunk_offsets[sampled], chunk_counts)]
        optimiser.step(
            compute_gradients(
                weights, batch, lengths_to_offsets(chunk_counts), labels[sampled]
            )
        )
    return weights


def compute_gradients(
    weights: Weights, chunks: np.ndarray, chunk_offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the cross-entropy loss, averaged over documents."""
    windows = _embed_windows(weights, chunks)
    feature_maps = _apply_filters(weights, windows)
    max_positions = feature_maps.argmax(axis=0)
    pooled = feature_maps.max(axis=0) + weights["filter_bias"]
    hidden, doc_features, logits = _forward_head(weights, pooled, chunk_offsets)

    doc_indices = offsets_to_parent_indices(chunk_offsets)
    grad_logits = (sigmoid(logits) - labels) / len(labels)
    grad_mean, grad_max = np.split(np.outer(grad_logits, weights["output"]), 2, axis=1)
    is_max = hidden == doc_features[doc_indices, _HIDDEN:]
    grad_max /= np.add.reduceat(is_max, chunk_offsets[:-1], dtype=int)
    grad_mean /= np.diff(chunk_offsets)[:, None]
    grad_hidden = (
        (grad_mean[doc_indices] + grad_max[doc_indices] * is_max) * (hidden > 0)
    ).astype(pooled.dtype)
    grad_pooled = grad_hidden @ weights["hidden"].T

    # Max pooling propagates each filter's gradient only to its argmax window.
    chunk_indices = np.arange(len(chunks))[:, None]
    argmax_bytes = chunks[
        chunk_indices[:, :, None],
        _STRIDE * max_positions[:, :, None] + np.arange(_WIDTH),
    ]
    taps = np.arange(_FILTERS * _WIDTH).reshape(_FILTERS, _WIDTH)
    contributions = np.repeat(grad_pooled.ravel(), _WIDTH)
    flat_indices = (256 * taps + argmax_bytes).ravel()
    grad_taps = np.bincount(flat_indices, contributions, 256 * taps.size).reshape(
        -1, 256
    )
    return {
        "embeddings": grad_taps.T @ weights["filters"].T.reshape(-1, _EMBEDDING),
        "filters": (grad_taps @ weights["embeddings"]).reshape(_FILTERS, -1).T,
        "filter_bias": grad_pooled.sum(axis=0),
        "hidden": pooled.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": grad_logits @ doc_features,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def _embed_windows(weights: Weights, chunks: np.ndarray) -> np.ndarray:
    """Return the byte embeddings of each convolution window, indexed by position and chunk."""
    embedded = weights["embeddings"].take(chunks, axis=0).reshape(len(chunks), -1)
    windows = np.lib.stride_tricks.sliding_window_view(
        embedded, _WIDTH * _EMBEDDING, axis=1
    )
    return windows[:, :: _STRIDE * _EMBEDDING].transpose(1, 0, 2)


def _apply_filters(weights: Weights, windows: np.ndarray) -> np.ndarray:
    feature_maps = windows.reshape(-1, _WIDTH * _EMBEDDING) @ weights["filters"]
    return feature_maps.reshape(_POSITIONS, -1, _FILTERS)


def _forward_head(
    weights: Weights, pooled: np.ndarray, chunk_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    mean = np.add.reduceat(hidden, chunk_offsets[:-1]) / np.diff(chunk_offsets)[:, None]
    doc_features = np.hstack([mean, np.maximum.reduceat(hidden, chunk_offsets[:-1])])
    return (
        hidden,
        doc_features,
        doc_features @ weights["output"] + weights["output_bias"],
    )
