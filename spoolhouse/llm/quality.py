"""Document quality scoring with the convolutional network in ``byte_network``."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import column
from spoolhouse.llm import arrays, byte_network
from spoolhouse.llm.frames import count_labels, sample_per_label, sanitize_text
from spoolhouse.llm.learning import Weights, sigmoid

MIN_SCORE = 0.7


@dataclass(frozen=True)
class QualityModel:
    """A classifier trained on balanced batches. ``prior_logit`` restores the true class prior."""

    weights: Weights
    prior_logit: float
    labelled_rows: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        logits = byte_network.compute_logits(
            self.weights, *byte_network.split_into_chunks(texts)
        )
        return sigmoid(logits + self.prior_logit)


def fit_quality_model(
    labelled_df: DataFrame,
    text_column: str = "text",
    label_column: str = "quality",
    rows_per_label: int = 3000,
    chunks_per_row: int = 8,
    steps: int = 500,
    seed: int = 0,
) -> QualityModel:
    """Train a binary classifier on labels 0 and 1. Rows with null or other labels are ignored.

    Training runs on the driver with a bounded sample: at most ``rows_per_label`` distinct texts
    per label, and at most ``chunks_per_row`` chunks spaced evenly across each text. With the
    defaults, that is at most 12 MB. If either label is missing, the model scores every text with
    the smoothed proportion of label 1, which is 0.5 for empty input.
    """
    label = column(label_column).try_cast("double").alias("label")
    text = sanitize_text(text_column).alias("text")
    examples = labelled_df.select(label, text).where("label IN (0, 1)")
    label_stats = count_labels(examples)
    counts = {row.label: row.rows for row in label_stats}
    prior_logit = math.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))
    untrained = QualityModel(
        byte_network.init_weights(seed), prior_logit, sum(counts.values())
    )
    if len(counts) < 2:
        return untrained

    @F.arrow_udf("binary")
    def sample_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_slices(batches):
            yield _sample_evenly_spaced_chunks(texts, chunks_per_row)

    sampled_df = sample_per_label(examples, label_stats, rows_per_label)
    sample = sampled_df.select(
        "label", "draw", sample_chunks("text").alias("chunks")
    ).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    labels = sample["label"].to_numpy()
    if not 0 < labels.sum() < len(labels):
        return untrained
    data, offsets = arrays.flatten_bytes(sample["chunks"].combine_chunks())
    chunks = data.reshape(-1, byte_network.CHUNK_BYTES)
    chunk_offsets = offsets // byte_network.CHUNK_BYTES
    return replace(
        untrained,
        weights=byte_network.train(chunks, chunk_offsets, labels, steps, seed),
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= min_score``, else 0).

    Texts are never truncated. Null text is scored as an empty string, and duplicate rows are each
    scored. Existing columns with the same names are overwritten. Does not shuffle.
    """
    scored = documents.withColumn(
        "score", _predict_probability(model, sanitize_text(text_column))
    )
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows for which :func:`score_quality` predicts 1, without modifying them."""
    return documents.where(
        _predict_probability(model, sanitize_text(text_column)) >= min_score
    )


def _predict_probability(model: QualityModel, text: Column) -> Column:
    @F.arrow_udf("double")
    def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_slices(batches):
            yield pa.array(model.probabilities(texts))

    return predict_quality(text)


def _sample_evenly_spaced_chunks(texts: pa.Array, max_chunks: int) -> pa.Array:
    chunks, chunk_offsets = byte_network.split_into_chunks(texts)
    sampled_indices = (
        np.linspace(start, stop - 1, min(max_chunks, stop - start)).round().astype(int)
        for start, stop in zip(chunk_offsets, chunk_offsets[1:])
    )
    return pa.array(
        [chunks[indices].tobytes() for indices in sampled_indices], pa.binary()
    )
