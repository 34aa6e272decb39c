"""Tests for the quality classifier: chunking, gradients and accuracy on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from spoolhouse.llm import byte_network
from spoolhouse.llm.quality import fit_quality_model, filter_by_quality, score_quality
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted

LABELLED_SCHEMA = "text string, quality int"


def make_examples(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.8) for _ in range(count)]
    return [
        ((prose if label else junk)(rng, rng.randint(8, 400)), label)
        for label in labels
    ]


@pytest.fixture(scope="module")
def model(frame):
    invalid_rows = [("no label", None), ("other label", 7)]
    return fit_quality_model(
        frame(make_examples(1, 300) + invalid_rows, LABELLED_SCHEMA), steps=150
    )


@pytest.mark.parametrize("length", [0, 1, 255, 256, 257, 496, 497, 5000])
def test_chunks_cover_every_sliding_window(length):
    text = bytes(random.Random(length).choices(range(97, 123), k=length))
    chunks, chunk_offsets = byte_network.split_into_chunks(
        pa.array([b"BEFORE", text, b"AFTER"])
    )
    text_chunks = [
        chunk.tobytes().rstrip(b"\xff")
        for chunk in chunks[chunk_offsets[1] : chunk_offsets[2]]
    ]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[start : start + 16] in chunk for chunk in text_chunks)
        for start in range(length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    texts, labels = zip(*make_examples(2, 6))
    chunks, chunk_offsets = byte_network.split_into_chunks(pa.array(texts))
    weights = {
        name: values + rng.normal(0, 0.1, values.shape)
        for name, values in byte_network.init_weights(0).items()
    }

    def loss(overrides: dict) -> float:
        logits = byte_network.compute_logits(weights | overrides, chunks, chunk_offsets)
        return np.mean(np.logaddexp(0, logits) - logits * labels)

    gradients = byte_network.compute_gradients(
        weights, chunks, chunk_offsets, np.array(labels)
    )
    for name, gradient in gradients.items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = (
            loss({name: weights[name] + step}) - loss({name: weights[name] - step})
        ) / 2
        assert (gradient * step).sum() == pytest.approx(loss_delta, rel=1e-4)


def test_classifies_held_out_texts(frame, model):
    scored_df = score_quality(frame(make_examples(3, 300), LABELLED_SCHEMA), model)
    assert scored_df.where("predicted != quality").count() <= 3


def test_end_of_long_text_affects_score(model):
    rng = random.Random(4)
    prefix = prose(rng, 20_000)
    clean_score, noisy_score = model.probabilities(
        pa.array([prefix, f"{prefix} {junk(rng, 60_000)}"])
    )
    assert clean_score > 0.7 > noisy_score


def test_sampling_and_training_are_independent_of_row_order_and_partitioning(frame):
    rows = make_examples(5, 200)
    original_weights, reordered_weights = (
        fit_quality_model(df, rows_per_label=10, steps=5).weights["filters"]
        for df in (
            frame(rows, LABELLED_SCHEMA),
            frame(rows[::-1], LABELLED_SCHEMA).repartition(3),
        )
    )
    assert np.array_equal(original_weights, reordered_weights)


def test_edge_case_rows_are_scored_and_filter_matches_predictions(frame, model):
    documents_df = with_conflicting_columns(frame, make_edge_case_rows())
    scored_df = score_quality(documents_df, model)
    scores = [row.score for row in scored_df.collect()]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == pytest.approx(scores[1])
    filtered_df = filter_by_quality(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert collect_sorted(filtered_df, "doc_id") == collect_sorted(
        scored_df.where("predicted = 1"), "doc_id"
    )
    assert score_quality(frame([], DOCUMENT_SCHEMA), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "share"), [([], 0.5), ([("fine", 1), (None, 1), ("fine", 1)], 0.8)]
)
def test_predicts_smoothed_prior_when_a_class_is_missing(frame, rows, share):
    model = fit_quality_model(frame(rows, LABELLED_SCHEMA))
    assert model.probabilities(pa.array(["", "anything"])) == pytest.approx(
        [share, share]
    )
