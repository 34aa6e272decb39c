"""Tests for language-model scoring: exact counts, normalisation and held-out likelihood gain."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from spoolhouse.llm import log_bilinear
from spoolhouse.llm.likelihood import fit_corpus_model, score_likelihood
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import sort_rows, get_physical_plan, collect_sorted

END_TOKEN = " "


def make_documents(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (doc_id, prose(rng, 150, rng.choice(list(SYLLABLES))))
        for doc_id in range(count)
    ]


TRAINING_ROWS = [
    *make_documents(1, 200),
    (None, None),
    (0, "Word word"),
    (0, "Word word"),
    (1, "b" * 500),
]
TOKEN_COUNTS = Counter(
    token for _, text in TRAINING_ROWS for token in [*split_words(text), END_TOKEN]
)


@pytest.fixture(scope="module")
def model(frame):
    return fit_corpus_model(
        frame(TRAINING_ROWS, DOCUMENT_SCHEMA), own_words=10, spellings=20, steps=100
    )


def get_token_class(model, token: str) -> int:
    frequent_words = model.classes.own_words
    prefixes = model.classes.spellings
    if token in frequent_words:
        return frequent_words.index(token)
    if token[:2] in prefixes:
        return len(frequent_words) + prefixes.index(token[:2])
    return model.classes.count - (1 if token == END_TOKEN else 2)


def reference_score(model, doc_id: int | None, text: str | None) -> tuple:
    num_classes = model.classes.count
    tokens = [*split_words(text), END_TOKEN]
    log_probs = log_bilinear.log_probabilities(
        model.weights, np.arange(num_classes**2)
    ).reshape([num_classes] * 3)
    classes = [
        get_token_class(model, token) for token in [END_TOKEN, END_TOKEN, *tokens]
    ]
    score = sum(
        log_probs[trigram] / math.log(10)
        + math.log10((TOKEN_COUNTS[token] + 1) / model.masses[trigram[2]])
        for token, trigram in zip(tokens, zip(classes, classes[1:], classes[2:]))
    )
    denominator = TOKEN_COUNTS.total() + len(TOKEN_COUNTS) + 1
    unigram_score = sum(
        math.log10((TOKEN_COUNTS[token] + 1) / denominator) for token in tokens
    )
    return (
        doc_id,
        len(tokens),
        sum(token in TOKEN_COUNTS for token in tokens),
        unigram_score,
        score,
    )


@pytest.mark.parametrize("listed_words", [0, 50, 10**6])
def test_edge_case_scores_match_per_token_reference(frame, model, listed_words):
    rows = [
        *make_edge_case_rows(),
        (3, "same id, other text"),
        (50, "b" * 500),
        *make_documents(2, 2) * 2,
    ]
    scored_df = score_likelihood(
        with_conflicting_columns(frame, rows), model, listed_words=listed_words
    )
    expected = sort_rows(reference_score(model, *row) for row in rows)
    for actual_row, expected_row in zip(
        collect_sorted(scored_df.drop("perplexity")), expected, strict=True
    ):
        assert actual_row[:3] == expected_row[:3] and actual_row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


def test_skewed_long_word_uses_salted_join(frame, model, tiny_hot_keys):
    rows = [*[(None, "b" * 500)] * 300, *make_documents(4, 3)]
    scored_df = score_likelihood(frame(rows, DOCUMENT_SCHEMA), model)
    expected = sort_rows(reference_score(model, *row)[:3] for row in rows)
    assert collect_sorted(scored_df, "doc_id", "n_tokens", "n_known") == expected
    assert "_salt" in get_physical_plan(scored_df)


def test_probabilities_sum_to_one_over_known_and_unknown_words(model):
    assert (model.token_count, model.distinct_tokens) == (
        TOKEN_COUNTS.total(),
        len(TOKEN_COUNTS),
    )
    masses = Counter(range(len(model.classes.own_words), model.classes.count - 1))
    for token, count in TOKEN_COUNTS.items():
        masses[get_token_class(model, token)] += count + 1
    assert model.masses.tolist() == [
        masses[class_id] for class_id in range(model.classes.count)
    ]
    log_probs = log_bilinear.log_probabilities(
        model.weights, np.arange(model.classes.count**2)
    )
    assert np.allclose(np.exp(log_probs).sum(axis=1), 1)


def test_context_raises_held_out_likelihood_and_lowers_shuffled_likelihood(
    frame, model
):
    held_out_rows = make_documents(3, 30)
    words = " ".join(text for _, text in held_out_rows).split()
    shuffled_row = (-1, " ".join(random.Random(3).sample(words, 300)))
    for row in score_likelihood(
        frame([*held_out_rows, shuffled_row], DOCUMENT_SCHEMA), model
    ).collect():
        gain = (row.score - row.base_score) / row.n_tokens
        assert gain > 0.3 if row.doc_id >= 0 else gain < 0


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    contexts = np.arange(16)
    data_counts, noise_counts = rng.integers(0, 9, (2, 16, 4))
    log_noise = rng.normal(size=4)
    shapes = {
        "features": (4, 3),
        "positions": (2, 3, 3),
        "targets": (4, 3),
        "bias": (4,),
    }
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}

    def loss(overrides: dict) -> float:
        features, positions, targets, bias = (weights | overrides).values()
        predicted = (
            features[contexts // 4] @ positions[0]
            + features[contexts % 4] @ positions[1]
        )
        logits = predicted @ targets.T + bias - log_noise
        return (
            data_counts * np.logaddexp(0, -logits)
            + noise_counts * np.logaddexp(0, logits)
        ).sum()

    gradients = log_bilinear.compute_gradients(
        weights, contexts, data_counts, noise_counts, log_noise
    )
    for name, gradient in gradients.items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = (
            loss({name: weights[name] + step}) - loss({name: weights[name] - step})
        ) / 2
        assert (gradient * step).sum() == pytest.approx(loss_delta, rel=1e-5)


def test_scoring_and_fitting_handle_empty_input(frame, model):
    assert score_likelihood(frame([], DOCUMENT_SCHEMA), model).collect() == []
    empty_model = fit_corpus_model(frame([], DOCUMENT_SCHEMA))
    [row] = score_likelihood(
        frame([(1, "two words")], DOCUMENT_SCHEMA), empty_model
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.perplexity == pytest.approx(2)
