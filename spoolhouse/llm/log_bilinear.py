"""A log-bilinear next-symbol model trained with noise-contrastive estimation (NCE).

Each of the two previous symbols has a feature vector. Per-position matrices project these to a
predicted vector. A symbol's score is its target vector's dot product with that vector, plus a bias.
See Mnih and Teh, "A Fast and Simple Algorithm for Training Neural Probabilistic Language Models".

The context at position ``t`` is encoded as ``symbols[t - 2] * symbol_count + symbols[t - 1]``.
"""

import numpy as np

from spoolhouse.llm.learning import Adam, Weights, log_softmax, random_weights, sigmoid

_CONTEXTS_PER_STEP = 1024


def train(
    counts: np.ndarray, dimensions: int, noise_ratio: int, steps: int, seed: int
) -> Weights:
    """Fit the model to ``counts[context, symbol]``, the sufficient statistics of the corpus.

    The model learns to distinguish observed symbols from ``noise_ratio`` times as many samples from
    the unigram distribution, with no normalisation during training. Tokens that share a context are
    processed in the same step, so epoch time does not scale with the number of tokens. Every epoch
    runs to completion, so training may slightly exceed ``steps``.
    """
    rng = np.random.default_rng(seed)
    symbol_count = counts.shape[1]
    context_counts = counts.sum(axis=1)
    unigram_counts = counts.sum(axis=0) + 1
    noise_probs = unigram_counts / unigram_counts.sum()
    weights = {
        "features": random_weights(rng, 0.1, symbol_count, dimensions),
        "positions": random_weights(rng, dimensions**-0.5, 2, dimensions, dimensions),
        "targets": np.zeros((symbol_count, dimensions), np.float32),
        "bias": np.log(noise_probs).astype(np.float32),
    }
    observed_contexts = np.flatnonzero(context_counts)
    if not len(observed_contexts):
        return weights

    steps_per_epoch = -(-len(observed_contexts) // _CONTEXTS_PER_STEP)
    epochs = -(-steps // steps_per_epoch)
    optimiser = Adam(weights, rate=0.02, steps=epochs * steps_per_epoch, decay=0.1)
    log_noise = np.log(noise_ratio * noise_probs).astype(np.float32)
    for _ in range(epochs):
        for contexts in np.array_split(
            rng.permutation(observed_contexts), steps_per_epoch
        ):
            sampled_counts = rng.multinomial(
                noise_ratio * context_counts[contexts], noise_probs
            )
            data_counts = counts[contexts].astype(np.float32)
            noise_counts = sampled_counts.astype(np.float32)
            gradients = compute_gradients(
                weights, contexts, data_counts, noise_counts, log_noise
            )
            optimiser.step(
                {
                    name: value / unigram_counts.sum()
                    for name, value in gradients.items()
                }
            )
    return weights


def compute_gradients(
    weights: Weights,
    contexts: np.ndarray,
    data_counts: np.ndarray,
    noise_counts: np.ndarray,
    log_noise: np.ndarray,
) -> Weights:
    """Compute the gradients of the NCE logistic loss for classifying data versus noise."""
    symbols, features, predicted = _predict(weights, contexts)
    data_probs = sigmoid(_compute_scores(weights, predicted) - log_noise)
    grad_scores = (data_counts + noise_counts) * data_probs - data_counts
    grad_predicted = grad_scores @ weights["targets"]
    grad_features = np.zeros_like(weights["features"])
    np.add.at(
        grad_features, symbols, grad_predicted @ weights["positions"].transpose(0, 2, 1)
    )
    return {
        "features": grad_features,
        "positions": features.transpose(0, 2, 1) @ grad_predicted,
        "targets": grad_scores.T @ predicted,
        "bias": grad_scores.sum(axis=0),
    }


def log_probabilities(weights: Weights, contexts: np.ndarray) -> np.ndarray:
    """Return natural-log probabilities normalised over all symbols, one row per context."""
    weights_f64 = {name: values.astype(float) for name, values in weights.items()}
    return log_softmax(
        _compute_scores(weights_f64, _predict(weights_f64, contexts)[-1])
    )


def _predict(weights: Weights, contexts: np.ndarray) -> tuple[np.ndarray, ...]:
    symbols = np.stack(np.divmod(contexts, len(weights["bias"])))
    features = weights["features"][symbols]
    return symbols, features, (features @ weights["positions"]).sum(axis=0)


def _compute_scores(weights: Weights, predicted: np.ndarray) -> np.ndarray:
    return predicted @ weights["targets"].T + weights["bias"]
