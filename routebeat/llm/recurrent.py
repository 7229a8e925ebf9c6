"""Bidirectional GRU (Cho et al., 2014) that classifies each byte in a window.

Arrays have shape (position, direction, feature, window), so both directions and all windows are processed in one
batch and element-wise operations run over contiguous memory.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Pads a text's last window. This byte never occurs in UTF-8 and is masked out of the loss and pooling.
PADDING = 0xFF
MAX_GRADIENT_NORM = 1.0
ADAM_DECAYS = (0.9, 0.99)


class Network(NamedTuple):
    """GRU weights. Rows of `from_input` and `from_state` are ordered as update gate, reset gate, candidate state."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray


def init_network(
    n_classes: int, embedding_size: int, hidden_size: int, rng: np.random.Generator
) -> Network:
    """Initialise random weights. The first embedding feature starts at 1 for every byte and acts as the gate bias."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    embedding = init_weights(256, embedding_size)
    embedding[:, 0] = 1
    return Network(
        embedding,
        init_weights(2, 3 * hidden_size, embedding_size),
        init_weights(2, 3 * hidden_size, hidden_size),
        init_weights(2, n_classes, hidden_size),
        np.zeros((n_classes, 1), np.float32),
    )


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _compute_hidden_states(
    network: Network, windows: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the initial and per-byte hidden states in each direction's order; save activations to `cache` if given."""
    size = network.from_state.shape[-1]
    states = np.empty(
        (windows.shape[1] + 1, 2, size, len(windows)), network.embedding.dtype
    )
    states[0] = 0
    for step, byte_ids in enumerate(_stack_bidirectional(windows.T)):
        input_proj = network.from_input @ network.embedding.take(byte_ids, axis=0).mT
        hidden_proj = network.from_state @ states[step]
        gates = input_proj[:, : 2 * size]
        candidate = input_proj[:, 2 * size :]
        # Compute sigmoid(2x) as (tanh(x) + 1) / 2, since tanh is faster.
        gates += hidden_proj[:, : 2 * size]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[:, size:] * hidden_proj[:, 2 * size :]
        np.tanh(candidate, out=candidate)
        state = np.subtract(states[step], candidate, out=states[step + 1])
        state *= gates[:, :size]
        state += candidate
        if cache is not None:
            cache.append(
                (
                    gates[:, :size],
                    gates[:, size:],
                    candidate,
                    hidden_proj[:, 2 * size :],
                )
            )
    return states


def _class_probabilities(network: Network, states: np.ndarray) -> np.ndarray:
    scores = network.to_class[0] @ states[1:, 0]
    scores += network.to_class[1] @ states[:0:-1, 1]
    scores += network.class_bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def predict_position_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return class probabilities of shape (position, class, window) for byte windows, with 0 at padded positions."""
    probabilities = _class_probabilities(
        network, _compute_hidden_states(network, windows)
    )
    probabilities *= np.ascontiguousarray(windows.T != PADDING, probabilities.dtype)[
        :, None
    ]
    return probabilities


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Run backpropagation through time on the mean per-byte cross-entropy. Each byte takes its window's label."""
    cache = []
    valid_mask = (windows.T != PADDING)[:, None]
    states = _compute_hidden_states(network, windows, cache)
    d_logits = _class_probabilities(network, states)
    d_logits[:, labels, np.arange(len(windows))] -= 1
    d_logits *= valid_mask / valid_mask.sum()
    d_logits_stacked = _stack_bidirectional(d_logits)
    d_states = network.to_class.mT @ d_logits_stacked

    input_proj_grads = []
    hidden_proj_grads = []
    d_recurrent = 0
    for step in reversed(range(len(cache))):
        update, reset, candidate, hidden_proj = cache[step]
        d_state = d_states[step] + d_recurrent
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (states[step] - candidate) * 2 * update * (1 - update)
        d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
        input_proj_grads.append(
            np.concatenate([d_update, d_reset, d_candidate], axis=1)
        )
        hidden_proj_grads.append(
            np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        )
        d_recurrent = d_state * update + network.from_state.mT @ hidden_proj_grads[-1]

    byte_ids = _stack_bidirectional(windows.T)
    d_input_proj = np.stack(input_proj_grads[::-1])
    d_embedding = np.moveaxis(network.from_input.mT @ d_input_proj, 2, 0)
    return Network(
        np.stack(
            [
                np.bincount(byte_ids.ravel(), d_feature.ravel(), 256)
                for d_feature in d_embedding
            ],
            axis=1,
        ),
        (d_input_proj @ network.embedding[byte_ids]).sum(axis=0),
        (np.stack(hidden_proj_grads[::-1]) @ states[:-1].mT).sum(axis=0),
        (d_logits_stacked @ states[1:].mT).sum(axis=0),
        d_logits.sum(axis=(0, 2))[:, None],
    )


def fit(
    network: Network,
    windows: np.ndarray,
    labels: np.ndarray,
    batches: np.ndarray,
    learning_rate: float,
) -> None:
    """Train in place with Adam and linear learning rate decay. Each row of `batches` is one step's window indices."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    beta1, beta2 = ADAM_DECAYS
    for step, batch in enumerate(batches, 1):
        grads = compute_gradients(network, windows[batch], labels[batch])
        clip_divisor = max(
            1, np.sqrt(sum((grad**2).sum() for grad in grads)) / MAX_GRADIENT_NORM
        )
        bias_correction = (1 - beta2**step) ** 0.5 / (1 - beta1**step)
        step_size = learning_rate * (1 - (step - 1) / len(batches)) * bias_correction
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += (1 - beta1) * (grad / clip_divisor - first_moment)
            second_moment += (1 - beta2) * ((grad / clip_divisor) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
