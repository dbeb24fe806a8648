"""A bidirectional GRU with attention pooling that outputs one logit per sequence.

Inputs have shape (step, batch, feature). Internally the batch is the last axis, so each step is
a few operations on contiguous blocks, and both directions are computed together.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """The logits of a forward pass and the activations cached for the backward pass."""

    logits: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    states: np.ndarray
    outputs: np.ndarray
    attention: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize each direction's update, reset and candidate gates, the attention query and the output layer."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "query": np.zeros(2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def forward(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> ForwardCache:
    """Run the forward pass. Only steps where ``mask`` is true get attention; each sequence needs at least one."""
    n_steps, batch_size, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    bidirectional_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    gates = weights["input"] @ bidirectional_inputs.swapaxes(2, 3)
    gates += weights["gate_bias"]
    states = np.zeros((n_steps + 1, 2, hidden_size, batch_size), gates.dtype)
    for step, gate in enumerate(gates):
        hidden_proj = weights["recurrent"] @ states[step]
        gate[:, :-hidden_size] = sigmoid(
            gate[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
        )
        update = gate[:, :hidden_size]
        reset = gate[:, hidden_size:-hidden_size]
        candidate = gate[:, -hidden_size:]
        np.tanh(candidate + reset * hidden_proj[:, -hidden_size:], out=candidate)
        np.add(candidate, update * (states[step] - candidate), out=states[step + 1])

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attention_scores = np.where(mask, weights["query"] @ outputs, -np.inf)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (weights["output"] @ outputs)).sum(axis=0) + weights["bias"]
    return ForwardCache(logits, bidirectional_inputs, gates, states, outputs, attention)


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the gradients of the weights and of the inputs."""
    hidden_size = weights["recurrent"].shape[2]
    d_step_logits = cache.attention * d_logits
    d_attention_scores = d_step_logits * (
        weights["output"] @ cache.outputs - (cache.logits - weights["bias"])
    )
    d_outputs = (
        weights["output"][:, None] * d_step_logits[:, None]
        + weights["query"][:, None] * d_attention_scores[:, None]
    )
    d_states = np.stack(
        [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
    )

    prev_states = cache.states[:-1]
    update, reset, candidate = np.split(cache.gates, 3, axis=2)
    candidate_deriv = (1 - update) * (1 - candidate**2)
    update_deriv = (prev_states - candidate) * update * (1 - update)
    reset_deriv = (
        candidate_deriv
        * (weights["recurrent"][:, -hidden_size:] @ prev_states)
        * reset
        * (1 - reset)
    )
    d_hidden_proj = np.concatenate(
        [update_deriv, reset_deriv, candidate_deriv * reset], axis=2
    )
    d_prev_state = 0
    for step in reversed(range(len(d_states))):
        d_states[step] += d_prev_state
        d_hidden_proj[step] *= np.tile(d_states[step], (1, 3, 1))
        d_prev_state = (
            d_states[step] * update[step]
            + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj[step]
        )

    d_gates = np.concatenate(
        [d_hidden_proj[:, :, :-hidden_size], candidate_deriv * d_states], axis=2
    )
    gradients = {
        "input": (d_gates @ cache.inputs).sum(axis=0),
        "recurrent": (d_hidden_proj @ prev_states.swapaxes(2, 3)).sum(axis=0),
        "gate_bias": d_gates.sum(axis=(0, 3))[..., None],
        "query": np.einsum("tfs,ts->f", cache.outputs, d_attention_scores),
        "output": np.einsum("tfs,ts->f", cache.outputs, d_step_logits),
        "bias": d_logits.sum(keepdims=True),
    }
    d_bidirectional_inputs = d_gates.swapaxes(2, 3) @ weights["input"]
    return gradients, d_bidirectional_inputs[:, 0] + d_bidirectional_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._mean = {name: np.zeros_like(values) for name, values in weights.items()}
        self._square = {name: np.zeros_like(values) for name, values in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.01 * (gradient**2 - self._square[name])
            self._weights[name] -= (
                bias_corrected_rate
                * self._mean[name]
                / (np.sqrt(self._square[name]) + 1e-7)
            )
