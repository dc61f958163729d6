"""Forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (steps, features, windows). The batch axis (windows) is last so that per-step operations run
over long contiguous rows. The first axis of the recurrent weights is the direction.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class Trace(NamedTuple):
    """Outputs and cached activations of a forward pass. ``gates`` is populated only in training mode."""

    logits: np.ndarray
    attention: np.ndarray
    inputs: np.ndarray
    states: np.ndarray
    outputs: np.ndarray
    gates: list[tuple[np.ndarray, ...]]


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[-1]), shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: Weights,
    inputs: np.ndarray,
    attention_mask: np.ndarray,
    training: bool = False,
) -> Trace:
    """Compute one logit per window. ``attention_mask`` selects the steps to attend to, at least one per window."""
    num_steps, _, batch_size = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((num_steps + 1, 2, hidden_size, batch_size), inputs.dtype)
    gates = []
    for step in range(num_steps):
        input_proj = weights["input"] @ bidir_inputs[step] + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gate_values = sigmoid(
            input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:]
        )
        reset = gate_values[:, :hidden_size]
        update = gate_values[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, :hidden_size] + reset * hidden_proj[:, :hidden_size]
        )
        np.add(states[step], update * (candidate - states[step]), out=states[step + 1])
        if training:
            gates.append((reset, update, candidate, hidden_proj[:, :hidden_size]))
    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = np.where(attention_mask, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (weights["output"] @ outputs)).sum(axis=0) + weights["bias"]
    return Trace(logits, attention, bidir_inputs, states, outputs, gates)


def backward(
    weights: Weights, trace: Trace, grad_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the weight and input gradients using backpropagation through time."""
    hidden_size = weights["recurrent"].shape[-1]
    grad_values = trace.attention * grad_logits
    grad_scores = grad_values * (
        weights["output"] @ trace.outputs + weights["bias"] - trace.logits
    )
    grad_outputs = (
        grad_values[:, None] * weights["output"][:, None]
        + grad_scores[:, None] * weights["attention"][:, None]
    )
    grad_states = np.stack(
        [grad_outputs[:, :hidden_size], grad_outputs[::-1, hidden_size:]], axis=1
    )

    grad_input_proj, grad_hidden_proj = np.empty(
        (2, len(grad_states), 2, 3 * hidden_size, len(grad_logits)), grad_states.dtype
    )
    grad_carry = 0
    for step, (reset, update, candidate, hidden_proj) in reversed(
        list(enumerate(trace.gates))
    ):
        grad_state = grad_states[step] + grad_carry
        grad_candidate = grad_state * update * (1 - candidate**2)
        grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
        grad_update = (
            grad_state * (candidate - trace.states[step]) * update * (1 - update)
        )
        np.concatenate(
            [grad_candidate, grad_reset, grad_update], axis=1, out=grad_input_proj[step]
        )
        np.concatenate(
            [grad_candidate * reset, grad_reset, grad_update],
            axis=1,
            out=grad_hidden_proj[step],
        )
        grad_carry = (
            grad_state * (1 - update) + weights["recurrent"].mT @ grad_hidden_proj[step]
        )

    grad_bidir_inputs = weights["input"].mT @ grad_input_proj
    gradients = {
        "input": (grad_input_proj @ trace.inputs.mT).sum(axis=0),
        "recurrent": (grad_hidden_proj @ trace.states[:-1].mT).sum(axis=0),
        "gate_bias": grad_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
        "attention": np.einsum("sw,shw->h", grad_scores, trace.outputs),
        "output": np.einsum("sw,shw->h", grad_values, trace.outputs),
        "bias": grad_logits.sum(keepdims=True),
    }
    return gradients, grad_bidir_inputs[:, 0] + grad_bidir_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
