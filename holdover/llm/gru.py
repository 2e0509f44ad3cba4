"""A bidirectional GRU with attention pooling, with forward and backward passes in NumPy.

Inputs have shape (step, window, feature). Hidden states have shape (direction, unit, window), so that each
gate is one contiguous block and both directions are computed in a single matrix multiplication.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(n_inputs: int, n_units: int, rng: np.random.Generator) -> Weights:
    """Initialize the model weights. Gate rows are ordered update, reset, candidate."""

    def lecun_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": lecun_normal(2, 3 * n_units, n_inputs),
        "recurrent": lecun_normal(2, 3 * n_units, n_units),
        "gate_bias": np.zeros((2, 3 * n_units, 1), np.float32),
        "attention": lecun_normal(2 * n_units),
        "output": lecun_normal(2 * n_units),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def forward(
    weights: Weights,
    inputs: np.ndarray,
    attention_mask: np.ndarray,
    train: bool = False,
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return one logit per window and a backward function. ``attention_mask`` is false for padding steps.

    The backward function requires ``train``. It maps the gradient of the loss with respect to the logits
    to the gradients with respect to the weights and inputs.
    """
    n_steps, n_windows, _ = inputs.shape
    n = weights["recurrent"].shape[-1]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1).swapaxes(2, 3)
    states = np.zeros((n_steps + 1, 2, n, n_windows), inputs.dtype)
    tape = []
    for step in range(n_steps):
        input_proj = weights["input"] @ bidir_inputs[step]
        input_proj += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(input_proj[:, : 2 * n] + hidden_proj[:, : 2 * n])
        candidate = np.tanh(
            input_proj[:, 2 * n :] + gates[:, n:] * hidden_proj[:, 2 * n :]
        )
        np.add(
            candidate, gates[:, :n] * (states[step] - candidate), out=states[step + 1]
        )
        if train:
            tape.append((gates, candidate, hidden_proj[:, 2 * n :]))

    context = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = np.where(attention_mask, weights["attention"] @ context, -1e4)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    # The output layer is linear, so it can be applied first, leaving less data to pool.
    step_logits = weights["output"] @ context
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_scores = d_step_logits * (step_logits - pooled)
        d_context = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_outputs = np.stack([d_context[:, :n], d_context[::-1, n:]], axis=1)
        d_input_proj, d_hidden_proj = np.empty(
            (2, n_steps, 2, 3 * n, n_windows), inputs.dtype
        )
        d_state = 0
        for step, (gates, candidate, hidden_proj) in reversed(list(enumerate(tape))):
            d_state = d_state + d_outputs[step]
            d_candidate = d_state * (1 - gates[:, :n]) * (1 - candidate**2)
            d_gates = np.concatenate(
                [d_state * (states[step] - candidate), d_candidate * hidden_proj],
                axis=1,
            )
            d_input_proj[step, :, : 2 * n] = d_hidden_proj[step, :, : 2 * n] = (
                d_gates * gates * (1 - gates)
            )
            d_input_proj[step, :, 2 * n :], d_hidden_proj[step, :, 2 * n :] = (
                d_candidate,
                d_candidate * gates[:, n:],
            )
            d_state = (
                d_state * gates[:, :n] + weights["recurrent"].mT @ d_hidden_proj[step]
            )
        d_bidir_inputs = d_input_proj.mT @ weights["input"]
        gradients = {
            "input": (d_input_proj @ bidir_inputs.mT).sum(axis=0),
            "recurrent": (d_hidden_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("sw,suw->u", d_scores, context),
            "output": np.einsum("sw,suw->u", d_step_logits, context),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    return pooled + weights["output_bias"], backward


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }
        self._n_steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._n_steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**self._n_steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._n_steps) / denominator
            )
