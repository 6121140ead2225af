"""Forward and backward passes for a bidirectional GRU with attention pooling.

Arrays have shape (time, direction, feature, batch), so that each step operates on long contiguous rows.
"""

from collections.abc import Callable

import numpy as np

from clickloom.llm.training import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Randomly initialize the gate (reset, update, candidate), attention and output weights for both directions."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "state": (2, 3 * hidden_size, hidden_size),
        "attention": (2, 1, hidden_size),
        "output": (2, 1, hidden_size),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def compute_logits(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Return the logit for each sequence in ``inputs``, which has shape (time, feature, batch)."""
    return _attention_pool(weights, _run_bidirectional_gru(weights, inputs, None))[0]


def compute_logits_with_backward(
    weights: Weights, inputs: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return the logits and a function that backpropagates their loss gradient to the weights and inputs."""
    tape: list[tuple[np.ndarray, ...]] = []
    states = _run_bidirectional_gru(weights, inputs, tape)
    logits, attention, step_logits = _attention_pool(weights, states)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = _stack_directions((attention * d_logits)[:, None])
        d_scores = _stack_directions(
            (attention * (step_logits - logits + weights["output_bias"]) * d_logits)[
                :, None
            ]
        )
        d_states = (
            weights["output"].mT * d_step_logits + weights["attention"].mT * d_scores
        )
        d_input_proj = []
        d_state_proj = []
        d_state = np.zeros_like(states[0])
        for t in reversed(range(len(tape))):
            prev_state, reset, update, candidate, candidate_state_proj = tape[t]
            d_state = d_state + d_states[t]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * candidate_state_proj * reset * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_reset, d_update, d_candidate], axis=1)
            )
            d_state_proj.append(
                np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            )
            d_state = d_state * update + weights["state"].mT @ d_state_proj[-1]
        d_input_proj = np.stack(d_input_proj[::-1])
        d_state_proj = np.stack(d_state_proj[::-1])
        d_inputs = weights["input"].mT @ d_input_proj
        gradients = {
            "input": (d_input_proj @ _stack_directions(inputs).mT).sum(axis=0),
            "state": (d_state_proj[1:] @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": (d_scores @ states.mT).sum(axis=0),
            "output": (d_step_logits @ states.mT).sum(axis=0),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    return logits, backward


class Adam:
    """The Adam optimizer (Kingma and Ba). Updates the given weights in place."""

    def __init__(self, weights: Weights, learning_rates: dict[str, float]):
        self._weights = weights
        self._rates = learning_rates
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        """Update the moment estimates and apply one optimization step."""
        self._steps += 1
        bias_correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                self._rates[name]
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-5)
            )


def _stack_directions(values: np.ndarray) -> np.ndarray:
    """Stack ``values`` and its time reversal along a new direction axis."""
    return np.stack([values, values[::-1]], axis=1)


def _run_bidirectional_gru(
    weights: Weights, inputs: np.ndarray, tape: list | None
) -> np.ndarray:
    """Return both directions' hidden states at each step, saving activations for backpropagation to ``tape`` if given."""
    hidden_size = weights["state"].shape[-1]
    states = np.zeros((len(inputs) + 1, 2, hidden_size, inputs.shape[-1]), inputs.dtype)
    for t, step_inputs in enumerate(_stack_directions(inputs)):
        input_proj = weights["input"] @ step_inputs + weights["gate_bias"]
        state_proj = weights["state"] @ states[t]
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
        )
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, 2 * hidden_size :] + reset * state_proj[:, 2 * hidden_size :]
        )
        states[t + 1] = candidate + update * (states[t] - candidate)
        if tape is not None:
            tape.append(
                (states[t], reset, update, candidate, state_proj[:, 2 * hidden_size :])
            )
    return states[1:]


def _attention_pool(
    weights: Weights, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pooled logits, the attention weights and the per-step logits.

    The output layer is linear, so pooling the per-step logits is equivalent to pooling the states first, and cheaper.
    """
    projections = (
        np.concatenate([weights["attention"], weights["output"]], axis=1) @ states
    )
    scores, step_logits = (projections[:, 0] + projections[::-1, 1]).transpose(1, 0, 2)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return (
        (attention * step_logits).sum(axis=0) + weights["output_bias"],
        attention,
        step_logits,
    )
