"""A small bidirectional GRU (gated recurrent unit) network that classifies each byte in a window.

Each window is a matrix column, padded with `PADDING`. Both directions are computed in the same vectorized operations:
the weight axes are gate (reset, update, candidate), direction, then hidden units. The gates use the softsign
activation, x / (1 + |x|), which NumPy computes several times faster than an exponential.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

PADDING = 256
NUM_SYMBOLS = 257
RESET, UPDATE, CANDIDATE = range(3)


class _StepState(NamedTuple):
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


def _activate_in_place(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale


def _bidirectional_input_indices(windows: np.ndarray) -> np.ndarray:
    """Return the row index into the input weights for each time step, direction and window."""
    return np.stack([windows, windows[::-1] + NUM_SYMBOLS], axis=1)


@dataclass
class ByteNetwork:
    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray

    @classmethod
    def untrained(
        cls, units: int, num_labels: int, rng: np.random.Generator
    ) -> "ByteNetwork":
        def init_weights(stddev: float, *shape: int) -> np.ndarray:
            return rng.normal(0, stddev, shape)

        input_weights = init_weights(0.1, 3, 2 * NUM_SYMBOLS, units)
        # Bias the update gate toward retaining state, and force it to 0 on padding so the state is unchanged.
        input_weights[UPDATE] -= 1
        input_weights[UPDATE, [PADDING, NUM_SYMBOLS + PADDING]] = -1e30
        return cls(
            input_weights,
            init_weights(0.5 / units**0.5, 3, 2, units, units),
            init_weights(0.3, 2, num_labels, units),
        )

    def _steps(self, input_indices: np.ndarray) -> Iterator[_StepState]:
        state = np.zeros(
            (*input_indices.shape[1:], self.inputs.shape[-1]), self.inputs.dtype
        )
        for step_indices in input_indices:
            gates = self.inputs.take(step_indices, axis=1)
            hidden_proj = state @ self.recurrent
            reset_update_gates = gates[:CANDIDATE]
            candidate = gates[CANDIDATE]
            reset_update_gates += hidden_proj[:CANDIDATE]
            _activate_in_place(reset_update_gates)
            reset_update_gates += 1
            reset_update_gates *= 0.5
            candidate += gates[RESET] * hidden_proj[CANDIDATE]
            _activate_in_place(candidate)
            delta = candidate - state
            delta *= gates[UPDATE]
            state = np.add(state, delta, out=delta)
            yield _StepState(gates, hidden_proj[CANDIDATE], state)

    def _softmax(self, steps: Iterable[_StepState]) -> np.ndarray:
        direction_logits = np.stack(
            [self.outputs @ step.state.swapaxes(1, 2) for step in steps]
        )
        scores = direction_logits[:, 0] + direction_logits[::-1, 1]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities with shape (position, label, window). Padded positions are 0."""
        return (
            self._softmax(self._steps(_bidirectional_input_indices(windows)))
            * (windows != PADDING)[:, None]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagate the mean per-byte cross-entropy through time and return the three weight gradients."""
        input_indices = _bidirectional_input_indices(windows)
        byte_mask = windows != PADDING
        steps = list(self._steps(input_indices))
        grad_logits = self._softmax(steps)
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        grad_logits *= byte_mask[:, None] / byte_mask.sum()
        grad_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)

        states = np.stack(
            [np.zeros_like(steps[0].state), *(step.state for step in steps)]
        )
        grad_from_outputs = grad_logits.swapaxes(2, 3) @ self.outputs
        grad_inputs = np.empty((len(steps), *steps[0].gates.shape), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = np.zeros_like(states[0])
        for t in reversed(range(len(steps))):
            (reset, update, candidate), hidden_proj, _ = steps[t]
            grad_state += grad_from_outputs[t]
            grad_gates = grad_inputs[t]
            grad_gates[CANDIDATE] = grad_state * update * (1 - np.abs(candidate)) ** 2
            grad_gates[UPDATE] = (
                grad_state
                * (candidate - states[t])
                * 2
                * np.minimum(update, 1 - update) ** 2
            )
            grad_gates[RESET] = (
                grad_gates[CANDIDATE]
                * hidden_proj
                * 2
                * np.minimum(reset, 1 - reset) ** 2
            )
            grad_hidden_proj = grad_gates.copy()
            grad_hidden_proj[CANDIDATE] *= reset
            grad_recurrent += states[t].swapaxes(1, 2) @ grad_hidden_proj
            grad_state = grad_state * (1 - update) + (
                grad_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        _, num_rows, units = self.inputs.shape
        flat_indices = (
            input_indices[..., None].astype(np.int64) * units + np.arange(units)
        ).ravel()
        grad_input_weights = [
            np.bincount(flat_indices, grad_inputs[:, gate].ravel(), num_rows * units)
            for gate in range(3)
        ]
        return [
            np.reshape(grad_input_weights, self.inputs.shape),
            grad_recurrent,
            (grad_logits @ states[1:]).sum(axis=0),
        ]


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    seed: int,
    batch_size: int = 48,
    learning_rate: float = 0.03,
) -> ByteNetwork:
    """Train on windows with one label each, using Adam with linear learning rate decay and class-balanced sampling.

    Training amplifies rounding errors, which differ between processors, so it runs in float64. Only the final
    weights are cast to float32, for fast inference.
    """
    rng = np.random.default_rng(seed)
    label_counts = np.bincount(labels)
    network = ByteNetwork.untrained(units, len(label_counts), rng)
    weights = [network.inputs, network.recurrent, network.outputs]
    first_moments = [np.zeros(w.shape) for w in weights]
    second_moments = [np.zeros(w.shape) for w in weights]
    sample_weights = 1 / label_counts[labels]
    for step, batch_indices in enumerate(
        rng.choice(
            len(labels), (steps, batch_size), p=sample_weights / sample_weights.sum()
        ),
        start=1,
    ):
        gradients = network.gradients(windows[:, batch_indices], labels[batch_indices])
        clip_divisor = max(
            1.0, sum(np.square(gradient).sum() for gradient in gradients) ** 0.5
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient / clip_divisor - first_moment)
            second_moment += 0.01 * (np.square(gradient / clip_divisor) - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return ByteNetwork(*(w.astype(np.float32) for w in weights))
