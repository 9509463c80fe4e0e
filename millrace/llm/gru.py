"""A bidirectional GRU that labels every byte of a window.

Windows are the columns of a ``(positions, windows)`` array of bytes, padded with ``PAD``. Both
directions are computed together, along an axis of length two. Gates use hard sigmoid and candidate
states use softsign, which are much cheaper than sigmoid and tanh and let padding close a gate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PAD = 256
_UPDATE, _RESET, _PROPOSAL = range(3)


class _Step(NamedTuple):
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


class Network(NamedTuple):
    """GRU weights: ``inputs`` by gate, direction and byte, ``recurrent`` by gate and direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, n_labels: int, rng: np.random.Generator
    ) -> Network:
        inputs = rng.normal(0, 0.1, (3, 2, PAD + 1, hidden_size))
        inputs[_UPDATE] += 0.25
        inputs[_RESET] += 0.5
        inputs[_UPDATE, :, PAD] = -1e4
        recurrent = rng.normal(
            0, 0.3 / hidden_size**0.5, (3, 2, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, 1 / hidden_size**0.5, (2, n_labels, hidden_size))
        weights = inputs, recurrent, outputs, np.zeros((n_labels, 1))
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape ``(positions, labels, windows)``; 0 at padding."""
        return self._label(windows, self._read(_input_indices(windows)))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Network:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        input_ids = _input_indices(windows)
        is_text = windows != PAD
        steps = list(self._read(input_ids))
        d_logits = self._label(windows, steps)
        d_logits[:, labels, np.arange(len(labels))] -= is_text
        d_logits /= int(is_text.sum())

        grads = Network(*map(np.zeros_like, self))
        grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        recurrent_t = self.recurrent.swapaxes(-1, -2).copy()
        d_state = np.zeros_like(steps[0].state)
        d_inputs = np.empty((3, len(steps), *d_state.shape), d_state.dtype)
        for t in reversed(range(len(steps))):
            previous, gates, h_proj, candidate, state = steps[t]
            grads.outputs[:] += d_logits[t] @ state
            d_state += d_logits[t].swapaxes(-1, -2) @ self.outputs
            d_candidate = d_state * gates[_UPDATE] * np.square(1 - np.abs(candidate))
            d_sums = np.array(
                [d_state * (candidate - previous), d_candidate * h_proj, d_candidate]
            )
            d_sums[:_PROPOSAL] *= (gates > 0) & (gates < 1)
            d_inputs[:, t] = d_sums
            d_sums[_PROPOSAL] *= gates[_RESET]
            grads.recurrent[:] += previous.swapaxes(-1, -2) @ d_sums
            d_state = d_state * (1 - gates[_UPDATE]) + (d_sums @ recurrent_t).sum(
                axis=0
            )

        hidden_size = d_state.shape[-1]
        flat_indices = (
            input_ids[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        for table, d_gate in zip(grads.inputs, d_inputs):
            table.flat = np.bincount(flat_indices, d_gate.ravel(), table.size)
        return grads

    def _read(self, input_ids: np.ndarray) -> Iterator[_Step]:
        inputs = self.inputs.reshape(3, 2 * (PAD + 1), -1)
        state = np.zeros((*input_ids.shape[1:], inputs.shape[-1]), inputs.dtype)
        for step_ids in input_ids:
            x_proj = inputs.take(step_ids, axis=1)
            h_proj = state @ self.recurrent
            gates = x_proj[:_PROPOSAL]
            candidate = x_proj[_PROPOSAL]
            gates += h_proj[:_PROPOSAL]
            gates.clip(0, 1, out=gates)
            candidate += gates[_RESET] * h_proj[_PROPOSAL]
            candidate /= np.abs(candidate) + 1
            previous = state
            state = state + gates[_UPDATE] * (candidate - state)
            yield _Step(previous, gates, h_proj[_PROPOSAL], candidate, state)

    def _label(self, windows: np.ndarray, steps: Iterable[_Step]) -> np.ndarray:
        logits = np.array(
            [self.outputs @ step.state.swapaxes(-1, -2) for step in steps]
        )
        scores = logits[:, 0] + logits[::-1, 1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (windows != PAD)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    batch_size: int = 96,
    learning_rate: float = 0.04,
) -> Network:
    """Fit a network deterministically, using Adam with linear learning rate decay to zero."""
    rng = np.random.default_rng(0)
    network = Network.untrained(hidden_size, labels.max() + 1, rng)
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=batch_size)
        grads = network.gradients(windows[:, batch], labels[batch])
        norm = max(1.0, sum(float(np.square(grad).sum()) for grad in grads) ** 0.5)
        lr = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, exp_avg, exp_avg_sq in zip(
            network, grads, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad / norm - exp_avg)
            exp_avg_sq += 0.01 * (np.square(grad / norm) - exp_avg_sq)
            weights -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return network


def _input_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input embedding table for each time step and direction."""
    return np.stack([windows, windows[::-1] + PAD + 1], axis=1)
