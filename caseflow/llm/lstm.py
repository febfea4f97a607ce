"""A small bidirectional LSTM for binary sequence labelling, implemented in NumPy.

Computation is vectorized over the batch and both directions, so each time step is one matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from caseflow.llm.arrays import PackedSteps

# AdamW hyperparameters: learning rate, beta1, beta2 and weight decay.
_LEARNING_RATE = 0.02
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_WEIGHT_DECAY = 0.05


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _with_predecessors(steps: PackedSteps) -> list[tuple[slice | None, slice]]:
    """Return (previous, current) slices per time step, with the previous slice trimmed to the active sequences."""
    return [
        (prev and slice(prev.start, prev.start + curr.stop - curr.start), curr)
        for prev, curr in zip([None, *steps.slices], steps.slices)
    ]


class _ForwardCache(NamedTuple):
    """Forward pass activations. ``gates``, ``cells`` and ``states`` are per direction, in packed ``order``."""

    order: np.ndarray
    embedded: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    scores: np.ndarray


class SequenceLabeller:
    """A dense embedding, a bidirectional LSTM, and a sigmoid output over the embedding and both hidden states."""

    def __init__(self, features: int, width: int, seed: int):
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(scale=shape[-2] ** -0.5, size=shape).astype(np.float32)

        self.weights = {
            "embedding": init_weights(features, width),
            "embedding_bias": np.zeros(width, np.float32),
            "input": init_weights(2, width, 4 * width),
            "recurrent": init_weights(2, width, 4 * width),
            # Gate order is input, forget, output, cell candidate. A bias of 1 starts the forget gate mostly open.
            "gate_bias": np.tile(np.repeat(np.float32([0, 1, 0, 0]), width), (2, 1, 1)),
            "from_states": init_weights(2, width, 1),
            "from_embedding": init_weights(width, 1),
        }

    def predict(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class probability per row of ``vectors``, a concatenation of sequences of ``lengths``."""
        return _sigmoid(self._forward(vectors, PackedSteps.of(lengths)).scores[:, 0])

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        num_steps: int,
    ) -> None:
        """Train on ``num_steps`` batches of (vectors, lengths, labels) with linear learning rate decay."""
        first_moments, second_moments = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step, batch in zip(range(1, num_steps + 1), batches):
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / num_steps)
            bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
            for name, gradient in self.gradients(*batch).items():
                first_moments[name] += (1 - _MEAN_DECAY) * (
                    gradient - first_moments[name]
                )
                second_moments[name] += (1 - _SQUARE_DECAY) * (
                    gradient**2 - second_moments[name]
                )
                update = (
                    bias_correction
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-4)
                )
                self.weights[name] -= learning_rate * (
                    update + _WEIGHT_DECAY * self.weights[name]
                )

    def gradients(
        self, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
        weights = self.weights
        steps = PackedSteps.of(lengths)
        order, embedded, gates, cells, states, logits = self._forward(vectors, steps)
        d_logits = (_sigmoid(logits) - labels[:, None]) / len(labels)
        d_states = d_logits[order] @ weights["from_states"].mT
        d_cells = np.zeros_like(cells)
        d_gates = np.zeros_like(gates)
        prev_states = np.zeros_like(states)
        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
        d_in_gate, d_forget_gate, d_out_gate, d_candidate = np.split(d_gates, 4, axis=2)
        derivatives = np.concatenate(
            [gate * (1 - gate) for gate in (in_gate, forget_gate, out_gate)]
            + [1 - candidate**2],
            axis=2,
        )
        tanh_cells = np.tanh(cells)
        for prev, curr in reversed(_with_predecessors(steps)):
            d_cell = d_cells[:, curr] + d_states[:, curr] * out_gate[:, curr] * (
                1 - tanh_cells[:, curr] ** 2
            )
            d_in_gate[:, curr], d_candidate[:, curr] = (
                d_cell * candidate[:, curr],
                d_cell * in_gate[:, curr],
            )
            d_out_gate[:, curr] = d_states[:, curr] * tanh_cells[:, curr]
            if prev:
                d_forget_gate[:, curr], d_cells[:, prev] = (
                    d_cell * cells[:, prev],
                    d_cell * forget_gate[:, curr],
                )
            d_gates[:, curr] *= derivatives[:, curr]
            if prev:
                d_states[:, prev] += d_gates[:, curr] @ weights["recurrent"].mT
                prev_states[:, curr] = states[:, prev]
        d_embedded = d_logits @ weights["from_embedding"].T
        for indices, d_inputs in zip(order, d_gates @ weights["input"].mT):
            d_embedded[indices] += d_inputs
        d_embedded *= 1 - embedded**2
        return {
            "embedding": vectors.T @ d_embedded,
            "embedding_bias": d_embedded.sum(axis=0),
            "input": embedded[order].mT @ d_gates,
            "recurrent": prev_states.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "from_states": states.mT @ d_logits[order],
            "from_embedding": embedded.T @ d_logits,
        }

    def _forward(self, vectors: np.ndarray, steps: PackedSteps) -> _ForwardCache:
        weights = self.weights
        order = np.stack([steps.forward, steps.backward])
        embedded = np.tanh(vectors @ weights["embedding"] + weights["embedding_bias"])
        gates = embedded[order] @ weights["input"] + weights["gate_bias"]
        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
        cells = np.zeros_like(candidate)
        states = np.zeros_like(candidate)
        sigmoid_gates = gates[..., : 3 * embedded.shape[1]]
        for prev, curr in _with_predecessors(steps):
            if prev:
                gates[:, curr] += states[:, prev] @ weights["recurrent"]
            sigmoid_gates[:, curr], candidate[:, curr] = _sigmoid(
                sigmoid_gates[:, curr]
            ), np.tanh(candidate[:, curr])
            cells[:, curr] = in_gate[:, curr] * candidate[:, curr] + (
                forget_gate[:, curr] * cells[:, prev] if prev else 0
            )
            states[:, curr] = out_gate[:, curr] * np.tanh(cells[:, curr])
        logits = embedded @ weights["from_embedding"]
        for indices, direction_logits in zip(order, states @ weights["from_states"]):
            logits[indices] += direction_logits
        return _ForwardCache(order, embedded, gates, cells, states, logits)
