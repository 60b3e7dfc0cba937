"""A bidirectional GRU that labels every byte, trained with backpropagation through time.

Both directions are stacked in the same arrays, so each time step advances both over a whole batch of windows. The gates
use hard sigmoids, which cost a tenth as much as smooth sigmoids in NumPy.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PAD_ID = 256
_VOCAB_SIZE = PAD_ID + 1
_UPDATE, _RESET, _CANDIDATE = range(3)


class ByteGru(NamedTuple):
    """Model weights. Methods take ``windows``: token ids of shape (time, batch), right-padded with ``PAD_ID``."""

    embedding: np.ndarray
    """Shape (gate, direction * vocab, hidden)."""
    recurrent: np.ndarray
    """Shape (gate, direction, hidden, hidden)."""
    output: np.ndarray
    """Shape (direction, label, hidden)."""
    bias: np.ndarray
    """Shape (label,)."""

    @classmethod
    def untrained(
        cls, num_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Initialize random weights with half-open gates. Padding closes the update gate to preserve the state."""
        init_std = np.array([0.02, 0.02, 0.4])
        embedding = (
            rng.normal(size=(3, 2, _VOCAB_SIZE, hidden_size))
            * init_std[:, None, None, None]
        )
        embedding[_UPDATE] += np.linspace(0.05, 0.7, hidden_size)
        embedding[_RESET] += 0.6
        embedding[_UPDATE, :, PAD_ID] = -1e4
        recurrent = (
            rng.normal(size=(3, 2, hidden_size, hidden_size))
            * init_std[:, None, None, None]
            / 2
        )
        output = rng.normal(size=(2, num_labels, hidden_size)) * 0.3
        weights = (
            embedding.reshape(3, -1, hidden_size),
            recurrent,
            output,
            np.zeros(num_labels),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def label_sums(self, windows: np.ndarray) -> np.ndarray:
        """Return the label probabilities summed over the bytes of each window, with shape (batch, label)."""
        states = np.stack(
            [state for state, *_ in self._steps(_bidirectional_indices(windows))],
            axis=1,
        )
        probabilities = self._probabilities(states)
        probabilities *= windows != PAD_ID
        return probabilities.sum(axis=1).T

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "ByteGru"]:
        """Return the mean per-byte cross-entropy loss against each window's label, and the weight gradients."""
        input_ids = _bidirectional_indices(windows)
        activations = list(self._steps(input_ids))
        states = np.stack([state for state, *_ in activations], axis=1)
        loss_weights = ((windows != PAD_ID) / (windows != PAD_ID).sum()).astype(
            states.dtype
        )
        probabilities = self._probabilities(states)
        one_hot = np.arange(len(self.bias))[:, None, None] == labels
        loss = -(
            np.log((probabilities * one_hot).sum(axis=0) + 1e-30) * loss_weights
        ).sum()

        d_logits = (probabilities - one_hot) * loss_weights
        d_logits_by_direction = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
            2, len(self.bias), -1
        )
        d_output = d_logits_by_direction @ states.reshape(2, -1, states.shape[-1])
        d_states = (d_logits_by_direction.swapaxes(1, 2) @ self.output).reshape(
            states.shape
        )
        d_gates, d_recurrent = self._back_through_time(activations, d_states)
        d_embedding = [
            [
                np.bincount(input_ids.ravel(), d_unit, 2 * _VOCAB_SIZE)
                for d_unit in d_gate.reshape(input_ids.size, -1).T
            ]
            for d_gate in d_gates
        ]
        return float(loss), ByteGru(
            np.swapaxes(d_embedding, 1, 2),
            d_recurrent,
            d_output,
            d_logits.sum(axis=(1, 2)),
        )

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        num_steps: int,
        learning_rate: float = 0.03,
    ) -> None:
        """Train in place on ``num_steps`` batches of windows and labels, using Adam with learning rate decay."""
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self] for _ in range(2)
        )
        for step, batch in zip(range(1, num_steps + 1), batches):
            _, gradients = self.gradients(*batch)
            clip_factor = max(
                np.sqrt(sum(np.square(gradient).sum() for gradient in gradients)), 1
            )
            step_size = (
                learning_rate
                * min(2 * (1 - (step - 1) / num_steps), 1)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for weights, gradient, first_moment, second_moment in zip(
                self, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient / clip_factor - first_moment)
                second_moment += 0.01 * (
                    np.square(gradient / clip_factor) - second_moment
                )
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)

    def _steps(self, input_ids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the new state, previous state, three gates and candidate's hidden projection for each time step."""
        state = np.zeros(
            (*input_ids.shape[1:], self.embedding.shape[-1]), self.embedding.dtype
        )
        for step_ids in input_ids:
            gates = self.embedding.take(step_ids, axis=1)
            hidden_proj = state @ self.recurrent
            gates[:_CANDIDATE] += hidden_proj[:_CANDIDATE]
            gates[:_CANDIDATE].clip(0, 1, out=gates[:_CANDIDATE])
            update, reset, candidate = gates
            candidate += reset * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            prev_state = state
            state = state + update * (candidate - state)
            yield state, prev_state, gates, hidden_proj[_CANDIDATE]

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        """Return softmax probabilities of shape (label, time, batch).

        ``states`` has shape (direction, time, batch, hidden), with time reversed for the backward direction.
        """
        flat_states = states.reshape(2, -1, states.shape[-1]).swapaxes(1, 2)
        forward, backward = (self.output @ flat_states).reshape(
            2, len(self.bias), *states.shape[1:3]
        )
        logits = forward + backward[:, ::-1] + self.bias[:, None, None]
        logits -= logits.max(axis=0)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=0)
        return logits

    def _back_through_time(
        self, activations: list[tuple], d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the gate inputs, indexed by gate and time step, and of the recurrent weights."""
        d_gates = np.empty((3, len(activations), *d_states[:, 0].shape), d_states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for t in reversed(range(len(activations))):
            _, prev_state, (update, reset, candidate), hidden_proj = activations[t]
            d_state = d_state + d_states[:, t]
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_update = (
                d_state * (candidate - prev_state) * ((update > 0) & (update < 1))
            )
            d_reset = d_candidate * hidden_proj * ((reset > 0) & (reset < 1))
            d_gates[:, t] = d_hidden_proj = np.array([d_update, d_reset, d_candidate])
            d_hidden_proj[_CANDIDATE] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
            d_state = d_state * (1 - update) + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)
        return d_gates, d_recurrent


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return embedding row indices of shape (time, direction, batch)."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )
