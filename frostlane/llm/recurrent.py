"""Small bidirectional recurrent networks in NumPy, trained by backpropagation through time.

Arrays have the direction axis first and the batch axis last, so one matrix multiplication and a
few vector operations advance hundreds of windows by one time step in both directions.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from frostlane.llm.batches import expand_runs

# Symbols are bytes. Positions beyond either end of a text are padded with spaces.
SYMBOLS, PADDING = 256, ord(" ")

_WINDOWS_AT_ONCE, _SCORES_AT_ONCE = 768, 16_384
_CACHE_LINE_BYTES = 64


def _aligned_zeros(dtype: np.dtype, *shape: int) -> np.ndarray:
    """Allocate a cache-line-aligned zero array so vector loads do not cross cache lines."""
    nbytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(nbytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:nbytes]
        .view(dtype)
        .reshape(shape)
    )


def _apply_activations(preactivations: np.ndarray, num_gates: int) -> None:
    """Apply sigmoid(2x) = (1 + tanh x) / 2 in place to the first `num_gates` blocks."""
    gates = preactivations[:, :num_gates]
    np.tanh(gates, out=gates)
    gates += 1
    gates *= 0.5


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * gate * (1 - gate)


class Lstm:
    """Long short-term memory cell. Blocks: input, forget and output gates, then the candidate."""

    @staticmethod
    def restrict(weights: np.ndarray, input_size: int) -> None:
        """Leave the weights unmasked: every block uses both the input and the hidden state."""

    @staticmethod
    def step(
        preactivations: np.ndarray, cell_state: np.ndarray, hidden_state: np.ndarray
    ) -> None:
        """Update both states in place and overwrite `preactivations` with values for `back`."""
        _apply_activations(preactivations, 3)
        input_gate, forget_gate, output_gate, candidate = preactivations.swapaxes(0, 1)
        np.tanh(candidate, out=candidate)
        cell_state *= forget_gate
        cell_state += np.multiply(input_gate, candidate, out=hidden_state)
        np.tanh(cell_state, out=hidden_state)
        hidden_state *= output_gate

    @staticmethod
    def back(
        d_hidden: np.ndarray,
        d_cell: np.ndarray,
        blocks: np.ndarray,
        prev_cell: np.ndarray,
    ) -> tuple[list, np.ndarray]:
        """Return the gradients of the four pre-activation blocks and the previous cell state."""
        input_gate, forget_gate, output_gate, candidate = blocks.swapaxes(0, 1)
        tanh_cell = np.tanh(forget_gate * prev_cell + input_gate * candidate)
        d_cell = d_cell + d_hidden * output_gate * (1 - tanh_cell**2)
        d_blocks = [
            d_cell * candidate * _gate_derivative(input_gate),
            d_cell * prev_cell * _gate_derivative(forget_gate),
            d_hidden * tanh_cell * _gate_derivative(output_gate),
            d_cell * input_gate * (1 - candidate**2),
        ]
        return d_blocks, d_cell * forget_gate


class Gru:
    """Gated recurrent unit. Blocks: reset and update gates, input and recurrent candidate terms."""

    @staticmethod
    def restrict(weights: np.ndarray, input_size: int) -> None:
        """Mask weights to separate the candidate terms; only the recurrent one is reset-gated."""
        weights[:, 2, :, input_size + 1 :] = 0
        weights[:, 3, :, :input_size] = 0

    @staticmethod
    def step(
        preactivations: np.ndarray, cell_state: np.ndarray, hidden_state: np.ndarray
    ) -> None:
        """Update both (equal) states in place; overwrite `preactivations` with values for `back`."""
        _apply_activations(preactivations, 2)
        reset_gate, update_gate, delta, recurrent_term = preactivations.swapaxes(0, 1)
        delta += np.multiply(reset_gate, recurrent_term, out=hidden_state)
        np.tanh(delta, out=delta)
        delta -= cell_state
        cell_state += np.multiply(update_gate, delta, out=hidden_state)
        hidden_state[:] = cell_state

    @staticmethod
    def back(
        d_hidden: np.ndarray,
        d_cell: np.ndarray,
        blocks: np.ndarray,
        prev_cell: np.ndarray,
    ) -> tuple[list, np.ndarray]:
        """Return the gradients of the four pre-activation blocks and the previous cell state."""
        reset_gate, update_gate, delta, recurrent_term = blocks.swapaxes(0, 1)
        d_state = d_hidden + d_cell
        d_candidate = d_state * update_gate * (1 - (delta + prev_cell) ** 2)
        d_blocks = [
            d_candidate * recurrent_term * _gate_derivative(reset_gate),
            d_state * delta * _gate_derivative(update_gate),
            d_candidate,
            d_candidate * reset_gate,
        ]
        return d_blocks, d_state * (1 - update_gate)


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and Adam settings. Each step uses `batch` random windows of `window` symbols."""

    hidden: int = 16
    embedding: int = 8
    steps: int = 400
    batch: int = 32
    window: int = 80
    learning_rate: float = 0.02
    seed: int = 0


class ScoredWindows(NamedTuple):
    """A batch of window `scores` (position, class, window), with each window's `text` index.

    `positions` index the symbols, and `inside` is false where a window extends beyond its text.
    """

    text: np.ndarray
    positions: np.ndarray
    inside: np.ndarray
    scores: np.ndarray

    def select(self, symbol_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the positions inside their text and set in the global `symbol_mask`."""
        return self.inside & symbol_mask.take(self.positions, mode="clip")


class BidirectionalRnn:
    """An embedding layer, a recurrent cell per direction, and a per-position linear classifier."""

    def __init__(
        self, cell: type[Lstm] | type[Gru], classes: int, training: TrainingConfig
    ):
        rng = np.random.default_rng(training.seed)
        input_size = training.embedding
        hidden_size = training.hidden

        def init_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.cell = cell
        # The cell weights apply to the concatenated embedding, constant bias input and hidden state.
        self.parameters = [
            init_normal(0.7, input_size, SYMBOLS),
            init_normal(
                0.6 / np.sqrt(input_size + hidden_size),
                2,
                4,
                hidden_size,
                input_size + 1 + hidden_size,
            ),
            init_normal(1 / np.sqrt(hidden_size), 2, classes, hidden_size),
            init_normal(0, classes, 1),
        ]
        cell.restrict(self.parameters[1], input_size)

    def forward(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Compute scores (position, class, window) for symbols (position, window).

        If `tape` is given, record each step's intermediate values on it for `backward`.
        """
        embedding, weights, readout, bias = self.parameters
        (seq_len, batch_size), input_size, hidden_size = (
            symbols.shape,
            len(embedding),
            readout.shape[2],
        )
        cell_inputs = _aligned_zeros(
            weights.dtype, 2, input_size + 1 + hidden_size, batch_size
        )
        cell_state = _aligned_zeros(weights.dtype, 2, hidden_size, batch_size)
        blocks = _aligned_zeros(weights.dtype, 2, 4, hidden_size, batch_size)
        cell_inputs[:, input_size] = 1
        hidden_state = cell_inputs[:, input_size + 1 :]
        symbols = symbols.astype(np.intp)
        scores = np.broadcast_to(bias, (seq_len, len(bias), batch_size)).copy()
        for step in range(seq_len):
            embedding.take(
                symbols[step], axis=1, out=cell_inputs[0, :input_size], mode="clip"
            )
            embedding.take(
                symbols[~step], axis=1, out=cell_inputs[1, :input_size], mode="clip"
            )
            np.matmul(weights, cell_inputs[:, None], out=blocks)
            saved_inputs = (
                None if tape is None else (cell_inputs.copy(), cell_state.copy())
            )
            self.cell.step(blocks, cell_state, hidden_state)
            if saved_inputs:
                tape.append((*saved_inputs, blocks.copy(), hidden_state.copy()))
            forward_scores, reverse_scores = readout @ hidden_state
            scores[step] += forward_scores
            scores[~step] += reverse_scores
        return scores

    def backward(
        self, symbols: np.ndarray, tape: list, d_scores: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate `d_scores` and return the gradient of each parameter."""
        embedding, weights, readout, _ = self.parameters
        input_size = len(embedding)
        weights_t = weights.reshape(2, -1, weights.shape[3]).mT
        cell_inputs, prev_cells, blocks, hidden_states = zip(*tape)
        d_scores_by_step = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_hidden_states = readout.mT @ d_scores_by_step
        d_preactivations = [None] * len(tape)
        d_cell_inputs = [None] * len(tape)
        d_hidden_next = d_cell = 0
        for step in reversed(range(len(tape))):
            d_hidden = d_hidden_states[step] + d_hidden_next
            d_blocks, d_cell = self.cell.back(
                d_hidden, d_cell, blocks[step], prev_cells[step]
            )
            d_preactivations[step] = np.concatenate(d_blocks, axis=1)
            d_cell_inputs[step] = weights_t @ d_preactivations[step]
            d_hidden_next = d_cell_inputs[step][:, input_size + 1 :]

        d_inputs = np.stack(d_cell_inputs)[:, :, :input_size]
        d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
        d_weights = (
            (np.stack(d_preactivations) @ np.stack(cell_inputs).mT)
            .sum(axis=0)
            .reshape(weights.shape)
        )
        self.cell.restrict(d_weights, input_size)
        return [
            np.stack(
                [
                    np.bincount(symbols.ravel(), row.ravel(), SYMBOLS)
                    for row in d_embedded
                ]
            ),
            d_weights,
            (d_scores_by_step @ np.stack(hidden_states).mT).sum(axis=0),
            d_scores.sum(axis=(0, 2))[:, None],
        ]

    def fit(
        self,
        symbols: np.ndarray,
        labels: np.ndarray,
        objective: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
        training: TrainingConfig,
        extra_params: Sequence[np.ndarray] = (),
    ) -> None:
        """Train on windows of one long labelled sequence.

        `objective(scores, labels)` returns the loss gradients with respect to the scores and then
        each of `extra_params`, which are updated in place along with the network's parameters.
        """
        rng = np.random.default_rng(training.seed)
        params = [*self.parameters, *extra_params]
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
        for step in range(1, training.steps + 1):
            starts = rng.integers(len(symbols), size=training.batch)
            indices = (starts + np.arange(training.window)[:, None]) % len(symbols)
            tape = []
            d_scores, *d_extra = objective(
                self.forward(symbols[indices], tape), labels[indices]
            )
            grads = [*self.backward(symbols[indices], tape, d_scores), *d_extra]
            # Average the gradients over all positions and clip their global norm to 1.
            scale = 1 / max(
                indices.size, np.sqrt(sum(np.square(grad).sum() for grad in grads))
            )
            learning_rate = training.learning_rate * min(
                1, 2 * (1 - (step - 1) / training.steps)
            )
            for param, grad, (first_moment, second_moment) in zip(
                params, grads, moments
            ):
                first_moment += 0.1 * (grad * scale - first_moment)
                second_moment += 0.01 * ((grad * scale) ** 2 - second_moment)
                denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
                param -= learning_rate * first_moment / (1 - 0.9**step) / denominator

    def scan(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        core: int,
        margin: int,
        only: np.ndarray | None = None,
    ) -> Iterator[ScoredWindows]:
        """Score every position of the concatenated texts, in order and with bounded memory.

        Windows overlap by `margin` on each side of their `core`, and each position is scored by the
        one window whose core contains it. No window reads beyond its own text. The optional symbol
        mask `only` limits scoring to windows whose core contains a selected symbol.
        """
        text_ids, window_indices = expand_runs(-(-np.diff(offsets) // core))
        starts = offsets[text_ids] + window_indices * core
        if only is not None:
            window_mask = np.logical_or.reduceat(only, starts)
            text_ids = text_ids[window_mask]
            starts = starts[window_mask]
        batch_size = max(
            1, min(_WINDOWS_AT_ONCE, _SCORES_AT_ONCE // len(self.parameters[3]))
        )
        window_offsets = np.arange(-margin, core + margin)[:, None]
        core_slice = slice(margin, margin + core)
        for batch_start in range(0, len(text_ids), batch_size):
            batch_text_ids = text_ids[batch_start : batch_start + batch_size]
            positions = starts[batch_start : batch_start + batch_size] + window_offsets
            in_bounds = (positions >= offsets[batch_text_ids]) & (
                positions < offsets[batch_text_ids + 1]
            )
            scores = self.forward(
                np.where(in_bounds, symbols.take(positions, mode="clip"), PADDING)
            )
            yield ScoredWindows(
                batch_text_ids,
                positions[core_slice],
                in_bounds[core_slice],
                scores[core_slice],
            )


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores to class probabilities along axis 1."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def one_hot(labels: np.ndarray, classes: int) -> np.ndarray:
    """One-hot encode labels of shape (position, window) as (position, class, window)."""
    return (labels[:, None] == np.arange(classes)[:, None]).astype(np.float32)
