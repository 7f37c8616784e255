"""A character-level bidirectional LSTM that computes per-character tag scores.

Arrays have shape (time, direction, unit, sequence), so each time step is a single matrix
multiplication across both directions and the whole batch. The gates use hard sigmoid and hard tanh
activations, which cost a tenth of the smooth versions and make full-corpus inference feasible.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class _StepCache(NamedTuple):
    """One step's activations. ``inputs`` stacks the previous output, embedding and a bias of 1."""

    inputs: np.ndarray
    gates: np.ndarray
    cell: np.ndarray
    output: np.ndarray


class BiLstm:
    def __init__(
        self,
        symbols: int,
        width: int,
        units: int,
        tags: int,
        random: np.random.Generator,
    ):
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        self.units = units
        self.embedding = init_weights(0.5, symbols, width)
        # Row order: input gate, forget gate, output gate, candidate values.
        self.weights = init_weights(0.1, 2, 4 * units, units + width + 1)
        self.weights[:, :, -1] = np.repeat([0.5, 0.75, 0.5, 0], units)
        self.readout = init_weights(0.3, 2, tags, units)

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.weights, self.readout]

    def _steps(self, symbols: np.ndarray) -> Iterator[_StepCache]:
        """Run both directions over (time, sequence) symbols. Buffers are reused between steps."""
        units = self.units
        batch_size = symbols.shape[1]
        dtype = self.weights.dtype
        inputs = np.ones((2, self.weights.shape[2], batch_size), dtype)
        gates = np.empty((2, 4 * units, batch_size), dtype)
        cell, output, cell_update = np.zeros((3, 2, units, batch_size), dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        for forward_symbols, backward_symbols in zip(symbols, symbols[::-1]):
            inputs[:, :units] = output
            inputs[0, units:-1] = self.embedding.take(forward_symbols, axis=0).T
            inputs[1, units:-1] = self.embedding.take(backward_symbols, axis=0).T
            np.matmul(self.weights, inputs, out=gates)
            gates[:, :-units].clip(0, 1, out=gates[:, :-units])
            candidate.clip(-1, 1, out=candidate)
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=cell_update)
            cell.clip(-1, 1, out=output)
            output *= output_gate
            yield _StepCache(inputs, gates, cell, output)

    def scores(
        self, symbols: np.ndarray, cache: list[_StepCache] | None = None
    ) -> np.ndarray:
        """Return (time, tag, sequence) scores, filling ``cache`` for :meth:`gradients` if given."""
        length, batch_size = symbols.shape
        scores = np.zeros(
            (length, self.readout.shape[1], batch_size), self.weights.dtype
        )
        for t, step in enumerate(self._steps(symbols)):
            forward_scores, backward_scores = self.readout @ step.output
            scores[t] += forward_scores
            scores[length - 1 - t] += backward_scores
            if cache is not None:
                cache.append(_StepCache(*(array.copy() for array in step)))
        return scores

    def gradients(
        self, symbols: np.ndarray, cache: list[_StepCache], d_scores: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate through time and return gradients in :meth:`parameters` order."""
        units = self.units
        inputs, gates, cells, outputs = map(np.stack, zip(*cache))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_outputs = self.readout.mT @ d_scores

        # Local derivative of the cell state or output for each gate; zero where it saturates.
        prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
        d_gates = np.concatenate(
            [candidate, prev_cells, cells.clip(-1, 1), input_gate], axis=2
        )
        d_gates *= np.abs(gates) < 1
        d_gates[:, :, :-units] *= gates[:, :, :-units] > 0
        d_output_d_cell = output_gate * (np.abs(cells) < 1)

        d_inputs = np.empty_like(inputs)
        d_cell = d_next_input = 0
        for t in reversed(range(len(symbols))):
            d_output = d_outputs[t] + d_next_input
            d_cell = d_cell + d_output * d_output_d_cell[t]
            d_gates[t] *= np.concatenate([d_cell, d_cell, d_output, d_cell], axis=1)
            np.matmul(self.weights.mT, d_gates[t], out=d_inputs[t])
            d_next_input = d_inputs[t, :, :units]
            d_cell *= forget_gate[t]

        symbol_ids = np.stack([symbols, symbols[::-1]], axis=1).ravel()
        d_embedding = [
            np.bincount(symbol_ids, d_inputs[:, :, row].ravel(), len(self.embedding))
            for row in range(units, inputs.shape[2] - 1)
        ]
        d_weights = (d_gates @ inputs.mT).sum(axis=0)
        d_readout = (d_scores @ outputs.mT).sum(axis=0)
        return [np.transpose(d_embedding), d_weights, d_readout]
