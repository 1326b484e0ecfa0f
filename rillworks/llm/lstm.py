"""A small bidirectional LSTM that outputs one logit per sequence element.

Sequences are batched without padding. They are sorted by descending length, so the active sequences
at each time step are a prefix of the batch. Both directions are stacked along the first array axis.
"""

from __future__ import annotations

import numpy as np

from rillworks.llm.arrays import sizes_to_offsets, sizes_to_run_ids, concat_ranges
from rillworks.llm.learning import sigmoid

Parameters = dict[str, np.ndarray]


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialize with a forget gate bias of 1. Gate order: input, forget, output, candidate."""
    bias = np.zeros((2, 1, 4 * hidden_size))
    bias[..., hidden_size : 2 * hidden_size] = 1
    return {
        "input": rng.normal(0, input_size**-0.5, (2, input_size, 4 * hidden_size)),
        "recurrent": rng.normal(
            0, hidden_size**-0.5, (2, hidden_size, 4 * hidden_size)
        ),
        "bias": bias,
        "readout": rng.normal(0, hidden_size**-0.5, (2, hidden_size, 1)),
        "shortcut": rng.normal(0, input_size**-0.5, input_size),
    }


class LstmPass:
    """A forward pass over ``inputs``, the concatenated sequences of the given ``lengths``."""

    def __init__(self, parameters: Parameters, inputs: np.ndarray, lengths: np.ndarray):
        self._parameters = parameters
        self._inputs = inputs
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        steps = sizes_to_run_ids(batch_sizes)
        seq_ids = longest_first[concat_ranges(0 * batch_sizes, batch_sizes)]
        seq_offsets = sizes_to_offsets(lengths)
        step_offsets = sizes_to_offsets(batch_sizes).tolist()
        self._rows = np.stack(
            [seq_offsets[seq_ids] + steps, seq_offsets[seq_ids + 1] - 1 - steps]
        )
        self._steps = list(map(slice, step_offsets, step_offsets[1:]))

        hidden_size = parameters["recurrent"].shape[1]
        self._gates = inputs[self._rows] @ parameters["input"] + parameters["bias"]
        self._cells, self._states = np.zeros(
            (2, 2, len(inputs), hidden_size), inputs.dtype
        )
        cell = state = np.zeros((2, len(lengths), hidden_size), inputs.dtype)
        for step in self._steps:
            batch_size = step.stop - step.start
            gates = self._gates[:, step]
            gates += state[:, :batch_size] @ parameters["recurrent"]
            candidate = np.tanh(gates[..., 3 * hidden_size :])
            gates[:] = sigmoid(gates)
            gates[..., 3 * hidden_size :] = candidate
            in_gate, forget_gate, out_gate, _ = _split_gates(gates)
            self._cells[:, step] = cell = (
                forget_gate * cell[:, :batch_size] + in_gate * candidate
            )
            self._states[:, step] = state = out_gate * np.tanh(cell)
        readout = self._in_input_order(self._states @ parameters["readout"])
        self.logits = readout[:, 0] + inputs @ parameters["shortcut"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Backpropagate through time and return the parameter and input gradients."""
        parameters = self._parameters
        grad_outputs = grad_logits[self._rows][..., None]
        grad_states = grad_outputs * parameters["readout"].mT
        grad_cells = np.zeros_like(grad_states)
        grad_gates = np.zeros_like(self._gates)
        prev_cells, prev_states = np.zeros((2, *grad_states.shape), grad_states.dtype)
        transitions = [
            (slice(prev_step.start, prev_step.start + step.stop - step.start), step)
            for prev_step, step in zip(self._steps, self._steps[1:])
        ]
        for prev_step, step in transitions:
            prev_cells[:, step] = self._cells[:, prev_step]
            prev_states[:, step] = self._states[:, prev_step]

        in_gate, forget_gate, out_gate, candidate = _split_gates(self._gates)
        tanh_cells = np.tanh(self._cells)
        cell_derivatives = out_gate * (1 - tanh_cells**2)
        gate_derivatives = np.concatenate(
            [
                candidate * in_gate * (1 - in_gate),
                prev_cells * forget_gate * (1 - forget_gate),
                tanh_cells * out_gate * (1 - out_gate),
                in_gate * (1 - candidate**2),
            ],
            axis=-1,
        )
        for prev_step, step in reversed([(None, self._steps[0]), *transitions]):
            grad_state = grad_states[:, step]
            grad_cell = grad_cells[:, step] + grad_state * cell_derivatives[:, step]
            grad_upstream = np.concatenate(
                [grad_cell, grad_cell, grad_state, grad_cell], axis=-1
            )
            grad_gates[:, step] = gate_derivatives[:, step] * grad_upstream
            if prev_step:
                grad_cells[:, prev_step] = grad_cell * forget_gate[:, step]
                grad_states[:, prev_step] += (
                    grad_gates[:, step] @ parameters["recurrent"].mT
                )

        grad_parameters = {
            "input": self._inputs[self._rows].mT @ grad_gates,
            "recurrent": prev_states.mT @ grad_gates,
            "bias": grad_gates.sum(axis=1, keepdims=True),
            "readout": self._states.mT @ grad_outputs,
            "shortcut": grad_logits @ self._inputs,
        }
        grad_inputs = self._in_input_order(grad_gates @ parameters["input"].mT)
        return grad_parameters, grad_inputs + np.outer(
            grad_logits, parameters["shortcut"]
        )

    def _in_input_order(self, stacked: np.ndarray) -> np.ndarray:
        """Sum the values of both directions and return them in input row order."""
        total = np.empty_like(stacked[0])
        total[self._rows[0]] = stacked[0]
        total[self._rows[1]] += stacked[1]
        return total


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    size = gates.shape[-1] // 4
    return [gates[..., start : start + size] for start in range(0, 4 * size, size)]
