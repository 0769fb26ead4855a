"""A NumPy bidirectional LSTM for sequence labelling, with backpropagation and an Adam training loop."""

from collections.abc import Iterator, Sequence

import numpy as np

from shelfwright.llm.arrays import run_ids_from_lengths, places, sigmoid

Weights = dict[str, np.ndarray]

_DIRECTIONS = ("forward", "backward")


def init_weights(
    input_size: int, embedding_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize a dense input layer, one LSTM per direction, and a logistic layer over their concatenated outputs."""
    shapes = {
        "embed": (input_size, embedding_size),
        "output": (embedding_size + 2 * hidden_size,),
    }
    weights = {"embed_bias": np.zeros(embedding_size), "output_bias": np.zeros(1)}
    for direction in _DIRECTIONS:
        shapes |= {
            f"{direction}_input": (embedding_size, 4 * hidden_size),
            f"{direction}_state": (hidden_size, 4 * hidden_size),
        }
        # Gate order is input, forget, output, candidate. The forget gate bias starts at 1 to retain the cell state.
        weights[f"{direction}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden_size)
    weights |= {
        name: rng.normal(scale=shape[0] ** -0.5, size=shape)
        for name, shape in shapes.items()
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over sequences of the given lengths, concatenated in ``inputs`` with one row per time step.

    No padding is used: time step t processes only the sequences longer than t.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, lengths: np.ndarray):
        self._weights, self._inputs = weights, inputs
        sequence_ids = run_ids_from_lengths(lengths)
        positions = places(lengths)
        self._rows = {
            direction: np.split(
                np.lexsort((sequence_ids, -lengths[sequence_ids], time_steps)),
                np.cumsum(np.bincount(time_steps)),
            )[:-1]
            for direction, time_steps in zip(
                _DIRECTIONS, (positions, lengths[sequence_ids] - 1 - positions)
            )
        }
        self._embedded = np.maximum(
            inputs @ weights["embed"] + weights["embed_bias"], 0
        )
        self._traces: dict[str, list[tuple]] = {}
        self._features = np.hstack([self._embedded, *map(self._recur, _DIRECTIONS)])
        self.probabilities = sigmoid(
            self._features @ weights["output"] + weights["output_bias"]
        )

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
        d_logits = (self.probabilities - labels) / len(labels)
        grads = {
            "output": d_logits @ self._features,
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_embedded, d_states = np.hsplit(
            np.outer(d_logits, self._weights["output"]), [self._embedded.shape[1]]
        )
        for direction, d_state in zip(_DIRECTIONS, np.hsplit(d_states, 2)):
            d_gates, prev_states = self._unroll(direction, d_state)
            grads[f"{direction}_input"] = self._embedded.T @ d_gates
            grads[f"{direction}_state"] = prev_states.T @ d_gates
            grads[f"{direction}_bias"] = d_gates.sum(axis=0)
            d_embedded += d_gates @ self._weights[f"{direction}_input"].T
        d_embedded *= self._embedded > 0
        return grads | {
            "embed": self._inputs.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
        }

    def _recur(self, direction: str) -> np.ndarray:
        recurrent_weights = self._weights[f"{direction}_state"]
        hidden_size = len(recurrent_weights)
        projected_inputs = (
            self._embedded @ self._weights[f"{direction}_input"]
            + self._weights[f"{direction}_bias"]
        )
        states = np.zeros((len(projected_inputs), hidden_size), projected_inputs.dtype)
        state = cell = np.zeros_like(states)
        trace = self._traces[direction] = []
        for rows in self._rows[direction]:
            state = state[: len(rows)]
            prev_cell = cell[: len(rows)]
            preactivations = (
                (projected_inputs[rows] + state @ recurrent_weights)
                .reshape(-1, 4, hidden_size)
                .transpose(1, 0, 2)
            )
            (input_gate, forget_gate, output_gate), candidate = sigmoid(
                preactivations[:3]
            ), np.tanh(preactivations[3])
            cell = forget_gate * prev_cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            trace.append(
                (
                    rows,
                    state,
                    prev_cell,
                    input_gate,
                    forget_gate,
                    output_gate,
                    candidate,
                    tanh_cell,
                )
            )
            states[rows] = state = output_gate * tanh_cell
        return states

    def _unroll(
        self, direction: str, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's gate pre-activation gradients and previous hidden state."""
        recurrent_weights = self._weights[f"{direction}_state"]
        d_gates = np.zeros((len(d_states), recurrent_weights.shape[1]), d_states.dtype)
        prev_states = np.zeros_like(d_states)
        d_state_next = d_cell_next = d_states[:0]
        for (
            rows,
            state,
            prev_cell,
            input_gate,
            forget_gate,
            output_gate,
            candidate,
            tanh_cell,
        ) in reversed(self._traces[direction]):
            d_state = d_states[rows]
            d_state[: len(d_state_next)] += d_state_next
            d_cell = d_state * output_gate * (1 - tanh_cell**2)
            d_cell[: len(d_cell_next)] += d_cell_next
            gate_grads = [
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_state * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            ]
            d_gates[rows] = d_preactivations = np.concatenate(gate_grads, axis=1)
            prev_states[rows] = state
            d_state_next = d_preactivations @ recurrent_weights.T
            d_cell_next = d_cell * forget_gate
        return d_gates, prev_states


def train(
    weights: Weights,
    batches: Iterator[Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> Weights:
    """Train with Adam on (inputs, lengths, labels) batches, decaying the learning rate linearly to zero."""
    weights = {name: values.copy() for name, values in weights.items()}
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step, (inputs, lengths, labels) in zip(range(1, steps + 1), batches):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in (
            ForwardPass(weights, inputs, lengths).gradients(labels).items()
        ):
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-5)
            )
    return weights
