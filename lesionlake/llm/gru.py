"""Forward and backward passes for a bidirectional GRU with attention pooling.

A batch is a matrix of word indices with one column per window. The embedding table has one vector per distinct
word, so the input projection is computed once per word rather than once per occurrence.
"""

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.tanh(values * 0.5) * 0.5 + 0.5


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights. The leading axes are direction and gate (update, reset, candidate)."""
    weights = {
        "input": rng.normal(0, n_inputs**-0.5, (2, 3, n_inputs, n_hidden)),
        "gate_bias": np.zeros((2, 3, 1, n_hidden)),
        "recurrent": rng.normal(0, 0.5 * n_hidden**-0.5, (2, 3, n_hidden, n_hidden)),
        "attention": rng.normal(0, 0.1, (2, n_hidden)),
        "output": rng.normal(0, 0.1, (2, n_hidden)),
        "output_bias": np.array([-1.0]),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


@dataclass
class ForwardPass:
    """A forward pass over one batch. Set ``traced`` to cache the activations that ``gradients`` needs."""

    weights: Weights
    vectors: np.ndarray
    traced: bool = False
    steps: list[tuple] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.projected = (
            self.vectors @ self.weights["input"] + self.weights["gate_bias"]
        )

    def logits(self, word_indices: np.ndarray) -> np.ndarray:
        self.words = word_indices
        self.states = [self._read(direction) for direction in (0, 1)]
        scores, self.votes = (
            self._project(self.weights[name]) for name in ("attention", "output")
        )
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        return (self.attention * self.votes).sum(axis=0) + self.weights["output_bias"]

    def _project(self, weight: np.ndarray) -> np.ndarray:
        return self.states[0] @ weight[0] + self.states[1] @ weight[1]

    def _read(self, direction: int) -> np.ndarray:
        recurrent_weights = self.weights["recurrent"][direction]
        states = np.empty(
            (*self.words.shape, recurrent_weights.shape[-1]), self.projected.dtype
        )
        state = np.zeros_like(states[0])
        for step in range(len(states))[:: -1 if direction else 1]:
            input_proj = self.projected[direction].take(self.words[step], axis=1)
            hidden_proj = state @ recurrent_weights
            update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            if self.traced:
                self.steps.append(
                    (direction, step, state, update, reset, candidate, hidden_proj[2])
                )
            states[step] = state = candidate + update * (state - candidate)
        return states

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the gradients for the weights and the word embeddings."""
        weights = self.weights
        grad_step_logits = self.attention * grad_logits
        grad_scores = grad_step_logits * (
            self.votes - (self.attention * self.votes).sum(axis=0)
        )
        grads = {
            "output_bias": grad_logits.sum(keepdims=True),
            "output": np.stack(
                [np.tensordot(grad_step_logits, states) for states in self.states]
            ),
            "attention": np.stack(
                [np.tensordot(grad_scores, states) for states in self.states]
            ),
            "recurrent": np.zeros_like(weights["recurrent"]),
        }
        grad_input_proj = np.empty((2, 3, *self.states[0].shape), self.projected.dtype)
        grad_carry = [0, 0]
        for (
            direction,
            step,
            prev_state,
            update,
            reset,
            candidate,
            hidden_proj,
        ) in reversed(self.steps):
            grad_state = (
                grad_carry[direction]
                + grad_step_logits[step, :, None] * weights["output"][direction]
            )
            grad_state += grad_scores[step, :, None] * weights["attention"][direction]
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_update = grad_state * (prev_state - candidate) * update * (1 - update)
            grad_gates = np.array(
                [
                    grad_update,
                    grad_candidate * hidden_proj * reset * (1 - reset),
                    grad_candidate,
                ]
            )
            grad_input_proj[direction, :, step] = grad_gates
            grad_gates[2] *= reset
            grads["recurrent"][direction] += prev_state.T @ grad_gates
            grad_carry[direction] = grad_state * update + (
                grad_gates @ weights["recurrent"][direction].mT
            ).sum(axis=0)

        grad_input_proj = grad_input_proj.reshape(2, 3, self.words.size, -1)
        grads["input"] = self.vectors[self.words.ravel()].T @ grad_input_proj
        grads["gate_bias"] = (
            np.ones((1, self.words.size), grad_input_proj.dtype) @ grad_input_proj
        )
        grad_inputs = (grad_input_proj @ weights["input"].mT).sum(axis=(0, 1))
        return grads, segment_sum(self.words.ravel(), grad_inputs, len(self.vectors))


def segment_sum(
    segment_ids: np.ndarray, values: np.ndarray, n_segments: int
) -> np.ndarray:
    """Sum the rows of ``values`` by segment id."""
    return np.stack(
        [np.bincount(segment_ids, column, n_segments) for column in values.T], axis=1
    ).astype(values.dtype)
