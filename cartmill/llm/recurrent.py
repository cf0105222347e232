"""A bidirectional GRU with attention pooling and manual backpropagation.

Inputs have the shape (step, window, feature). The two directions are stacked on one axis and the
three gates (reset, update, candidate) on the next, so each step takes two matrix multiplications.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def _transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(-1, -2)


class RecurrentNetwork(NamedTuple):
    """The network weights. Gate biases come from an input feature that is always 1."""

    from_input: np.ndarray
    from_state: np.ndarray
    heads: (
        np.ndarray
    )  # Projects a hidden state to an attention score and a per-step logit.
    bias: np.ndarray

    @classmethod
    def random(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> RecurrentNetwork:
        shapes = [
            (2, 3, input_size, hidden_size),
            (2, 3, hidden_size, hidden_size),
            (2, hidden_size, 2),
        ]
        weights = [
            rng.standard_normal(shape, np.float32) / shape[-2] ** 0.5
            for shape in shapes
        ]
        return cls(*weights, np.zeros(1, np.float32))

    def _states(self, inputs: np.ndarray, tape: list | None = None) -> np.ndarray:
        shape = (len(inputs) + 1, 2, inputs.shape[1], self.from_state.shape[-1])
        states = np.zeros(shape, inputs.dtype)
        for step, state in enumerate(states[:-1]):
            input_proj = inputs[[step, -1 - step], None] @ self.from_input
            hidden_proj = state[:, None] @ self.from_state
            reset, update = sigmoid(input_proj[:, :2] + hidden_proj[:, :2]).swapaxes(
                0, 1
            )
            candidate = np.tanh(input_proj[:, 2] + reset * hidden_proj[:, 2])
            np.add(state, update * (candidate - state), out=states[step + 1])
            if tape is not None:
                tape.append((state, reset, update, candidate, hidden_proj[:, 2]))
        return states[1:]

    def _attend(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        head_outputs = states @ self.heads
        scores, step_logits = np.moveaxis(
            head_outputs[:, 0] + head_outputs[::-1, 1], -1, 0
        )
        attention = np.exp(scores - scores.max(axis=0))
        return attention / attention.sum(axis=0), step_logits

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        attention, step_logits = self._attend(self._states(inputs))
        return (attention * step_logits).sum(axis=0) + self.bias

    def gradients(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[RecurrentNetwork, np.ndarray]:
        """Return the gradients of the mean cross-entropy with respect to weights and inputs."""
        tape: list = []
        states = self._states(inputs, tape)
        attention, step_logits = self._attend(states)
        pooled = (attention * step_logits).sum(axis=0)
        grad_logit = (sigmoid(pooled + self.bias) - labels) / len(labels)
        grad_head_outputs = (
            np.stack([attention * (step_logits - pooled), attention], axis=-1)
            * grad_logit[:, None]
        )
        grad_head_outputs = np.stack(
            [grad_head_outputs, grad_head_outputs[::-1]], axis=1
        )
        grad_states = grad_head_outputs @ _transpose(self.heads)

        grad_input_weights = np.zeros_like(self.from_input)
        grad_hidden_weights = np.zeros_like(self.from_state)
        grad_inputs = np.zeros_like(inputs)
        grad_recurrent = 0
        for step in reversed(range(len(inputs))):
            state, reset, update, candidate, hidden_proj = tape[step]
            grad_state = grad_recurrent + grad_states[step]
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = grad_state * (candidate - state) * update * (1 - update)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_input_proj = np.stack(
                [grad_reset, grad_update, grad_candidate], axis=1
            )
            grad_hidden_proj = np.stack(
                [grad_reset, grad_update, grad_candidate * reset], axis=1
            )
            grad_input_weights += (
                _transpose(inputs[[step, -1 - step], None]) @ grad_input_proj
            )
            grad_hidden_weights += _transpose(state[:, None]) @ grad_hidden_proj
            grad_forward, grad_backward = (
                grad_input_proj @ _transpose(self.from_input)
            ).sum(axis=1)
            grad_inputs[step] += grad_forward
            grad_inputs[-1 - step] += grad_backward
            grad_recurrent = grad_state * (1 - update)
            grad_recurrent += (grad_hidden_proj @ _transpose(self.from_state)).sum(
                axis=1
            )
        grad_heads = (_transpose(states) @ grad_head_outputs).sum(axis=0)
        return (
            RecurrentNetwork(
                grad_input_weights,
                grad_hidden_weights,
                grad_heads,
                grad_logit.sum(keepdims=True),
            ),
            grad_inputs,
        )


def make_adam_optimizer(
    weights: Sequence[np.ndarray],
) -> Callable[[Sequence[np.ndarray], float], None]:
    """Return a function that applies an in-place Adam update from gradients and a learning rate."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    steps = 0

    def apply_gradients(gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        nonlocal steps
        steps += 1
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= (
                learning_rate
                * m
                / (1 - 0.9**steps)
                / (np.sqrt(v / (1 - 0.99**steps)) + 1e-6)
            )

    return apply_gradients
