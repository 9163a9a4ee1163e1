"""A GRU over full sequences, using the same arithmetic as `layers.gru`.

For mini-batch matrices, NumPy call overhead outweighs the computation. The time-step loops therefore contain
only operations that depend on the previous step, and write into preallocated buffers through per-step views.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy import add, multiply, subtract, tanh

from flowloom.models.layers import Weights

# Buffers released after their backward pass, for reuse by the next mini-batch of the same shape.
_buffer_pool: dict[tuple, _GruBuffers] = {}


def gru_forward(weights: Weights, xs: np.ndarray) -> tuple[np.ndarray, Callable]:
    """Return the hidden state after each step of ``xs``, starting from zeros, and a backward function.

    Inputs and states have shape (time, batch, features). The backward function may be called only once
    and does not compute the gradient with respect to ``xs``.
    """
    buffer_key = (
        *xs.shape,
        weights["candidate"].shape[1],
        np.result_type(xs, weights["gates"]),
    )
    buffers = _buffer_pool.pop(buffer_key, None) or _GruBuffers(*buffer_key)

    def backward(d_states: np.ndarray, gradients: Weights) -> None:
        buffers.backward(weights, d_states, gradients)
        _buffer_pool[buffer_key] = buffers

    return buffers.forward(weights, xs), backward


class _GruBuffers:
    """Buffers for one forward and backward pass. Paired buffers hold one matrix each for the update and reset gates."""

    def __init__(
        self, n_steps: int, n_rows: int, n_in: int, n_state: int, kind: np.dtype
    ):
        self.n_rows, self.n_in = n_rows, n_in
        self.inputs = np.zeros((2, n_steps, n_rows, n_in + n_state), kind)
        self.candidates, self.d_candidates, self.slopes = np.zeros(
            (3, n_steps, n_rows, n_state), kind
        )
        self.gates, self.d_gates = np.zeros((2, n_steps, n_rows, 2 * n_state), kind)
        self.gated, self.opened, self.closed, self.passed = np.zeros(
            (4, n_steps, 2, n_rows, n_state), kind
        )
        self.last = np.zeros((n_rows, n_state), kind)

        deltas, states = self.gated.swapaxes(0, 1)
        forward_views = (
            *self.inputs,
            *self.inputs[..., n_in:],
            self.gates,
            *np.dsplit(self.gates, 2),
            self.candidates,
        )
        self.steps_there = list(
            zip(*forward_views, deltas, states, [*states[1:], self.last])
        )
        backward_views = (
            self.gated,
            self.opened,
            self.closed,
            self.passed,
            self.opened[:, 0],
            self.slopes,
        )
        self.steps_back = list(
            zip(*backward_views, self.d_candidates, self.d_gates, _pairs(self.d_gates))
        )[::-1]

    def forward(self, weights: Weights, xs: np.ndarray) -> np.ndarray:
        self.inputs[..., : self.n_in] = xs
        half = np.array(0.5, self.gates.dtype)
        halved_gate_params = 0.5 * weights["gates"]
        gate_weights = halved_gate_params[:-1]
        gate_bias = halved_gate_params[-1:].repeat(self.n_rows, axis=0)
        candidate_weights = weights["candidate"][:-1]
        candidate_bias = weights["candidate"][-1:].repeat(self.n_rows, axis=0)
        for step in self.steps_there:
            (
                gate_input,
                candidate_input,
                gate_state,
                reset_state,
                gates,
                update,
                reset,
                candidate,
                delta,
                state,
                next_state,
            ) = step
            gate_state[...] = state
            tanh(add(gate_input.dot(gate_weights, gates), gate_bias, gates), gates)
            add(multiply(gates, half, gates), half, gates)
            reset_state[...] = multiply(reset.copy(), state, next_state)
            tanh(
                add(
                    candidate_input.dot(candidate_weights, candidate),
                    candidate_bias,
                    candidate,
                ),
                candidate,
            )
            add(
                state,
                multiply(update.copy(), subtract(candidate, state, delta), next_state),
                next_state,
            )
        return np.concatenate([self.gated[1:, 1], self.last[None]])

    def backward(
        self, weights: Weights, d_states: np.ndarray, gradients: Weights
    ) -> None:
        self.opened[...] = _pairs(self.gates)
        subtract(1, self.opened, self.closed)
        subtract(1, self.candidates**2, self.slopes)
        self.passed[:, 0], self.passed[:, 1] = self.closed[:, 0], self.opened[:, 1]
        gate_weights_t = weights["gates"][self.n_in : -1].T
        candidate_weights_t = weights["candidate"][self.n_in : -1].T
        d_state_pair, scratch = np.empty((2, *self.gated.shape[1:]), self.gated.dtype)
        (d_next_state, d_reset_state), (d_carry, d_via_reset), d_state = (
            d_state_pair,
            scratch,
            np.zeros_like(self.last),
        )
        for d_output, step in zip(d_states[::-1].copy(), self.steps_back):
            (
                operands,
                gates,
                complements,
                state_factors,
                update,
                tanh_grad,
                d_candidate,
                d_gates,
                d_gate_pair,
            ) = step
            multiply(add(d_output, d_state, d_next_state), update, d_candidate)
            multiply(d_candidate, tanh_grad, d_candidate).dot(
                candidate_weights_t, d_reset_state
            )
            d_gate_pair[...] = multiply(
                multiply(multiply(d_state_pair, operands, scratch), gates, scratch),
                complements,
                scratch,
            )
            multiply(d_state_pair, state_factors, scratch)
            add(
                add(d_carry, d_via_reset, d_carry),
                d_gates.dot(gate_weights_t, d_state),
                d_state,
            )
        for name, x, d_y in zip(
            ("gates", "candidate"), self.inputs, (self.d_gates, self.d_candidates)
        ):
            gradients[name][:-1] += (x.mT @ d_y)[::-1].sum(axis=0)
            gradients[name][-1] += (
                d_y.swapaxes(0, 1).copy().sum(axis=0)[::-1].sum(axis=0)
            )


def _pairs(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(*gates.shape[:2], 2, -1).swapaxes(1, 2)
