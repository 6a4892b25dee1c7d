"""A bidirectional gated recurrent network with attention pooling, and its gradients.

Arrays are laid out as (step, direction, feature, window), so both directions advance together and
every gate is one contiguous block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tallyhouse.llm.training import sigmoid

Weights = dict[str, np.ndarray]


def initial_weights(inputs: int, hidden: int, random: np.random.Generator) -> Weights:
    """Random weights for ``inputs`` features per step and ``hidden`` states per direction."""

    def scaled(*shape: int) -> np.ndarray:
        return random.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": scaled(2, 3 * hidden, inputs),
        "state": scaled(2, 3 * hidden, hidden) / 2,
        "gate_bias": np.zeros((2, 3 * hidden, 1), np.float32),
        "attention": scaled(2 * hidden),
        "output": scaled(2 * hidden),
        "output_bias": np.zeros(1, np.float32),
    }


def run_network(
    weights: Weights, inputs: np.ndarray, present: np.ndarray, learning: bool = False
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """The log-odds of each window of ``inputs``, an array of (step, feature, window).

    Attention passes over the steps that are not ``present``. If ``learning``, the function that is
    also returned turns the gradient of the log-odds into those of the weights and the inputs.
    """
    steps, _, windows = inputs.shape
    hidden = weights["state"].shape[-1]
    both_ways = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((steps + 1, 2, hidden, windows), inputs.dtype)
    tape = []
    for step, state in enumerate(states[:-1]):
        seen = weights["input"] @ both_ways[step] + weights["gate_bias"]
        recalled = weights["state"] @ state
        gates = sigmoid(seen[:, :-hidden] + recalled[:, :-hidden])
        reset, keep = gates[:, :hidden], gates[:, hidden:]
        fresh = np.tanh(seen[:, -hidden:] + reset * recalled[:, -hidden:])
        states[step + 1] = fresh + keep * (state - fresh)
        if learning:
            tape.append((reset, keep, fresh, recalled[:, -hidden:]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    interest = np.where(present, weights["attention"] @ outputs, -np.inf)
    shares = np.exp(interest - interest.max(axis=0))
    shares /= shares.sum(axis=0)
    verdicts = weights["output"] @ outputs
    pooled = (shares * verdicts).sum(axis=0)

    def gradients(d_log_odds: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_verdicts = (shares * d_log_odds)[:, None]
        d_interest = d_verdicts * (verdicts - pooled)[:, None]
        d_outputs = (
            weights["output"][:, None] * d_verdicts
            + weights["attention"][:, None] * d_interest
        )
        d_states = np.stack([d_outputs[:, :hidden], d_outputs[::-1, hidden:]], axis=1)
        d_seen, d_recalled = _back_through_time(
            weights["state"], states, tape, d_states
        )
        d_both_ways = weights["input"].mT @ d_seen
        return {
            "input": (d_seen @ both_ways.mT).sum(axis=0),
            "state": (d_recalled @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_seen.sum(axis=(0, 3))[..., None],
            "attention": (outputs * d_interest).sum(axis=(0, 2)),
            "output": (outputs * d_verdicts).sum(axis=(0, 2)),
            "output_bias": d_log_odds.sum(keepdims=True),
        }, d_both_ways[:, 0] + d_both_ways[::-1, 1]

    return pooled + weights["output_bias"], gradients


def _back_through_time(
    recurrence: np.ndarray, states: np.ndarray, tape: list[tuple], d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The gradients of what each step's gates got from the input and from the state before."""
    d_seen, d_recalled, carried = [], [], 0
    for step, (reset, keep, fresh, recalled) in reversed(list(enumerate(tape))):
        d_state = d_states[step] + carried
        d_fresh = d_state * (1 - keep) * (1 - fresh**2)
        d_keep = d_state * (states[step] - fresh) * keep * (1 - keep)
        d_reset = d_fresh * recalled * reset * (1 - reset)
        d_seen.append(np.concatenate([d_reset, d_keep, d_fresh], axis=1))
        d_recalled.append(np.concatenate([d_reset, d_keep, d_fresh * reset], axis=1))
        carried = d_state * keep + recurrence.mT @ d_recalled[-1]
    return np.stack(d_seen[::-1]), np.stack(d_recalled[::-1])


class Adam:
    """Gradient descent with running averages of the gradients and their squares."""

    def __init__(self, weights: Weights):
        self.weights, self.steps = weights, 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights, rate: float) -> None:
        """Move the weights, in place."""
        self.steps += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            mean = self.means[name] / (1 - 0.9**self.steps)
            spread = np.sqrt(self.squares[name] / (1 - 0.99**self.steps))
            self.weights[name] -= rate * mean / (spread + 1e-5)
