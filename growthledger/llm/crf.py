"""A linear-chain conditional random field (CRF) that tags each token as inside or outside a span.

Every sequence starts and ends in the outside state. With two tags, the four transition weights then
reduce to a bias added for every inside token and a single inside-to-inside transition weight.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from growthledger.llm.fitting import minimize

# A strongly negative prior, so tokens default to outside unless the training data shows otherwise.
PRIOR_BIAS = -12.0

_MAX_LOG_ODDS = 60.0


class TokenSequences(NamedTuple):
    """Concatenated token sequences: one row of feature ids per feature type, and a `first` mask of sequence starts."""

    features: np.ndarray
    first: np.ndarray


class LinearChainCRF(NamedTuple):
    """CRF parameters: feature `weights` for the inside tag, the `bias`, and the inside-to-inside `transition` weight."""

    weights: np.ndarray
    bias: float = PRIOR_BIAS
    transition: float = 0.0

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return each token's probability of being inside a span, given its full sequence."""
        return Posterior(
            self.emissions(sequences), sequences.first, self.transition
        ).marginals()

    def emissions(self, sequences: TokenSequences) -> np.ndarray:
        """Return each token's emission score: the log-odds of the inside tag from its own features."""
        return np.clip(
            self.weights.take(sequences.features).sum(axis=0) + self.bias,
            -_MAX_LOG_ODDS,
            _MAX_LOG_ODDS,
        )


class Posterior:
    """Forward-backward inference over a batch of sequences, with messages stored as inside/outside odds."""

    def __init__(self, emissions: np.ndarray, first: np.ndarray, transition: float):
        self._odds, self._first = np.exp(emissions), first
        self._stay = math.exp(min(max(transition, -_MAX_LOG_ODDS), _MAX_LOG_ODDS))
        # The backward pass is a forward pass over the reversed sequences, so one recurrence computes both.
        mirrored_odds = np.concatenate([[0.0], self._odds, self._odds[:0:-1]])
        prev_odds = mirrored_odds * ~np.concatenate([first, [True], first[:0:-1]])
        messages = _solve_recurrence(
            prev_odds * self._stay, np.ones_like(prev_odds), prev_odds
        )
        self._forward = self._odds * messages[: len(first)]
        self._from_behind = messages[: len(first) - 1 : -1]

    def marginals(self) -> np.ndarray:
        """Return each token's marginal probability of the inside tag."""
        odds = self._forward * self._from_behind
        return odds / (1 + odds)

    def expected_stays(self) -> float:
        """Return the expected number of inside-to-inside transitions."""
        forward = self._forward[:-1]
        backward = (self._odds * self._from_behind)[1:]
        transition_odds = forward * self._stay * backward
        return (
            transition_odds / (1 + forward + backward + transition_odds)
        ) @ ~self._first[1:]

    def log_partition(self) -> float:
        """Return the log partition function, the log of the total weight of all tag sequences."""
        return np.log1p(self._forward).sum()


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute all values of the recurrence x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1), starting from 0.

    Two steps compose into one step of the same form. Recursively halving the sequence is exact and
    takes O(log n) array operations instead of a Python loop over the tokens.
    """
    if len(a) <= 1:
        return b
    a0 = a[:-1:2]
    b0 = b[:-1:2]
    c0 = c[:-1:2]
    a1 = a[1::2]
    b1 = b[1::2]
    c1 = c[1::2]
    scale = 1 / (c1 * b0 + 1)
    values = np.empty_like(a)
    values[0] = b[0]
    values[1::2] = _solve_recurrence(
        (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
    )
    values[2::2] = (a[2::2] * values[1:-1:2] + b[2::2]) / (c[2::2] * values[1:-1:2] + 1)
    return values


def fit_crf(
    examples: Sequence[tuple[TokenSequences, np.ndarray]],
    features: int,
    ridge: float = 0.1,
) -> LinearChainCRF:
    """Fit a CRF with `features` features by L2-regularized maximum likelihood. Tags are true for inside tokens."""
    is_observed = np.zeros(features, bool)
    for sequences, _ in examples:
        is_observed[sequences.features] = True
    dense_ids = np.cumsum(is_observed, dtype=np.int32) - 1
    reindexed_examples = [
        (TokenSequences(dense_ids[sequences.features], sequences.first), tags)
        for sequences, tags in examples
    ]
    prior = np.append(np.zeros(is_observed.sum()), [PRIOR_BIAS, 0.0])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = LinearChainCRF(params[:-2], *params[-2:])
        gradient = ridge * (params - prior)
        loss = gradient @ (params - prior) / 2
        for sequences, tags in reindexed_examples:
            emissions = model.emissions(sequences)
            posterior = Posterior(emissions, sequences.first, model.transition)
            n_inside_transitions = np.count_nonzero(
                tags[:-1] & tags[1:] & ~sequences.first[1:]
            )
            loss += (
                posterior.log_partition()
                - emissions[tags].sum()
                - model.transition * n_inside_transitions
            )
            residuals = posterior.marginals() - tags
            for feature_ids in sequences.features:
                np.add.at(gradient, feature_ids, residuals)
            gradient[-2:] += (
                residuals.sum(),
                posterior.expected_stays() - n_inside_transitions,
            )
        return loss, gradient

    fitted_params = minimize(objective, prior, tolerance=1e-2)
    weights = np.zeros(features)
    weights[is_observed] = fitted_params[:-2]
    return LinearChainCRF(weights, *fitted_params[-2:].tolist())
