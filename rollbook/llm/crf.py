"""Linear-chain conditional random field (Lafferty et al., 2001) for binary word tagging."""

from collections.abc import Iterable
from dataclasses import dataclass
from math import ceil

import numpy as np

from rollbook.llm.text import WordBatch, hash_features

PREFIX_LENGTHS = (3, 4, 5, 6, 7)

_HASH_BITS = 20
_EPOCHS = 4
_MIN_STEPS = 150
_RATE = 0.7
_DAMPING = 4.0
_MAX_LOG_ODDS = 30


@dataclass
class Tagger:
    """CRF with hashed feature ``weights`` for tag 1 and ``transitions[prev, next]`` tag scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, words: WordBatch) -> np.ndarray:
        """Return each word's marginal probability of tag 1, given its full text."""
        emissions = self.weights.take(_extract_features(words)).sum(axis=0)
        return forward_backward(emissions, self.transitions, words.is_first)[0]


def fit_tagger(examples: Iterable[tuple[WordBatch, np.ndarray]]) -> Tagger:
    """Fit a tagger by maximising the conditional likelihood with mini-batch AdaGrad."""
    batches = []
    for words, tags in examples:
        if len(tags):
            feature_ids, inverse = np.unique(
                _extract_features(words), return_inverse=True
            )
            batches.append(
                (
                    feature_ids,
                    inverse.astype(np.int32),
                    words.is_first,
                    tags.astype(np.int8),
                )
            )
    weights = np.zeros(2**_HASH_BITS, np.float32)
    transitions = np.zeros((2, 2))
    weight_accum = weights + _DAMPING
    transition_accum = transitions + _DAMPING
    rng = np.random.default_rng(0)
    for _ in range(max(_EPOCHS, ceil(_MIN_STEPS / max(len(batches), 1)))):
        for batch_idx in rng.permutation(len(batches)):
            feature_ids, inverse, is_first, tags = batches[batch_idx]
            emissions = weights[feature_ids].take(inverse).sum(axis=0)
            emission_grad, transition_grad = compute_gradients(
                emissions, transitions, is_first, tags
            )
            weight_grad = np.bincount(
                inverse.ravel(), np.tile(emission_grad, len(inverse))
            )
            weight_accum[feature_ids] += weight_grad**2
            weights[feature_ids] -= (
                _RATE * weight_grad / np.sqrt(weight_accum[feature_ids])
            )
            transition_accum += transition_grad**2
            transitions -= _RATE * transition_grad / np.sqrt(transition_accum)
    return Tagger(weights, transitions)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's marginal probability, forward odds and backward odds of tag 1.

    Both odds include the word's own emission. Sequences are concatenated, and ``is_first`` marks
    the start of each.
    """
    emission_odds = np.exp(
        emissions.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS), dtype=np.float64
    )
    factors = np.exp(transitions)
    forward = _propagate_messages(emission_odds, factors, is_first)
    backward = _propagate_messages(
        emission_odds[::-1], factors.T, np.roll(is_first, -1)[::-1]
    )[::-1]
    odds = forward * backward / emission_odds
    return odds / (1 + odds), forward, backward


def compute_gradients(
    emissions: np.ndarray,
    transitions: np.ndarray,
    is_first: np.ndarray,
    tags: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to emissions and transitions."""
    marginals, forward, backward = forward_backward(emissions, transitions, is_first)
    next_idx = np.flatnonzero(~is_first)
    left = np.stack([np.ones(len(next_idx)), forward[next_idx - 1]])
    right = np.stack([np.ones(len(next_idx)), backward[next_idx]])
    factors = np.exp(transitions)
    expected = factors * (left / (left * (factors @ right)).sum(axis=0) @ right.T)
    observed = np.bincount(
        2 * tags[next_idx - 1] + tags[next_idx], minlength=4
    ).reshape(2, 2)
    return marginals - tags, expected - observed


def _extract_features(words: WordBatch) -> np.ndarray:
    bias = np.ones_like(words.hashes)
    neighbours = (words.before(), words.after())
    return hash_features(
        [bias, words.hashes, *map(words.prefixes, PREFIX_LENGTHS), *neighbours],
        _HASH_BITS,
    )


def _propagate_messages(
    emission_odds: np.ndarray, factors: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    (_, f01), (f10, f11) = factors / factors[0, 0]
    has_prev = ~is_first
    return _solve_recurrence(
        emission_odds * has_prev * f11,
        emission_odds * np.where(has_prev, f01, 1),
        has_prev * f10,
    )


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)`` with initial state 0.

    Two consecutive steps compose into one of the same form, so recursive halving gives the exact
    solution in linear time without a Python loop over the words.
    """
    odds = b.copy()
    if len(b) > 1:
        (a1, b1, c1), (a2, b2, c2) = (
            [v[s::2][: len(b) // 2] for v in (a, b, c)] for s in (0, 1)
        )
        scale = 1 / (c2 * b1 + 1)
        odds[1::2] = _solve_recurrence(
            (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
        )
        prev_odds = odds[1:-1:2]
        odds[2::2] = (a[2::2] * prev_odds + b[2::2]) / (c[2::2] * prev_odds + 1)
    return odds
