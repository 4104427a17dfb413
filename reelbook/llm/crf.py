"""A linear-chain conditional random field (CRF) that tags each word as inside or outside a span.

A tag sequence's score is the sum of the tagged words' feature weights, plus a transition weight
(``coupling``) for each adjacent pair of tagged words. With two tags, this is equivalent to a full
transition matrix. Forward-backward is vectorised over all texts in a batch as a parallel prefix scan.
"""

import string
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelbook.llm.arrays import TokenizedTexts, run_start_mask, hash_strings

# Features are the whole word and its byte prefixes, which generalise to unseen inflections.
_PREFIX_LENGTHS = (4, 5, 6, 7, 8)
_MAX_LOG_ODDS = 30
_REGULARISATION = 0.05
_WEIGHT_PRUNE_THRESHOLD = 0.01
_MAX_STEPS = 100
_REMEMBERED_STEPS = 8
_CONVERGED = 1e-3


def word_features(vocabulary: pa.Array) -> np.ndarray:
    """Return one row of feature ids per word, ignoring case and surrounding punctuation."""
    hashes = hash_strings(
        pc.utf8_trim(pc.utf8_lower(vocabulary), string.punctuation), _PREFIX_LENGTHS
    )
    return hashes.view(np.int64) + np.arange(hashes.shape[1])


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)``, starting from 0.

    Two consecutive steps compose into one of the same form, so each recursion halves the problem.
    """
    if len(a) < 2:
        return b
    (a0, b0, c0), (a1, b1, c1) = (v[:-1:2] for v in (a, b, c)), (
        v[1::2] for v in (a, b, c)
    )
    scale = 1 / (c1 * b0 + 1)
    x = np.zeros(len(a) + 1)
    x[2::2] = _solve_recurrence(
        (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
    )
    x[1::2] = (a[::2] * x[:-1:2] + b[::2]) / (c[::2] * x[:-1:2] + 1)
    return x[1:]


def forward_backward(
    scores: np.ndarray, coupling: float, has_previous: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return word marginals, the expected adjacent tagged pair count and the log partition function.

    ``has_previous`` is false for the first word of each text.
    """
    emissions = np.exp(np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transitions = np.where(
        has_previous, np.exp(np.clip(coupling, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)), 1.0
    )
    ones = np.ones(len(emissions))
    forward = _solve_recurrence(emissions * transitions, emissions, ones)
    backward = _solve_recurrence(
        (emissions * np.roll(transitions, -1))[::-1], emissions[::-1], ones
    )[::-1]
    odds = forward * backward / emissions
    marginals = odds / (1 + odds)
    prev_odds = np.roll(forward, 1) * transitions * has_previous
    return (
        marginals,
        (marginals * prev_odds / (1 + prev_odds)).sum(),
        np.log1p(forward).sum(),
    )


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF: sorted ids and weights of the retained features, a bias and a coupling."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return the probability that each word is inside a span, given its whole text."""
        features = word_features(words.vocabulary)
        feature_indices = (
            pc.index_in(features.ravel(), pa.array(self.features))
            .fill_null(-1)
            .to_numpy()
        )
        scores = self.bias + np.append(self.weights, 0)[feature_indices].reshape(
            features.shape
        ).sum(axis=1)
        return forward_backward(
            scores[words.codes], self.coupling, ~run_start_mask(words.owners())
        )[0]


def fit_tagger(words: TokenizedTexts, tags: np.ndarray) -> SpanTagger:
    """Fit a tagger by L2-regularised maximum likelihood.

    If no words are tagged, the returned model never predicts a span.
    """
    if not tags.any():
        return SpanTagger(np.zeros(0, np.int64), np.zeros(0), -_MAX_LOG_ODDS, 0.0)
    features, feature_indices = np.unique(
        word_features(words.vocabulary), return_inverse=True
    )
    has_previous = ~run_start_mask(words.owners())
    observed_pairs = (tags & np.roll(tags, 1) & has_previous).sum()

    def accumulate_gradient(word_grads: np.ndarray, coupling_grad: float) -> np.ndarray:
        feature_grads = np.repeat(
            np.bincount(words.codes, word_grads, len(feature_indices)),
            feature_indices.shape[1],
        )
        return np.append(
            np.bincount(feature_indices.ravel(), feature_grads),
            [word_grads.sum(), coupling_grad],
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, coupling = params[-2:]
        scores = (bias + params[feature_indices].sum(axis=1))[words.codes]
        scores = np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        marginals, expected_pairs, log_partition = forward_backward(
            scores, coupling, has_previous
        )
        penalty = _REGULARISATION * _dot(params, params) / 2
        gradient = (
            accumulate_gradient(marginals - tags, expected_pairs - observed_pairs)
            + _REGULARISATION * params
        )
        return (
            log_partition - scores[tags].sum() - coupling * observed_pairs + penalty,
            gradient,
        )

    fitted = minimise_lbfgs(loss_and_gradient, np.zeros(len(features) + 2))
    keep_mask = np.abs(fitted[:-2]) > _WEIGHT_PRUNE_THRESHOLD
    return SpanTagger(
        features[keep_mask], fitted[:-2][keep_mask], *fitted[-2:].tolist()
    )


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return np.einsum("i,i", left, right)


def minimise_lbfgs(loss_fn: Callable, params: np.ndarray) -> np.ndarray:
    """Minimise a convex ``loss_fn`` using L-BFGS with a backtracking line search."""
    history = deque(maxlen=_REMEMBERED_STEPS)
    loss, gradient = loss_fn(params)
    scale = 1 / (1 + np.abs(gradient).max())
    for _ in range(_MAX_STEPS):
        direction, alphas = -gradient, []
        for step, grad_delta, curvature in reversed(history):
            alphas.append(_dot(step, direction) / curvature)
            direction -= alphas[-1] * grad_delta
        direction *= scale
        for step, grad_delta, curvature in history:
            direction += (alphas.pop() - _dot(grad_delta, direction) / curvature) * step

        while (trial := loss_fn(params + direction))[0] > loss + 1e-4 * _dot(
            gradient, direction
        ):
            direction /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + direction, trial
        if (
            improvement <= _CONVERGED * loss
            or (curvature := _dot(direction, grad_delta)) <= 0
        ):
            break
        history.append((direction, grad_delta, curvature))
        scale = curvature / _dot(grad_delta, grad_delta)
    return params
