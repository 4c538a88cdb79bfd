"""Linear-chain conditional random fields with two labels, over many sequences at once.

With two labels every message is one number: how much likelier label 1 is than
label 0, as log-odds. Sequences lie one after another in flat arrays; each step
advances all of them that are long enough, so the work per item is a few numpy
operations however the lengths vary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Flat positions of the first items of all sequences, then of the second ones, and so on."""
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    for t, n in enumerate(active):
        yield first[:n] + t


def _messages(odds: np.ndarray, move: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of label 1 given the items up to each one, and given the items after it."""
    forward, backward = odds.copy(), np.zeros_like(odds)
    steps = list(_steps(lengths))
    for here, after in zip(steps, steps[1:]):
        x = forward[here[: len(after)]]
        forward[after] += np.logaddexp(move[0, 1], x + move[1, 1]) - np.logaddexp(move[0, 0], x + move[1, 0])
    for here, after in zip(steps[-2::-1], steps[:0:-1]):
        x = odds[after] + backward[after]
        backward[here[: len(after)]] = (
            np.logaddexp(move[1, 0], x + move[1, 1]) - np.logaddexp(move[0, 0], x + move[0, 1]))
    return forward, backward


def marginals(odds: np.ndarray, move: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log-odds that each item has label 1, given its whole sequence (forward-backward)."""
    return np.add(*_messages(odds, move, lengths))


def viterbi(odds: np.ndarray, move: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The likeliest label sequence, as one boolean per item. Ties go to label 0."""
    best = odds.copy()
    steps = list(_steps(lengths))
    came = np.zeros((2, len(odds)), bool)  # the label before, for either label here
    for here, after in zip(steps, steps[1:]):
        x = best[here[: len(after)]]
        came[:, after] = x + move[1, 0] > move[0, 0], x + move[1, 1] > move[0, 1]
        best[after] += np.maximum(move[0, 1], x + move[1, 1]) - np.maximum(move[0, 0], x + move[1, 0])
    label = best > 0
    for here, after in zip(steps[-2::-1], steps[:0:-1]):
        label[here[: len(after)]] = np.where(label[after], came[1, after], came[0, after])
    return label


def fit(
    features: np.ndarray, size: int, labels: np.ndarray, lengths: np.ndarray,
    steps: int = 50, rate: float = 0.3, penalty: float = 0.1,
) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and label transitions that make ``labels`` likely.

    ``features`` holds the ids (below ``size``) of the features present at each item,
    one row per item; the log-odds of an item are the sum of their weights.
    """
    p = [np.zeros(size), np.zeros((2, 2))]
    follows = np.ones(len(labels), bool)
    follows[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    after = np.flatnonzero(follows)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[after - 1].astype(int), labels[after].astype(int)), 1)
    first, second = ([np.zeros_like(v) for v in p] for _ in range(2))
    for step in range(1, steps + 1):
        weights, move = p
        odds = weights[features].sum(axis=1)
        forward, backward = _messages(odds, move, lengths)
        likely = 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))
        change = np.repeat(labels - likely, features.shape[1])
        g_weights = (np.bincount(features.ravel(), change, size) - penalty * weights) / len(labels)
        pair = np.stack([
            i * forward[after - 1] + move[i, j] + j * (odds[after] + backward[after]) for i in (0, 1) for j in (0, 1)])
        pair = np.exp(pair - pair.max(axis=0, initial=-np.inf))
        g_move = (seen - (pair / pair.sum(axis=0)).sum(axis=1).reshape(2, 2) - penalty * move) / len(labels)
        for i, g in enumerate((g_weights, g_move)):
            first[i] += 0.1 * (g - first[i])
            second[i] += 0.01 * (g * g - second[i])
            p[i] = p[i] + rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-9)
    return p[0], p[1]
