"""A semi-Markov conditional random field over short word sequences.

A labelling splits a sequence into segments, each with a type. Type 0 covers
single words; the other types cover up to ``longest`` words. A segment's
score is a sum of weights of features of the whole segment, plus a weight for
the type before it. All sequences of a batch go through the dynamic programs
together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NEVER = -1e9


@dataclass
class SemiMarkovField:
    """``weights`` by feature and type, ``moves`` by type and next type."""

    weights: np.ndarray
    moves: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores of all segments by sequence, first word, length and type.

        ``features`` lists the features of each segment; 0 stands for none,
        and a first feature of -1 for a segment that can't be.
        """
        out, known = np.zeros((*features.shape[:3], self.weights.shape[1])), features[..., 0] > 0
        out[known] = self.weights[features[known]].sum(axis=1)
        out[features[..., 0] < 0] = _NEVER
        out[:, :, 1:, 0] = _NEVER
        return out


def _log_sum(values: np.ndarray | list[np.ndarray], axis: int) -> np.ndarray:
    values = np.asarray(values)
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def _forward(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Log-sums over all labellings of the words before each place, by the last type."""
    count, words, longest, types = scores.shape
    ends, moved = np.full((2, count, words + 1, types), _NEVER)
    ends[:, 0, 0] = 0
    for place in range(1, words + 1):
        moved[:, place - 1] = _log_sum(ends[:, place - 1, :, None] + moves, axis=1)
        options = [moved[:, place - k] + scores[:, place - k, k - 1] for k in range(1, min(longest, place) + 1)]
        ends[:, place] = _log_sum(options, axis=0)
    return ends


def _backward(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Log-sums over all labellings of the words from each place on, by the type before it."""
    count, words, longest, types = scores.shape
    starts = np.full((count, words + 1, types), _NEVER)
    starts[:, words] = 0
    for place in range(words - 1, -1, -1):
        options = [scores[:, place, k - 1] + starts[:, place + k] for k in range(1, min(longest, words - place) + 1)]
        starts[:, place] = _log_sum(moves + _log_sum(options, axis=0)[:, None, :], axis=2)
    return starts


def train(features: np.ndarray, gold: np.ndarray, n_features: int, steps: int = 60, decay: float = 1e-3) -> SemiMarkovField:
    """Fit to sequences whose true segments ``gold`` marks (by sequence, first word, length and type)."""
    types = gold.shape[3]
    field = SemiMarkovField(np.zeros((n_features, types)), np.zeros((types, types)))
    known = features[..., 0] > 0
    flat = features[known]
    moments = [[np.zeros_like(part), np.zeros_like(part)] for part in (field.weights, field.moves)]
    for step in range(1, steps + 1):
        scores = field.scores(features)
        ends, starts = _forward(scores, field.moves), _backward(scores, field.moves)
        total = _log_sum(ends[:, -1], axis=1)
        expected, moved = np.zeros_like(scores), np.zeros_like(field.moves)
        for k in range(1, scores.shape[2] + 1):
            last = scores.shape[1] - k + 1
            arrive = scores[:, :last, k - 1] + starts[:, k:]
            pairs = np.exp(ends[:, :last, :, None] + field.moves + arrive[:, :, None, :] - total[:, None, None, None])
            expected[:, :last, k - 1] = pairs.sum(axis=2)
            moved += pairs.sum(axis=(0, 1))
        surplus = (expected - gold)[known]
        gradient = np.stack([np.bincount(flat.ravel(), weights=np.repeat(surplus[:, t], flat.shape[1]), minlength=n_features) for t in range(types)], axis=1)
        gradient[0] = 0
        for part, slope, (mean, square) in zip((field.weights, field.moves), (gradient, moved - _gold_moves(gold)), moments):
            slope = slope / len(features) + 2 * decay * part
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            part -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return field


def _gold_moves(gold: np.ndarray) -> np.ndarray:
    moves = np.zeros((gold.shape[3], gold.shape[3]))
    before = np.zeros((len(gold), gold.shape[1] + 1), dtype=np.int64)
    rows, first, length, kind = np.nonzero(gold)
    before[rows, first + length + 1] = kind
    np.add.at(moves, (before[rows, first], kind), 1)
    return moves


def decode(field: SemiMarkovField, features: np.ndarray) -> list[tuple[int, int, int, int]]:
    """The best labelling's segments of types above 0, as (sequence, first word, words, type)."""
    scores = field.scores(features)
    count, words, longest, types = scores.shape
    best = np.full((count, words + 1, types), _NEVER)
    best[:, 0, 0] = 0
    # The best way to arrive at each place with each next type, and the type before it.
    arrived, before = np.full((count, words + 1, types), _NEVER), np.zeros((count, words + 1, types), dtype=np.int8)
    lengths = np.ones((count, words + 1, types), dtype=np.int8)
    for place in range(1, words + 1):
        came = best[:, place - 1, :, None] + field.moves
        arrived[:, place - 1], before[:, place - 1] = came.max(axis=1), came.argmax(axis=1)
        options = np.stack([arrived[:, place - k] + scores[:, place - k, k - 1] for k in range(1, min(longest, place) + 1)])
        best[:, place], lengths[:, place] = options.max(axis=0), options.argmax(axis=0) + 1
    found = []
    for row in range(count):
        place, kind = words, int(best[row, words].argmax())
        while place > 0:
            length = int(lengths[row, place, kind])
            if kind:
                found.append((row, place - length, length, kind))
            place, kind = place - length, int(before[row, place - length, kind])
    return found
