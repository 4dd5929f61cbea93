"""A linear-chain conditional random field over any number of tags, trained and decoded with arrays.

Tag 0 is the background that most tokens have.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _log_sum(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(scores - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class ChainModel:
    """Scores of each feature for each tag, and of each tag after each other one."""

    weights: np.ndarray
    moves: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, tags: np.ndarray, size: int, kinds: int, steps: int = 60, penalty: float = 1e-4) -> ChainModel:
        """Learn from sequences of equal length by gradient steps on their likelihood.

        ``features`` (sequences, tokens, features per token) holds numbers
        below ``size``; number 0 stands for none. ``tags`` has one tag per token.
        """
        n, length, each = features.shape
        model = cls(np.zeros((size, kinds)), np.zeros((kinds, kinds)))
        flat = features.reshape(-1)
        truth = np.eye(kinds)[tags]
        seen_moves = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
        squares = [np.full_like(model.weights, 1e-8), np.full_like(model.moves, 1e-8)]
        for _ in range(steps):
            scores = model.weights[features].sum(axis=2)
            forward, backward = np.empty_like(scores), np.zeros_like(scores)
            forward[:, 0] = scores[:, 0]
            for t in range(1, length):
                forward[:, t] = scores[:, t] + _log_sum(forward[:, t - 1, :, None] + model.moves, 1)
            for t in range(length - 2, -1, -1):
                backward[:, t] = _log_sum(model.moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            total = _log_sum(forward[:, -1], 1)[:, None, None]
            wrong = (np.exp(forward + backward - total) - truth).reshape(-1, kinds)
            slope = np.column_stack([np.bincount(flat, np.repeat(wrong[:, k], each), size) for k in range(kinds)]) / max(1, n)
            slope[0] = 0
            pairs = forward[:, :-1, :, None] + model.moves + (scores[:, 1:] + backward[:, 1:])[:, :, None, :]
            bend = (np.exp(pairs - total[..., None]).sum(axis=(0, 1)) - seen_moves) / max(1, n)
            for values, found, square in zip((model.weights, model.moves), (slope, bend), squares, strict=True):
                found += penalty * values
                square += found**2
                values -= 0.5 * found / np.sqrt(square)
        return model

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tags (Viterbi) of a row of tokens, given each token's score for each tag.

        A token whose background score leads by more than two moves can
        change has tag 0 on every best path, so only the runs between such
        tokens are searched, all at once. The row must begin and end with one.
        """
        moves = self.moves
        gain = (moves[:, 1:, None] + moves[None, 1:, :] - moves[:, :1, None] - moves[None, :1, :]).max()
        open_at = np.flatnonzero(scores[:, 0] - scores[:, 1:].max(axis=1) <= max(gain, 0.0))
        tags = np.zeros(len(scores), np.int8)
        if not len(open_at):
            return tags
        first = np.flatnonzero(np.diff(open_at, prepend=-2) > 1)
        starts, lengths = open_at[first], np.diff(np.append(first, len(open_at)))
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        came_from = np.zeros((len(scores), moves.shape[0]), np.int8)
        best = moves[0] + scores[starts]
        final = np.empty_like(best)
        final[:] = best
        for step in range(1, int(lengths[0])):
            running = int(np.searchsorted(-lengths, -step, side="left"))
            ways = best[:running, :, None] + moves
            came_from[starts[:running] + step] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[starts[:running] + step]
            final[:running] = best
        tag = (final + moves[:, 0]).argmax(axis=1)
        ends = starts + lengths - 1
        for step in range(int(lengths[0])):
            running = int(np.searchsorted(-lengths, -step, side="left"))
            at = ends[:running] - step
            tags[at] = tag[:running]
            tag[:running] = came_from[at, tag[:running]]
        return tags
