"""A directed proximity graph with robust pruning, and beam search on it.

Every vector keeps a few diverse neighbours: a greedy search for the vector
proposes candidates, and a candidate is dropped when a kept neighbour is
closer to it than the vector itself by the factor ``alpha``. Vectors are
compared by distance after one component is added that makes all lengths
equal; the nearest in that space have the largest inner product with a
query. Searches advance for many vectors at a time.
"""

from __future__ import annotations

import numpy as np

DEGREE = 32
BUILD_BEAM = 48
SEARCH_BEAM = 256
LANDMARKS = 2_000
STARTS = 32
EXPAND = 4
ALPHA = 1.2
TOGETHER = 512


class ProximityGraph:
    """The graph over ``vectors`` (float32 rows, distinct, finite)."""

    def __init__(self, vectors: np.ndarray, neighbours: np.ndarray, entry: int):
        self.vectors, self.neighbours, self.entry = vectors, neighbours, entry
        lengths = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
        level = np.sqrt(np.maximum(lengths.max(initial=0.0) - lengths, 0)).astype(np.float32)
        self.points = np.hstack([vectors, level[:, None]])
        self.squares = np.einsum("ij,ij->i", self.points, self.points)

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM, alpha: float = ALPHA) -> ProximityGraph:
        """Start from random edges and refine every vector's twice, the second time with relaxed pruning."""
        n = len(vectors)
        random = np.random.default_rng(0)
        degree = min(degree, max(1, n - 1))
        edges = random.integers(0, max(1, n), (n, degree))
        graph = cls(vectors, np.where(edges == np.arange(n)[:, None], (edges + 1) % max(1, n), edges), 0)
        if n <= 1:
            return graph
        graph.entry = int(graph._distances(graph.points.mean(axis=0)[None], np.arange(n)[None])[0].argmin())
        for relaxed in (1.0, alpha):
            order = random.permutation(n)
            for i in range(0, n, TOGETHER):
                graph._refine(order[i : i + TOGETHER], beam, relaxed)
        return graph

    def _distances(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Squared distances of each point to its row of ids; infinite for id -1."""
        products = np.einsum("bd,bcd->bc", points, self.points[ids])
        found = self.squares[ids] - 2 * products + np.einsum("bd,bd->b", points, points)[:, None]
        return np.where(ids < 0, np.inf, found)

    def _walk(self, points: np.ndarray, beam: int, starts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Greedy search: the ``beam`` nearest vectors met on the way to each point, nearest first.

        It sets out from the entry or from each point's own ``starts``.
        """
        rows = np.arange(len(points))[:, None]
        ids = np.full((len(points), beam), -1)
        if starts is None:
            ids[:, 0] = self.entry
        else:
            ids[:, : starts.shape[1]] = starts
        near = self._distances(points, ids)
        seen = ids < 0
        while True:
            turn = np.argsort(np.where(seen, np.inf, near), axis=1, kind="stable")[:, :EXPAND]
            fresh = ~seen[rows, turn]
            if not fresh.any():
                return ids, near
            seen[rows, turn] = True
            found = np.where(fresh[:, :, None], self.neighbours[ids[rows, turn]], -1).reshape(len(points), -1)
            found = np.sort(found, axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found[(found[:, :, None] == ids[:, None, :]).any(axis=2)] = -1
            everything = np.hstack([near, self._distances(points, found)])
            best = np.argsort(everything, axis=1, kind="stable")[:, :beam]
            near = everything[rows, best]
            ids = np.where(np.isinf(near), -1, np.hstack([ids, found])[rows, best])
            seen = np.hstack([seen, found < 0])[rows, best] | (ids < 0)

    def _refine(self, nodes: np.ndarray, beam: int, alpha: float) -> None:
        """Choose new neighbours for ``nodes`` and offer each node to the neighbours it chose."""
        met, _ = self._walk(self.points[nodes], beam)
        self.neighbours[nodes] = self._prune(nodes, np.hstack([met, self.neighbours[nodes]]), alpha)
        chosen = self.neighbours[nodes]
        to, back = chosen.ravel(), np.repeat(nodes, chosen.shape[1])
        to, back = to[to >= 0], back[to >= 0]
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        targets, first = np.unique(to, return_index=True)
        place = np.arange(len(to)) - np.repeat(first, np.diff([*first, len(to)]))
        width = self.neighbours.shape[1]
        for begin in range(0, int(place.max(initial=-1)) + 1, width):
            some = (place >= begin) & (place < begin + width)
            offered = np.full((len(targets), width), -1)
            offered[np.searchsorted(targets, to[some]), place[some] - begin] = back[some]
            for i in range(0, len(targets), TOGETHER):
                part = targets[i : i + TOGETHER]
                self.neighbours[part] = self._prune(part, np.hstack([self.neighbours[part], offered[i : i + TOGETHER]]), alpha)

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray, alpha: float) -> np.ndarray:
        """Keep, nearest first, each candidate that no kept one is much closer to."""
        candidates = np.sort(np.where(candidates == nodes[:, None], -1, candidates), axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
        near = self._distances(self.points[nodes], candidates)
        order = np.argsort(near, axis=1, kind="stable")
        rows = np.arange(len(nodes))
        candidates, near = candidates[rows[:, None], order], near[rows[:, None], order]
        points = self.points[candidates]
        squares = self.squares[candidates]
        alive = candidates >= 0
        kept = np.full((len(nodes), self.neighbours.shape[1]), -1)
        for slot in range(kept.shape[1]):
            some = alive.any(axis=1)
            if not some.any():
                break
            pick = alive.argmax(axis=1)
            kept[some, slot] = candidates[rows[some], pick[some]]
            between = squares + squares[rows, pick][:, None] - 2 * np.einsum("bcd,bd->bc", points, points[rows, pick])
            alive &= alpha * alpha * between > near
            alive[rows, pick] = False
        return kept

    def search(self, queries: np.ndarray, count: int, beam: int = SEARCH_BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Positions and inner products of the ``count`` best vectors found per query; position -1 fills up.

        Each query sets out from the best of some thousand landmarks, as
        queries may lie far from all vectors and from the entry.
        """
        found, scores = [], []
        landmarks = np.arange(0, len(self.vectors), max(1, len(self.vectors) // LANDMARKS))
        for i in range(0, len(queries), TOGETHER):
            some = queries[i : i + TOGETHER]
            near = np.argpartition(-(some @ self.vectors[landmarks].T), min(STARTS, len(landmarks)) - 1, axis=1)[:, :STARTS]
            ids, _ = self._walk(np.hstack([some, np.zeros((len(some), 1), np.float32)]), max(beam, count, STARTS), landmarks[near])
            products = np.einsum("bd,bcd->bc", some.astype(np.float64), self.vectors[ids].astype(np.float64))
            products[ids < 0] = -np.inf
            best = np.argsort(-products, axis=1, kind="stable")[:, :count]
            found.append(np.take_along_axis(ids, best, 1))
            scores.append(np.take_along_axis(products, best, 1))
        return np.concatenate(found), np.concatenate(scores)
