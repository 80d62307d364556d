"""Directed neighbour graph over a shard of vectors, built and searched with numpy."""

from __future__ import annotations

import numpy as np


class VectorGraph:
    """Greedy search over edges chosen by robust pruning.

    A vector's edges lead to near vectors in different directions: a candidate
    is dropped when an edge already taken is closer to it, by the factor
    ``slack``, than the vector itself. The dropped detours leave room for long
    edges, which keep the graph easy to cross.
    """

    def __init__(self, vectors: np.ndarray, edges: np.ndarray, entry: int) -> None:
        self.vectors, self.edges, self.entry = vectors, edges, entry

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = 32, beam: int = 64, slack: float = 1.2,
              block: int = 256) -> VectorGraph:
        """Graph over the rows of ``vectors``; rows are linked in blocks of ``block``."""
        count = len(vectors)
        random = np.random.default_rng(0)
        edges = random.integers(0, count, (count, degree)).astype(np.int32)
        middle = vectors.mean(0)
        graph = cls(vectors, edges, int(((vectors - middle) ** 2).sum(1).argmin()))
        for factor in (1.0, slack):
            order = random.permutation(count)
            for start in range(0, count, block):
                rows = order[start:start + block]
                found, _ = graph.search(vectors[rows], beam)
                graph._link(rows, np.concatenate([found, graph.edges[rows]], axis=1), factor)
                graph._link_back(rows, factor)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Nearest rows found for each query, nearest first, with squared distances.

        Each step expands the nearest row of the beam that has not been
        expanded yet, for all queries at once. Missing places hold row -1.
        """
        count = len(queries)
        line = np.arange(count)[:, None]
        rows = np.full((count, beam), -1, np.int32)
        apart = np.full((count, beam), np.inf, self.vectors.dtype)
        rows[:, 0] = self.entry
        apart[:, 0] = ((queries - self.vectors[self.entry]) ** 2).sum(1)
        done = rows < 0
        seen = np.zeros((count, len(self.vectors)), bool)
        seen[:, self.entry] = True
        while not done.all():
            active = np.flatnonzero(~done.all(1))
            place = np.argmin(done[active], axis=1)
            done[active, place] = True
            near = self.edges[rows[active, place]]
            near = np.sort(near, axis=1)
            fresh = ~seen[active[:, None], near]
            fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
            seen[active[:, None], near] = True
            gaps = self.vectors[near] - queries[active][:, None, :]
            far = np.where(fresh, np.einsum("ijk,ijk->ij", gaps, gaps), np.inf)
            all_rows = np.concatenate([rows[active], np.where(fresh, near, -1)], axis=1)
            all_apart = np.concatenate([apart[active], far], axis=1)
            all_done = np.concatenate([done[active], ~fresh], axis=1)
            best = np.argsort(all_apart, axis=1, kind="stable")[:, :beam]
            pick = line[:len(active)]
            rows[active], apart[active] = all_rows[pick, best], all_apart[pick, best]
            done[active] = all_done[pick, best]
        return rows, apart

    def _link(self, rows: np.ndarray, candidates: np.ndarray, factor: float) -> None:
        """Give each row its robustly pruned edges among its candidates (-1: none)."""
        degree = self.edges.shape[1]
        candidates = np.sort(candidates, axis=1)
        usable = (candidates >= 0) & (candidates != rows[:, None])
        usable[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
        spots = self.vectors[candidates]
        gaps = spots - self.vectors[rows][:, None, :]
        apart = np.where(usable, np.einsum("ijk,ijk->ij", gaps, gaps), np.inf)
        line = np.arange(len(rows))
        chosen = np.repeat(rows[:, None], degree, axis=1).astype(np.int32)
        left = apart.copy()
        for place in range(degree):
            nearest = left.argmin(1)
            open_ = np.isfinite(left[line, nearest])
            if not open_.any():
                break
            chosen[open_, place] = candidates[line, nearest][open_]
            gaps = spots - spots[line, nearest][:, None, :]
            detour = factor ** 2 * np.einsum("ijk,ijk->ij", gaps, gaps) <= apart
            left[detour & open_[:, None]] = np.inf
            left[line, nearest] = np.inf
        self.edges[rows] = chosen

    def _link_back(self, rows: np.ndarray, factor: float) -> None:
        """Offer each new edge to its target as an edge back, and prune the targets again."""
        source = np.repeat(rows, self.edges.shape[1])
        target = self.edges[rows].ravel()
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, sizes = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, sizes)
        line = np.repeat(np.arange(len(nodes)), sizes)
        offered = np.full((len(nodes), sizes.max()), -1, np.int32)
        offered[line, place] = source
        for start in range(0, len(nodes), 512):
            part = slice(start, start + 512)
            self._link(nodes[part], np.concatenate([self.edges[nodes[part]], offered[part]], axis=1), factor)
