"""Hierarchical navigable small-world graphs over the vectors of one shard.

Vectors keep a fixed order; each layer holds the first sixteenth of the one below it.
Searches and insertions run for many vectors at a time as array operations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

NEIGHBOURS = 16
BUILD_BEAM = 48
LAYER_RATIO = 16
# Vectors searched or inserted at a time, and nodes expanded in one step of a search.
AT_ONCE = 512
STEP = 4


def _keep_best(ids: np.ndarray, near: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    if ids.shape[1] > size:
        best = np.argpartition(-near, size - 1, axis=1)[:, :size]
        ids, near = np.take_along_axis(ids, best, 1), np.take_along_axis(near, best, 1)
    return ids, near


def _hide_repeats(ids: np.ndarray, near: np.ndarray) -> None:
    """Mark all but one of equal ids in a row as missing (-1)."""
    order = np.argsort(ids, axis=1, kind="stable")
    ordered = np.take_along_axis(ids, order, 1)
    again = np.zeros(ids.shape, bool)
    np.put_along_axis(again, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
    ids[again] = -1
    near[ids < 0] = -np.inf


@dataclass
class Graph:
    """Unit vectors and, for each layer from the top, the neighbours of its vectors."""

    vectors: np.ndarray
    layers: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        graph = cls(vectors.astype(np.float32))
        sizes = [len(vectors)]
        while sizes[-1] > AT_ONCE:
            sizes.append(-(-sizes[-1] // LAYER_RATIO))
        for size in reversed(sizes):
            links = np.full((size, 2 * NEIGHBOURS), -1, np.int32)
            done = 0
            if graph.layers:  # the layer above is the first part of this one
                done = len(graph.layers[-1])
                links[:done] = graph.layers[-1]
            graph.layers.append(links)
            while done < size:
                stop = min(size, done + min(AT_ONCE, max(done, AT_ONCE // 4)))
                graph._insert(links, done, stop)
                done = stop
        return graph

    def _insert(self, links: np.ndarray, start: int, stop: int) -> None:
        new = np.arange(start, stop, dtype=np.int32)
        rows = self.vectors[start:stop]
        near = rows @ rows.T
        np.fill_diagonal(near, -np.inf)
        ids, near = _keep_best(np.broadcast_to(new, near.shape), near, 2 * NEIGHBOURS)
        ids = np.where(near > -np.inf, ids, -1)
        if start:
            found, close = self.search(rows, BUILD_BEAM, limit=start)
            ids, near = np.hstack((ids, found)), np.hstack((near, close))
        chosen = self._diverse(ids, near, NEIGHBOURS)
        links[start:stop, :NEIGHBOURS] = chosen
        # Point back, then thin out lists that hold too many.
        source = np.repeat(new, NEIGHBOURS)[chosen.reshape(-1) >= 0]
        target = chosen.reshape(-1)[chosen.reshape(-1) >= 0]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        touched, first, counts = np.unique(target, return_index=True, return_counts=True)
        width = int(counts.max(initial=0))
        for low in range(0, len(touched), AT_ONCE):
            part = slice(low, low + AT_ONCE)
            at = first[part, None] + np.arange(width)
            back = np.where(np.arange(width) < counts[part, None], source[np.minimum(at, len(source) - 1)], -1)
            ids = np.hstack((links[touched[part]], back))
            near = np.einsum("nkd,nd->nk", self.vectors[ids], self.vectors[touched[part]])
            _hide_repeats(ids, near)
            ids, near = _keep_best(ids, near, 3 * NEIGHBOURS)
            links[touched[part]] = self._diverse(ids, near, 2 * NEIGHBOURS)

    def _diverse(self, ids: np.ndarray, near: np.ndarray, size: int) -> np.ndarray:
        """Nearest ids first, those closer to an earlier choice only if room is left."""
        ids, near = _keep_best(ids, near, 3 * NEIGHBOURS)
        order = np.argsort(-near, axis=1, kind="stable")
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        rows = self.vectors[ids]
        between = rows @ rows.transpose(0, 2, 1)
        kept = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            shaded = (kept[:, :k] & (between[:, k, :k] > near[:, k, None])).any(axis=1)
            kept[:, k] = (ids[:, k] >= 0) & ~shaded
        rank = np.argsort(np.where(ids < 0, 2, ~kept), axis=1, kind="stable")[:, :size]
        out = np.full((len(ids), size), -1, np.int32)
        out[:, :rank.shape[1]] = np.take_along_axis(ids, rank, 1)
        return out

    def search(self, queries: np.ndarray, beam: int, limit: int | None = None
               ) -> tuple[np.ndarray, np.ndarray]:
        """Ids (-1 where missing) and cosines of about the ``beam`` nearest vectors.

        ``limit``: only that many vectors of the lowest layer are in place yet.
        """
        limit = limit or len(self.vectors)
        found = [self._search_some(queries[i:i + AT_ONCE].astype(np.float32), beam, limit)
                 for i in range(0, len(queries), AT_ONCE)]
        return np.vstack([f for f, _ in found]), np.vstack([n for _, n in found])

    def _search_some(self, queries: np.ndarray, beam: int, limit: int):
        ids = np.zeros((len(queries), 1), np.int32)
        near = queries @ self.vectors[0][:, None]
        for links in self.layers:
            last = links is self.layers[-1]
            ids, near = self._walk(links, queries, ids, near, beam if last else STEP,
                                   min(limit, len(links)) if last else len(links))
        return ids, near

    def _walk(self, links, queries, ids, near, beam, limit):
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), limit + 1), bool)
        seen[:, limit] = True  # stands for missing neighbours
        seen[rows, ids] = True
        open_ = np.ones(ids.shape, bool)
        active = np.arange(len(queries))
        ids = np.pad(ids, ((0, 0), (0, max(0, beam - ids.shape[1]))), constant_values=-1)
        near = np.pad(near, ((0, 0), (0, ids.shape[1] - near.shape[1])), constant_values=-np.inf)
        open_ = np.pad(open_, ((0, 0), (0, ids.shape[1] - open_.shape[1])))
        while len(active):
            waiting = np.where(open_[active], near[active], -np.inf)
            step = min(STEP, waiting.shape[1])
            best = np.argpartition(-waiting, step - 1, axis=1)[:, :step]
            real = np.take_along_axis(waiting, best, 1) > -np.inf
            going = real.any(axis=1)
            active, best, real = active[going], best[going], real[going]
            if not len(active):
                break
            open_[active[:, None], best] = False
            more = links[np.where(real, ids[active[:, None], best], 0)]
            more = np.where(real[:, :, None], more, -1).reshape(len(active), -1)
            more = np.where((more < 0) | (more >= limit), limit, more)
            more = np.where(seen[active[:, None], more], -1, more)
            close = np.einsum("nkd,nd->nk", self.vectors[more], queries[active])
            _hide_repeats(more, close)
            seen[active[:, None], np.where(more < 0, limit, more)] = True
            all_near = np.hstack((near[active], close))
            top = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[active, :beam] = np.take_along_axis(all_near, top, 1)
            ids[active, :beam] = np.take_along_axis(np.hstack((ids[active], more)), top, 1)
            fresh = np.hstack((open_[active], more >= 0))
            open_[active, :beam] = np.take_along_axis(fresh, top, 1)
        return ids[:, :beam], near[:, :beam]
