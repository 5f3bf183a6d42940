"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once.

Vectors are added in random order.  Every layer holds the first ``1/FAN`` of the layer
below, so upper layers are random samples that lead a search close to its target;
within a layer each vector keeps links to near but mutually distant neighbours.
Queries advance in step with one another, so each move is a few array operations.
"""

from __future__ import annotations

import numpy as np

FAN = 16      # vectors of a layer per vector of the layer above
LINKS = 24    # links per vector
_BATCH = 512


class SmallWorld:
    """Graph over the rows of ``vectors`` (unit length, float32)."""

    def __init__(self, vectors: np.ndarray, beam: int = 48, seed: int = 3):
        self.order = np.random.default_rng(seed).permutation(len(vectors))
        self.vectors = np.ascontiguousarray(vectors[self.order], np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > 4 * FAN:
            sizes.append(sizes[-1] // FAN)
        self.layers = []  # the top layer first
        for size in reversed(sizes):
            self.layers.append(np.full((size, LINKS), -1, np.int32))
            self._fill(beam)

    def _fill(self, beam: int) -> None:
        """Add the last layer's vectors in batches that at most double it."""
        links, done = self.layers[-1], 0
        while done < len(links):
            end = min(len(links), max(LINKS, min(2 * done, done + _BATCH)))
            new = np.arange(done, end)
            near = np.broadcast_to(new, (len(new), len(new)))  # the batch itself, and what the graph finds
            if done:
                near = np.concatenate([near, self.search(self.vectors[new], beam, done)[0]], axis=1)
            same = near == new[:, None]
            likeness = np.einsum("qkd,qd->qk", self.vectors[near], self.vectors[new])
            likeness[same | (near < 0)] = -np.inf
            links[new] = self._spread(near, likeness, LINKS // 2)
            self._link_back(links, new)
            done = end

    def _spread(self, near: np.ndarray, likeness: np.ndarray, many: int) -> np.ndarray:
        """Up to ``many`` neighbours of each row, nearest first, skipping those closer to one already chosen."""
        rank = np.argsort(-likeness, axis=1, kind="stable")[:, :3 * many]
        near, likeness = np.take_along_axis(near, rank, 1), np.take_along_axis(likeness, rank, 1)
        among = self.vectors[near]
        among = among @ among.transpose(0, 2, 1)
        chosen, crowded = np.zeros(near.shape, bool), np.zeros(near.shape, bool)
        for i in range(near.shape[1]):
            chosen[:, i] = ~crowded[:, i] & np.isfinite(likeness[:, i])
            crowded |= chosen[:, i, None] & (among[:, i] > likeness)
        # places that stay free go to the nearest of the skipped
        order = np.argsort(np.where(chosen, 0, 1) + 2 * ~np.isfinite(likeness), axis=1, kind="stable")[:, :many]
        picked = np.take_along_axis(np.where(np.isfinite(likeness), near, -1), order, 1)
        return np.pad(picked, ((0, 0), (0, LINKS - picked.shape[1])), constant_values=-1)

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        """Give the chosen neighbours a link to the new vectors; full ones keep their best spread."""
        source, target = np.repeat(new, LINKS), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        extra = np.full((len(nodes), min(int(counts.max(initial=1)), 4 * LINKS)), -1, np.int32)
        place = np.arange(len(target)) - np.repeat(first, counts)
        fits = place < extra.shape[1]
        extra[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = source[fits]
        for a in range(0, len(nodes), _BATCH):
            some = nodes[a:a + _BATCH]
            near = np.sort(np.concatenate([links[some], extra[a:a + _BATCH]], axis=1), axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            likeness = np.einsum("qkd,qd->qk", self.vectors[near], self.vectors[some])
            likeness[near < 0] = -np.inf
            links[some] = self._spread(near, likeness, LINKS)

    def search(self, queries: np.ndarray, beam: int, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rows (in graph order) and cosines of about the ``beam`` nearest vectors of each query; -1 fills up.

        ``size``: how many vectors of the last layer are linked so far.
        """
        near = np.zeros((len(queries), 1), np.int64)
        for depth, links in enumerate(self.layers):
            last = depth == len(self.layers) - 1
            if last or len(links):
                near, likeness = self._walk(links, queries, near, beam if last else 4)
        return near, likeness

    def _walk(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int):
        count = len(queries)
        rows = np.arange(count)
        seen = np.zeros((count, len(links) + 1), bool)
        seen[:, -1] = True  # where links of -1 point
        near = np.full((count, beam), -1, np.int64)
        likeness = np.full((count, beam), -np.inf, np.float32)
        near[:, :min(beam, start.shape[1])] = start[:, :beam]
        known = near >= 0
        likeness[known] = np.einsum("qkd,qd->qk", self.vectors[near], queries)[known]
        seen[rows[:, None], near] = True
        open_ = known.copy()
        while True:
            value = np.where(open_, likeness, -np.inf)
            step = min(4, beam)
            best = np.argpartition(-value, step - 1, axis=1)[:, :step]
            live = np.isfinite(np.take_along_axis(value, best, 1))
            active = np.flatnonzero(live.any(axis=1))
            if not len(active):
                return near, likeness
            best, live = best[active], live[active]
            open_[active[:, None], best] &= ~live
            found = np.where(live[:, :, None], links[near[active[:, None], best]], -1).reshape(len(active), -1)
            found = np.sort(found, axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            fresh = ~seen[active[:, None], found]
            seen[active[:, None], found] = True
            score = np.full(found.shape, -np.inf, np.float32)
            q, k = np.nonzero(fresh)
            score[q, k] = np.einsum("nd,nd->n", self.vectors[found[q, k]], queries[active[q]])
            every = np.concatenate([likeness[active], score], axis=1)
            keep = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
            near[active] = np.take_along_axis(np.concatenate([near[active], found], axis=1), keep, 1)
            likeness[active] = np.take_along_axis(every, keep, 1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], fresh], axis=1), keep, 1)

    def within(self, queries: np.ndarray, least: float, beam: int) -> list[np.ndarray]:
        """Rows of ``vectors`` with a cosine of at least ``least``, for each query.

        The beam search finds the neighbourhood; from there links are followed through
        all vectors within the limit, so that a crowded neighbourhood isn't cut at the
        width of the beam.
        """
        out, links = [], self.layers[-1]
        for a in range(0, len(queries), _BATCH):
            some = queries[a:a + _BATCH]
            near, likeness = self.search(some, beam)
            for query, rows, cosines in zip(some, near, likeness, strict=True):
                inside = rows[cosines >= least]
                if len(inside) > 1:
                    seen = np.zeros(len(links) + 1, bool)
                    seen[rows] = seen[-1] = True
                    edge, parts = inside, [inside]
                    while len(edge):
                        edge = np.unique(links[edge])
                        edge = edge[~seen[edge]]
                        seen[edge] = True
                        edge = edge[self.vectors[edge] @ query >= least]
                        parts.append(edge)
                    inside = np.concatenate(parts)
                out.append(self.order[inside])
        return out

