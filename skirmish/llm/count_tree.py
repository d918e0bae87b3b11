"""An R-tree over count vectors that finds sets with a large overlap.

The members of a set are hashed into groups; the numbers of members per group are the set's
point. Two sets can't share more members than the sum of the smaller count of each group, and
a set can't share more with anything below a node than the sum of the smaller of its count and
the node's largest count. Pairs that pass this bound are verified on the sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GROUPS = 64
FANOUT = 32
_CHUNK = 1 << 15  # pairs compared at a time
_QUERIES = 64  # sets that go down the tree at a time
_MEMBERS = 1 << 19  # members looked up at a time


def _tiles(points: np.ndarray, order: np.ndarray) -> Iterator[np.ndarray]:
    """Cut the points into neighbouring tiles, each time across the widest coordinate."""
    if len(order) <= FANOUT:
        yield order
        return
    own = points[order]
    widest = np.argmax(own.max(0) - own.min(0))
    half = -(-len(order) // (2 * FANOUT)) * FANOUT
    order = order[np.argpartition(own[:, widest], min(half, len(order) - 1))]
    yield from _tiles(points, order[:half])
    yield from _tiles(points, order[half:])


class CountTree:
    """Sets as sorted arrays of 64-bit hashes, indexed by their count vectors."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        self.points = np.zeros((len(sets), GROUPS), np.int32)
        self.starts = np.append(0, np.cumsum(self.sizes))
        # Members are numbered set by set, because the arrays for all at once would take several times their size.
        known = np.concatenate(sets)
        known.sort()
        known = known[np.append(True, known[1:] != known[:-1])]
        self.members = np.empty(self.starts[-1], np.int32)
        for k, own in enumerate(sets):
            self.points[k] = np.bincount((own >> np.uint64(20)).astype(np.int64) % GROUPS, minlength=GROUPS)
            self.members[self.starts[k]:self.starts[k + 1]] = np.searchsorted(known, own)
        self.n_members = len(known)
        tiles = list(_tiles(self.points, np.arange(len(sets))))
        self.order = np.concatenate(tiles)
        #: From the leaves up: first child, end of children, largest counts, smallest size.
        ends = np.cumsum([len(t) for t in tiles])
        self.levels = [self._nodes(np.append(0, ends[:-1]), ends, self.points[self.order], self.sizes[self.order])]
        while len(self.levels[-1][0]) > 1:
            _, _, most, least = self.levels[-1]
            first = np.arange(0, len(most), FANOUT)
            self.levels.append(self._nodes(first, np.minimum(first + FANOUT, len(most)), most, least))

    @staticmethod
    def _nodes(first: np.ndarray, end: np.ndarray, most: np.ndarray, least: np.ndarray) -> tuple:
        return first, end, np.maximum.reduceat(most, first), np.minimum.reduceat(least, first)

    def _may_link(self, query: np.ndarray, most: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Whether the bound lets each query link with something of these counts and at least this size."""
        out = np.empty(len(query), bool)
        for at in range(0, len(query), _CHUNK):
            part = slice(at, at + _CHUNK)
            size = self.sizes[query[part]]
            other = np.maximum(least[part], -(-size * self.percent // 100))
            bound = np.minimum(self.points[query[part]], most[part]).sum(1)
            out[part] = (100 + self.percent) * bound >= self.percent * (size + other)
        return out

    def _overlap(self, query: int, others: np.ndarray, mark: np.ndarray) -> np.ndarray:
        own = self.members[self.starts[query]:self.starts[query + 1]]
        mark[own] = 1
        shared = []
        step = max(1, _MEMBERS // int(self.sizes[others].max()))
        for first in range(0, len(others), step):
            part = others[first:first + step]
            sizes = self.sizes[part]
            heads = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) + np.repeat(self.starts[part] - heads, sizes)
            shared.append(np.add.reduceat(mark[self.members[at]], heads, dtype=np.int64))
        mark[own] = 0
        return np.concatenate(shared)

    def links(self, among: np.ndarray, apart: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each set with the later sets it links with: ``100 * shared >= percent * union``.

        ``among`` numbers the sets' sides: 0 alone lets all link, else only sides 0 and 1 link. Two
        sets that are both marked in ``apart`` are not compared.
        """
        mark = np.zeros(self.n_members, np.uint8)
        across = among.any()
        for first in range(0, len(self.sizes), _QUERIES):
            query = np.arange(first, min(first + _QUERIES, len(self.sizes)))
            node = np.zeros(len(query), np.int64)
            for begin, end, most, least in reversed(self.levels):
                passed = self._may_link(query, most[node], least[node])
                query, node = query[passed], node[passed]
                spans = end[node] - begin[node]
                query = np.repeat(query, spans)
                node = np.arange(spans.sum()) + np.repeat(begin[node] - np.cumsum(spans) + spans, spans)
            other = self.order[node]
            fits = (other > query) & ~(apart[other] & apart[query])
            if across:
                fits &= among[other] != among[query]
            query, other = query[fits], other[fits]
            fits = self._may_link(query, self.points[other], self.sizes[other])
            query, other = query[fits], other[fits]
            by = np.argsort(query, kind="stable")
            query, other = query[by], other[by]
            for k, part in zip(*self._runs(query, other), strict=True):
                shared = self._overlap(k, part, mark)
                union = self.sizes[k] + self.sizes[part] - shared
                linked = part[100 * shared >= self.percent * union]
                if len(linked):
                    yield k, linked

    @staticmethod
    def _runs(query: np.ndarray, other: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
        heads = np.flatnonzero(np.append(True, query[1:] != query[:-1])) if len(query) else np.zeros(0, np.int64)
        return query[heads].tolist(), np.split(other, heads[1:]) if len(query) else []
