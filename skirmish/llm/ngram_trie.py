"""A compact trie of word sequences with quantised weights.

Each level is flat: the words of its nodes, sorted below each parent, one byte for the weight of each
node, and a growing sequence of pointers to where the children of each node begin. The pointers are in
Elias-Fano form: low bits in a plain array, the rest as a bit vector with a one for each pointer.
A sequence is looked up word by word, each only among the children of the node before it. All arrays
can be written to files and mapped into memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import numpy as np

WEIGHTS = 256  # different weights that a level tells apart
LOW_BITS = 8
BLOCK = 8  # bytes of the bit vector between two entries of the rank table
_ONES = np.argsort(1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int8), axis=1, kind="stable")  # places of the ones in each byte


@dataclass
class MonotoneSequence:
    """Numbers that never fall, in Elias-Fano form."""

    low: np.ndarray
    high: np.ndarray  # packed bits, in rows of BLOCK bytes
    ranks: np.ndarray  # ones before each row

    @classmethod
    def build(cls, values: np.ndarray) -> MonotoneSequence:
        ones = (values >> LOW_BITS) + np.arange(len(values))
        bits = np.zeros((int(ones[-1]) // (8 * BLOCK) + 1 if len(values) else 0, 8 * BLOCK), bool)
        bits.reshape(-1)[ones] = True
        return cls((values & ((1 << LOW_BITS) - 1)).astype(np.uint8), np.packbits(bits, axis=1),
                   np.append(0, np.cumsum(bits.sum(axis=1)))[:-1].astype(np.uint32))

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers at some places; of the bit vector, only the rows that hold them are read."""
        out = np.empty(len(places), np.int64)
        for k in range(0, len(places), 1 << 15):
            place = places[k:k + (1 << 15)]
            row = np.searchsorted(self.ranks, place, "right") - 1
            high, left = self.high[row], place - self.ranks[row]  # ones to pass within the row
            seen = np.cumsum(np.bitwise_count(high), axis=1, dtype=np.uint8)
            byte = (seen <= left[:, None]).sum(axis=1)
            here = np.arange(len(row))
            left -= np.where(byte > 0, seen[here, byte - 1], 0)
            one = byte * 8 + _ONES[high[here, byte], left]
            out[k:k + len(place)] = ((row * (8 * BLOCK) + one - place) << LOW_BITS) + self.low[place]
        return out


@dataclass
class Level:
    words: np.ndarray
    codes: np.ndarray  # for each node, the number of its weight
    scale: np.ndarray  # weights by number
    children: MonotoneSequence  # where the children of each node begin in the next level, and the end


@dataclass
class NgramTrie:
    levels: list[Level]

    @classmethod
    def build(cls, path: list[np.ndarray], weights: list[np.ndarray], limits: list[tuple[float, float]] | None = None) -> NgramTrie:
        """From sorted sequences, a column for each of their words, and the weight of each beginning; NaN leaves it out.

        Weights are rounded to a scale between the least and the greatest of their level, or between its ``limits``.
        """
        levels: list[Level] = []
        new = np.zeros(len(path[0]), bool)
        new[:1] = True
        nodes, parent = [], np.zeros(len(new), np.int64)
        for word, weight in zip(path, weights, strict=True):
            new[1:] |= word[1:] != word[:-1]
            node = np.flatnonzero(new & ~np.isnan(weight))
            nodes.append((word[node], weight[node], parent[node]))
            parent = np.searchsorted(node, np.arange(len(new)), "right") - 1
        for depth, (word, weight, _) in enumerate(nodes):
            low, high = limits[depth] if limits else (weight.min(initial=0), weight.max(initial=0))
            scale = np.linspace(low, high, WEIGHTS)
            below = nodes[depth + 1][2] if depth + 1 < len(nodes) else np.zeros(0, np.int64)
            levels.append(Level(word, np.searchsorted((scale[1:] + scale[:-1]) / 2, weight).astype(np.uint8), scale,
                                MonotoneSequence.build(np.searchsorted(below, np.arange(len(word) + 1)))))
        return cls(levels)

    def look_up(self, path: list[np.ndarray]) -> list[np.ndarray]:
        """The weight of each beginning of the sequences; NaN for those that the trie doesn't have."""
        out = []
        alive = np.arange(len(path[0]))
        begin, end = np.zeros(len(alive), np.int64), np.full(len(alive), len(self.levels[0].words))
        for level, word in zip(self.levels, path, strict=True):
            mine = word[alive]
            new = np.ones(len(mine), bool)  # neighbours often share a node and are looked up once
            new[1:] = (mine[1:] != mine[:-1]) | (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])
            heads = np.flatnonzero(new)
            times = np.diff(np.append(heads, len(mine)))
            node = _find(level.words, mine[heads], begin[heads], end[heads])
            alive, node, times = alive[np.repeat(node >= 0, times)], node[node >= 0], times[node >= 0]
            found = np.full(len(word), np.nan)
            found[alive] = np.repeat(level.scale[level.codes[node]], times)
            out.append(found)
            begin, end = (np.repeat(level.children.at(node + k), times) for k in (0, 1))
        return out

    def save(self, folder: str | Path) -> None:
        for depth, level in enumerate(self.levels):
            for name, values in {**vars(level), **vars(level.children)}.items():
                if name != "children":
                    np.save(Path(folder, f"{depth}-{name}.npy"), values)

    @classmethod
    def open(cls, folder: str | Path) -> NgramTrie:
        """Map a saved trie into memory."""
        def read(depth: int, *names: str) -> list[np.ndarray]:
            return [np.load(Path(folder, f"{depth}-{name}.npy"), mmap_mode="r") for name in names]

        return cls([Level(*read(depth, "words", "codes", "scale"), MonotoneSequence(*read(depth, "low", "high", "ranks")))
                    for depth in range(len(list(Path(folder).glob("*-words.npy"))))])


def _find(words: np.ndarray, wanted: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Where each wanted word stands in its own sorted stretch of ``words``, or -1."""
    low, high = begin.copy(), end.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        less = words[middle] < wanted[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
        open_ = open_[low[open_] < high[open_]]
    found = low < end
    found[found] = words[low[found]] == wanted[found]
    return np.where(found, low, -1)
