"""How far two places of a sequence agree, answered for millions of pairs at once.

Of all suffixes, only those that start at the residues of a difference cover are sorted. Any two places reach such
suffixes after the same few steps, so a question is answered by comparing these few values, then looking up what the
sorted suffixes have in common (the least common prefix between their ranks), then comparing the few values after that.
"""

from __future__ import annotations

import numpy as np

from skirmish.llm.words import mix

PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)  # residues whose differences are all the residues of PERIOD
END = -1
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _steps() -> np.ndarray:
    """For two residues, how many steps lead both into the cover."""
    covered = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    out = np.zeros((PERIOD, PERIOD), np.int64)
    for a in range(PERIOD):
        for b in range(PERIOD):
            out[a, b] = next(k for k in range(PERIOD) if covered[a + k] and covered[b + k])
    return out


STEPS = _steps()


class CommonPrefixes:
    """Common prefixes of the suffixes of ``values``, whole numbers other than ``END``."""

    def __init__(self, values: np.ndarray):
        self.values = np.append(values, np.full(2 * PERIOD, END))
        places = [np.arange(c, len(values) + 1, PERIOD) for c in COVER]
        sizes = np.array([len(p) for p in places])
        stops = np.cumsum(sizes)
        self.first = np.zeros(PERIOD, np.int64)  # where the suffixes of a residue begin in the sample
        self.first[list(COVER)] = stops - sizes
        at, stop = np.concatenate(places), np.repeat(stops, sizes)
        blocks = np.zeros(len(at), np.uint64)
        spread = mix(self.values.view(np.uint64))
        for k in range(PERIOD):
            blocks = blocks * _BASE + spread[at + k]
        self.rank, lengths = _sort_suffixes(blocks, stop)
        self.least = [lengths]  # least[k][i]: the least of 2**k common prefixes from i on
        while (half := 1 << (len(self.least) - 1)) * 2 <= len(lengths):
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))
        self.begin = np.cumsum([0, *map(len, self.least)])
        self.least = np.concatenate(self.least)

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal values from ``a`` and ``b`` on, ``most`` at most."""
        equal = np.zeros(len(a), np.int64)
        left = np.flatnonzero(most > 0)
        while len(left):
            left = left[self.values[a[left] + equal[left]] == self.values[b[left] + equal[left]]]
            equal[left] += 1
            left = left[equal[left] < most[left]]
        return equal

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length that the suffixes from ``a`` and ``b`` on have in common; no place may be asked with itself."""
        steps = STEPS[a % PERIOD, b % PERIOD]
        length = self._compare(a, b, steps)
        on = np.flatnonzero(length == steps)
        a, b = a[on] + steps[on], b[on] + steps[on]
        ranks = self.rank[self.first[a % PERIOD] + a // PERIOD], self.rank[self.first[b % PERIOD] + b // PERIOD]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(float))[1] - 1
        blocks = np.minimum(self.least[self.begin[level] + low], self.least[self.begin[level] + high - (1 << level)])
        same = blocks * PERIOD
        length[on] += same + self._compare(a + same, b + same, np.full(len(on), PERIOD))
        return length


def _sort_suffixes(blocks: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the suffixes of some sequences that end at ``stop``, and the common prefixes of neighbours in rank."""
    here = np.arange(len(blocks))
    rank = np.unique(blocks, return_inverse=True)[1].astype(np.int64)
    levels = [rank]
    while rank.max() + 1 < len(rank):  # twice as many blocks decide each time
        ahead = here + (1 << (len(levels) - 1))
        then = np.where(ahead < stop, rank[np.minimum(ahead, len(rank) - 1)], -1)
        rank = np.unique(rank * (len(rank) + 1) + then + 1, return_inverse=True)[1].astype(np.int64)
        levels.append(rank)
    order = np.empty(len(rank), np.int64)
    order[rank] = here
    a, b = order[:-1].copy(), order[1:].copy()
    stops, length = (stop[a], stop[b]), np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        inside = (a < stops[0]) & (b < stops[1])
        inside[inside] = levels[k][a[inside]] == levels[k][b[inside]]
        for x in (a, b, length):
            x[inside] += 1 << k
    return rank, length
