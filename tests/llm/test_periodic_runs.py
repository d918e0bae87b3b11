"""Runs of repeated words against a search of every stretch, and common prefixes against plain comparison."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from skirmish.llm import periodic_runs
from skirmish.llm.common_prefixes import COVER, PERIOD, CommonPrefixes

SCHEMA = "doc_id long, text string, runs string, n_words string, best string"


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every stretch that no neighbour extends, with its smallest period, found word by word."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i - start + q >= max(6, 4 * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def made_texts() -> list[list[str]]:
    rng = random.Random(2)
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 400, ["a", "b"] * 3, ["a", "b"] * 4 + ["a"], [str(k) for k in range(90)]]
    for _ in range(300):
        words: list[str] = []
        while len(words) < rng.randrange(1, 300):
            part = [rng.choice("abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 12))]
            words += part * rng.randrange(1, 7) + part[:rng.randrange(len(part))]
        texts.append(words)
    return [*texts, *texts[-3:]]


@pytest.mark.parametrize("points", [1 << 20, 50])
def test_finds_the_runs_of_a_plain_search(points, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BATCH_POINTS", points)
    texts = made_texts()
    found = periodic_runs.find_runs(np.array([ord(w[0]) for t in texts for w in t]), np.array([len(t) for t in texts]))
    # words of several letters occur in one text only, whose first letters are another text
    wanted = [(k, *run) for k, t in enumerate(texts) for run in plain_runs([w[0] for w in t])]
    assert list(map(tuple, found.tolist())) == wanted and len(wanted) > 300
    assert periodic_runs.find_runs(np.zeros(0, np.int64), np.zeros(0, np.int64)).shape == (0, 4)


def test_common_prefixes():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))
    rng = np.random.default_rng(4)
    block = rng.integers(0, 3, 400)
    values = np.concatenate((block, rng.integers(0, 2, 300), block, np.zeros(200, int), block[100:]))
    a, b = rng.integers(0, len(values) + 1, (2, 4000))
    a, b = np.append(a, np.arange(400)), np.append(b, np.arange(400) + 700)
    a, b = a[a != b], b[a != b]

    def plain(i: int, j: int) -> int:
        n = min(len(values) - i, len(values) - j)
        different = np.flatnonzero(values[i:i + n] != values[j:j + n])
        return int(different[0]) if len(different) else n

    assert CommonPrefixes(values).of(a, b).tolist() == [plain(i, j) for i, j in zip(a, b, strict=True)]


def test_report_and_collapsed_texts(spark):
    texts = [None, "", " \n\t", "x", "go  on\tgo on\ngo on go on now", "É é É é É é É é", *("  ".join(t) for t in made_texts()), "x" * 70000, "la " * 30000]
    rows = [(None if k == 3 else k, t, "clash", "n", "b") for k, t in enumerate(texts)] * 2
    found = periodic_runs.run_report(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    wanted = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = [(0, 30000, 1)] if text == "la " * 30000 else plain_runs(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        s, n, q = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
        wanted.append((doc_id, len(runs), s, n, q, runs and 1000 * n // q or None, sha("".join(f"{a},{b},{c}\n" for a, b, c in runs)),
                       sha(" ".join(w for i, w in enumerate(words) if i not in dropped)), len(words)))
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, found), key=key) == sorted(wanted, key=key)
    assert periodic_runs.run_report(spark.createDataFrame([], SCHEMA)).collect() == []
