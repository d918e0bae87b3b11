"""Removal of repeated passages against a count of all windows in plain Python."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from skirmish.llm import repeated_passages as rp

SCHEMA = "doc_id long, text string, key string, first string, size string, kept string"


def expected(rows: list[tuple]) -> list[tuple]:
    texts = [(r[1] or "").split() for r in rows]
    seen = Counter(tuple(w[i:i + 35]) for w in texts for i in range(len(w) - 34))
    out = []
    for (doc_id, *_), words in zip(rows, texts, strict=True):
        gone = {i + k for i in range(len(words) - 34) if seen[tuple(words[i:i + 35])] > 1 for k in range(35)}
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def made_texts() -> list[str | None]:
    rng = random.Random(8)
    line = lambda n: [rng.choice(("the", "Of", "é", f"w{rng.randrange(3000)}")) for _ in range(n)]
    passages = [line(n) for n in (34, 35, 36, 60, 200)]
    texts = [None, "", " \n", "x", " ".join(line(34)), "la " * 35, "la " * 36, "x" * 70000]
    for _ in range(250):
        words = line(rng.randrange(0, 150))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(passages)
        texts.append(rng.choice(("  ", "\n", "\t ")).join(words))
    near = " ".join(line(400))
    return [*texts, *texts[-5:], near, near.replace("the", "The", 3), " ".join(line(20000)), *[near] * 9]


@pytest.mark.parametrize("small", [False, True])
def test_equals_a_count_of_all_windows(spark, small, monkeypatch):
    if small:  # many chunks and buckets
        monkeypatch.setattr(rp, "CHUNK_WORDS", 900)
        monkeypatch.setattr(rp, "BUCKET_BYTES", 20000)
    rows = [(None if k == 20 else k % 200, t, "clash", "f", "s", "k") for k, t in enumerate(made_texts())]
    found = rp.without_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(map(tuple, found), key=key) == sorted(expected(rows), key=key)


def test_empty_table(spark):
    assert rp.without_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_windows_with_equal_hashes_are_told_apart(monkeypatch):
    values = np.random.default_rng(1).integers(0, 2, 3000)
    at = np.arange(2990)
    plain = rp.repeated(values, at, 8)
    monkeypatch.setattr(rp, "window_hashes", lambda values, size: np.zeros(len(values) - size + 1, np.uint64))
    assert all((a == b).all() for a, b in zip(plain, rp.repeated(values, at, 8), strict=True))
    seen = Counter(tuple(values[i:i + 8]) for i in at)
    assert plain[0].tolist() == [seen[tuple(values[i:i + 8])] > 1 for i in at]
