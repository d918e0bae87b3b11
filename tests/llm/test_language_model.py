"""The model of word sequences against counts in plain Python, and its trie."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skirmish.llm import language_model as lm
from skirmish.llm.ngram_trie import MonotoneSequence, NgramTrie


def expected(rows: list[tuple], order: int) -> list[tuple]:
    texts = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")) + [None] for r in rows]
    single, sequences, contexts = Counter(), Counter(), Counter()

    def before(tokens: list, k: int, length: int) -> tuple:
        return tuple((["<begin>"] * length + tokens)[k:k + length])

    for tokens, row in zip(texts, rows, strict=True):
        if row[2]:
            single.update(tokens)
            for length in range(1, order):
                contexts.update(before(tokens, k, length) for k in range(len(tokens)))
                sequences.update((*before(tokens, k, length), t) for k, t in enumerate(tokens))
    whole = sum(single.values()) + len(single) + 1

    def chance(tokens: list, k: int, length: int) -> float:
        if not length:
            return (single[tokens[k]] + 1) / whole
        context = before(tokens, k, length)
        return (sequences[*context, tokens[k]] or lm.BACKOFF * chance(tokens, k, length - 1)) / (contexts[context] + lm.BACKOFF)

    out = []
    for tokens, row in zip(texts, rows, strict=True):
        base, score = (sum(math.log10(chance(tokens, k, n)) for k in range(len(tokens))) for n in (0, order - 1))
        out.append((row[0], bool(row[2]), len(tokens), sum(single[t] > 0 for t in tokens), sum(single.values()), base, score))
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(("The", "of", "a\n", f"w{rng.randrange(60)}", f"x{rng.randrange(4000)}")) for _ in range(n))
    texts = [None, "", "  ", "once", "Ünique ünique", *(text(rng.randrange(1, 80)) for _ in range(150)), text(3000)]
    return [(None if k == 9 else k, t, k % 4 != 1, "clash") for k, t in enumerate(texts)] + [(6, texts[6], True, "")]


@pytest.mark.parametrize(("small", "order"), [(False, 2), (True, 2), (False, 3), (True, 3), (True, 4)])
def test_equals_plain_counts(spark, rows, small, order, monkeypatch):
    if small:  # many shards and packets
        monkeypatch.setattr(lm, "SHARD_TOKENS", 700)
        monkeypatch.setattr(lm, "CHUNK_TOKENS", 300)
        monkeypatch.setattr(lm, "FREQUENT", 0.1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, word string").repartition(3)
    key = lambda r: (r[0] is None, r[0] or 0)
    found, wanted = sorted(map(tuple, lm.score_texts(docs, order).collect()), key=key), sorted(expected(rows, order), key=key)
    assert [r[:5] for r in found] == [r[:5] for r in wanted]
    assert [r[5] for r in found] == pytest.approx([r[5] for r in wanted])
    assert [r[6] for r in found] == pytest.approx([r[6] for r in wanted], rel=0.02)  # probabilities are rounded


def test_frequent_words_are_found_wherever_they_are_stored(spark):
    texts = [f"the w{k} x{k}" for k in range(1500)] + [f"der v{k} y{k}" for k in range(300)]
    docs = spark.createDataFrame([(k, t, True) for k, t in enumerate(texts)], "doc_id long, text string, learn boolean").coalesce(1)
    [(words, counts)], learned, _ = lm.count_frequent(docs, 1)
    found = dict(zip(words.tolist(), counts.tolist(), strict=True))
    the, der = next(lm._chunks(iter([pa.RecordBatch.from_pydict({"text": ["the der"]})])))[0][0].tolist()
    assert (found[the], found[der], learned) == (1500, 300, 4 * 1800)


def test_without_texts_to_learn_from(spark):
    schema = "doc_id long, text string, learn boolean"
    assert lm.score_texts(spark.createDataFrame([], schema)).collect() == []
    found = lm.score_texts(spark.createDataFrame([(1, "a b", None)], schema)).collect()
    assert [tuple(r) for r in found] == [(1, False, 3, 0, 0, 0.0, 0.0)]


def test_monotone_sequence_returns_its_numbers():
    rng = np.random.default_rng(0)
    for universe, size in ((10, 10), (1000, 3), (10**7, 5000), (10**6, 70000), (1, 0)):
        values = np.sort(rng.integers(0, universe, size))
        places = rng.permutation(size)
        assert (MonotoneSequence.build(values).at(places) == values[places]).all()


def test_trie_from_mapped_files(tmp_path):
    known = np.unique(np.random.default_rng(1).integers(0, 30, (2000, 3)), axis=0)
    weight = {}
    for k, path in enumerate(known.tolist()):
        for depth in (1, 2, 3):
            weight.setdefault(tuple(path[:depth]), -k / len(known) - depth)
    del weight[tuple(known[5])]  # a sequence of which only the beginning is known
    weights = [np.array([weight.get(tuple(p[:d]), np.nan) for p in known.tolist()]) for d in (1, 2, 3)]
    NgramTrie.build(list(known.T), weights).save(tmp_path)
    trie = NgramTrie.open(tmp_path)
    assert isinstance(trie.levels[1].children.low, np.memmap)
    asked = np.random.default_rng(2).integers(0, 33, (5000, 3))
    for depth, found in enumerate(trie.look_up(list(asked.T)), 1):
        wanted = [weight.get(tuple(p[:depth]), np.nan) for p in asked.tolist()]
        np.testing.assert_allclose(found, wanted, atol=0.01)


def test_a_shard_is_scored_in_parts():
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, 2000) % 50000) for _ in range(60)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "doc_id": range(60), "learn": [k % 3 > 0 for k in range(60)]})
    [waiting] = lm._chunks(iter([batch]))
    marks, none = (np.array([lm.BEGIN, lm.END]), np.array([40, 40])), (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    rows = [r for r in lm._pack(waiting, 0, [marks, none, none], 1, 3).to_pylist() if r["shard"] >= 0]

    def scored(part_tokens: int) -> tuple[list, int]:
        tracemalloc.start()
        out = pa.Table.from_batches(lm._score_shard(rows, [marks, none, none], part_tokens))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        columns = ("row", "word", "known", "n", "missing", "added", "base", "score")
        return sorted([-1 if r[c] is None else r[c] for c in columns] for r in out.to_pylist()), most

    (parts, less), (whole, most) = scored(8000), scored(1 << 30)
    np.testing.assert_allclose(parts, whole, rtol=1e-5)
    assert less < most / 2
