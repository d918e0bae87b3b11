"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from skirmish.llm.components import components
from skirmish.llm.count_tree import CountTree
from skirmish.llm.jaccard_join import Levels, _common_keys, _pack_keys, near_duplicates, one_of_each_group, set_keys

SCHEMA = "doc_id long, text string, source string, keys string"


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    if len(words) < 4:
        return {tuple(words)} if words else set()
    return {tuple(words[k:k + 4]) for k in range(len(words) - 3)}


def brute_force(rows: list[tuple]) -> dict[int, tuple[int, int, int]]:
    sets = {r[0]: shingles(r[1]) for r in rows}
    root, links = {k: k for k in sets}, dict.fromkeys(sets, 0)

    def find(k: int) -> int:
        return k if root[k] == k else find(root[k])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(sets[k]), find(k), links[k]) for k in sets}


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        k = rng.randrange(len(words))
        words[k:k + rng.choice((0, 1, 1))] = [f"x{rng.randrange(10**6)}"]
    return words


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)]
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "one two", "one two three", "one two three four", "ß É", "ß é"]
    for length in (5, 9, 14, 30, 80, 200, 900):
        for _ in range(4):
            base = rng.choices(vocabulary, k=length)
            texts.append(" ".join(base))
            for copy in range(6):
                texts.append("\n".join(edited(rng, base, rng.randrange(max(2, length // 25)))))
    family = rng.choices(vocabulary, k=120)  # many copies, some of which link only over others
    texts += [" ".join(edited(rng, family, rng.randrange(1, 5))) for _ in range(150)]
    texts += ["same text in all of these"] * 40
    rng.shuffle(texts)
    return [(k * 3, t, None if k % 5 else "s", "clash") for k, t in enumerate(texts)]


def test_equals_brute_force(spark, rows):
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == brute_force(rows)
    assert len(found) == len(rows)


def test_blocks_of_a_large_family(spark, rows, monkeypatch):
    monkeypatch.setattr("skirmish.llm.jaccard_join.BLOCK_SETS", 40)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == brute_force(rows)


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(7, "a b c d e f", "s", None)] * 3 + [(7, "another text under that id", "s", None)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.component_id, r.n_links) for r in found) == [(7, 0), (7, 2), (7, 2), (7, 2)]


def test_sets_that_link_share_a_key():
    rng, levels = np.random.default_rng(1), Levels(85)
    for size in (1, 2, 6, 7, 13, 40, 300, 3000):
        for _ in range(60):
            a = rng.integers(0, 1 << 63, size).astype(np.uint64)
            gone = int(rng.integers(0, 15 * size // 100 + 1))
            b = a[gone:]
            more = int((100 * len(b) - 85 * size) // 85)
            b = np.append(b, rng.integers(0, 1 << 63, max(0, more)).astype(np.uint64))
            a, b = np.unique(a), np.unique(b)
            if 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b)):
                shared = set(levels.of(len(a))) & set(levels.of(len(b)))
                assert any(np.isin(set_keys(a, levels, k), set_keys(b, levels, k)).any() for k in shared)


def test_tree_finds_all_links():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, (5, 100)).astype(np.uint64)
    sets = [np.unique(np.append(rng.choice(base[k % 5], 95, replace=False), rng.integers(0, 1 << 63, k % 9).astype(np.uint64)))
            for k in range(400)]
    found = {(k, int(o)) for k, others in CountTree(sets, 85).links(np.zeros(400, int), np.zeros(400, bool)) for o in others}
    expected = {(a, b) for a in range(400) for b in range(a + 1, 400)
                if 100 * (n := len(np.intersect1d(sets[a], sets[b]))) >= 85 * (len(sets[a]) + len(sets[b]) - n)}
    assert found == expected and found


def test_a_repeated_id_loses_only_the_text_that_has_a_copy(spark):
    one, two = (" ".join(f"{c}{k}" for k in range(40)) for c in "ab")
    docs = spark.createDataFrame([(1, one), (2, one), (2, two), (3, None)], "doc_id long, text string")
    kept = one_of_each_group(docs).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (2, two), (3, None)], key=str)


def test_components_with_hubs(spark):
    rng = random.Random(9)
    low = [(0, k) for k in range(1, 3000)]  # a hub below its neighbours, one above, and one amid
    high = [(k, 20000) for k in range(10000, 13000)]
    amid = [(31500, k) for k in range(30000, 33000) if k != 31500]
    chain = [(k, k + 1) for k in range(40000, 40060)]
    pairs = [(rng.randrange(50000, 50400), rng.randrange(50000, 50400)) for _ in range(250)]
    edges = [*low, *high, *amid, *chain, *pairs, (7, 7), (0, 5)]
    root = {k: k for edge in edges for k in edge if edge[0] != edge[1]}

    def find(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    for a, b in edges:
        if a != b:
            smaller, larger = sorted((find(a), find(b)))
            root[larger] = smaller
    found = components(spark.createDataFrame(edges, "a long, b long").repartition(6)).collect()
    assert len(found) == len(root) and {r.node: r.root for r in found} == {k: find(k) for k in root}


def test_packed_keys_take_little_room_and_meet():
    rng = np.random.default_rng(1)
    keys = [rng.integers(0, 2**64, 100, np.uint64) for _ in range(2000)]
    keys[1500][:3] = keys[7][:3]
    packed = _pack_keys([k + 10 for k in range(2000)], keys, 50)
    assert packed.column(0).to_pylist() == list(range(50))
    assert sum(map(len, packed.column(1).to_pylist())) < 10.5 * 200_000  # a key and its set are two 64-bit hashes
    links = [tuple(r.values()) for row in packed.column(1).to_pylist() for r in _common_keys([row]).to_pylist()]
    assert links == [(17, 1510)] * 3
