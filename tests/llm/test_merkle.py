"""The manifest's trees and proofs against hash trees built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from skirmish.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, `group` string, size string, node string"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top, and for each leaf what stands left and right of its path."""
    level, paths, owners = leaves, [[] for _ in leaves], [[k] for k in range(len(leaves))]
    while len(level) > 1:
        above, owned = [], []
        for at in range(0, len(level), 8):
            run = level[at:at + 8]
            for k in range(len(run)):
                for leaf in owners[at + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(h(*run))
            owned.append([leaf for k in range(len(run)) for leaf in owners[at + k]])
        level, owners = above, owned
    return level[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf_of(row[:5]), row))
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for lang in langs:
        own = sorted(groups[lang], key=lambda r: r[:3])
        trees.append((own, *tree([r[2] for r in own])))
    root, above = tree([t[1] for t in trees])
    out = []
    for (own, subroot, paths), rest in zip(trees, above, strict=True):
        for (_, _, leaf, row), path in zip(own, paths, strict=True):
            steps = [*path, *rest]
            lowered = (*row[:4], row[4] and "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]))
            folded = leaf_of(lowered)
            for left, right in steps:
                folded = h(left, folded, right)
            out.append((row[0], leaf, subroot, root, h(*(side for step in steps for side in step)), folded, folded == root))
    return out


def rows_of(sizes: dict[str | None, int]) -> list[tuple]:
    rng = random.Random(5)
    rows = []
    for lang, n in sizes.items():
        for _ in range(n):
            text = rng.choice((None, "", "Ab É", "small", "x" * 3000, "TWO lines\n"))
            rows.append((len(rows), rng.choice((None, "s")), lang, rng.choice((None, 3)), text, "clash", "c", "l", "ash"))
    rows += [(None, None, None, None, None, *rows[0][5:]), rows[0], rows[0], (1, "other", *rows[-1][2:])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 9, "é": 1, "z": 8, "a": 64, "b": 65}, {f"l{k}": 2 for k in range(70)}])
def test_equals_plain_trees(spark, sizes, monkeypatch):
    monkeypatch.setattr(merkle, "DIGITS", 1)  # several tiers of blocks
    monkeypatch.setattr(merkle, "BLOCK", merkle.RUN)
    check(spark, rows_of(sizes))


def test_equals_plain_trees_in_whole_blocks(spark):
    check(spark, rows_of({"en": 4200, "de": 100, None: 7}))


def check(spark, rows: list[tuple]) -> None:
    lower = {"text": F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")}
    found = merkle.check_rows(spark.createDataFrame(rows, SCHEMA).repartition(3), found=lower).collect()
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(map(tuple, found), key=key) == sorted(expected(rows), key=key)


def test_empty_table_and_unchanged_rows(spark):
    assert merkle.check_rows(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = merkle.check_rows(spark.createDataFrame(rows_of({"en": 20}), SCHEMA)).collect()
    assert len(rows) == 24 and all(r.verified for r in rows)
