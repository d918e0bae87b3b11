"""Finding documents that contain benchmark items, also with their parts in another order.

Greedy string tiling: every run of ``tile`` words that a document shares with an item is a
seed, found by its Karp-Rabin hash. Seeds next to each other grow to matches; the longest match
is marked first, then the longest of what is left unmarked on both sides, and so on. The share
of an item's words under marks is its coverage, whatever the order of the parts.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.tables import table
from skirmish.llm.words import hash_words, windows

TILE = 5
COVERAGE = 0.5
BLOCK_BYTES = 8 << 20  # text of the benchmark items that are sent to the tasks at once


class Items:
    """Some benchmark items with an index of their seeds."""

    def __init__(self, item_ids: list[int], texts: list[str], tile: int):
        own = [h for w in hash_words(pa.array(texts, pa.string())) for _, h in w.texts()]
        known = [k for k, h in enumerate(own) if len(h) >= tile]
        self.item_ids = [item_ids[k] for k in known]
        self.sizes = np.array([len(own[k]) for k in known], np.int64)
        seeds = [windows(own[k], tile) for k in known]
        flat = np.concatenate([np.zeros(0, np.uint64), *seeds])
        order = np.argsort(flat, kind="stable")
        self.seeds = flat[order]
        self.item = np.repeat(np.arange(len(known)), [len(s) for s in seeds])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(s)) for s in seeds)])[order]


def tile_lengths(doc: np.ndarray, item: np.ndarray, tile: int) -> list[int]:
    """Lengths of the marked matches, from places of seeds in a document and in an item."""
    order = np.lexsort((doc, doc - item))
    doc, item = doc[order], item[order]
    heads = np.flatnonzero(np.append(True, (np.diff(doc - item) != 0) | (np.diff(doc) != 1)))
    lengths = np.diff(np.append(heads, len(doc))) + tile - 1
    heap = [(-n, a, b) for n, a, b in zip(lengths.tolist(), doc[heads].tolist(), item[heads].tolist(), strict=True)]
    heapq.heapify(heap)
    marks = np.zeros(int(doc.max()) + tile, bool), np.zeros(int(item.max()) + tile, bool)
    found = []
    while heap:
        n, a, b = heapq.heappop(heap)
        free = ~(marks[0][a:a - n] | marks[1][b:b - n])
        if free.all():
            marks[0][a:a - n] = marks[1][b:b - n] = True
            found.append(-n)
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([0], free, [0]))))
        for start, end in edges.reshape(-1, 2).tolist():  # what is left of it waits for its turn
            if end - start >= tile:
                heapq.heappush(heap, (start - end, a + start, b + start))
    return found


def _covered(texts: pa.Array, items: Items, tile: int, coverage: float) -> Iterator[tuple[int, int, float]]:
    """Row of a text, number of an item and its coverage, where that is large enough."""
    for words in hash_words(texts):
        if len(words.hashes) < tile or not len(items.seeds):
            continue
        seeds, owner = windows(words.hashes, tile), words.owners()
        first = np.searchsorted(items.seeds, seeds)
        hit = items.seeds[np.minimum(first, len(items.seeds) - 1)] == seeds
        hit &= owner[:len(seeds)] == owner[tile - 1:]
        at = np.flatnonzero(hit)
        if not len(at):
            continue
        count = np.searchsorted(items.seeds, seeds[at], "right") - first[at]
        at, seed = np.repeat(at, count), np.arange(count.sum()) + np.repeat(first[at] - np.cumsum(count) + count, count)
        item, place, text = items.item[seed], items.place[seed], owner[at]
        order = np.lexsort((item, text))
        at, item, place, text = at[order], item[order], place[order], text[order]
        heads = np.flatnonzero(np.append(True, (np.diff(item) != 0) | (np.diff(text) != 0)))
        for start, end in zip(heads, np.append(heads[1:], len(at)), strict=True):
            size = items.sizes[item[start]]
            if (end - start) * tile >= coverage * size:
                share = sum(tile_lengths(at[start:end] - words.bounds[text[start]], place[start:end], tile)) / size
                if share >= coverage:
                    yield words.first + int(text[start]), int(item[start]), float(share)


def _blocks(benchmark: DataFrame, tile: int) -> Iterator[Items]:
    """The benchmark in blocks of about ``BLOCK_BYTES`` of text, each small enough for every task."""
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield Items([r.item_id for r in rows], [r.text for r in rows], tile)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, tile: int = TILE, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item (``item_id``, ``text``) that it covers.

    Returns ``doc_id``, ``item_id`` and ``coverage``, the share of the item's words in matches of
    at least ``tile`` words, for pairs with at least ``coverage``. All documents are read once for
    each block of the benchmark. Items of fewer than ``tile`` words say too little to be found and
    are ignored, as are NULL texts. Repeated rows give repeated pairs; an empty table on either
    side gives no pairs.
    """
    def pairs_with(items: Items) -> DataFrame:
        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(_covered(batch.column(1), items, tile, coverage))
                rows, item, share = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).take(pa.array(rows, pa.int64())),
                    "item_id": pa.array([items.item_ids[k] for k in item], pa.int64()),
                    "coverage": pa.array(share, pa.float64())})

        return docs.select("doc_id", "text").mapInArrow(match, "doc_id long, item_id long, coverage double")

    return functools.reduce(DataFrame.union, map(pairs_with, _blocks(benchmark, tile)))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, tile: int = TILE, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs`` that cover no benchmark item, with all their columns."""
    at = docs.columns.index("text")

    def without(docs: DataFrame, items: Items) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[row for row, *_ in _covered(batch.column(at), items, tile, coverage)]] = False
                yield batch.filter(pa.array(clean))

        return docs.mapInArrow(keep, docs.schema)

    return functools.reduce(without, _blocks(benchmark, tile), docs)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of table ``documents`` that contain items of table ``benchmark``."""
    return benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
