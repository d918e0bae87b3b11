"""Stretches of text that repeat themselves, such as a sentence that a broken page or model says over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are equal) that is at least ``LEAST_WORDS``
and ``LEAST_REPEATS`` periods long and that no neighbouring word extends. Every run of period ``q`` covers a point of
the grid of multiples of ``(LEAST_REPEATS - 1) * q`` and the word ``q`` behind it. So for each ``q``, equal words are
looked for at the grid points alone, and how far these agree forwards and backwards gives the run. Over all ``q`` the
grids have about ``n * log(n)`` points, whatever the text is like.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skirmish.llm.common_prefixes import CommonPrefixes

LEAST_WORDS = 6
LEAST_REPEATS = 4
BATCH_WORDS = 1 << 19  # words of different texts that are searched together
BATCH_POINTS = 1 << 20

RUN = "struct<start:long,length:long,period:long>"


def find_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs in some texts whose words are the whole numbers ``values`` (0 or more), one text of ``sizes`` after the other.

    Returns rows of text, start, length and period, in this order.
    """
    order = np.argsort(-sizes, kind="stable")  # long periods concern the first texts only
    starts = np.cumsum(sizes) - sizes
    moved = np.cumsum(sizes[order] + 1) - sizes[order] - 1
    words = np.repeat(-2 - np.arange(len(sizes)), sizes[order] + 1)  # a value of its own ends each text
    target = np.arange(len(values)) + np.repeat(moved, sizes[order]) - np.repeat(np.cumsum(sizes[order]) - sizes[order], sizes[order])
    source = np.arange(len(values)) + np.repeat(starts[order] - (np.cumsum(sizes[order]) - sizes[order]), sizes[order])
    words[target] = values[source]
    ends = np.append(0, np.cumsum(sizes[order] + 1))
    longest = int(sizes.max(initial=0))
    periods = np.arange(1, longest // LEAST_REPEATS + 1)
    long_enough = np.searchsorted(-sizes[order], -np.maximum(LEAST_WORDS, LEAST_REPEATS * periods), "right")

    ahead = behind = None
    found = [np.zeros((0, 3), np.int64)]
    points: list[np.ndarray] = []
    steps: list[np.ndarray] = []
    waiting = 0
    for q, end in zip(periods.tolist(), ends[long_enough].tolist(), strict=True):
        step = (LEAST_REPEATS - 1) * q
        at = np.flatnonzero(words[:max(0, end - q):step] == words[q:end:step]) * step
        points.append(at)
        steps.append(np.full(len(at), q))
        waiting += len(at)
        if waiting < BATCH_POINTS and q < len(periods):
            continue
        if waiting:
            if ahead is None:
                ahead, behind = CommonPrefixes(words), CommonPrefixes(words[::-1])
            at, period = np.concatenate(points), np.concatenate(steps)
            before = behind.of(len(words) - at, len(words) - at - period)
            length = before + ahead.of(at, at + period) + period
            runs = np.column_stack((at - before, length, period))[length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)]
            found.append(np.unique(runs, axis=0))
            points, steps, waiting = [], [], 0
    runs = np.unique(np.concatenate(found), axis=0)
    if len(runs):  # a multiple of the smallest period gives the same stretch again
        runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))]
    text = np.searchsorted(moved, runs[:, 0], "right") - 1
    runs = np.column_stack((order[text], runs[:, 0] - moved[text], runs[:, 1:]))
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def first_periods_only(size: int, runs: np.ndarray) -> np.ndarray:
    """Which words of a text remain when each run (start, length, period) keeps its first period only."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text and cut each down to its first period.

    Returns, for every row of ``docs`` (``doc_id``, ``text``), ``doc_id``, ``n_words``, ``runs`` (an array of start,
    length and period in words, by start and period) and ``collapsed``, the words that are left, parted by single blanks.
    A NULL or empty text has no words and no runs. Repeated rows stay; other columns are ignored.
    """
    def search(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        known: dict[bytes, int] = {}
        sizes = np.array([len(t) for t in texts])
        values = np.fromiter(map(known.setdefault, chain.from_iterable(texts), count()), np.int64, sizes.sum())
        runs = find_runs(values, sizes)
        bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
        collapsed = []
        for k, words in enumerate(texts):
            own = runs[bounds[k]:bounds[k + 1], 1:]
            collapsed.append(b" ".join(compress(words, first_periods_only(len(words), own).tolist()) if len(own) else words))
        structs = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(ids, pa.int64()), "n_words": pa.array(sizes, pa.int64()),
            "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs),
            "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list = []
        texts: list[list[bytes]] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                ids.append(doc_id)
                texts.append((text.as_py() or b"").split())
                size += len(texts[-1])
                if size >= BATCH_WORDS:
                    yield search(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield search(ids, texts)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, n_words long, runs array<{RUN}>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """The longest run of every text (the first of equally long ones), and checksums of all runs and of what is left.

    See ``collapse_runs`` for the input; a text without runs has NULL for the longest one.
    """
    found = collapse_runs(docs)
    best = F.get(F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"),
                                                   F.lit(","), r["period"].cast("string"), F.lit("\n")))
    length = -F.col("best.less")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"), length.alias("length"),
        F.col("best.period").alias("period"), F.floor(1000 * length / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")
