"""Removing passages that stand in a corpus more than once.

A window is ``WINDOW`` consecutive words of one text. All words of a window go whose sequence also starts anywhere else,
be it in the same text. To find such windows, equal ones must meet, and sending each window for itself would
multiply the corpus. But neighbouring windows mostly share their minimiser, the shortest sequence of ``SEED`` words
in them with the least hash. So such neighbours travel together, as one packed string, to the bucket that their
minimiser names. There all windows are sorted and those that repeat are found by comparing the words themselves.

Each task first does the same with the texts that it reads together. A window that repeats there needs no answer from a
bucket, and only one of its copies is sent on. So a bucket gets a passage once from each task, however many texts
have it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.periodic_runs import first_periods_only
from skirmish.llm.tables import run_folder, table
from skirmish.llm.words import mix, windows

WINDOW = 35
SEED = 5
CHUNK_WORDS = 1 << 20
BUCKET_BYTES = 8 << 20  # text of the windows of one bucket
_STEP = 0x9E3779B97F4A7C15


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of each window of ``size`` values, from sums over powers of one number."""
    powers = lambda x: np.multiply.accumulate(np.append(np.uint64(1), np.full(len(values), x, np.uint64)))
    sums = np.cumsum(np.append(np.uint64(0), mix(values.astype(np.uint64) + np.uint64(1)) * powers(_STEP)[:-1]), dtype=np.uint64)
    return (sums[size:] - sums[:-size]) * powers(pow(_STEP, -1, 1 << 64))[:max(0, len(sums) - size)]


def repeated(values: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the windows of ``size`` values that start at ``at``: which have an equal one, and which are the first of their kind."""
    def equal_neighbours(order: np.ndarray, same: np.ndarray) -> np.ndarray:
        for k in range(size):
            same = same[values[at[order[same]] + k] == values[at[order[same + 1]] + k]]
        return same

    hashes = window_hashes(values, size)[at] if len(at) else np.zeros(0, np.uint64)
    order = np.argsort(hashes, kind="stable")
    alike = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    same = equal_neighbours(order, alike)
    if len(same) < len(alike):  # different windows with one hash: sort by the values themselves
        order = np.lexsort([values[at + k] for k in reversed(range(size))])
        same = equal_neighbours(order, np.arange(len(order) - 1))
    again, later = np.zeros((2, len(at)), bool)
    again[order[same]] = again[order[same + 1]] = True
    later[order[same + 1]] = True
    return again, ~later


def least_seeds(seeds: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive hashes."""
    span = 1
    while span * 2 <= width:
        seeds = np.minimum(seeds[:-span], seeds[span:])
        span *= 2
    return np.minimum(seeds[:len(seeds) - (width - span)], seeds[width - span:])


def _starts(sizes: np.ndarray) -> np.ndarray:
    """Where windows start in texts of ``sizes`` words that follow each other."""
    ends = np.repeat(np.cumsum(sizes), sizes)
    return np.flatnonzero(np.arange(len(ends)) + WINDOW <= ends)


def _stretches(flags: np.ndarray, at: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of neighbouring flagged windows of one owner."""
    on = np.flatnonzero(flags)
    new = np.append(True, (np.diff(at[on]) != 1) | (np.diff(owner[on]) != 0))[:len(on)]
    return on[new], on[np.append(new[1:], True)[:len(on)]]


PACKED = pa.schema([("bucket", pa.int32()), ("words", pa.binary()), ("sizes", pa.binary()), ("first", pa.binary()), ("keys", pa.binary())])


def _pack(texts: list[list[bytes]], keys: np.ndarray, buckets: int, chunk: int) -> pa.RecordBatch:
    """Strings of neighbouring windows by bucket, and one row without strings for the windows that repeat within these texts."""
    sizes = np.array([len(t) for t in texts])
    words = list(chain.from_iterable(texts))
    known: dict[bytes, int] = {}
    values = np.fromiter(map(known.setdefault, words, count()), np.int64, len(words))
    hashes = np.zeros(len(words), np.uint64)
    hashes[np.fromiter(known.values(), np.int64, len(known))] = np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known))
    at = _starts(sizes)
    if not len(at):
        return pa.RecordBatch.from_pylist([], PACKED)
    begin = np.cumsum(sizes) - sizes
    owner = np.searchsorted(begin, at, "right") - 1
    again, first = repeated(values, at, WINDOW)

    least = least_seeds(windows(hashes[values], SEED), WINDOW - SEED + 1)[at]
    group = np.cumsum(np.append(0, (np.diff(least) != 0) | (np.diff(at) != 1)))
    sent = np.flatnonzero(first)
    new = np.append(True, np.diff(group[sent]) != 0)
    head, tail = sent[new], sent[np.append(new[1:], True)]
    bucket = (least[head] % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    head, tail, bucket = head[order], tail[order], bucket[order]
    cuts = np.append(np.flatnonzero(np.append(True, np.diff(bucket) != 0)), len(bucket))
    low, high = at[head], at[tail] + WINDOW
    place = (low - begin[owner[head]]).astype(np.uint32)
    press = zstandard.ZstdCompressor(level=3).compress
    rows = [{"bucket": bucket[a], "words": press(b" ".join(chain.from_iterable(words[x:y] for x, y in zip(low[a:b].tolist(), high[a:b].tolist(), strict=True)))),
             "sizes": (high - low)[a:b].astype(np.uint32).tobytes(), "first": place[a:b].tobytes(), "keys": keys[owner[head[a:b]]].tobytes()}
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
    head, tail = _stretches(again, at, owner)
    if len(head):
        rows.append({"bucket": chunk % buckets, "words": None, "sizes": (at[tail] - at[head] + WINDOW).astype(np.uint32).tobytes(),
                     "first": (at[head] - begin[owner[head]]).astype(np.uint32).tobytes(), "keys": keys[owner[head]].tobytes()})
    return pa.RecordBatch.from_pylist(rows, PACKED)


def _marks(keys: np.ndarray, first: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"key": pa.array(keys[:, 0]), "key2": pa.array(keys[:, 1]),
                                       "first": pa.array(first.astype(np.int64)), "size": pa.array(size.astype(np.int64))})


def _compare(rows: list[tuple]) -> pa.RecordBatch:
    """The stretches of text that windows cover which repeat in one bucket."""
    known: dict[bytes, int] = {}
    unpack = zstandard.ZstdDecompressor().decompress
    values = []
    for row in rows:
        words = unpack(row[0]).split()
        values.append(np.fromiter(map(known.setdefault, words, count(len(known))), np.int64, len(words)))
    sizes, first = (np.concatenate([np.frombuffer(r[k], np.uint32) for r in rows]).astype(np.int64) for k in (1, 2))
    keys = np.concatenate([np.frombuffer(r[3], np.int64) for r in rows]).reshape(-1, 2)
    at = _starts(sizes)
    begin = np.cumsum(sizes) - sizes
    owner = np.searchsorted(begin, at, "right") - 1
    head, tail = _stretches(repeated(np.concatenate(values), at, WINDOW)[0], at, owner)
    return _marks(keys[owner[head]], first[owner[head]] + at[head] - begin[owner[head]], at[tail] - at[head] + WINDOW)


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """Where windows that repeat lie in ``texts`` (``key``, ``key2``, ``text``): the keys, first word and number of words."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId()
        waiting: list[list[bytes]] = []
        keys: list[tuple] = []
        total = 0
        for batch in batches:
            for *key, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2).cast(pa.binary()), strict=True):
                waiting.append((text.as_py() or b"").split())
                keys.append(key)
                total += len(waiting[-1])
                if total >= CHUNK_WORDS:
                    yield _pack(waiting, np.array(keys, np.int64), buckets, chunk)
                    chunk, waiting, keys, total = chunk + 1, [], [], 0
        if waiting:
            yield _pack(waiting, np.array(keys, np.int64), buckets, chunk)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for k in range(len(batch)):
                bucket, *row = (c[k].as_py() for c in batch.columns)
                if row[0] is None:
                    sizes, first = (np.frombuffer(b, np.uint32) for b in row[1:3])
                    yield _marks(np.frombuffer(row[3], np.int64).reshape(-1, 2), first, sizes)
                    continue
                if rows and bucket != current:
                    yield _compare(rows)
                    rows = []
                current = bucket
                rows.append(row)
        if rows:
            yield _compare(rows)

    packed = texts.select("key", "key2", "text").mapInArrow(pack, "bucket int, words binary, sizes binary, first binary, keys binary")
    return packed.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(
        compare, "key long, key2 long, first long, size long")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word that a repeated window covers; windows are judged on the texts as they are given.

    Returns, for every row of ``docs`` (``doc_id``, ``text``), ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words
    that are left, parted by single blanks. Every copy of a passage goes, so of rows with equal long texts nothing is
    left. A NULL or empty text has no words; texts of fewer than ``WINDOW`` words stay whole. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64(text).alias("key"), F.xxhash64(F.lit(7), text).alias("key2"), text.alias("text"))
    folder = run_folder(docs.sparkSession, "passages")
    repeated_stretches(keyed).distinct().write.parquet(folder)
    marks = docs.sparkSession.read.parquet(folder).groupBy("key", "key2").agg(
        F.collect_list("first").alias("first"), F.collect_list("size").alias("size"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, first, size in zip(batch.column(1).cast(pa.binary()), batch.column(2), batch.column(3), strict=True):
                words = text.as_py().split()
                n_words.append(len(words))
                if first.is_valid:
                    start = first.values.to_numpy()
                    stretches = np.column_stack((start, size.values.to_numpy(), np.zeros(len(start), np.int64)))
                    words = [words[k] for k in np.flatnonzero(first_periods_only(len(words), stretches)).tolist()]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "n_words": pa.array(n_words, pa.int64()),
                                              "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return keyed.join(marks, ["key", "key2"], "left").select("doc_id", "text", "first", "size").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string")


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of the texts of table ``documents`` without repeated passages, as a checksum."""
    found = without_repeated_passages(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
