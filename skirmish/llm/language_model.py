"""Scoring texts with a model of word sequences that is learned from the same corpus.

The probability of a word after the ``ORDER - 1`` words before it is ``count(sequence) / (count(context) + BACKOFF)``
for known sequences, else ``BACKOFF / (count(context) + BACKOFF)`` times the probability after a context
that is one word shorter; without context it is the word's own smoothed probability.

Model and texts are too large for one machine, so both are cut into shards. Every token is dealt once, by the word
before it, with all words of its sequence. So a shard has whatever it needs to count these sequences and the shorter
ones in them. It builds a trie of those to learn from, asks it at once, and gives each document a partial sum.

Words before a token may be too frequent for one shard. Frequent sequences of each length are counted beforehand; tokens behind
a frequent word are dealt by the pair, those in a frequent pair by three words, and so on. What is frequent as a whole
is scored where it is read.

The count of a context is that of a sequence which ended one token earlier, maybe in another shard. As it only adds a term to the
logarithm, that shard adds it. Other counts from elsewhere are brought in by a join: those of single words behind unknown
pairs, and with an order above 3 those of contexts that are neither the longest nor a single word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.ngram_trie import NgramTrie
from skirmish.llm.quality import in_fold
from skirmish.llm.tables import run_folder, table
from skirmish.llm.words import hash_words, mix

ORDER = 3  # words in the longest sequences
BACKOFF = 5.0
SHARD_TOKENS = 3 << 19
CHUNK_TOKENS = 1 << 21
PART_TOKENS = 1 << 18  # of a shard that are scored at once; scoring takes some 250 bytes a token
FREQUENT = 1 / 10000  # share of all tokens from which a sequence isn't left to one shard
BEGIN, END = np.uint64(1), np.uint64(2)  # stand before and after every text
HASH_BYTES = 6  # of the hash of a word; among 10 million words, hardly two have the same

Frequent = list[tuple[np.ndarray, np.ndarray]]  # for each length, sorted hashes of sequences and their counts
PART = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("learn", pa.bool_()), ("n", pa.int64()), ("known", pa.int32()),
                  ("missing", pa.int32()), ("base", pa.float64()), ("score", pa.float32()), ("word", pa.int64()), ("added", pa.float32())])


def _look_up(hashes: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The count of each frequent sequence, -1 for the others."""
    if not len(frequent[0]):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(frequent[0], hashes), len(frequent[0]) - 1)
    return np.where(frequent[0][at] == hashes, frequent[1][at], -1)


def _histories(hashes: np.ndarray, sizes: np.ndarray, order: int) -> list[np.ndarray]:
    """The tokens of texts, END behind each text among them, and the tokens one place before, two places before, ..."""
    word = np.full(len(hashes) + len(sizes), END)
    inside = np.ones(len(word), bool)
    inside[np.cumsum(sizes + 1) - 1] = False
    word[inside] = hashes
    return _with_earlier(word, sizes, order, BEGIN)


def _with_earlier(tokens: np.ndarray, sizes: np.ndarray, order: int, begin: int | np.uint64) -> list[np.ndarray]:
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)
    return [tokens, *(np.where(place >= back, np.roll(tokens, back), begin) for back in range(1, order))]


def _sequences(history: list[np.ndarray]) -> list[np.ndarray]:
    """Hashes of the sequences of one word, two words, ... that end with each token."""
    out = history[:1]
    for back, older in enumerate(history[1:], 1):
        out.append(mix(out[-1] ^ mix(older + np.uint64(back))))
    return out


def find_frequent(docs: DataFrame, order: int) -> list[np.ndarray]:
    """For each length, the sorted hashes of all sequences with a share of at least ``FREQUENT``; some have down to half of it.

    Tasks report what reaches half the share in a chunk. What a sequence loses by that is less
    than half the share of all tokens, so the reported counts of a frequent one add up to the other
    half at least, and no more than ``2 / FREQUENT`` of a length can reach that.
    """
    def report(waiting: list[tuple]) -> Iterator[pa.RecordBatch]:
        history = _histories(np.concatenate([w[0] for w in waiting]), np.concatenate([w[1] for w in waiting]), order)
        yield pa.RecordBatch.from_pydict({"length": [0], "word": [0], "n": [len(history[0])]})
        for length, hashes in enumerate(_sequences(history), 1):
            words, counts = np.unique(hashes, return_counts=True)
            often = counts >= FREQUENT / 2 * len(hashes)
            yield pa.RecordBatch.from_pydict({"length": np.full(often.sum(), length), "word": words[often].view(np.int64), "n": counts[often]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for waiting in _chunks(batches):
            yield from report(waiting)

    found = docs.select("text").mapInArrow(count, "length long, word long, n long").groupBy("length", "word").agg(F.sum("n").alias("n"))
    most = int(2 / FREQUENT) + 1
    rows = found.orderBy(F.desc("n")).limit(1 + most * order).collect()
    tokens = sum(r.n for r in rows if not r.length)
    often = [np.array([r.word for r in rows if r.length == k and r.n >= FREQUENT / 2 * tokens], np.int64).view(np.uint64) for k in range(1, order + 1)]
    return [np.unique(np.append(often[0], (BEGIN, END))), *map(np.unique, often[1:])]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Word hashes and sizes of texts, with the other columns of their rows, in lists of about ``CHUNK_TOKENS``."""
    waiting: list[tuple] = []
    size = 0
    for batch in batches:
        for run in hash_words(batch.column(0)):
            sizes = np.diff(run.bounds)
            waiting.append((run.hashes >> np.uint64(64 - 8 * HASH_BYTES), sizes, *(c.slice(run.first, len(sizes)) for c in batch.columns[1:])))
            size += len(run.hashes) + len(sizes)
            if size >= CHUNK_TOKENS:
                yield waiting
                waiting, size = [], 0
    if waiting:
        yield waiting


def count_frequent(docs: DataFrame, order: int) -> tuple[Frequent, int, int]:
    """Counts of frequent sequences in the texts to learn from, and the tokens in these and in all texts."""
    words = find_frequent(docs, order)
    starts = np.cumsum([0, *map(len, words)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(starts[-1] + 2, np.int64)
        for waiting in _chunks(batches):
            sizes = np.concatenate([w[1] for w in waiting])
            learn = np.repeat(np.concatenate([w[2].to_numpy(zero_copy_only=False) for w in waiting]), sizes + 1)
            total[-2:] += learn.sum(), len(learn)
            for k, hashes in enumerate(_sequences(_histories(np.concatenate([w[0] for w in waiting]), sizes, order))):
                if len(words[k]):
                    own = hashes[learn]
                    at = np.minimum(np.searchsorted(words[k], own), len(words[k]) - 1)
                    total[starts[k]:starts[k + 1]] += np.bincount(at[words[k][at] == own], minlength=len(words[k]))
        yield pa.RecordBatch.from_pydict({"k": np.flatnonzero(total), "n": total[total > 0]})

    rows = docs.select("text", "learn").mapInArrow(count, "k long, n long").groupBy("k").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(starts[-1] + 2, np.int64)
    total[[r.k for r in rows]] = [r.n for r in rows]
    total[np.searchsorted(words[0], BEGIN)] = total[np.searchsorted(words[0], END)]  # as many texts begin as end
    return [(w, total[a:b]) for w, a, b in zip(words, starts, starts[1:], strict=False)], int(total[-2]), int(total[-1])


def _part(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name]).cast(f.type, safe=False) if f.name in columns else pa.nulls(size, f.type) for f in PART], schema=PART)


def _weight_limits(vocabulary: np.ndarray, history: np.ndarray, learn: np.ndarray, frequent: Frequent) -> list[tuple[float, float]]:
    """For each length, the least and the greatest weight that sequences have in a trie of all these tokens, 0 included."""
    out = []
    for length, known in enumerate(frequent, 1):
        hashes = vocabulary[history[1]] if length == 1 else _sequences([vocabulary[h] for h in history[:length]])[-1]
        listed = _look_up(hashes, known)
        own = np.sort(hashes[learn & (listed < 0)])
        counts = np.diff(np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))) if len(own) else own
        counts = np.concatenate([[c.min(), c.max()] for c in (counts, listed[listed > 0]) if len(c)] or [[BACKOFF]])
        weights = np.log10(counts / BACKOFF)
        out.append((weights.min(initial=0), weights.max(initial=0)))
    return out


def _score(vocabulary: np.ndarray, history: list[np.ndarray], learn: np.ndarray, text: np.ndarray, size: int,
           frequent: Frequent, limits: list[tuple[float, float]] | None = None) -> tuple[dict[str, np.ndarray], list[tuple], list[tuple]]:
    """Score tokens by their histories, given as numbers of words in ``vocabulary``.

    Returns sums for each of ``size`` texts; the texts, hashes and summands of counts that are
    wanted from elsewhere; and the hashes and counts of sequences that others may want.
    """
    top = len(history)
    columns = [history[1], history[0], *history[2:]]
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    learned, text = np.append(0, np.cumsum(learn[order])), text[order]
    new = np.zeros(len(order), bool)
    new[0] = True
    groups = []
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
        groups.append(np.flatnonzero(new))
    heads = groups[-1]  # from here on, an entry for each different sequence
    columns = [c[heads] for c in columns]
    words = [vocabulary[c] for c in (columns[1], columns[0], *columns[2:])]
    hashes = _sequences(words)
    listed = [_look_up(words[1], frequent[0]), *(_look_up(h, f) for h, f in zip(hashes[1:], frequent[1:], strict=True))]
    counts = []
    for group, known in zip(groups, listed, strict=True):
        here = np.repeat(np.diff(learned[np.append(group, len(order))]), np.diff(np.append(np.searchsorted(heads, group), len(heads))))
        counts.append(np.where(known >= 0, known, here))

    with np.errstate(divide="ignore"):
        trie = NgramTrie.build(columns, [np.where(c > 0, np.log10(c / BACKOFF), np.nan) for c in counts], limits)
    found = trie.look_up(columns)
    del trie, columns

    spent = lambda count: -np.log10(1 + count / BACKOFF)  # what a context takes from the logarithm
    first = words[1] == BEGIN
    texts = frequent[0][1][np.searchsorted(frequent[0][0], BEGIN)]
    score, open_ = np.zeros(len(heads)), np.ones(len(heads), bool)
    asked = []  # sequences, hashes, what one is added to before the logarithm, sign

    def ask(which: np.ndarray, wanted: np.ndarray, known: tuple[np.ndarray, np.ndarray], unit: float) -> None:
        count = _look_up(wanted, known)
        here = which & (count >= 0)
        score[here] += np.sign(unit) * np.log10(1 + count[here] / abs(unit))
        rest = np.flatnonzero(which & (count < 0))
        asked.append((rest, wanted[rest], unit))

    for length in range(top, 1, -1):
        if length == 2:
            score += open_ * spent(counts[0])
        else:
            score += (open_ & first) * spent(texts)
            if length < top:
                ask(open_ & ~first, _sequences(words[1:length])[-1], frequent[length - 2], -BACKOFF)
        hit = open_ & ~np.isnan(found[length - 1])
        score[hit] += found[length - 1][hit]
        open_ &= ~hit
    ask(open_, words[0], frequent[0], 1.0)
    if top > 2:  # the longest context of the next token
        score += np.where((words[0] != END) & ~np.isnan(found[-2]), spent(BACKOFF * 10 ** found[-2]), 0)

    times = np.diff(np.append(heads, len(order)))
    add = lambda values: np.bincount(text, np.repeat(values, times), size)
    sums = {"known": add(~first & (counts[0] > 0)), "missing": add(open_), "base": add(~first * np.log10(counts[0] + 1)), "score": add(score)}
    wanted = []
    for rows, hashed, unit in asked:
        each = np.repeat(np.arange(len(rows)), times[rows])
        place = np.arange(len(each)) - np.repeat(np.cumsum(times[rows]) - times[rows], times[rows])
        wanted.append((text[heads[rows][each] + place], hashed[each], unit))
    given = []
    for length in range(1, max(2, top - 1)):
        at = np.searchsorted(heads, groups[length - 1])
        at = at[(listed[length - 1][at] < 0) & (counts[length - 1][at] > 0)]
        given.append(((words[1] if length == 1 else hashes[length - 1])[at], counts[length - 1][at], length))
    return sums, wanted, given


def _deal(docs: DataFrame, frequent: Frequent, shards: int) -> DataFrame:
    """The tokens of texts with their histories, packed: a row holds what a chunk of texts has for one shard.

    One more row for each chunk, with a negative shard, holds the texts themselves and what is scored already.
    """
    order = len(frequent)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for waiting in _chunks(batches):
            yield _pack(waiting, row, frequent, shards, order)
            row += sum(len(w[1]) for w in waiting)

    return docs.select("text", "doc_id", "learn").mapInArrow(pack, "shard long, first long, size int, words binary, tokens binary")


def _pack(waiting: list[tuple], first: int, frequent: Frequent, shards: int, order: int) -> pa.RecordBatch:
    sizes = np.concatenate([w[1] for w in waiting])
    doc_ids, learn = (pa.concat_arrays([w[k] for w in waiting]) for k in (2, 3))
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    learned = learn.to_numpy(zero_copy_only=False)[text]
    history = _histories(np.concatenate([w[0] for w in waiting]), sizes, order)
    key, often = history[1], _look_up(history[1], frequent[0]) >= 0
    for hashes, known in zip(_sequences(history)[1:], frequent[1:], strict=True):
        key = np.where(often, hashes, key)
        often &= _look_up(hashes, known) >= 0
    vocabulary, number = np.unique(np.append(history[0], BEGIN), return_inverse=True)
    history = _with_earlier(number[:-1].astype(np.int32), sizes, order, np.int32(number[-1]))

    sums = {}
    if often.any():
        sums = _score(vocabulary, [h[often] for h in history], learned[often], text[often], len(sizes), frequent)[0]
    texts = _part(row=first + np.arange(len(sizes)), doc_id=doc_ids, learn=learn, n=sizes + 1, **sums)
    out = [(-1 - first, first, len(sizes), b"", _to_bytes(texts))]

    rest = np.flatnonzero(~often)
    rest = rest[np.argsort(history[1][rest] * np.int64(len(vocabulary)) + history[0][rest])]
    shard = (mix(key[rest]) % np.uint64(shards)).astype(np.min_scalar_type(shards))
    by_shard = np.argsort(shard, kind="stable")
    rest, shard = rest[by_shard], shard[by_shard]
    tokens = np.stack([*(h[rest] for h in history), (text[rest] * 2 + learned[rest]).astype(np.int32)])
    bounds = [0, *np.flatnonzero(shard[1:] != shard[:-1]) + 1, len(shard)] if len(shard) else []
    number, used = np.zeros(len(vocabulary), np.int32), np.zeros(len(vocabulary), bool)
    press = zstandard.ZstdCompressor(level=1)
    for begin, end in pairwise(bounds):
        own = tokens[:, begin:end]
        used[:] = False
        used[own[:-1]] = True
        words = np.flatnonzero(used)
        number[words] = np.arange(len(words))
        own[:-1] = number[own[:-1]]
        own = own.astype(np.min_scalar_type(own.max()))
        planes = np.ascontiguousarray(own.reshape(-1, 1).view(np.uint8).T)  # all low bytes, then all high ones
        out.append((int(shard[begin]), first, int(end - begin), vocabulary[words].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes(), press.compress(planes.tobytes())))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
        zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()), strict=True)], ["shard", "first", "size", "words", "tokens"])


def _to_bytes(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _score_shard(rows: list[dict], frequent: Frequent, part_tokens: int = PART_TOKENS) -> Iterator[pa.RecordBatch]:
    """Score all tokens of a shard; yields partial sums of texts, counts wanted for them, and counts of sequences.

    Tokens behind different words have no sequence in common, so they are scored in parts of about ``part_tokens``.
    """
    if rows[0]["shard"] < 0:
        for row in rows:
            yield from pa.ipc.open_stream(row["tokens"])
        return
    short = np.frombuffer(b"".join(r["words"] for r in rows), np.uint8).reshape(-1, HASH_BYTES)
    vocabulary, number = np.unique(np.pad(short, ((0, 0), (0, 8 - HASH_BYTES))).view(np.uint64)[:, 0], return_inverse=True)
    number = number.astype(np.int32)
    offset, parts, texts = 0, [], []
    for row in rows:
        planes = np.frombuffer(zstandard.decompress(row["tokens"]), np.uint8)
        width = len(planes) // (row["size"] * (len(frequent) + 1))
        own = np.ascontiguousarray(planes.reshape(width, -1).T).view(f"u{width}").reshape(-1, row["size"])
        parts.append(number[offset:][own[:-1]])
        texts.append(own[-1].astype(np.int64) + 2 * row["first"])
        offset += len(row["words"]) // HASH_BYTES
    history, text = np.concatenate(parts, axis=1), np.concatenate(texts)
    del parts, own
    learn = (text & 1).astype(bool)
    texts, text = np.unique(text >> 1, return_inverse=True)
    text = text.astype(np.int32)
    count = len(text) // part_tokens + 1
    part = history[1] % count
    limits = _weight_limits(vocabulary, history, learn, frequent) if count > 1 else None  # all parts round alike
    total: dict[str, np.ndarray] = {}
    for k in range(count):
        at = np.flatnonzero(part == k)
        if not len(at):
            continue
        sums, wanted, given = _score(vocabulary, [h[at] for h in history], learn[at], text[at], len(texts), frequent, limits)
        total = {name: total.get(name, 0) + values for name, values in sums.items()}
        for rows_of, word, unit in wanted:
            yield _part(row=texts[rows_of], word=word.view(np.int64), added=np.full(len(word), unit))
        for word, n, length in given:
            yield _part(word=word.view(np.int64), n=n, known=np.full(len(word), length))
    yield _part(row=texts, **total)


def _score_shards(batches: Iterator[pa.RecordBatch], frequent: Frequent) -> Iterator[pa.RecordBatch]:
    """Score the shards of a partition in turn; their rows come one shard after another."""
    rows: list[dict] = []
    for batch in batches:
        for new in batch.to_pylist():
            if rows and rows[0]["shard"] != new["shard"]:
                yield from _score_shard(rows, frequent)
                rows = []
            rows.append(new)
    if rows:
        yield from _score_shard(rows, frequent)


def score_texts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``, and ``learn``: whether to learn from it).

    Words are lower-cased (A-Z); every text ends with one more token. Returns ``doc_id``,
    ``learn``, ``n_tokens``, ``n_known`` (tokens that occur in the texts learned from),
    ``train_tokens`` (tokens in these), ``base_score`` (log10 probability by single words with
    one added to every count) and ``score`` (by sequences of up to ``order`` words, at least 2). A NULL or empty text is the end token alone.
    Repeated rows are learned from and scored each for itself. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    frequent, learned, tokens = count_frequent(docs, order)
    shards = tokens // SHARD_TOKENS + 1
    packed = _deal(docs, frequent, shards).repartition(shards, "shard").sortWithinPartitions("shard")
    folder = run_folder(spark, "sequences")
    schema = "row long, doc_id long, learn boolean, n long, known int, missing int, base double, score float, word long, added float"
    packed.mapInArrow(lambda batches: _score_shards(batches, frequent), schema).write.parquet(folder, compression="zstd")

    parts = spark.read.schema(schema).parquet(folder)
    counts = parts.where("row is null").select("word", F.col("n").alias("count"), "known")
    single, single_counts = frequent[0]
    different = counts.where("known = 1").count() + int((single_counts[single != BEGIN] > 0).sum())
    ends = int(single_counts[single == END][0])
    whole = float(np.log10(learned + different + 1))
    sums = ["n", "known", "missing", "base", "score"]
    own = parts.where("row is not null and word is not null").select("row", "word", "added").join(counts.select("word", "count"), "word").select(
        "row", (F.signum("added") * F.log10(1 + F.col("count") / F.abs("added"))).alias("score"))
    texts = (parts.where("word is null").select("row", "doc_id", "learn", *sums).unionByName(own, allowMissingColumns=True)
             .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("learn").alias("learn"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums)))
    return texts.select(
        "doc_id", "learn", F.col("n").alias("n_tokens"), (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(learned).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(ends + 1)) - F.col("n") * whole).alias("base_score"),
        (F.col("score") - F.col("missing") * whole).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of table ``documents``, learned from all folds of seven but one."""
    held_out = in_fold(F.col("doc_id"), 7, 2)
    scores = score_texts(table(spark, folder, "documents").withColumn("learn", ~held_out))
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
