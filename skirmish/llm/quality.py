"""Scoring the quality of documents with boosted trees over statistics of their text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.boosted_trees import BoostedTrees
from skirmish.llm.tables import table
from skirmish.llm.words import hash_run, text_runs, windows

SAMPLE = 20_000  # labelled rows that the trees are fitted to, at most
THRESHOLD = 0.3

#: Kinds of characters whose shares describe a text; the rest of ASCII and other letters follow.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",;:", "!?", "#*$%&",
         "|", "<>{}[]()", "\"'`", "@/\\_=+~^-")
_KIND = np.full(256, len(KINDS))
_KIND[128:] = len(KINDS) + 1
for _k, _letters in enumerate(KINDS):
    _KIND[list(_letters.encode())] = _k
_N_KINDS = len(KINDS) + 2


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text: its length, the shares of the kinds of characters, and how words repeat."""
    out = []
    for first, data, offsets in text_runs(texts):
        sizes = np.diff(offsets)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        kinds = np.bincount(owner * _N_KINDS + _KIND[data], minlength=len(sizes) * _N_KINDS).reshape(-1, _N_KINDS)
        words = hash_run(first, data, offsets)
        repeats = np.zeros((len(sizes), 5))
        for k, (_, own) in enumerate(words.texts()):
            if len(own):
                counts = np.unique(own, return_counts=True)[1]
                three = windows(own, 3)
                repeats[k] = (len(own), len(counts) / len(own), counts.max() / len(own), sizes[k] / len(own),
                              len(np.unique(three)) / max(1, len(three)))
        out.append(np.column_stack([np.log1p(sizes), kinds / np.maximum(sizes, 1)[:, None], np.log1p(repeats[:, 0]), repeats[:, 1:]]))
    return np.concatenate(out) if out else np.zeros((0, _N_KINDS + 6))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold by the checksum of its id; rows without an id don't."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def label_sample(labels: DataFrame, name: str, sample: int) -> DataFrame:
    """At most ``sample`` rows of ``labels`` whose column ``name`` is known, chosen by a hash of ``doc_id``."""
    known = labels.where(F.col(name).isNotNull()).select("doc_id", name)
    return known.orderBy(F.xxhash64("doc_id"), "doc_id", name).limit(sample)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> BoostedTrees:
    """Fit trees to at most ``sample`` documents with a ``quality`` label (``doc_id``, ``quality``)."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = text_statistics(batch.column(0)).astype(np.float32)
            ends = np.arange(len(stats) + 1, dtype=np.int32) * stats.shape[1]
            yield pa.RecordBatch.from_pydict({
                "stats": pa.ListArray.from_arrays(pa.array(ends), pa.array(stats.ravel())), "quality": batch.column(1)})

    # The sample is bounded, so it can go to all tasks, and only its texts are looked at.
    chosen = docs.select("doc_id", "text").join(F.broadcast(label_sample(labels, "quality", sample)), "doc_id")
    rows = chosen.select("text", F.col("quality").cast("int")).mapInArrow(describe, "stats array<float>, quality int").toArrow()
    x = np.array(rows["stats"].to_pylist(), np.float32).reshape(len(rows), -1)
    return BoostedTrees.fit(x, rows["quality"].to_numpy().astype(float))


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Give each ``doc_id`` of ``docs`` a ``score`` from 0 to 1, higher for better text.

    ``labels`` (``doc_id``, ``quality``) are what to learn from; NULL labels are left out. NULL
    texts count as empty. Without any usable label every score is 0.5. Other columns are ignored,
    and repeated rows get equal scores.
    """
    model = fit_quality(docs, labels, sample)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "score": model.predict(text_statistics(batch.column(1)))})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, sample: int = SAMPLE) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    model, at = fit_quality(docs, labels, sample), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.predict(text_statistics(batch.column(at))) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of table ``documents``, learned from ``labels`` outside every fifth fold.

    Returns ``doc_id``, ``held_out`` (in the fold that was not learned from), ``score`` and
    ``predicted`` (1 for a score of at least 0.3).
    """
    held_out = in_fold(F.col("doc_id"), 5, 0)
    scores = score_quality(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
