"""Near-duplicate documents by the Jaccard similarity of their word shingles.

All documents take part, in three steps:

1. Every distinct shingle set gets keys such that two sets that link share a key. For sets of
   about the same size, at most ``k`` shingles can differ; when the shingles are hashed into
   more than ``k`` groups, some group is the same in both. The key is the content of a group.
   Passages that many documents share don't bring documents together, because the rest of a
   group differs.
2. Sets of about the same size with common keys form families. A large family is cut into
   blocks.
3. Within a family, or a pair of its blocks, an R-tree over count vectors finds the sets that
   can have enough in common, and the sets themselves decide.

Equal sets are joined first and stand for all their documents from then on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.components import components
from skirmish.llm.count_tree import CountTree
from skirmish.llm.tables import ids_to_join, run_folder, table
from skirmish.llm.words import hash_words, mix, sequence_hash, windows

BLOCK_SHINGLES = 1 << 21
BLOCK_SETS = 1 << 12
SHARD_SHINGLES = 1 << 21
CHUNK_KEYS = 1 << 20
KEY_BYTES, NODE_BYTES = 6, 5  # of hashes that only choose what to compare
_SALT = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for words in hash_words(texts):
        for _, own in words.texts():
            if len(own) >= size:
                yield np.unique(windows(own, size))
            else:
                yield np.array([sequence_hash(own)] if len(own) else [], np.uint64)


def fingerprint(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    sums = mix(np.array([mix(shingles).sum(), mix(shingles ^ _SALT).sum()], np.uint64))
    return int((sums[0] ^ sums[1]).view(np.int64))


class Levels:
    """Classes of set sizes; sets that can link are in the same class or in neighbouring ones."""

    def __init__(self, percent: int, most: int = 1 << 40):
        lows = [1]
        while lows[-1] < most:
            lows.append(max(lows[-1] + 1, -(-lows[-1] * 100 // percent)))
        self.lows, self.percent = np.array(lows), percent

    def of(self, size: int) -> list[int]:
        """The levels at which a set of this size meets others: its own class and the one below."""
        own = int(np.searchsorted(self.lows, size, "right")) - 1
        return [own, own - 1] if own else [own]

    def groups(self, level: int) -> tuple[int, int]:
        """Number of groups at a level, and how many of them at least are the same in two sets that link."""
        largest = int(self.lows[level + 1]) - 1
        differ = (100 - self.percent) * (largest + largest * 100 // self.percent) // (100 + self.percent)
        same = 2 + differ // 20
        return differ + same, same


def set_keys(shingles: np.ndarray, levels: Levels, level: int) -> np.ndarray:
    """Keys of a set at a level; two sets that link have one in common at some level."""
    count, same = levels.groups(level)
    group = (shingles >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
    heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    content = np.add.reduceat(mix(shingles), heads)
    keys = mix(content ^ mix(group[heads] + np.uint64(level << 40)))
    if count - len(heads) >= same:
        # The equal groups may all be empty ones: add single shingles, of which two such
        # sets share one among their smallest.
        head = len(shingles) + 1 - -(-len(shingles) * levels.percent // 100)
        keys = np.append(keys, mix(shingles[:head] ^ mix(np.array([level + 1], np.uint64))))
    return keys


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text), ``n_shingles`` and ``set``, the fingerprint of the shingles."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), fingerprint(s)) for s in shingle_sets(batch.column(1), size)]
            sizes, prints = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "text_key": batch.column(2), "n_shingles": pa.array(sizes, pa.int64()), "set": pa.array(prints, pa.int64())})

    return docs.select("doc_id", "text", F.xxhash64("text")).mapInArrow(describe, "doc_id long, text_key long, n_shingles long, set long")


def _near(docs: DataFrame, size: int, percent: int, shards: int) -> DataFrame:
    """Nodes ``a`` and ``b`` (see ``_node``) that have a key in common, once for all copies that a task has.

    Nearly all keys occur once and go no further than to their shard, which has a range of keys. So they are dealt sorted and packed.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, seen = Levels(percent), set()
        nodes: list[int] = []
        found: list[np.ndarray] = []
        waiting = 0
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), size):
                own = fingerprint(shingles)
                if len(shingles) and own not in seen:
                    seen.add(own)
                    for level in levels.of(len(shingles)):
                        nodes.append((own & 0xFFFFFFFFFFFFFFFF) >> 64 - 8 * NODE_BYTES ^ level << 8 * NODE_BYTES - 8)
                        found.append(set_keys(shingles, levels, level))
                        waiting += len(found[-1])
                if waiting >= CHUNK_KEYS:
                    yield _pack_keys(nodes, found, shards)
                    nodes, found, waiting = [], [], 0
        if found:
            yield _pack_keys(nodes, found, shards)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows = None, []
        for batch in batches:
            for number, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if number != shard and rows:
                    yield _common_keys(rows)
                    rows = []
                shard = number
                rows.append(packed.as_py())
        if rows:
            yield _common_keys(rows)

    dealt = docs.select("text").mapInArrow(deal, "shard long, keys binary").repartition(shards, "shard").sortWithinPartitions("shard")
    return dealt.mapInArrow(meet, "a long, b long")


def _pack_keys(nodes: list[int], found: list[np.ndarray], shards: int) -> pa.RecordBatch:
    """Keys with their nodes, a row for each shard: first the lowest bytes of all, then the next ones, so that equal bytes come together."""
    keys, owners = np.concatenate(found), np.repeat(np.array(nodes, np.uint64), [len(k) for k in found])
    order = np.argsort(keys)
    keys, owners = keys[order] >> np.uint64(64 - 8 * KEY_BYTES), owners[order]
    shard = keys * np.uint64(shards) >> np.uint64(8 * KEY_BYTES)
    planes = np.concatenate([keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES], owners.view(np.uint8).reshape(-1, 8)[:, :NODE_BYTES]], axis=1)
    bounds = [0, *np.flatnonzero(shard[1:] != shard[:-1]) + 1, len(shard)]
    press = zstandard.ZstdCompressor(level=1)
    packed = [press.compress(np.ascontiguousarray(planes[a:b].T).tobytes()) for a, b in pairwise(bounds)]
    return pa.RecordBatch.from_pydict({"shard": shard[bounds[:-1]].view(np.int64), "keys": pa.array(packed, pa.binary())})


def _common_keys(rows: list[bytes]) -> pa.RecordBatch:
    """Link every node of a key to the smallest one."""
    planes = np.concatenate([np.frombuffer(zstandard.decompress(r), np.uint8).reshape(KEY_BYTES + NODE_BYTES, -1) for r in rows], axis=1)
    keys, nodes = (np.ascontiguousarray(np.pad(p, ((0, 8 - len(p)), (0, 0))).T).view(np.int64)[:, 0] for p in (planes[:KEY_BYTES], planes[KEY_BYTES:]))
    del planes
    order = np.argsort(keys)
    keys, nodes = keys[order], nodes[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    least = np.repeat(np.minimum.reduceat(nodes, heads), np.diff(np.append(heads, len(keys))))
    other = least != nodes
    return pa.RecordBatch.from_pydict({"a": least[other], "b": nodes[other]})


def _merge(labels: np.ndarray, a: int, others: np.ndarray) -> None:
    """Give everything linked with ``a`` the smallest label among it."""
    found = np.unique(labels[np.append(others, a)])
    if len(found) > 1:
        labels[np.isin(labels, found[1:])] = found[0]


def _link_family(prints: np.ndarray, copies: np.ndarray, sides: np.ndarray, larger: np.ndarray, sets: list[np.ndarray],
                 percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of each set to documents with other sets, and a set standing for those it is linked with."""
    links, labels = np.zeros(len(sets), np.int64), np.arange(len(sets))
    for k, others in CountTree(sets, percent).links(sides, larger):
        links[k] += copies[others].sum()
        links[others] += copies[k]
        _merge(labels, k, others)
    return links, prints[labels]


def _family_links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the sets within each (family, low, high): blocks ``low`` and ``high`` of the family.

    Two sets of the ``larger`` class of a level are compared at the next level instead.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, {}

        def result() -> Iterator[pa.RecordBatch]:
            if len(rows) > 1:
                prints = np.array(list(rows))
                copies, sides, larger, sets = zip(*rows.values(), strict=True)
                links, joined = _link_family(prints, np.array(copies), np.array(sides), np.array(larger), list(sets), percent)
                some = links > 0
                yield pa.RecordBatch.from_pydict({"set": prints[some], "links": links[some], "joined": joined[some]})

        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in range(7)]
            for *at, block, own, copies, larger, shingles in zip(*columns, shingle_sets(batch.column(7), size), strict=True):
                if at != key:
                    yield from result()
                    key, rows = at, {}
                if fingerprint(shingles) == own:  # else another document with the same id
                    rows[own] = copies, int(block != at[1]), larger, shingles
        yield from result()

    keys = ["family", "low", "high"]
    dealt = members.select(*keys, "block", "set", "copies", "larger", "text").repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(compare, "set long, links long, joined long")


def _node() -> Column:
    """A ``set`` at a ``level``, as a number of ``NODE_BYTES``; two that share one by chance are only compared in vain."""
    high = F.shiftrightunsigned("set", 64 - 8 * NODE_BYTES)
    return high.bitwiseXOR(F.shiftleft(F.col("level").cast("long"), 8 * NODE_BYTES - 8))


def near_duplicates(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """Link documents whose sets of ``size``-word shingles are similar, and find what hangs together.

    Two documents link when ``100 * intersection >= percent * union``. Returns one row per row
    of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over
    links) and ``n_links`` (how many other documents it links with). A NULL or blank text has
    no shingles and links with nothing; a text of fewer words is one shingle. Repeated rows
    link like any copies. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "shingles")
    _describe(docs, size).write.parquet(folder)
    described = spark.read.parquet(folder)
    classes = described.where("n_shingles > 0").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"), F.count("*").alias("copies"))

    shingles = described.agg(F.sum("n_shingles")).first()[0] or 0
    families = components(_near(docs, size, percent, shingles // SHARD_SHINGLES + 1))

    # A set has one place in its own class, and one as the larger of two classes.
    lows = F.array(*(F.lit(int(low)) for low in Levels(percent).lows))
    own = F.size(F.filter(lows, lambda low: low <= F.col("n"))) - 1
    places = classes.withColumn("own", own).withColumn("level", F.explode(F.array("own", F.col("own") - 1)))
    members = (places.select("*", _node().alias("node"), (F.col("level") < F.col("own")).alias("larger"))
               .join(families, "node").withColumn("family", F.xxhash64("root", "level")).drop("node", "root", "level", "own"))
    blocks = members.groupBy("family").agg(F.greatest(
        F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_SETS)).alias("blocks"))
    members = (members.join(blocks, "family")
               .withColumn("block", F.pmod(F.xxhash64("set"), "blocks"))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    texts = docs.select("doc_id", "text").join(ids_to_join(members.select("doc_id").distinct()), "doc_id", "left_semi")
    links = _family_links(members.join(texts, "doc_id"), size, percent).checkpoint()

    joined = components(links.select(F.col("set").alias("a"), F.col("joined").alias("b")))
    counted = links.groupBy("set").agg(F.sum("links").alias("links"))
    classes = (classes.join(joined.withColumnRenamed("node", "set"), "set", "left").join(counted, "set", "left")
               .withColumn("root", F.coalesce("root", "set")))
    lowest = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    known = classes.join(lowest, "root").select(
        "set", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (described.join(known, "set", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.col("n_links")).otherwise(0).alias("n_links"), "text_key"))


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the one with the smallest id stays.

    Rows that repeat an id and its text stay once. Rows without an id stay.
    """
    folder = run_folder(docs.sparkSession, "groups")
    near_duplicates(docs, size, percent).where("doc_id is not null").select("doc_id", "text_key", "component_id").write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    # An id may stand for several texts, so the text tells which row goes.
    others = ids_to_join(found.where("doc_id != component_id").select(F.col("doc_id").alias("other"), "text_key").distinct())
    kept = docs.join(others, (docs["doc_id"] == others["other"]) & (F.xxhash64(docs["text"]) == others["text_key"]), "left_anti")
    repeated = ids_to_join(found.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of table ``documents``."""
    return near_duplicates(table(spark, folder, "documents")).drop("text_key")
