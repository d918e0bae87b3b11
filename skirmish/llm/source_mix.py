"""Mixing the sources of a corpus to target weights, in fixed-length blocks of words.

The documents of a source, laid end to end, are cut into blocks. A source's target gives the
number of slots that its blocks fill in the mix. Each slot is dealt to an output shard at
random, so the counts of the sources in the shards are multinomial draws, while the total of each source
stays exact. The slots of a source run through a pseudorandom permutation of its
block numbers, once or twice, and a join by number brings in the blocks. All random choices are
hashes, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skirmish.llm.line_rules import SPACE, with_value
from skirmish.llm.tables import run_folder, table

WEIGHTS = (5.0, 2.0, 1.0)
BLOCK_WORDS = 128
SHARD_BLOCKS = 1 << 13
BUCKETS = 1 << 10
SLOT_STEP = 1 << 12


def word_count(text: Column) -> Column:
    """Number of words of a text: every word is reduced to one letter, then the letters are counted."""
    letters = F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]++", "w"), SPACE, "")
    return F.length(letters).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The words that the mix should take from each source.

    ``totals`` has one row per ``source`` with its ``source_size``. Sources by name, NULL last,
    take the weights in turn and divide ``share`` times all words among them. No target exceeds
    ``most`` times its source; what is left over goes to the others by weight. So there is a level
    at which every source takes ``min(most * size, level * weight)``. Sources fill up in the order
    of size by weight. If those before a source were full and it and the rest were not, the level
    would be what remains by the open weight; the right one is the highest of these. Adds
    ``weight`` and ``target``. The windows have one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(most * F.col("source_size")).over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    whole = share * F.sum("source_size").over(Window.partitionBy())
    ranked = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(turn, F.lit(len(weights)))))
    ranked = ranked.withColumn("level", (whole - full) / open_weight)
    ranked = ranked.withColumn("level", F.max("level").over(Window.partitionBy()))
    return ranked.withColumn("target", F.least(most * F.col("source_size"), F.col("level") * F.col("weight"))).drop("level")


def lay_out(docs: DataFrame) -> DataFrame:
    """Place each row of ``docs`` behind the others of its source: ``row``, ``doc_id``, ``source``, ``size``, ``start``.

    ``key`` is a hash of id and text, by which the rows are ordered; ``row`` tells equal rows apart.

    The running total is taken within buckets of a source first, so that a large source is
    shared by many tasks.
    """
    folder = run_folder(docs.sparkSession, "sizes")
    docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("key"),
                F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    sizes = docs.sparkSession.read.parquet(folder).withColumn("bucket", F.pmod("key", F.lit(BUCKETS)))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("size")).select(
        F.col("source").alias("s"), F.col("bucket").alias("b"),
        F.coalesce(F.sum("size").over(before(Window.partitionBy("source").orderBy("bucket"))), F.lit(0)).alias("offset"))
    own = F.coalesce(F.sum("size").over(before(Window.partitionBy("source", "bucket").orderBy("key", "row"))), F.lit(0))
    return (sizes.withColumn("own", own).join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
            .select("row", "key", "doc_id", "source", "size", (F.col("offset") + F.col("own")).alias("start")))


def permuted(index: Column, source: Column, rows: Column, columns: Column, rounds: int = 4) -> Column:
    """A pseudorandom permutation of the numbers below ``rows * columns``.

    The number is a place in a grid; in turn, each coordinate is shifted by a hash of the other.
    """
    x, y = F.floor(index / columns), F.pmod(index, columns)
    for k in range(rounds):
        if k % 2:
            x = F.pmod(x + F.pmod(F.xxhash64(source, y, F.lit(k)), rows), rows)
        else:
            y = F.pmod(y + F.pmod(F.xxhash64(source, x, F.lit(k)), columns), columns)
    return x * columns + y


def draw_slots(sources: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """The slots of the mix: ``source``, its ``block``, and the ``shard`` and ``place`` where it goes.

    ``sources`` has ``source``, ``source_size`` and ``target``.
    """
    size = F.greatest("blocks", F.lit(1))
    grid = (sources.withColumn("blocks", F.ceil(F.col("source_size") / block_words))
            .withColumn("rows", F.ceil(F.sqrt(size))).withColumn("columns", F.ceil(size / F.col("rows")))
            .withColumn("cells", F.col("rows") * F.col("columns"))
            # Cells beyond the last block stay empty, so slots are counted in cells.
            .withColumn("slots", F.when(F.col("blocks") > 0, F.round(F.col("target") / F.col("source_size") * F.col("cells"))).otherwise(0).cast("long"))
            .withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_blocks)))
    steps = grid.where("slots > 0").withColumn("step", F.explode(F.expr(f"sequence(0L, (slots - 1) div {SLOT_STEP})")))
    slots = steps.repartition("source", "step").withColumn(
        "slot", F.explode(F.expr(f"sequence(step * {SLOT_STEP}, least(slots, (step + 1) * {SLOT_STEP}) - 1)")))
    block = permuted(F.pmod("slot", "cells"), F.col("source"), F.col("rows"), F.col("columns"))
    return (slots.withColumn("block", block).where("block < blocks").select(
        "source", "block", F.pmod(F.xxhash64("source", "slot", F.lit("shard")), "shards").alias("shard"),
        F.xxhash64("source", "slot", F.lit("place")).alias("place")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mix the sources of ``docs`` (``doc_id``, ``text``, ``source``) to weights.

    Returns the documents, with ``row``, ``key`` (see ``lay_out``), ``size`` (words), ``source_size``
    and ``target``; and the pieces of the mix: ``shard``, ``place`` (its order there), ``row`` and
    ``key``, and the words of that document from ``begin`` up to ``end``. No document is taken more than
    twice. A NULL text has no words; repeated rows are taken as often as any others.
    """
    laid = lay_out(docs)
    folder = run_folder(docs.sparkSession, "layout")
    laid.write.parquet(folder)
    laid = docs.sparkSession.read.parquet(folder)
    sources = source_targets(laid.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share)
    folder = run_folder(docs.sparkSession, "targets")
    sources.write.parquet(folder)
    sources = docs.sparkSession.read.parquet(folder)

    first, last = F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}")
    parts = laid.where("size > 0").withColumn("block", F.explode(F.sequence(first, last))).select(
        "row", "key", F.col("source").alias("s"), F.col("block").alias("b"),
        F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)).alias("begin"),
        F.least((F.col("block") + 1) * block_words - F.col("start"), "size").alias("end"))
    slots = draw_slots(sources, block_words)
    # Both sides grow with the corpus; Spark can't estimate the slots, so it must be told not to broadcast them.
    pieces = slots.hint("merge").join(parts, (F.col("block") == F.col("b")) & F.col("source").eqNullSafe(F.col("s")))
    known = sources.select(F.col("source").alias("s"), "source_size", "target")
    return (laid.drop("start").join(known, F.col("source").eqNullSafe(F.col("s"))).drop("s"),
            pieces.select("shard", "place", "row", "key", "begin", "end"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                    block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as rows with the columns of ``docs``: each has the part of a text that fills a slot.

    A text whose words go on in another block ends with the white space behind its last word; the end of a document has
    none. ``n_chars``, if there is one, is the length of the part. The blocks of a shard come in random order. In a
    block, only the first part can lack its beginning and only the last one its end.
    """
    _, pieces = mix_sources(docs, weights, share, block_words)
    pieces = pieces.groupBy("key").agg(F.collect_list(F.struct("shard", "place", "begin", "end")).alias("pieces")).alias("p")
    once = docs.withColumn("_key", F.xxhash64("doc_id", "text")).dropDuplicates(["_key"]).alias("d")
    words = F.regexp_extract_all("d.text", F.lit(r"(?:\A[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))

    def parts(words: Column) -> Column:
        return F.transform("p.pieces", lambda p: F.struct(
            p["shard"].alias("shard"), p["place"].alias("place"), (p["begin"] == 0).alias("begins"), (p["end"] < F.size(words)).alias("goes_on"),
            F.array_join(F.slice(words, p["begin"].cast("int") + 1, (p["end"] - p["begin"]).cast("int")), "").alias("text")))

    cut = once.join(pieces, F.col("d._key") == F.col("p.key")).select(
        F.struct(*(F.col(f"d.`{c}`") for c in docs.columns)).alias("doc"), F.explode(with_value(words, parts)).alias("part"))
    text = F.when(F.col("part.goes_on"), F.col("part.text")).otherwise(F.regexp_replace("part.text", r"[\x20\x09-\x0D]+\z", ""))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return (cut.repartition("part.shard").sortWithinPartitions("part.shard", "part.place", "part.begins", "part.goes_on", "doc.doc_id")
            .select(*[new[c].alias(c) if c in new else F.col(f"doc.`{c}`").alias(c) for c in docs.columns]))


def words_taken(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document of table ``documents`` the mix takes, repeats counted."""
    docs, pieces = mix_sources(table(spark, folder, "documents"))
    taken = pieces.groupBy("row").agg(F.sum(F.col("end") - F.col("begin")).alias("taken"))
    return docs.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")
