"""A manifest of a table as hash trees, with a proof for every row.

Every row becomes a leaf, the SHA-256 of its fields. The leaves of one group (a language, say) form a
tree in the order of an id: ``RUN`` consecutive nodes are hashed into one, level by level. The tops of the
groups' trees are in turn the leaves of one more tree, whose top stands for the whole table. A row's proof are
the nodes beside its path to that top: who knows the top alone can check the row with them.

The trees are built by grouping. The digits of a leaf's rank, to the base ``RUN``, say where it belongs at
each level, so grouping away one digit after the other nests ``DIGITS`` levels in one row, without a shuffle
between them. Such a block holds ``RUN ** DIGITS`` leaves at most, whatever the size of a group. The tops of
the blocks are ranked nodes again and go through the same step. On the way back, blocks are exploded level by
level, and every node takes along what stood beside it. No join touches single rows: each block is only
given what lies above it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skirmish.functions.ordering import number_rows
from skirmish.llm.tables import run_folder

RUN = 8
DIGITS = 4
BLOCK = RUN**DIGITS
BROADCAST_BYTES = 8 << 20


def digest(*parts: Column) -> Column:
    """The SHA-256 of all parts in turn, in hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def row_hash(values: Sequence[Column]) -> Column:
    """One hash for the fields of a row: each is ``-`` if NULL, else its length in bytes, ``:`` and itself."""
    text = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text))


def _saved(df: DataFrame) -> DataFrame:
    folder = run_folder(df.sparkSession, "manifest")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _nest(nodes: DataFrame) -> DataFrame:
    """Blocks of trees from nodes (``tree``, ``size`` of the tree, ``rank``, ``hash``, ``item``).

    A node of a block is its hash and the run of nodes below. Where a level has one node only, the tree has
    ended, and the node is handed up as it is.
    """
    digits = [F.floor(F.col("rank") / RUN**k).cast("long") % RUN for k in range(DIGITS)]
    rows = nodes.select("tree", "size", F.floor(F.col("rank") / BLOCK).cast("long").alias("block"),
                        *(d.cast("int").alias(f"d{k}") for k, d in enumerate(digits)),
                        F.struct("hash", "item").alias("node")).repartition("tree", "block")
    for k in range(DIGITS):
        above = [f"d{j}" for j in range(k + 1, DIGITS)]
        runs = rows.groupBy("tree", "block", "size", *above).agg(
            F.sort_array(F.collect_list(F.struct(F.col(f"d{k}").alias("place"), "node"))).alias("run"))
        joined = F.sha2(F.concat_ws("", F.col("run.node.hash")), 256)
        top = F.when(F.col("size") > RUN**k, joined).otherwise(F.col("run")[0]["node"]["hash"])
        rows = runs.select("tree", "block", "size", *above, F.struct(top.alias("hash"), "run").alias("node"))
    return rows


def _unnest(blocks: DataFrame) -> DataFrame:
    """The nodes of blocks, each with its ``steps``: what stood left and right of its path, from below upwards.

    Starts from ``steps`` and other columns that the blocks have already.
    """
    rest = [c for c in blocks.columns if c not in ("node", "steps")]
    for k in reversed(range(DIGITS)):
        hashes = blocks.select(*rest, "steps", F.col("node.run.node.hash").alias("hashes"),
                               F.posexplode("node.run").alias("i", "below"))
        beside = F.struct(F.concat_ws("", F.slice("hashes", F.lit(1), F.col("i"))).alias("left"),
                          F.concat_ws("", F.slice("hashes", F.col("i") + 2, F.lit(RUN))).alias("right"))
        blocks = hashes.select(*rest, F.col("below.node").alias("node"), F.when(
            F.col("size") > RUN**k, F.concat(F.array(beside), "steps")).otherwise(F.col("steps")).alias("steps"))
    return blocks


def prove(rows: DataFrame, columns: Sequence[str], group: str, order: str,
          found: Mapping[str, Column] | None = None) -> DataFrame:
    """The proof of every row of a table.

    A leaf covers ``columns``. The trees hold one value of ``group`` each, NULL first, the others by their bytes; within a
    tree, leaves ascend by ``order``, then by their hash, so that rows with equal ids have a fixed place. ``found`` has
    expressions for columns as they are now, if the rows are to be checked against the manifest.

    Returns ``order``, ``leaf``, ``found`` (the leaf of the row as it is now), ``subroot``, ``root`` and ``steps``, one row
    per input row. NULLs are values like others; an empty table gives no rows; columns that aren't named are ignored.
    """
    leaf = row_hash([F.col(c) for c in columns])
    now = {c: (found or {}).get(c, F.col(c)) for c in columns}
    same = F.lit(True)
    for c in found or {}:
        same &= F.col(c).eqNullSafe(now[c])
    leaves = _saved(rows.withColumns({"_leaf": leaf}).select(
        F.col(group).cast("string").alias("group"), F.col(order).alias("id"), F.col("_leaf").alias("hash"),
        F.when(~same, row_hash(list(now.values()))).alias("changed")))
    placed = number_rows(leaves, [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("hash")], "place")
    trees = _saved(placed.groupBy("group").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size")))
    known = trees.agg(F.max("size").alias("largest"), F.count(F.lit(1)).alias("n"),
                      F.sum(F.coalesce(F.octet_length("group"), F.lit(0)) + 32).alias("bytes")).first()
    named = F.broadcast(trees) if (known.bytes or 0) <= BROADCAST_BYTES else trees
    nodes = placed.alias("p").join(named.alias("t"), F.col("p.group").eqNullSafe(F.col("t.group"))).select(
        "tree", "size", (F.col("place") - F.col("tree")).alias("rank"), "hash", F.struct("id", "changed").alias("item"))

    tiers = []

    def climb(nodes: DataFrame, largest: int) -> DataFrame:
        """Nest nodes until every tree is one node; returns these."""
        while True:
            tiers.append(_saved(_nest(nodes)))
            nodes = tiers[-1].select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("rank"),
                                     "node.hash", F.struct("tree", "block").alias("item"))
            if largest <= BLOCK:
                return nodes
            largest = -(-largest // BLOCK)

    tops = climb(nodes, known.largest or 0)
    groups = len(tiers)
    tops = number_rows(tops, [F.col("tree")], "place").select(
        F.lit(0).cast("long").alias("tree"), F.lit(known.n).alias("size"), (F.col("place") - 1).alias("rank"), "hash", "item")
    climb(tops, known.n)

    none = F.array().cast("array<struct<left:string,right:string>>")
    above = tiers[-1].select("size", "node", none.alias("steps"), F.col("node.hash").alias("root"))
    for k in reversed(range(len(tiers))):
        below = _unnest(above)
        if k == groups:
            below = below.withColumn("subroot", F.col("node.hash"))
        if k:
            passed = [c for c in below.columns if c not in ("node", "size")]
            path = below.select("node.item.*", *passed)
            above = tiers[k - 1].join(path, ["tree", "block"]).select("size", "node", *passed)
    return below.select(F.col("node.item.id").alias(order), F.col("node.hash").alias("leaf"),
                        F.coalesce("node.item.changed", "node.hash").alias("found"), "subroot", "root", "steps")


def fold(leaf: Column, steps: Column) -> Column:
    """The top that a leaf leads to with the nodes beside its path."""
    return F.aggregate(steps, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def check_rows(rows: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
               group: str = "lang", order: str = "doc_id", found: Mapping[str, Column] | None = None) -> DataFrame:
    """Check every row as it is now against the manifest of the table (see ``prove``).

    ``proof_sha256`` is the hash of all nodes of the proof; ``folded_root`` is where the row leads now, and ``verified``
    tells whether that is the root.
    """
    proofs = prove(rows, columns, group, order, found)
    beside = F.flatten(F.transform("steps", lambda s: F.array(s["left"], s["right"])))
    return proofs.select(
        order, "leaf", "subroot", "root", F.sha2(F.concat_ws("", beside), 256).alias("proof_sha256"),
        fold(F.col("found"), F.col("steps")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
