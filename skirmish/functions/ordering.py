"""Numbering rows in a total order without funnelling them through one task.

A window with no PARTITION BY moves every row into a single partition; for
ranking tables with one row per player that does not scale. ``number_rows``
instead range-partitions and sorts the rows (one shuffle), tags each row with
its partition and offset inside it, cuts the lineage with a reliable
checkpoint so the range boundaries cannot change between the two passes, and
adds each partition's starting offset from a table that has one row per
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skirmish.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column numbering all rows in ``order``.

    ``order`` must be a total order (end it with a unique key) for the result
    to be deterministic.
    """
    checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col("_rid"), _ROW_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to number in one task and broadcast.
    starts = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    local = F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    out = (tagged.withColumn("_part", part)
           .join(F.broadcast(starts), "_part")
           .withColumn(name, F.col("_start") + local + 1)
           .drop("_rid", "_part", "_start"))
    return out


def top_per_group(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column],
                  k: int | None, name: str = "position") -> DataFrame:
    """Number rows inside each group and keep the first ``k`` (all when ``k`` is None).

    The ``row_number() <= k`` filter lets Spark apply a partial group limit
    before the shuffle, so a hot group sends only ``k`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w).cast("bigint"))
    if k is not None:
        out = out.filter(F.col(name) <= k)
    return out


def top_rows(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of a total order, numbered 1..k.

    ``orderBy().limit()`` plans as a take-ordered top-k; numbering the at most
    ``k`` survivors in one task is then bounded by ``k``.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The count is a cheap action over a small dimension; beyond the bound the
    frame is returned as is and Spark plans a shuffle join instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
