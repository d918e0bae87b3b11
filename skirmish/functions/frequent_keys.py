"""Sharing the rows of very frequent keys among tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_ROWS = 100_000


def frequent_parts(rows: DataFrame, key: str, part_rows: int = PART_ROWS) -> DataFrame:
    """The keys with more than ``part_rows`` rows, and ``parts``, into how many their rows are to be cut."""
    return F.broadcast(rows.groupBy(key).agg(F.ceil(F.count("*") / part_rows).alias("parts")).where("parts > 1"))


def join_frequent(rows: DataFrame, names: DataFrame, key: str, frequent: DataFrame) -> DataFrame:
    """Inner join of ``rows`` with ``names`` by ``key``, without a task that has all rows of a frequent key.

    The rows of a key in ``frequent`` are dealt to its parts by their ``id``, and each part gets a copy of the names.
    """
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    dealt = rows.join(frequent, key, "left").withColumn("_part", F.pmod(F.xxhash64("id"), parts)).drop("parts")
    copies = names.join(frequent, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts")
    return dealt.join(copies, [key, "_part"]).drop("_part")
