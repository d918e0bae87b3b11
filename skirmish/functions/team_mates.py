"""Counting for each player with whom they shared a team."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skirmish.functions.frequent_keys import frequent_parts

PART_ROUNDS = 300_000


def shared_rounds(lines: DataFrame, k: int, player_id: int | None = None, part_rounds: int = PART_ROUNDS) -> DataFrame:
    """``player_id``, ``mate_id`` and in how many ``rounds`` they were on the same team.

    ``lines`` has ``player_id``, ``round_id`` and ``team``. Each player, or only ``player_id``, has a row with themselves, with
    all their rounds, and at least the ``k`` mates with the most rounds, ties by id. Every player gets the lists of
    their teams, so that pairs are only made where they are counted. The rounds of a very active
    player are cut into parts, whose counts are added up.
    """
    teams = lines.groupBy("round_id", "team").agg(F.collect_set("player_id").alias("mates"))
    own = (teams.select(F.explode("mates").alias("player_id"), "round_id", "mates")
           .join(frequent_parts(lines, "player_id", part_rounds), "player_id", "left"))
    if player_id is not None:
        own = own.where(F.col("player_id") == player_id)
    part = F.pmod(F.xxhash64("round_id"), F.coalesce("parts", F.lit(1).cast("long")))
    dealt = own.select("player_id", part.alias("part"), "round_id", F.col("parts").isNotNull().alias("cut"), "mates").repartition("player_id", "part")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not len(batch):
                continue
            group = np.stack([batch.column(c).to_numpy() for c in (0, 1)])
            new = np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1
            if waiting and (group[:, 0] != last).any():
                yield _count_mates(waiting, k)
                waiting = []
            if len(new):
                yield _count_mates([*waiting, batch.slice(0, new[-1])], k)
                waiting = []
            waiting.append(batch.slice(new[-1] if len(new) else 0))
            last = group[:, -1]
        if waiting:
            yield _count_mates(waiting, k)

    counted = dealt.sortWithinPartitions("player_id", "part", "round_id").mapInArrow(count, "player_id long, mate_id long, rounds long")
    return counted.groupBy("player_id", "mate_id").agg(F.sum("rounds").alias("rounds"))


def _count_mates(batches: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """Counts of the mates of whole groups; of a player who isn't cut, only the player and the first ``k``."""
    table = pa.Table.from_batches(batches).combine_chunks()
    player, part, round_id, cut = (table.column(c).to_numpy() for c in range(4))
    lists = table.column(4).combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    mate, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    same = (player[1:] == player[:-1]) & (part[1:] == part[:-1])
    group = np.append(0, np.cumsum(~same))
    again = np.append(False, same & (round_id[1:] == round_id[:-1]))
    owner = np.repeat(group, sizes)
    if again.any():  # on two teams in a round, which counts once
        row = np.repeat(np.cumsum(~again), sizes)
        order = np.lexsort((mate, row))
        owner, mate, row = owner[order], mate[order], row[order]
        first = np.append(True, (mate[1:] != mate[:-1]) | (row[1:] != row[:-1]))
        owner, mate = owner[first], mate[first]
    order = np.lexsort((mate, owner))
    owner, mate = owner[order], mate[order]
    heads = np.flatnonzero(np.append(True, (mate[1:] != mate[:-1]) | (owner[1:] != owner[:-1])))
    rounds = np.diff(np.append(heads, len(mate)))
    owner, mate = owner[heads], mate[heads]

    start = np.flatnonzero(np.append(True, ~same))
    player, cut = player[start], cut[start]
    less = np.where(mate == player[owner], 0, rounds.max() + 1 - rounds)
    order = np.argsort(owner * (rounds.max() + 1) + less, kind="stable")
    owner, mate, rounds = owner[order], mate[order], rounds[order]
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    kept = (place <= k) | cut[owner]
    return pa.RecordBatch.from_pydict({"player_id": player[owner[kept]], "mate_id": mate[kept], "rounds": rounds[kept]})
