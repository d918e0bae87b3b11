"""Players with very many stat lines are shared among tasks and counted like any others."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from skirmish.functions.frequent_keys import frequent_parts, join_frequent
from skirmish.functions.team_mates import shared_rounds


def test_a_frequent_key_is_joined_in_parts(spark):
    # Small tables would be broadcast and small tasks put together.
    before = {c: spark.conf.get(c) for c in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        _check_parts(spark)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _check_parts(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 900, 1).otherwise(F.col("id")).alias("player_id"))
    names = spark.createDataFrame([(1, "a"), (950, "b"), (5000, "c")], "player_id long, name string")
    joined = join_frequent(rows, names, "player_id", frequent_parts(rows, "player_id", 100))
    assert sorted(joined.select("id", "name").collect()) == [(k, "a") for k in range(900)] + [(950, "b")]
    largest = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert frequent_parts(rows, "player_id", 100).collect() == [(1, 9)]
    assert largest < 600


def test_shared_rounds_with_players_in_parts_and_on_two_teams(spark):
    rng = random.Random(3)
    lines = [(rng.choice((1, 2, rng.randrange(3, 30))), rng.randrange(60), rng.randrange(1, 3)) for _ in range(900)]
    teams = defaultdict(set)
    for player, round_id, team in lines:
        teams[round_id, team].add(player)
    together = {(a, b, r) for (r, _), team in teams.items() for a in team for b in team}
    expected = Counter((a, b) for a, b, _ in together)
    frame = spark.createDataFrame(lines, "player_id long, round_id long, team long")
    for part_rounds in (20, 10**6):
        found = {(r.player_id, r.mate_id): r.rounds for r in shared_rounds(frame, 100, part_rounds=part_rounds).collect()}
        assert found == expected
