"""Rating players by whom they kill.

Every player passes their rating on to those who killed them, in proportion to the kills; so a
kill of a strong player is worth more. The ratings are the fixed point of that rule.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skirmish.session import checkpoint_dir
from skirmish.sources.tables import Tables, on_tables

PASSED_ON = 0.85  # share of a rating that comes from kills; the rest is the same for all
PRECISION = 2e-5  # largest relative change in a round at which the ratings count as settled


@on_tables
def player_strength(t: Tables) -> DataFrame:
    """Each player's ``rating`` (1 on average) and number of different ``victims``.

    The ratings of players whom nobody killed are shared by all. Kills of oneself are ignored.
    Every round is two joins on the kill edges. What is left to change shrinks by ``PASSED_ON`` or
    more in each, so the number of rounds doesn't grow with the number of players.
    """
    checkpoint_dir(t.spark)
    kills = (t.kills_player.filter("player_id != victim_id and times_killed > 0")
             .groupBy("player_id", "victim_id").agg(F.sum("times_killed").alias("times")).checkpoint())
    killed = kills.groupBy("victim_id").agg(F.sum("times").alias("all_times"))
    # Kept as dealt by victim, so that a round moves ratings only, not the edges.
    edges = kills.join(killed, "victim_id").select(
        "player_id", "victim_id", (F.col("times") / F.col("all_times")).alias("share")).repartition(
        int(t.spark.conf.get("spark.sql.shuffle.partitions")), "victim_id").persist(StorageLevel.MEMORY_AND_DISK)
    ends = kills.select("player_id", F.lit(1).alias("victims"), F.lit(False).alias("was_killed")).union(
        kills.select("victim_id", F.lit(0), F.lit(True)))
    ratings = ends.groupBy("player_id").agg(
        F.sum("victims").alias("victims"), F.max("was_killed").alias("was_killed")).withColumn("rating", F.lit(1.0)).checkpoint()

    unbeaten = F.coalesce(F.sum(F.when(~F.col("was_killed"), F.col("rating"))), F.lit(0.0))
    players, shared = ratings.agg(F.count(F.lit(1)), unbeaten).first()
    change = 1.0 if players else 0.0
    while change > PRECISION:
        gained = (edges.join(ratings.select(F.col("player_id").alias("victim_id"), "rating"), "victim_id")
                  .groupBy("player_id").agg(F.sum(F.col("rating") * F.col("share")).alias("gained")))
        new = F.lit(1 - PASSED_ON) + PASSED_ON * (F.coalesce("gained", F.lit(0.0)) + shared / players)
        moved = ratings.withColumnRenamed("rating", "before").join(gained, "player_id", "left").withColumn("rating", new).checkpoint()
        change, shared = moved.agg(F.max(F.abs(F.col("rating") - F.col("before")) / F.col("rating")), unbeaten).first()
        ratings = moved.drop("before", "gained")
    edges.unpersist()
    return ratings.select("player_id", "rating", "victims")
