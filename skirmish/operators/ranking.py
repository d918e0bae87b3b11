"""The all-time ranking: per-player sums over stat lines, last visit and rank."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skirmish.functions.columns import ratio
from skirmish.functions.ordering import number_rows
from skirmish.sources.tables import Tables, on_tables

# Counters the ranking sums, in output order.
RANKING_SUMS = ["score", "kills", "deaths", "tks", "captures", "attacks", "defences",
                "objectives", "heals", "repairs", "first", "second", "third"]


def _sums() -> list:
    return [F.sum(c).alias(c) for c in RANKING_SUMS]


def _select_ids(lines: DataFrame, player_ids: Iterable[int] | DataFrame | None) -> DataFrame:
    if player_ids is None:
        return lines
    if isinstance(player_ids, DataFrame):
        return lines.join(player_ids.select(F.col(player_ids.columns[0]).alias("player_id")),
                          "player_id", "left_semi")
    return lines.filter(F.col("player_id").isin(list(player_ids)))


@on_tables
def rebuild_ranking(t: Tables, player_ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Recompute the ranking sums, kill ratio and line count from the stat lines.

    ``player_ids`` limits the rebuild to some players (a list or a one-column
    frame). Players without stat lines get no row; rank, playtime and last
    visit are not part of this rebuild.
    """
    lines = _select_ids(t.playerstats.filter(F.col("player_id").isNotNull()), player_ids)
    totals = lines.groupBy("player_id").agg(*_sums(), F.count(F.lit(1)).alias("rounds_played"))
    players = t.players.select(F.col("id").alias("player_id"), F.col("name").alias("playername"))
    return (totals.join(players, "player_id")
            .select("player_id", "playername", *RANKING_SUMS[:3],
                    ratio("kills", "deaths").alias("kdrate"), *RANKING_SUMS[3:],
                    F.col("rounds_played").cast("bigint").alias("rounds_played")))


def ranking_rows(t: Tables, player_ids: DataFrame | None = None) -> DataFrame:
    """Ranking rows without rank: sums, kdrate, rounds_played and last_visit per player (or of some players).

    The stat lines are joined to their rounds once (for the end time) and
    aggregated once; the player-level partial aggregation absorbs the heavy
    tail of very active identities before the shuffle.
    """
    rounds = t.rounds.select(F.col("id").alias("round_id"), F.col("endtime"))
    lines = _select_ids(t.playerstats.filter(F.col("player_id").isNotNull()), player_ids)
    totals = (lines.join(rounds, "round_id", "left")
              .groupBy("player_id")
              .agg(*_sums(), F.count(F.lit(1)).alias("rounds_played"),
                   F.max("endtime").alias("last_visit")))
    players = t.players.select(F.col("id").alias("player_id"), F.col("name").alias("playername"))
    return (totals.join(players, "player_id")
            .select("player_id", "playername", *RANKING_SUMS[:3],
                    ratio("kills", "deaths").alias("kdrate"), *RANKING_SUMS[3:],
                    F.col("rounds_played").cast("bigint").alias("rounds_played"), "last_visit"))


@on_tables
def ranking(t: Tables) -> DataFrame:
    """The full ranking table: rank 1.. by score (NULL last), ties by player id."""
    return with_ranks(ranking_rows(t))


def with_ranks(rows: DataFrame) -> DataFrame:
    ranked = number_rows(rows, [F.col("score").desc_nulls_last(), F.col("player_id")], name="rank")
    return ranked.select("player_id", "playername", "rank", *RANKING_SUMS[:3], "kdrate",
                         *RANKING_SUMS[3:], "rounds_played", "last_visit")


def updated_ranking(t: Tables, stored: DataFrame, changed: DataFrame, removed: DataFrame) -> DataFrame:
    """A stored ranking after a change to the stat lines of some players.

    Only the stat lines of the ``changed`` players (ids in the first column) are summed anew; a changed player
    without stat lines keeps the stored row. ``removed`` players leave the ranking. Ranks are given anew.
    """
    rebuilt = ranking_rows(t, changed).checkpoint()
    gone = removed.select(F.col(removed.columns[0]).alias("player_id")).unionByName(rebuilt.select("player_id"))
    kept = stored.join(gone, "player_id", "left_anti").select(*rebuilt.columns)
    return with_ranks(kept.unionByName(rebuilt))


SOURCES = ("playerstats", "rounds", "players")


def stored_ranking(t: Tables) -> DataFrame:
    """The ranking that ``ranking_refresh`` keeps at the tables' location, else one computed from the stat lines."""
    stored = t.published("ranking", *SOURCES)
    return ranking(t) if stored is None else stored


def stored_totals(t: Tables) -> DataFrame:
    """``stored_ranking`` for queries that need no rank: without a stored one, no rows are sorted."""
    stored = t.published("ranking", *SOURCES)
    return ranking_rows(t) if stored is None else stored


@on_tables
def last_seen(t: Tables) -> DataFrame:
    """Latest round end time per player over the rounds of their stat lines."""
    refs = (t.playerstats.filter(F.col("player_id").isNotNull())
            .select("player_id", "round_id"))
    rounds = t.rounds.select(F.col("id").alias("round_id"), "endtime")
    return (refs.join(rounds, "round_id", "left")
            .groupBy("player_id").agg(F.max("endtime").alias("last_seen")))


@on_tables
def ranking_history(t: Tables) -> DataFrame:
    """Every player's all-time rank at the end of each week with stat lines, and how far it moved since the week before.

    Players stay listed once they have played. Weeks run from Monday to Sunday by the start of a round.
    """
    rounds = t.rounds.filter(F.col("starttime").isNotNull()).select(
        F.col("id").alias("round_id"), F.to_date(F.date_trunc("week", "starttime")).alias("week_start"))
    known = t.players.select(F.col("id").alias("player_id"))
    scores = (t.playerstats.select("player_id", "round_id", "score").join(rounds, "round_id")
              .groupBy("player_id", "week_start").agg(F.sum("score").alias("score")).join(known, "player_id", "left_semi").checkpoint())
    # One row per week: few enough to number in one task and to broadcast.
    weeks = scores.select("week_start").distinct().withColumn("week", F.row_number().over(Window.orderBy("week_start")))
    last = weeks.count()
    own = Window.partitionBy("player_id").orderBy("week")
    sums = scores.join(F.broadcast(weeks), "week_start").select(
        "player_id", F.sum("score").over(own).alias("score"), "week", F.coalesce(F.lead("week").over(own) - 1, F.lit(last)).alias("until"))
    listed = sums.select("player_id", "score", F.explode(F.sequence("week", "until")).alias("week"))
    placed = number_rows(listed, [F.col("week"), F.col("score").desc_nulls_last(), F.col("player_id")], "place")
    first = placed.groupBy("week").agg(F.min("place").alias("first"))
    ranks = placed.join(F.broadcast(first), "week").withColumn("rank", F.col("place") - F.col("first") + 1)
    return ranks.withColumn("rank_change", F.lag("rank").over(own) - F.col("rank")).join(F.broadcast(weeks), "week").select(
        "week_start", "player_id", "score", "rank", "rank_change")


# Reference SQL (DuckDB). Ratios round half away from zero with integer arithmetic:
# sign(n)*sign(d) * ((2*|n|*10^s + |d|) // (2*|d|)) / 10^s.

REBUILT_RANKING_SQL = """
SELECT s.player_id, p.name AS playername, s.score, s.kills, s.deaths,
       CAST(sign(s.kills) * sign(s.deaths) * ((2 * abs(s.kills) * 10000 + abs(s.deaths))
            // nullif(2 * abs(s.deaths), 0)) AS DOUBLE) / 10000 AS kdrate,
       s.tks, s.captures, s.attacks, s.defences, s.objectives, s.heals, s.repairs,
       s."first", s."second", s."third", s.rounds_played
FROM (SELECT player_id, sum(score) score, sum(kills) kills, sum(deaths) deaths, sum(tks) tks,
             sum(captures) captures, sum(attacks) attacks, sum(defences) defences,
             sum(objectives) objectives, sum(heals) heals, sum(repairs) repairs,
             sum("first") AS "first", sum("second") AS "second", sum("third") AS "third", count(*) rounds_played
      FROM playerstats WHERE player_id IS NOT NULL GROUP BY player_id) s
JOIN players p ON p.id = s.player_id
"""

RANKING_TABLE_SQL = """
SELECT b.player_id, b.playername,
       row_number() OVER (ORDER BY b.score DESC NULLS LAST, b.player_id) AS rank,
       b.score, b.kills, b.deaths, b.kdrate, b.tks, b.captures, b.attacks, b.defences,
       b.objectives, b.heals, b.repairs, b."first", b."second", b."third", b.rounds_played,
       (SELECT max(r.endtime) FROM playerstats ps JOIN rounds r ON r.id = ps.round_id
        WHERE ps.player_id = b.player_id) AS last_visit
FROM (""" + REBUILT_RANKING_SQL + """) b
"""

LAST_SEEN_SQL = """
SELECT ps.player_id, max(r.endtime) AS last_seen
FROM playerstats ps LEFT JOIN rounds r ON r.id = ps.round_id
WHERE ps.player_id IS NOT NULL GROUP BY ps.player_id
"""
