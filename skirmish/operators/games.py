"""Games and rounds: near-duplicate removal, game lists, headers, rounds and scoreboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skirmish.functions.columns import (
    duration_label,
    epoch_seconds,
    seconds_between,
    text_key,
)
from skirmish.functions.frequent_keys import frequent_parts, join_frequent
from skirmish.functions.ordering import number_rows, top_per_group, top_rows
from skirmish.sources.tables import Tables, on_tables

GAME_COLUMNS = ["id", "servername", "map", "starttime"]


def surviving_games(games: DataFrame, tolerance_s: int = 60, bucket_s: int = 3600,
                    same: Sequence[str] = ()) -> DataFrame:
    """Games that no other game with a higher id shadows.

    A game is shadowed when another game on an equal map (letter case and
    trailing spaces ignored, plus any ``same`` columns) with a higher id
    starts at most ``tolerance_s`` seconds away. Shadowed games still shadow
    others, so the rule is a windowed maximum of ids rather than a chain.
    Games with a NULL map or start are never dropped and drop nothing.

    The window is partitioned by (map, time bucket) rather than by map alone,
    so one popular map does not land in a single task. Rows within
    ``tolerance_s`` of a bucket edge are copied into the neighbouring bucket
    as probes, which keeps the result exact.
    """
    if bucket_s <= 2 * tolerance_s:
        raise ValueError("bucket_s must exceed twice the tolerance")
    has_key = F.col("map").isNotNull() & F.col("starttime").isNotNull()
    for c in same:
        has_key = has_key & F.col(c).isNotNull()
    keyed = games.filter(has_key)
    loose = games.filter(~has_key)

    t = epoch_seconds("starttime")
    base = (keyed.select("*", text_key("map").alias("_map"), t.alias("_t"))
            .withColumn("_b", F.floor(F.col("_t") / bucket_s)))
    offset = F.col("_t") - F.col("_b") * bucket_s
    probes = F.array(
        F.struct(F.col("_b").alias("b"), F.lit(True).alias("anchor")),
        F.when(offset <= tolerance_s, F.struct((F.col("_b") - 1).alias("b"), F.lit(False).alias("anchor"))),
        F.when(bucket_s - offset <= tolerance_s,
               F.struct((F.col("_b") + 1).alias("b"), F.lit(False).alias("anchor"))),
    )
    spread = (base.select("*", F.explode(F.filter(probes, lambda p: p.isNotNull())).alias("_p"))
              .select("*", F.col("_p.b").alias("_bucket"), F.col("_p.anchor").alias("_anchor"))
              .drop("_p"))
    w = (Window.partitionBy("_map", "_bucket", *same).orderBy("_t")
         .rangeBetween(-tolerance_s, tolerance_s))
    kept = (spread.withColumn("_max_id", F.max("id").over(w))
            .filter(F.col("_anchor") & (F.col("_max_id") == F.col("id")))
            .drop("_map", "_t", "_b", "_bucket", "_anchor", "_max_id"))
    return kept.unionByName(loose)


@on_tables
def dedup_games(t: Tables, tolerance_s: int = 60) -> DataFrame:
    """Games left after removing sessions that were logged twice."""
    return surviving_games(t.games, tolerance_s).select(*GAME_COLUMNS)


def game_player_counts(t: Tables) -> DataFrame:
    """Distinct non-NULL players per game over the stat lines of its rounds."""
    lines = (t.playerstats.filter(F.col("player_id").isNotNull())
             .select("round_id", "player_id"))
    rounds = t.rounds.filter(F.col("game_id").isNotNull()).select(
        F.col("id").alias("round_id"), "game_id")
    return (lines.join(rounds, "round_id")
            .groupBy("game_id")
            .agg(F.countDistinct("player_id").alias("player_count")))


@on_tables
def list_games(t: Tables, limit: int | None = None, offset: int = 0) -> DataFrame:
    """Deduplicated games newest first, with distinct player counts and the total.

    Without ``limit`` every game is listed with its position; with it, the
    page of positions ``offset + 1 .. offset + limit``. A page has at most 100 games.
    """
    if limit is not None and limit > 100:
        raise ValueError("a page has at most 100 games")
    games = surviving_games(t.games)
    counts = game_player_counts(t)
    total = games.select(F.count(F.lit(1))).scalar()
    listed = (games.join(counts, games.id == counts.game_id, "left")
              .select(
                  "id",
                  F.col("starttime").alias("start_time"),
                  F.col("servername").alias("server_name"),
                  F.col("modid").alias("mod_name"),
                  F.col("map").alias("map_name"),
                  F.col("game_mode").alias("gamemode"),
                  F.coalesce("player_count", F.lit(0)).cast("bigint").alias("player_count"),
              ))
    order = [F.col("start_time").desc_nulls_last(), F.col("id").desc()]
    numbered = number_rows(listed, order)
    if limit is not None:
        numbered = numbered.filter((F.col("position") > offset) & (F.col("position") <= offset + limit))
    return numbered.select("position", "id", "start_time", "server_name", "mod_name", "map_name",
                           "gamemode", "player_count", total.alias("total"))


@on_tables
def game_header(t: Tables, game_id: int | None = None) -> DataFrame:
    """Header fields of every game (near-duplicates included)."""
    games = t.games
    if game_id is not None:
        games = games.filter(F.col("id") == game_id)
    return games.select(
        "id",
        F.col("starttime").alias("start_time"),
        F.col("servername").alias("server_name"),
        F.col("modid").alias("mod_name"),
        F.col("map").alias("map_name"),
        F.col("game_mode").alias("gamemode"),
        "gametime", "maxplayers", "scorelimit",
    )


@on_tables
def game_rounds(t: Tables, game_id: int | None = None) -> DataFrame:
    """Each game's rounds in id order, stored values as they are."""
    rounds = t.rounds.filter(F.col("game_id").isNotNull())
    if game_id is not None:
        rounds = rounds.filter(F.col("game_id") == game_id)
    numbered = top_per_group(rounds, ["game_id"], [F.col("id")], None, name="round_no")
    return numbered.select(
        "game_id", "round_no", "id", "starttime", "endtime", "endtype", "winning_team",
        "start_tickets_team1", "start_tickets_team2", "end_tickets_team1", "end_tickets_team2",
    )


def outcome_columns() -> list:
    """Derived winner, tickets, duration and end-time text of a rounds row."""
    tickets1 = F.coalesce(F.col("end_tickets_team1"), F.lit(0))
    tickets2 = F.coalesce(F.col("end_tickets_team2"), F.lit(0))
    winner = (F.when(F.col("winning_team").isNotNull() & (F.col("winning_team") != 0),
                     F.col("winning_team"))
              .when(tickets1 > tickets2, F.lit(1))
              .when(tickets2 > tickets1, F.lit(2))
              .otherwise(F.lit(0)))
    seconds = F.coalesce(seconds_between("starttime", "endtime"), F.lit(0))
    return [
        winner.cast("bigint").alias("winner"),
        tickets1.cast("bigint").alias("tickets1"),
        tickets2.cast("bigint").alias("tickets2"),
        seconds.cast("bigint").alias("duration_sec"),
        duration_label(seconds).alias("duration"),
        F.coalesce(F.date_format("endtime", "yyyy-MM-dd HH:mm"), F.lit("")).alias("endtime_text"),
    ]


@on_tables
def round_outcomes(t: Tables) -> DataFrame:
    """Winner (stored, else by end tickets), tickets, duration label and end time per round."""
    return t.rounds.select("id", *outcome_columns())


@on_tables
def recent_rounds(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` most recently finished rounds with map, outcome and stat-line count."""
    games = t.games.select(F.col("id").alias("game_id"), "map")
    finished = (t.rounds.filter(F.col("endtime").isNotNull())
                .join(games.select("game_id"), "game_id", "left_semi"))
    latest = top_rows(finished, [F.col("endtime").desc(), F.col("id").desc()], k)
    # The k chosen rounds bound the probe side: count only their stat lines.
    wanted = F.broadcast(latest.select(F.col("id").alias("round_id")))
    lines = (t.playerstats.select("round_id").join(wanted, "round_id", "left_semi")
             .groupBy("round_id").agg(F.count(F.lit(1)).alias("players")))
    out = (latest.join(games, "game_id", "left")
           .join(lines, latest.id == lines.round_id, "left")
           .select("position", "id", "map", *outcome_columns(),
                   F.coalesce("players", F.lit(0)).cast("bigint").alias("players")))
    return out.select("position", "id", "map", "winner", "tickets1", "tickets2", "duration",
                      "players", "endtime_text")


SCOREBOARD_COUNTERS = ["team", "score", "kills", "deaths", "tks", "captures", "attacks",
                       "defences", "objectives", "heals", "repairs"]


@on_tables
def game_scoreboard(t: Tables, game_id: int | None = None) -> DataFrame:
    """Every stat line of each game with the player's name, best score first."""
    rounds = t.rounds.select(F.col("id").alias("round_id"), "game_id")
    if game_id is not None:
        rounds = rounds.filter(F.col("game_id") == game_id)
    rounds = rounds.join(t.games.select(F.col("id").alias("game_id")), "game_id", "left_semi")
    players = t.players.select(F.col("id").alias("player_id"), F.col("name").alias("player_name"))
    lines = join_frequent(t.playerstats.join(rounds, "round_id"), players, "player_id", frequent_parts(t.playerstats, "player_id"))
    numbered = top_per_group(lines, ["game_id"],
                             [F.col("score").desc_nulls_last(), F.col("id")], None)
    return numbered.select("game_id", "position", "id", "round_id", "player_id", "player_name",
                           *SCOREBOARD_COUNTERS)


@on_tables
def site_summary(t: Tables) -> DataFrame:
    """Ranked players, all games, kills of ranked players, and raw identities."""
    known = t.players.select(F.col("id").alias("player_id"))
    ranked = t.playerstats.select("player_id", "kills").join(known, "player_id", "left_semi")
    games = t.games.select(F.count(F.lit(1))).scalar()
    identities = t.players.select(F.count(F.lit(1))).scalar()
    return ranked.agg(
        F.countDistinct("player_id").alias("ranked_players"),
        F.coalesce(F.sum("kills"), F.lit(0)).cast("bigint").alias("kills"),
    ).select("ranked_players", games.alias("games"), "kills", identities.alias("identities"))


# Reference SQL (DuckDB, tables as views under their names), written in the naive
# shape: NOT EXISTS for the band anti-join, plain joins and global row numbers.

SURVIVING_GAMES_SQL = """
SELECT g.id, g.servername, g.map, g.starttime FROM games g
WHERE g.map IS NULL OR g.starttime IS NULL OR NOT EXISTS (
  SELECT 1 FROM games h
  WHERE h.id > g.id AND h.map IS NOT NULL AND h.starttime IS NOT NULL
    AND lower(rtrim(h.map)) = lower(rtrim(g.map))
    AND abs(epoch(h.starttime) - epoch(g.starttime)) <= 60)
"""

GAMES_LIST_SQL = """
WITH kept AS (
  SELECT g.* FROM games g
  WHERE g.map IS NULL OR g.starttime IS NULL OR NOT EXISTS (
    SELECT 1 FROM games h
    WHERE h.id > g.id AND h.map IS NOT NULL AND h.starttime IS NOT NULL
      AND lower(rtrim(h.map)) = lower(rtrim(g.map))
      AND abs(epoch(h.starttime) - epoch(g.starttime)) <= 60)),
counts AS (
  SELECT r.game_id, count(DISTINCT ps.player_id) AS n
  FROM playerstats ps JOIN rounds r ON ps.round_id = r.id
  GROUP BY r.game_id)
SELECT row_number() OVER (ORDER BY k.starttime DESC NULLS LAST, k.id DESC) AS position,
       k.id, k.starttime AS start_time, k.servername AS server_name, k.modid AS mod_name,
       k.map AS map_name, k.game_mode AS gamemode, coalesce(c.n, 0) AS player_count,
       (SELECT count(*) FROM kept) AS total
FROM kept k LEFT JOIN counts c ON c.game_id = k.id
"""

GAME_HEADERS_SQL = """
SELECT id, starttime AS start_time, servername AS server_name, modid AS mod_name,
       map AS map_name, game_mode AS gamemode, gametime, maxplayers, scorelimit
FROM games
"""

GAME_ROUNDS_SQL = """
SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY id) AS round_no, id, starttime,
       endtime, endtype, winning_team, start_tickets_team1, start_tickets_team2,
       end_tickets_team1, end_tickets_team2
FROM rounds WHERE game_id IS NOT NULL
"""

ROUND_OUTCOMES_SQL = """
SELECT id, winner, tickets1, tickets2, s AS duration_sec,
       CASE WHEN s >= 3600 THEN CAST(s // 3600 AS VARCHAR) || 'h ' || CAST((s % 3600) // 60 AS VARCHAR) || 'm'
            WHEN s >= 60 THEN CAST(s // 60 AS VARCHAR) || 'm'
            ELSE CAST(s AS VARCHAR) || 's' END AS duration,
       endtime_text
FROM (
  SELECT id,
         CASE WHEN winning_team IS NOT NULL AND winning_team <> 0 THEN winning_team
              WHEN coalesce(end_tickets_team1, 0) > coalesce(end_tickets_team2, 0) THEN 1
              WHEN coalesce(end_tickets_team2, 0) > coalesce(end_tickets_team1, 0) THEN 2
              ELSE 0 END AS winner,
         coalesce(end_tickets_team1, 0) AS tickets1, coalesce(end_tickets_team2, 0) AS tickets2,
         coalesce(CAST(epoch(endtime) - epoch(starttime) AS BIGINT), 0) AS s,
         coalesce(strftime(endtime, '%Y-%m-%d %H:%M'), '') AS endtime_text
  FROM rounds)
"""

GAME_SCOREBOARD_SQL = """
SELECT r.game_id,
       row_number() OVER (PARTITION BY r.game_id ORDER BY ps.score DESC NULLS LAST, ps.id) AS position,
       ps.id, ps.round_id, ps.player_id, p.name AS player_name, ps.team, ps.score, ps.kills,
       ps.deaths, ps.tks, ps.captures, ps.attacks, ps.defences, ps.objectives, ps.heals, ps.repairs
FROM playerstats ps
JOIN rounds r ON ps.round_id = r.id
JOIN games g ON r.game_id = g.id
JOIN players p ON ps.player_id = p.id
"""

SITE_SUMMARY_SQL = """
SELECT (SELECT count(DISTINCT ps.player_id) FROM playerstats ps
        WHERE ps.player_id IN (SELECT id FROM players)) AS ranked_players,
       (SELECT count(*) FROM games) AS games,
       (SELECT coalesce(sum(ps.kills), 0) FROM playerstats ps
        WHERE ps.player_id IN (SELECT id FROM players)) AS kills,
       (SELECT count(*) FROM players) AS identities
"""

RECENT_ROUNDS_SQL = """
WITH last AS (
  SELECT r.* FROM rounds r
  WHERE r.endtime IS NOT NULL AND r.game_id IN (SELECT id FROM games)
  ORDER BY r.endtime DESC, r.id DESC LIMIT 10)
SELECT row_number() OVER (ORDER BY l.endtime DESC, l.id DESC) AS position, l.id, g.map, o.winner,
       o.tickets1, o.tickets2, o.duration,
       (SELECT count(*) FROM playerstats ps WHERE ps.round_id = l.id) AS players, o.endtime_text
FROM last l JOIN games g ON g.id = l.game_id JOIN (""" + ROUND_OUTCOMES_SQL + """) o ON o.id = l.id
"""
