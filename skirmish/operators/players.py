"""Player profiles and the per-player top lists shown on a profile page.

Every list is computed for all players at once: facts are aggregated to
(player, item) first, then a per-player ``row_number`` keeps the top ``k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skirmish.functions.columns import clock, name_search, percent, ratio
from skirmish.functions.ordering import number_rows, top_per_group
from skirmish.functions.team_mates import shared_rounds
from skirmish.operators.games import SURVIVING_GAMES_SQL, surviving_games
from skirmish.operators.ranking import RANKING_TABLE_SQL, stored_ranking
from skirmish.sources.tables import Tables, on_tables


def _only(df: DataFrame, column: str, player_id: int | None) -> DataFrame:
    return df if player_id is None else df.filter(F.col(column) == player_id)


def line_totals(t: Tables) -> DataFrame:
    """Sums of kills, deaths and score over each player's stat lines (the ranking totals)."""
    return (t.playerstats.filter(F.col("player_id").isNotNull())
            .groupBy("player_id")
            .agg(F.sum("kills").alias("total_kills"), F.sum("deaths").alias("total_deaths"),
                 F.sum("score").alias("total_score")))


@on_tables
def player_profile(t: Tables, player_id: int | None = None) -> DataFrame:
    """Identity, ranking totals, score per round and last seen for every player."""
    players = _only(t.players, "id", player_id)
    ranking = stored_ranking(t).withColumnRenamed("player_id", "id")
    return players.join(ranking, "id", "left").select(
        "id", "name", "keyhash", "inserttime", "rank", "score", "kills", "deaths",
        F.col("kdrate").alias("kd"), ratio("score", "rounds_played").alias("sr"), "tks",
        F.col("rounds_played").alias("rounds"), F.col("first").alias("gold"),
        F.col("second").alias("silver"), F.col("third").alias("bronze"), "repairs",
        F.col("heals").alias("heal_points"), "captures", "attacks", "defences", "objectives",
        F.col("last_visit").alias("last_seen"))


@on_tables
def player_weapons(t: Tables, player_id: int | None = None, k: int = 30) -> DataFrame:
    """Each player's top weapons by kills, as a share of the player's ranking kills."""
    rows = _only(t.kills_weapon.filter(F.col("player_id").isNotNull()), "player_id", player_id)
    per_weapon = rows.groupBy("player_id", "weapon").agg(F.sum("times_used").alias("kills"))
    top = top_per_group(per_weapon, ["player_id"],
                        [F.col("kills").desc_nulls_last(), F.col("weapon").asc_nulls_first()], k)
    return (top.join(line_totals(t), "player_id", "left")
            .select("player_id", "position", "weapon", "kills",
                    percent("kills", "total_kills").alias("pct")))


@on_tables
def player_vehicles(t: Tables, player_id: int | None = None, k: int = 25) -> DataFrame:
    """Each player's vehicles by drive time: rounded seconds, clock time, share of own time."""
    rows = _only(t.drives.filter(F.col("player_id").isNotNull()), "player_id", player_id)
    per_vehicle = rows.groupBy("player_id", "vehicle").agg(F.sum("drivetime").alias("total"))
    mine = rows.groupBy("player_id").agg(F.sum("drivetime").alias("own"))
    seconds = F.bround("total", 0).cast("bigint")
    top = top_per_group(per_vehicle.withColumn("seconds", seconds), ["player_id"],
                        [F.col("seconds").desc_nulls_last(), F.col("vehicle").asc_nulls_first()], k)
    return (top.join(mine, "player_id")
            .select("player_id", "position", "vehicle", "seconds",
                    clock("seconds").alias("time_fmt"),
                    F.round(F.try_divide(F.col("total") * 100, F.nullif("own", F.lit(0.0))), 2)
                    .alias("pct")))


@on_tables
def top_victims(t: Tables, player_id: int | None = None, k: int = 15) -> DataFrame:
    """For every killer, the victims killed most, as a share of the killer's ranking kills."""
    edges = _only(t.kills_player.filter(F.col("player_id").isNotNull()), "player_id", player_id)
    victims = t.players.select(F.col("id").alias("victim_id"), F.col("name").alias("victim_name"))
    per_pair = (edges.groupBy("player_id", "victim_id")
                .agg(F.sum("times_killed").alias("kills"))
                .join(victims, "victim_id"))
    top = top_per_group(per_pair, ["player_id"],
                        [F.col("kills").desc_nulls_last(), F.col("victim_id")], k)
    return (top.join(line_totals(t), "player_id", "left")
            .select("player_id", "position", "victim_id", "victim_name", "kills",
                    percent("kills", "total_kills").alias("pct")))


@on_tables
def top_assassins(t: Tables, player_id: int | None = None, k: int = 15) -> DataFrame:
    """For every victim, the killers seen most, as a share of the victim's ranking deaths."""
    edges = t.kills_player.filter(F.col("victim_id").isNotNull())
    edges = _only(edges, "victim_id", player_id)
    killers = t.players.select(F.col("id").alias("killer_id"), F.col("name").alias("killer_name"))
    per_pair = (edges.groupBy("victim_id", F.col("player_id").alias("killer_id"))
                .agg(F.sum("times_killed").alias("kills"))
                .join(killers, "killer_id"))
    top = top_per_group(per_pair, ["victim_id"],
                        [F.col("kills").desc_nulls_last(), F.col("killer_id")], k)
    totals = line_totals(t).withColumnRenamed("player_id", "victim_id")
    return (top.join(totals, "victim_id", "left")
            .select("victim_id", "position", "killer_id", "killer_name", "kills",
                    percent("kills", "total_deaths").alias("pct")))


@on_tables
def frequent_teammates(t: Tables, player_id: int | None = None, k: int = 15) -> DataFrame:
    """For every player, those most often on their team, as a share of the player's rounds."""
    lines = t.playerstats.select("player_id", "round_id", "team").dropna()
    shared = shared_rounds(lines, k, player_id)
    own = F.col("mate_id") == F.col("player_id")
    # Everyone comes first in their own list, with all their rounds.
    top = top_per_group(shared, ["player_id"], [own.desc(), F.col("rounds").desc(), F.col("mate_id")], k + 1)
    top = top.withColumn("all_rounds", F.max(F.when(own, F.col("rounds"))).over(Window.partitionBy("player_id"))).where(~own)
    names = t.players.select(F.col("id").alias("mate_id"), F.col("name").alias("mate_name"))
    return (top.join(names, "mate_id", "left")
            .select("player_id", (F.col("position") - 1).alias("position"), "mate_id", "mate_name",
                    F.col("rounds").alias("rounds_together"), percent("rounds", "all_rounds").alias("pct")))


@on_tables
def player_map_performance(t: Tables, player_id: int | None = None, k: int = 20) -> DataFrame:
    """Each player's score, kills and deaths per map, best maps first, share of total score."""
    lines = _only(t.playerstats.filter(F.col("player_id").isNotNull()), "player_id", player_id)
    rounds = t.rounds.select(F.col("id").alias("round_id"), "game_id")
    games = t.games.select(F.col("id").alias("game_id"), F.col("map").alias("map_name"))
    per_map = (lines.select("player_id", "round_id", "score", "kills", "deaths")
               .join(rounds, "round_id").join(games, "game_id")
               .groupBy("player_id", "map_name")
               .agg(F.sum("score").alias("score"), F.sum("kills").alias("kills"),
                    F.sum("deaths").alias("deaths")))
    top = top_per_group(per_map, ["player_id"],
                        [F.col("score").desc_nulls_last(), F.col("map_name").asc_nulls_first()], k)
    return (top.join(line_totals(t), "player_id", "left")
            .select("player_id", "position", "map_name", "score", "kills", "deaths",
                    percent("score", "total_score").alias("pct")))


@on_tables
def player_last_games(t: Tables, player_id: int | None = None, k: int = 20) -> DataFrame:
    """Each player's most recent deduplicated games with the score, kills and deaths made."""
    lines = _only(t.playerstats.filter(F.col("player_id").isNotNull()), "player_id", player_id)
    rounds = t.rounds.select(F.col("id").alias("round_id"), "game_id")
    games = surviving_games(t.games).select(
        F.col("id").alias("game_id"), F.col("starttime").alias("start_time"),
        F.col("servername").alias("server_name"), F.col("modid").alias("mod_name"),
        F.col("map").alias("map_name"), F.col("game_mode").alias("gamemode"))
    per_game = (lines.select("player_id", "round_id", "score", "kills", "deaths")
                .join(rounds, "round_id")
                .groupBy("player_id", "game_id")
                .agg(F.sum("score").alias("score"), F.sum("kills").alias("kills"),
                     F.sum("deaths").alias("deaths"))
                .join(games, "game_id"))
    top = top_per_group(per_game, ["player_id"],
                        [F.col("start_time").desc_nulls_last(), F.col("game_id").desc()], k)
    return top.select("player_id", "position", "game_id", "start_time", "server_name",
                      "mod_name", "map_name", "gamemode", "score", "kills", "deaths")


@on_tables
def player_nicknames(t: Tables, player_id: int | None = None) -> DataFrame:
    """All alias rows of every player by use, repeated rows kept."""
    rows = _only(t.nicknames.filter(F.col("player_id").isNotNull()), "player_id", player_id)
    rows = rows.select("player_id", F.col("nickname").alias("name"),
                       F.col("times_used").alias("usage_count"))
    numbered = top_per_group(rows, ["player_id"],
                             [F.col("usage_count").desc_nulls_last(), F.col("name").asc_nulls_first()],
                             None)
    return numbered.select("player_id", "position", "name", "usage_count")


@on_tables
def player_kits(t: Tables, player_id: int | None = None, k: int = 20) -> DataFrame:
    """Each player's character-kit rows by use, top ``k``; rows are not grouped."""
    rows = _only(t.activities.filter((F.col("kind") == "kit") & F.col("player_id").isNotNull()), "player_id", player_id)
    rows = rows.select("player_id", F.col("item").alias("kit"), F.col("times").alias("usage_count"), "id")
    top = top_per_group(rows, ["player_id"],
                        [F.col("usage_count").desc_nulls_last(), F.col("kit").asc_nulls_first(),
                         F.col("id")], k)
    return top.select("player_id", "position", "kit", "usage_count")


@on_tables
def merge_candidates(t: Tables, name: str = "") -> DataFrame:
    """Identities whose name matches, newest first, with ranking totals; newest is primary."""
    players = t.players.filter(F.col("name").isNotNull() & name_search("name", name))
    ranking = stored_ranking(t).select(
        F.col("player_id").alias("id"), "score", "kills", "deaths", "rounds_played", "rank",
        F.col("last_visit").alias("last_seen"))
    rows = players.join(ranking, "id", "left").select(
        "id", "name", "keyhash", "last_seen", "score", "kills", "deaths", "rounds_played", "rank")
    numbered = number_rows(rows, [F.col("last_seen").desc_nulls_last(), F.col("id").desc()])
    return numbered.select("position", "id", "name", "keyhash", "last_seen", "score", "kills",
                           "deaths", "rounds_played", "rank",
                           (F.col("position") == 1).alias("suggested_primary"))


# Reference SQL (DuckDB). pct rounds half away from zero to 2 places.

PLAYER_PROFILES_SQL = """
SELECT p.id, p.name, p.keyhash, p.inserttime, k.rank, k.score, k.kills, k.deaths, k.kdrate AS kd,
       CAST(sign(k.score) * ((2 * abs(k.score) * 10000 + k.rounds_played)
            // (2 * k.rounds_played)) AS DOUBLE) / 10000 AS sr,
       k.tks, k.rounds_played AS rounds, k."first" AS gold, k."second" AS silver, k."third" AS bronze,
       k.repairs, k.heals AS heal_points, k.captures, k.attacks, k.defences, k.objectives,
       k.last_visit AS last_seen
FROM players p LEFT JOIN (""" + RANKING_TABLE_SQL + """) k ON k.player_id = p.id
"""

PLAYER_WEAPON_SHARES_SQL = """
WITH w AS (SELECT player_id, weapon, sum(times_used) AS kills FROM kills_weapon
           WHERE player_id IS NOT NULL GROUP BY player_id, weapon),
     t AS (SELECT player_id, sum(kills) AS total FROM playerstats GROUP BY player_id),
     n AS (SELECT w.*, row_number() OVER (PARTITION BY w.player_id
                  ORDER BY w.kills DESC NULLS LAST, w.weapon ASC NULLS FIRST) AS position FROM w)
SELECT n.player_id, n.position, n.weapon, n.kills,
       CAST(sign(n.kills) * sign(t.total) * ((2 * abs(n.kills) * 10000 + abs(t.total))
            // nullif(2 * abs(t.total), 0)) AS DOUBLE) / 100 AS pct
FROM n LEFT JOIN t ON t.player_id = n.player_id WHERE n.position <= 30
"""

PLAYER_VEHICLE_TIMES_SQL = """
WITH v AS (SELECT player_id, vehicle, sum(drivetime) AS total FROM drives
           WHERE player_id IS NOT NULL GROUP BY player_id, vehicle),
     o AS (SELECT player_id, sum(drivetime) AS own FROM drives WHERE player_id IS NOT NULL
           GROUP BY player_id),
     n AS (SELECT v.*, CAST(round_even(v.total, 0) AS BIGINT) AS seconds FROM v),
     r AS (SELECT n.*, row_number() OVER (PARTITION BY n.player_id
                  ORDER BY n.seconds DESC NULLS LAST, n.vehicle ASC NULLS FIRST) AS position FROM n)
SELECT r.player_id, r.position, r.vehicle, r.seconds,
       printf('%02d:%02d:%02d', r.seconds // 3600, (r.seconds % 3600) // 60, r.seconds % 60) AS time_fmt,
       round(r.total * 100 / nullif(o.own, 0), 2) AS pct
FROM r JOIN o ON o.player_id = r.player_id WHERE r.position <= 25
"""

TOP_VICTIMS_SQL = """
WITH e AS (SELECT k.player_id, k.victim_id, p.name AS victim_name, sum(k.times_killed) AS kills
           FROM kills_player k JOIN players p ON p.id = k.victim_id
           WHERE k.player_id IS NOT NULL GROUP BY k.player_id, k.victim_id, p.name),
     t AS (SELECT player_id, sum(kills) AS total FROM playerstats GROUP BY player_id),
     n AS (SELECT e.*, row_number() OVER (PARTITION BY e.player_id
                  ORDER BY e.kills DESC NULLS LAST, e.victim_id) AS position FROM e)
SELECT n.player_id, n.position, n.victim_id, n.victim_name, n.kills,
       CAST(sign(n.kills) * sign(t.total) * ((2 * abs(n.kills) * 10000 + abs(t.total))
            // nullif(2 * abs(t.total), 0)) AS DOUBLE) / 100 AS pct
FROM n LEFT JOIN t ON t.player_id = n.player_id WHERE n.position <= 15
"""

TOP_ASSASSINS_SQL = """
WITH e AS (SELECT k.victim_id, k.player_id AS killer_id, p.name AS killer_name,
                  sum(k.times_killed) AS kills
           FROM kills_player k JOIN players p ON p.id = k.player_id
           WHERE k.victim_id IS NOT NULL GROUP BY k.victim_id, k.player_id, p.name),
     t AS (SELECT player_id, sum(deaths) AS total FROM playerstats GROUP BY player_id),
     n AS (SELECT e.*, row_number() OVER (PARTITION BY e.victim_id
                  ORDER BY e.kills DESC NULLS LAST, e.killer_id) AS position FROM e)
SELECT n.victim_id, n.position, n.killer_id, n.killer_name, n.kills,
       CAST(sign(n.kills) * sign(t.total) * ((2 * abs(n.kills) * 10000 + abs(t.total))
            // nullif(2 * abs(t.total), 0)) AS DOUBLE) / 100 AS pct
FROM n LEFT JOIN t ON t.player_id = n.victim_id WHERE n.position <= 15
"""

PLAYER_MAP_SCORES_SQL = """
WITH m AS (SELECT ps.player_id, g.map AS map_name, sum(ps.score) score, sum(ps.kills) kills,
                  sum(ps.deaths) deaths
           FROM playerstats ps JOIN rounds r ON r.id = ps.round_id JOIN games g ON g.id = r.game_id
           WHERE ps.player_id IS NOT NULL GROUP BY ps.player_id, g.map),
     t AS (SELECT player_id, sum(score) AS total FROM playerstats GROUP BY player_id),
     n AS (SELECT m.*, row_number() OVER (PARTITION BY m.player_id
                  ORDER BY m.score DESC NULLS LAST, m.map_name ASC NULLS FIRST) AS position FROM m)
SELECT n.player_id, n.position, n.map_name, n.score, n.kills, n.deaths,
       CAST(sign(n.score) * sign(t.total) * ((2 * abs(n.score) * 10000 + abs(t.total))
            // nullif(2 * abs(t.total), 0)) AS DOUBLE) / 100 AS pct
FROM n LEFT JOIN t ON t.player_id = n.player_id WHERE n.position <= 20
"""

PLAYER_RECENT_GAMES_SQL = """
WITH kept AS (""" + SURVIVING_GAMES_SQL + """),
     pg AS (SELECT ps.player_id, r.game_id, sum(ps.score) score, sum(ps.kills) kills,
                   sum(ps.deaths) deaths
            FROM playerstats ps JOIN rounds r ON r.id = ps.round_id
            WHERE ps.player_id IS NOT NULL GROUP BY ps.player_id, r.game_id),
     n AS (SELECT pg.*, g.starttime, g.servername, g.modid, g.map, g.game_mode,
                  row_number() OVER (PARTITION BY pg.player_id
                       ORDER BY g.starttime DESC NULLS LAST, pg.game_id DESC) AS position
           FROM pg JOIN games g ON g.id = pg.game_id WHERE g.id IN (SELECT id FROM kept))
SELECT player_id, position, game_id, starttime AS start_time, servername AS server_name,
       modid AS mod_name, map AS map_name, game_mode AS gamemode, score, kills, deaths
FROM n WHERE position <= 20
"""

PLAYER_NICKNAMES_SQL = """
SELECT player_id, row_number() OVER (PARTITION BY player_id
           ORDER BY times_used DESC NULLS LAST, nickname ASC NULLS FIRST) AS position,
       nickname AS name, times_used AS usage_count
FROM nicknames WHERE player_id IS NOT NULL
"""

TEAMMATES_SQL = """
WITH l AS (SELECT DISTINCT player_id, round_id, team FROM playerstats
           WHERE player_id IS NOT NULL AND round_id IS NOT NULL AND team IS NOT NULL),
     r AS (SELECT player_id, count(DISTINCT round_id) AS rounds FROM l GROUP BY player_id),
     m AS (SELECT a.player_id, b.player_id AS mate_id, count(DISTINCT a.round_id) AS rounds_together
           FROM l a JOIN l b ON a.round_id = b.round_id AND a.team = b.team AND a.player_id <> b.player_id
           GROUP BY a.player_id, b.player_id),
     n AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY rounds_together DESC, mate_id) AS position FROM m)
SELECT n.player_id, n.position, n.mate_id, p.name AS mate_name, n.rounds_together,
       CAST((2 * n.rounds_together * 10000 + r.rounds) // (2 * r.rounds) AS DOUBLE) / 100 AS pct
FROM n JOIN r USING (player_id) LEFT JOIN players p ON p.id = n.mate_id WHERE n.position <= 15
"""
