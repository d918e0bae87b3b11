"""Nested reports: one record per game, map or player holding its lists.

Each part is computed for all keys at once by the operators, then folded into
an ordered array per key (``array_sort(collect_list(struct))`` over at most
one key's rows) and left-joined to the key's identity row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skirmish.operators import games, maps, players, telemetry
from skirmish.sources.tables import Tables, on_tables


def nest(df: DataFrame, key: str, name: str, order: str = "position") -> DataFrame:
    """Fold ``df`` into (key, name: array of row structs ordered by ``order``)."""
    fields = [c for c in df.columns if c != key]
    ordered = [order] + [c for c in fields if c != order]
    return df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*ordered))).alias(name))


def _attach(base: DataFrame, key: str, parts: list[DataFrame]) -> DataFrame:
    out = base
    for part in parts:
        out = out.join(part, key, "left")
    return out


@on_tables
def game_report(t: Tables) -> DataFrame:
    """Per game: header, rounds, scoreboard and chat (when a chat table exists)."""
    header = games.game_header(t).withColumnRenamed("id", "game_id")
    parts = [nest(games.game_rounds(t), "game_id", "rounds", "round_no"),
             nest(games.game_scoreboard(t), "game_id", "scoreboard")]
    if t.has("chatlog"):
        from skirmish.operators import chat
        parts.append(nest(chat.game_chat(t), "game_id", "chat"))
    return _attach(header, "game_id", parts)


@on_tables
def map_report(t: Tables) -> DataFrame:
    """Per map: identity, team statistics, best stat lines and top killers (by map id)."""
    names = t.games.filter(F.col("map").isNotNull() & F.col("mapid").isNotNull()).groupBy(
        "mapid").agg(F.min("map").alias("map"))
    team = maps.map_team_stats(t)
    team_struct = team.select("map", F.struct(*[c for c in team.columns if c != "map"]).alias("team_stats"))
    out = names.join(team_struct, "map", "left")
    return _attach(out, "mapid", [nest(maps.map_best_rounds(t), "mapid", "best_rounds"),
                                  nest(maps.map_top_killers(t), "mapid", "top_killers")])


@on_tables
def player_report(t: Tables) -> DataFrame:
    """Per player: profile and totals, nicknames, weapons, vehicles, victims, assassins,
    maps, last games and average ping (1 dp, NULL when unknown)."""
    profile = players.player_profile(t).withColumnRenamed("id", "player_id")
    ping = telemetry.stored_ping_summary(t).select("player_id", F.round("avg_ping", 1).alias("avg_ping"))
    parts = [
        nest(players.player_nicknames(t), "player_id", "nicknames"),
        nest(players.player_weapons(t), "player_id", "weapons"),
        nest(players.player_vehicles(t), "player_id", "vehicles"),
        nest(players.top_victims(t), "player_id", "victims"),
        nest(players.top_assassins(t).withColumnRenamed("victim_id", "player_id"), "player_id",
             "assassins"),
        nest(players.player_map_performance(t), "player_id", "maps"),
        nest(players.player_last_games(t), "player_id", "last_games"),
        ping,
    ]
    return _attach(profile, "player_id", parts)
