"""Leaderboards: all-time and by period, totals, player search and server filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skirmish.functions.columns import name_search, ratio
from skirmish.functions.ordering import number_rows, top_rows
from skirmish.functions.tags import match_tags
from skirmish.operators.ranking import RANKING_TABLE_SQL, stored_ranking, stored_totals
from skirmish.sources.tables import Tables, on_tables

DEFAULT_AS_OF = "2026-04-01 00:00:00"

# Sort keys a leaderboard accepts; anything else falls back to score.
SORT_COLUMNS = {"score": "score", "kills": "kills", "deaths": "deaths", "kd": "kd",
                "rounds": "rounds", "tks": "tks"}

MAX_PAGE = 200


def _as_of(as_of) -> Column:
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(as_of or DEFAULT_AS_OF).cast("timestamp_ntz")


def period_start(period: str, as_of=DEFAULT_AS_OF) -> Column:
    """Start of a trailing period: 7 days or one calendar month before ``as_of``."""
    if period == "week":
        return _as_of(as_of) - F.expr("INTERVAL 7 DAYS")
    if period == "month":
        return _as_of(as_of) - F.expr("INTERVAL 1 MONTH")
    raise ValueError(f"unknown period {period!r}")


def sort_order(sort: str, order: str) -> list[Column]:
    """Ordering for a leaderboard: the chosen column, NULLs lowest, then id ascending."""
    key = F.col(SORT_COLUMNS.get(sort, "score"))
    primary = key.asc_nulls_first() if order == "asc" else key.desc_nulls_last()
    return [primary, F.col("id")]


def _page(rows: DataFrame, order: list[Column], limit: int | None, offset: int,
          max_page: int | None = None) -> DataFrame:
    """All rows numbered, or those of one page; a page larger than allowed is an error."""
    if limit is not None and max_page is not None and limit > max_page:
        raise ValueError(f"a page has at most {max_page} rows")
    numbered = number_rows(rows, order)
    if limit is None:
        return numbered
    return numbered.filter((F.col("position") > offset) & (F.col("position") <= offset + limit))


def clan_member_ids(t: Tables, names: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows of ``names`` whose ``name`` contains some clan tag (LIKE '%tag%', case-insensitive)."""
    members = match_tags(names.select(id_col, "name"), t.clan_tags.select("clan_tag")).select(id_col).distinct()
    return names.join(members, id_col, "left_semi")


def lines_since(t: Tables, start: Column) -> DataFrame:
    """Stat lines of rounds that started at ``start`` or later, from the days concerned if they are stored by day."""
    dated = t.published("dated_lines", "playerstats", "rounds")
    if dated is not None:
        return dated.filter((F.col("day") >= F.to_date(start)) & (F.col("starttime") >= start))
    rounds = t.rounds.filter(F.col("starttime") >= start).select(F.col("id").alias("round_id"))
    return t.playerstats.filter(F.col("player_id").isNotNull()).join(rounds, "round_id", "left_semi")


def period_rows(t: Tables, period: str, as_of=DEFAULT_AS_OF, search: str = "") -> DataFrame:
    """Per-player sums over stat lines of rounds that started in the period."""
    sums = lines_since(t, period_start(period, as_of)).groupBy("player_id").agg(
        F.sum("score").alias("score"), F.sum("kills").alias("kills"),
        F.sum("deaths").alias("deaths"), F.sum("tks").alias("tks"),
        F.countDistinct("round_id").alias("rounds"),
        F.sum("first").alias("gold"), F.sum("second").alias("silver"),
        F.sum("third").alias("bronze"), F.sum("repairs").alias("repairs"),
        F.sum("heals").alias("heal_points"),
    )
    players = t.players.select(F.col("id"), "name").filter(name_search("name", search))
    return (sums.join(players, sums.player_id == players.id)
            .select("id", "name", "score", "kills", "deaths",
                    ratio("kills", "deaths").alias("kd"), ratio("score", "rounds").alias("sr"),
                    "tks", "rounds", "gold", "silver", "bronze", "repairs", "heal_points"))


@on_tables
def leaderboard_period(t: Tables, period: str = "week", as_of=DEFAULT_AS_OF, sort: str = "score",
                       order: str = "desc", search: str = "", limit: int | None = None,
                       offset: int = 0) -> DataFrame:
    """Players ranked over the last week or month of rounds by a chosen statistic."""
    rows = period_rows(t, period, as_of, search)
    numbered = _page(rows, sort_order(sort, order), limit, offset)
    return numbered.select("position", "id", "name", "score", "kills", "deaths", "kd", "sr",
                           "tks", "rounds", "gold", "silver", "bronze", "repairs", "heal_points")


def ranked_rows(t: Tables, search: str = "", clan_only: bool = False, ranks: bool = True) -> DataFrame:
    """Ranking rows under leaderboard names, filtered by search and clan membership."""
    rows = (stored_ranking(t) if ranks else stored_totals(t)).select(
        F.col("player_id").alias("id"), F.col("playername").alias("name"), *["rank"] * ranks, "score",
        "kills", "deaths", F.col("kdrate").alias("kd"),
        ratio("score", "rounds_played").alias("sr"), "tks",
        F.col("rounds_played").alias("rounds"), F.col("first").alias("gold"),
        F.col("second").alias("silver"), F.col("third").alias("bronze"), "repairs",
        F.col("heals").alias("heal_points"), F.col("last_visit").alias("last_seen"))
    rows = rows.filter(name_search("name", search))
    if clan_only:
        rows = clan_member_ids(t, rows)
    return rows


@on_tables
def leaderboard(t: Tables, sort: str = "score", order: str = "desc", search: str = "",
                clan_only: bool = False, limit: int | None = None, offset: int = 0) -> DataFrame:
    """The all-time ranking ordered by a chosen statistic, with stored rank and last seen."""
    rows = ranked_rows(t, search, clan_only)
    numbered = _page(rows, sort_order(sort, order), limit, offset, MAX_PAGE)
    return numbered.select("position", "id", "name", "rank", "score", "kills", "deaths", "kd",
                           "sr", "tks", "rounds", "gold", "silver", "bronze", "repairs",
                           "heal_points", "last_seen")


@on_tables
def leaderboard_total(t: Tables, period: str = "", as_of=DEFAULT_AS_OF, search: str = "",
                      clan_only: bool = False) -> DataFrame:
    """Number of players a leaderboard lists before paging."""
    if period in ("week", "month"):
        rows = period_rows(t, period, as_of, search)
    else:
        known = t.players.select(F.col("id").alias("player_id"), "name")
        ranked = (t.playerstats.filter(F.col("player_id").isNotNull()).select("player_id")
                  .join(known, "player_id", "left_semi").distinct())
        rows = ranked.join(known, "player_id").filter(name_search("name", search))
        if clan_only:
            rows = clan_member_ids(t, rows, "player_id")
    return rows.agg(F.count(F.lit(1)).alias("total"))


@on_tables
def players_on_server(t: Tables, server: str | None = None) -> DataFrame:
    """(server name, player) pairs with the number of distinct rounds played there."""
    games = t.games.filter(F.col("servername").isNotNull()).select(
        F.col("id").alias("game_id"), "servername")
    if server:
        games = games.filter(name_search("servername", server))
    rounds = t.rounds.select(F.col("id").alias("round_id"), "game_id")
    lines = (t.playerstats.filter(F.col("player_id").isNotNull()).select("round_id", "player_id")
             .join(rounds, "round_id").join(games, "game_id"))
    return (lines.groupBy("servername", "player_id")
            .agg(F.countDistinct("round_id").alias("rounds")))


@on_tables
def search_players(t: Tables, name: str = "", server: str = "", day: int | None = None,
                   month: int | None = None, year: int | None = None, k: int = 100) -> DataFrame:
    """The ``k`` top-scoring ranked players matching name, server and last-seen date parts."""
    rows = ranked_rows(t, name, ranks=False)
    if server:
        games = t.games.filter(name_search("servername", server)).select(
            F.col("id").alias("game_id"))
        rounds = t.rounds.select(F.col("id").alias("round_id"), "game_id").join(
            games, "game_id", "left_semi")
        played = (t.playerstats.select(F.col("player_id").alias("id"), "round_id")
                  .join(rounds, "round_id", "left_semi"))
        rows = rows.join(played, "id", "left_semi")
    for part, value in (("day", day), ("month", month), ("year", year)):
        if value:
            fn = {"day": F.dayofmonth, "month": F.month, "year": F.year}[part]
            rows = rows.filter(fn("last_seen") == value)
    top = top_rows(rows, [F.col("score").desc_nulls_last(), F.col("id")], k)
    return top.select("position", "id", "name", "score", "kills", "deaths", "kd", "sr", "tks",
                      "rounds", "last_seen")


# Reference SQL (DuckDB) for the default parameters.

WEEKLY_LEADERBOARD_SQL = """
SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, id) AS position, *
FROM (
  SELECT p.id, p.name, sum(ps.score) score, sum(ps.kills) kills, sum(ps.deaths) deaths,
         CAST(sign(sum(ps.kills)) * sign(sum(ps.deaths)) * ((2 * abs(sum(ps.kills)) * 10000
              + abs(sum(ps.deaths))) // nullif(2 * abs(sum(ps.deaths)), 0)) AS DOUBLE) / 10000 AS kd,
         CAST(sign(sum(ps.score)) * ((2 * abs(sum(ps.score)) * 10000 + count(DISTINCT ps.round_id))
              // (2 * count(DISTINCT ps.round_id))) AS DOUBLE) / 10000 AS sr,
         sum(ps.tks) tks, count(DISTINCT ps.round_id) rounds, sum(ps.first) gold,
         sum(ps.second) silver, sum(ps.third) bronze, sum(ps.repairs) repairs,
         sum(ps.heals) heal_points
  FROM playerstats ps
  JOIN rounds r ON r.id = ps.round_id
  JOIN players p ON p.id = ps.player_id
  WHERE r.starttime >= TIMESTAMP '2026-04-01 00:00:00' - INTERVAL 7 DAY
  GROUP BY p.id, p.name)
"""

ALL_TIME_LEADERBOARD_SQL = """
SELECT row_number() OVER (ORDER BY b.score DESC NULLS LAST, b.player_id) AS position,
       b.player_id AS id, b.playername AS name, b.rank, b.score, b.kills, b.deaths,
       b.kdrate AS kd,
       CAST(sign(b.score) * ((2 * abs(b.score) * 10000 + b.rounds_played)
            // (2 * b.rounds_played)) AS DOUBLE) / 10000 AS sr,
       b.tks, b.rounds_played AS rounds, b."first" AS gold, b."second" AS silver, b."third" AS bronze,
       b.repairs, b.heals AS heal_points, b.last_visit AS last_seen
FROM (""" + RANKING_TABLE_SQL + """) b
"""

PLAYERS_ON_SERVER_SQL = """
SELECT g.servername, ps.player_id, count(DISTINCT ps.round_id) AS rounds
FROM playerstats ps JOIN rounds r ON r.id = ps.round_id JOIN games g ON g.id = r.game_id
WHERE ps.player_id IS NOT NULL AND g.servername IS NOT NULL
GROUP BY g.servername, ps.player_id
"""

RANKED_TOTAL_SQL = """
SELECT count(*) AS total FROM players p
WHERE EXISTS (SELECT 1 FROM playerstats ps WHERE ps.player_id = p.id)
"""
