"""Each query against its reference SQL in DuckDB, on the small and the odd tables."""

from __future__ import annotations

import decimal

import duckdb
import pytest

from skirmish.operators import chat, clans, games, leaderboards, maps, players, ranking, telemetry, usage
from skirmish.plans import jobs

TABLES = ["players", "games", "rounds", "playerstats", "kills_weapon", "kills_player", "drives",
          "nicknames", "clan_tags", "polls", "server_files", "ban_records"]

CASES = [
    (games.dedup_games, games.SURVIVING_GAMES_SQL),
    (games.list_games, games.GAMES_LIST_SQL),
    (games.game_header, games.GAME_HEADERS_SQL),
    (games.game_rounds, games.GAME_ROUNDS_SQL),
    (games.round_outcomes, games.ROUND_OUTCOMES_SQL),
    (games.recent_rounds, games.RECENT_ROUNDS_SQL),
    (games.game_scoreboard, games.GAME_SCOREBOARD_SQL),
    (games.site_summary, games.SITE_SUMMARY_SQL),
    (jobs.ranking_refresh, ranking.RANKING_TABLE_SQL),
    (ranking.rebuild_ranking, ranking.REBUILT_RANKING_SQL),
    (ranking.last_seen, ranking.LAST_SEEN_SQL),
    (leaderboards.leaderboard_period, leaderboards.WEEKLY_LEADERBOARD_SQL),
    (leaderboards.leaderboard, leaderboards.ALL_TIME_LEADERBOARD_SQL),
    (leaderboards.leaderboard_total, leaderboards.RANKED_TOTAL_SQL),
    (leaderboards.players_on_server, leaderboards.PLAYERS_ON_SERVER_SQL),
    (players.player_profile, players.PLAYER_PROFILES_SQL),
    (players.player_weapons, players.PLAYER_WEAPON_SHARES_SQL),
    (players.player_vehicles, players.PLAYER_VEHICLE_TIMES_SQL),
    (players.top_victims, players.TOP_VICTIMS_SQL),
    (players.top_assassins, players.TOP_ASSASSINS_SQL),
    (players.frequent_teammates, players.TEAMMATES_SQL),
    (players.player_map_performance, players.PLAYER_MAP_SCORES_SQL),
    (players.player_last_games, players.PLAYER_RECENT_GAMES_SQL),
    (players.player_nicknames, players.PLAYER_NICKNAMES_SQL),
    (maps.distinct_maps, maps.MAP_NAMES_SQL),
    (clans.clan_members, clans.CLAN_MEMBERS_SQL),
    (clans.clan_ranking, clans.CLAN_RANKING_SQL),
    (clans.clan_tag_list, clans.CLAN_TAG_LIST_SQL),
    (usage.weapon_share, usage.WEAPON_SHARES_SQL),
    (usage.vehicle_share, usage.VEHICLE_SHARES_SQL),
    (usage.top_pilots, usage.AIR_KILLS_SQL),
    (chat.pending_logs, chat.PENDING_LOGS_SQL),
    (chat.latest_logs, chat.LATEST_LOGS_SQL),
    (telemetry.uptime_tracking, telemetry.UPTIME_SQL),
]


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    folder, con = tables
    rel = con.sql(sql)
    expected = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    got = [tuple(_norm(x) for x in r) for r in query(spark, folder).select(*rel.columns).collect()]
    assert _sorted(got) == _sorted(expected)
