"""Hand-worked cases for games, rounds, ratios and map statistics."""

from __future__ import annotations

from helpers import at, tables

from skirmish.operators import games, leaderboards, maps, ranking


def ids(df):
    return sorted(r.id for r in df.collect())


def test_dedup_chain_keeps_only_the_highest(spark):
    t = tables(spark, games=[{"id": 1, "map": "Hue", "starttime": at(0)},
                             {"id": 2, "map": "hue ", "starttime": at(50)},
                             {"id": 3, "map": "HUE", "starttime": at(100)}])
    assert ids(games.dedup_games(t)) == [3]


def test_dedup_band_is_sixty_seconds_inclusive(spark):
    t = tables(spark, games=[{"id": 1, "map": "A", "starttime": at(0)},
                             {"id": 2, "map": "A", "starttime": at(60)},
                             {"id": 3, "map": "B", "starttime": at(0)},
                             {"id": 4, "map": "B", "starttime": at(61)}])
    assert ids(games.dedup_games(t)) == [2, 3, 4]


def test_dedup_null_map_or_start_survives_and_drops_nothing(spark):
    t = tables(spark, games=[{"id": 1, "map": None, "starttime": at(0)},
                             {"id": 2, "map": None, "starttime": at(0)},
                             {"id": 3, "map": "A", "starttime": None},
                             {"id": 4, "map": "A", "starttime": at(0)}])
    assert ids(games.dedup_games(t)) == [1, 2, 3, 4]


def test_dedup_across_bucket_edges_and_idempotent(spark):
    # 3590 s and 3610 s sit in neighbouring one-hour buckets but 20 s apart.
    rows = [{"id": 1, "map": "A", "starttime": at(3590 - 43200)},
            {"id": 2, "map": "A", "starttime": at(3610 - 43200)},
            {"id": 3, "map": "A", "starttime": at(9000)}]
    t = tables(spark, games=rows)
    once = games.surviving_games(t.games)
    assert ids(once) == [2, 3]
    assert ids(games.surviving_games(once)) == [2, 3]


def test_round_outcomes(spark):
    t = tables(spark, rounds=[
        {"id": 1, "winning_team": 0, "end_tickets_team1": 10, "end_tickets_team2": None},
        {"id": 2, "winning_team": None, "end_tickets_team1": 5, "end_tickets_team2": 5},
        {"id": 3, "winning_team": 2, "end_tickets_team1": 50, "starttime": at(0), "endtime": at(59)},
        {"id": 4, "starttime": at(0), "endtime": at(60)},
        {"id": 5, "starttime": at(0), "endtime": at(3599)},
        {"id": 6, "starttime": at(0), "endtime": at(3600)},
        {"id": 7, "starttime": None, "endtime": at(3600)},
        {"id": 8, "starttime": at(5), "endtime": at(0)},
    ])
    out = {r.id: r for r in games.round_outcomes(t).collect()}
    assert (out[1].winner, out[1].tickets2) == (1, 0)
    assert out[2].winner == 0
    assert out[3].winner == 2
    assert [out[i].duration for i in (3, 4, 5, 6, 7, 8)] == ["59s", "1m", "59m", "1h 0m", "0s", "-5s"]
    assert out[6].endtime_text == "2026-03-01 13:00"
    assert out[1].endtime_text == ""


def _map_fixture(spark):
    lines = [{"id": 1, "player_id": 1, "team": 1, "kills": 1, "deaths": 0, "round_id": 10},
             {"id": 2, "player_id": 2, "team": 1, "kills": 2, "deaths": 1, "round_id": 10},
             {"id": 3, "player_id": 3, "team": 2, "kills": 1, "deaths": 1, "round_id": 10},
             {"id": 4, "player_id": 4, "team": 2, "kills": 1, "deaths": 1, "round_id": 10},
             {"id": 5, "player_id": 5, "team": 2, "kills": 1, "deaths": 2, "round_id": 10}]
    return tables(spark,
                  games=[{"id": 1, "map": "Hue", "mapid": "hue", "starttime": at(0)}],
                  rounds=[{"id": 10, "game_id": 1, "winning_team": 1, "end_tickets_team1": 30}],
                  playerstats=lines,
                  players=[{"id": i, "name": f"p{i}", "keyhash": ""} for i in range(1, 6)])


def test_map_summary_counts_a_win_once_per_line(spark):
    row = maps.map_summary(_map_fixture(spark)).collect()[0]
    assert (row.map, row.rounds, row.red_wins, row.blue_wins, row.total_kills) == ("Hue", 1, 5, 0, 6)


def test_map_team_stats_weights(spark):
    t = _map_fixture(spark)
    row = maps.map_team_stats(t).collect()[0]
    assert (row.red_wins, row.red_kills, row.blue_kills) == (6, 9, 6)
    assert row.avg_red_tickets_win == 30.0
    flat = maps.map_team_stats(t, per_round=True).collect()[0]
    assert (flat.red_wins, flat.red_kills, flat.blue_kills) == (1, 3, 3)


def test_kill_ratio_rounding_and_zero_deaths(spark):
    t = tables(spark,
               players=[{"id": 1, "name": "a", "keyhash": ""}, {"id": 2, "name": "b", "keyhash": ""}],
               playerstats=[{"id": 1, "player_id": 1, "kills": 1, "deaths": 32, "score": 1, "round_id": 1},
                            {"id": 2, "player_id": 2, "kills": 5, "deaths": 0, "score": 3, "round_id": 1},
                            {"id": 3, "player_id": 2, "kills": 0, "deaths": 0, "score": 0, "round_id": 1}])
    out = {r.player_id: r for r in ranking.rebuild_ranking(t).collect()}
    assert out[1].kdrate == 0.0313
    assert out[2].kdrate is None
    assert out[2].rounds_played == 2


def test_period_rounds_are_distinct_and_ranking_rows_are_lines(spark):
    t = tables(spark,
               players=[{"id": 1, "name": "a", "keyhash": ""}],
               rounds=[{"id": 1, "starttime": at(0)}],
               playerstats=[{"id": 1, "player_id": 1, "kills": 1, "score": 5, "round_id": 1},
                            {"id": 2, "player_id": 1, "kills": 1, "score": 5, "round_id": 1}])
    period = leaderboards.leaderboard_period(t, "week", "2026-03-05 00:00:00").collect()[0]
    assert (period.rounds, period.sr) == (1, 10.0)
    assert ranking.ranking(t).collect()[0].rounds_played == 2


def test_profile_kept_without_ranking_row(spark):
    from skirmish.operators import players
    t = tables(spark, players=[{"id": 7, "name": "lonely", "keyhash": ""}])
    row = players.player_profile(t).collect()[0]
    assert (row.id, row.rank, row.score, row.sr) == (7, None, None, None)
