"""Results that jobs store and others read, continue or rebuild in part."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from helpers import at, tables
from pyspark.sql import functions as F

from skirmish.operators import bans, chat, leaderboards, maps, players, ranking, telemetry
from skirmish.plans import jobs, reports
from skirmish.sources.tables import Tables
from skirmish.streaming import daily_activity, log_stream


def rows(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=str)


def line(player_id, round_id, score, **more):
    return {"id": 100 * round_id + player_id, "player_id": player_id, "round_id": round_id, "score": score, "kills": score, "deaths": 1, **more}


@pytest.fixture(scope="module")
def small(spark, data_dir, tmp_path_factory) -> Tables:
    """A location with its own copies of the tables, beside which jobs may publish."""
    folder = str(tmp_path_factory.mktemp("stats"))
    given = Tables(spark, f"{data_dir}/sf0.001")
    for name in ("players", "rounds", "games", "playerstats", "polls", "clan_tags"):
        given[name].write.parquet(f"{folder}/{name}.parquet")
    return Tables(spark, folder)


def test_boards_read_the_published_ranking_and_days(spark, small):
    fresh = lambda: Tables(spark, small.location)
    boards = {"all": leaderboards.leaderboard, "week": leaderboards.leaderboard_period, "search": leaderboards.search_players}
    before = {name: rows(board(fresh())) for name, board in boards.items()}
    jobs.ranking_refresh(fresh(), small.location)
    jobs.dated_lines_job(fresh(), small.location)
    assert {name: rows(board(fresh())) for name, board in boards.items()} == before
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "playerstats" not in plan(leaderboards.ranked_rows(fresh()))
    week = plan(leaderboards.period_rows(fresh(), "week"))
    assert "playerstats.parquet" not in week and "rounds.parquet" not in week
    assert "PartitionFilters: [isnotnull(day" in week
    # a bundle with other stat lines doesn't use what was computed from the stored ones
    none = fresh().with_frames(playerstats=small.playerstats.limit(0))
    assert leaderboards.leaderboard(none).count() == leaderboards.leaderboard_period(none).count() == 0


def test_player_search_filters_and_order(spark):
    t = tables(spark, players=[{"id": k, "name": n} for k, n in ((1, "Ann"), (2, "anna"), (3, "Bo"), (4, "ANNE"))],
               games=[{"id": 1, "servername": "Red Base"}, {"id": 2, "servername": "Blue"}],
               rounds=[{"id": 1, "game_id": 1, "endtime": at(0)}, {"id": 2, "game_id": 2, "endtime": at(86400)}],
               playerstats=[line(1, 1, 5), line(2, 1, 9), line(2, 2, 1), line(3, 1, 50), line(4, 2, 7)])
    found = lambda **f: [(r.position, r.id, r.score) for r in leaderboards.search_players(t, **f).collect()]
    assert found(name="ann") == [(1, 2, 10), (2, 4, 7), (3, 1, 5)]
    assert found(name="ann", server="red") == [(1, 2, 10), (2, 1, 5)]
    assert found(day=at(0).day) == [(1, 3, 50), (2, 1, 5)]
    assert found(k=1) == [(1, 3, 50)]
    candidates = players.merge_candidates(t, "ann").collect()
    assert [(r.position, r.id, r.score, r.last_seen, r.suggested_primary) for r in candidates] == [
        (1, 4, 7, at(86400), True), (2, 2, 10, at(86400), False), (3, 1, 5, at(0), False)]


def test_merge_rebuilds_only_the_ranking_of_merged_players(spark, tmp_path):
    t = tables(spark, players=[{"id": k, "name": f"p{k}"} for k in range(1, 6)], rounds=[{"id": 1, "endtime": at(0)}],
               playerstats=[line(1, 1, 5), line(2, 1, 9), line(3, 1, 8)])
    stored = ranking.ranking(t).withColumn("score", F.when(F.col("player_id") == 3, 1000).otherwise(F.col("score")))
    stored = stored.unionByName(stored.filter("player_id = 3").withColumns({"player_id": F.lit(5).cast("long"), "score": F.lit(7).cast("long")}))
    mapping = spark.createDataFrame([(2, 1), (4, 5)], "secondary_id long, primary_id long")
    jobs.merge_players_job(t.with_frames(ranking=stored), str(tmp_path), mapping)
    merged = Tables(spark, str(tmp_path))
    # 1 has the lines of 2, 5 has none and keeps its row, and 3 wasn't summed again
    assert rows(merged["ranking"], "player_id", "score", "rank") == [(1, 14, 2), (3, 1000, 1), (5, 7, 3)]
    assert rows(merged["playerstats"], "player_id", "score") == [(1, 5), (1, 9), (3, 8)]
    assert rows(merged["players"], "id") == [(1,), (3,), (5,)]


def test_playtimes_follow_a_merge(spark, tmp_path):
    t = tables(spark, players=[{"id": k, "name": "Ann", "keyhash": "ab"} for k in (1, 2)] + [{"id": 3, "name": "Bo", "keyhash": "cd"}],
               tks=[{"player_id": 1, "victim_id": 3, "times_killed": 2}, {"player_id": 2, "victim_id": 1, "times_killed": 1},
                    {"player_id": None, "victim_id": 2, "times_killed": None}],
               selfkills=[{"player_id": 2, "times_killed": 4}],
               playtimes=[{"player_id": 1, "last_seen": at(9), "playtime": 60}, {"player_id": 2, "last_seen": at(5), "playtime": 30}])
    keep = jobs.identity.merge_mapping(t.players).first().primary_id
    found = rows(jobs.merge_playtimes_job(t, str(tmp_path)), "id", "tks", "tk_deaths", "selfkills", "playtime", "last_seen")
    assert found == [(keep, 3, 1, 4, 90.0, at(9)), (3, None, 2, None, None, None)]
    merged = Tables(spark, str(tmp_path))
    assert rows(merged["tks"]) == sorted([(keep, 3, 2), (keep, keep, 1), (None, keep, None)], key=str)
    assert {"tks", "selfkills", "playtimes"} <= set(jobs.identity.merge_tables(t, spark.createDataFrame([(2, 1)], "secondary_id long, primary_id long")))


def test_reports_hold_the_rows_of_their_parts(small):
    profile = {r.player_id: r for r in reports.player_report(small.with_frames(
        **{n: small.spark.createDataFrame([], s) for n, s in _lifetime_schemas().items()})).collect()}
    games = defaultdict(list)
    for r in players.player_last_games(small).orderBy("player_id", "position").collect():
        games[r.player_id].append(r.score)
    pings = {r.player_id: r.avg_ping for r in telemetry.ping_summary(small).collect()}
    assert len(profile) == small.players.count()
    for player_id, row in profile.items():
        assert [g.score for g in row.last_games or []] == games[player_id]
        assert row.avg_ping == pings.get(player_id)
    best = defaultdict(list)
    for r in maps.map_best_rounds(small).orderBy("mapid", "position").collect():
        best[r.mapid].append((r.score, r.player_id))
    for row in reports.map_report(small).collect():
        assert [(b.score, b.player_id) for b in row.best_rounds or []] == best[row.mapid]


def _lifetime_schemas():
    from skirmish.sources import schemas
    return {n: schemas.ALL[n] for n in ("kills_weapon", "kills_player", "drives", "nicknames", "activities")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_best_lines_and_killers_of_maps(spark, data_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    names = {p.id: p.name for p in t.players.collect()}
    games = {g.id: g for g in t.games.collect() if g.mapid is not None}
    rounds = {r.id: games[r.game_id] for r in t.rounds.collect() if r.game_id in games}
    played = defaultdict(list)
    for s in t.playerstats.collect():
        if s.round_id in rounds and s.player_id in names:
            played[rounds[s.round_id].mapid].append(s)
    best, killers = {}, {}
    for mapid, lines in played.items():
        lines.sort(key=lambda s: (s.score is None, -(s.score or 0), s.id))
        for k, s in enumerate(lines[:3], 1):
            game = rounds[s.round_id]
            best[mapid, k] = (s.score, s.kills, s.deaths, s.tks, s.captures, s.player_id, names[s.player_id], game.servername, game.starttime)
        kills = defaultdict(list)
        for s in lines:
            kills[s.player_id] += [s.kills] * (s.kills is not None)
        order = sorted(kills, key=lambda p: (not kills[p], -sum(kills[p]), p))
        killers |= {(mapid, k): (p, names[p], sum(kills[p]) if kills[p] else None) for k, p in enumerate(order[:20], 1)}
    assert {(r.mapid, r.position): tuple(r)[2:] for r in maps.map_best_rounds(t).collect()} == best
    assert {(r.mapid, r.position): tuple(r)[2:] for r in maps.map_top_killers(t).collect()} == killers


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranking_history(spark, data_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    known = {p.id for p in t.players.collect()}
    weeks = {r.id: r.starttime.date() - dt.timedelta(r.starttime.weekday()) for r in t.rounds.collect() if r.starttime}
    played = defaultdict(list)
    for s in t.playerstats.collect():
        if s.player_id in known and s.round_id in weeks:
            played[weeks[s.round_id]].append(s)
    expected, scores, before = {}, {}, {}
    for week in sorted(played):
        for s in played[week]:
            old = scores.get(s.player_id)
            scores[s.player_id] = old if s.score is None else (old or 0) + s.score
        order = sorted(scores, key=lambda p: (scores[p] is None, -(scores[p] or 0), p))
        ranks = {p: k for k, p in enumerate(order, 1)}
        expected |= {(week, p): (scores[p], k, before[p] - k if p in before else None) for p, k in ranks.items()}
        before = ranks
    assert {(r.week_start, r.player_id): tuple(r)[2:] for r in ranking.ranking_history(t).collect()} == expected


def test_ban_evaders(spark):
    file = '"Ann",*,AA,*,"admin",1,0\n"  ",*,ee,*,"admin",1,0\n"Cy",*,*,*,"admin",1,0\n'
    t = tables(spark, server_files=[{"server_id": "s", "file_name": "serverbanlist.con", "content": file}],
               ban_records=[{"id": 1, "server_id": "x", "player_name": " DEE ", "created_at": at(0)}],
               players=[{"id": k, "name": n, "keyhash": h} for k, n, h in (
                   (1, "ann ", "aa"), (2, "Other", "aA"), (3, None, "bb"), (4, "dee", "BB"), (5, "Ed", "ee"), (6, "Free", ""),
                   (7, "cy", ""), (8, "Guy", "cc"), (9, "Cy", "aa"), (10, " ", "*"))],
               rounds=[{"id": 1, "endtime": at(3)}], playerstats=[line(2, 1, 1)])
    assert rows(bans.ban_evaders(t)) == sorted([(2, "Other", 2, at(3)), (3, None, 1, None), (5, "Ed", 0, None)], key=str)


def test_daily_activity_across_batches(spark, data_dir, tmp_path):
    t = Tables(spark, f"{data_dir}/odd")
    status = telemetry.server_status(t).collect()
    board = defaultdict(set)
    for r in telemetry.live_scoreboard(t).collect():
        board[r.server_id, r.ts.date()] |= {r.name.rstrip(" ").lower()} - {""}
    answered = {p.poll_id: bool(p.payload) for p in t.polls.collect()}
    days = defaultdict(list)
    for s in status:
        days[s.server_id, s.ts.date()].append(s)
    expected = {key: (len(own), sum(answered[s.poll_id] for s in own), max((s.player_count for s in own if s.online), default=None), len(board[key]))
                for key, own in days.items()}
    record = daily_activity._record(str(tmp_path))
    for batch_id in range(3):
        for _ in range(1 + (batch_id == 1)):  # the second batch runs again after a stop
            record(t.polls.filter((F.col("poll_id") % 3 == batch_id) | (F.col("poll_id") % 50 == 0)), batch_id)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in daily_activity.stored_records(spark, str(tmp_path)).collect()} == expected


def test_log_files_are_imported_where_they_lie(spark, data_dir, tmp_path):
    files = Tables(spark, f"{data_dir}/sf0.001").server_files.dropDuplicates(["server_id", "file_name"]).collect()
    folder, out, checkpoint = (str(tmp_path / n) for n in ("files", "out", "checkpoint"))

    def drop(some) -> None:
        for f in some:
            os.makedirs(f"{folder}/{f.server_id}", exist_ok=True)
            with open(f"{folder}/{f.server_id}/{f.file_name}", "w", encoding="utf-8", newline="") as file:
                file.write(f.content)
            os.utime(f"{folder}/{f.server_id}/{f.file_name}", (f.modified.timestamp(),) * 2)

    markers = [f for f in files if f.file_name.endswith(".parsed")]
    logs = [f for f in files if f.file_name.startswith("ev_") and f not in markers]
    for some in (markers + logs[::2], logs[1::2]):  # dropped in two turns, with a stop between them
        drop(some)
        log_stream.start_on_files(spark, folder, out, checkpoint).awaitTermination()
    columns = ["server_id", "file_name", "seq", "ts", "slot", "team", "speaker", "text"]
    expected = chat.log_ingest(Tables(spark, f"{data_dir}/sf0.001"))
    assert rows(spark.read.parquet(f"{out}/chat"), *columns) == rows(expected, *columns)
    newest = {r.server_id: r.file_name for r in log_stream.newest_log_files(spark, folder).collect()}
    assert newest == {r.server_id: r.file_name for r in chat.latest_logs(Tables(spark, f"{data_dir}/sf0.001")).collect()}
