"""Status replies, segments, ping averages and uptime on hand-built polls."""

from __future__ import annotations

from helpers import at, tables

from skirmish.operators import telemetry


def payload(text: str) -> bytes:
    return text.encode("latin-1")


SAMPLE = (r"\hostname\Test\mapname\hue city\gametype\cq\numplayers\2\tickets_t0\120"
          r"\tickets_t1\-1\player_0\Ann\score_0\7\kills_0\3\deaths_0\\ping_0\50\team_0\1"
          r"\player_1\\final\\")


def test_sample_reply(spark):
    t = tables(spark, polls=[{"server_id": "s", "poll_id": 1, "ts": at(0), "payload": payload(SAMPLE)}])
    st = telemetry.server_status(t).collect()[0]
    assert st.online and st.map_slug == "hue_city" and st.map_display == "Hue City"
    assert (st.tickets_team1, st.tickets_team2, st.player_count, st.max_players) == (120, None, 2, 64)
    assert (st.team1_name, st.team2_name, st.game_mode, st.host) == ("Team 1", "Team 2", "cq", "Test")
    board = telemetry.live_scoreboard(t).collect()
    assert [(r.slot, r.name, r.score, r.kills, r.deaths, r.ping, r.team) for r in board] == \
        [(0, "Ann", 7, 3, 0, 50, 1)]


def test_fields_pairing(spark):
    t = tables(spark, polls=[
        {"server_id": "s", "poll_id": 1, "ts": at(0), "payload": payload(r"\a\1\b\2\a\3\dangling")},
        {"server_id": "s", "poll_id": 2, "ts": at(1), "payload": b""},
        {"server_id": "s", "poll_id": 3, "ts": at(2), "payload": None},
        {"server_id": "s", "poll_id": 3, "ts": at(2), "payload": None},
        {"server_id": "s", "poll_id": 4, "ts": at(3), "payload": payload("x\\k\\\\e\\")},
    ])
    out = {r.poll_id: r for r in telemetry.status_payload_fields(t).collect()}
    assert len(out) == 4
    assert out[1].fields == {"a": "3", "b": "2"} and out[1].n_fields == 2
    assert out[2].fields == {} and out[2].n_fields == 0
    assert out[3].fields is None and out[3].n_fields is None
    assert out[4].fields == {"k": "", "e": ""}


def test_bad_numbers_make_a_poll_offline(spark):
    good = r"\mapname\m\numplayers\1\player_0\Bo\score_0\x"
    t = tables(spark, polls=[
        {"server_id": "s", "poll_id": 1, "ts": at(0), "payload": payload(good)},
        {"server_id": "s", "poll_id": 2, "ts": at(1), "payload": payload(r"\numplayers\two")},
        {"server_id": "s", "poll_id": 3, "ts": at(2), "payload": payload(r"\numplayers\0\player_0\Zed\score_0\x")},
    ])
    out = {r.poll_id: r for r in telemetry.server_status(t).collect()}
    assert not out[1].online and out[1].host is None
    assert not out[2].online
    assert out[3].online and out[3].player_count == 0
    assert telemetry.live_scoreboard(t).count() == 0


def _poll(pid, ts, mapname, t1, pings):
    parts = [rf"\mapname\{mapname}\numplayers\{len(pings)}\tickets_t0\{t1}\tickets_t1\5"]
    for i, (name, ping) in enumerate(pings):
        parts.append(rf"\player_{i}\{name}\ping_{i}\{ping}")
    return {"server_id": "s", "poll_id": pid, "ts": at(ts), "payload": payload("".join(parts))}


def test_segments_and_running_average(spark):
    # Signatures A, A, B, C: segment 1 closes with pings 50, 51; segment 2 with 61; 70 stays open.
    polls = [_poll(1, 0, "a", 10, [("Ann", 50)]), _poll(2, 10, "a", 10, [("Ann", 51), ("Bo", 0)]),
             _poll(3, 20, "a", 9, [("Ann", 61)]), _poll(4, 30, "b", 9, [("Ann", 70)])]
    t = tables(spark, polls=polls, players=[{"id": 4, "name": "ann ", "keyhash": ""},
                                            {"id": 9, "name": "Ann", "keyhash": ""}])
    segs = {r.poll_id: (r.segment, r.closed) for r in telemetry.segment_polls(t).collect()}
    assert segs == {1: (1, True), 2: (1, True), 3: (2, True), 4: (3, False)}
    pings = {(r.segment, r.name): r for r in telemetry.segment_pings(t).collect()}
    assert pings[(1, "Ann")].avg_ping == 50.5 and pings[(1, "Ann")].samples == 2
    assert pings[(1, "Ann")].close_ts == at(20)
    assert pings[(2, "Ann")].avg_ping == 61.0
    assert (1, "Bo") not in pings
    summary = telemetry.ping_summary(t).collect()
    assert [(r.player_id, r.avg_ping, r.sample_count) for r in summary] == [(4, 55.8, 2)]
    overall = telemetry.global_avg_ping(t).collect()[0]
    assert (overall.avg_ping, overall.players) == (55.8, 1)


def test_late_polls_are_dropped_from_the_summary(spark):
    polls = [_poll(1, 0, "a", 10, [("Ann", 50)]), _poll(2, 10, "b", 10, [("Ann", 60)]),
             _poll(3, 5, "c", 10, [("Ann", 99)]), _poll(4, 20, "d", 10, [("Ann", 70)])]
    t = tables(spark, polls=polls, players=[{"id": 1, "name": "Ann", "keyhash": ""}])
    row = telemetry.ping_summary(t).collect()[0]
    assert (row.avg_ping, row.sample_count) == (55.0, 2)


def test_fold_rounds_half_up_in_tenths(spark):
    values = spark.createDataFrame(
        [(1, 1, "s", 1, "n", 503), (1, 2, "s", 2, "n", 500), (1, 3, "s", 3, "n", 500)],
        "player_id long, close_ts long, server_id string, start_ts long, name string, x10 long",
    ).selectExpr("player_id", "timestamp_seconds(close_ts) :: timestamp_ntz AS close_ts", "server_id",
                 "timestamp_seconds(start_ts) :: timestamp_ntz AS start_ts", "name", "x10")
    row = telemetry.fold_ping_values(values).collect()[0]
    # 50.3 -> (50.3 + 50.0) / 2 = 50.15 -> 50.2 -> (50.2 * 2 + 50.0) / 3 = 50.133 -> 50.1
    assert (row.avg_ping, row.sample_count) == (50.1, 3)


def test_uptime(spark):
    t = tables(spark, polls=[
        {"server_id": "a", "poll_id": 1, "ts": at(0), "payload": b"\\x\\1"},
        {"server_id": "a", "poll_id": 2, "ts": at(1), "payload": b"\\x\\1"},
        {"server_id": "a", "poll_id": 2, "ts": at(1), "payload": b"\\x\\1"},
        {"server_id": "a", "poll_id": 3, "ts": at(2), "payload": b""},
        {"server_id": "b", "poll_id": 4, "ts": at(-90 * 86400), "payload": None},
    ])
    out = {r.server_id: (r.probes, r.uptime_pct)
           for r in telemetry.uptime_tracking(t, "2026-03-05 00:00:00").collect()}
    assert out == {"a": (3, 66.7), "b": (0, None)}
