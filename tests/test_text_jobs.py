"""Event logs, ban files and clan tags on hand-built files."""

from __future__ import annotations

from helpers import at, tables

from skirmish.operators import bans, chat, clans

LOG = (
    '<bf:event name="createPlayer" timestamp="1.0"><bf:param name="player_id">3</bf:param>'
    '<bf:param name="name">Ann</bf:param></bf:event>\r\n'
    '<bf:event name="chat" timestamp="12.5"><bf:param name="player_id">3</bf:param>'
    '<bf:param name="team">1</bf:param><bf:param name="text"> a &amp; b </bf:param></bf:event>\n'
    '<bf:event name="chat" timestamp="12.9"><bf:param name="text">   </bf:param></bf:event>\n'
    '<bf:event name="chat" timestamp="13.0"><bf:param name="text">hi</bf:param></bf:event>\n'
    '<bf:event name="chat" timestamp="14.0"><bf:param name="text">cut'
)

BAN_FILE = ('"Ann",192.0.2.1,abc,*,"admin",1700000000,0,spam, again\r\n'
            '\r\n'
            'too,short\r\n'
            '"Bo",*,*,*,"mod",1700000001,0\r\n')


def _files(spark):
    return tables(
        spark,
        server_files=[
            {"server_id": "s", "file_name": "ev_20260301_1200.xml", "modified": at(100), "content": LOG},
            {"server_id": "s", "file_name": "ev_20260301_1200.xml", "modified": at(100), "content": LOG},
            {"server_id": "s", "file_name": "ev_20260201_1200.xml", "modified": at(50), "content": LOG},
            {"server_id": "s", "file_name": "ev_20260201_1200.xml.parsed", "modified": at(60), "content": ""},
            {"server_id": "s", "file_name": "serverbanlist.con", "modified": at(0), "content": BAN_FILE},
        ],
        ban_records=[
            {"id": 1, "server_id": "s", "player_name": "ANN", "reason": None, "created_at": at(5)},
            {"id": 2, "server_id": "s", "player_name": "Cy", "reason": "x", "created_at": at(6)},
            {"id": 3, "server_id": "t", "player_name": "Di", "reason": "", "created_at": at(7)},
        ],
    )


def test_chat_events_and_speakers(spark):
    t = _files(spark)
    rows = chat.log_chat_events(t).filter("file_name = 'ev_20260301_1200.xml'").orderBy("seq").collect()
    assert [(r.seq, r.ts, r.slot, r.team, r.text) for r in rows] == \
        [(1, 12.5, 3, 1, "a &amp; b"), (2, 13.0, -1, 0, "hi")]
    live = chat.live_chat(t).orderBy("seq").collect()
    assert [(r.speaker, r.text) for r in live] == [("Ann", "a &amp; b"), ("Player -1", "hi")]
    last = chat.live_chat(t, n=1).collect()
    assert [r.seq for r in last] == [2]


def test_pending_and_latest_logs(spark):
    t = _files(spark)
    assert [r.file_name for r in chat.pending_logs(t).collect()] == ["ev_20260301_1200.xml"]
    latest = chat.latest_logs(t).collect()[0]
    assert (latest.file_name, latest.n_chars) == ("ev_20260301_1200.xml", len(LOG))
    imported = chat.log_ingest(t).collect()
    assert {r.file_name for r in imported} == {"ev_20260301_1200.xml"}


def test_ban_file_entries_and_round_trip(spark):
    t = _files(spark)
    entries = bans.ban_file_entries(t).orderBy("id").collect()
    assert [(e.id, e.name, e.reason, e.banned_by) for e in entries] == \
        [(0, "Ann", "spam, again", "admin"), (2, "Bo", "", "mod")]
    rendered = bans.ban_file_render(t).collect()[0]
    assert rendered.line_count == 3 and rendered.content.endswith("\n")
    again = tables(spark, server_files=[{"server_id": "s", "file_name": "serverbanlist.con",
                                         "modified": at(0), "content": rendered.content}])
    assert bans.ban_file_entries(again).orderBy("id").collect() == entries


def test_ban_list_sync(spark):
    rows = bans.ban_list_sync(_files(spark)).orderBy("server_id", "seq").collect()
    assert [(r.server_id, r.seq, r.id, r.source) for r in rows] == \
        [("s", 1, "0", "server"), ("s", 2, "2", "server"), ("s", 3, "db-2", "db"), ("t", 1, "db-3", "db")]


def test_add_and_remove_bans(spark):
    t = _files(spark)
    lines = bans.ban_files(t.server_files)
    requests = spark.createDataFrame(
        [("s", 0, " Vox ", " griefing ", "", None), ("s", 1, "   ", "x", "1.2.3.4", "k")],
        "server_id string, request_id long, name string, reason string, ip string, keyhash string")
    files, records = bans.add_bans(lines, t.ban_records, requests, "2026-04-01 00:00:00")
    out = files.collect()[0]
    assert out.added == 1
    assert out.content.endswith('"Vox",*,*,*,"admin",2090361600,0,griefing\n')
    assert records.count() == 4
    unban = spark.createDataFrame([("s", 0, "0"), ("s", 1, "db-2"), ("s", 2, "99999"), ("t", 0, "db-9")],
                                  "server_id string, request_id long, target string")
    files, left = bans.remove_bans(lines, t.ban_records, unban)
    result = {r.server_id: r for r in files.collect()}
    assert result["s"].line_count == 2 and result["s"].content.startswith("too,short\n")
    assert result["s"].db_left == 0 and result["t"].db_left == 1
    assert sorted(r.id for r in left.collect()) == [3]


def test_clan_matching_and_tag_edits(spark):
    t = tables(spark,
               players=[{"id": 1, "name": "[RED]x[Blue]", "keyhash": ""},
                        {"id": 2, "name": "a\\b", "keyhash": ""},
                        {"id": 3, "name": "=AxB= c", "keyhash": ""},
                        {"id": 4, "name": None, "keyhash": ""}],
               clan_tags=[{"clan_tag": "[red]"}, {"clan_tag": "[blue]"}, {"clan_tag": "[BLUE] "},
                          {"clan_tag": "\\"}, {"clan_tag": "=A_B="}, {"clan_tag": None}],
               playerstats=[{"id": i, "player_id": i, "score": 10 * i, "kills": i, "deaths": 1,
                             "round_id": 1} for i in (1, 2, 3)])
    assert sorted(r.id for r in clans.clan_members(t).collect()) == [1, 2, 3]
    ranked = {r.clan_tag: r for r in clans.clan_ranking(t).collect()}
    assert ranked["[BLUE] "].members == 1 and ranked["[red]"].members == 1
    assert ranked["=A_B="].total_score == 30
    listed = [r.clan_tag for r in clans.clan_tag_list(t).orderBy("position").collect()]
    assert listed[:2] == [None, "=A_B="]
    requests = spark.createDataFrame(
        list(enumerate([" [NEW] ", "[RED]", "", "  ", "[Solo]", "[solo]"])), "request_id long, clan_tag string")
    added = [r.clan_tag for r in clans.add_clan_tags(t.clan_tags, requests).collect()]
    assert added[-2:] == ["[NEW]", "[Solo]"] and len(added) == 8
    gone = spark.createDataFrame([(0, "[Blue]")], "request_id long, clan_tag string")
    left = [r.clan_tag for r in clans.remove_clan_tags(t.clan_tags, gone).collect()]
    assert sorted(x for x in left if x) == ["=A_B=", "[red]", "\\"] and None in left
