"""Queries without reference SQL against plain-Python readings of their rules,
on the small and the odd tables."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from skirmish.operators import bans, chat, identity, telemetry
from skirmish.sources.tables import Tables

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def t(request, spark, data_dir):
    return Tables(spark, f"{data_dir}/{request.param}")


def test_segment_polls(t):
    status = telemetry.server_status(t).toPandas()
    expected = {}
    for server, polls in status[status.online].groupby("server_id"):
        segment, last = 0, None
        ordered = polls.sort_values(["ts", "poll_id"])
        rows = []
        for p in ordered.itertuples():
            t1 = 0 if pd.isna(p.tickets_team1) else int(p.tickets_team1)
            t2 = 0 if pd.isna(p.tickets_team2) else int(p.tickets_team2)
            sig = f"{p.map_slug}:{t1}:{t2}"
            if sig != last:
                segment += 1
            last = sig
            rows.append((p.poll_id, segment, sig))
        for pid, seg, sig in rows:
            expected[pid] = (seg, sig, seg < segment)
    got = {r.poll_id: (r.segment, r.signature, r.closed) for r in telemetry.segment_polls(t).collect()}
    assert got == expected


def _events(content: str, name: str) -> list[str]:
    pattern = re.compile(r'<bf:event name="%s"[^>]*>.*?</bf:event>' % name, re.S)
    return pattern.findall(content)


def _param(event: str, name: str) -> str | None:
    m = re.search(r'<bf:param[^>]*\bname="%s"[^>]*>(.*?)</bf:param>' % name, event, re.S)
    return m.group(1) if m else None


def _as_int(text: str | None) -> int | None:
    if text is None:
        return None
    try:
        return int(text.strip())
    except ValueError:
        return None


def test_log_chat_and_slots(t):
    files = t.server_files.dropDuplicates(["server_id", "file_name"]).toPandas()
    chat_expected, slot_expected = set(), {}
    for f in files.itertuples():
        if not re.match(r"^ev_.*\.xml$", f.file_name):
            continue
        seq = 0
        for ev in _events(f.content, "chat"):
            if not ev.startswith('<bf:event name="chat" timestamp="'):
                continue
            text = _param(ev, "text")
            if text is None or not text.strip():
                continue
            seq += 1
            ts = float(re.match(r'<bf:event name="chat" timestamp="([^"]*)"', ev).group(1))
            slot = _as_int(_param(ev, "player_id"))
            team = _as_int(_param(ev, "team"))
            chat_expected.add((f.server_id, f.file_name, seq, ts, -1 if slot is None else slot,
                               0 if team is None else team, text.strip()))
        for ev in _events(f.content, "createPlayer"):
            pid, name = _param(ev, "player_id"), _param(ev, "name")
            if pid is not None and re.fullmatch(r"[0-9]+", pid) and name:
                slot_expected[(f.server_id, f.file_name, int(pid))] = name.strip()
    got = {tuple(r) for r in chat.log_chat_events(t).collect()}
    assert got == chat_expected
    slots = {(r.server_id, r.file_name, r.slot): r.name for r in chat.log_player_slots(t).collect()}
    assert slots == slot_expected


def test_ban_entries(t):
    files = t.server_files.dropDuplicates(["server_id", "file_name"]).toPandas()
    expected = set()
    for f in files[files.file_name == "serverbanlist.con"].itertuples():
        lines = [line.strip() for line in re.split(r"\r\n|\r|\n", f.content)]
        for i, line in enumerate(x for x in lines if x):
            parts = line.split(",", 7)
            if len(parts) >= 7:
                expected.add((f.server_id, i, parts[0].strip('"'), parts[1], parts[2],
                              parts[4].strip('"'), parts[5], parts[6], parts[7] if len(parts) > 7 else ""))
    got = {tuple(r) for r in bans.ban_file_entries(t).select(
        "server_id", "id", "name", "ip", "keyhash", "banned_by", "banned_at", "expires", "reason").collect()}
    assert got == expected


def test_identity_clusters(t):
    players = t.players.toPandas()
    parent = {i: i for i in players.id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_key: dict = {}
    for p in players.itertuples():
        keys = []
        if p.keyhash:
            keys.append(("k", p.keyhash.lower()))
        if p.name is not None:
            keys.append(("n", p.name.strip().lower()))
        for key in keys:
            if key in first_by_key:
                a, b = find(first_by_key[key]), find(p.id)
                parent[max(a, b)] = min(a, b)
            else:
                first_by_key[key] = p.id
    groups: dict = {}
    for i in players.id:
        groups.setdefault(find(i), []).append(i)
    expected = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r.id: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters(t).collect()}
    assert got == expected


def test_player_merge(t):
    players = t.players.toPandas()
    lines = t.playerstats.select("player_id", "score", "kills", "deaths").toPandas()
    groups: dict = {}
    for p in players.itertuples():
        if p.keyhash and p.name is not None:
            groups.setdefault((p.keyhash.lower(), p.name.strip().lower()), []).append(p.id)
    primary = {i: min(g) for g in groups.values() for i in g}
    merged_ids = {min(g): len(g) - 1 for g in groups.values()}
    lines = lines[lines.player_id.notna()].copy()
    lines["owner"] = [primary.get(int(i), int(i)) for i in lines.player_id]
    kept = set(players.id) - {i for i, p in primary.items() if i != p}
    expected = {}
    for owner, g in lines.groupby("owner"):
        if owner in kept:
            expected[owner] = (merged_ids.get(owner, 0), g.score.sum(min_count=1), len(g))
    got = {r.id: (r.merged_ids, r.score, r.rounds_played) for r in identity.player_merge(t).collect()}
    expected = {k: (a, None if pd.isna(b) else int(b), c) for k, (a, b, c) in expected.items()}
    assert got == expected
