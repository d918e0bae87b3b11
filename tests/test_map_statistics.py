"""Map statistics against a plain reading of their weights, and other reports by hand."""

from __future__ import annotations

from collections import defaultdict

import pytest

from skirmish.functions.columns import percent, ratio
from skirmish.operators import chat, maps, players, usage
from skirmish.plans import jobs, reports
from skirmish.sources.store import read_published
from skirmish.sources.tables import Tables


@pytest.fixture(params=["sf0.001", "odd"])
def t(request, spark, data_dir) -> Tables:
    return Tables(spark, f"{data_dir}/{request.param}")


def rounds_by_map(t: Tables) -> dict:
    """For each map key, its rounds with their stat lines."""
    lines = defaultdict(list)
    for line in t.playerstats.select("round_id", "team", "kills", "deaths").collect():
        lines[line.round_id].append(line)
    keys = {g.id: g.map and g.map.rstrip(" ").lower() for g in t.games.select("id", "map").collect()}
    found = defaultdict(list)
    for r in t.rounds.collect():
        if r.game_id in keys:
            found[keys[r.game_id]].append((r, lines[r.id]))
    return found


def total(values) -> int | None:
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def test_map_summary(t):
    expected = {key: (len(rounds), *(sum(max(1, len(own)) for r, own in rounds if r.winning_team == w) for w in (1, 2)),
                      total(line.kills for _, own in rounds for line in own))
                for key, rounds in rounds_by_map(t).items()}
    found = maps.map_summary(t).collect()
    assert {r.map and r.map.rstrip(" ").lower(): (r.rounds, r.red_wins, r.blue_wins, r.total_kills) for r in found} == expected
    assert [r.position for r in sorted(found, key=lambda r: (-r.rounds, r.map is None, r.map))] == list(range(1, len(found) + 1))


def test_map_team_stats(t):
    by_map = rounds_by_map(t)
    for row in maps.map_team_stats(t).collect():
        wins, sums, tickets = [0, 0], defaultdict(list), ([], [])
        for r, own in by_map.get(row.map.rstrip(" ").lower(), []):
            team = [[line for line in own if line.team == k] for k in (1, 2)]
            size = [max(1, len(lines)) for lines in team]
            for k in (0, 1):
                for what in ("kills", "deaths"):
                    part = total(getattr(line, what) for line in team[k])
                    sums[k, what].append(None if part is None else part * size[1 - k])
                if r.winning_team == k + 1:
                    wins[k] += size[0] * size[1]
                    left = (r.end_tickets_team1, r.end_tickets_team2)[k]
                    tickets[k].extend([left] * (size[0] * size[1] if left is not None else 0))
        if by_map.get(row.map.rstrip(" ").lower()):
            assert [row.red_wins, row.blue_wins] == wins
        assert (row.red_kills, row.blue_kills) == (total(sums[0, "kills"]), total(sums[1, "kills"]))
        assert (row.red_deaths, row.blue_deaths) == (total(sums[0, "deaths"]), total(sums[1, "deaths"]))
        for mean, left in ((row.avg_red_tickets_win, tickets[0]), (row.avg_blue_tickets_win, tickets[1])):
            assert mean == (pytest.approx(sum(left) / len(left)) if left else None)


def test_ratios_round_once(spark):
    cases = [(5, 100003, 0.0), (1, 20001, 0.0), (1, 20000, 0.01), (-1, 20000, -0.01), (2, 3, 66.67), (1, 0, None)]
    df = spark.createDataFrame([c[:2] for c in cases], "a long, b long")
    assert [r[0] for r in df.select(percent("a", "b")).collect()] == [c[2] for c in cases]
    assert df.limit(1).select(ratio("a", "b", scale=1, factor=100)).first()[0] == 0.0


def test_image_keys(spark):
    names = ["Cho_Lon-A.png", "cholon.JPG", "Hue (Night).jpeg", "hue_night_b.png", "notes.txt", ".png", None]
    t = Tables(spark, frames={"map_images": spark.createDataFrame([(n,) for n in names], "file_name string")})
    found = {r.key: (r.file_name, r.variant) for r in maps.map_image_aliases(t).collect()}
    assert found == {"cholona": ("Cho_Lon-A.png", False), "cholon": ("cholon.JPG", False),
                     "huenight": ("Hue (Night).jpeg", False), "huenightb": ("hue_night_b.png", False)}


def test_activity_reports(t):
    rows = t.activities.collect()
    names = {p.id: p.name for p in t.players.collect()}
    for kind, found in (("heal", usage.top_healers(t)), ("repair", usage.top_repairers(t))):
        times, seconds = defaultdict(list), defaultdict(list)
        for r in rows:
            if r.kind == kind and r.player_id in names:
                times[r.player_id].append(r.times)
                seconds[r.player_id].append(r.seconds)
        best = sorted(times, key=lambda p: (total(times[p]) is None, -(total(times[p]) or 0), p))[:20]
        found = found.collect()
        assert [(r.player_id, r[3]) for r in found] == [(p, total(times[p])) for p in best]
        assert [r[4] for r in found] == [pytest.approx(total(seconds[p])) for p in best]
    kits = defaultdict(list)
    for r in rows:
        if r.kind == "kit":
            kits[r.item and r.item.rstrip(" ").lower()].append(r.times)
    assert {r.kit and r.kit.rstrip(" ").lower(): r.usage_count for r in usage.kit_share(t, k=1000).collect()} == {k: total(v) for k, v in kits.items()}
    assert max(r.position for r in players.player_kits(t).collect()) <= 20


def test_category_leaders(t):
    active = {c.id: {m.rstrip(" ").lower() for m in c.members or [] if m} for c in t.category.collect()
              if (c.type or "").upper() == "WEAPON" and c.collect_data == 1}
    known = {p.id for p in t.players.select("id").collect()}
    kills = t.kills_weapon.collect()
    found = defaultdict(dict)
    for r in usage.weapon_category_leaders(t).collect():
        found[r.category_id][r.position] = (r.player_id, r.frags)
    assert set(found) == set(active)
    for category, weapons in active.items():
        sums = defaultdict(list)
        for k in kills:
            if k.player_id in known and k.weapon and k.weapon.rstrip(" ").lower() in weapons:
                sums[k.player_id].append(k.times_used)
        best = sorted(sums, key=lambda p: (total(sums[p]) is None, -(total(sums[p]) or 0), p))[:25]
        assert [found[category][k] for k in sorted(found[category], key=lambda k: k or 0)] == ([(p, total(sums[p])) for p in best] or [(None, None)])


def test_game_chat_and_report(t):
    games = {r.id: r.game_id for r in t.rounds.collect()}
    expected = [(games[c.round_id], c.text or "") for c in t.chatlog.collect() if games.get(c.round_id) is not None]
    found = chat.game_chat(t).filter("game_id is not null").collect()
    assert sorted((r.game_id, r.text or "") for r in found) == sorted(expected)
    assert "chat" in reports.game_report(t).columns


def test_jobs_write_their_tables(spark, data_dir, tmp_path):
    t, out = Tables(spark, f"{data_dir}/sf0.001"), str(tmp_path)
    assert jobs.status_job(t, out).count() == read_published(spark, out, "server_status").count() > 0
    assert read_published(spark, out, "live_scoreboard").count() > 0
    servers = t.polls.select("server_id").distinct().count()
    assert jobs.uptime_job(t, out).count() == servers
    assert read_published(spark, out, "uptime_log") is not None
    jobs.ban_sync_job(t, out)
    files = spark.read.text(f"{out}/ban_files")
    assert files.select("server_id").distinct().count() == t.server_files.filter("file_name = 'serverbanlist.con'").count()


def test_few_lines_are_sorted_for_the_best_of_a_map(spark):
    lines = spark.createDataFrame(
        [("a", n, n % 10, n) for n in range(200)] + [("a", 200, 99, 999), ("a", 201, None, 999)]  # player 99 isn't known
        + [("b", 300, 1, 5), ("b", 301, 1, None), ("b", 302, 2, 7)]
        + [("c", 400 + n, n, None if n else 3) for n in range(4)], "mapid string, id long, player_id long, score long")
    players = spark.createDataFrame([(n,) for n in range(10)], "player_id long")
    found = {r.id for r in maps.lines_in_reach(lines, players, 3).collect()}
    assert found == {197, 198, 199, 200, 201, 300, 301, 302, 400, 401, 402, 403}
