"""Player ratings, clan tags and queues of ban requests, on small tables made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from skirmish.functions.tags import match_tags
from skirmish.operators import bans, identity, strength
from skirmish.sources.tables import Tables


def plain_ratings(edges: list[tuple[int, int, int]]) -> dict[int, float]:
    edges = [(a, b, w) for a, b, w in edges if None not in (a, b) and a != b and w > 0]
    players = {p for a, b, _ in edges for p in (a, b)}
    deaths = {p: sum(w for _, b, w in edges if b == p) for p in players}
    r = dict.fromkeys(players, 1.0)
    for _ in range(300):
        free = sum(r[p] for p in players if not deaths[p]) / len(players)
        r = {p: 0.15 + 0.85 * (free + sum(r[b] * w / deaths[b] for a, b, w in edges if a == p)) for p in players}
    return r


def test_ratings_settle(spark):
    draw = random.Random(3)
    edges = [(draw.randrange(30), draw.randrange(25), draw.randrange(4)) for _ in range(90)] + [(None, 1, 2), (40, 41, 1), (41, 40, 3)]
    frame = spark.createDataFrame([(k, *e) for k, e in enumerate(edges)], "id long, player_id long, victim_id long, times_killed long")
    found = {r.player_id: r for r in strength.player_strength(Tables(spark, frames={"kills_player": frame})).collect()}
    wanted = plain_ratings(edges)
    assert {p: r.rating for p, r in found.items()} == pytest.approx(wanted, rel=1e-3)
    assert all(r.victims == len({b for a, b, w in edges if a == p and b not in (None, p) and w > 0}) for p, r in found.items())
    assert strength.player_strength(Tables(spark, frames={"kills_player": frame.limit(0)})).count() == 0


def test_names_meet_the_tags_they_contain(spark):
    names = ["[RED] Ada", "red", "a_b", "axb", "", "x\\y", "Élan", "50% off", None, "aaa"]
    tags = ["[red]", "RED", "a_b", "%", "", "\\", "é", "_____", "b%", None, "aaaa", "red", "d] "]
    found = match_tags(spark.createDataFrame([(k, n) for k, n in enumerate(names)], "id long, name string"),
                       spark.createDataFrame([(k, g) for k, g in enumerate(tags)], "tag_id long, clan_tag string"))
    pattern = lambda tag: ".*" + "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in tag.lower()) + ".*"
    wanted = sorted((i, k) for i, n in enumerate(names) for k, g in enumerate(tags)
                    if None not in (n, g) and re.fullmatch(pattern(g), n.lower()))
    assert sorted((r.id, r.tag_id) for r in found.collect()) == wanted


def test_a_long_chain_of_identities_takes_few_rounds(spark):
    chain = spark.range(400).selectExpr("id", "id div 2 as a", "(id + 1) div 2 as b")
    assert identity.connected_labels(chain, ["a", "b"], max_rounds=14).select("label").distinct().count() == 1


def test_requests_see_what_earlier_ones_left(spark):
    lines = spark.createDataFrame([("s", ['"Old",*,*,*,"x",1,0', '"Two",*,*,*,"x",1,0'])], "server_id string, lines array<string>")
    records = spark.createDataFrame([(1, "s", "old ", "r"), (2, "s", "Else", "r"), (3, "q", "Old", "r"), (4, "s", "NEW", "r")],
                                    "id long, server_id string, player_name string, reason string").selectExpr(
                                        "*", "timestamp_ntz '2026-01-01 00:00:00' as created_at")
    queue = [("ban", " New ", None), ("unban", None, "2"), ("ban", "new", None), ("ban", " ", None), ("unban", None, "0"), ("unban", None, "db-2"),
             ("unban", None, "77")]
    requests = spark.createDataFrame([("s", k, action, name, " why ", "", None, target) for k, (action, name, target) in enumerate(queue)],
                                     "server_id string, request_id long, action string, name string, reason string, ip string, keyhash string, target string")
    files, left = bans.apply_requests(lines, records, requests)
    names = [line.split(",")[0] for line in files.first().content.splitlines()]
    assert names == ['"Two"', '"new"']
    assert sorted((r.server_id, r.player_name, r.reason) for r in left.collect()) == [("q", "Old", "r"), ("s", "new", "why")]
