"""Statistics from event logs, on small logs made up for these tests."""

from __future__ import annotations

from skirmish.operators import log_statistics
from skirmish.plans import jobs
from skirmish.sources.tables import Tables


def event(kind: str, ts: float, **params: object) -> str:
    inner = "".join(f'<bf:param type="string" name="{k}">{v}</bf:param>' for k, v in params.items())
    return f'<bf:event name="{kind}" timestamp="{ts}">{inner}</bf:event>\n'


LOG = "".join([
    event("createPlayer", 10, player_id=1, name=" Ada "),
    event("createPlayer", 12, player_id=2, name="Bo"),
    event("scoreEvent", 20, player_id=1, score_type="Kill"),
    event("playerKill", 20, attacker=1, victim=2, weapon="Knife"),
    event("destroyPlayer", 30, player_id=1),
    event("destroyPlayer", 31, player_id=9),
    event("createPlayer", 40, player_id=1, name="Cy"),
    event("scoreEvent", 50, player_id=1, score_type="Kill"),
    event("scoreEvent", 51, player_id=1, score_type="Attack"),
    event("scoreEvent", 52, score_type="Kill"),
    event("scoreEvent", 53, player_id=7, score_type="Death"),
    event("playerKill", 54, attacker=1, victim=1),
    event("playerKill", 55, victim=1, weapon="Knife"),
    event("endRound", 60),
]) + '<bf:event name="scoreEvent" timestamp="70"><bf:param name="player_id">1</bf:param>'


def tables(spark, *files: tuple[str, str, str]) -> Tables:
    rows = spark.createDataFrame(list(files), "server_id string, file_name string, content string")
    return Tables(spark, frames={"server_files": rows.selectExpr(
        "server_id", "file_name", "timestamp_ntz '2026-01-01 00:00:00' as modified", "content")})


def test_an_event_belongs_to_the_holder_of_its_slot_at_that_time(spark):
    t = tables(spark, ("s", "ev_1.xml", LOG), ("s", "ev_2.xml", ""))
    lines = {r.player_name: (r.kills, r.deaths, r.tks, r.captures) for r in log_statistics.stat_lines(t.server_files).collect()}
    assert lines == {"Ada": (1, 0, 0, 0), "Cy": (1, 0, 0, 0), "Player 7": (0, 1, 0, 0)}
    kills = {tuple(r) for r in log_statistics.log_kills(t).collect()}
    assert kills == {("Ada", "Bo", "Knife", 1), ("Cy", "Cy", None, 1)}


def test_a_stay_ends_with_its_slot_or_its_log(spark):
    t = tables(spark, ("s", "ev_1.xml", LOG))
    assert {tuple(r) for r in log_statistics.log_playtimes(t).collect()} == {("Ada", 20.0, 1), ("Bo", 48.0, 1), ("Cy", 20.0, 1)}


def test_a_log_is_imported_once(spark, tmp_path):
    first = ("s", "ev_1.xml", LOG)
    t = tables(spark, first, ("s", "ev_0.xml", LOG), ("s", "ev_0.xml.parsed", ""))
    assert jobs.import_scores_job(t, str(tmp_path)).count() == 3
    assert jobs.import_scores_job(t, str(tmp_path)).count() == 3
    later = tables(spark, first, ("r", "ev_1.xml", LOG))
    found = jobs.import_scores_job(later, str(tmp_path)).groupBy("server_id", "file_name").count().collect()
    assert sorted(map(tuple, found)) == [("r", "ev_1.xml", 3), ("s", "ev_1.xml", 3)]
