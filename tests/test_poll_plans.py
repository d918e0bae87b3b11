"""What the status queries move between machines: parsed replies, never the raw ones."""

from __future__ import annotations

import pytest

from skirmish.operators import telemetry
from skirmish.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("query", [telemetry.server_status, telemetry.live_scoreboard, telemetry.resolve_player_names])
def test_polls_are_scanned_once_and_parsed_before_the_shuffle(spark, data_dir, query):
    plan = _plan(query(Tables(spark, f"{data_dir}/sf0.001")))
    assert plan.count("MapInArrow") == 1
    assert "payload" not in plan.partition("MapInArrow")[0]


def test_uptime_shuffles_no_payload(spark, data_dir):
    physical = telemetry.uptime_tracking(Tables(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in physical
    assert "payload" not in physical[:physical.rindex("Exchange")]


def test_segments_save_only_what_they_need(spark, monkeypatch):
    saved = []
    monkeypatch.setattr(telemetry, "materialized", lambda df: saved.append(df.columns) or df)
    polls = spark.createDataFrame([], "server_id string, poll_id long, ts timestamp_ntz, payload binary")
    players = spark.createDataFrame([], "id long, name string, keyhash string, inserttime timestamp_ntz")
    tables = Tables(spark, frames={"polls": polls, "players": players})
    for query in (telemetry.segment_polls, telemetry.segment_pings, telemetry.ping_summary):
        query(tables)
    needed = ["server_id", "poll_id", "ts", "online", "map_slug", "tickets_team1", "tickets_team2", "_slots"]
    assert saved == [needed] * 3
