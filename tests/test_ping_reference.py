"""The ping summary against a plain-Python reading of the rule, on the small and odd tables."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from skirmish.operators import telemetry
from skirmish.sources.tables import Tables


def _reference(status: pd.DataFrame, players: pd.DataFrame) -> dict:
    ids: dict[str, int] = {}
    for name, pid in zip(players["name"], players["id"]):
        if name is not None:
            key = name.rstrip(" ").lower()
            ids[key] = min(ids.get(key, pid), pid)
    values = []
    for server, polls in status.groupby("server_id"):
        newest, kept = None, []
        for poll in polls.sort_values("poll_id").itertuples():
            if newest is None or newest < poll.ts:
                kept.append(poll)
            newest = poll.ts if newest is None else max(newest, poll.ts)
        segments = []
        for poll in sorted((p for p in kept if p.online), key=lambda p: (p.ts, p.poll_id)):
            t1 = 0 if pd.isna(poll.tickets_team1) else int(poll.tickets_team1)
            t2 = 0 if pd.isna(poll.tickets_team2) else int(poll.tickets_team2)
            signature = f"{poll.map_slug}:{t1}:{t2}"
            if not segments or segments[-1][0] != signature:
                segments.append((signature, poll.ts, []))
            segments[-1][2].append(poll)
        for (_, start, polls_in), (_, close, _) in zip(segments, segments[1:]):
            sums: dict[str, tuple[int, int]] = {}
            for poll in polls_in:
                for slot in poll.slots:
                    ping, name = int(slot["ping"]), slot["name"]
                    if ping > 0 and name.strip():
                        n, total = sums.get(name, (0, 0))
                        sums[name] = (n + 1, total + ping)
            for name, (n, total) in sums.items():
                pid = ids.get(name.rstrip(" ").lower())
                if pid is not None:
                    x = (Decimal(total) / n).quantize(Decimal("0.1"), ROUND_HALF_UP)
                    values.append((pid, close, server, start, name, x))
    summary: dict[int, tuple[Decimal, int]] = {}
    for pid, *_, x in sorted(values, key=lambda v: v[:5]):
        if pid not in summary:
            summary[pid] = (x, 1)
        else:
            avg, n = summary[pid]
            summary[pid] = (((avg * n + x) / (n + 1)).quantize(Decimal("0.1"), ROUND_HALF_UP), n + 1)
    return {pid: (float(avg), n) for pid, (avg, n) in summary.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ping_summary_matches_the_rule(spark, data_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    status = telemetry.status_rows(t.polls).withColumnRenamed("_slots", "slots").toPandas()
    expected = _reference(status, t.players.toPandas())
    got = {r.player_id: (r.avg_ping, r.sample_count) for r in telemetry.ping_summary(t).collect()}
    assert got == expected
