"""Streaming jobs against their batch results, including a stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from skirmish.operators import chat, telemetry
from skirmish.sources.store import read_published
from skirmish.sources.tables import Tables
from skirmish.streaming import live_status, log_stream, ping_stream


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _split_polls(spark, data_dir):
    """A copy of the small polls table in two files, dealt out without regard to poll ids."""
    src = f"{data_dir}/sf0.001"
    base = tempfile.mkdtemp(prefix="polls-split-")
    polls = spark.read.parquet(f"{src}/polls.parquet")
    first, second = f"{base}/first", f"{base}/second"
    polls.filter(F.col("poll_id") % 3 != 0).coalesce(1).write.parquet(f"{first}/polls.parquet")
    polls.filter(F.col("poll_id") % 3 == 0).coalesce(1).write.parquet(f"{second}/polls.parquet")
    return src, base, first, second


def test_ping_stream_equals_batch_across_a_restart(spark, data_dir):
    src, base, first, second = _split_polls(spark, data_dir)
    live = f"{base}/live"
    os.makedirs(live)
    spark.read.parquet(f"{src}/players.parquet").write.parquet(f"{live}/players.parquet")
    out, ckpt = f"{base}/out", f"{base}/ckpt"
    spark.read.parquet(f"{first}/polls.parquet").write.parquet(f"{live}/polls.parquet/part=1")
    ping_stream.start(spark, live, out, ckpt).awaitTermination()
    spark.read.parquet(f"{second}/polls.parquet").write.parquet(f"{live}/polls.parquet/part=2")
    ping_stream.start(spark, live, out, ckpt).awaitTermination()
    streamed = read_published(spark, out, "ping_summary")
    batch = telemetry.ping_summary(Tables(spark, src))
    cols = ["player_id", "avg_ping", "sample_count"]
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_live_status_stream_keeps_the_newest_status(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    streamed = live_status.live_status_stream(spark, src)
    status = telemetry.server_status(Tables(spark, src)).toPandas()
    assert streamed.count() == status["server_id"].nunique()
    for row in streamed.collect():
        mine = status[status.server_id == row.server_id].sort_values(["ts", "poll_id"])
        assert row.poll_id == int(mine.iloc[-1].poll_id)
        online = mine[mine.online]
        assert row.last_online_ts == (online.ts.max().to_pydatetime() if len(online) else None)


def test_log_stream_imports_each_log_once(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    streamed = log_stream.log_ingest_stream(spark, src)
    batch = chat.log_ingest(Tables(spark, src))
    cols = ["server_id", "file_name", "seq", "speaker", "text"]
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_live_status_stream_across_a_restart(spark, data_dir):
    src, base, first, second = _split_polls(spark, data_dir)
    live = f"{base}/live"
    out, ckpt = f"{base}/out", f"{base}/ckpt"
    spark.read.parquet(f"{first}/polls.parquet").write.parquet(f"{live}/polls.parquet/part=1")
    live_status.start(spark, live, out, ckpt).awaitTermination()
    spark.read.parquet(f"{second}/polls.parquet").write.parquet(f"{live}/polls.parquet/part=2")
    live_status.start(spark, live, out, ckpt).awaitTermination()
    streamed = read_published(spark, out, "live_status")
    batch = live_status.latest_status(Tables(spark, src).polls)
    assert _rows(streamed, live_status.OUTPUT) == _rows(batch, live_status.OUTPUT)


def test_replayed_batches_write_the_same_again(spark, data_dir, tmp_path):
    t = Tables(spark, f"{data_dir}/sf0.001")
    halves = [t.server_files.filter(F.pmod(F.xxhash64("server_id", "file_name"), F.lit(2)) == k) for k in (0, 1)]
    run = log_stream._import(str(tmp_path / "logs"))
    for batch_id, files in enumerate(halves):
        polls = t.polls.filter(F.col("poll_id") % 2 == batch_id)
        for _ in range(2):  # the second time as after a stop behind the last write
            run(files, batch_id)
            ping_stream.add_polls(polls, t.players, str(tmp_path / "pings"), batch_id)
    texts = ["server_id", "file_name", "seq"]
    chats = spark.read.parquet(str(tmp_path / "logs" / "chat"))
    assert chats.count() == chats.dropDuplicates(texts).count() > 0
    assert set(_rows(chat.log_ingest(t), texts)) <= set(_rows(chats, texts))
    cols = ["player_id", "avg_ping", "sample_count"]
    assert _rows(read_published(spark, str(tmp_path / "pings"), "ping_summary"), cols) == _rows(telemetry.ping_summary(t), cols)


def test_ping_summary_continues_without_earlier_polls(spark, data_dir, tmp_path, monkeypatch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    low, high = t.polls.selectExpr("min(poll_id)", "max(poll_id)").first()
    cuts = [low + (high - low) * k // 4 for k in range(1, 4)] + [high]
    folds = []
    monkeypatch.setattr(ping_stream, "advance", lambda polls, players, before, f=ping_stream.advance: folds.append(
        (before is not None, polls.count())) or f(polls, players, before))
    for cut in cuts:
        summary = ping_stream.update_ping_summary(t.with_frames(polls=t.polls.filter(F.col("poll_id") <= cut)), str(tmp_path))
    cols = ["player_id", "avg_ping", "sample_count"]
    assert _rows(summary, cols) == _rows(telemetry.ping_summary(t), cols)
    assert [continued for continued, _ in folds] == [False, True, True, True]
    assert sum(n for _, n in folds) == t.polls.select("poll_id").distinct().count()  # each poll was taken once
