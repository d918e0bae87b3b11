"""Each server's latest live status, kept current from status polls read as a stream.

Each micro-batch is decoded with the batch parser and merged into the
published status table, which is the job's state: per server the row with
the greatest (ts, poll_id) wins and the last online time is the maximum, so a
late poll with an earlier ts never replaces a newer status. The file source's
checkpoint takes each file once; outputs are versioned by batch id, so a
replayed batch rewrites its own version instead of merging twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.operators import telemetry
from skirmish.sources import schemas
from skirmish.sources.store import publish, read_published, versions
from skirmish.streaming.common import run_folder, table_stream

STATUS_FIELDS = ["poll_id", "ts", "online", "host", "map_slug", "map_display", "player_count",
                 "max_players", "game_mode", "tickets_team1", "tickets_team2", "scoreboard_rows"]
OUTPUT = ["server_id", *STATUS_FIELDS, "last_online_ts"]


def latest_status(polls: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Latest status per server (greatest (ts, poll_id)) and its last online time.

    ``known`` is a previous result to merge with.
    """
    status = telemetry.status_rows(polls).select(
        "server_id", *[c for c in STATUS_FIELDS if c != "scoreboard_rows"],
        F.when(F.col("online"), F.size("_slots")).otherwise(0).cast("bigint").alias("scoreboard_rows"),
        F.when(F.col("online"), F.col("ts")).alias("last_online_ts"))
    if known is not None:
        status = known.select(*OUTPUT).unionByName(status)
    latest = status.groupBy("server_id").agg(
        F.max_by(F.struct(*STATUS_FIELDS), F.struct("ts", "poll_id")).alias("s"),
        F.max("last_online_ts").alias("last_online_ts"))
    return latest.select("server_id", "s.*", "last_online_ts")


def _upsert(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [v for v in versions(spark, output, "live_status") if v < batch_id]
        known = (spark.read.parquet(f"{output.rstrip('/')}/live_status/v={earlier[-1]}")
                 if earlier else None)
        publish(latest_status(batch, known), output, "live_status", version=batch_id, replace=True)
    return write


def start(spark: SparkSession, location: str, output: str, checkpoint: str, available_now: bool = True):
    """Start the stream over ``<location>/polls``; returns the StreamingQuery."""
    polls = table_stream(spark, location, "polls", schemas.POLLS)
    writer = (polls.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_upsert(output)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def live_status_stream(spark: SparkSession, location: str) -> DataFrame:
    """Run the stream over all polls at ``location`` and return the final status table."""
    folder = run_folder(spark, "live-status")
    query = start(spark, location, f"{folder}/out", f"{folder}/checkpoint")
    query.awaitTermination()
    result = read_published(spark, f"{folder}/out", "live_status")
    if result is None:
        return latest_status(spark.createDataFrame([], schemas.POLLS))
    return result.select(*OUTPUT)
