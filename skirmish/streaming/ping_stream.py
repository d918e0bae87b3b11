"""Running average ping per player, continued from a stored state as polls arrive.

The state is small and published with every batch, under the batch's number:

- ``ping_servers``: per server the last poll taken, the latest time, and the segment that is still open, with the sums
  of its pings by name;
- ``ping_open``: segment averages that can't be folded yet, because another server may still close a segment earlier;
- ``ping_folded``: per player the average and count up to there;
- ``ping_summary``: the result, with the open averages folded in.

A batch thus reads its own polls and the state, never earlier polls. Only when polls turn up that belong before those
taken already (files that came in another order), everything is folded anew from the parsed polls, which are kept
for that. A batch reads only what earlier batches wrote, so it can be replayed after a stop at any point.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.operators import telemetry
from skirmish.sources import schemas
from skirmish.sources.store import publish, read_published, versions
from skirmish.sources.tables import Tables, on_tables
from skirmish.streaming.common import earlier_batches, run_folder, table_stream

SILENCE = "INTERVAL 1 DAY"  # a server that is quiet for longer no longer holds up the others


@dataclass
class PingState:
    ping_servers: DataFrame
    ping_open: DataFrame
    ping_folded: DataFrame
    ping_summary: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, output: str, version: int) -> PingState:
        return cls(*(spark.read.parquet(f"{output.rstrip('/')}/{f.name}/v={version}") for f in fields(cls)))

    def publish(self, output: str, version: int) -> PingState:
        """Write all tables; the result comes last, so that its version is there only when all are."""
        for f in fields(self):
            publish(getattr(self, f.name), output, f.name, version, replace=True)
        return self


def _servers(polls: DataFrame, segs: DataFrame, before: PingState | None) -> DataFrame:
    """What is known of each server after these polls."""
    seen = polls.select("server_id", F.col("poll_id").alias("last_poll"), F.col("ts").alias("latest"))
    if before is not None:
        seen = seen.unionByName(before.ping_servers.select("server_id", "last_poll", "latest"))
    sums = telemetry.segment_sums(segs.filter("!closed")).groupBy("server_id").agg(
        F.collect_list(F.struct("name", "samples", "ping_sum")).alias("pings"))
    begin = segs.filter("!closed").groupBy("server_id").agg(
        F.min("ts").alias("ts"), F.min("poll_id").alias("poll_id"), F.first("signature").alias("signature"))
    return (seen.groupBy("server_id").agg(F.max("last_poll").alias("last_poll"), F.max("latest").alias("latest"))
            .join(begin, "server_id", "left").join(sums, "server_id", "left"))


def advance(polls: DataFrame, players: DataFrame, before: PingState | None) -> PingState | None:
    """The state after further parsed polls; None when they belong before what has been folded.

    As in the batch form, a poll that arrives after a later one of its server is left out.
    """
    kept = telemetry.drop_late(polls)
    if before is not None:
        latest = before.ping_servers.select("server_id", "latest")
        kept = kept.join(latest, "server_id", "left").filter(F.col("latest").isNull() | (F.col("ts") > F.col("latest"))).drop("latest")
    rows = telemetry.observations(kept)
    if before is not None:
        begun = before.ping_servers.filter(F.col("signature").isNotNull())
        rows = rows.unionByName(begun.select(*rows.columns[:-1], F.coalesce("pings", F.array().cast(rows.schema["pings"].dataType)).alias("pings")))
    segs = telemetry.materialized(telemetry.change_segments(rows))
    servers = telemetry.materialized(_servers(polls, segs, before))
    values = telemetry.ping_values(segs, players).select("player_id", "x10", "close_ts", "server_id", "start_ts", "name")
    least, most = servers.agg(F.min("latest"), F.max("latest") - F.expr(SILENCE)).first()
    until = F.lit(max(filter(None, (least, most)), default=None)).cast("timestamp_ntz")
    if before is not None:
        folded = before.ping_servers.agg(F.max("folded_until")).first()[0]
        values = telemetry.materialized(values)
        if folded and not values.filter(F.col("close_ts") <= F.lit(folded)).isEmpty():
            return None
        until = F.greatest(until, F.lit(folded).cast("timestamp_ntz"))
        values = values.unionByName(before.ping_open)
    values = telemetry.materialized(values)
    done = telemetry.materialized(telemetry.fold_ping_values(
        values.filter(F.col("close_ts") <= until), None if before is None else before.ping_folded))
    waiting = values.filter(F.col("close_ts") > until)
    return PingState(servers.withColumn("folded_until", until), waiting, done, telemetry.fold_ping_values(waiting, done))


def add_polls(polls: DataFrame, players: DataFrame, output: str, batch_id: int) -> PingState:
    """Take the polls that no earlier batch has taken into the state in ``output``, and publish it as version ``batch_id``."""
    spark = polls.sparkSession
    own = f"{output.rstrip('/')}/parsed_polls/batch={batch_id}"
    telemetry.status_rows(polls).write.mode("overwrite").parquet(own)
    new = spark.read.parquet(own)
    earlier = [v for v in versions(spark, output, "ping_summary") if v < batch_id]
    before = PingState.read(spark, output, earlier[-1]) if earlier else None
    state = None
    if before is not None:
        taken = earlier_batches(spark, f"{output}/parsed_polls", batch_id)
        known = new.join(before.ping_servers.select("server_id", "last_poll"), "server_id", "left")
        old = known.filter(F.col("poll_id") <= F.col("last_poll")).select("server_id", "poll_id")
        # Polls are delivered twice now and then; only unknown ones out of order change what was folded.
        if old.isEmpty() or old.join(taken, ["server_id", "poll_id"], "left_anti").isEmpty():
            ahead = known.filter(F.col("last_poll").isNull() | (F.col("poll_id") > F.col("last_poll")))
            state = advance(ahead.drop("last_poll"), players, before)
        new = taken.unionByName(new)
    if state is None:
        state = advance(telemetry.materialized(new.dropDuplicates(["server_id", "poll_id"])), players, None)
    return state.publish(output, batch_id)


@on_tables
def update_ping_summary(t: Tables, output: str) -> DataFrame:
    """Continue the ping summary in ``output`` with the polls that came since its last update, and return it.

    Polls up to the lowest poll that all servers have reached aren't read again.
    """
    done = versions(t.spark, output, "ping_summary")
    polls = t.polls
    if done:
        state = PingState.read(t.spark, output, done[-1])
        polls = polls.filter(F.col("poll_id") > F.lit(state.ping_servers.agg(F.min("last_poll")).first()[0] or 0))
    add_polls(polls, t.players, output, done[-1] + 1 if done else 0)
    return read_published(t.spark, output, "ping_summary")


def start(spark: SparkSession, location: str, output: str, checkpoint: str,
          available_now: bool = True):
    """Start the stream over ``<location>/polls``; returns the StreamingQuery."""
    players = Tables(spark, location).players
    polls = table_stream(spark, location, "polls", schemas.POLLS)
    writer = (polls.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: add_polls(batch, players, output, batch_id) and None))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ping_summary_stream(spark: SparkSession, location: str) -> DataFrame:
    """Run the stream over all polls at ``location`` and return the final ping summary."""
    folder = run_folder(spark, "ping-summary")
    start(spark, location, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    summary = read_published(spark, f"{folder}/out", "ping_summary")
    if summary is None:
        return spark.createDataFrame([], "player_id long, avg_ping double, sample_count long")
    return summary.select("player_id", "avg_ping", "sample_count")
