"""A daily record of each server, kept from status polls read as a stream.

Each batch stores what its polls say in a folder per day, then computes the record anew for the servers and days that it
touched, from all polls of these days. A late poll thus still counts on its own day, and how the polls are split into
batches makes no difference. Days without new polls are neither read nor written. The newest record of a day is valid,
so nothing is edited in place, and a batch that runs again after a stop writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.functions.columns import text_key
from skirmish.operators import telemetry
from skirmish.sources import schemas
from skirmish.streaming.common import earlier_batches, run_folder, table_stream

KEY = ["server_id", "day"]
RECORD = "server_id string, day date, probes long, answered long, peak_players long, players_seen long"


def poll_facts(polls: DataFrame) -> DataFrame:
    """What the record needs of each poll; ``names`` are the different players on the scoreboard."""
    names = F.array_distinct(F.transform("reply.slots", lambda s: text_key(s["name"])))
    return telemetry.parse_polls(polls).select(
        "server_id", "poll_id", F.to_date("ts").alias("day"), "answered", F.col("reply.n").alias("players"),
        F.filter(names, lambda n: n != "").alias("names"))


def daily_records(facts: DataFrame) -> DataFrame:
    """One row per server and day with a poll."""
    polls = facts.dropDuplicates(["poll_id"])
    days = polls.groupBy(*KEY).agg(F.count(F.lit(1)).alias("probes"), F.count_if("answered").alias("answered"),
                                   F.max("players").alias("peak_players"))
    seen = facts.select(*KEY, F.explode("names").alias("name")).distinct().groupBy(*KEY).agg(F.count(F.lit(1)).alias("players_seen"))
    return days.join(seen, KEY, "left").fillna(0, ["players_seen"])


def _record(output: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        facts = f"{output}/poll_facts"
        poll_facts(batch).write.mode("overwrite").partitionBy("day").parquet(f"{facts}/batch={batch_id}")
        kept = earlier_batches(spark, facts, batch_id + 1)
        if kept is None:
            return
        touched = spark.read.schema(kept.schema).parquet(f"{facts}/batch={batch_id}").select(*KEY).distinct()
        days = [r.day for r in touched.select("day").distinct().collect()]
        records = daily_records(kept.filter(F.col("day").isin(days)).join(touched, KEY, "left_semi"))
        records.write.mode("overwrite").parquet(f"{output}/daily_activity/batch={batch_id}")
    return run


def stored_records(spark: SparkSession, output: str) -> DataFrame:
    """The valid record of every server and day."""
    folder = f"{output}/daily_activity"
    if earlier_batches(spark, folder) is None:
        return spark.createDataFrame([], RECORD)
    written = spark.read.parquet(folder)
    return written.groupBy(*KEY).agg(F.max_by(F.struct("probes", "answered", "peak_players", "players_seen"), "batch").alias("r")).select(*KEY, "r.*")


def start(spark: SparkSession, location: str, output: str, checkpoint: str, available_now: bool = True):
    """Start the stream over ``<location>/polls``; returns the StreamingQuery."""
    polls = table_stream(spark, location, "polls", schemas.POLLS)
    writer = polls.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_record(output))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def daily_server_activity(spark: SparkSession, location: str) -> DataFrame:
    """Run the stream over all polls at ``location`` and return the daily record."""
    folder = run_folder(spark, "daily-activity")
    start(spark, location, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return stored_records(spark, f"{folder}/out")
