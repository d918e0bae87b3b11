"""Importing event logs as a stream: each fetched file once, chat appended, logs marked.

The ``server_files`` rows, or the log files themselves, are read as a file stream, so every file is taken
exactly once across restarts (the source's checkpoint records the files
read). Each micro-batch takes the event logs without a ``.parsed`` marker
(from the batch itself or written by earlier batches), appends their chat
rows with speaker names to the chat table and writes the markers; both
writes carry the batch id, and a batch reads only the markers of earlier
ones, so a replayed batch writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.operators import chat
from skirmish.sources import schemas
from skirmish.sources.logfiles import PARSED_SUFFIX
from skirmish.streaming.common import earlier_batches, run_folder, table_stream

CHAT_COLUMNS = ["server_id", "file_name", "seq", "ts", "slot", "team", "speaker", "text"]


def _import(output: str, folder: str | None = None):
    """Import the logs of a batch that have no marker, in the batch, from earlier ones, or in ``folder``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        markers = spark.createDataFrame([], "server_id string, file_name string")
        if folder:
            markers = _located(file_list(spark, folder, f"*{PARSED_SUFFIX}"), "path").select(*markers.columns)
        done = earlier_batches(spark, f"{output}/markers", batch_id)
        logs = chat.unparsed_logs(batch, markers if done is None else markers.unionByName(done))
        rows = chat.with_speakers(chat.chat_rows(logs), chat.slot_names(logs)).select(*CHAT_COLUMNS)
        rows.write.mode("overwrite").parquet(f"{output}/chat/batch={batch_id}")
        taken = logs.select("server_id", F.concat("file_name", F.lit(PARSED_SUFFIX)).alias("file_name")).distinct()
        taken.write.mode("overwrite").parquet(f"{output}/markers/batch={batch_id}")
    return run


def _located(files: DataFrame, path: str) -> DataFrame:
    """Add ``server_id`` and ``file_name`` of files that lie in a folder per server."""
    parts = F.split(path, "/")
    return files.withColumns({"server_id": F.element_at(parts, -2), "file_name": F.element_at(parts, -1)})


def file_list(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Path and modification time of the files below ``folder``; no file is opened."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    return reader.load(folder).select("path", F.col("modificationTime").alias("modified"))


def newest_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each server's log that was written to last, the one of the game that is going on; no log is opened."""
    logs = _located(file_list(spark, folder, "ev_*.xml"), "path")
    return logs.groupBy("server_id").agg(F.max_by(F.struct("file_name", "modified", "path"), F.struct("modified", "file_name")).alias("f")).select("server_id", "f.*")


def start_on_files(spark: SparkSession, folder: str, output: str, checkpoint: str, available_now: bool = True):
    """Import logs as they are dropped into ``<folder>/<server>/ev_*.xml``, each once; returns the StreamingQuery.

    A log with a ``.parsed`` file beside it counts as imported. Each log is read whole where it lies, and only its chat rows
    are moved.
    """
    files = (spark.readStream.format("text").option("wholetext", "true").option("pathGlobFilter", "ev_*.xml")
             .option("recursiveFileLookup", "true").load(folder).select(F.col("value").alias("content"), "_metadata.file_path"))
    writer = (_located(files, "file_path").select("server_id", "file_name", "content").writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(_import(output, folder)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start(spark: SparkSession, location: str, output: str, checkpoint: str,
          available_now: bool = True):
    files = table_stream(spark, location, "server_files", schemas.SERVER_FILES)
    writer = (files.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_import(output)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def log_ingest_stream(spark: SparkSession, location: str) -> DataFrame:
    """Run the import over all files at ``location`` and return the imported chat rows."""
    folder = run_folder(spark, "log-ingest")
    query = start(spark, location, f"{folder}/out", f"{folder}/checkpoint")
    query.awaitTermination()
    written = earlier_batches(spark, f"{folder}/out/chat")
    if written is None:
        return spark.createDataFrame([], "server_id string, file_name string, seq long, ts double, "
                                         "slot long, team long, speaker string, text string")
    return written.select(*CHAT_COLUMNS)
