"""Event-log jobs: pending and latest logs, player slots, chat messages, live chat, game chat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skirmish.functions.ordering import bounded_broadcast, top_per_group
from skirmish.sources.logfiles import (
    PARSED_SUFFIX,
    chat_events,
    distinct_files,
    event_logs,
    player_slots,
)
from skirmish.sources.tables import Tables, on_tables


MOST_NAMES = 1 << 20  # file names that are sent to all tasks instead of moving the files' texts


def unparsed_logs(files: DataFrame, more_markers: DataFrame | None = None) -> DataFrame:
    """Event logs of a server without a ``<name>.parsed`` marker on the same server.

    Markers are rows of ``files`` or of ``more_markers`` (``server_id``, ``file_name``).
    """
    names = files.select("server_id", "file_name")
    names = names if more_markers is None else names.unionByName(more_markers)
    markers = names.filter(F.col("file_name").endswith(PARSED_SUFFIX)).select(
        "server_id",
        F.expr(f"substring(file_name, 1, length(file_name) - {len(PARSED_SUFFIX)})").alias("file_name"),
    ).distinct()
    return event_logs(files).join(bounded_broadcast(markers, MOST_NAMES), ["server_id", "file_name"], "left_anti")


@on_tables
def pending_logs(t: Tables) -> DataFrame:
    """Event logs still to import: every log without an imported marker."""
    files = distinct_files(t.server_files, "server_id", "file_name", "modified")
    return unparsed_logs(files).select("server_id", "file_name", "modified")


def newest_logs(files: DataFrame) -> DataFrame:
    """Each server's newest event log by modification time, ties to the greatest name."""
    logs = event_logs(files).select("server_id", "file_name", "modified",
                                    F.length("content").cast("bigint").alias("n_chars"))
    newest = logs.groupBy("server_id").agg(
        F.max_by(F.struct("file_name", "modified", "n_chars"), F.struct("modified", "file_name"))
        .alias("latest"))
    return newest.select("server_id", "latest.*")


@on_tables
def latest_logs(t: Tables) -> DataFrame:
    """Each server's newest event log, the one still being written."""
    return newest_logs(t.server_files)


def slot_names(logs: DataFrame) -> DataFrame:
    """(server_id, file_name, slot, name) from each log's createPlayer events; copies of a log count once."""
    return (logs.select("server_id", "file_name", F.explode(player_slots("content")).alias("p"))
            .select("server_id", "file_name", F.col("p.slot").alias("slot"),
                    F.col("p.name").alias("name"))
            .dropDuplicates(["server_id", "file_name", "slot"]))


def chat_rows(logs: DataFrame) -> DataFrame:
    """One row per chat message of each log, numbered in file order from 1; copies of a log count once."""
    return (logs.select("server_id", "file_name", F.posexplode(chat_events("content")).alias("pos", "e"))
            .select("server_id", "file_name", (F.col("pos") + 1).cast("bigint").alias("seq"),
                    F.col("e.ts").alias("ts"), F.col("e.slot").alias("slot"),
                    F.col("e.team").alias("team"), F.col("e.text").alias("text"))
            .dropDuplicates(["server_id", "file_name", "seq"]))


def with_speakers(chat: DataFrame, slots: DataFrame) -> DataFrame:
    """Resolve each message's slot to the name the same log gave it, else ``Player <slot>``."""
    joined = chat.join(slots, ["server_id", "file_name", "slot"], "left")
    return joined.withColumn("speaker", F.coalesce(
        F.col("name"), F.concat(F.lit("Player "), F.col("slot").cast("string")))).drop("name")


@on_tables
def log_player_slots(t: Tables) -> DataFrame:
    """Slot number to player name for every event log (last creation wins)."""
    return slot_names(event_logs(t.server_files))


@on_tables
def log_chat_events(t: Tables) -> DataFrame:
    """Every chat message of every event log, imported or not."""
    return chat_rows(event_logs(t.server_files))


@on_tables
def live_chat(t: Tables, n: int | None = 30) -> DataFrame:
    """The last ``n`` chat messages of each server's newest log (all when ``n`` is None)."""
    newest = event_logs(t.server_files).groupBy("server_id").agg(
        F.max_by("file_name", F.struct("modified", "file_name")).alias("file_name"))
    logs = t.server_files.join(bounded_broadcast(newest, MOST_NAMES), ["server_id", "file_name"], "left_semi")
    chat = chat_rows(logs)
    if n is not None:
        chat = top_per_group(chat, ["server_id"], [F.col("seq").desc()], n, name="_rn").drop("_rn")
    speakers = with_speakers(chat, slot_names(logs))
    return speakers.select("server_id", "seq", "ts", "team", "speaker", "text")


def import_chat(files: DataFrame) -> DataFrame:
    """Chat rows with speakers for every log that has no imported marker yet."""
    logs = unparsed_logs(files)
    speakers = with_speakers(chat_rows(logs), slot_names(logs))
    return speakers.select("server_id", "file_name", "seq", "ts", "slot", "team", "speaker", "text")


@on_tables
def log_ingest(t: Tables) -> DataFrame:
    """Chat messages, with speakers, of every log not yet imported."""
    return import_chat(t.server_files)


@on_tables
def game_chat(t: Tables, game_id: int | None = None) -> DataFrame:
    """A game's stored chat in time order with speaker names (NULL for unknown speakers).

    Reads the ``chatlog`` table (message, player, round, time) through the
    rounds of each game.
    """
    rounds = t.rounds.select(F.col("id").alias("round_id"), "game_id")
    if game_id is not None:
        rounds = rounds.filter(F.col("game_id") == game_id)
    players = t.players.select(F.col("id").alias("player_id"), F.col("name").alias("player_name"))
    chat = (t.chatlog.join(rounds, "round_id").join(players, "player_id", "left")
            .select("game_id", "id", "inserttime", "player_id", "player_name", "text",
                    F.lit("").alias("channel")))
    return top_per_group(chat, ["game_id"], [F.col("inserttime").asc_nulls_last(), F.col("id")],
                         None).select("game_id", "position", "inserttime", "player_id",
                                       "player_name", "text", "channel")


# Reference SQL (DuckDB).

PENDING_LOGS_SQL = """
SELECT DISTINCT f.server_id, f.file_name, f.modified FROM server_files f
WHERE f.file_name LIKE 'ev\\_%.xml' ESCAPE '\\'
  AND NOT EXISTS (SELECT 1 FROM server_files m
                  WHERE m.server_id = f.server_id AND m.file_name = f.file_name || '.parsed')
"""

LATEST_LOGS_SQL = """
SELECT server_id, file_name, modified, n_chars FROM (
  SELECT server_id, file_name, modified, length(content) AS n_chars,
         row_number() OVER (PARTITION BY server_id ORDER BY modified DESC, file_name DESC) AS rn
  FROM server_files WHERE file_name LIKE 'ev\\_%.xml' ESCAPE '\\')
WHERE rn = 1
"""
