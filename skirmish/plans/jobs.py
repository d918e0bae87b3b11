"""Batch jobs that read the statistics tables and write results back.

Each job returns the DataFrame it reports on, so the same code serves a
query and a scheduled run; the writing steps take an output location (a new folder
beside the checkpoints when there is none) and publish new versions
(``skirmish.sources.store``) instead of editing in place.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skirmish.functions.ordering import bounded_broadcast
from skirmish.operators import bans, chat, identity, log_statistics, ranking, telemetry
from skirmish.sources import schemas
from skirmish.sources.logfiles import PARSED_SUFFIX
from skirmish.sources.store import publish, versions
from skirmish.sources.tables import Tables, on_tables
from skirmish.streaming.common import run_folder


@on_tables
def stats_table_load(t: Tables, output: str | None = None) -> DataFrame:
    """Read every statistics table with its declared schema and report row counts.

    A missing or mistyped column fails the job. Nothing is dropped, merged or
    cast. Each table is published unchanged.
    """
    output = output or run_folder(t.spark, "tables")
    counts = None
    for name in schemas.CORE:
        df = t[name]
        row = t.spark.read.parquet(publish(df, output, name)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table"), F.col("row_count").cast("bigint"))
        counts = row if counts is None else counts.unionByName(row)
    return counts


@on_tables
def ranking_refresh(t: Tables, output: str | None = None) -> DataFrame:
    """Rebuild every player's ranking row with rank, and publish the ranking table."""
    return t.spark.read.parquet(publish(ranking.ranking(t), output or run_folder(t.spark, "ranking"), "ranking"))


@on_tables
def merge_players_job(t: Tables, output: str | None = None, mapping: DataFrame | None = None) -> DataFrame:
    """Merge duplicate identities and publish every changed table to ``output``.

    Rejects a bad mapping, rewrites player ids, moves nicknames, removes the
    secondaries and replaces the primaries' ranking rows with rebuilt ones. Without a stored
    ranking, all rows are computed.
    """
    output = output or run_folder(t.spark, "merge")
    mapping = identity.merge_mapping(t.players) if mapping is None else mapping
    identity.check_mapping(mapping)
    mapping = mapping.checkpoint(eager=True)
    changed = identity.merge_tables(t, mapping)
    saved = {name: t.spark.read.parquet(publish(df, output, name)) for name, df in changed.items()}
    merged = t.with_frames(**saved)
    stored = t.published("ranking", *ranking.SOURCES)
    new_ranking = ranking.ranking(merged) if stored is None else ranking.updated_ranking(
        merged, stored, mapping.select("primary_id").distinct(), mapping.select("secondary_id"))
    publish(new_ranking, output, "ranking")
    return identity.player_merge(t, mapping)


@on_tables
def uptime_job(t: Tables, output: str | None = None, as_of=telemetry.DEFAULT_AS_OF) -> DataFrame:
    """Append one probe per poll to the uptime log, prune it to 31 days, write the report.

    The report also lists servers whose probes are all too old.
    """
    output = output or run_folder(t.spark, "uptime")
    log = telemetry.probes(t.polls)
    if t.has("uptime_log"):
        log = t.uptime_log.unionByName(log).dropDuplicates(["server_id", "poll_id"])
    kept = telemetry.kept_probes(log, as_of)
    publish(kept, output, "uptime_log")
    return t.spark.read.parquet(publish(telemetry.uptime_report(log, as_of), output, "uptime_report"))


@on_tables
def status_job(t: Tables, output: str | None = None) -> DataFrame:
    """Write the server status table and the live scoreboard rows as a second table."""
    output = output or run_folder(t.spark, "status")
    parsed = telemetry.parse_polls(t.polls).checkpoint(eager=True)
    status = parsed.select("server_id", "poll_id", "ts", *telemetry.status_columns())
    status = t.spark.read.parquet(publish(status, output, "server_status"))
    publish(telemetry.scoreboard_rows(parsed), output, "live_scoreboard")
    return status


@on_tables
def ban_sync_job(t: Tables, output: str | None = None) -> DataFrame:
    """Merge ban files with stored bans and write each server's ban file back as text.

    The text of a server is under ``<output>/ban_files/server_id=<id>``.
    """
    output = output or run_folder(t.spark, "bans")
    lines = bans.ban_files(t.server_files)
    merged = bans.reconcile_bans(lines, t.ban_records)
    rendered = lines.select("server_id", F.array_join(
        F.col("lines"), "\n").alias("content"))
    rendered.write.partitionBy("server_id").text(f"{output.rstrip('/')}/ban_files")
    return merged


def save_ban_edits(files: DataFrame, records: DataFrame, output: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write changed ban files as text and publish the stored bans.

    The text of a server is under ``<output>/ban_files/server_id=<id>``. Returns both as given.
    """
    output = output or run_folder(files.sparkSession, "ban-edits")
    # The text writer ends every row with a line feed of its own.
    text = files.select("server_id", F.regexp_replace("content", r"\n\z", "").alias("content"))
    text.write.partitionBy("server_id").text(f"{output.rstrip('/')}/ban_files")
    return files, files.sparkSession.read.parquet(publish(records, output, "ban_records"))


@on_tables
def import_scores_job(t: Tables, output: str | None = None) -> DataFrame:
    """Add the stat lines of every log not imported yet to those stored in ``output``; returns all of them.

    A run's lines count once the list of its logs is complete, so a run that was stopped is
    simply done again.
    """
    output = output or run_folder(t.spark, "log-scores")

    def stored(name: str) -> DataFrame | None:
        runs = versions(t.spark, output, "imported_logs")
        return t.spark.read.parquet(*(f"{output.rstrip('/')}/{name}/v={run}" for run in runs)) if runs else None

    markers = stored("imported_logs")
    pending = chat.unparsed_logs(t.server_files, markers)
    taken = pending.select("server_id", F.concat("file_name", F.lit(PARSED_SUFFIX)).alias("file_name")).checkpoint()
    # Read the text of just those logs: files that arrived since then wait for the next run.
    names = taken.select("server_id", F.expr(f"left(file_name, length(file_name) - {len(PARSED_SUFFIX)})").alias("file_name"))
    logs = t.server_files.join(bounded_broadcast(names, chat.MOST_NAMES), ["server_id", "file_name"], "left_semi")
    path = publish(log_statistics.stat_lines(logs), output, "log_stat_lines")
    publish(taken, output, "imported_logs", int(path.rpartition("=")[2]))
    return stored("log_stat_lines")


@on_tables
def import_kills_job(t: Tables, output: str | None = None) -> DataFrame:
    """Publish the kills in all event logs by killer, victim and weapon, and their sums by pair and by weapon."""
    output = output or run_folder(t.spark, "log-kills")
    kills = t.spark.read.parquet(publish(log_statistics.log_kills(t), output, "kills"))
    for name, other in (("kills_weapon", "weapon"), ("kills_player", "victim")):
        publish(kills.groupBy("killer", other).agg(F.sum("kills").alias("kills")), output, name)
    return kills


@on_tables
def merge_counters_job(t: Tables, output: str | None = None) -> DataFrame:
    """Move the lifetime counters of duplicate identities to the one that stays, and publish the tables.

    Returns the players that stay with the sums of their counters, NULL where they have none.
    """
    output = output or run_folder(t.spark, "merge-counters")
    mapping = identity.merge_mapping(t.players).checkpoint()
    ids = {"kills_weapon": ["player_id"], "kills_player": ["player_id", "victim_id"], "drives": ["player_id"], "activities": ["player_id"]}
    merged = {name: t.spark.read.parquet(publish(identity.remap(t[name], mapping, *columns), output, name))
              for name, columns in ids.items()}
    of_kind = lambda kind, value: F.when(F.col("kind") == kind, F.col(value))
    player = F.col("player_id").alias("id")
    counters = [
        merged["kills_weapon"].select(player, F.col("times_used").alias("weapon_kills")),
        merged["kills_player"].select(player, F.col("times_killed").alias("player_kills")),
        merged["kills_player"].select(F.col("victim_id").alias("id"), F.col("times_killed").alias("player_deaths")),
        merged["drives"].select(player, F.col("drivetime").alias("drive_sec")),
        merged["activities"].select(
            player, of_kind("kit", "times").alias("kit_uses"), of_kind("heal", "times").alias("heals"),
            of_kind("heal", "seconds").alias("heal_sec"), of_kind("repair", "times").alias("repairs"),
            of_kind("repair", "seconds").alias("repair_sec")),
    ]
    return _kept_with_sums(t, mapping, counters, {c: F.sum for part in counters for c in part.columns if c != "id"})


def _kept_with_sums(t: Tables, mapping: DataFrame, counters: list[DataFrame], totals: dict[str, Callable]) -> DataFrame:
    """The players that a merge leaves, each with the ``totals`` over all rows of its ``id`` in the counters."""
    together = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counters)
    sums = together.groupBy("id").agg(*(total(c).alias(c) for c, total in totals.items()))
    kept = t.players.select("id", "name").join(mapping.select(F.col("secondary_id").alias("id")), "id", "left_anti")
    return kept.join(sums, "id", "left")


@on_tables
def merge_playtimes_job(t: Tables, output: str | None = None) -> DataFrame:
    """Move team kills, self-kills and playtimes of duplicate identities to the one that stays, and publish the tables.

    Returns the players that stay with their totals, NULL where they have none.
    """
    output = output or run_folder(t.spark, "merge-playtimes")
    mapping = identity.merge_mapping(t.players).checkpoint()
    tks, selfkills, playtimes = (
        t.spark.read.parquet(publish(identity.remap(t[name], mapping, *identity.MORE_PLAYER_COLUMNS[name]), output, name))
        for name in ("tks", "selfkills", "playtimes"))
    player = F.col("player_id").alias("id")
    counters = [
        tks.select(player, F.col("times_killed").alias("tks")),
        tks.select(F.col("victim_id").alias("id"), F.col("times_killed").alias("tk_deaths")),
        selfkills.select(player, F.col("times_killed").alias("selfkills")),
        playtimes.select(player, F.col("playtime").cast("double").alias("playtime"), "last_seen"),
    ]
    sums = dict.fromkeys(("tks", "tk_deaths", "selfkills", "playtime"), F.sum)
    return _kept_with_sums(t, mapping, counters, {**sums, "last_seen": F.max})


@on_tables
def dated_lines_job(t: Tables, output: str | None = None) -> DataFrame:
    """Publish the stat lines in a folder per day on which their round started; returns the lines per day.

    Beside the tables, ``dated_lines`` lets the boards of a week or month read the days of that period only.
    """
    rounds = t.rounds.select(F.col("id").alias("round_id"), "starttime", F.to_date("starttime").alias("day"))
    lines = t.playerstats.filter(F.col("player_id").isNotNull()).join(rounds, "round_id")
    path = publish(lines.repartition("day", F.col("round_id") % 16), output or run_folder(t.spark, "dated-lines"), "dated_lines", partition="day")
    return t.spark.read.parquet(path).groupBy("day").agg(F.count(F.lit(1)).alias("lines"))
