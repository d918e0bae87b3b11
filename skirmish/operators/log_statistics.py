"""Statistics read from event logs: stat lines, kills and playtimes.

Events become small rows as soon as a log is read, and only they are shuffled, never the text
of a log. A slot of a server is reused by one player after another, so an event belongs to the
name that held its slot at that moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skirmish.functions.columns import strip_text
from skirmish.sources.logfiles import event_logs, last_event_time, log_events
from skirmish.sources.tables import Tables, on_tables

LOG = ("server_id", "file_name")
SCORE_TYPES = {"kills": "Kill", "deaths": "Death", "tks": "TK", "captures": "FlagCapture"}


def _slot(param: str) -> Column:
    return F.when(F.col(param).rlike(r"^[0-9]+$"), F.col(param).try_cast("bigint"))


def _created_name() -> Column:
    """The name that an event gives its slot; NULL for any other event."""
    return F.when((F.col("kind") == "createPlayer") & (F.length("name") > 0), strip_text("name"))


def with_holders(events: DataFrame) -> DataFrame:
    """Add ``holder``, the last name ``created`` for the event's ``slot`` so far, else ``Player <slot>``."""
    so_far = Window.partitionBy(*LOG, "slot").orderBy("pos")
    return events.withColumn("holder", F.coalesce(
        F.last("created", ignorenulls=True).over(so_far), F.concat(F.lit("Player "), F.col("slot").cast("string"))))


def stat_lines(files: DataFrame) -> DataFrame:
    """One line per log and player with their kills, deaths, team kills and captures."""
    events = log_events(event_logs(files).select(*LOG, "content"), ["createPlayer", "scoreEvent"],
                        ["player_id", "name", "score_type"])
    events = events.withColumns({"slot": _slot("player_id"), "created": _created_name()}).filter(F.col("slot").isNotNull())
    scores = with_holders(events).filter(
        (F.col("kind") == "scoreEvent") & F.col("score_type").isin(*SCORE_TYPES.values()))
    return scores.groupBy(*LOG, F.col("holder").alias("player_name")).agg(
        *(F.count_if(F.col("score_type") == kind).alias(name) for name, kind in SCORE_TYPES.items()))


@on_tables
def log_kills(t: Tables) -> DataFrame:
    """How often each player killed each other with each weapon, over all event logs.

    A kill without attacker or victim counts nowhere; kills without a weapon form a group of their own.
    """
    events = log_events(event_logs(t.server_files).select(*LOG, "content"), ["createPlayer", "playerKill"],
                        ["player_id", "name", "attacker", "victim", "weapon"])
    # A kill takes part once for each of its two slots.
    roles = F.array(*(F.struct(F.lit(role).alias("role"), _slot(param).alias("slot"))
                      for role, param in (("created", "player_id"), ("killer", "attacker"), ("victim", "victim"))))
    parts = (events.withColumns({"created": _created_name(), "part": F.explode(roles)})
             .select(*LOG, "pos", "kind", "weapon", "created", "part.role", "part.slot").filter(F.col("slot").isNotNull()))
    name = lambda role: F.max(F.when(F.col("role") == role, F.col("holder"))).alias(role)
    kills = with_holders(parts).filter(F.col("kind") == "playerKill").groupBy(*LOG, "pos").agg(
        name("killer"), name("victim"), F.max("weapon").alias("weapon"))
    return (kills.filter(F.col("killer").isNotNull() & F.col("victim").isNotNull())
            .groupBy("killer", "victim", "weapon").agg(F.count(F.lit(1)).alias("kills")))


@on_tables
def log_playtimes(t: Tables) -> DataFrame:
    """How long each player has played, in seconds, over all event logs.

    A stay begins when a player is created in a slot. It ends when the slot is given away or
    freed, or with the log.
    """
    logs = event_logs(t.server_files).select(*LOG, "content", last_event_time("content").alias("log_end"))
    events = log_events(logs, ["createPlayer", "destroyPlayer"], ["player_id", "name"])
    events = events.withColumns({"slot": _slot("player_id"), "created": _created_name()}).filter(
        F.col("slot").isNotNull() & (F.col("created").isNotNull() | (F.col("kind") == "destroyPlayer")))
    following = F.lead("ts").over(Window.partitionBy(*LOG, "slot").orderBy("pos"))
    stays = events.withColumn("seconds", F.coalesce(following, F.col("log_end")) - F.col("ts"))
    return stays.filter(F.col("created").isNotNull()).groupBy(F.col("created").alias("player_name")).agg(
        F.sum("seconds").alias("playtime"), F.count(F.lit(1)).alias("slots_used"))
