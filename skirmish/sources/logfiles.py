"""Event logs and ban files fetched from game servers (the ``server_files`` table).

Event logs are XML-like text with ``<bf:event name=... timestamp=...>`` elements
holding ``<bf:param name=...>`` children. They are read with regular
expressions rather than an XML parser: the newest log of a server is still
being written and ends inside an event, entities must stay escaped, and one
event must never run into the next. Each file is handled inside its own row,
so no step shuffles file contents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skirmish.functions.columns import strip_text

EVENT_LOG = r"^ev_.*\.xml$"
PARSED_SUFFIX = ".parsed"
BAN_FILE = "serverbanlist.con"


def distinct_files(files: DataFrame, *columns: str) -> DataFrame:
    """Copies of a file share (server_id, file_name); keep one of each."""
    cols = list(columns) or files.columns
    return files.select(*cols).dropDuplicates(["server_id", "file_name"])


def event_logs(files: DataFrame) -> DataFrame:
    return files.filter(F.col("file_name").rlike(EVENT_LOG))


def _param(body: Column, name: str) -> Column:
    """Value of a named param inside one event body ('' when absent)."""
    return F.regexp_extract(body, rf'(?s)<bf:param[^>]*\bname="{name}"[^>]*>(.*?)</bf:param>', 1)


def _has_param(body: Column, name: str) -> Column:
    return body.rlike(rf'(?s)<bf:param[^>]*\bname="{name}"[^>]*>.*?</bf:param>')


def log_events(logs: DataFrame, kinds: Sequence[str], params: Sequence[str]) -> DataFrame:
    """One row per closed event of the given kinds, with the other columns of ``logs`` kept.

    Adds ``pos`` (order in the log), ``kind``, ``ts`` (seconds) and a text column per param, NULL when absent.
    """
    pattern = rf'(?s)<bf:event name="(?:{"|".join(kinds)})"[^>]*>.*?</bf:event>'
    events = logs.select(*[c for c in logs.columns if c != "content"],
                         F.posexplode(F.regexp_extract_all("content", F.lit(pattern), 0)).alias("pos", "event"))
    event = F.col("event")
    return events.withColumns({
        "kind": F.regexp_extract(event, r'^<bf:event name="([^"]*)"', 1),
        "ts": F.regexp_extract(event, r'^<bf:event [^>]*\btimestamp="([^"]*)"', 1).try_cast("double"),
        **{p: F.when(_has_param(event, p), _param(event, p)) for p in params}}).drop("event")


def last_event_time(content: str) -> Column:
    """Time of a log's last closed event, in seconds."""
    last = r'(?s)^.*<bf:event name="[^"]*" timestamp="([^"]*)"[^>]*>.*?</bf:event>'
    return F.regexp_extract(content, last, 1).try_cast("double")


def chat_events(content: str | Column) -> Column:
    """Array of chat events of a log, in file order, blank messages removed.

    Each element has ts (double), slot (player_id param or -1), team (team
    param or 0) and text (trimmed, entities as written). An event runs from
    its opening tag to the next ``</bf:event>``; an unclosed one is ignored.
    """
    c = F.col(content) if isinstance(content, str) else content
    bodies = F.regexp_extract_all(
        c, F.lit(r'(?s)<bf:event name="chat" timestamp="[^"]*">.*?</bf:event>'), 0)

    def parse(ev):
        ts = F.regexp_extract(ev, r'^<bf:event name="chat" timestamp="([^"]*)"', 1)
        slot = _param(ev, "player_id").try_cast("bigint")
        team = _param(ev, "team").try_cast("bigint")
        return F.struct(
            ts.try_cast("double").alias("ts"),
            F.coalesce(slot, F.lit(-1).cast("bigint")).alias("slot"),
            F.coalesce(team, F.lit(0).cast("bigint")).alias("team"),
            F.when(_has_param(ev, "text"), strip_text(_param(ev, "text"))).alias("text"),
        )

    events = F.transform(bodies, parse)
    return F.filter(events, lambda e: e["text"].isNotNull() & (e["text"] != ""))


def player_slots(content: str | Column) -> Column:
    """Array of (slot, name) from createPlayer events; the last event per slot wins."""
    c = F.col(content) if isinstance(content, str) else content
    bodies = F.regexp_extract_all(
        c, F.lit(r'(?s)<bf:event name="createPlayer"[ >].*?</bf:event>'), 0)
    creations = F.filter(
        F.transform(bodies, lambda ev: F.struct(
            F.when(_param(ev, "player_id").rlike(r"^[0-9]+$"),
                   _param(ev, "player_id").try_cast("bigint")).alias("slot"),
            F.when(_has_param(ev, "name") & (F.length(_param(ev, "name")) > 0),
                   strip_text(_param(ev, "name"))).alias("name"),
        )),
        lambda e: e["slot"].isNotNull() & e["name"].isNotNull(),
    )
    # Keep the last creation of each slot: fold left, replacing earlier entries.
    empty = F.array().cast("array<struct<slot:bigint,name:string>>")
    return F.aggregate(creations, empty, lambda acc, e: F.concat(
        F.filter(acc, lambda a: a["slot"] != e["slot"]), F.array(e)))


def ban_lines(content: str | Column) -> Column:
    """Non-blank lines of a ban file, unchanged, split at LF, CRLF or CR."""
    c = F.col(content) if isinstance(content, str) else content
    return F.filter(F.split(c, r"\r\n|\r|\n", -1), lambda line: strip_text(line) != "")


def ban_entry(line: Column) -> Column:
    """Fields of one ban line: split at the first seven commas; NULL below seven fields."""
    stripped = strip_text(line)
    parts = F.split(stripped, ",", 8)

    def unquote(c: Column) -> Column:
        return F.regexp_replace(c, r'^"+|"+$', "")

    return F.when(F.size(parts) >= 7, F.struct(
        unquote(F.get(parts, 0)).alias("name"),
        F.get(parts, 1).alias("ip"),
        F.get(parts, 2).alias("keyhash"),
        unquote(F.get(parts, 4)).alias("banned_by"),
        F.get(parts, 5).alias("banned_at"),
        F.get(parts, 6).alias("expires"),
        F.coalesce(F.get(parts, 7), F.lit("")).alias("reason"),
    ))


def render_lines(lines: Column) -> Column:
    """Lines joined as file text, each followed by LF ('' for none)."""
    return F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
