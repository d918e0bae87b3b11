"""Ban lists: parsing and rendering ban files, reconciling them with stored bans,
and applying ban and unban requests.

A ban file is one row of ``server_files``; its lines are an array inside that
row, so per-server work (numbering, sequential unban requests) happens in
array expressions without a shuffle. Only the stored bans (``ban_records``) are
joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skirmish.functions.columns import strip_text, text_key
from skirmish.functions.ordering import number_rows
from skirmish.operators.ranking import last_seen
from skirmish.sources.logfiles import BAN_FILE, ban_entry, ban_lines, distinct_files, render_lines
from skirmish.sources.tables import Tables, on_tables

DEFAULT_AS_OF = "2026-04-01 00:00:00"
TEN_YEARS_S = 315_360_000  # 3,650 days: how far ahead a new ban line is stamped


def ban_files(files: DataFrame) -> DataFrame:
    """(server_id, lines): the non-blank lines of each server's ban file."""
    return (distinct_files(files, "server_id", "file_name", "content")
            .filter(F.col("file_name") == BAN_FILE)
            .select("server_id", ban_lines("content").alias("lines")))


def entries_of(lines: DataFrame) -> DataFrame:
    """One row per ban line with at least seven fields; ``id`` is its line number from 0."""
    exploded = lines.select("server_id", F.posexplode("lines").alias("id", "line"))
    return (exploded.select("server_id", F.col("id").cast("bigint"), ban_entry(F.col("line")).alias("e"))
            .filter(F.col("e").isNotNull())
            .select("server_id", "id", "e.*"))


@on_tables
def ban_file_entries(t: Tables) -> DataFrame:
    """Each server's ban file parsed into numbered entries."""
    return entries_of(ban_files(t.server_files)).select(
        "server_id", "id", "name", "ip", "keyhash", "banned_by", "banned_at", "expires", "reason")


@on_tables
def ban_file_render(t: Tables) -> DataFrame:
    """Each server's ban file rendered back: non-blank lines unchanged, LF-terminated."""
    return ban_files(t.server_files).select(
        "server_id", render_lines(F.col("lines")).alias("content"),
        F.size("lines").cast("bigint").alias("line_count"))


@on_tables
def ban_evaders(t: Tables) -> DataFrame:
    """Players who aren't banned by name but share a key hash with someone who is.

    A hash counts as banned if a ban has it or if a player with it has a banned name. ``banned_names`` is the number of
    different banned names tied to it. Names compare without surrounding white space and letter case.
    """
    name_key = lambda name: F.nullif(F.lower(strip_text(name)), F.lit(""))
    hash_key = lambda value: F.when(~F.col(value).isin("", "*"), F.lower(value))
    bans = entries_of(ban_files(t.server_files)).select(name_key("name").alias("name_key"), hash_key("keyhash").alias("hash"))
    stored = t.ban_records.select(name_key("player_name").alias("name_key"))
    names = bans.select("name_key").unionByName(stored).filter(F.col("name_key").isNotNull()).distinct()
    players = t.players.select("id", "name", name_key("name").alias("name_key"), hash_key("keyhash").alias("hash"))
    banned = bans.unionByName(players.join(names, "name_key", "left_semi").select("name_key", "hash"))
    hashes = banned.filter(F.col("hash").isNotNull()).groupBy("hash").agg(F.countDistinct("name_key").alias("banned_names"))
    return (players.join(names, "name_key", "left_anti").join(hashes, "hash")
            .join(last_seen(t).withColumnRenamed("player_id", "id"), "id", "left").select("id", "name", "banned_names", "last_seen"))


def reconcile_bans(lines: DataFrame, records: DataFrame) -> DataFrame:
    """File bans in line order, then stored bans whose name is not in the file, newest first."""
    file_bans = entries_of(lines).select(
        "server_id", F.lit(0).alias("_part"), F.col("id").alias("_order"),
        F.col("id").cast("string").alias("id"), "name", "ip", "keyhash", "banned_by", "banned_at",
        "expires", "reason", F.lit("server").alias("source"))
    file_names = file_bans.select("server_id", F.lower("name").alias("_lname")).distinct()
    db = (records.withColumn("_lname", F.lower("player_name"))
          .join(file_names, ["server_id", "_lname"], "left_anti"))
    order_db = F.row_number().over(
        Window.partitionBy("server_id").orderBy(F.col("created_at").desc(), F.col("id").desc()))
    db_bans = db.select(
        "server_id", F.lit(1).alias("_part"), order_db.cast("bigint").alias("_order"),
        F.concat(F.lit("db-"), F.col("id").cast("string")).alias("id"),
        F.col("player_name").alias("name"), F.lit(None).cast("string").alias("ip"),
        F.lit(None).cast("string").alias("keyhash"), F.lit(None).cast("string").alias("banned_by"),
        F.date_format("created_at", "yyyy-MM-dd HH:mm:ss").alias("banned_at"),
        F.lit(None).cast("string").alias("expires"), "reason", F.lit("db").alias("source"))
    both = file_bans.unionByName(db_bans)
    seq = F.row_number().over(Window.partitionBy("server_id").orderBy("_part", "_order"))
    return both.select("server_id", seq.cast("bigint").alias("seq"), "id", "name", "ip", "keyhash",
                       "banned_by", "banned_at", "expires", "reason", "source")


@on_tables
def ban_list_sync(t: Tables) -> DataFrame:
    """Each server's merged ban list: file bans, then stored bans missing from the file."""
    return reconcile_bans(ban_files(t.server_files), t.ban_records)


def _epoch(as_of) -> int:
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return int(as_of.replace(tzinfo=dt.timezone.utc).timestamp())


def _as_of_col(as_of) -> Column:
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(as_of).cast("timestamp_ntz")


def _accepted(requests: DataFrame, as_of) -> DataFrame:
    """Ban requests with a name, their fields trimmed, and the ``line`` that each adds to a ban file."""
    stamp = _epoch(as_of) + TEN_YEARS_S

    def star(c: str) -> Column:
        v = strip_text(c)
        return F.when(v.isNull() | (v == ""), F.lit("*")).otherwise(v)

    trimmed = requests.select(
        "server_id", "request_id", strip_text("name").alias("name"),
        F.coalesce(strip_text("reason"), F.lit("")).alias("reason"),
        star("ip").alias("ip"), star("keyhash").alias("keyhash"))
    line = F.concat(F.lit('"'), F.col("name"), F.lit('",'), F.col("ip"), F.lit(","),
                    F.col("keyhash"), F.lit(f',*,"admin",{stamp},0,'), F.col("reason"))
    return trimmed.filter(F.col("name") != "").withColumn("line", line)


def _line_name(line: Column) -> Column:
    """The name in a ban line: the text before the first comma without its quotes."""
    return F.regexp_replace(F.split(line, ",", 2)[0], r'^"+|"+$', "")


def add_bans(lines: DataFrame, records: DataFrame, requests: DataFrame,
             as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Apply ban requests to ban files and stored bans.

    ``requests``: server_id, request_id (order), name, reason, ip, keyhash.
    Fields are trimmed; a blank name rejects the request; an empty or NULL ip
    or key hash becomes ``*``. Each accepted request appends
    ``"name",ip,keyhash,*,"admin",E,0,reason`` with E ten years after
    ``as_of`` (epoch seconds) to the server's ban file and one stored ban
    stamped ``as_of``. Nothing is deduplicated.

    Returns (files: server_id, content, added) for servers with a ban file,
    and the stored bans with the new rows appended.
    """
    accepted = _accepted(requests, as_of)
    appended = accepted.groupBy("server_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("request_id", "line"))),
                    lambda s: s["line"]).alias("new_lines"))
    files = (lines.join(appended, "server_id", "left")
             .select("server_id",
                     render_lines(F.concat("lines", F.coalesce("new_lines", F.array().cast("array<string>"))))
                     .alias("content"),
                     F.coalesce(F.size("new_lines"), F.lit(0)).cast("bigint").alias("added")))
    first_id = records.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = number_rows(accepted, [F.col("server_id"), F.col("request_id")], name="_n")
    new_records = numbered.select(
        (first_id + F.col("_n")).cast("bigint").alias("id"), "server_id",
        F.col("name").alias("player_name"), "reason", _as_of_col(as_of).alias("created_at"))
    return files, records.unionByName(new_records)


def apply_requests(lines: DataFrame, records: DataFrame, requests: DataFrame,
                   as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Work through ban and unban requests in order, each on what the one before it left.

    ``requests``: server_id, request_id (order), action (``ban`` or ``unban``) and the columns
    of ``add_bans`` and ``remove_bans``. A stored ban made by this queue can go again with its
    line; ``db-N`` means a ban stored before. Returns (files: server_id, content) for servers
    with a ban file, and all stored bans that are left.
    """
    accepted = _accepted(requests.filter(F.col("action") == "ban"), as_of)
    changes = accepted.select("server_id", "request_id", "line", F.lit(None).cast("string").alias("target")).unionByName(
        requests.filter(F.col("action") == "unban").select("server_id", "request_id", F.lit(None).cast("string").alias("line"), "target"))
    queues = changes.groupBy("server_id").agg(F.array_sort(F.collect_list(F.struct("request_id", "line", "target"))).alias("queue"))
    start = F.struct(F.col("lines"), F.array().cast("array<struct<at:bigint,name:string>>").alias("gone"))

    def step(state, request):
        at = F.when(request["target"].rlike(r"^[0-9]+$"), request["target"].try_cast("int"))
        hit = F.coalesce(at < F.size(state["lines"]), F.lit(False))
        gone = F.struct(request["request_id"].cast("bigint").alias("at"), _line_name(F.get(state["lines"], at)).alias("name"))
        return F.struct(
            F.when(request["line"].isNotNull(), F.concat(state["lines"], F.array(request["line"])))
            .when(hit, F.filter(state["lines"], lambda _, k: k != at)).otherwise(state["lines"]).alias("lines"),
            F.when(hit, F.concat(state["gone"], F.array(gone))).otherwise(state["gone"]).alias("gone"))

    done = (lines.join(queues, "server_id").select("server_id", F.aggregate("queue", start, step).alias("s")))
    gone_names = done.select("server_id", F.explode("s.gone").alias("g")).groupBy(
        "server_id", text_key("g.name").alias("_key")).agg(F.max("g.at").alias("_gone_at"))
    gone_ids = requests.filter((F.col("action") == "unban") & F.col("target").rlike(r"^db-[0-9]+$")).select(
        "server_id", F.substring("target", 4, 1 << 20).try_cast("bigint").alias("id")).distinct()

    old = records.join(gone_ids, ["server_id", "id"], "left_anti").withColumn("_at", F.lit(None).cast("bigint"))
    first_id = records.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    new = number_rows(accepted, [F.col("server_id"), F.col("request_id")], name="_n").select(
        (first_id + F.col("_n")).cast("bigint").alias("id"), "server_id", F.col("name").alias("player_name"), "reason",
        _as_of_col(as_of).alias("created_at"), F.col("request_id").cast("bigint").alias("_at"))
    left = (old.unionByName(new).withColumn("_key", text_key("player_name")).join(gone_names, ["server_id", "_key"], "left")
            .filter(F.col("_gone_at").isNull() | (F.col("_at") > F.col("_gone_at"))))
    return done.select("server_id", render_lines(F.col("s.lines")).alias("content")), left.select(*records.columns)


def remove_bans(lines: DataFrame, records: DataFrame,
                requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply unban requests in order per server.

    ``requests``: server_id, request_id (order), target. A target of digits
    is a line number among the server's current lines: in range, it removes
    that line (later lines move up) and deletes the server's stored bans whose
    name equals the line's name (text before the first comma, quotes
    stripped), ignoring case and trailing spaces. ``db-N`` deletes stored ban
    N of that server. Other targets change nothing.

    Returns (files: server_id, content, line_count, db_left) for every server
    with a ban file or stored bans, and the remaining stored bans.
    """
    asks = requests.groupBy("server_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("request_id", "target"))),
                    lambda r: r["target"]).alias("targets"))
    servers = lines.select("server_id").unionByName(records.select("server_id")).distinct()
    state0 = F.struct(
        F.coalesce(F.col("lines"), F.array().cast("array<string>")).alias("lines"),
        F.array().cast("array<string>").alias("names"),
        F.array().cast("array<bigint>").alias("ids"))

    def step(acc, target):
        is_line = target.rlike(r"^[0-9]+$")
        idx = target.try_cast("bigint")
        hit = is_line & idx.isNotNull() & (idx < F.size(acc["lines"]))
        line = F.get(acc["lines"], idx.cast("int"))
        name = _line_name(line)
        kept = F.filter(acc["lines"], lambda _, i: i != idx.cast("int"))
        db_id = F.when(target.rlike(r"^db-[0-9]+$"), F.substring(target, 4, 1 << 20).try_cast("bigint"))
        return F.struct(
            F.when(hit, kept).otherwise(acc["lines"]).alias("lines"),
            F.when(hit, F.concat(acc["names"], F.array(name))).otherwise(acc["names"]).alias("names"),
            F.when(db_id.isNotNull(), F.concat(acc["ids"], F.array(db_id))).otherwise(acc["ids"])
            .alias("ids"))

    applied = (servers.join(lines, "server_id", "left").join(asks, "server_id", "left")
               .select("server_id", F.aggregate(
                   F.coalesce("targets", F.array().cast("array<string>")), state0, step).alias("s")))
    gone_names = applied.select("server_id", F.explode("s.names").alias("n")).select(
        "server_id", text_key("n").alias("_key")).distinct()
    gone_ids = applied.select("server_id", F.explode("s.ids").alias("id")).distinct()
    left = (records.withColumn("_key", text_key("player_name"))
            .join(gone_names, ["server_id", "_key"], "left_anti")
            .join(gone_ids, ["server_id", "id"], "left_anti")
            .drop("_key"))
    counts = left.groupBy("server_id").agg(F.count(F.lit(1)).alias("db_left"))
    files = (applied.join(counts, "server_id", "left")
             .select("server_id", render_lines(F.col("s.lines")).alias("content"),
                     F.size("s.lines").cast("bigint").alias("line_count"),
                     F.coalesce("db_left", F.lit(0)).cast("bigint").alias("db_left")))
    return files, left.select(*records.columns)
