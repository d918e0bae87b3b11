"""Live telemetry from status polls: server status, scoreboards, ping averages, uptime.

Polls are decoded with column expressions (``skirmish.sources.status``). The
order-dependent parts (segments cut at signature changes, late polls, the
running ping average) use two-level scans: a window inside (server, time
bucket) plus a small per-bucket table, so one busy server never has to be
sorted in a single task.
"""

from __future__ import annotations

import datetime as dt
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skirmish.session import checkpoint_dir
from skirmish.functions.columns import epoch_seconds, ratio, text_key, title_case
from skirmish.sources.status import distinct_polls, with_fields, with_replies
from skirmish.sources.tables import Tables, on_tables

# Python workers receive this module's functions by value, so executors need
# only pandas, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_AS_OF = "2026-04-01 00:00:00"
DAY = 86_400


def _ts(value) -> Column:
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value or DEFAULT_AS_OF).cast("timestamp_ntz")


def parse_polls(polls: DataFrame) -> DataFrame:
    """Distinct polls with their parsed ``reply`` (see ``with_replies``); it is NULL for an offline server.

    Replies are parsed where they are read, so no payload is shuffled, and columns of the reply that a
    query doesn't use are dropped before repeated polls are removed.
    """
    return with_replies(polls).dropDuplicates(["poll_id"])


def _tickets(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def status_columns() -> list[Column]:
    """Server status columns of a parsed poll; all but ``online`` are NULL when the poll is offline."""
    def sent(name: str, default: str = "") -> Column:
        return F.when(F.col("reply").isNotNull(), F.coalesce(F.col(f"reply.{name}"), F.lit(default)))

    return [
        F.col("reply").isNotNull().alias("online"),
        sent("hostname").alias("host"),
        F.replace(F.lower(sent("mapname")), F.lit(" "), F.lit("_")).alias("map_slug"),
        title_case(sent("mapname")).alias("map_display"),
        F.col("reply.n").alias("player_count"),
        F.col("reply.most").alias("max_players"),
        sent("gametype").alias("game_mode"),
        sent("team_t0", "Team 1").alias("team1_name"),
        sent("team_t1", "Team 2").alias("team2_name"),
        _tickets(F.col("reply.tickets_t0")).alias("tickets_team1"),
        _tickets(F.col("reply.tickets_t1")).alias("tickets_team2"),
    ]


STATUS_COLUMNS = ["server_id", "poll_id", "ts", "online", "host", "map_slug", "map_display",
                  "player_count", "max_players", "game_mode", "team1_name", "team2_name",
                  "tickets_team1", "tickets_team2"]


def status_rows(polls: DataFrame) -> DataFrame:
    return parse_polls(polls).select("server_id", "poll_id", "ts", *status_columns(), F.col("reply.slots").alias("_slots"))


def scoreboard_rows(parsed: DataFrame) -> DataFrame:
    """One row per occupied slot of each online parsed poll."""
    return parsed.select("server_id", "poll_id", "ts", F.inline("reply.slots"))


@on_tables
def status_payload_fields(t: Tables) -> DataFrame:
    """Each distinct poll's reply decoded into key/value fields."""
    return (with_fields(distinct_polls(t.polls))
            .select("poll_id", "server_id", "ts", "fields")
            .withColumn("n_fields", F.size("fields").cast("bigint"))
            .withColumn("n_fields", F.when(F.col("fields").isNotNull(), F.col("n_fields"))))


@on_tables
def server_status(t: Tables) -> DataFrame:
    """Each distinct poll as a server status: online flag, host, map, players, mode, tickets."""
    return status_rows(t.polls).select(*STATUS_COLUMNS)


@on_tables
def live_scoreboard(t: Tables) -> DataFrame:
    """One scoreboard row per occupied player slot of every online poll."""
    return scoreboard_rows(parse_polls(t.polls))


@on_tables
def resolve_player_names(t: Tables) -> DataFrame:
    """Each non-empty scoreboard name mapped to the lowest player id with that name.

    Names compare ignoring case and trailing spaces; names without a stored
    player are dropped.
    """
    names = scoreboard_rows(parse_polls(t.polls)).select("name").filter(F.col("name") != "").distinct()
    return resolve_names(names, t.players)


def resolve_names(names: DataFrame, players: DataFrame) -> DataFrame:
    ids = (players.filter(F.col("name").isNotNull())
           .groupBy(text_key("name").alias("_key")).agg(F.min("id").alias("player_id")))
    return (names.withColumn("_key", text_key("name")).join(ids, "_key")
            .select("name", "player_id"))


def change_segments(rows: DataFrame, bucket_s: int = DAY) -> DataFrame:
    """Number segments per server: a new one starts whenever ``signature`` changes.

    Rows are ordered by (ts, poll_id). Within a (server, bucket) window the
    changes are counted with ``lag``; a per-bucket table (one row per server
    and bucket) carries the signature across bucket edges and the count of
    earlier changes. Adds ``segment`` (from 1) and ``closed`` (a later segment
    exists).
    """
    order = [F.col("ts"), F.col("poll_id")]
    keyed = rows.withColumn("_b", F.floor(epoch_seconds("ts") / bucket_s))
    w = Window.partitionBy("server_id", "_b").orderBy(*order)
    prev = F.lag("signature").over(w)
    flagged = keyed.withColumn("_chg", F.when(prev.isNotNull() & (prev != F.col("signature")), 1)
                               .otherwise(0))
    flagged = flagged.withColumn(
        "_inside", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pos = F.struct("ts", "poll_id")
    buckets = flagged.groupBy("server_id", "_b").agg(
        F.min_by("signature", pos).alias("_first"), F.max_by("signature", pos).alias("_last"),
        F.sum("_chg").alias("_inner"))
    wb = Window.partitionBy("server_id").orderBy("_b")
    before_last = F.lag("_last").over(wb)
    buckets = (buckets
               .withColumn("_entry", F.when(before_last.isNotNull() & (before_last != F.col("_first")), 1)
                           .otherwise(0))
               .withColumn("_span", F.col("_entry") + F.col("_inner")))
    buckets = (buckets
               .withColumn("_before", F.coalesce(
                   F.sum("_span").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_all", F.sum("_span").over(Window.partitionBy("server_id")))
               .select("server_id", "_b", "_entry", "_before", "_all"))
    seg = 1 + F.col("_before") + F.col("_entry") + F.col("_inside")
    return (flagged.join(buckets, ["server_id", "_b"])
            .withColumn("segment", seg.cast("bigint"))
            .withColumn("closed", F.col("segment") < 1 + F.col("_all"))
            .drop("_b", "_chg", "_inside", "_entry", "_before", "_all"))


def _signature() -> Column:
    return F.concat_ws(":", F.col("map_slug"),
                       F.coalesce(F.col("tickets_team1"), F.lit(0)).cast("string"),
                       F.coalesce(F.col("tickets_team2"), F.lit(0)).cast("string"))


def materialized(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's shared checkpoint folder.

    Decoded polls feed several branches (windows, per-bucket tables, joins);
    writing them once is cheaper than decoding every reply once per branch.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def poll_changes(polls: DataFrame) -> DataFrame:
    """Distinct polls with only what segments and their pings are made from, saved once for all branches."""
    return materialized(status_rows(polls).select(
        "server_id", "poll_id", "ts", "online", "map_slug", "tickets_team1", "tickets_team2", "_slots"))


def observations(status: DataFrame) -> DataFrame:
    """Online polls with their signature; ``pings`` has the names with a ping, how often, and its sum."""
    pings = F.transform(F.filter("_slots", lambda s: s["ping"] > 0), lambda s: F.struct(
        s["name"].alias("name"), F.lit(1).cast("bigint").alias("samples"), s["ping"].alias("ping_sum")))
    return status.filter("online").select(
        "server_id", "poll_id", "ts", _signature().alias("signature"), pings.alias("pings"))


def online_segments(status: DataFrame) -> DataFrame:
    return change_segments(observations(status))


@on_tables
def segment_polls(t: Tables) -> DataFrame:
    """Online polls of each server cut into segments at map or ticket changes."""
    segs = online_segments(poll_changes(t.polls))
    return segs.select("server_id", "poll_id", "ts", "segment", "signature", "closed")


def segment_bounds(segs: DataFrame) -> DataFrame:
    """Start of each segment and start of the next one (its close time)."""
    starts = segs.groupBy("server_id", "segment").agg(F.min("ts").alias("start_ts"))
    nxt = starts.select("server_id", (F.col("segment") - 1).alias("segment"),
                        F.col("start_ts").alias("close_ts"))
    return starts.join(nxt, ["server_id", "segment"], "left")


def segment_sums(segs: DataFrame) -> DataFrame:
    """Per (server, segment, name): ping samples and their sum."""
    return segs.select("server_id", "segment", F.inline("pings")).groupBy("server_id", "segment", "name").agg(
        F.sum("samples").alias("samples"), F.sum("ping_sum").alias("ping_sum"))


def closed_segment_pings(segs: DataFrame) -> DataFrame:
    """``segment_sums`` of the closed segments with their bounds.

    Bounds come from all segments: a closed segment's close time is the start
    of the next one, which may be the still-open last segment.
    """
    return segment_sums(segs.filter("closed")).join(segment_bounds(segs), ["server_id", "segment"])


@on_tables
def segment_pings(t: Tables) -> DataFrame:
    """Mean ping (> 0) of each name in each closed segment, to 1 dp, halves up."""
    pings = closed_segment_pings(online_segments(poll_changes(t.polls)))
    return pings.select("server_id", "segment", "name", "start_ts", "close_ts",
                        F.col("samples").cast("bigint"),
                        ratio("ping_sum", "samples", scale=1).alias("avg_ping"))


def drop_late(status: DataFrame, bucket: int = 1 << 20) -> DataFrame:
    """Remove polls that arrived late: a lower poll id of the server has ts >= theirs.

    The running maximum of ts in poll-id order is split into a window inside
    (server, poll-id bucket) and a per-bucket prefix maximum.
    """
    keyed = status.withColumn("_b", F.floor(F.col("poll_id") / bucket))
    w = Window.partitionBy("server_id", "_b").orderBy("poll_id")
    keyed = keyed.withColumn("_inner", F.max("ts").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    per_bucket = keyed.groupBy("server_id", "_b").agg(F.max("ts").alias("_bmax"))
    wb = Window.partitionBy("server_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_outer", F.max("_bmax").over(wb)).drop("_bmax")
    joined = keyed.join(per_bucket, ["server_id", "_b"])
    earlier = F.greatest("_inner", "_outer")
    return (joined.filter(earlier.isNull() | (earlier < F.col("ts")))
            .drop("_b", "_inner", "_outer"))


def tenths_half_up(total: str, count: str) -> Column:
    """Mean of positive integers in tenths, rounded half up, in exact integer arithmetic."""
    return F.expr(f"({total} * 20 + {count}) div ({count} * 2)").cast("bigint")


FOLD_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("avg_tenths", T.LongType()),
    T.StructField("sample_count", T.LongType()),
])


def _fold_partition(batches):
    """Fold ping values per player in sorted order; state is (average in tenths, count)."""
    ids, avgs, counts = [], [], []
    current, avg, n = None, 0, 0
    for pdf in batches:
        for pid, kind, x, n0 in zip(pdf["player_id"], pdf["_kind"], pdf["x10"], pdf["n0"]):
            pid = int(pid)
            if pid != current:
                if current is not None:
                    ids.append(current), avgs.append(avg), counts.append(n)
                current, avg, n = pid, 0, 0
            x = int(x)
            if kind == 0:
                avg, n = x, int(n0)
            elif n == 0:
                avg, n = x, 1
            else:
                total = avg * n + x
                avg = (2 * total + n + 1) // (2 * (n + 1))
                n += 1
    if current is not None:
        ids.append(current), avgs.append(avg), counts.append(n)
    yield pd.DataFrame({"player_id": pd.Series(ids, dtype="int64"),
                        "avg_tenths": pd.Series(avgs, dtype="int64"),
                        "sample_count": pd.Series(counts, dtype="int64")})


def fold_ping_values(values: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Fold per-segment ping values into running averages per player.

    ``values``: player_id, x10 (segment mean in tenths), and the fold order
    close_ts, server_id, start_ts, name. ``prior``: an existing summary
    (player_id, avg_ping, sample_count) the values continue from.

    Each step is ``avg = round((avg * n + x) / (n + 1), 1)``, half up, in
    integer tenths, so the result is exact. The rounding makes the fold
    order-dependent, so each player's values are hash-partitioned together,
    sorted within the partition and folded in one streaming pass that keeps
    only (avg, n) per player.
    """
    rows = values.select("player_id", F.lit(1).alias("_kind"), "close_ts", "server_id",
                         "start_ts", "name", F.col("x10").cast("bigint"),
                         F.lit(None).cast("bigint").alias("n0"))
    if prior is not None:
        rows = prior.select(
            "player_id", F.lit(0).alias("_kind"), F.lit(None).cast("timestamp_ntz").alias("close_ts"),
            F.lit(None).cast("string").alias("server_id"),
            F.lit(None).cast("timestamp_ntz").alias("start_ts"), F.lit(None).cast("string").alias("name"),
            F.round(F.col("avg_ping") * 10).cast("bigint").alias("x10"),
            F.col("sample_count").cast("bigint").alias("n0"),
        ).unionByName(rows)
    ordered = (rows.repartition("player_id")
               .sortWithinPartitions("player_id", "_kind", "close_ts", "server_id", "start_ts", "name"))
    folded = ordered.mapInPandas(_fold_partition, FOLD_SCHEMA)
    return folded.select("player_id", (F.col("avg_tenths") / 10.0).alias("avg_ping"), "sample_count")


def ping_values(segs: DataFrame, players: DataFrame) -> DataFrame:
    """Rounded mean ping per (closed segment, resolved player)."""
    pings = closed_segment_pings(segs).filter(F.trim("name") != "")
    pings = pings.withColumn("x10", tenths_half_up("ping_sum", "samples"))
    names = pings.select("name").distinct()
    return pings.join(resolve_names(names, players), "name")


@on_tables
def ping_summary(t: Tables) -> DataFrame:
    """Each player's running average ping over closed segments, folded in time order."""
    segs = online_segments(drop_late(poll_changes(t.polls)))
    return fold_ping_values(ping_values(segs, t.players))


def stored_ping_summary(t: Tables) -> DataFrame:
    """The ping summary that a job keeps at the tables' location, else one computed from all polls."""
    stored = t.published("ping_summary", "polls", "players")
    return ping_summary(t) if stored is None else stored


@on_tables
def global_avg_ping(t: Tables) -> DataFrame:
    """Unweighted mean of every player's running average ping, to 1 dp, halves up."""
    summary = stored_ping_summary(t)
    return summary.agg(
        ratio(F.sum(F.round(F.col("avg_ping") * 10).cast("bigint")), F.count(F.lit(1)) * 10, scale=1)
        .alias("avg_ping"),
        F.count(F.lit(1)).alias("players"))


def probes(polls: DataFrame) -> DataFrame:
    """One uptime probe per distinct poll: online 1 for a non-empty reply, else 0.

    The flag is taken where the polls are read; payloads stay out of the shuffle.
    """
    online = F.coalesce(F.octet_length("payload") > 0, F.lit(False)).cast("int").alias("online")
    return distinct_polls(polls.select("server_id", "poll_id", "ts", online))


def kept_probes(log: DataFrame, as_of=DEFAULT_AS_OF, days: int = 31) -> DataFrame:
    """Probes not older than ``days`` before ``as_of`` (older ones are pruned)."""
    return log.filter(F.col("ts") >= _ts(as_of) - F.expr(f"INTERVAL {int(days)} DAYS"))


def uptime_report(log: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per server: probes in the last ``days`` and the share online, to 1 dp, halves up."""
    end = _ts(as_of)
    inside = (F.col("ts") >= end - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("ts") <= end)
    return log.groupBy("server_id").agg(
        F.count(F.when(inside, 1)).alias("probes"),
        F.sum(F.when(inside, F.col("online")).otherwise(0)).alias("_up"),
    ).select("server_id", F.col("probes").cast("bigint"),
             ratio("_up", "probes", scale=1, factor=100).alias("uptime_pct"))


@on_tables
def uptime_tracking(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per server 30-day uptime from one probe per status poll."""
    return uptime_report(probes(t.polls), as_of)


# Reference SQL (DuckDB).

UPTIME_SQL = """
WITH p AS (SELECT DISTINCT server_id, poll_id, ts,
                  CASE WHEN payload IS NOT NULL AND octet_length(payload) > 0 THEN 1 ELSE 0 END AS online
           FROM polls),
     a AS (SELECT server_id,
                  count(*) FILTER (WHERE ts >= TIMESTAMP '2026-04-01 00:00:00' - INTERVAL 30 DAY
                                   AND ts <= TIMESTAMP '2026-04-01 00:00:00') AS probes,
                  sum(online) FILTER (WHERE ts >= TIMESTAMP '2026-04-01 00:00:00' - INTERVAL 30 DAY
                                      AND ts <= TIMESTAMP '2026-04-01 00:00:00') AS up
           FROM p GROUP BY server_id)
SELECT server_id, probes,
       CAST((2 * coalesce(up, 0) * 1000 + probes) // nullif(2 * probes, 0) AS DOUBLE) / 10 AS uptime_pct
FROM a
"""
