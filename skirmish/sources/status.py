"""Decoding raw status replies of game servers.

A reply is ISO-8859-1 text of backslash-separated tokens. The first token
(empty before the leading backslash) is dropped and the rest pair up as
key, value. A repeated key keeps its last value and a key left without a
value at the end is dropped. Decoding runs inside the scan stage for every poll at once:
all fields as a map with column expressions, or the fields that telemetry needs with a
small parser over Arrow batches, which takes a fraction of the time of taking a map apart again.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python workers receive this module's functions by value, so executors need
# only pyarrow, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER = ("hostname", "mapname", "gametype", "team_t0", "team_t1", "tickets_t0", "tickets_t1")
STATS = ("score", "kills", "deaths", "ping", "team")
SLOTS = f"array<struct<slot:bigint,name:string,{','.join(f'{s}:bigint' for s in STATS)}>>"
_SLOT_KEY = re.compile(r"player_(0|[1-9][0-9]*)")
_INTEGER = re.compile(r"[+-]?[0-9]+")


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per poll id; a poll delivered twice arrives as identical rows."""
    return polls.dropDuplicates(["poll_id"])


def with_fields(df: DataFrame, payload: str = "payload", name: str = "fields") -> DataFrame:
    """Add the decoded fields of ``payload`` as a map in column ``name``; NULL for a NULL payload.

    A regex walks the text pair by pair (``\\key\\value``), which drops the leading token and a
    dangling last key exactly as pairing the split tokens does. Only the rare reply that repeats a
    key is folded so that its last value stays. The steps are projections of their own, so the
    decoded text and the key and value arrays are each computed once per row.
    """
    pair = F.lit(r"\\([^\\]*)\\([^\\]*)")
    staged = (df.withColumn("_text", F.decode(F.col(payload), "ISO-8859-1"))
              .withColumn("_keys", F.regexp_extract_all("_text", pair, 1))
              .withColumn("_values", F.regexp_extract_all("_text", pair, 2)))
    keys, values = F.col("_keys"), F.col("_values")
    entries = F.arrays_zip(keys.alias("key"), values.alias("value"))
    empty = F.array().cast("array<struct<key:string,value:string>>")
    last_wins = F.aggregate(
        entries, empty,
        lambda acc, e: F.concat(F.filter(acc, lambda a: a["key"] != e["key"]), F.array(e)))
    unique = F.size(F.array_distinct(keys)) == F.size(keys)
    fields = (F.when(F.col("_text").isNull(), F.lit(None))
              .when(unique, F.map_from_arrays(keys, values))
              .otherwise(F.map_from_entries(last_wins)))
    return staged.withColumn(name, fields).drop("_text", "_keys", "_values")


def _integer(text: str | None, default: int = 0) -> int:
    """A signed base-10 integer of 64 bits; missing or empty text counts as ``default``."""
    if not text:
        return default
    if len(text) < 19 and text.isdecimal():
        return int(text)
    if not _INTEGER.fullmatch(text) or not -1 << 63 <= (value := int(text)) < 1 << 63:
        raise ValueError(text)
    return value


def _parse(payload: bytes | None) -> dict | None:
    """The header, player limits and occupied slots of a reply; None for an empty or malformed one.

    Slots are read from the keys present, so a corrupt player count never expands into a huge list.
    """
    tokens = (payload or b"").decode("latin-1").split("\\")[1:]
    fields = dict(zip(tokens[::2], tokens[1::2], strict=False))
    if not fields or "" in (fields.get("numplayers"), fields.get("maxplayers")):
        return None
    try:
        n, most = _integer(fields.get("numplayers")), _integer(fields.get("maxplayers"), 64)
        slots = [{"slot": int(slot[1]), "name": name, **{s: _integer(fields.get(f"{s}_{slot[1]}")) for s in STATS}}
                 for key, name in fields.items()
                 if name and key.startswith("player_") and (slot := _SLOT_KEY.fullmatch(key)) and int(slot[1]) < n]
    except ValueError:
        return None
    return {**{h: fields.get(h) for h in HEADER}, "n": n, "most": most, "slots": sorted(slots, key=lambda s: s["slot"])}


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slot = pa.struct([("slot", pa.int64()), ("name", pa.string()), *((s, pa.int64()) for s in STATS)])
    kind = pa.struct([*((h, pa.string()) for h in HEADER), ("n", pa.int64()), ("most", pa.int64()), ("slots", pa.list_(slot))])
    for batch in batches:
        payloads = batch.column(3).to_pylist()
        replies = pa.array([_parse(p) for p in payloads], kind)
        answered = pa.array([bool(p) for p in payloads])
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], answered, replies], ["server_id", "poll_id", "ts", "answered", "reply"])


def with_replies(polls: DataFrame) -> DataFrame:
    """``server_id``, ``poll_id``, ``ts``, ``answered`` (whether anything came back) and ``reply``, a struct that is NULL when the server is offline.

    A server is online when it sent a non-empty reply whose numbers all parse: numplayers,
    maxplayers, and the numbers of every occupied slot below numplayers. ``reply`` has the header
    fields as sent (NULL when missing), ``n`` and ``most`` players, and the occupied ``slots``.
    """
    header = ",".join(f"{h}:string" for h in HEADER)
    return polls.select("server_id", "poll_id", "ts", "payload").mapInArrow(
        _parse_batches, f"server_id string, poll_id long, ts timestamp_ntz, answered boolean, reply struct<{header},n:bigint,most:bigint,slots:{SLOTS}>")
