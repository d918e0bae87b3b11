"""Declared schemas of the statistics tables.

Ids and counters are 64-bit; times are ``timestamp_ntz`` in whole seconds.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
D = T.DoubleType()
TS = T.TimestampNTZType()
B = T.BinaryType()
I = T.IntegerType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


PLAYERS = _struct(("id", L), ("name", S), ("keyhash", S), ("inserttime", TS))

GAMES = _struct(
    ("id", L), ("servername", S), ("modid", S), ("mapid", S), ("map", S), ("game_mode", S),
    ("gametime", L), ("maxplayers", L), ("scorelimit", L), ("spawntime", L), ("soldierff", L),
    ("vehicleff", L), ("tkpunish", L), ("deathcamtype", L), ("starttime", TS),
)

ROUNDS = _struct(
    ("id", L), ("start_tickets_team1", L), ("start_tickets_team2", L), ("starttime", TS),
    ("end_tickets_team1", L), ("end_tickets_team2", L), ("endtime", TS), ("endtype", S),
    ("winning_team", L), ("game_id", L),
)

PLAYERSTATS = _struct(
    ("id", L), ("player_id", L), ("team", L), ("score", L), ("kills", L), ("deaths", L),
    ("tks", L), ("captures", L), ("attacks", L), ("defences", L), ("objectives", L),
    ("objectivetks", L), ("heals", L), ("selfheals", L), ("repairs", L), ("otherrepairs", L),
    ("round_id", L), ("first", L), ("second", L), ("third", L),
)

KILLS_WEAPON = _struct(("id", L), ("player_id", L), ("weapon", S), ("times_used", L))
KILLS_PLAYER = _struct(("id", L), ("player_id", L), ("victim_id", L), ("times_killed", L))
DRIVES = _struct(("id", L), ("player_id", L), ("vehicle", S), ("drivetime", D), ("times_used", L))
NICKNAMES = _struct(("nickname", S), ("times_used", L), ("player_id", L))
CLAN_TAGS = _struct(("clan_tag", S))
POLLS = _struct(("server_id", S), ("poll_id", L), ("ts", TS), ("payload", B))
SERVER_FILES = _struct(("server_id", S), ("file_name", S), ("modified", TS), ("content", S))
BAN_RECORDS = _struct(("id", L), ("server_id", S), ("player_name", S), ("reason", S),
                      ("created_at", TS))

# Tables written by this library or supplied by a deployment that keeps them.
ACTIVITIES = _struct(("id", L), ("player_id", L), ("kind", S), ("item", S), ("healed_player_id", L), ("amount", L),
                     ("seconds", D), ("times", L))
CATEGORY = _struct(("id", L), ("name", S), ("collect_data", L), ("type", S), ("members", T.ArrayType(S)))
CHATLOG = _struct(("id", L), ("text", S), ("player_id", L), ("round_id", L), ("inserttime", TS))
MAP_IMAGES = _struct(("file_name", S))
TKS = _struct(("player_id", L), ("victim_id", L), ("times_killed", L))
SELFKILLS = _struct(("player_id", L), ("times_killed", L))
PLAYTIMES = _struct(("player_id", L), ("last_seen", TS), ("playtime", L))
UPTIME_LOG = _struct(("server_id", S), ("poll_id", L), ("ts", TS), ("online", I))
PING_SUMMARY = _struct(("player_id", L), ("avg_ping", D), ("sample_count", L))

# The statistics tables every deployment has, in load order.
CORE = {
    "players": PLAYERS,
    "games": GAMES,
    "rounds": ROUNDS,
    "playerstats": PLAYERSTATS,
    "kills_weapon": KILLS_WEAPON,
    "kills_player": KILLS_PLAYER,
    "drives": DRIVES,
    "nicknames": NICKNAMES,
    "clan_tags": CLAN_TAGS,
    "polls": POLLS,
    "server_files": SERVER_FILES,
    "ban_records": BAN_RECORDS,
}

OPTIONAL = {
    "activities": ACTIVITIES,
    "category": CATEGORY,
    "chatlog": CHATLOG,
    "map_images": MAP_IMAGES,
    "tks": TKS,
    "selfkills": SELFKILLS,
    "playtimes": PLAYTIMES,
    "uptime_log": UPTIME_LOG,
    "ping_summary": PING_SUMMARY,
}

ALL = {**CORE, **OPTIONAL}
