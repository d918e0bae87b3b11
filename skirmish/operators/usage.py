"""Site-wide usage reports: weapons, vehicles, kits, pilots, repairers and healers.

Each report aggregates its fact table once (partial aggregation before the
shuffle), takes the whole-table total as a scalar subquery, and keeps the top
``k`` with a take-ordered limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skirmish.functions.columns import clock, percent, text_key
from skirmish.functions.ordering import top_per_group, top_rows
from skirmish.sources.tables import Tables, on_tables

# Weapons fired from aircraft (helicopters, planes and gunships).
AIRCRAFT_WEAPONS = ("AC-47", "Corsair", "Mi8", "Mi8Cargo", "Mig17", "MiG21", "OH-6",
                    "UH1Assault", "UH1Transport")


@on_tables
def weapon_share(t: Tables, k: int = 50) -> DataFrame:
    """Weapons by total kills, each with its share of all weapon kills."""
    rows = t.kills_weapon
    whole = rows.select(F.sum("times_used")).scalar()
    per_weapon = rows.groupBy("weapon").agg(F.sum("times_used").alias("kills"))
    top = top_rows(per_weapon, [F.col("kills").desc_nulls_last(), F.col("weapon").asc_nulls_first()], k)
    return top.select("position", "weapon", "kills", percent("kills", whole).alias("pct"))


@on_tables
def vehicle_share(t: Tables, k: int = 30) -> DataFrame:
    """Vehicles by total drive time: rounded seconds, clock time and share of all time."""
    rows = t.drives
    whole = rows.select(F.sum("drivetime")).scalar()
    per_vehicle = (rows.groupBy("vehicle").agg(F.sum("drivetime").alias("total"))
                   .withColumn("seconds", F.bround("total", 0).cast("bigint")))
    top = top_rows(per_vehicle,
                   [F.col("seconds").desc_nulls_last(), F.col("vehicle").asc_nulls_first()], k)
    return top.select("position", "vehicle", "seconds", clock("seconds").alias("time_fmt"),
                      F.round(F.try_divide(F.col("total") * 100, F.nullif(whole, F.lit(0.0))), 2)
                      .alias("pct"))


@on_tables
def kit_share(t: Tables, k: int = 30) -> DataFrame:
    """Character kits by total uses, letter case ignored, each with its share of all uses."""
    rows = t.activities.filter(F.col("kind") == "kit")
    whole = rows.select(F.sum("times")).scalar()
    per_kit = (rows.groupBy(text_key("item").alias("key"))
               .agg(F.min("item").alias("kit"), F.sum("times").alias("usage_count")))
    top = top_rows(per_kit, [F.col("usage_count").desc_nulls_last(), F.col("kit").asc_nulls_first()], k)
    return top.select("position", "kit", "usage_count", percent("usage_count", whole).alias("pct"))


@on_tables
def top_pilots(t: Tables, k: int = 15, weapons: tuple[str, ...] = AIRCRAFT_WEAPONS) -> DataFrame:
    """Players by kills made with aircraft weapons."""
    keys = [w.lower().rstrip(" ") for w in weapons]
    kills = (t.kills_weapon.filter(text_key("weapon").isin(keys) & F.col("player_id").isNotNull())
             .groupBy("player_id").agg(F.sum("times_used").alias("air_kills")))
    players = t.players.select(F.col("id").alias("player_id"), "name")
    rows = kills.join(players, "player_id")
    top = top_rows(rows, [F.col("air_kills").desc_nulls_last(), F.col("player_id")], k)
    return top.select("position", "player_id", "name", "air_kills")


@on_tables
def weapon_category_leaders(t: Tables, k: int = 25) -> DataFrame:
    """For each active weapon category, the top ``k`` players by kills with its weapons.

    Active means type ``WEAPON`` and ``collect_data = 1``. Weapons are matched without regard to
    letter case and trailing spaces, and count once for a category that lists them twice. A
    category without kills keeps one row with NULL player columns.
    """
    cats = (t.category.filter((text_key("type") == "weapon") & (F.col("collect_data") == 1))
            .select(F.col("id").alias("category_id"), F.col("name").alias("category"), "members"))
    members = cats.select("category_id", F.explode("members").alias("m")).select("category_id", text_key("m").alias("weapon")).distinct()
    kills = (t.kills_weapon.filter(F.col("player_id").isNotNull())
             .groupBy(text_key("weapon").alias("weapon"), "player_id").agg(F.sum("times_used").alias("kills")))
    per_player = (kills.join(members, "weapon").groupBy("category_id", "player_id").agg(F.sum("kills").alias("frags"))
                  .join(t.players.select(F.col("id").alias("player_id"), "name"), "player_id"))
    top = top_per_group(per_player, ["category_id"], [F.col("frags").desc_nulls_last(), F.col("player_id")], k)
    return (cats.join(top, "category_id", "left")
            .select("category_id", "category", "position", "player_id", "name", "frags"))


def _most_active(t: Tables, kind: str, k: int) -> DataFrame:
    """The ``k`` players with the most activities of a kind: how often, and the seconds spent."""
    sums = (t.activities.filter((F.col("kind") == kind) & F.col("player_id").isNotNull())
            .groupBy("player_id").agg(F.sum("times").alias("times"), F.sum("seconds").alias("seconds")))
    rows = sums.join(t.players.select(F.col("id").alias("player_id"), "name"), "player_id")
    return top_rows(rows, [F.col("times").desc_nulls_last(), F.col("player_id")], k)


@on_tables
def top_repairers(t: Tables, k: int = 20) -> DataFrame:
    """Players by number of repairs, with total repair seconds."""
    return _most_active(t, "repair", k).select(
        "position", "player_id", "name", F.col("times").alias("repairs"), F.col("seconds").alias("repairtime_sec"))


@on_tables
def top_healers(t: Tables, k: int = 20) -> DataFrame:
    """Players by number of heals (self-heals included), with total heal seconds."""
    return _most_active(t, "heal", k).select(
        "position", "player_id", "name", F.col("times").alias("heals"), F.col("seconds").alias("healtime_sec"))


# Reference SQL (DuckDB).

WEAPON_SHARES_SQL = """
SELECT row_number() OVER (ORDER BY kills DESC NULLS LAST, weapon ASC NULLS FIRST) AS position,
       weapon, kills,
       CAST(sign(kills) * sign(whole) * ((2 * abs(kills) * 10000 + abs(whole))
            // nullif(2 * abs(whole), 0)) AS DOUBLE) / 100 AS pct
FROM (SELECT weapon, sum(times_used) AS kills, (SELECT sum(times_used) FROM kills_weapon) AS whole
      FROM kills_weapon GROUP BY weapon)
ORDER BY position LIMIT 50
"""

VEHICLE_SHARES_SQL = """
SELECT row_number() OVER (ORDER BY seconds DESC NULLS LAST, vehicle ASC NULLS FIRST) AS position,
       vehicle, seconds,
       printf('%02d:%02d:%02d', seconds // 3600, (seconds % 3600) // 60, seconds % 60) AS time_fmt,
       round(total * 100 / nullif(whole, 0), 2) AS pct
FROM (SELECT vehicle, sum(drivetime) AS total, CAST(round_even(sum(drivetime), 0) AS BIGINT) AS seconds,
             (SELECT sum(drivetime) FROM drives) AS whole
      FROM drives GROUP BY vehicle)
ORDER BY position LIMIT 30
"""

AIR_KILLS_SQL = """
SELECT row_number() OVER (ORDER BY air_kills DESC NULLS LAST, player_id) AS position, *
FROM (SELECT p.id AS player_id, p.name, sum(k.times_used) AS air_kills
      FROM kills_weapon k JOIN players p ON p.id = k.player_id
      WHERE lower(rtrim(k.weapon)) IN ('ac-47', 'corsair', 'mi8', 'mi8cargo', 'mig17', 'mig21',
                                       'oh-6', 'uh1assault', 'uh1transport')
      GROUP BY p.id, p.name)
ORDER BY position LIMIT 15
"""
