"""Map reports: map list, per-map summaries, team statistics, best lines and top killers.

Map statistics keep the weighting of a row-level join of rounds with their
stat lines (a win counted once per line, team totals crossed with the other
team's line count) but compute it from per-round aggregates, never by
materialising the cross product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skirmish.functions.columns import text_key
from skirmish.functions.ordering import number_rows, top_per_group
from skirmish.sources.tables import Tables, on_tables


def map_names(t: Tables) -> DataFrame:
    """One row per map key (case and trailing spaces ignored) with its smallest spelling."""
    return (t.games.filter(F.col("map").isNotNull())
            .groupBy(text_key("map").alias("map_key"))
            .agg(F.min("map").alias("map")))


@on_tables
def distinct_maps(t: Tables, map: str | None = None) -> DataFrame:
    """Distinct maps as id and display name."""
    names = map_names(t)
    if map is not None:
        names = names.filter(F.col("map_key") == text_key(F.lit(map)))
    return names.select(F.col("map").alias("id"), F.col("map").alias("name"))


def round_lines(t: Tables) -> DataFrame:
    """Per round: stat-line count, kill sum, and per-team line counts, kills and deaths."""
    ps = t.playerstats
    t1 = F.col("team") == 1
    t2 = F.col("team") == 2
    return ps.groupBy("round_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("kills").alias("kills"),
        F.count(F.when(t1, 1)).alias("n1"),
        F.count(F.when(t2, 1)).alias("n2"),
        F.sum(F.when(t1, F.col("kills"))).alias("k1"),
        F.sum(F.when(t1, F.col("deaths"))).alias("d1"),
        F.sum(F.when(t2, F.col("kills"))).alias("k2"),
        F.sum(F.when(t2, F.col("deaths"))).alias("d2"),
    )


def _rounds_with_map(t: Tables) -> DataFrame:
    games = t.games.select(F.col("id").alias("game_id"), text_key("map").alias("map_key"))
    return t.rounds.join(games, "game_id")


def _winner(derive_winner: bool):
    if not derive_winner:
        return F.col("winning_team")
    from skirmish.operators.games import outcome_columns
    return outcome_columns()[0]


@on_tables
def map_summary(t: Tables, per_round: bool = False, derive_winner: bool = False) -> DataFrame:
    """Per map: distinct rounds, red and blue wins as the line join counts them, total kills.

    Each win weighs the round's number of stat lines (at least 1), as a join
    of rounds with their lines counts it; ``per_round`` counts each win once.
    """
    rounds = _rounds_with_map(t).withColumn("_winner", _winner(derive_winner))
    per_round_lines = round_lines(t).withColumnRenamed("round_id", "id")
    joined = rounds.join(per_round_lines, "id", "left")
    weight = F.lit(1) if per_round else F.greatest(F.coalesce("n", F.lit(0)), F.lit(1))
    stats = joined.groupBy("map_key").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.sum(F.when(F.col("_winner") == 1, weight).otherwise(0)).cast("bigint").alias("red_wins"),
        F.sum(F.when(F.col("_winner") == 2, weight).otherwise(0)).cast("bigint").alias("blue_wins"),
        F.sum("kills").alias("total_kills"),
    )
    named = stats.join(map_names(t), "map_key", "left")
    numbered = number_rows(named, [F.col("rounds").desc(), F.col("map").asc_nulls_last()])
    return numbered.select("position", "map", "rounds", "red_wins", "blue_wins", "total_kills")


@on_tables
def map_team_stats(t: Tables, map: str | None = None, per_round: bool = False,
                   derive_winner: bool = False) -> DataFrame:
    """Per map and team: wins, kills, deaths and mean tickets left on a win.

    With n1 and n2 the round's team-1 and team-2 line counts (floored at 1),
    wins and ticket means weigh n1*n2, red totals n2 and blue totals n1, as a
    join of each round with both teams' lines does. ``per_round`` sets every
    weight to 1.
    """
    rounds = _rounds_with_map(t).withColumn("_winner", _winner(derive_winner))
    joined = rounds.join(round_lines(t).withColumnRenamed("round_id", "id"), "id", "left")
    n1 = F.greatest(F.coalesce("n1", F.lit(0)), F.lit(1))
    n2 = F.greatest(F.coalesce("n2", F.lit(0)), F.lit(1))
    if per_round:
        n1 = n2 = F.lit(1)
    both = n1 * n2
    red = F.col("_winner") == 1
    blue = F.col("_winner") == 2
    red_t = F.col("end_tickets_team1")
    blue_t = F.col("end_tickets_team2")
    stats = joined.groupBy("map_key").agg(
        F.sum(F.when(red, both).otherwise(0)).cast("bigint").alias("red_wins"),
        F.sum(F.when(blue, both).otherwise(0)).cast("bigint").alias("blue_wins"),
        F.sum(F.col("k1") * n2).cast("bigint").alias("red_kills"),
        F.sum(F.col("k2") * n1).cast("bigint").alias("blue_kills"),
        F.sum(F.col("d1") * n2).cast("bigint").alias("red_deaths"),
        F.sum(F.col("d2") * n1).cast("bigint").alias("blue_deaths"),
        (F.sum(F.when(red, red_t * both)) / F.sum(F.when(red & red_t.isNotNull(), both)))
        .cast("double").alias("avg_red_tickets_win"),
        (F.sum(F.when(blue, blue_t * both)) / F.sum(F.when(blue & blue_t.isNotNull(), both)))
        .cast("double").alias("avg_blue_tickets_win"),
    )
    names = map_names(t)
    if map is not None:
        names = names.filter(F.col("map_key") == text_key(F.lit(map)))
    return names.join(stats, "map_key", "left").select(
        "map", "red_wins", "blue_wins", "red_kills", "blue_kills", "red_deaths", "blue_deaths",
        "avg_red_tickets_win", "avg_blue_tickets_win")


def _lines_on_maps(t: Tables, mapid: str | None) -> DataFrame:
    games = t.games.filter(F.col("mapid").isNotNull()).select(
        F.col("id").alias("game_id"), "mapid", F.col("servername").alias("server_name"),
        F.col("starttime").alias("start_time"))
    if mapid is not None:
        games = games.filter(F.col("mapid") == mapid)
    rounds = t.rounds.select(F.col("id").alias("round_id"), "game_id")
    return t.playerstats.join(rounds, "round_id").join(games, "game_id")


def _player_names(t: Tables) -> DataFrame:
    return t.players.select(F.col("id").alias("player_id"), F.col("name").alias("player_name"))


def lines_in_reach(lines: DataFrame, players: DataFrame, k: int) -> DataFrame:
    """The stat lines that can be among the ``k`` of their map id with the highest score.

    The best score of the k-th best player is one that ``k`` lines reach, so lines below it are dropped before any are sorted.
    """
    best = (lines.filter(F.col("player_id").isNotNull()).groupBy("mapid", "player_id").agg(F.max("score").alias("reached"))
            .join(players, "player_id", "left_semi"))
    least = top_per_group(best, ["mapid"], [F.col("reached").desc_nulls_last(), F.col("player_id")], k).filter(F.col("position") == k)
    return (lines.join(F.broadcast(least.select("mapid", "reached")), "mapid", "left")
            .filter(F.col("reached").isNull() | (F.col("score") >= F.col("reached"))).drop("reached"))


@on_tables
def map_best_rounds(t: Tables, mapid: str | None = None, k: int = 3) -> DataFrame:
    """For each map id, the ``k`` highest-scoring single stat lines."""
    names = _player_names(t)
    lines = lines_in_reach(_lines_on_maps(t, mapid), names, k).join(names, "player_id")
    top = top_per_group(lines, ["mapid"], [F.col("score").desc_nulls_last(), F.col("id")], k)
    return top.select("mapid", "position", "score", "kills", "deaths", "tks",
                      F.col("captures").alias("conquests"), "player_id", "player_name",
                      "server_name", "start_time")


@on_tables
def map_top_killers(t: Tables, mapid: str | None = None, k: int = 20) -> DataFrame:
    """For each map id, the ``k`` players with most total kills there.

    Lines are summed per (map, player) before the player names are joined,
    so a very active identity is one row, not a skewed join key.
    """
    per_player = (_lines_on_maps(t, mapid).filter(F.col("player_id").isNotNull())
                  .groupBy("mapid", "player_id").agg(F.sum("kills").alias("kills"))
                  .join(_player_names(t), "player_id"))
    top = top_per_group(per_player, ["mapid"],
                        [F.col("kills").desc_nulls_last(), F.col("player_id")], k)
    return top.select("mapid", "position", "player_id", "player_name", "kills")


@on_tables
def map_image_aliases(t: Tables) -> DataFrame:
    """Under which keys a map's screenshot is found.

    A key is what a map name and an image name have in common whatever their spelling: their
    letters and digits, in lower case. An image is also found without a single letter at its
    end, which marks a variant. Where several images have a key, one that has it without
    dropping a letter comes first, then the shortest file name.
    """
    parts = F.regexp_extract_all(F.regexp_extract(F.lower("file_name"), r"^(.*)\.(?:png|jpe?g)$", 1), F.lit(r"[\p{L}\p{N}]+"), 0)
    images = t.map_images.select("file_name", parts.alias("parts")).filter(F.size("parts") > 0)
    variant = (F.size("parts") > 1) & (F.length(F.element_at("parts", -1)) == 1)
    whole = images.select(F.array_join("parts", "").alias("key"), F.lit(False).alias("variant"), "file_name")
    shorter = images.filter(variant).select(
        F.array_join(F.slice("parts", F.lit(1), F.size("parts") - 1), "").alias("key"), F.lit(True).alias("variant"), "file_name")
    first = F.min(F.struct("variant", F.length("file_name").alias("length"), "file_name")).alias("image")
    return whole.unionByName(shorter).groupBy("key").agg(first).select("key", "image.file_name", "image.variant")


# Reference SQL (DuckDB).

MAP_NAMES_SQL = """
SELECT min(map) AS id, min(map) AS name FROM games WHERE map IS NOT NULL GROUP BY lower(rtrim(map))
"""
