"""Clans: tag list maintenance, members and the clan ranking.

A tag matches a player when the name contains it as a case-insensitive LIKE
pattern ('%' || tag || '%'): ``%`` and ``_`` in a tag are wildcards, a
backslash matches itself. Names and tags meet in an equality join on short
pieces of text (``skirmish.functions.tags``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skirmish.functions.columns import ratio, strip_text, text_key
from skirmish.functions.ordering import number_rows
from skirmish.functions.tags import match_tags
from skirmish.operators.leaderboards import clan_member_ids
from skirmish.operators.ranking import RANKING_TABLE_SQL, stored_totals
from skirmish.sources.tables import Tables, on_tables


@on_tables
def clan_members(t: Tables) -> DataFrame:
    """Players whose name contains any clan tag, each once."""
    players = t.players.filter(F.col("name").isNotNull()).select("id", "name")
    return clan_member_ids(t, players)


@on_tables
def clan_ranking(t: Tables) -> DataFrame:
    """Clans by total score of their ranked members.

    Every stored tag row counts, so a tag stored twice counts its members
    twice; tags equal up to case and trailing spaces form one clan shown
    under its smallest spelling.
    """
    tags = t.clan_tags.filter(F.col("clan_tag").isNotNull()).select(
        "clan_tag", text_key("clan_tag").alias("clan_key"))
    members = stored_totals(t).select(
        F.col("playername").alias("name"), "score", "kills", "deaths", "rounds_played")
    matches = match_tags(members, tags)
    sums = matches.groupBy("clan_key").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("score").alias("total_score"),
        F.sum("kills").alias("total_kills"),
        F.sum("deaths").alias("total_deaths"),
        F.sum("rounds_played").alias("total_rounds"),
    )
    shown = tags.groupBy("clan_key").agg(F.min("clan_tag").alias("clan_tag"))
    rows = sums.join(shown, "clan_key").select(
        "clan_tag", "members", "total_score", "total_kills",
        ratio("total_kills", "total_deaths").alias("avg_kd"), "total_rounds")
    numbered = number_rows(rows, [F.col("total_score").desc_nulls_last(), F.col("clan_tag")])
    return numbered.select("position", "clan_tag", "members", "total_score", "total_kills",
                           "avg_kd", "total_rounds")


@on_tables
def clan_tag_list(t: Tables) -> DataFrame:
    """Every stored tag row in alphabetical order: NULL first, then lower-cased, then as stored."""
    order = [F.col("clan_tag").isNotNull(), F.lower("clan_tag"), F.col("clan_tag")]
    return number_rows(t.clan_tags.select("clan_tag"), order).select("position", "clan_tag")


def add_clan_tags(tags: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored tags followed by the requested tags that are new.

    ``requests`` has ``request_id`` (application order) and ``clan_tag``.
    A request is trimmed of surrounding white space; a blank one is rejected;
    it is added unless a stored tag or an earlier added one is equal ignoring
    case and trailing spaces. Applying the same requests again adds nothing.
    """
    wanted = (requests.select("request_id", strip_text("clan_tag").alias("clan_tag"))
              .filter(F.col("clan_tag").isNotNull() & (F.col("clan_tag") != ""))
              .withColumn("clan_key", text_key("clan_tag")))
    present = tags.filter(F.col("clan_tag").isNotNull()).select(text_key("clan_tag").alias("clan_key"))
    new = wanted.join(present, "clan_key", "left_anti")
    first = new.groupBy("clan_key").agg(F.min_by("clan_tag", "request_id").alias("clan_tag"),
                                        F.min("request_id").alias("request_id"))
    return tags.select("clan_tag").unionByName(first.orderBy("request_id").select("clan_tag"))


def remove_clan_tags(tags: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored tags minus those equal to a request, ignoring case and trailing spaces.

    Leading spaces count; NULL tags are never removed.
    """
    gone = requests.select(text_key("clan_tag").alias("clan_key")).filter(
        F.col("clan_key").isNotNull()).distinct()
    keyed = tags.select("clan_tag", text_key("clan_tag").alias("clan_key"))
    return keyed.join(gone, "clan_key", "left_anti").select("clan_tag")


# Reference SQL (DuckDB): LIKE with backslash as the escape, so a backslash in a tag is
# doubled to match itself.

CLAN_MEMBERS_SQL = """
SELECT p.id, p.name FROM players p
WHERE EXISTS (SELECT 1 FROM clan_tags c WHERE c.clan_tag IS NOT NULL
              AND p.name ILIKE '%' || replace(c.clan_tag, '\\', '\\\\') || '%' ESCAPE '\\')
"""

CLAN_RANKING_SQL = """
WITH k AS (""" + RANKING_TABLE_SQL + """),
     m AS (SELECT lower(rtrim(c.clan_tag)) AS ck, k.score, k.kills, k.deaths, k.rounds_played
           FROM clan_tags c JOIN k ON c.clan_tag IS NOT NULL
             AND k.playername ILIKE '%' || replace(c.clan_tag, '\\', '\\\\') || '%' ESCAPE '\\'),
     shown AS (SELECT lower(rtrim(clan_tag)) AS ck, min(clan_tag) AS clan_tag FROM clan_tags
               WHERE clan_tag IS NOT NULL GROUP BY 1),
     agg AS (SELECT ck, count(*) AS members, sum(score) AS total_score, sum(kills) AS total_kills,
                    sum(deaths) AS total_deaths, sum(rounds_played) AS total_rounds FROM m GROUP BY ck)
SELECT row_number() OVER (ORDER BY a.total_score DESC NULLS LAST, s.clan_tag) AS position,
       s.clan_tag, a.members, a.total_score, a.total_kills,
       CAST(sign(a.total_kills) * sign(a.total_deaths) * ((2 * abs(a.total_kills) * 10000
            + abs(a.total_deaths)) // nullif(2 * abs(a.total_deaths), 0)) AS DOUBLE) / 10000 AS avg_kd,
       a.total_rounds
FROM agg a JOIN shown s ON s.ck = a.ck
"""

CLAN_TAG_LIST_SQL = """
SELECT row_number() OVER (ORDER BY clan_tag IS NOT NULL, lower(clan_tag), clan_tag) AS position,
       clan_tag
FROM clan_tags
"""
