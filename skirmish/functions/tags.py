"""Finding the names that contain a tag with an equality join.

A name that contains a tag also contains the first letters of the tag's longest stretch without
wildcards. Names and tags are joined on such pieces, and the pattern itself decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skirmish.functions.columns import contains_pattern

PIECE = 3  # letters
SPREAD = 64  # keys among which names are dealt for tags of nothing but wildcards


def _name_keys(name: str) -> Column:
    text = F.lower(name)
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    pieces = F.flatten(F.transform(starts, lambda k: F.array(*(text.substr(k, F.lit(n + 1)) for n in range(PIECE)))))
    any_tag = F.concat(F.lit("\0"), F.pmod(F.xxhash64(name), F.lit(SPREAD)).cast("string"))
    return F.array_distinct(F.concat(pieces, F.array(any_tag)))


def _tag_keys(tag: str) -> Column:
    plain = F.transform(F.split(F.lower(tag), "[%_]"), lambda part: F.struct(F.length(part).alias("n"), part.alias("part")))
    longest = F.array_max(plain)["part"]
    any_name = F.array(*(F.lit(f"\0{k}") for k in range(SPREAD)))
    return F.when(longest == "", any_name).otherwise(F.array(F.substring(longest, 1, PIECE)))


def match_tags(names: DataFrame, tags: DataFrame, name: str = "name", tag: str = "clan_tag") -> DataFrame:
    """Every row of ``names`` with every row of ``tags`` that its name contains.

    ``%`` and ``_`` in a tag are wildcards; letter case is ignored. NULLs match nothing.
    """
    keyed = names.withColumn("_key", F.explode(_name_keys(name)))
    return (keyed.join(tags.withColumn("_key", F.explode(_tag_keys(tag))), "_key")
            .filter(contains_pattern(F.col(name), F.col(tag))).drop("_key"))
