"""Player identities: clusters of likely duplicates, merge mappings and id rewrites.

Clusters are connected components of a graph whose edges are two
equivalences (shared key hash, equal name). They are found by iterative
minimum-label propagation over the two key groupings: each round takes the
smallest label in every key group and gives each player the smallest label
of its groups, until nothing changes. Every round is two aggregations and
two joins on the keys, and its result is checkpointed so lineage stays flat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skirmish.functions.columns import ratio, strip_text
from skirmish.session import checkpoint_dir
from skirmish.sources.tables import Tables, on_tables


def _keys(players: DataFrame) -> DataFrame:
    kh = F.lower("keyhash")
    name = F.lower(strip_text("name"))
    return players.select(
        "id",
        F.when(F.col("keyhash").isNotNull() & (F.col("keyhash") != ""), kh).alias("kh"),
        F.when(F.col("name").isNotNull(), name).alias("nk"))


def connected_labels(nodes: DataFrame, key_cols: list[str], max_rounds: int | None = None) -> DataFrame:
    """Smallest ``id`` reachable through shared non-NULL values of ``key_cols``.

    ``nodes``: id plus the key columns. Returns (id, label). Runs until no
    label changes (``max_rounds`` only guards against a bug, never truncates a
    converging run).
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    base = nodes.select("id", *key_cols).checkpoint(eager=True)
    labels = base.select("id", F.col("id").alias("label"))
    rounds = 0
    while True:
        rounds += 1
        current = base.join(labels, "id")
        best = labels.select("id", F.col("label").alias("best"))
        for key in key_cols:
            group_min = (current.filter(F.col(key).isNotNull())
                         .groupBy(key).agg(F.min("label").alias("_m")))
            via = (current.filter(F.col(key).isNotNull()).select("id", key)
                   .join(group_min, key).select("id", F.col("_m").alias("best")))
            best = best.unionByName(via)
        new = best.groupBy("id").agg(F.min("best").alias("label")).checkpoint(eager=True)
        # Take over the label of the player that the label names: paths halve in each round.
        above = new.select(F.col("id").alias("label"), F.col("label").alias("root"))
        new = new.join(above, "label").select("id", F.col("root").alias("label")).checkpoint(eager=True)
        changed = (new.join(labels.withColumnRenamed("label", "old"), "id")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            return labels
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError("label propagation did not converge")


@on_tables
def identity_clusters(t: Tables) -> DataFrame:
    """Each player's cluster (lowest id of its connected component) and cluster size.

    Players link when their non-empty key hashes are equal ignoring case, or
    their non-NULL names are equal after trimming and lower-casing; links
    chain transitively.
    """
    labels = connected_labels(_keys(t.players), ["kh", "nk"])
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select("id", F.col("label").alias("cluster_id"), "cluster_size"))


def merge_mapping(players: DataFrame) -> DataFrame:
    """(secondary_id, primary_id) for players sharing key hash and name.

    The key hash must be non-empty and equal ignoring case; the names equal
    after trimming and lower-casing; NULL names never group. The lowest id
    of a group is its primary.
    """
    keyed = _keys(players).filter(F.col("kh").isNotNull() & F.col("nk").isNotNull())
    primaries = keyed.groupBy("kh", "nk").agg(F.min("id").alias("primary_id"))
    return (keyed.join(primaries, ["kh", "nk"])
            .filter(F.col("id") != F.col("primary_id"))
            .select(F.col("id").alias("secondary_id"), "primary_id"))


class InvalidMapping(ValueError):
    """A merge mapping that is empty, maps an id to itself or chains merges."""


def check_mapping(mapping: DataFrame) -> None:
    """Reject an empty, self-referring or chained mapping (a secondary that is also a primary,
    or a secondary mapped to two primaries)."""
    if mapping.limit(1).count() == 0:
        raise InvalidMapping("empty merge mapping")
    if mapping.filter(F.col("secondary_id") == F.col("primary_id")).limit(1).count():
        raise InvalidMapping("a player is mapped to itself")
    chained = mapping.select(F.col("secondary_id").alias("id")).join(
        mapping.select(F.col("primary_id").alias("id")), "id", "left_semi")
    if chained.limit(1).count():
        raise InvalidMapping("a secondary is also a primary")
    twice = mapping.groupBy("secondary_id").agg(F.countDistinct("primary_id").alias("n")).filter("n > 1")
    if twice.limit(1).count():
        raise InvalidMapping("a secondary is mapped to two primaries")


def remap(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Rewrite ``columns`` from secondary to primary ids; rows are never combined."""
    out = df
    for c in columns:
        m = mapping.select(F.col("secondary_id").alias(f"_s_{c}"), F.col("primary_id").alias(f"_p_{c}"))
        out = (out.join(m, out[c] == m[f"_s_{c}"], "left")
               .withColumn(c, F.coalesce(F.col(f"_p_{c}"), F.col(c)))
               .drop(f"_s_{c}", f"_p_{c}"))
    return out.select(*df.columns)


# Columns that hold a player id, by table. A deployment may lack the tables of the second group.
PLAYER_COLUMNS = {
    "playerstats": ["player_id"], "kills_weapon": ["player_id"], "drives": ["player_id"],
    "kills_player": ["player_id", "victim_id"], "nicknames": ["player_id"],
}
MORE_PLAYER_COLUMNS = {
    "activities": ["player_id", "healed_player_id"], "chatlog": ["player_id"], "tks": ["player_id", "victim_id"],
    "selfkills": ["player_id"], "playtimes": ["player_id"],
}


def merge_tables(t: Tables, mapping: DataFrame) -> dict[str, DataFrame]:
    """Every table changed by a merge: ids rewritten, nicknames moved, secondaries removed."""
    gone = mapping.select(F.col("secondary_id").alias("id"))
    columns = PLAYER_COLUMNS | {name: ids for name, ids in MORE_PLAYER_COLUMNS.items() if t.has(name)}
    out = {name: remap(t[name], mapping, *ids) for name, ids in columns.items()}
    out["players"] = t.players.join(gone, "id", "left_anti")
    if t.has("ping_summary"):
        out["ping_summary"] = t.ping_summary.join(
            gone.withColumnRenamed("id", "player_id"), "player_id", "left_anti")
    return out


@on_tables
def player_merge(t: Tables, mapping: DataFrame | None = None) -> DataFrame:
    """Players left after merging duplicate identities, with their merged totals.

    Without a ``mapping`` the key-hash-and-name mapping is built. Stat lines
    are summed per player first and the sums are moved to the primaries
    (sums are additive), so the hot identities never become a skewed join key.
    """
    mapping = merge_mapping(t.players) if mapping is None else mapping
    check_mapping(mapping)
    per_player = (t.playerstats.filter(F.col("player_id").isNotNull())
                  .groupBy("player_id")
                  .agg(F.sum("score").alias("score"), F.sum("kills").alias("kills"),
                       F.sum("deaths").alias("deaths"), F.count(F.lit(1)).alias("lines")))
    moved = remap(per_player, mapping, "player_id")
    totals = moved.groupBy("player_id").agg(
        F.sum("score").alias("score"), F.sum("kills").alias("kills"),
        F.sum("deaths").alias("deaths"), F.sum("lines").alias("rounds_played"))
    merged = mapping.groupBy(F.col("primary_id").alias("id")).agg(F.count(F.lit(1)).alias("merged_ids"))
    players = t.players.join(mapping.select(F.col("secondary_id").alias("id")), "id", "left_anti")
    return (players.join(totals, players.id == totals.player_id)
            .join(merged, "id", "left")
            .select("id", "name", F.coalesce("merged_ids", F.lit(0)).cast("bigint").alias("merged_ids"),
                    "score", "kills", "deaths", ratio("kills", "deaths").alias("kdrate"),
                    F.col("rounds_played").cast("bigint")))
