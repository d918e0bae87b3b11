"""Identity clusters, merges and the distributed row numbering."""

from __future__ import annotations

import tempfile

import pytest
from helpers import tables
from pyspark.sql import Window
from pyspark.sql import functions as F

from skirmish.functions.ordering import number_rows
from skirmish.operators import games, identity
from skirmish.plans import jobs
from skirmish.sources.tables import Tables


def _players(spark):
    return tables(
        spark,
        players=[{"id": 1, "name": "Ann", "keyhash": "AA"},
                 {"id": 2, "name": " ann", "keyhash": "bb"},
                 {"id": 3, "name": "Cy", "keyhash": "BB"},
                 {"id": 4, "name": "Dee", "keyhash": ""},
                 {"id": 5, "name": "Eve", "keyhash": ""},
                 {"id": 6, "name": None, "keyhash": "aa"},
                 {"id": 7, "name": "ann", "keyhash": "aa"}],
        playerstats=[{"id": 1, "player_id": 1, "score": 5, "kills": 1, "deaths": 1, "round_id": 1},
                     {"id": 2, "player_id": 7, "score": 7, "kills": 3, "deaths": 0, "round_id": 1},
                     {"id": 3, "player_id": 4, "score": 1, "kills": 0, "deaths": 2, "round_id": 1}],
        kills_player=[{"id": 1, "player_id": 1, "victim_id": 7, "times_killed": 2}],
        nicknames=[{"nickname": "x", "times_used": 1, "player_id": 7}],
    )


def test_clusters_chain_through_names_and_key_hashes(spark):
    out = {r.id: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters(_players(spark)).collect()}
    # 1-2 share a name, 2-3 a key hash, 1-6-7 a key hash: one cluster of five.
    assert {out[i] for i in (1, 2, 3, 6, 7)} == {(1, 5)}
    assert out[4] == (4, 1) and out[5] == (5, 1)


def test_merge_mapping_and_totals(spark):
    t = _players(spark)
    mapping = identity.merge_mapping(t.players)
    assert [(r.secondary_id, r.primary_id) for r in mapping.collect()] == [(7, 1)]
    merged = {r.id: r for r in identity.player_merge(t).collect()}
    assert 7 not in merged
    assert (merged[1].merged_ids, merged[1].score, merged[1].kills, merged[1].rounds_played) == (1, 12, 4, 2)
    assert merged[1].kdrate == 4.0
    changed = identity.merge_tables(t, mapping)
    edge = changed["kills_player"].collect()[0]
    assert (edge.player_id, edge.victim_id) == (1, 1)
    assert changed["nicknames"].collect()[0].player_id == 1
    assert changed["playerstats"].agg(F.sum("score")).collect()[0][0] == 13


def test_bad_mappings_are_rejected(spark):
    bad = [[(2, 2)], [(2, 1), (3, 2)], []]
    for rows in bad:
        mapping = spark.createDataFrame(rows, "secondary_id long, primary_id long")
        with pytest.raises(identity.InvalidMapping):
            identity.check_mapping(mapping)


def test_number_rows_matches_a_global_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 1000).alias("score"), F.col("id"))
    order = [F.col("score").desc(), F.col("id")]
    got = number_rows(df, order).select("id", "position")
    want = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("position"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_published_tables_feed_later_jobs(spark, data_dir):
    out = tempfile.mkdtemp(prefix="published-")
    counts = {r.table: r.row_count for r in jobs.stats_table_load(spark, f"{data_dir}/sf0.001", out).collect()}
    republished = Tables(spark, out)
    assert republished.playerstats.count() == counts["playerstats"]
    assert games.dedup_games(republished).count() == games.dedup_games(spark, f"{data_dir}/sf0.001").count()
