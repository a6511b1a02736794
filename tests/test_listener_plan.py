"""KPIs that count listeners shuffle the plays once for each join, and no popular track is sorted in one task."""

from collections import Counter

import pytest

from encore.operators.enrich import enrich_plays, enrich_plays_by_listener
from encore.plans import kpi_parts
from encore.schemas import LISTENERS, PLAY_EVENTS, TRACKS


@pytest.fixture
def music(spark, tmp_path):
    """Tables with unknown, missing and repeated keys, and the folder that holds them."""
    plays = [(u, t, None, "f.csv", None) for u in (1, 2, 3, None) for t in ("t1", "t1", "t2", "t3", None)]
    listeners = [(1, "A", 30, "X", None), (2, "B", 40, "Y", None), (2, "C", 50, "Y", None)]
    tracks = [(1, "t1", "One", "rock", 1000, None, None, None, None),
              (2, "t2", "Two", "pop", None, None, None, 5, True),
              (3, "t2", "Two again", "pop", 2000, None, None, None, None)]
    frames = [spark.createDataFrame(*x) for x in ((plays, PLAY_EVENTS), (listeners, LISTENERS), (tracks, TRACKS))]
    for name, frame in zip(("play_events", "listeners", "tracks"), frames, strict=True):
        frame.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path), frames


@pytest.fixture
def no_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_same_rows_as_enrich_plays(music, no_broadcasts):
    _, frames = music
    assert Counter(enrich_plays_by_listener(*frames).collect()) == Counter(enrich_plays(*frames).collect())


def test_large_tables_are_hashed_and_plays_shuffled_twice(spark, music, no_broadcasts, capsys):
    kpi_parts.genre_kpi_base_job(spark, music[0]).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and plan.count("ShuffledHashJoin") == 2
    assert plan.count("Exchange hashpartitioning") == 5  # plays twice, each dimension once, the groups


def test_small_tables_are_still_broadcast(spark, music, capsys):
    kpi_parts.genre_kpi_base_job(spark, music[0]).explain()
    assert capsys.readouterr().out.count("BroadcastHashJoin") == 2
