"""Hand-worked report over a tiny input covering ties, fan-out and unmatched keys."""

import datetime as dt

from encore.plans import daily_report as dr
from encore.schemas import LISTENERS, PLAY_EVENTS, TRACKS


def _frames(spark):
    plays = [(1, "t1"), (2, "t5"), (1, "t2"), (1, "t3"), (2, "t4"), (1, "t6"), (2, "t6"), (1, "t7"),
             (1, "t7"), (2, "t8"), (1, "tx"), (1, "tx"), (1, "tx"), (3, "t1"), (9, "t1"), (None, "t8")]
    users = [(1, dt.datetime(2024, 1, 1, 8)), (2, dt.datetime(2024, 1, 1)), (3, dt.datetime(2024, 1, 2, 23, 59))]
    songs = [("t1", "Alpha", "rock", 1000), ("t2", "Beta", "rock", 2000), ("t3", "Gamma", "rock", 3000),
             ("t4", "Delta", "rock", 4000), ("t5", "Alpha", "rock", 5000), ("t6", "Solo", "jazz", 6000),
             ("t6", "Solo", "blues", 6000), ("t7", "Tune", "pop", 1000), ("t8", "Reel", "folk", 1000)]
    p = spark.createDataFrame([(u, t, None, "f.csv", None) for u, t in plays], PLAY_EVENTS)
    u = spark.createDataFrame([(i, None, None, None, c) for i, c in users], LISTENERS)
    s = spark.createDataFrame([(n, tid, name, g, d, None, None, None, None)
                               for n, (tid, name, g, d) in enumerate(songs)], TRACKS)
    return p, u, s


def test_golden_report(spark):
    out = {(r.created_date, r.track_genre): r for r in dr.daily_genre_kpis(*_frames(spark)).collect()}
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    g1 = "rock, blues, jazz, pop"
    expected = {
        (d1, "rock"): (5, 2, 15000, 7.5, "Alpha, Beta, Delta, Gamma", g1),
        (d1, "blues"): (2, 2, 12000, 6.0, "Solo", g1),
        (d1, "jazz"): (2, 2, 12000, 6.0, "Solo", g1),
        (d1, "pop"): (2, 1, 2000, 2.0, "Tune", g1),
        (d1, "folk"): (1, 1, 1000, 1.0, "Reel", g1),
        (d1, None): (3, 1, None, None, None, g1),
        (d2, "rock"): (1, 1, 1000, 1.0, "Alpha", "rock"),
        (None, "rock"): (1, 1, 1000, 1.0, None, None),
        (None, "folk"): (1, 0, 1000, 1.0, None, None),
    }
    assert set(out) == set(expected)
    for key, want in expected.items():
        r = out[key]
        got = (r.listen_count, r.unique_listeners, r.total_listening_time, r.avg_listening_time_per_user,
               r.top_3, r.top_5_genres)
        assert got == want, (key, got, want)


def test_listen_counts_add_up_to_plays_with_a_track(spark):
    p, u, s = _frames(spark)
    report = dr.daily_genre_kpis(p, u, s)
    from encore.operators.enrich import enrich_plays
    with_track = enrich_plays(p, u, s).where("track_id IS NOT NULL").count()
    assert sum(r.listen_count for r in report.collect()) == with_track


def test_report_does_not_depend_on_partitioning(spark):
    p, u, s = _frames(spark)
    a = sorted(map(tuple, dr.daily_genre_kpis(p, u, s).collect()), key=str)
    b = sorted(map(tuple, dr.daily_genre_kpis(p.repartition(7), u.repartition(3), s.repartition(5)).collect()),
               key=str)
    assert a == b
