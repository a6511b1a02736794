"""The report on random small inputs equals a plain-Python computation of the same rules."""

import datetime as dt
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from encore.plans.daily_report import daily_genre_kpis
from encore.schemas import LISTENERS, PLAY_EVENTS, TRACKS

USERS = st.sampled_from([1, 2, 3, 4, None])
TRACK_IDS = st.sampled_from(["t1", "t2", "t3", "t4", None])
DAYS = st.sampled_from([dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2), None])
NAMES = st.sampled_from(["A", "B", "b", "Á", None])
GENRES = st.sampled_from(["rock", "pop", "pop ", None])
DURATIONS = st.sampled_from([1000, 2500, None])


def brute(plays, users, tracks):
    groups = defaultdict(list)
    for u, t in plays:
        us = [x for x in users if u is not None and x[0] == u] or [None]
        ts = [x for x in tracks if t is not None and x[0] == t] or [None]
        for a in us:
            for b in ts:
                day = a[1].date() if a and a[1] else None
                genre, name, dur = (b[2], b[1], b[3]) if b else (None, None, None)
                groups[(day, genre)].append((name, u, t, dur))
    base = {}
    for key, rows in groups.items():
        n = sum(1 for r in rows if r[2] is not None)
        uniq = len({r[1] for r in rows if r[1] is not None})
        durs = [r[3] for r in rows if r[3] is not None]
        total = sum(durs) if durs else None
        avg = total / max(uniq, 1) / 1000 if total is not None else None
        base[key] = (n, uniq, total, avg)

    def listed(counts, k):
        ranked = [(1 + sum(1 for c in counts.values() if c > v), name) for name, v in counts.items()]
        return ", ".join(name for r, name in sorted((r, nm) for r, nm in ranked if r <= k and nm is not None))

    out = {}
    for (day, genre), (n, uniq, total, avg) in base.items():
        top3 = None
        if day is not None and genre is not None:
            counts = defaultdict(int)
            for name, _u, t, _d in groups[(day, genre)]:
                counts[name] += t is not None
            top3 = listed(counts, 3)
        top5 = None
        if day is not None:
            top5 = listed({g: base[(d, g)][0] for d, g in base if d == day}, 5)
        out[(day, genre)] = (n, uniq, total, avg, top3, top5)
    return out


@settings(max_examples=12, deadline=None)
@given(plays=st.lists(st.tuples(USERS, TRACK_IDS), min_size=1, max_size=25),
       users=st.lists(st.tuples(st.sampled_from([1, 2, 3]), DAYS), max_size=5),
       tracks=st.lists(st.tuples(st.sampled_from(["t1", "t2", "t3"]), NAMES, GENRES, DURATIONS), max_size=5))
def test_report_equals_brute_force(spark, plays, users, tracks):
    p = spark.createDataFrame([(u, t, None, "f.csv", None) for u, t in plays], PLAY_EVENTS)
    u = spark.createDataFrame([(i, None, None, None, c) for i, c in users], LISTENERS)
    s = spark.createDataFrame([(n, tid, name, g, d, None, None, None, None)
                               for n, (tid, name, g, d) in enumerate(tracks)], TRACKS)
    got = {(r.created_date, r.track_genre): (r.listen_count, r.unique_listeners, r.total_listening_time,
                                             r.avg_listening_time_per_user, r.top_3, r.top_5_genres)
           for r in daily_genre_kpis(p, u, s).collect()}
    assert got == brute(plays, users, tracks)
