"""Stored day summaries answer ranges of days like the plays themselves, within their stated errors."""

import datetime as dt
import os
import random

from encore.plans import engagement, play_summaries
from encore.schemas import PLAY_EVENTS, TRACKS
from tests.conftest import data_root


def made_up_plays(spark, rows):
    return spark.createDataFrame([(u, t, at, "streams.csv", landed) for u, t, at, landed in rows], PLAY_EVENTS)


def test_delay_quantiles_are_within_their_rank_error(spark):
    r, start = random.Random(5), dt.datetime(2024, 3, 1)
    rows = []
    for i in range(60_000):
        at = start + dt.timedelta(seconds=r.randrange(2 * 86400))
        rows.append((i, "t", at, at + dt.timedelta(seconds=int(r.lognormvariate(6, 2)) - 20, microseconds=5)))
    plays = made_up_plays(spark, rows + rows[:500] + [(1, "t", None, start)])
    by_day = {None: []}
    for _, _, at, landed in rows:
        delay = (landed - at) // dt.timedelta(seconds=1)
        by_day.setdefault(at.date(), []).append(delay), by_day[None].append(delay)
    got = {r.play_date: r for r in play_summaries.landing_delays(play_summaries.delay_summaries(plays)).collect()}
    assert got.keys() == by_day.keys()
    for day, delays in by_day.items():
        assert got[day].plays == len(delays)
        for name, share in play_summaries.SHARES.items():
            value = got[day][name]
            assert value in delays
            assert sum(d < value for d in delays) <= (share + 0.002) * len(delays) + 1
            assert sum(d <= value for d in delays) >= (share - 0.002) * len(delays) - 1


def test_large_audiences_are_estimated_closely(spark):
    tracks = spark.createDataFrame([(i, g, g, g, 1, None, None, None, None) for i, g in enumerate("ab")], TRACKS)
    plays = spark.range(600_000).selectExpr(
        "id % 400000 as user_id", "if(id < 300000, 'a', 'b') as track_id",
        "timestamp_ntz'2024-03-01' + make_interval(0, 0, 0, cast(id % 3 as int)) as listen_time")
    summaries = play_summaries.audience_summaries(plays, tracks).cache()
    (row,) = play_summaries.audience_overlap(summaries).collect()
    for got, want in zip(row[2:], (300_000, 300_000, 200_000, 100_000, 100_000)):
        assert abs(got - want) <= 0.02 * 400_000 + 1
    day = dt.date(2024, 3, 2)
    (one_day,) = play_summaries.audience_overlap(summaries, day, day).collect()
    assert abs(one_day.listeners_a - 100_000) <= 4_000


def test_delays_of_no_plays(spark):
    assert play_summaries.landing_delays(play_summaries.delay_summaries(made_up_plays(spark, []))).count() == 0


def test_sessions_at_the_gap_and_across_midnight(spark):
    at = lambda *parts: dt.datetime(2024, 3, 1, *parts)
    times = [at(1), at(1, 30), at(2, 0, 0, 1), at(23, 50), at(23, 59), at(23, 59) + dt.timedelta(minutes=30),
             at(23, 59) + dt.timedelta(minutes=60, microseconds=1)]
    rows = [(1, "t", t, at(5)) for t in times] + [(1, "t", times[0], at(7)), (1, None, times[0], at(7)),
                                                 (None, "t", times[0], at(7)), (1, "t", None, at(7))]
    got = engagement.listening_sessions(made_up_plays(spark, rows)).collect()
    assert sorted((r.session_start, r.session_end, r.plays, r.session_seconds) for r in got) == [
        (times[0], times[1], 3, 1800.0), (times[2], times[2], 1, 0.0), (times[3], times[5], 3, 2340.0),
        (times[6], times[6], 1, 0.0)]


def test_registered_tables_have_a_delay_for_each_day(spark):
    source = os.path.join(data_root(), "sf0.001")
    rows = play_summaries.landing_delays_job(spark, source).collect()
    assert [r.plays for r in rows if r.play_date is None] == [sum(r.plays for r in rows if r.play_date)]
