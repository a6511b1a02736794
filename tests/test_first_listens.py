"""The stream of new listeners across restarts, repeated files and a batch that runs again."""

import datetime as dt
import os
import shutil

from encore.schemas import LISTENERS, PLAY_EVENTS, TRACKS
from encore.session import run_folder
from encore.streaming import first_listens as fl


def test_each_listener_is_passed_on_once(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 3, day)
    listeners = spark.createDataFrame([(i, None, None, None, at(1)) for i in (1, 2, 3)], LISTENERS)
    tracks = spark.createDataFrame([(i, t, t, g, 1, None, None, None, None)
                                    for i, (t, g) in enumerate([("a", "pop"), ("b", "rock")])], TRACKS)
    base = run_folder(spark, "test-first-listens")
    # Made-up deliveries: copies, a repeated file, plays without a user, an account or a track.
    waves = [[(1, "a", 2), (1, "a", 2), (2, "a", 3), (None, "a", 3), (9, "b", 3)],
             [(1, "a", 4), (3, "a", 4), (1, "b", 5), (9, "b", 5), (2, "x", 5)],
             [(1, "a", 2), (2, "a", 3)]]
    new = []
    for number, rows in enumerate(waves):
        plays = spark.createDataFrame([(u, t, None, "f", at(day)) for u, t, day in rows], PLAY_EVENTS)
        plays.coalesce(1).write.parquet(f"{base}/landing/{number}")
        fl.start_first_listens(spark, f"{base}/landing", listeners, tracks, f"{base}/sink",
                               f"{base}/checkpoint").awaitTermination()
        found = fl.read_first_listens(spark, f"{base}/sink").collect()
        new.append({(r.track_genre, r.user_id, r.first_landed_at.day) for r in found if r.batch_id == number})
        assert len({r[:3] for r in found}) == len(found)
    assert new == [{("pop", 1, 2), ("pop", 2, 3), ("rock", 9, 3)},
                   {("pop", 3, 4), ("rock", 1, 5), (None, 2, 5)}, set()]
    assert {r.created_date for r in found if r.user_id == 9} == {None}

    # Go on from a checkpoint as a crash leaves it, with the second batch begun but not committed.
    begun = {"commits": {"1", ".1.crc", "2", ".2.crc"}, "offsets": {"2", ".2.crc"}}
    shutil.copytree(f"{base.removeprefix('file:')}/checkpoint", tmp_path / "checkpoint",
                    ignore=lambda folder, names: begun.get(os.path.basename(folder), set()) & set(names))
    fl.start_first_listens(spark, f"{base}/landing", listeners, tracks, f"{base}/sink",
                           str(tmp_path / "checkpoint")).awaitTermination()
    again = fl.read_first_listens(spark, f"{base}/sink").collect()
    assert sorted(map(str, (r[:4] for r in again))) == sorted(map(str, (r[:4] for r in found)))
