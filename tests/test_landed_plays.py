"""Plays counted once, on small made-up deliveries."""

import datetime as dt

from encore import schemas
from encore.plans.landed_plays import landed_plays_dedup


def test_copies_and_redeliveries_count_once(spark):
    # Plays invented for the test.
    at = lambda hour: dt.datetime(2024, 3, 1, hour)
    rows = [(1, "t", at(9), "a.csv", at(11)), (1, "t", at(9), "a.csv", at(11)), (1, "t", at(9), "a_retry1.csv", at(10)),
            (1, "t", at(9), "b.csv", at(11)), (2, "t", at(9), "a_retry1_retry22.csv", at(12)),
            (None, None, None, "a.csv", at(11)), (None, None, None, "a_retry2.csv", at(12)),
            (3, "t", at(9), "a_retry.csv", at(11)), (3, "t", at(9), "a_retry1.csv\n", at(11)), (4, "t", at(9), None, None)]
    once = landed_plays_dedup(spark.createDataFrame(rows, schemas.PLAY_EVENTS))
    assert once.columns == ["user_id", "track_id", "listen_time", "file_name", "landed_at"]
    want = {(1, "t", at(9), "a.csv", at(10)), (1, "t", at(9), "b.csv", at(11)), (2, "t", at(9), "a.csv", at(12)),
            (None, None, None, "a.csv", at(11)), (3, "t", at(9), "a_retry.csv", at(11)),
            (3, "t", at(9), "a_retry1.csv\n", at(11)), (4, "t", at(9), None, None)}
    got = [tuple(r) for r in once.collect()]
    assert len(got) == len(want) and set(got) == want
    assert {tuple(r) for r in landed_plays_dedup(once).collect()} == want
