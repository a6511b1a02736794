"""Drift statuses and late-arrival counts on small made-up rows."""

import datetime as dt
import decimal

from encore import schemas
from encore.plans import audits
from pyspark.sql.types import StructType

T = dt.datetime(2024, 3, 1)


def test_drift_statuses(spark):
    # Stored and fresh KPI rows invented for the test.
    d = decimal.Decimal
    stored = spark.createDataFrame([
        ("2024-01-01", "rock", 5, 2, 100, d("0.050000"), "A", "rock", T),
        ("2024-01-01", "pop", 1, 1, 10, d("0.010000"), "B", "rock", T),
        ("None", "jazz", 3, 1, 30, d("0.030000"), "", "", T)], schemas.KPI_STORE)
    fresh_schema = StructType([f for f in schemas.KPI_STORE.fields if f.name != "updated_at"])
    fresh = spark.createDataFrame([
        ("2024-01-01", "rock", 5, 2, 100, d("0.050000"), "A", "rock"),
        ("2024-01-01", "pop", 2, 1, 20, d("0.020000"), "B", "rock"),
        ("2024-01-02", "folk", 1, 1, 5, d("0.005000"), "C", "folk")], fresh_schema)
    out = {(r.date, r.track_genre): r for r in audits.kpi_store_drift(stored, fresh).collect()}
    assert out[("2024-01-01", "rock")].status == "unchanged"
    assert out[("2024-01-01", "pop")].status == "changed" and out[("2024-01-01", "pop")].listen_count_delta == 1
    assert out[("None", "jazz")].status == "stale" and out[("None", "jazz")].fresh_listen_count is None
    assert out[("2024-01-02", "folk")].status == "new"


def test_late_arrivals(spark):
    # Plays invented for the test: one on time, one two days late, one retried delivery, one without a time.
    plays = spark.createDataFrame([
        (1, "t", dt.datetime(2024, 3, 1, 10), "a.csv", dt.datetime(2024, 3, 1, 11)),
        (2, "t", dt.datetime(2024, 3, 1, 10), "b.csv", dt.datetime(2024, 3, 3, 10)),
        (3, "t", dt.datetime(2024, 3, 1, 10), "a_retry1.csv", dt.datetime(2024, 3, 1, 11, 30)),
        (4, "t", None, "a.csv", dt.datetime(2024, 3, 1, 11))], schemas.PLAY_EVENTS)
    out = {r.landing_day: r for r in audits.late_arrivals(plays).collect()}
    day1, day3 = out[dt.date(2024, 3, 1)], out[dt.date(2024, 3, 3)]
    assert (day1.plays, day1.late_plays, day1.retried_plays, day1.retried_files) == (3, 0, 1, 1)
    assert day1.max_delay_hours == 1.5
    assert (day3.plays, day3.late_plays, day3.max_delay_hours) == (1, 1, 48.0)
