"""Store upsert, lookup, CSV batch round trip, catalog refresh and archive reruns on small made-up rows."""

import datetime as dt
import decimal
import os

from pyspark.sql import functions as F

from encore import schemas
from encore.session import run_folder
from encore.sinks import kpi_store

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)
T1 = dt.datetime(2024, 4, 1, 6, 0, 0)


def _store_rows(spark, rows):
    return spark.createDataFrame(
        [(d, g, n, u, t, decimal.Decimal(a) if a is not None else None, s3, s5, ts)
         for d, g, n, u, t, a, s3, s5, ts in rows], schemas.KPI_STORE)


def _serving(spark, rows):
    cols = [f for f in schemas.KPI_STORE.fields if f.name != "updated_at"]
    from pyspark.sql.types import StructType
    return spark.createDataFrame(
        [(d, g, n, u, t, decimal.Decimal(a), s3, s5) for d, g, n, u, t, a, s3, s5 in rows], StructType(cols))


def test_upsert_replaces_touched_keys_and_keeps_the_rest(spark):
    store = run_folder(spark, "test-store")
    old = _store_rows(spark, [
        ("2024-01-01", "rock", 1, 1, 10, "0.010000", "A", "rock, jazz", T0),
        ("2024-01-01", "jazz", 2, 1, 20, "0.020000", "B", "rock, jazz", T0),
        ("None", "pop", 3, 1, 30, "0.030000", "", "", T0),
        ("2024-01-02", "rock", 4, 2, 40, "0.020000", "C", "rock", T0)])
    kpi_store.write_store(old, store)
    new = _serving(spark, [("2024-01-01", "rock", 9, 3, 90, "0.030000", "Z", "rock"),
                           ("2024-01-03", "folk", 1, 1, 5, "0.005000", "Y", "folk")])
    after = {(r.date, r.track_genre): r for r in kpi_store.upsert_store(spark, store, new, T1).collect()}
    assert set(after) == {("2024-01-01", "rock"), ("2024-01-01", "jazz"), ("None", "pop"),
                          ("2024-01-02", "rock"), ("2024-01-03", "folk")}
    assert after[("2024-01-01", "rock")].listen_count == 9
    assert after[("2024-01-01", "rock")].updated_at == T1
    assert after[("2024-01-01", "jazz")].listen_count == 2 and after[("2024-01-01", "jazz")].updated_at == T0
    assert after[("None", "pop")].updated_at == T0
    again = sorted(map(tuple, kpi_store.upsert_store(spark, store, new, T1).collect()), key=str)
    assert again == sorted(map(tuple, after.values()), key=str)
    only = kpi_store.lookup_kpis_in(spark, store, "2024-01-01", "jazz").collect()
    assert [(r.date, r.track_genre) for r in only] == [("2024-01-01", "jazz")]
    assert kpi_store.lookup_kpis_in(spark, store, "2024-01-01", "Jazz").count() == 0
    assert kpi_store.lookup_kpis_in(spark, store, "2024-01-01").count() == 2


def _enriched(spark, titles):
    rows = [(i, f"t{i}", T0, "f.csv", T0, "n", 30, "X", T0, i, title, "pop ", 1000, "a;b", "alb", 5, True)
            for i, title in enumerate(titles)]
    return spark.createDataFrame(rows, schemas.ENRICHED)


def _shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {f for top in folders for d, _, names in os.walk(top) for f in names if f.startswith("shuffle_")}


# Titles made up for the test: commas, doubled quotes, a newline, the text None, spaces.
ODD_TITLES = ['Hello, World', 'Say "hi"', 'Line one\nLine two', 'None', '  padded  ', None]
