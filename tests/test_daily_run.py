"""The daily run on small made-up landing folders: gates, column alignment and reruns."""

import datetime as dt
import os

import pytest

from encore import schemas
from encore.plans import daily_run
from encore.session import run_folder
from encore.sinks import kpi_store
from encore.sources import manifest

RUN = dt.datetime(2024, 4, 1, 6, 0, 0)

# Landed objects made up for the test: reordered and extra columns, quoting, a .txt and a zero-byte file.
STREAMS_A = "user_id,track_id,listen_time\n1,t1,2024-03-01 10:00:00\n2,t2,2024-03-01T11:00:00\n,t1,not-a-time\n"
STREAMS_B = "track_id,listen_time,user_id,source_system\nt2,2024-03-02 09:00:00,1,app\nt9,2024-03-02,3,web\n"
USERS = ('user_id,user_name,user_age,user_country,created_at\n1,"Doe, Jane",34.0,Peru,2023-02-01\n'
         '2,"Ann ""A"" Lee",NA,Chile,junk\n3,"Multi\nLine",40,Peru,2023-02-30\n')
SONGS_FULL = ("id,track_id,track_name,track_genre,duration_ms,artists,album_name,popularity,explicit\n"
              "1,t1,One,rock,1000.0,X,Al,5,True\n2,t2,None,pop,2000,Y,Al,,false\n")
SONGS_PART = "track_id,id,track_name,track_genre,duration_ms,album_name,popularity\nt1,1,One,rock,1000,Al,5\n"


def _land(spark, files):
    root = run_folder(spark, "test-landing")
    local = root[len("file:"):] if root.startswith("file:") else root
    for rel, text in files.items():
        path = os.path.join(local, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return root


def _base_files(songs=SONGS_FULL):
    return {"landing/p1/streams/2024/03/01/a.csv": STREAMS_A, "landing/p1/streams/b.csv": STREAMS_B,
            "landing/p1/users/u.csv": USERS, "landing/p1/users/README.txt": "not data\n",
            "landing/p1/songs/batch_1/s.csv": songs, "landing/p1/songs/empty.csv": "",
            "landing/p1/songs/batch_1/_SUCCESS": ""}


def _store(spark):
    path = run_folder(spark, "test-run-store")
    kpi_store.write_store(spark.createDataFrame([("None", "pop", 1, 1, 1, None, "", "", RUN)], schemas.KPI_STORE),
                          path)
    return path


def test_manifest_counts_every_object_of_an_inventory(spark):
    files = _base_files()
    objects = spark.createDataFrame([(k, len(v.encode("utf-8"))) for k, v in files.items()],
                                    "path string, size_bytes bigint")
    found = {r.folder: r for r in manifest.file_manifest(objects).collect()}
    assert (found["songs"].objects, found["songs"].csv_files, found["songs"].result) == (3, 2, True)
    assert (found["users"].objects, found["users"].csv_files) == (2, 1)
    assert found["streams"].csv_bytes == len(STREAMS_A) + len(STREAMS_B)


def test_listing_skips_hidden_and_empty_objects_but_keeps_readiness(spark):
    root = _land(spark, _base_files())
    found = {r.folder: r for r in manifest.file_manifest(manifest.list_objects(spark, root)).collect()}
    assert (found["songs"].objects, found["songs"].csv_files, found["songs"].result) == (1, 1, True)
    assert all(r.result for r in found.values())


def test_run_writes_store_and_archive_and_rerun_changes_nothing(spark):
    root = _land(spark, _base_files())
    store = _store(spark)
    processed, archive = run_folder(spark, "test-processed"), run_folder(spark, "test-archive")
    first = daily_run.daily_run(spark, root, store, processed, archive, RUN)
    assert first.ok, first.reason
    rows = sorted(map(tuple, first.store.collect()), key=str)
    keys = {(r[0], r[1]) for r in rows}
    assert ("None", "pop") in keys and ("2023-02-01", "rock") in keys
    archived = spark.read.parquet(archive).count()
    rejects = sorted(map(tuple, first.rejects.collect()), key=str)
    assert {r[-1] for r in rejects} <= {"null_date", "null_genre", "null_date_and_genre"} and rejects
    again = daily_run.daily_run(spark, root, store, processed, archive, RUN)
    assert sorted(map(tuple, again.store.collect()), key=str) == rows
    assert spark.read.parquet(archive).count() == archived
    assert sorted(map(tuple, again.rejects.collect()), key=str) == rejects


def test_run_stops_without_song_data(spark):
    files = _base_files()
    files["landing/p1/songs/batch_1/s.csv"] = ""
    store = _store(spark)
    before = sorted(map(tuple, kpi_store.read_store(spark, store).collect()), key=str)
    out = daily_run.daily_run(spark, _land(spark, files), store, run_folder(spark, "p"), run_folder(spark, "a"), RUN)
    assert not out.ok and "songs" in out.reason
    assert sorted(map(tuple, out.store.collect()), key=str) == before


def test_run_stops_at_a_file_that_is_never_read(spark):
    files = _base_files()
    files["landing/p1/streams/_late.csv"] = STREAMS_A
    store = _store(spark)
    out = daily_run.daily_run(spark, _land(spark, files), store, run_folder(spark, "p"), run_folder(spark, "a"), RUN)
    assert not out.ok and "_late.csv" in out.reason


def run(spark, files, **options):
    return daily_run.daily_run(spark, _land(spark, files), _store(spark), run_folder(spark, "p"),
                               run_folder(spark, "a"), RUN, **options)


@pytest.mark.parametrize("folder, header, missing", [
    ("streams", "track_id,listen_time\nt1,2024-03-01\n", "user_id"),
    ("songs", "id,track_name,track_genre,duration_ms,artists,album_name,popularity,explicit\n1,A,pop,1,X,Y,1,True\n",
     "track_id"),
    ("users", "user_id,user_name,user_age,user_country\n1,Ann,30,Peru\n", "created_at")])
def test_each_folder_must_carry_its_own_columns(spark, folder, header, missing):
    """Keys that are missing on one side, and a column that only another folder has, stop the run without an error."""
    songs = SONGS_FULL.replace("explicit\n", "explicit,created_at\n").replace("True\n", "True,2024-01-01\n")
    files = {k: v for k, v in _base_files(songs).items() if f"/{folder}/" not in k}
    out = run(spark, files | {f"landing/p1/{folder}/x.csv": header})
    assert not out.ok and out.reason == f"missing required columns: {missing}"
    assert [r.column_name for r in out.columns_report.collect() if not r.present] == [missing]
    assert [r.date for r in out.store.collect()] == ["None"]


def test_columns_of_other_folders_do_not_hide_required_ones(spark):
    files = _base_files()
    files["landing/p1/streams/b.csv"] = ("popularity,user_name,user_id,track_id,listen_time,created_at\n"
                                         "x,y,1,t2,2024-03-02,1999-01-01\n")
    plain, out = run(spark, _base_files() | {"landing/p1/streams/b.csv": "user_id,track_id,listen_time\n1,t2,2024-03-02\n"}
                     ), run(spark, files)
    assert out.ok and sorted(map(str, out.store.collect())) == sorted(map(str, plain.store.collect()))
    report = {r.column_name: r.non_null_rows for r in out.columns_report.collect()}
    assert report["popularity"] == 2 and report["created_at"] == 2


def test_run_stops_when_required_columns_are_missing(spark):
    store = _store(spark)
    before = sorted(map(tuple, kpi_store.read_store(spark, store).collect()), key=str)
    root = _land(spark, _base_files(songs=SONGS_PART))
    out = daily_run.daily_run(spark, root, store, run_folder(spark, "p"), run_folder(spark, "a"), RUN)
    assert not out.ok and out.reason.endswith("artists, explicit")
    missing = [r.column_name for r in out.columns_report.collect() if not r.present]
    assert missing == ["artists", "explicit"]
    assert sorted(map(tuple, out.store.collect()), key=str) == before
