"""Queries around the KPI table and the processed batches.

``DEFAULT_RUN_TIME`` stands in for the scheduler's run time, so the jobs are
reproducible; production callers pass their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas, tables
from encore.functions import parsing
from encore.operators import enrich
from encore.plans.daily_report import DAILY_GENRE_KPIS_SQL, ENRICHED_PLAYS_SQL_CTE, daily_genre_kpis
from encore.session import run_folder
from encore.sinks import batches, kpi_store, serving

DEFAULT_RUN_TIME = dt.datetime(2024, 4, 1, 6, 0, 0)
ENRICHED_TABLE = "encore_enriched_plays"
ENRICHED_COLUMNS = [f.name for f in schemas.ENRICHED.fields]


def run_stamp(run_time: dt.datetime) -> str:
    return run_time.strftime("%Y%m%d%H%M%S")


def serving_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.serving_rows(daily_genre_kpis(*tables.load_music(spark, source_dir)))


def kpi_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.kpi_rejects(daily_genre_kpis(*tables.load_music(spark, source_dir)))


def batch_stamp_job(spark: SparkSession, source_dir: str) -> DataFrame:
    arrivals = tables.load(spark, source_dir, "play_events").select("landed_at").distinct()
    return arrivals.select("landed_at", parsing.batch_stamp(F.col("landed_at")).alias("stamp"),
                           parsing.batch_name(F.col("landed_at")).alias("batch_name"))


def kpi_lookup_job(spark: SparkSession, source_dir: str, date: str = "2024-01-15",
                   track_genre: str | None = None) -> DataFrame:
    return kpi_store.lookup_kpis(tables.load(spark, source_dir, "kpi_store"), date, track_genre)


def write_enriched_batch(spark: SparkSession, source_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME
                         ) -> tuple[str, str]:
    """Enrich the tables in ``source_dir`` and write them as one CSV batch; returns (batches root, batch).

    Tracks are merged, never broadcast: that leaves the plays of a track side by
    side, where the track's values compress to almost nothing.
    """
    root = run_folder(spark, "processed")
    plays, listeners, tracks = tables.load_music(spark, source_dir)
    enriched = enrich.enrich_plays(plays, listeners, tracks.hint("merge"))
    return root, batches.write_batch(enriched, root, run_stamp(run_time), slice_by="track_id")


def csv_sink_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched plays written as a CSV batch and read back with the enriched schema."""
    _, batch = write_enriched_batch(spark, source_dir)
    return batches.read_batch(spark, batch, schemas.ENRICHED)


def catalog_register_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the batch folder as a table and list its discovered columns."""
    root, _ = write_enriched_batch(spark, source_dir)
    batches.register_table(spark, ENRICHED_TABLE, root)
    return batches.catalogued_columns(spark, ENRICHED_TABLE)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types (discovered types may be narrower)."""
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def catalog_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read every file of the registered enriched table by its name."""
    root, _ = write_enriched_batch(spark, source_dir)
    batches.register_table(spark, ENRICHED_TABLE, root)
    return conform(spark.table(ENRICHED_TABLE), schemas.ENRICHED)


ARCHIVE_COLUMNS = ["batch_id", "source_file", "user_id", "track_id", "listen_time", "created_at",
                   "track_name", "track_genre", "duration_ms"]


def archive_batch_job(spark: SparkSession, source_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME
                      ) -> DataFrame:
    """Archive the enriched batch under its stamp and read the archive back."""
    _, batch = write_enriched_batch(spark, source_dir, run_time)
    archive = run_folder(spark, "archive")
    batches.archive_batch(spark, batch, archive, run_stamp(run_time), schemas.ENRICHED)
    return batches.read_archive(spark, archive, schemas.ENRICHED).select(*ARCHIVE_COLUMNS)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB).
# ---------------------------------------------------------------------------

SERVING_ROWS_SQL = f"""
WITH report AS ({DAILY_GENRE_KPIS_SQL})
SELECT CAST(created_date AS VARCHAR) AS date, track_genre, listen_count, unique_listeners, total_listening_time,
       CAST(CAST(avg_listening_time_per_user AS VARCHAR) AS DECIMAL(38, 6)) AS avg_listening_time_per_user,
       coalesce(top_3, '') AS top_3_songs, coalesce(top_5_genres, '') AS top_5_genres
FROM report WHERE created_date IS NOT NULL AND track_genre IS NOT NULL"""

KPI_REJECTS_SQL = f"""
WITH report AS ({DAILY_GENRE_KPIS_SQL})
SELECT *, CASE WHEN created_date IS NULL AND track_genre IS NULL THEN 'null_date_and_genre'
               WHEN created_date IS NULL THEN 'null_date' ELSE 'null_genre' END AS reason
FROM report WHERE created_date IS NULL OR track_genre IS NULL"""

BATCH_STAMP_SQL = """
SELECT landed_at, strftime(landed_at, '%Y%m%d%H%M%S') AS stamp,
       'processed_data_' || strftime(landed_at, '%Y%m%d%H%M%S') || '.csv' AS batch_name
FROM (SELECT DISTINCT landed_at FROM play_events)"""

KPI_LOOKUP_SQL = "SELECT * FROM kpi_store WHERE date = '2024-01-15'"

_TEXT_COLUMNS = ["track_id", "file_name", "user_name", "user_country", "track_name", "track_genre", "artists",
                 "album_name"]

CSV_SINK_SQL = f"WITH e AS ({ENRICHED_PLAYS_SQL_CTE})\nSELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" if c in _TEXT_COLUMNS else c for c in ENRICHED_COLUMNS) + " FROM e"

CATALOG_SCAN_SQL = CSV_SINK_SQL

KPI_UPSERT_SQL = kpi_store.upsert_sql(DAILY_GENRE_KPIS_SQL, DEFAULT_RUN_TIME.strftime("%Y-%m-%d %H:%M:%S"))

UNION_POSITIONAL_SQL = "SELECT * FROM play_events"
