"""The daily pipeline: landed CSVs to a validated enriched batch, KPI upsert and archive.

Steps, all on Spark:

1. manifest: each of the streams, users and songs folders must hold CSV data;
2. validate: the files' headers must carry the 14 required columns, each in its
   own folder;
3. ingest: read the landed CSVs aligned by header and left-join them;
4. write the enriched batch as CSV under ``processed_data_<stamp>``;
5. compute the daily genre report, shape it for the store, return NULL-key
   rows as rejects, and upsert the rest by (date, track_genre);
6. archive the batch under its stamp.

Any failed gate stops the run before the store is written and the result
says why.  Only the current landing is read and every write replaces its own
target (batch folder, store rows by key, archive partition), so running the
same landing twice leaves the same store and archive.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import kpis, quality
from encore.plans.daily_report import daily_report
from encore.sinks import batches, kpi_history, kpi_store, serving
from encore.session import checkpoint_root, remove_run_folder, run_folder
from encore.sources import landing, landing_checks, manifest


@dataclass
class IngestResult:
    ok: bool
    reason: str
    manifest: DataFrame
    batch_path: str | None = None
    enriched: DataFrame | None = None
    names: dict[str, str] = field(default_factory=dict)  # required column -> its name in the batch
    missing: list[str] = field(default_factory=list)


@dataclass
class RunResult:
    ok: bool
    reason: str
    store: DataFrame
    manifest: DataFrame | None = None
    columns_report: DataFrame | None = None
    rejects: DataFrame | None = None
    batch_path: str | None = None


def stamp_of(run_time: dt.datetime) -> str:
    return run_time.strftime("%Y%m%d%H%M%S")


def ingest_batch(spark: SparkSession, landing_root: str, processed_root: str, run_time: dt.datetime,
                 require_columns: bool = False, rejects_root: str | None = None) -> IngestResult:
    """Check the landing folders, then enrich and write one CSV batch; nothing is written on failure.

    With ``require_columns`` each required column must stand in a header of its
    own folder, which is checked before anything is joined.  With
    ``rejects_root`` files that lack a column are set aside there, and only
    the others are processed.
    """
    found = manifest.file_manifest(manifest.list_objects(spark, landing_root))
    try:
        landing.require_listed(landing.hidden_objects(spark, landing_root))
    except ValueError as hidden:
        return IngestResult(False, str(hidden), found)
    empty = [r.folder for r in found.collect() if not r.result]  # one row per folder
    if empty:
        return IngestResult(False, "no CSV data in: " + ", ".join(empty), found)
    landed = landing.find_files(spark, landing_root)
    missing = absent_columns(landed) if require_columns else []
    if missing:
        return IngestResult(False, "missing required columns: " + ", ".join(missing), found, missing=missing)
    if rejects_root:
        report = landing_checks.landing_validation(spark, manifest.list_objects(spark, landing_root), landed)
        landing_checks.set_aside(spark, report, landing_root, f"{rejects_root.rstrip('/')}/files_{stamp_of(run_time)}")
    enriched, names = landing.ingest_enriched(spark, landing_root, landed, complete_only=bool(rejects_root))
    path = batches.write_batch(enriched, processed_root, stamp_of(run_time))
    return IngestResult(True, "batch written", found, path, batches.read_batch(spark, path, enriched.schema), names)


def absent_columns(landed: landing.LandedFiles) -> list[str]:
    """Required columns that no file of a folder which must carry them has, in the required order."""
    absent = {c for folder, columns in schemas.LANDING_COLUMNS.items() for c in columns
              if c not in landed.columns(folder)}
    return [c for c in schemas.REQUIRED_COLUMNS if c in absent]


def store_report(spark: SparkSession, enriched: DataFrame, store_path: str, run_time: dt.datetime,
                 rejects_path: str | None = None, history_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Compute the daily report on enriched rows and upsert it; returns (store afterwards, rejects).

    With ``rejects_path`` the rejected rows are written there (replacing an
    earlier run's) and read back, so they outlive later runs.  With
    ``history_path`` new and changed rows are recorded as versions there.
    """
    checkpoint_root(spark)
    # The report reads its input twice; a narrow copy spares parsing the batch's CSV files a second time.
    narrow = run_folder(spark, "kpi-input")
    kpis.kpi_frame(enriched, day_col="created_at").write.parquet(f"{narrow}/plays")
    # Both the stored rows and the rejects come from the report (days x genres rows): compute it once.
    report = daily_report(spark.read.parquet(f"{narrow}/plays")).checkpoint()
    remove_run_folder(spark, narrow)
    store = kpi_store.upsert_store(spark, store_path, serving.serving_rows(report), run_time)
    if history_path:
        kpi_history.record_run(spark, history_path, serving.serving_rows(report), run_time)
    rejects = serving.kpi_rejects(report)
    if rejects_path:
        rejects.write.mode("overwrite").parquet(rejects_path)
        rejects = spark.read.parquet(rejects_path)
    return store, rejects


def kpi_store_load(spark: SparkSession, table_name: str, store_path: str, run_time: dt.datetime,
                   rejects_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The production KPI job: the enriched table read by name, reported and upserted."""
    return store_report(spark, spark.table(table_name), store_path, run_time, rejects_path)


def daily_run(spark: SparkSession, landing_root: str, store_path: str, processed_root: str, archive_root: str,
              run_time: dt.datetime, history_path: str | None = None, set_aside_root: str | None = None) -> RunResult:
    """The whole run; ``history_path`` also records versions of the stored rows.

    With ``set_aside_root`` incomplete files are set aside there instead of being processed.
    """
    ingested = ingest_batch(spark, landing_root, processed_root, run_time, require_columns=True,
                            rejects_root=set_aside_root)
    if not ingested.ok:
        report = spark.createDataFrame([(i, c, c not in ingested.missing, None)
                                        for i, c in enumerate(schemas.REQUIRED_COLUMNS, 1)],
                                       quality.REQUIRED_REPORT) if ingested.missing else None
        return RunResult(False, ingested.reason, kpi_store.read_store(spark, store_path), ingested.manifest, report)
    # Each required column as its own folder's files carry it, whatever others are called.
    required = ingested.enriched.select(*(F.col(f"`{ingested.names[c]}`").alias(c) for c in schemas.REQUIRED_COLUMNS))
    report = quality.required_columns_report(required, schemas.REQUIRED_COLUMNS)
    rejects_path = f"{processed_root.rstrip('/')}/rejects_{stamp_of(run_time)}"
    store, rejects = store_report(spark, required, store_path, run_time, rejects_path, history_path)
    batches.archive_batch(spark, ingested.batch_path, archive_root, stamp_of(run_time), ingested.enriched.schema)
    return RunResult(True, "store updated", store, ingested.manifest, report, rejects, ingested.batch_path)
