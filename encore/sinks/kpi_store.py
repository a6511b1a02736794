"""The KPI table: Parquet partitioned by month, one row per (date, track_genre).

The table holds days x genres rows, a few thousand a year, so a partition
per day would mean thousands of tiny files; a month (the first seven
characters of the date text, 'None' for the legacy undated rows) keeps
files reasonably sized while a lookup of one day still reads one folder.

An upsert replaces whole rows by key and leaves every other row alone,
including the other genres of a touched date.  Only touched months are
read (partition pruning), merged with the new rows, written to a staging
folder and swapped in with a dynamic partition overwrite, so untouched
months are never rewritten.  Applying the same rows twice yields the same
table.  The swap is per partition, not atomic across months, and assumes
one writer at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from encore.schemas import KPI_KEYS, KPI_STORE
from encore.session import remove_run_folder, run_folder

STORE_COLUMNS = [f.name for f in KPI_STORE.fields]


def stamp_rows(serving: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Serving rows with ``updated_at`` = the run time."""
    return serving.withColumn("updated_at", F.lit(run_time).cast("timestamp_ntz")).select(*STORE_COLUMNS)


def merge_kpis(old: DataFrame, new: DataFrame) -> DataFrame:
    """Insert-or-replace: every key of ``new`` takes its row from ``new``; other old rows stay.

    Keys compare as exact text.
    """
    kept = old.join(new.select(*KPI_KEYS), KPI_KEYS, "left_anti")
    return kept.unionByName(new.select(*STORE_COLUMNS))


PARTITION = "month"
_STORED = StructType(list(KPI_STORE.fields) + [StructField(PARTITION, StringType(), True)])


def month_of(date_text):
    """Partition value of a date text: 'yyyy-MM', or the whole text when it is not a date."""
    return F.when(date_text.rlike(r"^\d{4}-\d{2}-"), F.substring(date_text, 1, 7)).otherwise(date_text)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows; the explicit schema keeps the partition column text."""
    return spark.read.schema(_STORED).parquet(path).select(*STORE_COLUMNS)


def _partitioned(rows: DataFrame) -> DataFrame:
    return rows.select(*STORE_COLUMNS).withColumn(PARTITION, month_of(F.col("date"))).repartition(PARTITION)


def write_store(rows: DataFrame, path: str) -> None:
    """Replace the whole table with ``rows``."""
    (_partitioned(rows).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(PARTITION).parquet(path))


def upsert_store(spark: SparkSession, path: str, new_rows: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Upsert serving rows into the table at ``path`` and return the table afterwards."""
    staging = run_folder(spark, "kpi-upsert-staging")
    # The new rows are used three times (touched months, replaced keys, inserted rows); they are
    # days x genres rows, so they are checkpointed once instead of recomputing their report.
    new = stamp_rows(new_rows, run_time).withColumn(PARTITION, month_of(F.col("date"))).checkpoint()
    # A run touches few months; naming them lets the read skip all other folders.
    touched = [r[PARTITION] for r in new.select(PARTITION).distinct().collect()]
    old = spark.read.schema(_STORED).parquet(path).where(F.col(PARTITION).isin(touched))
    merged = merge_kpis(old.select(*STORE_COLUMNS), new.drop(PARTITION))
    (_partitioned(merged).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(PARTITION).parquet(staging))
    (spark.read.schema(_STORED).parquet(staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(path))
    remove_run_folder(spark, staging)
    return read_store(spark, path)


def lookup_kpis(store: DataFrame, date: str, track_genre: str | None = None) -> DataFrame:
    """Rows of one day (exact text), optionally of one genre (exact, case-sensitive)."""
    rows = store.where(F.col("date") == F.lit(date))
    if track_genre is not None:
        rows = rows.where(F.col("track_genre") == F.lit(track_genre))
    return rows


def lookup_kpis_in(spark: SparkSession, path: str, date: str, track_genre: str | None = None) -> DataFrame:
    """Lookup against the partitioned table: the month filter prunes to one partition folder."""
    stored = spark.read.schema(_STORED).parquet(path)
    month = date[:7] if len(date) >= 8 and date[4] == "-" and date[:4].isdigit() else date
    pruned = stored.where(F.col(PARTITION) == F.lit(month)).select(*STORE_COLUMNS)
    return lookup_kpis(pruned, date, track_genre)


def upsert_sql(report_sql: str, run_time_literal: str) -> str:
    """Expected-result SQL (DuckDB) of the store after upserting the report given as SQL."""
    return f"""
WITH report AS ({report_sql}),
new AS (
  SELECT CAST(created_date AS VARCHAR) AS date, track_genre, listen_count, unique_listeners,
         total_listening_time,
         CAST(CAST(avg_listening_time_per_user AS VARCHAR) AS DECIMAL(38, 6)) AS avg_listening_time_per_user,
         coalesce(top_3, '') AS top_3_songs, coalesce(top_5_genres, '') AS top_5_genres,
         TIMESTAMP '{run_time_literal}' AS updated_at
  FROM report WHERE created_date IS NOT NULL AND track_genre IS NOT NULL
)
SELECT * FROM kpi_store k
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.date = k.date AND n.track_genre = k.track_genre)
UNION ALL
SELECT * FROM new"""
