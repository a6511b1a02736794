"""Audits of the KPI table and of the landing feed.

``kpi_store_drift`` compares what the store holds with what a fresh report
would write, before a run replaces it; ``late_arrivals`` measures, per
landing day, how many plays arrive a day or more after they happened and
how many come in retried deliveries, which is why every run recomputes
history instead of only the newest day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import tables
from encore.plans.daily_report import DAILY_GENRE_KPIS_SQL, daily_genre_kpis
from encore.schemas import KPI_KEYS
from encore.sinks import serving

COMPARED = ["listen_count", "unique_listeners", "total_listening_time", "avg_listening_time_per_user",
            "top_3_songs", "top_5_genres"]


def kpi_store_drift(store: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per key in either table: 'new', 'stale' (only stored), 'changed' or 'unchanged', with listen counts."""
    s = store.select(*KPI_KEYS, *[F.col(c).alias(f"s_{c}") for c in COMPARED], F.lit(True).alias("_s"))
    f = fresh.select(*KPI_KEYS, *[F.col(c).alias(f"f_{c}") for c in COMPARED], F.lit(True).alias("_f"))
    both = s.join(f, KPI_KEYS, "full_outer")
    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}"))
    status = (F.when(F.col("_s").isNull(), F.lit("new")).when(F.col("_f").isNull(), F.lit("stale"))
              .when(same, F.lit("unchanged")).otherwise(F.lit("changed")))
    return both.select(*KPI_KEYS, status.alias("status"),
                       F.col("s_listen_count").alias("stored_listen_count"),
                       F.col("f_listen_count").alias("fresh_listen_count"),
                       (F.col("f_listen_count") - F.col("s_listen_count")).alias("listen_count_delta"))


def kpi_store_drift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fresh = serving.serving_rows(daily_genre_kpis(*tables.load_music(spark, source_dir)))
    return kpi_store_drift(tables.load(spark, source_dir, "kpi_store"), fresh)


def late_arrivals(plays: DataFrame) -> DataFrame:
    """Per landing day: plays, plays landing a day or more after they started, the longest delay, retries."""
    delay_s = F.timestamp_diff("SECOND", F.col("listen_time"), F.col("landed_at"))  # no time zone involved
    retried = F.col("file_name").contains("_retry")
    return (plays.select(F.to_date("landed_at").alias("landing_day"), delay_s.alias("delay_s"), retried.alias("r"),
                         F.col("file_name"))
            .groupBy("landing_day")
            .agg(F.count(F.lit(1)).cast("bigint").alias("plays"),
                 F.count(F.when(F.col("delay_s") >= 86400, F.lit(1))).cast("bigint").alias("late_plays"),
                 (F.max("delay_s") / F.lit(3600.0)).alias("max_delay_hours"),
                 F.count(F.when(F.col("r"), F.lit(1))).cast("bigint").alias("retried_plays"),
                 F.count_distinct(F.when(F.col("r"), F.col("file_name"))).cast("bigint").alias("retried_files")))


def late_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrivals(tables.load(spark, source_dir, "play_events"))


KPI_STORE_DRIFT_SQL = f"""
WITH report AS ({DAILY_GENRE_KPIS_SQL}),
fresh AS (
  SELECT CAST(created_date AS VARCHAR) AS date, track_genre, listen_count, unique_listeners, total_listening_time,
         CAST(CAST(avg_listening_time_per_user AS VARCHAR) AS DECIMAL(38, 6)) AS avg_listening_time_per_user,
         coalesce(top_3, '') AS top_3_songs, coalesce(top_5_genres, '') AS top_5_genres
  FROM report WHERE created_date IS NOT NULL AND track_genre IS NOT NULL
)
SELECT coalesce(s.date, f.date) AS date, coalesce(s.track_genre, f.track_genre) AS track_genre,
       CASE WHEN s.date IS NULL THEN 'new' WHEN f.date IS NULL THEN 'stale'
            WHEN s.listen_count IS NOT DISTINCT FROM f.listen_count
             AND s.unique_listeners IS NOT DISTINCT FROM f.unique_listeners
             AND s.total_listening_time IS NOT DISTINCT FROM f.total_listening_time
             AND s.avg_listening_time_per_user IS NOT DISTINCT FROM f.avg_listening_time_per_user
             AND s.top_3_songs IS NOT DISTINCT FROM f.top_3_songs
             AND s.top_5_genres IS NOT DISTINCT FROM f.top_5_genres THEN 'unchanged'
            ELSE 'changed' END AS status,
       s.listen_count AS stored_listen_count, f.listen_count AS fresh_listen_count,
       f.listen_count - s.listen_count AS listen_count_delta
FROM kpi_store s FULL OUTER JOIN fresh f ON s.date = f.date AND s.track_genre = f.track_genre"""

LATE_ARRIVALS_SQL = """
WITH p AS (
  SELECT CAST(landed_at AS DATE) AS landing_day, epoch(landed_at) - epoch(listen_time) AS delay_s,
         contains(file_name, '_retry') AS r, file_name
  FROM play_events
)
SELECT landing_day, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(*) FILTER (WHERE delay_s >= 86400) AS BIGINT) AS late_plays,
       max(delay_s) / 3600.0 AS max_delay_hours,
       CAST(count(*) FILTER (WHERE r) AS BIGINT) AS retried_plays,
       CAST(count(DISTINCT CASE WHEN r THEN file_name END) AS BIGINT) AS retried_files
FROM p GROUP BY landing_day"""
