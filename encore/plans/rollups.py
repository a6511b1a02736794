"""The numeric KPIs at every level of day, genre and country.

Listeners of finer rows can't be added up, since one listener may be in several
of them, so each level counts its own.  Plays are first reduced to one row per
listener within the finest level; only these rows are repeated for each level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import tables
from encore.operators import kpis
from encore.operators.enrich import enrich_plays_by_listener
from encore.operators.kpis import DAY, GENRE
from encore.plans.daily_report import ENRICHED_PLAYS_SQL_CTE

COUNTRY = "user_country"


def kpi_rollups(plays: DataFrame, listeners: DataFrame, tracks: DataFrame) -> DataFrame:
    """One row per level and combination of its values; ``level`` names the columns that it keeps apart.

    Columns outside a level are NULL; within it NULL is a value of its own.
    """
    by = [DAY, GENRE, COUNTRY]
    finest = enrich_plays_by_listener(plays, listeners, tracks).groupBy(
        F.to_date("created_at").alias(DAY), GENRE, COUNTRY, F.col("user_id").alias("listener")).agg(
        F.count("track_id").alias("listens"), F.sum("duration_ms").alias("time"))
    level = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in by))
    return finest.cube(*by).agg(
        level.alias("level"), F.sum("listens").alias("listen_count"),
        F.count_distinct("listener").alias("unique_listeners"), F.sum("time").alias("total_listening_time")).select(
        "level", *by, "listen_count", "unique_listeners", "total_listening_time",
        kpis.seconds_per_listener(F.col("total_listening_time"), F.col("unique_listeners"))
        .alias("avg_listening_time_per_user"))


def kpi_rollups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi_rollups(*tables.load_music(spark, source_dir))


KPI_ROLLUPS_SQL = f"""
WITH rows AS (SELECT *, CAST(created_at AS DATE) AS created_date FROM ({ENRICHED_PLAYS_SQL_CTE}))
SELECT concat_ws(',', CASE WHEN grouping(created_date) = 0 THEN 'created_date' END,
                 CASE WHEN grouping(track_genre) = 0 THEN 'track_genre' END,
                 CASE WHEN grouping(user_country) = 0 THEN 'user_country' END) AS level,
       created_date, track_genre, user_country, count(track_id) AS listen_count,
       count(DISTINCT user_id) AS unique_listeners, CAST(sum(duration_ms) AS BIGINT) AS total_listening_time,
       CAST(sum(duration_ms) AS DOUBLE) / greatest(count(DISTINCT user_id), 1) / 1000 AS avg_listening_time_per_user
FROM rows GROUP BY CUBE (created_date, track_genre, user_country)"""
