"""The report's building blocks as queries of their own.

Each job reads plays, listeners and tracks from ``source_dir``, enriches them
(see :func:`encore.operators.enrich.enrich_plays`) and returns one stage of
the daily report: a single KPI, a ranking, a filtered ranking, a name list,
or the numeric KPIs with one list attached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas, tables
from encore.operators import enrich, kpis, ranking
from encore.operators.kpis import DAY, GENRE, TITLE
from encore.plans.daily_report import (ENRICHED_PLAYS_SQL_CTE, attach_top_genres, production_kpi_frame)


def _kf(spark: SparkSession, source_dir: str) -> DataFrame:
    return production_kpi_frame(*tables.load_music(spark, source_dir))


def _listener_kf(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same rows, by a plan for KPIs that count listeners and leave titles out."""
    return kpis.kpi_frame(enrich.enrich_plays_by_listener(*tables.load_music(spark, source_dir)))


def genre_kpi_base_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.genre_kpi_base(_listener_kf(spark, source_dir))


def listen_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.listen_count(_kf(spark, source_dir))


def unique_listeners_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.unique_listeners(_listener_kf(spark, source_dir))


def total_listening_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.total_listening_time(_kf(spark, source_dir))


def approx_unique_listeners_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.approx_unique_listeners(_listener_kf(spark, source_dir))


def song_play_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.song_play_counts(_kf(spark, source_dir))


def rank_songs_in_genre(kf: DataFrame) -> DataFrame:
    return ranking.rank_by(kpis.song_play_counts(kf), [DAY, GENRE], "listen_count")


def rank_songs_in_genre_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rank_songs_in_genre(_kf(spark, source_dir))


def rank_genres_in_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ranking.rank_by(kpis.listen_count(_kf(spark, source_dir)), [DAY], "listen_count")


def rank_filter_job(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    return ranking.rank_filter(rank_songs_in_genre(_kf(spark, source_dir)), k)


def collect_names_job(spark: SparkSession, source_dir: str, sep: str = "| ") -> DataFrame:
    kept = ranking.rank_filter(rank_songs_in_genre(_kf(spark, source_dir)), 3)
    return ranking.collect_names(kept, [DAY, GENRE], TITLE, sep, "names")


def top_3_songs(kf: DataFrame, sep: str = ", ") -> DataFrame:
    return ranking.top_k_names(kpis.song_play_counts(kf), [DAY, GENRE], TITLE, "listen_count", 3, sep, "top_3")


def top_3_songs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_3_songs(_kf(spark, source_dir))


def top_5_genres_job(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = kpis.listen_count(_kf(spark, source_dir))
    return ranking.top_k_names(counts, [DAY], GENRE, "listen_count", 5, ", ", "top_5_genres")


def attach_top_songs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    kf = _kf(spark, source_dir)
    return kpis.genre_kpi_base(kf).join(top_3_songs(kf), [DAY, GENRE], "left")


def attach_top_genres_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return attach_top_genres(kpis.genre_kpi_base(_listener_kf(spark, source_dir)))


def join_metrics_inner(kf: DataFrame) -> DataFrame:
    """Total time and unique listeners joined on (genre, day) with plain equality: NULL keys drop."""
    total = kpis.total_listening_time(kf).withColumnRenamed(DAY, "date")
    users = kpis.unique_listeners(kf).withColumnRenamed(DAY, "date")
    return total.join(users, [GENRE, "date"], "inner")


def join_metrics_inner_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return join_metrics_inner(_listener_kf(spark, source_dir))


def avg_listening_ms_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exploratory average in milliseconds, with no guard against groups without listeners."""
    joined = join_metrics_inner(_listener_kf(spark, source_dir))
    return joined.withColumn("avg_listening_time_per_user",
                             F.try_divide(F.col("total_listening_time"), F.col("unique_listeners")))


def ms_to_seconds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    base = kpis.genre_kpi_base(_listener_kf(spark, source_dir))
    return base.select(DAY, GENRE, kpis.seconds_per_listener(
        F.col("total_listening_time"), F.col("unique_listeners"), zero_guard=False).alias("seconds_per_listener"))


def guarded_divide_job(spark: SparkSession, source_dir: str) -> DataFrame:
    base = kpis.genre_kpi_base(_listener_kf(spark, source_dir))
    divisor = kpis.guarded_divisor(F.col("unique_listeners"))
    return base.select(DAY, GENRE, divisor.alias("divisor"),
                       (F.col("total_listening_time") / divisor / F.lit(1000)).alias("avg_seconds"))


def to_decimal(avg: Column) -> Column:
    """The stored form of the average: rounded half-up to 6 places as decimal(38,6)."""
    return avg.cast(schemas.AVG_DECIMAL)


def to_decimal_job(spark: SparkSession, source_dir: str) -> DataFrame:
    base = kpis.genre_kpi_base(_listener_kf(spark, source_dir))
    return base.select(DAY, GENRE, "avg_listening_time_per_user",
                       to_decimal(F.col("avg_listening_time_per_user")).alias("avg_decimal"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB).
# ---------------------------------------------------------------------------

KPI_FRAME_SQL_CTE = f"""
WITH enriched AS ({ENRICHED_PLAYS_SQL_CTE}),
kf AS (
  SELECT CAST(created_at AS DATE) AS created_date, track_genre, track_name, user_id, track_id, duration_ms
  FROM enriched
)"""

GENRE_KPI_BASE_SQL = KPI_FRAME_SQL_CTE + """,
base AS (
  SELECT created_date, track_genre, CAST(count(track_id) AS BIGINT) AS listen_count,
         CAST(count(DISTINCT user_id) AS BIGINT) AS unique_listeners,
         CAST(sum(duration_ms) AS BIGINT) AS total_listening_time
  FROM kf GROUP BY created_date, track_genre
)"""

GENRE_KPI_SQL = GENRE_KPI_BASE_SQL + """
SELECT *, CAST(total_listening_time AS DOUBLE) / greatest(unique_listeners, 1) / 1000
          AS avg_listening_time_per_user
FROM base"""

LISTEN_COUNT_SQL = KPI_FRAME_SQL_CTE + """
SELECT created_date, track_genre, CAST(count(track_id) AS BIGINT) AS listen_count
FROM kf GROUP BY created_date, track_genre"""

UNIQUE_LISTENERS_SQL = KPI_FRAME_SQL_CTE + """
SELECT created_date, track_genre, CAST(count(DISTINCT user_id) AS BIGINT) AS unique_listeners
FROM kf GROUP BY created_date, track_genre"""

TOTAL_LISTENING_TIME_SQL = KPI_FRAME_SQL_CTE + """
SELECT created_date, track_genre, CAST(sum(duration_ms) AS BIGINT) AS total_listening_time
FROM kf GROUP BY created_date, track_genre"""

SONG_PLAY_COUNTS_SQL = KPI_FRAME_SQL_CTE + """
SELECT created_date, track_genre, track_name, CAST(count(track_id) AS BIGINT) AS listen_count
FROM kf GROUP BY created_date, track_genre, track_name"""

_SONG_RANKS = KPI_FRAME_SQL_CTE + """,
ranked AS (
  SELECT created_date, track_genre, track_name, CAST(count(track_id) AS BIGINT) AS listen_count,
         CAST(rank() OVER (PARTITION BY created_date, track_genre ORDER BY count(track_id) DESC) AS INTEGER)
           AS rank
  FROM kf GROUP BY created_date, track_genre, track_name
)"""

RANK_SONGS_IN_GENRE_SQL = _SONG_RANKS + "\nSELECT * FROM ranked"

RANK_FILTER_SQL = _SONG_RANKS + "\nSELECT * FROM ranked WHERE rank <= 3"

COLLECT_NAMES_SQL = _SONG_RANKS + """
SELECT created_date, track_genre, coalesce(string_agg(track_name, '| ' ORDER BY rank, track_name), '') AS names
FROM ranked WHERE rank <= 3 GROUP BY created_date, track_genre"""

TOP_3_SONGS_SQL = _SONG_RANKS + """
SELECT created_date, track_genre, coalesce(string_agg(track_name, ', ' ORDER BY rank, track_name), '') AS top_3
FROM ranked WHERE rank <= 3 GROUP BY created_date, track_genre"""

_GENRE_RANKS = KPI_FRAME_SQL_CTE + """,
ranked AS (
  SELECT created_date, track_genre, CAST(count(track_id) AS BIGINT) AS listen_count,
         CAST(rank() OVER (PARTITION BY created_date ORDER BY count(track_id) DESC) AS INTEGER) AS rank
  FROM kf GROUP BY created_date, track_genre
)"""

RANK_GENRES_IN_DAY_SQL = _GENRE_RANKS + "\nSELECT * FROM ranked"

TOP_5_GENRES_SQL = _GENRE_RANKS + """
SELECT created_date, coalesce(string_agg(track_genre, ', ' ORDER BY rank, track_genre), '') AS top_5_genres
FROM ranked WHERE rank <= 5 GROUP BY created_date"""

ATTACH_TOP_SONGS_SQL = GENRE_KPI_BASE_SQL + """,
song_ranks AS (
  SELECT created_date, track_genre, track_name,
         rank() OVER (PARTITION BY created_date, track_genre ORDER BY count(track_id) DESC) AS r
  FROM kf GROUP BY created_date, track_genre, track_name
), top_songs AS (
  SELECT created_date, track_genre, coalesce(string_agg(track_name, ', ' ORDER BY r, track_name), '') AS top_3
  FROM song_ranks WHERE r <= 3 GROUP BY created_date, track_genre
)
SELECT base.*, CAST(total_listening_time AS DOUBLE) / greatest(unique_listeners, 1) / 1000
         AS avg_listening_time_per_user, top_3
FROM base LEFT JOIN top_songs USING (created_date, track_genre)"""

ATTACH_TOP_GENRES_SQL = GENRE_KPI_BASE_SQL + """,
genre_ranks AS (
  SELECT created_date, track_genre, rank() OVER (PARTITION BY created_date ORDER BY listen_count DESC) AS r
  FROM base
), top_genres AS (
  SELECT created_date, coalesce(string_agg(track_genre, ', ' ORDER BY r, track_genre), '') AS top_5_genres
  FROM genre_ranks WHERE r <= 5 GROUP BY created_date
)
SELECT base.*, CAST(total_listening_time AS DOUBLE) / greatest(unique_listeners, 1) / 1000
         AS avg_listening_time_per_user, top_5_genres
FROM base LEFT JOIN top_genres USING (created_date)"""

JOIN_METRICS_INNER_SQL = GENRE_KPI_BASE_SQL + """
SELECT track_genre, created_date AS date, total_listening_time, unique_listeners
FROM base WHERE track_genre IS NOT NULL AND created_date IS NOT NULL"""

AVG_LISTENING_MS_SQL = GENRE_KPI_BASE_SQL + """
SELECT track_genre, created_date AS date, total_listening_time, unique_listeners,
       CAST(total_listening_time AS DOUBLE) / CASE WHEN unique_listeners > 0 THEN unique_listeners END
         AS avg_listening_time_per_user
FROM base WHERE track_genre IS NOT NULL AND created_date IS NOT NULL"""

MS_TO_SECONDS_SQL = GENRE_KPI_BASE_SQL + """
SELECT created_date, track_genre,
       CAST(total_listening_time AS DOUBLE) / CASE WHEN unique_listeners > 0 THEN unique_listeners END / 1000
         AS seconds_per_listener
FROM base"""

GUARDED_DIVIDE_SQL = GENRE_KPI_BASE_SQL + """
SELECT created_date, track_genre, CAST(greatest(unique_listeners, 1) AS BIGINT) AS divisor,
       CAST(total_listening_time AS DOUBLE) / greatest(unique_listeners, 1) / 1000 AS avg_seconds
FROM base"""

TO_DECIMAL_SQL = GENRE_KPI_BASE_SQL + """,
avg AS (
  SELECT created_date, track_genre,
         CAST(total_listening_time AS DOUBLE) / greatest(unique_listeners, 1) / 1000 AS a
  FROM base
)
SELECT created_date, track_genre, a AS avg_listening_time_per_user,
       CAST(CAST(a AS VARCHAR) AS DECIMAL(38, 6)) AS avg_decimal
FROM avg"""
