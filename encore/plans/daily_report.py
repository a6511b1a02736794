"""The daily genre report and its variants.

Plan shape (per report): the enriched plays are scanned for the handful of
columns the KPIs use and aggregated twice, once per (day, genre) for the
numeric KPIs and once per (day, genre, title) for the title ranking; both
aggregations combine map-side before their shuffle.  The genre ranking runs
as windows over the small per-genre result instead of a third aggregation
of the plays, and the two small results are joined on their keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore import tables
from encore.operators import enrich, kpis, ranking
from encore.operators.kpis import DAY, GENRE, TITLE

REPORT_COLUMNS = [DAY, GENRE, "listen_count", "unique_listeners", "total_listening_time",
                  "avg_listening_time_per_user"]


def attach_top_genres(base: DataFrame, sep: str = ", ", k: int = 5, per: tuple[str, ...] = (DAY,)) -> DataFrame:
    """Add each day's genre list to every genre row of that day; the NULL day gets NULL.

    ``per`` names the columns that make up one report day, if there is more than one report in ``base``.

    The NULL genre takes a rank but is not listed.  Both windows partition by
    day, so they share one shuffle of the per-genre rows.
    """
    by_count = Window.partitionBy(*per).orderBy(F.col("listen_count").desc())
    whole_day = Window.partitionBy(*per)
    ranked = base.withColumn("_genre_rank", F.rank().over(by_count))
    entry = F.when((F.col("_genre_rank") <= k) & F.col(GENRE).isNotNull(),
                   F.struct(F.col("_genre_rank").alias("r"), F.col(GENRE).alias("n")))
    names = F.array_join(F.transform(F.sort_array(F.collect_list(entry).over(whole_day)), lambda e: e["n"]), sep)
    return (ranked.withColumn("top_5_genres", F.when(F.col(DAY).isNotNull(), names))
            .drop("_genre_rank"))


def daily_report(kf: DataFrame, sep: str = ", ", top_col: str = "top_3", zero_guard: bool = True) -> DataFrame:
    """All six KPIs per (day, genre) from a KPI frame (see :func:`encore.operators.kpis.kpi_frame`).

    ``top_col`` names the title list, ``sep`` joins both lists and
    ``zero_guard`` selects the production average (divide by one when a group
    has no listener) over the exploratory one (NULL).
    """
    base = kpis.genre_kpi_base(kf, zero_guard)
    top3 = ranking.top_k_names(kpis.song_play_counts(kf), [DAY, GENRE], TITLE, "listen_count", 3, sep, top_col)
    # Plain (not NULL-safe) equality: groups with a NULL key get no title list.
    with_titles = base.join(top3, [DAY, GENRE], "left")
    return attach_top_genres(with_titles, sep).select(*REPORT_COLUMNS, top_col, "top_5_genres")


def production_kpi_frame(plays: DataFrame, listeners: DataFrame, tracks: DataFrame,
                         day_col: str = "created_at") -> DataFrame:
    """KPI frame over enriched plays, counting the play's own keys."""
    return kpis.kpi_frame(enrich.enrich_plays(plays, listeners, tracks), day_col=day_col)


def daily_genre_kpis(plays: DataFrame, listeners: DataFrame, tracks: DataFrame,
                     day_col: str = "created_at") -> DataFrame:
    """The production report; ``day_col`` = ``listen_time`` takes the day from the play instead."""
    return daily_report(production_kpi_frame(plays, listeners, tracks, day_col))


def daily_genre_kpis_matched(plays: DataFrame, listeners: DataFrame, tracks: DataFrame) -> DataFrame:
    """Exploratory variant on the join that keeps both keys: only matched tracks and listeners count."""
    rows = enrich.enrich_keep_both_keys(plays, listeners, tracks)
    kf = kpis.kpi_frame(rows, listen_key="track_id", listener_key="user_id")
    return daily_report(kf, sep="| ", top_col="top_3_songs", zero_guard=False)


def daily_genre_kpis_by_song(plays: DataFrame, listeners: DataFrame, tracks: DataFrame) -> DataFrame:
    """Exploratory variant on the catalogue-driven join (catalogue row id against user ids).

    The report uses no play column, so plays are first reduced to a count per
    ``user_id``; each catalogue-listener row then weighs as many joined rows as
    it has plays (one when it has none), which equals the row-level join.
    """
    plays_per_user = (enrich.rename_keys(plays).where(F.col("user_id_1").isNotNull())
                      .groupBy("user_id_1").agg(F.count(F.lit(1)).alias("plays")))
    t = tracks.alias("t")
    u = listeners.alias("u")
    rows = (t.join(u, F.col("t.id") == F.col("u.user_id"), "left")
            .join(plays_per_user.alias("p"), F.col("t.id") == F.col("p.user_id_1"), "left")
            .select(F.col("u.created_at"), F.col("t.track_genre"), F.col("t.track_name"),
                    F.col("t.track_id"), F.col("u.user_id"), F.col("t.duration_ms"),
                    F.coalesce(F.col("p.plays"), F.lit(1)).cast("bigint").alias("w")))
    kf = kpis.kpi_frame(rows, listen_key="track_id", listener_key="user_id", weight_col="w")
    return daily_report(kf, sep=", ", top_col="top_3_songs", zero_guard=False)


def daily_genre_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship report from the tables in ``source_dir``."""
    return daily_genre_kpis(*tables.load_music(spark, source_dir))


def daily_genre_kpis_by_listen_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship report with the day of each play instead of the account-creation day."""
    return daily_genre_kpis(*tables.load_music(spark, source_dir), day_col="listen_time")


def daily_genre_kpis_matched_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_genre_kpis_matched(*tables.load_music(spark, source_dir))


def daily_genre_kpis_by_song_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_genre_kpis_by_song(*tables.load_music(spark, source_dir))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what the reports return, used by the tests.
# ---------------------------------------------------------------------------

def _report_sql(rows_cte: str, day_expr: str, listen_key: str, listener_key: str, avg_expr: str,
                sep: str, top_col: str) -> str:
    return f"""
WITH rows AS ({rows_cte}),
plays AS (
  SELECT CAST({day_expr} AS DATE) AS created_date, track_genre, track_name,
         {listen_key} AS listen_key, {listener_key} AS listener, duration_ms
  FROM rows
), base AS (
  SELECT created_date, track_genre, CAST(count(listen_key) AS BIGINT) AS listen_count,
         CAST(count(DISTINCT listener) AS BIGINT) AS unique_listeners,
         CAST(sum(duration_ms) AS BIGINT) AS total_listening_time
  FROM plays GROUP BY created_date, track_genre
), song_ranks AS (
  SELECT created_date, track_genre, track_name,
         rank() OVER (PARTITION BY created_date, track_genre ORDER BY count(listen_key) DESC) AS r
  FROM plays GROUP BY created_date, track_genre, track_name
), top_songs AS (
  SELECT created_date, track_genre,
         coalesce(string_agg(track_name, '{sep}' ORDER BY r, track_name), '') AS {top_col}
  FROM song_ranks WHERE r <= 3 GROUP BY created_date, track_genre
), genre_ranks AS (
  SELECT created_date, track_genre,
         rank() OVER (PARTITION BY created_date ORDER BY listen_count DESC) AS r
  FROM base
), top_genres AS (
  SELECT created_date,
         coalesce(string_agg(track_genre, '{sep}' ORDER BY r, track_genre), '') AS top_5_genres
  FROM genre_ranks WHERE r <= 5 GROUP BY created_date
)
SELECT created_date, track_genre, listen_count, unique_listeners, total_listening_time,
       {avg_expr} AS avg_listening_time_per_user, {top_col}, top_5_genres
FROM base
LEFT JOIN top_songs USING (created_date, track_genre)
LEFT JOIN top_genres USING (created_date)
"""


ENRICHED_PLAYS_SQL_CTE = """
  SELECT p.user_id, p.track_id, p.listen_time, p.file_name, p.landed_at,
         u.user_name, u.user_age, u.user_country, u.created_at,
         t.id, t.track_name, t.track_genre, t.duration_ms, t.artists, t.album_name, t.popularity, t.explicit
  FROM play_events p
  LEFT JOIN listeners u ON p.user_id = u.user_id
  LEFT JOIN tracks t ON p.track_id = t.track_id
"""

GUARDED_AVG_SQL = "CAST(total_listening_time AS DOUBLE) / greatest(unique_listeners, 1) / 1000"
UNGUARDED_AVG_SQL = ("CAST(total_listening_time AS DOUBLE) / CASE WHEN unique_listeners > 0 "
                     "THEN unique_listeners END / 1000")

DAILY_GENRE_KPIS_SQL = _report_sql(ENRICHED_PLAYS_SQL_CTE, "created_at", "track_id", "user_id",
                                   GUARDED_AVG_SQL, ", ", "top_3")

DAILY_GENRE_KPIS_BY_LISTEN_DAY_SQL = _report_sql(ENRICHED_PLAYS_SQL_CTE, "listen_time", "track_id", "user_id",
                                                 GUARDED_AVG_SQL, ", ", "top_3")

DAILY_GENRE_KPIS_MATCHED_SQL = _report_sql(
    """SELECT u.created_at, t.track_genre, t.track_name, t.track_id AS dim_track_id,
              u.user_id AS dim_user_id, t.duration_ms
       FROM play_events p
       LEFT JOIN listeners u ON p.user_id = u.user_id
       LEFT JOIN tracks t ON p.track_id = t.track_id""",
    "created_at", "dim_track_id", "dim_user_id", UNGUARDED_AVG_SQL, "| ", "top_3_songs")

DAILY_GENRE_KPIS_BY_SONG_SQL = _report_sql(
    """SELECT u.created_at, t.track_genre, t.track_name, t.track_id AS dim_track_id,
              u.user_id AS dim_user_id, t.duration_ms
       FROM tracks t
       LEFT JOIN listeners u ON t.id = u.user_id
       LEFT JOIN play_events p ON t.id = p.user_id""",
    "created_at", "dim_track_id", "dim_user_id", UNGUARDED_AVG_SQL, ", ", "top_3_songs")
