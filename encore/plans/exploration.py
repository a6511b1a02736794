"""Exploratory analyses: breadth of genres and titles per play day, and the ordered report.

Distinct-track counts use the play's day (``listen_time``), the track's
genre and title, and no listener column, so plays are joined to tracks only:
a listener fan-out can never change a distinct count.  For the same reason
plays are first reduced to distinct (day, track id) pairs, combined
map-side, so the catalogue join sees days x tracks rows instead of every play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore import tables
from encore.operators import ranking
from encore.operators.kpis import DAY, GENRE, TITLE
from encore.session import checkpoint_root
from encore.plans.daily_report import DAILY_GENRE_KPIS_SQL, daily_genre_kpis


def _plays_with_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    plays = tables.load(spark, source_dir, "play_events")
    tracks = tables.load(spark, source_dir, "tracks")
    day_tracks = plays.select(F.col("listen_time"), "track_id").select(
        F.to_date("listen_time").alias("_day"), "track_id").distinct()
    return day_tracks.join(tracks, "track_id", "left").withColumn("listen_time", F.col("_day"))


def song_distinct_tracks(enriched: DataFrame) -> DataFrame:
    """Distinct play track ids per (play day, title, genre)."""
    return (enriched.select(F.to_date("listen_time").alias("date"), TITLE, GENRE, "track_id")
            .groupBy("date", TITLE, GENRE).agg(F.count_distinct("track_id").alias("distinct_tracks")))


def genre_distinct_tracks(enriched: DataFrame) -> DataFrame:
    """Distinct play track ids per (genre, play day): how broad each genre's listening is."""
    return (enriched.select(F.to_date("listen_time").alias("date"), GENRE, "track_id")
            .groupBy(GENRE, "date").agg(F.count_distinct("track_id").alias("distinct_tracks")))


def song_distinct_tracks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return song_distinct_tracks(_plays_with_tracks(spark, source_dir))


def genre_distinct_tracks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return genre_distinct_tracks(_plays_with_tracks(spark, source_dir))


def rank_songs_in_day_job(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Titles ranked by distinct tracks within each play day, across all genres; rank <= k."""
    counts = song_distinct_tracks(_plays_with_tracks(spark, source_dir))
    return ranking.rank_filter(ranking.rank_by(counts, ["date"], "distinct_tracks"), k)


def rank_genres_by_breadth_job(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    counts = genre_distinct_tracks(_plays_with_tracks(spark, source_dir))
    return ranking.rank_filter(ranking.rank_by(counts, ["date"], "distinct_tracks"), k)


def number_rows(report: DataFrame) -> DataFrame:
    """Add ``row_no``: position by (day, genre) ascending, NULLs first, without a global sort.

    Rows before a day are counted with a running sum over one row per day;
    the position inside the day is a window partitioned by day.  Only the
    per-day counts (one row per day) meet in a single partition.
    """
    per_day = report.groupBy(DAY).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(F.col(DAY).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(DAY, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_before"))
    in_day = Window.partitionBy(DAY).orderBy(F.col(GENRE).asc_nulls_first())
    numbered = (report.join(offsets, report[DAY].eqNullSafe(offsets[DAY]), "inner").drop(offsets[DAY])
                .withColumn("row_no", (F.col("_before") + F.row_number().over(in_day)).cast("bigint")))
    return numbered.select("row_no", *report.columns)


def sort_kpis(report: DataFrame) -> DataFrame:
    """The report numbered and ordered by day (NULL first), then genre."""
    return number_rows(report).orderBy("row_no")


def materialized_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report written once to the shared checkpoint folder.

    Numbering reads the report twice (per-day counts, then the rows); the
    report is days x genres rows, so writing it once is cheaper than
    computing it from the plays twice, and both reads see the same rows.
    """
    checkpoint_root(spark)
    return daily_genre_kpis(*tables.load_music(spark, source_dir)).checkpoint()


def sort_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sort_kpis(materialized_report(spark, source_dir))


def preview_rows_job(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the ordered report, as a table."""
    numbered = number_rows(materialized_report(spark, source_dir))
    return numbered.where(F.col("row_no") <= F.lit(n)).orderBy("row_no")


_PLAYS_TRACKS_SQL = """
WITH e AS (
  SELECT CAST(p.listen_time AS DATE) AS date, t.track_name, t.track_genre, p.track_id
  FROM play_events p LEFT JOIN tracks t ON p.track_id = t.track_id
)"""

SONG_DISTINCT_TRACKS_SQL = _PLAYS_TRACKS_SQL + """
SELECT date, track_name, track_genre, CAST(count(DISTINCT track_id) AS BIGINT) AS distinct_tracks
FROM e GROUP BY date, track_name, track_genre"""

GENRE_DISTINCT_TRACKS_SQL = _PLAYS_TRACKS_SQL + """
SELECT track_genre, date, CAST(count(DISTINCT track_id) AS BIGINT) AS distinct_tracks
FROM e GROUP BY track_genre, date"""

RANK_SONGS_IN_DAY_SQL = _PLAYS_TRACKS_SQL + """,
c AS (
  SELECT date, track_name, track_genre, CAST(count(DISTINCT track_id) AS BIGINT) AS distinct_tracks
  FROM e GROUP BY date, track_name, track_genre
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY date ORDER BY distinct_tracks DESC) AS INTEGER) AS rank FROM c
)
SELECT * FROM r WHERE rank <= 3"""

RANK_GENRES_BY_BREADTH_SQL = _PLAYS_TRACKS_SQL + """,
c AS (
  SELECT track_genre, date, CAST(count(DISTINCT track_id) AS BIGINT) AS distinct_tracks
  FROM e GROUP BY track_genre, date
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY date ORDER BY distinct_tracks DESC) AS INTEGER) AS rank FROM c
)
SELECT * FROM r WHERE rank <= 5"""


def _numbered_report_sql(where: str = "") -> str:
    return f"""
WITH report AS ({DAILY_GENRE_KPIS_SQL})
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_date ASC NULLS FIRST, track_genre ASC NULLS FIRST) AS BIGINT)
           AS row_no, *
  FROM report
) {where}"""


SORT_KPIS_SQL = _numbered_report_sql()
PREVIEW_ROWS_SQL = _numbered_report_sql("WHERE row_no <= 20")
