"""Quality queries over the raw and the enriched tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from encore import schemas, tables
from encore.operators import enrich, quality
from encore.plans.daily_report import ENRICHED_PLAYS_SQL_CTE


def profile_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ["play_events", "listeners", "tracks"]
    profiles = [quality.profile(tables.load(spark, source_dir, n), n) for n in names]
    return reduce(DataFrame.unionByName, profiles)


def profile_enriched_plays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile(enrich.enrich_plays(*tables.load_music(spark, source_dir)), "enriched")


def required_columns_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    music = [quality.presence(t, ["user_id", "track_id"]) for t in tables.load_music(spark, source_dir)]
    enriched = enrich.enrich_plays(*music)
    return quality.required_columns_report(enriched, schemas.REQUIRED_COLUMNS)


def unmatched_plays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unmatched_plays(*tables.load_music(spark, source_dir))


def dimension_duplicate_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    plays, listeners, tracks = tables.load_music(spark, source_dir)
    return quality.duplicate_keys(listeners, "user_id", "listeners", plays).unionByName(
        quality.duplicate_keys(tracks, "track_id", "tracks", plays))


def _profile_sql(table: str, label: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in columns:
        if kind == "int":
            mean, std = f"avg({name})", f"stddev_samp({name})"
            lo, hi = f"CAST(min({name}) AS VARCHAR)", f"CAST(max({name}) AS VARCHAR)"
        elif kind == "ts":
            mean = std = "CAST(NULL AS DOUBLE)"
            fmt = "'%Y-%m-%d %H:%M:%S'"
            lo = (f"strftime(min({name}), {fmt}) || CASE WHEN microsecond(min({name})) % 1000000 <> 0 "
                  f"THEN '.' || lpad(CAST(microsecond(min({name})) % 1000000 AS VARCHAR), 6, '0') ELSE '' END")
            hi = lo.replace("min(", "max(")
        else:
            mean = std = "CAST(NULL AS DOUBLE)"
            lo, hi = f"CAST(min({name}) AS VARCHAR)", f"CAST(max({name}) AS VARCHAR)"
        parts.append(f"SELECT '{label}' AS table_name, '{name}' AS column_name, "
                     f"CAST(count({name}) AS BIGINT) AS non_null, {mean} AS mean, {std} AS stddev, "
                     f"{lo} AS min, {hi} AS max FROM {table}")
    return "\nUNION ALL\n".join(parts)


_PLAY_COLS = [("user_id", "int"), ("track_id", "str"), ("listen_time", "ts"), ("file_name", "str"),
              ("landed_at", "ts")]
_LISTENER_COLS = [("user_id", "int"), ("user_name", "str"), ("user_age", "int"), ("user_country", "str"),
                  ("created_at", "ts")]
_TRACK_COLS = [("id", "int"), ("track_id", "str"), ("track_name", "str"), ("track_genre", "str"),
               ("duration_ms", "int"), ("artists", "str"), ("album_name", "str"), ("popularity", "int"),
               ("explicit", "str")]

PROFILE_TABLE_SQL = "\nUNION ALL\n".join([
    _profile_sql("play_events", "play_events", _PLAY_COLS),
    _profile_sql("listeners", "listeners", _LISTENER_COLS),
    _profile_sql("tracks", "tracks", _TRACK_COLS)])

PROFILE_ENRICHED_PLAYS_SQL = f"WITH enriched AS ({ENRICHED_PLAYS_SQL_CTE})\n" + _profile_sql(
    "enriched", "enriched",
    _PLAY_COLS + [c for c in _LISTENER_COLS if c[0] != "user_id"] + [c for c in _TRACK_COLS if c[0] != "track_id"])

REQUIRED_COLUMNS_REPORT_SQL = f"WITH enriched AS ({ENRICHED_PLAYS_SQL_CTE})\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, true AS present, "
    f"CAST(count({c}) AS BIGINT) AS non_null_rows FROM enriched"
    for i, c in enumerate(schemas.REQUIRED_COLUMNS, start=1))

UNMATCHED_PLAYS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS plays,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_user,
       CAST(count(*) FILTER (WHERE user_id IS NOT NULL
                             AND user_id NOT IN (SELECT user_id FROM listeners)) AS BIGINT) AS unknown_user,
       CAST(count(*) FILTER (WHERE track_id IS NULL) AS BIGINT) AS null_track,
       CAST(count(*) FILTER (WHERE track_id IS NOT NULL
                             AND track_id NOT IN (SELECT track_id FROM tracks)) AS BIGINT) AS unknown_track,
       CAST(count(*) FILTER (WHERE listen_time IS NULL) AS BIGINT) AS null_listen_time
FROM play_events"""

DIMENSION_DUPLICATE_KEYS_SQL = """
WITH lu AS (SELECT user_id, count(*) AS copies FROM listeners GROUP BY user_id HAVING count(*) >= 2),
ld AS (SELECT user_id, count(*) AS d FROM (SELECT DISTINCT * FROM listeners) GROUP BY user_id),
lp AS (SELECT user_id, count(*) AS n FROM play_events GROUP BY user_id),
tu AS (SELECT track_id, count(*) AS copies FROM tracks GROUP BY track_id HAVING count(*) >= 2),
td AS (SELECT track_id, count(*) AS d FROM (SELECT DISTINCT * FROM tracks) GROUP BY track_id),
tp AS (SELECT track_id, count(*) AS n FROM play_events GROUP BY track_id)
SELECT 'listeners' AS table_name, CAST(lu.user_id AS VARCHAR) AS key_value, CAST(copies AS BIGINT) AS copies,
       CAST(ld.d AS BIGINT) AS distinct_rows, CAST(coalesce(lp.n, 0) AS BIGINT) AS plays
FROM lu JOIN ld USING (user_id) LEFT JOIN lp USING (user_id)
UNION ALL
SELECT 'tracks', tu.track_id, CAST(copies AS BIGINT), CAST(td.d AS BIGINT), CAST(coalesce(tp.n, 0) AS BIGINT)
FROM tu JOIN td USING (track_id) LEFT JOIN tp USING (track_id)"""
