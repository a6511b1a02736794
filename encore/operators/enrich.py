"""Joining plays to listeners and tracks.

Joins are plain left equi-joins, most with no strategy hint: Spark broadcasts a
dimension only when its measured size is under ``autoBroadcastJoinThreshold``
and otherwise sort-merges, with AQE splitting hot keys (the viral track, the
bot account, the NULL-key rows) across tasks.  Nothing is deduplicated: a
repeated dimension key multiplies the plays joined to it, and NULL keys
match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.schemas import ENRICHED, LISTENERS, PLAY_EVENTS, TRACKS

PLAY_COLUMNS = [f.name for f in PLAY_EVENTS.fields]
RENAMED_PLAY_COLUMNS = ["user_id_1", "track_id_1", "listen_time", "file_name", "landed_at"]


def enrich_plays(plays: DataFrame, listeners: DataFrame, tracks: DataFrame) -> DataFrame:
    """Each play left-joined to its listener rows, then to its track rows, keys kept once."""
    joined = (plays.join(listeners, "user_id", "left")
              .join(tracks, "track_id", "left"))
    return joined.select(*[f.name for f in ENRICHED.fields])


def hash_if_large(dimension: DataFrame, used: list[str]) -> DataFrame:
    """``dimension``, joined by hashing if its ``used`` columns are too large for Spark to broadcast.

    A sort-merge join sorts all plays of a popular track in one task.  A hash join
    passes them on and holds only the task's share of the dimension.
    """
    size = int(str(dimension.select(*used)._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    limit = dimension.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return dimension.hint("shuffle_hash") if size > limit else dimension


def enrich_plays_by_listener(plays: DataFrame, listeners: DataFrame, tracks: DataFrame) -> DataFrame:
    """The rows of :func:`enrich_plays`, by a plan for KPIs that count listeners.

    Joining listeners last leaves all plays of a listener in one task, so distinct
    listeners are counted without another shuffle of the plays.  The track's columns
    go through that join, so use few of them.
    """
    joined = (plays.join(hash_if_large(tracks, ["track_id", "track_genre", "duration_ms"]), "track_id", "left")
              .join(hash_if_large(listeners, ["user_id", "created_at"]), "user_id", "left"))
    return joined.select(*[f.name for f in ENRICHED.fields])


def rename_keys(plays: DataFrame) -> DataFrame:
    """The play table with its keys renamed so both sides' keys survive a join."""
    return plays.withColumnsRenamed({"user_id": "user_id_1", "track_id": "track_id_1"}).select(
        *RENAMED_PLAY_COLUMNS)


def enrich_keep_both_keys(plays: DataFrame, listeners: DataFrame, tracks: DataFrame) -> DataFrame:
    """Renamed plays left-joined to listeners and tracks, keeping the dimension keys too."""
    p = rename_keys(plays).alias("p")
    u = listeners.alias("u")
    t = tracks.alias("t")
    joined = (p.join(u, F.col("p.user_id_1") == F.col("u.user_id"), "left")
              .join(t, F.col("p.track_id_1") == F.col("t.track_id"), "left"))
    return joined.select(*[F.col(f"p.{c}") for c in RENAMED_PLAY_COLUMNS],
                         *[F.col(f"u.{f.name}") for f in LISTENERS.fields],
                         *[F.col(f"t.{f.name}") for f in TRACKS.fields])


def song_driven_join(plays: DataFrame, listeners: DataFrame, tracks: DataFrame) -> DataFrame:
    """Catalogue rows left-joined to listeners and plays on the catalogue row id.

    This reproduces an exploratory join as written (row id compared with user
    ids); it is kept for the report variant built on it, not for production.
    """
    t = tracks.alias("t")
    u = listeners.alias("u")
    p = rename_keys(plays).alias("p")
    joined = (t.join(u, F.col("t.id") == F.col("u.user_id"), "left")
              .join(p, F.col("t.id") == F.col("p.user_id_1"), "left"))
    return joined.select(*[F.col(f"t.{f.name}") for f in TRACKS.fields],
                         *[F.col(f"u.{f.name}") for f in LISTENERS.fields],
                         *[F.col(f"p.{c}") for c in RENAMED_PLAY_COLUMNS])


def with_day(df: DataFrame, day_col: str = "created_at", out: str = "created_date") -> DataFrame:
    """Add the calendar day of ``day_col`` (timestamps without time zone, so no shift)."""
    return df.withColumn(out, F.to_date(F.col(day_col)))
