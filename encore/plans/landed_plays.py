"""Landed plays counted once.

An hour's file may be delivered again under a name with ``_retry<n>``, and
files hold exact copies of rows.  The daily report counts each of them; plays
cleaned here give a report without double counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import tables

PLAY_KEY = ["user_id", "track_id", "listen_time", "file_name"]


def original_name(file_name: Column) -> Column:
    """The name a file had at its first delivery."""
    return F.regexp_replace(file_name, r"(_retry[0-9]+)+\.csv\z", ".csv")


def landed_plays_dedup(plays: DataFrame) -> DataFrame:
    """One row per play of an original file, with its earliest arrival.

    NULLs equal each other, so plays without a user, track or time are kept
    once too.  Applied to its own result it changes nothing.
    """
    return (plays.withColumn("file_name", original_name(F.col("file_name")))
            .groupBy(*PLAY_KEY).agg(F.min("landed_at").alias("landed_at")))


def landed_plays_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed_plays_dedup(tables.load(spark, source_dir, "play_events"))


LANDED_PLAYS_DEDUP_SQL = r"""
SELECT user_id, track_id, listen_time, regexp_replace(file_name, '(_retry[0-9]+)+\.csv\z', '.csv') AS file_name,
       min(landed_at) AS landed_at
FROM play_events GROUP BY ALL"""
