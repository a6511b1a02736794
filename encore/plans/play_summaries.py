"""Summaries of plays that are stored per day and merged for any range of days.

Audiences are kept as theta sketches, which can be united, intersected and
subtracted, and landing delays as quantile sketches.  Their size doesn't grow
with the plays, and questions about a month don't read its plays again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import tables
from encore.plans.landed_plays import landed_plays_dedup
from encore.session import run_folder

# 2^17 hashes per audience: a standard error of 0.3 % of the listeners; smaller audiences are exact.
AUDIENCE_LOG2_SIZE = 17
# A quantile sketch of this width is off by 0.04 % of the ranks or so.
DELAY_SKETCH_WIDTH = 16384
SHARES = {"delay_p50": 0.5, "delay_p90": 0.9, "delay_p99": 0.99}


def audience_summaries(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """One sketch of listeners per play day and genre (``play_date``, ``track_genre``, ``audience``)."""
    genres = tracks.where("track_genre is not null").select("track_id", "track_genre").distinct()
    days = plays.where("user_id is not null and listen_time is not null").select(
        "user_id", "track_id", F.to_date("listen_time").alias("play_date"))
    return days.join(genres, "track_id").groupBy("play_date", "track_genre").agg(
        F.theta_sketch_agg("user_id", F.lit(AUDIENCE_LOG2_SIZE)).alias("audience"))


def audience_overlap(summaries: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None
                     ) -> DataFrame:
    """Listeners that each pair of genres shares, for the days from ``first_day`` to ``last_day`` inclusive.

    Reads summaries only.  The result holds every pair of genres, of which there are few.
    """
    if first_day:
        summaries = summaries.where(F.col("play_date") >= F.lit(first_day))
    if last_day:
        summaries = summaries.where(F.col("play_date") <= F.lit(last_day))
    whole = summaries.groupBy("track_genre").agg(
        F.theta_union_agg("audience", F.lit(AUDIENCE_LOG2_SIZE)).alias("audience"))
    a, b = (whole.select(F.col("track_genre").alias(f"genre_{x}"), F.col("audience").alias(x)) for x in "ab")
    size = lambda sketch, name: F.theta_sketch_estimate(sketch).cast("bigint").alias(name)
    return a.join(b, F.col("genre_a") < F.col("genre_b")).select(
        "genre_a", "genre_b", size("a", "listeners_a"), size("b", "listeners_b"),
        size(F.theta_intersection("a", "b"), "shared_listeners"),
        size(F.theta_difference("a", "b"), "only_a"), size(F.theta_difference("b", "a"), "only_b"))


def delay_summaries(plays: DataFrame) -> DataFrame:
    """Per play day: the plays, and a sketch of the seconds from each to its first landing."""
    micros = F.timestamp_diff("MICROSECOND", F.col("listen_time"), F.col("landed_at"))
    # Whole seconds, rounded down for plays dated after their landing as well.
    delay = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return (landed_plays_dedup(plays).where("listen_time is not null")
            .groupBy(F.to_date("listen_time").alias("play_date"))
            .agg(F.count(F.lit(1)).alias("plays"), F.kll_sketch_agg_bigint(delay, DELAY_SKETCH_WIDTH).alias("delays")))


def landing_delays(summaries: DataFrame) -> DataFrame:
    """Within how many seconds 50, 90 and 99 % of a day's plays had landed, and of all days' plays (NULL day)."""
    everything = (summaries.groupBy().agg(
        F.lit(None).cast("date").alias("play_date"), F.sum("plays").alias("plays"),
        F.kll_merge_agg_bigint("delays", DELAY_SKETCH_WIDTH).alias("delays")).where("plays > 0"))
    return summaries.unionByName(everything).select("play_date", "plays", *(
        F.kll_sketch_get_quantile_bigint("delays", F.lit(share)).alias(name) for name, share in SHARES.items()))


def _stored(summaries: DataFrame, name: str) -> DataFrame:
    folder = run_folder(summaries.sparkSession, name)
    summaries.write.parquet(f"{folder}/summaries")
    return summaries.sparkSession.read.parquet(f"{folder}/summaries")


def audience_overlap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shared listeners over all play days, answered from stored summaries."""
    plays, tracks = (tables.load(spark, source_dir, t) for t in ("play_events", "tracks"))
    return audience_overlap(_stored(audience_summaries(plays, tracks), "audiences"))


def landing_delays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing_delays(_stored(delay_summaries(tables.load(spark, source_dir, "play_events")), "delays"))


AUDIENCE_OVERLAP_SQL = """
WITH audience AS (
  SELECT DISTINCT track_genre, user_id FROM play_events JOIN tracks USING (track_id)
  WHERE track_genre IS NOT NULL AND user_id IS NOT NULL AND listen_time IS NOT NULL
), sizes AS (SELECT track_genre, count(*) AS n FROM audience GROUP BY track_genre),
shared AS (
  SELECT a.track_genre AS genre_a, b.track_genre AS genre_b, count(*) AS n
  FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.track_genre < b.track_genre GROUP BY ALL
)
SELECT a.track_genre AS genre_a, b.track_genre AS genre_b, a.n AS listeners_a, b.n AS listeners_b,
       coalesce(s.n, 0) AS shared_listeners, a.n - coalesce(s.n, 0) AS only_a, b.n - coalesce(s.n, 0) AS only_b
FROM sizes a JOIN sizes b ON a.track_genre < b.track_genre
LEFT JOIN shared s ON s.genre_a = a.track_genre AND s.genre_b = b.track_genre"""
