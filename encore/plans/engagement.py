"""How listeners engage: whether they stay after signing up, and how long they listen at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore import tables

SESSION_GAP = "30 minutes"


def listener_retention(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """Per sign-up day and number of days after it: how many of that day's listeners played music then.

    A listener signs up on the earliest creation day of their account records.
    Plays are reduced to active days first, so neither repeated plays nor a
    very busy account make the join large.
    """
    signups = (listeners.where("created_at is not null").groupBy("user_id")
               .agg(F.to_date(F.min("created_at")).alias("signup_date")))
    cohorts = signups.groupBy("signup_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    days = (plays.where("user_id is not null and listen_time is not null")
            .select("user_id", F.to_date("listen_time").alias("active_date")).distinct())
    active = (days.join(signups, "user_id").withColumn("day_number", F.datediff("active_date", "signup_date"))
              .where("day_number >= 0")
              .groupBy("signup_date", "day_number").agg(F.count(F.lit(1)).alias("active_listeners")))
    return active.join(cohorts, "signup_date").select(
        "signup_date", "day_number", "cohort_size", "active_listeners",
        (F.col("active_listeners") / F.col("cohort_size")).alias("retention"))


def listening_sessions(plays: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Each listener's plays grouped into sessions: a play more than ``gap`` after the one before starts a new one.

    Plays are grouped within each day first and then joined across midnight, so
    no task sees all plays of a listener, only their sessions.
    """
    once = (plays.where("user_id is not null and listen_time is not null")
            .select("user_id", "track_id", "listen_time").distinct())
    window = F.session_window("listen_time", gap)  # a play at the very end of the gap still belongs to it
    within_days = once.groupBy("user_id", F.to_date("listen_time"), window).agg(
        F.min("listen_time").alias("start"), F.max("listen_time").alias("end"), F.count(F.lit(1)).alias("plays"))
    in_order = Window.partitionBy("user_id").orderBy("start")
    fresh = F.col("start") > F.lag("end").over(in_order) + F.expr(f"interval {gap}")
    number = F.sum(F.coalesce(fresh, F.lit(True)).cast("int")).over(in_order)
    sessions = (within_days.withColumn("number", number).groupBy("user_id", "number")
                .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                     F.sum("plays").alias("plays")))
    seconds = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end")) / F.lit(1e6)
    return sessions.select("user_id", "session_start", "session_end", "plays", seconds.alias("session_seconds"))


def sessions_per_day(sessions: DataFrame) -> DataFrame:
    """Sessions, listeners, plays and session length per day on which sessions start."""
    return sessions.groupBy(F.to_date("session_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("listeners"),
        F.sum("plays").alias("plays"), F.sum("session_seconds").alias("session_seconds"))


def listener_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return listener_retention(*(tables.load(spark, source_dir, t) for t in ("play_events", "listeners")))


def listening_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening_sessions(tables.load(spark, source_dir, "play_events"))


def sessions_per_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions_per_day(listening_sessions_job(spark, source_dir))


LISTENER_RETENTION_SQL = """
WITH signups AS (
  SELECT user_id, CAST(min(created_at) AS DATE) AS signup_date FROM listeners GROUP BY user_id
  HAVING min(created_at) IS NOT NULL
), cohorts AS (SELECT signup_date, count(*) AS cohort_size FROM signups GROUP BY signup_date),
active AS (
  SELECT signup_date, CAST(date_diff('day', signup_date, CAST(listen_time AS DATE)) AS INTEGER) AS day_number,
         count(DISTINCT user_id) AS active_listeners
  FROM play_events JOIN signups USING (user_id) WHERE CAST(listen_time AS DATE) >= signup_date GROUP BY ALL
)
SELECT signup_date, day_number, cohort_size, active_listeners,
       CAST(active_listeners AS DOUBLE) / cohort_size AS retention
FROM active JOIN cohorts USING (signup_date)"""

LISTENING_SESSIONS_SQL = """
WITH once AS (
  SELECT DISTINCT user_id, track_id, listen_time FROM play_events WHERE user_id IS NOT NULL AND listen_time IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN listen_time - lag(listen_time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
  FROM once WINDOW w AS (PARTITION BY user_id ORDER BY listen_time)
), numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY listen_time RANGE UNBOUNDED PRECEDING) AS number FROM marked
)
SELECT user_id, min(listen_time) AS session_start, max(listen_time) AS session_end, count(*) AS plays,
       date_diff('microsecond', min(listen_time), max(listen_time)) / 1e6 AS session_seconds
FROM numbered GROUP BY user_id, number"""

SESSIONS_PER_DAY_SQL = f"""
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions, count(DISTINCT user_id) AS listeners,
       CAST(sum(plays) AS BIGINT) AS plays, sum(session_seconds) AS session_seconds
FROM ({LISTENING_SESSIONS_SQL}) GROUP BY ALL"""
