"""Numeric KPIs per day and genre.

The aggregates run on a narrow "KPI frame" holding only the columns they use
(day, genre, title, listener, the key whose presence counts a listen,
duration and an optional row weight), so Parquet scans read just those
columns and the partial (map-side) aggregation happens before any shuffle.
A weight column lets a caller pre-aggregate one side of a join and still
count every joined row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = "created_date"
GENRE = "track_genre"
TITLE = "track_name"


def kpi_frame(rows: DataFrame, day_col: str = "created_at", listen_key: str = "track_id",
              listener_key: str = "user_id", weight_col: str | None = None) -> DataFrame:
    """Project enriched rows onto the columns the KPIs need.

    ``day_col`` picks which timestamp defines the day (account creation by
    default, or the play's own ``listen_time``); ``listen_key`` is the column
    whose non-NULL values count as listens and ``listener_key`` the column of
    distinct listeners.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1).cast("bigint")
    return rows.select(
        F.to_date(F.col(day_col)).alias(DAY),
        F.col(GENRE), F.col(TITLE),
        F.col(listener_key).alias("listener"),
        F.when(F.col(listen_key).isNotNull(), weight).otherwise(F.lit(0)).cast("bigint").alias("listens"),
        weight.alias("weight"),
        F.col("duration_ms"))


def _total_time() -> Column:
    return F.sum(F.col("duration_ms") * F.col("weight")).cast("bigint")


def listen_count(kf: DataFrame) -> DataFrame:
    """Rows with a listen key per (day, genre); 0 for groups of plays without one."""
    return kf.groupBy(DAY, GENRE).agg(F.sum("listens").cast("bigint").alias("listen_count"))


def unique_listeners(kf: DataFrame) -> DataFrame:
    """Exact distinct non-NULL listeners per (day, genre)."""
    return kf.groupBy(DAY, GENRE).agg(F.count_distinct("listener").alias("unique_listeners"))


def approx_unique_listeners(kf: DataFrame, log2_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct listeners per (day, genre).

    With 2^14 registers the standard error of merged sketches is about 0.8%.
    The sketch of a group with few listeners holds just their hashes, so what
    is shuffled grows with the listeners and ends at some 16 kilobytes per group.
    """
    sketch = F.hll_sketch_agg("listener", F.lit(log2_size))
    return kf.groupBy(DAY, GENRE).agg(F.hll_sketch_estimate(sketch).alias("approx_unique_listeners"))


def total_listening_time(kf: DataFrame) -> DataFrame:
    """Sum of track durations (ms) per (day, genre); NULL when every duration is NULL."""
    return kf.groupBy(DAY, GENRE).agg(_total_time().alias("total_listening_time"))


def guarded_divisor(listeners: Column) -> Column:
    """The production divisor: the listener count, or 1 when it is not positive."""
    return F.when(listeners > 0, listeners).otherwise(F.lit(1)).cast("bigint")


def seconds_per_listener(total: Column, listeners: Column, zero_guard: bool = True) -> Column:
    """Listening time per listener in seconds: total / listeners / 1000, in that order.

    With ``zero_guard`` a group without listeners divides by one; without it
    the result is NULL for such groups.
    """
    if zero_guard:
        return total / guarded_divisor(listeners) / F.lit(1000)
    return F.try_divide(total, listeners) / F.lit(1000)


def genre_kpi_base(kf: DataFrame, zero_guard: bool = True) -> DataFrame:
    """Listens, unique listeners, total and average listening time per (day, genre) in one pass."""
    agg = kf.groupBy(DAY, GENRE).agg(
        F.sum("listens").cast("bigint").alias("listen_count"),
        F.count_distinct("listener").alias("unique_listeners"),
        _total_time().alias("total_listening_time"))
    return agg.withColumn("avg_listening_time_per_user",
                          seconds_per_listener(F.col("total_listening_time"), F.col("unique_listeners"),
                                               zero_guard))


def song_play_counts(kf: DataFrame) -> DataFrame:
    """Listens per (day, genre, title); titles merge by exact text."""
    return kf.groupBy(DAY, GENRE, TITLE).agg(F.sum("listens").cast("bigint").alias("listen_count"))
