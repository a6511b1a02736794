"""Data-quality operators: typed column profiles, the required-column check, unmatched
keys and repeated dimension keys.

Every check is one aggregation pass that combines map-side, so the table is
read once and only a handful of partial rows reach the final task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, IntegerType, LongType, ShortType, StructType,
                               TimestampNTZType, TimestampType)

INTEGRAL = (LongType, IntegerType, ShortType)


def timestamp_text(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss', plus '.ffffff' only when the fraction is non-zero (no time zone)."""
    s = c.cast("string")
    frac = F.substring_index(s, ".", -1)
    return F.when(F.instr(s, ".") > 0,
                  F.concat(F.substring_index(s, ".", 1), F.lit("."), F.rpad(frac, 6, "0"))).otherwise(s)


def _value_text(c: Column, dtype) -> Column:
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return timestamp_text(c)
    return c.cast("string")


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: non-NULL count, mean and sample stddev (integer columns), min and max as text.

    Strings compare by code point, booleans print as false/true and
    timestamps as :func:`timestamp_text`; stddev is NULL below two values.
    """
    stats = []
    aggs = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        numeric = isinstance(field.dataType, INTEGRAL)
        aggs += [F.count(c).alias(f"n{i}"),
                 # Exact decimal sum, so 15-digit ids do not lose digits before dividing.
                 (F.sum(c.cast("decimal(38,0)")).cast("double") / F.count(c) if numeric
                  else F.lit(None).cast("double")).alias(f"m{i}"),
                 (F.stddev_samp(c) if numeric else F.lit(None).cast("double")).alias(f"s{i}"),
                 F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        stats.append(F.struct(F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"),
                              F.col(f"n{i}").cast("bigint").alias("non_null"), F.col(f"m{i}").alias("mean"),
                              F.col(f"s{i}").alias("stddev"),
                              _value_text(F.col(f"lo{i}"), field.dataType).alias("min"),
                              _value_text(F.col(f"hi{i}"), field.dataType).alias("max")))
    return df.agg(*aggs).select(F.inline(F.array(*stats)))


def presence(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with each column but ``keys`` reduced to true or NULL, which is all that counting needs."""
    return df.select(*[F.col(f"`{c}`") if c in keys else F.when(F.col(f"`{c}`").isNotNull(), F.lit(True)).alias(c)
                       for c in df.columns])


REQUIRED_REPORT = "position int, column_name string, present boolean, non_null_rows bigint"


def required_columns_report(df: DataFrame, required: list[str]) -> DataFrame:
    """One row per required column, in the required order: present, and its non-NULL row count.

    Presence is an exact, case-sensitive name match; types and extra columns
    do not matter.  Counting all present columns takes a single pass.
    """
    names = set(df.columns)
    present = [c for c in required if c in names]
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(present)])
    entries = []
    for pos, name in enumerate(required, start=1):
        n = F.col(f"c{present.index(name)}") if name in names else F.lit(None).cast("bigint")
        entries.append(F.struct(F.lit(pos).cast("int").alias("position"), F.lit(name).alias("column_name"),
                                F.lit(name in names).alias("present"), n.cast("bigint").alias("non_null_rows")))
    return counts.select(F.inline(F.array(*entries)))


def missing_columns(df_columns: list[str], required: list[str]) -> list[str]:
    """Required names absent from a schema, in the required order (a schema check, no data read)."""
    have = set(df_columns)
    return [c for c in required if c not in have]


def unmatched_plays(plays: DataFrame, listeners: DataFrame, tracks: DataFrame) -> DataFrame:
    """Counts of plays that will form NULL-key groups: missing or unknown users and tracks.

    Plays are first counted per user id and per track id (combined map-side),
    so only one row per distinct key meets the dimension key sets, never one
    row per play.  The two one-row results are merged by a union, not a join.
    """
    user_ids = listeners.select("user_id").distinct().withColumn("_known", F.lit(True))
    track_ids = tracks.select("track_id").distinct().withColumn("_known", F.lit(True))
    per_user = (plays.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.count("listen_time").alias("timed"))
                .join(user_ids, "user_id", "left"))
    per_track = plays.groupBy("track_id").agg(F.count(F.lit(1)).alias("n")).join(track_ids, "track_id", "left")

    def total(cond: Column | None = None) -> Column:
        return F.sum(F.col("n") if cond is None else F.when(cond, F.col("n")))

    none = F.lit(None).cast("bigint")
    users = per_user.agg(total().alias("plays"), total(F.col("user_id").isNull()).alias("null_user"),
                         total(F.col("user_id").isNotNull() & F.col("_known").isNull()).alias("unknown_user"),
                         (F.sum("n") - F.sum("timed")).alias("null_listen_time"))
    tracks_ = per_track.agg(total(F.col("track_id").isNull()).alias("null_track"),
                            total(F.col("track_id").isNotNull() & F.col("_known").isNull()).alias("unknown_track"))
    columns = ["plays", "null_user", "unknown_user", "null_track", "unknown_track", "null_listen_time"]
    halves = users.select(*[F.col(c) if c in users.columns else none.alias(c) for c in columns]).unionByName(
        tracks_.select(*[F.col(c) if c in tracks_.columns else none.alias(c) for c in columns]))
    return halves.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in columns])


def duplicate_keys(dimension: DataFrame, key: str, table_name: str, plays: DataFrame) -> DataFrame:
    """Keys held by two or more dimension rows, with copies, distinct whole rows and plays joined to them.

    Plays are counted per key first (combined map-side), so the join meets
    one row per key rather than one per play, however many keys repeat.
    """
    whole_row = F.struct(*[F.col(f"`{c}`") for c in dimension.columns])
    repeated = (dimension.groupBy(key)
                .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(whole_row).alias("distinct_rows"))
                .where(F.col("copies") >= 2))
    play_counts = plays.groupBy(key).agg(F.count(F.lit(1)).alias("plays"))
    return (repeated.join(play_counts, key, "left")
            .select(F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                    F.col("copies").cast("bigint"), F.col("distinct_rows").cast("bigint"),
                    F.coalesce(F.col("plays"), F.lit(0)).cast("bigint").alias("plays")))
