"""Joining rows to the record that was valid at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCOUNT_VALUES = ("user_age", "user_country", "user_name")


def validity(records: DataFrame, key: str, since: str, values: tuple[str, ...]) -> DataFrame:
    """One row per key and start time, with ``until``: the start of the key's next record.

    Of records that start together, the one with the greatest values in the
    given order counts; NULL is lowest and text compares by code point.
    """
    best = (records.where(F.col(key).isNotNull() & F.col(since).isNotNull()).groupBy(key, since)
            .agg(F.max(F.struct(*values)).alias("best")))
    return best.select(key, since, "best.*", F.lead(since).over(Window.partitionBy(key).orderBy(since)).alias("until"))


def enrich_plays_as_of(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """Each play with its listener's account record as it stood at ``listen_time``; NULLs if there was none.

    A play falls into one record's time at most, so plays don't multiply and are
    never grouped by listener: a listener with very many plays is split like any
    other hot join key.
    """
    records = validity(listeners, "user_id", "created_at", ACCOUNT_VALUES).withColumnRenamed("user_id", "account")
    valid = ((F.col("user_id") == F.col("account")) & (F.col("listen_time") >= F.col("created_at"))
             & (F.col("until").isNull() | (F.col("listen_time") < F.col("until"))))
    return plays.join(records, valid, "left").select(
        *plays.columns, "user_name", "user_age", "user_country", "created_at")
