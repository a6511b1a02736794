"""Each listener passed on once per group, as play files land.

The stream's state keeps one entry per (day, genre, listener) with the time of
the batch that brought it first.  A batch looks up the listeners of its own
plays only and passes on those whose first batch it is, so audiences grow by new
rows and old plays are never read again.  The batch time is part of the
checkpoint: a batch repeated after a stop finds the same new listeners and
replaces its own partition of the output.  There is no watermark, since a play
counts however late it lands; the state grows with the listeners of all groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from encore.operators.enrich import enrich_plays
from encore.operators.kpis import DAY, GENRE
from encore.schemas import DAILY_REPORT, PLAY_EVENTS
from encore.streaming.ingest import play_stream

FIRST_LISTENS = StructType([DAILY_REPORT[DAY], DAILY_REPORT[GENRE], PLAY_EVENTS["user_id"]]).add(
    "first_landed_at", PLAY_EVENTS["landed_at"].dataType)


def new_listeners(enriched: DataFrame) -> DataFrame:
    """Of a stream of enriched plays, the listeners that a batch brings into their (day, genre) for the first time."""
    plays = enriched.where("user_id is not null").select(
        F.to_date("created_at").alias(DAY), GENRE, "user_id", "landed_at", F.current_timestamp().alias("batch_time"))
    seen = plays.groupBy(DAY, GENRE, "user_id").agg(
        F.min("landed_at").alias("first_landed_at"), F.min("batch_time").alias("first_batch"))
    return seen.where(F.col("first_batch") == F.current_timestamp()).drop("first_batch")


def start_first_listens(spark: SparkSession, landing_dir: str, listeners: DataFrame, tracks: DataFrame, sink_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True,
                        fmt: str = "parquet") -> StreamingQuery:
    """Start the stream; ``sink_dir`` gets a partition of new listeners for each batch.

    Files must land in the order of their ``landed_at`` for ``first_landed_at``
    to be the earliest, since a listener who was passed on isn't revised.
    """
    enriched = enrich_plays(play_stream(spark, landing_dir, fmt, max_files_per_trigger), listeners, tracks)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")

    writer = (new_listeners(enriched).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_first_listens(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All listeners passed on so far, with the batch that did it."""
    return spark.read.schema(StructType(list(FIRST_LISTENS.fields)).add("batch_id", LongType())).parquet(sink_dir)


FIRST_LISTENS_SQL = """
SELECT CAST(u.created_at AS DATE) AS created_date, t.track_genre, p.user_id, min(p.landed_at) AS first_landed_at
FROM play_events p
LEFT JOIN listeners u ON p.user_id = u.user_id
LEFT JOIN tracks t ON p.track_id = t.track_id
WHERE p.user_id IS NOT NULL GROUP BY ALL"""
