"""encore: daily listening KPIs on Spark.

Plays, listener accounts and the track catalogue are joined into enriched
plays; per day and genre the library reports listens, unique listeners, total
and average listening time, the most played titles and the most played
genres, then upserts the report into a date-partitioned key-value table and
archives each processed batch.  Everything runs as DataFrame / Spark SQL /
Structured Streaming plans.
"""

__all__ = ["schemas", "session", "tables"]
