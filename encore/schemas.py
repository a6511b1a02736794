"""Declared schemas of the inputs and outputs, and the columns the enriched table must carry."""

from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PLAY_EVENTS = _struct(("user_id", LongType()), ("track_id", StringType()),
                      ("listen_time", TimestampNTZType()), ("file_name", StringType()),
                      ("landed_at", TimestampNTZType()))

LISTENERS = _struct(("user_id", LongType()), ("user_name", StringType()), ("user_age", IntegerType()),
                    ("user_country", StringType()), ("created_at", TimestampNTZType()))

TRACKS = _struct(("id", LongType()), ("track_id", StringType()), ("track_name", StringType()),
                 ("track_genre", StringType()), ("duration_ms", LongType()), ("artists", StringType()),
                 ("album_name", StringType()), ("popularity", IntegerType()), ("explicit", BooleanType()))

# Enriched plays: the play's keys once, then the remaining columns of each table.
ENRICHED = StructType(
    [PLAY_EVENTS["user_id"], PLAY_EVENTS["track_id"], PLAY_EVENTS["listen_time"],
     PLAY_EVENTS["file_name"], PLAY_EVENTS["landed_at"]]
    + [f for f in LISTENERS.fields if f.name != "user_id"]
    + [f for f in TRACKS.fields if f.name != "track_id"])

# Columns the enriched table must carry before KPIs may be computed, in the required order.
REQUIRED_COLUMNS = ["user_id", "track_id", "listen_time", "track_genre", "created_at", "duration_ms",
                    "track_name", "user_name", "artists", "popularity", "user_age", "user_country",
                    "album_name", "explicit"]

# The folder whose files must carry each of them; both keys stand in two folders.
LANDING_COLUMNS = {
    "streams": ["user_id", "track_id", "listen_time"],
    "users": ["user_id", "user_name", "user_age", "user_country", "created_at"],
    "songs": ["track_id", "track_name", "track_genre", "duration_ms", "artists", "album_name", "popularity",
              "explicit"]}

DAILY_REPORT = _struct(("created_date", DateType()), ("track_genre", StringType()),
                       ("listen_count", LongType()), ("unique_listeners", LongType()),
                       ("total_listening_time", LongType()), ("avg_listening_time_per_user", DoubleType()),
                       ("top_3", StringType()), ("top_5_genres", StringType()))

AVG_DECIMAL = DecimalType(38, 6)

# The key-value KPI table: one row per (date, track_genre), date stored as text.
KPI_STORE = _struct(("date", StringType()), ("track_genre", StringType()), ("listen_count", LongType()),
                    ("unique_listeners", LongType()), ("total_listening_time", LongType()),
                    ("avg_listening_time_per_user", AVG_DECIMAL), ("top_3_songs", StringType()),
                    ("top_5_genres", StringType()), ("updated_at", TimestampNTZType()))

KPI_KEYS = ["date", "track_genre"]

CREW = StructType([StructField("craft", StringType(), True), StructField("name", StringType(), True)])
