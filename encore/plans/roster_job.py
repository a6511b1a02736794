"""The crew roster example as queries over the table of poll results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore import tables
from encore.functions import roster


def json_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return roster.extract_roster(tables.load(spark, source_dir, "crew_feeds"))


def explode_records_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return roster.explode_people(roster.extract_roster(tables.load(spark, source_dir, "crew_feeds")))


def format_message_job(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = tables.load(spark, source_dir, "crew_feeds")
    return roster.format_messages(roster.explode_people(roster.extract_roster(feeds)))


def crew_roster_messages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return roster.roster_messages(tables.load(spark, source_dir, "crew_feeds"))


# Expected-result SQL (DuckDB): the same failure rules written with DuckDB's JSON functions.
_EXTRACT_CTE = """
WITH v AS (
  SELECT fetch_id, CASE WHEN http_status = 200 AND json_valid(payload) THEN payload END AS j FROM crew_feeds
), o AS (
  SELECT fetch_id, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS payload FROM v
), a AS (
  SELECT fetch_id, payload,
         CASE WHEN list_contains(json_keys(payload), 'number') AND list_contains(json_keys(payload), 'people')
                   AND json_type(payload, '$.people') = 'ARRAY' THEN payload END AS arr
  FROM o
), f AS (
  SELECT fetch_id, payload,
         coalesce(arr IS NOT NULL AND len(list_filter(json_extract(arr, '$.people[*]'),
                                      lambda x: coalesce(json_type(x), 'NULL') <> 'OBJECT')) = 0, false) AS ok
  FROM a
), r AS (
  SELECT fetch_id, NOT ok AS used_default,
         CASE WHEN ok THEN TRY_CAST(CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.number')),
                                                                 '-?[0-9]+')
                                         THEN trim(json_extract_string(payload, '$.number')) END AS INTEGER)
              ELSE 1 END AS number,
         CASE WHEN ok THEN list_transform(json_extract(payload, '$.people[*]'),
                                          lambda x: {'craft': json_extract_string(x, '$.craft'),
                                                'name': json_extract_string(x, '$.name')})
              ELSE [{'craft': 'Halcyon', 'name': 'Fallback Crew'}] END AS people
  FROM f
)"""

JSON_EXTRACT_SQL = _EXTRACT_CTE + "\nSELECT * FROM r"

_MEMBERS = _EXTRACT_CTE + """,
m AS (
  SELECT fetch_id, number, used_default, CAST(generate_subscripts(people, 1) AS INTEGER) AS position,
         unnest(people) AS p
  FROM r
)"""

EXPLODE_RECORDS_SQL = _MEMBERS + """
SELECT fetch_id, position, p.craft AS craft, p.name AS name, 'Hello! :)' AS greeting FROM m"""

_MESSAGE = "p.name || ' is currently in space flying on the ' || p.craft || '! ' || 'Hello! :)'"

FORMAT_MESSAGE_SQL = _MEMBERS + f"\nSELECT fetch_id, position, {_MESSAGE} AS message FROM m"

CREW_ROSTER_MESSAGES_SQL = _MEMBERS + f"""
SELECT fetch_id, position, {_MESSAGE} AS message, number, used_default FROM m"""
