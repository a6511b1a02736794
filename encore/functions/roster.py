"""The crew roster example: extract a JSON document, fan out its list, format a line per member.

Everything is a built-in expression over the payload column, so each poll is
parsed once inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.schemas import CREW

# The default document used when a poll failed or its body cannot be used.
FALLBACK_NUMBER = 1
FALLBACK_PEOPLE = [("Halcyon", "Fallback Crew")]

# JSON as the standard has it, without the extensions that Spark reads by default.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

GREETING = "Hello! :)"
MESSAGE_MIDDLE = " is currently in space flying on the "


def _fallback_people(people: list[tuple[str, str]]) -> Column:
    return F.array(*[F.struct(F.lit(c).alias("craft"), F.lit(n).alias("name")) for c, n in people]).cast(
        f"array<{CREW.simpleString()}>")


def extract_roster(feeds: DataFrame, fallback_number: int = FALLBACK_NUMBER,
                   fallback_people: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per poll: the crew count and list, or the fallback document on any failure.

    A poll fails when its status is not 200, its body is NULL or not one
    complete JSON object, a 'number' or 'people' key is missing, or 'people'
    is not an array of objects.  'number' is the JSON integer or a string of
    digits, else NULL; it is kept even when it disagrees with the list.  Of a
    repeated key the last value counts.
    """
    fallback_people = FALLBACK_PEOPLE if fallback_people is None else fallback_people
    payload = F.col("payload")
    # The body must be both a list's only element and an object's only value: cut or trailing text or a second
    # document fails in one of them.
    single = F.size(F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<string>", STRICT)) == 1
    inside = F.concat(F.lit('{"body":'), payload, F.lit("}"))
    read = lambda people: F.from_json(inside, f"struct<body:struct<number:string, people:{people}>>", STRICT)["body"]
    keys = F.json_object_keys(payload)  # NULL unless the text starts with a JSON object
    doc = read("array<string>")
    raw_people, objects = doc["people"], read("array<map<string,string>>")["people"]
    usable = ((F.col("http_status") == 200) & payload.isNotNull() & keys.isNotNull()
              & F.array_contains(keys, "number") & F.array_contains(keys, "people")
              & single & (F.size(raw_people) == F.size(objects))
              & F.forall(objects, lambda p: p.isNotNull()))
    usable = F.coalesce(usable, F.lit(False))
    number = F.when(doc["number"].rlike(r"^-?\d+\z"), doc["number"].try_cast("int"))
    people = F.transform(raw_people, lambda p: F.from_json(p, CREW))
    return feeds.select(
        "fetch_id",
        (~usable).alias("used_default"),
        F.when(usable, number).otherwise(F.lit(fallback_number)).cast("int").alias("number"),
        F.when(usable, people).otherwise(_fallback_people(fallback_people)).alias("people"))


def explode_people(roster: DataFrame, greeting: str = GREETING) -> DataFrame:
    """One row per crew member with its 1-based position and a constant greeting; empty lists give none."""
    return (roster.select("fetch_id", F.posexplode("people").alias("pos", "member"))
            .select("fetch_id", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("member.craft").alias("craft"), F.col("member.name").alias("name"),
                    F.lit(greeting).alias("greeting")))


def roster_message(name: Column, craft: Column, greeting: Column) -> Column:
    """'<name> is currently in space flying on the <craft>! <greeting>'; NULL if name or craft is NULL."""
    return F.concat(name, F.lit(MESSAGE_MIDDLE), craft, F.lit("! "), greeting)


def format_messages(members: DataFrame) -> DataFrame:
    return members.select("fetch_id", "position",
                          roster_message(F.col("name"), F.col("craft"), F.col("greeting")).alias("message"))


def roster_messages(feeds: DataFrame, greeting: str = GREETING) -> DataFrame:
    """The example job end to end: one formatted line per crew member, with the poll's count.

    The count and the fallback flag travel with the exploded rows, so no join
    back to the polls is needed.
    """
    roster = extract_roster(feeds)
    rows = roster.select("fetch_id", "number", "used_default", F.posexplode("people").alias("pos", "m"))
    return rows.select("fetch_id", (F.col("pos") + 1).cast("int").alias("position"),
                       roster_message(F.col("m.name"), F.col("m.craft"), F.lit(greeting)).alias("message"),
                       "number", "used_default")
