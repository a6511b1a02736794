"""Finding benchmark items inside training documents.

A short item shares few of a long document's shingles, so their overall
resemblance says nothing.  Documents are therefore cut into sections, and items
are partitioned by size: the larger an item, the longer the sections in which
it is looked for.  A section is represented by its minwise shingle.  Sections
are short enough that any passage which contains enough of an item covers a
whole one, whose minwise shingle must then be one of the item's.  Candidates
are verified by how many of the item's shingles the document really has.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import run_folder
from encore.tables import load

SECTION_LENGTHS = (1, 2, 4, 8)
# The items' shingles go to every task up to this many rows, of two numbers each; beyond it both sides are shuffled.
BROADCAST_ROWS = 1_000_000


def _once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a column that is computed once a row, even if functions of array elements use it.

    The optimizer would copy a plain column's expression into such a function
    and so compute the whole array again for each element.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _with_shingles(df: DataFrame, text: str, name: str, words: int) -> DataFrame:
    """Add an array of hashes of all runs of ``words`` words; a shorter text is one run, one without words has none.

    Words are letters and digits in lower case, so punctuation and layout do not matter.
    """
    split = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    found = F.col("_words")
    run = lambda i: F.xxhash64(*(F.get(found, i + j) for j in range(words)))
    return _once(_once(df, split, "_words"), F.when(
        F.size(found) >= words, F.transform(F.sequence(F.lit(0), F.size(found) - words), run)).when(
        F.size(found) > 0, F.array(F.xxhash64(F.concat_ws(" ", found)))).otherwise(
        F.array().cast("array<bigint>")), name).drop("_words")


def section_length(shingles: Column, words: int, containment: float) -> Column:
    """Longest section that an item of so many shingles surely fills.

    A changed word costs up to ``words`` and an inserted one ``words`` - 1
    shingles, so few changes are allowed and the longest unchanged run has at
    least the length below.  A run of 2 L - 1 shingles covers a whole section
    of length L wherever sections begin.
    """
    longest_run = containment * shingles / ((1 - containment) * shingles / (words - 1) + 1)
    length = F.lit(1)
    for size in SECTION_LENGTHS[1:]:
        length = F.when(longest_run >= 2 * size - 1, size).otherwise(length)
    return length


def find_contamination(docs: DataFrame, items: DataFrame, words: int = 5, containment: float = 0.8,
                       id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """One row per document and item it contains: both ids, ``n_shingles`` of the item, ``n_shared``, ``containment``.

    An item is contained if the document has at least that share of its
    distinct ``words``-word shingles.  Items of fewer words are found only in
    documents that consist of just these words.  NULL texts and ids and texts
    without words match nothing.  Rows that repeat an id are judged each on
    their own and reported once; other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "contamination")
    texts = docs.select(F.col(f"`{id_col}`").alias("doc"), F.col(f"`{text_col}`").cast("string").alias("text")).where(
        "doc is not null")
    tests = items.select(F.col(f"`{item_id_col}`").alias("item"),
                         F.col(f"`{item_text_col}`").cast("string").alias("text")).where("item is not null")
    _with_shingles(tests, "text", "item_shingles", words).select(
        "item", F.array_distinct("item_shingles").alias("item_shingles")).where(F.size("item_shingles") > 0).withColumn(
        "length", section_length(F.size("item_shingles"), words, containment)).write.parquet(f"{folder}/items")
    tests = spark.read.parquet(f"{folder}/items")
    lengths = [r.length for r in tests.select("length").distinct().collect()]

    # Sections of one length only meet items that are looked for in them.
    keyed = lambda token, length: F.xxhash64(token, length)
    wanted = tests.select("item", "length", F.explode("item_shingles").alias("shingle")).select(
        "item", keyed(F.col("shingle"), F.col("length")).alias("token"))
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    shingled = _with_shingles(texts, "text", "shingles", words)
    all_shingles = F.col("shingles")
    least = lambda length: lambda i: keyed(F.array_min(F.slice(all_shingles, i, length)), F.lit(length))
    minima = [F.transform(F.sequence(F.lit(1), F.size(all_shingles), F.lit(length)), least(length))
              for length in sorted(lengths)]
    tokens = F.concat(*minima) if minima else F.array().cast("array<bigint>")
    shingled.where(F.size("shingles") > 0).select("doc", F.explode(tokens).alias("token")).join(
        wanted, "token").select("doc", "item").distinct().write.parquet(f"{folder}/candidates")

    candidates = spark.read.parquet(f"{folder}/candidates")
    suspects = candidates.select("doc").distinct()
    checked = _with_shingles(texts.join(suspects, "doc", "left_semi"), "text", "shingles", words)
    shared = F.size(F.array_intersect("item_shingles", "shingles"))
    return checked.join(candidates, "doc").join(tests, "item").select(
        F.col("doc").alias(id_col), F.col("item").alias(item_id_col),
        F.size("item_shingles").alias("n_shingles"), shared.alias("n_shared"),
        (shared / F.size("item_shingles")).alias("containment")).where(F.col("containment") >= containment).distinct()


def decontamination_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it contains."""
    return find_contamination(load(spark, source_dir, "documents"), load(spark, source_dir, "benchmark"))
