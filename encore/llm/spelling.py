"""Grouping spelling variants: words one letter apart, and the usual form of each.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Comparing all words is out of the question, so near words meet on
rare bigrams.  Each word's bigrams are ordered from rare to frequent and the
first three places form its prefix; from these, dynamic programming picks two
that don't overlap and are rarest together, its pivots.  One edit can spoil but
one pivot.  The other one is in the prefix of the near word, as long as that
word's prefix reaches at least as far into the order, which holds one way round.

The place of a surviving pivot is limited, too: the edit lies on one side of it,
so the letters on the other side are equal, as is one half of the letters on the
edit's side.  Pivots are looked up in prefixes by these letters, and the few
words that meet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm import text_arrays as ta
from encore.llm.arrow_jobs import map_arrow
from encore.session import run_folder

# Places of bigrams in a prefix: one edit spoils two of them at most.
PREFIX_PLACES = 3
MERGE_RUNS = 16
# The UTF-8 lead byte of the letters from U+00C0 to U+00FF.
LATIN_LEAD = 0xC3
ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _words(texts: ta.Texts, min_letters: int) -> pa.Array:
    """All runs of Latin letters of a run of texts with A to Z in lower case, if they are long enough."""
    data = texts.data
    lead = data == LATIN_LEAD
    starts, ends = texts.spans(ASCII_LETTER[data] | lead | np.concatenate(([False], lead[:-1])))
    leads = np.concatenate(([0], np.cumsum(lead)))
    long = np.flatnonzero(ends - starts - (leads[ends] - leads[starts]) >= min_letters)
    borders = np.column_stack((starts, ends)).ravel()
    pieces = pa.Array.from_buffers(pa.large_string(), max(len(borders) - 1, 0),
                                   [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(ta.LOWER[data])])
    return pieces.take(pa.array(2 * long))


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """Distinct words of a text column and how often each occurs (``word``, ``n``); rarer or shorter ones are left out."""
    columns = docs.select(F.col(f"`{text_col}`").cast("string").alias("text"))

    def merged(parts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        total = pa.concat_tables(parts).group_by("word").aggregate([("n", "sum")])
        return pa.table([total["word"].cast(pa.string()), total["n_sum"]], ["word", "n"]).to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.Table] = []
        for _, texts in ta.runs(batches, "text"):
            found = pc.value_counts(_words(texts, min_letters))
            parts.append(pa.table([found.field(0), found.field(1)], ["word", "n"]))
            if len(parts) == MERGE_RUNS:
                yield from merged(parts)
                parts = []
        if parts:
            yield from merged(parts)

    return (map_arrow(columns, count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def gram_order(words: DataFrame) -> dict[str, int]:
    """Places of all bigrams from rare to frequent; pairs of the 90 letters bound their number."""
    at = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select(F.explode(F.transform(at, lambda i: F.substring("word", i, 2))).alias("gram"))
    rows = grams.groupBy("gram").count().collect()
    return {r["gram"]: i for i, r in enumerate(sorted(rows, key=lambda r: (r["count"], r["gram"])))}


def prefix_places(word: str, order: dict[str, int]) -> tuple[list[int], int]:
    """Places of the rarest bigrams, in the word's direction, and how far into the order they reach."""
    ranks = [order[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(ranks)[PREFIX_PLACES - 1]
    return [i for i, rank in enumerate(ranks) if rank <= last], last


def pivot_places(word: str, places: list[int], order: dict[str, int]) -> tuple[int, int]:
    """The two places whose bigrams don't overlap and are rarest together."""
    # best: the rarest single place that ends before the current one; pair: the best two so far.
    best, pair, ready = None, None, 0
    for place in places:
        while places[ready] + 2 <= place:
            cost = order[word[places[ready]:places[ready] + 2]]
            best = min(best, (cost, places[ready])) if best else (cost, places[ready])
            ready += 1
        if best:
            both = (best[0] + order[word[place:place + 2]], best[1], place)
            pair = min(pair, both) if pair else both
    return pair[1], pair[2]


def meeting_keys(word: str, place: int) -> Iterator[str]:
    """What a near word shares if it has the bigram at ``place`` too: all on one side, and half of the other."""
    for side, near, rest in (("<", word[:place + 2], word[place + 2:]), (">", word[place:], word[:place])):
        for size in range(max(len(rest) - 1, 0), len(rest) + 1):  # length of the shorter rest
            half = size // 2
            yield f"{side}{size}{near} {rest[:half]}"
            yield f"{side}{size}{near}  {rest[len(rest) - size + half:]}"


def _postings(words: DataFrame, order: dict[str, int], pivots: bool) -> DataFrame:
    """One row for each key of a word's pivots, or else of its whole prefix."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, row, reach = [], [], []
            for i, word in enumerate(batch.column("word").to_pylist()):
                places, last = prefix_places(word, order)
                before = len(keys)
                for place in pivot_places(word, places, order) if pivots else places:
                    keys.extend(meeting_keys(word, place))
                row.append(len(keys) - before), reach.append(last)
            at = np.repeat(np.arange(len(row)), row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), batch.column("word").take(pa.array(at)),
                 batch.column("n").take(pa.array(at)), pa.array(np.array(reach, np.int32)[at])],
                ["key", "word", "n", "reach"])

    rows = map_arrow(words.select("word", "n"), post, "key string, word string, n bigint, reach int")
    return rows.withColumn("key", F.xxhash64("key"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, each once: ``a``, ``n_a``, ``b`` and ``n_b``.

    ``words`` has distinct words of at least four letters (``word``) and their counts (``n``).
    """
    order = gram_order(words)
    a = _postings(words, order, pivots=True).toDF("key", "a", "n_a", "reach_a")
    b = _postings(words, order, pivots=False).toDF("key", "b", "n_b", "reach_b")
    # Postings are many times the size of the words, by which Spark would judge them and send them to every executor.
    met = a.hint("merge").join(b, "key").where("reach_a <= reach_b and a != b and levenshtein(a, b, 1) = 1")
    one, other = F.struct(F.col("a").alias("w"), F.col("n_a").alias("n")), F.struct(F.col("b").alias("w"),
                                                                                   F.col("n_b").alias("n"))
    return (met.select(F.least(one, other).alias("x"), F.greatest(one, other).alias("y")).distinct()
            .selectExpr("x.w as a", "x.n as n_a", "y.w as b", "y.n as n_b"))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3,
                      ratio: int = 2) -> DataFrame:
    """One row per word of the texts: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are runs of letters (A to Z, a to z, U+00C0 to U+00FF) with A to Z in
    lower case.  ``form`` is the most frequent near word (of equal ones the
    first in code-point order) if it occurs at least ``ratio`` times as often,
    else NULL.  ``root`` follows the forms to the last one.  NULL texts have no
    words, repeated rows count again, other columns are ignored.
    ``min_letters`` must be 4 at least, and ``ratio`` more than 1.
    """
    if min_letters < 4 or ratio <= 1:
        raise ValueError("words need four letters, and a form must be more frequent than its variants")
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "spelling")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = stored(word_counts(docs, text_col, min_letters, min_count), "words")
    each_way = near_words(words).select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))))
    best = each_way.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                        F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = -F.col("best.col1") >= ratio * F.col("n")
    # All joins merge: their tables grow with the vocabulary, and stored words look small because they compress well.
    forms = stored(words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.col1")).alias("form_n")), "forms")

    # Counts grow by the ratio with each step, so chains are short; each round doubles the steps taken.
    links, number = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = stored(links.join(onward.hint("merge"), "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            f"roots-{number}")
        if links.where("moved").isEmpty():
            break
        links, number = links.drop("moved"), number + 1
    return forms.join(links.drop("moved").hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
