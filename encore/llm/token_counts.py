"""Token counts of documents without tokenizing every document.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each on its
own, so a document's count is the sum over its pre-tokens.  Distinct
pre-tokens are few: their pieces are counted once, then joined to how often
each occurs in each document.  The most frequent ones are looked up in a small
table of bounded size inside the scan, so only rare pre-tokens are shuffled
per document and no join key is hot.
"""

from __future__ import annotations

import functools
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import text_arrays as ta
from encore.llm.arrow_jobs import map_arrow
from encore.session import run_folder
from encore.tables import load

SPACE, LETTER, NUMBER, OTHER = range(4)
# Characters with the Unicode White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
               0x3000]
# Endings split off after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Size limit of the table of frequent pre-tokens that every task gets.
FREQUENT = 1 << 18
MERGE_RUNS = 16


@functools.cache
def _classes() -> np.ndarray:
    table = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LN":
            table[code] = LETTER if kind == "L" else NUMBER
    table[WHITE_SPACE] = SPACE
    return table


def pre_tokens(texts: ta.Texts, special: bytes = b"") -> np.ndarray:
    """Byte positions at which the pre-tokens of a run of texts start; together they tile its bytes.

    A piece is a run of letters, of numbers or of other characters with one
    blank before it at most, a contraction, or white space.  ``special`` is a
    piece wherever it occurs, and pieces end before it.
    """
    data = texts.data
    if not len(data):
        return np.zeros(0, np.int64)
    at_byte = np.flatnonzero((data & 0xC0) != 0x80)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    n = len(codes)
    kind = _classes()[codes]
    border = np.zeros(n + 1, bool)
    border[np.searchsorted(at_byte, texts.offsets)] = True
    special_at = _find_all(data, texts.offsets, special) if special else np.zeros(0, np.int64)
    special_start = np.searchsorted(at_byte, special_at)
    border[special_start] = border[special_start + len(special)] = True

    begins = border[:-1].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    # The last white space before other text stands apart: a blank joins that text, anything else is a piece.
    before_text = np.append(space[:-1] & ~space[1:], False) & ~border[1:]
    blank_before = np.append(False, (before_text & (codes == 32))[:-1])
    starts = (begins & ~blank_before) | before_text

    quote = np.flatnonzero(begins & ~blank_before & (codes == 39))
    padded = np.append(codes, np.zeros(3, np.uint32))
    for ending in CONTRACTIONS:
        match = np.ones(len(quote), bool)
        for j, c in enumerate(ending, 1):
            match &= (padded[quote + j] == ord(c)) & ~border[np.minimum(quote + j, n)]
        short = quote[match]
        starts[short + 1] = False
        after = short + 1 + len(ending)
        starts[after[after < n]] = True
    for j in range(1, len(special)):
        starts[special_start + j] = False
    return at_byte[starts]


def _find_all(data: np.ndarray, offsets: np.ndarray, word: bytes) -> np.ndarray:
    """Non-overlapping places of ``word`` that lie within one text."""
    raw, found, at = data.tobytes(), [], 0
    while (at := raw.find(word, at)) >= 0:
        inside = offsets[np.searchsorted(offsets, at, "right")] >= at + len(word)
        if inside:
            found.append(at)
        at += len(word) if inside else 1
    return np.array(found, np.int64)


def _keys(texts: ta.Texts, special: bytes) -> tuple[np.ndarray, np.ndarray]:
    starts = pre_tokens(texts, special)
    return starts, ta.SpanHash(texts.data)(starts, np.append(starts[1:], len(texts.data)))


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    from tokenizers import Tokenizer

    return Tokenizer.from_buffer(definition)


def pre_token_pieces(texts: DataFrame, definition: bytes, special: bytes) -> DataFrame:
    """Distinct pre-tokens of a string column ``text``: key, occurrences and number of pieces."""

    def merged(parts: list[tuple]) -> pa.RecordBatch:
        keys, at, back = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_inverse=True)
        total = np.bincount(back, np.concatenate([p[1] for p in parts]), len(keys)).astype(np.int64)
        words = pa.concat_arrays([p[2] for p in parts]).take(pa.array(at))
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(total), words.cast(pa.binary())],
                                          ["key", "total", "word"])

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple] = []
        for _, run in ta.runs(batches, "text"):
            starts, keys = _keys(run, special)
            if len(starts):
                tiles = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                              [None, pa.py_buffer(np.append(starts, len(run.data))),
                                               pa.py_buffer(np.ascontiguousarray(run.data))])
                keys, at, count = np.unique(keys, return_index=True, return_counts=True)
                parts.append((keys, count, tiles.take(pa.array(at))))
            if len(parts) == MERGE_RUNS:
                yield merged(parts)
                parts = []
        if parts:
            yield merged(parts)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            encoded = tokenizer.encode_batch([w.as_py().decode() for w in batch.column("word")],
                                             add_special_tokens=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("total"), pa.array([len(e.ids) for e in encoded], pa.int64())],
                ["key", "total", "pieces"])

    found = map_arrow(texts, distinct, "key bigint, total bigint, word binary")
    # The key stands for the word, so any task's copy of the word will do.
    once = found.groupBy("key").agg(F.sum("total").alias("total"), F.min("word").alias("word"))
    return map_arrow(once, pieces, "key bigint, total bigint, pieces bigint")


def _frequent(table: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and pieces of the most frequent pre-tokens: all those over the lowest power of two that ``limit`` allows."""
    sizes = {r.power: r.n for r in table.groupBy(F.floor(F.log2("total")).alias("power")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    least, kept = 64, 0
    for power in sorted(sizes, reverse=True):
        kept += sizes[power]
        if kept > limit:
            break
        least = power
    rows = table.where(F.floor(F.log2("total")) >= least).select("key", "pieces").toArrow()
    keys = rows["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], rows["pieces"].to_numpy()[order]


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 special: str = "<|endoftext|>", frequent: int = FREQUENT) -> DataFrame:
    """One row per input row: its id, ``n_bytes`` (UTF-8) and ``n_tokens`` by a byte-level BPE tokenizer file.

    The tokenizer's special string counts as its one token; no other special
    tokens are added.  NULL and empty texts have zero of both.  Repeated rows
    and ids give a row each, other columns are ignored.
    """
    spark = docs.sparkSession
    definition, mark = _read(tokenizer_file), special.encode()
    columns = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    folder = run_folder(spark, "token-counts")
    pre_token_pieces(columns.select("text"), definition, mark).write.parquet(f"{folder}/pieces")
    table = spark.read.parquet(f"{folder}/pieces")
    known = spark.sparkContext.broadcast(_frequent(table, frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, pieces = known.value
        # Rows are numbered by task, so that rows which share an id stay apart.
        next_row = TaskContext.get().partitionId() << 36
        for part, run in ta.runs(batches, "text"):
            starts, tokens = _keys(run, mark)
            row = np.searchsorted(run.offsets, starts, "right") - 1
            at = np.minimum(np.searchsorted(keys, tokens), max(len(keys) - 1, 0))
            hit = keys[at] == tokens if len(keys) else np.zeros(len(tokens), bool)
            counted = np.bincount(row[hit], pieces[at[hit]] if len(keys) else None, run.count).astype(np.int64)
            rare, rare_row = tokens[~hit], row[~hit]
            order = np.lexsort((rare, rare_row))
            rare, rare_row = rare[order], rare_row[order]
            fresh = np.flatnonzero(np.append(True, (np.diff(rare) != 0) | (np.diff(rare_row) != 0))[:len(rare)])
            times = np.diff(np.append(fresh, len(rare)))
            numbers = next_row + np.arange(run.count)
            next_row += run.count
            none = lambda kind, n: pa.nulls(n, kind)
            # A row for the document itself, under a key of its own, then one for each rare pre-token.
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers), part.column("id"), pa.array(run.sizes), pa.array(counted),
                 pa.array(ta.mix(numbers).view(np.int64)), pa.array(np.zeros(run.count, np.int64))], names)
            if len(fresh):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers[rare_row[fresh]]), none(part.column("id").type, len(fresh)),
                     none(pa.int64(), len(fresh)), none(pa.int64(), len(fresh)),
                     pa.array(rare[fresh].view(np.int64)), pa.array(times)], names)

    names = ["row", "id", "n_bytes", "counted", "key", "times"]
    schema = (f"row bigint, id {columns.schema['id'].dataType.simpleString()}, n_bytes bigint, counted bigint, "
              "key bigint, times bigint")
    counts = map_arrow(columns, count, schema).join(table.select("key", "pieces"), "key", "left")
    return counts.groupBy("row").agg(
        F.max("id").alias(id_col), F.max("n_bytes").alias("n_bytes"),
        (F.coalesce(F.sum("counted"), F.lit(0)) + F.coalesce(F.sum(F.col("times") * F.col("pieces")), F.lit(0)))
        .alias("n_tokens")).drop("row")


def token_count_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None,
                    limit: int = 1024) -> DataFrame:
    """Bytes and tokens of all documents, and whether each exceeds a context of ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(load(spark, source_dir, "documents"), path).withColumn(
        "over_limit", F.col("n_tokens") > limit)
