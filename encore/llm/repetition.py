"""Quality rules that reject texts repeating themselves.

A suffix array over the words of each text puts equal passages next to each
other.  The longest common prefixes of neighbours give the maximal repeated
word sequences; the rules limit what share of a text they cover together and
how long the longest one is.  A few base counts (words, symbols, repeated
lines and three-word windows) come from the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import text_arrays as ta
from encore.llm.arrow_jobs import map_arrow
from encore.tables import load

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class Rules:
    """Limits of a text that is kept; counts are in words."""

    min_words: int = 50
    max_repeated_windows: float = 0.5   # share of words in three-word windows that occur twice
    min_repeat: int = 8                 # shorter repeats are ordinary language
    max_covered: float = 0.3            # share of words that repeats of at least min_repeat cover
    max_repeat: int = 100               # longest repeat


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered", "longest_repeat")


def longest_repeats(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on also occur elsewhere in the same text.

    ``words`` are word hashes, ``first[i]:first[i + 1]`` those of text i.  The
    suffix array is built by prefix doubling; suffixes that are already unique
    take no part in later steps.
    """
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    # One separator of its own after each text ends every common prefix there.
    place = np.arange(len(words)) + text
    n = len(words) + len(counts)
    keys = np.zeros(n, np.uint64)
    keys[place] = ta.with_row(words, text)
    ends = first[1:] + np.arange(len(counts))
    order = np.argsort(keys, kind="stable")
    fresh = np.concatenate(([True], np.diff(keys[order]) != 0))
    fresh |= np.isin(order, ends)
    after_end = np.flatnonzero(np.isin(order, ends)) + 1
    fresh[after_end[after_end < n]] = True
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    levels, step = [rank], 1
    shared = ~fresh | np.append(~fresh[1:], False)
    slots = np.flatnonzero(shared)
    while len(slots):
        at = order[slots]
        following = np.where(at + step < n, rank[np.minimum(at + step, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + following
        sort = np.argsort(key, kind="stable")
        at, key = at[sort], key[sort]
        order[slots] = at
        fresh = np.concatenate(([True], np.diff(key) != 0))
        rank = rank.copy()
        rank[at] = slots[np.maximum.accumulate(np.where(fresh, np.arange(len(slots)), 0))]
        levels.append(rank)
        step *= 2
        slots = slots[~fresh | np.append(~fresh[1:], False)]
    # Longest common prefix of neighbours: add the largest powers of two over which they agree.
    near = np.flatnonzero(levels[0][order[:-1]] == levels[0][order[1:]])
    a, b = order[near], order[near + 1]
    common = np.zeros(len(near), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        agree = levels[k][np.minimum(a + common, n - 1)] == levels[k][np.minimum(b + common, n - 1)]
        common += agree * (1 << k)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest[place]


def _measure(texts: ta.Texts, rules: Rules) -> dict[str, np.ndarray]:
    n, data = texts.count, texts.data
    inside = ~ta.SPACE[data]
    starts, ends = texts.spans(inside)
    first = texts.owner(starts)
    n_words = np.diff(first)
    text = np.repeat(np.arange(n), n_words)
    span_hash = ta.SpanHash(data)
    words = span_hash(starts, ends)

    line_starts, line_ends = texts.spans(data != 10)
    line_text = np.searchsorted(texts.offsets, line_starts, "right") - 1
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(ends, line_starts, "right")
    lines = np.sort(ta.with_row(span_hash(line_starts, line_ends), line_text)[has_word])
    again = lines[1:][lines[1:] == lines[:-1]]

    hashes, window_text, at = ta.windows(words, first, 3)
    full = n_words[window_text] >= 3
    keys, at = ta.with_row(hashes, window_text)[full], at[full]
    order = np.argsort(keys)
    equal = np.diff(keys[order]) == 0
    repeated = at[order[np.append(equal, False) | np.insert(equal, 0, False)]] if len(at) else at
    in_window = np.zeros(len(words), bool)
    for j in range(3):
        in_window[repeated + j] = True

    longest = longest_repeats(words, first)
    longest = np.where(longest >= rules.min_repeat, longest, 0)
    cover = np.zeros(len(words) + 1, np.int64)
    begin = np.flatnonzero(longest)
    np.add.at(cover, begin, 1)
    np.add.at(cover, begin + longest[begin], -1)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, text, longest)
    by_text = lambda mask: np.bincount(text[mask], minlength=n)
    return {"n_words": n_words, "word_chars": texts.per_text(inside & ((data & 0xC0) != 0x80)),
            "n_symbols": texts.per_text(SYMBOLS[data]),
            "n_dup_lines": np.bincount((again >> ta.ROW_SHIFT).astype(np.int64), minlength=n),
            "n_repeat_words": by_text(in_window), "n_covered": by_text(np.cumsum(cover[:-1]) > 0),
            "longest_repeat": most}


def base_failed(m: dict[str, np.ndarray], rules: Rules) -> np.ndarray:
    return (m["n_words"] < rules.min_words) | (m["n_repeat_words"] > rules.max_repeated_windows * m["n_words"])


def accepted(m: dict[str, np.ndarray], rules: Rules) -> np.ndarray:
    return (~base_failed(m, rules) & (m["n_covered"] <= rules.max_covered * m["n_words"])
            & (m["longest_repeat"] <= rules.max_repeat))


def repetition_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      rules: Rules = Rules()) -> DataFrame:
    """One row per input row: its id, the measured counts, ``base_failed`` and ``kept``.

    A NULL text counts as empty; empty texts have zero counts and are not
    kept.  Repeated rows and ids give a row each, other columns are ignored.
    """
    columns = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in ta.runs(batches, "text"):
            m = _measure(texts, rules)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(m[c], pa.int64()) for c in MEASURES),
                 pa.array(base_failed(m, rules)), pa.array(accepted(m, rules))],
                ["id", *MEASURES, "base_failed", "kept"])

    schema = (f"id {columns.schema['id'].dataType.simpleString()}, {', '.join(f'{c} bigint' for c in MEASURES)}, "
              "base_failed boolean, kept boolean")
    return map_arrow(columns, measure, schema).withColumnRenamed("id", id_col)


def drop_repetitive(docs: DataFrame, text_col: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The rows whose text passes the rules, with all their columns; the text column must be a string."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in ta.runs(batches, text_col):
            yield part.filter(pa.array(accepted(_measure(texts, rules), rules)))

    return map_arrow(docs, keep, docs.schema)


def repetition_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality rules over all documents: base counts, repeat coverage and the verdict of each."""
    return repetition_report(load(spark, source_dir, "documents"))
