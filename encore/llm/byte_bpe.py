"""Byte-level BPE encoding and decoding of texts of any length.

A long text is encoded as a tree: each half on its own, then neighbours are
joined by encoding a window round their border again.  The window grows until
both of its ends lie before white space that follows other text.  The split
pattern never puts such a place inside a piece and never looks back across it,
so the tokens outside the window are those of the whole text.  Decoding joins
the bytes of halves in the same way.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.arrow_jobs import map_arrow
from encore.tables import load

# Pieces of text that are encoded separately, as the vocabulary was trained.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 1 << 13
WINDOW = 1 << 6


class Codec:
    """Encoder and decoder of one rank file (lines of a base64 token and its rank)."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self._sizes[rank] = len(token)

    def _leaf(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(text), np.uint32)

    def encode(self, text: str, leaf: int = LEAF) -> np.ndarray:
        return self._tree(text, 0, len(text), leaf)

    def _tree(self, text: str, start: int, end: int, leaf: int) -> np.ndarray:
        if end - start <= leaf:
            return self._leaf(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end,
                          self._tree(text, start, middle, leaf), self._tree(text, middle, end, leaf))

    def _join(self, text: str, start: int, middle: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        size, low, high = WINDOW, None, None
        while low is None or high is None:
            if low is None:
                low = _break(text, max(start, middle - size), middle, last=True)
                low = start if low is None and middle - size <= start else low
            if high is None:
                high = _break(text, middle, min(end, middle + size), last=False)
                high = end if high is None and middle + size >= end else high
            size *= 2
        return np.concatenate((left[:len(left) - self._tokens_in(left[::-1], text[low:middle])],
                               self._leaf(text[low:high]),
                               right[self._tokens_in(right, text[middle:high]):]))

    def _tokens_in(self, ids: np.ndarray, part: str) -> int:
        """How many of the first ids spell the part; a token has a byte at least."""
        size = len(part.encode())
        if not size:
            return 0
        ends = np.cumsum(self._sizes[ids[:size]])
        count = int(np.searchsorted(ends, size)) + 1
        if ends[count - 1] != size:
            raise AssertionError("a token crosses a piece border")
        return count

    def decode(self, ids: np.ndarray, leaf: int = LEAF) -> bytes:
        if len(ids) <= leaf:
            return self._encoding.decode_bytes(ids.tolist())
        return self.decode(ids[:len(ids) // 2], leaf) + self.decode(ids[len(ids) // 2:], leaf)


def _break(text: str, start: int, end: int, last: bool) -> int | None:
    """The last or first place in text[start:end] where white space follows other text."""
    for i in range(end - 1, start, -1) if last else range(start + 1, end):
        if text[i] in " \n\t" and not text[i - 1].isspace():
            return i
    return None


@functools.lru_cache(maxsize=2)
def codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def read_ranks(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file's content; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, rank_file: bytes, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Replace a text column by its token ids: little-endian unsigned 32-bit integers in a binary column.

    NULL and empty texts have no ids, which is an empty value.  All other
    columns and rows stay; a column already named like the new one is replaced.
    """
    columns = docs if ids_col == text_col else docs.drop(ids_col)
    columns = columns.withColumn(text_col, F.col(f"`{text_col}`").cast("string")).withColumnRenamed(text_col, ids_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(rank_file)
        for batch in batches:
            at = batch.schema.get_field_index(ids_col)
            ids = [c.encode(t.as_py() or "").astype("<u4").tobytes() for t in batch.column(at)]
            yield batch.set_column(at, ids_col, pa.array(ids, pa.binary()))

    return map_arrow(columns, encode, _with_type(columns, ids_col, "binary"))


def decode_ids(docs: DataFrame, rank_file: bytes, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the UTF-8 bytes that a column of token ids spells; NULL ids spell nothing."""
    columns = docs.withColumn(bytes_col, F.col(f"`{ids_col}`"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(rank_file)
        for batch in batches:
            at = batch.schema.get_field_index(bytes_col)
            texts = [c.decode(np.frombuffer(x.as_py() or b"", "<u4")) for x in batch.column(at)]
            yield batch.set_column(at, bytes_col, pa.array(texts, pa.binary()))

    return map_arrow(columns, decode, _with_type(columns, bytes_col, "binary"))


def _with_type(df: DataFrame, name: str, kind: str) -> str:
    fields = ((f.name, kind if f.name == name else f.dataType.simpleString()) for f in df.schema.fields)
    return ", ".join(f"`{n}` {t}" for n, t in fields)


def byte_bpe_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents: token counts and digests of the ids and of the decoded bytes."""
    ranks = read_ranks(tokenizer_dir)
    ids = encode_texts(load(spark, source_dir, "documents").select("doc_id", "text"), ranks)
    return decode_ids(ids, ranks).select(
        "doc_id", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
