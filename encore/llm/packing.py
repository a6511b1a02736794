"""Packing tokenized documents into training sequences with little padding.

A document longer than a sequence is cut; its full pieces each fill a sequence
and its last piece is packed with others.  Packing is first-fit decreasing: the
longest piece goes first, each into the first sequence with room for it.  A
tournament tree over the room of all sequences finds that one in a few steps.

Documents are dealt at random into groups of bounded size that are packed
independently, so no task sees them all, and each group's padding is close to
that of the whole.  A task holds one group's tree; pieces stream past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import text_arrays as ta
from encore.llm.arrow_jobs import map_arrow
from encore.llm.byte_bpe import Codec, codec, read_ranks
from encore.tables import load

DOCUMENTS_PER_GROUP = 20_000
SPECIAL = {"<|endoftext|>": 50256}


class Bins:
    """Bins of equal capacity, opened as needed; a tournament tree holds the most room within each range of bins."""

    def __init__(self, capacity: int):
        self.capacity, self.leaves, self.room = capacity, 1, [capacity, capacity]

    def add(self, size: int) -> tuple[int, int]:
        """Put an item into the first bin with room for it; returns the bin and what it held before."""
        if self.room[1] < size:
            self._double()
        room, at = self.room, 1
        while at < self.leaves:
            at *= 2
            if room[at] < size:
                at += 1
        number, offset = at - self.leaves, self.capacity - room[at]
        room[at] -= size
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
        return number, offset

    def _double(self) -> None:
        bottom = self.room[self.leaves:] + [self.capacity] * self.leaves
        self.leaves *= 2
        levels = [bottom]
        while len(levels[-1]) > 1:
            last = levels[-1]
            levels.append([max(pair) for pair in zip(last[::2], last[1::2])])
        self.room = [0] + [room for level in reversed(levels) for room in level]


def token_ids(encoder: Codec, text: str, special: dict[str, int]) -> np.ndarray:
    """The ids of a text in which special strings stand for their one id."""
    if not special:
        return encoder.encode(text)
    (mark, mark_id), *others = special.items()
    ids = [token_ids(encoder, part, dict(others)) for part in text.split(mark)]
    between = np.array([mark_id], "<u4")
    return np.concatenate([x for part in ids for x in (between, part)][1:])


def cut_documents(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text",
                  capacity: int = 1024, end_id: int = 0, special: dict[str, int] = SPECIAL) -> DataFrame:
    """Tokenize documents and cut them into pieces of at most ``capacity`` ids.

    Returns the document's id, ``start`` (ids before the piece), ``length``,
    ``token_ids`` (little-endian unsigned 32-bit integers) and ``doc_tokens``.
    Each document ends with ``end_id``, which is all that NULL and empty texts
    have.  Repeated rows and ids give pieces each, other columns are ignored.
    """
    columns = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(rank_file)
        for part, _ in ta.runs(batches, "text"):
            row, start, length, pieces, total = [], [], [], [], []
            for i, text in enumerate(part.column("text")):
                ids = token_ids(encoder, text.as_py() or "", special)
                ids = np.append(ids, np.array([end_id], "<u4"))
                for at in range(0, len(ids), capacity):
                    piece = ids[at:at + capacity]
                    row.append(i), start.append(at), length.append(len(piece))
                    pieces.append(piece.tobytes()), total.append(len(ids))
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(row)), pa.array(start), pa.array(length),
                 pa.array(pieces, pa.binary()), pa.array(total)], names)

    names = ["id", "start", "length", "token_ids", "doc_tokens"]
    schema = (f"id {columns.schema['id'].dataType.simpleString()}, start bigint, length bigint, token_ids binary, "
              "doc_tokens bigint")
    return map_arrow(columns, cut, schema).withColumnRenamed("id", id_col)


def pack_pieces(pieces: DataFrame, groups: int, id_col: str = "doc_id", start_col: str = "start",
                length_col: str = "length", capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` ids; all other columns stay.

    Pieces are dealt into ``groups`` by a hash of their document's id; rows of
    one id share a group.  Sequence ids are unique but not gapless.  Offsets
    have no gaps.  Columns already named like the new ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    group = F.pmod(F.xxhash64(F.lit("packing"), F.col(f"`{id_col}`")), F.lit(groups))
    dealt = (pieces.select(group.alias("group"), F.col(f"`{length_col}`").cast("bigint").alias("size"),
                           F.struct(*(F.col(f"`{c}`") for c in pieces.columns)).alias("row"))
             .repartition("group")
             .sortWithinPartitions("group", F.desc("size"), f"row.`{id_col}`", f"row.`{start_col}`"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, bins = None, None
        for batch in batches:
            sequence, offset = [], []
            for number, size in zip(batch.column("group").to_pylist(), batch.column("size").to_pylist()):
                if number != current:
                    current, bins = number, Bins(capacity)
                place, before = bins.add(size)
                sequence.append((number << 32) | place), offset.append(before)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sequence, pa.int64()),
                                              pa.array(offset, pa.int64())], ["row", "sequence_id", "offset"])

    schema = f"row {dealt.schema['row'].dataType.simpleString()}, sequence_id bigint, offset bigint"
    return map_arrow(dealt, pack, schema).select("row.*", "sequence_id", "offset")


def group_count(docs: DataFrame) -> int:
    """Groups of about ``DOCUMENTS_PER_GROUP`` documents."""
    return docs.count() // DOCUMENTS_PER_GROUP + 1


def packing_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: the place and the ids' checksum of each piece."""
    docs = load(spark, source_dir, "documents")
    pieces = cut_documents(docs, read_ranks(tokenizer_dir)).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(pieces, group_count(docs))
