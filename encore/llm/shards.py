"""Dealing documents into shards of nearly equal size.

Groups of equal texts stay together.  They are ordered by a hash of the text
and the order is cut into contiguous shards: a binary search finds the
smallest capacity with which greedy filling needs no more shards than asked
for, and the cuts are then placed as evenly as that capacity allows.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.session import run_folder
from encore.tables import load

# Groups with the same leading hash bits move together, so that this many sizes at most reach the driver.
CELL_BITS = 18
ROWS_PER_BLOCK = 20_000


def smallest_capacity(ends: np.ndarray, shards: int) -> int:
    """Least capacity with which ordered groups fit into the shards; ``ends`` are running sizes from 0."""
    low = max(-(-int(ends[-1]) // shards), int(np.diff(ends).max(initial=0)))
    high = max(low, int(ends[-1]))
    while low < high:
        middle = (low + high) // 2
        at = 0
        for _ in range(shards):
            at = int(np.searchsorted(ends, ends[at] + middle, "right")) - 1
        low, high = (low, middle) if at == len(ends) - 1 else (middle + 1, high)
    return low


def contiguous_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """First group of each shard but the first; no shard exceeds the smallest capacity that is possible."""
    ends = np.concatenate(([0], np.cumsum(sizes)))
    capacity = smallest_capacity(ends, shards)
    # From the back: where the rest must start at the earliest to fit into the last j shards.
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity, "left")))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        share = ends[at] + (ends[-1] - ends[at]) / left
        near = int(np.searchsorted(ends, share))
        if near > at and share - ends[near - 1] < ends[min(near, len(sizes))] - share:
            near -= 1
        latest = int(np.searchsorted(ends, ends[at] + capacity, "right")) - 1
        at = min(max(near, earliest[left - 1], at), latest)
        cuts.append(at)
    return cuts


def shard_documents(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text",
                    overhead: int = 16) -> DataFrame:
    """One row per input row: its id, size (text bytes plus ``overhead``), ``text_crc32``, ``shard`` and ``slot``.

    Slots number the rows of a shard from 0 without gaps.  A NULL text counts
    as empty; repeated rows and ids get a slot each; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    folder = run_folder(spark, "shards")
    docs.select(F.col(f"`{id_col}`").alias("id"), (F.octet_length(text) + overhead).cast("bigint").alias("size"),
                F.crc32(text.cast("binary")).alias("text_crc32"),
                F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).alias("cell")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    cells = rows.groupBy("cell").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).toPandas()
    cells = cells.sort_values("cell")
    cuts = contiguous_cuts(cells["size"].to_numpy(np.int64), shards)
    numbers = cells["cell"].to_numpy(np.int64)
    bounds = [int(numbers[c]) if c < len(numbers) else 1 << CELL_BITS for c in cuts]
    shard = reduce(add, [(F.col("cell") >= b).cast("int") for b in bounds], F.lit(0))
    fullest = max(int(part.sum()) for part in np.split(cells["n"].to_numpy(np.int64), cuts))
    # Slots are counted within blocks of a shard, after an offset for the blocks before.
    blocks = fullest // ROWS_PER_BLOCK + 1
    placed = rows.withColumn("shard", shard).withColumn("block", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "block").orderBy("id", "text_crc32", "size")
    return placed.join(offsets, ["shard", "block"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard",
        (F.col("offset") + F.row_number().over(within) - 1).alias("slot"))


def sharding_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; equal texts share a shard."""
    return shard_documents(load(spark, source_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
