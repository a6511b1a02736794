"""Removing byte strings that a corpus has had before, by matching hashes at the places of a difference cover.

No order of suffixes is built, since only equality matters.  Only suffixes at
sampled places are looked at: those whose position, modulo a period, lies in a
difference cover.  For any two places in texts the
cover has a common offset at which both are sampled, so two equal strings of
``length`` bytes always hold two sampled suffixes that agree over their first
``length`` - period + 1 bytes.  These prefixes are named by hashes and dealt
out by name; sorting the names puts equal ones side by side, and unique names,
nearly all, are settled there and then.  Suffixes close before a name that is
left are compared by hashes of their own first ``length`` bytes, and every string but
the first of its equals is removed.  Neighbouring suffixes are merged in blocks
that begin where the text itself says so; only the first of several equal
blocks is looked at string by string, and its strings are sorted by name in the
same way before the order of equal ones is settled.

Whole copies of earlier documents are removed without looking at their
suffixes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import text_arrays as ta
from encore.llm.arrow_jobs import map_arrow
from encore.session import run_folder
from encore.tables import load

# Every difference modulo the period occurs between two members of the cover.
PERIOD = 57
COVER = (1, 6, 7, 9, 19, 38, 42, 49)
BUCKET_BYTES = 8 << 20
# One string in so many begins a block, wherever it occurs.
BLOCK = np.uint64(32)
# The ids of copies go to every task up to this many; beyond it both sides are shuffled.
BROADCAST_ROWS = 200_000
# Lets Spark delete a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SAMPLED = np.zeros(PERIOD, bool)
_SAMPLED[list(COVER)] = True


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _blobs(column: pa.Array, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(value, kind) for value in column.to_pylist()]


def _bucket_count(names: int) -> int:
    """Buckets for so many names of four bytes with as many bytes for their place."""
    return 1 << max(4, (8 * names // BUCKET_BYTES).bit_length())


def _sampled(part: pa.RecordBatch, run: ta.Texts) -> np.ndarray:
    """Places in the difference cover, counted from the start of each text."""
    place = np.arange(len(run.data)) - np.repeat(run.offsets[:-1], run.sizes)
    return _SAMPLED[place % PERIOD]


def _planes(values: np.ndarray) -> bytes:
    """Ascending numbers of four bytes, all first bytes before all second ones, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def repeated_names(texts: DataFrame, width: int, buckets: int,
                   chosen: Callable[[pa.RecordBatch, ta.Texts], np.ndarray]) -> DataFrame:
    """Chosen suffixes whose first ``width`` bytes occur again, by run of texts: columns run, ids, offsets and places.

    A run has one row with its texts' ids and offsets, and others with places
    in the run's bytes.  Names that a run holds several times are settled in
    it, and only one of each goes on to meet those of other runs.
    """
    kind = texts.schema["id"].dataType.simpleString()

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        for part, run in ta.runs(batches, "text"):
            ids = pa.array([part.column("id").to_pylist()], pa.list_(part.column("id").type))
            at = np.flatnonzero(chosen(part, run))
            at = at[at + width <= run.offsets[np.searchsorted(run.offsets, at, "right")]]
            names = ta.SpanHash(run.data)(at, at + width)
            order = np.argsort(names)
            equal = np.diff(names[order]) == 0
            within = np.sort(at[order[np.append(equal, False) | np.insert(equal, 0, False)]]) if len(at) else at
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([-1 - number % 997]), ids, pa.array([run.offsets.tobytes()], pa.binary()),
                 pa.array([b""], pa.binary()), pa.array([within.astype(np.uint32).tobytes()], pa.binary())], fields)
            single = np.sort(order[np.insert(~equal, 0, True)]) if len(at) else order
            names, at = names[single], at[single].astype(np.uint32)
            bucket = (names >> np.uint64(32)).astype(np.int64) & (buckets - 1)
            order = np.argsort(bucket, kind="stable")
            filled, first = np.unique(bucket[order], return_index=True)
            cuts = np.append(first, len(order))
            names, at = names[order].astype(np.uint32), at[order]
            pick = lambda values, pack: pa.array([pack(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
            n = len(filled)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, number)), pa.array(filled), pa.nulls(n, ids.type), pa.nulls(n, pa.binary()),
                 pick(names, np.ndarray.tobytes), pick(at, _planes)], fields)
            number += 1

    def adjacent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, names, places, now = [], [], [], None

        def repeated() -> Iterator[pa.RecordBatch]:
            name = np.concatenate(names)
            order = np.argsort(name)
            equal = np.diff(name[order]) == 0
            again = np.zeros(len(name), bool)
            again[order[np.append(equal, False) | np.insert(equal, 0, False)]] = True
            ends = np.cumsum([len(n) for n in names])
            kept = [(r, p[again[e - len(p):e]].tobytes()) for r, p, e in zip(runs, places, ends)]
            kept = [k for k in kept if k[1]]
            if kept:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k[0] for k in kept], pa.int64()), pa.nulls(len(kept), ids_type),
                     pa.nulls(len(kept), pa.binary()), pa.array([k[1] for k in kept], pa.binary())], out)

        for batch in batches:
            ids_type = batch.column("ids").type
            listed = np.flatnonzero(batch.column("bucket").to_numpy() < 0)
            if len(listed):
                yield batch.take(pa.array(listed)).select(["run", "ids", "offsets", "places"])
            for i, bucket in enumerate(batch.column("bucket").to_pylist()):
                if bucket < 0:
                    continue
                if bucket != now:
                    if names:
                        yield from repeated()
                    runs, names, places, now = [], [], [], bucket
                runs.append(batch.column("run")[i].as_py())
                names.append(np.frombuffer(batch.column("names")[i].as_py(), np.uint32))
                places.append(_from_planes(batch.column("places")[i].as_py()))
        if names:
            yield from repeated()

    fields, out = ["run", "bucket", "ids", "offsets", "names", "places"], ["run", "ids", "offsets", "places"]
    sampled = map_arrow(texts, sample, f"run bigint, bucket bigint, ids array<{kind}>, offsets binary, "
                                       "names binary, places binary")
    return map_arrow(sampled.repartition("bucket").sortWithinPartitions("bucket"), adjacent,
                     f"run bigint, ids array<{kind}>, offsets binary, places binary")


def _by_text(found: DataFrame) -> DataFrame:
    """Turn places by run into places by text: columns id and places (binary, within the text)."""
    kind = found.schema["ids"].dataType.elementType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                places = np.unique(np.concatenate(_blobs(batch.column("all_places")[i].values, np.uint32))).astype(np.int64)
                offsets = np.frombuffer(batch.column("offsets")[i].as_py(), np.int64)
                cuts = np.searchsorted(places, offsets)
                texts = np.flatnonzero(np.diff(cuts))
                rows = [(places[cuts[t]:cuts[t + 1]] - offsets[t]).astype(np.uint32).tobytes() for t in texts]
                yield pa.RecordBatch.from_arrays([batch.column("ids")[i].values.take(pa.array(texts)),
                                                  pa.array(rows, pa.binary())], ["id", "places"])

    runs = found.groupBy("run").agg(F.first("ids", True).alias("ids"), F.first("offsets", True).alias("offsets"),
                                    F.collect_list(F.when(F.octet_length("places") > 0, F.col("places")))
                                    .alias("all_places")).where(F.size("all_places") > 0)
    return map_arrow(runs.select("ids", "offsets", "all_places"), split, f"id {kind}, places binary")


def _blocks(texts: DataFrame, length: int) -> DataFrame:
    """Blocks of strings that may cover one of a text's places: columns block (hash), id, start and n (strings)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, run in ta.runs(batches, "text"):
            near = np.zeros(len(run.data) + 1, np.int64)
            for begin, end, places in zip(run.offsets[:-1], run.offsets[1:], _blobs(part.column("places"), np.uint32)):
                last = max(end - length + 1, begin)
                np.add.at(near, np.clip(begin + places.astype(np.int64) - PERIOD + 1, begin, last), 1)
                np.add.at(near, np.minimum(begin + places.astype(np.int64) + 1, last), -1)
            at = np.flatnonzero(np.cumsum(near[:-1]) > 0)
            span_hash = ta.SpanHash(run.data)
            fresh = span_hash(at, at + length) % BLOCK == 0
            fresh |= np.append(True, np.diff(at) != 1)[:len(at)] | np.isin(at, run.offsets)
            first = np.flatnonzero(fresh)
            size = np.diff(np.append(first, len(at)))
            at = at[first]
            row = np.searchsorted(run.offsets, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(span_hash(at, at + size + length - 1).view(np.int64)), part.column("id").take(pa.array(row)),
                 pa.array((at - run.offsets[row]).astype(np.int32)), pa.array(size.astype(np.int32))],
                ["block", "id", "start", "n"])

    return map_arrow(texts, cut, f"block bigint, id {texts.schema['id'].dataType.simpleString()}, start int, n int")


def _marked(run: ta.Texts, ranges: pa.Array, beyond: int) -> np.ndarray:
    """Bytes in any of the ranges (start, n) of each text, each lengthened by ``beyond``."""
    marks = np.zeros(len(run.data) + 1, np.int64)
    counts = np.diff(ranges.offsets.to_numpy())
    flat = ranges.flatten()
    at = np.repeat(run.offsets[:-1], counts) + flat.field("start").to_numpy()
    np.add.at(marks, at, 1)
    np.add.at(marks, at + flat.field("n").to_numpy() + beyond, -1)
    return np.cumsum(marks[:-1]) > 0


def _strings(texts: DataFrame, length: int) -> DataFrame:
    """Hash of the string of ``length`` bytes at each of a text's ``places``: columns name, id and start."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, run in ta.runs(batches, "text"):
            places = _blobs(part.column("places"), np.uint32)
            row = np.repeat(np.arange(run.count), [len(p) for p in places])
            start = np.concatenate(places).astype(np.int64)
            at = run.offsets[row] + start
            yield pa.RecordBatch.from_arrays(
                [pa.array(ta.SpanHash(run.data)(at, at + length).view(np.int64)),
                 part.column("id").take(pa.array(row)), pa.array(start.astype(np.int32))], ["name", "id", "start"])

    return map_arrow(texts, hashes, f"name bigint, id {texts.schema['id'].dataType.simpleString()}, start int")


def _later(rows: DataFrame, key: str) -> DataFrame:
    """Add ``later``: whether an equal key has a smaller id, or an earlier start in the same text.

    Extremes are combined before the shuffle; AQE splits the rows of a very
    common key in the join.
    """
    place = F.struct("id", "start")
    repeated = rows.groupBy(key).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    return rows.join(repeated.select(key, "first"), key, "left").withColumn(
        "later", F.coalesce(place > F.col("first"), F.lit(False))).drop("first")


def remove_repeated(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    Removed is every byte covered by a string of ``length`` bytes that also
    starts earlier: in a document with a smaller id, or before in the same
    one.  Strings are judged on the input and never cross documents.  NULL and
    empty texts keep nothing.  Rows that repeat an id and text count as one document; rows
    with a NULL id are kept whole; other columns are ignored.
    """
    if length <= PERIOD:
        raise ValueError(f"length must exceed {PERIOD}")
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "repeated-passages")

    def stored(df: DataFrame, name: str) -> DataFrame:
        before = spark.conf.get(SHUFFLE_CLEANUP, "false")
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(f"{folder}/{name}")
        finally:
            spark.conf.set(SHUFFLE_CLEANUP, before)
        return spark.read.parquet(f"{folder}/{name}")

    columns = docs.select(F.col(f"`{id_col}`").alias("id"),
                          F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    long = columns.where((F.octet_length("text") >= length) & F.col("id").isNotNull())
    keys = stored(long.select("id", F.octet_length("text").alias("size"), F.xxhash64("text").alias("a"),
                              F.md5("text").alias("b")), "keys")
    first = keys.groupBy("a", "b").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = stored(keys.join(first, ["a", "b"]).where("id > first").select("id").distinct(), "copies")
    total = keys.agg(F.sum("size")).first()[0] or 0

    texts = long.join(_small(copies), "id", "left_anti")
    found = stored(repeated_names(texts, length - PERIOD + 1, _bucket_count(total * len(COVER) // PERIOD), _sampled),
                   "names")
    places = stored(_by_text(found), "places")
    blocks = stored(_later(stored(_blocks(texts.join(places, "id"), length), "blocks"), "block"), "dealt-blocks")
    ranges = lambda rows: rows.groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))
    still_open = blocks.where("not later")
    open_ranges = stored(ranges(still_open), "open")
    open_count = still_open.agg(F.sum("n")).first()[0] or 0
    again = stored(repeated_names(texts.join(open_ranges, "id"), length, _bucket_count(open_count),
                                  lambda part, run: _marked(run, part.column("ranges"), 0)), "open-names")
    again = stored(_by_text(again), "open-places")
    strings = stored(_strings(texts.join(again, "id"), length), "strings")
    later = stored(_later(strings, "name").where("later").select("id", "start", F.lit(1).alias("n")), "later")
    gone = stored(ranges(later.unionByName(blocks.where("later").select("id", "start", "n"))).unionByName(
        copies.join(keys, "id").groupBy("id").agg(F.array(F.struct(
            F.lit(0).alias("start"), (F.max("size") - length + 1).cast("int").alias("n"))).alias("ranges"))), "gone")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, run in ta.runs(batches, "text"):
            gone = _marked(run, part.column("ranges"), length - 1)
            spans = run.owner(run.spans(gone)[0])
            kept, removed = ~gone, run.per_text(gone)
            left = np.concatenate(([0], np.cumsum(run.sizes - removed)))
            rest = run.data[kept].tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(run.sizes), pa.array(removed), pa.array(np.diff(spans)),
                 pa.array([rest[a:b] for a, b in zip(left[:-1], left[1:])], pa.binary())],
                [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    kind = columns.schema["id"].dataType.simpleString()
    return map_arrow(columns.join(gone, "id", "left").select("id", "text", "ranges"), cut,
                     f"`{id_col}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_passage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without strings of 100 bytes that occurred before: sizes and a digest of what is kept."""
    return remove_repeated(load(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
