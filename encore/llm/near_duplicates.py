"""Groups of near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles.  Each of several independent trees
branches them by minwise tokens chosen at random for every node: only
documents that share the token go down together, so similar ones stay close
while others part.  Nodes that have become small are compared exhaustively on
their signatures.  What looks alike anywhere is then confirmed on the full
sets, and confirmed links are joined into groups.

Equal sets count as one document throughout, so exact copies cost nothing.
Sets that no token can part are taken as alike.  A large group of look-alikes is
first dealt into blocks that share a leader, which joins most near copies.
What is still apart meets on rare shingles: two sets over the threshold always
share one among the rarest of each, so no link is lost, and no group is ever
compared pair by pair as a whole, or meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import text_arrays as ta
from encore.llm.arrow_jobs import map_arrow
from encore.llm.components import connected_components
from encore.session import run_folder
from encore.tables import load

COORDINATES = 64
TREES = 6
# Chance of a second chosen token, so that a pair at the threshold keeps one shared child on average.
SECOND_TOKEN = 0.2
NODE_LIMIT = 400
DEPTH = 4
# Dealings of a group that is too large for one block; what they join need not meet on rare shingles.
BLOCK_ROUNDS = 3
# Shingles are counted in this many buckets to order them by rarity; any order finds all links.
RARITY_BUCKETS = 1 << 20
# A pair's estimate may fall this far below the threshold, about 3.5 standard deviations.
MARGIN = 0.17

_FACTORS = ta.mix(np.arange(5001, 5001 + COORDINATES, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: ta.Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one text after the other, and how many each has."""
    data = ta.LOWER[texts.data]
    starts, ends = texts.spans(~ta.SPACE[data])
    hashes, rows, _ = ta.windows(ta.SpanHash(data)(starts, ends), texts.owner(starts), words)
    keys = np.sort(ta.with_row(hashes, rows))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]
    return keys & ta.HASH_MASK, np.bincount((keys >> ta.ROW_SHIFT).astype(np.int64), minlength=texts.count)


def set_features(columns: DataFrame, words: int) -> DataFrame:
    """Per row of (id, text): number of shingles, two hashes of the whole set, and its minwise signature."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in ta.runs(batches, "text"):
            shingles, sizes = shingle_sets(texts, words)
            filled = np.flatnonzero(sizes)
            begin = (np.cumsum(sizes) - sizes)[filled]
            whole = np.zeros((2, texts.count), np.uint64)
            signature = np.zeros((texts.count, COORDINATES), np.uint32)
            if len(filled):
                for k in range(2):
                    whole[k, filled] = np.add.reduceat(ta.mix(shingles + np.uint64(k + 1 << 60)), begin)
                scrambled = ta.mix(shingles)
                for k, factor in enumerate(_FACTORS):
                    signature[filled, k] = np.minimum.reduceat(scrambled * factor, begin) >> np.uint64(32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes), *(pa.array(w.view(np.int64)) for w in whole),
                 pa.array([s.tobytes() for s in signature], pa.binary())],
                ["id", "n_shingles", "set_a", "set_b", "signature"])

    schema = (f"id {columns.schema['id'].dataType.simpleString()}, n_shingles bigint, set_a bigint, set_b bigint, "
              "signature binary")
    return map_arrow(columns, measure, schema)


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, COORDINATES)


def branch(nodes: DataFrame) -> DataFrame:
    """Send every document of (node, id, n_shingles, signature) to the children that its chosen tokens name."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch.column("node").to_numpy().view(np.uint64)
            signature, row = _signatures(batch.column("signature")), np.arange(batch.num_rows)
            for turn in range(2):
                chosen = ta.mix(node + np.uint64(turn + 1))
                take = row if turn == 0 else row[(chosen >> np.uint64(40)) / 2**24 < SECOND_TOKEN]
                place = (chosen[take] % np.uint64(COORDINATES)).astype(np.int64)
                child = ta.mix(chosen[take] ^ ta.mix(signature[take, place] + np.uint64(1)))
                part = batch.take(pa.array(take))
                yield part.set_column(part.schema.get_field_index("node"), "node", pa.array(child.view(np.int64)))

    return map_arrow(nodes, choose, nodes.schema)


def _in_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Runs of equal keys of sorted batches, as one batch each; a lone row is left out."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)])) if len(keys) else [0]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            if rest and rest[0].column(key)[0].as_py() != keys[start]:
                yield from _joined(rest)
                rest = []
            if stop < len(keys) and not rest:
                if stop - start > 1:
                    yield batch.slice(start, stop - start)
            else:
                rest.append(batch.slice(start, stop - start))
    yield from _joined(rest)


def _joined(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if sum(p.num_rows for p in parts) > 1:
        yield pa.concat_batches(parts)


def _links(groups: DataFrame, key: str, compare: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """Compare the rows of each group and link every member of a component to its first: columns a and b."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in _in_groups(batches, key):
            first = compare(group)
            linked = np.flatnonzero(first != np.arange(len(first)))
            if len(linked):
                a.append(group.column("id").take(pa.array(linked)))
                b.append(group.column("id").take(pa.array(first[linked])))
            if len(a) == 1000:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(a), pa.concat_arrays(b)], ["a", "b"])
                a, b = [], []
        if a:
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(a), pa.concat_arrays(b)], ["a", "b"])

    kind = groups.schema["id"].dataType.simpleString()
    return map_arrow(groups.repartition(key).sortWithinPartitions(key), link, f"a {kind}, b {kind}")


def _alike(threshold: float) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Compare all pairs of a node by signature and set size."""

    def compare(group: pa.RecordBatch) -> np.ndarray:
        signature, size = _signatures(group.column("signature")), group.column("n_shingles").to_numpy()
        near = np.zeros((len(size), len(size)), np.uint8)
        for k in range(COORDINATES):
            near += signature[:, k, None] == signature[None, :, k]
        near = (near >= (threshold - MARGIN) * COORDINATES) & (size[:, None] >= threshold * size)
        near |= near.T
        np.fill_diagonal(near, True)
        first = np.arange(len(size))
        while True:
            lower = np.where(near, first, len(size)).min(axis=1)
            if (lower == first).all():
                return first
            first = lower

    return compare


def _confirmed(percent: int, words: int) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Compare full shingle sets; members that are linked already are not compared again."""

    def compare(group: pa.RecordBatch) -> np.ndarray:
        sets, sizes = zip(*(shingle_sets(texts, words) for _, texts in ta.runs(iter([group]), "text")))
        sizes, token = np.concatenate(sizes), np.unique(np.concatenate(sets), return_inverse=True)[1]
        ends = np.cumsum(sizes)
        first, seen = np.arange(len(sizes)), np.zeros(token.max(initial=0) + 1, bool)
        for i in range(len(sizes) - 1):
            later = slice(i + 1, None)
            if (first[later] == first[i]).all():
                continue
            own = token[ends[i] - sizes[i]:ends[i]]
            seen[own] = True
            total = np.append(0, np.cumsum(seen[token[ends[i]:]]))
            common = total[ends[later] - ends[i]] - total[ends[later] - sizes[later] - ends[i]]
            seen[own] = False
            alike = 100 * common >= percent * (sizes[i] + sizes[later] - common)
            joined = np.unique(np.append(first[later][alike], first[i]))
            first[np.isin(first, joined)] = joined[0]
        return first

    return compare


def _dealt(rows: DataFrame, key: str, sizes: DataFrame, deal: int) -> DataFrame:
    """Split the groups that ``sizes`` lists into blocks; all blocks of a group share its leader."""
    blocks = F.ceil(F.col("size") / NODE_LIMIT).cast("int")
    order = F.xxhash64("id", F.lit(deal))
    large = rows.join(sizes, key)
    leader = large.groupBy(key, "size").agg(F.min_by(F.struct(*rows.columns), order).alias("leader"))
    block = lambda number: F.xxhash64(key, number, F.lit(deal))
    members = large.withColumn(key, block(F.pmod(order, blocks).cast("int")))
    leaders = leader.select("leader.*", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("number"))
    return members.select(*rows.columns).unionByName(
        leaders.withColumn(key, block(F.col("number"))).select(*rows.columns)).distinct()


def _shingle_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many rows of a string column ``text`` hold each bucket's shingles."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_BUCKETS, np.int64)
        for _, run in ta.runs(batches, "text"):
            buckets = (shingle_sets(run, words)[0] % np.uint64(RARITY_BUCKETS)).astype(np.int64)
            total += np.bincount(buckets, minlength=RARITY_BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = map_arrow(texts, count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(RARITY_BUCKETS, np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def _rare_shingles(members: DataFrame, percent: int, words: int) -> DataFrame:
    """The rarest shingles of each row of (cluster, id, component, main, text), as many as a link may need.

    ``left`` counts the set's shingles from this one on, in an order that all sets share.
    """
    counts = members.sparkSession.sparkContext.broadcast(_shingle_counts(members.select("text"), words))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, run in ta.runs(batches, "text"):
            shingles, sizes = shingle_sets(run, words)
            row = np.repeat(np.arange(run.count), sizes)
            common = counts.value[(shingles % np.uint64(RARITY_BUCKETS)).astype(np.int64)]
            # Rows stay in place, so the sorted shingles of each fill the same range.
            shingles = shingles[np.lexsort((shingles, common, row))]
            left = np.cumsum(sizes)[row] - np.arange(len(row))
            keep = 100 * left >= percent * sizes[row]
            rows = part.select(["cluster", "id", "component", "main"]).take(pa.array(row[keep]))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(shingles[keep].view(np.int64)), pa.array(sizes[row[keep]]),
                 pa.array(left[keep])], [*rows.schema.names, "shingle", "size", "left"])

    kind = members.schema["id"].dataType.simpleString()
    return map_arrow(members, choose, f"cluster bigint, id {kind}, component {kind}, main boolean, shingle bigint, "
                                      "size bigint, left bigint")


def _far_links(members: DataFrame, links: DataFrame, columns: DataFrame, percent: int, words: int,
               folder: str) -> DataFrame | None:
    """All links between members (cluster, id) of a cluster that the given links leave in separate components."""
    spark = members.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    joined = connected_components(links).withColumnRenamed("node", "id")
    members = stored(members.join(joined, "id", "left").select(
        "cluster", "id", F.coalesce("component", "id").alias("component")), "members")
    # Most of a cluster may be one component; its members need not meet each other.
    parts = members.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("cluster").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("parts"))
    apart = members.join(parts.where("parts > 1"), "cluster").select(
        "cluster", "id", "component", (F.col("component") == F.col("largest")).alias("main"))
    if apart.isEmpty():
        return None
    rare = stored(_rare_shingles(apart.join(columns, "id"), percent, words), "rare")

    # The rarest shingle that a linked pair shares has all of their common shingles from there on, in both sets.
    # The smaller set needs fewer of its own, as the other is no smaller.
    shorter = rare.where((100 + percent) * F.col("left") >= 2 * percent * F.col("size")).alias("x")
    longer = rare.alias("y")
    enough = lambda side: (100 + percent) * F.col(f"{side}.left") >= percent * (F.col("x.size") + F.col("y.size"))
    meet = ((F.col("x.cluster") == F.col("y.cluster")) & (F.col("x.shingle") == F.col("y.shingle"))
            & (F.col("x.component") != F.col("y.component")) & (F.col("x.size") <= F.col("y.size"))
            & enough("x") & enough("y"))
    pairs = stored(reduce(DataFrame.unionByName, [
        a.join(b, meet).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        for a, b in ((shorter.where("not main"), longer), (shorter.where("main"), longer.where("not main")))
    ]).distinct(), "pairs")
    blocks = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / NODE_LIMIT).alias("blocks"))
    block = pairs.join(blocks, "a").select(
        "a", "b", F.xxhash64("a", F.pmod(F.xxhash64("b"), F.col("blocks"))).alias("cluster"))
    group = block.select(F.col("a").alias("id"), "cluster").distinct().unionByName(
        block.select(F.col("b").alias("id"), "cluster"))
    return _links(group.join(columns, "id"), "cluster", _confirmed(percent, words))


def _whole(nodes: DataFrame) -> DataFrame:
    """Links from all members of each node to its smallest one."""
    least = nodes.groupBy("node").agg(F.min("id").alias("b"))
    return nodes.join(least, "node").select(F.col("id").alias("a"), "b").where("a != b")


def _similar_groups(sets: DataFrame, threshold: float, folder: str) -> DataFrame:
    """Links between sets that look alike in some small node of some tree, or that stay together in a large one."""
    spark = sets.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    roots = sets.select(F.explode(F.sequence(F.lit(1), F.lit(TREES)).cast("array<bigint>")).alias("node"),
                        "id", "n_shingles", "signature")
    level, small, whole = stored(branch(roots), "level-0"), [], []
    for depth in range(1, DEPTH + 1):
        large = stored(level.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > NODE_LIMIT),
                       f"large-{depth}")
        if large.isEmpty():
            small.append(level)
            break
        small.append(level.join(large, "node", "left_anti"))
        if depth == DEPTH:
            whole.append(_whole(level.join(large, "node", "left_semi").select("node", "id")))
        else:
            level = stored(branch(level.join(large, "node", "left_semi")), f"level-{depth}")
    return reduce(DataFrame.unionByName, whole, _links(reduce(DataFrame.unionByName, small), "node", _alike(threshold)))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``words``-word shingles (letters A-Z
    in lower case) share at least ``percent`` of their union.  The component id
    is the smallest id that links reach, and the row with that id is kept.  A
    text of fewer words is one shingle; NULL, empty and blank texts have none,
    are linked with nothing and kept.  Repeated rows get a row each and share
    their component; other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near-duplicates")
    columns = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    set_features(columns, words).write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    features.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    similar = connected_components(_similar_groups(sets, percent / 100, folder)).select(
        F.col("node").alias("id"), F.xxhash64("component").alias("cluster"))
    similar.write.parquet(f"{folder}/similar")
    similar = spark.read.parquet(f"{folder}/similar")
    large = similar.groupBy("cluster").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > NODE_LIMIT)
    blocks = [similar.join(large, "cluster", "left_anti"),
              *(_dealt(similar, "cluster", large, deal) for deal in range(BLOCK_ROUNDS))]
    texts = reduce(DataFrame.unionByName, blocks).join(columns, "id")
    _links(texts, "cluster", _confirmed(percent, words)).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    if not large.isEmpty():
        far = _far_links(similar.join(large, "cluster", "left_semi"), links, columns, percent, words, folder)
        links = links if far is None else links.unionByName(far)
    components = connected_components(links)

    groups = sets.select("set_a", "set_b", F.col("id").alias("first")).join(
        components.withColumnRenamed("node", "first"), "first", "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return features.join(groups, ["set_a", "set_b"], "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"))


def near_duplicate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents of which at least 85 % of all three-word shingles are shared."""
    return near_duplicates(load(spark, source_dir, "documents"), words=3, percent=85)
