"""Connected components of a graph whose edges are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import run_folder


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest node reachable from each: columns ``node`` and ``component``.

    ``edges`` has columns ``a`` and ``b`` in any order; nodes without edges are
    left out.  Each round links every node's larger neighbours to the smallest
    one it knows, then the same for its smaller ones, until all edges lead
    straight to the smallest node.  Rounds grow with the logarithm of the
    longest path.  Minima are combined before each shuffle, and each round is
    written to the shared folder, so a lost executor costs one round at most.
    """
    spark, folder = edges.sparkSession, run_folder(edges.sparkSession, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def star(links: DataFrame, both: bool) -> DataFrame:
        """Link neighbours to the least node near them: larger ones if ``both``, else the smaller ones."""
        ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        near = links.select(F.inline(ends)) if both else links
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        joined = near.join(least, "a")
        if both:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return joined.select(F.inline(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                                              F.struct("a", F.col("least").alias("b"))))).where("a > b")

    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
                   .distinct(), "links")
    for number in range(max_rounds):
        new = stored(star(star(links, True).distinct(), False).distinct(), f"round-{number}")
        state = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state(new) == state(links):
            break
        links = new
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    pairs = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return pairs.unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
