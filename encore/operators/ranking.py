"""Ranking with ties and ordered name lists.

``rank()`` keeps ties: tied rows share a rank and the next rank skips, with
no tie-breaker, so a "top 3" may hold more than three names.  Filtering on a literal ``k`` right after the window lets Spark plan a
``WindowGroupLimit`` that drops rows before the window sort.  Lists are
ordered by rank and then by code point, so they are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by(df: DataFrame, partition_cols: list[str], count_col: str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank`` = 1 + rows of the same partition with a strictly higher ``count_col``."""
    w = Window.partitionBy(*partition_cols).orderBy(F.col(count_col).desc())
    return df.withColumn(rank_col, F.rank().over(w))


def rank_filter(ranked: DataFrame, k: int, rank_col: str = "rank") -> DataFrame:
    """Keep rows with rank <= k (all tied rows of a kept rank stay)."""
    return ranked.where(F.col(rank_col) <= F.lit(k))


def collect_names(kept: DataFrame, group_cols: list[str], name_col: str, sep: str, out: str,
                  rank_col: str = "rank", also: tuple[Column, ...] = ()) -> DataFrame:
    """Join each group's non-NULL names, ordered by rank then code point, with ``sep``.

    A group whose names are all NULL gets the empty string.  ``also`` holds further aggregates of the same rows.
    """
    entry = F.when(F.col(name_col).isNotNull(), F.struct(F.col(rank_col).alias("r"), F.col(name_col).alias("n")))
    names = F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["n"])
    return kept.groupBy(*group_cols).agg(F.array_join(names, sep).alias(out), *also)


def top_k_names(counts: DataFrame, partition_cols: list[str], name_col: str, count_col: str, k: int,
                sep: str, out: str) -> DataFrame:
    """Rank names by ``count_col`` within ``partition_cols`` and list those with rank <= k."""
    kept = rank_filter(rank_by(counts, partition_cols, count_col), k)
    return collect_names(kept, partition_cols, name_col, sep, out)
