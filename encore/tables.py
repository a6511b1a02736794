"""Loading the Parquet tables the jobs read, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(source_dir, name))


def load_music(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three inputs of every KPI job: plays, listeners and tracks."""
    return (load(spark, source_dir, "play_events"), load(spark, source_dir, "listeners"),
            load(spark, source_dir, "tracks"))
