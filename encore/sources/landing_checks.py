"""Checking landed CSV files before they are processed, and setting aside those that fail.

A file is accepted if its header has all required columns of its folder, so one
bad delivery doesn't stop everybody's run.  Ragged records and values that can't
be read are counted as a warning, but don't reject a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources import landing


def _unreadable() -> F.Column:
    """Non-empty fields of a record that turn into NULL when typed."""
    lost = lambda c: F.when(landing.field(c.name).isNotNull() & landing.typed(landing.field(c.name), c.kind).isNull(), 1)
    total = lambda specs: sum((F.coalesce(lost(c), F.lit(0)) for c in specs if c.kind != "string"), F.lit(0))
    per_folder = F.lit(0)
    for folder, specs in landing.FOLDER_COLUMNS.items():
        per_folder = F.when(F.col("folder") == folder, total(specs)).otherwise(per_folder)
    return per_folder


def landing_validation(spark: SparkSession, objects: DataFrame, landed: landing.LandedFiles) -> DataFrame:
    """One row per CSV object: whether it is accepted, the columns it lacks, and how many records look wrong.

    ``objects`` (column ``path``) names all landed objects.  One that the reader
    doesn't find is empty and lacks every column.
    """
    csv = objects.where(F.col("path").endswith(".csv")).select(
        "path", landing.folder_of(F.col("path")).alias("folder"))
    counts = landing.records(spark, landed).groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("fields") != F.size("names")).alias("ragged_records"),
        F.sum(_unreadable()).alias("unreadable_values"))
    missing = landing.missing_columns(F.col("folder"), F.coalesce(F.col("names"), F.array().cast("array<string>")))
    number = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    return (csv.join(landed.files.select("path", "names"), "path", "left").join(counts, "path", "left")
            .withColumn("missing_columns", missing)
            .select("path", "folder", (F.size("missing_columns") == 0).alias("accepted"), "missing_columns",
                    number("records"), number("ragged_records"), number("unreadable_values")))


def set_aside(spark: SparkSession, report: DataFrame, root: str, target: str) -> DataFrame:
    """Keep the rejected files of a validation report: their unchanged bytes with the reason, as a table at ``target``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.csv").load(root).select(landing.object_key(F.col("path"), root).alias("path"), "content")
    rejected = report.where("not accepted").select("path", "folder", F.concat(
        F.lit("missing columns: "), F.array_join("missing_columns", ", ")).alias("reason"))
    (rejected.join(files, "path", "left").withColumn("content", F.coalesce("content", F.lit(b"")))
     .write.mode("overwrite").parquet(target))
    return spark.read.parquet(target)
