"""What has landed: the per-folder readiness check over an object listing.

The check counts from a DataFrame of (path, size_bytes), one row per object.
The exact source is an object inventory table (one row per object, as object
stores deliver them), which also scales better than listing millions of
keys from the driver.  :func:`list_objects` builds a listing with Spark's
file reader instead; that reader skips names starting with ``_`` or ``.``
and zero-byte files, which does not change whether a folder holds CSV data
but does lower the object counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import tables
from encore.sources.landing import FOLDERS, folder_of, object_key


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """(path, size_bytes) of the non-empty, non-hidden files under ``root``, keys relative to it.

    Only file metadata is read (the content column is never selected).
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(object_key(F.col("path"), root).alias("path"), F.col("length").alias("size_bytes"))


def inventory(spark: SparkSession, source_dir: str, name: str = "landing_files") -> DataFrame:
    """The object inventory table: every object under the landing prefix with its size."""
    return tables.load(spark, source_dir, name).select("path", "size_bytes")


def file_manifest(objects: DataFrame, folders: tuple[str, ...] = FOLDERS) -> DataFrame:
    """Per input folder (always all of them): objects, CSV files, CSV bytes and whether CSV data landed.

    ``objects`` holds (path, size_bytes) with keys ``<area>/<source>/<folder>/...``.
    """
    spark = objects.sparkSession
    wanted = spark.createDataFrame([(f,) for f in folders], "folder string")
    is_csv = F.col("path").endswith(".csv")
    per_folder = (objects.withColumn("folder", folder_of(F.col("path")))
                  .groupBy("folder")
                  .agg(F.count(F.lit(1)).alias("objects"),
                       F.count(F.when(is_csv, F.lit(1))).alias("csv_files"),
                       F.sum(F.when(is_csv, F.col("size_bytes"))).alias("csv_bytes"),
                       F.max(is_csv & (F.col("size_bytes") > 0)).alias("result")))
    joined = wanted.join(per_folder, "folder", "left")
    objects_n = F.coalesce(F.col("objects"), F.lit(0)).cast("bigint")
    csv_n = F.coalesce(F.col("csv_files"), F.lit(0)).cast("bigint")
    csv_b = F.coalesce(F.col("csv_bytes"), F.lit(0)).cast("bigint")
    result = F.coalesce(F.col("result"), F.lit(False))
    message = F.when(result, F.concat(F.lit("found "), csv_n.cast("string"), F.lit(" CSV files ("),
                                      csv_b.cast("string"), F.lit(" bytes) among "), objects_n.cast("string"),
                                      F.lit(" objects")))
    message = message.otherwise(F.concat(F.lit("no CSV data among "), objects_n.cast("string"),
                                         F.lit(" objects")))
    return joined.select("folder", objects_n.alias("objects"), csv_n.alias("csv_files"),
                         csv_b.alias("csv_bytes"), result.alias("result"), message.alias("message"))


def file_manifest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readiness of the streams, users and songs folders, from the object inventory."""
    return file_manifest(inventory(spark, source_dir))


FILE_MANIFEST_SQL = """
WITH wanted(folder) AS (VALUES ('streams'), ('users'), ('songs')),
o AS (SELECT split_part(path, '/', 3) AS folder, path, size_bytes FROM landing_files),
c AS (
  SELECT w.folder, CAST(count(o.path) AS BIGINT) AS objects,
         CAST(count(o.path) FILTER (WHERE o.path LIKE '%.csv') AS BIGINT) AS csv_files,
         CAST(coalesce(sum(o.size_bytes) FILTER (WHERE o.path LIKE '%.csv'), 0) AS BIGINT) AS csv_bytes,
         coalesce(bool_or(o.path LIKE '%.csv' AND o.size_bytes > 0), false) AS result
  FROM wanted w LEFT JOIN o USING (folder) GROUP BY w.folder
)
SELECT folder, objects, csv_files, csv_bytes, result,
       CASE WHEN result THEN 'found ' || csv_files || ' CSV files (' || csv_bytes || ' bytes) among '
                             || objects || ' objects'
            ELSE 'no CSV data among ' || objects || ' objects' END AS message
FROM c"""

LANDING_HEADER_GROUPS_SQL = """
SELECT folder, regexp_extract(content, '^([^\\r\\n]*)', 1) AS header, CAST(count(*) AS BIGINT) AS files,
       CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM landing_files WHERE path LIKE '%.csv' AND size_bytes > 0
GROUP BY folder, header"""
