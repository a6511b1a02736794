"""Cleaning and encoding a corpus of documents, stage by stage.

Each stage takes the documents that the one before kept, and its result is
stored in the shared folder before the next stage starts.  The last stage
returns token ids instead of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import byte_bpe, decontamination, near_duplicates, repetition, secret_scan
from encore.session import run_folder
from encore.tables import load, table_path


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop short texts and texts that repeat themselves."""
    return repetition.drop_repetitive(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def benchmark_removal(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = decontamination.find_contamination(docs, load(spark, source_dir, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def secret_removal(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask credentials in the texts; ``n_chars`` follows the new text."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encoding(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace the text by its token ids, with their number."""
    return byte_bpe.encode_texts(docs, byte_bpe.read_ranks()).withColumn(
        "n_tokens", (F.length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_removal),
    ("secret removal", secret_removal),
    ("byte-level BPE encoding", encoding),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
