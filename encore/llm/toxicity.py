"""Toxicity scores from two language models, one of toxic and one of ordinary texts.

Both are Kneser-Ney models of words: a word's probability in a class comes from
the number of that class's texts that use it, less a discount, and the mass
taken off is given back by how many texts of the whole corpus use the word.
Each class's discount is set so that both give the same share to this common
backoff.  A word whose counts in the classes could differ by chance, as those
of every rare expression could, backs off altogether: it says nothing about a
text, and one typical of a class says much.  A text's log-likelihood
difference, normalised by its length, is turned into a probability by a
logistic curve.

Words are counted in a fixed number of hash buckets, so the models have the
same size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import text_arrays as ta
from encore.llm.arrow_jobs import map_arrow
from encore.session import run_folder
from encore.tables import load

BUCKETS = 1 << 20
DISCOUNT = 1
# Standard deviations by which a word's counts must differ between the classes; the best on held-back labels is used.
EVIDENCE = (4, 6, 8, 12, 20)
FOLDS = 5
CALIBRATION_ROWS = 20_000
# Labels, two numbers each, go to every task up to this many; beyond it texts and labels are shuffled.
BROADCAST_ROWS = 1_000_000

WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _words(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of each word; words are runs of letters and digits in lower case."""
    data = ta.LOWER[texts.data]
    starts, ends = texts.spans(WORD[data])
    buckets = (ta.SpanHash(data)(starts, ends) % np.uint64(BUCKETS)).astype(np.int64)
    return buckets, np.repeat(np.arange(texts.count), np.diff(texts.owner(starts)))


def texts_per_word(texts: DataFrame) -> np.ndarray:
    """How many rows of a string column ``text`` use each bucket's words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for _, run in ta.runs(batches, "text"):
            buckets, rows = _words(run)
            total += np.bincount(np.unique(rows * BUCKETS + buckets) % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    # One row a bucket at most comes back.
    rows = map_arrow(texts, count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def _even_discount(counts: np.ndarray, share: float) -> float:
    """The discount that leaves the given share of a class's counts to the backoff."""
    low, high = 0.0, max(1.0, counts.max())
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if np.minimum(counts, middle).sum() < share * counts.sum() else (low, middle)
    return high


def log_ratios(toxic: np.ndarray, ordinary: np.ndarray, corpus: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per bucket, the log probability among toxic texts less that among ordinary ones, and the evidence for it.

    The evidence is how many standard deviations the toxic count lies from
    what the bucket's count in both classes leads one to expect.
    """
    if not toxic.any() or not ordinary.any():
        return np.zeros(len(corpus)), np.zeros(len(corpus))
    shared = (corpus + 0.5) / (corpus + 0.5).sum()
    backoff = np.minimum(toxic, DISCOUNT).sum() / toxic.sum()
    logs = []
    for counts, discount in ((toxic, DISCOUNT), (ordinary, _even_discount(ordinary, backoff))):
        rest = np.minimum(counts, discount).sum()
        logs.append(np.log((np.maximum(counts - discount, 0) + rest * shared) / counts.sum()))
    share = toxic.sum() / (toxic.sum() + ordinary.sum())
    expected = (toxic + ordinary) * share
    return logs[0] - logs[1], np.abs(toxic - expected) / np.sqrt(expected * (1 - share) + 0.25)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights of a logistic regression, the constant last, and the mean loss on the given rows."""
    x = np.column_stack((x, np.ones(len(x))))
    scale = np.maximum(np.abs(x).max(axis=0, initial=0), 1e-9)
    x, w = x / scale, np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        # The constant is not held back, so that few labels still give the right share of toxic texts.
        hold = np.append(np.full(len(w) - 1, ridge / 100), 1e-6)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(hold), x.T @ (y - p) - hold * w)
        w += np.clip(step, -5, 5)
    p = np.clip(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))), 1e-6, 1 - 1e-6)
    return w / scale, float(-np.mean(np.log(np.where(y == 1, p, 1 - p)))) if len(y) else 0.0


def fold(identifier: Column) -> Column:
    """A document's part of the labels, from 0 to 4; part 0 is never learned from."""
    return F.crc32(identifier.cast("string").cast("binary")) % FOLDS


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic") -> DataFrame:
    """One row per input row: its id, ``held_out``, ``score`` from 0 to 1 and ``predicted`` (1 from 0.5 on).

    The labels' rows of parts 1 to 3 train the models.  Those of part 4, up to
    ``CALIBRATION_ROWS`` of them, choose the evidence asked for and fit the curve.  Ids
    only place a row in its part.  NULL and empty texts get the score of a text
    that says nothing.  Without labels of both classes all scores are the
    share of toxic labels, or 0.  Repeated rows get a row each; labels that are NULL or
    belong to no row are ignored, and so are other columns.
    """
    spark = docs.sparkSession
    columns = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("toxic")).where(
        F.col("toxic").isin(0, 1))
    folder = run_folder(spark, "toxicity")
    learned = fold(F.col("id")).between(1, FOLDS - 2)
    training = known.where(learned)
    if training.count() <= BROADCAST_ROWS:
        training = F.broadcast(training)
    columns.where(learned).join(training, "id").select("text", "toxic").write.parquet(f"{folder}/learned")
    classes = spark.read.parquet(f"{folder}/learned")
    toxic, ordinary = (texts_per_word(classes.where(F.col("toxic") == c).select("text")) for c in (1, 0))
    corpus = texts_per_word(columns.select("text"))
    ratio, evidence = log_ratios(toxic, ordinary, corpus)
    ratios = spark.sparkContext.broadcast([np.where(evidence >= e, ratio, 0).astype(np.float32) for e in EVIDENCE])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, run in ta.runs(batches, "text"):
            buckets, rows = _words(run)
            length = np.maximum(np.bincount(rows, minlength=run.count), 1)
            sums = [np.bincount(rows, r[buckets], run.count) for r in ratios.value]
            values = [pa.array(s / n) for s in sums for n in (length, np.sqrt(length))]
            yield pa.RecordBatch.from_arrays([part.column("id"), *values], ["id", *names])

    names = [f"{kind}_{e}" for e in EVIDENCE for kind in ("mean", "scaled")]
    schema = f"id {columns.schema['id'].dataType.simpleString()}, {', '.join(f'{n} double' for n in names)}"
    map_arrow(columns, measure, schema).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")

    last = fold(F.col("id")) == FOLDS - 1
    sample = (measured.where(last).join(known.where(last), "id").orderBy(F.xxhash64("id"), *names)
              .limit(CALIBRATION_ROWS).toArrow())
    y = sample["toxic"].to_numpy().astype(float)
    fits = []
    for e in EVIDENCE:
        x = np.column_stack([sample[f"{kind}_{e}"].to_numpy() for kind in ("mean", "scaled")])
        weights, loss = fit_logistic(x, y)
        fits.append((loss, e, weights))
    _, e, weights = min(fits, key=lambda f: f[0])
    if not 0 < y.sum() < len(y):
        weights = np.array([0.0, 0.0, -30.0 if not y.sum() else 30.0])
    line = F.col(f"mean_{e}") * float(weights[0]) + F.col(f"scaled_{e}") * float(weights[1]) + float(weights[2])
    score = 1 / (1 + F.exp(-line))
    return measured.select(F.col("id").alias(id_col), (fold(F.col("id")) == 0).alias("held_out"),
                           score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones."""
    return toxicity_scores(load(spark, source_dir, "documents"), load(spark, source_dir, "labels"))
