"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

A document is described by a few numbers, such as the shares of symbols, capitals
and repeated words, transformed so that a normal distribution fits them. Each
class of labelled documents, good and bad, gives a mean and a covariance matrix,
which is shrunk towards a diagonal one. The score of a document follows from the
difference of its log-densities under the two classes, each computed from the
Mahalanobis distance with a Cholesky factor that is kept with the model.

Learning takes sums over all labelled documents, so the driver receives the same
few numbers from a table of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm.common import read_documents, store_scratch

STATISTICS = (
    "words", "word_length", "symbols", "marks", "digits", "capitals", "lone_marks", "variety", "stutter", "repeated_lines", "line_length"
)
#: How far a class's covariance moves towards its own diagonal, and the least variance of a statistic within a class.
SHRINKAGE, LEAST_VARIANCE = 0.1, 1e-3
#: A share is taken as if this many more characters or words had been seen, so that short texts don't give extreme ones.
PRIOR = 20.0
GOOD = 0.3
_BLANK = np.isin(np.arange(256), [*range(9, 14), 32])
_KINDS = np.array(
    [
        np.isin(np.arange(256), list(b"#*$%&|<>{}[]\\^~_=+@/")),
        np.isin(np.arange(256), list(b"!?.,;:'\"-()")),
        np.isin(np.arange(256), list(b"0123456789")),
        np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        ~_BLANK & ((np.arange(256) & 0xC0) != 0x80),  # every character but blanks, by its first byte
    ],
    dtype=np.float64,
)


def statistics(text: str | None) -> np.ndarray:
    """The transformed statistics of a whole text, in the order of ``STATISTICS``; null counts as empty."""
    text = text or ""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    counts = np.bincount(np.frombuffer(text.encode(), dtype=np.uint8), minlength=256)
    symbols, marks, digits, capitals, chars = _KINDS @ counts
    share = lambda part, whole: np.sqrt(part / (whole + PRIOR))
    distinct = set(words)
    return np.array(
        [
            np.log1p(len(words)),
            np.log1p(chars / max(len(words), 1)),
            share(symbols, chars),
            share(marks, chars),
            share(digits, chars),
            share(capitals, chars),
            share(sum(1 for word in words if len(word) == 1 and not word.isalnum()), len(words)),
            np.log1p(len(distinct)) / np.log1p(max(len(words), 1)),
            share(sum(map(eq, words, words[1:])), len(words)),
            share(len(lines) - len(set(lines)), len(lines)),
            np.log1p(len(words) / max(len(lines), 1)),
        ]
    )


def document_statistics(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id`` and ``x``, the array of its statistics."""
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([statistics(x.as_py()) for x in batch["text"]]).reshape(-1)
            steps = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(steps, pa.array(found))], ["id", "x"])

    return rows.mapInArrow(measure, rows.select("id", F.array(F.lit(0.0)).alias("x")).schema)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


@dataclass
class QualityModel:
    """For each class, bad and good: the log of its share, its mean and the Cholesky factor of its covariance."""

    log_shares: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability that each row of statistics belongs to a good document."""
        logs = []
        for log_share, mean, factor in zip(self.log_shares, self.means, self.factors, strict=True):
            distances = np.square(np.linalg.solve(factor, (x - mean).T)).sum(axis=0)
            logs.append(log_share - np.log(np.diag(factor)).sum() - distances / 2)
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def train(labelled: DataFrame, *, label: str = "label") -> QualityModel:
    """Learn from all rows of ``labelled``: the statistics ``x`` and a label, 1 for good and 0 for bad.

    Rows with another label or none don't count. A class without rows is taken to
    look like the other one, so that only the shares decide; without any rows
    every score is a half.
    """
    size = len(STATISTICS) + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size, size))
        for batch in batches:
            good = batch["label"].to_numpy(zero_copy_only=False)
            rows = np.column_stack([np.ones(batch.num_rows), _matrix(batch)])
            for value in (0, 1):
                own = rows[good == value]
                sums[value] += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "total"])

    rows = labelled.select(F.col(label).cast("int").alias("label"), "x").where(F.col("label").isin(0, 1))
    sums = np.zeros((2, size, size))
    for cell, total in rows.mapInArrow(add_up, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect():
        sums.ravel()[cell] = total
    counts = sums[:, 0, 0].copy()
    sums[counts == 0] = sums.sum(axis=0)
    means, factors = [], []
    for own in sums:
        n = max(own[0, 0], 1.0)
        mean = own[0, 1:] / n
        covariance = own[1:, 1:] / n - np.outer(mean, mean)
        diagonal = np.diag(np.maximum(np.diag(covariance), 0) + LEAST_VARIANCE)
        means.append(mean)
        factors.append(np.linalg.cholesky((1 - SHRINKAGE) * covariance + SHRINKAGE * diagonal + LEAST_VARIANCE * np.eye(size - 1)))
    return QualityModel(np.log((counts + 1) / (counts.sum() + 2)), np.array(means), np.array(factors))


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher for better) of each row of :func:`document_statistics`."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(model.score(_matrix(batch)))], ["id", "score"])

    return measured.select("id", "x").mapInArrow(score, measured.select("id", F.lit(0.0).alias("score")).schema)


def held_out(key: Column) -> Column:
    """The fifth of the documents whose labels are never learned from, chosen by id."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(5)) == 0


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is a good one, learned from the labels of four fifths of the documents."""
    measured = store_scratch(document_statistics(read_documents(spark, tables_dir)), "document-statistics")
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = train(measured.join(labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")), "id"))
    scored = score_quality(measured, model)
    return scored.select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
