"""Text quality by a regularised quadratic discriminant over document statistics.

Good and bad texts each have a mean and a covariance of their statistics, shrunk towards the variances of
all texts. The score compares both densities at a text's Mahalanobis distances. Good texts are much
alike, so whatever is unlike them in any way scores low, bad in a way seen before or not.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.storage import stored
from stratus.sources.tables import read_table

SHRINKAGE = 0.1
CUT = 0.3
UPPER = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
WHITE = b" \t\n\v\f\r"
PROSE = b".,;:'\"-()?"
SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in PROSE)
SIZE = 11


def statistics(text: bytes) -> list[float]:
    """Logs of counts and shares: words, capitals, digits, marks of prose, other symbols, letters a word,
    words said twice running, words said before, lines said before, lines, and short words."""
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    count = lambda some: len(text) - len(text.translate(None, some))
    share = lambda part, whole: log((part + 0.5) / (whole + 1))
    n, letters = len(words), len(text) - count(WHITE)
    return [log(n + 1), share(count(UPPER), letters), share(count(DIGITS), letters), share(count(PROSE), n), share(count(SYMBOLS), n), log((letters + 1) / (n + 1)),
            share(sum(map(eq, words, words[1:])), n), share(n - len(set(words)), n), share(len(lines) - len(set(lines)), len(lines)), log(len(lines) + 1),
            share(sum(len(w) < 4 for w in words), n)]


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, stats)`` per row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(stats, pa.list_(pa.float64()))], ["id", "stats"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, stats array<double>")


def _matrix(stats: pa.Array) -> np.ndarray:
    return stats.flatten().to_numpy().reshape(-1, SIZE)


class Discriminant:
    """Per class (bad, good): mean, inverse Cholesky factor of the covariance, and log of share over volume."""

    def __init__(self, moments: np.ndarray, shrinkage: float = SHRINKAGE):
        """``moments`` holds for each class the sum of outer products of ``(1, *stats)``. A class without rows
        looks like the other, so that the shares alone decide."""
        total = moments.sum(axis=0)
        spread = np.diag(self._shape(total)[1]) + 1e-6 if total[0, 0] else np.ones(SIZE)
        self.classes = []
        for own in moments:
            mean, covariance = self._shape(own if own[0, 0] else total)
            factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * np.diag(spread))
            self.classes.append((mean, np.linalg.inv(factor), log((own[0, 0] + 0.5) / (total[0, 0] + 1)) - np.log(np.diag(factor)).sum()))

    @staticmethod
    def _shape(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = moments[0, 1:] / max(1, moments[0, 0])
        return mean, moments[1:, 1:] / max(1, moments[0, 0]) - np.outer(mean, mean)

    def scores(self, stats: np.ndarray) -> np.ndarray:
        """Chance of a good text for each row."""
        bad, good = (offset - (((stats - mean) @ inverse.T) ** 2).sum(axis=1) / 2 for mean, inverse, offset in self.classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def train(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """A discriminant from all rows ``(stats, label)`` with label 0 or 1; tasks send on sums only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, SIZE + 1, SIZE + 1))
        for batch in batches:
            stats, labels = _matrix(batch.column(0)), batch.column(1).to_numpy()
            for label in (0, 1):
                own = np.insert(stats[labels == label], 0, 1, axis=1)
                sums[label] += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(range(sums.size), pa.int32()), pa.array(sums.ravel())], ["at", "value"])

    rows = labelled.filter("label in (0, 1)").select("stats", F.col("label").cast("int"))
    moments = np.zeros(2 * (SIZE + 1) ** 2)
    for r in rows.mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
        moments[r["at"]] = r["value"]
    return Discriminant(moments.reshape(2, SIZE + 1, SIZE + 1), shrinkage)


def with_scores(stats: DataFrame, model: Discriminant) -> DataFrame:
    """``(id, score)`` for each row ``(id, stats)``."""
    classes = model.classes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = object.__new__(Discriminant)
        own.classes = classes
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own.scores(_matrix(batch.column(1))))], ["id", "score"])

    return stats.mapInArrow(run, f"id {stats.schema['id'].dataType.simpleString()}, score double")


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """``(id, score)`` for every row of ``docs``: the chance, from 0 to 1, that ``label_col`` is 1.

    Learns from all documents that ``labels`` names, by ``id_col``, with 0 or 1. Null and empty texts get a score too,
    rows that share an id or text are scored alike, and ``docs`` without rows give none. Without any
    labels, all scores are one half. Other columns are ignored.
    """
    stats = stored(with_statistics(docs, id_col, text_col), "text_statistics")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    return with_scores(stats, train(stats.join(known, "id")))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document; a fifth of the labels is held out to measure them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    scored = score_quality(read_table(spark, tables_dir, "documents"), labels).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
