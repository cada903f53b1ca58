"""Text quality by a regularised quadratic discriminant.

A document is described by transformed statistics of its text.  Each class of
labelled documents gets a mean and a covariance, the latter shrunk towards
what both classes share and towards its own diagonal, and a document's score
compares its log-density under the two.  Class sums are computed over all
labelled documents; only their totals, a few numbers per pair of statistics,
reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import stored

STATISTICS = ("characters", "words", "word_length", "long_words", "upper", "digits", "punctuation",
              "symbols", "lines", "distinct_words", "commonest_word", "repeats", "short_lines", "capitals")

# Byte classes: 0 other, 1 lower case or part of a non-ASCII character,
# 2 upper case, 3 digit, 4 plain punctuation, 5 any other ASCII symbol.
_CLASS = np.zeros(256, np.uint8)
_CLASS[[*range(97, 123), *range(128, 256)]] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = 4
_CLASS[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 5


def statistics(text: bytes | None) -> list[float]:
    """The statistics of one UTF-8 text; an empty text has all ratios zero."""
    text = text or b""
    kinds = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=6)
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    lines = text.split(b"\n")
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    pairs = sum(a == b for a, b in zip(words, words[1:]))
    root = np.sqrt
    return [np.log1p(size), np.log1p(len(words)), np.log1p(lengths.sum() / n), root((lengths > 12).sum() / n),
            root(kinds[2] / size), root(kinds[3] / size), root(kinds[4] / size), root(kinds[5] / size),
            np.log1p(len(words) / len(lines)), np.log1p(len(counts)) / np.log1p(n),
            root(max(counts.values(), default=0) / n), root(pairs / n),
            root(sum(len(line) < 20 for line in lines) / len(lines)), root(sum(w[:1].isupper() for w in words) / n)]


def describe(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every whole text."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(statistics(t), float) for t in texts], dtype=object)

    return docs.select("doc_id", of(F.col("text").cast("binary")).alias("x"))


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors, log-determinants and the prior log-odds."""

    means: list[np.ndarray]
    whiten: list[np.ndarray]
    log_dets: list[float]
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        density = []
        for mean, whiten, log_det in zip(self.means, self.whiten, self.log_dets):
            apart = (x - mean) @ whiten.T
            density.append(-0.5 * ((apart * apart).sum(axis=1) + log_det))
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0] + self.prior, -500, 500)))


def fit(labelled: DataFrame, shrink: float = 0.1, diagonal: float = 0.05) -> Discriminant:
    """Fits the classes of ``labelled`` (x array<double>, label 0 or 1).

    A covariance is mixed with the pooled one by ``shrink`` and with its
    diagonal by ``diagonal``.  A class without rows takes the pooled mean, so
    that the prior alone decides; without any rows every score is a half.
    """
    k = len(STATISTICS)

    def sums(frames):
        n, first, second = np.zeros(2), np.zeros((2, k)), np.zeros((2, k, k))
        for frame in frames:
            for label in (0, 1):
                rows = frame["x"][frame["label"] == label]
                if len(rows):
                    x = np.stack(rows.to_list())
                    n[label] += len(x)
                    first[label] += x.sum(axis=0)
                    second[label] += x.T @ x
        values = np.concatenate([n, first.ravel(), second.ravel()])
        yield pd.DataFrame({"cell": np.arange(len(values)), "total": values})

    cells = (labelled.select("x", "label").mapInPandas(sums, "cell int, total double")
             .groupBy("cell").agg(F.sum("total").alias("total")).collect())
    values = np.zeros(2 + 2 * k + 2 * k * k)
    for row in cells:
        values[row["cell"]] = row["total"]
    n, first, second = values[:2], values[2:2 + 2 * k].reshape(2, k), values[2 + 2 * k:].reshape(2, k, k)
    whole = first.sum(axis=0) / max(n.sum(), 1)
    means = [first[c] / n[c] if n[c] else whole for c in (0, 1)]
    own = [second[c] / n[c] - np.outer(means[c], means[c]) if n[c] else np.zeros((k, k)) for c in (0, 1)]
    pooled = (n[0] * own[0] + n[1] * own[1]) / max(n.sum(), 1)
    whiten, log_dets = [], []
    for c in (0, 1):
        mix = shrink if n[c] > k else 1.0
        cov = (1 - mix) * own[c] + mix * pooled
        cov = (1 - diagonal) * cov + diagonal * np.diag(np.diag(cov)) + 1e-6 * np.eye(k)
        factor = np.linalg.cholesky(cov)
        whiten.append(np.linalg.inv(factor))
        log_dets.append(2 * float(np.log(np.diag(factor)).sum()))
    return Discriminant(means, whiten, log_dets, float(np.log((n[1] + 1) / (n[0] + 1))))


def held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum is kept out of fitting."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _train(described: DataFrame, labels: DataFrame) -> Discriminant:
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    return fit(described.join(known.select("doc_id", F.col("quality").alias("label")), "doc_id"))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (score >= ``threshold``) of every document.

    ``labels`` (doc_id, quality 0 or 1) only serve to fit; rows with a null or
    other quality, or without a document, are ignored.  Null and empty texts
    are scored like any other text.
    """
    described = stored(describe(docs), "quality-statistics")
    model = _train(described, labels)

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(x.to_list())) if len(x) else [], dtype=float)

    scored = described.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("x").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the documents scored under ``threshold``."""
    poor = quality_scores(docs, labels, threshold).where("predicted = 0").select("doc_id")
    return docs.join(poor, "doc_id", "left_anti").select(*docs.columns)
