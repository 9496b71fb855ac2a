"""Text quality by a factorisation machine."""

from __future__ import annotations

from itertools import repeat
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfold.llm.common import id_bucket
from gridfold.llm.sampling import best_cut, calibrated, labelled_texts
from gridfold.sources.tables import table

WORDS = 1 << 16   # buckets for hashed words
BINS = 16         # of each statistic
UPPER, LETTER, DIGIT, SPACE, MARK = range(5)
KIND = np.full(256, LETTER, np.uint8)  # bytes of other letters are mostly above 127
KIND[:128] = MARK
KIND[ord("A"):ord("Z") + 1], KIND[ord("a"):ord("z") + 1] = UPPER, LETTER
KIND[ord("0"):ord("9") + 1], KIND[[9, 10, 11, 12, 13, 32]] = DIGIT, SPACE
STATISTICS = 11


def statistics(text: bytes, words: list[bytes], distinct: int) -> list[float]:
    """How a text is built, each figure from 0 to 1: shares of its bytes, words and lines, and its size."""
    kinds = np.bincount(KIND[np.frombuffer(text, np.uint8)], minlength=5) / max(1, len(text))
    lines = text.split(b"\n")
    n = max(1, len(words))
    return [*kinds.tolist(), distinct / n, min(1.0, (len(text) - text.count(b" ")) / n / 16),
            len(set(lines)) / len(lines), min(1.0, len(lines) / n), min(1.0, n.bit_length() / 16),
            sum(map(bytes.isalpha, words[:n])) / n]


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: hashed distinct words, binned statistics and size."""
    words = text.split()
    distinct = set(words)
    hashed = np.fromiter(map(crc32, distinct, repeat(0)), np.uint32, len(distinct)) % WORDS
    bins = np.minimum(np.array(statistics(text, words, len(distinct))) * BINS, BINS - 1).astype(np.int64)
    values = np.ones(len(hashed) + STATISTICS)
    values[:len(hashed)] = 1 / np.sqrt(max(1, len(hashed)))
    return np.concatenate([hashed.astype(np.int64), WORDS + np.arange(STATISTICS) * BINS + bins]), values


class FactorisationMachine:
    """Logistic model of single features and of all their pairs through low-rank factors.

    The sum over pairs is half of the squared sum of factors less the sum of
    their squares, so a text is scored in time linear in its features.
    """

    def __init__(self, rank: int = 8, seed: int = 42):
        size = WORDS + STATISTICS * BINS
        self.bias, self.linear = 0.0, np.zeros(size)
        self.factors = np.random.default_rng(seed).normal(0, 0.02, (size, rank))

    def raw(self, index: np.ndarray, values: np.ndarray) -> tuple[float, np.ndarray]:
        scaled = self.factors[index] * values[:, None]
        total = scaled.sum(axis=0)
        return self.bias + values @ self.linear[index] + (total @ total - np.vdot(scaled, scaled)) / 2, total

    def fit(self, rows: list[tuple], labels: np.ndarray, rounds: int = 6, rate: float = 0.1,
            decay: float = 1e-4, seed: int = 42) -> None:
        """Stochastic gradient steps with a rate of its own for each feature; both labels weigh the same."""
        seen = np.full(len(self.linear), 1e-2), np.full(self.factors.shape, 1e-2)
        weight = len(labels) / 2 / np.maximum(1, np.bincount(labels.astype(int), minlength=2))
        rng = np.random.default_rng(seed)
        for _ in range(rounds):
            for i in rng.permutation(len(rows)):
                index, x = rows[i]
                raw, total = self.raw(index, x)
                error = weight[int(labels[i])] * (1 / (1 + np.exp(-np.clip(raw, -40, 40))) - labels[i])
                factors = self.factors[index]
                steps = (error * x + decay * self.linear[index],
                         error * (x[:, None] * total - factors * (x * x)[:, None]) + decay * factors)
                self.bias -= 0.01 * error
                for weights, sums, step in zip((self.linear, self.factors), seen, steps):
                    sums[index] += step * step
                    weights[index] -= rate * step / np.sqrt(sums[index])


class QualityModel:
    """A factorisation machine with its scores set so that ``cut`` divides the labels best."""

    def __init__(self, texts: list[bytes], labels: np.ndarray, cut: float):
        rows, check = [features(t) for t in texts], np.arange(len(texts)) % 4 == 0
        self.machine, self.at = FactorisationMachine(), cut
        self.machine.fit([r for r, c in zip(rows, check) if not c], labels[~check])
        self.cut = best_cut(np.array([self.machine.raw(*r)[0] for r, c in zip(rows, check) if c]), labels[check])

    def score(self, texts: list[str | None]) -> np.ndarray:
        raw = (self.machine.raw(*features((t or "").encode("utf-8", "surrogatepass")))[0] for t in texts)
        return calibrated(np.fromiter(raw, float, len(texts)), self.cut, self.at)


def quality_score(text: Column, docs: DataFrame, labels: DataFrame, cut: float = 0.3,
                  per_label: int = 4000) -> Column:
    """Quality of ``text`` from 0 to 1; ``cut`` is where good and bad part.

    ``labels`` has doc_id and quality (1: good); texts come from ``docs``.  About
    ``per_label`` rows of each label are learned from.  Null counts as an empty
    text, which gets a score like any other.  If only one label is known, every
    text gets 0.5.
    """
    texts, known = labelled_texts(docs, labels, "quality", per_label)
    if len(set(known.tolist())) < 2:
        return F.lit(0.5)
    model = docs.sparkSession.sparkContext.broadcast(QualityModel(texts, known, cut))

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd
        return pd.Series(model.value.score(texts.tolist()))
    return score(text)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of the documents table, learned from four fifths of its labelled rows."""
    docs, labels = table(spark, base, "documents"), table(spark, base, "labels")
    held_out = id_bucket(F.col("doc_id"), 5) == 0
    score = quality_score(F.col("text"), docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
                .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
