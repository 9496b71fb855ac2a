"""Bounded samples of labelled texts, for fitting small classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int,
                   seed: int = 42, most: int | None = None) -> tuple[list[bytes], np.ndarray]:
    """About ``per_label`` texts of each value of ``label``, chosen by a hash of doc_id, and their labels.

    If there are so many values that this makes more than ``most``, they share that number.
    ``labels`` holds doc_id and ``label``; rows without either are passed over,
    and so are documents labelled in two ways.  Null texts count as empty.
    Every text comes whole.  Rows come in an order that does not depend on files.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
                   .groupBy("doc_id").agg(F.min(label).alias("_label"), F.max(label).alias("_other"))
                   .where("_label = _other").select("doc_id", "_label"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000))
    share, sizes = F.lit(0.0), known.groupBy("_label").count().collect()
    per_label = min(per_label, (most or per_label * len(sizes)) / max(1, len(sizes)))
    for value, n in sizes:
        share = F.when(F.col("_label") == F.lit(value), per_label / n).otherwise(share)
    chosen = known.where(draw < share * 1_000_000)
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("_text"))
                .join(F.broadcast(chosen), "doc_id")  # bounded by per_label
                .select("doc_id", "_text", "_label").collect())
    rows.sort(key=lambda r: (r.doc_id, r._text))
    return [bytes(r._text) for r in rows], np.array([r._label for r in rows])


def best_cut(scores: np.ndarray, labels: np.ndarray) -> float:
    """The cut between two scores that gives both labels the best mean accuracy."""
    order = np.argsort(scores, kind="stable")
    s, y = scores[order], labels[order]
    gain = np.cumsum(y == 0) / max(1, (y == 0).sum()) - np.cumsum(y == 1) / max(1, (y == 1).sum())
    gain[:-1][s[1:] == s[:-1]] = -np.inf  # no cut between equal scores
    top = np.flatnonzero(gain == gain.max())
    at = int(top[len(top) // 2])
    return float((s[at] + s[min(at + 1, len(s) - 1)]) / 2)


def calibrated(scores: np.ndarray, cut: float, at: float, slope: float = 1.0) -> np.ndarray:
    """Scores from 0 to 1, rising with ``scores``, that are ``at`` where these are ``cut``."""
    x = slope * (scores - cut) + np.log(at / (1 - at))
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
