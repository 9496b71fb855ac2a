"""Fill-in-the-middle training texts, cut at the boundaries of lines or words.

A text's boundaries are kept in a rank index: straight segments predict where
the k-th boundary lies, within a fixed error, and a small stored residual puts
the prediction right.  Any number of cuts is then looked up by rank.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfold.sources.tables import table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ERROR = 120    # bytes that a prediction may be off; residuals then fit in one byte
WINDOW = 1024  # boundaries tried at once for a segment
SCHEMA = ("n long, form string, output binary, prefix_chars long, middle_chars long, "
          "prefix_end long, middle_end long")


class RankIndex:
    """Piecewise-linear index of ascending offsets by their rank.

    A segment goes on as long as one slope keeps all its offsets within
    ``error`` of the line.  ``residuals`` hold what is left after rounding.
    """

    def __init__(self, offsets: np.ndarray, error: int = ERROR):
        firsts, slopes, at = [], [], 0
        while at < len(offsets):
            low, high, end, slope = -np.inf, np.inf, at + 1, 0.0
            while end < len(offsets):
                steps = np.arange(end - at, min(end + WINDOW, len(offsets)) - at)
                rise = (offsets[at + steps] - offsets[at]).astype(np.float64)
                lows = np.maximum.accumulate(np.maximum((rise - error) / steps, low))
                highs = np.minimum.accumulate(np.minimum((rise + error) / steps, high))
                fits = int(np.argmin(lows <= highs)) if lows[-1] > highs[-1] else len(steps)
                if fits:
                    low, high, end = lows[fits - 1], highs[fits - 1], end + fits
                    slope = (low + high) / 2
                if fits < len(steps):
                    break
            firsts.append(at)
            slopes.append(slope)
            at = end
        self.firsts, self.slopes = np.array(firsts, np.int64), np.array(slopes)
        self.bases = offsets[self.firsts]
        left = offsets - self._predict(np.arange(len(offsets)))
        self.residuals = left.astype(np.min_scalar_type(-error - 2))

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.firsts, ranks, side="right") - 1
        return self.bases[segment] + np.rint(self.slopes[segment] * (ranks - self.firsts[segment])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of ``ranks``."""
        return self._predict(ranks) + self.residuals[ranks]


def boundaries(text: bytes, unit: str = "line") -> np.ndarray:
    """Where units begin and end: 0, the end of each unit, among them the end of the text.

    A line ends after its newline, a word after the white space that follows it.
    """
    data = np.frombuffer(text, np.uint8)
    if unit == "line":
        ends = np.flatnonzero(data == 10) + 1
    else:
        space = (data == 32) | ((data >= 9) & (data <= 13))
        ends = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = ends[ends < len(data)]
    return np.concatenate([[0], ends, [len(data)] if len(data) else []]).astype(np.int64)


def characters(text: bytes) -> int:
    """Code points of a UTF-8 text."""
    return int(((np.frombuffer(text, np.uint8) & 0xC0) != 0x80).sum())


def infill(text: Column, key: Column, unit: str = "line", rate: int = 100, suffix_first: int = 50,
           seed: int = 7) -> Column:
    """Move a span of ``text`` to its end, marked so that a model learns to fill it in.

    A struct of n (units of the text), form, output (UTF-8), prefix_chars,
    middle_chars, and where prefix and middle end in the text's bytes.  Both cuts
    are drawn by a hash of ``seed`` and ``key``, so reruns and repeated rows
    agree.  ``rate`` percent of the texts are changed, ``suffix_first`` percent
    of those to the form ``spm`` (suffix, prefix, middle) and the rest to ``psm``.

    Other texts keep the form ``plain``, with null spans: empty and null ones,
    and those that already contain a marker.  A null key counts as empty text.
    """
    @F.arrow_udf(SCHEMA)
    def cut(texts: pa.Array, keys: pa.Array) -> pa.Array:
        marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
        rows = []
        for text, key in zip(texts.to_pylist(), keys.to_pylist()):
            text = text or b""
            ends = boundaries(text, unit)
            drawn = hashlib.sha256(f"{seed}:{key or ''}".encode()).hexdigest()
            h1, h2, h3, h4 = (int(drawn[at:at + 8], 16) for at in (0, 8, 16, 24))
            if not text or h3 % 100 >= rate or any(mark in text for mark in marks):
                rows.append((len(ends) - 1, "plain", text, None, None, None, None))
                continue
            a, b = RankIndex(ends).offsets(np.sort(np.array([h1 % len(ends), h2 % len(ends)]))).tolist()
            prefix, middle, suffix = text[:a], text[a:b], text[b:]
            p, s, m = marks
            form = "spm" if h4 % 100 < suffix_first else "psm"
            parts = (s, suffix, p, prefix, m, middle) if form == "spm" else (p, prefix, s, suffix, m, middle)
            rows.append((len(ends) - 1, form, b"".join(parts), characters(prefix), characters(middle), a, b))
        fields = [("n", pa.int64()), ("form", pa.string()), ("output", pa.binary()), ("prefix_chars", pa.int64()),
                  ("middle_chars", pa.int64()), ("prefix_end", pa.int64()), ("middle_end", pa.int64())]
        columns = list(zip(*rows)) or [[]] * len(fields)
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, fields)],
                                          [name for name, _ in fields])

    return cut(text.cast("binary"), key.cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``infill`` made ``output`` from."""
    cuts = {"psm": (PREFIX, SUFFIX, MIDDLE, "$1$3$2"), "spm": (SUFFIX, PREFIX, MIDDLE, "$2$3$1")}
    found = output
    for name, (first, second, third, order) in cuts.items():
        pattern = f"(?s)^{first}(.*?){second}(.*?){third}(.*)$"
        found = F.when(form == name, F.regexp_replace(output, pattern, order)).otherwise(found)
    return found


def infill_documents(spark: SparkSession, base: str) -> DataFrame:
    """Digests of the documents table's texts, cut at lines, and of the texts rebuilt from them."""
    cut = (table(spark, base, "documents").select("doc_id", infill(F.col("text"), F.col("doc_id")).alias("cut"))
           .select("doc_id", "cut.*").withColumn("text", F.col("output").cast("string")))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("text"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
