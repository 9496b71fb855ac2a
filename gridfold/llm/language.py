"""Language identification by the nearest of several centroids for each language."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfold.llm.common import id_bucket
from gridfold.llm.sampling import labelled_texts
from gridfold.sources.tables import table

DIMENSIONS = 1 << 13
TRAIN_TEXTS = 24_000  # learned from in all, at most about; many languages share them


def ngram_counts(text: bytes) -> np.ndarray:
    """Hashed counts of a text's runs of one to three bytes, A-Z lower-cased."""
    b = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    one = b * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ b[1:]) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ b[2:]) * np.uint32(0xC2B2AE35)
    return sum(np.bincount(h >> np.uint32(19), minlength=DIMENSIONS) for h in (one, two, three))


class CentroidModel:
    """Normalised TF-IDF n-gram vectors, each language's clustered into a few centroids.

    A text gets the language of the centroid with the highest cosine, of equal
    ones the first by name.  One that is farther from its centroid than nearly
    all training texts is flagged.  Vectors are held for one language at a time.
    """

    def __init__(self, texts: list[bytes], langs: np.ndarray, clusters: int = 8, rounds: int = 8,
                 outside: float = 0.005):
        seen = np.zeros(DIMENSIONS, np.int64)
        for text in texts:
            seen += ngram_counts(text) > 0
        self.idf = np.log((1 + len(texts)) / (1 + seen)).astype(np.float32) + 1
        centroids, self.langs, limits = [], [], []
        for lang in np.unique(langs):
            own = self._scaled(self._counted([texts[i] for i in np.flatnonzero(langs == lang)]))
            means = own[np.linspace(0, len(own) - 1, min(clusters, len(own))).astype(int)]
            for _ in range(rounds):
                nearest = (own @ means.T).argmax(axis=1)
                means = np.stack([own[nearest == k].sum(axis=0) if (nearest == k).any() else means[k]
                                  for k in range(len(means))])
                means /= np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-9)
            limit = np.quantile((own @ means.T).max(axis=1), outside)
            centroids.append(means)
            self.langs += [str(lang)] * len(means)
            limits += [limit] * len(means)
        self.centroids, self.limits = np.concatenate(centroids).T.copy(), np.array(limits)

    @staticmethod
    def _counted(texts: list[bytes]) -> np.ndarray:
        counts = np.empty((len(texts), DIMENSIONS), np.float32)
        for row, text in zip(counts, texts):
            row[:] = ngram_counts(text)
        return counts

    def _scaled(self, counts: np.ndarray) -> np.ndarray:
        vectors = np.log1p(counts) * self.idf
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, cosine and whether the text is unlike the training texts, for each text."""
        out = []
        for at in range(0, len(texts), 256):
            some = texts[at:at + 256]
            counts = self._counted([(t or "").encode("utf-8", "surrogatepass") for t in some])
            near = self._scaled(counts) @ self.centroids
            best = near.argmax(axis=1)
            for text, k, cosine in zip(some, best.tolist(), near.max(axis=1).tolist()):
                if text is None or not any(map(str.isalpha, text)):
                    out.append(("und", 0.0, True))
                else:
                    out.append((self.langs[k], min(1.0, max(0.0, cosine)), cosine < self.limits[k]))
        return out


def predict_languages(docs: DataFrame, train: DataFrame, per_language: int = 600) -> DataFrame:
    """Add ``_lang``, a struct of lang_pred, score and rejected, to every row of ``docs``.

    ``train`` has doc_id, text and lang; about ``per_language`` of its rows of
    each language are learned from.  Texts without a letter and null texts are
    ``und`` with score 0.  Without any labelled text every row is ``und``.  Equal
    texts get equal answers, and a text of any length is read whole.
    """
    texts, langs = labelled_texts(train, train, "lang", per_language, most=TRAIN_TEXTS)
    schema = "lang_pred string, score double, rejected boolean"
    if not texts:
        return docs.withColumn("_lang", F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                                                 F.lit(True).alias("rejected")))
    model = docs.sparkSession.sparkContext.broadcast(CentroidModel(texts, langs))

    @F.pandas_udf(schema)
    def predict(texts):
        import pandas as pd
        return pd.DataFrame(model.value.predict(texts.tolist()), columns=["lang_pred", "score", "rejected"])
    return docs.withColumn("_lang", predict("text"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Languages of the documents table, learned from four fifths of its labelled rows."""
    docs = table(spark, base, "documents")
    held_out = id_bucket(F.col("doc_id"), 5) == 0
    return (predict_languages(docs.select("doc_id", "text"), docs.where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "_lang.*"))
