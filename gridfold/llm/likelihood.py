"""Document likelihood under a mixture of subword lattices, one for each language.

A word's probability sums over every way to cut it into pieces of an existing
subword vocabulary, and over reading it as a whole word seen in the training
texts.  Pieces are weighed by the vocabulary's own scores and by how often they
are expected in the training words when these scores weigh all segmentations.  A document's probability is the
product over its words and its end, summed over the languages it might be
written in.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfold.llm.common import id_bucket, stored
from gridfold.llm.lattice import START, Lattice
from gridfold.sources.tables import table

DISCOUNT = 0.75       # taken from the count of every seen word, for the lattice to share out
PRIOR = 1000.0        # uses of pieces that the vocabulary's scores are worth
GROUP_BYTES = 12 << 20  # text scored by one task at a time, about
SUMS = 2 << 20        # sums of a text in a language held at once
LN10 = np.log(10)


def read_pieces(path: str) -> tuple[list[str], np.ndarray]:
    """Pieces of a subword vocabulary file and their natural log weights, 256 bytes last.

    Scores that only rank the pieces become weights in inverse proportion to
    the rank.  Control, byte and blank-spanning pieces are left out.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    rows = [(piece, score) for piece, score in rows if START not in piece[1:]]
    ranks = np.argsort(np.argsort([-score for _, score in rows], kind="stable"), kind="stable")
    weights = np.concatenate([-np.log(ranks + 10.0), np.full(256, -np.log(len(rows)) - 3)])
    return [piece for piece, _ in rows], weights - np.log(np.exp(weights).sum())


def adapted_weights(words: DataFrame, lattice, weights: np.ndarray) -> np.ndarray:
    """Log weights from the vocabulary's scores and the expected uses of each piece in distinct ``words``."""
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(weights))
        for batch in batches:
            spelled = [w.decode("utf-8", "replace") for w in batch["word"].to_pylist()]
            total += lattice.value.expected_counts(spelled, np.ones(len(spelled)), weights)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["piece", "uses"])

    total = PRIOR * np.exp(weights)
    uses = words.select("word").mapInArrow(expect, "piece long, uses double")
    for row in uses.groupBy("piece").agg(F.sum("uses").alias("uses")).collect():  # as many as there are pieces
        total[row.piece] += row.uses
    return np.log(total / total.sum())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each group's words with their counts in the training texts of each language.

    ``lead`` marks one row of each word.  Words that only held-out texts have come with language -1.
    """
    groups = defaultdict(lambda: defaultdict(Counter))
    for batch in batches:
        for group, lang, text in zip(*(batch[c].to_pylist() for c in ("group", "lang", "text"))):
            groups[group][lang].update((text or b"").lower().split())
    while groups:
        group, langs = groups.popitem()
        known = set()
        for lang in sorted(langs, key=lambda code: code == -1):
            seen = langs[lang]
            words = [w for w in seen if lang != -1 or w not in known]
            lead = [w not in known for w in words]
            known.update(words)
            columns = [pa.array(np.full(len(words), group)), pa.array(np.full(len(words), lang, np.int32)),
                       pa.array(words, pa.binary()), pa.array([seen[w] for w in words], pa.int64()),
                       pa.array(lead, pa.bool_())]
            whole = pa.record_batch(columns, names=["group", "lang", "word", "n", "lead"])
            yield from (whole.slice(at, 50_000) for at in range(0, len(whole), 50_000))


class _Mixture:
    """Scores of texts from the counts and spellings of their words, over all languages."""

    def __init__(self, texts: np.ndarray, words: np.ndarray, distinct: np.ndarray):
        tokens = words + texts
        self.languages, self.tokens, self.total = len(texts), tokens, int(tokens.sum())
        self.end = (texts.sum() + 0.5, int(texts.sum() > 0))
        self.start = np.log((texts + 0.5) / (texts + 0.5).sum()) + np.log((texts + 0.5) / (tokens + 1))
        self.shared = np.log((DISCOUNT * distinct + 0.5) / (tokens + 1))

    def learn(self, spelled: np.ndarray, sizes: np.ndarray, seen: np.ndarray, known: float) -> None:
        """Take in a group's words: log probability of the spelling, and counts in the languages that have it.

        ``seen`` holds ``sizes`` entries for each word, count times languages plus language.
        """
        n, self.lang = np.divmod(seen, self.languages)
        self.ends = np.cumsum(sizes)
        self.sizes, self.spelled = sizes, spelled.astype(np.float64)
        word = np.repeat(np.arange(len(sizes)), sizes)
        whole = np.log((n - DISCOUNT) / (self.tokens[self.lang] + 1))
        self.gain = np.logaddexp(0, whole - self.shared[self.lang] - self.spelled[word])
        count = np.bincount(word, n, len(sizes))
        base_total = self.total + 0.5 * (known + 1)
        self.seen, self.base = count > 0, np.log10((count + 0.5) / base_total)
        self.base_end = np.log10(self.end[0] / base_total)

    def score(self, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Known tokens, base score and log10 probability of texts whose ``words`` follow one another."""
        text = np.repeat(np.arange(len(lengths)), lengths)
        known = np.bincount(text, self.seen[words], len(lengths)).astype(np.int64) + self.end[1]
        base = np.bincount(text, self.base[words], len(lengths)) + self.base_end
        sizes = self.sizes[words]
        at = np.arange(sizes.sum()) + np.repeat(self.ends[words] - np.cumsum(sizes), sizes)
        cell = np.repeat(text, sizes) * self.languages + self.lang[at]
        gains = np.bincount(cell, self.gain[at], len(lengths) * self.languages).reshape(-1, self.languages)
        whole = self.start + lengths[:, None] * self.shared + gains
        top = whole.max(axis=1)
        spelled = np.bincount(text, self.spelled[words], len(lengths))
        return known, base, (spelled + top + np.log(np.exp(whole - top[:, None]).sum(axis=1))) / LN10


def by_language(docs: DataFrame, langs: list, sizes: list[int], groups: int) -> DataFrame:
    """``docs`` with a ``group`` from 0 to ``groups`` - 1; groups are of about equal size.

    ``sizes`` are those of the texts in each of ``langs``.  Languages follow one
    another through the groups: texts of one language share more words, so
    there are fewer words to exchange between groups.
    """
    widths = [size * groups / sum(sizes) for size in sizes]
    places = docs.sparkSession.createDataFrame(
        [(lang, sum(widths[:k], 0.0), width) for k, (lang, width) in enumerate(zip(langs, widths))],
        f"name {docs.schema['lang'].dataType.simpleString()}, first double, width double")
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    group = F.least(F.floor(F.col("first") + chance * F.col("width")), F.lit(groups - 1))
    return docs.join(F.broadcast(places), F.col("lang").eqNullSafe(F.col("name")), "left").select(
        *docs.columns, group.alias("group"))


def document_likelihood(docs: DataFrame, held_out: Column, pieces: str | None = None) -> DataFrame:
    """log10 probability of every text, learned from the rows that are not ``held_out``.

    ``docs`` has doc_id, text and lang.  A-Z are lower-cased, words lie between
    ASCII white space, and every text ends with a token of its own.  Returned
    are doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (of single words with half a count added to each)
    and score.  A null text counts as empty: just its end.  Repeated rows are
    texts of their own; an empty table gives no rows.

    There is one model for each value of lang among the training texts, null
    included.  No column but the text plays a part in a score.

    Texts are dealt into groups of limited size.  The words of all groups are
    counted together, with the groups that have them.  Each distinct word is
    spelled once, and what is known of it goes back to its groups, so no task
    needs the whole vocabulary.
    """
    spark = docs.sparkSession
    names, weights = read_pieces(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    langs = docs.groupBy("lang").agg(
        F.count_if(~held_out).alias("n"), F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("texts"))
    langs = langs.orderBy("lang").collect()  # one small row for each language
    sizes = [(r.bytes or 0) + r.texts for r in langs]
    groups = sum(sizes) // GROUP_BYTES + 1
    trained = [r for r in langs if r.n]
    languages = max(1, len(trained))
    texts = by_language(docs.select("doc_id", F.col("text").cast("binary").alias("text"), "lang", held_out.alias("held_out")),
                        [r.lang for r in langs], sizes, groups)
    codes = spark.createDataFrame([(r.lang, k) for k, r in enumerate(trained)],
                                  f"name {docs.schema['lang'].dataType.simpleString()}, code int")
    coded = texts.join(F.broadcast(codes), F.col("lang").eqNullSafe(F.col("name")), "left").select(
        "group", "text", F.when(F.col("held_out"), -1).otherwise(F.col("code")).alias("lang"))
    placed = coded.repartitionById(groups, F.col("group").cast("int")).mapInArrow(
        _count, "group long, lang int, word binary, n long, lead boolean")

    lattice = spark.sparkContext.broadcast(Lattice(names))

    parts = max(groups, spark.sparkContext.defaultParallelism)
    entry = F.when(F.col("lang") >= 0, F.col("n") * languages + F.col("lang"))
    counted = (placed.repartition(parts, "word").groupBy("word", "lang")
               .agg(F.sum("n").alias("n"), F.collect_list(F.when(F.col("lead"), F.col("group"))).alias("groups"))
               .groupBy("word").agg(F.collect_list(entry).alias("seen"), F.flatten(F.collect_list("groups")).alias("groups")))
    vocabulary = stored(counted, "vocabulary")
    sums = np.zeros((3, languages))
    sums[0, :len(trained)] = [r.n for r in trained]
    each = vocabulary.select(F.explode("seen").alias("seen")).groupBy((F.col("seen") % languages).alias("lang"))
    for r in each.agg(F.sum(F.floor(F.col("seen") / languages)).alias("n"), F.count("*").alias("words")).collect():
        sums[1:, r.lang] = r.n, r.words
    mixture = _Mixture(*sums)
    learned = vocabulary.where(F.size("seen") > 0)
    known = learned.count() + mixture.end[1]
    adapted = adapted_weights(learned, lattice, weights)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [w.decode("utf-8", "replace") for w in batch["word"].to_pylist()]
            spelled = lattice.value.log_probability(words, adapted[None])[0].astype(np.float32)
            yield batch.append_column("spelled", pa.array(spelled))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, place, parts = None, {}, []
        for batch in batches:
            owner = batch["group"].to_numpy()
            words = batch["word"].is_valid().to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(2 * owner - words)) + 1).tolist(), len(owner)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                rows = batch.slice(a, b - a)
                if owner[a] != group:
                    group, place, parts = owner[a], {}, []
                if words[a]:
                    place.update(zip(rows["word"].to_pylist(), range(len(place), len(place) + len(rows))))
                    parts.append((rows["spelled"].to_numpy(), rows["seen"].value_lengths().to_numpy(),
                                  rows["seen"].flatten().to_numpy()))
                    continue
                if parts or not place:
                    mixture.learn(*(np.concatenate(p) for p in zip(*parts)) if parts else np.zeros((3, 0), int), known)
                    parts = []
                step = max(1, SUMS // languages)
                for at in range(0, len(rows), step):
                    part = rows.slice(at, step)
                    texts = [(t or b"").lower().split() for t in part["text"].to_pylist()]
                    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
                    at = np.fromiter((place[w] for t in texts for w in t), np.int64, int(lengths.sum()))
                    yield pa.record_batch([part["doc_id"], part["held_out"], pa.array(lengths + 1),
                                           *map(pa.array, mixture.score(at, lengths))],
                                          names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    returned = vocabulary.mapInArrow(spell, "word binary, seen array<long>, groups array<long>, spelled float").select(
        F.explode("groups").alias("group"), "word", "seen", "spelled")
    scored = (returned.unionByName(texts.drop("lang"), allowMissingColumns=True)
              .repartitionById(groups, F.col("group").cast("int"))
              .sortWithinPartitions("group", F.col("word").isNull())
              .mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, "
                                 "n_tokens long, n_known long, base_score double, score double"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known",
                         F.lit(mixture.total).cast("long").alias("train_tokens"), "base_score", "score")


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Likelihood of the documents table, learned from four fifths of it."""
    return document_likelihood(table(spark, base, "documents"), id_bucket(F.col("doc_id"), 5) == 1)
