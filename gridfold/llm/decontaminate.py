"""Finding benchmark items inside documents by MinHash containment search."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfold.llm.common import stored
from gridfold.sources.tables import table

TOKEN = re.compile(r"\w+")
FILTER_BITS = 26        # 2 to the power of these bits tell tasks which hashes may be in a sketch
CACHED_WORDS = 1 << 20  # hashes of words that a worker remembers
TURN = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """XXH64 of words, remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return found

    def shingles(self, words: list[str], size: int) -> np.ndarray:
        """A hash of each run of ``size`` words."""
        each = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        n = max(0, len(words) - size + 1)
        out = np.full(n, size, np.uint64)
        for k in range(size):
            out = (out ^ each[k:k + n]) * TURN
            out ^= out >> np.uint64(29)
        return out


def sketch_length(shingles: int, threshold: float) -> int:
    """Hashes kept of an item: one more than the items of its size class may lack and still be contained.

    Size classes go by powers of two.
    """
    largest = (1 << shingles.bit_length()) - 1
    return largest - math.ceil(threshold * largest - 1e-9) + 1


def containment(item: list[str], words: list[str], size: int) -> float:
    """Share of the distinct shingles of ``item`` that ``words`` contains."""
    shingles = set(zip(*(item[k:] for k in range(size))))
    known = set(item)
    run = [w if w in known else None for w in words]  # a shingle of the item has only its words
    return len(shingles.intersection(zip(*(run[k:] for k in range(size))))) / len(shingles)


def text_key(text: Column) -> Column:
    """What tells texts apart: equal texts are searched once."""
    return F.unhex(F.md5(text.cast("binary")))


def contained_items(docs: DataFrame, items: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Items of which a text contains at least ``threshold`` of the distinct word shingles.

    ``docs`` has text; ``items`` has item_id and text.  Returned are text_key
    (see the function), item_id and containment, once for each different text
    and item.  Items of fewer than ``shingle`` words are one shingle; items
    without words are never found; repeated items are all reported.  Null and
    empty texts contain nothing.

    Of every item the smallest hashes of its shingles are kept, so many that a
    text which contains the item shares at least one of them, however long the
    text is.  Texts and items meet in a join on these hashes, and only such
    pairs are compared word by word.  A bit table of fixed size keeps hashes
    that no item has out of the join; no task or driver holds the items.
    """
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, kept = [], []
            for text in batch["text"].to_pylist():
                words = TOKEN.findall((text or "").lower())
                sizes.append(min(shingle, len(words)))
                found = np.unique(hashes.shingles(words, sizes[-1])) if words else np.zeros(0, np.uint64)
                kept.append(found[:sketch_length(len(found), threshold)].view(np.int64))
            yield pa.record_batch([*batch.columns, pa.array(sizes, pa.int32()), pa.array(kept, pa.list_(pa.int64()))],
                                  names=["item", "item_id", "text", "size", "sketch"])

    listed = stored(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text").mapInArrow(
        sketch, f"item long, item_id {id_type}, text string, size int, sketch array<long>"), "benchmark_items")
    sketches = listed.select("item", "size", F.explode("sketch").alias("hash"))
    bit = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    places = sketches.select(F.shiftright(bit, 6).alias("place"), F.expr(
        f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int))").alias("bit"))
    filled = places.groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()  # of fixed size at most
    table_bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    table_bits[filled["place"].to_numpy()] = filled["bits"].to_numpy()
    bits = spark.sparkContext.broadcast(table_bits.view(np.uint64))
    sizes = sorted(r[0] for r in listed.where("size > 0").select("size").distinct().collect())  # up to ``shingle``

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, marked = WordHashes(), bits.value
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                words = TOKEN.findall((text or "").lower())
                for size in sizes:
                    all_of_them = hashes.shingles(words, size)
                    at = all_of_them >> np.uint64(64 - FILTER_BITS)
                    hit = (marked[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1)
                    some = np.unique(all_of_them[hit.astype(bool)])
                    found.append(some.view(np.int64))
                    rows.append(np.full(len(some), row))
            rows, found = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (rows, found))
            yield pa.record_batch([batch["text_key"].take(pa.array(rows)), pa.array(found)], names=["text_key", "hash"])

    keyed = docs.select(text_key(F.col("text")).alias("text_key"), "text").where("text is not null")
    met = stored(keyed.mapInArrow(search, "text_key binary, hash long").distinct(), "benchmark_hashes")
    pairs = stored(met.join(sketches, "hash").select("text_key", "item").distinct(), "benchmark_pairs")

    @F.pandas_udf("double")
    def shared(texts, wanted, sizes):
        import pandas as pd
        last, words, out = None, [], []
        for text, item, size in zip(texts, wanted, sizes):
            if text != last:
                last, words = text, TOKEN.findall(text.lower())
            out.append(containment(TOKEN.findall(item.lower()), words, size))
        return pd.Series(out, dtype=float)

    texts = keyed.join(pairs.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"])
    wanted = pairs.join(listed.select("item", "item_id", F.col("text").alias("wanted"), "size"), "item")
    shares = stored(texts.join(wanted, "text_key").select(
        "text_key", "item_id", shared("text", "wanted", "size").alias("containment")), "benchmark_shares")
    return shares.where(F.col("containment") >= threshold - 1e-9)


def without_items(docs: DataFrame, items: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose text contains no item; null and empty texts stay, repeated rows too."""
    hits = contained_items(docs, items, shingle, threshold).select(F.col("text_key").alias("found")).distinct()
    return docs.join(hits, text_key(docs["text"]) == hits["found"], "left_anti")


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain a benchmark item: doc_id, item_id, containment."""
    docs = table(spark, base, "documents")
    hits = contained_items(docs, table(spark, base, "benchmark"))
    return (docs.select("doc_id", text_key(F.col("text")).alias("text_key")).join(hits, "text_key")
                .select("doc_id", "item_id", "containment"))
