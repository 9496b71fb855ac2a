"""Near duplicates by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfold.llm import bitslice
from gridfold.llm.common import stored
from gridfold.operators.graph import connected_components
from gridfold.session import work_dir
from gridfold.sources.tables import table

BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
BANDS = 8      # of 8 bits each
BLOCK = 256    # fingerprints compared at once, at least


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words lie between ASCII white space.  A bit is set
    if more than half of the shingles' XXH64 hashes have it.  A text of fewer
    words is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = map(b" ".join, zip(*(words[k:] for k in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(seed)), np.uint64)
    seen = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(seen.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def _fingerprints(shingle: int, seed: int):
    @F.pandas_udf("long")
    def prints(texts):
        import pandas as pd
        found = (fingerprint((t or "").encode("utf-8", "surrogatepass"), shingle, seed) for t in texts)
        return pd.Series(np.fromiter(found, np.uint64, len(texts)).view(np.int64))
    return prints


def _compare(radius: int):
    """Links among rows ``(key, print)`` that arrive sorted by key.

    Rows alone with their key are passed over.  The others are compared in
    blocks of whole keys, and each block gives one link for each row to the
    first row it belongs with, however large the group.
    """
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((2, 0), np.int64)
        for batch in (*batches, None):
            if batch is None:
                rows, rest = rest, rest[:, :0]
            else:
                rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
                cut = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
                rows, rest = rows[:, :cut], rows[:, cut:]
            same = rows[0, 1:] == rows[0, :-1]
            rows = rows[:, np.r_[same, False] | np.r_[False, same]] if rows.shape[1] else rows
            starts = np.flatnonzero(np.diff(rows[0], prepend=rows[0, 0] - 1)) if rows.shape[1] else []
            block = np.unique(np.searchsorted(starts, np.arange(0, rows.shape[1], BLOCK)))
            edges = [starts[b] for b in block if b < len(starts)] + [rows.shape[1]]
            for a, b in zip(edges, edges[1:]):
                prints = np.unique(rows[1, a:b].view(np.uint64))
                root = bitslice.groups(prints, radius)
                linked, prints = root != np.arange(len(root)), prints.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])
    return links


def _grouped(docs: DataFrame, shingle: int, radius: int, seed: int) -> DataFrame:
    """Each row's doc_id, the hash of its text, its fingerprint and its component.

    ``root`` is the component's smallest fingerprint, which tells components
    apart even where doc_ids repeat; ``component_id`` is its smallest doc_id.

    Equal fingerprints are one node.  Two that differ in ``radius`` of 64 bits
    agree in all but ``radius`` of eight bands, so they meet under one of the
    keys made of the other bands.  A key fixes most bits, which bounds how many
    different fingerprints can share it; they are compared bit-sliced.
    """
    prints = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                _fingerprints(shingle, seed)("text").alias("print")), "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "fingerprint_nodes")
    masks = [sum(0xFF << 8 * band for band in kept) for kept in combinations(range(BANDS), BANDS - radius)]
    keys = F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(
        F.lit(mask - (mask >> 63 << 64)))) for i, mask in enumerate(masks))))
    links = (nodes.select(keys.alias("key"), "print")
                  .repartition("key").sortWithinPartitions("key")
                  .mapInArrow(_compare(radius), "a long, b long"))
    joined = connected_components(links, "a", "b", work_dir(docs.sparkSession, "near_duplicates", fresh=True))
    rooted = stored(nodes.join(joined, F.col("print") == F.col("node"), "left")
                         .select("print", "first", F.coalesce("component", "print").alias("root")), "print_roots")
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(rooted.join(firsts, "root").select("print", "root", "component_id"), "print_groups")
    return prints.join(named, "print")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, seed: int = 42) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``radius`` differing bits.

    Returns one row for each row of ``docs``: doc_id, fingerprint (16 hex
    digits) and component_id, the smallest doc_id reachable over links.  Null
    and empty texts have fingerprint zero and link like any other.  Rows without
    a doc_id get the component of their group, null if no row of it has an id.
    """
    return _grouped(docs, shingle, radius, seed).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def distinct_documents(docs: DataFrame, shingle: int = 3, radius: int = 2, seed: int = 42) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id.

    Rows that repeat it exactly go too; all columns stay.
    """
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")
    kept = (_grouped(docs, shingle, radius, seed)
            .groupBy("root").agg(F.min(place).alias("kept"))
            .select(F.col("kept.doc_id").alias("_kept_id"), F.col("kept.text_hash").alias("_kept_hash")))
    return (docs.withColumn("_text_hash", F.xxhash64("text"))
                .join(stored(kept, "kept_documents"), F.col("doc_id").eqNullSafe(F.col("_kept_id"))
                      & (F.col("_text_hash") == F.col("_kept_hash")), "left_semi")
                .dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash"))


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(table(spark, base, "documents"))
