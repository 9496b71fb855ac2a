"""Token ids in Arrow files of equal-length sequences with masks.

A part holds record batches of fixed-size lists: ``tokens`` (the smallest
unsigned type that fits the vocabulary) and ``mask`` (false where the last
sequence is padded).  The lists of a batch lie in one buffer, so any stretch of
tokens is read from the mapped file without copying.  A second small file lists
the part's documents with their first token.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfold.session import work_dir
from gridfold.sources.tables import table

LENGTH = 2048           # tokens of a sequence
SEQUENCES = 256         # of a record batch
CACHED_WORDS = 600_000  # encoded words that a worker remembers
MARKS = ",.;:!?|#$%&*"
INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class Encoder:
    """Ids of whole texts by a tokenizer file, each distinct word encoded once.

    That gives the same ids where the tokenizer never joins anything across
    white space, which a probe tells; other tokenizers get whole texts.  If it
    also ignores case and cuts words from the marks after them, those are
    remembered apart, and plain letters skip its normalisation.  A word that
    ends in a combining mark once normalised keeps its marks: the tokenizer
    joins them.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        one = self._ids
        self.by_word = one("ab cd\nef  gh") == one("ab") + one("cd") + one("ef") + one("gh")
        self.by_stem = (self.by_word and one("Ab1,.") == one("ab1") + one(",.")
                        and one("aBouts") == [token.id for token in self.tokenizer.model.tokenize("abouts")])
        self.words, self.stems = {}, {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _packed(self, ids: list[int]) -> bytes:
        return array("H" if self.dtype.itemsize == 2 else "I", ids).tobytes()

    def _ends_in_letter(self, stem: str) -> bool:
        """Whether the tokenizer sees a letter or digit at the end of ``stem``."""
        normalizer = self.tokenizer.normalizer
        seen = stem if stem.isascii() or normalizer is None else normalizer.normalize_str(stem)
        return seen[-1:].isalnum()

    def _learn(self, words: set[bytes]) -> None:
        cut = {}
        for word in words:
            text = word.decode()
            stem = text.rstrip(MARKS) if self.by_stem else text
            if len(stem) < len(text) and not self._ends_in_letter(stem):
                stem = text
            lower = stem.lower() if self.by_stem and stem.isascii() else stem
            cut[word] = lower, text[len(stem):]
        new = list({part for pair in cut.values() for part in pair}.difference(self.stems))
        plain = [part for part in new if part.isascii() and part.isalpha()] if self.by_stem else []
        for part in plain:
            self.stems[part] = self._packed([token.id for token in self.tokenizer.model.tokenize(part)])
        rest = [part for part in new if part not in self.stems]
        for part, coded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.stems[part] = self._packed(coded.ids)
        for word, (stem, marks) in cut.items():
            self.words[word] = self.stems[stem] + self.stems[marks]

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian integers of ``dtype``."""
        if not self.by_word or b"<|" in text:  # a special token's own text
            return self._packed(self._ids(text.decode()))
        for memory in (self.words, self.stems):
            if len(memory) > CACHED_WORDS:
                memory.clear()
        words = text.split()
        new = set(words).difference(self.words)
        if new:
            self._learn(new)
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=1)
def encoder_of(path: str) -> Encoder:
    """The worker's encoder; what it remembers serves the tasks that follow."""
    return Encoder(path)


def _open(folder: str) -> tuple[pafs.FileSystem, str]:
    folder = re.sub(r"^file:/*(?=/)", "file://", folder)
    return pafs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")


class PartWriter:
    """Writes one part; its files appear under their names once complete."""

    def __init__(self, folder: str, part: int, dtype: np.dtype, length: int, sequences: int):
        self.fs, self.base = _open(folder)
        self.names = {kind: f"part-{part:06d}.{kind}.arrow" for kind in ("tokens", "docs")}
        self.temporary = f"{self.base}/_writing/{uuid.uuid4().hex}"
        self.fs.create_dir(self.temporary, recursive=True)
        self.length, self.dtype = length, dtype
        self.room = length * sequences * dtype.itemsize
        kinds = [("tokens", pa.from_numpy_dtype(dtype)), ("mask", pa.bool_())]
        self.schema = pa.schema([(name, pa.list_(pa.field("item", kind, nullable=False), length))
                                 for name, kind in kinds])
        self.sinks = {k: self.fs.open_output_stream(f"{self.temporary}/{n}") for k, n in self.names.items()}
        self.tokens = pa.ipc.new_file(self.sinks["tokens"], self.schema)
        self.docs = pa.ipc.new_file(self.sinks["docs"], INDEX)
        self.held, self.size, self.written = [], 0, 0

    def add(self, doc_ids: pa.Array, coded: list[bytes]) -> None:
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // self.dtype.itemsize
        starts = self.written + np.cumsum(sizes) - sizes
        self.written += int(sizes.sum())
        self.docs.write_batch(pa.record_batch([doc_ids.cast(pa.int64()), starts, sizes], schema=INDEX))
        self.held += coded
        self.size += sum(map(len, coded))
        if self.size >= self.room:
            data = b"".join(self.held)
            whole = len(data) // self.room * self.room
            for at in range(0, whole, self.room):
                self._batch(data[at:at + self.room])
            self.held, self.size = [data[whole:]], len(data) - whole

    def _batch(self, data: bytes) -> None:
        ids = np.frombuffer(data, self.dtype)
        padded = np.zeros(-(-len(ids) // self.length) * self.length, self.dtype)
        padded[:len(ids)] = ids
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(values), type=field.type)
                   for values, field in zip((padded, np.arange(len(padded)) < len(ids)), self.schema)]
        self.tokens.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.size:
            self._batch(b"".join(self.held))
        self.tokens.close()
        self.docs.close()
        for kind, sink in self.sinks.items():
            sink.close()
            self.fs.move(f"{self.temporary}/{self.names[kind]}", f"{self.base}/{self.names[kind]}")
        self.fs.delete_dir(self.temporary)


class PartReader:
    """Random access to the tokens of one part."""

    def __init__(self, folder: str, part: int):
        self.fs, self.base = _open(folder)
        self.part = part
        self.file = pa.ipc.open_file(self._source("tokens"))
        self.batches = {}
        self.batch_tokens = 0
        if self.file.num_record_batches:
            self.batch_tokens = len(self._values(0))

    def _source(self, kind: str):
        path = f"{self.base}/part-{self.part:06d}.{kind}.arrow"
        local = isinstance(self.fs, pafs.LocalFileSystem)
        return pa.memory_map(path) if local else self.fs.open_input_file(path)

    def _values(self, batch: int) -> np.ndarray:
        if batch not in self.batches:
            self.batches = {batch: self.file.get_batch(batch).column(0).flatten().to_numpy(zero_copy_only=True)}
        return self.batches[batch]

    def documents(self) -> Iterator[pa.RecordBatch]:
        """Batches of doc_id, start (within the part) and n_tokens."""
        index = pa.ipc.open_file(self._source("docs"))
        return map(index.get_batch, range(index.num_record_batches))

    def stretches(self, start: int, n: int) -> Iterator[np.ndarray]:
        """The ``n`` tokens from ``start`` on, as views of the batches that hold them."""
        while n > 0:
            batch, at = divmod(start, self.batch_tokens)
            piece = self._values(batch)[at:at + n]
            yield piece
            start, n = start + len(piece), n - len(piece)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1,
                 length: int = LENGTH, sequences: int = SEQUENCES) -> list[tuple[int, int]]:
    """Write the ids of all texts in ascending doc_id order; returns (part, tokens) of each part.

    Every document ends with ``end_id``; a null text has only that.  Rows with
    equal ids are ordered by their texts' hash; rows without an id come first.
    An empty table writes no parts or empty ones.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_of(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.dtype).tobytes()
        writer = PartWriter(folder, part, encoder.dtype, length, sequences)
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            writer.add(batch.column("doc_id"), [encoder.encode(t or b"") + end for t in texts])
        writer.close()
        yield pa.record_batch([[part], [writer.written]], names=["part", "tokens"])

    order = ["doc_id", "_hash"]
    sorted_docs = (docs.select("doc_id", "text").withColumn("_hash", F.xxhash64("text"))
                       .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text"))
    parts = sorted_docs.mapInArrow(write, "part long, tokens long").collect()  # two numbers a file
    return sorted((p.part, p.tokens) for p in parts)


def read_tokens(spark: SparkSession, folder: str, parts: list[tuple[int, int]]) -> DataFrame:
    """One row per document from the files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before; the checksum is over the
    ids as little-endian unsigned 32-bit integers.
    """
    rows, first = [], 0
    for part, tokens in parts:
        rows.append((part, first))
        first += tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, first in zip(*(c.to_pylist() for c in batch.columns)):
                reader = PartReader(folder, part)
                for docs in reader.documents():
                    sums = []
                    for start, n in zip(docs["start"].to_pylist(), docs["n_tokens"].to_pylist()):
                        crc = 0
                        for piece in reader.stretches(start, n):
                            crc = zlib.crc32(piece.astype("<u4"), crc)
                        sums.append(crc)
                    starts = docs["start"].to_numpy() + first
                    yield pa.record_batch([docs["doc_id"], starts, docs["n_tokens"], pa.array(sums, pa.int64())],
                                          names=["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = spark.createDataFrame(rows, "part long, first long").repartition(max(1, len(rows)))
    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to the shared folder and list what they hold."""
    spark = docs.sparkSession
    folder = work_dir(spark, "token_files", fresh=True)
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_tokens(spark, folder, write_tokens(docs, tokenizer, folder))


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Token files of the documents table."""
    return tokenize_documents(table(spark, base, "documents"))
