"""Shared openings of conversations, as a trie of their turns.

Every distinct sequence of first turns is a node.  Conversations are dealt into
shards; each shard keeps its nodes in a table without gaps: a minimal perfect
hash gives every prefix digest a slot of its own, and numbers lie in flat arrays
by slot.  A node's totals are sums over conversations, so the totals of shards
add up, and a very common opening never has to fit in one shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfold.llm.common import stored, word_count
from gridfold.sources.tables import table

ROOT = bytes(16)
SHARD_ROWS = 500_000  # turns of a shard, about
STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
PREFIXES = "conv_id long, depth long, node binary, parent binary, words long, ends boolean"


class NodeTable:
    """Slots 0 to n - 1 for n distinct digests of 16 bytes.

    Level by level, digests are hashed to twice as many bits as there are
    digests left; those alone on their bit stay, the others go on.  A digest's
    slot is the number of set bits before its own.  ``slots`` compares the whole
    digest with the one stored in its slot.
    """

    def __init__(self, digests: np.ndarray):
        keys = np.unique(digests.reshape(-1, 2), axis=0)
        self.ranks, self.digests = [], np.zeros_like(keys)
        first, left = 0, keys
        while len(left):
            at = self._hash(left, len(self.ranks), 2 * len(left))
            bits = np.bincount(at, minlength=2 * len(left)) == 1
            ranks = np.where(bits, first + np.cumsum(bits) - 1, -1)
            alone = bits[at]
            self.digests[ranks[at[alone]]] = left[alone]
            self.ranks.append(ranks)
            first, left = first + int(alone.sum()), left[~alone]

    def __len__(self) -> int:
        return len(self.digests)

    @staticmethod
    def _hash(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        x = (keys[:, 0] + np.uint64(level)) * STEPS[1] ^ keys[:, 1]
        x = (x ^ x >> np.uint64(31)) * STEPS[0]
        return ((x ^ x >> np.uint64(29)) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for digests that are not in the table."""
        keys = digests.reshape(-1, 2)
        out = np.full(len(keys), -1)
        for level, ranks in enumerate(self.ranks):
            left = np.flatnonzero(out < 0)
            out[left] = ranks[self._hash(keys[left], level, len(ranks))]
        found = out >= 0
        found[found] = (self.digests[out[found]] == keys[found]).all(axis=1)
        return np.where(found, out, -1)


def _packed(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def _binary(digests: np.ndarray) -> pa.Array:
    return pa.array([d.tobytes() for d in digests], pa.binary())


def prefixes(turns: DataFrame, block: int, shared: int) -> DataFrame:
    """One row for the root and one for each turn of every rebuilt conversation.

    Conversation c starts with the first h turns of the one that opens its block
    of ``block`` ids, then goes on with its own turns after its first h;
    h is crc32(c) modulo ``shared`` (0 or 1: conversations stay as they are).
    A node's digest covers its parent's digest and its turn, so equal digests
    mean equal sequences.  Rows are read one after another in the order of
    their conversations; no conversation is held in memory.
    """
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256))
    first = F.col("conv_id") - F.pmod("conv_id", F.lit(block))
    taken = F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(max(1, shared)))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", first.alias("first"), taken.alias("taken"), digest.alias("digest"),
        word_count(F.col("text")).alias("words"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, opening, opens, conv, node, depth, place = [], [], None, None, ROOT, 0, 0

        def step(digest: bytes, words: int) -> None:
            nonlocal node, depth
            parent, depth = node, depth + 1
            node = hashlib.blake2b(parent + digest, digest_size=16).digest()
            out.append([conv, depth, node, parent, words, False])

        def batch_of(rows: list) -> pa.RecordBatch:
            columns = zip(*rows)
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                   names=["conv_id", "depth", "node", "parent", "words", "ends"])

        for batch in batches:
            for c, first, taken, digest, words in zip(*(batch[n].to_pylist() for n in (
                    "conv_id", "first", "taken", "digest", "words"))):
                if c != conv:
                    if out:
                        out[-1][-1] = True
                    if first != opens:
                        opens, opening = first, []
                    conv, node, depth, place = c, ROOT, 0, 0
                    out.append([c, 0, ROOT, None, 0, False])
                    if c != first:
                        for turn in opening[:taken]:
                            step(*turn)
                place += 1
                if c == first:
                    if place < shared:
                        opening.append((digest, words))
                    step(digest, words)
                elif place > taken:
                    step(digest, words)
            if len(out) > 1:
                yield batch_of(out[:-1])
                out = out[-1:]
        if out:
            out[-1][-1] = True
            yield batch_of(out)

    order = ["first", "conv_id", F.asc_nulls_first("turn"), "digest"]
    return rows.repartition("first").sortWithinPartitions(*order).mapInArrow(chain, PREFIXES)


def _count(shard: pa.Table) -> pa.Table:
    """A shard's nodes with the conversations through each and ending at each."""
    nodes = _packed(shard["node"])
    known = NodeTable(nodes)
    slot, conv = known.slots(nodes), shard["conv_id"].to_numpy()
    n, ends = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
    smallest = np.full(len(known), np.iinfo(np.int64).max)
    np.add.at(n, slot, 1)
    np.add.at(ends, slot, shard["ends"].to_numpy().astype(np.int64))
    np.minimum.at(smallest, slot, conv)
    one = np.zeros(len(known), np.int64)
    one[slot] = np.arange(len(slot))  # a row of each node
    taken = shard.select(["shard", "depth", "parent", "words"]).take(pa.array(one))
    return pa.table([taken["shard"], _binary(known.digests), taken["parent"], taken["depth"], taken["words"],
                     pa.array(smallest), pa.array(n), pa.array(ends)],
                    names=["shard", "node", "parent", "depth", "words", "conv_id", "n", "n_ends"])


def _accumulate(shard: pa.Table) -> pa.Table:
    """What a shard adds to the totals of its nodes: children, leaves and saved words below each.

    A node counts in the shard that owns it; in others it only leads on to its parents.
    """
    nodes = _packed(shard["node"])
    known = NodeTable(nodes)
    slot = known.slots(nodes)

    def flat(name: str) -> np.ndarray:
        out = np.zeros(len(known), np.int64)
        out[slot] = shard[name].to_numpy().astype(np.int64)
        return out

    parents = np.full((len(known), 2), 0, np.uint64)
    parents[slot] = _packed(pa.chunked_array([[p or ROOT for p in shard["parent"].to_pylist()]], pa.binary()))
    depth, own, n, conv = flat("depth"), flat("own"), flat("n_convs"), flat("conv_id")
    up = known.slots(parents)
    leaves, saved = own * (n == flat("n_ends")), own * (n - 1) * flat("words")
    children = np.zeros(len(known), np.int64)
    np.add.at(children, up[depth > 0], own[depth > 0])
    order = np.argsort(depth, kind="stable")
    starts = np.searchsorted(depth[order], np.arange(depth.max() + 2)) if len(depth) else [0]
    for level in range(len(starts) - 2, 0, -1):  # deepest first
        at = order[starts[level]:starts[level + 1]]
        np.add.at(leaves, up[at], leaves[at])
        np.add.at(saved, up[at], saved[at])
    parent = pa.array(conv[up], mask=depth == 0)
    return pa.table([_binary(known.digests), pa.array(depth), pa.array(conv), parent, pa.array(n),
                     pa.array(children), pa.array(leaves), pa.array(saved)],
                    names=["node", "depth", "conv_id", "parent_conv_id", "n_convs",
                           "n_children", "n_leaves", "saved_tokens"])


def _listed(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, in ascending order, read one after another."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashed, done = None, None, []
        for batch in batches:
            nodes, convs = batch["node"].to_pylist(), batch["conv_id"].to_pylist()
            for at, conv in zip(nodes, convs):
                if at != node:
                    if node is not None:
                        done.append((node, hashed.hexdigest()))
                    node, hashed = at, hashlib.sha256(b"%d" % conv)
                else:
                    hashed.update(b",%d" % conv)
            yield pa.record_batch([pa.array([d[0] for d in done], pa.binary()),
                                   pa.array([d[1] for d in done], pa.string())], names=["node", "ends_sha256"])
            done = []
        if node is not None:
            yield pa.record_batch([[node], [hashed.hexdigest()]], names=["node", "ends_sha256"])

    return (ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
                .mapInArrow(digest, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, block: int = 1, shared: int = 0) -> DataFrame:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    One row for each node: conv_id (its smallest member), depth, parent_conv_id
    (null for the root), n_convs (conversations that start with it), n_children,
    n_leaves and saved_tokens (words that need no second reading if each
    node's turn is read once, summed over its subtree) and ends_sha256 (digest
    of the ids that end there).  ``block`` and ``shared`` let conversations
    open with turns of another, see ``prefixes``.

    Turns are ordered by turn, null first, ties by content.  A null role or text
    is empty; rows without a conv_id are left out; repeated rows are turns of
    their own.  An empty table has no nodes.  A shard holds whole conversations,
    so the longest one (about 100 bytes a turn) must fit in a task.
    """
    found = stored(prefixes(turns, block, shared), "conversation_prefixes")
    shards = max(1, -(-found.count() // SHARD_ROWS), found.sparkSession.sparkContext.defaultParallelism)
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(shards)).cast("int")
    parts = stored(found.withColumn("shard", shard).groupBy("shard").applyInArrow(
        _count, "shard int, node binary, parent binary, depth long, words long, conv_id long, n long, n_ends long"),
        "prefix_shards")
    nodes = stored(parts.groupBy("node").agg(
        F.min(F.struct("conv_id", "shard")).alias("owner"), F.sum("n").alias("n_convs"),
        F.sum("n_ends").alias("n_ends")), "prefix_nodes")
    owned = parts.select("shard", "node", "parent", "depth", "words").join(nodes, "node").select(
        "shard", "node", "parent", "depth", "words", "n_convs", "n_ends", F.col("owner.conv_id").alias("conv_id"),
        (F.col("owner.shard") == F.col("shard")).alias("own"))
    sums = owned.groupBy("shard").applyInArrow(
        _accumulate, "node binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
                     "n_children long, n_leaves long, saved_tokens long")
    same = ["depth", "conv_id", "parent_conv_id", "n_convs"]
    total = sums.groupBy("node").agg(*(F.max(c).alias(c) for c in same),
                                     *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return (total.join(_listed(found.where("ends")), "node", "left")
                 .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                         F.coalesce("ends_sha256", none).alias("ends_sha256")))


def conversation_trie(spark: SparkSession, base: str) -> DataFrame:
    """Trie of the conversations table, whose blocks of 20 ids share up to three opening turns."""
    return prefix_trie(table(spark, base, "conversations"), block=20, shared=4)
