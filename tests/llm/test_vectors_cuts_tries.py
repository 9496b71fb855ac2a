"""Embedding links, infill cuts and conversation tries on small made-up rows, against plain computations."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridfold.llm import infill, metric_join, prefix_trie


def plain_links(rows: list[tuple], threshold: float) -> Counter:
    """Links and components of all pairs, one by one."""
    def cosine(a, b):
        if not a or not b or len(a) != len(b) or any(x is None or not math.isfinite(x) for x in a + b):
            return -2.0
        a, b = (np.array(v) / max(1e-308, *map(abs, v)) for v in (a, b))
        size = np.linalg.norm(a) * np.linalg.norm(b)
        return float(a @ b / size) if size else -2.0

    links = [[j for j, b in enumerate(rows) if j != i and cosine(a[1], b[1]) >= threshold] for i, a in enumerate(rows)]
    out = Counter()
    for i, row in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        first = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out[row[0], len(links[i]), first, row[0] == first] += 1
    return out


@pytest.fixture
def small_cells(monkeypatch):
    """Cells of few vectors and cores of few copies, so that small tables are split like large ones."""
    monkeypatch.setattr(metric_join, "HOME_BYTES", 12 * 6 * 20)
    monkeypatch.setattr(metric_join, "DENSE", 5)
    monkeypatch.setattr(metric_join, "CELLS", 64)


def test_vector_links_equal_all_pairs(spark, small_cells):
    rng = np.random.default_rng(3)
    spots = rng.normal(size=(9, 6))
    made = [spots[i % 9] + rng.normal(size=6) * (0.02 if i % 9 < 4 else 0.35) for i in range(260)]
    rows = [(1000 - i, [float(x) for x in v]) for i, v in enumerate(made)]
    rows += [(2000, rows[0][1]), rows[5], (None, rows[7][1]), (2001, None), (2002, []), (2003, [0.0] * 6),
             (2004, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2005, [math.nan] * 6), (2006, [math.inf] + [0.0] * 5),
             (2007, [1e200] * 6), (2008, [1.0] * 6), (2009, [1.0] * 5), (2010, [1.0] * 5), (2011, [-1e-300] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 row", "2 home", "3 links")
    got = metric_join.linked_vectors(df.repartition(3), threshold=0.9)
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert Counter(tuple(r) for r in got.collect()) == plain_links(rows, 0.9)


def test_vector_links_of_copies_floats_and_empty_tables(spark, small_cells):
    same = [(i, [1.0, 2.0, 3.0]) for i in range(150)] + [(500, [-1.0, 0.0, 0.0])]
    df = spark.createDataFrame(same, "vec_id long, embedding array<float>")
    assert Counter(tuple(r) for r in metric_join.linked_vectors(df).collect()) == plain_links(same, 0.9)
    assert metric_join.linked_vectors(df.where("vec_id < 0")).count() == 0
    blank = df.selectExpr("vec_id", "cast(null as array<float>) embedding").where("vec_id < 2")
    assert {tuple(r) for r in metric_join.linked_vectors(blank).collect()} == {(0, 0, 0, True), (1, 0, 1, True)}


@pytest.mark.parametrize("steps", [[1], [3, 1], [1] * 3000, [2, 90_000] * 40, list(range(1, 400)), []])
def test_rank_index_gives_exact_offsets(steps):
    offsets = np.cumsum([0, *steps])
    index = infill.RankIndex(offsets)
    assert index.offsets(np.arange(len(offsets))).tolist() == offsets.tolist()
    assert index.residuals.dtype == np.int8


def texts() -> list[tuple]:
    """Invented texts with the odd cases: null, empty, blank lines, markers, other scripts, very long."""
    rng = random.Random(4)
    made = ["".join(rng.choice(["é b\n", "\n", "cd ef", "漢字 ", "\r\n", "x\n"]) for _ in range(rng.randint(1, 60)))
            for _ in range(60)]
    made += [None, "", "\n", "no end", "has <S> inside\nit", "$1 \\ $\n{2}", "line of words\n" * 40_000]
    return [(i, t) for i, t in enumerate(made)] + [(3, made[3]), (None, "no\nnumber\n")]


@pytest.mark.parametrize("unit, pattern", [("line", r"[^\n]*\n|[^\n]+"),
                                           ("word", r"[^ \t-\r]+[ \t-\r]*|^[ \t-\r]+")])
def test_infill_moves_the_middle_and_back(spark, unit, pattern):
    df = spark.createDataFrame(texts(), "doc_id long, text string").selectExpr("*", "1 n", "'x' form", "'y' output")
    cut = df.select("doc_id", "text", infill.infill(df.text, df.doc_id, unit=unit, rate=80).alias("cut"))
    rows = cut.select("*", infill.restored(cut["cut.output"].cast("string"), cut["cut.form"]).alias("back")).collect()
    forms = Counter()
    for r in rows:
        text, got = r.text or "", r.cut
        units = re.findall(pattern, text)
        drawn = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(drawn[k:k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form, output = ("plain", text) if not text or "<S>" in text or h[2] % 100 >= 80 else (
            ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 50 else
            ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}"))
        spans = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert (got.n, got.form, bytes(got.output).decode()) == (len(units), form, output)
        assert (got.prefix_chars, got.middle_chars) == spans and r.back == text
        forms[form] += 1
    assert len(forms) == 3 and df.where("doc_id < 0").select(infill.infill(df.text, df.doc_id)).count() == 0


def plain_trie(rows: list[tuple], block: int, shared: int) -> Counter:
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()}
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, own in talks.items():
        h = zlib.crc32(str(conv).encode()) % max(1, shared)
        turns = (*talks.get(conv - conv % block, [])[:h], *own[h:])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    out = Counter()
    for node, convs in members.items():
        children = [n for n in below[node] if len(n) == len(node) + 1]
        leaves = sum(len(below[n]) == 1 for n in below[node])
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below[node] if n)
        ids = ",".join(map(str, sorted(ends[node]))).encode()
        out[min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), leaves,
            saved, hashlib.sha256(ids).hexdigest()] += 1
    return out


@pytest.mark.parametrize("block, shared", [(1, 0), (20, 4)])
def test_trie_equals_plain_trie(spark, block, shared):
    """The turns are made up for the test."""
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", "helper", None]), rng.choice(["hello there", "yes", "", None, "go on now"]))
            for c in range(90) if c not in (20, 41) for t in range(rng.randint(1, 7))]
    rows += [(200 + c, t, "user", "the same words") for c in range(40) for t in range(3)]
    rows += [(5, None, "user", "before all"), (None, 1, "user", "no number"), (7, 90, "user", "word " * 50_000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr(
        "*", "1 depth", "'x' node", "3 words").repartition(5)
    got = prefix_trie.prefix_trie(df, block, shared)
    assert Counter(tuple(r) for r in got.collect()) == plain_trie(rows, block, shared)
    assert prefix_trie.prefix_trie(df.where("conv_id < 0")).count() == 0


def test_node_table_gives_every_digest_its_own_slot():
    digests = np.frombuffer(b"".join(hashlib.md5(b"%d" % i).digest() for i in range(20_000)), np.uint64)
    known = prefix_trie.NodeTable(np.concatenate([digests[:30_000], digests[:400]]))
    slots = known.slots(digests)
    assert sorted(slots[:15_000].tolist()) == list(range(15_000)) and (slots[15_000:] == -1).all()
