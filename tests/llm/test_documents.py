"""Text operators on small made-up documents, against plain computations."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from gridfold.llm import (bitslice, decontaminate, exact_dedup, language, likelihood, mixing, quality, sharding,
                          simhash, token_files, toxicity)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size long, shard string, score string"
WORDS = "river stone garden window paper bridge yellow silent market winter".split()


def rows(n: int = 60) -> list[tuple]:
    """Invented documents: plain ones, copies, repeats, nulls, an empty, a blank and a very long one."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 40))) for _ in range(n)]
    texts += [texts[0].upper(), texts[1], texts[1] + " Extra", None, "", " \n\t", "ÉÀ ñ", "paper " * 30_000]
    made = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 0, 9, "x", "y") for i, t in enumerate(texts)]
    return made + [made[2], (None, "no number", None, "s1", 0, 9, "x", "y")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_exact_duplicates(docs, none):
    groups = defaultdict(list)
    for r in rows():
        groups[lower(r[1])].append(r[0])
    got = Counter(tuple(r) for r in exact_dedup.exact_duplicates(docs).collect())
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), i == keep, hashlib.sha256(text).hexdigest()) for i in ids)
    assert got == want
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_shards_are_gapless_and_only_new_ones_take(docs, none):
    got = sharding.shard_documents(docs, 4).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in got) == sorted((r[0] is None, r[0] or 0) for r in rows())
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 4)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    size = {r[0]: len((r[1] or "").encode()) + 1 for r in rows()}
    assert all(r["size"] == size[r.doc_id] for r in got)
    assert sharding.shard_documents(none).count() == 0


def test_weighted_shards_follow_their_weights(spark):
    shard = sharding.rendezvous_shard(sharding.F.col("id"), [1.0, 3.0])
    taken = spark.range(8000).select(shard.alias("s")).where("s = 1").count()
    assert abs(taken / 8000 - 0.75) < 0.02


def test_mix_meets_targets(docs, none):
    sized = docs.withColumn("_size", mixing.word_count(mixing.F.col("text")))
    got = mixing.mix(sized).collect()
    words = Counter()
    for r in rows():
        words[r[3]] += len(lower(r[1]).split())
    left, target = dict(zip(["s0", "s1", "s2", None], [5, 2, 1, 5])), {}
    while True:  # share out again until no source exceeds three times its size
        rest = sum(words.values()) - sum(target.values())
        over = [s for s in left if rest * left[s] / sum(left.values()) > 3 * words[s]]
        if not over:
            break
        target.update({s: 3.0 * words[s] for s in over})
        left = {s: w for s, w in left.items() if s not in over}
    target.update({s: rest * w / sum(left.values()) for s, w in left.items()})
    taken = Counter()
    for r in got:
        taken[r.source] += r._whole * r._size + r._part
        assert r._target == pytest.approx(target[r.source])
        assert r._whole * r._size + r._part <= 3 * r._size
    assert len(got) == len(rows())
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    written = mixing.mixed_documents(docs)
    assert written.columns == docs.columns
    assert sum(len(lower(r.text).split()) for r in written.collect()) == sum(taken.values())
    assert mixing.mixed_documents(none).count() == 0


@pytest.mark.parametrize("texts", [["river stone", "garden"], []])
def test_mix_keeps_sources_without_words(spark, texts):
    made = [(i, t, "full") for i, t in enumerate(texts)] + [(7, "", "bare"), (8, " \n", "bare"), (9, None, None)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    got = mixing.mix(docs.withColumn("_size", mixing.word_count(mixing.F.col("text")))).collect()
    assert sorted(r.doc_id for r in got) == [m[0] for m in made]
    assert all(r._target == r._whole * r._size + r._part == 0 for r in got if r.source != "full")
    assert mixing.mixed_documents(docs).where("source is null or source = 'bare'").count() == 0


def test_mix_meets_targets_of_few_words(spark):
    made = [(i, "river stone", "small") for i in range(8)] + [(8, "garden", "tiny"), (9, "paper " * 3000, "wide")]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    taken, target = Counter(), {}
    for r in mixing.mix(docs.withColumn("_size", mixing.word_count(mixing.F.col("text")))).collect():
        taken[r.source] += r._whole * r._size + r._part
        target[r.source] = r._target
        assert r._whole * r._size + r._part <= 3 * r._size
    assert taken == target == {"small": 48, "tiny": 3, "wide": 3017 - 51}


def test_apportionment_is_sainte_lague(spark):
    votes = {"a": 53_000, "b": 24_000, "c": 23_000, "d": 0}
    seats = Counter()
    for _ in range(31):
        best = max(sorted(votes), key=lambda p: votes[p] / (2 * seats[p] + 1))
        seats[best] += 1
    parts = spark.createDataFrame(list(votes.items()), "p string, v long")
    got = mixing.apportion(parts, "v", mixing.F.lit(31), [], ["p"]).collect()
    assert {r.p: r.quota for r in got} == {p: seats[p] for p in votes}


def test_fingerprints_and_groups(docs, none):
    def plain(text):
        words = lower(text).split()
        grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = {r[0]: plain(r[1]) for r in rows()}
    group = {i: {i} for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for i in group[b]:
                    group[i] = group[a]
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows())
    for r in got:
        assert int(r.fingerprint, 16) == prints[r.doc_id]
        assert r.component_id == min((i for i in group[r.doc_id] if i is not None), default=None)
    kept = [r.doc_id for r in simhash.distinct_documents(docs).collect()]
    assert len(kept) == len({r.component_id for r in got}) and len(set(kept)) == len(kept)
    assert simhash.distinct_documents(none).count() == 0


def test_unrelated_texts_with_one_id_are_both_kept(spark):
    river, market = "river stone garden window paper", "yellow silent market winter bridge"
    made = [(1, river), (1, market), (2, river), (3, market), (None, market)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    assert sorted(map(tuple, simhash.distinct_documents(docs).collect())) == [(1, river), (1, market)]
    assert simhash.near_duplicates(docs).where("component_id = 1").count() == len(made)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 7])
def test_bit_sliced_distances(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 1 << 63, 150, dtype=np.uint64)
    for k in range(1, 150, 2):
        flips = np.left_shift(np.uint64(1), rng.integers(0, 64, k % 9).astype(np.uint64))
        prints[k] = prints[k - 1] ^ np.bitwise_xor.reduce(flips, initial=np.uint64(0))
    i, j = bitslice.near(prints[:64], bitslice.bit_planes(prints), radius)
    close = np.bitwise_count(prints[:64, None] ^ prints[None]) <= radius
    assert {(a, b) for a, b in zip(i, j) if b < 150} == set(zip(*np.nonzero(close)))


def test_benchmark_items_are_found_in_long_texts(spark, none):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    items = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (4, "")], "item_id long, text string")
    changed = item.replace("fourteen", "end")
    texts = ["river " * 5000 + item.upper() + ", stone" * 5000, changed, " ".join(item.split()[:8]),
             "a short item here", "a short, other item", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hits = decontaminate.contained_items(docs, items)
    key = decontaminate.text_key(docs.text).alias("text_key")
    found = {(r.doc_id, r.item_id, round(r.containment, 2)) for r in docs.select("doc_id", key).join(hits, "text_key").collect()}
    assert found == {(0, 1, 1.0), (1, 1, 0.9), (3, 2, 1.0)}
    assert {r.doc_id for r in decontaminate.without_items(docs, items).collect()} == {2, 4, 5, 6}
    assert decontaminate.without_items(docs, items.limit(0)).count() == len(texts)
    assert decontaminate.contained_items(docs.limit(0), items).count() == 0


def test_contained_items_equal_brute_force(spark):
    """Random items of one to 60 words, repeated ones too, in texts that hold changed copies of them."""
    rng = random.Random(6)
    items = [(i % 70, " ".join(rng.choices(WORDS, k=rng.choice([1, 3, 5, 9, 30, 60])))) for i in range(80)] + [(99, None)]
    texts = []
    for _ in range(150):
        words = rng.choices(WORDS, k=rng.randint(0, 80))
        for _, item in rng.sample(items[:80], 2):
            words += [w if rng.random() < 0.97 else "other" for w in item.split()] + rng.choices(WORDS, k=3)
        texts.append(" ".join(words))
    texts += [texts[0], texts[1].upper(), None, ""]

    def shingles(text, size):
        words = (text or "").lower().split()
        return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}
    want = Counter()
    for doc, text in enumerate(texts):
        for item_id, item in items:
            size = min(5, len((item or "").split()))
            own = shingles(item, size) if size else set()
            if own and len(own & shingles(text, size)) >= 0.8 * len(own):
                want[doc, item_id] += 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 item", "2 hash", "3 found")
    bench = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "4 size")
    key = decontaminate.text_key(docs.text).alias("text_key")
    hits = docs.select("doc_id", key).join(decontaminate.contained_items(docs, bench), "text_key")
    assert Counter((r.doc_id, r.item_id) for r in hits.collect()) == want and len(want) > 200
    kept = decontaminate.without_items(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {doc for doc, _ in want}


def test_token_files_round_trip(docs, none, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, seen = Tokenizer.from_file(path), defaultdict(list)
    for r in rows():
        ids = tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1]
        seen[r[0]].append((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    parts = token_files.write_tokens(docs, path, str(tmp_path), length=64, sequences=4)
    got = sorted(token_files.read_tokens(docs.sparkSession, str(tmp_path), parts).collect(), key=lambda r: r.start)
    start, ids = 0, []
    for r in got:
        assert r.start == start and (r.n_tokens, r.ids_crc32) in seen[r.doc_id]
        start, ids = start + r.n_tokens, [*ids, -1 if r.doc_id is None else r.doc_id]
    assert ids == sorted(-1 if r[0] is None else r[0] for r in rows())
    assert token_files.tokenize_documents(none).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = token_files.Encoder(path)
    for text in ["It's A Test, (no), x's!! ###", "ÉTÉ, Σας ét ŠĐ;\x1c.", "a b  c\r\nd", "1st 23,4.5 日本語。",
                 "<|endoftext|> b", "“quoted,” text…"]:
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), encoder.dtype).tolist() == want


def test_likelihood_equals_plain_computation(docs, none):
    """Word by word in plain Python, with the spelling's probability from the lattice."""
    held = likelihood.id_bucket(likelihood.F.col("doc_id"), 5) == 1
    got = likelihood.document_likelihood(docs.withColumn("word", likelihood.F.lit("x")), held).collect()
    texts, seen = Counter(), defaultdict(Counter)
    train = [r for r in rows() if zlib.crc32(("" if r[0] is None else str(r[0])).encode()) % 5 != 1]
    for r in train:
        texts[r[2]] += 1
        seen[r[2]].update(lower(r[1]).split())
    everything = sum(seen.values(), Counter())
    total, known = everything.total() + len(train), len(everything) + 1
    names, start = likelihood.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    lattice = likelihood.Lattice(names)
    spelled = [w.decode() for w in everything]
    uses = lattice.expected_counts(spelled, np.ones(len(spelled)), start) + likelihood.PRIOR * np.exp(start)
    weights = np.log(uses / uses.sum())

    def expected(text):
        words = lower(text).split()
        base = sum(np.log10((everything[w] + 0.5) / (total + 0.5 * (known + 1))) for w in words)
        base += np.log10((len(train) + 0.5) / (total + 0.5 * (known + 1)))
        own = dict(zip(set(words), lattice.log_probability([w.decode() for w in set(words)], weights[None])[0]))
        parts = []
        for lang, counts in seen.items():
            tokens = counts.total() + texts[lang]
            share = (likelihood.DISCOUNT * len(counts) + 0.5) / (tokens + 1)
            score = np.log((texts[lang] + 0.5) / (len(train) + 0.5 * len(texts)) * (texts[lang] + 0.5) / (tokens + 1))
            for w in words:
                whole = max(counts[w] - likelihood.DISCOUNT, 0) / (tokens + 1)
                score += np.logaddexp(np.log(whole) if whole else -np.inf, np.log(share) + own[w])
            parts.append(score)
        return len(words) + 1, sum(w in everything for w in words) + 1, base, np.logaddexp.reduce(parts) / np.log(10)

    want = sorted((r[0] or -1, *expected(r[1])) for r in rows())
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.base_score, r.score) for r in got) == [
        pytest.approx(w, rel=1e-5) for w in want]
    assert {r.train_tokens for r in got} == {total}
    assert likelihood.document_likelihood(none, held).count() == 0


def test_likelihood_groups_texts_by_language(spark, monkeypatch):
    """Few groups share a language, and scores do not depend on the groups; made-up texts, some empty or repeated."""
    rng, kept = random.Random(8), {}
    made = [(i, " ".join(rng.choices([f"{lang}{w}" for w in WORDS] + ["42"], k=20)), lang)
            for i in range(200) for lang in ("de", "en", None)]
    made += [(1, None, "xx"), (6, "", "en"), (7, "only here", "held"), *made[:5]]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string").repartition(3)
    held = likelihood.F.col("doc_id") % 5 == 2

    def keep(df, name, stored=likelihood.stored):
        kept[name] = stored(df, name)
        return kept[name]

    monkeypatch.setattr(likelihood, "stored", keep)
    whole, split = [], []
    for size, found in ((likelihood.GROUP_BYTES, whole), (10_000, split)):
        monkeypatch.setattr(likelihood, "GROUP_BYTES", size)
        found += [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.base_score, r.score)
                  for r in likelihood.document_likelihood(docs, held).collect()]
    assert len(whole) == len(made)
    assert sorted(split) == [pytest.approx(w, rel=1e-5) for w in sorted(whole)]
    groups = {r.word.decode(): set(r.groups) for r in kept["vocabulary"].collect()}
    number = len(set.union(*groups.values()))
    assert number > 6 and len(groups["42"]) >= number - 1
    assert all(len(groups[f"{lang}river"]) <= number // 3 + 2 for lang in ("de", "en"))


def test_lattice_against_plain_recursion():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "▁ab"]
    lattice = likelihood.Lattice(pieces)
    weights = np.log(np.random.default_rng(3).dirichlet(np.ones(lattice.size)))
    value = dict(zip(pieces, np.exp(weights)))

    def total(text):
        if not text:
            return 1.0
        ends = [(n, value.get(text[:n], 0.0)) for n in range(1, 4) if n <= len(text)]
        if text[0] not in value:
            ends[0] = 1, np.exp(weights[len(pieces) + np.frombuffer(text[0].encode(), np.uint8)].sum())
        return sum(p * total(text[n:]) for n, p in ends if p)
    words = ["ab", "abba", "é", "aéb", "", "bbbbab"]
    assert lattice.log_probability(words, weights[None])[0] == pytest.approx([np.log(total("▁" + w)) for w in words])
    assert lattice.expected_counts(["b"], np.array([2.0]), weights)[[0, 2]] == pytest.approx([2, 2])


@pytest.mark.parametrize("threat, harmless", [
    ("i am killing you", "i am killing time"), ("ich töte dich", "ich töte zeit"), ("je te tuerai", "il tuerait le temps"),
    ("te mataré", "mataré el tiempo"), ("ich bringe dich um", "ich bringe dich nach hause"),
    ("they will stab him", "they will stable him"), ("i will hurt you", "it may hurt")])
def test_threats_need_a_target(threat, harmless):
    """Made-up threats in four languages, each next to a harmless clause with the same verb."""
    grammar = toxicity.ToxicityGrammar({})
    assert grammar.clause(threat) > 0 == grammar.clause(harmless)
    assert grammar.evidence(f"A bridge. {threat.capitalize()}! The window")[0] > 0


def test_grammar_weighs_clauses():
    grammar = toxicity.ToxicityGrammar({"idio": 1.0})
    plain, aimed = grammar.clause("an idiot"), grammar.clause("you are an idiot")
    assert aimed > plain > grammar.clause("he said idiot") - 0.3 and grammar.clause("she is not an idiot") < aimed
    assert grammar.clause("i will hurt you") > 0 == grammar.clause("it may hurt")
    assert grammar.evidence("A bridge. The window") == (0, 0, 0)


# The threats below are made up for the test.
@pytest.mark.parametrize("threat", ["i will kill you", "ich werde dich töten", "ich werde sie töten", "je vais te tuer",
                                    "je vais vous tuer", "te voy a matar"])
def test_threats_in_each_language(threat):
    grammar = toxicity.ToxicityGrammar({})
    assert grammar.clause(threat) == grammar.evidence(threat.capitalize() + "!")[0] == 1


def test_subjects_are_not_threatened():
    grammar = toxicity.ToxicityGrammar({})
    assert all(grammar.clause(c) == 0 for c in ["they destroy old paper", "sie schlagen einen weg vor"])


# The labels below are made up: the word "scumbag" marks toxic texts, "###" poor ones.
@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    made = []
    for i in range(600):
        words = rng.choices(WORDS, k=20)
        toxic, good = int(i % 4 == 0), int(i % 3 != 0)
        words[3] = "scumbag" if toxic else words[3]
        made.append((i, " ".join(words) if good else "### ".join(words), toxic, good))
    table = spark.createDataFrame(made + [(600, None, None, None), (601, "", None, 1)],
                                  "doc_id long, text string, toxic int, quality int")
    return table, table.where("doc_id % 5 <> 0")


@pytest.mark.parametrize("score,label,cut", [(toxicity.toxicity_score, "toxic", 0.7),
                                             (quality.quality_score, "quality", 0.3)])
def test_classifiers_on_held_out_rows(labelled, score, label, cut):
    docs, train = labelled
    got = docs.select("doc_id", label, score(likelihood.F.col("text"), docs, train).alias("s")).collect()
    assert len(got) == 602 and all(0 <= r.s <= 1 for r in got)
    held = [r for r in got if r.doc_id % 5 == 0 and r[label] is not None]
    assert sum((r.s >= cut) == r[label] for r in held) / len(held) > 0.97
    unlabelled = score(likelihood.F.col("text"), docs, train.limit(0))
    assert docs.select(unlabelled.alias("s")).where("s is null").count() == 0


def test_languages(spark, none):
    samples = {"en": "the water is under the old bridge and they were waiting",
               "de": "das wasser ist unter der alten brücke und sie haben gewartet",
               "fr": "de l'eau sous le vieux pont et ils étaient en train d'attendre"}
    rng, made = random.Random(4), []
    for i in range(240):
        lang = "en de fr".split()[i % 3]
        made.append((i, " ".join(rng.choices(samples[lang].split(), k=15)), lang))
    made += [(500, None, "en"), (501, "123 !!", "de"), (502, "", None)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    got = {r.doc_id: (r.lang, r._lang) for r in language.predict_languages(docs, docs.where("doc_id % 4 <> 0")).collect()}
    assert all(got[i][1].lang_pred == "und" and got[i][1].score == 0 for i in (500, 501, 502))
    assert all(lang == p.lang_pred and 0 < p.score <= 1 for i, (lang, p) in got.items() if i < 500)
    assert language.predict_languages(none, none).count() == 0


def test_token_ids_equal_the_tokenizers(spark):
    """Random strings with letters that normalisation splits, marks, other scripts and rare white space."""
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    letters = list("abzAZ019'.,;:!?|#$%&*- \n\t\r\x0b\x0c\x1c\x85\xa0\u3000İßéŁςǅﬁ²½Ⅷ漢가")
    letters += list("आवाज़\u095bबা\u09dcড়") + ["\u0301", "\u0307", "\u200d", "'s", "<|", "|>", "</w>"]
    rng = random.Random(2)
    for text in ("DİZİ.", "आवाज़.", "বাড়,", *("".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(20_000))):
        got = np.frombuffer(encoder.encode(text.encode()), encoder.dtype).tolist()
        assert got == encoder.tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_many_languages_share_the_sample(spark):
    """Languages made of letters of their own; digits and signs that look like letters are none."""
    words = {chr(0x100 + 8 * k): [chr(0x100 + 8 * k + j) * 2 for j in range(8)] for k in range(40)}
    rows = [(40 * n + k, " ".join(random.Random(n).choices(w, k=12)), lang)
            for n in range(6) for k, (lang, w) in enumerate(words.items())]
    rows += [(9000, "½ ² Ⅷ 12 _", None), (9001, "", None), (9002, None, None), (9003, rows[0][1], None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r._lang for r in language.predict_languages(df, df.where("doc_id >= 40")).collect()}
    assert all(got[k].lang_pred == lang for k, lang in enumerate(words)) and got[9003] == got[0]
    assert {got[k].lang_pred for k in (9000, 9001, 9002)} == {"und"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """A folder of small tables for the pipeline: copies, insults, a benchmark passage and odd rows, all made up."""
    folder, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(12)
    passage = " ".join(rng.choices(WORDS, k=30))
    texts = [" ".join(rng.choices([*WORDS, f"word{i}", f"more{i}"], k=60)) for i in range(120)]
    for i in range(0, 120, 4):
        texts[i] += ". You are a grumblehead! You grumblehead."
    texts[1], texts[2], texts[3] = texts[5], f"{texts[6]} last", f"{texts[7]} {passage} {texts[9]}"
    texts += [None, "", " \n", "long words here " * 20_000]
    rows = [(i, t, "en", "ab"[i % 2] if i % 9 else None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows + [rows[11]], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline_stages_each_do_their_work(spark, tables):
    import corpus_pipeline
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns, name
        path = f"{tables}/{name}.parquet"
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean, apart, uncontaminated, mixed = kept
    assert not clean & set(range(4, 120, 4)) and clean >= set(range(1, 120)) - set(range(0, 120, 4))
    assert clean - apart >= {5} and {1, 3, 9, 11, 123} <= apart and len(apart & {120, 121, 122}) == 1
    assert apart - uncontaminated == {3} and mixed <= uncontaminated
    tokens = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in tokens} == mixed and all(r.n_tokens > 0 for r in tokens)
    empty = spark.createDataFrame([], spark.read.parquet(f"{tables}/documents.parquet").schema)
    assert all(stage(spark, empty, tables).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_jobs_over_the_documents_table(spark, tables):
    """Each job reads every row of the table, and keeps rows it may not learn from apart."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").collect()
    ids, texts = Counter(r.doc_id for r in docs), {r.doc_id: r.text or "" for r in docs}

    def remainder(doc_id, modulus):
        return zlib.crc32(str(doc_id).encode()) % modulus

    def rows_of(job):
        found = job(spark, tables).collect()
        assert Counter(r.doc_id for r in found) == ids, job.__name__
        return found

    for job, modulus, held, cut in ((toxicity.document_toxicity, 3, 1, 0.7), (quality.document_quality, 5, 0, 0.3)):
        for r in rows_of(job):
            assert r.held_out == (remainder(r.doc_id, modulus) == held) and 0 <= r.score <= 1
            assert r.predicted == (r.score >= cut)
    bad = {r.doc_id for r in toxicity.document_toxicity(spark, tables).collect() if r.predicted}
    assert bad == set(range(0, 120, 4))
    assert all(r.held_out == (remainder(r.doc_id, 5) == 0) and (r.lang_pred == "und") == (not texts[r.doc_id].strip())
               for r in rows_of(language.document_languages))
    for r in rows_of(likelihood.score_documents):
        assert r.held_out == (remainder(r.doc_id, 5) == 1) and r.n_tokens == len(texts[r.doc_id].split()) + 1
        assert r.n_known <= r.n_tokens and r.score < 0 > r.base_score
    assert all(r.n_tokens >= 1 for r in rows_of(token_files.token_files))
    assert {r["size"] for r in rows_of(sharding.document_shards)} == {len(t.encode()) + 1 for t in texts.values()}
    groups = {r.doc_id: r.keep_id for r in rows_of(exact_dedup.duplicate_documents)}
    assert (groups[1], groups[5], groups[120], groups[121]) == (5, 5, 121, 121)
    near = {r.doc_id: r.component_id for r in rows_of(simhash.simhash_groups)}
    assert near[1] == near[5] == 1 and near[9] == 9
    taken = rows_of(mixing.mix_sources)
    assert all(0 <= r.taken <= 3 * r["size"] for r in taken) and sum(r.taken for r in taken) > 0
    assert [tuple(r) for r in decontaminate.contaminated_documents(spark, tables).collect()] == [(3, 1, 1.0)]
