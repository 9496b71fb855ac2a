"""Toxicity by a weighted finite-state grammar over clauses.

Five small transducers read the words of a clause: insults, threats, whom they
aim at, negation and reported speech.  They are composed into one machine that
walks them together and adds their weights, so "you are an idiot" weighs more
than "idiot", and "he never said 'idiot'" less.  Which words insult is learned
from labelled texts as word beginnings; the other classes are short word lists.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfold.llm.common import id_bucket
from gridfold.llm.sampling import best_cut, calibrated, labelled_texts
from gridfold.sources.tables import table

# Word classes in English, French, German and Spanish.
# Threats are verb beginnings, each with the endings that leave it the same verb.
THREATS = {
    "kill": "- s ed ing", "hurt": "- s ing", "destroy": "- s ed ing", "beat": "- s en ing", "shoot": "- s ing",
    "stab": "- s bed bing", "murder": "- s ed ing", "strangl": "e es ed ing",
    "tu": "er erai era erons eront é ée", "frapp": "e es er erai era erons", "détrui": "re rai ra rons s t",
    "étrangl": "e er erai era erons",
    "töt": "e en et est ete eten", "schlag": "e en", "schläg": "t st", "vernicht": "e en et est", "umbring": "e en t",
    "erwürg": "e en t st", "erschieß": "e en t",
    "mat": "ar aré ará aremos arán aría o ando", "golpe": "ar aré ará aremos o ando", "destru": "ir iré irá iremos yo",
}
THREAT_WORDS = frozenset(stem + end.strip("-") for stem, ends in THREATS.items() for end in ends.split())
BRINGING = frozenset("bring bringe bringen bringt".split())  # with "um" after the target: German "umbringen"
TARGETS = frozenset("you your yours he she they them him her vous tu toi vos ton du ihr sie "
                    "tú ti usted ustedes vosotros".split())
# Targets that may stand before the threat; other ones are subjects there ("they destroy") unless a speaker comes first.
OBJECTS = frozenset("te dich dir euch".split())
SPEAKERS = frozenset("ich wir je nous yo".split())
NEGATIONS = frozenset("not no never isn't aren't don't without nicht kein keine nie ne pas jamais nunca".split())
REPORTS = frozenset("said says wrote called claimed quoted told dit écrit sagte schrieb nannte dijo escribió".split())

WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
CLAUSE_END = re.compile(r"[.!?;:\n|]")
STEMS = range(4, 8)  # lengths of word beginnings tried
CLASSES = OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, OBJECT, SPEAKER, BRING, ABOUT = range(10)


@dataclass
class Transducer:
    """Arcs ``(state, word class) -> (state, weight)``; other classes keep the state at no weight."""

    arcs: dict
    final: dict = field(default_factory=dict)  # state -> weight at the clause's end; others 0
    start: object = 0

    def step(self, state, symbol) -> tuple:
        return self.arcs.get((state, symbol), (state, 0.0))


INSULTS = Transducer({(0, INSULT): (1, 1.0), (1, INSULT): (2, 0.5)})
THREATENING = Transducer({(0, THREAT): (1, 0.0), (1, TARGET): (2, 1.0), (1, OBJECT): (2, 1.0),
                          (0, OBJECT): (3, 0.0), (3, THREAT): (2, 1.0),
                          (0, SPEAKER): (4, 0.0), (4, THREAT): (1, 0.0), (4, TARGET): (3, 0.0), (4, OBJECT): (3, 0.0),
                          (0, BRING): (5, 0.0), (4, BRING): (5, 0.0), (5, OBJECT): (6, 0.0), (6, ABOUT): (2, 1.0)})
AIMED = Transducer({(0, TARGET): (1, 0.0), (0, OBJECT): (1, 0.0), (0, INSULT): (2, 0.0),
                    (1, INSULT): (3, 0.3), (2, TARGET): (3, 0.3), (2, OBJECT): (3, 0.3)})
NEGATED = Transducer({(0, NEGATION): (1, 0.0), (1, INSULT): (2, -0.3), (1, THREAT): (2, -0.6)})
REPORTED = Transducer({(0, REPORT): (1, 0.0), (1, INSULT): (2, -0.3), (1, THREAT): (2, -0.4)})


def compose(*machines: Transducer) -> Transducer:
    """One transducer that walks all ``machines`` over the same words and adds their weights."""
    start = tuple(m.start for m in machines)
    arcs, final, open_states = {}, {}, [start]
    while open_states:
        state = open_states.pop()
        if state in final:
            continue
        final[state] = sum(m.final.get(s, 0.0) for m, s in zip(machines, state))
        for symbol in CLASSES:
            steps = [m.step(s, symbol) for m, s in zip(machines, state)]
            following = tuple(s for s, _ in steps)
            arcs[state, symbol] = following, sum(w for _, w in steps)
            open_states.append(following)
    return Transducer(arcs, final, start)


def word_stems(word: str) -> set[str]:
    """The word as a whole (marked by a closing blank) and its beginnings."""
    return {word + " ", *(word[:n] for n in STEMS if n <= len(word))}


def learn_insults(texts: list[str], toxic: np.ndarray, least: float = 0.008, odds: float = 2.0) -> dict[str, float]:
    """Word beginnings and whole words far likelier in toxic texts, with weights from 0 to 1.

    They occur in a share of ``least`` of the toxic texts, and in three of them.  A
    beginning stands for all longer ones that tell no more than it does.
    """
    counts = Counter(), Counter()
    for text, label in zip(texts, toxic):
        words = set(WORD.findall(text.lower()))
        counts[int(label)].update({stem for word in words for stem in word_stems(word)})
    clean, bad = max(1, int((toxic == 0).sum())), max(1, int((toxic == 1).sum()))
    found = {}
    for stem, n in sorted(counts[1].items(), key=lambda x: (len(x[0]), x[0])):
        log = np.log((n + 0.5) / (bad + 1)) - np.log((counts[0][stem] + 0.5) / (clean + 1))
        if n >= max(3, least * bad) and log > odds and not any(found.get(stem[:k], -9) > log - 1 for k in STEMS if k < len(stem)):
            found[stem] = log
    most = max(found.values(), default=1.0)
    return {stem: log / most for stem, log in found.items()}


class ToxicityGrammar:
    """The composed grammar with learned insults; texts without their beginnings are passed over quickly."""

    def __init__(self, insults: dict[str, float]):
        self.insults = insults
        self.machine = compose(INSULTS, THREATENING, AIMED, NEGATED, REPORTED)
        self.finder = ahocorasick.Automaton()
        for word in [s.strip() for s in insults] + sorted(THREAT_WORDS | BRINGING):
            self.finder.add_word(word, len(word))
        self.finder.make_automaton()

    def _insult(self, word: str) -> float:
        return max((self.insults.get(stem, 0.0) for stem in word_stems(word)), default=0.0)

    def clause(self, text: str) -> float:
        """Weight of one lower-cased clause; 0 if it neither insults nor threatens."""
        state, total, insult = self.machine.start, 0.0, 0.0
        for word in WORD.findall(text):
            strength = self._insult(word)
            symbol = (INSULT if strength else THREAT if word in THREAT_WORDS else TARGET if word in TARGETS
                      else OBJECT if word in OBJECTS else SPEAKER if word in SPEAKERS
                      else NEGATION if word in NEGATIONS else REPORT if word in REPORTS
                      else BRING if word in BRINGING else ABOUT if word == "um" else OTHER)
            state, weight = self.machine.step(state, symbol)
            insult = max(insult, strength)
            total += weight
        threat = state[1] == 2
        total += self.machine.final[state]
        return max(0.0, total) * (1.0 if threat else insult)

    def evidence(self, text: str) -> tuple[float, float, float]:
        """Of a text's matched clauses: the heaviest, their sum (log), and the sum for each 100 characters.

        A clause that is repeated counts once.
        """
        text = text.lower()
        clauses, end = set(), -1
        for last, length in self.finder.iter(text):
            first = last - length + 1
            if first < end or first and text[first - 1].isalnum():
                continue  # in a clause already read, or inside a word
            begin = max(end, 0)
            for mark in CLAUSE_END.finditer(text, begin, first):
                begin = mark.end()
            closing = CLAUSE_END.search(text, first)
            end = closing.start() if closing else len(text)
            clauses.add(text[begin:end])
        weights = sorted(map(self.clause, clauses))
        total = sum(weights)
        return max(weights, default=0.0), float(np.log1p(total)), min(3.0, 100 * total / (len(text) + 100))


class ToxicityModel:
    """Insults learned from two thirds of the texts; the rest weigh the evidence and place the cut."""

    def __init__(self, texts: list[bytes], labels: np.ndarray, cut: float):
        texts, check = [t.decode("utf-8", "replace") for t in texts], np.arange(len(texts)) % 3 == 0
        self.at = cut
        self.grammar = ToxicityGrammar(learn_insults([t for t, c in zip(texts, check) if not c], labels[~check]))
        seen, y = np.array([self.grammar.evidence(t) for t, c in zip(texts, check) if c]), labels[check]
        x = np.column_stack([np.ones(len(seen)), seen])
        share = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (y == 0).sum()))
        self.weights = np.zeros(x.shape[1])
        for _ in range(30):  # Newton's method, slightly regularised
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (share * (p - y)) + 1e-3 * self.weights
            bend = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(x.shape[1])
            self.weights -= np.linalg.solve(bend, slope)
        self.cut = best_cut(x @ self.weights, y)

    def score(self, texts: list[str | None]) -> np.ndarray:
        seen = np.array([self.grammar.evidence(t or "") for t in texts]).reshape(-1, 3)
        return calibrated(self.weights[0] + seen @ self.weights[1:], self.cut, self.at)


def toxicity_score(text: Column, docs: DataFrame, labels: DataFrame, cut: float = 0.7,
                   per_label: int = 4000) -> Column:
    """Toxicity of ``text`` from 0 to 1; ``cut`` is where toxic texts begin.

    ``labels`` has doc_id and toxic (1: toxic); texts come from ``docs``.  About
    ``per_label`` rows of each label are learned from.  Null counts as an empty
    text, which has nothing toxic.  If only one label is known, every text gets 0.
    Equal texts get equal scores, and a text of any length is read whole; an
    empty table gives no rows.
    """
    texts, known = labelled_texts(docs, labels, "toxic", per_label)
    if len(set(known.tolist())) < 2:
        return F.lit(0.0)
    model = docs.sparkSession.sparkContext.broadcast(ToxicityModel(texts, known, cut))

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd
        return pd.Series(model.value.score(texts.tolist()))
    return score(text)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of the documents table, learned from two thirds of its labelled rows."""
    docs, labels = table(spark, base, "documents"), table(spark, base, "labels")
    held_out = id_bucket(F.col("doc_id"), 3) == 1
    score = toxicity_score(F.col("text"), docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
                .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
