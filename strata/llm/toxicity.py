"""Toxicity scores from a weighted finite-state grammar over clauses.

Each word of a clause belongs to a class: insult, threat, target, negation,
reported speech, or none. Four small transducers read the classes in turn and
are composed into one: it notes whether a clause attacks, whom, and whether
the attack is denied or merely quoted. What kinds of attack a text holds, not
single words, makes its score. Insults are learned from labelled documents,
as whole words or as stems; so are the weights.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import written
from strata.llm.labelled import labelled_sample

#: Labelled documents to learn from, at most.
SAMPLE = 20_000
#: Letters of a stem.
STEMS = (4, 5, 6, 7, 8)
WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[.!?;:\n]+")

TARGETS = "you your yours he she they them his her their du dich dein ihr sie er tu toi ton vous ils elle usted ustedes ellos tú".split()
NEGATIONS = "not never no nobody isn aren nicht kein keine nie ne pas jamais nunca jamás".split()
REPORTS = "said says say called calls wrote quoted reported sagte schrieb nannte dit écrit appelle dijo escribió llamó".split()
THREATS = "kill killing murder strangle stab töten umbringen tuer égorger matar matarte".split()
OTHER, TARGET, NEGATION, REPORT, THREAT, INSULT = range(6)
CLASSES = {w: c for c, words in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS)) for w in words}

# Each transducer: the state after reading a class, by state; state 0 is the start.
ATTACK = {THREAT: {0: 2, 1: 2, 2: 2}, INSULT: {0: 1, 1: 1, 2: 2}}
AIMED = {TARGET: {0: 1, 1: 1}}
DENIED = {NEGATION: {0: 1, 1: 1, 2: 2}, INSULT: {0: 2, 1: 1, 2: 2}, THREAT: {0: 2, 1: 1, 2: 2}}  # only before the attack
QUOTED = {REPORT: {0: 1, 1: 1, 2: 2}, INSULT: {0: 2, 1: 1, 2: 2}, THREAT: {0: 2, 1: 1, 2: 2}}
PARTS = ((ATTACK, 3), (AIMED, 2), (DENIED, 3), (QUOTED, 3))


def compose(parts=PARTS) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """One table of next states by state and class, and what each state says about its parts."""
    states = list(product(*(range(n) for _, n in parts)))
    number = {s: i for i, s in enumerate(states)}
    table = np.zeros((len(states), 6), dtype=np.int64)
    for state, word in product(states, range(6)):
        table[number[state], word] = number[tuple(part.get(word, {}).get(s, s) for (part, _), s in zip(parts, state))]
    return table, states


TABLE, STATES = compose()
NEXT = TABLE.tolist()
#: Kinds of attack: insult or threat, aimed or not, and denied or quoted or neither.
KINDS = 6


def _kind(state: int) -> int | None:
    attack, aimed, denied, quoted = STATES[state]
    if not attack:
        return None
    return 4 + (attack == 2) if 1 in (denied, quoted) else 2 * (attack == 2) + aimed


@dataclass
class ToxicGrammar:
    words: frozenset[str]
    stems: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def __post_init__(self):
        self.needles = [*self.words, *self.stems, *THREATS]

    def attacks(self, text: str | None) -> list[int]:
        """How many clauses of each kind of attack a text holds."""
        found = [0] * KINDS
        text = (text or "").lower()
        if not any(needle in text for needle in self.needles):
            return found
        for clause in CLAUSE.split(text):
            if any(needle in clause for needle in self.needles):
                state = 0
                for word in WORD.findall(clause):
                    insult = word in self.words or (self.stems and word.startswith(self.stems))
                    state = NEXT[state][INSULT if insult else CLASSES.get(word, OTHER)]
                if (kind := _kind(state)) is not None:
                    found[kind] += 1
        return found

    def score(self, attacks: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(_levels(attacks) @ np.array(self.weights) + self.intercept)))


def _levels(attacks: np.ndarray) -> np.ndarray:
    """Insults, those aimed at someone, threats, those aimed, and denied or quoted ones; more clauses add ever less."""
    n = np.asarray(attacks, dtype=np.float64).reshape(-1, KINDS)
    return np.log2(1 + np.column_stack([n[:, 0] + n[:, 1], n[:, 1], n[:, 2] + n[:, 3], n[:, 3], n[:, 4], n[:, 5]]))


def _forms(word: str) -> set[str]:
    """A word and its stems, which end in a star."""
    return {word, *(word[:n] + "*" for n in STEMS if len(word) >= n)}


def _terms(sample: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each word and stem occurs, and after how many different words in toxic ones.

    Copies of a text repeat the words before a term; an insult follows any word.
    The number is exact up to a few and stops at 64.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, clean, after = Counter(), Counter(), Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = WORD.findall((text or "").lower())
                (toxic if label else clean).update(set().union(*map(_forms, set(words))))
                if label:
                    for before, word in set(zip(["", *words], words)):
                        bit = 1 << (zlib.crc32(before.encode()) & 63)
                        for form in _forms(word):
                            after[form] |= bit
            terms = list(toxic | clean)
            bits = np.array([after[t] for t in terms], dtype=np.uint64).view(np.int64)
            yield pa.record_batch([pa.array(terms, pa.string()), pa.array([toxic[t] for t in terms], pa.int64()), pa.array([clean[t] for t in terms], pa.int64()), pa.array(bits)], names=["term", "toxic", "clean", "after"])

    counted = sample.mapInArrow(count, "term string, toxic bigint, clean bigint, after bigint").groupBy("term")
    return counted.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_count(F.bit_or("after")).alias("after"))


def chosen_terms(found: dict[str, int]) -> tuple[set[str], set[str]]:
    """Words and stems that cover all telling terms, given how many toxic texts hold each.

    A stem gives way to a longer form that accounts for most of its texts; what
    a remaining stem covers is left out.
    """
    bare = {t: t.rstrip("*") for t in found}
    longer: dict[str, int] = {}
    for term, n in found.items():
        for size in STEMS:
            if (stem := bare[term][:size] + "*") != term and len(bare[term]) >= size:
                longer[stem] = max(longer.get(stem, 0), n)
    stems = {bare[t] for t in found if t.endswith("*") and longer.get(t, 0) < 0.8 * found[t]}
    stems -= {s for s in stems if any(s[:n] in stems for n in STEMS if n < len(s))}
    return {t for t in found if not t.endswith("*") and not any(t[:n] in stems for n in STEMS)}, stems


def _fit_weights(attacks: np.ndarray, labels: np.ndarray) -> tuple[tuple[float, ...], float]:
    """Logistic regression by Newton steps, drawn towards a weight of 2 for open attacks and 0 for others.

    Aiming an attack at someone never makes it weigh less.
    """
    x = np.column_stack([_levels(attacks), np.ones(len(labels))])
    prior, pull = np.array([2.0, 0.5, 2.0, 0.5, 0.0, 0.0, -2.5]), np.array([1.0] * KINDS + [0.1])
    free = np.ones(KINDS + 1, dtype=bool)
    while True:
        w, own = np.where(free, prior, 0.0), x[:, free]
        for _ in range(25):
            p = 1 / (1 + np.exp(-x @ w))
            w[free] -= np.linalg.solve((own * (p * (1 - p))[:, None]).T @ own + np.diag(pull[free]), own.T @ (p - labels) + (pull * (w - prior))[free])
        if not (w[[1, 3]] < 0).any():
            return tuple(w[:KINDS].tolist()), float(w[KINDS])
        free[[1, 3]] &= w[[1, 3]] >= 0


def fit_grammar(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = SAMPLE) -> ToxicGrammar:
    """Learn insults and weights from up to ``most`` labelled documents; equal texts count once.

    A word or stem is an insult if nine in ten texts with it are toxic, and if
    it follows so many different words in them as chance would hardly give any term.
    """
    sample = written(labelled_sample(docs, labels, label, most).groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"), F.max("label").alias("label")).select("text", "label"), "toxic-sample")
    totals = sample.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    share = min(0.5, max(0.01, (totals["toxic"] or 0) / max(1, totals["n"])))
    terms = written(_terms(sample), "toxic-terms")
    enough = int(np.ceil(np.log(0.01 / max(1, terms.count())) / np.log(share)))
    telling = terms.where((F.col("after") >= enough) & (F.col("toxic") >= 9 * F.col("clean")))
    words, stems = chosen_terms({r["term"]: r["toxic"] for r in telling.select("term", "toxic").collect()})
    grammar = ToxicGrammar(frozenset(words), tuple(sorted(stems)), (0.0,) * KINDS, 0.0)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([grammar.attacks(t) for t in batch.column(0).to_pylist()], pa.list_(pa.int64())), batch.column(1).cast(pa.int64())], names=["attacks", "label"])

    kinds = sample.mapInArrow(match, "attacks array<bigint>, label bigint").toPandas()  # at most `most` rows of seven numbers
    grammar.weights, grammar.intercept = _fit_weights(np.array(kinds["attacks"].tolist()).reshape(-1, KINDS), (kinds["label"] > 0).to_numpy(dtype=np.float64))
    return grammar


def with_toxicity(docs: DataFrame, grammar: ToxicGrammar) -> DataFrame:
    """``doc_id``, ``score`` and ``attacks`` (clauses of each kind) for every whole text; null scores as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            attacks = [grammar.attacks(t) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(grammar.score(np.array(attacks))), pa.array(attacks, pa.list_(pa.int64()))], names=["doc_id", "score", "attacks"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, attacks array<bigint>")
