"""Toxicity scores from a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, report, other. Four small
transducers read the symbols of a clause. They add weight when an insult or a threat
meets a target, and take weight away when it is negated or only reported. Composed
into one machine they give each clause its evidence, and a document's score is the
probability that follows from the evidence of its clauses.

Insults and their weights are learned: words, and word beginnings for inflected forms,
that labelled toxic documents hold far more often than clean ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Closed word classes in English, German, French and Spanish.
TARGETS = "you your yours he she they him her them du dich dir ihr euch sie tu te toi vous tú ti usted ustedes vosotros"
NEGATIONS = "not no never nobody nicht kein keine nie niemand pas jamais aucun nunca jamás nadie ningún"
REPORTS = "said says say told called calls wrote quoted sagte sagt nannte schrieb dit disait appelle écrit dijo dice llamó escribió"
THREATS = "kill hurt destroy murder töten umbringen vernichten tuer détruire frapper matar destruir golpear"

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = range(6)
SYMBOLS = range(6)
_TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
_STEM_LENGTHS = (4, 5, 6)


@dataclass(frozen=True)
class Transducer:
    """Moves between states on symbols and weighs the hits (insults and threats) it reads.

    Hits in `open` only count once a target follows in the clause.
    """

    states: int
    moves: Mapping[tuple[int, int], int]
    weights: Mapping[tuple[int, int], float]
    open: frozenset[tuple[int, int]] = frozenset()

    def step(self, state: int, symbol: int) -> tuple[int, float]:
        return self.moves.get((state, symbol), state), self.weights.get((state, symbol), 1.0)


def _within(words: int, opener: int, weight: float) -> Transducer:
    """Weighs hits that follow `opener` by at most `words` words."""
    moves = {(s, x): max(0, s - 1) for s in range(words + 1) for x in SYMBOLS}
    moves |= {(s, opener): words for s in range(words + 1)}
    return Transducer(words + 1, moves, {(s, x): weight for s in range(1, words + 1) for x in (INSULT, THREAT)})


AIMED_INSULT = Transducer(2, {(0, TARGET): 1}, {(1, INSULT): 1.25})
AIMED_THREAT = Transducer(2, {(0, TARGET): 1}, {}, frozenset({(0, THREAT)}))
NEGATED = _within(3, NEGATION, 0.4)
REPORTED = Transducer(2, {(0, REPORT): 1}, {(1, INSULT): 0.6, (1, THREAT): 0.6})


def compose(*machines: Transducer) -> tuple[list[list[int]], list[list[float]], list[list[bool]]]:
    """One machine that runs all given ones at once and multiplies their weights.

    Returns the next state, the weight and whether the hit stays open for each state and symbol;
    state 0 is the start.
    """
    states = list(product(*(range(m.states) for m in machines)))
    number = {s: i for i, s in enumerate(states)}
    steps = [[[m.step(s, x) for m, s in zip(machines, state)] for x in SYMBOLS] for state in states]
    return (
        [[number[tuple(n for n, _ in step)] for step in row] for row in steps],
        [[math.prod(w for _, w in step) for step in row] for row in steps],
        [[any((s, x) in m.open for m, s in zip(machines, state)) for x in SYMBOLS] for state in states],
    )


class Grammar:
    """The composed machine with a lexicon of learned insults."""

    def __init__(self, insults: Mapping[str, float], stems: Mapping[str, float], prior: float, threat: float = 3.0):
        self._insults, self._stems, self._prior, self._threat = insults, stems, prior, threat
        self._next, self._weight, self._open = compose(AIMED_INSULT, AIMED_THREAT, NEGATED, REPORTED)
        self._closed = {
            word: symbol
            for symbol, words in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS))
            for word in words.split()
        }
        self._known: dict[str, tuple[int, float]] = {}

    def _read(self, word: str) -> tuple[int, float]:
        weight = self._insults.get(word) or max((self._stems.get(word[:n], 0.0) for n in _STEM_LENGTHS), default=0.0)
        if weight:
            return INSULT, weight
        symbol = self._closed.get(word, OTHER)
        return symbol, self._threat if symbol == THREAT else 0.0

    def score(self, text: str | None) -> tuple[float, int]:
        """Probability that the text is toxic, and its number of clauses with evidence."""
        known = self._known
        tokens = _TOKEN.findall((text or "").lower())
        for token in set(tokens).difference(known):
            known[token] = self._read(token)
        read = [known[t] for t in tokens]
        evidence, clauses = 0.0, 0
        if any(w for _, w in read):
            state, found, held = 0, 0.0, 0.0
            for token, (symbol, weight) in zip([*tokens, "."], [*read, (OTHER, 0.0)]):
                if token in ".!?;:\n":
                    evidence += found
                    clauses += found > 0
                    state, found, held = 0, 0.0, 0.0
                else:
                    hit = weight * self._weight[state][symbol]
                    if self._open[state][symbol]:
                        held = max(held, hit)
                    else:
                        found = max(found, hit, held if symbol == TARGET else 0.0)
                    state = self._next[state][symbol]
        if len(known) > 500_000:
            known.clear()
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self._prior + evidence)))), clauses


def _features(text: str | None) -> set[str]:
    """Words of a text, and their beginnings marked with a trailing `*`."""
    words = {w for w in _TOKEN.findall((text or "").lower()) if w[0].isalpha()}
    return words | {w[:n] + "*" for w in words for n in _STEM_LENGTHS if len(w) > n}


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            counts[int(bool(toxic))].update(_features(text.as_py()))
    # A feature of clean documents alone cannot become an insult, but the same one may be
    # toxic elsewhere, so all counts are passed on.
    names = list(counts[0].keys() | counts[1].keys())
    for at in range(0, len(names), 50_000):
        part = names[at : at + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array([counts[1][n] for n in part], pa.int64()), pa.array([counts[0][n] for n in part], pa.int64())],
            ["feature", "toxic", "clean"],
        )


def learn_grammar(
    docs: DataFrame, labels: DataFrame, per_class: int = 8_000, least_docs: int = 6, least_log_odds: float = 3.0
) -> Grammar:
    """Learn the insult lexicon from labelled documents.

    `docs` has `doc_id` and `text`, `labels` has `doc_id` and `toxic` (0 or 1; null
    labels are left out). About `per_class` documents of each class are used, chosen by a
    hash of their id, so the lexicon and what reaches the driver stay bounded. With no
    labelled toxic document the lexicon is empty.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    prior = math.log((toxic + 1) / (clean + 1))
    share = F.when(F.col("toxic") == 1, per_class / max(toxic, 1)).otherwise(per_class / max(clean, 1))
    sample = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).select("doc_id", "toxic")
    sample = sample.dropDuplicates(["doc_id"])
    counts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("text", "toxic")
        .mapInArrow(_count_features, "feature string, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    n_toxic, n_clean = min(toxic, per_class), min(clean, per_class)
    odds = F.log((F.col("toxic") + 0.1) / (n_toxic + 0.2)) - F.log((F.col("clean") + 0.1) / (n_clean + 0.2))
    found = counts.filter((F.col("toxic") >= least_docs) & (odds >= least_log_odds)).select("feature", odds.alias("weight")).collect()
    weights = {r["feature"]: r["weight"] for r in found}
    return Grammar(
        {w: x for w, x in weights.items() if not w.endswith("*")},
        {w[:-1]: x for w, x in weights.items() if w.endswith("*")},
        prior,
    )


def score_toxicity(docs: DataFrame, grammar: Grammar, text: str = "text") -> DataFrame:
    """`docs` with `score` (0 to 1) and `n_toxic_clauses`; null and empty texts get the prior.

    Columns of those names that `docs` already has are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    @F.arrow_udf("struct<score:double,n_toxic_clauses:long>")
    def scored(texts: pa.Array) -> pa.Array:
        rows = [shared.value.score(t.as_py()) for t in texts]
        scores, clauses = zip(*rows) if rows else ((), ())
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(clauses, pa.int64())], ["score", "n_toxic_clauses"])

    out = docs.withColumn("__scored", scored(F.col(text)))
    return out.withColumns({c: F.col("__scored")[c] for c in ("score", "n_toxic_clauses")}).drop("__scored")
