"""Toxicity by weighted finite-state patterns over the clauses of a text.

A lexicon gives words a class: insults are learned from labelled documents, the other classes
are short lists. A clause passes two transducers. The first finds threats: someone who speaks of
themselves, an intent, a violent act and a person, or what is dear to one, as its object, in the
orders that English, German, French and Spanish use. The second remembers, for a few words, that
it saw a target ("you"), a negation or a verb of reported speech, and marks the insults and
threats that follow; it is composed of one transducer for each mark. A marked insult or threat is
a match, with a weight that its marks raise or lower, and the score comes from the strongest
match of each clause.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_migrate.functions.sizing import bounded_broadcast
from warehouse_migrate.llm.blocks import map_texts
from warehouse_migrate.session import checkpointed

#: Word classes other than insults, in English, German, French and Spanish.
TARGETS = "yours he she they du ihr sie er tu toi il elle ils tú ti usted él ella ellos"
NEGATIONS = "not never no nobody isn't aren't don't nicht nie kein keine niemals pas jamais aucun aucune nunca jamás tampoco"
REPORTS = "said says wrote writes called calls claimed quoted sagte schrieb nannte behauptete dit écrit appelé affirmé dijo escribió llamó afirmó"
#: Words of a threat. A vow is a speaker with an intent; a strike is an act with its object.
THREAT_WORDS = {
    "speaker": "i i'm we we're wir nous",
    "intent": "will going gonna shall want werden allons",
    "vow": "i'll we'll werde vais voy vamos",
    "act": "kill hurt destroy strangle stab shoot murder burn break smash crush cut hit punch choke bury",
    "beat": "beat",
    "up": "up",
    "late act": "töten umbringen verprügeln erschießen erwürgen anzünden tuer frapper étrangler poignarder brûler matar golpear apuñalar estrangular quemar",
    "strike": "matarte golpearte apuñalarte estrangularte quemarte mataros matarlo matarla",
    "person": "you him her them dich euch ihn dir te vous",
    "owner": "your his their dein deine deinen ihre ton ta tes votre su sus",
    "dear": "house home family kids children son daughter wife husband mother father face head neck bones car dog cat haus familie kinder auto maison famille enfants voiture casa familia hijos coche",
}
#: Orders that make a threat, and how many other words may stand before each part.
THREATS = [
    [*start, *end]
    for start in (["speaker", "intent"], ["vow"])
    for end in (["act", "person"], ["act", "owner", "dear"], ["beat", "person", "up"], ["person", "late act"], ["owner", "dear", "late act"], ["strike"])
] + [["person", "vow", "late act"]]
GAPS = {"intent": 2, "act": 3, "beat": 3, "late act": 3, "strike": 3, "vow": 0}
GAP = 1

MOST_LABELLED = 20_000
#: Weight of a threat before any label is seen, and how many documents that belief counts for.
THREAT_WEIGHT, THREAT_BELIEF = 4.0, 5
#: Chance of one false insult among this many words, and the least log-likelihood ratio of an insult.
VOCABULARY, CHANCE = 1_000_000, 0.05
LEAST_WEIGHT = 4.5
#: How many words a mark reaches, and what it does to the weight of a match.
MARKS = {"target": (4, 1.25), "negation": (3, 0.5), "report": (12, 0.6)}

#: Counts threats among the words; no word holds a blank.
A_THREAT = "a threat"

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE = re.compile(r"[.!?;:,\n]+")

Arcs = dict[tuple[object, str], tuple[object, str]]


@dataclass(frozen=True)
class Transducer:
    """Reads a symbol in a state, moves to a state and writes a symbol."""

    start: object
    arcs: Arcs

    def matches(self, symbols: list[str]) -> Iterator[tuple[int, str]]:
        """Positions and symbols written for insults and threats."""
        state = self.start
        for at, symbol in enumerate(symbols):
            state, written = self.arcs[state, symbol]
            if written.startswith(("insult", "threat")):
                yield at, written


    def written(self, symbols: list[str]) -> list[str]:
        """What is written for each symbol."""
        state, found = self.start, []
        for symbol in symbols:
            state, out = self.arcs[state, symbol]
            found.append(out)
        return found


class ThreatArcs(dict):
    """Arcs of the transducer for ``THREATS``, worked out when a text first needs them.

    A state holds every threat begun: its number, the parts seen and how many words it may still skip.
    """

    def __missing__(self, at: tuple[frozenset[tuple[int, int, int]], str]) -> tuple[object, str]:
        state, symbol = at
        out = "target" if symbol in ("person", "owner") else "word" if symbol in THREAT_WORDS else symbol
        # Of equal beginnings the one that may skip most words says it all.
        begun = {}
        for n, parts, left in sorted(state):
            if left:
                begun[n, parts] = left - 1
        for n, parts in {(n, parts) for n, parts, _ in state} | {(n, 0) for n in range(len(THREATS))}:
            if THREATS[n][parts] == symbol:
                if parts + 1 == len(THREATS[n]):
                    self[at] = frozenset(), "threat"
                    return self[at]
                begun[n, parts + 1] = GAPS.get(THREATS[n][parts + 1], GAP)
        self[at] = frozenset((n, parts, left) for (n, parts), left in begun.items()), out
        return self[at]


def threat_finder() -> Transducer:
    """Writes a threat where one is complete, a target for other persons and owners, and a plain word for its other parts."""
    return Transducer(frozenset(), ThreatArcs())


def marker(name: str, reach: int, alphabet: set[str]) -> Transducer:
    """After the symbol ``name``, add that mark to insults and threats within ``reach`` words."""
    arcs: Arcs = {}
    for left in range(reach + 1):
        for symbol in alphabet:
            hit = symbol.startswith(("insult", "threat"))
            arcs[left, symbol] = (reach if symbol == name else max(0, left - 1), f"{symbol}+{name}" if hit and left else symbol)
    return Transducer(0, arcs)


def compose(one: Transducer, other: Transducer) -> Transducer:
    """The transducer that feeds what ``one`` writes to ``other``."""
    arcs: Arcs = {}
    start = (one.start, other.start)
    todo, seen = [start], {start}
    symbols = {symbol for _, symbol in one.arcs}
    while todo:
        a, b = todo.pop()
        for symbol in symbols:
            next_a, middle = one.arcs[a, symbol]
            next_b, written = other.arcs[b, middle]
            arcs[(a, b), symbol] = ((next_a, next_b), written)
            if (next_a, next_b) not in seen:
                seen.add((next_a, next_b))
                todo.append((next_a, next_b))
    return Transducer(start, arcs)


def pattern_grammar() -> Transducer:
    """Targets, negation and reported speech in one transducer."""
    alphabet = {"word", "insult", "threat", *MARKS}
    grammar = None
    for name, (reach, _) in MARKS.items():
        machine = marker(name, reach, alphabet)
        alphabet = {written for _, written in machine.arcs.values()}
        grammar = compose(grammar, machine) if grammar else machine
    return grammar


@dataclass(frozen=True)
class ToxicityModel:
    """``insults``: word -> log-likelihood ratio of toxic against clean documents; ``threat``: that of a threat; ``prior``: log-odds of toxic."""

    insults: dict[str, float]
    prior: float
    threat: float = THREAT_WEIGHT


def word_classes(insults: Iterable[str] = ()) -> dict[str, str]:
    """Class of each word that has one."""
    lists = {"report": REPORTS, "negation": NEGATIONS, "target": TARGETS, **THREAT_WORDS}
    return {word: name for name, words in lists.items() for word in words.split()} | {word: "insult" for word in insults}


#: A text without one of these holds no threat.
ACTS = frozenset(word for name in ("act", "beat", "late act", "strike") for word in THREAT_WORDS[name].split())


def has_threat(body: str, finder: Transducer, classes: dict[str, str]) -> bool:
    """Whether a clause of the lower-case text ``body`` is a threat."""
    clauses = (WORD.findall(clause) for clause in CLAUSE.split(body))
    return any("threat" in finder.written([classes.get(word, "word") for word in words]) for words in clauses if not ACTS.isdisjoint(words))


def usable_labels(labels: DataFrame) -> DataFrame:
    """Keys and labels of the documents that are marked toxic or clean."""
    return labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()


def log_odds(docs: DataFrame, labels: DataFrame) -> float:
    """Log-odds of toxic among all labelled documents."""
    sizes = {row.toxic: row["count"] for row in docs.select("doc_id").join(usable_labels(labels), "doc_id").groupBy("toxic").count().collect()}
    return math.log((sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + 0.5))


def labelled_sample(labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """Keys and labels of up to ``most`` documents of each class, the same ones every time."""
    ranked = usable_labels(labels)
    parts = [ranked.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for y in (0, 1)]
    return parts[0].unionByName(parts[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", most: int = MOST_LABELLED) -> ToxicityModel:
    """Learn the insults from labelled documents.

    A word is an insult if toxic documents hold it so often that chance is ruled out (Chernoff
    bound) for every word of the vocabulary at once, and if the same holds when it is counted only
    once between the same two neighbours. Without toxic labels there are none. Words and threats are
    counted in up to ``most`` documents of each class, which also bounds the number of insults; the
    log-odds of toxic come from all labelled documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
        finder, classes = threat_finder(), word_classes()
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                body = (text.as_py() or "").lower()
                words = {"", *WORD.findall(body)}
                seen[toxic].update(words)
                if not ACTS.isdisjoint(words) and has_threat(body, finder, classes):
                    seen[toxic][A_THREAT] += 1
        words = list(seen[0].keys() | seen[1].keys())
        for i in range(0, len(words), 50_000):
            part = words[i : i + 50_000]
            yield pa.RecordBatch.from_pydict({"word": part, "toxic": [seen[1][w] for w in part], "clean": [seen[0][w] for w in part]})

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for toxic, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = ["", *WORD.findall((body.as_py() or "").lower()), ""]
                rows += [(word, f"{words[i]} {words[i + 2]}", toxic) for i, word in enumerate(words[1:-1]) if word in candidates]
            word, around, toxic = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(around, pa.string()), pa.array(toxic, pa.int32())], ["word", "around", "toxic"])

    sample = bounded_broadcast(labelled_sample(labels, most), 2 * most, bound=2 * most)
    texts = docs.join(sample, "doc_id").select(F.col("toxic").cast("int"), text)
    counted = checkpointed(map_texts(texts, count, "word string, toxic bigint, clean bigint").groupBy("word").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")))
    # The empty word stands for the documents themselves.
    totals = {row.word: (row.t, row.c) for row in counted.where(F.col("word").isin("", A_THREAT)).collect()}
    toxic, clean = totals.get("", (0, 0))
    prior = log_odds(docs, labels)
    if not toxic or not clean:
        return ToxicityModel({}, prior)
    candidates = {row.word for row in telling(counted.where(~F.col("word").isin("", A_THREAT)), toxic, clean).collect()}
    # Copies of one toxic document repeat all its words, but always between the same neighbours.
    around = map_texts(texts, surround, "word string, around string, toxic int").distinct()
    places = around.groupBy("word").agg(F.count(F.when(F.col("toxic") == 1, 1)).alias("t"), F.count(F.when(F.col("toxic") == 0, 1)).alias("c"))
    return ToxicityModel({row.word: row.weight for row in telling(places, toxic, clean).collect()}, prior, threat_weight(*totals.get(A_THREAT, (0, 0)), toxic, clean))


def threat_weight(t: int, c: int, toxic: int, clean: int) -> float:
    """Log-likelihood ratio of a threat found in ``t`` of ``toxic`` and ``c`` of ``clean`` documents, starting from ``THREAT_WEIGHT``."""
    belief = THREAT_BELIEF / (toxic + clean)
    return max(0.0, math.log((t / toxic + belief * math.exp(THREAT_WEIGHT / 2)) / (c / clean + belief * math.exp(-THREAT_WEIGHT / 2))))


def telling(counts: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Words found ``t`` times in toxic and ``c`` times in clean text more often than chance allows, with their ``weight``."""
    t, c, n, base = F.col("t"), F.col("c"), F.col("t") + F.col("c"), toxic / (toxic + clean)
    evidence = F.when(t > 0, t * F.log(t / n / base)).otherwise(0.0) + F.when(c > 0, c * F.log(c / n / (1 - base))).otherwise(0.0)
    weight = F.log((t + 0.5) / (toxic + 1)) - F.log((c + 0.5) / (clean + 1))
    found = counts.where(t > n * base).select("word", weight.alias("weight"), evidence.alias("evidence"))
    return found.where((F.col("evidence") > math.log(VOCABULARY / CHANCE)) & (F.col("weight") > LEAST_WEIGHT))


def score_text(text: str | None, model: ToxicityModel, finder: Transducer, grammar: Transducer, classes: dict[str, str]) -> tuple[float, int]:
    """Score of a whole text in 0..1 and the number of its matched clauses."""
    body = (text or "").lower()
    total, matched = 0.0, 0
    words = set(WORD.findall(body))
    if not (ACTS.isdisjoint(words) and model.insults.keys().isdisjoint(words)):
        for clause in CLAUSE.split(body):
            words = WORD.findall(clause)
            strongest = 0.0
            for at, match in grammar.matches(finder.written([classes.get(word, "word") for word in words])):
                kind, *marks = match.split("+")
                weight = model.threat if kind == "threat" else model.insults[words[at]]
                strongest = max(strongest, weight * math.prod(MARKS[mark][1] for mark in marks))
            total += strongest
            matched += strongest > 0
    logit = model.prior + total if matched else model.prior - 2
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit)))), matched


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: Column, text: str = "text") -> DataFrame:
    """``doc_id`` (from ``key``), ``score`` and ``matched_clauses`` of each whole text; null texts score like empty ones."""
    classes = word_classes(model.insults)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, grammar = threat_finder(), pattern_grammar()
        for batch in batches:
            found = [score_text(body.as_py(), model, finder, grammar, classes) for body in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in found], pa.float64()), pa.array([m for _, m in found], pa.int32())],
                ["doc_id", "score", "matched_clauses"],
            )

    return map_texts(docs.select(key.cast("long").alias("doc_id"), F.col(text)), score, "doc_id bigint, score double, matched_clauses int")
