"""Toxicity of documents: terms of abuse, misspelled ones too, weighed by whether they are quoted.

The lexicon is learnt from labelled documents: words, and stems that words begin with, which toxic
texts hold far more often than others. Its terms form a trie. Intersected with the trie, Levenshtein
automata accept every word within an edit or two of a term; they run as one deterministic
automaton, whose states are made when a text first needs them. A window around each term tells
abuse from quotation, and logistic regression turns both into a score.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.inputs import read_table, stored

#: At most so many labelled documents are learnt from, those with the smallest hash of their id.
TRAINING_ROWS = 24_000
#: Letters of a stem, and labelled toxic texts that must hold a term.
STEM_LETTERS, LEAST_TEXTS = range(4, 11), 4
#: Letters that a term needs for each edit that it forgives.
LETTERS_PER_EDIT = 5
#: Words before and after a term in which quotation marks around it are looked for.
WINDOW = 12

WORD = re.compile(r"[^\W\d_]+")
MARKS = "\"“”„«»"
TOKEN = re.compile(rf"[^\W\d_]+|[{MARKS}]")


# ------------------------------------------------------------------ automaton
class Lexicon:
    """Terms as a trie, searched by one lazily built automaton for all words within reach of a term.

    A term that ends in `$` is a whole word, any other a stem. The first letter must be right.
    """

    MOST_STATES = 50_000

    def __init__(self, terms: list[str]):
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int | None] = [None]
        self.reach = [0]
        for number, term in enumerate(terms):
            node = 0
            for letter in term.rstrip("$"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                    self.reach.append(0)
                node = self.children[node][letter]
                self.reach[node] = max(self.reach[node], self.edits(term))
            # A stem also covers the word that equals it.
            if self.ends[node] is None or not term.endswith("$"):
                self.ends[node] = number
        self.restart()

    @staticmethod
    def edits(term: str) -> int:
        return min(2, len(term.rstrip("$")) // LETTERS_PER_EDIT)

    def restart(self) -> None:
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.found: list[tuple] = []
        self.state(frozenset())
        self.start = self.state(frozenset([(0, 0)]))

    def state(self, places: frozenset) -> int:
        """The number of a state: the trie nodes that a word may have come to, each with its edits so far."""
        if places not in self.numbers:
            self.numbers[places] = len(self.states)
            self.states.append(places)
            self.steps.append({})
            ends = [(edits, self.ends[node]) for node, edits in places if self.ends[node] is not None and edits <= self.edits(self.terms[self.ends[node]])]
            stems = [e for e in ends if not self.terms[e[1]].endswith("$")]
            self.found.append((min(stems, default=None), min(ends, default=None)))
        return self.numbers[places]

    def step(self, state: int, letter: str) -> int:
        after = {}

        def reached(node: int, edits: int) -> None:
            if edits <= self.reach[node] and edits < after.get(node, 3):
                after[node] = edits
                for child in self.children[node].values():  # a letter left out
                    reached(child, edits + 1)

        for node, edits in self.states[state]:
            if letter in self.children[node]:
                reached(self.children[node][letter], edits)
            if node:
                reached(node, edits + 1)  # a letter too many
                for child in self.children[node].values():  # another letter
                    reached(child, edits + 1)
        self.steps[state][letter] = number = self.state(frozenset(after.items()))
        return number

    def match(self, word: str) -> tuple[int, int] | None:
        """(edits, term number) of the closest term that a lower-case word is a form of."""
        if len(self.states) > self.MOST_STATES:
            self.restart()
        state, stem = self.start, None
        for letter in word:
            state = self.steps[state].get(letter, -1) if letter in self.steps[state] else self.step(state, letter)
            if not state:
                return stem
            here = self.found[state][0]
            if here is not None and (stem is None or here < stem):
                stem = here
        whole = self.found[state][1]
        return min((m for m in (stem, whole) if m is not None), default=None)


class Matcher:
    """Terms in texts, with a memory of words seen before."""

    def __init__(self, terms: list[str], most_words: int = 200_000):
        self.lexicon, self.seen, self.most_words = Lexicon(terms), {}, most_words

    def hits(self, text: str) -> Counter:
        """How often each (term, edits, quoted) stands in a text."""
        text, seen = text.lower(), self.seen
        if len(seen) > self.most_words:
            seen.clear()
        words = set(WORD.findall(text))
        for word in words:
            if word not in seen:
                seen[word] = self.lexicon.match(word)
        if not any(map(seen.__getitem__, words)):
            return Counter()
        tokens, found = TOKEN.findall(text), Counter()
        marks = [place for place, token in enumerate(tokens) if token in MARKS]
        for place, token in enumerate(tokens):
            hit = seen.get(token)
            if hit:
                # Plain marks open and close in turn; curly ones tell by themselves.
                after = bisect(marks, place)
                quoted = 0 < after < len(marks) and place - marks[after - 1] <= WINDOW >= marks[after] - place
                if quoted:
                    opening = tokens[marks[after - 1]]
                    quoted = opening in "“„«" or (opening == '"' and after % 2 == 1)
                found[hit[1], hit[0], quoted] += 1
        return found


# ------------------------------------------------------------------ learning
def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """text and label of at most `rows` labelled ids; only the chosen ids travel, never the texts."""
    taught = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("label"))
    taught = taught.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(taught), "doc_id").select("text", "label").distinct()


def units(text: str) -> set[str]:
    """The words of a text, marked by `$`, and the stems that they begin with."""
    words = set(WORD.findall(text.lower()))
    return {w + "$" for w in words if len(w) > 2} | {w[:n] for w in words for n in STEM_LETTERS if n <= len(w)}


def _divergence(p: float, q: float) -> float:
    return (p * log(p / q) if p else 0.0) + ((1 - p) * log((1 - p) / (1 - q)) if p < 1 else 0.0)


def learn_terms(texts: DataFrame, toxic: int, clean: int) -> list[str]:
    """Words and stems that mark toxic texts beyond chance, none contained in another.

    Their number is bounded by that of the labelled texts, as each needs several of its own.
    """

    def count(batches: Iterator[pd.DataFrame], wanted: set[str] | None) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(units(text) if wanted is None else units(text) & wanted)
        yield pd.DataFrame(found.items(), columns=["unit", "n"]).astype({"unit": str, "n": "int64"})

    def counts(label: int, least: int, wanted: set[str] | None = None) -> dict[str, int]:
        part = texts.where(F.col("label") == label).select("text").mapInPandas(lambda b: count(b, wanted), "unit string, n long")
        return dict(part.groupBy("unit").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect())

    in_toxic = counts(1, LEAST_TEXTS)
    in_clean = counts(0, 1, set(in_toxic))
    base, surprise = toxic / (toxic + clean), log(len(in_toxic) + 1) + 3
    scored = []
    for unit, t in in_toxic.items():
        n = t + in_clean.get(unit, 0)
        if t / n > max(0.5, base) and n * _divergence(t / n, base) >= surprise:
            scored.append((-n * _divergence(t / n, base), unit))
    kept: set[str] = set()
    covered: set[str] = set()
    for _, unit in sorted(scored):
        stem = unit.rstrip("$")
        if stem in covered or any(stem[:i] in kept or stem[:i] + "$" == unit and unit in kept for i in range(1, len(stem) + 1)):
            continue
        kept.add(unit)
        covered.update(stem[:i] for i in range(1, len(stem) + 1))
    return sorted(kept)


def features(hits: Counter, weight) -> list[float]:
    """Evidence in a text: a constant, its strongest term, all terms together, and all that are quoted."""
    terms: dict[bool, set] = {False: set(), True: set()}
    for term, edits, quoted in hits:
        terms[quoted].add((term, edits))
    open_weights = [weight(*t) for t in terms[False]]
    return [1.0, max(open_weights, default=0.0), float(np.log1p(sum(open_weights))), float(np.log1p(sum(weight(*t) for t in terms[True])))]


def _weight(toxic: float, clean: float, ratio: float) -> float:
    return max(0.0, log((toxic + 0.5) / (clean + 0.5)) - log(ratio))


def fit(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards zero except for its constant."""
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], dict, np.ndarray]:
    """(terms, weights by term and edits, coefficients) learnt from texts with labels.toxic 0 or 1.

    Other labels teach nothing; equal texts with one label teach once. Without texts of both labels there are no terms, and
    every score is the share of toxic texts among the labelled, 0 if there are none.
    """
    texts = stored(labelled_texts(docs, labels, rows), "toxicity-examples")
    sizes = dict(texts.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return [], {}, np.array([30.0 if toxic else -30.0, 0, 0, 0])
    terms = learn_terms(texts, toxic, clean)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(terms)
        for batch in batches:
            hits = [[f"{t} {e} {int(q)}" for t, e, q in matcher.hits(text)] for text in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "hits": hits})

    # One row for each example at most.
    found = texts.mapInPandas(find, "label int, hits array<string>").where("size(hits) > 0").collect()
    examples = [(r["label"], Counter({(int(t), int(e), q == "1"): 1 for t, e, q in map(str.split, r["hits"])})) for r in found]
    held = Counter((label, term, edits) for label, hits in examples for term, edits in {h[:2] for h in hits})
    ratio = toxic / clean

    def without(label: int):
        """Weights as they would be without one text of this label, so that no example vouches for itself."""
        return lambda t, e: _weight(held[1, t, e] - (label == 1), held[0, t, e] - (label == 0), ratio)

    silent = [sizes[label] - sum(1 for found_label, _ in examples if found_label == label) for label in (0, 1)]
    x = np.array([features(hits, without(label)) for label, hits in examples] + [[1.0, 0, 0, 0]] * sum(silent))
    y = np.array([label for label, _ in examples] + [0] * silent[0] + [1] * silent[1])
    weights = {(t, e): _weight(held[1, t, e], held[0, t, e], ratio) for _, t, e in held}
    return terms, weights, fit(x, y)


def score(docs: DataFrame, model: tuple) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 from 0.3 on) to every row of docs.

    The score depends on the text alone; a null text counts as empty, and has the score of one without any term.
    Existing columns of those two names are replaced.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms, weights, w = shared.value
        matcher = Matcher(terms)
        for texts in batches:
            x = np.array([features(matcher.hits(t or ""), lambda *t: weights.get(t, 0.0)) for t in texts]).reshape(len(texts), -1)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) if len(texts) else [], dtype="float64")

    return docs.withColumn("score", scores("text")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from three quarters of the labels and held out from the rest."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
