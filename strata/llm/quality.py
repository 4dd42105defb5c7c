"""Document quality: logistic regression on hashed word n-grams, trained online.

A text becomes a sparse vector of hashed one- and two-word features. Follow-the-
regularised-leader updates learn one weight for each hash bucket from labelled documents;
a score is the logistic function of a sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.inputs import DOCUMENT_COLUMNS, read_table

#: Hash buckets, and so weights, of a model: 2 MB of doubles.
BUCKETS = 1 << 18
#: At most so many labelled documents train a model, those with the smallest hash of their id.
TRAINING_ROWS = 24_000
#: Models trained side by side, whose weights are averaged, and passes over each one's documents.
SHARDS, PASSES = 6, 5

TOKEN = re.compile(r"\w+|[^\w\s]")


class Features:
    """Turns texts into hashed n-gram vectors; remembers the hashes of words seen before."""

    def __init__(self, most_words: int = 500_000):
        self.hashes: dict[str, int] = {}
        self.most_words = most_words

    def codes(self, text: str) -> np.ndarray:
        words, known = TOKEN.findall(text), self.hashes
        if len(known) > self.most_words:
            known.clear()
        for w in [w for w in set(words) if w not in known]:
            shape = "^" if w.isupper() and len(w) > 1 else ""
            known[w] = crc32((shape + w.lower()).encode()) | (bool(shape) << 32)
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Buckets and values of a text: log-damped counts, scaled to length one."""
        codes = self.codes(text)
        word = (codes & np.uint64(0xFFFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
        pairs = (word[:-1] ^ (word[1:] >> np.uint64(7))) * np.uint64(0xD6E8FEB86659FD93)
        capitals = (codes >> np.uint64(32)) * np.uint64(0xA24BAED4963EE407)
        every = np.concatenate([word, pairs, capitals[capitals > 0]]) >> np.uint64(46)
        buckets, counts = np.unique(every.astype(np.int64), return_counts=True)
        values = 1 + np.log(counts)
        return buckets, values / (np.sqrt((values**2).sum()) or 1)


def logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


class FollowTheLeader:
    """FTRL-proximal logistic regression; weight 0 is the intercept."""

    def __init__(self, rate: float = 0.5, damping: float = 1.0, l1: float = 0.002, l2: float = 0.1):
        self.rate, self.damping, self.l1, self.l2 = rate, damping, l1, l2
        self.z, self.n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / ((self.damping + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, buckets: np.ndarray, values: np.ndarray, label: int, importance: float = 1.0) -> None:
        at, x = np.append(buckets + 1, 0), np.append(values, 1.0)
        w = self.weights(at)
        g = (logistic(w @ x) - label) * importance * x
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.rate * w
        self.n[at] = n + g * g


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn from texts with labels.quality 0 or 1; labels needs doc_id and quality.

    Uses at most `rows` labelled ids, those whose hash is smallest, so the same documents are
    taken however the tables are stored. Rows with a null or other label teach nothing; ids
    labelled twice teach twice. Both labels weigh the same in total, however rare one is.
    Without any label all weights are zero and every score 0.5.
    """
    taught = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    taught = taught.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    counts = dict(taught.groupBy("label").count().collect())
    importance = {label: sum(counts.values()) / (2 * n) for label, n in counts.items()}
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(taught, "doc_id")
    order = F.xxhash64("doc_id", F.lit(1))
    shards = texts.repartition(SHARDS, F.pmod(order, F.lit(SHARDS))).sortWithinPartitions(order, "text", "label")

    def fit(batches: Iterator) -> Iterator:
        features, model, taken = Features(), FollowTheLeader(), []
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                buckets, values = features.vector(text)
                taken.append((buckets.astype(np.int32), values.astype(np.float32), label, importance[label]))
        for _ in range(PASSES):
            for example in taken:
                model.learn(*example)
        seen = len(taken)
        w = model.weights(slice(None))
        used = np.flatnonzero(w)
        yield pd.DataFrame({"at": used, "weight": w[used] * seen, "seen": seen})
        yield pd.DataFrame({"at": [-1], "weight": [0.0], "seen": [seen]})

    sums = shards.select("text", "label").mapInPandas(fit, "at long, weight double, seen long")
    # One row for each bucket at most, whatever the size of the corpus.
    found = sums.groupBy("at").agg(F.sum("weight").alias("weight"), F.sum("seen").alias("seen")).toPandas()
    weights = np.zeros(BUCKETS + 1)
    total = found.loc[found["at"] == -1, "seen"].sum()
    found = found[found["at"] >= 0]
    weights[found["at"].to_numpy(np.int64)] = found["weight"].to_numpy() / max(total, 1)
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 from 0.5 on) to every row of docs.

    The score depends on the text alone; null counts as empty and gets the intercept's score.
    Existing columns of those two names are replaced.
    """
    docs = docs.drop("score", "predicted")
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features, w = Features(), model.value
        for texts in batches:
            vectors = (features.vector(t or "") for t in texts)
            yield pd.Series([logistic(w[b + 1] @ v + w[0]) for b, v in vectors], dtype="float64")

    return docs.withColumn("score", scores("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels and held out from the rest."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    weights = train(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score(docs.select("doc_id", "text"), weights).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that the classifier accepts, with their columns unchanged."""
    return score(docs.select(*DOCUMENT_COLUMNS), train(docs, labels)).filter("predicted = 1").select(*DOCUMENT_COLUMNS)
