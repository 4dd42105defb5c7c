"""Finding benchmark items in training documents, edited copies included.

Word n-grams of an item are its seeds. Where a document holds a seed, the passage around it
is aligned with the item by the Smith-Waterman method, which allows changed, added and missing
words. The score is the share of the item's words that the best alignment gains. Every passage
that can reach the score of a leak holds a seed: only so many n-grams are left out, the most
common ones, as such a passage is bound to share and one more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.inputs import DOCUMENT_COLUMNS, read_table, stored

#: Most words in a seed; short items have shorter ones.
SEED_WORDS = 3
#: A passage is a leak from this score on.
LEAK = 0.6
#: What a matching word gains; a differing or skipped word costs as much as it gains.
MATCH, MISMATCH, GAP = 1.0, -1.0, -1.0
#: Bits of the filter that finds seeds in documents: 2 MB, whatever the number of items.
FILTER_BITS = 1 << 24
#: Words from which on coded texts are hashed; text by text, most of the time would go into starting array operations.
WORDS_AT_ONCE = 50_000

WORD = re.compile(r"\w+")


class Words(dict):
    """32-bit codes of a text's lower-case words; remembers the words seen before."""

    def __init__(self, most: int = 500_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: str) -> int:
        code = self[word] = crc32(word.encode())
        return code

    def __call__(self, text: str | None) -> np.ndarray:
        words = WORD.findall((text or "").lower())
        if len(self) > self.most:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint32, len(words))

    def groups(self, texts: pd.Series) -> Iterator[tuple[int, list[np.ndarray]]]:
        """The coded texts in groups of about WORDS_AT_ONCE words, with the place of each group's first text."""
        first, group, size = 0, [], 0
        for place, text in enumerate(texts, 1):
            group.append(self(text))
            size += len(group[-1])
            if size >= WORDS_AT_ONCE or place == len(texts):
                yield first, group
                first, group, size = place, [], 0


def shared_grams(length: int, n: int) -> int:
    """How many of an item's n-grams a passage with the score of a leak holds at least.

    Each edit costs the score one word and parts the matching words once more, and each part has
    n - 1 n-grams fewer than words. Most are lost when all words match and others stand between.
    """
    edits = int((1 - LEAK) * length + 1e-9)
    return length - (n - 1) * (edits + 1)


def seed_words(length: int) -> int:
    """Words in the seeds of an item: as many as leave every leak at least one n-gram."""
    return next(n for n in range(SEED_WORDS, 0, -1) if n == 1 or shared_grams(length, n) > 0)


def grams(words: np.ndarray, n: int) -> np.ndarray:
    """64-bit hashes of the n-grams of a word sequence; a shorter sequence has none."""
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        out = (out ^ words[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def item_grams(items: DataFrame) -> DataFrame:
    """Distinct n-grams of each item (item_id, text): size, times in the item, and the item's words.

    `spare` is how many n-grams of the item can be left out without losing a leak.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = Words()
        for batch in batches:
            rows = []
            for item_id, text in zip(batch["item_id"], batch["text"]):
                words = code(text)
                n = seed_words(len(words))
                spare = shared_grams(len(words), n) - 1
                rows += [(item_id, gram, n, times, spare, words.astype(np.int64)) for gram, times in zip(*np.unique(grams(words, n), return_counts=True))]
            yield pd.DataFrame(rows, columns=["item_id", "gram", "size", "times", "spare", "item_words"])

    # Items without an id are told apart by their text.
    known = items.select(F.coalesce(F.col("item_id").cast("long"), F.xxhash64("text")).alias("item_id"), "text").distinct()
    return known.mapInPandas(run, "item_id long, gram long, size int, times long, spare long, item_words array<long>")


def bit_filter(seeds: DataFrame) -> np.ndarray:
    """A bit for each possible low part of a gram's hash, set where a seed has it; of fixed size."""
    bit = F.pmod(F.col("gram"), F.lit(FILTER_BITS))
    words = seeds.groupBy(F.floor(bit / 32).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(gram, {FILTER_BITS}) % 32 as int))")).alias("bits")).toPandas()
    out = np.zeros(FILTER_BITS // 32, np.uint32)
    out[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.uint64).astype(np.uint32)
    return out


def held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set."""
    low = hashes & (FILTER_BITS - 1)
    return (bits[low >> 5] >> (low & 31).astype(np.uint32)) & 1 == 1


def sizes_of(seeds: DataFrame) -> list[int]:
    """The numbers of words that seeds have, SEED_WORDS different ones at most."""
    return sorted(r[0] for r in seeds.select("size").distinct().collect())


def held_grams(texts: list[np.ndarray], sizes: list[int], bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of the given sizes in coded texts that have their bit set, in text order.

    Returns the place of each one's text in the list, the word it starts with and its hash.
    """
    words, ends = np.concatenate(texts), np.cumsum([len(text) for text in texts])
    found = [(np.zeros(0, np.int64),) * 3]
    for n in sizes:
        hashes = grams(words, n)
        at = np.flatnonzero(held(bits, hashes))
        text = np.searchsorted(ends, at, side="right")
        inside = at + n <= ends[text]  # others go on into the next text
        found.append((text[inside], at[inside], hashes[at[inside]]))
    text, at, hashes = map(np.concatenate, zip(*found))
    order = np.argsort(at, kind="stable")
    return text[order], (at - np.concatenate([[0], ends])[text])[order], hashes[order]


def document_counts(docs: DataFrame, known: DataFrame) -> DataFrame:
    """In how many documents each n-gram of the items stands (gram, n_docs), over all documents."""
    bits, sizes = docs.sparkSession.sparkContext.broadcast(bit_filter(known)), sizes_of(known)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = Words()
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for _, texts in code.groups(batch["text"]):
                text, _, hashes = held_grams(texts, sizes, bits.value)
                order = np.lexsort((hashes, text))
                text, hashes = text[order], hashes[order]
                first = np.ones(len(text), bool)
                first[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
                found.append(hashes[first])
            gram, count = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"gram": gram, "n": count})

    return docs.select("text").mapInPandas(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n_docs"))


def choose_seeds(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The n-grams of each item without its most common ones, as many as it can spare; with the item's words."""
    known = stored(item_grams(items), "item-grams")
    counted = known.join(document_counts(docs, known), "gram", "left").fillna(0, ["n_docs"])
    left_out = F.sum("times").over(Window.partitionBy("item_id").orderBy(F.desc("n_docs"), "gram").rowsBetween(Window.unboundedPreceding, 0))
    return stored(counted.select("item_id", "gram", "size", "item_words", (left_out > F.col("spare")).alias("seed")).filter("seed").drop("seed"), "item-seeds")


def row_key() -> list[Column]:
    """What tells rows of documents apart, also rows without an id or with the same one."""
    return [F.col("doc_id").cast("string").alias("key"), F.xxhash64("text").alias("text_hash")]


def passages(docs: DataFrame, seeds: DataFrame, longest: int) -> DataFrame:
    """Word sequences around the seeds in each document: its row key, start (first word), words, grams.

    Seeds at most `longest` words apart share a passage, which goes on as far on both sides; every
    seed lies in one passage, and passages of more than 16 times that length are cut with overlap.
    """
    bits, sizes = docs.sparkSession.sparkContext.broadcast(bit_filter(seeds)), sizes_of(seeds)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = Words()
        for batch in batches:
            rows = []
            keys, text_hashes = batch["key"].to_numpy(), batch["text_hash"].to_numpy()
            for place, texts in code.groups(batch["text"]):
                holders, starts, found = held_grams(texts, sizes, bits.value)
                bounds = np.searchsorted(holders, np.arange(len(texts) + 1))
                for i in np.unique(holders):
                    key, text_hash, words = keys[place + i], text_hashes[place + i], texts[i]
                    at, hashes = starts[bounds[i] : bounds[i + 1]], found[bounds[i] : bounds[i + 1]]
                    new = np.diff(at, prepend=at[0]) > longest
                    group = np.cumsum(new) * (len(words) + 1) + (at - at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]) // (14 * longest)
                    cuts = np.flatnonzero(np.diff(group)) + 1
                    for part, gram in zip(np.split(at, cuts), np.split(hashes, cuts)):
                        first = max(0, part[0] - longest)
                        rows.append((key, text_hash, first, words[first : part[-1] + SEED_WORDS + longest].astype(np.int64), np.unique(gram)))
            yield pd.DataFrame(rows, columns=["key", "text_hash", "start", "words", "grams"])

    return docs.select(*row_key(), "text").mapInPandas(run, "key string, text_hash long, start long, words array<long>, grams array<long>")


def align(item: np.ndarray, passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of an item with each passage, and where in the passage it ends."""
    width = max(map(len, passages))
    text = np.full((len(passages), width), -1, np.int64)
    for row, words in zip(text, passages):
        row[: len(words)] = words
    steps = -GAP * np.arange(width + 1)
    above = np.zeros((len(passages), width + 1))
    best, end = np.zeros(len(passages)), np.zeros(len(passages), np.int64)
    for word in item:
        here = np.zeros_like(above)
        here[:, 1:] = above[:, :-1] + np.where(text == word, MATCH, MISMATCH)
        here = np.maximum(np.maximum(here, above + GAP), 0)
        here = np.maximum.accumulate(here + steps, axis=1) - steps  # words skipped in the passage
        top = here.argmax(axis=1)
        score = here[np.arange(len(top)), top]
        end = np.where(score > best, top, end)
        best = np.maximum(best, score)
        above = here
    return best / (MATCH * len(item)), end


def leaks_of_rows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The leaks that `find_leaks` returns, with the row key in place of doc_id."""
    seeds = choose_seeds(docs, items)
    longest = seeds.agg(F.max(F.size("item_words"))).first()[0] or 1
    found = passages(docs, seeds, 2 * longest).withColumn("gram", F.explode("grams")).drop("grams")
    pairs = found.join(seeds, "gram").dropDuplicates(["key", "text_hash", "start", "item_id"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby("item_id"):
                item = np.asarray(same["item_words"].iloc[0])
                same = same.iloc[np.argsort(same["words"].map(len), kind="stable")]
                for i in range(0, len(same), 256):
                    part = same.iloc[i : i + 256]
                    score, end = align(item, part["words"].tolist())
                    yield pd.DataFrame({"key": part["key"], "text_hash": part["text_hash"], "item_id": part["item_id"], "score": score, "end_word": part["start"] + end})

    scored = pairs.select("key", "text_hash", "start", "words", "item_id", "item_words").mapInPandas(run, "key string, text_hash long, item_id long, score double, end_word long")
    best = F.max(F.struct("score", "end_word")).alias("best")
    return scored.filter(F.col("score") >= LEAK).groupBy("key", "text_hash", "item_id").agg(best).select("key", "text_hash", "item_id", "best.*")


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text) that stand in whole documents (doc_id, text), also edited.

    Returns doc_id, item_id, score (LEAK to 1, the best passage) and end_word (where that passage ends,
    in words). Empty and null texts hold nothing and are in nothing. Repeated rows and items are
    reported once; two items with equal text are reported both, and so are two texts with one doc_id.
    """
    return leaks_of_rows(docs, items).select(F.col("key").cast("long").alias("doc_id"), "item_id", "score", "end_word")


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item, with their columns unchanged."""
    leaks = leaks_of_rows(docs, items).select(F.col("key").alias("_key"), F.col("text_hash").alias("_hash")).distinct()
    key, text_hash = row_key()
    return docs.select(*DOCUMENT_COLUMNS).join(leaks, key.eqNullSafe(F.col("_key")) & (text_hash == F.col("_hash")), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item and the score."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
