"""Collocations: phrases whose words stand together more often than their counts suggest.

Frequent phrases are mined as Toivonen does. A sample proposes word pairs that seem frequent. All texts
are then counted for every word, the proposed pairs and the longer phrases made of them, and for the
negative border: the pairs that were not proposed. Most of these are rare and many, so they are
counted by hash, which never counts too few. Where the border fails, that is where a hash proves
frequent, another pass counts its pairs exactly, and the phrases that they open up. Nothing is left
open then. The sample only decides in which pass a phrase is counted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.inputs import read_table, stored

#: One document in so many is sampled; a phrase seems frequent that occurs so often among them.
SAMPLED, LEAST_SAMPLED = 5, 2
#: Texts are counted together up to this many bytes, so that repeated phrases make one row.
CHUNK_BYTES = 1 << 23
#: Bits of a pair's hash, and the first of them that find its place in the filter of pairs to count: 8 MB,
#: however large the corpus. Where two pairs share a place, more is counted than need be, never less.
HASH_BITS, FILTER_BITS = 40, 26
#: Copies of the table of counts, so that a word which many phrases contain is looked up in several tasks.
COPIES = 8

#: Capitals A to Z in lower case; the marks that end a piece become a byte that no text holds.
PIECE_END = b"\xff"
FOLDED = bytes(b + 32 if 65 <= b <= 90 else 255 if b in b".,;:!?\n\v\f\r" else b for b in range(256))


class Chunk:
    """The phrases of some texts of one language, by numbers of their words."""

    def __init__(self, lang: str, texts: list[bytes]):
        joined = PIECE_END.join(t.translate(FOLDED) for t in texts)
        tokens = joined.replace(PIECE_END, b" \xff ").split()
        numbers = defaultdict(count().__next__)
        numbers[PIECE_END]
        ids = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
        self.lang, self.words = lang, list(numbers)
        self.total = int((ids > 0).sum())
        self.seed = xxhash.xxh32_intdigest(lang)
        self.used = np.bincount(ids, minlength=len(self.words))
        inside = (ids[:-1] > 0) & (ids[1:] > 0)
        pairs, number, self.pair_counts = np.unique(ids[:-1][inside] * len(self.words) + ids[1:][inside], return_inverse=True, return_counts=True)
        self.first, self.second = np.divmod(pairs, len(self.words))
        # Each place's pair, so that three words are two pairs that follow each other.
        at = np.full(len(inside), -1)
        at[inside] = number
        both = (at[:-1] >= 0) & (at[1:] >= 0)
        self.triples = at[:-1][both] * max(len(pairs), 1) + at[1:][both]

    def pair_hashes(self) -> np.ndarray:
        words = np.fromiter((xxhash.xxh3_64_intdigest(w, seed=self.seed) for w in self.words), np.uint64, len(self.words))
        mixed = (words[self.first] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[self.second] * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(3))
        return (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - HASH_BITS)).astype(np.int64)

    def rows(self, length: int, parts: list[np.ndarray], counts: np.ndarray) -> pa.RecordBatch:
        """Phrases of `length` words, given the word numbers at each place, with their counts."""
        words = pa.array(self.words, pa.binary())
        phrase = pc.binary_join_element_wise(*(words.take(pa.array(p)) for p in parts), b" ") if parts else pa.array([b""])
        n = len(phrase)
        columns = [pa.array([self.lang] * n, pa.string()), pa.array(np.full(n, length, np.int32)), phrase.cast(pa.string()), pa.array(counts.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["lang", "length", "phrase", "f"])


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """Texts gathered by language up to CHUNK_BYTES in all; a longer text is a chunk of its own."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            text = text.as_py()
            if held and size + len(text) > CHUNK_BYTES:
                yield from (Chunk(k, v) for k, v in held.items())
                held, size = defaultdict(list), 0
            held[lang].append(text)
            size += len(text)
    yield from (Chunk(k, v) for k, v in held.items())


def with_pairs(held: np.ndarray, hashes: DataFrame) -> np.ndarray:
    """A filter and the hashes of a frame; what reaches the driver is at most as large as the filter."""
    place = F.shiftright("hash", HASH_BITS - FILTER_BITS)
    octets = hashes.select(place.alias("place")).groupBy(F.shiftright("place", 3).alias("at")).agg(F.bit_or(F.expr("shiftleft(1, int(place & 7))")).alias("bits"))
    found, new = octets.toArrow(), held.copy()
    new[found.column("at").to_numpy()] |= found.column("bits").to_numpy().astype(np.uint8)
    return new


def is_held(held: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> (HASH_BITS - FILTER_BITS)
    return (held[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _hashed(hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(counts.astype(np.int64))], ["hash", "n"])


def frequent_hashes(texts: DataFrame, least: int, known: np.ndarray | None = None) -> DataFrame:
    """The hashes of word pairs that occur `least` times, without those that a filter knows."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for c in chunks(batches):
            hashes = c.pair_hashes()
            new = slice(None) if shared.value is None else ~is_held(shared.value, hashes)
            yield _hashed(hashes[new], c.pair_counts[new])

    return texts.mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("hash")


def counted(texts: DataFrame, now: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """Exact counts of pairs that the filter `now` holds and `before` did not, and of the triples made of pairs in `now`.

    Triples that `before` allowed are left out. Without `before`, all words are counted too, and a row of length 0 has their number.
    """
    shared = texts.sparkSession.sparkContext.broadcast((now, before))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = shared.value
        for c in chunks(batches):
            if before is None:
                yield c.rows(0, [], np.array([c.total]))
                yield c.rows(1, [np.arange(1, len(c.words))], c.used[1:])
            if not len(c.first):
                continue
            hashes = c.pair_hashes()
            held = is_held(now, hashes)
            old = np.zeros_like(held) if before is None else is_held(before, hashes)
            pairs = held & ~old
            yield c.rows(2, [c.first[pairs], c.second[pairs]], c.pair_counts[pairs])
            left, right = np.divmod(c.triples, len(c.first))
            triples, n = np.unique(c.triples[held[left] & held[right] & ~(old[left] & old[right])], return_counts=True)
            left, right = np.divmod(triples, len(c.first))
            yield c.rows(3, [c.first[left], c.second[left], c.second[right]], n)

    found = texts.mapInArrow(run, "lang string, length int, phrase string, f long")
    return found.groupBy("lang", "length", "phrase").agg(F.sum("f").alias("f"))


def frequent_phrases(texts: DataFrame, least: int) -> DataFrame:
    """All phrases of one to three words that occur `least` times in a language, with exact counts f.

    texts has lang and text, neither null. The rows of length 0 hold each language's word occurrences.
    """
    enough = (F.col("f") >= least) | (F.col("length") == 0)
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0)
    proposed = with_pairs(np.zeros(1 << (FILTER_BITS - 3), np.uint8), frequent_hashes(sample, LEAST_SAMPLED))
    found = stored(counted(texts, proposed, None).where(enough), "phrase-counts")
    opened = with_pairs(proposed, frequent_hashes(texts, least, proposed))
    if np.array_equal(opened, proposed):
        return found
    return found.unionByName(stored(counted(texts, opened, proposed).where(enough), "phrase-counts"))


def collocations(docs: DataFrame, least: int = 10, most: int = 2_000) -> DataFrame:
    """The `most` strongest phrases of two or three words of each language.

    docs has text and lang; other columns are not looked at. A null text is empty, a null lang `und`; repeated rows count
    each time. Capitals A to Z are lower-cased. Phrases do not cross `.,;:!?` or line ends; words are divided by blanks and tabs.

    A phrase that occurs `least` times (a) is cut in two in each way. With l and r, the counts of both parts, its score is
    floor(1000000 a a / (l r)), that of its weakest cut, the first of equals. Phrases that mostly stand within a longer one (at
    least half the time in the same one) are left out. Returns lang, rank, phrase, a, l, r, n (words of the language) and score,
    ties by count and then by the phrase. Tables without text give no row.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    known = frequent_phrases(texts, least)
    phrases = known.where("length >= 2").select("lang", "length", "phrase", F.col("f").alias("a"))

    words = F.split("phrase", " ")
    within = F.explode(F.array(F.array_join(F.slice(words, 1, 2), " "), F.array_join(F.slice(words, 2, 2), " ")))
    longer = phrases.where("length = 3").select("lang", within.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where("longest IS NULL OR 100 * longest < 50 * a")

    copy = F.pmod(F.xxhash64("phrase"), F.lit(COPIES)).cast("int").alias("copy")
    cuts = kept.select("lang", "phrase", "a", copy, F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("head"), F.array_join(F.slice(words, F.col("k") + 1, F.lit(3)), " ").alias("tail"))
    counts = known.where("length IN (1, 2)").select("lang", "phrase", "f", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"))
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.select("lang", "copy", F.col("phrase").alias(part), F.col("f").alias(name)), ["lang", "copy", part])
    whole = lambda c: F.col(c).cast("decimal(16,0)")
    scored = cuts.withColumns({"up": whole("a") * whole("a") * F.lit(1_000_000).cast("decimal(7,0)"), "down": whole("l") * whole("r")})
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("up div down").alias("score"), "k", "l", "r")).alias("cut"))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = known.where("length = 0").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of the documents, by language."""
    return collocations(read_table(spark, data_dir, "documents"))
