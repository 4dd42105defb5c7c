"""Near-duplicate documents by HyperMinHash, confirmed on full shingle sets.

A document's set of word shingles is sketched in registers. Each holds the smallest value of one
hash function over the set, compressed to its leading zeros and ten bits after them. Documents
that agree in a band of registers meet in a bucket. There, estimated similarity puts them into
families: wide enough that documents with a link are always in the same one. Only within a
family are full sets compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.inputs import DOCUMENT_COLUMNS, read_table, stored, with_row_key

#: Registers in a band, and the share of links that may fail to meet in any band.
BAND, MISSED = 6, 1e-4
#: Bits kept of a hash value after its leading zeros.
MANTISSA = 10
#: Shingles of a family that are compared in one task; larger families are compared in pairs of parts.
PART_SHINGLES = 2_000_000


class Shingles:
    """Sorted distinct 64-bit hashes of a text's word shingles; remembers the words seen before."""

    def __init__(self, size: int, most: int = 500_000):
        self.size, self.most = size, most
        self.known: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "replace").lower().split()  # of bytes: A-Z and ASCII white space only
        if len(self.known) > self.most:
            self.known.clear()
        for w in [w for w in set(words) if w not in self.known]:
            self.known[w] = xxhash.xxh3_64_intdigest(w)
        codes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        n = min(self.size, len(codes))
        out = np.full(len(codes) - n + 1 if n else 0, n, np.uint64)
        for i in range(n):
            out = (out ^ codes[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(32)
        return np.unique(out)


def bands_for(percent: int) -> int:
    """Bands needed so that documents of this similarity miss each other as seldom as MISSED says."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND))


def registers(sets: list[np.ndarray], count: int) -> np.ndarray:
    """The compressed minima of `count` hash functions over each of the sets, none of them empty."""
    draw = np.random.default_rng(11)
    factors, shifts = draw.integers(0, 1 << 63, (2, count), np.uint64) * np.uint64(2) + np.uint64(1)
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    low = np.empty((len(sets), count))
    for i in range(count):
        low[:, i] = np.minimum.reduceat(flat * factors[i] + shifts[i], starts)
    fraction, exponent = np.frexp(low + 1)
    return ((65 - exponent) << MANTISSA | ((2 * fraction - 1) * (1 << MANTISSA)).astype(np.int64)).astype("<u2")


def similarity(one: np.ndarray, many: np.ndarray, n: int, sizes: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of one sketch with many, less the registers that agree by chance."""
    chance = 0.7213 * n * sizes / (n + sizes) ** 2 / (1 << MANTISSA)
    return ((one == many).mean(axis=1) - chance) / (1 - chance)


def sketches(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, digest of the shingle set, and registers; the last two are null for an empty set."""
    count = BAND * bands_for(percent)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(shingle_words)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start : start + 256]
                sets = [shingles(t) for t in part["text"]]
                full = [s for s in sets if len(s)]
                rows = iter(registers(full, count) if full else [])
                yield pd.DataFrame({
                    "doc_id": part["doc_id"], "n_shingles": list(map(len, sets)),
                    "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "registers": [next(rows).tobytes() if len(s) else None for s in sets],
                })

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_shingles long, digest binary, registers binary")


def family_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join documents with a common bucket into families.

    members has bucket, doc_id, n_shingles and registers. Within a bucket, documents that are not close to an
    earlier leader become leaders. A leader is joined with all documents up to a distance at which
    a document linked to one of its close ones can lie, so that no link leaves a family. Of leaders
    that are joined already, a document gets a link to the first only.
    """
    limit = 1 - percent / 100
    close, wide = 1 - 1.7 * limit, 1 - 3.4 * limit

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, ids, sizes, joined, leaders = None, [], [], [], np.empty((0, 0), "<u2")
        for batch in batches:
            links = []
            sketched = np.frombuffer(b"".join(batch["registers"]), "<u2").reshape(len(batch), -1)
            for key, doc_id, n, sketch in zip(batch["bucket"], batch["doc_id"], batch["n_shingles"], sketched):
                if key != bucket:
                    bucket, ids, sizes, joined, leaders = key, [], [], [], np.empty((8, len(sketch)), "<u2")
                near = similarity(sketch, leaders[: len(ids)], n, np.array(sizes)) if ids else np.empty(0)
                groups = {joined[i]: i for i in np.flatnonzero(near >= wide)[::-1]}
                links += [(doc_id, ids[i]) for i in groups.values()]
                own = min(groups, default=len(ids))
                if len(groups) > 1:
                    joined = [own if g in groups else g for g in joined]
                if not len(near) or near.max() < close:
                    if len(ids) == len(leaders):
                        leaders = np.concatenate([leaders, np.empty_like(leaders)])
                    leaders[len(ids)] = sketch
                    ids.append(doc_id)
                    sizes.append(n)
                    joined.append(own)
            yield pd.DataFrame(sorted(set(links)), columns=["a", "b"])

    sorted_buckets = members.repartition("bucket").sortWithinPartitions("bucket", "doc_id")
    return sorted_buckets.mapInPandas(run, "a long, b long")


def linked(sets: list[np.ndarray], percent: int) -> list[list[int]]:
    """The groups that links of at least this similarity make, each as its members' places.

    Each set is compared with those that nothing has reached yet.
    """
    sizes = np.array(list(map(len, sets)))
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    parts = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(codes.max() + 1, np.int64)
    left, reached, groups, flat = np.arange(len(sets)), [], [], None
    while len(left) or reached:
        if not reached:
            reached.append(left[0])
            groups.append([int(left[0])])
            left, flat = left[1:], None
        if not len(left):
            break
        if flat is None:
            flat, starts = np.concatenate([parts[i] for i in left]), np.cumsum([0, *sizes[left][:-1]])
        at = reached.pop()
        marked[parts[at]] = 1
        common = np.add.reduceat(marked[flat], starts)
        marked[parts[at]] = 0
        hit = 100 * common >= percent * (sizes[at] + sizes[left] - common)
        if hit.any():
            groups[-1] += left[hit].tolist()
            reached += left[hit].tolist()
            left, flat = left[~hit], None
    return groups


def confirmed_links(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Confirm links on the full sets of each family's documents (family, parts, doc_id, text)."""
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    dealt = texts.select("family", "doc_id", "text", part.alias("part"), other.alias("other"))
    held = dealt.groupBy("family", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
    rows = held.agg(F.collect_list("doc_id").alias("ids"), F.collect_list(F.coalesce("text", F.lit(""))).alias("texts"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(shingle_words)
        for batch in batches:
            links = []
            for ids, texts in zip(batch["ids"], batch["texts"]):
                for group in linked([shingles(t) for t in texts], percent):
                    first = min(ids[i] for i in group)
                    links += [(ids[i], first) for i in group if ids[i] != first]
            yield pd.DataFrame(links, columns=["a", "b"])

    return rows.select("ids", "texts").mapInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets have at least `percent` of their union in common.

    Returns a row for each row of docs: doc_id, n_shingles, component_id (the smallest doc_id that links
    reach, its own included) and kept (whether that is its own). Words are split at ASCII white space and
    A-Z are lower-cased; a text with fewer words than a shingle counts as one shingle. Null and empty
    texts have no shingle and no link. Rows with one doc_id count as one document.
    """
    sketched = stored(sketches(docs, shingle_words, percent), "sketches")
    same = F.min(F.struct("doc_id", "n_shingles", "registers")).alias("s")
    distinct = stored(sketched.filter("n_shingles > 0").groupBy("digest").agg(same).select("digest", "s.*"), "distinct-sets")

    keys = F.array(*(F.xxhash64(F.lit(i), F.substring("registers", 2 * BAND * i + 1, 2 * BAND)) for i in range(bands_for(percent))))
    banded = distinct.select("doc_id", F.explode(keys).alias("bucket"))
    shared = banded.groupBy("bucket").count().filter("count > 1").select("bucket")
    members = banded.join(shared, "bucket", "left_semi").join(distinct.select("doc_id", "n_shingles", "registers"), "doc_id")
    families = components(family_links(members, percent)).withColumnRenamed("component", "family")

    sized = families.join(distinct.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    parts = sized.groupBy("family").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("parts"))
    texts = docs.select("doc_id", "text").join(families.join(parts, "family").withColumnRenamed("node", "doc_id"), "doc_id")
    groups = components(confirmed_links(texts, shingle_words, percent))

    first = distinct.select("digest", F.col("doc_id").alias("node")).join(groups, "node", "left")
    ids = sketched.select("doc_id", "n_shingles", "digest").join(first, "digest", "left")
    component = F.coalesce("component", "node", "doc_id")
    return ids.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with its columns unchanged.

    Rows without doc_id, or with the same one, are told apart by their text.
    """
    keyed = with_row_key(docs.select(*DOCUMENT_COLUMNS), "_key")
    found = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), shingle_words, percent)
    kept = found.filter("kept").select(F.col("doc_id").alias("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*DOCUMENT_COLUMNS)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)
