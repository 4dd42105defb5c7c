"""Removing long repeated passages, found with suffix arrays and longest-previous-factor arrays.

Every string of `length` bytes in a text has an anchor: the place inside it where a hash of 50
bytes is smallest. Equal strings have equal anchors at equal places, so only the surroundings of
anchors that occur more than once are compared. These go into suffix arrays, in blocks.
In suffix order, the previous and the next smaller text position give a string's earlier match,
and the previous and next larger position a later one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.inputs import read_table, stored, with_row_key

#: Bytes that an anchor's hash covers.
ANCHOR = 50
#: Texts are searched for anchors in pieces of so many bytes, and compared in blocks of so many.
PIECE_BYTES, BLOCK_BYTES = 1 << 22, 1 << 20

_FACTOR = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Anchors:
    """Finds the anchors of a text and the strings that each stands for."""

    def __init__(self, length: int):
        self.length = length
        self.up, self.down = powers(_FACTOR, 1 << 16), powers(_INVERSE, 1 << 16)
        self.letters = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64)

    def hashes(self, text: np.ndarray, size: int = ANCHOR) -> np.ndarray:
        """A hash of the `size` bytes from each place on."""
        if len(text) >= len(self.up):
            self.up, self.down = powers(_FACTOR, 2 * len(text)), powers(_INVERSE, 2 * len(text))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.letters[text] * self.up[: len(text)], dtype=np.uint64)])
        out = (sums[size:] - sums[:-size]) * self.down[: len(text) - size + 1]
        out ^= out >> np.uint64(31)
        out *= np.uint64(0xD6E8FEB86659FD93)
        return out ^ (out >> np.uint64(32))

    def __call__(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For pieces of the text: anchors' hashes, and first and last starts of the strings they stand for."""
        for base in range(0, max(1, len(text) - self.length + 1), PIECE_BYTES):
            piece = np.frombuffer(text, np.uint8)[base : base + PIECE_BYTES + self.length - 1]
            if len(piece) < self.length:
                return
            hashes = self.hashes(piece)
            # The place in the low bits makes the leftmost of equal hashes the smallest.
            low = (hashes >> np.uint64(24) << np.uint64(24)) | np.arange(len(hashes), dtype=np.uint64)
            reach, span = 1, self.length - ANCHOR + 1
            while reach < span:
                step = min(reach, span - reach)
                low = np.minimum(low[:-step], low[step:])
                reach += step
            at = (low & np.uint64((1 << 24) - 1)).astype(np.int64)
            first = np.flatnonzero(np.diff(at, prepend=-1))
            yield hashes[at[first]].view(np.int64), base + first, base + np.append(first[1:], len(at)) - 1


def suffix_order(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of bytes by `length` of them at least, and how far neighbours in it agree, as far as compared.

    Suffixes are sorted by eight bytes, then by three ranks at a time, so that what is compared triples.
    """
    n, reach = len(text), 8
    padded = np.concatenate([text, np.full(8, 255, np.uint8)])  # a byte that UTF-8 never has
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i : i + n]
    levels = []
    while True:
        order = np.argsort(key)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0) + 1
        levels.append((reach, rank))
        if reach >= length or rank[order[-1]] == n:
            break
        key = rank
        for i in (1, 2):
            later = np.zeros(n, np.int64)
            later[: max(0, n - i * reach)] = rank[i * reach :]
            key = key * (n + 1) + later
        reach *= 3
    same, a, b = np.zeros(n, np.int64), order[1:], order[:-1]
    for reach, rank in reversed(levels):
        for _ in range(1 if reach == levels[-1][0] else 2):
            i, j = a + same[1:], b + same[1:]
            same[1:] += reach * ((np.maximum(i, j) < n) & (rank[np.minimum(i, n - 1)] == rank[np.minimum(j, n - 1)]))
    if length % 8:
        for _ in range(7):  # up to the first of the next eight bytes that differs
            i, j = np.minimum(a + same[1:], n), np.minimum(b + same[1:], n)
            same[1:] += (padded[i] == padded[j]) & (np.maximum(i, j) < n)
    return order, same


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each place, the nearest one before it with a smaller value, else -1."""
    at = np.arange(len(values)) - 1
    open_ = np.flatnonzero(at >= 0)
    while len(open_ := open_[(at[open_] >= 0) & (values[at[open_]] > values[open_])]):
        at[open_] = at[at[open_]]
    return at


def has_match(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the `length` bytes from each place on also start earlier, and whether they start later.

    The first is where the longest previous factor has `length` bytes or more. Places with fewer
    bytes up to the end of the text have no say.
    """
    order, same = suffix_order(text, length)
    run = np.cumsum(same < length)  # neighbours that agree so far share a run
    out = []
    for places in (order, -order):
        before, after = previous_smaller(places), len(order) - 1 - previous_smaller(places[::-1])[::-1]
        inside = (before >= 0) & (run[before] == run) | (after < len(order)) & (run[np.minimum(after, len(order) - 1)] == run)
        found = np.zeros(len(order), bool)
        found[order] = inside
        out.append(found)
    return out[0], out[1]


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of the runs of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2] - 1


def matched_starts(pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Starts of repeated strings in distinct pieces around shared anchors: key, first, last.

    pieces has key, start and piece, gathered in lists that hold all pieces of an anchor, or two parts of them.
    """
    anchors = Anchors(length)

    def compare(rows: list[dict]) -> pd.DataFrame:
        rows.sort(key=lambda r: (r["key"], r["start"]))
        # Only strings whose hash recurs here can repeat; pieces shrink to them, and equal ones meet.
        hashes = anchors.hashes(np.frombuffer(b"".join(r["piece"] for r in rows), np.uint8), length)
        ends = np.cumsum([len(r["piece"]) for r in rows])
        starts = np.ones(len(hashes), bool)
        for end in ends[:-1]:
            starts[end - length + 1 : end] = False
        order = np.flatnonzero(starts)[np.argsort(hashes[starts])]
        equal = hashes[order[1:]] == hashes[order[:-1]]
        recurs = np.zeros(len(hashes), bool)
        recurs[order[1:][equal]] = recurs[order[:-1][equal]] = True
        holders: dict[bytes, list[tuple[int, int]]] = {}
        for first, last in zip(*runs(recurs)):
            i = np.searchsorted(ends, first, "right")
            at = first - ends[i] + len(rows[i]["piece"])
            holders.setdefault(rows[i]["piece"][at : at + last - first + length], []).append((rows[i]["key"], rows[i]["start"] + int(at)))

        if not holders:
            return pd.DataFrame({"key": [], "first": [], "last": []})
        # Strings that run over the end of a piece are not looked at.
        earlier, later = has_match(np.frombuffer(b"".join(holders), np.uint8), length)
        wanted, at, out = earlier if keep_first else earlier | later, 0, []
        for piece, places in holders.items():
            size = len(piece) - length + 1
            found = list(zip(*runs(wanted[at : at + size])))
            for i, (key, start) in enumerate(places):
                whole = i > 0 or len(places) > 1 and not keep_first
                out += [(key, start + int(a), start + int(b)) for a, b in ([(0, size - 1)] if whole else found)]
            at += len(piece)
        return pd.DataFrame(out, columns=["key", "first", "last"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for parts, rows in zip(batch["parts"], batch["rows"]):
                if parts > 1:  # a piece stands in several such lists
                    yield compare(list(rows))
                    continue
                held += list(rows)
                size += sum(len(r["piece"]) for r in rows)
                if size >= BLOCK_BYTES:
                    yield compare(held)
                    held, size = [], 0
        if held:
            yield compare(held)

    return pieces.mapInPandas(run, "key long, first long, last long")


def repeated_spans(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Where repeated strings of `length` bytes start in texts (key, text): key, first and last start."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = Anchors(length)
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                text = text.encode()
                for anchor, first, last in anchors(text):
                    # Told apart by 64 bits beside the 64 of their anchor.
                    digest = np.array([xxhash.xxh3_64_intdigest(text[a : b + length]) for a, b in zip(first, last)], np.uint64).view(np.int64)
                    yield pd.DataFrame({"key": key, "anchor": anchor, "first": first, "last": last, "digest": digest})

    places = stored(texts.mapInPandas(find, "key long, anchor long, first long, last long, digest long"), "anchors")
    kept = F.min(F.struct("key", "first", "last")).alias("place")
    pieces = places.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), kept)
    pieces = stored(pieces.filter("copies > 1").unionByName(pieces.filter("copies = 1")), "pieces")

    # Whole copies of a piece repeat all that starts in it.
    copied = places.join(pieces.filter("copies > 1").select("anchor", "digest", "place"), ["anchor", "digest"])
    if keep_first:
        copied = copied.filter(F.struct("key", "first", "last") != F.col("place"))

    # Different pieces around one anchor may share strings: compare one copy of each.
    size = F.sum(F.col("place.last") - F.col("place.first") + length)
    several = pieces.groupBy("anchor").agg(F.count("*").alias("n"), F.ceil(size / BLOCK_BYTES).alias("parts")).filter("n > 1")
    wanted = pieces.join(several.select("anchor", "parts"), "anchor").select("anchor", "parts", "place.*")
    by_text = wanted.groupBy("key").agg(F.collect_list(F.struct("anchor", "parts", "first", "last")).alias("places"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, places in zip(batch["key"], batch["text"], batch["places"]):
                text = text.encode()
                rows = [(p["anchor"], p["parts"], key, p["first"], text[p["first"] : p["last"] + length]) for p in places]
                yield pd.DataFrame(rows, columns=["anchor", "parts", "key", "start", "piece"])

    cuts = texts.join(by_text, "key").dropDuplicates(["key"]).mapInPandas(cut, "anchor long, parts long, key long, start long, piece binary")
    part = F.pmod(F.xxhash64("key", "start"), F.col("parts"))
    dealt = cuts.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    lists = dealt.groupBy("anchor", "parts", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
    lists = lists.agg(F.collect_list(F.struct("key", "start", "piece")).alias("rows")).select("parts", "rows")
    return copied.select("key", "first", "last").unionByName(matched_starts(lists, length, keep_first))


def remove_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """Cut passages of `length` bytes or more that also start elsewhere, in the same text or another.

    Returns a row for each row of docs (doc_id, text): doc_id, n_bytes, kept (the remaining bytes) and
    spans (first byte and end of each removed run). With keep_first, the first copy in order of doc_id
    and place stays; else all copies go. Overlapping passages count, and all are judged on
    the input. Null and empty texts have no bytes. Rows without doc_id, or with the
    same one, are told apart by their text.
    """
    texts = with_row_key(docs.select("doc_id", "text"), "key").withColumn("text", F.coalesce("text", F.lit("")))
    spans = repeated_spans(texts.select("key", "text"), length, keep_first)
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("starts"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch["text"], batch["starts"]):
                text = np.frombuffer(text.encode(), np.uint8)
                change = np.zeros(len(text) + 1, np.int64)
                if starts is not None:
                    np.add.at(change, [s["first"] for s in starts], 1)
                    np.add.at(change, [s["last"] + length for s in starts], -1)
                removed = np.cumsum(change[:-1]) > 0
                first, last = runs(removed)
                rows.append((len(text), text[~removed].tobytes(), list(zip(first.tolist(), (last + 1).tolist()))))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(rows, columns=["n_bytes", "kept", "spans"], index=batch.index)], axis=1)

    # Ids travel as text, since pandas rounds large whole numbers that stand beside a null.
    joined = texts.join(spans, "key", "left").select(F.col("doc_id").cast("string").alias("doc_id"), "text", "starts")
    cut = joined.mapInPandas(run, "doc_id string, n_bytes long, kept binary, spans array<struct<start: long, end: long>>")
    return cut.withColumn("doc_id", F.col("doc_id").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing every passage of 400 bytes that occurs more than once leaves of each document."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"), length=400, keep_first=False)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
