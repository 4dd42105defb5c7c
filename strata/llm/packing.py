"""Packing tokenised documents into training sequences of equal length.

Best-fit decreasing: segments go, longest first, into the fullest sequence with room for
them, which a segment tree over free capacities finds. Documents longer than a sequence
are cut into full sequences and a rest, so no token is lost. Each packed sequence is one row
of an id matrix, with the cumulative lengths of its segments and positions that restart at
each segment.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.inputs import read_table, tokenizer_file
from strata.llm.trie_bpe import WORD_PATTERN

#: Tokens in a packed sequence.
LENGTH = 2048
#: Token after each document, and in the unused places at a sequence's end.
END = 50256
#: Segments are packed among those of about so many tokens, which bounds a task's memory.
BLOCK_TOKENS = 4_000_000

SCHEMA = (
    "sequence_id string, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "segments array<struct<doc_id: long, start: long, length: int>>"
)


@lru_cache(maxsize=1)
def encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("byte-bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


class FreeSpace:
    """A segment tree over capacities 0 to `length`: which of them open sequences have left."""

    def __init__(self, length: int):
        self.base = 1 << length.bit_length()
        self.any = [False] * (2 * self.base)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, sequence: int, free: int) -> None:
        self.open[free].append(sequence)
        at = free + self.base
        while at and not self.any[at]:
            self.any[at] = True
            at //= 2

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return a sequence with the least free space of `need` or more, and that space."""
        at = need + self.base
        while not self.any[at]:
            while at & 1:  # a right child: nothing larger below the same parent
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.base:
            at = 2 * at if self.any[2 * at] else 2 * at + 1
        free = at - self.base
        sequence = self.open[free].pop()
        if not self.open[free]:
            self.any[at] = False
            while at > 1 and not (self.any[at] or self.any[at ^ 1]):
                at //= 2
                self.any[at] = False
        return sequence, free


def best_fit(lengths: list[int], length: int) -> list[list[int]]:
    """Indices of the segments in each packed sequence."""
    space, packed = FreeSpace(length), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        sequence, free = space.take(lengths[i]) or (len(packed), length)
        if sequence == len(packed):
            packed.append([])
        packed[sequence].append(i)
        if free > lengths[i]:
            space.put(sequence, free - lengths[i])
    return packed


def packed_rows(segments: list[tuple[int, int, np.ndarray]], length: int) -> pd.DataFrame:
    """One row for each packed sequence; segments are (doc_id, first token's place in the document, ids)."""
    rows = []
    for sequence in best_fit([len(ids) for _, _, ids in segments], length):
        parts = [segments[i] for i in sequence]
        ids, ends = np.full(length, END, "<u2"), np.cumsum([len(p[2]) for p in parts])
        ids[: ends[-1]] = np.concatenate([p[2] for p in parts])
        places = np.arange(length, dtype="<u2")
        for start, end in zip(ends, [*ends[1:], length]):
            places[start:end] = np.arange(end - start)
        name = f"{parts[0][0]}-{parts[0][1]}"
        rows.append((name, int(ends[-1]), ids.tobytes(), places.tobytes(), [0, *ends.tolist()], [(d, s, len(x)) for d, s, x in parts]))
    return pd.DataFrame(rows, columns=["sequence_id", "n_tokens", "input_ids", "position_ids", "cu_seqlens", "segments"])


def pack_documents(docs: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """Tokenise docs (doc_id, text) and pack them into sequences of `length` tokens (65,536 at most).

    input_ids and position_ids are rows of matrices of little-endian unsigned 16-bit integers;
    n_tokens places of a row are used, the rest hold END. cu_seqlens begins with 0. segments
    says which tokens of which document stand where, so that documents can be put together
    again. Every document, empty and null texts too, ends with one END. Repeated rows are
    packed each; a null doc_id stays null. sequence_id names the first segment.
    No shuffle: each task packs the documents that it reads, block by block.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, segments, held = encoding(vocabulary), [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_id = None if doc_id is None else int(doc_id)
                ids = np.append(bpe.encode_to_numpy(text, disallowed_special=()) if text else [], END).astype("<u2")
                segments += [(doc_id, s, ids[s : s + length]) for s in range(0, len(ids), length)]
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield packed_rows(segments, length)
                    segments, held = [], 0
        if segments:
            yield packed_rows(segments, length)

    # As text, since pandas rounds large whole numbers that stand beside a null.
    return docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), "text").mapInPandas(run, SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents as packed sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary or tokenizer_file("byte_bpe_50k.tiktoken"))
