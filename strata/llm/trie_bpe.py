"""Byte-level BPE encoding and decoding with a trie of words.

A word's BPE tokens follow from its prefixes: the last token of a prefix is the one
vocabulary entry that ends the prefix and stays unmerged next to the last token of what
stands before it. Distinct words therefore go into a trie, and a depth-first walk gives
each node the last token of its prefix. A prefix shared by many words is worked out once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from strata.llm.inputs import read_table, tokenizer_file

#: How byte-level BPE splits text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The trie is dropped and grown anew beyond so many nodes; results stay the same.
MAX_NODES = 1_500_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TrieEncoder:
    """Encodes and decodes texts with a byte-level BPE vocabulary file (JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        raw = lambda text: bytes(letters[c] for c in text)
        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if all(c in letters for c in t)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for text in self.special:
            self.ids.pop(text.encode(), None)
        self.bytes = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rank = {(self.ids[raw(a)], self.ids[raw(b)]): i for i, (a, b) in enumerate(pairs)}
        self.made_from = {self.ids[self.bytes[a] + self.bytes[b]]: (i, a, b) for (a, b), i in reversed(self.rank.items())}
        self.edges: tuple[dict, dict] = ({}, {})
        self.longest = max(map(len, self.ids))
        self.split = regex.compile(WORD_PATTERN)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.together: dict[tuple[int, int], bool] = {}
        self.clear()

    def clear(self) -> None:
        self.after: dict[int, int] = {}  # node * 256 + next byte: node of the longer prefix
        self.last = [-1]  # by node: the last token of its prefix
        self.words: dict[str, bytes] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge (0 left, 1 right) while `token` is being merged.

        Each comes with the rank of the merge that ends it; the token itself is never ended.
        """
        known = self.edges[side].get(token)
        if known is None:
            if parts := self.made_from.get(token):
                rank, *halves = parts
                inner = self.edge(halves[side], side)
                known = [*inner[:-1], (halves[side], rank), (token, len(self.rank))]
            else:
                known = [(token, len(self.rank))]
            self.edges[side][token] = known
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens as they are when they stand side by side.

        It does unless a merge across their border comes before the merges that end the two
        tokens then at the border. Of equal merges the leftmost comes first.
        """
        known = self.together.get((left, right))
        if known is None:
            a, b, i, j, known = self.edge(left, 1), self.edge(right, 0), 0, 0, True
            while i < len(a) and j < len(b):
                (x, x_ends), (y, y_ends) = a[i], b[j]
                if (across := self.rank.get((x, y))) is not None and across < x_ends and across <= y_ends:
                    known = False
                    break
                i, j = i + (x_ends <= y_ends), j + (y_ends < x_ends)
            self.together[left, right] = known
        return known

    def last_token(self, word: bytes, end: int, path: list[int]) -> int:
        """The last token of word[:end]; path holds the last tokens of all shorter prefixes."""
        for start in range(max(0, end - self.longest), end):
            token = self.ids.get(word[start:end])
            if token is not None and (not start or self.stay_apart(path[start], token)):
                return token
        raise ValueError("the vocabulary lacks a byte")

    def learn(self, words: set[str]) -> None:
        """Put new words into the trie; in sorted order, new nodes get their last tokens depth first."""
        after, last = self.after, self.last
        for text in sorted(words):
            word, node, path = text.encode(), 0, [-1]
            for end, byte in enumerate(word, 1):
                below = after.get(node * 256 + byte)
                if below is None:
                    below = after[node * 256 + byte] = len(last)
                    last.append(self.last_token(word, end, path))
                node = below
                path.append(last[node])
            ids, end = [], len(word)
            while end:
                ids.append(path[end])
                end -= len(self.bytes[path[end]])
            self.words[text] = pack(f"<{len(ids)}I", *ids[::-1])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        if len(self.last) > MAX_NODES:
            self.clear()
        split = []
        for text in texts:
            parts = self.specials.split(text) if self.specials else [text]
            split.append([(self.special[p] if i % 2 else self.split.findall(p)) for i, p in enumerate(parts)])
        known = self.words
        words = set().union(*(p for parts in split for p in parts if isinstance(p, list)))
        self.learn({w for w in words if w not in known})
        one = lambda p: b"".join(map(known.__getitem__, p)) if isinstance(p, list) else pack("<I", p)
        return [b"".join(map(one, parts)) for parts in split]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder(path: str) -> TrieEncoder:
    """One encoder for each worker process, so that its trie serves all tasks there."""
    return TrieEncoder(path)


def text_groups(texts: list[str], most: int = 4_000_000) -> Iterator[slice]:
    """Slices of a batch with about `most` characters each, so that memory follows no batch size."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most or i == len(texts) - 1:
            yield slice(start, i + 1)
            start, size = i + 1, 0


def encode_documents(docs: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns the columns in `keep` (doc_id), then ids (binary, little-endian unsigned 32-bit),
    n_tokens and decoded. A null text counts as empty: no ids and an empty decoded text.
    Repeated rows are encoded each. Other columns, whatever their names, are not read.
    `vocabulary` is a file that every executor can open under the same path.
    """
    keep = ["doc_id"] if keep is None else keep
    kept = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text"))
    types = {f.name: f.dataType for f in kept.schema[:-1]}
    # Whole numbers travel as text, since pandas rounds large ones that stand beside a null.
    whole = [name for name, t in types.items() if isinstance(t, IntegralType)]
    kept = kept.withColumns({name: F.col(name).cast("string") for name in whole})

    def run(batches):
        bpe = encoder(vocabulary)
        for batch in batches:
            texts = batch.pop("_text").tolist()
            for part in text_groups(texts):
                ids = bpe.encode(texts[part])
                out = batch.iloc[part].copy()
                out["ids"], out["n_tokens"] = ids, [len(x) // 4 for x in ids]
                out["decoded"] = [bpe.decode(x) for x in ids]
                yield out

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[:-1])
    coded = kept.mapInPandas(run, f"{schema}, ids binary, n_tokens long, decoded string")
    return coded.withColumns({name: F.col(name).cast(types[name]) for name in whole})


def document_token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    coded = encode_documents(read_table(spark, data_dir, "documents"), vocabulary or tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
