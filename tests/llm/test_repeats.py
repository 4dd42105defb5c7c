"""Removal of repeated passages against a search for every string of the given length."""

import random

import pytest

from strata.llm.repeats import remove_repeats


@pytest.mark.parametrize("keep_first", [False, True])
def test_removed_bytes_are_those_of_repeated_strings(spark, keep_first):
    draw, length = random.Random(2), 100
    letters = lambda n: "".join(draw.choice("abcd é") for _ in range(n))
    passage = letters(260)
    texts = [letters(draw.randrange(300)) + passage[draw.randrange(80) : 260 - draw.randrange(80)] + letters(50) for _ in range(12)]
    texts += [passage, passage, "a" * 350, "", None, passage[:99], letters(150) + "\x00" * 9]
    raw = [(t or "").encode() for t in texts]
    places = {}
    for i, t in enumerate(raw):
        for at in range(len(t) - length + 1):
            places.setdefault(t[at : at + length], []).append((i, at))
    gone = [set() for _ in raw]
    for found in places.values():
        for i, at in found[1:] if keep_first else found if len(found) > 1 else []:
            gone[i].update(range(at, at + length))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    for r in remove_repeats(docs, length, keep_first).collect():
        t = raw[r.doc_id]
        assert r.n_bytes == len(t)
        assert bytes(r.kept) == bytes(b for at, b in enumerate(t) if at not in gone[r.doc_id])
        assert {at for s in r.spans for at in range(s.start, s.end)} == gone[r.doc_id]


def test_texts_with_one_id_have_their_own_spans(spark):
    draw = random.Random(3)
    passage, one, two = ("".join(draw.choice("abcd") for _ in range(n)) for n in (150, 40, 90))
    docs = spark.createDataFrame([(1, one + passage), (1, passage + two), (1, two)], "doc_id long, text string")
    kept = sorted(bytes(r.kept).decode() for r in remove_repeats(docs, 100, keep_first=False).collect())
    assert kept == sorted([one, two, two])


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
