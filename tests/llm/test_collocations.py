"""Collocations against plain counting, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from strata.llm import collocations

SCHEMA = "doc_id long, text string, lang string, score int, rank int"


def expected(docs, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    rows = []
    for lang, f in counts.items():
        scored = []
        for p, a in f.items():
            if len(p) < 2 or a < least or any(f[q] * 100 >= 50 * a and f[q] >= least for q in f if len(q) == 3 and len(p) == 2 and p in (q[:2], q[1:])):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


def texts():
    rng = random.Random(4)
    words = ["the", "New", "york", "é", "of", "a\x1cb", "\x85", "state", "ß", *map(str, range(60))]
    docs = [(i, " ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(1, 60))), rng.choice(["en", None, "fr"]), 0, 0) for i in range(300)]
    docs += [(1, "New York state, new york!\tNEW york state\vof the the the", "en", 0, 0)] * 12
    return docs + [(None, None, "en", 0, 0), (2, "", None, 0, 0), (3, "...", "es", 0, 0), (4, "long " * 20_000, "de", 0, 0)]


@pytest.mark.parametrize("least_sampled, most", [(2, 2_000), (10**9, 50)])
def test_equals_plain_counting(spark, monkeypatch, least_sampled, most):
    """Also where the sample proposes nothing, so that every phrase is found by later passes."""
    monkeypatch.setattr(collocations, "LEAST_SAMPLED", least_sampled)
    docs = texts()
    found = collocations.collocations(spark.createDataFrame(docs, SCHEMA).repartition(4), least=10, most=most)
    assert sorted(map(tuple, found.collect())) == expected(docs, 10, most)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
