"""Near duplicates against a comparison of all pairs of small made-up texts."""

import random

from strata.llm.components import components
from strata.llm.near_duplicates import keep_one_of_each, near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string"


def shingles(text, size):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(1)
    texts = []
    for _ in range(12):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.choice([2, 40, 90]))]
        for _ in range(draw.choice([1, 5, 15])):
            copy = list(words)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(99)}"
            texts.append(" ".join(copy))
    texts += ["", None, " \t\n", "Ä b", "ä b", "one", "ONE", "long " * 50_000]
    sets = [shingles(t, 3) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "clash") for i, t in enumerate(texts)], SCHEMA)
    rows = near_duplicates(docs, 3, 85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows) == [
        (i, len(sets[i]), group[i], group[i] == i) for i in range(len(texts))
    ]


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(1, text, None, None, None, ""), (1, text, None, None, None, ""), (None, text + " end", None, None, None, ""), (2, "other", None, None, None, "")]
    kept = keep_one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(kept) == 2 and {r.text == "other" for r in kept} == {True, False}
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_different_texts_with_one_id_are_kept(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in ("one", "two", "three")]
    rows = [(1, t, None, None, None, "") for t in [*texts, texts[0]]] + [(2, texts[1], None, None, None, "")]
    assert sorted(r.text for r in keep_one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()) == sorted(texts)


def test_components_of_chains_and_self_links(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(60, 50), (70, 70)], "a long, b long")
    assert {(r.node, r.component) for r in components(links).collect()} == {(i, 1) for i in range(1, 41)} | {(50, 50), (60, 50)}
