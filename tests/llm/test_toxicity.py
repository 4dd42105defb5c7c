"""The lexicon automaton against plain edit distances, and learning from labels, on texts made up for the tests."""

import random

import pytest

from strata.llm import toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    rng = random.Random(2)
    terms = ["grumble$", "grumb$", "blunderer$", "bad$", "snark", "snarkasm$", "snorkeling"]
    lexicon = toxicity.Lexicon(terms)
    forms = set()
    for term in terms:
        for _ in range(300):
            word = list(term.rstrip("$") + ("ing" if rng.random() < 0.3 else ""))
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(1, len(word) + 1)
                word[at:at + rng.randint(0, 1)] = rng.choice([[], ["x"], ["r"], ["l"]])
            forms.add("".join(word))
    for word in forms | {"", "b", "zebra"}:
        reach = []
        for number, term in enumerate(terms):
            stem = term.rstrip("$")
            ways = [word] if term.endswith("$") else [word[:i] for i in range(1, len(word) + 1)]
            best = min((distance(w, stem) for w in ways if w[:1] == stem[0]), default=9)
            if best <= lexicon.edits(term):
                reach.append(best)
        found = lexicon.match(word)
        assert (None if found is None else found[0]) == min(reach, default=None), word


def test_quotation_is_told_from_abuse():
    matcher = toxicity.Matcher(["grumble$"])
    assert matcher.hits("you GRUMBLE, you grumblle") == {(0, 0, False): 1, (0, 1, False): 1}
    assert matcher.hits('she said "what a grumble" and left') == {(0, 0, True): 1}
    assert matcher.hits("“one” grumble “two” «un grumble»") == {(0, 0, False): 1, (0, 0, True): 1}
    assert matcher.hits("") == matcher.hits("all is well") == {}


WORDS = "one two three four five six seven eight nine ten".split()


def corpus(n=400):
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(n):
        words, label = rng.choices(WORDS, k=30), int(i % 5 == 0)
        if label:
            words[rng.randrange(30)] = rng.choice(["grumbler", "snarkish", "snarkful", "snarky"])
        docs.append((i, " ".join(words), 7.0))
        labels.append((i, label))
    return docs, labels


def test_held_out_texts_and_odd_rows(spark):
    docs, labels = corpus()
    odd = [(None, None, 0.0), (900, "", 0.0), (901, "you grumblr", 0.0), (901, "nice " * 50_000, 0.0), (902, "snark" + "a" * 300_000, 0.0)]
    table = spark.createDataFrame(docs + odd, "doc_id long, text string, score double")
    taught = spark.createDataFrame([x for x in labels if x[0] % 3] + [(1, None), (2, 7), (None, 1)], "doc_id long, toxic int")
    found = toxicity.score(table, toxicity.train(table, taught)).collect()
    assert len(found) == len(docs) + len(odd)
    truth = dict(labels)
    assert all(r["predicted"] == truth[r["doc_id"]] for r in found if r["doc_id"] in truth)
    assert [r["predicted"] for r in sorted((r for r in found if r["doc_id"] not in truth), key=lambda r: (r["doc_id"] or 0, len(r["text"] or "")))] == [0, 0, 1, 0, 1]


@pytest.mark.parametrize("labels, share", [([], 0.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1)], 1.0)])
def test_labels_of_one_kind_only(spark, labels, share):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert [round(r["score"], 6) for r in toxicity.score(docs, model).collect()] == [share, share]
    assert toxicity.score(docs.limit(0), model).count() == 0
