"""Values that once stopped a job or changed an id; all made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from strata.llm import decontamination, licenses, neighbours, packing, repeats, secret_scan, trie_bpe
from strata.llm.inputs import tokenizer_file

LARGE = 1152921504606846977


def test_large_ids_survive_beside_a_null(spark):
    docs = spark.createDataFrame([(LARGE, "some text"), (None, "another")], "doc_id long, text string").coalesce(1)
    segments = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), 16).select(F.explode("segments.doc_id")).collect()
    coded = trie_bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.json")).select("doc_id").collect()
    kept = repeats.remove_repeats(docs, 400).select("doc_id").collect()
    for rows in (segments, coded, kept):
        assert {r[0] for r in rows} == {LARGE, None}


def test_long_dotted_values_and_huge_components(spark):
    docs = spark.createDataFrame([(1, "password=" + ".".join(["ab"] * 20_000))], "doc_id long, text string")
    secret_scan.redact(docs.selectExpr("*", "'en' AS lang", "'a' AS source", "1 AS n_chars")).collect()
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((300, 8)))] + [(1000, [1e308] * 8), (1001, [-1e308] + [0.0] * 7)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, 3).collect()
    assert len(found) == 4 * 3 and {r["query_id"] for r in found} == {0, 100, 200, 1000}
    x = dict(rows)
    near = [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 0]
    assert near == sorted((i for i in x if i), key=lambda i: (np.linalg.norm(np.array(x[i]) / 1e3 - np.array(x[0]) / 1e3), i))[:3]


def test_padded_notices_and_items_without_id(spark):
    notice = "Licensed under the Apache License, Version 2.0.".replace(" ", " " * 400)
    assert licenses.recognize(spark.createDataFrame([(1, notice)], "doc_id long, text string")).count() == 1
    item = "why do seven grey herons wait beside the frozen canal every single winter morning before sunrise"
    docs = spark.createDataFrame([(1, f"they asked {item} and left"), (2, "nothing to see in this short text")], "doc_id long, text string")
    docs = docs.selectExpr("*", "'en' AS lang", "'a' AS source", "1 AS n_chars")
    left = decontamination.without_leaks(docs, spark.createDataFrame([(None, item)], "item_id long, text string"))
    assert [r["doc_id"] for r in left.collect()] == [2]
