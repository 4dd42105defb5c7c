"""Encoding against the tokenizers library, and packing back to whole documents."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm.inputs import tokenizer_file
from strata.llm.packing import END, best_fit, encoding, pack_documents
from strata.llm.trie_bpe import encode_documents

TEXTS = ["Hello hello  world\n\n x", "", None, "naïve café ééé 123 4567!?", "a" * 3000, "<|endoftext|> in text", "   \x1c tab\t", "same", "same", "don't we'll"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_ids_and_text_equal_those_of_the_library(spark, docs):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in encode_documents(docs, path).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_documents(docs.limit(0), path).count() == 0


def test_packed_documents_can_be_put_together_again(spark, docs):
    path, found = tokenizer_file("byte_bpe_50k.tiktoken"), {}
    for row in pack_documents(docs, path, length=64).collect():
        ids, places = np.frombuffer(row.input_ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == 64 and row.cu_seqlens[-1] == row.n_tokens and set(ids[row.n_tokens :]) <= {END}
        for s, a, b in zip(row.segments, row.cu_seqlens, row.cu_seqlens[1:]):
            assert places[a:b].tolist() == list(range(b - a)) and b - a == s.length
            found.setdefault(s.doc_id, {})[s.start] = ids[a:b].tolist()
    whole = {d: [i for _, part in sorted(parts.items()) for i in part] for d, parts in found.items()}
    assert whole == {i: [*encoding(path).encode_ordinary(t or ""), END] for i, t in enumerate(TEXTS)}


def test_best_fit_takes_the_fullest_sequence_with_room():
    packed = best_fit([6, 5, 4, 3, 2, 10], 10)
    assert sorted(map(sorted, packed)) == [[0, 2], [1, 3, 4], [5]]
