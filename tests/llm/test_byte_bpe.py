"""Token ids against the tokenizer library, text by text, and the way back."""

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm.byte_bpe import PATTERN, decode, encode, read_ranks, split_pieces
from basketry.llm.text_arrays import text_blocks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(st.sampled_from("'''strevldmZ   \n\t　\x8512\xb2!.\xe9中\U0001f600́")), max_size=5))
def test_pieces_are_those_of_the_pattern(texts):
    for block in text_blocks(pa.array(texts, pa.string())):
        found = split_pieces(block)
        for i, text in enumerate(texts):
            bounds = zip(found.starts[found.offsets[i] : found.offsets[i + 1]], found.ends[found.offsets[i] : found.offsets[i + 1]])
            assert [block.data[a:b].tobytes().decode() for a, b in bounds] == regex.findall(PATTERN, text)


def test_shipped_documents(spark, medium_dir, ranks, library):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    got = {r.doc_id: r.tokens for r in encode(docs, ranks, ["doc_id"]).collect()}
    assert got == {r.doc_id: library.encode_ordinary(r.text) for r in docs.collect()}


@pytest.mark.parametrize("blocks", [1, 7])
def test_odd_rows_and_the_way_back(odd_docs, no_docs, ranks, library, blocks):
    encoded = encode(odd_docs, ranks, blocks=blocks)
    assert encoded.columns == [*odd_docs.columns, "tokens"]
    rows = encoded.collect()
    assert len(rows) == odd_docs.count()
    assert all(r.tokens == library.encode_ordinary(r.text or "") for r in rows)
    assert all(r.decoded == (r.text or "").encode() for r in decode(encoded, ranks).collect())
    assert encode(no_docs, ranks).count() == 0
