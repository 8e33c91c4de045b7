"""The prefix table against the sentencepiece library."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orchard.llm import piece_codec


@pytest.fixture(scope="module")
def codec():
    return piece_codec.PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


ODD = ["", " ", "   ", "a", " a  b   ", "▁", "a▁▁ b ▁", "\x00\n\t\r", "⁇ </s> <unk> <0x41>", "é é ﬁ", "日本語 한국어 \U0001f600" * 3,
       "x" * 5000, " " * 700, "aaaa bbbb " * 50, "12345678 3.14", "ththshedingtionouer"]


@settings(max_examples=600, deadline=None)
@given(st.text(max_size=60) | st.text(alphabet="theouran ding▁\nß", max_size=200))
def test_any_text(codec, text):
    assert codec.encode(text).tolist() == codec.library.encode(text)


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(codec, text):
    assert codec.encode(text).tolist() == codec.library.encode(text)


def test_rows(spark, codec):
    rows = [(1, "Some text.", "x"), (1, "Some text.", "x"), (None, None, None), (2, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = piece_codec.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = sorted((str(r[0]), [*codec.library.encode(r[1] or ""), 2], r[1] or "") for r in rows)
    assert sorted((str(r.doc_id), r.ids, r.decoded) for r in got.collect()) == want
    assert got.where("false").collect() == []
